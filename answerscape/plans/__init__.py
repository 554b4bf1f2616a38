"""End-to-end batch jobs that read input directories, chain operators and write the results."""
