"""Operators that prepare a text corpus for training language models.

They take and return DataFrames. Documents have the columns ``doc_id`` and ``text``, and all
operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- Other columns are ignored or passed through. A column named like an output column is overwritten.
- Empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning, except for the placement of equal-length
  chunks during packing.

Each operator documents how it handles null ids, duplicate rows and ties.
"""
