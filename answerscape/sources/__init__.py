"""Readers and writers for raw dumps, input tables, reports, models and mutable tables."""
