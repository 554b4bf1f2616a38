"""Predefined queries over a folder of input tables.

Each query is a function ``(spark, folder) -> DataFrame``. Queries that write files use a new folder
under ``spark.checkpoint.dir``; to keep the files, call the job in ``plans`` or ``streaming`` with
your own output folder. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
