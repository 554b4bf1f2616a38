"""Query literals built from small Python values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of ``data_type``, given as a DDL string.

    Spark parses the JSON once, during query planning. With ``lit``, every element would be a
    separate expression, and every new set of values would have to be compiled.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
