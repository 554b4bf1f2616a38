"""Parse the lines of a raw dump into typed posts.

The line format is ``posting_type,id,[accepted_answer],[parent_id],score,[tag]``. There is no
quoting or trimming. Trailing empty fields and fields after the tag are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    rtrim,
    size,
    split,
    struct,
    when,
)

from answerscape.errors import DataQualityError
from answerscape.functions.posts import is_parentless_answer
from answerscape.schemas import POST_COLUMNS

# The numeric fields in line order: name, type, and whether the field may be empty.
_NUMERIC_FIELDS = (
    ("posting_type", "int", False),
    ("id", "bigint", False),
    ("accepted_answer", "bigint", True),
    ("parent_id", "bigint", True),
    ("score", "int", False),
)
_TAG_INDEX = len(_NUMERIC_FIELDS)
_EXTRA_FIELDS_INDEX = _TAG_INDEX + 1

# A cast alone is too lenient: it would accept padded numbers.
_INTEGER_PATTERN = "[+-]?[0-9]++"
_LINE_PREFIX_PATTERN = (
    "^"
    + ",".join(
        f"(?:{_INTEGER_PATTERN})?" if optional else _INTEGER_PATTERN
        for _, _, optional in _NUMERIC_FIELDS
    )
    + r"(?:,|\z)"
)
# Matches nearly all lines: questions, or answers with a parent, with numbers too short to overflow.
_FAST_PATH_PATTERN = (
    r"^(?:1,\d{1,18}+,\d{0,18}+,\d{0,18}+|2,\d{1,18}+,,\d{1,18}+),-?\d{1,9}+(?:,|\z)"
)

POST = "post"
MALFORMED = "malformed"
PARENTLESS_ANSWER = "parentless_answer"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the six post columns and a ``well_formed`` flag.

    The post columns are undefined where ``well_formed`` is false. Supports streaming DataFrames.
    """
    text, fields = col("line_text"), col("fields")
    tokens = when(
        text.rlike(_LINE_PREFIX_PATTERN), split(text, ",", _EXTRA_FIELDS_INDEX + 1)
    )

    parsed_cols = {"tag": _parse_tag(fields)}
    well_formed = fields.isNotNull()
    for position, (name, data_type, optional) in enumerate(_NUMERIC_FIELDS):
        field = get(fields, position)
        parsed_cols[name] = when(field != "", field.try_cast(data_type))
        in_range = col(name).isNotNull()
        well_formed &= (in_range | (field == "")) if optional else in_range

    # The generator blocks predicate pushdown. With a plain projection, each downstream filter on
    # one of these columns would split and cast the line again.
    post = struct(*POST_COLUMNS, well_formed.alias("well_formed"))
    parsed = lines.withColumn("fields", tokens).withColumns(parsed_cols)
    return parsed.select(*lines.columns, inline(array(post)))


def _parse_tag(fields: Column) -> Column:
    tag = get(fields, _TAG_INDEX)
    return when((tag != "") | get(fields, _EXTRA_FIELDS_INDEX).rlike("[^,]"), tag)


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse lines into posts, dropping malformed lines."""
    return parse_lines(lines).filter(col("well_formed")).select(*POST_COLUMNS)


def route_lines(parsed: DataFrame) -> DataFrame:
    """Prepare parsed lines for a table partitioned by ``status``, written in a single pass.

    ``POST`` rows keep the post columns and ``MALFORMED`` rows the text; both keep ``file_name``.
    """
    well_formed = col("well_formed")
    return parsed.select(
        "file_name",
        *(when(well_formed, col(name)).alias(name) for name in POST_COLUMNS),
        when(~well_formed, col("line_text")).alias("line_text"),
        when(well_formed, POST).otherwise(MALFORMED).alias("status"),
    )


def select_routed_posts(routed: DataFrame) -> DataFrame:
    """Select ``file_name`` and the post columns of the well-formed rows from ``route_lines``."""
    return routed.filter(col("status") == POST).select("file_name", *POST_COLUMNS)


def select_quarantined_lines(routed: DataFrame) -> DataFrame:
    """``file_name, line_text`` of the malformed lines in ``route_lines``."""
    return routed.filter(col("status") == MALFORMED).select("file_name", "line_text")


def line_error_type() -> Column:
    """Return the error type of a parsed line, or null if the line is valid for analysis."""
    return when(~col("well_formed"), MALFORMED).when(
        is_parentless_answer(), PARENTLESS_ANSWER
    )


def line_error_reason() -> Column:
    """``line_fault``, but naming the first thing that is wrong with a malformed line.

    That is ``too_few_fields``, or ``bad_<name>`` for a field that is no integer of its size.
    """
    fields = split(rtrim("line_text", lit(",")), ",", _TAG_INDEX + 1)
    reason = when(col("well_formed"), line_error_type())
    reason = reason.when(size(fields) < len(_NUMERIC_FIELDS), "too_few_fields")
    for position, (name, data_type, optional) in enumerate(_NUMERIC_FIELDS):
        field = get(fields, position)
        is_number = (
            field.rlike(rf"^{_INTEGER_PATTERN}\z")
            & field.try_cast(data_type).isNotNull()
        )
        is_valid = (is_number | (field == "")) if optional else is_number
        reason = reason.when(~is_valid, f"bad_{name}")
    return reason


def find_bad_lines(lines: DataFrame) -> DataFrame:
    """Keep the malformed lines and parentless answers, and add their ``fault``.

    Only the few lines that are not plainly good get parsed.
    """
    candidates = parse_lines(lines.filter(~col("line_text").rlike(_FAST_PATH_PATTERN)))
    classified = candidates.select(*lines.columns, line_error_type().alias("fault"))
    return classified.filter(col("fault").isNotNull())


def require_no_bad_lines(bad_lines: DataFrame) -> None:
    """Raise ``DataQualityError`` with an example if the ``find_bad_lines`` output has any rows."""
    if (line := bad_lines.first()) is not None:
        raise DataQualityError(
            f"{line.fault} line in {line.file_name}: {line.line_text!r}"
        )
