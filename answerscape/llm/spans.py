"""Find and replace spans of text with built-in functions only.

A span is a struct of ``start, priority, end, kind, value``. Positions count code points from 0, the
end is exclusive, and arrays of spans sort by start and then by the priority of their kind.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from answerscape.llm.expressions import let, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


class SpanType(NamedTuple):
    """A kind of span: its pattern, and a test that a match has to pass."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    parts = split(match, r"\.")
    return forall(parts, lambda part: coalesce(part.try_cast("int") <= 255, lit(False)))


def _is_card(match: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return when(value > 9, value - 9).otherwise(value)

    def passes(digits: Column) -> Column:
        values = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_value)
        checksum = aggregate(values, lit(0), lambda total, value: total + value)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), passes)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


# The patterns of personal data. Look-behinds and possessive repeats change no match. They keep the
# search linear, and the stack flat, on very long runs of letters or digits.
PERSONAL_DATA = (
    SpanType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    SpanType("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    SpanType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)


def find_spans(text: Column, kind: SpanType, priority: int) -> Column:
    """The leftmost non-overlapping matches of one kind, less those that fail its test."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, prefix_scan(strides, lambda before, own: before + own), span
        )
        return F.filter(spans, lambda found: kind.is_valid(found["value"]))

    def span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            lit(priority).alias("priority"),
            end.alias("end"),
            lit(kind.name).alias("kind"),
            match.alias("value"),
        )

    matches = regexp_extract_all(text, lit(kind.pattern), 0)
    return let(
        matches, lambda found: when(size(found) > 0, locate(found)).otherwise(array())
    )


def may_hold_personal_data(text: Column) -> Column:
    """A cheap test that every text passes in which ``personal_data`` finds anything."""
    return text.contains("@") | text.rlike("[0-9][ ().0-9-]{6}")


def personal_data(text: Column) -> Column:
    """The sorted spans of all kinds of personal data. Those of different kinds may overlap."""

    def of_text(text: Column) -> Column:
        return concat(
            *(find_spans(text, kind, n) for n, kind in enumerate(PERSONAL_DATA))
        )

    return sort_array(let(text, of_text))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace sorted spans by a function of the span and of how many characters it newly covers.

    A span that lies within earlier ones leaves nothing. The text is cut in UTF-32, where finding a
    position takes no scan, so the time is linear however many spans there are.
    """

    def between(wide: Column, start: Column, end: Column) -> Column:
        part = substr(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
        return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

    def rebuild(wide: Column, covered: Column) -> Column:
        def up_to_end_of(span: Column, at: Column) -> Column:
            fresh = span["end"] - greatest(span["start"], covered[at])
            own = when(fresh > 0, replacement(span, fresh)).otherwise("")
            return concat(between(wide, covered[at], span["start"]), own)

        rest = between(wide, element_at(covered, -1), length(text))
        return concat(array_join(transform(spans, up_to_end_of), ""), rest)

    covered = array_prepend(prefix_scan(spans["end"], greatest), 0)
    return let(
        encode(text, "UTF-32"), lambda wide: let(covered, lambda to: rebuild(wide, to))
    )
