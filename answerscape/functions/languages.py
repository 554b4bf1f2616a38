"""Map between tags and their indices in the language list."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, translate, trim

from answerscape.functions.arithmetic import as_column
from answerscape.functions.constants import typed_literal

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def language_index(languages: Sequence[str], tag: Column | str = "tag") -> Column:
    """Return the zero-based index of the language that exactly matches ``tag``.

    An unlisted tag gives -1 and a null tag gives null.
    """
    return (array_position(_language_array(languages), as_column(tag)) - 1).cast("int")


def language_name(
    languages: Sequence[str], index: Column | str = "lang_index"
) -> Column:
    """Return the language at ``index``, or null if there is none."""
    return get(_language_array(languages), as_column(index).cast("int"))


def likely_language(languages: Sequence[str], tag: Column | str = "tag") -> Column:
    """Return the first language matching ``tag``, ignoring surrounding spaces and ASCII case."""
    normalised_tag = translate(
        trim(tag), string.ascii_uppercase, string.ascii_lowercase
    )
    lowercase_languages = [name.translate(_ASCII_LOWER) for name in languages]
    return language_name(languages, language_index(lowercase_languages, normalised_tag))


def _language_array(languages: Sequence[str]) -> Column:
    return typed_literal(list(languages), "array<string>")
