"""Split delimited text and parse numbers more strictly than Spark's casts do."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.scores import is_finite

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
# Characters that delimit terms in a tags string.
_TERM_SEPARATORS = "| \t\n\v\f\r"


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, dropping trailing empty fields. Quoting and escaping are not supported."""
    return F.split(F.rtrim(line, F.lit(separator)), re.escape(separator))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020. Other Unicode whitespace is preserved."""
    return F.btrim(text, F.lit(_CONTROLS_AND_SPACE))


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Anything else, including whitespace, returns null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_finite_double(text: Column) -> Column:
    """Trim and parse a decimal such as ``4``, ``.5`` or ``+4.5e0``. Return null on invalid input or overflow."""
    trimmed = trim_whitespace(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def split_terms(document: Column) -> Column:
    """Tokenise a tags string, keeping empty terms unless they are trailing. An empty string yields one empty term."""
    trimmed = F.rtrim(document, F.lit(_TERM_SEPARATORS))
    has_only_separators = (trimmed == "") & (document != "")
    return F.when(has_only_separators, F.array()).otherwise(
        F.split(trimmed, f"[{_TERM_SEPARATORS}]")
    )


def split_categories(categories: Column) -> Column:
    """Split a ``|``-delimited string into category names, trimming spaces and dropping empty names."""
    return F.array_remove(
        F.transform(F.split(categories, r"\|"), lambda name: F.trim(name)), ""
    )
