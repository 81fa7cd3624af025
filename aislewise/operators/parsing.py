"""Decoding catalogue and rating lines. Malformed lines are rejected with a reason and never fail the job."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dates import TIME_PATTERN, parse_time
from aislewise.functions.reuse import evaluate_once
from aislewise.functions.text import (
    split_fields,
    trim_whitespace,
    to_finite_double,
    to_integer,
)

# Catalogue line format: id ^ name ^ category ids ^ vendor code ^ image URL ^ categories ^ tags
_PRODUCT_SEPARATOR = "^"
_PRODUCT_FIELD_COUNT = 7
_PRODUCT_TEXT_FIELDS = {"product_name": 1, "image_url": 4, "categories": 5, "tags": 6}
# Rating line format: user id , product id , score , epoch seconds
_RATING_SEPARATOR = ","
_RATING_FIELD_COUNT = 4
_TIME_FIELD = 3
# Fast path: nearly every rating line matches this pattern and can be cast without further validation.
_SIMPLE_RATING_PATTERN = r"\A[0-9]{1,18},[0-9]{1,18},[0-9](?:\.[0-9])?,[0-9]{1,18}\z"
_SIMPLE_VALUES_EXPR = """struct(
    bigint(_fields[0]) AS user_id, bigint(_fields[1]) AS product_id,
    double(_fields[2]) AS score, bigint(_fields[3]) AS rated_at)"""


@dataclass(frozen=True)
class Decoded:
    """Input rows with their decoded values and a rejection ``reason``, which is null for well-formed rows."""

    rows: DataFrame
    text: str
    values: tuple[str, ...]
    is_plain: Column
    """Cheap predicate on the raw text that only valid rows match, so ``malformed`` can skip decoding those rows."""

    @property
    def accepted(self) -> DataFrame:
        """The well-formed rows, with typed values in place of the raw text."""
        return self.rows.filter("reason IS NULL").drop(self.text, "reason")

    @property
    def malformed(self) -> DataFrame:
        """The rows that failed validation, with any values that could be parsed."""
        return self.rows.filter(~self.is_plain & F.isnotnull("reason"))

    @property
    def rejected(self) -> DataFrame:
        """The raw malformed rows with the first applicable reason: field_count, bad_id, bad_score or bad_time."""
        return self.malformed.drop(*self.values)

    def with_rows(self, rows: DataFrame) -> Decoded:
        """Return a copy wrapping other rows with the same schema, such as one micro-batch of a decoded stream."""
        return replace(self, rows=rows)


def decode_products(lines: DataFrame, text_col: str = "line_text") -> Decoded:
    """Decode catalogue lines. Text fields are trimmed; fields after the seventh are ignored."""
    text_fields = (
        trim_whitespace(_field(index)).alias(name)
        for name, index in _PRODUCT_TEXT_FIELDS.items()
    )
    values = F.struct(to_integer(_field(0)).alias("product_id"), *text_fields)
    reason = F.when(F.size("_fields") < _PRODUCT_FIELD_COUNT, "field_count").when(
        F.isnull("product_id"), "bad_id"
    )
    return _decode(
        lines, text_col, _PRODUCT_SEPARATOR, values, reason, is_plain=F.lit(False)
    )


def decode_ratings(lines: DataFrame, text_col: str = "line_text") -> Decoded:
    """Decode rating lines. Scores and timestamps are not range-checked; fields after the fourth are ignored."""
    is_plain = F.coalesce(text_col, F.lit("")).rlike(_SIMPLE_RATING_PATTERN)
    validated_values = F.struct(
        to_integer(_field(0)).alias("user_id"),
        to_integer(_field(1)).alias("product_id"),
        to_finite_double(_field(2)).alias("score"),
        to_integer(_field(_TIME_FIELD)).alias("rated_at"),
    )
    values = F.when(is_plain, F.expr(_SIMPLE_VALUES_EXPR)).otherwise(validated_values)
    reason = (
        F.when(F.size("_fields") < _RATING_FIELD_COUNT, "field_count")
        .when(F.isnull("user_id") | F.isnull("product_id"), "bad_id")
        .when(F.isnull("score"), "bad_score")
        .when(F.isnull("rated_at"), "bad_time")
    )
    return _decode(lines, text_col, _RATING_SEPARATOR, values, reason, is_plain)


def decode_messages(messages: DataFrame) -> Decoded:
    """Decode message payloads from a stream or log as rating lines."""
    return decode_ratings(messages, "payload")


def recover_dated_ratings(lines: DataFrame, pattern: str = TIME_PATTERN) -> DataFrame:
    """Return lines rejected only for their timestamp, parsing the raw ``time_text`` as ``rated_at`` by ``pattern``."""
    time_text = F.get(split_fields(F.col("line_text"), _RATING_SEPARATOR), _TIME_FIELD)
    return (
        decode_ratings(lines)
        .malformed.filter(F.col("reason") == "bad_time")
        .select(
            "line_no", "user_id", "product_id", "score", time_text.alias("time_text")
        )
        .withColumn("rated_at", parse_time(F.col("time_text"), pattern))
    )


def _field(index: int) -> Column:
    return F.get("_fields", index)


def _decode(
    lines: DataFrame,
    text_col: str,
    separator: str,
    values: Column,
    reason: Column,
    is_plain: Column,
) -> Decoded:
    tokenized = lines.withColumn(
        "_fields", split_fields(F.coalesce(text_col, F.lit("")), separator)
    )
    decoded = tokenized.withColumn("_values", evaluate_once(values)).select(
        *tokenized.columns, "_values.*"
    )
    value_cols = tuple(decoded.columns[len(tokenized.columns) :])
    return Decoded(
        decoded.withColumn("reason", reason).drop("_fields"),
        text_col,
        value_cols,
        is_plain,
    )
