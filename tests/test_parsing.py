"""Test parsing of lines, tags and timestamps. The malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from aislewise.functions import text
from aislewise.operators import parsing
from tests.support import to_sorted_tuples


def numbered(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines)), "line_no bigint, line_text string"
    )


def apply_column_function(spark, function, values, value_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def test_parses_well_formed_ratings(spark):
    cases = {
        "1,2,4,5": (1, 2, 4.0, 5),
        "+1,-002,\t.5 ,-1": (1, -2, 0.5, -1),
        "9223372036854775807,-9223372036854775808,4.,0": (2**63 - 1, -(2**63), 4.0, 0),
        "1,2,+4.5e1,1700000000000,ignored,,": (1, 2, 45.0, 1_700_000_000_000),
    }
    decoded = parsing.decode_ratings(numbered(spark, cases))
    assert [row[1:] for row in to_sorted_tuples(decoded.accepted)] == list(
        cases.values()
    )
    assert decoded.rejected.isEmpty()


def test_rejects_malformed_rating_with_first_matching_reason(spark):
    cases = {
        None: "field_count",
        "": "field_count",
        "x,2,4,,,": "field_count",
        "x,2,x,x": "bad_id",
        "1, 2,4,5": "bad_id",
        "9223372036854775808,2,4,5": "bad_id",
        "1,2,x,x": "bad_score",
        "1,2,Infinity,5": "bad_score",
        "1,2,1e400,5": "bad_score",
        "1,2,0x1p2,5": "bad_score",
        "1,2,4f,5": "bad_score",
        "1,2,4,5\n": "bad_time",
        "1,2,4,,x": "bad_time",
    }
    decoded = parsing.decode_ratings(numbered(spark, cases))
    assert dict(to_sorted_tuples(decoded.rejected, "line_text", "reason")) == cases
    assert decoded.accepted.isEmpty()


def test_trims_only_ascii_whitespace_from_product_fields(spark):
    lines = [
        '3^\t"Tea" ^1,2^V^ a.png^\u3000food^ ^extra',
        "3^a^b^c^d^e^",
        "3.0^a^b^c^d^e^f",
    ]
    decoded = parsing.decode_products(numbered(spark, lines))
    assert to_sorted_tuples(decoded.accepted) == [
        (0, 3, '"Tea"', "a.png", "\u3000food", "")
    ]
    assert to_sorted_tuples(decoded.rejected, "line_no", "reason") == [
        (1, "field_count"),
        (2, "bad_id"),
    ]


def test_split_terms_drops_only_trailing_empty_terms(spark):
    cases = {
        "": [""],
        "| \t": [],
        "|a||b|": ["", "a", "", "b"],
        "a b\vc": ["a", "b", "c"],
        "a\u00a0b": ["a\u00a0b"],
    }
    assert apply_column_function(spark, text.split_terms, cases, "string") == cases
