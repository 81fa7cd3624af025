"""Boilerplate detection uses exact distinct-site counts, regardless of sketch precision."""

import pytest
from pyspark.sql import functions as F

from aislewise.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.support import get_physical_plan, to_sorted_tuples, with_limits

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, source string, text string"
ARTICLE = "The harvest came early this year.\nPrices fell, and the growers were glad."


@pytest.mark.parametrize("sketch_bits", [6, 12])
def test_lines_near_the_threshold_are_counted_exactly(spark, sketch_bits):
    # Line n appears on n sites, three times per site.
    lines = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(0, 3 * id - 1)) AS copy"
    )
    lines = lines.selectExpr("line", "xxhash64(line, copy % line) AS site")
    assert to_sorted_tuples(find_boilerplate_lines(lines, 300, sketch_bits)) == [
        (line,) for line in range(300, 700)
    ]


def test_removes_only_lines_shared_by_min_distinct_sites(spark):
    rows = [
        (1, "a", "menu\nown footer\n\nfirst\nmenu"),
        (2, "a", "own footer\npair"),
        (2, "a", "own footer\npair"),
        (3, "b", " menu\r\n\npair\nMenu\n"),
        (3, "c", "menu"),
        (None, None, "pair\n\nmenu"),
        (None, None, "pair\n\nmenu"),
        (4, "d", None),
        (5, "e", ""),
    ]
    docs = spark.createDataFrame(rows, DOCS_WITH_SOURCE_SCHEMA).selectExpr(
        "*", "0 AS N_LINES", "'x' AS result", "1 AS cut", "2 AS line"
    )
    assert to_sorted_tuples(
        remove_boilerplate(docs, min_sites=3),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        "result",
    ) == [
        (None, "pair\n", 3, 1, "x"),
        (None, "pair\n", 3, 1, "x"),
        (1, "own footer\n\nfirst", 5, 2, "x"),
        (2, "own footer\npair", 2, 0, "x"),
        (2, "own footer\npair", 2, 0, "x"),
        (3, "", 1, 1, "x"),
        (3, "\npair\nMenu\n", 5, 1, "x"),
        (4, None, 0, 0, "x"),
        (5, "", 1, 0, "x"),
    ]


def test_keeps_first_copy_of_duplicated_article_and_removes_all_footers(spark):
    rows = [
        (1, "a", "A note of this site's own.\nmenu"),
        (2, "b", f"From b\n{ARTICLE}\nmenu"),
        (2, "b", f"From b\n{ARTICLE}\nmenu"),
        (3, "c", f"{ARTICLE}\nmenu"),
        (4, "d", f"From d\n{ARTICLE}"),
        (None, "e", ARTICLE),
    ]
    docs = spark.createDataFrame(rows, DOCS_WITH_SOURCE_SCHEMA).selectExpr(
        "*", "0 AS first", "0 AS first_id", "0 AS widespread"
    )
    other_rows = [
        (None, "", 2),
        (1, "A note of this site's own.", 1),
        (3, "", 3),
        (4, "From d", 2),
    ]

    def get_cleaned_rows(**options):
        return to_sorted_tuples(
            remove_boilerplate(docs, min_sites=3, **options),
            "doc_id",
            "text",
            "n_removed",
        )

    assert get_cleaned_rows() == [
        *other_rows[:2],
        *[(2, f"From b\n{ARTICLE}", 1)] * 2,
        *other_rows[2:],
    ]
    assert get_cleaned_rows(original_share=1) == [
        *other_rows[:2],
        *[(2, "From b", 3)] * 2,
        *other_rows[2:],
    ]


def test_deduplicates_hot_key_article_with_broadcast_disabled(spark):
    docs = with_limits(spark, broadcastBytes=0, rowsPerKey=60).range(900).toDF("doc_id")
    unique_text = F.concat(F.lit("A story of its own, number "), "doc_id")
    text = F.concat(
        F.when(F.col("doc_id") % 3 == 1, ARTICLE).otherwise(unique_text),
        F.lit("\nmenu"),
    )
    cleaned_df = remove_boilerplate(
        docs.withColumns({"source": F.col("doc_id") % 20, "text": text})
    )
    expected = {
        doc_id: "" if doc_id % 3 == 1 else f"A story of its own, number {doc_id}"
        for doc_id in range(900)
    }
    assert dict(to_sorted_tuples(cleaned_df, "doc_id", "text")) == expected | {
        1: ARTICLE
    }


def test_very_long_document_is_fully_cleaned(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs = spark.createDataFrame(
        [(1, "a", "\nmenu\n".join(unique_lines)), (2, "b", "menu")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2)
    assert to_sorted_tuples(cleaned_df, "text", "n_removed") == [
        ("", 1),
        ("\n".join(unique_lines), 99_999),
    ]
    # If Spark pushed the filter down into the cleaning step, it would re-split the text for every line.
    assert (
        get_physical_plan(cleaned_df.filter("text != ''"), "formatted").count("split(")
        == 1
    )
