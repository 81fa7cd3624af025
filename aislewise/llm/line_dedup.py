"""Removing boilerplate: lines that are spread over many different sites. Built-in functions only."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.reuse import evaluate_once
from aislewise.llm.frames import (
    left_join_lookup,
    document_join_keys,
    keyed,
    unique_column_name,
)
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import materialize, write_scratch_table

MIN_SITES = 10
SKETCH_BITS = 12
ORIGINAL_FRACTION = 0.5

# The relative standard error of a HyperLogLog sketch is this, divided by the root of its number of registers.
_HLL_ERROR_FACTOR = 1.04
_MARGIN_STD_ERRORS = 6
_WHITESPACE = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    original_share: float = ORIGINAL_FRACTION,
) -> DataFrame:
    """Remove from every ``text`` the lines that occur on at least ``min_sites`` different values of column ``site``.

    A line that one site repeats, however often, stays. Lines are cut at line feeds and compared by a 64-bit hash,
    without the white space at their ends; blank lines always stay. ``n_lines`` and ``n_removed`` are added, in place of
    any columns of those names.

    An article that many sites reprint is as widespread as a footer, but must not vanish from the corpus. So a document
    keeps the widespread lines that no smaller ``doc_id`` has, if they make up more than ``original_share`` of its
    characters. Null ids come last, equal ids tie for first place, and a share of 1 spares no document.

    Every row stays, even if no text is left. A null text stays null and has no lines. A null site adds to no line's
    spread, but its documents are cleaned too. Repeated rows count as one site and are cleaned alike. The work for a
    text is in proportion to its length, and no documents give no rows.
    """
    lines = write_scratch_table(_hash_lines(docs, site))
    places = _places(lines, find_boilerplate_lines(lines, min_sites, sketch_bits))

    result = unique_column_name(docs, "result")
    split = left_join_lookup(docs, places, document_join_keys()).withColumn(
        "lines", F.split("row.text", "\n")
    )
    split = split.withColumn("cut", _line_numbers_to_remove(original_share))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    remainder = F.array_join(
        F.transform(numbers, lambda number: F.col("lines")[number]), "\n"
    )
    text = F.when(F.isnull("cut"), F.col("row.text")).otherwise(remainder)
    counts = [
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint").alias(name)
        for name in ("lines", "cut")
    ]
    cleaned = split.select(
        "row.*", evaluate_once(F.struct(text.alias("text"), *counts)).alias(result)
    )
    fields = {"text": "text", "n_lines": "lines", "n_removed": "cut"}
    return cleaned.withColumns(
        {name: F.col(result)[field] for name, field in fields.items()}
    ).drop(result)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """The values of ``line`` that occur with at least ``min_sites`` different values of ``site``.

    Each task reduces a line to one HyperLogLog sketch of ``2 ** sketch_bits`` registers and the aggregation merges
    them, so the commonest line costs no more than any other. Only lines whose estimate is within six standard errors,
    or one site, of the threshold have their sites counted exactly.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = max(
        1.0, min_sites * _MARGIN_STD_ERRORS * _HLL_ERROR_FACTOR / sqrt(1 << sketch_bits)
    )
    sited = lines.select("line", "site").dropna()
    spread = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = sited.groupBy("line").agg(
        spread.alias("sites"), F.count("*").alias("occurrences")
    )
    is_possible = (F.col("sites") >= min_sites - margin) & (
        F.col("occurrences") >= min_sites
    )
    possible = materialize(estimates.filter(is_possible))

    is_certain = F.col("sites") > min_sites + margin
    doubtful = lookup_join(
        sited, possible.filter(~is_certain).select("line"), "line", "left_semi"
    )
    confirmed = (
        doubtful.distinct().groupBy("line").count().filter(F.col("count") >= min_sites)
    )
    return possible.filter(is_certain).select("line").union(confirmed.select("line"))


def _places(lines: DataFrame, widespread: DataFrame) -> DataFrame:
    """Per document that has any, the numbers of its ``widespread`` lines, and of those that it has ``first``."""
    occurrences = lookup_join(lines, widespread, "line", "left_semi", salt_by="id_key")
    firsts = occurrences.groupBy("line").agg(F.min("doc_id").alias("first_id"))
    marked = lookup_join(lines, firsts, "line", salt_by="id_key")
    return marked.groupBy(*document_join_keys()).agg(
        F.collect_set("number").alias("widespread"),
        F.collect_set(
            F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("number"))
        ).alias("first"),
    )


def _line_numbers_to_remove(original_share: float) -> Column:
    first_chars = F.aggregate(
        "first",
        F.lit(0),
        lambda chars, number: chars + F.length(F.col("lines")[number]),
    )
    is_original = first_chars > original_share * F.length("row.text")
    return F.when(is_original, F.array_except("widespread", "first")).otherwise(
        F.col("widespread")
    )


def _hash_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row of hashes per line that isn't blank, so that no text is stored or shuffled to find the boilerplate."""
    sited = keyed(
        docs,
        "doc_id",
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        "text",
    )
    lines = sited.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).drop("text")
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        "line != ''"
    )
    return trimmed.withColumn("line", F.xxhash64("line"))
