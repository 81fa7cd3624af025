"""Detect and remove test set contamination in training documents using a generalised suffix automaton."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.limits import num_partitions_for
from aislewise.llm.frames import (
    with_kernel_columns,
    left_join_lookup,
    share,
    unique_column_name,
)
from aislewise.llm.kernels.automaton import ItemMatcher
from aislewise.llm.leak_shards import find_leaks_sharded
from aislewise.sources.scratch import materialize_with_size

LENGTH_LIMIT = 10
COVERAGE_LIMIT = 1.0
MAX_HIT_FRACTION = 0.5
SHARD_BYTES = 4 << 20

# Building an automaton takes far more memory than storing it, and an executor builds several concurrently.
_TASK_SHARDS_PER_BROADCAST = 4
_LEAKS_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>, clean_text string"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    length_limit: int = LENGTH_LIMIT,
    coverage_limit: float = COVERAGE_LIMIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document (``doc_id``, ``text``) with its overlap with the test ``items`` (``item_id``, ``text``).

    Both are tokenised into words by lowercasing A-Z and splitting on non-alphanumeric ASCII. A document's words are
    streamed through the items' automaton, which tracks the longest match at each position. A match is a leak if it has
    at least ``length_limit`` words, or covers at least the fraction ``coverage_limit`` of an item's words. These
    columns are added, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total and leaked word counts;
    - ``longest_match``: the length of the longest leak in words, or 0; below ``length_limit``, only the words that
      qualify the match as a leak are counted;
    - ``item_ids``: the distinct ids of the leaked items, as sorted strings;
    - ``spans``: the merged leak spans as code point and word offsets, end-exclusive;
    - ``clean_text``: the text with those spans removed.

    If the items fit in ``shard_bytes``, a single automaton is broadcast and no documents are shuffled. Larger item sets
    are searched by ``leak_shards``, which gives the same result with a fixed number of scans of the documents.

    All rows are preserved, including duplicates, and scanned in full; empty input gives empty output. Null text has no
    words and stays null. With no items, there are no leaks. An item with no words matches nothing, and an item with a
    null id is removed from the text but not listed in ``item_ids``.
    """
    if length_limit < 1 or not 0 < coverage_limit <= 1:
        raise ValueError(
            "length_limit must be positive, and coverage_limit above 0 and at most 1"
        )
    sized_items = materialize_with_size(
        items.select(F.col("item_id").cast("string"), "text").distinct()
    )

    def scan_documents(
        df: DataFrame, items_df: DataFrame, *inputs: Column | str
    ) -> DataFrame:
        table = items_df.toArrow()
        matcher = ItemMatcher(
            table["item_id"].to_pylist(),
            table["text"].combine_chunks(),
            length_limit,
            coverage_limit,
        )
        broadcast_matcher = share(df.sparkSession, matcher)
        return with_kernel_columns(
            df,
            _LEAKS_SCHEMA,
            lambda *columns: broadcast_matcher.value.scan(*columns),
            *inputs,
        )

    if sized_items.byte_count <= shard_bytes:
        leaks = scan_documents(docs, sized_items.rows, "text")
    else:
        task_bytes = num_partitions_for(shard_bytes, _TASK_SHARDS_PER_BROADCAST)
        matches = find_leaks_sharded(
            docs,
            sized_items.rows,
            sized_items.byte_count,
            task_bytes,
            length_limit,
            coverage_limit,
        )
        temp_col = unique_column_name(docs, "known")
        joined = left_join_lookup(
            docs, matches, {"text_key": F.xxhash64("text")}, salt=F.col("doc_id")
        )
        joined = joined.select(
            "row.*", F.struct("spans", "item_ids", "longest_match").alias(temp_col)
        )
        # With an empty item set, the scan only counts words, then merges and removes the spans found by the shards.
        leaks = scan_documents(
            joined, sized_items.rows.limit(0), "text", F.col(temp_col).spans
        )
        leaks = leaks.withColumns(
            {
                col: F.coalesce(F.col(temp_col)[col], col)
                for col in ("item_ids", "longest_match")
            }
        )
        leaks = leaks.drop(temp_col)
    return leaks.withColumn("clean_text", F.coalesce("clean_text", "text"))


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    max_hit_fraction: float = MAX_HIT_FRACTION,
    **limits: float,
) -> DataFrame:
    """Remove the spans detected by ``find_leaks`` from ``text``, keeping the documents' original columns.

    A document is dropped if more than ``max_hit_fraction`` of its words are leaked. Clean documents are unchanged.
    """
    leaks = find_leaks(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), items, **limits
    )
    filtered = leaks.filter(F.col("n_hit") <= max_hit_fraction * F.col("n_words"))
    return filtered.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")
