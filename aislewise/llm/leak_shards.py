"""Sharded leak detection for benchmarks that are too large for a single broadcast automaton.

Test items are hash-partitioned into shards. Each text is routed only to the shards it shares a window with, so this
module scans the corpus twice regardless of the shard count, and the remaining work scales with the number of leaks.

1. Prefilter the texts map-side with a Bloom filter of all item windows. Only the hashes that pass are stored.
2. Join those hashes with the item window hashes to route texts to shards.
3. In each task, build one shard's automaton and stream a bounded split (``part``) of its candidate texts through it.

Hashes are only used for routing. The automaton determines whether a text contains a leak.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.limits import Limits, num_partitions_for
from aislewise.llm.frames import map_texts, share
from aislewise.llm.kernels.automaton import SHARD_LEAKS_SCHEMA, find_shard_leaks
from aislewise.llm.kernels.window_screen import WindowBloomFilter, explode_item_windows
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import materialize_with_size, write_scratch_table

# The Bloom filter uses 8 bytes per cell, so this caps it at 32 MiB.
MAX_CELL_BITS = 22

_WINDOWS_PER_CELL = 2
# Building an automaton takes about as long as scanning this many bytes of candidate text per byte of item text.
_CANDIDATE_BYTES_PER_ITEM_BYTE = 16


def find_leaks_sharded(
    docs: DataFrame,
    items: DataFrame,
    item_bytes: int,
    shard_bytes: int,
    length_limit: int,
    coverage_limit: float,
) -> DataFrame:
    """Return ``text_key``, unmerged ``spans``, ``item_ids`` and ``longest_match`` per distinct text routed to a shard."""
    num_shards = num_partitions_for(item_bytes, shard_bytes)
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    )
    windows = map_texts(
        items.select("shard", "text"),
        lambda batches: explode_item_windows(batches, length_limit, coverage_limit),
        "shard bigint, window bigint, marks bigint, width bigint",
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    routes = write_scratch_table(
        _route_texts_to_shards(texts, write_scratch_table(windows.distinct()))
    )

    part_bytes = shard_bytes * _CANDIDATE_BYTES_PER_ITEM_BYTE
    part_counts = materialize_with_size(
        routes.groupBy("shard").agg(
            F.ceil(F.sum("text_bytes") / part_bytes).alias("parts")
        )
    )
    assignments = lookup_join(routes, part_counts, "shard", salt_by="text_key")
    assignments = assignments.selectExpr(
        "text_key", "shard", "pmod(text_key, parts) AS part"
    )
    routed_texts = lookup_join(
        texts,
        routes.select("text_key").distinct(),
        "text_key",
        "left_semi",
        salt_by="doc_id",
    )
    part_texts = lookup_join(
        routed_texts.drop("doc_id").distinct(), assignments, "text_key", is_even=True
    )
    part_items = lookup_join(items, part_counts, "shard", is_even=True).withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    )

    num_tasks = Limits.of(docs.sparkSession).tasks_for(
        part_counts.rows.agg(F.sum("parts")).first()[0] or 1
    )
    part_items, part_texts = (
        df.withColumn("group", F.xxhash64("shard", "part"))
        .repartition(num_tasks, "group")
        .groupBy("group")
        for df in (part_items, part_texts)
    )
    leaks = part_items.cogroup(part_texts).applyInArrow(
        lambda item_table, text_table: find_shard_leaks(
            item_table, text_table, length_limit, coverage_limit
        ),
        from_arrow_schema(SHARD_LEAKS_SCHEMA),
    )
    return leaks.groupBy("text_key").agg(
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.max("longest_match").alias("longest_match"),
    )


def _route_texts_to_shards(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per (``text_key``, ``shard``) pair with a window in common, along with ``text_bytes``."""
    bloom_filter = share(texts.sparkSession, _build_bloom_filter(windows))
    sized_texts = texts.select(
        "text_key", F.octet_length("text").alias("text_bytes"), "text"
    )
    schema = "text_key bigint, text_bytes int, window bigint"
    hits = write_scratch_table(
        map_texts(
            sized_texts, lambda batches: bloom_filter.value.passing(batches), schema
        ).distinct()
    )
    return (
        lookup_join(
            hits, windows.select("window", "shard"), "window", salt_by="text_key"
        )
        .drop("window")
        .distinct()
    )


def _build_bloom_filter(windows: DataFrame) -> WindowBloomFilter:
    num_windows, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
    cells = np.zeros(
        1 << min((num_windows // _WINDOWS_PER_CELL).bit_length(), MAX_CELL_BITS),
        np.int64,
    )
    indices, bitmasks = (
        windows.groupBy(F.pmod("window", F.lit(len(cells))))
        .agg(F.bit_or("marks"))
        .toArrow()
        .columns
    )
    cells[indices.to_numpy()] = bitmasks.to_numpy()
    return WindowBloomFilter(widths, cells.view(np.uint64))
