"""Exact dot-product search over nonzero dense vectors (``id``, ``features``).

Each query block is paired with each corpus shard to form a tile. A query is sent once to each shard, and each tile
emits only its top entries. Within a tile, a score bound prunes most products when queries have similar directions, as
user vectors usually do. Uniformly distributed queries are scored against the whole shard. When that is too expensive,
``shortlists`` offers a faster approximate search with measured recall.

Every shard emits one list per query for merging, so top-k searches over a large corpus use a few wide shards.
Merging full lists would shuffle every pair, so they use a single shard as long as the corpus fits in a tile.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame

from aislewise.kernels.dense import WideShard, dense_tile
from aislewise.kernels.selection import SelectionCriteria
from aislewise.limits import Limits, num_partitions_for
from aislewise.operators.ranking import top_per_group
from aislewise.operators.search.tiles import (
    Grid,
    map_tiles,
    merged_tile_lists,
    hash_bucket,
    stream_tiles,
    finalize_lists,
)
from aislewise.sources.scratch import SizedDataFrame, materialize_with_size

_ENTRY_BYTES = 16
# Narrow shards use less memory, and merging results is cheap for up to this many shards.
_MOST_NARROW_SHARDS = 4
# The corpus is replicated per query block, so beyond this limit queries are streamed through wide shards in slices.
_MOST_WIDE_TILES_PER_CORE = 4


def search_dense(
    queries: DataFrame | SizedDataFrame,
    corpus: DataFrame | SizedDataFrame,
    selection: SelectionCriteria,
    excluded_pairs: DataFrame | None = None,
) -> DataFrame:
    """Score ``queries`` against ``corpus`` by dot product and return the result lists filtered by ``selection``.

    ``excluded_pairs`` contains (``id``, ``product_id``) pairs to omit from the results.
    """
    queries = materialize_with_size(queries)
    corpus = materialize_with_size(corpus)
    if excluded_pairs is None:
        corpus = cap_duplicate_vectors(corpus, selection)
    limits = Limits.of(corpus.rows.sparkSession)
    shards = num_partitions_for(corpus.row_count, limits.products_per_shard)
    if (
        shards > 1
        and selection.keeps_full_lists
        and corpus.byte_count <= limits.bytes_per_tile
    ):
        return _search_wide(
            queries,
            corpus,
            1,
            replace(selection, page_length=limits.products_per_shard),
            excluded_pairs,
        )
    wide_shards = _choose_wide_shard_count(queries, corpus, selection, limits)
    if wide_shards and shards > max(wide_shards, _MOST_NARROW_SHARDS):
        return _search_wide(queries, corpus, wide_shards, selection, excluded_pairs)
    blocks = max(
        num_partitions_for(limits.parallelism, shards),
        num_partitions_for(queries.row_count, limits.products_per_shard),
    )
    grid = Grid(blocks, shards)
    tile_lists = map_tiles(
        partial(dense_tile, selection),
        selection.schema,
        blocks * shards,
        grid.place_queries(queries.rows),
        grid.place_corpus(corpus.rows),
        None if excluded_pairs is None else grid.place_pairs(excluded_pairs),
    )
    if shards == 1 or not selection.ordered:
        return finalize_lists(tile_lists)
    return merged_tile_lists(tile_lists, selection, corpus.row_count, shards)


def cap_duplicate_vectors(
    corpus: SizedDataFrame, selection: SelectionCriteria
) -> SizedDataFrame:
    """Limit the duplicates of each vector in a large corpus to the number that one result list could need.

    Identical vectors always tie and ties are broken by ascending id, so the dropped rows could never be returned.
    """
    is_large = corpus.row_count > Limits.of(corpus.rows.sparkSession).products_per_shard
    if not is_large or selection.limit is None or selection.greater_ids_only:
        return corpus
    return materialize_with_size(
        top_per_group(corpus.rows, "features", ["id"], selection.limit + 1).drop("pos")
    )


def _choose_wide_shard_count(
    queries: SizedDataFrame,
    corpus: SizedDataFrame,
    selection: SelectionCriteria,
    limits: Limits,
) -> int | None:
    """Return the shard count that minimizes shuffle within memory limits, or None unless every list fits in one row."""
    if not (
        selection.ordered
        and selection.limit
        and selection.limit <= limits.products_per_shard
    ):
        return None
    # With one tile per core, more shards mean more copies of the queries and their lists, but fewer of the corpus.
    bytes_per_shard = (
        queries.byte_count + queries.row_count * selection.limit * _ENTRY_BYTES
    )
    optimal_shards = isqrt(
        limits.parallelism * corpus.byte_count // max(bytes_per_shard, 1)
    )
    return max(
        optimal_shards, num_partitions_for(corpus.byte_count, limits.bytes_per_tile)
    )


def _search_wide(
    queries: SizedDataFrame,
    corpus: SizedDataFrame,
    shards: int,
    selection: SelectionCriteria,
    excluded_pairs: DataFrame | None,
) -> DataFrame:
    limits = Limits.of(corpus.rows.sparkSession)
    tiles_per_core = num_partitions_for(
        queries.row_count * shards, limits.products_per_shard * limits.parallelism
    )
    grid = Grid(
        max(
            1,
            min(tiles_per_core, _MOST_WIDE_TILES_PER_CORE)
            * limits.parallelism
            // shards,
        ),
        shards,
    )
    slices = num_partitions_for(
        queries.row_count, grid.blocks * limits.products_per_shard
    )
    slice_col = hash_bucket("id", slices, "slice").alias("slice")
    tile_lists = stream_tiles(
        partial(WideShard, selection),
        selection.schema,
        grid.blocks * shards,
        slices,
        grid.place_queries(queries.rows).select("*", slice_col),
        grid.place_corpus(corpus.rows),
        (
            None
            if excluded_pairs is None
            else grid.place_pairs(excluded_pairs).select("*", slice_col)
        ),
    )
    return (
        finalize_lists(tile_lists)
        if shards == 1
        else merged_tile_lists(tile_lists, selection, corpus.row_count, shards)
    )
