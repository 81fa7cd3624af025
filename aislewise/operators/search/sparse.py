"""Exact dot-product search over sparse vectors, given as postings (``id``, ``key``, ``weight``).

A self-join on the key would emit and shuffle every product pair for a very active user or a common tag. This module
aggregates those pairs within tiles instead. Four optimizations limit the size and number of tiles:

* a posting is routed only to the shards that contain its key, and is streamed through them in slices;
* a product with too many postings for a tile is scored with a salted join instead;
* in a top-k search, keys found in many shards route a query to a shard only if they could still change its results;
* that search reads only the postings whose products could reach the top k, so its shards are as wide as memory allows.

Merging full lists would shuffle every match, so they use a single shard as long as the corpus fits in a tile.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aislewise.kernels.ranked import RankedShard
from aislewise.kernels.selection import TIE_MARGIN, SelectionCriteria
from aislewise.kernels.sparse import (
    Shard,
    compress_for_shards,
    mark_homes,
    pack_by_key,
    pack_for_shards,
)
from aislewise.kernels.tiles import Kernel
from aislewise.limits import Limits, num_partitions_for
from aislewise.operators.joins import lookup_join, union_by_name
from aislewise.operators.search.tiles import (
    Grid,
    merged_tile_lists,
    hash_bucket,
    stream_tiles,
    finalize_lists,
)
from aislewise.sources.scratch import SizedDataFrame, materialize, materialize_with_size

POSTING = ("id", "key", "weight")
# A key found in at most this many shards is "narrow"; any other key is "widespread".
_NARROW_KEY_SHARDS = 2
# Each shard is replicated per query block, so it is packed into this many rows of arrays instead of a row per posting.
_ROWS_PER_PACKED_SHARD = 64
# A full tile's queries are streamed in this many slices; a task holds one slice in memory at a time.
_SLICES_PER_TILE = 16
# Packing postings by shard sorts and copies them, so a task processes only this fraction of a tile at a time.
_PACKED_SHARE = 1 / 8
# Packed queries are split into blocks only to keep all cores busy, since every block needs a copy of the corpus.
_TILES_PER_CORE = 2
# Above this shard count, compressing replicated postings saves more than the extra shuffle costs.
_MOST_SHARDS_UNCOMPRESSED = 4


def search_sparse(
    queries: SizedDataFrame,
    corpus: SizedDataFrame,
    selection: SelectionCriteria,
    excluded_pairs: DataFrame | None = None,
    unit_corpus: bool = False,
) -> DataFrame:
    """Score vectors that share a key by dot product and return the result lists filtered by ``selection``.

    ``excluded_pairs`` contains (``id``, ``product_id``) pairs to omit from the results. Set ``unit_corpus`` only if all
    weights are positive and every corpus vector has an L2 norm of at most 1; this lets a top-k search prune shards and
    products. Selecting scores of 0 or below requires ``count_shared``.
    """
    limits = Limits.of(corpus.rows.sparkSession)
    max_vector_postings = limits.rows_per_tile // 4
    num_products = corpus.row_count
    num_postings = corpus.row_count
    join_results = []
    if corpus.row_count > min(limits.products_per_shard, max_vector_postings):
        posting_counts = corpus.rows.groupBy("id").count()
        is_oversized = F.col("count") > max_vector_postings
        num_products, num_postings, num_oversized = posting_counts.agg(
            F.count("*"),
            F.sum(F.when(is_oversized, 0).otherwise(F.col("count"))),
            F.count_if(is_oversized),
        ).first()
        if num_oversized:
            flagged_corpus = materialize(
                lookup_join(
                    corpus.rows, posting_counts.filter(is_oversized), "id", "left"
                )
            )
            join_results.append(
                _score_by_join(
                    queries.rows,
                    flagged_corpus.filter("count IS NOT NULL"),
                    selection,
                    excluded_pairs,
                )
            )
            corpus = corpus.bounding(flagged_corpus.filter("count IS NULL"))

    has_short_lists = (
        selection.ordered
        and 0 < (selection.limit or 0) <= limits.products_per_shard < num_products
    )
    is_ranked = (
        unit_corpus
        and has_short_lists
        and not selection.count_shared
        and selection.beyond_depth_above is None
    )
    shards = num_partitions_for(num_postings or 0, limits.rows_per_tile)
    if shards == 1 and selection.keeps_full_lists and not join_results:
        selection = replace(selection, page_length=limits.products_per_shard)
    elif not is_ranked:
        shards = max(
            shards, num_partitions_for(num_products, limits.products_per_shard)
        )
    search = _ShardedSearch(corpus.rows, shards, selection, excluded_pairs, is_ranked)
    if shards == 1:
        tile_lists = search.run(
            queries.bounding(queries.rows.withColumn("shard", F.lit(0)))
        )
        if not join_results:
            return finalize_lists(tile_lists)
    elif unit_corpus and selection.limit is not None and shards > _NARROW_KEY_SHARDS:
        tile_lists = search.best_lists(queries.rows, num_products)
    else:
        tile_lists = search.all_lists(queries, corpus.row_count)
    return merged_tile_lists(
        union_by_name([tile_lists, *map(_as_lists, join_results)]),
        selection,
        num_products,
        shards,
    )


@dataclass(frozen=True)
class _ShardedSearch:
    corpus: DataFrame
    shards: int
    selection: SelectionCriteria
    excluded: DataFrame | None
    is_ranked: bool

    def run(self, routed_postings: DataFrame | SizedDataFrame) -> DataFrame:
        """Return result lists per query and shard, given query postings tagged with their target ``shard``."""
        routed_postings = materialize_with_size(routed_postings)
        limits = Limits.of(self.corpus.sparkSession)
        num_tiles = max(
            limits.parallelism,
            num_partitions_for(routed_postings.row_count, limits.rows_per_tile),
        )
        grid = Grid(num_partitions_for(num_tiles, self.shards), self.shards)
        slices = num_partitions_for(
            routed_postings.row_count * _SLICES_PER_TILE,
            grid.blocks * grid.shards * limits.rows_per_tile,
        )
        tile_col = grid.tile(grid.block("id"), F.col("shard")).alias("tile")
        return self._multiply(
            routed_postings.rows.select(*self._query_columns, tile_col, _slice(slices)),
            grid,
            slices,
        )

    def all_lists(self, queries: SizedDataFrame, postings: int) -> DataFrame:
        """Search every shard that contains a query's keys, replicating and shuffling the query postings as arrays.

        With many shards, each posting is first only tagged with its target shards. It is replicated after the postings
        are regrouped by query, where the copies compress well.
        """
        limits = Limits.of(self.corpus.sparkSession)
        grid = Grid(
            max(1, _TILES_PER_CORE * limits.parallelism // self.shards), self.shards
        )
        slices = num_partitions_for(
            queries.row_count * _SLICES_PER_TILE, grid.blocks * limits.rows_per_tile
        )
        batch_size = max(1, int(limits.rows_per_tile * _PACKED_SHARE))
        num_key_partitions = num_partitions_for(
            queries.row_count + postings, batch_size
        )
        key_partition_col = hash_bucket("key", num_key_partitions, "tile").alias("tile")
        query_partition_col = (grid.block("id") * slices + _slice(slices)).alias("part")
        query_postings = queries.rows.select(*self._query_columns, query_partition_col)

        def apply_with_key_shards(kernel: Kernel, schema: StructType) -> DataFrame:
            # A hot key, such as a bestseller, can appear in most queries, so process its postings in bounded batches.
            return stream_tiles(
                lambda key_shards: partial(kernel, homes=key_shards),
                schema,
                num_key_partitions,
                slices=1,
                left=query_postings.select(
                    "*", key_partition_col, F.lit(0).alias("slice")
                ),
                right=self.corpus.select("key", self._shard(), key_partition_col),
                most_rows=batch_size,
            )

        if self.shards <= _MOST_SHARDS_UNCOMPRESSED:
            schema = StructType().add("shard", "long").add("part", "long")
            for name in self._query_columns:
                schema.add(f"{name}s", ArrayType(query_postings.schema[name].dataType))
            packed = apply_with_key_shards(pack_for_shards, schema)
        else:
            schema = query_postings.schema.toNullable().add("homes", "binary")
            tagged_postings = apply_with_key_shards(
                partial(mark_homes, shards=self.shards), schema
            ).drop("part")
            num_tasks = limits.tasks_for(max(num_key_partitions, limits.parallelism))
            sorted_postings = (
                tagged_postings.repartitionById(
                    num_tasks, query_partition_col.cast("int")
                )
                .sortWithinPartitions("id")
                .select("*", query_partition_col)
            )
            compress = partial(compress_for_shards, batch_size)
            packed = sorted_postings.mapInArrow(
                compress, "shard long, part long, postings binary"
            )
        routing_cols = {
            "tile": grid.tile(F.expr(f"part div {slices}"), F.col("shard")),
            "slice": F.col("part") % slices,
        }
        return self._multiply(
            packed.withColumns(routing_cols).drop("shard", "part"), grid, slices
        )

    def best_lists(self, queries: DataFrame, corpus_size: int) -> DataFrame:
        """Search the shards containing narrow keys, then those where widespread keys alone could improve the top k."""
        key_shards = self._homes()
        key_flags = key_shards.rows.groupBy("key").agg(
            (F.count("*") > _NARROW_KEY_SHARDS).alias("widespread")
        )
        queries = materialize(lookup_join(queries, key_flags, "key"))
        widespread_postings = queries.filter("widespread").select(*POSTING)

        def route_widespread_postings(
            query_shards: DataFrame | SizedDataFrame,
        ) -> DataFrame:
            return lookup_join(
                lookup_join(widespread_postings, query_shards, "id"),
                key_shards,
                ["key", "shard"],
                "left_semi",
            )

        narrow_postings = materialize(
            lookup_join(
                queries.filter("NOT widespread").select(*POSTING), key_shards, "key"
            )
        )
        # Always search at least one shard, so that a query without narrow keys also gets a score threshold.
        searched_shards = materialize_with_size(
            narrow_postings.select("id", "shard")
            .union(queries.select("id", self._shard()))
            .distinct()
        )
        first_pass = self.run(
            union_by_name([narrow_postings, route_widespread_postings(searched_shards)])
        )
        first_pass = materialize(
            merged_tile_lists(first_pass, self.selection, corpus_size, self.shards)
        )
        thresholds = first_pass.selectExpr(
            "id", f"get(recs, {self.selection.limit} - first_pos).score AS floor"
        ).dropna()

        # Against a unit vector, a query's lowest-weight keys contribute at most their L2 norm (Cauchy-Schwarz).
        upper_bound = F.sqrt(
            F.sum(F.col("weight") ** 2).over(
                Window.partitionBy("id").orderBy("weight", "key")
            )
        )
        with_bounds = lookup_join(
            widespread_postings.withColumn("reach", upper_bound),
            thresholds,
            "id",
            "left",
        )
        essential_postings = materialize(
            with_bounds.filter(
                F.col("reach") + TIE_MARGIN >= F.coalesce("floor", F.lit(0.0))
            )
        )
        candidate_shards = (
            lookup_join(essential_postings, key_shards, "key", fan_out=self.shards)
            .select("id", "shard")
            .distinct()
        )
        remaining_shards = candidate_shards.join(
            searched_shards.rows, ["id", "shard"], "left_anti"
        )
        return first_pass.drop("first_pos").unionByName(
            self.run(route_widespread_postings(remaining_shards))
        )

    @property
    def _query_columns(self) -> tuple[str, ...]:
        return (
            POSTING
            if self.selection.beyond_depth_above is None
            else (*POSTING, "depth")
        )

    def _multiply(
        self, tiled_postings: DataFrame, grid: Grid, slices: int
    ) -> DataFrame:
        """Return result lists per query and shard, given query postings tagged with their ``tile`` and ``slice``."""
        packed_corpus = self._packed(
            max(Limits.of(self.corpus.sparkSession).parallelism, self.shards)
        )
        return stream_tiles(
            partial(RankedShard if self.is_ranked else Shard, self.selection),
            self.selection.schema,
            grid.blocks * grid.shards,
            slices,
            tiled_postings,
            grid.place_corpus(packed_corpus, F.col("shard")).drop("shard"),
            (
                None
                if self.excluded is None
                else grid.place_pairs(self.excluded).select("*", _slice(slices))
            ),
        )

    def _packed(self, num_tasks: int) -> DataFrame:
        """Pack the corpus into a few rows per ``shard``, grouped by key up front so tiles need not sort it again."""
        key_type = self.corpus.schema["key"].dataType.simpleString()
        schema = f"shard long, keys array<{key_type}>, holders array<int>, ids array<long>, weights array<double>"
        bucketed = self.corpus.select(
            *POSTING,
            self._shard(),
            hash_bucket("key", _ROWS_PER_PACKED_SHARD, "row").alias("row"),
        )
        return (
            bucketed.repartition(num_tasks, "shard", "row")
            .groupBy("shard", "row")
            .applyInArrow(pack_by_key, schema)
        )

    def _homes(self) -> SizedDataFrame:
        """Return the distinct (``key``, ``shard``) pairs in the corpus."""
        return materialize_with_size(
            self.corpus.select("key", self._shard()).distinct()
        )

    def _shard(self) -> Column:
        return Grid(1, self.shards).shard("id").alias("shard")


def _slice(slices: int) -> Column:
    return hash_bucket("id", slices, "slice").alias("slice")


def _as_lists(entries: DataFrame) -> DataFrame:
    return entries.select(
        "id", F.array(F.struct(*entries.drop("id").columns)).alias("recs")
    )


def _score_by_join(
    queries: DataFrame,
    postings: DataFrame,
    selection: SelectionCriteria,
    excluded_pairs: DataFrame | None,
) -> DataFrame:
    """Score the few oversized corpus vectors with a join. Spark partially aggregates their terms before the shuffle."""
    terms = lookup_join(
        queries,
        postings.selectExpr("id AS product_id", "key", "weight AS corpus_weight"),
        "key",
    )
    if selection.skip_own_id:
        terms = terms.filter("id != product_id")
    if selection.greater_ids_only:
        terms = terms.filter("id < product_id")
    extra_aggs = [F.count("*").alias("shared")] if selection.count_shared else []
    entries = terms.groupBy("id", "product_id").agg(
        F.expr("sum(weight * corpus_weight) AS score"), *extra_aggs
    )
    entries = entries.filter(F.col("score") > selection.above)
    return (
        entries
        if excluded_pairs is None
        else entries.join(excluded_pairs, ["id", "product_id"], "left_anti")
    )
