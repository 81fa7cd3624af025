"""Partition a matrix multiplication into tiles, run a kernel on each tile, and merge the result lists."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aislewise.functions.scores import ranking_order
from aislewise.kernels.merging import merge_lists
from aislewise.kernels.selection import SelectionCriteria
from aislewise.kernels.tiles import Kernel, run_in_slices, split_sides
from aislewise.limits import Limits
from aislewise.operators.joins import union_by_name
from aislewise.operators.lists import collect_paged_lists
from aislewise.operators.ranking import rank_per_group, top_per_group


def hash_bucket(id_col: Column | str, num_buckets: Column | int, salt: str) -> Column:
    """Hash an id uniformly into one of ``num_buckets`` buckets. Different salts give independent assignments."""
    return F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(num_buckets))


@dataclass(frozen=True)
class Grid:
    """A grid of query ``blocks`` by corpus ``shards``, with tiles numbered from ``first_tile``."""

    blocks: Column | int
    shards: Column | int
    first_tile: Column | int = 0

    def block(self, query_id: str) -> Column:
        return hash_bucket(query_id, self.blocks, "block")

    def shard(self, product_id: Column | str) -> Column:
        return hash_bucket(product_id, self.shards, "shard")

    def tile(self, block: Column, shard: Column) -> Column:
        return (shard * self.blocks + block + self.first_tile).cast("bigint")

    def place_queries(
        self, queries: DataFrame, block: Column | None = None
    ) -> DataFrame:
        """Replicate each query row to every shard and add its ``tile``. ``block`` defaults to a hash of ``id``."""
        replicated = queries.withColumn("tile", _explode_range(self.shards))
        return replicated.withColumn(
            "tile",
            self.tile(self.block("id") if block is None else block, F.col("tile")),
        )

    def place_corpus(self, corpus: DataFrame, shard: Column | None = None) -> DataFrame:
        """Replicate each corpus row to every block and add its ``tile``. ``shard`` defaults to a hash of ``id``."""
        replicated = corpus.withColumn("tile", _explode_range(self.blocks))
        return replicated.withColumn(
            "tile",
            self.tile(F.col("tile"), self.shard("id") if shard is None else shard),
        )

    def place_pairs(self, pairs: DataFrame) -> DataFrame:
        """Assign each (query ``id``, ``product_id``) pair to the single ``tile`` that contains it."""
        return pairs.withColumn(
            "tile", self.tile(self.block("id"), self.shard("product_id"))
        )


def map_tiles(
    kernel: Kernel,
    schema: StructType | str,
    num_tasks: int,
    left: DataFrame,
    right: DataFrame,
    extra: DataFrame | None = None,
) -> DataFrame:
    """Call ``kernel(left, right[, extra])`` with the Arrow tables of every ``tile`` that has left and right rows.

    This is a cogroup with streamed output, so a tile's output need not fit in memory. Tiles are assigned to tasks
    round-robin, which balances them better than hash partitioning.
    """
    sides = [side for side in (left, right, extra) if side is not None]
    columns = [[name for name in side.columns if name != "tile"] for side in sides]

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = split_sides(columns, batches)
        if len(tables[0]) and len(tables[1]):
            yield from kernel(*tables)

    return (
        _fill_null_arrays(_repartition_by_tile(sides, num_tasks))
        .groupBy("tile", "task")
        .applyInArrow(run_kernel, schema)
    )


def stream_tiles(
    kernel_factory: Callable[[pa.Table], Kernel],
    schema: StructType | str,
    num_tasks: int,
    slices: int,
    left: DataFrame,
    right: DataFrame,
    extra: DataFrame | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Run a kernel on each tile like ``map_tiles``, but hold only the tile's right side fully in memory.

    ``kernel_factory(right)`` returns the tile's ``kernel(left[, extra])``, which is called with one ``slice`` of those
    rows at a time. Slices are numbered from 0 to ``slices - 1``. If the kernel can process rows independently, set
    ``most_rows`` to cap the batch size regardless of slice size.
    """
    sides = [side for side in (left, right, extra) if side is not None]
    columns = [
        [name for name in side.columns if name not in ("tile", "slice")]
        for side in sides
    ]
    df = _repartition_by_tile(sides, num_tasks).withColumn(
        "turn", F.expr(f"tile * {slices + 1} + coalesce(slice + 1, 0)")
    )
    df = _fill_null_arrays(
        df.drop("tile", "slice", "task").sortWithinPartitions("turn")
    )
    return df.mapInArrow(
        partial(run_in_slices, kernel_factory, columns, slices, most_rows=most_rows),
        schema,
    )


def explode_entries(tile_lists: DataFrame) -> DataFrame:
    """Explode result lists into (``id``, ``product_id``, ``score``) rows, without their positions."""
    return tile_lists.select("id", F.inline("recs"))


def finalize_lists(tile_lists: DataFrame) -> DataFrame:
    """Select the output columns for lists that need no merge: they are unordered or each tile saw the whole corpus."""
    first_pos = (
        "first_pos"
        if "first_pos" in tile_lists.columns
        else F.lit(1).alias("first_pos")
    )
    return tile_lists.select("id", first_pos, "recs")


def merge_shard_entries(
    entries: DataFrame, selection: SelectionCriteria, corpus_size: int
) -> DataFrame:
    """Merge the entries from all shards into the final result lists for each query."""
    fields = [name for name in entries.columns if name != "id"]
    if not selection.ordered:
        return finalize_lists(
            entries.select("id", F.array(F.struct(*fields)).alias("recs"))
        )
    if selection.limit is None:
        ranked = rank_per_group(entries, "id", ranking_order("product_id"), corpus_size)
    else:
        ranked = top_per_group(
            entries, "id", ranking_order("product_id"), selection.limit
        )
    return collect_paged_lists(ranked, "id", fields)


def merged_tile_lists(
    tile_lists: DataFrame, selection: SelectionCriteria, corpus_size: int, shards: int
) -> DataFrame:
    """Merge per-shard lists like ``merge_shard_entries``, but shuffle them as arrays instead of one row per entry."""
    limits = Limits.of(tile_lists.sparkSession)
    max_entries_per_query = (
        corpus_size
        if selection.limit is None
        else min(corpus_size, selection.limit * shards)
    )
    if not selection.ordered or max_entries_per_query > limits.rows_per_tile:
        return merge_shard_entries(explode_entries(tile_lists), selection, corpus_size)
    fields = tile_lists.schema["recs"].dataType.elementType.names
    arrays_df = tile_lists.select(
        "id", *(F.col("recs")[name].alias(name) for name in fields)
    )
    sorted_df = arrays_df.repartition(
        limits.tasks_for(shards * limits.parallelism), "id"
    ).sortWithinPartitions("id")
    merge = partial(merge_lists, selection.limit, limits.products_per_shard)
    return sorted_df.mapInArrow(merge, finalize_lists(tile_lists).schema.toNullable())


def _repartition_by_tile(sides: list[DataFrame], num_tasks: int) -> DataFrame:
    df = union_by_name(
        side.withColumn("side", F.lit(index)) for index, side in enumerate(sides)
    )
    num_tasks = Limits.of(df.sparkSession).tasks_for(num_tasks)
    return df.withColumn(
        "task", (F.col("tile") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")


def _fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones; Spark's Arrow conversion takes quadratic time on consecutive null arrays."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in array_cols}
    )


def _explode_range(stop: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop) - 1))
