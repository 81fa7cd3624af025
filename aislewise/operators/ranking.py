"""Per-group ranks and running totals that avoid processing a very large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.limits import Limits
from aislewise.operators.joins import union_by_name
from aislewise.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: str | list[str], order: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``pos``. Spark applies the group limit before the shuffle."""
    pos = F.row_number().over(Window.partitionBy(group_cols).orderBy(*order))
    return df.withColumn("pos", pos).filter(F.col("pos") <= limit)


def top_overall(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked in ``pos``. Only those rows go through the single-partition window."""
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("pos", pos)


def rank_per_group(
    df: DataFrame, group_col: str, order: Order, largest_group: float = inf
) -> DataFrame:
    """Add each row's rank within its group as ``pos``. ``largest_group`` is an upper bound on the rows per group.

    If groups can be large, the rows are range-partitioned and each partition is ranked independently. Ranks are then
    offset by the group's row count in preceding partitions.
    """
    if largest_group <= Limits.of(df.sparkSession).rows_per_key:
        return df.withColumn(
            "pos", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
        )

    partitioned = materialize(df).repartitionByRange(group_col, *order)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    preceding = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = partitioned.groupBy(group_col, "_range").count()
    # At most one group spans each partition boundary, so there is at most one offset row per partition.
    offsets = sizes.select(
        group_col, "_range", F.sum("count").over(preceding).alias("_carried")
    ).dropna(subset="_carried")
    pos = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*order)
    ) + F.coalesce("_carried", F.lit(0))
    ranked = partitioned.join(
        F.broadcast(offsets), [group_col, "_range"], "left"
    ).withColumn("pos", pos.cast("int"))
    return ranked.drop("_range", "_carried")


def exclusive_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    aggregations: Mapping[str, Callable[[str], Column]],
    segment: Column | None = None,
) -> DataFrame:
    """Replace each column in ``aggregations`` with its ``F.sum`` or ``F.max`` over the group's preceding rows.

    ``segment`` is a numeric expression that must be non-decreasing in each group's sort order. If given, each segment
    becomes its own window partition, seeded with the totals of the preceding segments.
    """

    def exclusive_scan(
        input_df: DataFrame, keys: Sequence[str], order_by: Order
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                name: agg_fn(name).over(preceding)
                for name, agg_fn in aggregations.items()
            }
        )

    if segment is None:
        return exclusive_scan(df, group_cols, order)

    df = df.withColumn("_segment", segment)
    per_segment = df.groupBy(*group_cols, "_segment").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    offsets = (
        exclusive_scan(per_segment, group_cols, ["_segment"])
        .filter("_segment > 0")
        .withColumn("_opening", F.lit(True))
    )
    totals = exclusive_scan(
        union_by_name([df, offsets]),
        [*group_cols, "_segment"],
        [F.desc_nulls_last("_opening"), *order],
    )
    return totals.filter(F.isnull("_opening")).drop("_segment", "_opening")
