"""Size limits that control how work is partitioned across tasks. They never change an exact result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SETTING_PREFIX = "spark.aislewise."
_MAX_TASKS_PER_CORE = 8
_BYTES_PER_TILE_ROW = 64


@dataclass(frozen=True)
class Limits:
    """A session's size limits. Override one with ``--conf spark.aislewise.<setting>=N``."""

    broadcast_bytes: int
    """Maximum size of a lookup table to broadcast."""
    rows_per_key: int
    """Maximum rows per key in one task; keys with more rows are split."""
    rows_per_tile: int
    """Maximum rows of one operand that a matrix tile holds in memory."""
    products_per_shard: int
    """Maximum products per shard (except shards sized by available memory), and maximum entries per stored row."""
    rows_per_bucket: int
    """Approximate maximum rows per bucket in a collection that is fetched by key."""
    parallelism: int
    """Number of tasks that the cluster runs concurrently."""
    shuffle_tasks: int
    """Default number of shuffle partitions."""

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        def get_setting(name: str, default: int) -> int:
            return int(spark.conf.get(SETTING_PREFIX + name, str(default)))

        return cls(
            broadcast_bytes=get_setting("broadcastBytes", 48 << 20),
            rows_per_key=get_setting("rowsPerKey", 250_000),
            rows_per_tile=get_setting("rowsPerTile", 4_000_000),
            products_per_shard=get_setting("productsPerShard", 65_536),
            rows_per_bucket=get_setting("rowsPerBucket", 2_000_000),
            parallelism=spark.sparkContext.defaultParallelism,
            shuffle_tasks=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    @property
    def bytes_per_tile(self) -> int:
        """Maximum bytes of dense vectors that a task holds in memory while streaming the other rows in slices."""
        return self.rows_per_tile * _BYTES_PER_TILE_ROW

    def tasks_for(self, num_blocks: int) -> int:
        """Return the task count: one per tile or block, capped to keep the shuffle efficient."""
        return min(
            num_blocks, max(self.shuffle_tasks, _MAX_TASKS_PER_CORE * self.parallelism)
        )


def num_partitions_for(size: float, partition_size: float) -> int:
    """Return the number of partitions needed for ``size`` items at ``partition_size`` items each, at least one."""
    return max(1, int(-(-size // partition_size)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if its files are too few or too small to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
