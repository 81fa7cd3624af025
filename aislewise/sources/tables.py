"""I/O for input tables, stored as ``<name>.parquet`` in one data directory, and for line-delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.limits import ensure_parallelism
from aislewise.operators.ranking import rank_per_group
from aislewise.sources import collections as c
from aislewise.sources.scratch import materialize_with_size, scratch_path
from aislewise.sources.store import Store

_INITIAL_COLLECTIONS = (
    c.PRODUCTS,
    c.RATINGS,
    c.SIMILARITY_LISTS,
    c.USER_FACTORS,
    c.PRODUCT_FACTORS,
)
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROWS_PER_PARTITION_ID = 1 << 33


def table_path(data_dir: str, table: c.Collection) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: c.Collection) -> DataFrame:
    """Read a table from the data directory with its declared schema. Missing optional columns are null."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rating lines with enough partitions to decode them on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, c.RATING_LINES))


def open_store(spark: SparkSession, data_dir: str, root: str | None = None) -> Store:
    """Open a store that mounts the tables in ``data_dir`` without copying them. ``root`` defaults to scratch space."""
    mounts = {table: table_path(data_dir, table) for table in _INITIAL_COLLECTIONS}
    mounts[c.ONLINE_LISTS] = table_path(data_dir, c.USER_LISTS)
    return Store(spark, root or scratch_path(spark, "store"), mounts)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into ``line_text``. Files are read in parallel splits, so ``line_no`` is null."""
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but with ``line_no`` increasing across files in file name order. Requires a sort."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = materialize_with_size(
        spark.read.text(path).select(
            "value", sort_key.alias("place"), F.lit(0).alias("input")
        )
    )
    numbered_df = rank_per_group(lines.rows, "input", ["place"], lines.row_count)
    return numbered_df.selectExpr("bigint(pos) AS line_no", "value AS line_text")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` as UTF-8 text files that round-trip through ``read_lines``."""
    text = F.col("line_text")
    is_first_line = F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID == 0
    # Readers strip a byte order mark at the start of a file, so prepend another if the first line begins with one.
    escaped_text = F.when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK),
        F.concat(F.lit(_BYTE_ORDER_MARK), text),
    )
    lines.select(escaped_text.otherwise(text)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def export_text_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Export the product and rating line tables as text files for the load job, and return their paths."""
    paths = {
        table: scratch_path(spark, table.name)
        for table in (c.PRODUCT_LINES, c.RATING_LINES)
    }
    for table, path in paths.items():
        write_lines(read_table(spark, data_dir, table), path)
    return list(paths.values())
