"""Parquet write options and Hadoop FileSystem directory operations that Spark doesn't expose."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aislewise.limits import Limits, num_partitions_for

_ROW_GROUPS_PER_BUCKET = 256
# Keep the false positive rate low: a filter on thousands of IDs probes each row group's Bloom filter once per ID.
_BLOOM_FILTER_FPP = 1e-6
# Fits two million IDs. Parquet's default dictionary fits 131,072, after which it falls back to plain encoding.
_ID_DICTIONARY_BYTES = 16 << 20


def data_skipping_options(spark: SparkSession, key_col: str) -> dict[str, str]:
    """Return Parquet options for small row groups with Bloom filters, so ID lookups skip non-matching groups."""
    rows_per_group = str(
        num_partitions_for(Limits.of(spark).rows_per_bucket, _ROW_GROUPS_PER_BUCKET)
    )
    return {
        "parquet.block.row.count.limit": rows_per_group,
        f"parquet.bloom.filter.enabled#{key_col}": "true",
        f"parquet.bloom.filter.expected.ndv#{key_col}": rows_per_group,
        f"parquet.bloom.filter.fpp#{key_col}": str(_BLOOM_FILTER_FPP),
    }


def list_storage_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet options for long ``recs`` arrays, which have repeated product IDs and high-cardinality scores.

    Spark decodes thousands of rows of a row group at once, so each group is capped at ``rows_per_tile`` list entries.
    """
    limits = Limits.of(spark)
    return {
        "compression": "zstd",
        "parquet.block.row.count.limit": str(
            max(1, limits.rows_per_tile // limits.products_per_shard)
        ),
        "parquet.dictionary.page.size": str(_ID_DICTIONARY_BYTES),
        "parquet.enable.dictionary#recs.list.element.score": "false",
    }


class Folder:
    """A directory, which may not exist yet, on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def is_complete(self) -> bool:
        """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return self._files.exists(self._location.suffix("/_SUCCESS"))

    def move_to(self, target: Folder) -> None:
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_until_exit(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
