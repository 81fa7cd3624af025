"""A directory of versioned Parquet collections that jobs overwrite in full or append to in batches.

::

    <root>/<collection>/version=3/base/            snapshot from the last ``write``
    <root>/<collection>/version=3/batches=0-15/    sixteen batches, compacted into one directory
    <root>/<collection>/version=3/batches=16-16/   one batch

In a collection that is fetched by key, a large base or compacted directory is hash-partitioned on the key into
``buckets=64/bucket=17/`` and so on. The bucket count scales with the row count, so a fetch does not read more data as
the store grows.

A directory becomes visible only once Spark has committed it, and is immutable from then on. As a result, readers never
see partial writes, a DataFrame keeps reading the snapshot it was created from, and a replayed batch is stored once.
The store never deletes data; ``expired`` lists the directories that a retention policy may remove. Each collection
supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.limits import Limits, num_partitions_for
from aislewise.operators.joins import filter_by_keys, union_by_name
from aislewise.sources.collections import Collection, MergeStrategy
from aislewise.sources.files import Folder, list_storage_options, data_skipping_options
from aislewise.sources.scratch import SizedDataFrame, materialize_with_size

# Compact batches in tiers of 16, 256, 4096 and so on, to keep both directory count and write amplification low.
_COMPACTION_FACTOR = 16


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches={self.first}-{self.last}"


class Store:
    """Reads and writes the collections under ``root``.

    ``mounts`` maps a collection to an existing Parquet table that serves as its content until it is first written.
    Mounted tables are read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mounts: Mapping[Collection, str] | None = None,
    ):
        self.spark = spark
        self._root = Folder(spark, root)
        self._mounts = dict(mounts or {})

    def read(self, collection: Collection, before: int | None = None) -> DataFrame:
        """Read the collection's current state, or its state before batch ``before``. Empty if never written."""
        return self._merged(
            collection, [[layer] for layer in self._layers(collection, before)]
        )

    def fetch(
        self,
        collection: Collection,
        keys: DataFrame | SizedDataFrame,
        before: int | None = None,
    ) -> DataFrame:
        """Like ``read``, but return only the rows whose ``fetched_by`` value occurs in ``keys``.

        Only the matching buckets are opened, and the keys are pushed down to the scan to skip all other row groups.
        """
        keys = (
            keys
            if isinstance(keys, SizedDataFrame)
            else materialize_with_size(keys.select(collection.fetched_by).distinct())
        )
        bucket_counts = {
            layer: _bucket_count(Folder(self.spark, layer))
            for layer in self._layers(collection, before)
        }
        max_buckets, matched_buckets = max(bucket_counts.values(), default=1), []
        if max_buckets > 1:
            matched_buckets = (
                keys.rows.select(_bucket(collection, max_buckets)).distinct().collect()
            )

        def get_bucket_paths(layer: str, num_buckets: int) -> list[str]:
            if num_buckets == 1:
                return [layer]
            paths = sorted(
                {
                    f"{layer}/buckets={num_buckets}/bucket={bucket % num_buckets}"
                    for (bucket,) in matched_buckets
                }
            )
            return [path for path in paths if Folder(self.spark, path).exists()]

        return self._merged(
            collection,
            [get_bucket_paths(*entry) for entry in bucket_counts.items()],
            keys,
        )

    def read_since(self, collection: Collection, batch_id: int) -> DataFrame:
        """Read the merged changes from batch ``batch_id`` onwards."""
        _, version_dir = self._current(collection)
        return self._merged_runs(
            collection,
            version_dir,
            _split_batch_ranges(self._batches(version_dir), batch_id)[1],
        )

    def is_written(self, collection: Collection) -> bool:
        """Return whether anything has been written or appended to the collection."""
        version, version_dir = self._current(collection)
        return version > 0 or bool(self._batches(version_dir))

    def has(self, collection: Collection) -> bool:
        """Return whether the collection is mounted or written, even if it has no rows."""
        return collection in self._mounts or self.is_written(collection)

    def require(self, *collections: Collection) -> None:
        """Raise ``LookupError`` if an input is missing, so that a job cannot overwrite its results with empty ones."""
        if missing := [
            collection.name for collection in collections if not self.has(collection)
        ]:
            raise LookupError(f"the store has no {' and no '.join(missing)} yet")

    def holds(self, collection: Collection, batch_id: int) -> bool:
        """Return whether the batch has been merged into the collection."""
        _, version_dir = self._current(collection)
        return any(r.first <= batch_id <= r.last for r in self._batches(version_dir))

    def next_batch(self, collection: Collection) -> int:
        """Return the collection's next batch id."""
        _, version_dir = self._current(collection)
        return max((r.last + 1 for r in self._batches(version_dir)), default=0)

    def write(self, collection: Collection, df: DataFrame) -> None:
        """Overwrite the collection with a new version. ``df`` may be derived from the collection itself."""
        version, _ = self._current(collection)
        _save(
            collection, df, self._root / f"{collection.name}/version={version + 1}/base"
        )

    def adopt(self, *collections: Collection) -> None:
        """Copy mounted tables into the store if none is written yet and any is too large to scan on every ``fetch``."""
        if any(map(self.is_written, collections)):
            return
        if any(
            self.read(table).count() > Limits.of(self.spark).rows_per_bucket
            for table in collections
        ):
            for table in collections:
                self.write(table, self.read(table))

    def upsert(self, collection: Collection, df: DataFrame) -> DataFrame:
        """Upsert rows by key under the next batch id and return them as stored. Safe to retry."""
        batch_id = self.next_batch(collection)
        self.append(collection, batch_id, df)
        return self.read_since(collection, batch_id)

    def append(self, collection: Collection, batch_id: int, df: DataFrame) -> None:
        """Merge a batch into the collection, unless it has already been committed.

        Batch ids must be non-negative, increasing and from a single source, such as a stream. For a keyed
        collection, each batch must have one row per key.
        """
        if not self.holds(collection, batch_id):
            _, version_dir = self._current(collection)
            self._fold(collection, version_dir, batch_id)
            _save(
                collection,
                df,
                version_dir / _BatchRange(batch_id, batch_id).name,
                is_one_batch=True,
            )

    def expired(self, collection: Collection) -> list[str]:
        """List directories superseded by later writes. Only jobs that started before those writes still read them."""
        version, version_dir = self._current(collection)
        active_ranges = self._batches(version_dir)
        superseded_ranges = [
            r
            for r in _list_batch_ranges(version_dir)
            if r not in active_ranges
            and any(
                active.first <= r.first and r.last <= active.last
                for active in active_ranges
            )
        ]
        old_versions = [n for n in self._versions(collection) if n < version]
        return [
            f"{self._root.path}/{collection.name}/version={n}" for n in old_versions
        ] + [f"{version_dir.path}/{r.name}" for r in superseded_ranges]

    def progress_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. It is inside the store because their batch ids must stay in sync."""
        return f"{self._root.path}/progress/{stream_name}"

    def _versions(self, collection: Collection) -> list[int]:
        matches = (
            re.fullmatch(r"version=(\d+)", name)
            for name in (self._root / collection.name).names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def _current(self, collection: Collection) -> tuple[int, Folder]:
        """Return the latest committed version and its directory. Version 0 has no base of its own."""
        names = [name for name in (collection.name, collection.completed_by) if name]

        def is_complete(version: int) -> bool:
            return all(
                (self._root / f"{name}/version={version}/base").is_complete()
                for name in names
            )

        version = next(filter(is_complete, reversed(self._versions(collection))), 0)
        return version, self._root / f"{collection.name}/version={version}"

    @staticmethod
    def _batches(version_dir: Folder) -> list[_BatchRange]:
        """Return the widest committed ranges that cover every stored batch exactly once, oldest first."""
        active_ranges: list[_BatchRange] = []
        for r in _list_batch_ranges(version_dir):
            if (not active_ranges or r.first > active_ranges[-1].last) and (
                version_dir / r.name
            ).is_complete():
                active_ranges.append(r)
        return active_ranges

    def _fold(self, collection: Collection, version_dir: Folder, batch_id: int) -> None:
        """Compact each group of batches that ends before ``batch_id`` into a single directory."""

        def get_compaction_group(batch_range: _BatchRange) -> tuple[int, int]:
            tier_size = 1
            while batch_range.last // (tier_size * _COMPACTION_FACTOR) < batch_id // (
                tier_size * _COMPACTION_FACTOR
            ):
                tier_size *= _COMPACTION_FACTOR
            return tier_size, batch_range.last // tier_size

        for _, group in groupby(self._batches(version_dir), get_compaction_group):
            ranges = list(group)
            if len(ranges) > 1:
                target_dir = (
                    version_dir / _BatchRange(ranges[0].first, ranges[-1].last).name
                )
                _save(
                    collection,
                    self._merged_runs(collection, version_dir, ranges).hint(
                        "rebalance"
                    ),
                    target_dir,
                )

    def _layers(self, collection: Collection, before: int | None) -> list[str]:
        """Return the base and batch paths that make up the collection, oldest first."""
        version, version_dir = self._current(collection)
        ranges = (
            self._batches(version_dir)
            if before is None
            else _split_batch_ranges(self._batches(version_dir), before)[0]
        )
        base_path = (
            (version_dir / "base").path if version else self._mounts.get(collection)
        )
        return ([base_path] if base_path else []) + [
            f"{version_dir.path}/{r.name}" for r in ranges
        ]

    def _merged_runs(
        self, collection: Collection, version_dir: Folder, ranges: list[_BatchRange]
    ) -> DataFrame:
        return self._merged(
            collection, [[f"{version_dir.path}/{r.name}"] for r in ranges]
        )

    def _merged(
        self,
        collection: Collection,
        layers: list[list[str]],
        keys: SizedDataFrame | None = None,
    ) -> DataFrame:
        """Read the layers, each a list of paths, and combine them using the collection's merge strategy."""
        layers = list(filter(None, layers))
        if not layers:
            return self.spark.createDataFrame([], collection.schema).limit(0)
        if collection.merge is MergeStrategy.APPEND:
            layers = [list(chain.from_iterable(layers))]
        elif not collection.key:
            layers = layers[-1:]
        reader = self.spark.read.schema(collection.schema).option(
            "recursiveFileLookup", bool(collection.fetched_by)
        )
        df = union_by_name(
            reader.parquet(*paths).withColumn("_layer", F.lit(index))
            for index, paths in enumerate(layers)
        )
        columns = df.columns[:-1]
        if keys:
            df = filter_by_keys(df, keys, collection.fetched_by)
        if len(layers) > 1 and collection.merge is MergeStrategy.SUM:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in columns
                if name not in collection.key
            ]
            df = df.groupBy(*collection.key).agg(*sum_exprs)
        elif len(layers) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*collection.key).orderBy(F.desc("_layer"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.select(*columns)


def _list_batch_ranges(version_dir: Folder) -> list[_BatchRange]:
    matches = (
        re.fullmatch(r"batches=(\d+)-(\d+)", name) for name in version_dir.names()
    )
    ranges = (_BatchRange(int(match[1]), int(match[2])) for match in matches if match)
    return sorted(ranges, key=lambda r: (r.first, -r.last))


def _split_batch_ranges(
    ranges: list[_BatchRange], batch_id: int
) -> tuple[list[_BatchRange], list[_BatchRange]]:
    if any(r.first < batch_id <= r.last for r in ranges):
        raise ValueError(f"batch {batch_id} has been folded together with earlier ones")
    return [r for r in ranges if r.last < batch_id], [
        r for r in ranges if r.first >= batch_id
    ]


def _bucket(collection: Collection, num_buckets: int) -> Column:
    return F.pmod(
        F.xxhash64(F.col(collection.fetched_by).cast("bigint")), F.lit(num_buckets)
    )


def _bucket_count(layer_dir: Folder) -> int:
    matches = (re.fullmatch(r"buckets=(\d+)", name) for name in layer_dir.names())
    return next((int(match[1]) for match in matches if match), 1)


def _save(
    collection: Collection,
    df: DataFrame,
    target_dir: Folder,
    is_one_batch: bool = False,
) -> None:
    df = df.to(StructType.fromDDL(collection.schema))
    partition_cols = list(filter(None, [collection.partition_by]))
    if collection.fetched_by and not is_one_batch:
        sized_df = materialize_with_size(df)
        min_buckets = num_partitions_for(
            sized_df.row_count, Limits.of(df.sparkSession).rows_per_bucket
        )
        # Round up to a power of two, so that a key's bucket in a layer with fewer buckets can be derived by modulo.
        df = sized_df.rows
        num_buckets = 1 << (min_buckets - 1).bit_length()
        if num_buckets > 1:
            bucket_cols = {
                "buckets": F.lit(num_buckets),
                "bucket": _bucket(collection, num_buckets),
            }
            df = df.withColumns(bucket_cols)
            partition_cols = list(bucket_cols)
    if partition_cols:
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        df = df.hint("rebalance", *partition_cols)
    if sort_col := collection.fetched_by or collection.sort_by:
        df = df.sortWithinPartitions(*partition_cols, sort_col)
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if collection.fetched_by:
        writer = writer.options(
            **data_skipping_options(df.sparkSession, collection.fetched_by)
        )
    if collection.has_full_lists:
        writer = writer.options(**list_storage_options(df.sparkSession))
    writer.option("partitionOverwriteMode", "static").parquet(
        target_dir.path, partitionBy=partition_cols or None
    )
