"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from aislewise.sources.files import Folder, data_skipping_options

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_WORD_BYTES = 8

_run_folders: dict[str, str] = {}
_scoped_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "interim_checkpoints", default=None
)


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with upper bounds on its row count and in-memory size in bytes."""

    rows: DataFrame
    row_count: int
    byte_count: int

    def bounding(self, df: DataFrame) -> SizedDataFrame:
        """Reuse these bounds for a DataFrame that fits within them, such as a filter, projection or aggregate."""
        return replace(self, rows=df)


class CheckpointScope:
    """Tracks the checkpoints created in its ``with`` block. They persist until explicitly removed."""

    def __init__(self) -> None:
        self._made: list[str] = []

    def __enter__(self) -> CheckpointScope:
        self._outer = _scoped_checkpoints.set(self._made)
        return self

    def __exit__(self, *_: object) -> None:
        _scoped_checkpoints.reset(self._outer)

    def __len__(self) -> int:
        return len(self._made)

    def remove(self, spark: SparkSession) -> None:
        """Delete the tracked checkpoints. DataFrames that depend on them must not be read afterwards."""
        sc = spark.sparkContext
        while self._made:
            checkpoint_path = sc._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            checkpoint_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once with a reliable checkpoint, for reuse or to truncate its lineage.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them until the next garbage collection.
    """
    _get_checkpoint_dir(df.sparkSession)
    source_df = df.select("*")
    checkpointed_df = source_df.checkpoint()
    source_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    if (tracked_paths := _scoped_checkpoints.get()) is not None:
        tracked_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def materialize_with_cleanup(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize ``compute(*args)``, then delete the intermediate checkpoints that the call created.

    Other DataFrames built by the call must not be read afterwards.
    """
    with CheckpointScope() as scope:
        df = compute(*args)
    checkpointed_df = materialize(df)
    scope.remove(checkpointed_df.sparkSession)
    return checkpointed_df


@contextmanager
def leaving_no_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints once it succeeds. Intended for work that writes its results to a store."""
    with CheckpointScope() as scope:
        yield
    scope.remove(spark)


def materialize_with_size(df: DataFrame | SizedDataFrame) -> SizedDataFrame:
    """Materialize ``df`` and measure its size in the same pass. A ``SizedDataFrame`` is returned unchanged."""
    if isinstance(df, SizedDataFrame):
        return df
    observation = Observation()
    row_bytes = " + ".join([f"{_WORD_BYTES}L", *map(_field_bytes, df.schema)])
    checkpointed_df = materialize(
        df.observe(
            observation,
            F.expr("count(*) AS row_count"),
            F.expr(f"sum({row_bytes}) AS byte_count"),
        )
    )
    metrics = observation.get
    return SizedDataFrame(
        checkpointed_df, metrics["row_count"], metrics["byte_count"] or 0
    )


def write_scratch_table(df: DataFrame, sort_by: str | None = None) -> DataFrame:
    """Write ``df`` to a Parquet table in scratch space and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and data skipping on ``sort_by``.
    """
    path = scratch_path(df.sparkSession, "table")
    if sort_by:
        df.sortWithinPartitions(sort_by).write.options(
            **data_skipping_options(df.sparkSession, sort_by)
        ).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's temporary directory, which is deleted on exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        _run_folders[checkpoint_dir] = _create_temp_folder(spark, checkpoint_dir)
    return f"{_run_folders[checkpoint_dir]}/{prefix}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
        )
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = Folder(spark, parent) / f"aislewise-{uuid4().hex}"
    folder.create_until_exit()
    return folder.path


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"{_WORD_BYTES} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        words_per_element = (
            len(element_type) + 2 if isinstance(element_type, StructType) else 1
        )
        return f"{2 * _WORD_BYTES} + {words_per_element * _WORD_BYTES}L * coalesce(array_size(`{field.name}`), 0)"
    return str(_WORD_BYTES)
