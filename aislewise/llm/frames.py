"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aislewise.functions.reuse import evaluate_once
from aislewise.llm.kernels.arrays import iter_text_slices
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import SizedDataFrame, materialize_with_size

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size together with the kernel classes it uses, which executors may not have."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_kernel_columns(
    df: DataFrame,
    schema: str,
    kernel: Callable[..., Mapping[str, Any]],
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns of ``schema`` using an Arrow UDF, replacing any existing columns with the same names.

    ``kernel`` takes Arrow arrays of the ``inputs`` and returns the new columns by name. It is called on slices sized by
    the first input, which must be text. Other columns never leave the JVM, and a downstream filter does not cause the
    kernel to run twice.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_text_slices(columns[0]):
            values = kernel(*(column[row_slice] for column in columns))
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in arrow_type],
                    type=arrow_type,
                )
            )
        return pa.concat_arrays(chunks)

    _limit_arrow_batch_size(df.sparkSession)
    result_col = unique_column_name(df, "annotation")
    annotated = df.select(
        "*", evaluate_once(F.arrow_udf(run, spark_type)(*inputs)).alias(result_col)
    )
    return annotated.withColumns(
        {name: F.col(result_col)[name] for name in spark_type.names}
    ).drop(result_col)


def map_texts(
    df: DataFrame, kernel: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition with ``mapInArrow``, limiting the input batch size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Mapping[str, Column],
    salt: Column | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup``, returning a ``row`` struct plus the lookup columns (null if unmatched).

    ``keys`` maps the lookup's join keys to expressions over ``df``. Nesting the input columns in ``row`` avoids name
    collisions. If the keys may be skewed, pass a ``salt`` expression that distinguishes rows with the same key.
    """
    salts = {} if salt is None else {"salt": salt}
    packed = df.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in {**keys, **salts}.items()),
    )
    joined = lookup_join(
        packed,
        materialize_with_size(lookup),
        list(keys),
        "left",
        salt_by="salt" if salts else None,
        is_even=not salts,
    )
    return joined.drop(*keys, *salts)


def document_join_keys() -> dict[str, Column]:
    """Return non-null hashed join keys that identify rows with the same ``doc_id`` and ``text``."""
    return {"id_key": F.xxhash64("doc_id"), "text_key": F.xxhash64("text")}


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``document_join_keys`` and the given columns."""
    return docs.select(
        *(key.alias(name) for name, key in document_join_keys().items()), *columns
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit, as each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)
