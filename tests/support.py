"""Test helpers for running DuckDB queries, running Spark jobs concurrently, and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from copy import copy
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislewise.limits import SETTING_PREFIX
from aislewise.sources.collections import Collection
from aislewise.sources.store import Store

TABLES = (
    "ratings",
    "rating_lines",
    "rating_messages",
    "products",
    "product_lines",
    "similarity_lists",
    "user_lists",
    "user_list_updates",
    "user_factors",
    "product_factors",
)
CORPUS_TABLES = ("documents", "pages")
RATINGS_SCHEMA = "user_id bigint, product_id bigint, score double, rated_at bigint"


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    """Return a new session with overridden size limits, so small datasets are partitioned like large ones."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(SETTING_PREFIX + name, value)
    return session


def fail_before_append(store: Store, failing_collection: Collection) -> Store:
    """Return a copy of the store that raises ``InterruptedError`` before appending to ``failing_collection``."""

    def append(collection: Collection, batch_id: int, df: DataFrame) -> None:
        if collection is failing_collection:
            raise InterruptedError(f"stopped before {collection.name}")
        store.append(collection, batch_id, df)

    failing_store = copy(store)
    failing_store.append = append
    return failing_store


def get_reference_sql(plan: Callable) -> str | None:
    """Return the reference SQL that defines a plan's expected result, or None if there is none."""
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""}) as conn:
        for table in (
            *TABLES,
            *(
                name
                for name in CORPUS_TABLES
                if Path(data_dir, f"{name}.parquet").exists()
            ),
        ):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


@contextmanager
def side_by_side(work: Mapping[Hashable, Callable]) -> Iterator[dict[Hashable, Future]]:
    """Run tasks in a thread pool and yield their futures. Small jobs are limited by query planning, not by cores."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(task) for key, task in work.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def make_plan_runner(
    plan: Callable[..., DataFrame], *args: object
) -> Callable[[], pa.Table]:
    """Return a callable that runs the plan and collects the result as an Arrow table."""
    return lambda: plan(*args).toArrow()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by every column with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows read by its file scans. The plan must not contain a shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance to allow for summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-12, err_msg=name
            )
        else:
            # Compare reprs so that NaNs nested in lists are treated as equal.
            actual_values, expected_values = (
                list(map(repr, table[name].to_pylist())) for table in (actual, expected)
            )
            assert actual_values == expected_values, f"values differ in {name}"


def assert_ranked(
    entries: pa.Table, group_col: str, item_col: str, limit: int | None = 20
) -> None:
    """Assert that each group's items are unique and ranked from 1 by descending score, then ascending id."""
    pdf = entries.to_pandas().assign(rounded=lambda frame: -frame["score"].round(9))
    pdf = pdf.sort_values([group_col, "rounded", item_col])
    assert not pdf.duplicated([group_col, item_col]).any()
    assert (pdf["pos"] == pdf.groupby(group_col).cumcount() + 1).all()
    assert limit is None or (pdf["pos"] <= limit).all()
