"""Test the store's guarantees: atomic writes, idempotent batch appends and lossless compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from aislewise.sources import collections as c
from aislewise.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize_with_size,
    scratch_path,
)
from aislewise.sources.store import Store
from aislewise.sources.tables import open_store, read_lines, read_table, write_lines
from tests.support import count_scanned_rows, to_sorted_tuples, with_limits

APPEND_COLLECTION = c.Collection("log", "id bigint, amount bigint")
REPLACE_COLLECTION = c.Collection(
    "latest", APPEND_COLLECTION.schema, c.MergeStrategy.REPLACE, key=("id",)
)
SUM_COLLECTION = c.Collection(
    "totals", APPEND_COLLECTION.schema, c.MergeStrategy.SUM, key=("id",)
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS t(id, amount)"
    )


def test_unwritten_collection_is_empty(store):
    assert store.read(APPEND_COLLECTION).columns == ["id", "amount"]
    assert store.read(APPEND_COLLECTION).isEmpty() and not store.is_written(
        APPEND_COLLECTION
    )


def test_write_overwrites_collection_and_preserves_reader_snapshots(store, rows):
    store.write(APPEND_COLLECTION, rows((1, 1)))
    store.append(APPEND_COLLECTION, 0, rows((2, 2)))
    snapshot_df = store.read(APPEND_COLLECTION)
    store.write(
        APPEND_COLLECTION, snapshot_df.selectExpr("id", "10 * amount AS amount")
    )
    assert to_sorted_tuples(store.read(APPEND_COLLECTION)) == [(1, 10), (2, 20)]
    assert to_sorted_tuples(snapshot_df) == [(1, 1), (2, 2)]
    assert [Path(path).name for path in store.expired(APPEND_COLLECTION)] == [
        "version=1"
    ]


def test_failed_write_leaves_collection_unchanged(store, rows, spark):
    store.write(APPEND_COLLECTION, rows((1, 1)))
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "id", "if(id < 3, id, raise_error('lost')) AS amount"
    )
    for write in (
        lambda: store.write(APPEND_COLLECTION, failing_df),
        lambda: store.append(APPEND_COLLECTION, 0, failing_df),
    ):
        with pytest.raises(PySparkException, match="lost"):
            write()
        assert to_sorted_tuples(store.read(APPEND_COLLECTION)) == [(1, 1)]
    store.append(APPEND_COLLECTION, 0, rows((2, 2)))
    assert to_sorted_tuples(store.read(APPEND_COLLECTION)) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    ("collection", "expected"),
    [
        (APPEND_COLLECTION, [(1, 1), (1, 5), (2, 2), (3, 3)]),
        (REPLACE_COLLECTION, [(1, 5), (2, 2), (3, 3)]),
        (SUM_COLLECTION, [(1, 6), (2, 2), (3, 3)]),
    ],
)
def test_batch_append_is_idempotent(store, rows, collection, expected):
    store.write(collection, rows((1, 1), (2, 2)))
    for _ in range(2):
        store.append(collection, 4, rows((1, 5), (3, 3)))
    assert to_sorted_tuples(store.read(collection)) == expected
    assert to_sorted_tuples(store.read(collection, before=4)) == [(1, 1), (2, 2)]
    assert to_sorted_tuples(store.read_since(collection, 4)) == [(1, 5), (3, 3)]
    assert store.next_batch(collection) == 5


@pytest.mark.parametrize(
    ("collection", "expected"),
    [
        (APPEND_COLLECTION, [0, 1, 15, 16, 17, 40, 256]),
        (REPLACE_COLLECTION, [256]),
        (SUM_COLLECTION, [345]),
    ],
)
def test_compacting_old_batches_preserves_rows(store, rows, collection, expected):
    for batch_id in (0, 1, 15, 16, 17, 40, 256):
        store.append(collection, batch_id, rows((1, batch_id)))
    assert [
        amount for _, amount in to_sorted_tuples(store.read(collection))
    ] == expected
    active_dirs = {
        Path(file).parent.name for file in store.read(collection).inputFiles()
    }
    assert active_dirs == {"batches=0-40", "batches=256-256"}
    assert not active_dirs & {Path(path).name for path in store.expired(collection)}


@pytest.mark.parametrize("merge", c.MergeStrategy)
def test_fetch_matches_filtered_read(spark, tmp_path, merge):
    session = with_limits(spark, rowsPerBucket=10)
    store = Store(session, str(tmp_path))
    collection = c.Collection(
        "keyed", APPEND_COLLECTION.schema, merge, ("id",), fetched_by="id"
    )
    store.write(collection, session.range(70).selectExpr("id", "-1L AS amount"))
    for batch_id in (0, 1, 16):
        store.append(
            collection,
            batch_id,
            session.range(batch_id, 90, 7).selectExpr("id", f"{batch_id}L AS amount"),
        )
    for condition in ("id % 5 = 1", "id = 1", "false"):
        fetched_df = store.fetch(collection, session.range(-9, 99).filter(condition))
        assert to_sorted_tuples(fetched_df) == to_sorted_tuples(
            store.read(collection).filter(condition)
        )
    assert (
        len(
            {
                Path(file).parent
                for file in store.fetch(collection, session.range(1, 2)).inputFiles()
            }
        )
        == 3
    )


def test_rows_scanned_by_fetch_do_not_grow_with_store_size(spark, tmp_path):
    session = with_limits(spark, rowsPerBucket=25_600)
    store = Store(session, str(tmp_path))
    users_df = session.range(0, 36_000, 30).toDF("user_id")
    scanned_row_counts = []
    for size in (200_000, 2_000_000):
        store.write(
            c.RATINGS,
            session.range(size).selectExpr("id div 5 AS user_id", "id AS product_id"),
        )
        assert store.fetch(c.RATINGS, users_df).count() == 1_200 * 5
        scanned_row_counts.append(count_scanned_rows(store.fetch(c.RATINGS, users_df)))
    # Each user's ratings are stored in a single row group of 100 rows.
    assert max(scanned_row_counts) <= 1.1 * 1_200 * 100


def test_large_mounted_table_is_imported_only_once(cramped, odd_shop):
    store = open_store(cramped, odd_shop)
    for _ in range(2):
        store.adopt(c.RATINGS)
    assert all(
        "version=1/base/buckets=" in file for file in store.read(c.RATINGS).inputFiles()
    )
    assert (
        store.read(c.RATINGS).count()
        == read_table(cramped, odd_shop, c.RATINGS).count()
    )


def test_mounted_table_is_read_only(spark, odd_shop):
    source_count = read_table(spark, odd_shop, c.RATINGS).count()
    store = open_store(spark, odd_shop)
    store.append(c.RATINGS, 0, store.read(c.RATINGS).limit(3))
    assert store.read(c.RATINGS).count() == source_count + 3
    store.write(c.RATINGS, store.read(c.RATINGS).limit(1))
    assert store.read(c.RATINGS).count() == 1
    assert read_table(spark, odd_shop, c.RATINGS).count() == source_count


def test_text_round_trip_preserves_lines(spark, tmp_path):
    lines = [("\ufeff1,2,3,4",), ("",), (' "a", \\ 茶\t',), ("",)]
    write_lines(
        spark.createDataFrame(lines, "line_text string").coalesce(1),
        str(tmp_path / "lines"),
    )
    assert to_sorted_tuples(
        read_lines(spark, str(tmp_path / "lines")), "line_text"
    ) == sorted(lines)


def test_size_estimate_includes_array_and_string_contents(spark):
    materialized = materialize_with_size(
        spark.range(10).selectExpr(
            "sequence(1L, 100L) AS numbers", "repeat('x', 200) AS text"
        )
    )
    assert materialized.row_count == 10 and 10_000 <= materialized.byte_count <= 11_000
    assert materialize_with_size(materialized.rows.filter("false")).byte_count == 0


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_SETTING) in scratch_path(spark, "probe")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        scratch_path(cluster_session, "probe")
