"""Test that a sparse search task holds one shard and a small query slice in memory, regardless of query count."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from aislewise.kernels.selection import SelectionCriteria
from aislewise.kernels.sparse import Shard, pack_for_shards
from aislewise.operators.lists import explode_lists
from aislewise.operators.search import sparse
from aislewise.sources.scratch import materialize_with_size
from tests.support import assert_same_rows, with_limits


def find_sparse_matches(session):
    postings = materialize_with_size(
        session.range(3_000).selectExpr(
            "id % 1009 AS id", "id % 211 AS key", "1D + id % 7 AS weight"
        )
    )
    excluded_df = session.range(1_009).selectExpr(
        "id", "(id + 211) % 1009 AS product_id"
    )
    return explode_lists(
        sparse.search_sparse(
            postings, postings, SelectionCriteria(5, count_shared=True), excluded_df
        )
    ).toArrow()


@pytest.mark.parametrize("products_per_shard", [400, 2_000])
def test_shard_processes_queries_in_bounded_slices(
    spark, monkeypatch, products_per_shard
):
    def make_size_checked_shard(selection, corpus):
        shard = Shard(selection, corpus)

        def score_slice(queries, excluded):
            assert (
                len(
                    pc.list_flatten(queries["ids"])
                    if "ids" in queries.column_names
                    else queries
                )
                < 300
            )
            return shard(queries, excluded)

        return score_slice

    expected = find_sparse_matches(spark)
    monkeypatch.setattr(sparse, "Shard", make_size_checked_shard)
    assert_same_rows(
        find_sparse_matches(
            with_limits(spark, rowsPerTile=3_000, productsPerShard=products_per_shard)
        ),
        expected,
    )


def test_postings_are_packed_only_for_shards_containing_their_key():
    queries = pa.table(
        {"id": [2, 1, 3, 1], "key": ["a", "b", "a", "c"], "part": [0, 0, 1, 0]}
    )
    key_shards = pa.table({"key": ["a", "a", "b", "b"], "shard": [0, 0, 0, 1]})
    packed = [
        tuple(row.values())
        for batch in pack_for_shards(queries, key_shards)
        for row in batch.to_pylist()
    ]
    assert packed == [
        (0, 0, [1, 2], ["b", "a"]),
        (0, 1, [3], ["a"]),
        (1, 0, [1], ["b"]),
    ]
    assert not any(map(len, pack_for_shards(queries[3:], key_shards)))
