"""Test that the query postings for a hot key never have to fit in a single task's memory."""

from aislewise.kernels.selection import SelectionCriteria
from aislewise.operators.lists import explode_lists
from aislewise.operators.search import sparse
from aislewise.sources.scratch import materialize_with_size
from tests.support import assert_same_rows, with_limits


def test_hot_key_postings_are_packed_in_bounded_batches(spark, monkeypatch):
    original_pack = sparse.pack_for_shards

    def pack_with_size_limit(queries, key_shards):
        if len(queries) > 100:
            raise MemoryError(f"{len(queries)} postings at once")
        return original_pack(queries, key_shards)

    def run_search(session):
        queries_df = session.range(950).selectExpr(
            "id", "explode(array(0, id % 30 + 1)) AS key", "id % 5 + 1D AS weight"
        )
        corpus_df = session.range(60).selectExpr(
            "id", "explode(array(0, id % 30 + 1)) AS key", "id % 7 + 1D AS weight"
        )
        return explode_lists(
            sparse.search_sparse(
                materialize_with_size(queries_df),
                materialize_with_size(corpus_df),
                SelectionCriteria(3, count_shared=True),
            )
        )

    monkeypatch.setattr(sparse, "pack_for_shards", pack_with_size_limit)
    assert_same_rows(
        run_search(with_limits(spark, rowsPerTile=800, productsPerShard=32)),
        run_search(spark),
    )
