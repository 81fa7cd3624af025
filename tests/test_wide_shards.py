"""Test that dense top-k search shuffles few partial result lists and matches the single-tile result."""

import numpy as np
import pyarrow as pa
import pytest

from aislewise.kernels import dense as kernels
from aislewise.kernels.arrays import to_vectors
from aislewise.kernels.selection import SelectionCriteria
from aislewise.operators.lists import explode_lists
from aislewise.operators.search import dense
from tests.support import assert_same_rows, with_limits

SELECTIONS = [
    SelectionCriteria(5),
    SelectionCriteria(40, above=3.0, skip_own_id=True),
    SelectionCriteria(3, above=-np.inf, greater_ids_only=True),
    SelectionCriteria(500),
    SelectionCriteria(2, above=100.0),
]


def vectors(session, count):
    return session.range(count).selectExpr(
        "id", "transform(sequence(1, 4), n -> double(hash(id, n) % 4)) AS features"
    )


@pytest.mark.parametrize("selection", SELECTIONS)
def test_column_block_scoring_matches_full_row_scoring_with_ties(
    selection, monkeypatch
):
    monkeypatch.setattr(kernels, "_STRIP_COLUMNS", 23)
    rng = np.random.default_rng(1)
    features = rng.integers(-2, 3, (300, 3)) + rng.uniform(0, 1e-12, (300, 3))
    unchunked_corpus = pa.table(
        {"id": rng.permutation(300), "features": to_vectors(features)}
    )
    corpus = pa.Table.from_batches(unchunked_corpus.to_batches(70))
    excluded = pa.table(
        {"id": rng.integers(0, 300, 9_000), "product_id": rng.integers(0, 320, 9_000)}
    )

    def flatten_recs(batches):
        rows = pa.Table.from_batches(batches).to_pylist()
        return [
            (row["id"], rec["product_id"], round(rec["score"], 9))
            for row in rows
            for rec in row["recs"]
        ]

    expected = flatten_recs(
        kernels.dense_tile(selection, corpus[:150], corpus, excluded)
    )
    assert (
        flatten_recs(kernels.WideShard(selection, corpus)(corpus[:150], excluded))
        == expected
    )


@pytest.mark.parametrize(("rows_per_tile", "merged_shards"), [(4_000, []), (250, [2])])
def test_merges_results_from_fewest_shards_that_fit_in_memory(
    spark, monkeypatch, rows_per_tile, merged_shards
):
    original_merge = dense.merged_tile_lists
    shard_counts = []
    monkeypatch.setattr(
        dense,
        "merged_tile_lists",
        lambda *args: shard_counts.append(args[-1]) or original_merge(*args),
    )

    def run_search(session):
        queries_df = vectors(session, 100 * spark.sparkContext.defaultParallelism)
        excluded_df = session.range(5_000).selectExpr(
            "id % 97 AS id", "id % 400 AS product_id"
        )
        return explode_lists(
            dense.search_dense(
                queries_df,
                vectors(session, 400),
                SelectionCriteria(10, skip_own_id=True),
                excluded_df,
            )
        )

    assert_same_rows(
        run_search(with_limits(spark, productsPerShard=16, rowsPerTile=rows_per_tile)),
        run_search(spark),
    )
    assert shard_counts == merged_shards
