"""Results that hold nearly every pair of products put as little as possible on disk."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from aislewise.kernels import dense
from aislewise.kernels.selection import SelectionCriteria
from aislewise.operators.lists import explode_lists
from tests.support import assert_same_rows
from tests.test_search import as_vectors, brute_force_search, sample_pairs


def make_product_vectors(session, count):
    vectors = np.random.default_rng(0).normal(0.5, size=(count, 4))
    return session.createDataFrame(as_vectors(vectors)).withColumnRenamed(
        "id", "product_id"
    )


def assert_paged_matches_unpaged(paged, whole, page_length):
    assert paged.selectExpr("max(size(recs))").first()[0] == page_length
    assert_same_rows(
        explode_lists(paged, "similar_id"), explode_lists(whole, "similar_id")
    )


@pytest.mark.parametrize("page_length", [1, 7, 500])
def test_a_wide_shard_gives_full_lists_in_pages(monkeypatch, page_length):
    monkeypatch.setattr(dense, "_PASS_CELLS", 700)
    monkeypatch.setattr(dense, "_SLICE_CELLS", 300)
    random = np.random.default_rng(0)
    queries, corpus = (random.integers(-2, 3, (size, 3)) / 2 for size in (60, 100))
    pairs, excluded = sample_pairs(random, queries, corpus)
    selection = SelectionCriteria(above=0.5, skip_own_id=True, page_length=page_length)
    shard = dense.WideShard(selection, as_vectors(corpus))
    pages = pa.Table.from_batches(shard(as_vectors(queries), excluded)).to_pylist()
    found = [
        (page["id"], place, entry["product_id"])
        for page in pages
        for place, entry in enumerate(page["recs"], page["first_pos"])
    ]
    assert found == brute_force_search(queries, corpus, selection, pairs)
    assert all(
        0 < len(page["recs"]) <= page_length
        and (page["first_pos"] - 1) % page_length == 0
        for page in pages
    )
