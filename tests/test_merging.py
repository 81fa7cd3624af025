"""Per-shard lists are merged into one ranked list per id without shuffling individual entries."""

import re

import numpy as np
import pyarrow as pa
import pytest

from aislewise.kernels.merging import merge_lists
from aislewise.operators.lists import explode_lists


@pytest.mark.parametrize("limit", [None, 20])
@pytest.mark.parametrize("rows_per_batch", [1, 4, 100])
def test_merge_lists_sorts_and_paginates_across_batch_boundaries(limit, rows_per_batch):
    scores = np.random.default_rng(0).integers(1, 50, (5, 9_000)) / 8
    rows = [
        {
            "id": query_id,
            "product_id": np.arange(shard, 9_000, 3),
            "score": scores[query_id, shard::3],
        }
        for query_id in range(5)
        for shard in range(3)
    ]
    pages = pa.Table.from_batches(
        merge_lists(limit, 4_000, pa.Table.from_pylist(rows).to_batches(rows_per_batch))
    )
    actual = [
        (row["id"], row["first_pos"], [entry["product_id"] for entry in row["recs"]])
        for row in pages.to_pylist()
    ]
    rankings = np.argsort(-scores, kind="stable")[:, :limit].tolist()
    offsets = range(0, len(rankings[0]), 4_000)
    assert actual == [
        (query_id, offset + 1, rankings[query_id][offset : offset + 4_000])
        for query_id in range(5)
        for offset in offsets
    ]
