"""Test lossless compression of postings that are replicated to many shards."""

import numpy as np
import pyarrow as pa
import pytest
from aislewise.kernels.sparse import compress_for_shards, mark_homes
from aislewise.operators.lists import explode_lists
from aislewise.operators.search.sparse import search_sparse


def test_replicated_postings_compress_to_under_three_bytes_each():
    rng = np.random.default_rng(0)
    user_ids = 2**40 + np.arange(5_000) * 13
    ids = np.sort(rng.integers(100, size=20_000))
    queries = pa.table(
        {
            "id": ids,
            "key": rng.choice(user_ids, len(ids)),
            "weight": (ids + 1) ** -0.5,
            "part": ids % 2,
        }
    )
    key_shards = pa.table(
        {"key": np.repeat(user_ids, 10), "shard": np.tile(np.arange(10), len(user_ids))}
    )
    compressed = pa.Table.from_batches(
        compress_for_shards(8_000, mark_homes(queries, key_shards, 17))
    )
    assert set(compressed["shard"].to_pylist()) == set(range(10))
    assert compressed.nbytes < 3 * 10 * len(queries)
