"""Test the tile kernels and search operators against a brute-force Python implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.kernels.dense import dense_tile, similarity_join
from aislewise.kernels.selection import SelectionCriteria
from aislewise.kernels.sparse import pack_by_key, score_sparse_tile
from aislewise.operators.lists import explode_lists
from aislewise.operators.search import dense
from aislewise.operators.search.dense import search_dense
from aislewise.operators.search.sparse import search_sparse
from aislewise.operators.search.tiles import map_tiles
from aislewise.sources.scratch import materialize_with_size
from tests.support import to_sorted_tuples

SELECTIONS = st.builds(
    SelectionCriteria,
    limit=st.sampled_from([None, 1, 3, 20]),
    above=st.sampled_from([0.0, 0.5, 2.0]),
    skip_own_id=st.booleans(),
    greater_ids_only=st.booleans(),
)
SEEDS = st.integers(0, 2**32)
SIZES = st.integers(1, 200)
DETERMINISTIC_SETTINGS = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def brute_force_search(queries, corpus, selection, excluded=frozenset()):
    """Score every pair and return the selected (query_id, rank, product_id) tuples, using row indices as IDs."""
    results = []
    for query_id, scores in enumerate((queries @ corpus.T).tolist()):
        excluded_ids = {
            product_id
            for excluded_query_id, product_id in excluded
            if excluded_query_id == query_id
        }
        excluded_ids.update(
            [query_id] if selection.skip_own_id else [],
            range(query_id + 1) if selection.greater_ids_only else [],
        )
        matches = [
            product_id
            for product_id, score in enumerate(scores)
            if score > selection.above and product_id not in excluded_ids
        ]
        matches.sort(key=lambda product_id: -round(scores[product_id], 9))
        results += [
            (query_id, rank, product_id)
            for rank, product_id in enumerate(matches[: selection.limit], start=1)
        ]
    return results


def flatten_batches(batches):
    rec_lists = [
        (row["id"], row["recs"]) for batch in batches for row in batch.to_pylist()
    ]
    return [
        (query_id, rank, rec["product_id"])
        for query_id, recs in rec_lists
        for rank, rec in enumerate(recs, start=1)
    ]


def as_vectors(matrix):
    return pa.table({"id": np.arange(len(matrix)), "features": matrix.tolist()})


def as_postings(matrix):
    ids, keys = np.nonzero(matrix)
    return pa.table({"id": ids, "key": keys, "weight": matrix[ids, keys]})


def sample_pairs(rng, queries, corpus):
    pairs = sorted(
        {
            (int(rng.integers(len(queries))), int(rng.integers(len(corpus))))
            for _ in range(150)
        }
    )
    return pairs, pa.table(list(zip(*pairs, strict=True)), ["id", "product_id"])


@DETERMINISTIC_SETTINGS
@given(SEEDS, SIZES, SIZES, SELECTIONS, st.sampled_from([0.5, 2.0**30]))
def test_dense_tile(seed, num_queries, corpus_size, selection, scale):
    rng = np.random.default_rng(seed)
    queries, corpus = (
        rng.integers(-2, 3, (size, 4)) * scale for size in (num_queries, corpus_size)
    )
    excluded_pairs, excluded = sample_pairs(rng, queries, corpus)
    actual = dense_tile(selection, as_vectors(queries), as_vectors(corpus), excluded)
    assert flatten_batches(actual) == brute_force_search(
        queries, corpus, selection, excluded_pairs
    )


@DETERMINISTIC_SETTINGS
@given(SEEDS, SIZES, SIZES, SELECTIONS, st.sampled_from([0.0, 0.9]))
def test_sparse_tile(seed, num_queries, corpus_size, selection, hot_key_prob):
    rng = np.random.default_rng(seed)
    key_probs = np.array([hot_key_prob, hot_key_prob / 4, *[0.005] * 300])
    queries, corpus = (
        rng.binomial(2, key_probs, (size, len(key_probs))) / 2
        for size in (num_queries, corpus_size)
    )
    queries[0, 0] = corpus[0, 0] = 1
    excluded_pairs, excluded = sample_pairs(rng, queries, corpus)
    postings = as_postings(corpus)
    packed = pack_by_key(postings.append_column("shard", pa.repeat(0, len(postings))))
    actual = score_sparse_tile(selection, as_postings(queries), packed, excluded)
    assert flatten_batches(actual) == brute_force_search(
        queries, corpus, selection, excluded_pairs
    )


@DETERMINISTIC_SETTINGS
@given(SEEDS, st.integers(1, 600), SIZES, st.integers(1, 40))
def test_similarity_join(seed, left_size, right_size, num_keys):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-2, 3, (size, 3)) / 2 for size in (left_size, right_size)
    )
    left_keys = rng.integers(num_keys, size=left_size)
    right_keys = rng.integers(num_keys, size=right_size)
    left_table = as_vectors(left).append_column("key", [left_keys])
    right_table = (
        as_vectors(right)
        .append_column("key", [right_keys])
        .rename_columns({"id": "partner"})
    )
    actual = [
        row
        for batch in similarity_join("key", 0.25, left_table, right_table)
        for row in batch.to_pylist()
    ]
    expected = np.argwhere((left @ right.T > 0.25) & (left_keys[:, None] == right_keys))
    assert sorted([row["id"], row["partner"]] for row in actual) == expected.tolist()
    assert all(row["sim"] == left[row["id"]] @ right[row["partner"]] for row in actual)


@pytest.mark.parametrize(
    ("selection", "has_exclusions"),
    [
        (SelectionCriteria(5), True),
        (SelectionCriteria(5, skip_own_id=True), False),
        (SelectionCriteria(above=4.0), True),
    ],
)
def test_sharding_and_duplicate_pruning_preserve_all_matches(
    cramped, selection, has_exclusions
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 4))
    queries, corpus = (
        (rng.choice(centroids, size) + rng.normal(0, 0.1, (size, 4)))
        * rng.uniform(0.1, 3, (size, 1))
        for size in (150, 200)
    )
    corpus[:70] = corpus[0]
    excluded_pairs, excluded = (
        sample_pairs(rng, queries, corpus) if has_exclusions else ([], None)
    )
    input_dfs = map(cramped.createDataFrame, (as_vectors(queries), as_vectors(corpus)))
    actual_df = explode_lists(
        search_dense(
            *input_dfs,
            selection,
            cramped.createDataFrame(excluded) if excluded_pairs else None
        )
    )
    assert to_sorted_tuples(actual_df, "id", "pos", "product_id") == brute_force_search(
        queries, corpus, selection, excluded_pairs
    )


def test_queries_are_replicated_once_per_shard_without_checkpointing_replicas(
    cramped, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(100, 4))
    materialized = materialize_with_size(cramped.createDataFrame(as_vectors(vectors)))
    routed_query_dfs = []
    checkpoint_row_counts = []
    monkeypatch.setattr(
        dense,
        "map_tiles",
        lambda *args: routed_query_dfs.append(args[3]) or map_tiles(*args),
    )
    monkeypatch.setattr(
        type(materialized.rows),
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or df,
    )
    actual_df = explode_lists(
        search_dense(materialized, materialized, SelectionCriteria(5))
    )
    assert to_sorted_tuples(actual_df, "id", "pos", "product_id") == brute_force_search(
        vectors, vectors, SelectionCriteria(5)
    )
    assert to_sorted_tuples(
        routed_query_dfs[0].groupBy("id").count().select("count").distinct()
    ) == [(4,)]
    assert max(checkpoint_row_counts) <= len(vectors)


def test_shard_pruning_for_hot_keys_preserves_all_matches(cramped):
    rng = np.random.default_rng(0)
    key_probs = np.array([1.0, 0.4, 0.3, *[0.012] * 150])
    vectors = rng.binomial(1, key_probs, (200, len(key_probs))) * (
        0.2 - np.log(key_probs)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    postings = materialize_with_size(cramped.createDataFrame(as_postings(vectors)))
    selection = SelectionCriteria(2, skip_own_id=True)
    actual_df = explode_lists(
        search_sparse(postings, postings, selection, unit_corpus=True)
    )
    assert to_sorted_tuples(actual_df, "id", "pos", "product_id") == brute_force_search(
        vectors, vectors, selection
    )
