"""Top-k search by tags prunes most products that share a common tag and still returns exact results."""

import numpy as np
import pyarrow as pa
import pytest

from aislewise.kernels import ranked
from aislewise.kernels.selection import SelectionCriteria
from aislewise.kernels.sparse import pack_by_key
from aislewise.operators.lists import explode_lists
from aislewise.operators.search import sparse
from aislewise.sources.scratch import materialize_with_size
from tests.support import to_sorted_tuples, with_limits
from tests.test_search import as_postings, brute_force_search, flatten_batches


def make_tag_vectors(count, n_rare_tags):
    rng = np.random.default_rng(count)
    tag_probs = np.array([0.6, 0.3, 0.2, *[4 / n_rare_tags] * n_rare_tags])
    vectors = rng.binomial(1, tag_probs, (count, len(tag_probs))) * -np.log(tag_probs)
    vectors[~vectors.any(axis=1), 0] = 1
    vectors[-30:] = vectors[0]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_ranked_shard(vectors, selection):
    postings = as_postings(vectors)
    return ranked.RankedShard(
        selection,
        pack_by_key(postings.append_column("shard", pa.repeat(0, len(postings)))),
    )


@pytest.mark.parametrize(("rare_tags", "at_once"), [(6, 4_096), (200, 4_096), (200, 9)])
@pytest.mark.parametrize(
    "selection",
    [
        SelectionCriteria(1),
        SelectionCriteria(20, skip_own_id=True),
        SelectionCriteria(5, above=0.7),
        SelectionCriteria(3, greater_ids_only=True),
    ],
)
def test_pruning_matches_brute_force_with_ties_and_exclusions(
    selection, rare_tags, at_once, monkeypatch
):
    monkeypatch.setattr(ranked, "_POSTINGS_AT_ONCE", at_once)
    corpus = make_tag_vectors(1_500, rare_tags)
    queries = np.vstack(
        [corpus[:60], corpus[60:200] + corpus[200:340], np.eye(3, corpus.shape[1])]
    )
    pairs = {
        (query_id, int(product_id))
        for query_id, scores in enumerate(queries @ corpus.T)
        for product_id in np.argsort(-scores)[:9:2]
    }
    excluded = pa.table(list(zip(*pairs, strict=True)), ["id", "product_id"])
    batches = build_ranked_shard(corpus, selection)(as_postings(queries), excluded)
    assert sorted(flatten_batches(batches)) == brute_force_search(
        queries, corpus, selection, pairs
    )


def test_most_products_with_common_tag_are_pruned_before_scoring(monkeypatch):
    corpus = make_tag_vectors(4_000, 1_000)
    score_counts = []
    shard = build_ranked_shard(corpus, SelectionCriteria(5))
    original_scores = shard._scores
    monkeypatch.setattr(
        shard,
        "_scores",
        lambda *args: score_counts.append(len(args[-1])) or original_scores(*args),
    )
    monkeypatch.setattr(
        ranked.Shard,
        "_lists",
        lambda _, queries, *args: score_counts.append(len(queries.ids) * 4_000) or [],
    )
    list(shard(as_postings(corpus[:200])))
    assert 0 < sum(score_counts) < np.count_nonzero(corpus[:200] @ corpus.T) / 10


def test_profiles_are_not_replicated_when_catalogue_fits_in_one_tile(
    spark, monkeypatch
):
    session = with_limits(spark, productsPerShard=32)
    vectors = make_tag_vectors(200, 50)
    monkeypatch.setattr(
        sparse,
        "merged_tile_lists",
        lambda *_: pytest.fail("the catalogue was cut into shards"),
    )
    postings = materialize_with_size(session.createDataFrame(as_postings(vectors)))
    actual_df = explode_lists(
        sparse.search_sparse(postings, postings, SelectionCriteria(4), unit_corpus=True)
    )
    assert to_sorted_tuples(actual_df, "id", "pos", "product_id") == brute_force_search(
        vectors, vectors, SelectionCriteria(4)
    )
