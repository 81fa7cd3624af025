"""Bound-based pruning scores few products for similar users and returns the same results as brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from aislewise.kernels.arrays import to_vectors
from aislewise.kernels.dense import WideShard, dense_tile
from aislewise.kernels.selection import SelectionCriteria, Selector


def model():
    rng = np.random.default_rng(0)
    users = np.eye(1, 6) + rng.normal(0, [0.1, 0.2, 0.1, 0.02, 0.02, 0.02], (900, 6))
    products = np.eye(1, 6) + rng.normal(0, 0.2, (9_000, 6)).round(1)
    users[:10] *= -1
    return users, products


def table(matrix):
    return pa.table({"id": np.arange(len(matrix)), "features": to_vectors(matrix)})


@pytest.mark.parametrize("is_wide", [False, True])
@pytest.mark.parametrize(
    "selection",
    [
        SelectionCriteria(20),
        SelectionCriteria(3, above=1.7, skip_own_id=True),
        SelectionCriteria(5, above=-np.inf),
    ],
)
def test_pruning_matches_brute_force_with_ties_exclusions_and_extreme_norms(
    selection, is_wide
):
    users, products = model()
    products[-40:], products[7], users[20] = (
        products[products[:, 0].argmax()],
        1e-200,
        1e-200,
    )
    products[8, 3], users[21] = 1e4, users[21] * 1e-9
    scores = users @ products.T
    rows, columns = np.nonzero(
        (scores > np.quantile(scores, 0.997, axis=1)[:, None])
        & (np.arange(9_000) % 2 > 0)
    )
    scores[rows, columns], excluded = -np.inf, pa.table(
        {"id": rows, "product_id": columns}
    )
    if selection.skip_own_id:
        np.fill_diagonal(scores, -np.inf)
    scores[scores <= selection.above] = -np.inf
    top_k = np.argsort(-scores.round(9), kind="stable")[:, : selection.limit]
    expected = [
        (user, product_ids[scores[user, product_ids] > -np.inf].tolist())
        for user, product_ids in enumerate(top_k)
    ]

    if is_wide:
        batches = WideShard(selection, table(products))(table(users), excluded)
    else:
        batches = dense_tile(selection, table(users), table(products), excluded)
    rec_lists = pa.Table.from_batches(batches).to_pylist()
    actual = sorted(
        (row["id"], [entry["product_id"] for entry in row["recs"]]) for row in rec_lists
    )
    assert actual == [
        (user, product_ids) for user, product_ids in expected if product_ids
    ]


def test_most_products_are_pruned_before_scoring(monkeypatch):
    users, products = model()
    original_cutoffs = Selector._cutoffs
    score_counts = []
    monkeypatch.setattr(
        Selector,
        "_cutoffs",
        lambda self, scores: score_counts.append(scores.size)
        or original_cutoffs(self, scores),
    )
    list(dense_tile(SelectionCriteria(5), table(users), table(products)))
    assert 0 < sum(score_counts) < len(users) * len(products) / 4


def test_products_with_norms_too_large_to_bound_are_not_pruned():
    users, products = model()
    products += np.random.default_rng(1).normal(0, 0.01, products.shape)
    rec_lists = pa.Table.from_batches(
        dense_tile(SelectionCriteria(1), table(users[10:]), table(products * 1e120))
    ).sort_by("id")
    assert [recs[0]["product_id"] for recs in rec_lists["recs"].to_pylist()] == list(
        (users[10:] @ products.T).argmax(1)
    )
