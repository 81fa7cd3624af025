"""Test that similar pairs are returned in both directions and each score takes up disk space only once."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from aislewise.operators.factors import find_similar_pairs
from tests.support import to_sorted_tuples, with_limits
from tests.test_search import as_vectors


def create_product_vectors_df(session, vectors):
    return session.createDataFrame(as_vectors(vectors)).withColumnRenamed(
        "id", "product_id"
    )


@pytest.mark.parametrize(
    ("products_per_shard", "threshold"), [(1_000, 0.0), (150, 0.3)]
)
def test_similar_pairs_are_complete_and_symmetric(spark, products_per_shard, threshold):
    vectors = np.random.default_rng(0).normal(1, size=(400, 6))
    vectors[:5], vectors[5] = vectors[0], 0
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)

    session = with_limits(spark, productsPerShard=products_per_shard)
    product_ids, similar_ids, scores = zip(
        *to_sorted_tuples(
            find_similar_pairs(create_product_vectors_df(session, vectors), threshold)
        ),
        strict=True,
    )
    np.testing.assert_array_equal(
        [product_ids, similar_ids], np.nonzero(similarities.round(9) > threshold)
    )
    np.testing.assert_allclose(
        scores, similarities[product_ids, similar_ids], rtol=0, atol=1e-12
    )
    score_matrix = np.zeros_like(similarities)
    score_matrix[product_ids, similar_ids] = scores
    assert (score_matrix == score_matrix.T).all()


def test_symmetric_scores_compress_to_about_half_size_in_parquet(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(1, size=(2_000, 6))
    products_df = create_product_vectors_df(
        with_limits(spark, productsPerShard=1_000), vectors
    )
    find_similar_pairs(products_df).write.option(
        "parquet.enable.dictionary", "false"
    ).parquet(str(tmp_path / "pairs"))
    score_chunks = [
        pq.read_metadata(file).row_group(0).column(2)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(chunk.total_compressed_size for chunk in score_chunks) < 5 * sum(
        chunk.num_values for chunk in score_chunks
    )
