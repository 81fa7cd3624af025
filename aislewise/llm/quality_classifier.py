"""Document quality classifier: a small calibrated MLP over random-indexing word vectors pooled per document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import SEED
from aislewise.kernels.arrays import flatten_lists
from aislewise.llm.frames import with_kernel_columns, map_texts, share
from aislewise.llm.kernels.network import MLPClassifier, train
from aislewise.llm.kernels.random_indexing import (
    accumulate_context_vectors,
    normalise_word_vectors,
    pool_word_vectors,
    pooled_width,
)
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import materialize_with_size

ROW_BITS = 15
DIMENSIONS = 64
CONTEXT_RADIUS = 2
HIDDEN_UNITS = 32
MAX_EXAMPLES = 40_000

_EXAMPLES_PER_CALIBRATION_ROW = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier. Model size depends only on the hyperparameters, so it can always be broadcast."""

    word_vectors: np.ndarray
    network: MLPClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns ``score`` (the probability of label 1) and ``predicted``, without a shuffle.

        The score depends only on the full ``text``, so identical texts get identical scores. All rows are preserved,
        empty input gives empty output, and null text is treated as empty. A score of exactly 0.5 predicts 1.
        """
        broadcast_model = share(docs.sparkSession, (self.word_vectors, self.network))

        def predict(texts: pa.Array) -> dict[str, np.ndarray]:
            vectors, network = broadcast_model.value
            return {"score": network.probabilities(pool_word_vectors(texts, vectors))}

        return with_kernel_columns(docs, "score double", predict, "text").withColumn(
            "predicted", F.expr("int(score >= 0.5)")
        )


def fit_word_vectors(
    docs: DataFrame,
    row_bits: int = ROW_BITS,
    dimensions: int = DIMENSIONS,
    context_radius: int = CONTEXT_RADIUS,
) -> np.ndarray:
    """Fit context vectors for all words in ``text``, using a window of ``context_radius`` words on each side.

    Words keep their case and punctuation, and are hashed to ``2 ** row_bits`` rows. Each task computes partial sums,
    which Spark aggregates as integers, so the result doesn't depend on the partitioning.
    """
    schema = "row bigint, vector array<bigint>"
    partial_sums = map_texts(
        docs.select("text"),
        lambda batches: accumulate_context_vectors(
            batches, row_bits, dimensions, context_radius
        ),
        schema,
    )
    vector_sum = F.array(
        *(F.sum(F.col("vector")[index]) for index in range(dimensions))
    )
    totals = partial_sums.groupBy("row").agg(vector_sum.alias("vector")).toArrow()
    sums = np.zeros((1 << row_bits, dimensions))
    sums[totals["row"].to_numpy()] = flatten_lists(totals["vector"]).reshape(
        -1, dimensions
    )
    return normalise_word_vectors(sums)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    word_vectors: np.ndarray | None = None,
    max_examples: int = MAX_EXAMPLES,
    hidden_units: int = HIDDEN_UNITS,
    seed: int = SEED,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``) for a subset of them.

    Word vectors are fitted on all documents unless provided. The network uses at most ``max_examples`` labelled
    documents, sampled by hash: 80% for training and 20% for temperature calibration.

    Labels other than 0 and 1, or without a matching document, are ignored. Rows are deduplicated, and only one text
    is used for an id that has several. With no training examples, every score is 0.5.
    """
    word_vectors = fit_word_vectors(docs) if word_vectors is None else word_vectors
    features, targets = _collect_training_examples(
        docs, labels, word_vectors, max_examples
    )
    is_calibration = np.arange(1, len(targets) + 1) % _EXAMPLES_PER_CALIBRATION_ROW == 0
    network = train(
        features[~is_calibration], targets[~is_calibration], hidden_units, seed
    )
    return QualityModel(
        word_vectors,
        network.calibrated(features[is_calibration], targets[is_calibration]),
    )


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels of at most ``limit`` documents, ordered by the hash of ``doc_id``."""
    valid_labels = (
        labels.select("doc_id", F.col("label").try_cast("double"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    matched_labels = materialize_with_size(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
            "draw", F.xxhash64("doc_id")
        )
    )
    # Downsample before the limit so that each task sends few candidate rows to the driver.
    candidates = matched_labels.rows.filter(
        F.pmod("draw", F.lit(max(1, matched_labels.row_count // limit))) == 0
    )
    sampled_labels = candidates.orderBy("draw", "label").limit(limit)
    sampled_docs = lookup_join(
        docs.select("doc_id", "text"), sampled_labels, "doc_id", is_even=True
    )

    broadcast_vectors = share(docs.sparkSession, vectors)
    pooled = with_kernel_columns(
        sampled_docs,
        "pooled array<double>",
        lambda texts: {
            "pooled": list(pool_word_vectors(texts, broadcast_vectors.value))
        },
        "text",
    )
    examples = (
        pooled.groupBy("draw", "label")
        .agg(F.min("pooled").cast("array<float>").alias("pooled"))
        .toArrow()
    )
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    return (
        flatten_lists(examples["pooled"]).reshape(-1, pooled_width(vectors)),
        examples["label"].to_numpy(),
    )
