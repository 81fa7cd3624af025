"""Document quality filtering: two heuristic rules, then a hashed n-gram likelihood ratio against a trusted corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.frames import with_kernel_columns, left_join_lookup, map_texts, share
from aislewise.llm.kernels.quality import count_ngrams, compute_text_stats

BUCKET_BITS = 18
PRIOR_COUNT = 5.0
MIN_LOG_RATIO = -0.4
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_STATS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    prior_count: float = PRIOR_COUNT,
) -> np.ndarray:
    """Estimate ``ln(p_trusted / p_raw)`` for ``2 ** bucket_bits`` hash buckets of unigrams, bigrams and endings.

    The raw multinomial is fitted on all ``docs``, and the trusted one on those whose ``doc_id`` is in ``trusted``.
    Each task pre-aggregates its counts, so neither the shuffle size nor the result size depends on the vocabulary size.

    For smoothing, ``prior_count`` is added to both a bucket's trusted count and the count expected from its raw
    frequency. This shrinks the log ratios of rare buckets towards 0. With no trusted words, every log ratio is 0.
    """
    trusted_keys = (
        trusted.select("doc_id")
        .dropna()
        .select(F.xxhash64(F.col("doc_id").cast("string")).alias("id_key"))
    )
    join_key = {"id_key": F.xxhash64(F.col("doc_id").cast("string"))}
    flagged_docs = left_join_lookup(
        docs.select("doc_id", "text"),
        trusted_keys.distinct().withColumn("mark", F.lit(True)),
        join_key,
    )
    other_counts, trusted_counts = _count_ngrams(
        flagged_docs.select("row.text", F.isnotnull("mark").alias("is_trusted")),
        bucket_bits,
    )
    return _log_ratios(other_counts + trusted_counts, trusted_counts, prior_count)


def fit_log_ratios_to_texts(
    docs: DataFrame,
    trusted: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    prior_count: float = PRIOR_COUNT,
) -> np.ndarray:
    """Like ``fit_log_ratios``, but ``trusted`` is a separate corpus with a ``text`` column, e.g. an encyclopaedia."""
    flagged_docs = docs.selectExpr("text", "false AS is_trusted").union(
        trusted.selectExpr("text", "true")
    )
    return _log_ratios(*_count_ngrams(flagged_docs, bucket_bits), prior_count)


def with_quality_stats(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add or replace columns with each document's quality statistics and filter flags, without a shuffle.

    Words are split on ASCII whitespace. The columns are:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 8-grams that occur more than once;
    - ``log_ratio``: the log-likelihood ratio divided by the number of n-grams;
    - ``base_failed``: fewer than 20 words, or more than 30% of them repeated;
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``.

    Scoring is deterministic, so identical texts get identical results. All rows are preserved, including duplicates.
    Null or empty text gets zeros and fails the base rules. Text is never truncated, and empty input gives empty output.
    """
    broadcast_ratios = share(docs.sparkSession, log_ratios)
    stats = with_kernel_columns(
        docs,
        _STATS_SCHEMA,
        lambda texts: compute_text_stats(texts, broadcast_ratios.value),
        "text",
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    passes_filter = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return stats.withColumns({"base_failed": base_failed, "kept": passes_filter})


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the documents that ``with_quality_stats`` flags as ``kept``, with only their original columns."""
    scored_docs = with_quality_stats(
        docs.select(F.struct("*").alias("row"), "text"), log_ratios, min_log_ratio
    )
    return scored_docs.filter("kept").select("row.*")


def _count_ngrams(flagged_docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket, separately for texts where ``is_trusted`` is false (row 0) and true (row 1)."""
    schema = "bucket bigint, others bigint, trusted bigint"
    partial_counts = map_texts(
        flagged_docs, lambda batches: count_ngrams(batches, bucket_bits), schema
    )
    buckets, *totals = (
        partial_counts.groupBy("bucket").sum("others", "trusted").toArrow().columns
    )
    counts = np.zeros((2, 1 << bucket_bits))
    counts[:, buckets.to_numpy()] = [column.to_numpy() for column in totals]
    return counts


def _log_ratios(
    raw_counts: np.ndarray, trusted_counts: np.ndarray, prior_count: float
) -> np.ndarray:
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))
