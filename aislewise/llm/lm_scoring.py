"""Document scoring by compressibility under a context-tree model of the corpus, with a unigram baseline."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aislewise.limits import Limits, num_partitions_for
from aislewise.llm.frames import with_kernel_columns, map_texts, share
from aislewise.llm.kernels.context_tree import (
    MAX_DEPTH,
    SUBTREE_DEPTH,
    build_upper_levels,
    log10_probabilities,
    summarise_subtrees,
)
from aislewise.llm.kernels.lm_features import CommonFeatures, count_features
from aislewise.sources.scratch import write_scratch_table

DEPTH = 4
MAX_COMMON_FEATURES = 1_000_000

_NGRAMS_PER_GROUP = 20_000
_LEVELS_PER_DOUBLING = 4
_IS_TOKEN = "key < 0"
_PARTIAL_SUMS_SCHEMA = (
    "n_tokens bigint, n_bytes bigint, n_known bigint, base_score double, score double, "
    "rare_tokens array<bigint>, rare_grams array<bigint>"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    max_common_features: int = MAX_COMMON_FEATURES,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true and score all documents. Returns one row per input row:

    - ``doc_id``, and ``held_out``: whether the document was excluded from training;
    - ``score``: the log10 probability of the text's UTF-8 bytes plus an end-of-sequence (EOS) marker. Each bit is
      predicted by context-tree weighting over the preceding 0 to ``depth`` bytes, using the trained counts and weights;
    - ``n_bytes``, and ``bits_per_byte``: the code length per byte, counting EOS as one byte;
    - ``n_tokens``: the number of words (split on ASCII whitespace, with A-Z lowercased) plus one for EOS. ``n_known``
      of them occur in the training set, which has ``train_tokens`` tokens;
    - ``base_score``: the tokens' log10 probability under a unigram model with add-one smoothing. Tokens are compared
      by 63-bit hashes.

    The model is an unpruned table of every token and byte n-gram in the corpus. Up to ``max_common_features`` of the
    most frequent features are broadcast. The rest, which cannot be hot keys, are joined.

    Null text is treated as empty, a null ``is_training`` as false, duplicate rows are each counted, and other columns
    are ignored. Texts are never truncated. With no training text every byte costs 8 bits. Empty input returns no rows.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    texts = docs.select(
        "doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("is_training")
    )
    counts = write_scratch_table(_aggregate_feature_counts(texts, depth))
    levels = _frequency_levels(counts)
    train_tokens, vocab_size, num_ngrams = (
        sum(row[name] for row in levels) for name in ("tokens", "vocabulary", "grams")
    )

    unigram_log_prob = F.log10((F.col("trained") + 1) / (train_tokens + vocab_size + 1))
    tokens = counts.filter(_IS_TOKEN).withColumn("log10_p", unigram_log_prob)
    features = tokens.unionByName(
        write_scratch_table(
            _compute_ngram_log_probs(
                counts.filter(f"NOT {_IS_TOKEN}"), num_ngrams, depth
            )
        )
    )
    features = features.select(
        "key", "level", "log10_p", (F.col("trained") > 0).alias("is_known")
    )

    running_totals = accumulate(row.features for row in levels)
    is_common = F.col("level") > next(
        (
            row.level
            for row, total in zip(levels, running_totals)
            if total > max_common_features
        ),
        -1,
    )
    scores = _sum_feature_scores(
        texts,
        features.filter(is_common).drop("level"),
        features.filter(~is_common),
        depth,
    )
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_bytes",
        F.expr("-score * log2(10) / (n_bytes + 1)").alias("bits_per_byte"),
    )


def _aggregate_feature_counts(texts: DataFrame, depth: int) -> DataFrame:
    """Return every feature with its training count and its log-frequency bucket (``level``) across all texts."""
    schema = "key bigint, seen bigint, trained bigint"
    partial_counts = map_texts(
        texts.select("text", "is_training"),
        lambda batches: count_features(batches, depth),
        schema,
    )
    level = F.floor(_LEVELS_PER_DOUBLING * F.log2(F.sum("seen")))
    return partial_counts.groupBy("key").agg(
        F.sum("trained").alias("trained"), level.alias("level")
    )


def _frequency_levels(counts: DataFrame) -> list[Row]:
    """Collect totals per frequency level in descending order. 64-bit counts produce at most 252 levels."""
    totals = counts.groupBy("level").agg(
        F.expr("count(*) AS features"),
        F.expr(f"count_if(NOT {_IS_TOKEN}) AS grams"),
        F.expr(f"count_if({_IS_TOKEN} AND trained > 0) AS vocabulary"),
        F.expr(f"sum(if({_IS_TOKEN}, trained, 0)) AS tokens"),
    )
    return sorted(totals.collect(), key=lambda row: -row.level)


def _compute_ngram_log_probs(
    ngrams: DataFrame, num_ngrams: int, depth: int
) -> DataFrame:
    """Add ``log10_p`` to each n-gram. Tasks weight whole subtrees; the 255 x 257 nodes above them are broadcast."""
    num_groups = num_partitions_for(num_ngrams, _NGRAMS_PER_GROUP)
    subtree = F.shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % (
        1 << 8 * SUBTREE_DEPTH
    )
    keyed_ngrams = ngrams.withColumn(
        "group", F.pmod(F.xxhash64(subtree), F.lit(num_groups))
    )
    grouped = keyed_ngrams.repartition(
        Limits.of(ngrams.sparkSession).tasks_for(num_groups), "group"
    ).groupBy("group")

    summaries = grouped.applyInArrow(
        lambda table: summarise_subtrees(table, depth),
        "node bigint, zeros double, ones double, log_children double",
    )
    totals = summaries.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in summaries.columns[1:])
    )
    upper_levels = share(ngrams.sparkSession, build_upper_levels(totals.toArrow()))

    def add_log_probs(table: pa.Table) -> pa.Table:
        log10_p = pa.array(log10_probabilities(table, depth, upper_levels.value))
        return table.select(["key", "trained", "level"]).append_column(
            "log10_p", log10_p
        )

    return grouped.applyInArrow(
        add_log_probs, "key bigint, trained bigint, level bigint, log10_p double"
    )


def _sum_feature_scores(
    texts: DataFrame, common_features: DataFrame, rare_features: DataFrame, depth: int
) -> DataFrame:
    """Sum the feature scores for each text. The texts are scanned once and never shuffled."""
    lookup = share(texts.sparkSession, CommonFeatures(common_features.toArrow()))
    partial_sums = with_kernel_columns(
        texts,
        _PARTIAL_SUMS_SCHEMA,
        lambda column: lookup.value.add_up(column, depth),
        "text",
    ).drop("text")
    # Write out the generated row ids so they stay stable across task retries.
    partial_sums = write_scratch_table(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )

    rare_keys = partial_sums.select(
        "row", F.explode(F.concat("rare_tokens", "rare_grams")).alias("key")
    )
    rare_scores = rare_keys.join(rare_features.hint("merge"), "key")
    rare_sums = rare_scores.groupBy("row").agg(
        F.expr(f"count_if({_IS_TOKEN} AND is_known) AS rare_n_known"),
        F.expr(f"sum(if({_IS_TOKEN}, log10_p, 0)) AS rare_base_score"),
        F.expr(f"sum(if({_IS_TOKEN}, 0, log10_p)) AS rare_score"),
    )
    joined = partial_sums.drop("rare_tokens", "rare_grams").join(
        rare_sums.hint("merge"), "row", "left"
    )
    return joined.withColumns(
        {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in ("n_known", "base_score", "score")
        }
    )
