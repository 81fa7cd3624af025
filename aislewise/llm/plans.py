"""Predefined reports that run each operator with its default parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.limits import ensure_parallelism
from aislewise.llm import (
    decontamination,
    html_text,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    tables,
    warc,
)
from aislewise.sources.scratch import scratch_path


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    rendered = html_text.render_pages(ensure_parallelism(tables.pages(spark, data_dir)))
    return rendered.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, including overlapping words and matched test items."""
    leaks = decontamination.find_leaks(
        _load_texts(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        F.coalesce(F.length("text") - F.length("clean_text"), F.lit(0))
        .cast("bigint")
        .alias("removed_chars"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage, read them back, and return each record's metadata."""
    index = warc.write_archives(
        tables.pages(spark, data_dir), scratch_path(spark, "archive")
    )
    return warc.read_archives(index).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing boilerplate lines shared by many sources."""
    cleaned = line_dedup.remove_boilerplate(tables.documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using heuristic rules and its similarity to documents labelled high quality."""
    docs = _load_texts(spark, data_dir)
    quality_stats = quality_rules.with_quality_stats(
        docs, quality_rules.fit_log_ratios(docs, tables.trusted(spark, data_dir))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_stats.select(
        "doc_id", *stat_cols, "base_failed", "kept", "log_ratio"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with language models trained on six of seven folds."""
    return lm_scoring.score_documents(
        _load_texts(spark, data_dir), is_training=~_is_in_fold(2, 7)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of those matching known patterns."""
    scanned = secret_scan.find_secrets(tables.documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.KNOWN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position and checksum of each chunk."""
    return packing.pack_documents(_load_texts(spark, data_dir), with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier trained on the quality labels from two of three folds."""
    docs = _load_texts(spark, data_dir)
    is_held_out = _is_in_fold(1, 3)
    labels = (
        tables.labels(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality_classifier.fit(docs, labels).score(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.find_duplicate_clusters(_load_texts(spark, data_dir))


REPORTS = (
    page_texts,
    benchmark_leaks,
    archived_pages,
    boilerplate_free_texts,
    quality_verdicts,
    language_model_scores,
    secret_spans,
    packed_pieces,
    quality_scores,
    near_duplicate_classes,
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        tables.documents(spark, data_dir).select("doc_id", "text")
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
