"""Readers for the text tables in a data directory, each stored as ``<name>.parquet``. Extra columns are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, the ``source`` site and ``n_chars``."""
    return _read(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return _read(spark, data_dir, "pages")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return _read(spark, data_dir, "benchmark")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (1 for high, 0 for low)."""
    return _read(spark, data_dir, "labels")


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return labels(spark, data_dir).filter("quality = 1").select("doc_id")


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
