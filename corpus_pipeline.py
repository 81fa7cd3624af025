"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All but the last preserve their input columns. Each stage's output is written as Parquet before the next
one starts, so losing an executor requires recomputing at most part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. Pass-through columns may have
any name and contain nulls. A null ``doc_id`` is treated like any other id.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.limits import ensure_parallelism
from aislewise.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    tables,
)
from aislewise.session import build_session
from aislewise.sources.files import Folder
from aislewise.sources.scratch import write_scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to those labelled good.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    docs = ensure_parallelism(docs)
    return quality_rules.filter_by_quality(
        docs, quality_rules.fit_log_ratios(docs, tables.trusted(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents that contain nothing else.

    For an article syndicated by many sources, the copy with the smallest id is kept. Null and empty texts are
    unchanged, null sources are not counted, and duplicate rows are cleaned identically.
    """
    cleaned_df = line_dedup.remove_boilerplate(
        docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    )
    filtered_df = cleaned_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return _update_char_counts(
        filtered_df.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all null, empty and blank texts.
    """
    return near_dedup.drop_near_duplicates(ensure_parallelism(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that match benchmark items, and drop documents that consist mostly of such spans.

    Null and empty texts are unchanged, and duplicate rows are cleaned identically.
    """
    return _update_char_counts(
        decontamination.remove_leaks(
            ensure_parallelism(docs), tables.benchmark(spark, sf_dir)
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences. Return one row per chunk with its token ids, in sequence order.

    A null or empty text yields only the end token, duplicate rows are each packed, and ``doc_id`` breaks length ties.
    """
    return packing.pack_documents(ensure_parallelism(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs


def run_resumably(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but persist each stage's output in ``work_dir`` and return the outputs keyed by stage name.

    After an interruption, the same call resumes from the first incomplete stage. Partial outputs are skipped, and
    nothing is overwritten or deleted. Outputs are stored under a hash of the input file paths, so different files
    start a new run; a file modified in place, or a changed stage, requires a new ``work_dir``.
    """
    docs = tables.documents(spark, data_dir)
    results = {}
    inputs = (docs, tables.labels(spark, data_dir), tables.benchmark(spark, data_dir))
    input_paths = "\n".join(
        sorted(path for table in inputs for path in table.inputFiles())
    )
    run_dir = Folder(spark, work_dir) / sha256(input_paths.encode()).hexdigest()[:16]
    for name, stage in STAGES:
        attempt_dirs = (
            run_dir / name / f"attempt-{attempt_id}" for attempt_id in count(1)
        )
        output_dir = next(
            attempt
            for attempt in attempt_dirs
            if attempt.is_complete() or not attempt.exists()
        )
        if not output_dir.is_complete():
            stage(spark, docs, data_dir).write.parquet(output_dir.path)
        results[name] = docs = spark.read.parquet(output_dir.path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the packed output as Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    parser.add_argument(
        "--work",
        help="shared folder that keeps each stage's result, so that a stopped run resumes",
    )
    args = parser.parse_args(argv)
    spark = build_session("aislewise corpus pipeline")
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    if args.work:
        for name, result in run_resumably(spark, args.data, args.work).items():
            print(f"{name}: {result.count()} rows")
    else:
        result = run(spark, args.data)
    result.write.parquet(args.output)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the edited text, if the column exists."""
    dtypes = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", F.length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else docs
    )


if __name__ == "__main__":
    main()
