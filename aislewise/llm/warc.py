"""Write and read web pages as dictionary-compressed WARC files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.limits import Limits
from aislewise.llm.kernels.warc import (
    INDEX_SCHEMA,
    RECORDS_SCHEMA,
    encode_record,
    read_files,
    read_places,
    train_dictionary,
    write_files,
)
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import (
    materialize,
    materialize_with_size,
    write_scratch_table,
)

MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 110 << 10
SAMPLE_RECORDS = 2_000
FILE_BYTES = 64 << 20
LEVEL = 3

# Larger records compress well without a dictionary, and excluding them bounds the sample size.
_MAX_SAMPLE_RECORD_BYTES = 32 << 10


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_records: int = SAMPLE_RECORDS,
    file_bytes: int = FILE_BYTES,
    level: int = LEVEL,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to new ``.warc.zst`` files in ``output_dir``.

    Returns the record index: ``page_id``, ``path``, and the ``offset`` and ``length`` of the record's frame.
    Only indexed files belong to the archive; a lost executor may leave orphan files, but never modifies indexed ones.
    ``output_dir`` must be an absolute path or a URI that PyArrow can open on every executor.

    Records are compressed independently to allow random access. To offset the loss in compression ratio, they share
    a dictionary, stored in a skippable frame at the start of each file. It is trained on at most ``sample_records``
    records, sampled by hash, and affects only file size. Very small inputs are archived without a dictionary.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    smallest ``page_id`` gets a response record, and the others get revisit records that refer to it. Null html becomes
    an empty payload, a null or empty url becomes ``about:blank``, and a page with a null id is never referenced.
    Duplicate rows produce duplicate records, other columns are ignored, and empty input writes no files.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    dictionary = train_dictionary(
        _sample(captures, sample_records, warc_date), dictionary_bytes, level
    )
    output_dir = output_dir.rstrip("/")
    index = _with_revisits(captures, min_revisit_bytes).mapInArrow(
        lambda batches: write_files(
            batches, output_dir, dictionary, warc_date, level, file_bytes
        ),
        from_arrow_schema(INDEX_SCHEMA),
    )
    return materialize(index)


def read_archives(index: DataFrame) -> DataFrame:
    """Read the response and revisit records from the files in ``path``. Each file is streamed once, by one task.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id), the ``payload_digest`` and
    ``payload_bytes`` of the full payload, and ``payload`` (null for revisits). A corrupt record raises an error.
    """
    paths = materialize_with_size(index.select("path").dropna().distinct())
    num_partitions = Limits.of(index.sparkSession).tasks_for(max(paths.row_count, 1))
    return paths.rows.repartition(num_partitions).mapInArrow(
        read_files, from_arrow_schema(RECORDS_SCHEMA)
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the records listed in ``index``, reading only their frames. The schema matches ``read_archives``."""
    locations = (
        index.select("path", "offset", "length").dropna().hint("rebalance", "path")
    )
    return locations.sortWithinPartitions("path", "offset").mapInArrow(
        read_places, from_arrow_schema(RECORDS_SCHEMA)
    )


def restore_pages(index: DataFrame) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html``. A revisit gets its response's html, or null if that is missing."""
    records = write_scratch_table(read_archives(index))
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_responses = lookup_join(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        salt_by="page_id",
    )
    payloads = referenced_responses.groupBy("payload_digest").agg(
        F.any_value("payload").alias("payload")
    )
    resolved_revisits = lookup_join(
        revisits.drop("payload"), payloads, "payload_digest", "left", salt_by="page_id"
    )
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _with_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Replace duplicate payloads with ``refers_to``. Only digests are aggregated, and only duplicates are looked up."""
    by_digest = captures.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = lookup_join(
        captures, originals.drop("copies"), "digest", "left", salt_by="page_id"
    )
    joined = joined.withColumn("refers_to", F.nullif("original", "page_id")).drop(
        "original"
    )
    return joined.withColumn("payload", F.when(F.isnull("refers_to"), F.col("payload")))


def _sample(captures: DataFrame, size: int, warc_date: str) -> list[bytes]:
    """Collect at most ``size`` records of bounded length, downsampling first so tasks send few rows to the driver."""
    stride = max(1, captures.count() // max(size, 1))
    sample_hash = F.xxhash64("page_id", "url")
    is_short = (
        F.col("payload_bytes") + F.coalesce(F.octet_length("url"), F.lit(0))
        <= _MAX_SAMPLE_RECORD_BYTES
    )
    sampled = (
        captures.where((F.pmod(sample_hash, F.lit(stride)) == 0) & is_short)
        .orderBy(sample_hash, "digest")
        .limit(size)
    )
    return [
        encode_record({**page.asDict(), "refers_to": None}, warc_date)
        for page in sampled.collect()
    ]
