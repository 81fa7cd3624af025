"""Best-fit decreasing packing of tokenised documents into training sequences, without splitting short documents."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.limits import Limits, num_partitions_for
from aislewise.llm.frames import map_texts, share, unique_column_name
from aislewise.llm.kernels.best_fit import pack_shard
from aislewise.llm.kernels.tokens import ID_TYPE, tokenise_and_chunk
from aislewise.sources.scratch import materialize_with_size

CONTEXT_LENGTH = 1024
EOS_TOKEN_ID = 0
CHUNKS_PER_SHARD = 16_384
TOKENIZER_FILE = "byte_bpe_50k.json"

# A low estimate for byte-level BPE. Only used to size shards, which at most double even at one byte per token.
_BYTES_PER_TOKEN = 2


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    context_length: int = CONTEXT_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Run ``chunk_documents`` then ``pack_chunks``, adding ``ids_crc32``, a checksum of each chunk's token ids.

    Shards are sized from the text lengths, so token ids are shuffled once and never materialized in between. Pass
    ``with_ids=False`` to omit them when only the layout is needed.
    """
    chunks = chunk_documents(docs, tokenizer_file, context_length, eos_token_id)
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *["ids"] * with_ids,
    ]
    num_docs, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    estimated_chunks = num_docs + (text_bytes or 0) // (
        _BYTES_PER_TOKEN * context_length
    )
    return pack_chunks(
        chunks.select(*columns), context_length, piece_count=estimated_chunks
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    context_length: int = CONTEXT_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_token_id``, and split it into ``context_length`` chunks plus any remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, and
    ``ids`` as little-endian uint32 values. ``tokenizer_file`` is a ``tokenizers`` model that only needs to be readable
    from the driver; it defaults to the byte-level BPE in the ``TOKENIZER_DIR`` directory.

    Null or empty text produces only the EOS token, duplicate rows are each chunked, and other columns are ignored.
    Empty input returns no rows. Does not shuffle.
    """
    if context_length < 1:
        raise ValueError("window must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = share(docs.sparkSession, path.read_text(encoding="utf-8"))
    texts = docs.select("doc_id", "text")
    return map_texts(
        texts,
        lambda batches: tokenise_and_chunk(
            batches, tokenizer_json.value, context_length, eos_token_id
        ),
        f"doc_id {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
    piece_count: int | None = None,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from 0. Other columns are preserved.

    Chunks are hash-partitioned into shards of about ``chunks_per_shard``, so each shard reflects the corpus's length
    distribution and long documents are spread across shards. Within a shard, chunks are placed longest first, each
    into the sequence with the least remaining capacity that fits it. Ties are broken by ``doc_id`` and ``start``, so
    the result doesn't depend on input partitioning. Sequence ids are unique but not consecutive, and each sequence's
    chunks are emitted together and in order.

    The chunks are materialized and counted first, unless ``piece_count`` provides an estimated count.
    """
    chunks = chunks.drop("sequence_id", "offset")
    if piece_count is None:
        materialized = materialize_with_size(chunks)
        chunks = materialized.rows
        piece_count = materialized.row_count
    num_shards = num_partitions_for(piece_count, chunks_per_shard)
    shard_col = unique_column_name(chunks, "shard")

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return pack_shard(
            pa.concat_batches(list(batches)).drop_columns(shard_col),
            context_length,
            key[0].as_py(),
            num_shards,
        )

    sharded = chunks.withColumn(
        shard_col,
        F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(num_shards)).cast("int"),
    )
    sharded = sharded.repartitionById(
        Limits.of(chunks.sparkSession).tasks_for(num_shards), shard_col
    )
    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return sharded.groupBy(shard_col).applyInArrow(pack_group, schema)


def join_sequences(
    packed_chunks: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    pad_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    Token ids are padded to ``context_length`` with ``pad_token_id``, unless the token count is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
            context_length
        )
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids,
            padded_bytes.cast("int"),
            F.lit(pad_token_id.to_bytes(ID_TYPE.itemsize, "little")),
        ).alias("ids"),
    )
