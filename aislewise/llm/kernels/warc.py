"""Read and write WARC 1.1 ``.warc.zst`` files: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import io
import string
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow import fs

# Constants defined by the WARC standard, its Zstandard supplement and the Zstandard format.
_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_DATA_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_BATCH_ROWS = 1024
_BATCH_BYTES = 8 << 20
_READ_BYTES = 16 << 10


def encode_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with no payload if ``refers_to`` is set."""
    is_revisit = page["refers_to"] is not None
    digest = page["digest"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    block = (
        http_header.encode() + _BLANK_LINE + (b"" if is_revisit else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return _VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def train_dictionary(records: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes``. Return empty bytes if there are too few records."""
    try:
        return zstandard.train_dictionary(
            max_bytes, records, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_files(
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    dictionary: bytes,
    date: str,
    level: int,
    target_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write pages to new files of about ``target_bytes`` each, and yield an index of the record locations.

    File names are unique per task attempt, and have an ``.open`` suffix until the file is complete.
    """
    compressor = zstandard.ZstdCompressor(
        level, dict_data=_load_dictionary(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.compress(dictionary, level)
    header = (
        _DICTIONARY_FRAME_MAGIC
        + struct.pack("<I", len(compressed_dict))
        + compressed_dict
        if dictionary
        else b""
    )
    frames = (
        (page["page_id"], compressor.compress(encode_record(page, date)))
        for page in _rows(batches)
    )
    pending = next(frames, None)
    while pending:
        path = f"{output_dir}/{uuid4().hex}.warc.zst"
        index = []
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        with filesystem.open_output_stream(f"{fs_path}.open", compression=None) as out:
            out.write(header)
            while pending and (not index or out.tell() < target_bytes):
                page_id, frame = pending
                index.append(
                    {
                        "page_id": page_id,
                        "path": path,
                        "offset": out.tell(),
                        "length": out.write(frame),
                    }
                )
                pending = next(frames, None)
        filesystem.move(f"{fs_path}.open", fs_path)
        yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)


def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the response and revisit records from each ``path`` in batches of bounded size."""

    def read_frames() -> Iterator[BinaryIO]:
        for row in _rows(batches):
            with _open_input_file(row["path"]) as file:
                yield from _iter_frames(file)

    return _batch_records(read_frames())


def read_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the record at each ``path``, ``offset`` and ``length``.

    A file's dictionary is loaded once per group of consecutive rows with that path.
    """

    def read_frames() -> Iterator[BinaryIO]:
        for path, index_entries in groupby(_rows(batches), itemgetter("path")):
            with _open_input_file(path) as file:
                decompressor = _create_decompressor(file)
                for entry in index_entries:
                    yield io.BytesIO(
                        decompressor.decompress(
                            file.read_at(entry["length"], entry["offset"])
                        )
                    )

    return _batch_records(read_frames())


def _batch_records(frames: Iterable[BinaryIO]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for record in chain.from_iterable(map(_decode_records, frames)):
        records.append(record)
        buffered_bytes += len(record["payload"] or b"")
        if len(records) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)


def _create_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Create a decompressor with a newly opened file's dictionary, if any, leaving the file at its first record."""
    dictionary = b""
    if file.read(4) == _DICTIONARY_FRAME_MAGIC:
        dictionary = file.read(*struct.unpack("<I", file.read(4)))
    else:
        file.seek(0)
    if dictionary.startswith(_DATA_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))


def _iter_frames(file: pa.NativeFile) -> Iterator[BinaryIO]:
    """Decompress one frame at a time, since a reader that streams across frames would not detect a truncated one."""
    decompressor = _create_decompressor(file)
    buffer = b""
    stream = io.BufferedReader(file, _BATCH_BYTES)
    while buffer := buffer or stream.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError("the WARC file ends inside a record")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        yield io.BytesIO(b"".join(chunks))


def _decode_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        fields = _read_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError(
                f"malformed or truncated WARC record {fields.get('warc-record-id', '')}"
            )
        if fields["warc-type"] in ("response", "revisit"):
            message = io.BytesIO(block)
            headers = _read_fields(message)
            payload = message.read() if fields["warc-type"] == "response" else None
            yield {
                "page_id": _parse_optional_int(fields.get("page-id")),
                "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"],
                "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                    "sha256:"
                )
                or None,
                "payload_bytes": (
                    _parse_optional_int(headers.get("content-length"))
                    if payload is None
                    else len(payload)
                ),
                "payload": payload,
            }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which unlike a URI isn't percent-encoded, to a filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))
