"""Read and write web archives (WARC, ISO 28500).

Each record is a row with ``head`` (the raw WARC headers) and ``block`` (the content bytes).
Files are streamed, so a task holds one batch of records in memory, never a whole archive.
"""

from __future__ import annotations

import io
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, rtrim

from playledger.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from playledger.llm.shard_files import (
    repartition_files,
    get_attempt_file_name,
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
)
from playledger.sources.folders import Folder

# A record to write, as (head, block, output file extension).
OutputRecord = tuple[str, bytes, str]

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_LINE_BYTES = 1 << 20
_FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"(?m)\ncontent-length:\s*([0-9]+)\s*$")
_OTHER_HEADER_PATTERN = re.compile(r"\n(?!(?i:content-length:))([^\r\n]+)")


def field(name: str) -> Column:
    """Extract the first value of header ``name`` from ``head``, or null if missing or empty."""
    value = regexp_extract("head", rf"(?imd)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def parse_headers(head: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into ordered ``(name, value)`` pairs, joining folded lines."""
    if "\n " in head or "\n\t" in head:
        head = _FOLDED_LINE_PATTERN.sub(" ", head)
    lines = [line.partition(":") for line in head.split("\n")]
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every file in a directory or matching a glob, without reading it."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_archives(files_df: DataFrame) -> DataFrame:
    """Read the plain or gzipped archives in ``path`` as ``(path, head, block, error)`` rows.

    A truncated or corrupt file yields the records before the failure, followed by one row with
    only ``path`` and ``error`` set. Null paths are skipped.
    """
    return repartition_files(files_df.select("path")).mapInArrow(
        lambda batches: batch_records(_read_files(batches), _RECORD_SCHEMA),
        "path string, head string, block binary, error string",
    )


def write_archives(
    records: DataFrame, location: str, extension: Column | None = None, level: int = 1
) -> DataFrame:
    """Write ``records`` to an unused ``location`` and return ``(path, records)`` for each file.

    Each record is a separate gzip member, compressed at ``level``. Each task writes one file per
    value of ``extension``. ``Content-Length`` is recomputed, a null ``block`` is written as empty,
    and rows with a null ``head`` are skipped.
    """

    def to_output_records(batches: Iterator[pa.RecordBatch]) -> Iterator[OutputRecord]:
        return chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )

    limit_arrow_batch_size(records.sparkSession)
    output_df = records.filter("head IS NOT NULL").select(
        "head",
        coalesce("block", lit(b"")).alias("block"),
        (lit("warc") if extension is None else extension).alias("extension"),
    )
    return _write(output_df, to_output_records, location, level)


def convert_archives(
    files_df: DataFrame,
    convert: Callable[[dict], Iterable[OutputRecord]],
    location: str,
    level: int = 1,
) -> DataFrame:
    """Apply ``convert`` to each archive record and write the output like :func:`write_archives`.

    Each task streams its archives through a single Python process, so records are never serialized
    to the JVM. ``convert`` receives a :func:`read_archives` row as a dict, without null columns.
    """

    def to_output_records(batches: Iterator[pa.RecordBatch]) -> Iterator[OutputRecord]:
        return chain.from_iterable(map(convert, _read_files(batches)))

    return _write(
        repartition_files(files_df.select("path")), to_output_records, location, level
    )


def batch_records(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, bounded by the total size of ``head`` and ``block``."""
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += len(record.get("head", "")) + len(record.get("block", b""))
        if batch_bytes >= BATCH_BYTES // 4:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members without ``gzip.GzipFile``'s 128 KB copy per member."""

    def __init__(self, packed: io.BufferedIOBase):
        self._packed = packed
        self._member = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self._pending or self._packed.read(1 << 13)
        ) or self._member:
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            data = decompressor.decompress(compressed, len(buffer))
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if data:
                buffer[: len(data)] = data
                return len(data)
            if not compressed and self._member:
                raise EOFError("The file ends inside a gzip member.")
        return 0


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    paths = (
        path
        for batch in batches
        for path in batch["path"].to_pylist()
        if path is not None
    )
    return chain.from_iterable(map(_read_file, paths))


def _read_file(path: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), 1 << 20) as raw:
        stream = (
            io.BufferedReader(_MultiMemberGzipReader(raw))
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            while first_line := stream.readline(_MAX_LINE_BYTES):
                if first_line.strip():
                    yield {"path": path, **_read_record(first_line, stream)}
        except (ValueError, EOFError, zlib.error) as exc:
            yield {"path": path, "error": str(exc)}


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> dict:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version.")
    lines = takewhile(bool, map(bytes.rstrip, stream))
    head = b"\r\n".join(lines).decode(errors="replace")
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(f"\n{head.lower()}")):
        raise ValueError("A record has no Content-Length.")
    # Read in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks, remaining_bytes = [], int(length_match[1])
    while remaining_bytes:
        chunks.append(stream.read(min(remaining_bytes, BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("The file ends inside a record.")
        remaining_bytes -= len(chunks[-1])
    return {"head": head, "block": b"".join(chunks)}


def _write(
    df: DataFrame,
    to_output_records: Callable[[Iterator[pa.RecordBatch]], Iterator[OutputRecord]],
    location: str,
    level: int,
) -> DataFrame:
    spark = df.sparkSession
    write_partition = partial(
        _write_files, location=Folder(spark, location).full_name(), level=level
    )
    manifest_df = df.mapInArrow(
        lambda batches: write_partition(to_output_records(batches)),
        "file string, records long",
    )
    commit_manifest(manifest_df, location)
    return read_manifest(spark, location).select("path", "records")


def _write_files(
    records: Iterator[OutputRecord], location: str, level: int
) -> Iterator[pa.RecordBatch]:
    files = {}
    record_counts = Counter()
    stem = get_attempt_file_name()
    with ExitStack() as stack:
        for head, block, extension in records:
            file_name = f"{stem}.{extension}.gz"
            if file_name not in files:
                files[file_name] = stack.enter_context(create_file(location, file_name))
            other_headers = _OTHER_HEADER_PATTERN.findall(f"\n{head}")
            header_text = "\r\n".join(
                ["WARC/1.1", *other_headers, f"Content-Length: {len(block)}"]
            )
            record = b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)
            files[file_name].write(zlib.compress(record, level, _GZIP_WBITS))
            record_counts[file_name] += 1
    if record_counts:
        yield pa.record_batch(
            {"file": list(record_counts), "records": list(record_counts.values())}
        )
