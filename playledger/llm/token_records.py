"""Storage of token ids as length-delimited binary records, with an offset index for random access.

A shard ``NAME.rec`` holds one record per document. All numbers are little-endian::

    uint64 length | uint32 masked CRC-32 of the length | ids | uint32 masked CRC-32 of the ids

Ids take two bytes if the vocabulary fits, otherwise four. Masking keeps the checksum reliable for
data with embedded checksums. ``NAME.rec.idx`` has one ``INDEX_ENTRY_DTYPE`` entry per record, so
any record can be read with two seeks. The manifest lists the shards, whose names sort in document
order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, xxhash64

from playledger.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    lists_from_offsets,
    iter_releasing_memory,
)
from playledger.llm.byte_bpe import BatchTokenizer
from playledger.llm.documents import valid_utf8_text
from playledger.llm.shard_files import (
    repartition_files,
    get_attempt_file_name,
    commit_manifest,
    create_file,
    open_file,
    read_manifest,
)
from playledger.sources.folders import Folder

INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("has_id", "<u4")]
)

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_BYTES = _LENGTH_BYTES + _CHECKSUM_BYTES
_FRAME_BYTES = _HEADER_BYTES + _CHECKSUM_BYTES
_MASK_DELTA = 0xA282EAD8


def frame_record(payload: bytes) -> bytes:
    """Frame ``payload`` as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def write_token_records(
    docs: DataFrame, location: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each full text, append ``end_id`` and write shards to an unused ``location``.

    Each row produces one record, in ascending ``doc_id`` order. Null ids sort last, and ties are
    broken by a hash of the text. A null or empty text yields only the end id. Texts are shuffled
    once, range-partitioned by id, and each partition becomes a shard.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    write_shard = partial(
        _write_shard,
        location=Folder(spark, location).full_name(),
        definition=Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id=end_id,
    )
    sorted_docs = docs.select("doc_id", "text").orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    prepared_docs = sorted_docs.select(
        expr("bigint(doc_id) AS doc_id"), valid_utf8_text().alias("text")
    )
    shards = prepared_docs.mapInArrow(
        write_shard, "file string, records long, tokens long, id_bytes long"
    )
    commit_manifest(shards, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, path, offset, id_bytes)`` per record from the index files.

    ``start`` is the total number of tokens in all preceding records.
    """
    schema = "doc_id long, start long, n_tokens long, path string, offset long, id_bytes long"
    return _list_shards(spark, location).mapInArrow(_read_indexes, schema)


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return ``index`` in a random order determined only by ``seed``. Records are not rewritten."""
    return index.orderBy(xxhash64(lit(seed), "start"), "start")


def read_records(index: DataFrame, packed: bool = False) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for any rows of :func:`read_index`, preserving order.

    If ``packed`` is set, ``ids`` is a single binary value of little-endian unsigned 32-bit integers
    instead of an array. A record with an invalid length or checksum fails the job.
    """
    return index.mapInArrow(
        partial(_read_records, packed=packed), _record_schema(packed)
    )


def read_all_records(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Like :func:`read_records` on the full index, but with one Python worker per task, not two."""
    return _list_shards(spark, location).mapInArrow(
        lambda shards: _read_records(_read_indexes(shards), packed),
        _record_schema(packed),
    )


def _list_shards(spark: SparkSession, location: str) -> DataFrame:
    preceding_tokens = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    return repartition_files(
        read_manifest(spark, location).withColumn("start", preceding_tokens)
    )


def _record_schema(packed: bool) -> str:
    return f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) % 2**32).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], location: str, definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Spark allocates one core per task, so the tokenizer should not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = BatchTokenizer(definition)
    id_dtype = np.dtype(
        "<u2" if max(end_id + 1, len(tokenizer.token_bytes)) <= 1 << 16 else "<u4"
    )
    end_bytes = np.array(end_id, id_dtype).tobytes()
    file_name = f"{get_attempt_file_name()}.rec"
    num_records = 0
    num_tokens = 0
    with (
        create_file(location, file_name) as shard_file,
        create_file(location, f"{file_name}.idx") as index_file,
    ):
        for batch in iter_releasing_memory(chain([first_batch], batches)):
            encoded = tokenizer.encode(batch["text"])
            split_points = encoded.offsets.to_numpy()[1:-1]
            sequences = np.split(
                encoded.values.to_numpy().astype(id_dtype), split_points
            )
            entries = np.zeros(len(batch), INDEX_ENTRY_DTYPE)
            for row, (doc_id, ids) in enumerate(
                zip(batch["doc_id"].to_pylist(), sequences)
            ):
                entries[row] = (
                    doc_id or 0,
                    shard_file.tell(),
                    len(ids) + 1,
                    doc_id is not None,
                )
                shard_file.write(frame_record(ids.tobytes() + end_bytes))
            index_file.write(entries.tobytes())
            num_records, num_tokens = num_records + len(entries), num_tokens + int(
                entries["n_tokens"].sum()
            )
    manifest_row = {
        "file": file_name,
        "records": num_records,
        "tokens": num_tokens,
        "id_bytes": id_dtype.itemsize,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = shard["start"]
        with open_file(f"{shard['path']}.idx") as index_file:
            if index_file.size() != shard["records"] * INDEX_ENTRY_DTYPE.itemsize:
                raise ValueError(f"The index of {shard['path']} is damaged.")
            while chunk := index_file.read(INDEX_ENTRY_DTYPE.itemsize << 14):
                entries = np.frombuffer(chunk, INDEX_ENTRY_DTYPE)
                lengths = entries["n_tokens"].astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"], mask=entries["has_id"] == 0
                        ),
                        "start": start + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "path": pa.repeat(shard["path"], len(entries)),
                        "offset": entries["offset"],
                        "id_bytes": pa.repeat(shard["id_bytes"], len(entries)),
                    }
                )
                start += lengths.sum()


def _read_records(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_tokens"]) * 4 // BATCH_BYTES
        for chunk_id in np.unique(chunk_ids):
            entries = batch.filter(chunk_ids == chunk_id)
            sequences = _fetch_token_ids(entries)
            if packed:
                ids = pa.array(
                    (seq.astype("<u4").tobytes() for seq in sequences), pa.binary()
                )
            else:
                offsets = np.cumsum([0, *map(len, sequences)])
                ids = lists_from_offsets(
                    np.concatenate(sequences).astype(np.int32), offsets
                )
            yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )


def _fetch_token_ids(entries: pa.RecordBatch) -> list[np.ndarray]:
    """Read and verify each entry's token ids. Each shard is opened once and read in offset order."""
    sequences = {}
    for path, shard_entries in (
        entries.to_pandas().sort_values("offset").groupby("path")
    ):
        with open_file(path) as shard_file:
            for entry in shard_entries.itertuples():
                size = _FRAME_BYTES + entry.n_tokens * entry.id_bytes
                record = shard_file.read_at(size, entry.offset)
                payload = record[_HEADER_BYTES:-_CHECKSUM_BYTES]
                if len(record) != size or record != frame_record(payload):
                    raise ValueError(
                        f"The record at byte {entry.offset} of {path} is damaged."
                    )
                sequences[entry.Index] = np.frombuffer(payload, f"<u{entry.id_bytes}")
    return [sequences[row] for row in range(len(entries))]
