"""Derive metadata (WAT) and plain-text (WET) records from the responses in a web archive.

Both reference their response in ``WARC-Refers-To`` and carry its URI, date and payload digest. The
metadata record retains all WARC and HTTP headers and references the conversion record. Record ids
are derived deterministically from the response, so a retried task writes identical records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lower

from playledger.llm import warc
from playledger.llm.batches import limit_arrow_batch_size
from playledger.llm.warc import batch_records, parse_headers
from playledger.llm.web_pages import parse_response, read_page

_DERIVED_SCHEMA = pa.schema({"head": pa.string(), "block": pa.binary()})
_HASH_FUNCTIONS = {
    name: getattr(hashlib, name) for name in ("md5", "sha1", "sha256", "sha512")
}
_JSON_ENCODER = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
)


def build_derivatives(files: DataFrame, location: str) -> DataFrame:
    """Convert the archives in ``path`` to ``.wat.gz`` and ``.wet.gz`` files and list the outputs.

    The files contain the records described in :func:`derive_records`. Each task streams its
    archives to its own output files, so no records are shuffled.
    """
    return warc.convert_archives(
        files, lambda row: _derive_from_record(**row), location
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Return ``(head, block)`` for the records derived from :func:`warc.read_archives` rows.

    Every response produces a metadata record, even if empty or malformed, and duplicate responses
    produce identical records. HTML and plain-text responses also produce a conversion record; for
    the rest, ``Not-Converted`` in the metadata gives the reason. A declared digest is kept and
    verified, and a missing one is computed. A corrupt archive produces a metadata record that
    reports the error. Other record types are skipped.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        derived = (record for row in rows for record in _derive_from_record(**row))
        return batch_records(
            ({"head": head, "block": block} for head, block, _ in derived),
            _DERIVED_SCHEMA,
        )

    limit_arrow_batch_size(records.sparkSession)
    is_candidate = lower("head").contains("response") | isnotnull("error")
    candidates = records.filter(is_candidate).select("path", "head", "block", "error")
    return candidates.mapInArrow(derive_batches, "head string, block binary")


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _derive_from_record(
    path: str | None,
    head: str | None = None,
    block: bytes | None = None,
    error: str | None = None,
) -> Iterator[warc.OutputRecord]:
    container = {"Filename": (path or "").rpartition("/")[2]}
    if error is not None:
        metadata = _encode_json({"Container": container, "Damage": error})
        yield _build_record(
            "metadata",
            _make_record_id("damage", path),
            {},
            "application/json",
            metadata,
        )
        return

    fields, block = parse_headers(head), block or b""
    headers = {name.lower(): value for name, value in reversed(fields)}
    if headers.get("warc-type", "").lower() != "response":
        return
    response = parse_response(block)
    payload_digest = headers.get("warc-payload-digest") or digest(response.payload)
    source_id = headers.get("warc-record-id") or f"{head}{payload_digest}"
    inherited_headers = {
        "WARC-Refers-To": headers.get("warc-record-id"),
        "WARC-Target-URI": headers.get("warc-target-uri"),
        "WARC-Date": headers.get("warc-date"),
        "WARC-Source-Payload-Digest": payload_digest,
    }
    envelope = {
        "WARC-Headers": fields,
        "Block-Digest-Valid": _verify_digest(headers.get("warc-block-digest"), block),
        "Payload-Digest-Valid": _verify_digest(
            headers.get("warc-payload-digest"), response.payload
        ),
        "Payload-Length": len(response.payload),
        "HTTP-Status": response.status,
        "HTTP-Headers": response.headers,
    }
    try:
        page = read_page(response)
    except ValueError as exc:
        envelope["Not-Converted"] = str(exc)
    else:
        envelope |= {"Title": page.title, "Metas": page.metas, "Links": page.links}
        conversion_id = _make_record_id("conversion", source_id)
        text = page.text.encode(errors="replace")
        yield _build_record(
            "conversion",
            conversion_id,
            inherited_headers,
            "text/plain; charset=utf-8",
            text,
        )
        inherited_headers["WARC-Concurrent-To"] = conversion_id
    metadata = _encode_json({"Container": container, "Envelope": envelope})
    yield _build_record(
        "metadata",
        _make_record_id("metadata", source_id),
        inherited_headers,
        "application/json",
        metadata,
    )


def _build_record(
    record_type: str,
    record_id: str,
    inherited_headers: dict,
    content_type: str,
    block: bytes,
) -> warc.OutputRecord:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **inherited_headers,
        "WARC-Date": inherited_headers.get("WARC-Date") or "1970-01-01T00:00:00Z",
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value]
    return "\r\n".join(lines), block, "wat" if record_type == "metadata" else "wet"


def _make_record_id(kind: str, source_id: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}').urn}>"


def _encode_json(value: dict) -> bytes:
    return _JSON_ENCODER.encode(value).encode(errors="replace")


def _verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Verify a hex or Base32 digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in _HASH_FUNCTIONS:
        return None
    actual = _HASH_FUNCTIONS[algorithm](data).digest()
    return value == actual.hex() or value.rstrip("=") == _encode_base32(actual)


def _encode_base32(data: bytes) -> str:
    return base64.b32encode(data).decode().lower().rstrip("=")
