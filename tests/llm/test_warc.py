import base64
import gzip
import hashlib
import json

import pytest

from playledger.llm import derivatives, warc, web_pages
from tests.llm.corpus import with_conflicting_columns

# A synthetic page, and synthetic HTTP responses covering different encodings and content types.
PAGE_HTML = """<!DOCTYPE html><title>Caf&eacute; <b></title><meta name=robots content='a > b'>
<style>p{}</style><SCRIPT src="/s.js">var t="</p>";</script><!-- <p>hidden</p> -->
<h1>One  <b>bo</b>ld</h1><p>1 < 2 &amp; é<br><a href="/x?a=1&amp;b=2">link</a>"""
EXPECTED_TEXT = "One bold\n1 < 2 & é\nlink"
GZIPPED_PAGE = gzip.compress(PAGE_HTML.encode())
RESPONSES = {
    "plain": (
        b"Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b",
        PAGE_HTML.encode(),
        EXPECTED_TEXT,
    ),
    "latin": (
        b"content-type: TEXT/HTML;\r\n charset=ISO-8859-1",
        PAGE_HTML.encode("latin-1"),
        EXPECTED_TEXT,
    ),
    "chunked": (
        b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
        b"a\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n"
        % (GZIPPED_PAGE[:10], len(GZIPPED_PAGE) - 10, GZIPPED_PAGE[10:]),
        EXPECTED_TEXT,
    ),
    "nested": (
        b"Content-Type: text/plain; charset=x",
        b"\r\n\r\nWARC/1.0",
        "\r\n\r\nWARC/1.0",
    ),
    "empty": (b"Content-Type: text/html", b"", ""),
    "long": (
        b"Content-Type: text/html",
        b"<p>word" * 100_000,
        "\n".join(["word"] * 100_000),
    ),
    "image": (b"Content-Type: image/png", b"\x89PNG\x00", None),
    "unpackable": (b"Content-Encoding: br", b"???", None),
}


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(record_type, name, block, payload=b""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{name}>\r\n"
        f"WARC-Date: 2020-02-02T02:02:02Z\r\nWARC-Target-URI: http://example.com/{name}\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def read_derived_records(spark, input_dir, output_dir):
    files = derivatives.build_derivatives(
        warc.list_archives(spark, str(input_dir)), str(output_dir)
    )
    rows = warc.read_archives(files).collect()
    return [
        (row.path[-6:-3], dict(warc.parse_headers(row["head"])), row.block)
        for row in rows
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_responses_produce_linked_wat_and_wet_records(spark, tmp_path, pack):
    records = [
        make_warc_record("warcinfo", "info", b"software: none"),
        make_warc_record("request", "get", b"GET /"),
    ]
    for name, (http_headers, body, _) in RESPONSES.items():
        block = b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (http_headers, body)
        records.append(make_warc_record("response", name, block, body))
    crawl_dir = tmp_path / "a crawl"
    crawl_dir.mkdir()
    (crawl_dir / "one.warc").write_bytes(b"".join(map(pack, records)))
    derived = read_derived_records(spark, crawl_dir, tmp_path / "out")

    by_key = {
        (file_type, headers["WARC-Refers-To"][1:-1]): (headers, block)
        for file_type, headers, block in derived
    }
    assert len(by_key) == len(derived) == 2 * len(RESPONSES) - 2
    for (file_type, name), (headers, block) in by_key.items():
        _, body, expected_text = RESPONSES[name]
        assert (
            headers["WARC-Type"] == {"wat": "metadata", "wet": "conversion"}[file_type]
        )
        assert headers["WARC-Target-URI"] == f"http://example.com/{name}"
        assert headers["WARC-Date"] == "2020-02-02T02:02:02Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1(body)
        assert headers["WARC-Block-Digest"] == sha1(block)
        if file_type == "wet":
            assert block.decode() == expected_text
            assert (
                by_key["wat", name][0]["WARC-Concurrent-To"]
                == headers["WARC-Record-ID"]
            )
        else:
            envelope = json.loads(block)["Envelope"]
            assert envelope["Payload-Digest-Valid"]
            assert ("Not-Converted" in envelope) == (expected_text is None)
            assert ["WARC-Record-ID", f"<{name}>"] in envelope["WARC-Headers"]

    envelope = json.loads(by_key["wat", "plain"][1])["Envelope"]
    assert envelope["HTTP-Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert envelope["Title"] == "Café <b>"
    assert envelope["Metas"] == [{"name": "robots", "content": "a > b"}]
    assert [link["url"] for link in envelope["Links"]] == ["/s.js", "/x?a=1&b=2"]


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # Deliberately corrupt inputs: a digest mismatch, truncated files and a non-WARC file.
    record = make_warc_record(
        "response", "a", b"HTTP/1.1 200 OK\r\n\r\nchanged", b"original"
    )
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "cut.warc").write_bytes(record + record[:-9])
    (crawl_dir / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:60]
    )
    (crawl_dir / "junk.warc").write_bytes(b"no archive")
    derived = read_derived_records(spark, crawl_dir, tmp_path / "out")
    wat_records = [
        json.loads(block) for file_type, _, block in derived if file_type == "wat"
    ]
    assert sum("Damage" in wat_record for wat_record in wat_records) == 3
    envelopes = [
        wat_record["Envelope"] for wat_record in wat_records if "Envelope" in wat_record
    ]
    assert [envelope["Payload-Digest-Valid"] for envelope in envelopes] == [
        False,
        False,
    ]


def test_build_derivatives_matches_derive_records(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + PAGE_HTML.encode()
    record_types = {"a": "response", "b": "\r\n\tRESPONSE", "response": "request"}
    archive = tmp_path / "one.warc"
    # Deliberately corrupt input: the file ends with an invalid trailing byte.
    archive.write_bytes(
        b"".join(
            make_warc_record(record_type, name, block)
            for name, record_type in record_types.items()
        )
        + b"?"
    )
    files = with_conflicting_columns(
        spark.createDataFrame([(str(archive),), (None,)], "path string")
    )

    rows = derivatives.derive_records(warc.read_archives(files)).collect()
    output_files = derivatives.build_derivatives(files, f"{tmp_path}/out")
    actual = warc.read_archives(output_files).select("head", "block").collect()
    expected = [
        (f"{header}\r\nContent-Length: {len(block)}", block) for header, block in rows
    ]
    assert len(rows) == 5 and sorted(map(tuple, actual)) == sorted(expected)


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark, tmp_path):
    rows = [(None, "WARC-Type: response", None, None)] * 2 + [(None, None, None, None)]
    records = spark.createDataFrame(
        rows, "path string, head string, block binary, error string"
    )
    first, second = derivatives.derive_records(
        with_conflicting_columns(records)
    ).collect()
    assert first == second and "Not-Converted" in json.loads(first.block)["Envelope"]
    files = warc.write_archives(
        with_conflicting_columns(records, "extension"), f"{tmp_path}/some"
    )
    assert [row.block for row in warc.read_archives(files).collect()] == [b"", b""]
    empty_df = warc.write_archives(records.limit(0), f"{tmp_path}/none")
    assert derivatives.build_derivatives(empty_df, f"{tmp_path}/out").collect() == []


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a href='", "<a ", "<", '<a b="" ', "&#"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert web_pages.parse_html("seen<p>" + opening * 100_000).text.startswith("seen")
