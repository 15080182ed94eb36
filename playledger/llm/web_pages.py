"""Parse an HTTP response and extract its headers and the page's text, title and links."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass, field
from itertools import compress
from operator import concat

from playledger.llm.warc import parse_headers

# Inline elements do not start a new line. Neither do comments, whose tag is None.
_INLINE_TAGS = """a abbr b bdi bdo cite code del em font i img ins kbd mark q s samp small span strong
    sub sup time tt u var wbr""".split()
_NON_BREAKING_TAGS = {None, *_INLINE_TAGS, *(f"/{name}" for name in _INLINE_TAGS)}

# Unclosed markup matches to the end of the input, so no alternative has to backtrack.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (?P<tag> (?P<raw>script|style|title|template)(?![^\s/>]) | /?[a-z][^\s/>]* )
          (?P<attributes> (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* ) >?
          (?(raw) (?P<content>.*?) (?: </(?P=raw)\s*> | \Z ) ) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LINK_ATTRIBUTE_PATTERN = re.compile("href|src", re.IGNORECASE)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)(?:;[^\r\n]*)? *\r?\n")

# HTML must declare its character set within this many bytes.
_CHARSET_SNIFF_BYTES = 1024

# A body that exceeds this size when decompressed is rejected as a decompression bomb.
_MAX_DECOMPRESSED_BYTES = 1 << 27


@dataclass
class Response:
    """An HTTP response with its raw ``payload``. ``status`` is ``None`` without a status line."""

    status: int | None
    headers: list[tuple[str, str]]
    payload: bytes

    def header(self, name: str) -> str:
        return next(
            (value.lower() for key, value in self.headers if key.lower() == name), ""
        )


@dataclass
class Page:
    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_response(block: bytes) -> Response:
    if not (status_match := re.match(rb"HTTP/[0-9.]+ +([0-9]{3})[^\r\n]*", block)):
        return Response(None, [], block)
    head, *payload = re.split(rb"\n\r?\n", block[status_match.end() :], maxsplit=1)
    return Response(
        int(status_match[1]), parse_headers(head.decode("latin-1")), b"".join(payload)
    )


def read_page(response: Response) -> Page:
    """Parse an HTML or plain-text response. Raise ``ValueError`` if unsupported or unreadable."""
    content_type = response.header("content-type")
    if response.status is None or not re.match(
        r"$|text/(html|plain)|application/xhtml", content_type
    ):
        raise ValueError("not a text or HTML response")
    body = _decode_body(response)
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    try:
        source = body.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        source = body.decode(errors="replace")
    source = source.removeprefix("\ufeff")
    return Page(source) if content_type.startswith("text/plain") else parse_html(source)


def parse_html(source: str) -> Page:
    """Extract the visible text, title, meta tags and links from HTML.

    The text has one line per block element, with entities unescaped and whitespace collapsed.
    """
    # NUL is not valid in HTML, so it can serve as the line break sentinel.
    parts = _MARKUP_PATTERN.split(source.replace("\0", "\ufffd"))
    texts, tag_names, _, attributes, contents = (parts[group::5] for group in range(5))
    tags = [name and name.lower() for name in tag_names]
    separators = ["" if tag in _NON_BREAKING_TAGS else "\0" for tag in tags]
    lines = filter(None, "".join(map(concat, texts, [*separators, ""])).split("\0"))
    page = Page("\n".join(filter(None, map(_normalize_whitespace, lines))))
    if "title" in tags:
        page.title = _normalize_whitespace(contents[tags.index("title")])
    for tag, raw_attrs in compress(zip(tags, attributes), attributes):
        if tag != "meta" and not _LINK_ATTRIBUTE_PATTERN.search(raw_attrs):
            continue
        attr_matches = _ATTRIBUTE_PATTERN.findall(raw_attrs)
        attrs = {
            name.lower(): html.unescape("".join(value)) for name, *value in attr_matches
        }
        if tag == "meta":
            page.metas.append(attrs)
        elif url := attrs.get("href") or attrs.get("src"):
            page.links.append({"tag": tag, "url": url})
    return page


def _normalize_whitespace(text: str) -> str:
    text = html.unescape(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _decode_body(response: Response) -> bytes:
    body = response.payload
    if "chunked" in response.header("transfer-encoding") and _CHUNK_SIZE_PATTERN.match(
        body
    ):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
            chunk_size := int(size_match[1], 16)
        ):
            offset = min(len(body), size_match.end() + chunk_size)
            chunks.append(body[size_match.end() : offset])
        body = b"".join(chunks)
    if (encoding := response.header("content-encoding")) in ("", "identity"):
        return body
    try:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        body = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        raise ValueError(f"cannot unpack the content encoding {encoding}") from None
    if decompressor.unconsumed_tail:
        raise ValueError("the body unpacks to more than 128 MB")
    return body
