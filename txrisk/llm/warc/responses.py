"""Parse archived HTTP responses and extract the text, title and links from their bodies."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

import zstandard

from txrisk.llm.warc.records import Fields, fields_to_dict, parse_header

# HTML elements that start a new line in the extracted text.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)
HTML_TYPES = ("text/html", "application/xhtml+xml")

# Bodies that exceed this size when decompressed are treated as decompression bombs and reported, not converted.
MAX_INFLATED_BYTES = 2**28

_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_START = re.compile(rb"\s*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE)

# Unclosed markup extends to the end of the page, as in a browser. This also keeps matching linear-time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|template|title)(?=[\s>/])[^>]*+>?(?P<inside>.*?)(?:</(?P=raw)\s*>|\Z)
      | /?(?P<element>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


class UnreadableBodyError(ValueError):
    """Raised when text cannot be extracted from a response body. The message is a short error code."""


@dataclass
class ParsedPage:
    """The visible text, title and links of a response body. Links are not resolved, so they may be relative."""

    text: str
    title: str | None = None
    links: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Response:
    """An HTTP response. `payload` is the raw body, which may still be chunked or compressed."""

    status_line: str
    fields: Fields
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse a WARC record block. A non-HTTP block is treated entirely as payload."""
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        header_end = _HEADER_END.search(block)
        return cls(
            *parse_header(block[: header_end.start()].decode("latin-1")),
            block[header_end.end() :],
        )

    def page(self) -> ParsedPage:
        """Decode the body and extract its plain text. A missing content type defaults to HTML."""
        if not self.status_line:
            raise UnreadableBodyError("not_http")
        headers = {
            name: value.lower() for name, value in fields_to_dict(self.fields).items()
        }
        content_type = headers.get("content-type") or HTML_TYPES[0]
        if not content_type.startswith(("text/", *HTML_TYPES)):
            raise UnreadableBodyError("not_text")
        body = (
            _decode_chunked(self.payload)
            if "chunked" in headers.get("transfer-encoding", "")
            else self.payload
        )
        text = _decode(
            _decompress(body, headers.get("content-encoding", "")), content_type
        )
        return (
            parse_html(text)
            if content_type.startswith(HTML_TYPES)
            else ParsedPage(text)
        )


def parse_html(source: str) -> ParsedPage:
    """Extract the text, title and links from HTML.

    The text has one line per block element, with entities unescaped, whitespace collapsed, and scripts and styles
    removed.
    """
    fragments = [""]
    title = None
    links = []
    position = 0
    for markup in _MARKUP.finditer(source):
        fragments.append(source[position : markup.start()].replace("\n", " "))
        position = markup.end()
        element = (markup["element"] or markup["raw"] or "").lower()
        if element in BLOCK_ELEMENTS:
            fragments.append("\n")
        elif element == "a" and (href_match := _HREF.search(markup["attributes"])):
            links.append(_unescape(href_match[href_match.lastindex]))
        elif element == "title" and title is None:
            title = " ".join(_unescape(markup["inside"] or "").split())
    fragments.append(source[position:].replace("\n", " "))
    lines = (
        " ".join(line.split()) for line in _unescape("".join(fragments)).split("\n")
    )
    return ParsedPage("\n".join(filter(None, lines)), title, links)


def _unescape(text: str) -> str:
    """Unescape character references, first replacing overlong numeric ones that can make `html.unescape` fail."""
    return html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, unless the crawler already decoded the payload but kept the header."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_START.match(payload, position):
        position = min(chunk_header.end() + int(chunk_header[1], 16), len(payload))
        chunks.append(payload[chunk_header.end() : position])
    return b"".join(chunks) if chunks else payload


def _decompress(body: bytes, content_encoding: str) -> bytes:
    if content_encoding in ("", "identity"):
        return body
    try:
        if content_encoding in ("gzip", "x-gzip", "deflate"):
            has_header = body.startswith((b"\x1f\x8b", b"\x78"))
            wbits = zlib.MAX_WBITS + 32 if has_header else -zlib.MAX_WBITS
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        elif content_encoding == "zstd":
            decompressed = (
                zstandard.ZstdDecompressor()
                .stream_reader(body)
                .read(MAX_INFLATED_BYTES + 1)
            )
        else:
            raise UnreadableBodyError("unknown_content_encoding")
    except (zlib.error, zstandard.ZstdError) as error:
        raise UnreadableBodyError("damaged_content_encoding") from error
    if len(decompressed) > MAX_INFLATED_BYTES:
        raise UnreadableBodyError("inflates_too_far")
    return decompressed


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the first usable charset: byte order mark, HTTP header, declaration near the start, then UTF-8."""
    bom_encodings = [
        encoding for bom, encoding in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for encoding in bom_encodings + _CHARSET.findall(
        f"{content_type} {body[:1024].decode('latin-1')}"
    ):
        try:
            return body.decode(encoding, errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
