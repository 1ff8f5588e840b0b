"""Tests for WARC reading, writing and conversion. All pages are synthetic, and some files are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpus import generate_prose, with_conflicting_columns
from txrisk.frames import create_small_df
from txrisk.llm.warc import derive_records, read_warc, responses, write_warc
from txrisk.llm.warc.derivatives import UNKNOWN_DATE, derive_from
from txrisk.llm.warc.records import split_records
from txrisk.llm.warc.responses import parse_html

PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute;  news</title><script>var p = "</p>";</script></head>
<body><!-- <p>hidden --><h1>Open
today</h1><p>1 &lt; 2, <b>really</b><br><a title="a > b" HREF='/menu?a=1&amp;b=2'>Menu</a><p>3 < 4"""
PAGE_TEXT = "Open today\n1 < 2, really\nMenu\n3 < 4"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *fields):
    return "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body


def record(block, *fields, kind="response"):
    return (
        "\r\n".join(
            ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block)}"]
        ),
        block,
    )


def make_warc_bytes(*records):
    return b"".join(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def make_records_df(spark, records):
    return create_small_df(spark, records, "header string, block binary")


def parse_header_fields(header):
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:])


def test_response_yields_linked_metadata_and_conversion_records_preserving_headers_and_digests(
    spark,
):
    block = http(
        PAGE.encode(),
        "Set-Cookie: a",
        "Content-Type: text/html",
        "Set-Cookie: b,\r\n c",
    )
    source_fields = {
        "WARC-Record-ID": "<urn:made-up:1>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "http://example.com/",
        "WARC-Payload-Digest": sha1(PAGE.encode()),
        "WARC-Block-Digest": "sha256:00",
    }
    response = record(
        block, *(f"{name}: {value}" for name, value in source_fields.items())
    )
    metadata, conversion = derive_records(
        make_records_df(spark, [record(b"GET /", kind="request"), response])
    ).collect()

    for row, sibling, kind in (
        (metadata, conversion, "metadata"),
        (conversion, metadata, "conversion"),
    ):
        assert parse_header_fields(row.header).items() >= {
            ("WARC-Type", kind),
            ("WARC-Record-ID", row.record_id),
            ("WARC-Refers-To", source_fields["WARC-Record-ID"]),
            ("WARC-Concurrent-To", sibling.record_id),
            ("WARC-Date", source_fields["WARC-Date"]),
            ("WARC-Target-URI", source_fields["WARC-Target-URI"]),
            ("WARC-Block-Digest", sha1(row.block)),
            ("Content-Length", str(len(row.block))),
        }
    metadata_json = json.loads(metadata.block)
    assert (
        conversion.block.decode() == PAGE_TEXT
        and metadata.record_id != conversion.record_id
    )
    assert dict(metadata_json["warc_fields"]) == parse_header_fields(response[0])
    assert metadata_json["http_fields"] == [
        ["Set-Cookie", "a"],
        ["Content-Type", "text/html"],
        ["Set-Cookie", "b, c"],
    ]
    assert metadata_json["payload"] == {
        "length": len(PAGE),
        "digest": source_fields["WARC-Payload-Digest"],
        "verified": True,
    }
    assert metadata_json["block"] == {
        "length": len(block),
        "digest": "sha256:00",
        "verified": False,
    }
    assert (metadata_json["title"], metadata_json["links"]) == (
        "Caf\xe9 news",
        ["/menu?a=1&b=2"],
    )


@pytest.mark.parametrize(
    ("block", "text", "problem"),
    [
        (
            http(
                b"4\r\n<p>a\r\n2;x=y\r\nb\n\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "ab",
            None,
        ),
        (http(gzip.compress(b"<p>ab"), "Content-Encoding: GZIP"), "ab", None),
        (
            http(zlib.compress(b"<p>ab", wbits=-15), "Content-Encoding: deflate"),
            "ab",
            None,
        ),
        (http(zstandard.compress(b"<p>ab"), "Content-Encoding: zstd"), "ab", None),
        (
            http(b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            "caf\xe9",
            None,
        ),
        (
            http(
                b'<meta charset="cp1252">\x80',
                "Content-Type: text/html; charset=nonsense",
            ),
            "\N{EURO SIGN}",
            None,
        ),
        (http("<b>  a".encode("utf-16"), "Content-Type: text/plain"), "<b>  a", None),
        (http(b"\x89PNG", "Content-Type: image/png"), "", "not_text"),
        (
            http(b"\x1f\x8bnonsense", "Content-Encoding: gzip"),
            "",
            "damaged_content_encoding",
        ),
        (http(b"abc", "Content-Encoding: br"), "", "unknown_content_encoding"),
        (
            http(gzip.compress(bytes(2000)), "Content-Encoding: gzip"),
            "",
            "inflates_too_far",
        ),
        (b"", "", "not_http"),
    ],
    ids=range(12),
)
def test_decodes_http_body_or_records_error(monkeypatch, block, text, problem):
    monkeypatch.setattr(responses, "MAX_INFLATED_BYTES", 1000)
    metadata, conversion = derive_from(b"WARC/1.1", block)
    assert (conversion[-1].decode(), json.loads(metadata[-1])["problem"]) == (
        text,
        problem,
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<!", "<style "]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert parse_html("kept" + opening * 100_000).text == "kept"


def test_out_of_range_character_reference_becomes_replacement_character():
    assert parse_html(f"a&#{'9' * 5000};b").text == "a\N{REPLACEMENT CHARACTER}b"


def test_reports_corrupt_records_and_continues_reading():
    valid_record = record(b"WARC/1.0\r\n\r\n\x00\xff")
    content = (
        make_warc_bytes(valid_record)
        + b"junk\nmore junk\nWARC/1.0\r\n\r\nlost\n"
        + make_warc_bytes(valid_record, record(b"cut off"))[:-8]
    )
    assert [error for *_, error in split_records(content)] == [
        None,
        "not_a_record",
        "no_length",
        None,
        "truncated",
    ]
    gzip_members = gzip.compress(make_warc_bytes(valid_record)) * 2
    assert list(split_records(gzip_members + b"junk")) == [
        (*valid_record, None),
        (*valid_record, None),
        (None, None, "damaged_gzip"),
    ]
    assert list(split_records(b"")) == []


@pytest.mark.parametrize(
    ("compression", "inflate"), [("none", bytes), ("gzip", gzip.decompress)]
)
def test_written_files_match_expected_bytes_and_round_trip(
    spark, output, compression, inflate
):
    records = [
        record(bytes(range(256)) * 20_000),
        record(b""),
        record(b"\r\n\r\n"),
        record(b""),
    ]
    write_warc(
        make_records_df(spark, [*records, (None, b"no header")]).coalesce(1),
        output,
        compression,
    )
    (path,) = Path(output).glob("part-*")
    assert inflate(path.read_bytes()) == make_warc_bytes(*records)
    assert read_warc(spark, output).drop("path").collect() == [
        (*expected, None) for expected in records
    ]


def test_each_record_starts_a_new_gzip_member(spark, output):
    records = [record(b"small"), record(bytes(2**24)), record(b"last")]
    write_warc(make_records_df(spark, records).coalesce(1), output)
    (path,) = Path(output).glob("part-*")
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(path.read_bytes()) == make_warc_bytes(records[0])
    assert gzip.decompress(decompressor.unused_data) == make_warc_bytes(*records[1:])


def test_handles_nulls_long_pages_duplicates_column_conflicts_and_empty_input(spark):
    long_text = generate_prose(1, 100_000)
    records = [
        (None, b"x"),
        *[(record(b"")[0], None)] * 2,
        record(http(long_text.replace("\n", "<p>").encode())),
    ]
    records_df = with_conflicting_columns(make_records_df(spark, records), "warc_type")
    conversions = (
        derive_records(records_df).filter("warc_type = 'conversion'").collect()
    )
    assert sorted(row.block.decode() for row in conversions) == ["", "", long_text]
    assert all(row.target_uri is None for row in conversions)
    assert len({row.refers_to for row in conversions}) == 2
    assert parse_header_fields(conversions[0].header)["WARC-Date"] == UNKNOWN_DATE
    assert derive_records(records_df.limit(0)).count() == 0
