"""Derive a metadata record and a plain-text conversion record from each WARC response record."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, trim
from pyspark.sql.pandas.types import from_arrow_schema

from txrisk.llm.columns import utf8_bytes
from txrisk.llm.warc.records import (
    fields_to_dict,
    header_field,
    to_arrow_batches,
    parse_header,
)
from txrisk.llm.warc.responses import ParsedPage, Response, UnreadableBodyError
from txrisk.session import distribute_package

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_DERIVED_RECORD_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("warc_type", "record_id", "refers_to", "target_uri", "header")
    }
    | {"block": pa.binary()}
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def derive_records(records: DataFrame) -> DataFrame:
    """Derive two records from each response in `records` (columns `header` and `block`), without a shuffle.

    The `metadata` record is JSON containing the response's WARC and HTTP fields in their original order, its declared
    digests and their verification results, and the page title and links. The `conversion` record contains the full
    page text. Both refer to the response, reference each other via `WARC-Concurrent-To`, and inherit its target URI
    and date. Their ids are derived from the response id, so reruns are byte-identical. The result can be passed
    directly to `write_warc`; its columns are `warc_type`, `record_id`, `refers_to`, `target_uri`, `header` and `block`.

    Other record types and rows with a null header are skipped. A null, empty, non-HTTP, non-text or corrupt block
    produces an empty conversion record and a `problem` code in the metadata. A missing response id is generated from
    a content hash, and a missing date defaults to `UNKNOWN_DATE`. Duplicate rows produce duplicate records, other
    columns are ignored, and empty input produces an empty result.
    """
    distribute_package(records.sparkSession)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in zip(*batch.columns))
        rows = (
            row
            for header, block in input_rows
            for row in derive_from(header.as_py(), block.as_py() or b"")
        )
        return to_arrow_batches(rows, _DERIVED_RECORD_SCHEMA)

    responses = records.where(
        lower(trim(header_field(col("header"), "WARC-Type"))) == "response"
    )
    return responses.select(
        utf8_bytes(col("header")).alias("header"), "block"
    ).mapInArrow(derive_batches, from_arrow_schema(_DERIVED_RECORD_SCHEMA))


def derive_from(header: bytes, block: bytes) -> Iterator[tuple]:
    """Yield the metadata and conversion records for one response, as rows matching `_DERIVED_RECORD_SCHEMA`."""
    version, warc_fields = parse_header(header.decode(errors="replace"))
    source_fields = fields_to_dict(warc_fields)
    source_id = source_fields.get("warc-record-id") or _make_record_id(header + block)
    response = Response.parse(block)
    try:
        page, error_code = response.page(), None
    except UnreadableBodyError as error:
        page, error_code = ParsedPage(""), str(error)

    metadata = {
        "warc_version": version,
        "warc_fields": warc_fields,
        "http_status_line": response.status_line,
        "http_fields": response.fields,
        "block": _describe_content(block, source_fields.get("warc-block-digest")),
        "payload": _describe_content(
            response.payload, source_fields.get("warc-payload-digest")
        ),
        "title": page.title,
        "links": page.links,
        "problem": error_code,
    }
    contents = {
        "metadata": json.dumps(metadata).encode(),
        "conversion": page.text.encode(errors="replace"),
    }
    record_ids = {
        warc_type: _make_record_id(f"{warc_type} {source_id}".encode())
        for warc_type in contents
    }
    target_uri = source_fields.get("warc-target-uri")
    for (warc_type, content), concurrent_id in zip(
        contents.items(), reversed(record_ids.values())
    ):
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": source_fields.get("warc-date") or UNKNOWN_DATE,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Block-Digest": sha1_digest(content),
            "Content-Type": _CONTENT_TYPES[warc_type],
            "Content-Length": str(len(content)),
        }
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items() if value),
        ]
        yield warc_type, record_ids[warc_type], source_id, target_uri, "\r\n".join(
            lines
        ), content


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format conventionally used by crawlers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _make_record_id(name: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _describe_content(content: bytes, declared_digest: str | None) -> dict:
    """Return the content's length, digest and verification result.

    `verified` is None if no digest was declared or its algorithm is unsupported.
    """
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    verified = None
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        verified = value == actual.hex() or value.rstrip("=") == base64.b32encode(
            actual
        ).decode().lower().rstrip("=")
    return {
        "length": len(content),
        "digest": declared_digest or sha1_digest(content),
        "verified": verified,
    }
