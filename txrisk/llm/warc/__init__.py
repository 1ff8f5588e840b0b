"""Read and write web archive (WARC, ISO 28500) records, and extract metadata and text from responses."""

from txrisk.llm.warc.derivatives import derive_records
from txrisk.llm.warc.records import header_field, read_warc, write_warc

__all__ = ["derive_records", "header_field", "read_warc", "write_warc"]
