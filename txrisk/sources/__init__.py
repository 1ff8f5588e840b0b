"""Readers and writers for Parquet tables, CSV exports, JSON documents and keyed tables with upserts."""
