"""Readers and writers for file trees, Parquet folders and catalog tables."""

from starlane.sources.readers import csv_scan, json_scan, load_manifest, text_scan, with_source_file
from starlane.sources.sinks import (
    clustered_sink,
    csv_sink,
    parquet_sink,
    partitioned_sink,
    replace_table,
    reset_tables,
)

__all__ = [
    "clustered_sink",
    "csv_scan",
    "csv_sink",
    "json_scan",
    "load_manifest",
    "parquet_sink",
    "partitioned_sink",
    "replace_table",
    "reset_tables",
    "text_scan",
    "with_source_file",
]
