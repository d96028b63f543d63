"""Readers and writers: raw text shards, Parquet layers and mart files."""

from cadastra.sources.layers import LayerStore
from cadastra.sources.parquet import (
    overwrite_parquet,
    path_exists,
    write_partitioned_by,
    write_single_sorted_file,
)
from cadastra.sources.text import RAW_TEXT_OPTIONS, raw_text_schema, read_raw_text

__all__ = [
    "LayerStore",
    "RAW_TEXT_OPTIONS",
    "overwrite_parquet",
    "path_exists",
    "raw_text_schema",
    "read_raw_text",
    "write_partitioned_by",
    "write_single_sorted_file",
]
