"""Declared schemas, readers and writers."""

from riskloom.sources.io import (
    conform,
    export_scores_csv,
    read_layer,
    read_raw,
    read_table,
    read_tables,
    schema_problems,
    write_layer,
    write_scores,
)
from riskloom.sources.schemas import RAW_SCHEMAS, RAW_TABLES, ROW_KEYS

__all__ = [
    "RAW_SCHEMAS", "RAW_TABLES", "ROW_KEYS", "conform", "export_scores_csv", "read_layer", "read_raw",
    "read_table", "read_tables", "schema_problems", "write_layer", "write_scores",
]
