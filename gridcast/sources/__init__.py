"""Readers and writers: raw exports, tables, documents, JSON lines, models, JDBC."""

from gridcast.sources.tables import (
    DOCUMENT_SCHEMA,
    ENERGY_MEASURES,
    RAW_TABLES,
    read_csv_columns,
    read_documents,
    read_table,
    write_documents,
    write_json_lines,
    write_table,
)
from gridcast.sources.joins import broadcast_if_small

__all__ = [
    "DOCUMENT_SCHEMA",
    "ENERGY_MEASURES",
    "RAW_TABLES",
    "broadcast_if_small",
    "read_csv_columns",
    "read_documents",
    "read_table",
    "write_documents",
    "write_json_lines",
    "write_table",
]
