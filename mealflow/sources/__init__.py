"""Readers for stored tables, incoming batches and relational databases."""

from mealflow.sources.tables import (
    SchemaMismatch,
    read_batch,
    read_stream,
    read_table,
    table_path,
)

__all__ = ["SchemaMismatch", "read_batch", "read_stream", "read_table", "table_path"]
