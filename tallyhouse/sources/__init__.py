"""Inputs and stored tables."""

from tallyhouse.sources.store import job_folder, read_latest, shared_root, table_exists, write_table
from tallyhouse.sources.tables import SchemaMismatch, Tables, check_schema, conform, read_table

__all__ = [
    "SchemaMismatch",
    "Tables",
    "check_schema",
    "conform",
    "job_folder",
    "read_latest",
    "read_table",
    "shared_root",
    "table_exists",
    "write_table",
]
