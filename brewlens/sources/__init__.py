"""Raw-table schemas, readers, and the writers of maintained tables and reports."""

from brewlens.sources.store import (
    add_partitions,
    latest_version,
    read_partitions,
    read_version,
    write_partitions,
    write_version,
)
from brewlens.sources.tables import SCHEMAS, CafeTables, SchemaMismatch, as_tables, conform, read_table

__all__ = [
    "SCHEMAS", "CafeTables", "SchemaMismatch", "add_partitions", "as_tables", "conform", "latest_version", "read_partitions",
    "read_table", "read_version", "write_partitions", "write_version",
]
