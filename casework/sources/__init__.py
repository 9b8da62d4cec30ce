"""Table schemas, readers and writers."""

from casework.sources.sinks import split_quarantine, write_table
from casework.sources.tables import SCHEMAS, load_tables, read_table

__all__ = ["SCHEMAS", "read_table", "load_tables", "write_table", "split_quarantine"]
