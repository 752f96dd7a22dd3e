"""Readers for the source tables and versioned state tables."""

from folioflow.sources.tables import SCHEMAS, Library, load_library, read_table

__all__ = ["SCHEMAS", "Library", "load_library", "read_table"]
