"""Reading, validating and registering the source tables."""

from salescope.sources.tables import (
    SourceError,
    Sources,
    conform,
    ingest_sources,
    load_catalog_sources,
    load_sources,
    read_table,
    register_sources,
    table_inventory,
    validate_sources,
)

__all__ = [
    "SourceError",
    "Sources",
    "conform",
    "ingest_sources",
    "load_catalog_sources",
    "load_sources",
    "read_table",
    "register_sources",
    "table_inventory",
    "validate_sources",
]
