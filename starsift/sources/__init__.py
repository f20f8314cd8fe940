"""Readers and writers for the review tables."""

from starsift.sources.tables import (
    SCHEMAS,
    read_raw,
    read_source,
    read_sources,
    write_table,
)
