"""Readers for the raw gateway export and the lookup tables, and table writers."""

from authlens.sources.feed import RAW_COLUMNS, RAW_SCHEMA, SchemaMismatch, read_feed, validate_columns
from authlens.sources.maps import DuplicateLookupKey, LookupMaps, lookup_key_report, read_maps

__all__ = [
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "DuplicateLookupKey",
    "LookupMaps",
    "SchemaMismatch",
    "lookup_key_report",
    "read_feed",
    "read_maps",
    "validate_columns",
]
