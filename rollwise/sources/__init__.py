"""Sources and sinks: typed scans of stored tables, line loaders with a
quarantine for bad lines, and writers for the job outputs."""

from rollwise.sources.tables import RAW_SCHEMAS, read_table, read_lines, read_messages, Loaded
from rollwise.sources.catalog import (
    load_products, load_rating_events, load_ratings, parse_rating_fields, parse_rating_messages,
)
from rollwise.sources.sinks import publish, read_latest, replace_table, write_delimited, write_jdbc

__all__ = [
    "RAW_SCHEMAS", "read_table", "read_lines", "read_messages", "Loaded",
     "load_products", "load_rating_events", "load_ratings",
    "parse_rating_fields", "parse_rating_messages", "publish", "read_latest",
    "replace_table", "write_delimited", "write_jdbc",
]
