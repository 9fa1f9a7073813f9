"""Readers for the loader files, the application log and the stored tables,
and the versioned table store that jobs write to."""

from cinesift.sources.app_log import (
    APP_LOG_SCHEMA,
    RATING_MARKER,
    extract_rating_payloads,
    parse_rating_events,
    rating_events_from_log,
    read_app_log,
    read_app_log_stream,
)
from cinesift.sources.loader_files import (
    MOVIE_COLUMNS,
    MOVIE_TEXT_COLUMNS,
    allowlist_ids,
    parse_movie_lines,
    parse_rating_lines,
    parse_tag_lines,
    read_lines,
)
from cinesift.sources.store import TableStore, checkpoint_root, store_root
from cinesift.sources.tables import SourceTables

__all__ = [
    "APP_LOG_SCHEMA",
    "MOVIE_COLUMNS",
    "MOVIE_TEXT_COLUMNS",
    "RATING_MARKER",
    "SourceTables",
    "TableStore",
    "allowlist_ids",
    "checkpoint_root",
    "extract_rating_payloads",
    "parse_rating_events",
    "rating_events_from_log",
    "read_app_log",
    "read_app_log_stream",
    "read_lines",
    "store_root",
]
