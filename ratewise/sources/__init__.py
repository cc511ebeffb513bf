"""Readers for landed tables, JSON payloads and paged responses."""

from ratewise.sources.json_records import (
    PAGE_SCHEMA,
    QUOTE_RECORD_SCHEMA,
    SERIES_RECORD_SCHEMA,
    read_json_records,
    read_json_records_inferred,
    read_page_documents,
)
from ratewise.sources.pages import latest_pages, page_observations
from ratewise.sources.tables import read_table

__all__ = [
    "PAGE_SCHEMA",
    "QUOTE_RECORD_SCHEMA",
    "SERIES_RECORD_SCHEMA",
    "latest_pages",
    "page_observations",
    "read_json_records",
    "read_json_records_inferred",
    "read_page_documents",
    "read_table",
]
