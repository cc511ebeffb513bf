"""Table sinks: versioned replaces that readers only see once complete."""

from ratewise.sinks.tables import (
    EmptyInputError,
    read_all_versions,
    read_current,
    read_latest_before,
    replace_table,
    stored_count,
    write_version,
)

__all__ = [
    "EmptyInputError",
    "read_all_versions",
    "read_current",
    "read_latest_before",
    "replace_table",
    "stored_count",
    "write_version",
]
