"""Reading extracts and stored tables: Parquet or CSV, columns bound by name."""

from starload.sources.extracts import (
    MissingColumnError,
    Sources,
    bind_columns,
    read_csv_extract,
    read_table,
)

__all__ = ["MissingColumnError", "Sources", "bind_columns", "read_csv_extract", "read_table"]
