"""Readers for raw feeds and path-addressed Parquet tables."""

from lakeshift.sources.files import (
    dated_path,
    read_csv,
    read_csv_untyped,
    read_json,
    stream_csv,
)
from lakeshift.sources.tables import (
    ensure_table,
    read_table,
    replace_partitions,
    replace_table,
    table_exists,
    write_csv_table,
    write_table,
)

__all__ = [
    "dated_path",
    "ensure_table",
    "read_csv",
    "read_csv_untyped",
    "read_json",
    "read_table",
    "replace_partitions",
    "replace_table",
    "stream_csv",
    "table_exists",
    "write_csv_table",
    "write_table",
]
