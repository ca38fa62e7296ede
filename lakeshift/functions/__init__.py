"""Column expressions and small row-wise transforms, all built from Spark built-ins."""

from lakeshift.functions.columns import (
    align_schema,
    composite_key,
    date_with_sentinel,
    fill_defaults,
    miles_to_km,
    parse_timestamp,
    partition_column_last,
    position_points,
    row_fingerprint,
    struct_concat_name,
    timestamp_date_text,
    utc_midnight,
    with_audit,
)

__all__ = [
    "align_schema",
    "composite_key",
    "date_with_sentinel",
    "fill_defaults",
    "miles_to_km",
    "parse_timestamp",
    "partition_column_last",
    "position_points",
    "row_fingerprint",
    "struct_concat_name",
    "timestamp_date_text",
    "utc_midnight",
    "with_audit",
]
