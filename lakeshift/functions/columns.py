"""Scalar column functions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; there is no Python UDF on any hot path.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: Miles to kilometres.
KM_PER_MILE = 1.60934
#: Default placeholder for missing text.
UNKNOWN = "unknown"
#: Date that stands for "no date" in history tables.
DATE_SENTINEL = "9999-12-31"


def utc_midnight(day: str) -> Column:
    """The instant ``day`` 00:00 UTC, whatever the session time zone."""
    seconds = calendar.timegm(dt.date.fromisoformat(day).timetuple())
    return F.timestamp_seconds(F.lit(seconds))


def utc_instant(value: str | dt.datetime) -> Column:
    """An instant given as ISO text (UTC when it has no offset) or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))


def struct_concat_name(name: Column | str, first: str = "forename", last: str = "surname") -> Column:
    """``first`` + one space + ``last`` of a struct, exactly as given; NULL if either is NULL."""
    s = F.col(name) if isinstance(name, str) else name
    return F.concat(s.getField(first), F.lit(" "), s.getField(last))


def parse_timestamp(date: Column | str, time: Column | str) -> Column:
    """A date plus ``HH:MM:SS`` text as a UTC timestamp; any other time text gives NULL."""
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    text = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T"), t, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), parsed)


def timestamp_date_text(ts: Column | str) -> Column:
    """The ``yyyy-MM-dd`` text of a timestamp's UTC date; NULL stays NULL.

    Computed from epoch seconds, so the session time zone plays no part.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int")).cast("string")


def date_with_sentinel(c: Column | str, sentinel: str = DATE_SENTINEL) -> Column:
    """Converts to a date; NULL becomes the sentinel date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.to_date(col), F.lit(sentinel).cast("date"))


def fill_defaults(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the named columns with fixed values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in mapping.items()})


def row_fingerprint(cols: Iterable[str]) -> Column:
    """A 64-bit hash of a row's values that also hashes where the NULLs are.

    Hashing each value next to its NULL flag makes ``(a, NULL)`` and
    ``(NULL, a)`` hash differently, and a NULL differ from empty text.
    """
    parts: list[Column] = []
    for c in cols:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return F.xxhash64(*parts)


def composite_key(cols: Iterable[str], sep: str = "|") -> Column:
    """Key columns as one text, different for different keys.

    ``sep`` and backslashes inside a value are escaped by a backslash, and NULL is ``\\N``.
    """
    def text(c: str) -> Column:
        plain = F.replace(F.col(c).cast("string"), F.lit("\\"), F.lit("\\\\"))
        return F.coalesce(F.replace(plain, F.lit(sep), F.lit("\\" + sep)), F.lit("\\N"))

    return F.concat_ws(sep, *map(text, cols))


def position_points(position: Column | str, places: int = 10) -> Column:
    """Era-neutral score: ``places + 1 - position``."""
    p = F.col(position) if isinstance(position, str) else position
    return F.lit(places + 1) - p


def miles_to_km(c: Column | str) -> Column:
    """Miles to kilometres as a 32-bit float; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * F.lit(KM_PER_MILE)).cast("float")


def with_audit(df: DataFrame, as_of: Column, file_date: str | None = None, name: str = "ingestion_timestamp") -> DataFrame:
    """Stamp the load time (and the batch date, when given)."""
    cols = {name: as_of}
    if file_date is not None:
        cols["file_date"] = F.lit(file_date)
    return df.withColumns(cols)


def partition_column_last(df: DataFrame, partition_col: str) -> DataFrame:
    """Move the partition column to the end."""
    return df.select(*[c for c in df.columns if c != partition_col], partition_col)


def align_schema(df: DataFrame, schema: StructType | Mapping[str, DataType]) -> DataFrame:
    """Pad missing columns with typed NULLs, drop extras and fix the order."""
    fields = schema.fields if isinstance(schema, StructType) else None
    items = [(f.name, f.dataType) for f in fields] if fields is not None else list(schema.items())
    present = set(df.columns)
    return df.select(
        *[F.col(n).cast(t).alias(n) if n in present else F.lit(None).cast(t).alias(n) for n, t in items]
    )
