"""Deduplication that stays a partial (map-side) aggregation.

Keeping one row per key with ``max(struct(...))`` is a hash aggregate, so a hot
key is combined on every mapper before the shuffle instead of landing whole in
one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Two different rows share a key where the input promises one."""


def keep_greatest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` and then by the remaining columns.

    NULLs order lowest.  Ties on every column are exact copies, so the choice is
    deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in list(order_by) + rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_row"))
        .select(*keys, *[F.col("_row").getField(c).alias(c) for c in list(order_by) + rest])
        .select(*df.columns)
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL (a NULL key never matches in a merge)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def count_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with the number of rows that have a NULL in any key column."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.agg(F.count_if(cond).alias("null_key_rows"))


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "input") -> None:
    """Raise when two different rows share a key (``df`` should already be distinct)."""
    clash = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"{what}: different rows share the key {dict(zip(keys, clash[0][:len(keys)]))}")
