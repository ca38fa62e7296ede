"""Null-safe row comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, with NULL equal only to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond


def tracked_columns(columns: Sequence[str], keys: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    """Every column that is not a key or excluded (audit, validity) column."""
    skip = set(keys) | set(exclude)
    return [c for c in columns if c not in skip]
