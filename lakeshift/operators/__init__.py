"""Reusable DataFrame operators: dedup, merges, change capture, history, rules, analytics."""

from lakeshift.operators.analytics import dominance, dominance_by_eras, ranked_dominance, standings, yearly_trend
from lakeshift.operators.compare import same_values, tracked_columns
from lakeshift.operators.dedup import (
    DuplicateKeyError,
    assert_unique_keys,
    count_null_keys,
    drop_null_keys,
    keep_greatest,
)
from lakeshift.operators.history import (
    apply_changes,
    current_rows,
    rows_as_of,
    scd2_from_change_feed,
    scd2_from_snapshot,
)
from lakeshift.operators.merge import (
    change_feed,
    changed_rows,
    missing_rows,
    refresh_groups,
    scd1_sync,
    upsert,
    upsert_columns,
)
from lakeshift.operators.quality import expect_all_or_drop, expect_or_drop, failure_counts, observe_failures

__all__ = [
    "DuplicateKeyError",
    "apply_changes",
    "assert_unique_keys",
    "change_feed",
    "changed_rows",
    "count_null_keys",
    "current_rows",
    "dominance",
    "dominance_by_eras",
    "drop_null_keys",
    "expect_all_or_drop",
    "expect_or_drop",
    "failure_counts",
    "keep_greatest",
    "missing_rows",
    "observe_failures",
    "ranked_dominance",
    "refresh_groups",
    "rows_as_of",
    "same_values",
    "scd1_sync",
    "scd2_from_change_feed",
    "scd2_from_snapshot",
    "standings",
    "tracked_columns",
    "upsert",
    "upsert_columns",
    "yearly_trend",
]
