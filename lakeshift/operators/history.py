"""Type 2 history (slowly changing dimensions).

Three ways to build it, with one set of invariants: intervals are
``[start, end)`` with ``start < end``, they never overlap within a key, a key
has at most one open row (``end`` NULL), and replaying the same input changes
nothing.

* :func:`apply_changes` folds keyed, sequenced rows (a feed of upserts).
* :func:`scd2_from_snapshot` compares a full snapshot with the open rows.
* :func:`scd2_from_change_feed` applies a change feed by version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.operators.merge import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION

START_AT = "__START_AT"
END_AT = "__END_AT"


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    tracked: Sequence[str],
    start_value: Column | None = None,
    start: str = START_AT,
    end: str = END_AT,
    segment: Column | None = None,
) -> DataFrame:
    """Fold sequenced upserts into type 2 history.

    Per key, rows are ordered by ``sequence_by``.  Among rows with the same key
    and sequence the greatest by the tracked values wins (NULLs lowest).  A row
    equal to the previous kept row (null-safely) opens no version; any other
    row opens one at its sequence value (or ``start_value``, an expression of
    the sequence columns) and closes the previous one there.  A key missing
    from the input is not a delete, and late rows fall into place, so the
    result is the same however the input is split into batches.

    The per-sequence choice is a partial aggregation; only the distinct
    (key, sequence) points reach a window.  With ``segment`` (an expression of
    the sequence columns that never decreases along the sequence, such as the
    day of an arrival time) the windows run per key and segment, and the
    neighbours across segment boundaries come from small per-segment tables,
    so one key with a huge share of the points is split over many tasks.
    """
    start_expr = start_value if start_value is not None else F.col(sequence_by[0])
    points = (
        changes.groupBy(*keys, *sequence_by)
        .agg(F.max(F.struct(*tracked)).alias("_v"))
        .withColumn("_start", start_expr)
    )
    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*sequence_by)
        marked = points.withColumn("_prev", F.lag("_v").over(w))
        versions = marked.where(F.col("_prev").isNull() | ~F.col("_v").eqNullSafe(F.col("_prev")))
        ended = versions.withColumn("_end", F.lead("_start").over(w))
    else:
        ended = _segmented_versions(points.withColumn("_seg", segment), keys, sequence_by)
    return ended.select(
        *keys,
        *[F.col("_v").getField(c).alias(c) for c in tracked],
        F.col("_start").alias(start),
        F.col("_end").alias(end),
    )


def _segmented_versions(points: DataFrame, keys: Sequence[str], sequence_by: Sequence[str]) -> DataFrame:
    """Versions of (key, sequence, ``_v``, ``_start``, ``_seg``) points, windowed per key and segment."""
    local = Window.partitionBy(*keys, "_seg").orderBy(*sequence_by)
    by_seg = Window.partitionBy(*keys).orderBy("_seg")
    order = F.struct(*sequence_by)
    # Last value of each segment, and the last value of the segment before it.
    seg_last = (
        points.groupBy(*keys, "_seg").agg(F.max_by("_v", order).alias("_last"))
        .withColumn("_prev_seg", F.lag("_last").over(by_seg))
        .drop("_last")
    )
    marked = (
        points.withColumn("_prev_local", F.lag("_v").over(local))
        .join(seg_last, [*keys, "_seg"])
        .withColumn("_prev", F.coalesce("_prev_local", "_prev_seg"))
    )
    versions = marked.where(F.col("_prev").isNull() | ~F.col("_v").eqNullSafe(F.col("_prev"))).select(
        *keys, *sequence_by, "_v", "_start", "_seg")
    # First kept start of each segment, and of the next segment that keeps one.
    seg_first = (
        versions.groupBy(*keys, "_seg").agg(F.min_by("_start", order).alias("_first"))
        .withColumn("_next_seg", F.lead("_first").over(by_seg))
        .drop("_first")
    )
    return (
        versions.withColumn("_next_local", F.lead("_start").over(local))
        .join(seg_first, [*keys, "_seg"])
        .withColumn("_end", F.coalesce("_next_local", "_next_seg"))
    )


def current_rows(history: DataFrame, end: str = END_AT) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col(end).isNull())


def rows_as_of(history: DataFrame, instant: Column, start: str = START_AT, end: str = END_AT) -> DataFrame:
    """The version of every key that was valid at ``instant``."""
    return history.where((F.col(start) <= instant) & (F.col(end).isNull() | (F.col(end) > instant)))


def scd2_from_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: Column,
    start: str = "start_at",
    end: str = "end_at",
) -> DataFrame:
    """Apply one full snapshot at ``as_of``, comparing with the open rows only.

    New key: open a row.  Changed values: close the open row and open one with
    the new values.  Key absent: close its open row.  Unchanged: nothing.  A
    key that returns opens a new row after the gap.  Closed rows pass through.
    """
    closed = history.where(F.col(end).isNotNull())
    opened = history.where(F.col(end).isNull()).select(
        *keys, F.struct(*tracked).alias("_old"), F.col(start).alias("_ostart")
    )
    snap = snapshot.select(*keys, F.struct(*tracked).alias("_new"))
    j = opened.join(snap, list(keys), "full_outer")
    old, new = F.col("_old"), F.col("_new")
    changed = old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)
    null_ts = F.lit(None).cast("timestamp")
    keep_or_close = F.when(
        old.isNotNull(),
        F.struct(
            *[old.getField(c).alias(c) for c in tracked],
            F.col("_ostart").alias(start),
            F.when(new.isNull() | changed, as_of).otherwise(null_ts).alias(end),
        ),
    )
    open_new = F.when(
        new.isNotNull() & (old.isNull() | changed),
        F.struct(*[new.getField(c).alias(c) for c in tracked], as_of.alias(start), null_ts.alias(end)),
    )
    current = j.select(*keys, F.inline(F.array_compact(F.array(keep_or_close, open_new))))
    return closed.select(*keys, *tracked, start, end).unionByName(current.select(*keys, *tracked, start, end))


def scd2_from_change_feed(
    history: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    after_version: int | None,
    start: str = "insertion_timestamp",
    end: str = "end_timestamp",
) -> DataFrame:
    """Apply the feed's versions above ``after_version`` (all when ``None``), in order.

    An insert or postimage opens a row at its commit time.  The key's next
    postimage or delete closes it and writes the closing version to
    ``commit_version``.  Preimages open nothing.  Applying N versions at once
    equals applying them one at a time.
    """
    events = feed.where(F.col(CHANGE_TYPE) != "update_preimage")
    if after_version is not None:
        events = events.where(F.col(COMMIT_VERSION) > F.lit(after_version))
    events = events.select(
        *keys,
        *columns,
        F.col(COMMIT_TIMESTAMP).alias("_ts"),
        F.col(COMMIT_VERSION).alias("_ver"),
        F.col(CHANGE_TYPE).isin("insert", "update_postimage").alias("_opens"),
    )
    open_rows = history.where(F.col(end).isNull()).select(
        *keys, *columns, F.col(start).alias("_ts"), F.col(COMMIT_VERSION).alias("_ver"), F.lit(True).alias("_opens")
    )
    w = Window.partitionBy(*keys).orderBy("_ver")
    folded = (
        open_rows.unionByName(events)
        .withColumn("_next_ts", F.lead("_ts").over(w))
        .withColumn("_next_ver", F.lead("_ver").over(w))
        .where("_opens")
        .select(
            *keys,
            *columns,
            F.col("_ts").alias(start),
            F.col("_next_ts").alias(end),
            F.coalesce("_next_ver", "_ver").alias(COMMIT_VERSION),
        )
    )
    closed = history.where(F.col(end).isNotNull()).select(*keys, *columns, start, end, COMMIT_VERSION)
    return closed.unionByName(folded)
