"""Merges over Parquet tables, expressed as joins.

``MERGE INTO`` is not available on plain Parquet, so each merge is a join
between the stored rows and the source, followed by a rewrite of only the
partitions the source touches.  Tables that are merged carry a partition
column, ``part_bucket``, computed from a key column (a range of a growing id,
or a hash bucket), so the key decides the partition and a merge rewrites only
the partitions its keys fall in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.compare import same_values
from lakeshift.operators.dedup import assert_unique_keys
from lakeshift.sources.tables import replace_partitions, replace_table, table_exists, write_table

#: Partition column of merged tables.
BUCKET = "part_bucket"
#: Default number of hash buckets of a merged table.
DEFAULT_BUCKETS = 16


def key_bucket(cols: Sequence[str], n_buckets: int) -> Column:
    """A stable hash bucket in ``[0, n_buckets)`` of the given columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n_buckets)).cast("int")


def range_bucket(col: str, width: int) -> Column:
    """``col // width`` for a growing numeric id.

    New ids land in new partitions, so a load of mostly new keys rewrites
    only the few partitions it adds or corrects, not a hash-spread share of
    the whole table.
    """
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def read_merged(spark: SparkSession, path: str, empty: DataFrame | None = None,
                partitions: list[int] | None = None) -> DataFrame:
    """Read a merged table, or some of its partitions, without its bucket column.

    A table never created (its first load was empty) reads as ``empty`` when
    given: a partitioned write of no rows leaves no file to carry a schema.
    """
    if empty is not None and not table_exists(spark, path):
        return empty
    stored = spark.read.parquet(path)
    return (stored if partitions is None else stored.where(F.col(BUCKET).isin(partitions))).drop(BUCKET)


def _touched(df: DataFrame, col: str) -> list:
    # Only partition values come to the driver, never keys.
    return [r[0] for r in df.select(col).distinct().collect()]


def _touched_checked(src: DataFrame, keys: Sequence[str], what: str) -> list:
    """Touched buckets of a source, failing when two different rows share a key.

    One job: rows per key (the key includes the bucket column's input, so the
    bucket is constant per key), then per bucket the largest count.  Only
    bucket numbers and counts reach the driver.
    """
    per_bucket = (
        src.groupBy(*keys, BUCKET).count()
        .groupBy(BUCKET).agg(F.max("count").alias("most"))
        .collect()
    )
    if any(r["most"] > 1 for r in per_bucket):
        assert_unique_keys(src, keys, what)
    return [r[BUCKET] for r in per_bucket]


def upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    bucket: Column | None = None,
    check_unique: bool = True,
    replace: bool = False,
) -> list[int]:
    """Replace stored rows that match a source key, insert the others, delete nothing.

    A matched row takes the source's values, NULLs included.  The table is
    created on first load; ``replace`` starts it afresh from the source.  Two
    different source rows with one key are an error.  ``bucket`` (default: a
    hash bucket of the first key) must be computed from key columns, so the
    key determines the partition.  Returns the partitions that hold source rows.
    """
    bucket = bucket if bucket is not None else key_bucket(keys[:1], DEFAULT_BUCKETS)
    src = source.withColumn(BUCKET, bucket).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if check_unique:
            touched = _touched_checked(src, keys, f"upsert into {path}")
        else:
            touched = _touched(src, BUCKET)
        if replace or not table_exists(spark, path):
            if touched or replace:
                write_table(src, path, [BUCKET])
            return touched
        if not touched:
            return touched
        stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
        kept = stored.join(src.select(*keys), list(keys), "left_anti").select(*src.columns)
        replace_partitions(kept.unionByName(src), path, [BUCKET])
        return touched
    finally:
        src.unpersist()


def upsert_columns(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    update_cols: Sequence[str],
    as_of: Column,
    batch_col: str | None = None,
    created: str = "created_date",
    updated: str = "updated_date",
    bucket: Column | None = None,
) -> None:
    """Merge that updates only ``update_cols`` of matched rows and stamps the times.

    An inserted row gets ``created = as_of`` and a NULL ``updated``; a matched
    row gets ``updated = as_of`` and keeps every other column.  When
    ``batch_col`` is given and the stored row came from the same batch, the
    match is a rerun of that batch and ``updated`` is left as it was.
    """
    bucket = bucket if bucket is not None else key_bucket(keys[:1], DEFAULT_BUCKETS)
    src = source.withColumn(BUCKET, bucket).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = _touched_checked(src, keys, f"merge into {path}")
        columns = [c for c in src.columns if c != BUCKET] + [created, updated]
        if not table_exists(spark, path):
            if touched:
                first = src.withColumns({created: as_of, updated: F.lit(None).cast("timestamp")})
                write_table(first.select(*columns, BUCKET), path, [BUCKET])
            return
        if not touched:
            return
        stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
        t = stored.withColumn("_t", F.lit(True)).alias("t")
        s = src.withColumn("_s", F.lit(True)).alias("s")
        j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
        in_t, in_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()
        out = []
        for c in columns:
            if c in keys or c == BUCKET:
                out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
            elif c in update_cols:
                out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
            elif c == created:
                out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(as_of).alias(c))
            elif c == updated:
                rerun = F.col(f"t.{batch_col}").eqNullSafe(F.col(f"s.{batch_col}")) if batch_col else F.lit(False)
                out.append(
                    F.when(in_t & in_s & ~rerun, as_of).when(in_t, F.col(f"t.{c}")).otherwise(F.lit(None).cast("timestamp")).alias(c)
                )
            else:
                out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        out.append(F.coalesce(F.col(f"t.{BUCKET}"), F.col(f"s.{BUCKET}")).alias(BUCKET))
        replace_partitions(j.select(*out), path, [BUCKET])
    finally:
        src.unpersist()


def scd1_sync(
    target: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    stamp_col: str,
    stamp: Column,
) -> DataFrame:
    """Mirror a full snapshot: the result holds exactly the snapshot's keys and values.

    Unchanged rows keep their stored ``stamp_col``; new and changed rows get
    ``stamp``.  Keys the snapshot lacks are deleted; an empty snapshot empties
    the table.
    """
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked], F.col(stamp_col).alias("_t_stamp"))
    j = snapshot.join(t, list(keys), "left")
    unchanged = same_values([F.col(c) for c in tracked], [F.col(f"_t_{c}") for c in tracked])
    return j.select(
        *keys, *tracked, F.when(F.col("_t_stamp").isNotNull() & unchanged, F.col("_t_stamp")).otherwise(stamp).alias(stamp_col)
    )


def missing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is absent from the source (what a sync deletes)."""
    return target.join(source.select(*keys), list(keys), "left_anti")


def changed_rows(source: DataFrame, target: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Source rows whose key is new, or whose tracked values differ from the stored row."""
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked], F.lit(True).alias("_t"))
    j = source.join(t, list(keys), "left")
    same = same_values([F.col(c) for c in tracked], [F.col(f"_t_{c}") for c in tracked])
    return j.where(F.col("_t").isNull() | ~same).select(*source.columns)


CHANGE_TYPE = "change_type"
COMMIT_VERSION = "commit_version"
COMMIT_TIMESTAMP = "commit_timestamp"


def change_feed(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    version: int,
    commit_ts: Column,
) -> DataFrame:
    """Rows that turn ``before`` into ``after``.

    A new key gives an ``insert``; a vanished key a ``delete`` with its old
    values; a changed key an ``update_preimage`` and an ``update_postimage``;
    an unchanged key nothing.  One full outer join, then each joined row is
    exploded into its zero, one or two change rows.
    """
    b = before.select(*keys, F.struct(*tracked).alias("_old"))
    a = after.select(*keys, F.struct(*tracked).alias("_new"))
    j = b.join(a, list(keys), "full_outer")
    old, new = F.col("_old"), F.col("_new")
    changed = old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)

    def event(kind: str, values: Column) -> Column:
        return F.struct(F.lit(kind).alias(CHANGE_TYPE), *[values.getField(c).alias(c) for c in tracked])

    first = (
        F.when(old.isNull(), event("insert", new))
        .when(new.isNull(), event("delete", old))
        .when(changed, event("update_preimage", old))
    )
    second = F.when(changed, event("update_postimage", new))
    return j.select(*keys, F.inline(F.array_compact(F.array(first, second)))).select(
        *keys, *tracked, CHANGE_TYPE, F.lit(version).cast("bigint").alias(COMMIT_VERSION), commit_ts.alias(COMMIT_TIMESTAMP)
    )


def refresh_groups(
    spark: SparkSession,
    path: str,
    facts: DataFrame,
    batch: DataFrame | list,
    group_col: str,
    compute: Callable[[DataFrame], DataFrame],
    full: bool = False,
) -> None:
    """Recompute every group the batch touches from all facts of that group.

    The stored table is partitioned by ``group_col``; touched groups are
    replaced whole (a stale row cannot survive) and other groups stay.  A
    touched group that has no facts left leaves the table, which is then
    written anew as a whole.  Only the distinct group values (such as seasons)
    reach the driver; ``batch`` may also be those values, already collected.
    """
    if full or not table_exists(spark, path):
        write_table(compute(facts), path, [group_col])
        return
    touched = batch if isinstance(batch, list) else _touched(batch, group_col)
    if not touched:
        return

    def among(groups: list) -> Column:
        named = F.coalesce(F.col(group_col).isin([g for g in groups if g is not None]), F.lit(False))
        return named | (F.col(group_col).isNull() & F.lit(None in groups))

    fresh = compute(facts.where(among(touched))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        left = _touched(fresh, group_col)
        emptied = [g for g in touched if g not in left]
        stored = spark.read.parquet(path)
        if emptied and not stored.where(among(emptied)).isEmpty():
            replace_table(stored.where(~among(touched)).unionByName(fresh), path, [group_col])
        else:
            replace_partitions(fresh, path, [group_col])
    finally:
        fresh.unpersist()
