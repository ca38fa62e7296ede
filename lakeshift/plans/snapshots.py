"""Change tracking over dated full snapshots of the racing dimensions.

A snapshot is the distinct rows of one ``file_date`` of a dimension table,
without ``file_date``.  Values compare null-safely and exactly.  Jobs here:

* type 1 sync of a target table with each snapshot in turn;
* a change feed by version, appended to a stored change table;
* type 2 history from successive snapshots, and from the change feed;
* pairwise diffs between consecutive snapshots (changed rows, vanished keys,
  counts) computed for all pairs in one join;
* row fingerprints and the bronze-circuits history.

Sequential jobs (each step reads the previous step's table) loop over the
snapshot dates, which are few; pairwise jobs run as one plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.functions.columns import miles_to_km, row_fingerprint, utc_midnight
from lakeshift.operators.compare import tracked_columns
from lakeshift.operators.history import apply_changes, scd2_from_change_feed, scd2_from_snapshot
from lakeshift.operators.merge import change_feed, changed_rows, missing_rows, scd1_sync
from lakeshift.plans import sqltext
from lakeshift.session import run_dir
from lakeshift.sources.histories import StoredHistory
from lakeshift.sources.tables import read_table, replace_partitions, replace_table, table_exists

#: Keys of the snapshot dimensions.
KEYS = {"circuits": ["circuit_id"], "constructors": ["constructor_id"], "drivers": ["driver_id"], "races": ["race_id"]}
#: The drops of the stored dimensions, in order.  A drop without rows is a snapshot too.
DROPS = ("2021-03-21", "2021-03-28", "2021-04-18")
#: The latest circuits snapshot, used for lap lengths.
LATEST_CIRCUITS_DROP = "2021-04-18"


def read_dimension(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def snapshot(dim: DataFrame, file_date: str) -> DataFrame:
    """Distinct rows of one drop, without ``file_date``."""
    return dim.where(F.col("file_date") == file_date).drop("file_date").distinct()


def _pairs(dim: DataFrame, dates: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Each drop's distinct rows tagged with the pair they take part in.

    ``before`` rows carry the date of the next drop as ``file_date``; ``after``
    rows (every drop but the first) carry their own.  Joining the two on key
    and ``file_date`` compares every consecutive pair of ``dates`` at once.
    """
    dates = sorted(dates)
    nxt = dim.sparkSession.createDataFrame(list(zip(dates, dates[1:])), "file_date string, next_date string")
    rows = dim.distinct()
    before = rows.join(nxt, "file_date").drop("file_date").withColumnRenamed("next_date", "file_date")
    after = rows.join(nxt.select(F.col("next_date").alias("file_date")), "file_date")
    return before, after


# ------------------------------------------------------------------ type 1


def sync_snapshots(spark: SparkSession, dim: DataFrame, keys: Sequence[str], target: str,
                   dates: Sequence[str] = DROPS) -> DataFrame:
    """Sync a type 1 target with each snapshot in order; returns the final target.

    ``updated_on`` is the drop since which the row has been unchanged.  The
    target is created on the first sync; keys absent from a snapshot are
    deleted.
    """
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    for d in dates:
        snap = snapshot(dim, d)
        if table_exists(spark, target):
            current = spark.read.parquet(target)
        else:
            current = spark.createDataFrame([], snap.schema.add("updated_on", "string"))
        replace_table(scd1_sync(current, snap, keys, tracked, "updated_on", F.lit(d)), target)
    return spark.read.parquet(target)


# --------------------------------------------------------------- change feed


def change_schema(dim: DataFrame, keys: Sequence[str]) -> StructType:
    """Columns of the change table of a dimension."""
    empty = dim.drop("file_date").limit(0)
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    return change_feed(empty, empty, keys, tracked, 0, F.lit(None).cast("timestamp")).schema


def write_version(spark: SparkSession, dim: DataFrame, keys: Sequence[str], table: str, version: int,
                  dates: Sequence[str] = DROPS) -> None:
    """Store what changed from one snapshot to the next as a version of a change table.

    Version 0 inserts the first snapshot; version v compares snapshot v+1
    with snapshot v.  Rewriting a version replaces it, so a rerun is safe.
    """
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    before = snapshot(dim, dates[version - 1]) if version else spark.createDataFrame([], snapshot(dim, dates[0]).schema)
    feed = change_feed(before, snapshot(dim, dates[version]), keys, tracked, version, utc_midnight(dates[version]))
    if table_exists(spark, table) and not spark.read.parquet(table).where(F.col("commit_version") == version).isEmpty():
        # A rerun: the version's old changes go even if it has none now.
        others = spark.read.parquet(table).where(F.col("commit_version") != version)
        replace_table(others.unionByName(feed), table, ["commit_version"])
    else:
        replace_partitions(feed, table, ["commit_version"])


def build_change_feed(spark: SparkSession, dim: DataFrame, keys: Sequence[str], table: str,
                      dates: Sequence[str] = DROPS) -> DataFrame:
    """Store one version per snapshot in a change table partitioned by version."""
    for v in range(len(dates)):
        write_version(spark, dim, keys, table, v, dates)
    schema = change_schema(dim, keys)
    return read_table(spark, table, schema).select(
        *(F.col("commit_version").cast("bigint").alias(c) if c == "commit_version" else c for c in schema.names))


def history_from_feed(spark: SparkSession, feed: DataFrame, keys: Sequence[str], table: str,
                      columns: Sequence[str]) -> DataFrame:
    """Fold a change feed into a stored type 2 history, applying only newer versions."""
    schema = StructType([*feed.select(*keys, *columns).schema.fields]).add("insertion_timestamp", "timestamp").add(
        "end_timestamp", "timestamp").add("commit_version", "long")
    history = StoredHistory(table, schema, "end_timestamp")
    after = history.applied_through(spark)
    newest = (feed if after is None else feed.where(F.col("commit_version") > after)).agg(F.max("commit_version")).first()[0]
    if newest is not None:
        history.save(spark, scd2_from_change_feed(history.open_rows(spark), feed, keys, columns, after), newest)
    return history.rows(spark)


# ------------------------------------------------------------------ type 2


def apply_snapshot(spark: SparkSession, history: StoredHistory, snap: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], file_date: str) -> None:
    """Apply one full snapshot to a stored type 2 history at its drop date, 00:00 UTC."""
    day, applied = dt.date.fromisoformat(file_date).toordinal(), history.applied_through(spark)
    if applied is not None and applied > day:
        raise ValueError(f"snapshot {file_date} is older than the last one applied to {history.path}")
    history.save(spark, scd2_from_snapshot(history.open_rows(spark), snap, keys, tracked, utc_midnight(file_date)), day)


def history_from_snapshots(spark: SparkSession, dim: DataFrame, keys: Sequence[str], table: str,
                           dates: Sequence[str] = DROPS) -> DataFrame:
    """Apply each snapshot at its drop date 00:00 UTC to a stored type 2 history."""
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    schema = StructType([*dim.select(*keys, *tracked).schema.fields]).add("start_at", "timestamp").add("end_at", "timestamp")
    history = StoredHistory(table, schema, "end_at")
    for d in dates:
        apply_snapshot(spark, history, snapshot(dim, d), keys, tracked, d)
    return history.rows(spark)


# -------------------------------------------------------------- pairwise


def changed_between(dim: DataFrame, keys: Sequence[str], dates: Sequence[str] = DROPS) -> DataFrame:
    """Rows of each later snapshot that are new or changed against the one before."""
    before, after = _pairs(dim, dates)
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    return changed_rows(after, before, ["file_date", *keys], tracked).select("file_date", *keys, *tracked)


def vanished_between(dim: DataFrame, keys: Sequence[str], dates: Sequence[str] = DROPS) -> DataFrame:
    """Keys of each snapshot that the next one lacks, tagged with the next date."""
    before, after = _pairs(dim, dates)
    return missing_rows(before.select("file_date", *keys).distinct(), after, ["file_date", *keys])


def diff_counts(dim: DataFrame, keys: Sequence[str], dates: Sequence[str] = DROPS) -> DataFrame:
    """Inserted, deleted, changed and unchanged keys per consecutive pair."""
    before, after = _pairs(dim, dates)
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    b = before.select("file_date", *keys, F.struct(*tracked).alias("_old"))
    a = after.select("file_date", *keys, F.struct(*tracked).alias("_new"))
    j = b.join(a, ["file_date", *keys], "full_outer")
    old, new = F.col("_old"), F.col("_new")
    return j.groupBy("file_date").agg(
        F.count_if(old.isNull()).cast("bigint").alias("inserted"),
        F.count_if(new.isNull()).cast("bigint").alias("deleted"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).cast("bigint").alias("changed"),
        F.count_if(old.isNotNull() & new.isNotNull() & old.eqNullSafe(new)).cast("bigint").alias("same"),
    )


def fingerprints(dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A 64-bit fingerprint of each distinct row's tracked values."""
    tracked = tracked_columns(dim.columns, keys, ["file_date"])
    return dim.distinct().select(*keys, "file_date", row_fingerprint(tracked).alias("fingerprint"))


def sequenced_history(rows: DataFrame, keys: Sequence[str], sequence: str, start_value=None,
                      start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """Type 2 history of keyed rows sequenced by one column; a missing key is not a delete."""
    tracked = tracked_columns(rows.columns, keys, [sequence])
    return apply_changes(rows, keys, [sequence], tracked, start_value, start, end)


# ------------------------------------------------------- query entry points


def circuits_scd1_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 1 copy of circuits after syncing with each snapshot."""
    return sync_snapshots(spark, read_dimension(spark, sf_dir, "circuits"), KEYS["circuits"],
                          run_dir(spark, "circuits_scd1") + "/target")


def constructors_scd1_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 1 copy of constructors after syncing with each snapshot."""
    return sync_snapshots(spark, read_dimension(spark, sf_dir, "constructors"), KEYS["constructors"],
                          run_dir(spark, "constructors_scd1") + "/target")


def circuits_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change feed of circuits across its snapshots, by version."""
    return build_change_feed(spark, read_dimension(spark, sf_dir, "circuits"), KEYS["circuits"],
                             run_dir(spark, "circuits_cdf") + "/changes")


def drivers_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Change feed of drivers across its snapshots, by version."""
    return build_change_feed(spark, read_dimension(spark, sf_dir, "drivers"), KEYS["drivers"],
                             run_dir(spark, "drivers_cdf") + "/changes")


def drivers_history_from_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of drivers folded from its change feed."""
    root = run_dir(spark, "drivers_cdf_history")
    dim = read_dimension(spark, sf_dir, "drivers")
    feed = build_change_feed(spark, dim, KEYS["drivers"], root + "/changes")
    columns = tracked_columns(dim.columns, KEYS["drivers"], ["file_date"])
    return history_from_feed(spark, feed, KEYS["drivers"], root + "/history", columns).select(
        *KEYS["drivers"], *columns, "insertion_timestamp", "end_timestamp", "commit_version")


def _snapshot_history(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return history_from_snapshots(spark, read_dimension(spark, sf_dir, table), KEYS[table],
                                  run_dir(spark, f"{table}_history") + "/history")


def drivers_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of drivers from its successive snapshots."""
    return _snapshot_history(spark, sf_dir, "drivers")


def races_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of races from its successive snapshots."""
    return _snapshot_history(spark, sf_dir, "races")


def constructors_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of constructors from its successive snapshots."""
    return _snapshot_history(spark, sf_dir, "constructors")


def changed_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drivers new or changed in each snapshot against the one before."""
    return changed_between(read_dimension(spark, sf_dir, "drivers"), KEYS["drivers"])


def vanished_circuits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Circuits present in one snapshot and gone from the next."""
    return vanished_between(read_dimension(spark, sf_dir, "circuits"), KEYS["circuits"])


def drivers_snapshot_diff_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inserted, deleted, changed and unchanged drivers per consecutive pair."""
    return diff_counts(read_dimension(spark, sf_dir, "drivers"), KEYS["drivers"])


def row_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each distinct driver row."""
    return fingerprints(read_dimension(spark, sf_dir, "drivers"), KEYS["drivers"])


def circuits_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of bronze circuits sequenced by drop date (text bounds)."""
    return sequenced_history(read_dimension(spark, sf_dir, "circuits").distinct(), KEYS["circuits"], "file_date")


def circuit_lengths_km(spark: SparkSession, sf_dir: str, file_date: str = LATEST_CIRCUITS_DROP) -> DataFrame:
    """Lap length in kilometres (32-bit float) of each circuit in one snapshot."""
    snap = snapshot(read_dimension(spark, sf_dir, "circuits"), file_date)
    return snap.select("circuit_id", miles_to_km("track_length_mi").alias("track_length_km")).distinct()


# ------------------------------------------------------------- oracle SQL
# DuckDB SQL over the source tables (registered as views under their names)
# that states each result independently of the code above.

CIRCUIT_COLUMNS = ["circuit_ref", "circuit_name", "locality", "country", "lat", "lng", "alt", "url", "track_length_mi"]
CONSTRUCTOR_COLUMNS = ["constructor_ref", "team_name", "nationality", "url"]
DRIVER_COLUMNS = ["driver_ref", "driver_code", "car_number", "name_parts", "dob", "nationality", "url"]
RACE_COLUMNS = ["season", "round_no", "circuit_id", "race_name", "race_date", "start_time", "url"]


def _scd1_sql(table: str, key: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return f"""
WITH dates AS (SELECT DISTINCT file_date FROM {table}),
cur AS (SELECT DISTINCT {key}, {c} FROM {table} WHERE file_date = (SELECT max(file_date) FROM dates)),
chk AS (SELECT cur.{key}, d.file_date,
          EXISTS (SELECT 1 FROM {table} x WHERE x.file_date = d.file_date AND x.{key} = cur.{key}
                  AND {sqltext.same(cols, "x", "cur")}) AS ok
        FROM cur CROSS JOIN dates d),
brk AS (SELECT {key}, max(file_date) FILTER (WHERE NOT ok) AS b FROM chk GROUP BY {key})
SELECT cur.*, (SELECT min(file_date) FROM dates WHERE file_date > coalesce(brk.b, '')) AS updated_on
FROM cur JOIN brk USING ({key})"""


def _change_feed_sql(table: str, key: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    bc = ", ".join(f"b.{x}" for x in cols)
    ac = ", ".join(f"a.{x}" for x in cols)
    return f"""
WITH dates AS (SELECT file_date, row_number() OVER (ORDER BY file_date) - 1 AS v FROM (SELECT DISTINCT file_date FROM {table})),
s AS (SELECT DISTINCT t.*, dates.v FROM {table} t JOIN dates USING (file_date)),
a AS (SELECT * FROM s WHERE v > 0), b AS (SELECT s.* EXCLUDE (v), s.v + 1 AS v FROM s),
j AS (SELECT coalesce(a.v, b.v) AS v, a.{key} AS a_key, b.{key} AS b_key, coalesce(a.{key}, b.{key}) AS {key},
             {", ".join(f"a.{x} AS a_{x}" for x in cols)}, {", ".join(f"b.{x} AS b_{x}" for x in cols)},
             {sqltext.row(cols, "a")} IS NOT DISTINCT FROM {sqltext.row(cols, "b")} AS same
      FROM a FULL JOIN b ON a.v = b.v AND a.{key} = b.{key}
      WHERE coalesce(a.v, b.v) <= (SELECT max(v) FROM dates)),
ev AS (
  SELECT {key}, {c}, 'insert' AS change_type, 0 AS v FROM s WHERE v = 0
  UNION ALL SELECT {key}, {", ".join(f"a_{x}" for x in cols)}, 'insert', v FROM j WHERE b_key IS NULL
  UNION ALL SELECT {key}, {", ".join(f"b_{x}" for x in cols)}, 'delete', v FROM j WHERE a_key IS NULL
  UNION ALL SELECT {key}, {", ".join(f"b_{x}" for x in cols)}, 'update_preimage', v FROM j
            WHERE a_key IS NOT NULL AND b_key IS NOT NULL AND NOT same
  UNION ALL SELECT {key}, {", ".join(f"a_{x}" for x in cols)}, 'update_postimage', v FROM j
            WHERE a_key IS NOT NULL AND b_key IS NOT NULL AND NOT same)
SELECT ev.{key}, {", ".join("ev." + x for x in cols)}, ev.change_type, CAST(ev.v AS BIGINT) AS commit_version,
       CAST(d.file_date AS TIMESTAMP) AS commit_timestamp
FROM ev JOIN dates d ON d.v = ev.v"""


def _pairs_sql(table: str) -> str:
    return f"""dates AS (SELECT file_date AS prev, lead(file_date) OVER (ORDER BY file_date) AS nxt
                 FROM (SELECT DISTINCT file_date FROM {table})),
s AS (SELECT DISTINCT * FROM {table}),
b AS (SELECT s.* REPLACE (d.nxt AS file_date) FROM s JOIN dates d ON s.file_date = d.prev WHERE d.nxt IS NOT NULL),
a AS (SELECT s.* FROM s WHERE s.file_date IN (SELECT nxt FROM dates WHERE nxt IS NOT NULL))"""


CIRCUITS_SCD1_SYNC_SQL = _scd1_sql("circuits", "circuit_id", CIRCUIT_COLUMNS)
CONSTRUCTORS_SCD1_SYNC_SQL = _scd1_sql("constructors", "constructor_id", CONSTRUCTOR_COLUMNS)
CIRCUITS_CHANGE_FEED_SQL = _change_feed_sql("circuits", "circuit_id", CIRCUIT_COLUMNS)
DRIVERS_CHANGE_FEED_SQL = _change_feed_sql("drivers", "driver_id", DRIVER_COLUMNS)
DRIVERS_HISTORY_SQL = sqltext.snapshot_versions("drivers", ["driver_id"], DRIVER_COLUMNS, "start_at", "end_at")
RACES_HISTORY_SQL = sqltext.snapshot_versions("races", ["race_id"], RACE_COLUMNS, "start_at", "end_at")
CONSTRUCTORS_HISTORY_SQL = sqltext.snapshot_versions(
    "constructors", ["constructor_id"], CONSTRUCTOR_COLUMNS, "start_at", "end_at")
DRIVERS_HISTORY_FROM_FEED_SQL = sqltext.snapshot_versions(
    "drivers", ["driver_id"], DRIVER_COLUMNS, "insertion_timestamp", "end_timestamp", "commit_version")
CHANGED_DRIVERS_SQL = f"""
WITH {_pairs_sql("drivers")}
SELECT a.file_date, a.driver_id, {", ".join("a." + c for c in DRIVER_COLUMNS)} FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.file_date = a.file_date AND b.driver_id = a.driver_id
                  AND {sqltext.same(DRIVER_COLUMNS, "a", "b")})"""
VANISHED_CIRCUITS_SQL = f"""
WITH {_pairs_sql("circuits")}
SELECT DISTINCT b.file_date, b.circuit_id FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.file_date = b.file_date AND a.circuit_id = b.circuit_id)"""
DRIVERS_SNAPSHOT_DIFF_COUNTS_SQL = f"""
WITH {_pairs_sql("drivers")},
j AS (SELECT coalesce(a.file_date, b.file_date) AS file_date, a.driver_id AS a_id, b.driver_id AS b_id,
             {sqltext.row(DRIVER_COLUMNS, "a")} IS NOT DISTINCT FROM {sqltext.row(DRIVER_COLUMNS, "b")} AS same
      FROM a FULL JOIN b ON a.file_date = b.file_date AND a.driver_id = b.driver_id)
SELECT file_date, count(*) FILTER (WHERE b_id IS NULL) AS inserted, count(*) FILTER (WHERE a_id IS NULL) AS deleted,
       count(*) FILTER (WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND NOT same) AS changed,
       count(*) FILTER (WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND same) AS same
FROM j GROUP BY file_date"""
CIRCUITS_HISTORY_SQL = sqltext.sequenced_versions(
    "SELECT DISTINCT * FROM circuits", ["circuit_id"], ["file_date"], CIRCUIT_COLUMNS, "file_date")
CIRCUIT_LENGTHS_KM_SQL = f"""
SELECT DISTINCT circuit_id, CAST(track_length_mi * 1.60934 AS FLOAT) AS track_length_km
FROM circuits WHERE file_date = '{LATEST_CIRCUITS_DROP}'"""
