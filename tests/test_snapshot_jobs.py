"""Change-tracking jobs over the snapshot tables, checked against SQL oracles."""

import glob
import os

import pytest

from lakeshift.plans import snapshots as S
from tests.oracle import assert_same

CASES = [
    ("circuits_scd1_sync", S.CIRCUITS_SCD1_SYNC_SQL),
    ("constructors_scd1_sync", S.CONSTRUCTORS_SCD1_SYNC_SQL),
    ("circuits_change_feed", S.CIRCUITS_CHANGE_FEED_SQL),
    ("drivers_change_feed", S.DRIVERS_CHANGE_FEED_SQL),
    ("drivers_history", S.DRIVERS_HISTORY_SQL),
    ("races_history", S.RACES_HISTORY_SQL),
    ("constructors_history", S.CONSTRUCTORS_HISTORY_SQL),
    ("drivers_history_from_feed", S.DRIVERS_HISTORY_FROM_FEED_SQL),
    ("changed_drivers", S.CHANGED_DRIVERS_SQL),
    ("vanished_circuits", S.VANISHED_CIRCUITS_SQL),
    ("drivers_snapshot_diff_counts", S.DRIVERS_SNAPSHOT_DIFF_COUNTS_SQL),
    ("circuits_history", S.CIRCUITS_HISTORY_SQL),
    ("circuit_lengths_km", S.CIRCUIT_LENGTHS_KM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, folder):
    sf_dir = f"{data_dir}/{folder}"
    assert_same(getattr(S, name)(spark, sf_dir), sf_dir, sql)


def test_fingerprints_agree_with_values(spark, sf):
    """Brute force: two driver rows share a fingerprint exactly when their tracked values are equal."""
    fp = S.row_fingerprints(spark, sf)
    rows = S.read_dimension(spark, sf, "drivers").distinct()
    joined = rows.join(fp, ["driver_id", "file_date"]).collect()
    tracked = S.tracked_columns(rows.columns, ["driver_id"], ["file_date"])
    by_fp, by_values = {}, {}
    for r in joined:
        values = tuple(repr(r[c]) for c in tracked)
        by_fp.setdefault(r["fingerprint"], set()).add(values)
        by_values.setdefault(values, set()).add(r["fingerprint"])
    assert all(len(v) == 1 for v in by_fp.values())
    assert all(len(v) == 1 for v in by_values.values())
    assert fp.count() == rows.count()


def test_bronze_silver_keeps_every_row(spark, sf):
    from lakeshift.plans import flows

    df = flows.circuits_bronze_silver(spark, sf)
    sql = """SELECT circuit_id, circuit_ref, circuit_name AS name, locality AS location, country, lat AS latitude,
                    lng AS longitude, alt AS altitude, file_date FROM circuits"""
    assert_same(df, sf, sql, columns=[c for c in df.columns if c != "ingestion_timestamp"])
    assert df.select("ingestion_timestamp").distinct().count() == 1


def test_reapplying_changes_nothing(spark, sf, workdir):
    dim = S.read_dimension(spark, sf, "drivers")
    keys = S.KEYS["drivers"]
    last = S.DROPS[-1]

    target = f"{workdir}/scd1"
    first = sorted(map(tuple, S.sync_snapshots(spark, dim, keys, target).collect()), key=repr)
    again = sorted(map(tuple, S.sync_snapshots(spark, dim, keys, target, [last]).collect()), key=repr)
    assert again == first

    history = f"{workdir}/scd2"
    first = sorted(map(tuple, S.history_from_snapshots(spark, dim, keys, history).collect()), key=repr)
    again = sorted(map(tuple, S.history_from_snapshots(spark, dim, keys, history, [last]).collect()), key=repr)
    assert again == first
    with pytest.raises(ValueError):
        S.history_from_snapshots(spark, dim, keys, history, [S.DROPS[0]])

    feed = S.build_change_feed(spark, dim, keys, f"{workdir}/changes")
    cols = S.tracked_columns(dim.columns, keys, ["file_date"])
    first = sorted(map(tuple, S.history_from_feed(spark, feed, keys, f"{workdir}/fh", cols).collect()), key=repr)
    again = sorted(map(tuple, S.history_from_feed(spark, feed, keys, f"{workdir}/fh", cols).collect()), key=repr)
    assert again == first


def test_a_snapshot_writes_closed_rows_once(spark, workdir):
    dim = spark.createDataFrame([(1, "a", "2021-03-21"), (2, "b", "2021-03-21"), (1, "a", "2021-03-28"), (2, "c", "2021-03-28"),
                                 (1, "z", "2021-04-18")], "id long, name string, file_date string")
    S.history_from_snapshots(spark, dim, ["id"], f"{workdir}/history", S.DROPS[:2])
    closed = {p: os.path.getmtime(p) for p in glob.glob(f"{workdir}/history/closed/*/*.parquet")}
    assert len(closed) == 1
    rows = S.history_from_snapshots(spark, dim, ["id"], f"{workdir}/history", S.DROPS[2:]).collect()
    assert all(os.path.getmtime(p) == t for p, t in closed.items())
    assert sorted((r.id, r.name, r.start_at.day, r.end_at and r.end_at.day) for r in rows) == [
        (1, "a", 21, 18), (1, "z", 18, None), (2, "b", 21, 28), (2, "c", 28, 18)]
