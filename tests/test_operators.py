"""Hand-written cases for the merge, change-capture, history and rule operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshift.functions.columns import (
    miles_to_km,
    parse_timestamp,
    row_fingerprint,
    struct_concat_name,
    utc_midnight,
)
from lakeshift.operators import (
    DuplicateKeyError,
    apply_changes,
    change_feed,
    failure_counts,
    expect_all_or_drop,
    keep_greatest,
    scd1_sync,
    scd2_from_change_feed,
    scd2_from_snapshot,
    standings,
    upsert,
    upsert_columns,
)
from lakeshift.operators.merge import read_merged


def rows(df, *cols):
    return sorted((tuple(r[c] for c in (cols or df.columns)) for r in df.collect()), key=repr)


def T(day):
    return dt.datetime(2024, 1, day)


def test_upsert_replaces_inserts_and_keeps(spark, workdir):
    path = f"{workdir}/t"
    upsert(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, ["k"])
    upsert(spark, spark.createDataFrame([(2, None), (3, "c")], "k long, v string"), path, ["k"])
    assert rows(read_merged(spark, path)) == sorted([(1, "a"), (2, None), (3, "c")], key=repr)


def test_upsert_rejects_two_rows_for_one_key(spark, workdir):
    with pytest.raises(DuplicateKeyError):
        upsert(spark, spark.createDataFrame([(2, "x"), (2, "y")], "k long, v string"), f"{workdir}/t", ["k"])


def test_upsert_columns_updates_only_listed(spark, workdir):
    path = f"{workdir}/t"
    t1, t2 = utc_midnight("2024-01-01"), utc_midnight("2024-01-02")
    schema = "k long, team string, pos int, d string"
    upsert_columns(spark, spark.createDataFrame([(1, "A", 3, "d1")], schema), path, ["k"], ["pos"], t1, "d")
    upsert_columns(spark, spark.createDataFrame([(1, "B", 2, "d2"), (2, "C", 1, "d2")], schema), path, ["k"],
                   ["pos"], t2, "d")
    got = {r["k"]: r for r in read_merged(spark, path).collect()}
    assert (got[1]["team"], got[1]["pos"], got[1]["d"]) == ("A", 2, "d1")
    assert got[1]["created_date"] == dt.datetime(2024, 1, 1) and got[1]["updated_date"] == dt.datetime(2024, 1, 2)
    assert got[2]["updated_date"] is None
    # Rerunning the batch that inserted a row is not an update.
    upsert_columns(spark, spark.createDataFrame([(2, "C", 1, "d2")], schema), path, ["k"], ["pos"], t2, "d")
    assert {r["k"]: r for r in read_merged(spark, path).collect()}[2]["updated_date"] is None


def test_scd1_sync_mirrors_snapshot(spark):
    target = spark.createDataFrame([(1, "a", "d0"), (2, "b", "d0"), (3, "c", "d0")], "k long, v string, on string")
    snap = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], "k long, v string")
    out = scd1_sync(target, snap, ["k"], ["v"], "on", F.lit("d1"))
    assert rows(out) == sorted([(1, "a", "d0"), (2, "x", "d1"), (4, "d", "d1")], key=repr)
    assert scd1_sync(target, snap.limit(0), ["k"], ["v"], "on", F.lit("d1")).count() == 0


def test_change_feed_pair(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], "k long, v string")
    out = change_feed(before, after, ["k"], ["v"], 1, utc_midnight("2024-01-02"))
    assert rows(out, "k", "v", "change_type") == sorted([
        (2, "b", "update_preimage"), (2, "x", "update_postimage"), (3, "c", "delete"), (4, "d", "insert")], key=repr)


def test_change_feed_null_moves_between_columns(spark):
    before = spark.createDataFrame([(1, "a", None)], "k long, x string, y string")
    after = spark.createDataFrame([(1, None, "a")], "k long, x string, y string")
    assert change_feed(before, after, ["k"], ["x", "y"], 1, utc_midnight("2024-01-02")).count() == 2


def test_history_from_feed_all_at_once_equals_one_by_one(spark):
    feed = spark.createDataFrame(
        [(1, "a", "insert", 0, T(1)), (1, "a", "update_preimage", 1, T(2)), (1, "b", "update_postimage", 1, T(2)),
         (1, "b", "delete", 2, T(3))],
        "k long, v string, change_type string, commit_version long, commit_timestamp timestamp")
    empty = spark.createDataFrame([], "k long, v string, insertion_timestamp timestamp, end_timestamp timestamp, "
                                      "commit_version long")
    at_once = scd2_from_change_feed(empty, feed, ["k"], ["v"], None)
    assert rows(at_once) == sorted([(1, "a", T(1), T(2), 1), (1, "b", T(2), T(3), 2)], key=repr)
    step = empty
    for v in range(3):
        after = None if v == 0 else v - 1
        step = spark.createDataFrame(scd2_from_change_feed(step, feed.where(F.col("commit_version") == v), ["k"],
                                                           ["v"], after).collect(), empty.schema)
    assert rows(step) == rows(at_once)
    assert rows(scd2_from_change_feed(at_once, feed, ["k"], ["v"], 2)) == rows(at_once)


def test_snapshot_history_gap_and_nulls(spark):
    empty = spark.createDataFrame([], "k long, x string, y string, start_at timestamp, end_at timestamp")
    snaps = [[(1, "a", None)], [(1, "a", None)], [], [(1, "a", None)], [(1, None, "a")]]
    h = empty
    for i, s in enumerate(snaps):
        snap = spark.createDataFrame(s, "k long, x string, y string")
        as_of = F.lit(T(i + 1))
        h = spark.createDataFrame(scd2_from_snapshot(h, snap, ["k"], ["x", "y"], as_of).collect(), empty.schema)
    assert rows(h) == sorted([(1, None, "a", T(5), None), (1, "a", None, T(1), T(3)), (1, "a", None, T(4), T(5))],
                             key=repr)
    again = scd2_from_snapshot(h, spark.createDataFrame([(1, None, "a")], "k long, x string, y string"),
                               ["k"], ["x", "y"], F.lit(T(5)))
    assert rows(again) == rows(h)


def test_apply_changes_late_row_reopens_later_value(spark):
    schema = "k long, v string, file_time timestamp, file_name string"
    first = spark.createDataFrame([(1, "a", T(1), "f1"), (1, "a", T(5), "f5")], schema)
    late = spark.createDataFrame([(1, "b", T(3), "f3")], schema)
    h = apply_changes(first.unionByName(late), ["k"], ["file_time", "file_name"], ["v"])
    assert rows(h) == sorted([(1, "a", T(1), T(3)), (1, "a", T(5), None), (1, "b", T(3), T(5))], key=repr)
    assert rows(apply_changes(first, ["k"], ["file_time", "file_name"], ["v"])) == [(1, "a", T(1), None)]


def test_apply_changes_tie_keeps_greatest_values(spark):
    schema = "k long, v string, file_time timestamp, file_name string"
    df = spark.createDataFrame([(1, None, T(1), "f"), (1, "b", T(1), "f"), (1, "a", T(1), "f")], schema)
    assert rows(apply_changes(df, ["k"], ["file_time", "file_name"], ["v"]), "v") == [("b",)]


def test_rules_drop_and_count(spark):
    items = spark.createDataFrame([(1, 5), (0, 5), (None, None), (2, -1)], "quantity int, price_per_unit int")
    rules = {"valid_quantity": "quantity IS NOT NULL AND quantity > 0", "valid_ppu": "price_per_unit IS NOT NULL"}
    assert rows(expect_all_or_drop(items, rules)) == sorted([(1, 5), (2, -1)], key=repr)
    counts = {r["rule"]: (r["checked"], r["failed"]) for r in failure_counts(items, rules, "items").collect()}
    assert counts == {"valid_quantity": (4, 2), "valid_ppu": (4, 1)}


def test_rank_ties_leave_gaps_and_null_ranks_last(spark):
    df = spark.createDataFrame(
        [(2020, "a", 50, 1), (2020, "a", 0, 1), (2020, "b", 50, 1), (2020, "c", 50, 1), (2020, "d", 10, 2),
         (2020, "e", None, 2)],
        "race_year int, who string, points int, position int")
    got = {r["who"]: r["rank"] for r in standings(df, ["who"]).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 5}


def test_keep_greatest_per_key(spark):
    df = spark.createDataFrame([(1, 1, 10, "x"), (1, 1, 12, "y"), (1, 2, 11, "z")], "r long, d long, id long, v string")
    assert rows(keep_greatest(df, ["r", "d"], ["id"])) == sorted([(1, 1, 12, "y"), (1, 2, 11, "z")], key=repr)


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), "13:00:00", ("A", "B "), 1.0), (dt.date(2020, 1, 1), "\\N", ("A", None), None),
         (dt.date(2020, 1, 1), None, (None, "B"), -2.0), (dt.date(2020, 1, 1), "13:00", ("", ""), 0.0)],
        "d date, t string, n struct<forename:string,surname:string>, mi double")
    out = df.select(parse_timestamp("d", "t").alias("ts"), struct_concat_name("n").alias("name"),
                    miles_to_km("mi").alias("km")).collect()
    assert [r["ts"] for r in out] == [dt.datetime(2020, 1, 1, 13), None, None, None]
    assert [r["name"] for r in out] == ["A B ", None, None, " "]
    assert out[0]["km"] == pytest.approx(1.60934, rel=1e-6) and out[1]["km"] is None


def test_fingerprint_laws(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("", None), (None, None)], "x string, y string")
    fp = [r[0] for r in df.select(row_fingerprint(["x", "y"])).collect()]
    assert fp[0] == fp[2]
    assert len({fp[0], fp[1], fp[3], fp[4]}) == 4


def test_upsert_keeps_column_order(spark, workdir):
    path = f"{workdir}/t"
    schema = "v string, k long"
    upsert(spark, spark.createDataFrame([("a", 1)], schema), path, ["k"])
    upsert(spark, spark.createDataFrame([("b", 1), ("c", 2)], schema), path, ["k"])
    assert read_merged(spark, path).columns == ["v", "k"]


def test_date_text_ignores_session_zone(spark):
    from lakeshift.functions.columns import timestamp_date_text

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1616367600,)], "s long")  # 2021-03-21 23:00 UTC
        got = df.select(timestamp_date_text(F.timestamp_seconds("s")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2021-03-21"
