"""Property tests: history operators against brute-force versions, and their invariants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.operators import apply_changes, scd2_from_snapshot

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
VALUES = st.sampled_from(["a", "b", None])


def T(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


def brute_apply_changes(rows):
    """Fold (key, value, time) rows: greatest value per point, drop repeats, chain intervals."""
    out = []
    for k in sorted({r[0] for r in rows}):
        points = {}
        for _, v, t in (r for r in rows if r[0] == k):
            cur = points.get(t, "unset")
            if cur == "unset" or (v is not None and (cur is None or v > cur)):
                points[t] = v
        kept = []
        for t in sorted(points):
            if not kept or kept[-1][1] != points[t]:
                kept.append((t, points[t]))
        for i, (t, v) in enumerate(kept):
            out.append((k, v, T(t), T(kept[i + 1][0]) if i + 1 < len(kept) else None))
    return sorted(out, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), VALUES, st.integers(0, 5)), max_size=14))
def test_apply_changes_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(k, v, T(t), f"f{t}") for k, v, t in rows],
                               "k long, v string, file_time timestamp, file_name string")
    got = apply_changes(df, ["k"], ["file_time", "file_name"], ["v"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_apply_changes(rows)
    by_key = {}
    for k, _, s, e in got:
        by_key.setdefault(k, []).append((s, e))
    for spans in by_key.values():
        spans.sort()
        assert sum(e is None for _, e in spans) <= 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and s1 < e1 <= s2


@SETTINGS
@given(st.lists(st.dictionaries(st.integers(0, 2), VALUES, max_size=3), min_size=1, max_size=5))
def test_snapshot_history_matches_runs(spark, snapshots):
    schema = "k long, v string, start_at timestamp, end_at timestamp"
    h = spark.createDataFrame([], schema)
    for i, snap in enumerate(snapshots):
        s = spark.createDataFrame(sorted(snap.items()), "k long, v string")
        h = spark.createDataFrame(scd2_from_snapshot(h, s, ["k"], ["v"], F.lit(T(i))).collect(), schema)
    want = []
    for k in range(3):
        run = None
        for i, snap in enumerate(snapshots + [{}]):
            present = k in snap and i < len(snapshots)
            if run and (not present or snap[k] != run[1]):
                want.append((k, run[1], T(run[0]), T(i) if i < len(snapshots) else None))
                run = None
            if present and run is None:
                run = (i, snap[k])
    assert sorted((tuple(r) for r in h.collect()), key=repr) == sorted(want, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), VALUES, st.integers(0, 9)), max_size=16))
def test_segmented_apply_changes_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(k, v, T(t), f"f{t}") for k, v, t in rows],
                               "k long, v string, file_time timestamp, file_name string")
    segment = F.floor(F.datediff(F.col("file_time"), F.lit(T(0))) / 3)
    got = apply_changes(df, ["k"], ["file_time", "file_name"], ["v"], segment=segment).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_apply_changes(rows)


def test_segmented_hot_key(spark):
    """One key holding most points, spread over many segments, folds like the plain window."""
    rows = [(0, "ab"[(i // 3) % 2], i) for i in range(60)] + [(1, "a", 5), (2, None, 7)]
    df = spark.createDataFrame([(k, v, T(t), f"f{t}") for k, v, t in rows],
                               "k long, v string, file_time timestamp, file_name string")
    plain = apply_changes(df, ["k"], ["file_time", "file_name"], ["v"])
    split = apply_changes(df, ["k"], ["file_time", "file_name"], ["v"], segment=F.dayofyear("file_time"))
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)
    assert sorted(map(tuple, plain.collect()), key=repr) == brute_apply_changes(rows)


@SETTINGS
@given(st.lists(st.dictionaries(st.integers(0, 2), VALUES, max_size=3), min_size=1, max_size=4))
def test_feed_then_fold_equals_snapshot_history(spark, snapshots):
    """Diffing snapshots into a change feed and folding it gives the snapshot-built history."""
    from lakeshift.functions.columns import utc_midnight
    from lakeshift.operators import change_feed, scd2_from_change_feed

    days = [f"2024-01-{i + 1:02d}" for i in range(len(snapshots))]
    frames = [spark.createDataFrame(sorted(s.items()), "k long, v string") for s in snapshots]
    empty = spark.createDataFrame([], "k long, v string")
    feed = None
    for i, frame in enumerate(frames):
        part = change_feed(frames[i - 1] if i else empty, frame, ["k"], ["v"], i, utc_midnight(days[i]))
        feed = part if feed is None else feed.unionByName(part)
    start = spark.createDataFrame([], "k long, v string, insertion_timestamp timestamp, end_timestamp timestamp, "
                                      "commit_version long")
    folded = scd2_from_change_feed(start, feed, ["k"], ["v"], None).select("k", "v", "insertion_timestamp",
                                                                           "end_timestamp")
    schema = "k long, v string, start_at timestamp, end_at timestamp"
    h = spark.createDataFrame([], schema)
    for i, frame in enumerate(frames):
        h = spark.createDataFrame(scd2_from_snapshot(h, frame, ["k"], ["v"], utc_midnight(days[i])).collect(), schema)
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, h.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.dictionaries(st.integers(0, 40), VALUES, max_size=6), min_size=1, max_size=3))
def test_upserts_equal_a_dictionary_fold(spark, batches):
    """Each batch replaces matched keys and inserts new ones; nothing is deleted."""
    import tempfile

    from lakeshift.operators.merge import range_bucket, read_merged, upsert

    path = tempfile.mkdtemp(prefix="lakeshift-upsert-") + "/t"
    want = {}
    for batch in batches:
        upsert(spark, spark.createDataFrame(sorted(batch.items()), "k long, v string"), path, ["k"],
               bucket=range_bucket("k", 8))
        want.update(batch)
    empty = spark.createDataFrame([], "k long, v string")
    got = sorted(map(tuple, read_merged(spark, path, empty).collect()), key=repr)
    assert got == sorted(want.items(), key=repr)
