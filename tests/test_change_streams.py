"""Change tables read as streams, and histories that keep the number of their last load."""

import pytest

from lakeshift.plans import snapshots as S
from lakeshift.streaming.changes import REFERENCE_DATA_CHANGES_SQL, ChangeStream, plain_number, reference_data_changes
from tests.oracle import assert_same, rows_of_spark
from tests.test_plans import plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reference_data_changes(spark, data_dir, folder):
    assert_same(reference_data_changes(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", REFERENCE_DATA_CHANGES_SQL)


def test_history_fed_by_a_stream_that_stops_and_restarts(spark, sf, workdir):
    dim, keys = S.read_dimension(spark, sf, "drivers"), S.KEYS["drivers"]
    columns = S.tracked_columns(dim.columns, keys, ["file_date"])
    stream = ChangeStream(f"{workdir}/changes", S.change_schema(dim, keys), f"{workdir}/checkpoint")
    taken = []

    def take(batch, _):
        taken.extend(r[0] for r in batch.select("commit_version").distinct().collect())
        S.history_from_feed(batch.sparkSession, batch, keys, f"{workdir}/streamed", columns)

    stream.run(spark, take)  # nothing written yet
    for version in range(len(S.DROPS)):
        S.write_version(spark, dim, keys, stream.table, version)
        stream.run(spark, take)
        stream.run(spark, take)
    feed = S.build_change_feed(spark, dim, keys, f"{workdir}/whole")
    assert taken == sorted(r[0] for r in feed.select("commit_version").distinct().collect())
    whole = rows_of_spark(S.history_from_feed(spark, feed, keys, f"{workdir}/batch", columns))
    assert rows_of_spark(S.history_from_feed(spark, feed, keys, f"{workdir}/streamed", columns)) == whole


def test_a_load_reads_no_closed_rows_of_other_days(spark, workdir):
    dim = spark.createDataFrame([(1, "a", S.DROPS[0]), (1, "b", S.DROPS[1]), (1, "b", S.DROPS[2])],
                                "id long, name string, file_date string")
    S.history_from_snapshots(spark, dim, ["id"], f"{workdir}/history")
    history = S.StoredHistory(f"{workdir}/history", S.StructType.fromDDL(
        "id long, name string, start_at timestamp, end_at timestamp"), "end_at")
    assert history.applied_through(spark) == S.dt.date.fromisoformat(S.DROPS[2]).toordinal()
    assert "closed" not in plan(history.open_rows(spark))
    assert (history.open_rows(spark).count(), history.rows(spark).count()) == (1, 2)


def test_a_snapshot_that_empties_the_table_leaves_its_number(spark, workdir):
    dim = spark.createDataFrame([(1, "a", S.DROPS[0])], "id long, name string, file_date string")
    rows = S.history_from_snapshots(spark, dim, ["id"], f"{workdir}/history", S.DROPS[:2])
    assert rows.where("end_at is null").count() == 0
    with pytest.raises(ValueError):
        S.history_from_snapshots(spark, dim, ["id"], f"{workdir}/history", S.DROPS[:1])


def test_plain_numbers(spark):
    values = [7.0, 45.2, -0.5, 1e-5, -1.25e-7, 12345678.5, 1e7, -2.5e20, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(plain_number(S.F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == ["7", "45.2", "-0.5", "0.00001", "-0.000000125", "12345678.5", "10000000",
                                           "-250000000000000000000", "0", None]
    assert spark.range(1).select(plain_number(S.F.lit(7)).alias("t")).first().t == "7"
