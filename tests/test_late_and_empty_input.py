"""Drops and feeds without rows, seasons without a number, and text that is empty but not missing."""

from pyspark.sql import functions as F

from lakeshift.operators.history import current_rows
from lakeshift.operators.merge import refresh_groups
from lakeshift.plans import racing, retail, snapshots
from lakeshift.sources.files import read_csv, read_csv_untyped

DATES = ("2021-01-01", "2021-01-02", "2021-01-03")


def dimension(spark, last=()):
    rows = [(1, "a", DATES[0]), (2, "b", DATES[0]), (1, "x", DATES[1]), (2, "b", DATES[1]), *last]
    return spark.createDataFrame(rows, "id long, name string, file_date string")


def test_a_drop_without_rows_is_a_snapshot(spark, workdir):
    dim = dimension(spark)
    assert snapshots.sync_snapshots(spark, dim, ["id"], f"{workdir}/sync", DATES).count() == 0
    feed = snapshots.build_change_feed(spark, dim, ["id"], f"{workdir}/feed", DATES)
    assert {(r.id, r.change_type) for r in feed.where("commit_version = 2").collect()} == {(1, "delete"), (2, "delete")}
    history = snapshots.history_from_snapshots(spark, dim, ["id"], f"{workdir}/history", DATES)
    assert history.where("end_at is null").count() == 0
    assert snapshots.vanished_between(dim, ["id"], DATES).where(F.col("file_date") == DATES[2]).count() == 2


def test_a_version_without_changes_replaces_the_old_one(spark, workdir):
    snapshots.build_change_feed(spark, dimension(spark), ["id"], f"{workdir}/feed", DATES)
    same = dimension(spark, [(1, "x", DATES[2]), (2, "b", DATES[2])])
    again = snapshots.build_change_feed(spark, same, ["id"], f"{workdir}/feed", DATES)
    assert again.where("commit_version = 2").count() == 0 and again.count() == 4


def test_a_group_without_a_name_is_refreshed(spark, workdir):
    def total(facts):
        return facts.groupBy("season").agg(F.sum("points").alias("points"))

    facts = spark.createDataFrame([(None, 1), (2020, 5)], "season int, points int")
    more = facts.union(spark.createDataFrame([(None, 2)], facts.schema))
    refresh_groups(spark, f"{workdir}/t", facts, [None, 2020], "season", total)
    refresh_groups(spark, f"{workdir}/t", more, [None], "season", total)
    assert {(r.season, r.points) for r in spark.read.parquet(f"{workdir}/t").collect()} == {(None, 3), (2020, 5)}


def test_empty_text_is_not_null_in_csv(spark, workdir):
    rows = [("", 1), (None, 2), (" a ", None)]
    spark.createDataFrame(rows, "t string, n int").coalesce(1).write.option("header", True).options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{workdir}/c")
    assert {tuple(r) for r in read_csv(spark, f"{workdir}/c", "t string, n int").collect()} == set(rows)
    assert {r.t for r in read_csv_untyped(spark, f"{workdir}/c").collect()} == {"", None, " a "}


def test_latest_rows_equal_the_open_history(spark, sf):
    for feed in retail.FEEDS.values():
        raw = retail.read_feed(spark, sf, feed)
        latest = retail.latest(raw, feed).select(*feed.columns)
        still_open = current_rows(retail.feed_history(raw, feed)).select(*feed.columns)
        assert latest.exceptAll(still_open).count() == still_open.exceptAll(latest).count() == 0


def test_fastest_laps_and_places(spark):
    laps = spark.createDataFrame([(1, 10, 3, 90_000), (1, 11, 2, 90_000), (1, 12, 1, None), (2, 10, 1, 80_000)],
                                 "race_id long, driver_id long, lap int, milliseconds int")
    results = spark.createDataFrame(
        [(1, 1, 11, 2, "1:30.000", 5, 3), (2, 1, 10, 3, "\\N", 0, 1), (3, 3, 10, None, "10:00.001", 2, None)],
        "result_id long, race_id long, driver_id long, fastest_lap int, fastest_lap_time string, grid int, position int")
    found = {r.race_id: tuple(r)[1:] for r in racing.fastest_lap_check(laps, results).collect()}
    assert found == {1: (11, 2, 90_000, 11, 2, 90_000, True), 2: (10, 1, 80_000, None, None, None, None),
                     3: (None, None, None, 10, None, 600_001, None)}
    qualifying = spark.createDataFrame([(1, 11, "1:20.500", None, "\\N"), (1, 10, "1:21.000", "1:20.000", ""), (3, 10, "", None, None)],
                                       "race_id long, driver_id long, q1 string, q2 string, q3 string")
    assert {tuple(r) for r in racing.qualifying_to_race(qualifying, results).collect()} == {
        (1, 11, 80_500, 500, 5, 3, 2), (1, 10, 80_000, 0, 0, 1, None), (3, 10, None, None, 2, None, None)}


def test_order_reports(spark, workdir):
    day = "2024-01-{:02d} 12:00:00".format

    def table(name, columns, rows):
        text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                     ", ".join(f"{c.split()[0]} string" for c in columns.split(", ")))
        text.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in columns.split(", "))).write.parquet(f"{workdir}/{name}.parquet")

    arrival = "file_name string, file_time timestamp"
    table("shop_orders", f"order_id string, customer_id string, order_date date, order_status string, {arrival}", [
        ("o1", "c", "2024-01-02", " Placed", "f1", day(2)), ("o1", "c", "2024-01-02", "delivered", "f2", day(5)),
        ("o2", "c", "2024-01-09", "Returned ", "f2", day(5)), ("o3", "c", None, "odd", "f2", day(5))])
    table("shop_order_items", f"item_id string, order_id string, product_id string, quantity int, price_per_unit int, {arrival}", [
        ("i1", "o1", "p", 2, 9, "f1", day(2)), ("i1", "o1", "p", 3, 9, "f2", day(5)), ("i2", "o2", "p", 1, 12, "f2", day(5)),
        ("i3", "o3", "q", 4, 1, "f2", day(5))])
    table("shop_products", f"product_id string, product_name string, category string, price int, {arrival}", [
        ("p", "n", " Toys", 10, "f0", day(1)), ("p", "n", "toys", 11, "f3", day(4))])
    milestones = {r.order_id: r for r in retail.order_milestones(spark, workdir).collect()}
    assert (milestones["o1"].days_to_deliver, milestones["o2"].days_to_deliver) == (3, None)
    assert milestones["o2"].returned_at is not None and str(milestones["o3"].order_date) == "9999-12-31"
    assert {tuple(r) for r in retail.paid_vs_list_price(spark, workdir).collect()} == {
        ("p", 2, 0, 4, 39, 41, 2), ("q", 1, 1, 0, 0, 0, 0)}
    assert [(str(r.month), *tuple(r)[1:]) for r in retail.category_sales_by_month(spark, workdir).collect()] == [
        ("2024-01-01", "toys", 1, 3, 27, 12)]
