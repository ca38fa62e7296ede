"""Sales histories that grow with each refresh, in tables of the catalog."""

import uuid

import pytest
from pyspark.sql import functions as F

from lakeshift.functions.columns import composite_key
from lakeshift.operators.merge import refresh_groups
from lakeshift.plans import snapshots

COLUMNS = "product_id string, product_name string, category string, units_sold long, total_revenue long"


def test_composite_keys_differ(spark):
    rows = [("a|b", "c"), ("a", "b|c"), ("a", None), ("a", ""), ("a", "\\N"), (None, "a"), ("a\\", "b"), ("a\\|b", None)]
    keys = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(composite_key(["x", "y"])).collect()]
    assert len(set(keys)) == len(rows)
    assert keys[:3] == ["a\\|b|c", "a|b\\|c", "a|\\N"]


def test_emptied_group_leaves_the_stored_table(spark, workdir):
    """After its last race has moved, a season has no standings."""
    def total(facts):
        return facts.groupBy("season").agg(F.sum("points").alias("points"))

    def stored():
        return {tuple(r) for r in spark.read.parquet(f"{workdir}/t").select("season", "points").collect()}

    before = spark.createDataFrame([(2019, 1), (2020, 2), (2021, 4)], "season int, points int")
    after = spark.createDataFrame([(2019, 1), (2021, 2), (2021, 4)], "season int, points int")
    refresh_groups(spark, f"{workdir}/t", before, [2019], "season", total)
    refresh_groups(spark, f"{workdir}/t", after, [2020, 2021], "season", total)
    assert stored() == {tuple(r) for r in total(after).collect()} == {(2019, 1), (2021, 6)}
    refresh_groups(spark, f"{workdir}/t", after, [1950], "season", total)
    assert stored() == {(2019, 1), (2021, 6)}


def test_change_feed_without_any_row(spark, workdir):
    empty = spark.createDataFrame([], "id long, name string, file_date string")
    feed = snapshots.build_change_feed(spark, empty, ["id"], f"{workdir}/feed")
    assert feed.columns == ["id", "name", "change_type", "commit_version", "commit_timestamp"]
    assert snapshots.history_from_feed(spark, feed, ["id"], f"{workdir}/history", ["name"]).count() == 0
