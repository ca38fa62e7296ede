"""Shop batch jobs against their SQL oracles."""

import pytest

from lakeshift.plans import racing
from lakeshift.plans import retail as R
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("feed", sorted(R.FEEDS))
def test_batch_history(spark, data_dir, folder, feed):
    sf_dir = f"{data_dir}/{folder}"
    assert_same(R.batch_history(spark, sf_dir, feed), sf_dir, R.HISTORY_SQL[feed])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(R.ORACLES))
def test_matches_sql(spark, data_dir, folder, name):
    sf_dir = f"{data_dir}/{folder}"
    assert_same(getattr(R, name)(spark, sf_dir), sf_dir, R.ORACLES[name])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", [("customer_sales_summary", R.CUSTOMER_SALES_SUMMARY_SQL),
                                      ("product_sales_summary", R.PRODUCT_SALES_SUMMARY_SQL)])
def test_summaries(spark, data_dir, folder, name, sql):
    """Summaries carry the refresh time, so the oracle compares every other column."""
    sf_dir = f"{data_dir}/{folder}"
    df = getattr(R, name)(spark, sf_dir)
    assert_same(df, sf_dir, sql, columns=[c for c in df.columns if c != "data_timestamp"])
    assert df.select("data_timestamp").distinct().count() <= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_history_and_touched_seasons(spark, data_dir, folder):
    sf_dir = f"{data_dir}/{folder}"
    assert_same(racing.results_history(spark, sf_dir), sf_dir, racing.RESULTS_HISTORY_SQL)
    assert_same(racing.seasons_touched_by_drop(spark, sf_dir), sf_dir, racing.SEASONS_TOUCHED_BY_DROP_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_race_results_history(spark, data_dir, folder):
    sf_dir = f"{data_dir}/{folder}"
    assert_same(racing.race_results_history(spark, sf_dir), sf_dir, racing.RACE_RESULTS_HISTORY_SQL)


def test_sorted_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(R, "SORTED_ROWS", 10)
    rows = spark.range(95).selectExpr(
        "concat('c', id) AS customer_id", "DATE '2024-01-01' AS signup_date", "'mobile' AS device_type", "'Oslo' AS location",
        "'first.csv' AS file_name", "TIMESTAMP '2024-01-01' AS file_time")
    assert R.feed_history(rows, R.CUSTOMERS).rdd.getNumPartitions() == 10
    assert R.latest(rows, R.CUSTOMERS).rdd.getNumPartitions() == 10
