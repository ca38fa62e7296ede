"""Shop reports against their SQL, and the laws that tie them to the sales summary."""

import re

import pytest

from lakeshift.plans import retail, shop_reports
from tests.oracle import assert_same

CASES = [("bought_together", shop_reports.BOUGHT_TOGETHER_SQL), ("customer_retention", shop_reports.CUSTOMER_RETENTION_SQL),
         ("sales_reconciliation", shop_reports.SALES_RECONCILIATION_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, folder):
    assert_same(getattr(shop_reports, name)(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_every_line_is_accounted_for(spark, data_dir):
    sf_dir = f"{data_dir}/odd"
    found = shop_reports.sales_reconciliation(spark, sf_dir).collect()
    assert sum(r["lines"] for r in found) == spark.read.parquet(f"{sf_dir}/shop_order_items.parquet").count()
    summary = retail.customer_sales_summary(spark, sf_dir).selectExpr("sum(total_items_ordered)", "sum(total_amount_spent)").first()
    reached = [r for r in found if r.outcome == "summarised"]
    assert (sum(r.units for r in reached), sum(r.amount for r in reached)) == tuple(summary)


def test_pairs_are_dealt_out_by_their_number(spark, workdir, monkeypatch):
    monkeypatch.setattr(shop_reports, "TASK_ROWS", 20)
    lines = spark.range(120).selectExpr(
        "concat('i', id) AS item_id", "concat('o', id div 4) AS order_id", "concat('p', id % 4) AS product_id", "1 AS quantity",
        "5 AS price_per_unit", "'first.csv' AS file_name", "TIMESTAMP '2024-01-01' AS file_time")
    lines.write.parquet(f"{workdir}/shop_order_items.parquet")
    found = shop_reports.bought_together(spark, workdir)
    # 30 orders of 6 pairs each.
    assert re.search(r"hashpartitioning\(product_id#\d+, companion_id#\d+, 10\)", found._jdf.queryExecution().toString())
    assert {(r.orders_together, r.similarity) for r in found.collect()} == {(30, 1.0)} and found.count() == 12
