"""Plan checks: filters reach the scan, columns are pruned, no Python UDF or Cartesian product."""

from lakeshift.operators.history import current_rows
from lakeshift.plans import racing, retail, snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_is_pushed_to_the_scan(spark, sf):
    text = plan(snapshots.circuit_lengths_km(spark, sf))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-04-18)]" in text
    assert "ReadSchema: struct<circuit_id:bigint,track_length_mi:double,file_date:string>" in text


def test_jobs_stay_in_the_jvm(spark, sf):
    for df in (retail.customer_sales_history(spark, sf), retail.retail_quality_counts(spark, sf),
               racing.results_history(spark, sf), snapshots.drivers_snapshot_diff_counts(spark, sf)):
        text = plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, node


def test_summary_aggregates_before_joining(spark, sf):
    text = plan(retail.product_sales(current_rows(retail.batch_history(spark, sf, "products")),
                                     current_rows(retail.batch_history(spark, sf, "order_items")),
                                     retail.F.current_timestamp()))
    assert text.count("HashAggregate") >= 2
