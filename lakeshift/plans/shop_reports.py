"""Shop reports: companion products, customer retention, and where every order line went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.columns import DATE_SENTINEL, timestamp_date_text
from lakeshift.plans.retail import (
    CUSTOMERS, CUSTOMERS_HISTORY_SQL, ORDER_ITEMS, ORDER_ITEMS_HISTORY_SQL, ORDERS, ORDERS_HISTORY_SQL, SEQUENCE, TASK_ROWS, Feed,
    latest, read_feed, tasks_for)
from lakeshift.session import run_dir


def _current(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    return latest(read_feed(spark, sf_dir, feed), feed)


def bought_together(spark: SparkSession, sf_dir: str, companions: int = 5) -> DataFrame:
    """Per product, the others that most often share its orders, for the product's shop page.

    Shared orders are divided by the orders with either product, so one found in every
    basket is no companion of all.  Each pair is counted once, then given to both sides.
    The products of each order are stored first, each with the number of its orders.  They tell
    how many pairs there are, and so to how many tasks those go.
    """
    path = run_dir(spark, "bought_together") + "/held"
    _current(spark, sf_dir, ORDER_ITEMS).select("order_id", "product_id").distinct().write.parquet(path)
    stored = spark.read.parquet(path)
    # Hashing the counts spares a sort of the rows, of which one product can have a tenth.
    counts = stored.groupBy("product_id").agg(F.count("*").alias("n")).hint("shuffle_hash")
    held = stored.join(counts, "product_id").repartition(tasks_for(stored), "order_id")
    size = F.col("count")
    n_pairs = stored.groupBy("order_id").count().agg(F.sum(size * (size - 1) / 2)).first()[0]
    tasks = 1 + int(n_pairs or 0) // TASK_ROWS
    pairs = held.join(held.withColumnsRenamed({"product_id": "companion_id", "n": "m"}), "order_id").where(
        "product_id < companion_id").select("product_id", "companion_id", "n", "m").repartition(
        tasks, "product_id", "companion_id").groupBy("product_id", "companion_id").agg(
        F.count("*").alias("orders_together"), F.max("n").alias("n"), F.max("m").alias("m"))
    similarity = (F.col("orders_together") / (F.col("n") + F.col("m") - F.col("orders_together"))).alias("similarity")
    a, b = F.col("product_id"), F.col("companion_id")
    both = pairs.select(F.inline(F.array(F.struct(a.alias("product_id"), b.alias("companion_id")),
                                         F.struct(b.alias("product_id"), a.alias("companion_id")))), "orders_together", similarity)
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "companion_id")
    return both.withColumn("place", F.row_number().over(best)).where(F.col("place") <= companions).select(
        "product_id", "place", "companion_id", "orders_together", "similarity")


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month, and what they spend.

    Orders are summed per customer and month before cohorts are formed.
    """
    spent = _current(spark, sf_dir, ORDER_ITEMS).groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("long") * F.col("price_per_unit")).alias("spent"))
    active = (_current(spark, sf_dir, ORDERS).where(F.col("order_date") != F.lit(DATE_SENTINEL).cast("date"))
              .join(spent, "order_id", "left").groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("spent").alias("spent")))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))).groupBy("cohort", later).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("spent"), F.lit(0)).alias("amount_spent"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retained"),
        "amount_spent")


def line_outcomes(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The distinct delivered order lines with their ``outcome`` and the ``copies`` delivered.

    A line is refused by a rule, replaced by a later row of its item, without a known order
    or customer, or summarised.  ``orders`` and ``customers`` hold the current rows.
    """
    def lines(delivered: DataFrame) -> DataFrame:
        return delivered.groupBy(*ORDER_ITEMS.columns, *SEQUENCE).agg(F.count("*").alias("copies"))

    valid = F.coalesce(F.expr(" AND ".join(f"({rule})" for rule in ORDER_ITEMS.rules.values())), F.lit(False))
    refused = lines(items.where(~valid)).withColumn("outcome", F.lit("refused"))
    version = F.struct(*SEQUENCE, *ORDER_ITEMS.tracked)
    # Dealt out by item once, for the copies and for each item's last row.
    versions = lines(items.where(valid).repartition("item_id")).withColumn(
        "last", F.max(version).over(Window.partitionBy("item_id")))
    buyer = orders.join(customers.select("customer_id", F.lit(True).alias("known")), "customer_id", "left").select(
        "order_id", F.coalesce("known", F.lit(False)).alias("known"))
    outcome = (F.when(~version.eqNullSafe(F.col("last")), "replaced").when(F.col("known").isNull(), "no_order")
               .when(~F.col("known"), "no_customer").otherwise("summarised"))
    judged = versions.join(buyer, "order_id", "left").withColumn("outcome", outcome)
    return judged.select(*refused.columns).unionByName(refused)


def sales_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Account for every delivered order line by month of arrival: what reached the sales summary, and what didn't and why.

    Lines that were refused or have no order or customer are stored with their outcome, for repair.
    All lines are judged once and stored, and both results are read from there.
    """
    root = run_dir(spark, "lost_lines")
    line_outcomes(read_feed(spark, sf_dir, ORDER_ITEMS), _current(spark, sf_dir, ORDERS), _current(spark, sf_dir, CUSTOMERS)
                  ).write.partitionBy("outcome").parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    judged.where(F.col("outcome").isin("refused", "no_order", "no_customer")).write.partitionBy("outcome").parquet(f"{root}/lines")
    month = F.trunc(timestamp_date_text("file_time").cast("date"), "month").alias("month")
    sides = F.inline(F.array(F.struct("outcome", F.lit(1).cast("long").alias("n")),
                             F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("n"))))
    units = F.col("quantity").cast("long")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value * F.col("n")), F.lit(0)).cast("long")

    return judged.select(month, "quantity", "price_per_unit", sides).where("n > 0").groupBy("month", "outcome").agg(
        F.sum("n").alias("lines"), total(units).alias("units"), total(units * F.col("price_per_unit")).alias("amount"))


_CURRENT_SQL = f"""i AS (SELECT * FROM ({ORDER_ITEMS_HISTORY_SQL}) WHERE __END_AT IS NULL),
o AS (SELECT * FROM ({ORDERS_HISTORY_SQL}) WHERE __END_AT IS NULL),
c AS (SELECT * FROM ({CUSTOMERS_HISTORY_SQL}) WHERE __END_AT IS NULL)"""

BOUGHT_TOGETHER_SQL = f"""
WITH {_CURRENT_SQL}, held AS (SELECT DISTINCT order_id, product_id FROM i),
n AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
together AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
             FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT t.*, orders_together / (x.n + y.n - orders_together) AS similarity
      FROM together t JOIN n x ON x.product_id = t.product_id JOIN n y ON y.product_id = t.companion_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, companion_id) AS place,
       companion_id, orders_together, similarity
FROM s QUALIFY place <= 5"""

CUSTOMER_RETENTION_SQL = f"""
WITH {_CURRENT_SQL}, dated AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM o WHERE order_date <> DATE '9999-12-31'),
first AS (SELECT customer_id, min(month) AS cohort FROM dated GROUP BY 1),
size AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month) AS months_later, cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / cohort_size AS retained,
       coalesce(sum(i.quantity::BIGINT * i.price_per_unit), 0)::BIGINT AS amount_spent
FROM dated JOIN first USING (customer_id) JOIN size USING (cohort) LEFT JOIN i USING (order_id)
GROUP BY cohort, month, cohort_size"""

_RULES_SQL = " AND ".join(f"coalesce(({rule}), false)" for rule in ORDER_ITEMS.rules.values())
SALES_RECONCILIATION_SQL = f"""
WITH {_CURRENT_SQL},
copies AS (SELECT *, row_number() OVER (PARTITION BY {", ".join([*ORDER_ITEMS.columns, *SEQUENCE])}) AS copy FROM shop_order_items),
ranked AS (SELECT *, {_RULES_SQL} AS valid, row_number() OVER (
             PARTITION BY item_id, copy = 1 AND {_RULES_SQL}
             ORDER BY {", ".join(f"{k} DESC NULLS LAST" for k in [*SEQUENCE, *ORDER_ITEMS.tracked])}) AS place FROM copies),
judged AS (SELECT r.*, CASE WHEN copy > 1 THEN 'repeat' WHEN NOT valid THEN 'refused' WHEN place > 1 THEN 'replaced'
             WHEN o.order_id IS NULL THEN 'no_order' WHEN c.customer_id IS NULL THEN 'no_customer' ELSE 'summarised' END AS outcome
           FROM ranked r LEFT JOIN o ON o.order_id = r.order_id LEFT JOIN c ON c.customer_id = o.customer_id)
SELECT date_trunc('month', file_time AT TIME ZONE 'UTC')::DATE AS month, outcome, count(*) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity::BIGINT * price_per_unit), 0)::BIGINT AS amount
FROM judged GROUP BY ALL"""
