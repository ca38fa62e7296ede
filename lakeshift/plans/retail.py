"""The shop pipeline in batch: cleaning, quality rules, type 2 history and summaries.

Four change feeds (customers, orders, order lines, products) arrive as header
CSV files; every row carries the file it came in (``file_name``) and that
file's arrival time (``file_time``).  Each feed is cleaned (exact repeats
once, defaults filled), checked by named rules (failing rows are dropped and
counted per rule) and folded into type 2 history sequenced by arrival.  The
sales summaries read the current (or as-of) versions of the histories.

The streaming runner in :mod:`lakeshift.streaming.shop` applies the same
functions to each micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampType

from lakeshift.functions.columns import UNKNOWN, date_with_sentinel, fill_defaults, utc_instant
from lakeshift.plans import sqltext
from lakeshift.operators.history import END_AT, START_AT, apply_changes
from lakeshift.operators.merge import key_bucket
from lakeshift.operators.quality import expect_all_or_drop, failure_counts
from lakeshift.session import run_dir
from lakeshift.sources.tables import write_table

SEQUENCE = ["file_time", "file_name"]
#: Rows that one task holds to compare them, more or less.
TASK_ROWS = 500_000
#: Rows that one task sorts by key, more or less.
SORTED_ROWS = 250_000
_ARRIVAL = [StructField("file_name", StringType(), True), StructField("file_time", TimestampType(), True)]


@dataclass(frozen=True)
class Feed:
    """One shop feed: its columns, key, defaults and named rules."""

    name: str
    table: str
    key: str
    fields: tuple[tuple[str, object], ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    date_defaults: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def tracked(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    @property
    def raw_schema(self) -> StructType:
        """Declared schema of the feed's CSV files, arrival columns included."""
        return StructType([StructField(n, t, True) for n, t in self.fields] + _ARRIVAL)


_S, _I, _DT = StringType(), IntegerType(), DateType()

CUSTOMERS = Feed(
    "customers", "shop_customers", "customer_id",
    (("customer_id", _S), ("signup_date", _DT), ("device_type", _S), ("location", _S)),
    defaults={"device_type": UNKNOWN, "location": UNKNOWN},
    rules={"valid_customer_id": "customer_id IS NOT NULL AND signup_date IS NOT NULL"},
)
ORDERS = Feed(
    "orders", "shop_orders", "order_id",
    (("order_id", _S), ("customer_id", _S), ("order_date", _DT), ("order_status", _S)),
    defaults={"order_status": UNKNOWN},
    date_defaults=("order_date",),
    rules={"valid_customer": "customer_id IS NOT NULL", "valid_order": "order_id IS NOT NULL"},
)
ORDER_ITEMS = Feed(
    "order_items", "shop_order_items", "item_id",
    (("item_id", _S), ("order_id", _S), ("product_id", _S), ("quantity", _I), ("price_per_unit", _I)),
    rules={
        "valid_ppu": "price_per_unit IS NOT NULL",
        "valid_order": "order_id IS NOT NULL AND product_id IS NOT NULL",
        "valid_quantity": "quantity IS NOT NULL AND quantity > 0",
        "valid_item_id": "item_id IS NOT NULL",
    },
)
PRODUCTS = Feed(
    "products", "shop_products", "product_id",
    (("product_id", _S), ("product_name", _S), ("category", _S), ("price", _I)),
    defaults={"product_name": UNKNOWN, "category": UNKNOWN},
    rules={"valid_price": "price IS NOT NULL AND price > 0", "valid_product": "product_id IS NOT NULL"},
)
FEEDS = {f.name: f for f in (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)}

#: Default instant for the order-status snapshot.
STATUS_AS_OF = "2024-07-01T00:00:00"


def month_starts(first: str = "2024-01-01", last: str = "2025-04-01") -> list[str]:
    """First day of each month from ``first`` to ``last`` inclusive (refresh moments)."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}-01" <= last:
        out.append(f"{y:04d}-{m:02d}-01")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# ----------------------------------------------------------------- cleaning


def tasks_for(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Tasks to deal rows out to, by their number; dealt by packed size, a task can get millions."""
    return 1 + df.count() // rows


def filled(df: DataFrame, feed: Feed, *others: str) -> DataFrame:
    """The feed's columns with defaults filled, its arrival columns and ``others``."""
    out = df.select(*feed.columns, *SEQUENCE, *others)
    if feed.defaults:
        out = fill_defaults(out, feed.defaults)
    for c in feed.date_defaults:
        out = out.withColumn(c, date_with_sentinel(c))
    return out


def clean(df: DataFrame, feed: Feed) -> DataFrame:
    """Exact repeats once, defaults filled; arrival columns kept.

    Rows are dealt out first: repeats are rare, and a reading task would hold nearly all its
    rows to find them.
    """
    return filled(df.select(*feed.columns, *SEQUENCE).repartition(tasks_for(df), feed.key, "file_name").dropDuplicates(), feed)


def clean_by_key(df: DataFrame, feed: Feed, part: str, parts: int, tasks: int) -> DataFrame:
    """As ``clean``, with the rows of each of ``parts`` parts, by hash of the key, in ``tasks`` tasks of their own.

    A partitioned write in column ``part`` then needs no further shuffle.
    """
    task = F.col(part) * tasks + F.pmod(F.xxhash64(F.lit(part), feed.key), F.lit(tasks)).cast("int")
    dealt = df.select(*feed.columns, *SEQUENCE, key_bucket([feed.key], parts).alias(part)).withColumn("_task", task)
    return filled(dealt.repartitionById(parts * tasks, F.col("_task")).dropDuplicates(), feed, part)


def valid_rows(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Rows that pass every named rule of the feed."""
    return expect_all_or_drop(cleaned, feed.rules)


def rule_failures(cleaned: DataFrame, feed: Feed) -> DataFrame:
    """Per named rule: rows checked and rows failing it."""
    return failure_counts(cleaned, feed.rules, feed.name)


def history(valid: DataFrame, feed: Feed, touched: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Type 2 history of a valid feed, sequenced by arrival; repeats need no removal before.

    Rows are dealt out by key once, which serves both the choice within a file and the
    windows.  A key has at most one point for each file, so no window grows with the rows.
    With ``touched``, only its keys count; the join deals them out.  Otherwise ``tasks`` can say
    to how many tasks they go.
    """
    if touched is not None:
        dealt = valid.join(touched, feed.key, "left_semi")
    else:
        dealt = valid.repartition(tasks, feed.key) if tasks else valid.repartition(feed.key)
    return apply_changes(dealt, [feed.key], SEQUENCE, feed.tracked, F.col("file_time"))


def latest(raw: DataFrame, feed: Feed, before: Column | None = None) -> DataFrame:
    """The current row of every key, or the one valid at an instant: one aggregate, no history.

    ``first_at`` is when the key first arrived.  Rows are dealt out by key before they are
    sorted, so that no task sorts a whole part of a file.
    Equals the open versions of ``feed_history``; repeats need no removal here.
    """
    arrived = raw if before is None else raw.where(F.col("file_time") <= before)
    return valid_rows(filled(arrived, feed), feed).repartition(tasks_for(raw, SORTED_ROWS), feed.key).groupBy(feed.key).agg(
        F.max(F.struct(*SEQUENCE, *feed.tracked)).alias("row"), F.min("file_time").alias("first_at")).select(
        feed.key, *(F.col(f"row.{c}") for c in feed.tracked), "first_at")


def feed_history(raw: DataFrame, feed: Feed) -> DataFrame:
    """Fill, check and fold a whole feed in one batch."""
    return history(valid_rows(filled(raw, feed), feed), feed, tasks=tasks_for(raw, SORTED_ROWS))


# ---------------------------------------------------------------- summaries


def _line_totals(items: DataFrame, by: Sequence[str]) -> DataFrame:
    qty = F.col("quantity").cast("bigint")
    return items.groupBy(*by).agg(
        F.sum(qty).alias("total_items_ordered"),
        F.sum(qty * F.col("price_per_unit").cast("bigint")).alias("total_amount_spent"),
    )


def customer_sales(customers: DataFrame, orders: DataFrame, items: DataFrame, as_of: Column) -> DataFrame:
    """Per customer and location: items ordered and amount spent at the price paid.

    Lines are summed per order before the join and per customer after it, so
    a hot order or customer is combined on the mappers, not in one task.
    Every order status counts; customers without lines are absent.
    """
    per_order = _line_totals(items, ["order_id"])
    per_customer = (
        per_order.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("total_items_ordered").alias("total_items_ordered"),
             F.sum("total_amount_spent").alias("total_amount_spent"))
    )
    return per_customer.join(customers.select("customer_id", "location"), "customer_id").select(
        "customer_id", "location", "total_items_ordered", "total_amount_spent", as_of.alias("data_timestamp")
    )


def product_sales(products: DataFrame, items: DataFrame, as_of: Column) -> DataFrame:
    """Per product: units sold and revenue at the current catalogue price.

    Units are summed per product first, then priced once, which equals the sum
    of quantity times price because the current price is one value per product.
    """
    units = items.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"))
    return units.join(products.select("product_id", "product_name", "category", "price"), "product_id").select(
        "product_id", "product_name", "category", "units_sold",
        (F.col("units_sold") * F.col("price").cast("bigint")).alias("total_revenue"),
        as_of.alias("data_timestamp"),
    )


def _valid_moments(history_df: DataFrame, moments: Column) -> DataFrame:
    """Versions valid at some moment, as the range ``first`` (inclusive) to ``last`` (exclusive) in ``moments``."""
    def earlier(bound: str) -> Column:
        return F.size(F.filter(moments, lambda t: t < F.col(bound)))

    last = F.when(F.col(END_AT).isNull(), F.size(moments)).otherwise(earlier(END_AT))
    return history_df.withColumns({"first": earlier(START_AT), "last": last}).where("first < last")


def _both_valid(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on a key where the ranges of moments meet; the result has the common range."""
    right = right.withColumnsRenamed({"first": "_first", "last": "_last"})
    return left.join(right, key).withColumns(
        {"first": F.greatest("first", "_first"), "last": F.least("last", "_last")}).where("first < last").drop("_first", "_last")


def customer_sales_versions(customers: DataFrame, orders: DataFrame, items: DataFrame,
                            moments: Sequence[str]) -> DataFrame:
    """Type 2 history of each customer's summary across refresh moments.

    Each line enters its customer's totals at one moment and may leave them at a later one.
    Running sums of those entries give the totals, so no version is repeated for each moment.
    """
    at = F.array(*[utc_instant(m) for m in sorted(moments)])
    span, totals = ["first", "last"], ["total_items_ordered", "total_amount_spent"]
    sums = [F.sum(c).alias(c) for c in totals]
    per_order = _line_totals(_valid_moments(items, at), ["order_id", *span])
    per_customer = _both_valid(per_order, _valid_moments(orders, at).select("order_id", "customer_id", *span),
                               "order_id").groupBy("customer_id", *span).agg(*sums)
    sold = _both_valid(per_customer, _valid_moments(customers, at).select("customer_id", "location", *span), "customer_id")

    def entry(moment: str, sign: int) -> Column:
        place = F.struct("location") if sign > 0 else F.lit(None).cast("struct<location:string>")
        return F.struct(F.col(moment).alias("moment"), F.lit(sign).alias("entries"), place.alias("place"),
                        *((F.col(c) * sign).alias(c) for c in totals))

    entries = sold.select("customer_id", F.inline(F.array(entry("first", 1), entry("last", -1)))).where(
        F.col("moment") < F.size(at))
    changes = entries.groupBy("customer_id", "moment").agg(F.sum("entries").alias("entries"), F.max("place").alias("place"), *sums)
    so_far = Window.partitionBy("customer_id").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = changes.select(
        "customer_id", F.get(at, F.col("moment")).alias("refresh_at"), F.sum("entries").over(so_far).alias("entries"),
        F.last("place", ignorenulls=True).over(so_far)["location"].alias("location"),
        *(F.sum(c).over(so_far).alias(c) for c in totals)).where("entries > 0")
    return apply_changes(summary, ["customer_id"], ["refresh_at"], ["location", *totals])


# ------------------------------------------------------ batch query entry points


def read_feed(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{feed.table}.parquet")


def batch_history(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A feed's type 2 history computed from the whole feed table in one batch."""
    feed = FEEDS[name]
    return feed_history(read_feed(spark, sf_dir, feed), feed)


def _now() -> Column:
    return F.timestamp_seconds(F.lit(dt.datetime.now(dt.timezone.utc).timestamp()))


def retail_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows failing each named rule, per feed, over the distinct cleaned rows."""
    parts = [rule_failures(clean(read_feed(spark, sf_dir, f), f), f) for f in FEEDS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The open version of every valid customer."""
    return latest(read_feed(spark, sf_dir, CUSTOMERS), CUSTOMERS).select(*CUSTOMERS.columns)


def orders_status_as_of(spark: SparkSession, sf_dir: str, instant: str = STATUS_AS_OF) -> DataFrame:
    """Each order's customer, date and status as they stood at ``instant`` (UTC)."""
    return latest(read_feed(spark, sf_dir, ORDERS), ORDERS, utc_instant(instant)).select(*ORDERS.columns)


@cache
def _summary_path(spark: SparkSession, source: str, label: str) -> str:
    """Where a session keeps the summary of a source."""
    return run_dir(spark, label) + "/summary"


def _stored(spark: SparkSession, df: DataFrame, sf_dir: str, label: str) -> DataFrame:
    """Overwrite the stored summary, one for each source."""
    path = _summary_path(spark, sf_dir, label)
    write_table(df, path)
    return spark.read.parquet(path)


def customer_sales_summary(spark: SparkSession, sf_dir: str, as_of: Column | None = None) -> DataFrame:
    """Refresh the stored customer sales summary from the current histories."""
    h = {n: latest(read_feed(spark, sf_dir, FEEDS[n]), FEEDS[n]) for n in ("customers", "orders", "order_items")}
    df = customer_sales(h["customers"], h["orders"], h["order_items"], as_of if as_of is not None else _now())
    return _stored(spark, df, sf_dir, "customer_sales_summary")


def product_sales_summary(spark: SparkSession, sf_dir: str, as_of: Column | None = None) -> DataFrame:
    """Refresh the stored product sales summary from the current histories."""
    products, items = (latest(read_feed(spark, sf_dir, f), f) for f in (PRODUCTS, ORDER_ITEMS))
    return _stored(spark, product_sales(products, items, as_of if as_of is not None else _now()),
                   sf_dir, "product_sales_summary")


def _utc_day(instant: str) -> Column:
    return F.floor(F.unix_seconds(F.col(instant)) / 86_400)


def paid_vs_list_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, the amount paid against the list price valid when each line was sold.

    Lines are summed per product and time of sale before they meet the price history, so a
    product in a tenth of all lines is a few rows there.
    """
    items = latest(read_feed(spark, sf_dir, ORDER_ITEMS), ORDER_ITEMS)
    quantity = F.col("quantity").cast("long")
    sold = items.groupBy("product_id", "first_at").agg(
        F.count("*").alias("lines"), F.sum(quantity).alias("units"), F.sum(quantity * F.col("price_per_unit")).alias("paid"))
    prices = batch_history(spark, sf_dir, "products").select(
        F.col("product_id").alias("priced_id"), F.col("price").cast("long").alias("price"), START_AT, END_AT)
    valid = (F.col("product_id") == F.col("priced_id")) & (F.col(START_AT) <= F.col("first_at")) & (
        F.col(END_AT).isNull() | (F.col(END_AT) > F.col("first_at")))
    priced = F.col("price").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(priced, value)), F.lit(0)).cast("long")

    return sold.join(prices, valid, "left").groupBy("product_id").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
        total(F.col("units")).alias("units_sold"), total(F.col("paid")).alias("amount_paid"),
        total(F.col("units") * F.col("price")).alias("list_amount")).withColumn(
        "discount", F.col("list_amount") - F.col("amount_paid"))


def _status() -> Column:
    return F.lower(F.trim("order_status"))


def order_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each order was first reported in each state, and the days delivery took.

    Only versions of the history count, so a report that changes nothing sets no time.
    """
    versions = batch_history(spark, sf_dir, "orders")
    current = F.max_by(F.struct("customer_id", "order_date"), F.struct(F.col(END_AT).isNull(), START_AT))
    states = ("placed", "shipped", "delivered", "cancelled", "returned")
    times = [F.min(F.when(_status() == s, F.col(START_AT))).alias(f"{s}_at") for s in states]
    return versions.groupBy("order_id").agg(current.alias("row"), *times).select(
        "order_id", "row.customer_id", "row.order_date", *(f"{s}_at" for s in states),
        (_utc_day("delivered_at") - _utc_day("placed_at")).cast("int").alias("days_to_deliver"))


def category_sales_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales per month and product category; cancelled and returned orders are kept apart.

    Lines are summed per order and category before orders are counted.
    """
    orders, items, products = (latest(read_feed(spark, sf_dir, f), f) for f in (ORDERS, ORDER_ITEMS, PRODUCTS))
    lines = items.groupBy("order_id", "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.col("quantity").cast("long") * F.col("price_per_unit")).alias("amount"))
    per_order = (lines.join(products.select("product_id", F.lower(F.trim("category")).alias("category")), "product_id")
                 .groupBy("order_id", "category").agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    withdrawn = _status().isin("cancelled", "returned")
    month = F.trunc("order_date", "month").alias("month")

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("long")

    return per_order.join(orders.select("order_id", month, withdrawn.alias("withdrawn")), "order_id").groupBy(
        "month", "category").agg(
        F.count_if(~F.col("withdrawn")).alias("orders"), total(F.col("units"), ~F.col("withdrawn")).alias("units_sold"),
        total(F.col("amount"), ~F.col("withdrawn")).alias("amount_spent"),
        total(F.col("amount"), F.col("withdrawn")).alias("withdrawn_amount"))


def customer_sales_history(spark: SparkSession, sf_dir: str, moments: Sequence[str] | None = None) -> DataFrame:
    """Type 2 history of customer sales summaries across monthly refreshes."""
    moments = list(moments or month_starts())
    h = {n: batch_history(spark, sf_dir, n) for n in ("customers", "orders", "order_items")}
    return customer_sales_versions(h["customers"], h["orders"], h["order_items"], moments)


# ------------------------------------------------------------- oracle SQL
# DuckDB SQL over the shop tables (views under their names) stating each
# result independently of the DataFrame code.  Times are UTC.


def _clean_sql(feed: Feed) -> str:
    cols = []
    for c in feed.columns:
        if c in feed.defaults:
            cols.append(f"coalesce({c}, '{feed.defaults[c]}') AS {c}")
        elif c in feed.date_defaults:
            cols.append(f"coalesce({c}, DATE '9999-12-31') AS {c}")
        else:
            cols.append(c)
    return f"SELECT DISTINCT {', '.join(cols)}, file_name, file_time FROM {feed.table}"


def _valid_sql(feed: Feed) -> str:
    rules = " AND ".join(f"coalesce(({p}), false)" for p in feed.rules.values())
    return f"SELECT * FROM ({_clean_sql(feed)}) WHERE {rules}"


def _history_sql(feed: Feed) -> str:
    return sqltext.sequenced_versions(_valid_sql(feed), [feed.key], SEQUENCE, feed.tracked, "file_time")


HISTORY_SQL = {name: _history_sql(f) for name, f in FEEDS.items()}
CUSTOMERS_HISTORY_SQL = HISTORY_SQL["customers"]
ORDERS_HISTORY_SQL = HISTORY_SQL["orders"]
ORDER_ITEMS_HISTORY_SQL = HISTORY_SQL["order_items"]
PRODUCTS_HISTORY_SQL = HISTORY_SQL["products"]

CURRENT_CUSTOMERS_SQL = f"""
SELECT customer_id, signup_date, device_type, location FROM ({CUSTOMERS_HISTORY_SQL}) WHERE __END_AT IS NULL"""

ORDERS_STATUS_AS_OF_SQL = f"""
SELECT order_id, customer_id, order_date, order_status FROM ({ORDERS_HISTORY_SQL})
WHERE __START_AT <= TIMESTAMPTZ '{STATUS_AS_OF}+00:00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '{STATUS_AS_OF}+00:00')"""

RETAIL_QUALITY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS feed, '{rule}' AS rule, count(*) AS checked, "
    f"count(*) FILTER (WHERE NOT coalesce(({pred}), false)) AS failed FROM ({_clean_sql(f)})"
    for f in FEEDS.values() for rule, pred in f.rules.items()
)

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH i AS (SELECT * FROM ({ORDER_ITEMS_HISTORY_SQL}) WHERE __END_AT IS NULL),
o AS (SELECT * FROM ({ORDERS_HISTORY_SQL}) WHERE __END_AT IS NULL),
c AS (SELECT * FROM ({CUSTOMERS_HISTORY_SQL}) WHERE __END_AT IS NULL)
SELECT c.customer_id, c.location, sum(i.quantity)::BIGINT AS total_items_ordered,
       sum(i.quantity::BIGINT * i.price_per_unit::BIGINT)::BIGINT AS total_amount_spent
FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.location"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH i AS (SELECT * FROM ({ORDER_ITEMS_HISTORY_SQL}) WHERE __END_AT IS NULL),
p AS (SELECT * FROM ({PRODUCTS_HISTORY_SQL}) WHERE __END_AT IS NULL)
SELECT p.product_id, p.product_name, p.category, sum(i.quantity)::BIGINT AS units_sold,
       sum(i.quantity::BIGINT * p.price::BIGINT)::BIGINT AS total_revenue
FROM i JOIN p ON i.product_id = p.product_id GROUP BY p.product_id, p.product_name, p.category"""

_MOMENTS_SQL = ("SELECT CAST(m AS TIMESTAMPTZ) AS t FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-04-02', "
                "INTERVAL 1 MONTH) r(m)")


def _at(history_sql: str) -> str:
    return (f"SELECT h.*, m.t FROM ({history_sql}) h JOIN ({_MOMENTS_SQL}) m "
            f"ON h.__START_AT <= m.t AND (h.__END_AT IS NULL OR h.__END_AT > m.t)")


CUSTOMER_SALES_HISTORY_SQL = sqltext.sequenced_versions(
    f"""SELECT i.t, c.customer_id, c.location, sum(i.quantity)::BIGINT AS total_items_ordered,
               sum(i.quantity::BIGINT * i.price_per_unit::BIGINT)::BIGINT AS total_amount_spent
        FROM ({_at(ORDER_ITEMS_HISTORY_SQL)}) i JOIN ({_at(ORDERS_HISTORY_SQL)}) o ON i.t = o.t AND i.order_id = o.order_id
        JOIN ({_at(CUSTOMERS_HISTORY_SQL)}) c ON o.t = c.t AND o.customer_id = c.customer_id
        GROUP BY i.t, c.customer_id, c.location""",
    ["customer_id"], ["t"], ["location", "total_items_ordered", "total_amount_spent"], "t")

ORACLES = {
    "current_customers": CURRENT_CUSTOMERS_SQL,
    "orders_status_as_of": ORDERS_STATUS_AS_OF_SQL,
    "retail_quality_counts": RETAIL_QUALITY_COUNTS_SQL,
    "customer_sales_history": CUSTOMER_SALES_HISTORY_SQL,
}
