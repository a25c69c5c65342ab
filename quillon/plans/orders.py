"""Order tables flattened and nested: each line item with its order, customer, nation and region
columns, and each order with its line items as an ordered repeated field."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables
from quillon.sources import catalog

ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]
LINE_FIELDS = ["l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
               "l_returnflag", "l_linestatus", "l_shipdate"]

ORDER_LINES_FLAT_SQL = """
SELECT l.*, o.o_custkey, o.o_orderstatus, o.o_orderdate, o.o_orderpriority,
       c.c_name, c.c_mktsegment, n.n_name, r.r_name
FROM lineitem l
LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
"""

ORDERS_NESTED_SQL = """
WITH nested AS (
  SELECT l_orderkey,
         list(row(l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax,
                  l_returnflag, l_linestatus, l_shipdate)
              ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST, l_quantity NULLS FIRST,
                       l_extendedprice NULLS FIRST, l_discount NULLS FIRST, l_tax NULLS FIRST, l_returnflag NULLS FIRST,
                       l_linestatus NULLS FIRST, l_shipdate NULLS FIRST) AS lines
  FROM lineitem GROUP BY l_orderkey)
SELECT o.*, coalesce(n.lines, []) AS lines
FROM orders o LEFT JOIN nested n ON o.o_orderkey = n.l_orderkey
"""


REVENUE_BY_NATION_AND_YEAR_SQL = """
SELECT n.n_name AS nation, CAST(year(o.o_orderdate) AS INTEGER) AS order_year, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l
LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE l.l_extendedprice IS NOT NULL AND l.l_discount IS NOT NULL
GROUP BY 1, 2
"""


SHIPPING_TIMES_SQL = """
SELECT o.o_orderkey, CAST(o.o_orderdate AS DATE) AS order_date, count(l.l_orderkey) AS lines,
       count(l.l_orderkey) - count(l.l_shipdate) AS unshipped, CAST(min(l.l_shipdate) AS DATE) AS first_ship, CAST(max(l.l_shipdate) AS DATE) AS last_ship,
       CAST(datediff('day', CAST(o.o_orderdate AS DATE), CAST(max(l.l_shipdate) AS DATE)) AS INTEGER) AS ship_days
FROM orders o LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey GROUP BY o.o_orderkey, o.o_orderdate
"""


def order_dimensions(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One row per order with its customer, nation and region columns. Nation and region are
    joined to the customers first, so the orders meet a single customer-level table; nothing
    touches the line items yet."""
    geo = nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left").select(
        "n_nationkey", "n_name", "r_name"
    )
    cust = (
        customer.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
        .join(geo, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .drop("c_nationkey", "n_nationkey")
    )
    return (
        orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority")
        .join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
        .drop("c_custkey")
    )


def denormalize_lines(lines: DataFrame, dims: DataFrame) -> DataFrame:
    """Each line item with its order-level columns; lines whose order is missing keep null
    order columns. The line table is shuffled once, on the order key."""
    return lines.join(dims, lines["l_orderkey"] == dims["o_orderkey"], "left").drop("o_orderkey")


def nest_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with ``lines``: its line items ordered by line number (an empty array when it
    has none). Lines are grouped by order before the join, so the join is one row to one row."""
    nested = lines.groupBy("l_orderkey").agg(
        F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("lines")
    )
    empty = F.array().cast(nested.schema["lines"].dataType)
    return (
        orders.join(nested, orders["o_orderkey"] == nested["l_orderkey"], "left")
        .drop("l_orderkey")
        .withColumn("lines", F.coalesce(F.col("lines"), empty))
    )


def revenue_by_nation(lines: DataFrame, dims: DataFrame) -> DataFrame:
    """Discounted revenue per customer nation and order year; lines whose order, customer or nation
    is unknown count under null. Lines are summed per order before they meet the orders, in the
    same partitioning."""
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    per_order = lines.where(revenue.isNotNull()).groupBy("l_orderkey").agg(F.sum(revenue).alias("revenue"))
    dated = denormalize_lines(per_order, dims)
    return dated.groupBy(F.col("n_name").alias("nation"), F.year("o_orderdate").alias("order_year")).agg(F.sum("revenue").alias("revenue"))


def shipping_times(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line items of each order, those not shipped yet, first and last date of shipping, and days from
    the order to the last. Over tables bucketed by order key no row is shuffled."""
    shipped = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("l_shipdate").isNull()).alias("unshipped"),
        F.min("l_shipdate").cast("date").alias("first_ship"),
        F.max("l_shipdate").cast("date").alias("last_ship"),
    )
    dated = orders.select("o_orderkey", F.col("o_orderdate").cast("date").alias("order_date"))
    return dated.join(shipped, dated["o_orderkey"] == shipped["l_orderkey"], "left").select(
        "o_orderkey", "order_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "unshipped")],
        "first_ship", "last_ship", F.date_diff("last_ship", "order_date").alias("ship_days"),
    )


def save_order_tables(orders: DataFrame, lines: DataFrame, buckets: int = 8) -> tuple[DataFrame, DataFrame]:
    """Both as catalog tables in as many buckets of the order key each, sorted by it, so that joins and
    sums by order read them without a shuffle. Take enough buckets that one fits in a task."""
    spark = orders.sparkSession
    catalog.ensure_database(spark, "sales")
    stored = []
    for name, rows, key in (("orders", orders, "o_orderkey"), ("lineitem", lines, "l_orderkey")):
        stored.append(spark.table(catalog.save_bucketed_table(rows, "sales", f"{name}_{uuid.uuid4().hex[:8]}", buckets, [key])))
    return stored[0], stored[1]


def order_shipping_times(spark: SparkSession, root: str) -> DataFrame:
    """How long each order took to ship, from order and line tables stored ready for joining."""
    return shipping_times(*save_order_tables(tables.load(spark, root, "orders"), tables.load(spark, root, "lineitem")))


def _stored_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return order_dimensions(*[tables.load(spark, root, name) for name in ("orders", "customer", "nation", "region")])


def order_lines_flat(spark: SparkSession, root: str) -> DataFrame:
    return denormalize_lines(tables.load(spark, root, "lineitem"), _stored_dimensions(spark, root))


def order_revenue_by_nation(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_nation(tables.load(spark, root, "lineitem"), _stored_dimensions(spark, root))


def orders_nested_lines(spark: SparkSession, root: str) -> DataFrame:
    return nest_lines(tables.load(spark, root, "orders"), tables.load(spark, root, "lineitem"))
