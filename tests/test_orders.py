import os

import pytest

from quillon.plans import orders
from tests.oracle import assert_same, duck

CASES = [
    ("order_lines_flat", orders.ORDER_LINES_FLAT_SQL),
    ("orders_nested_lines", orders.ORDERS_NESTED_SQL),
    ("order_revenue_by_nation", orders.REVENUE_BY_NATION_AND_YEAR_SQL),
    ("order_shipping_times", orders.SHIPPING_TIMES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_order_tables_match_sql(spark, sf001, name, sql):
    assert_same(getattr(orders, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_order_tables_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "lineitem.parquet")):
        pytest.skip("no odd tables")
    assert_same(getattr(orders, name)(spark, odd), duck(odd), sql)


def test_nesting_round_trips_to_the_lines(spark, sf0001):
    nested = orders.orders_nested_lines(spark, sf0001)
    unnested = nested.selectExpr("o_orderkey", "inline(lines)")
    lines = orders.tables.load(spark, sf0001, "lineitem")
    back = unnested.selectExpr("o_orderkey AS l_orderkey", *orders.LINE_FIELDS)
    assert back.exceptAll(lines.select("l_orderkey", *orders.LINE_FIELDS)).count() == 0
    assert lines.select("l_orderkey", *orders.LINE_FIELDS).exceptAll(back).count() == 0


def test_stored_orders_join_without_a_shuffle(spark, sf0001):
    stored = orders.save_order_tables(orders.tables.load(spark, sf0001, "orders"), orders.tables.load(spark, sf0001, "lineitem"), buckets=4)
    times = orders.shipping_times(*[t.hint("merge") for t in stored])
    times.collect()
    plan = times._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
