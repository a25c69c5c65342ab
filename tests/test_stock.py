import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from quillon.operators import asof
from quillon.plans import stock
from tests.oracle import assert_same, duck

CASES = [
    ("stock_current_balance", stock.CURRENT_BALANCE_SQL),
    ("stock_balance_as_of", stock.BALANCE_ON_15_MARCH_SQL),
    ("stock_moves_nested", stock.NESTED_MOVES_SQL),
    ("stock_level_history", stock.LEVEL_AFTER_EACH_MOVE_SQL),
    ("ledger_save_modes", stock.SAVE_MODE_ROWS_SQL),
    ("ledger_external_table", stock.ROWS_PER_KIND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_stock_jobs_match_sql(spark, sf001, name, sql):
    assert_same(getattr(stock, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES[:4])
def test_stock_jobs_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "stock_ledger.parquet")):
        pytest.skip("no odd tables")
    assert_same(getattr(stock, name)(spark, odd), duck(odd), sql)


def day(d, h=0):
    return dt.datetime(2024, 3, d, h)


def test_balance_brute_force(spark):
    rows = [
        ("A1 ", "W1", "balance", 10, day(5), day(5), None),
        ("a1", "W1", "balance", 12, day(5), day(6), None),   # same as_of: the larger quantity wins
        ("A1", "W1", "move", 3, day(4), day(4), "m1"),       # before the balance: already in it
        ("A1", "W1", "move", 4, day(6), day(9), "m2"),       # recorded late, dated after: counts
        ("A1", "W1", "move", 4, day(6), day(9), "m2"),       # repeat delivery: counts once
        ("A1", "w1", "move", 5, day(7), day(7), "m3"),       # other location (exact match)
        ("B2", "W1", "move", -2, day(2), day(2), "m4"),
        ("B2", "W1", "move", 7, day(3), day(3), None),       # no reference: its own movement
        ("C3", "W2", "balance", 9, day(1), day(1), None),
    ]
    ledger = spark.createDataFrame(
        rows, "item_code string, location string, kind string, qty bigint, as_of timestamp, recorded_at timestamp, move_ref string"
    )
    got = {(r.item_code, r.location): (r.balance_as_of, r.current_qty) for r in stock.current_balance(ledger).collect()}
    assert got == {("A1", "W1"): (day(5), 16), ("A1", "w1"): (None, 5), ("B2", "W1"): (None, 5), ("C3", "W2"): (day(1), 9)}
    nested = {(r.item_code, r.location): [(m.move_ref, m.qty) for m in r.moves] for r in stock.nested_moves(ledger).collect()}
    assert nested == {("A1", "W1"): [("m1", 3), ("m2", 4)], ("A1", "w1"): [("m3", 5)], ("B2", "W1"): [("m4", -2), (None, 7)]}


def test_save_modes_row_counts(spark, sf0001):
    n = stock.load_ledger(spark, sf0001).count()
    got = [tuple(r) for r in stock.ledger_save_modes(spark, sf0001).orderBy("step").collect()]
    assert got == [(1, "overwrite", n, False), (2, "append", 2 * n, False), (3, "ignore", 2 * n, False),
                   (4, "errorifexists", 2 * n, True), (5, "overwrite", n, False)]


def test_external_table_drop_keeps_files(spark, sf0001):
    before = {t.name for t in spark.catalog.listTables("default")}
    counts = {r.kind: r.rows for r in stock.ledger_external_table(spark, sf0001).collect()}
    assert sum(counts.values()) == stock.load_ledger(spark, sf0001).count()
    assert {t.name for t in spark.catalog.listTables("default")} == before


def test_levels_agree_with_balances_at_an_instant(spark, sf001):
    ledger = stock.load_ledger(spark, sf001)
    instant = F.lit("2024-03-15 00:00:00+00:00").cast("timestamp")
    levels = stock.level_history(ledger).where(F.col("as_of") <= instant).groupBy(*stock.PAIR).agg(F.max_by("level", "as_of").alias("level"), F.max("as_of").alias("at"))
    then = stock.current_balance(ledger, instant).join(levels, stock.PAIR).where("balance_as_of is null or balance_as_of < at")
    assert then.count() > 10 and then.where("current_qty <> level").count() == 0


def test_latest_before_with_one_hot_key(spark):
    """Rows of one key over many buckets, with gaps, equal times, null keys and null times."""
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)

    def rows(n, most):
        return [(rng.choice(["hot"] * 8 + ["b", None]), i, None if rng.random() < 0.05 else start + dt.timedelta(hours=rng.randrange(most))) for i in range(n)]

    left, right = rows(600, 2000), [r for r in rows(150, 2000) if not r[2] or r[2].day % 9]
    df, other = spark.createDataFrame(left, "k string, row int, at timestamp"), spark.createDataFrame(right, "k string, found int, since timestamp")
    got = {r.row: (r.found, r.since) for r in asof.latest_before(df, other, ["k"], "at", "since", ["found"], 50 * 3_600_000_000).collect()}
    want = {}
    for k, row, at in left:
        earlier = [(since, found) for key, found, since in right if key == k and since and at and since <= at]
        want[row] = max(earlier)[::-1] if earlier else (None, None)
    assert got == want
    assert asof.latest_before(df, other.limit(0), ["k"], "at", "since").where("found is null").count() == 600
    assert asof.latest_before(df.limit(0), other, ["k"], "at", "since").count() == 0
