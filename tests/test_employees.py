import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillon.functions.dates import parse_short_date
from quillon.operators import hierarchy
from quillon.plans import employees as emp
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "name,sql",
    [
        ("employee_hire_dates", emp.HIRE_DATES_SQL),
        ("employee_column_violations", emp.COLUMN_VIOLATIONS_SQL),
        ("employee_change_key_violations", emp.CHANGE_KEY_VIOLATIONS_SQL),
        ("employee_orphans", emp.ORPHANS_SQL),
        ("employee_with_manager", emp.WITH_MANAGER_SQL),
        ("employee_levels", emp.LEVELS_SQL),
        ("employee_subtrees", emp.IT_MANAGER_SUBTREES_SQL),
        ("employee_cascade_delete", emp.STOCK_MANAGER_CASCADE_SQL),
        ("employee_id_assign", emp.ID_ASSIGN_SQL),
        ("employee_latest_change", emp.LATEST_CHANGE_SQL),
        ("employee_upsert", emp.UPSERT_SQL),
        ("employee_history", emp.EMPLOYEE_VERSIONS_SQL),
        ("employees_load", emp.LOADED_EMPLOYEES_SQL),
    ],
)
def test_employee_jobs_match_sql(spark, sf001, name, sql):
    assert_same(getattr(emp, name)(spark, sf001), duck(sf001), sql)


def test_current_versions_are_the_merged_table(spark, sf001):
    current = emp.employee_history(spark, sf001).where("is_current").select(*emp.EMPLOYEE_COLUMNS)
    merged = emp.employee_upsert(spark, sf001)
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def test_short_dates(spark):
    cases = [("17-JUN-16", dt.date(2016, 6, 17)), ("17-jun-77", dt.date(1977, 6, 17)), ("31-FEB-16", None),
             ("2016-06-17", None), ("7-JUN-16", None), (None, None), ("01-Jan-49", dt.date(2049, 1, 1)),
             ("01-JAN-50", dt.date(1950, 1, 1)), ("29-FEB-00", dt.date(2000, 2, 29))]
    df = spark.createDataFrame(cases, "t string, want date")
    for r in df.select(parse_short_date(F.col("t")).alias("d"), "want").collect():
        assert r.d == r.want


def brute_reach(edges, starts):
    kids = {}
    for c, p in edges:
        kids.setdefault(p, []).append(c)
    out = {}
    for s in starts:
        seen, frontier, depth = {s: 0}, [s], 0
        while frontier:
            depth += 1
            nxt = []
            for n in frontier:
                for c in kids.get(n, []):
                    if c not in seen:
                        seen[c] = depth
                        nxt.append(c)
            frontier = nxt
        for n, d in seen.items():
            out[(s, n)] = d
    return out


def test_hierarchy_with_loops_and_depth(spark):
    # a chain 60 levels deep under root 1, a loop 100 -> 101 -> 102 -> 100 with a tail, a
    # missing manager, and a start inside the loop and one nested under another start
    edges = [(1, None)] + [(i, i - 1) for i in range(2, 62)] + [(100, 102), (101, 100), (102, 101), (103, 102), (200, 999)]
    df = spark.createDataFrame(edges, "id bigint, parent bigint")
    lv = {r.id: (r.root_id, r.depth) for r in hierarchy.levels(df, "id", "parent").collect()}
    assert lv == {i: (1, i - 1) for i in range(1, 62)}
    starts = [101, 5, 10]
    got = {(r.start_id, r.id): r.depth for r in hierarchy.subtrees(df, "id", "parent", F.col("id").isin(starts)).collect()}
    assert got == brute_reach([(c, p) for c, p in edges if p is not None], starts)
    left = {r.id for r in hierarchy.cascade_delete(df, "id", "parent", F.col("id").isin(101, 30)).collect()}
    assert left == set(range(1, 30)) | {200}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """A chain of 1000 rows that ends in a loop, with starts all along it, and another under a root."""
    edges = [(i, i - 1) for i in range(2, 1001)] + [(1, 40)] + [(2000, None)] + [(i, i - 1) for i in range(2001, 3001)]
    df = spark.createDataFrame(edges, "id bigint, parent bigint").repartition(4)
    rounds, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, *a: (rounds.append(1), checkpoint(self, *a))[1])
    assert {(r.id, r.root_id, r.depth) for r in hierarchy.levels(df, "id", "parent").collect()} == {(i, 2000, i - 2000) for i in range(2000, 3001)}
    assert len(rounds) <= 13
    starts = [1, 20, 40, 41, 500, 999]
    got = {(r.start_id, r.id): r.depth for r in hierarchy.subtrees(df, "id", "parent", F.col("id").isin(starts)).collect()}
    assert got == brute_reach([(c, p) for c, p in edges if p is not None], starts)
    left = {r.id for r in hierarchy.cascade_delete(df, "id", "parent", F.col("id") == 30).collect()}
    assert left == set(range(2000, 3001))


def test_hierarchies_without_rows_or_starts(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (None, 1), (3, None)], "id bigint, parent bigint")
    assert hierarchy.subtrees(df, "id", "parent", F.lit(None).cast("boolean")).count() == 0
    assert hierarchy.cascade_delete(df, "id", "parent", F.lit(False)).count() == 4
    assert hierarchy.levels(df.limit(0), "id", "parent").count() == 0
