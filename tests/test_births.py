import datetime as dt
import os

import pytest

from quillon.plans import births
from tests.oracle import assert_same, duck


def test_golden_rows(spark):
    # Made up for the test: both sides of the century pivot, a repeat with padding, no real date.
    rows = [("a", "3", "11", "19"), ("b", "14", "9", "1977"), ("c", "30", "4", "58"), ("c", "30", "04", "58"),
            ("d", "1", "10", "99"), ("e", "31", "6", "84"), ("f", "x", "1", "1"), ("g", "1", "1", "20"),
            ("h", "1", "1", "100"), ("i", "1", "1", None), ("i", "2", "2", "")]
    df = spark.createDataFrame(rows, "name string, day string, month string, year string")
    got = births.clean_birth_records(df).collect()
    pairs = [(r.name, r.dob) for r in got]
    assert ("c", dt.date(1958, 4, 30)) in pairs and pairs.count(("c", dt.date(1958, 4, 30))) == 1
    assert ("a", dt.date(2019, 11, 3)) in pairs and ("d", dt.date(1999, 10, 1)) in pairs
    assert ("e", None) in pairs and ("f", None) in pairs and ("g", dt.date(1920, 1, 1)) in pairs
    assert ("h", dt.date(100, 1, 1)) in pairs
    assert pairs.count(("i", None)) == 1
    dobs = [d for _, d in pairs]
    non_null = [d for d in dobs if d is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert dobs[len(non_null):] == [None] * (len(dobs) - len(non_null))
    assert [r.id for r in got] == list(range(1, len(got) + 1))
    sql = {(r.name, r.dob) for r in births.clean_birth_records_sql(spark, df).collect()}
    assert ("g", dt.date(2020, 1, 1)) in sql


def test_match_sql(spark, sf001):
    con = duck(sf001)
    for fn, sql in [(births.birth_records_clean, births.CLEAN_BIRTH_RECORDS_SQL), (births.birth_years_sql_pivot, births.CLEAN_BIRTH_RECORDS_PIVOT21_SQL)]:
        assert_same(fn(spark, sf001), con, sql, columns=["name", "id", "dob"])


def test_match_sql_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "birth_records.parquet")):
        pytest.skip("no odd tables")
    con = duck(odd)
    for fn, sql in [(births.birth_records_clean, births.CLEAN_BIRTH_RECORDS_SQL), (births.birth_years_sql_pivot, births.CLEAN_BIRTH_RECORDS_PIVOT21_SQL)]:
        assert_same(fn(spark, odd), con, sql)
