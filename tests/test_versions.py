"""Versioned tables and the load of employee changes, on small rows made up for the tests."""

import os

import pytest

from quillon.functions.dates import parse_short_date
from quillon.operators import merge
from quillon.plans import employees
from quillon.sources import versions


def _upsert(rows, changes):
    return merge.upsert(rows, changes, "id", ["v"], "n")


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_change_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.create(spark.range(1000).selectExpr("id", "'old' AS v"), path, "id", buckets=8)
    first, reader = _files(path), versions.read(spark, path)
    change = spark.createDataFrame([(7, "new", 1)], "id long, v string, n int")
    assert versions.merge(change, path, _upsert) == versions.latest_version(spark, path) == 2
    added = _files(path) - first
    assert first <= _files(path) and len([f for f in added if "/rows/" in f]) == 1 and len([f for f in added if "/commits/" in f]) == 1

    assert reader.where("v = 'new'").count() == 0 and versions.read(spark, path, 1).where("v = 'old'").count() == 1000
    latest = versions.read(spark, path)
    assert [tuple(r) for r in latest.where("v = 'new'").collect()] == [(7, "new")] and latest.count() == latest.select("id").distinct().count() == 1000
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [concat_ws" in plan
    assert versions.merge(change.limit(0), path, _upsert) == 2


def test_a_failed_merge_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.create(spark.range(50).selectExpr("id", "'old' AS v"), path, "id", buckets=4)
    change = spark.createDataFrame([(i, "new", 1) for i in range(60)], "id long, v string, n int")
    with pytest.raises(Exception, match="made-up"):
        versions.merge(change, path, lambda rows, c: _upsert(rows, c).selectExpr("id", "if(id = 55, raise_error('made-up'), v) AS v"))
    assert versions.read(spark, path).where("v = 'old'").count() == 50
    assert versions.merge(change, path, _upsert) == 2
    assert versions.read(spark, path).where("v = 'new'").count() == 60


def test_tables_that_begin_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    versions.create(spark.createDataFrame([], "id long, v string"), path, "id", buckets=4)
    assert versions.read(spark, path).collect() == []
    versions.merge(spark.createDataFrame([(1, None, 1)], "id long, v string, n int"), path, _upsert)
    assert [tuple(r) for r in versions.read(spark, path).collect()] == [(1, None)]


def _loaded(table, changes):
    """The table after the load in plain Python, and the changes rejected."""
    top = max([e["employee_id"] for e in table] + [c["employee_id"] or 0 for c in changes], default=0)
    hires = sorted((c for c in changes if c["employee_id"] is None), key=lambda c: (c["changed_at"], c["change_id"]))
    new = {c["change_id"]: top + i + 1 for i, c in enumerate(hires)}
    changes = [c | {"employee_id": new.get(c["change_id"], c["employee_id"])} for c in changes]
    limits = {"first_name": 255, "last_name": 255, "email": 255, "phone": 50, "job_title": 255}
    good = [c for c in changes if c["dated"] and all(c[k] is not None and len(c[k]) <= n for k, n in limits.items())]
    while True:
        ids = {e["employee_id"] for e in table} | {c["employee_id"] for c in good}
        left = [c for c in good if c["manager_id"] is None or c["manager_id"] in ids]
        if len(left) == len(good):
            break
        good = left
    rows = {e["employee_id"]: e for e in table}
    for c in sorted(good, key=lambda c: (c["changed_at"], c["change_id"])):
        rows[c["employee_id"]] = c
    result = {tuple(r[k] if k != "employee_id" else i for k in employees.EMPLOYEE_COLUMNS) for i, r in rows.items()}
    return result, {c["change_id"] for c in changes} - {c["change_id"] for c in good}


def _dicts(df):
    if "changed_at" in df.columns:
        df = df.withColumn("dated", parse_short_date(df.hire_date).isNotNull())
    return [r.asDict() for r in df.collect()]


def test_stored_batch(spark, sf001):
    want, _ = _loaded(_dicts(spark.read.parquet(f"{sf001}/employees.parquet")), _dicts(spark.read.parquet(f"{sf001}/employee_changes.parquet")))
    got = employees.employee_batch_load(spark, sf001).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_managers_among_new_hires(spark, tmp_path):
    """New hires who name each other stay; one whose manager is rejected goes, and so do those below."""
    person = ("A", "B", "c@d", "1", "01-JAN-20")
    base = spark.createDataFrame([(1, *person, None, "Boss"), (2, *person, 99, "Orphan")], "employee_id long, first_name string, last_name string, "
                                 "email string, phone string, hire_date string, manager_id long, job_title string")
    rows = [  # change, employee, manager, title
        (1, 10, 11, "x"), (2, 11, 10, "x"), (3, 20, None, None), (4, 21, 20, "x"), (5, 22, 21, "x"), (6, 22, 1, "x"), (7, 23, 22, "x"),
        (8, 1, 77, "x"), (9, 2, 99, "x"), (10, None, 1, "x"), (11, None, 24, "x"), (12, 30, 30, "x"),
    ]
    changes = spark.createDataFrame([(c, e, *person, m, t) for c, e, m, t in rows], "change_id long, " + base.schema.simpleString()[7:-1].replace(":", " "))
    changes = changes.selectExpr("*", "timestamp_seconds(change_id) AS changed_at")
    versions.create(base, f"{tmp_path}/t", "employee_id", buckets=3)
    employees.load_changes(spark, f"{tmp_path}/t", changes, f"{tmp_path}/rejects")
    want, rejected = _loaded(_dicts(base), _dicts(changes))
    assert {tuple(r) for r in versions.read(spark, f"{tmp_path}/t").select(*employees.EMPLOYEE_COLUMNS).collect()} == want
    reasons = {r.change_id: r.reasons for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert reasons.keys() == rejected == {3, 4, 5, 8, 9, 11}
    assert reasons[3] == ["job_title: null"] and reasons[4] == ["manager_id: unknown"]
