import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from quillon.operators import feeds as ops
from quillon.plans import feeds
from tests.oracle import assert_same, duck

CASES = [
    ("run_reporting_month", feeds.REPORTING_MONTH_SQL),
    ("job_run_status", feeds.RUN_STATUS_SQL),
    ("job_outages", feeds.JOB_OUTAGES_SQL),
    ("feed_discover", feeds.DISCOVERED_FILES_SQL),
    ("feed_completeness", feeds.DELIVERY_COMPLETENESS_SQL),
    ("feed_checksums", feeds.FILE_DIGESTS_SQL),
    ("feed_reconcile", feeds.RECONCILE_SQL),
    ("feed_load_once", feeds.LOADED_LEDGER_SQL),
    ("job_log_redaction", feeds.REDACTED_LOGS_SQL),
    ("feed_tag_agreement", feeds.TAG_AGREEMENT_SQL),
    ("feed_month_summary", feeds.MONTH_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_feed_jobs_match_sql(spark, sf001, name, sql):
    assert_same(getattr(feeds, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_feed_jobs_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "feed_files.parquet")):
        pytest.skip("no odd tables")
    assert_same(getattr(feeds, name)(spark, odd), duck(odd), sql)


T0 = dt.datetime(2024, 2, 1, 9, 0)


def drop(spark, rows):
    """A small file drop; names and contents are made up for the test."""
    data = [(f"{side}/{name}", side, name, T0 + dt.timedelta(minutes=i), bytearray(body))
            for i, (side, name, body) in enumerate(rows)]
    return spark.createDataFrame(data, "path string, side string, name string, modified timestamp, content binary")


def test_run_status_rules(spark):
    runs = spark.createDataFrame(
        [
            (1, 0, "ok\nORA-01017: invalid username/password\n"),
            (2, 3, "plain"),
            (3, 0, "fine"),
            (4, None, "nothing recorded"),
            (5, None, "ORA-01017 at logon"),
            (6, 0, "ora-01017 lower-case lookalike"),
            (7, 255, "ORA-01017"),
        ],
        "run_id bigint, return_code int, log_text string",
    )
    got = {r.run_id: (r.status, r.final_code) for r in feeds.run_status(runs).collect()}
    assert got == {1: ("FAILED", 1), 2: ("FAILED", 3), 3: ("SUCCESS", 0), 4: ("UNKNOWN", None),
                   5: ("FAILED", 1), 6: ("SUCCESS", 0), 7: ("FAILED", 255)}


def test_reporting_month_rules(spark):
    runs = spark.createDataFrame(
        [(1, " 202304 ", dt.datetime(2023, 7, 1)), (2, None, dt.datetime(2024, 1, 15, 23, 59)),
         (3, None, dt.datetime(2024, 3, 1, 0, 0)), (4, "\t202312", dt.datetime(2024, 3, 9))],
        "run_id bigint, feed_month string, started_at timestamp",
    )
    got = {r.run_id: r.report_month for r in feeds.reporting_month(runs).collect()}
    assert got == {1: "202304", 2: "202312", 3: "202402", 4: "202312"}


def test_discover_completeness_and_reconcile(spark):
    files = drop(spark, [
        ("source", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("source", "ABC_202401_TAG_0.txt", b""),
        ("source", "abc_202401_1.txt", b"c|3\n"),
        ("source", "ABC_202401_0.txt.bak", b"old\n"),
        ("source", "ABC_README.txt", b"layout\n"),
        ("source", "XY9_2024011_0.txt", b"seven digits\n"),
        ("landed", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("landed", "ABC_202401_TAG_0.txt", b"changed"),
        ("landed", "ZZZ_202401_0.txt", b"stray"),
    ])
    seqs = {r.name: (r.prefix, r.month, r.seq) for r in ops.discover(files).collect()}
    assert seqs == {"ABC_202401_0.txt": ("ABC", "202401", 1), "ABC_202401_TAG_0.txt": ("ABC", "202401", 2),
                    "abc_202401_1.txt": ("ABC", "202401", 3), "ABC_202401_0.txt.bak": ("ABC", "202401", 4),
                    "XY9_2024011_0.txt": ("XY9", "202401", 1)}
    done = {(r.prefix, r.month, r.suffix): (r.has_data, r.has_tag, r.complete) for r in ops.completeness(files).collect()}
    assert done == {("ABC", "202401", 0): (True, True, True), ("ABC", "202401", 1): (True, False, False)}
    status = {r.name: r.status for r in ops.reconcile(files).collect()}
    assert status["ABC_202401_0.txt"] == "match"
    assert status["ABC_202401_TAG_0.txt"] == "mismatch"
    assert status["abc_202401_1.txt"] == "missing"
    assert status["ZZZ_202401_0.txt"] == "unexpected"
    sums = {r.path: (r.bytes, r.digest) for r in ops.digests(files).collect()}
    assert sums["source/ABC_202401_TAG_0.txt"] == (0, hashlib.sha256(b"").hexdigest())


def test_load_once_is_repeatable_and_holds_back_bad_deliveries(spark, tmp_path):
    files = drop(spark, [
        ("source", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("source", "ABC_202401_TAG_0.txt", b"RECORDS=2\n"),
        ("source", "ABC_202402_0.txt", b"c|3\nd|4\ne|5"),
        ("source", "abc_202402_tag_0.txt", b""),
        ("source", "ABC_202403_0.txt", b"f|6\n"),
        ("source", "ABC_202403_TAG_0.txt", b"RECORDS=1\n"),
        ("source", "ABC_202404_0.txt", b"g|7\n"),
        ("landed", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("landed", "ABC_202401_TAG_0.txt", b"RECORDS=2\n"),
        ("landed", "ABC_202402_0.txt", b"c|3\nd|4\ne|5"),
        ("landed", "abc_202402_tag_0.txt", b""),
        ("landed", "ABC_202403_0.txt", b"f|6\nDAMAGED"),
        ("landed", "ABC_202403_TAG_0.txt", b"RECORDS=1\n"),
        ("landed", "ABC_202404_0.txt", b"g|7\n"),
    ])
    table, ledger = str(tmp_path / "lines"), str(tmp_path / "ledger")
    first = sorted(tuple(r) for r in ops.load_once(spark, files, table, ledger).collect())
    assert first == [
        ("ABC_202401_0.txt", "202401", 2, hashlib.sha256(b"a|1\nb|2\n").hexdigest()),
        ("ABC_202402_0.txt", "202402", 2, hashlib.sha256(b"c|3\nd|4\ne|5").hexdigest()),
    ]
    lines = spark.read.parquet(table)
    assert lines.count() == 5  # the unterminated last line of the February file is kept
    assert sorted(r.line for r in lines.filter(F.col("month") == 202402).collect()) == ["c|3", "d|4", "e|5"]
    again = sorted(tuple(r) for r in ops.load_once(spark, files, table, ledger).collect())
    assert again == first
    assert spark.read.parquet(table).count() == 5
    checks = {r.month: (r.loadable, r.problems) for r in ops.delivery_checks(files).collect()}
    assert checks["202403"] == (False, ["ABC_202403_0.txt:mismatch"])
    assert checks["202404"][0] is False


def test_load_resumes_after_a_stop_before_the_ledger(spark, tmp_path):
    files = drop(spark, [
        ("source", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("source", "ABC_202401_TAG_0.txt", b"RECORDS=2\n"),
        ("landed", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("landed", "ABC_202401_TAG_0.txt", b"RECORDS=2\n"),
    ])
    table, ledger = str(tmp_path / "lines"), str(tmp_path / "ledger")
    # A stop after the table write and before the ledger append leaves the lines written and
    # no ledger row; the next run writes the same partition again and records it once.
    spark.createDataFrame([("202401", "ABC_202401_0.txt", 1, "a|1"), ("202401", "ABC_202401_0.txt", 2, "b|2")],
                          "month string, file_name string, line_no long, line string") \
        .write.partitionBy("month", "file_name").parquet(table)
    rows = ops.load_once(spark, files, table, ledger).collect()
    assert [r.name for r in rows] == ["ABC_202401_0.txt"]
    assert spark.read.parquet(table).count() == 2


def test_monthly_transfer_restarts_by_step(spark, tmp_path):
    files = drop(spark, [
        ("source", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("source", "ABC_202401_TAG_0.txt", b"RECORDS=2\n"),
        ("source", "ABC_202401_1.txt", b"x\n"),
        ("landed", "ABC_202401_0.txt", b"a|1\nb|2\n"),
        ("landed", "ABC_202401_TAG_0.txt", b"RECORDS=2\n"),
        ("source", "ABC_202312_0.txt", b"old\n"),
    ])
    runs = spark.createDataFrame(
        [(1, "202401", dt.datetime(2024, 2, 2), 0, "done"), (2, None, dt.datetime(2024, 4, 3), None, "ORA-01017")],
        "run_id bigint, feed_month string, started_at timestamp, return_code int, log_text string",
    )
    run_dir = str(tmp_path / "run")
    job = feeds.MonthlyTransfer(spark, files, runs, run_dir)
    job.run(stop_after="checksums")
    assert job.ran == ["months", "discover", "checksums"]
    resumed = feeds.MonthlyTransfer(spark, files, runs, run_dir)
    report = {(r.month, r.suffix): r.action for r in resumed.run().collect()}
    assert resumed.ran == ["reconcile", "checks", "load", "report"]
    assert report == {("202401", 0): "loaded", ("202401", 1): "held: incomplete", ("202403", None): "no files"}
    third = feeds.MonthlyTransfer(spark, files, runs, run_dir)
    third.run()
    assert third.ran == []


def test_redaction_masks_every_printed_password(spark):
    # Made-up log lines with made-up secrets.
    runs = spark.createDataFrame(
        [(1, "j", "start\nPassword is  s3cret!\nPASSWORD IS other\nend"), (2, "j", "no secret here"),
         (3, "j", "password is")],
        "run_id bigint, job_name string, log_text string",
    )
    got = {r.run_id: (r.held, r.log_text) for r in feeds.redact_logs(runs).collect()}
    assert got == {1: (True, "start\nPassword is  ********\nPASSWORD IS ********\nend"),
                   2: (False, "no secret here"), 3: (False, "password is")}


def test_tag_agreement(spark):
    files = drop(spark, [
        ("source", "ABC_202401_0.txt", b"a\nb\n"),
        ("source", "ABC_202401_TAG_0.txt", b"FILE=abc_202401_0.txt\nRECORDS=2\nMONTH=202401\n"),
        ("source", "ABC_202401_1.txt", b"a\n"),
        ("source", "ABC_202401_TAG_1.txt", b"FILE=ABC_202401_1.txt\nRECORDS=5\nMONTH=202312\n"),
        ("source", "ABC_202401_TAG_2.txt", b""),
    ])
    got = {r.suffix: (r.data_lines, r.tag_records, r.file_agrees, r.records_agree, r.month_agrees)
           for r in ops.tag_agreement(files).collect()}
    assert got == {0: (2, 2, True, True, True), 1: (1, 5, True, False, False), 2: (None, None, False, False, False)}


def test_suffixes_too_long_for_an_integer(spark, tmp_path):
    """Such deliveries stay apart from each other, are loaded, and have no number."""
    names = ["AB_202401_99999999999.txt", "AB_202401_TAG_99999999999.txt", "AB_202401_88888888888.txt", "AB_202401_007.txt", "AB_202401_TAG_7.txt"]
    files = drop(spark, [(side, name, b"x\n") for side in ("source", "landed") for name in names])
    got = sorted(((r.suffix or 0), r.complete) for r in ops.completeness(files).collect())
    assert got == [(0, False), (0, True), (7, True)]
    assert {r.name for r in ops.load_once(spark, files, f"{tmp_path}/t", f"{tmp_path}/l").collect()} == {names[0], names[3]}
    assert ops.tag_agreement(files).count() == 3
    log = spark.createDataFrame([("Retail file name /in/AB_202402_TAG_77777777777.txt",)], "log_text string")
    assert {(r.month, r.expected, r.complete) for r in ops.month_summary(files, log).collect()} == {("202401", 3, 2), ("202402", 1, 0)}


def test_outages_in_plain_python(spark):
    """Ties in time, unknown runs inside an outage, and one that has not ended."""
    start, codes = dt.datetime(2024, 3, 1), "FF?F.F..?F??FF"
    rows = [(i, "a", start + dt.timedelta(days=i // 2), {"F": 1, ".": 0, "?": None}[c], None) for i, c in enumerate(codes)] + [(99, "b", start, 0, "ORA-01017")]
    runs = spark.createDataFrame(rows, "run_id long, job_name string, started_at timestamp, return_code int, log_text string")
    day = lambda n: start + dt.timedelta(days=n)
    assert sorted(tuple(r) for r in feeds.outages(runs).collect()) == [
        ("a", 0, day(0), 3, day(2)), ("a", 5, day(2), 1, day(3)), ("a", 9, day(4), 3, None), ("b", 99, day(0), 1, None)]
