import pytest
from pyspark.sql import functions as F

from quillon.operators import logs as ops
from quillon.plans import logs
from tests.oracle import assert_same, duck, rows_of_sql


@pytest.mark.parametrize(
    "name,sql",
    [
        ("access_log_fields", logs.LOG_FIELDS_SQL),
        ("referrer_counts", logs.REFERRER_SITE_COUNTS_SQL),
        ("top_client_ips", logs.TOP_CLIENT_IPS_SQL),
        ("log_status_by_hour", logs.STATUS_BY_HOUR_SQL),
    ],
)
def test_log_reports_match_sql(spark, sf001, name, sql):
    assert_same(getattr(logs, name)(spark, sf001), duck(sf001), sql)


def test_sample_line_and_junk(spark):
    # made-up log lines for the test, including junk and an unclosed agent quote
    lines = [
        '192.0.2.7 - - [03/Feb/2024:10:15:00 +0000] "GET /a?x=1 HTTP/1.1" 200 512 "https://example.org/p/q" "agent/1.0"',
        '192.0.2.8 - - [03/Feb/2024:23:15:00 -0200] "GET /b HTTP/1.1" 404 - "-" "agent/1.0',
        "",
        "\x16\x03 junk",
        '192.0.2.9 - - [03/Feb/2024:10:15:00 +0000] "GET /c HTTP/1.1" 200 5 "http://x.org" "a"',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    f = ops.parse_access_log(df).collect()
    assert (f[0].ip, f[0].date, f[0].request, f[0].referrer) == ("192.0.2.7", "03/Feb/2024:10:15:00 +0000", "/a?x=1", "https://example.org/p/q")
    assert f[1].referrer == "-" and f[1].request == "/b"
    assert (f[2].ip, f[3].ip) == ("", "")
    counts = {r.referrer: r["count"] for r in ops.referrer_site_counts(ops.parse_access_log(df)).collect()}
    assert counts == {"https://example.org": 1, "": 2, "http://x.org": 1}
    hours = sorted((str(r.hour), r.status_class, r.lines) for r in ops.status_by_hour(df).collect())
    assert hours == [("2024-02-03 10:00:00", "2xx", 2), ("2024-02-04 01:00:00", "4xx", 1)]


def test_unique_visitors_within_error(spark, sf001):
    got = {r.day: r.visitors for r in logs.daily_unique_visitors_approx(spark, sf001).collect()}
    want = dict(rows_of_sql(duck(sf001), logs.EXACT_DAILY_VISITORS_SQL))
    assert got.keys() == want.keys()
    for d, n in want.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_load_request_table(spark, tmp_path):
    # Log lines made up for the test.
    good = '1.2.3.4 - - [01/Mar/2024:00:30:00 +0100] "GET /a HTTP/1.1" 200 - "-" "agent'
    bad = [good.replace("01/Mar", "31/Feb"), "", "no request"]
    (tmp_path / "lines.txt").write_text("\n".join([good, good.replace(" - \"-\"", ' 17 "http://x/"'), *bad]) + "\n")
    paths = [str(tmp_path / name) for name in ("lines.txt", "requests", "rejects")]
    rows = sorted(logs.load_request_table(spark, *paths).collect(), key=lambda r: r.bytes or 0)
    assert [(str(r.log_date), r.status, r.bytes, r.referrer, r.agent) for r in rows] == [
        ("2024-02-29", 200, None, None, "agent"), ("2024-02-29", 200, 17, "http://x/", "agent")]
    assert sorted(r.value for r in spark.read.parquet(paths[2]).collect()) == sorted(bad)


def test_request_fields_of_odd_lines(spark):
    """One match per line finds what the pattern finds group by group."""
    # Log lines made up for the test.
    good = '1.2.3.4 - - [01/Mar/2024:00:30:00 +0100] "GET /a HTTP/1.1" 200 17 "http://x/" "agent"'
    lines = [
        good, None, "", "\n", "no\nrequest", f" {good}", f"\n{good}", f"{good}\n{good}", good.replace("agent", "an\nagent\n\n"), good.replace("agent", ""),
        good.replace("/a", "/$1\\2\u2028x"), good.replace("17", "-"), good.replace("17", "99999999999999999999"), good.replace("http://x/", "-"), good[:-7], good[:-8],
    ]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    places = {"ip": 1, "method": 5, "request": 6, "protocol": 7, "status": 8, "bytes": 9, "referrer": 10, "agent": 11}
    singly = df.select("value", *[F.regexp_extract("value", ops.ACCESS_LOG_PATTERN, group).alias(name) for name, group in places.items()])
    plan = ops.requests(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan
    got = ops.requests(df).collect()
    for row, want in zip(got, singly.collect(), strict=True):
        number = int(want.bytes) if want.bytes and want.bytes.isdigit() and int(want.bytes) < 1 << 63 else None
        want = want.asDict() | {"status": int(want.status) if want.status else None, "bytes": number, "referrer": None if want.referrer == "-" else want.referrer}
        assert {name: row[name] for name in want} == want
    assert [row.request_ts is not None for row in got] == [bool(x.ip) for x in singly.collect()]


def test_load_request_table_reads_each_line_once(spark, tmp_path, monkeypatch):
    # Log lines made up for the test.
    good = '1.2.3.4 - - [01/Mar/2024:00:30:00 +0100] "GET /a HTTP/1.1" 200 - "-" "agent"'
    read, read_lines = spark.sparkContext.accumulator(0), logs.files.read_lines

    def counted(line):
        read.add(1)
        return line

    monkeypatch.setattr(logs.files, "read_lines", lambda *a: read_lines(*a).select(F.udf(counted).asNondeterministic()("value").alias("value")))
    (tmp_path / "lines.txt").write_text("\n".join([good, "no request", good, ""]) + "\n")
    rows = logs.load_request_table(spark, *[str(tmp_path / name) for name in ("lines.txt", "requests", "rejects")])
    assert (rows.count(), spark.read.parquet(str(tmp_path / "rejects")).count(), read.value) == (2, 2, 4)
