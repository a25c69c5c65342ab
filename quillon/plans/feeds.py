"""Monthly file-transfer jobs: the reporting month and status of each job run, discovery,
completeness, checksums and reconciliation of a file drop, a load that runs once per file, and
the whole monthly transfer as restartable steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from quillon import tables, workspace
from quillon.functions.dates import previous_month_yyyymm
from quillon.functions.text import strip_space
from quillon.operators import feeds, ordered

# Marker of a database logon failure in a job log (an invalid user name or password).
LOGON_ERROR_MARKER = "ORA-01017"

# DuckDB's regular expressions have no look-ahead, so "six digits not followed by a digit" is
# written with an explicit next character or the end of the name.
_MONTH_FILE_SQL = "'^([A-Za-z0-9]+)_([0-9]{6})'"
_DELIVERY_SQL = "'(?i)^([a-z0-9]+)_([0-9]{6})_(tag_)?([0-9]+)\\.txt$'"

REPORTING_MONTH_SQL = """
SELECT run_id,
       coalesce(regexp_replace(feed_month, '^\\s+|\\s+$', '', 'g'),
                strftime(date_trunc('month', started_at AT TIME ZONE 'UTC') - INTERVAL 1 MONTH, '%Y%m')) AS report_month
FROM job_runs
"""

RUN_STATUS_SQL = """
SELECT run_id,
       CASE WHEN return_code <> 0 THEN 'FAILED' WHEN contains(log_text, 'ORA-01017') THEN 'FAILED'
            WHEN return_code = 0 THEN 'SUCCESS' ELSE 'UNKNOWN' END AS status,
       CASE WHEN return_code <> 0 THEN return_code WHEN contains(log_text, 'ORA-01017') THEN 1
            WHEN return_code = 0 THEN 0 END AS final_code
FROM job_runs
"""

JOB_OUTAGES_SQL = f"""
WITH s AS ({RUN_STATUS_SQL}), r AS (SELECT job_name, run_id, started_at, status FROM job_runs JOIN s USING (run_id) WHERE status <> 'UNKNOWN'),
n AS (SELECT *, count(*) FILTER (WHERE status = 'SUCCESS') OVER (PARTITION BY job_name ORDER BY started_at, run_id) AS good FROM r)
SELECT job_name, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS failed_from, count(*) AS failed_runs,
       (SELECT min(started_at) FROM n g WHERE g.job_name = n.job_name AND g.status = 'SUCCESS' AND g.good = n.good + 1) AS recovered_at
FROM n WHERE status = 'FAILED' GROUP BY job_name, good
"""

DISCOVERED_FILES_SQL = f"""
WITH f AS (
  SELECT upper(regexp_extract(name, {_MONTH_FILE_SQL}, 1)) AS prefix, regexp_extract(name, {_MONTH_FILE_SQL}, 2) AS month,
         name, modified
  FROM feed_files WHERE side = 'source' AND regexp_matches(name, {_MONTH_FILE_SQL}))
SELECT prefix, month, name, modified,
       CAST(row_number() OVER (PARTITION BY prefix, month ORDER BY modified, name) AS INTEGER) AS seq
FROM f
"""

_SOURCE_DELIVERY_FILES_SQL = f"""
  SELECT name, content, upper(regexp_extract(name, {_DELIVERY_SQL}, 1)) AS prefix, regexp_extract(name, {_DELIVERY_SQL}, 2) AS month,
         TRY_CAST(regexp_extract(name, {_DELIVERY_SQL}, 4) AS INTEGER) AS suffix, regexp_extract(name, {_DELIVERY_SQL}, 3) <> '' AS is_tag
  FROM feed_files WHERE side = 'source' AND regexp_matches(name, {_DELIVERY_SQL})
"""

DELIVERY_COMPLETENESS_SQL = f"""
WITH d AS ({_SOURCE_DELIVERY_FILES_SQL})
SELECT prefix, month, suffix, bool_or(NOT is_tag) AS has_data, bool_or(is_tag) AS has_tag,
       bool_or(NOT is_tag) AND bool_or(is_tag) AS complete
FROM d GROUP BY prefix, month, suffix
"""

FILE_DIGESTS_SQL = "SELECT path, side, name, octet_length(content) AS bytes, sha256(content) AS digest FROM feed_files"

_PAIRED_STATUS_SQL = """
  SELECT coalesce(s.name, l.name) AS name,
         CASE WHEN l.name IS NULL THEN 'missing' WHEN s.name IS NULL THEN 'unexpected'
              WHEN s.content = l.content THEN 'match' ELSE 'mismatch' END AS status
  FROM (SELECT name, content FROM feed_files WHERE side = 'source') s
  FULL JOIN (SELECT name, content FROM feed_files WHERE side = 'landed') l ON s.name = l.name
"""

RECONCILE_SQL = _PAIRED_STATUS_SQL

LOADED_LEDGER_SQL = f"""
WITH d AS ({_SOURCE_DELIVERY_FILES_SQL}),
st AS ({_PAIRED_STATUS_SQL}),
ok AS (
  SELECT prefix, month, suffix FROM d LEFT JOIN st USING (name) GROUP BY prefix, month, suffix
  HAVING bool_or(NOT is_tag) AND bool_or(is_tag) AND bool_and(coalesce(status = 'match', false)))
SELECT name, month,
       CAST(length(decode(content)) - length(replace(decode(content), chr(10), '')) AS BIGINT) AS lines,
       sha256(content) AS digest
FROM d SEMI JOIN ok USING (prefix, month, suffix)
WHERE NOT is_tag
"""

TAG_AGREEMENT_SQL = f"""
WITH d AS ({_SOURCE_DELIVERY_FILES_SQL}),
p AS (
  SELECT prefix, month, suffix, is_tag, name,
         CAST(length(decode(content)) - length(replace(decode(content), chr(10), '')) AS BIGINT) AS lines,
         CASE WHEN is_tag AND regexp_matches(decode(content), '(?m)^FILE=') THEN regexp_extract(decode(content), '(?m)^FILE=(.*)$', 1) END AS f,
         CASE WHEN is_tag AND regexp_matches(decode(content), '(?m)^RECORDS=') THEN regexp_extract(decode(content), '(?m)^RECORDS=(.*)$', 1) END AS r,
         CASE WHEN is_tag AND regexp_matches(decode(content), '(?m)^MONTH=') THEN regexp_extract(decode(content), '(?m)^MONTH=(.*)$', 1) END AS m
  FROM d),
g AS (
  SELECT prefix, month, suffix,
         min(CASE WHEN NOT is_tag THEN name END) AS data_file, min(CASE WHEN NOT is_tag THEN lines END) AS data_lines,
         min(CASE WHEN is_tag THEN name END) AS tag_file, min(f) AS f, min(r) AS r, min(m) AS tag_month
  FROM p GROUP BY prefix, month, suffix)
SELECT prefix, month, suffix, data_file, tag_file, data_lines, TRY_CAST(r AS BIGINT) AS tag_records, tag_month,
       coalesce(upper(f) = upper(data_file), false) AS file_agrees,
       coalesce(TRY_CAST(r AS BIGINT) = data_lines, false) AS records_agree,
       coalesce(tag_month = month, false) AS month_agrees
FROM g
"""

# A password printed into a job log: the words "password is" in any case, then the secret.
PRINTED_PASSWORD = r"(?i)(password is\s+)(\S+)"
MASK = "********"

REDACTED_LOGS_SQL = r"""
SELECT run_id, job_name, regexp_matches(log_text, '(?i)(password is\s+)(\S+)') AS held,
       regexp_replace(log_text, '(?i)(password is\s+)(\S+)', '\1********', 'g') AS log_text
FROM job_runs
"""


MONTH_SUMMARY_SQL = f"""
WITH looked AS (SELECT unnest(string_split(log_text, chr(10))) AS line FROM job_runs),
st AS ({_PAIRED_STATUS_SQL}),
named AS (
  SELECT name, status FROM st WHERE status <> 'unexpected'
  UNION ALL
  SELECT string_split(substr(line, 18), '/')[-1], 'looked for' FROM looked WHERE starts_with(line, 'Retail file name ')),
d AS (
  SELECT upper(regexp_extract(name, {_DELIVERY_SQL}, 1)) AS prefix, regexp_extract(name, {_DELIVERY_SQL}, 2) AS month,
         TRY_CAST(regexp_extract(name, {_DELIVERY_SQL}, 4) AS INTEGER) AS suffix, regexp_extract(name, {_DELIVERY_SQL}, 3) <> '' AS is_tag, status
  FROM named WHERE regexp_matches(name, {_DELIVERY_SQL})),
g AS (
  SELECT prefix, month, suffix,
         count(DISTINCT is_tag) FILTER (WHERE status <> 'looked for') = 2 AS complete,
         count(DISTINCT is_tag) FILTER (WHERE status IN ('match', 'mismatch')) = 2 AS landed,
         count(DISTINCT is_tag) FILTER (WHERE status = 'match') = 2 AS loaded
  FROM d WHERE is_tag OR status <> 'looked for' GROUP BY prefix, month, suffix)
SELECT prefix, month, count(*) AS expected, count(*) FILTER (WHERE complete) AS complete,
       count(*) FILTER (WHERE landed) AS landed, count(*) FILTER (WHERE loaded) AS loaded
FROM g GROUP BY prefix, month
"""


def load_files(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "feed_files")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "job_runs")


def reporting_month(runs: DataFrame) -> DataFrame:
    """The month a run reports on: its trimmed override when set, else the calendar month before
    the UTC month it started in, as ``yyyyMM``."""
    return runs.select(
        "run_id",
        F.coalesce(strip_space(F.col("feed_month")), previous_month_yyyymm(F.col("started_at"))).alias("report_month"),
    )


def run_status(runs: DataFrame, marker: str = LOGON_ERROR_MARKER) -> DataFrame:
    """FAILED with the return code when it is non-zero; FAILED with 1 when the log holds the
    marker (exact case) although the code is 0 or missing; SUCCESS with 0 on a zero code;
    UNKNOWN with no code when neither the code nor the marker says anything."""
    code = F.col("return_code")
    marked = F.coalesce(F.col("log_text").contains(marker), F.lit(False))
    status = (
        F.when(code.isNotNull() & (code != 0), "FAILED")
        .when(marked, "FAILED")
        .when(code == 0, "SUCCESS")
        .otherwise("UNKNOWN")
    )
    final = (
        F.when(code.isNotNull() & (code != 0), code)
        .when(marked, F.lit(1))
        .when(code == 0, F.lit(0))
    )
    return runs.select("run_id", status.alias("status"), final.cast("int").alias("final_code"))


def outages(runs: DataFrame) -> DataFrame:
    """Every outage of each job: its first failed run, how many runs failed, and when the job ran well
    again. Runs of unknown status are passed over.

    Failed runs with the same number of good runs before them are one outage, and the next good run
    ends it."""
    known = runs.select("run_id", "job_name", "started_at").join(run_status(runs), "run_id").where("status <> 'UNKNOWN'")
    known = known.withColumn("good", (F.col("status") == "SUCCESS").cast("long"))
    counted = ordered.running_sum(known, "job_name", ["started_at", "run_id"], "good", "good_runs")
    failed, first = F.col("good") == 0, F.struct("started_at", "run_id")
    spans = counted.groupBy("job_name", "good_runs").agg(
        F.min(F.when(failed, first)).alias("first"), F.count_if(failed).alias("failed_runs"), F.min(F.when(~failed, F.col("started_at"))).alias("recovered_at")
    )
    ends = spans.select("job_name", (F.col("good_runs") - 1).alias("good_runs"), "recovered_at")
    return spans.where("failed_runs > 0").drop("recovered_at").join(ends, ["job_name", "good_runs"], "left").select(
        "job_name", F.col("first.run_id").alias("first_run_id"), F.col("first.started_at").alias("failed_from"), "failed_runs", "recovered_at"
    )


def redact_logs(runs: DataFrame) -> DataFrame:
    """Every run with its log's printed passwords masked, and ``held`` set on runs whose log
    printed one, so they can be kept back from wider access. No run is dropped."""
    return runs.select(
        "run_id",
        "job_name",
        F.col("log_text").rlike(PRINTED_PASSWORD).alias("held"),
        F.regexp_replace("log_text", PRINTED_PASSWORD, "$1" + MASK).alias("log_text"),
    )


def job_log_redaction(spark: SparkSession, root: str) -> DataFrame:
    return redact_logs(load_runs(spark, root))


def run_reporting_month(spark: SparkSession, root: str) -> DataFrame:
    return reporting_month(load_runs(spark, root))


def job_outages(spark: SparkSession, root: str) -> DataFrame:
    return outages(load_runs(spark, root))


def job_run_status(spark: SparkSession, root: str) -> DataFrame:
    return run_status(load_runs(spark, root))


def feed_discover(spark: SparkSession, root: str) -> DataFrame:
    return feeds.discover(load_files(spark, root))


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    return feeds.completeness(load_files(spark, root))


def feed_checksums(spark: SparkSession, root: str) -> DataFrame:
    return feeds.digests(load_files(spark, root))


def feed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return feeds.reconcile(load_files(spark, root))


def feed_tag_agreement(spark: SparkSession, root: str) -> DataFrame:
    return feeds.tag_agreement(load_files(spark, root))


def feed_load_once(spark: SparkSession, root: str) -> DataFrame:
    """Load the drop into a new month-partitioned table with a new ledger; returns the ledger."""
    base = workspace.new_folder(spark, "feed-load")
    return feeds.load_once(spark, load_files(spark, root), f"{base}/lines", f"{base}/ledger")


class MonthlyTransfer:
    """The monthly transfer as named steps whose results are kept under ``run_dir``.

    Steps: ``months`` (the month each run reports on, with its status), ``discover``,
    ``checksums``, ``reconcile``, ``checks`` (completeness and landed equality per delivery),
    ``load`` (the load-once table and ledger) and ``report``. A step that is recorded as done is read back instead of run again, so a job stopped at any
    step continues from there; ``load`` is itself safe to repeat. The landed copies stand in for
    the copy step and the ledger for the archive move: a file is archived once it is recorded.
    """

    STEPS = ("months", "discover", "checksums", "reconcile", "checks", "load", "report")

    def __init__(self, spark: SparkSession, files: DataFrame, runs: DataFrame, run_dir: str):
        self.spark = spark
        self.files = files
        self.runs = runs
        self.run_dir = run_dir.rstrip("/")
        self.ran: list[str] = []

    def _path(self, step: str) -> str:
        return f"{self.run_dir}/{step}"

    def _done(self, step: str) -> bool:
        try:
            return not self.spark.read.schema("step string").parquet(self._path(f"done/{step}")).isEmpty()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def _finish(self, step: str) -> None:
        """Written after all that the step writes: a step without this row runs again."""
        self.spark.createDataFrame([(step,)], "step string").write.mode("overwrite").parquet(self._path(f"done/{step}"))
        self.ran.append(step)

    def _step(self, step: str, build) -> DataFrame:
        if not self._done(step):
            build().write.mode("overwrite").parquet(self._path(step))
            self._finish(step)
        return self.spark.read.parquet(self._path(step))

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the steps in order, skipping those already done; ``stop_after`` ends the run
        after the named step and returns its result."""
        if stop_after is not None and stop_after not in self.STEPS:
            raise ValueError(f"unknown step {stop_after!r}; steps are {', '.join(self.STEPS)}")
        months = self._step(
            "months",
            lambda: reporting_month(self.runs).join(run_status(self.runs), "run_id"),
        )
        if stop_after == "months":
            return months
        wanted = months.select(F.col("report_month").alias("month")).distinct()
        discovered = self._step(
            "discover", lambda: feeds.discover(self.files).join(wanted, "month", "left_semi")
        )
        if stop_after == "discover":
            return discovered
        # Both sides of the requested months: landed files pair with source files by name, and
        # landed files with no source file are reported as unexpected.
        month = F.regexp_extract("name", feeds.MONTH_FILE_PATTERN, 2)
        month_files = self.files.filter(F.col("name").rlike(feeds.MONTH_FILE_PATTERN)).join(
            wanted, month == wanted["month"], "left_semi"
        )
        self._step("checksums", lambda: feeds.digests(month_files))
        if stop_after == "checksums":
            return self.spark.read.parquet(self._path("checksums"))
        self._step("reconcile", lambda: feeds.reconcile(month_files))
        if stop_after == "reconcile":
            return self.spark.read.parquet(self._path("reconcile"))
        checks = self._step("checks", lambda: feeds.delivery_checks(month_files))
        if stop_after == "checks":
            return checks
        if not self._done("load"):
            feeds.load_once(self.spark, month_files, self._path("lines"), self._path("ledger"))
            self._finish("load")
        if stop_after == "load":
            return self.spark.read.parquet(self._path("ledger"))
        ledger = self.spark.read.schema(feeds.LEDGER_SCHEMA).parquet(self._path("ledger"))
        runs_per_month = months.groupBy(F.col("report_month").alias("month")).agg(
            F.count("*").alias("runs"), F.sum(F.when(F.col("status") == "FAILED", 1).otherwise(0)).alias("failed_runs")
        )
        return self._step("report", lambda: transfer_report(checks, ledger, runs_per_month))


def transfer_report(checks: DataFrame, ledger: DataFrame, runs_per_month: DataFrame) -> DataFrame:
    """One row per requested month and delivery: presence, landed equality, what happened to it
    (``loaded``, ``held: incomplete``, ``held: not landed equal``) and the ledger's line count
    and digest; a requested month with no delivery gives one ``no files`` row."""
    recorded = (
        feeds.delivery_files(ledger.select("name"))
        .select("prefix", "month", "suffix", "name")
        .join(ledger.select("name", "lines", "digest"), "name")
        .withColumnRenamed("name", "data_file")
    )
    per_delivery = checks.join(recorded, ["prefix", "month", "suffix"], "left")
    action = (
        F.when(F.col("data_file").isNotNull(), "loaded")
        .when(~(F.col("has_data") & F.col("has_tag")), "held: incomplete")
        .when(~F.col("all_landed_equal"), "held: not landed equal")
        .otherwise("held")
    )
    report = per_delivery.select(
        "month", "prefix", feeds.suffix_number(), "has_data", "has_tag", "all_landed_equal", "problems",
        action.alias("action"), "data_file", "lines", "digest",
    )
    return runs_per_month.join(report, "month", "left").withColumn(
        "action", F.coalesce(F.col("action"), F.lit("no files"))
    )


def monthly_feed_transfer(spark: SparkSession, root: str) -> DataFrame:
    """The monthly transfer for every month the job runs report on, in a new run folder."""
    run_dir = workspace.new_folder(spark, "monthly-transfer")
    return MonthlyTransfer(spark, load_files(spark, root), load_runs(spark, root), run_dir).run()


def feed_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.month_summary(load_files(spark, root), load_runs(spark, root))
