"""Web-log reports over the raw access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quillon import tables
from quillon.operators import logs
from quillon.sources import files

_P = logs.ACCESS_LOG_PATTERN.replace("'", "''")

_GROUPS = "['ip', 'ident', 'user', 'date', 'method', 'request', 'protocol', 'status', 'size', 'referrer', 'agent']"
_FIELDS = f"(SELECT regexp_extract(value, '{_P}', {_GROUPS}) AS g FROM access_log)"

LOG_FIELDS_SQL = f"SELECT g.ip, g.date, g.request, g.referrer FROM {_FIELDS}"

REFERRER_SITE_COUNTS_SQL = f"""
WITH f AS (SELECT g.referrer AS referrer FROM {_FIELDS})
SELECT CASE WHEN length(referrer) - length(replace(referrer, '/', '')) >= 3
            THEN array_to_string(string_split(referrer, '/')[1:3], '/') ELSE referrer END AS referrer,
       count(*) AS count
FROM f WHERE trim(referrer) <> '-' GROUP BY 1
"""

TOP_CLIENT_IPS_SQL = f"""
WITH f AS (SELECT g.ip AS ip FROM {_FIELDS}),
c AS (SELECT ip, count(*) AS lines FROM f WHERE ip <> '' GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, ip) AS INT) AS rank, ip, lines,
       lines / (SELECT sum(lines) FROM c) AS share
FROM c ORDER BY rank LIMIT 10
"""

_PARSED_SQL = f"""
WITH f AS (SELECT g.ip AS ip, g.date AS d, g.status AS status FROM {_FIELDS}),
t AS (SELECT ip, status, try_strptime(d, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM f WHERE ip <> '')
"""

STATUS_BY_HOUR_SQL = _PARSED_SQL + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, substr(status, 1, 1) || 'xx' AS status_class,
       count(*) AS lines
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def access_log_fields(spark: SparkSession, root: str) -> DataFrame:
    return logs.parse_access_log(tables.load(spark, root, "access_log"))


def referrer_counts(spark: SparkSession, root: str) -> DataFrame:
    return logs.referrer_site_counts(logs.parse_access_log(tables.load(spark, root, "access_log")))


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    return logs.top_ips(logs.parse_access_log(tables.load(spark, root, "access_log")))


def log_status_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return logs.status_by_hour(tables.load(spark, root, "access_log"))


def daily_unique_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    return logs.daily_unique_visitors(tables.load(spark, root, "access_log"))


EXACT_DAILY_VISITORS_SQL = _PARSED_SQL + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT ip) AS visitors
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""


REQUEST_SCHEMA = (
    "ip string, request_ts timestamp, log_date date, method string, request string, protocol string, "
    "status int, bytes long, referrer string, agent string"
)


def load_request_table(spark: SparkSession, text_path: str, table_path: str, rejects_path: str) -> DataFrame:
    """Read log lines from text files and return the request table, written in a folder for each
    UTC day. Lines without a readable request and time are written unchanged to ``rejects_path``."""
    parsed = logs.requests(files.read_lines(spark, text_path))
    # Both tables are written from one reading of the files; the text is kept for rejected lines only.
    parsed = parsed.withColumn("value", F.when(F.col("request_ts").isNull(), F.col("value"))).persist(StorageLevel.DISK_ONLY)
    try:
        files.write_partitioned(parsed.where("request_ts is not null").drop("value"), table_path, "parquet", ["log_date"])
        parsed.where("request_ts is null").select("value").write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()
    table = spark.read.schema(REQUEST_SCHEMA).parquet(table_path)
    return table.selectExpr(*(column.split()[0] for column in REQUEST_SCHEMA.split(", ")))
