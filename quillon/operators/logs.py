"""Web-server access logs in combined log format: field extraction and traffic reports.

A line is matched from its start; a line that does not match gives empty strings in every
field, so it is still counted where a report counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.functions.dates import utc_date, utc_hour
from quillon.operators.reshape import top_k

# Combined log format: ip, identity, user, [date with zone], "method path protocol", status,
# size, "referrer", "agent (closing quote optional)". Groups 1, 4, 6, 8 and 10 are the ip,
# date, request path, status and referrer.
ACCESS_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([A-Za-z0-9:/]+ [+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "(\S+)" "([^"]*)'
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_access_log(lines: DataFrame, value: str = "value", with_status: bool = False) -> DataFrame:
    """ip, date, request and referrer text of each line (and status when asked)."""
    v = F.col(value)
    cols = [
        F.regexp_extract(v, ACCESS_LOG_PATTERN, 1).alias("ip"),
        F.regexp_extract(v, ACCESS_LOG_PATTERN, 4).alias("date"),
        F.regexp_extract(v, ACCESS_LOG_PATTERN, 6).alias("request"),
        F.regexp_extract(v, ACCESS_LOG_PATTERN, 10).alias("referrer"),
    ]
    if with_status:
        cols.append(F.regexp_extract(v, ACCESS_LOG_PATTERN, 8).alias("status"))
    return lines.select(*cols)


def referrer_site_counts(fields: DataFrame) -> DataFrame:
    """Lines per referring site (text before the referrer's third '/'), direct visits ('-')
    excluded; unparsed lines count under the empty string."""
    return (
        fields.filter(F.trim(F.col("referrer")) != "-")
        .select(F.substring_index("referrer", "/", 3).alias("referrer"))
        .groupBy("referrer")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_ips(fields: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most lines (ties by address) and their share of all lines
    that carry an address. The total is a scalar subquery over the per-address counts."""
    counts = fields.filter(F.col("ip") != "").groupBy("ip").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    best = top_k(counts, [F.col("lines").desc(), F.col("ip")], k)
    return best.select("rank", "ip", "lines", (F.col("lines") / total).alias("share"))


def with_utc_time(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parsed lines (non-empty ip) with their instant, status class and UTC hour and day."""
    fields = parse_access_log(lines, value, with_status=True).filter(F.col("ip") != "")
    ts = F.try_to_timestamp(F.col("date"), F.lit(LOG_TIME_FORMAT))
    return (
        fields.withColumn("ts", ts)
        .filter(F.col("ts").isNotNull())
        .withColumn("status_class", F.concat(F.substring("status", 1, 1), F.lit("xx")))
        .withColumn("hour", utc_hour(F.col("ts")))
        .withColumn("day", utc_date(F.col("ts")))
    )


def status_by_hour(lines: DataFrame) -> DataFrame:
    return with_utc_time(lines).groupBy("hour", "status_class").agg(F.count(F.lit(1)).alias("lines"))


def daily_unique_visitors(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per UTC day (HyperLogLog++, relative error ``rsd``); the
    sketches merge across tasks, so no address list is shuffled."""
    return with_utc_time(lines).groupBy("day").agg(F.approx_count_distinct("ip", rsd).alias("visitors"))


def requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed columns of every line beside the line itself. ``request_ts`` is null for a line that
    does not parse or whose date is not a real time."""
    v = F.col(value)
    # One match finds all fields and puts a line feed between them. None but the last can hold one itself.
    found = F.regexp_replace(v, f"(?s)^(?:{ACCESS_LOG_PATTERN[1:]})?.*", "\n".join(f"${group}" for group in (1, *range(4, 12))))
    fields = F.split(found, "\n", 9)
    ip, date, method, path, protocol, status, size, referrer, agent = (fields[place] for place in range(9))
    ts = F.try_to_timestamp(date, F.lit(LOG_TIME_FORMAT))
    return lines.select(
        v,
        ip.alias("ip"),
        ts.alias("request_ts"),
        utc_date(ts).alias("log_date"),
        method.alias("method"),
        path.alias("request"),
        protocol.alias("protocol"),
        status.try_cast("int").alias("status"),
        F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("long")).alias("bytes"),
        F.when(referrer != "-", referrer).alias("referrer"),
        agent.alias("agent"),
    )
