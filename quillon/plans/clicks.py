"""Web-shop click-stream reports.

The stream is delivered with repeats and late events; reports count each event once (its first
delivery) at its event time, which comes from epoch-seconds text. Ingestion, windows, sessions and
de-duplication are restartable Structured Streaming jobs, run here until the stream is used up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables, workspace
from quillon.operators.json_fields import json_fields
from quillon.sources import files
from quillon.streaming import clicks, live

RELOADED_DAY = "2024-03-05"
RANGE_FIRST_DAY = "2024-03-03"
RANGE_LAST_DAY = "2024-03-05"
CITY = "Mühlendorf"


def load_clicks(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "click_stream")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return clicks.timed_events(load_clicks(spark, root))


def click_epoch_times(spark: SparkSession, root: str) -> DataFrame:
    return clicks.epoch_times(load_clicks(spark, root))


def _run_stream(spark: SparkSession, root: str, label: str, summary: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Read the delivered table as a stream until it is used up; returns the folder of its tables."""
    out = workspace.new_folder(spark, label)
    stream = _ending_stream(spark, root, out)
    timed = summary and (lambda added: summary(clicks.with_event_time(added).where("event_ts is not null")))
    live.run_to_end(spark, lambda: live.start_event_reports(stream, out, f"{out}/checkpoint", timed), f"{out}/end")
    return out


def _ending_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    return live.with_end(live.read_stream(spark, tables.table_path(root, "click_stream")), f"{out}/end")


def _summed(spark: SparkSession, folder: str, keys: list[str], counts: list[str]) -> DataFrame:
    """The counts of all micro-batches."""
    return live.read_ingested(spark, f"{folder}/summary").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def click_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The stream with each event once, as delivered first."""
    return live.read_ingested(spark, f"{_run_stream(spark, root, 'click-dedup')}/events")


def click_payload_dedup(spark: SparkSession, root: str) -> DataFrame:
    return clicks.payload_dedup(load_clicks(spark, root))


def click_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events of the stream per hour and type."""
    out = _run_stream(spark, root, "click-hours", clicks.hourly_counts)
    return _summed(spark, out, ["window_start", "window_end", "event_type"], ["events"])


def click_low_rate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours of the stream, starting every five minutes, with fewer than 4000 events a second."""
    out = _run_stream(spark, root, "click-rates", clicks.sliding_counts)
    return clicks.low_rate_alerts(_summed(spark, out, ["window_start", "window_end"], ["events"]))


def click_ordered_hour(spark: SparkSession, root: str) -> DataFrame:
    """The events of each user and hour of the stream in the order they happened."""
    out = _run_stream(spark, root, "click-order")
    events = clicks.with_event_time(live.read_ingested(spark, f"{out}/events"))
    return clicks.ordered_in_hour(events.where("event_ts is not null"))


def click_late_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events of the stream per hour and type, those over two hours late apart from the rest."""
    out = _run_stream(spark, root, "click-late", clicks.late_window_counts)
    return _summed(spark, out, ["window_start", "event_type"], ["on_time", "late"])


def click_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return clicks.type_pivot(_events(spark, root))


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user in the stream, which end after an hour without events."""
    out = _run_stream(spark, root, "click-sessions", clicks.session_pieces)
    return clicks.sessions(live.read_ingested(spark, f"{out}/summary"))


def basket_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the stream with over 30 added to the basket and nothing bought."""
    out = workspace.new_folder(spark, "click-baskets")
    stream = _ending_stream(spark, root, out)
    live.run_to_end(spark, lambda: live.start_basket_alerts(stream, f"{out}/alerts", f"{out}/checkpoint"), f"{out}/end")
    return spark.read.parquet(f"{out}/alerts")


def click_repeat_flags(spark: SparkSession, root: str) -> DataFrame:
    timed = clicks.with_event_time(load_clicks(spark, root)).filter(F.col("event_ts").isNotNull())
    return clicks.repeat_flags(timed)


def click_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return clicks.payload_fields(load_clicks(spark, root))


def click_payload_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each field of the payloads with its type and the number of payloads that have it."""
    return json_fields(load_clicks(spark, root), "payload").withColumnRenamed("texts", "payloads")


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return clicks.purchase_lines(clicks.purchases(load_clicks(spark, root)))


def purchase_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Split the nested purchases into tables of customers, orders and order lines, so that reports
    need no joins of the stream with itself. Returns the customers."""
    out = workspace.new_folder(spark, "purchases")
    bought = clicks.purchases(load_clicks(spark, root)).persist()
    try:
        clicks.purchase_orders(bought).write.parquet(f"{out}/orders")
        clicks.purchase_lines(bought).write.parquet(f"{out}/lines")
        clicks.purchase_customers(bought).write.parquet(f"{out}/customers")
    finally:
        bought.unpersist()
    return spark.read.parquet(f"{out}/customers")


def purchases_by_city(spark: SparkSession, root: str) -> DataFrame:
    return clicks.purchases_in_city(load_clicks(spark, root), CITY)


def click_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion stream over the delivered table until it is used up, and return the
    ingested table. Good rows land partitioned by event day; corrupt rows go to a reject table."""
    out = workspace.new_folder(spark, "click-ingest")
    stream = live.read_stream(spark, tables.table_path(root, "click_stream"))
    query = live.start_ingest(stream, f"{out}/events", f"{out}/rejects", f"{out}/checkpoint")
    query.awaitTermination()
    return live.read_ingested(spark, f"{out}/events")


def _day_table(spark: SparkSession, root: str) -> str:
    """Write the good rows of the stream partitioned by event day; return the folder."""
    path = workspace.new_folder(spark, "click-days")
    good = clicks.good_rows(clicks.ingest_rows(load_clicks(spark, root)))
    files.write_partitioned(good, path, "parquet", ["event_date"])
    return path


def click_day_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload one day of the day-partitioned table; the other days are left as they are."""
    path = _day_table(spark, root)
    good = clicks.good_rows(clicks.ingest_rows(load_clicks(spark, root)))
    day = good.filter(F.col("event_date") == F.lit(RELOADED_DAY).cast("date"))
    files.replace_partitions(day, path, ["event_date"])
    return spark.read.parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def click_days_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day for 3 to 5 March; the filter on the partition column prunes the scan to
    those day folders."""
    path = _day_table(spark, root)
    days = files.read_day_range(spark, path, "event_date", RANGE_FIRST_DAY, RANGE_LAST_DAY)
    return days.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) over the delivered table.

EPOCH_TS_SQL = (
    r"CASE WHEN regexp_full_match(DT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
    "THEN make_timestamp(CAST(CAST(DT AS DECIMAL(38,9)) * 1000000 AS BIGINT)) END"
)

_FIRST_EVENTS = f"""
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, DT NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST, page NULLS FIRST, value NULLS FIRST, payload NULLS FIRST) AS rn
    FROM click_stream
  ) WHERE rn = 1
), ev AS (
  SELECT event_id, user_id, lower(event_type) AS event_type, value, payload, received_at, {EPOCH_TS_SQL} AS event_ts
  FROM firsts
), timed AS (SELECT * FROM ev WHERE event_ts IS NOT NULL)
"""

EPOCH_TIMES_SQL = f"SELECT event_id, received_at, DT, {EPOCH_TS_SQL} AS event_ts FROM click_stream"

FIRST_DELIVERIES_SQL = """
SELECT DT, event_id, user_id, event_type, page, value, payload, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, DT NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST, page NULLS FIRST, value NULLS FIRST, payload NULLS FIRST) AS rn
    FROM click_stream
) WHERE rn = 1
"""

RECORD_EARLIEST_ARRIVAL_SQL = """
SELECT DT, event_id, user_id, event_type, page, value, payload, min(received_at) AS received_at
FROM click_stream GROUP BY DT, event_id, user_id, event_type, page, value, payload
"""

HOURLY_TYPE_COUNTS_SQL = _FIRST_EVENTS + """
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events
FROM timed GROUP BY 1, 2, 3
"""

SLIDING_HOUR_RATE_SQL = _FIRST_EVENTS + """
, w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) - i * INTERVAL 5 MINUTE AS window_start
  FROM timed, range(12) r(i)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
       count(*) / 3600.0 AS rate, count(*) / 3600.0 < 4000 AS alert
FROM w GROUP BY window_start
"""

ORDERED_HOUR_SQL = _FIRST_EVENTS + """
SELECT user_id, date_trunc('hour', event_ts) AS window_start, list(event_id ORDER BY event_ts, event_id) AS event_ids
FROM timed GROUP BY 1, 2
"""

LATE_HOUR_COUNTS_SQL = _FIRST_EVENTS + """
SELECT date_trunc('hour', event_ts) AS window_start, event_type,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) <= 7200000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 7200000000) AS late
FROM timed GROUP BY 1, 2
"""

DAILY_TYPE_PIVOT_SQL = _FIRST_EVENTS + """
SELECT CAST(event_ts AS DATE) AS day,
       nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view,
       nullif(count(*) FILTER (WHERE event_type = 'click'), 0) AS click,
       nullif(count(*) FILTER (WHERE event_type = 'search'), 0) AS search,
       nullif(count(*) FILTER (WHERE event_type = 'add_to_basket'), 0) AS add_to_basket,
       nullif(count(*) FILTER (WHERE event_type = 'remove_from_basket'), 0) AS remove_from_basket,
       nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase
FROM timed GROUP BY 1
"""

_SESSIONS = _FIRST_EVENTS + """
, gaps AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev_ts FROM timed
), starts AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR event_ts - prev_ts > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS st FROM gaps
), numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM starts
)
"""

SESSIONS_SQL = _SESSIONS + """
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 60 MINUTE AS session_end,
       count(*) AS events, CAST(floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000) AS BIGINT) AS duration_s
FROM numbered GROUP BY user_id, sn
"""

ABANDONED_BASKETS_SQL = _SESSIONS + """
SELECT user_id, session_start, session_end, basket_value FROM (
  SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 60 MINUTE AS session_end,
         sum(CASE WHEN event_type = 'add_to_basket' THEN TRY_CAST(trim(value) AS DOUBLE) END) AS basket_value,
         count(*) FILTER (WHERE event_type = 'purchase') AS bought
  FROM numbered GROUP BY user_id, sn
) WHERE basket_value > 30 AND bought = 0
"""

REPEAT_FLAGS_SQL = f"""
WITH t AS (SELECT event_id, user_id, received_at, {EPOCH_TS_SQL} AS event_ts FROM click_stream)
SELECT event_id, user_id, event_ts, received_at, prev_event_id, coalesce(prev_event_id = event_id, false) AS is_repeat
FROM (
  SELECT *, lag(event_id) OVER (PARTITION BY user_id ORDER BY event_ts, received_at, event_id) AS prev_event_id
  FROM t WHERE event_ts IS NOT NULL
)
"""

PAYLOAD_FIELDS_SQL = """
SELECT event_id, received_at,
  CASE WHEN ok THEN TRY_CAST(json_extract(payload, '$.order_id') AS BIGINT) END AS order_id,
  CASE WHEN ok THEN json_extract_string(payload, '$.customer.id') END AS customer_id,
  CASE WHEN ok THEN json_extract_string(payload, '$.customer.city') END AS customer_city,
  CASE WHEN ok THEN json_extract_string(payload, '$.sku') END AS sku,
  CASE WHEN ok THEN TRY_CAST(json_extract(payload, '$.qty') AS INTEGER) END AS qty,
  CASE WHEN ok THEN json_extract_string(payload, '$.q') END AS q,
  CASE WHEN ok AND json_extract(payload, '$.lines') IS NOT NULL
       THEN CAST(json_array_length(payload, '$.lines') AS INTEGER) END AS line_count
FROM (SELECT *, coalesce(json_valid(payload), false) AS ok FROM click_stream)
"""

# For payloads in which each field has values of one kind.
PAYLOAD_SCHEMA_SQL = r"""
WITH p AS (SELECT row_number() OVER () AS text_no, TRY_CAST(payload AS JSON) AS payload FROM click_stream WHERE json_valid(payload)),
f AS (
  SELECT text_no, regexp_replace(substr(fullkey, 3), '\[[0-9]+\]', '[]', 'g') AS path, type
  FROM p, json_tree(p.payload) WHERE json_type(p.payload) = 'OBJECT' AND fullkey <> '$' AND type <> 'NULL')
SELECT path, CASE WHEN bool_or(type = 'OBJECT') THEN 'STRUCT' WHEN bool_or(type = 'ARRAY') THEN 'ARRAY' WHEN bool_or(type = 'BOOLEAN') THEN 'BOOLEAN'
                  WHEN bool_or(type = 'VARCHAR') THEN 'STRING' WHEN bool_or(type = 'DOUBLE') THEN 'DOUBLE' ELSE 'BIGINT' END AS type,
       count(DISTINCT text_no) AS payloads
FROM f GROUP BY path
"""

_PURCHASES = _FIRST_EVENTS + """
, p AS (
  SELECT event_id, received_at, payload FROM ev WHERE event_type = 'purchase' AND coalesce(json_valid(payload), false)
)
"""

PURCHASE_LINES_SQL = _PURCHASES + """
SELECT event_id, TRY_CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id,
       json_extract_string(payload, '$.customer.id') AS customer_id, CAST(i + 1 AS INTEGER) AS line_no,
       json_extract_string(payload, '$.lines[' || i || '].sku') AS sku,
       TRY_CAST(json_extract(payload, '$.lines[' || i || '].qty') AS INTEGER) AS qty,
       TRY_CAST(json_extract(payload, '$.lines[' || i || '].price') AS DOUBLE) AS price
FROM p, range(CAST(coalesce(json_array_length(payload, '$.lines'), 0) AS BIGINT)) r(i)
"""

CUSTOMERS_OF_PURCHASES_SQL = _PURCHASES + """
, l AS (
  SELECT event_id, sum(TRY_CAST(json_extract(payload, '$.lines[' || i || '].qty') AS INTEGER)
                       * TRY_CAST(json_extract(payload, '$.lines[' || i || '].price') AS DOUBLE)) AS spent
  FROM p, range(CAST(coalesce(json_array_length(payload, '$.lines'), 0) AS BIGINT)) r(i) GROUP BY event_id),
c AS (
  SELECT p.event_id, received_at, json_extract_string(payload, '$.customer.id') AS customer_id,
         json_extract_string(payload, '$.customer.city') AS city, json_extract_string(payload, '$.customer.country') AS country,
         TRY_CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id, spent
  FROM p LEFT JOIN l ON p.event_id = l.event_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, event_id DESC) AS back FROM c WHERE customer_id IS NOT NULL)
SELECT customer_id, max(city) FILTER (WHERE back = 1) AS city, max(country) FILTER (WHERE back = 1) AS country,
       count(DISTINCT order_id) AS orders, coalesce(sum(spent), 0) AS spent
FROM r GROUP BY customer_id
"""

PURCHASES_IN_CITY_SQL = _PURCHASES + """
SELECT event_id, TRY_CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id,
       json_extract_string(payload, '$.customer.id') AS customer_id
FROM p WHERE json_extract_string(payload, '$.customer.city') = 'Mühlendorf'
"""

_GOOD = f"""
WITH g AS (
  SELECT event_id, user_id, lower(event_type) AS event_type, {EPOCH_TS_SQL} AS event_ts,
         TRY_CAST(nullif(trim(value), '') AS DOUBLE) AS value, payload
  FROM click_stream
), good AS (
  SELECT event_id, user_id, event_type, event_ts, value, CAST(event_ts AS DATE) AS event_date FROM g
  WHERE event_ts IS NOT NULL AND (payload IS NULL OR coalesce(json_valid(payload), false))
)
"""

INGESTED_ROWS_SQL = _GOOD + "SELECT * FROM good"

ROWS_PER_DAY_SQL = _GOOD + "SELECT event_date, count(*) AS rows FROM good GROUP BY 1"

ROWS_PER_DAY_3_TO_5_MARCH_SQL = _GOOD + """
SELECT event_date, count(*) AS rows FROM good
WHERE event_date BETWEEN DATE '2024-03-03' AND DATE '2024-03-05' GROUP BY 1
"""
