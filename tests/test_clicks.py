import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quillon.plans import clicks
from quillon.streaming import clicks as ops
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "name,sql",
    [
        ("click_epoch_times", clicks.EPOCH_TIMES_SQL),
        ("click_stream_dedup", clicks.FIRST_DELIVERIES_SQL),
        ("click_payload_dedup", clicks.RECORD_EARLIEST_ARRIVAL_SQL),
        ("click_hourly_counts", clicks.HOURLY_TYPE_COUNTS_SQL),
        ("click_low_rate_alerts", clicks.SLIDING_HOUR_RATE_SQL),
        ("click_ordered_hour", clicks.ORDERED_HOUR_SQL),
        ("click_late_window_counts", clicks.LATE_HOUR_COUNTS_SQL),
        ("click_type_pivot", clicks.DAILY_TYPE_PIVOT_SQL),
        ("click_sessions", clicks.SESSIONS_SQL),
        ("basket_abandonment", clicks.ABANDONED_BASKETS_SQL),
        ("click_repeat_flags", clicks.REPEAT_FLAGS_SQL),
        ("click_payload_fields", clicks.PAYLOAD_FIELDS_SQL),
        ("click_payload_schema", clicks.PAYLOAD_SCHEMA_SQL),
        ("purchase_lines", clicks.PURCHASE_LINES_SQL),
        ("purchase_tables_load", clicks.CUSTOMERS_OF_PURCHASES_SQL),
        ("purchases_by_city", clicks.PURCHASES_IN_CITY_SQL),
        ("click_ingest", clicks.INGESTED_ROWS_SQL),
        ("click_day_reload", clicks.ROWS_PER_DAY_SQL),
        ("click_days_range", clicks.ROWS_PER_DAY_3_TO_5_MARCH_SQL),
    ],
)
def test_click_reports_match_sql(spark, sf001, name, sql):
    assert_same(getattr(clicks, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("click_sessions", clicks.SESSIONS_SQL),
        ("click_ingest", clicks.INGESTED_ROWS_SQL),
        ("purchase_tables_load", clicks.CUSTOMERS_OF_PURCHASES_SQL),
        ("click_stream_dedup", clicks.FIRST_DELIVERIES_SQL),
        ("click_late_window_counts", clicks.LATE_HOUR_COUNTS_SQL),
    ],
)
def test_click_reports_on_odd_rows(spark, data_root, name, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "click_stream.parquet")):
        pytest.skip("no odd tables")
    assert_same(getattr(clicks, name)(spark, odd), duck(odd), sql)


def test_which_texts_are_json(spark):
    good = ["{}", "[]", '"a"', "1", "-1.5e3", "null", " true ", '{"a":1,"a":2}', '[[{"b":[1,{}]}]]', '{"é":"\\u00e9"}']
    bad = [None, "", " ", "{", '{"a":1', "{'a':1}", "NaN", "[1,]", "1 2", "1,2", "1] [2", '1} {"a":2', '{"a":1} x', "a", '1,"b":2', "[1}", "01"]
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "t string, want boolean")
    assert df.where(ops.is_json(F.col("t")) != F.col("want")).collect() == []
