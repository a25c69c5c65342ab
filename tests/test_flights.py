import csv
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillon import tables, workspace
from quillon.functions.clock import clock_delay
from quillon.plans import flights as fl
from quillon.sources import catalog
from tests.oracle import assert_same, duck


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "name,sql",
    [
        ("flight_carrier_stats", fl.CARRIER_STATS_SQL),
        ("flight_routes_distinct", fl.DISTINCT_ROUTES_SQL),
        ("busiest_routes_top10", fl.BUSIEST_ROUTES_SQL),
        ("flights_monthly_pivot", fl.MONTHLY_ORIGIN_COUNTS_SQL),
        ("flight_times_narrow", fl.NARROW_CLOCK_TIMES_SQL),
        ("arrival_delay_regression", fl.ARRIVAL_DELAY_FIT_SQL),
    ],
)
def test_flight_reports_match_sql(spark, sf001, name, sql):
    assert_same(getattr(fl, name)(spark, sf001), duck(sf001), sql)


def test_clock_delay_wraps_midnight(spark):
    df = spark.createDataFrame([(5, 2355, 10), (2355, 5, -10), (1200, 1200, 0), (None, 1200, None), (1, 1201, -720), (1, 1301, 660)], "a int, s int, want int")
    for r in df.select(clock_delay(F.col("a"), F.col("s")).alias("d"), "want").collect():
        assert r.d == r.want


def test_partition_profile(spark, sf001):
    prof = fl.flights_partition_profile(spark, sf001).collect()
    assert len(prof) <= 5 and {r.partition_id for r in prof} <= set(range(5))
    assert sum(r.rows for r in prof) == tables.load(spark, sf001, "flights").count()


def test_json_export_layout(spark, sf001):
    flights = tables.load(spark, sf001, "flights")
    path = workspace.new_folder(spark, "t-json")
    back = fl.export_json_by_carrier_origin(spark, flights, path, max_records=50)
    same_multiset(back, flights)
    parts = glob.glob(os.path.join(path, "OP_CARRIER=*", "ORIGIN=*", "*.json"))
    assert parts
    for p in parts:
        with open(p) as fh:
            assert sum(1 for _ in fh) <= 50


def test_avro_gzip_round_trips(spark, sf001):
    flights = tables.load(spark, sf001, "flights")
    same_multiset(fl.flights_avro_export(spark, sf001), flights)
    same_multiset(fl.flights_gzip_csv_export(spark, sf001), flights)


def test_catalog_tables(spark, sf001):
    flights = tables.load(spark, sf001, "flights")
    same_multiset(fl.flights_origin_carrier_table(spark, sf001), flights)
    assert "flights_by_origin_carrier" in catalog.list_tables(spark, "flight_tables")
    same_multiset(fl.flights_bucketed_table(spark, sf001), flights)
    spec = catalog.table_bucket_spec(spark, "flight_tables.flights_bucketed")
    assert spec["buckets"] == 5
    assert "OP_CARRIER" in spec["bucket_columns"] and "ORIGIN" in spec["bucket_columns"]
    # one bucket per (carrier, origin): every pair sits in exactly one file
    per_file = (
        spark.table("flight_tables.flights_bucketed")
        .select("OP_CARRIER", "ORIGIN", F.input_file_name().alias("f"))
        .distinct()
        .groupBy("OP_CARRIER", "ORIGIN")
        .agg(F.countDistinct("f").alias("files"))
    )
    assert per_file.filter("files > 1").count() == 0


def test_schema_drift_union(spark, sf001):
    flights = tables.load(spark, sf001, "flights")
    h1 = flights.filter(F.month("FL_DATE") <= 6)
    h2 = flights.filter(F.month("FL_DATE") >= 7).withColumnRenamed("OP_CARRIER", "CARRIER").withColumn(
        "DISTANCE", F.col("DISTANCE").cast("string")).drop("TAXI_IN")
    got = fl.merge_drifted_extracts([h1, h2])
    assert got.columns == fl.FLIGHT_COLUMNS
    want = flights.withColumn("TAXI_IN", F.when(F.month("FL_DATE") >= 7, F.lit(None).cast("int")).otherwise(F.col("TAXI_IN")))
    same_multiset(got, want)


# Brute-force model of the malformed-line rule, for comparison with Spark's parser.
INT_FIELDS = [i for i, f in enumerate(fl.FLIGHT_SCHEMA.fields) if isinstance(f.dataType, T.IntegerType)]


def brute_parse(line):
    fields = next(csv.reader(io.StringIO(line)))
    if len(fields) != 15:
        return None
    out = []
    for i, v in enumerate(fields):
        if v == "":
            out.append(None)
        elif i == 0:
            parts = v.split("/")
            if len(parts) != 3 or not all(p.isdigit() for p in parts) or len(parts[2]) != 4 or not (1 <= len(parts[0]) <= 2) or not (1 <= len(parts[1]) <= 2):
                return None
            try:
                out.append(dt.date(int(parts[2]), int(parts[0]), int(parts[1])))
            except ValueError:
                return None
        elif i in INT_FIELDS:
            try:
                s = v
                if not (s.lstrip("-").isdigit()):
                    return None
                out.append(int(s))
            except ValueError:
                return None
        else:
            out.append(v)
    return tuple(out)


def write_lines_as_files(spark, lines_df, path):
    for (name,), in [[(r.file_name,)] for r in lines_df.select("file_name").distinct().collect()]:
        rows = sorted((r.line_no, r.value) for r in lines_df.filter(F.col("file_name") == name).collect())
        target = os.path.join(path, name.replace("/", "_"))
        os.makedirs(path, exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(v for _, v in rows) + "\n")
    return path
