"""Airline on-time reports and layouts: carrier statistics, routes, monthly pivots, narrow clock
times, a delay regression, and exports to JSON, Avro, gzip CSV and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillon import tables, workspace
from quillon.functions.clock import clock_delay
from quillon.operators.reshape import partition_profile, pivot_counts, to_narrow, top_k, union_conformed
from quillon.sources import catalog, files
from quillon.sources.csv import write_csv

# The declared 15-column on-time schema, as a struct and as the equivalent DDL string.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("FL_DATE", T.DateType()),
        T.StructField("OP_CARRIER", T.StringType()),
        T.StructField("OP_CARRIER_FL_NUM", T.IntegerType()),
        T.StructField("ORIGIN", T.StringType()),
        T.StructField("ORIGIN_CITY_NAME", T.StringType()),
        T.StructField("DEST", T.StringType()),
        T.StructField("DEST_CITY_NAME", T.StringType()),
        T.StructField("CRS_DEP_TIME", T.IntegerType()),
        T.StructField("DEP_TIME", T.IntegerType()),
        T.StructField("WHEELS_ON", T.IntegerType()),
        T.StructField("TAXI_IN", T.IntegerType()),
        T.StructField("CRS_ARR_TIME", T.IntegerType()),
        T.StructField("ARR_TIME", T.IntegerType()),
        T.StructField("CANCELLED", T.IntegerType()),
        T.StructField("DISTANCE", T.IntegerType()),
    ]
)
FLIGHT_SCHEMA_DDL = (
    "FL_DATE DATE, OP_CARRIER STRING, OP_CARRIER_FL_NUM INT, ORIGIN STRING, ORIGIN_CITY_NAME STRING, "
    "DEST STRING, DEST_CITY_NAME STRING, CRS_DEP_TIME INT, DEP_TIME INT, WHEELS_ON INT, TAXI_IN INT, "
    "CRS_ARR_TIME INT, ARR_TIME INT, CANCELLED INT, DISTANCE INT"
)
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
CLOCK_COLUMNS = ["CRS_DEP_TIME", "DEP_TIME", "WHEELS_ON", "CRS_ARR_TIME", "ARR_TIME", "TAXI_IN"]

_DELAY_SQL = "(((({a} // 100) * 60 + {a} % 100) - (({s} // 100) * 60 + {s} % 100) + 720) % 1440 + 1440) % 1440 - 720"
DEP_DELAY_SQL = _DELAY_SQL.format(a="DEP_TIME", s="CRS_DEP_TIME")
ARR_DELAY_SQL = _DELAY_SQL.format(a="ARR_TIME", s="CRS_ARR_TIME")

CARRIER_STATS_SQL = f"""
SELECT OP_CARRIER, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       avg({DEP_DELAY_SQL}) AS avg_dep_delay,
       min(DISTANCE) AS min_distance, max(DISTANCE) AS max_distance,
       CAST(sum(DISTANCE) AS BIGINT) AS total_distance
FROM flights GROUP BY OP_CARRIER
"""

DISTINCT_ROUTES_SQL = "SELECT DISTINCT ORIGIN, DEST FROM flights"

BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ORIGIN, DEST) AS INT) AS rank,
       ORIGIN, DEST, count(*) AS flights
FROM flights GROUP BY ORIGIN, DEST
ORDER BY rank LIMIT 10
"""

MONTHLY_ORIGIN_COUNTS_SQL = "SELECT ORIGIN, " + ", ".join(
    f"CAST(NULLIF(count(*) FILTER (WHERE month(FL_DATE) = {m}), 0) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
) + " FROM flights GROUP BY ORIGIN"

NARROW_CLOCK_TIMES_SQL = " UNION ALL ".join(
    f"SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, '{c}' AS time_kind, {c} AS hhmm FROM flights"
    for c in CLOCK_COLUMNS
)

ARRIVAL_DELAY_FIT_SQL = f"""
WITH d AS (
  SELECT CAST({DEP_DELAY_SQL} AS DOUBLE) AS x, CAST({ARR_DELAY_SQL} AS DOUBLE) AS y
  FROM flights
  WHERE CANCELLED = 0 AND DEP_TIME IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
    AND ARR_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL
), f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n FROM d)
SELECT f.slope, f.intercept, sqrt(avg(power(d.y - (f.intercept + f.slope * d.x), 2))) AS rmse, f.n
FROM d, f GROUP BY f.slope, f.intercept, f.n
"""

ALL_FLIGHT_ROWS_SQL = "SELECT " + ", ".join(FLIGHT_COLUMNS) + " FROM flights"

FLIGHTS_WITHOUT_SECOND_HALF_TAXI_SQL = "SELECT " + ", ".join(
    "CASE WHEN month(FL_DATE) >= 7 THEN NULL ELSE TAXI_IN END AS TAXI_IN" if c == "TAXI_IN" else c
    for c in FLIGHT_COLUMNS
) + " FROM flights"


def load_flights(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "flights")


def dep_delay() -> F.Column:
    return clock_delay(F.col("DEP_TIME"), F.col("CRS_DEP_TIME"))


def arr_delay() -> F.Column:
    return clock_delay(F.col("ARR_TIME"), F.col("CRS_ARR_TIME"))


def carrier_stats(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, cancellations, mean departure delay, distance range and total."""
    return flights.groupBy("OP_CARRIER").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
        F.avg(dep_delay()).alias("avg_dep_delay"),
        F.min("DISTANCE").alias("min_distance"),
        F.max("DISTANCE").alias("max_distance"),
        F.sum(F.col("DISTANCE").cast("bigint")).alias("total_distance"),
    )


def flight_carrier_stats(spark: SparkSession, root: str) -> DataFrame:
    return carrier_stats(load_flights(spark, root))


def flight_routes_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (ORIGIN, DEST) pairs; only the two columns are read from the files."""
    return load_flights(spark, root).select("ORIGIN", "DEST").distinct()


def busiest_routes_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most flights, ties by ORIGIN then DEST."""
    counts = load_flights(spark, root).groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("flights"))
    return top_k(counts, [F.col("flights").desc(), F.col("ORIGIN"), F.col("DEST")], k)


def flights_monthly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Flights per ORIGIN with one column m01..m12 per calendar month."""
    return pivot_counts(
        load_flights(spark, root), ["ORIGIN"], F.month("FL_DATE"), list(range(1, 13)), [f"m{m:02d}" for m in range(1, 13)]
    )


def flight_times_narrow(spark: SparkSession, root: str) -> DataFrame:
    """The six clock-time columns as one row per time kind."""
    ids = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST"]
    return to_narrow(load_flights(spark, root).select(*ids, *CLOCK_COLUMNS), ids, CLOCK_COLUMNS, "time_kind", "hhmm")


def delay_fit(flights: DataFrame) -> DataFrame:
    """Least-squares line of arrival delay on departure delay, with its RMSE and row count.

    One aggregation pass: slope and intercept from Spark's regression aggregates, and the
    residual sum of squares from the same centred sums (SSE = Syy - slope * Sxy), so the rows
    are read once and no fitted model or second scan is needed.
    """
    used = flights.filter(
        (F.col("CANCELLED") == 0)
        & F.col("DEP_TIME").isNotNull() & F.col("CRS_DEP_TIME").isNotNull()
        & F.col("ARR_TIME").isNotNull() & F.col("CRS_ARR_TIME").isNotNull()
    ).select(dep_delay().cast("double").alias("x"), arr_delay().cast("double").alias("y"))
    fit = used.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.count(F.lit(1)).alias("n"),
    )
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return fit.select("slope", "intercept", F.sqrt(sse / F.col("n")).alias("rmse"), "n")


def arrival_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    return delay_fit(load_flights(spark, root))


def flights_partition_profile(spark: SparkSession, root: str, partitions: int = 5) -> DataFrame:
    return partition_profile(load_flights(spark, root), partitions)


# Layouts and exports: each writes into a new folder under the shared work root and returns
# the written data read back.


def export_json_by_carrier_origin(spark: SparkSession, flights: DataFrame, path: str, max_records: int = 10_000) -> DataFrame:
    files.write_partitioned(flights, path, "json", ["OP_CARRIER", "ORIGIN"], max_records_per_file=max_records)
    return files.read_with_schema(spark, path, "json", FLIGHT_SCHEMA)


def flights_json_by_carrier_origin(spark: SparkSession, root: str) -> DataFrame:
    path = workspace.new_folder(spark, "flights-json")
    return export_json_by_carrier_origin(spark, load_flights(spark, root), path)


def flights_avro_export(spark: SparkSession, root: str, partitions: int = 5) -> DataFrame:
    path = workspace.new_folder(spark, "flights-avro")
    files.write_avro(load_flights(spark, root), path, partitions=partitions)
    return files.read_avro(spark, path).select(*FLIGHT_COLUMNS)


def export_gzip_csv(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    write_csv(df, path, compression="gzip", header=True, date_format="yyyy-MM-dd")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def flights_gzip_csv_export(spark: SparkSession, root: str) -> DataFrame:
    path = workspace.new_folder(spark, "flights-csv-gz")
    return export_gzip_csv(spark, load_flights(spark, root), path, FLIGHT_SCHEMA)


def flights_origin_carrier_table(spark: SparkSession, root: str, database: str = "flight_tables") -> DataFrame:
    """Managed table partitioned by ORIGIN then OP_CARRIER in its own database, read back by
    name through SQL."""
    catalog.ensure_database(spark, database)
    full = catalog.save_partitioned_table(load_flights(spark, root), database, "flights_by_origin_carrier", ["ORIGIN", "OP_CARRIER"])
    if "flights_by_origin_carrier" not in catalog.list_tables(spark, database):
        raise RuntimeError("table missing from the catalog listing")
    return spark.sql(f"SELECT {', '.join(FLIGHT_COLUMNS)} FROM {full}")


def flights_bucketed_table(spark: SparkSession, root: str, database: str = "flight_tables") -> DataFrame:
    """Table hashed into 5 buckets on (OP_CARRIER, ORIGIN), sorted by them, read back by name."""
    catalog.ensure_database(spark, database)
    full = catalog.save_bucketed_table(
        load_flights(spark, root), database, "flights_bucketed", 5, ["OP_CARRIER", "ORIGIN"], ["OP_CARRIER", "ORIGIN"]
    )
    return spark.table(full).select(*FLIGHT_COLUMNS)


# Drifted monthly extracts: the second half-year arrives with OP_CARRIER named CARRIER,
# DISTANCE as text and no TAXI_IN column.
DRIFT_RENAMES = {"CARRIER": "OP_CARRIER"}


def merge_drifted_extracts(extracts: list[DataFrame]) -> DataFrame:
    """Conform extracts of drifting layouts to the declared schema and union them by name."""
    return union_conformed(extracts, FLIGHT_SCHEMA, DRIFT_RENAMES)
