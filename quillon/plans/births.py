"""Birth-record cleaning: whole-number parts, two-digit years expanded, a date of birth built,
repeats removed, newest first.

The column form uses 20 as the century pivot; the SQL form states the same rule as a CASE
expression with pivot 21, so a year written 20 means 1920 in one and 2020 in the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables
from quillon.functions.dates import date_from_parts, expand_year, whole_number
from quillon.operators.integrity import assign_ids


def output_order() -> list:
    """Output order, which the ids also follow: newest date of birth first, then name."""
    return [F.col("dob").desc_nulls_last(), F.col("name").asc()]


def _numbered(kept: DataFrame) -> DataFrame:
    """Ids 1, 2, ... in output order, numbered per key range (no single-task window)."""
    blank = kept.select("name", F.lit(None).cast("bigint").alias("id"), "dob")
    return assign_ids(kept.sparkSession, blank, "id", output_order(), F.lit(0)).orderBy(*output_order())


def clean_birth_records(records: DataFrame, pivot: int = 20) -> DataFrame:
    """name, id, dob: one row per distinct (name, dob), ordered by dob descending, nulls last,
    then by name. The ids are assigned after the repeats are removed: 1, 2, ... in that order."""
    parts = records.select(
        "name",
        whole_number(F.col("day")).alias("day"),
        whole_number(F.col("month")).alias("month"),
        expand_year(whole_number(F.col("year")), pivot).alias("year"),
    )
    with_dob = parts.select("name", date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("dob"))
    return _numbered(with_dob.dropDuplicates(["name", "dob"]))


def clean_birth_records_sql(spark: SparkSession, records: DataFrame, pivot: int = 21) -> DataFrame:
    """The same cleaning written as SQL text, the century rule as a CASE expression; ids are
    numbered as in ``clean_birth_records``."""
    view = f"birth_records_{uuid.uuid4().hex[:8]}"
    records.createOrReplaceTempView(view)
    return spark.sql(
        f"""
        WITH parts AS (
          SELECT name, try_cast(day AS INT) AS d, try_cast(month AS INT) AS m,
                 CASE WHEN try_cast(year AS INT) < {int(pivot)} THEN try_cast(year AS INT) + 2000
                      WHEN try_cast(year AS INT) < 100 THEN try_cast(year AS INT) + 1900
                      ELSE try_cast(year AS INT) END AS y
          FROM {view}
        ), dated AS (
          SELECT name,
                 CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12
                           AND d BETWEEN 1 AND day(last_day(make_date(y, m, 1)))
                      THEN make_date(y, m, d) END AS dob
          FROM parts
        )
        SELECT DISTINCT name, dob FROM dated
        """
    ).transform(_numbered)


def birth_records_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_birth_records(tables.load(spark, root, "birth_records"))


def birth_years_sql_pivot(spark: SparkSession, root: str) -> DataFrame:
    return clean_birth_records_sql(spark, tables.load(spark, root, "birth_records"), pivot=21)


def _oracle(pivot: int) -> str:
    return f"""
WITH p AS (
  SELECT name, try_cast(day AS INTEGER) AS d, try_cast(month AS INTEGER) AS m, try_cast(year AS INTEGER) AS y0
  FROM birth_records
), q AS (
  SELECT name, d, m, CASE WHEN y0 < {pivot} THEN y0 + 2000 WHEN y0 < 100 THEN y0 + 1900 ELSE y0 END AS y FROM p
), kept AS (
  SELECT DISTINCT name, CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12
         AND d BETWEEN 1 AND day(last_day(make_date(y, m, 1))) THEN make_date(y, m, d) END AS dob
  FROM q
)
SELECT name, row_number() OVER (ORDER BY dob DESC NULLS LAST, name) AS id, dob FROM kept
"""


# The cleaned records with their ids (1, 2, ... by newest date of birth, then name).
CLEAN_BIRTH_RECORDS_SQL = _oracle(20)
CLEAN_BIRTH_RECORDS_PIVOT21_SQL = _oracle(21)
