"""Workplace-survey reports: respondents under 40 per country and standard gender labels."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables
from quillon.functions.text import gender_label, python_gender_label
from quillon.sources.csv import read_csv_inferred

RESPONDENTS_UNDER_40_BY_COUNTRY_SQL = """
SELECT Country, count(*) AS count
FROM survey
WHERE Age < 40
GROUP BY Country
"""

GENDER_LABEL_CASE_SQL = """
CASE
  WHEN lower(Gender) = 'f' OR regexp_matches(lower(Gender), '(?s)f.m|w.m') THEN 'Female'
  WHEN lower(Gender) = 'm' OR regexp_matches(lower(Gender), '(?s)ma|m.l') THEN 'Male'
  ELSE 'Unknown'
END"""

GENDER_LABELS_SQL = f"""
SELECT Timestamp, Gender, {GENDER_LABEL_CASE_SQL} AS gender_label
FROM survey
"""

RESPONDENTS_UNDER_40_BY_GENDER_LABEL_SQL = f"""
SELECT {GENDER_LABEL_CASE_SQL} AS gender_label, count(*) AS count
FROM survey
WHERE Age < 40
GROUP BY 1
"""


def count_by_country(survey: DataFrame, max_age: int = 40) -> DataFrame:
    """Respondents younger than ``max_age`` per exact Country text; a null age is not counted.

    A filter, a projection to the one key, and a count: Spark aggregates partially on each
    partition before the shuffle, so the shuffle carries one row per country per task.
    """
    return (
        survey.filter(F.col("Age") < max_age)
        .select("Country")
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def country_counts_from_csv(spark: SparkSession, csv_path: str, sampling_ratio: float | None = None) -> DataFrame:
    """The flagship report over survey answers kept as a header CSV with inferred types."""
    survey = read_csv_inferred(spark, csv_path, sampling_ratio=sampling_ratio)
    return count_by_country(survey)


def gender_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every survey row with its standard gender label, computed with built-in expressions."""
    survey = tables.load(spark, root, "survey")
    return survey.select("Timestamp", "Gender", gender_label(F.col("Gender")).alias("gender_label"))


def gender_labels_udf(spark: SparkSession, root: str) -> DataFrame:
    """The same labels with the rule written once as a Python function and applied as an
    Arrow-batched user function."""
    survey = tables.load(spark, root, "survey")
    label = F.udf(python_gender_label, "string", useArrow=True)
    return survey.select("Timestamp", "Gender", label(F.col("Gender")).alias("gender_label"))


def registered_functions(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the session's user-registered (temporary) functions matching ``pattern``."""
    return sorted(f.name for f in spark.catalog.listFunctions(pattern=pattern) if f.isTemporary)


def register_gender_function(spark: SparkSession, name: str = "gender_label") -> str:
    """Register the gender rule under ``name`` so SQL text can call it; returns the name after
    finding it in the session's function catalog."""
    spark.udf.register(name, F.udf(python_gender_label, "string", useArrow=True))
    if name not in registered_functions(spark, name):
        raise RuntimeError(f"function {name} missing from the catalog listing")
    return name


def gender_labels_sql_function(spark: SparkSession, root: str) -> DataFrame:
    """Respondents under 40 per gender label, through a registered function called from SQL."""
    fn = register_gender_function(spark)
    view = f"survey_{uuid.uuid4().hex[:8]}"
    tables.load(spark, root, "survey").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT {fn}(Gender) AS gender_label, count(*) AS count "
        f"FROM {view} WHERE Age < 40 GROUP BY {fn}(Gender)"
    )
