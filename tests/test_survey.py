import datetime as dt

from pyspark.sql import functions as F

from quillon import tables
from quillon.functions.text import gender_label, python_gender_label
from quillon.plans import survey as plans
from tests.oracle import assert_same, duck

LABEL_CASES = [
    ("F", "Female"), ("Female", "Female"), ("woman", "Female"), (" Female", "Female"),
    ("M", "Male"), ("Male", "Male"), ("man", "Male"), ("msle", "Male"), ("human", "Male"),
    ("", "Unknown"), ("other", "Unknown"), ("F ", "Unknown"), (None, "Unknown"),
    ("Cis Female", "Female"), ("MALE", "Male"), ("f\nm", "Female"),
]


def test_gender_rules_native_and_python_agree(spark):
    df = spark.createDataFrame([(g,) for g, _ in LABEL_CASES], "Gender string")
    got = df.select("Gender", gender_label(F.col("Gender")).alias("l")).collect()
    for (g, want), row in zip(LABEL_CASES, got):
        assert row.l == want, (g, row.l)
        assert python_gender_label(g) == want, g


def test_gender_labels_match_sql(spark, sf001):
    assert_same(plans.gender_labels(spark, sf001), duck(sf001), plans.GENDER_LABELS_SQL,
                ["Timestamp", "Gender", "gender_label"])


def test_gender_udf_equals_native(spark, sf001):
    a = plans.gender_labels(spark, sf001)
    b = plans.gender_labels_udf(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gender_sql_function(spark, sf001):
    assert_same(plans.gender_labels_sql_function(spark, sf001), duck(sf001),
                plans.RESPONDENTS_UNDER_40_BY_GENDER_LABEL_SQL, ["gender_label", "count"])


def test_registered_function_is_listed(spark):
    name = plans.register_gender_function(spark, "gender_label_listed")
    assert plans.registered_functions(spark, "gender_label_list*") == [name]
    assert spark.sql(f"SELECT {name}('F') AS g").first().g == "Female"
