"""Single bad records, made up for the test, that must not stop or distort a job."""

import datetime as dt

from pyspark.sql import functions as F

from quillon.functions import dates
from quillon.operators import feeds
from quillon.streaming.clicks import is_json


def column(spark, values, expression, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.x for r in rows.select("i", expression(F.col("v")).alias("x")).orderBy("i").collect()]


def test_oversized_epochs_and_line_breaks_give_null(spark):
    assert column(spark, ["99999999999999", "1709251200000000", "0\n", "1709251200"], lambda c: dates.epoch_text_to_timestamp(c).isNull()) == [True, True, True, False]
    assert column(spark, ["17-JUN-16\n", "17-JUN-16"], dates.parse_short_date) == [None, dt.date(2016, 6, 17)]
    assert column(spark, ["05/09/2021", "31/02/2021", None], lambda c: dates.parse_date(c, "dd/MM/yyyy")) == [dt.date(2021, 9, 5), None, None]


def test_only_whole_json_is_json(spark):
    texts = ['{"a":1}', "[1]", '{"a":1} junk', "{'a':1}", '{"a":', "", None, '1,2']
    assert column(spark, texts, lambda c: F.coalesce(is_json(c), F.lit(False))) == [True, True] + [False] * 6


def test_files_that_are_not_utf8(spark):
    content = [b"\xe9\nA\n"]
    assert column(spark, content, feeds.newline_count, "binary") == [2]
    assert column(spark, content, feeds.content_text, "binary") == ["é\nA\n"]
