"""Schemas found in JSON texts made up for the test."""

import pytest

from quillon.operators import json_fields


def _found(spark, texts, parts=3):
    df = spark.createDataFrame([(t,) for t in texts], "payload string").repartition(parts)
    return {path: (kind, n) for path, kind, n in json_fields.json_fields(df, "payload").collect()}


def test_nested_and_mixed_fields(spark):
    texts = [
        '{"a": 1, "b": {"c": [1, 2.0], "d": null}, "rows": [[{"x": 1}, {"x": 2}], [], [{"y": "t"}]]}',
        '{"a": 9223372036854775807, "b": {"c": [], "d": false}, "mix": {"in": 1, "deep": {"er": 2}}, "none": null}',
        '{"a": -5, "mix": [1, {"in": "x"}], "A": "t", "big": 9223372036854775808, "exp": 1e3, "rows": [3]}',
        '{"twice": null, "twice": 1}', '{"twice": 2, "twice": 3}',
        "[1, 2]", "7", '"text"', "null", '{"a": "cut', "{'a': 'quotes'}", '{"a": NaN}', "", None,
    ]
    assert _found(spark, texts) == {
        "a": ("BIGINT", 3), "A": ("STRING", 1), "b": ("STRUCT", 2), "b.c": ("ARRAY", 2), "b.c[]": ("DOUBLE", 1), "b.d": ("BOOLEAN", 1),
        "rows": ("ARRAY", 2), "rows[]": ("STRING", 2), "mix": ("STRING", 2), "big": ("DOUBLE", 1), "exp": ("DOUBLE", 1), "twice": ("BIGINT", 2),
    }


def test_lists_of_lists_and_very_long_or_deep_texts(spark):
    long = '{"rows": [[' + ",".join('{"x": "%d"}' % i for i in range(50_000)) + "]]}"
    deep = '{"a": ' * 200 + "1" + "}" * 200
    too_deep = "[" * 1_000_000 + "]" * 1_000_000
    got = _found(spark, [long, deep, too_deep, '{"n": ' + "9" * 10_000 + "}"])
    assert got["rows[][]"] == ("STRUCT", 1) and got["rows[][].x"] == ("STRING", 1) and got["n"] == ("DOUBLE", 1)
    assert got[".".join("a" * 200)] == ("BIGINT", 1) and got[".".join("a" * 199)] == ("STRUCT", 1)
    assert _found(spark, []) == {}


def test_more_fields_than_a_task_holds(spark, monkeypatch):
    texts = ['{"id%d": 1, "all": %s}' % (i % 40, "1.5" if i == 77 else "1") for i in range(200)]
    whole = _found(spark, texts)
    assert whole == {"all": ("DOUBLE", 200)} | {f"id{i}": ("BIGINT", 5) for i in range(40)}
    monkeypatch.setattr(json_fields, "HELD_FIELDS", 7)
    assert _found(spark, texts) == whole


@pytest.mark.parametrize("text,fields", [("{}", {}), ('{"": 1}', {("",): json_fields.WHOLE}), ('{"": {"": 1}}', {("",): json_fields.STRUCT, ("", "."): json_fields.WHOLE})])
def test_empty_names(text, fields):
    assert json_fields.fields_of(text) == fields
