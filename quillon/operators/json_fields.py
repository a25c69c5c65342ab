"""The schema of JSON texts, found from all of them rather than declared or sampled.

Each task walks its texts once and keeps one line for each field: which kinds of values it has, and in
how many texts. These lines add up, so only they are shuffled, and the result does not depend on how
the texts are divided.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRUCT, ARRAY, BOOLEAN, TEXT, WHOLE, NUMBER = (1 << i for i in range(6))
_TYPES = {STRUCT: "STRUCT", ARRAY: "ARRAY", BOOLEAN: "BOOLEAN", TEXT: "STRING", WHOLE: "BIGINT", NUMBER: "DOUBLE", WHOLE | NUMBER: "DOUBLE"}
#: Fields that a task holds before it passes them on; texts may use any keys, such as ids.
HELD_FIELDS = 100_000


class Fields(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


def _whole(digits: str) -> int | float:
    number = int(digits) if len(digits) <= 20 else 1 << 63
    return number if -(1 << 63) <= number < 1 << 63 else 0.5


def _no_number(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _kind(value: object) -> int:
    for kind, types in ((STRUCT, Fields), (ARRAY, list), (TEXT, str), (BOOLEAN, bool), (WHOLE, int)):
        if isinstance(value, types):
            return kind
    return NUMBER


def fields_of(text: str) -> dict[tuple[str, ...], int]:
    """The kinds of values at each field of one JSON object, as one number with a bit for each. A field
    is the tuple of its path and those of all that it lies in, from the outside in. Empty if ``text``
    is no JSON object, or nested deeper than Python's parser reads."""
    try:
        top = json.loads(text, object_pairs_hook=Fields, parse_int=_whole, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, ...], int] = {}
    left = [((), top)] if isinstance(top, Fields) else []
    while left:
        field, value = left.pop()
        path = field[-1] if field else ""
        if isinstance(value, Fields):
            inner = [((*field, f"{path}.{name}" if field else name), v) for name, v in value]
        else:
            inner = [((*field, f"{path}[]"), v) for v in value]
        for place, v in inner:
            if v is not None:
                found[place] = found.get(place, 0) | _kind(v)
                if isinstance(v, list):
                    left.append((place, v))
    return found


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, ...], list[int]] = {}

    def rows() -> pa.RecordBatch:
        columns = ([list(f) for f in held], [k for k, _ in held.values()], [n for _, n in held.values()])
        types = (pa.list_(pa.string()), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["field", "kinds", "texts"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            for field, kinds in fields_of(text).items():
                line = held.setdefault(field, [0, 0])
                line[0] |= kinds
                line[1] += 1
            if len(held) > HELD_FIELDS:
                yield rows()
                held.clear()
    yield rows()


def json_fields(df: DataFrame, text: str) -> DataFrame:
    """(path, type, texts): each field with a value other than null in any JSON object of column
    ``text``, the type of its values, and the number of objects that have one. Nulls and texts that are
    not a JSON object count as having no field.

    Paths join names by dots; the elements of a list have its path followed by ``[]``. Types are
    STRUCT, ARRAY, BOOLEAN, STRING, BIGINT if all numbers are whole and fit in 64 bits, else DOUBLE.
    A field with values of different kinds is STRING, and nothing inside it is listed. Names that hold
    dots themselves are not told apart from nested ones.
    """
    found = df.where(F.col(text).isNotNull()).select(text).mapInArrow(_summed, "field array<string>, kinds int, texts long")
    fields = found.groupBy("field").agg(F.bit_or("kinds").alias("kinds"), F.sum("texts").alias("texts"))
    fields = fields.withColumn("path", F.element_at("field", -1))
    pure = F.col("kinds").isin(list(_TYPES))
    mixed = fields.groupBy("path").agg(F.bit_or("kinds").alias("kinds")).where(~pure).select("path")
    around = fields.select("field", F.explode(F.slice("field", 1, F.size("field") - 1)).alias("path"))
    hidden = around.join(mixed, "path", "left_semi").select("field").distinct()
    kept = fields.join(hidden, "field", "left_anti").groupBy("path").agg(F.bit_or("kinds").alias("kinds"), F.sum("texts").alias("texts"))
    named = reduce(lambda c, kind: c.when(F.col("kinds") == kind, _TYPES[kind]), _TYPES, F)
    return kept.select("path", named.otherwise("STRING").alias("type"), "texts")
