"""Table integrity as queries: column rules, key violations, orphans and id assignment."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon import workspace


@dataclass(frozen=True)
class ColumnRule:
    column: str
    not_null: bool = True
    max_length: int | None = None
    parses: Callable[[Column], Column] | None = None  # gives null when a non-null value does not parse


def rule_violations(df: DataFrame, key: str, rules: Sequence[ColumnRule]) -> DataFrame:
    """(key, column_name, violation) for every rule a row breaks: 'null', 'too_long' or
    'invalid'. One pass over the rows; lengths count Unicode characters."""
    checks = []
    for r in rules:
        c = F.col(r.column)
        kind = F.when(c.isNull(), F.lit("null") if r.not_null else F.lit(None))
        if r.max_length is not None:
            kind = kind.when(F.length(c) > r.max_length, F.lit("too_long"))
        if r.parses is not None:
            kind = kind.when(r.parses(c).isNull(), F.lit("invalid"))
        checks.append(F.struct(F.lit(r.column).alias("column_name"), kind.alias("violation")))
    broken = F.filter(F.array(*checks), lambda x: x["violation"].isNotNull())
    return df.select(key, F.inline(broken))


def rows_passing(df: DataFrame, rules: Sequence[ColumnRule]) -> Column:
    """Predicate that is true for rows that break no rule."""
    ok = F.lit(True)
    for r in rules:
        c = F.col(r.column)
        if r.not_null:
            ok = ok & c.isNotNull()
        if r.max_length is not None:
            ok = ok & F.coalesce(F.length(c) <= r.max_length, F.lit(True))
        if r.parses is not None:
            ok = ok & (c.isNull() | r.parses(c).isNotNull())
    return ok


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null (one group) or carried by more than one row, with row counts."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(cond | (F.col("rows") > 1))


def orphans(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    cond = None
    for c, p in on.items():
        e = child[c] == parent[p]
        cond = e if cond is None else cond & e
    refs = child
    for c in on:
        refs = refs.filter(F.col(c).isNotNull())
    return refs.join(parent, cond, "left_anti")


def with_known_references(batch: DataFrame, key: str, reference: str, known: DataFrame) -> DataFrame:
    """The largest part of ``batch`` in which every ``reference`` that is not null names a row of
    ``known`` (one column) or of the part itself, whatever the order of rows.

    Only rows that refer to other new rows are looked at again: a row that is left out takes those with
    it that nothing else upholds. There is a round for each link of the longest such chain."""
    known = known.toDF(reference)
    settled = batch.where(F.col(reference).isNull()).unionByName(batch.join(known, reference, "left_semi")).checkpoint()
    waiting = batch.where(F.col(reference).isNotNull()).join(known, reference, "left_anti").checkpoint()
    before, left = None, waiting.count()
    while left != before:
        present = settled.unionByName(waiting).select(F.col(key).alias(reference))
        waiting = waiting.join(present, reference, "left_semi").checkpoint()
        before, left = left, waiting.count()
    return settled.unionByName(waiting).select(*batch.columns)


def assign_ids(
    spark: SparkSession,
    df: DataFrame,
    id_col: str,
    order: Sequence[str],
    start_after: Column,
) -> DataFrame:
    """Keep supplied ids and number the rows without one ``start_after + 1, + 2, ...`` in
    ``order``.

    Numbering is dense without a single-task window: the rows to number are range-partitioned
    on ``order`` and staged, rows are numbered inside each range, and each range is offset by
    the counts of the ranges before it (a table of one row per range).
    """
    missing = df.filter(F.col(id_col).isNull())
    kept = df.filter(F.col(id_col).isNotNull())
    path = workspace.new_folder(spark, "id-ranges")
    (
        missing.repartitionByRange(*order)
        .withColumn("__range", F.spark_partition_id())
        .write.mode("overwrite")
        .parquet(path)
    )
    staged = spark.read.parquet(path)
    counts = staged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__range",
        (F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    ).fillna(0, ["__before"])
    numbered = (
        staged.join(F.broadcast(offsets), "__range")
        .withColumn("__rn", F.row_number().over(Window.partitionBy("__range").orderBy(*order)))
        .withColumn(id_col, (start_after + F.col("__before") + F.col("__rn")).cast("bigint"))
        .drop("__range", "__before", "__rn")
    )
    return kept.unionByName(numbered.select(*kept.columns))
