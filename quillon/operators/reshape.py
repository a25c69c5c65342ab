"""Reshaping: top-k with ranks, partition profiles, wide-to-narrow, pivots and schema conforming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k in ``rank_col``.

    The sort and limit plan as a TakeOrderedAndProject: each task keeps its own best ``k`` and
    only those reach the final merge, so no full sort or single-task shuffle of the input.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def partition_profile(df: DataFrame, partitions: int) -> DataFrame:
    """Redistribute rows round-robin into ``partitions`` tasks and count the rows in each.
    Empty partitions give no row."""
    return (
        df.repartition(partitions)
        .select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def to_narrow(df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """One row per input row and value column; nulls are kept."""
    return df.unpivot(list(ids), list(values), name_col, value_col)


def pivot_counts(df: DataFrame, keys: Sequence[str], pivot: Column, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Row counts per key with one column per pivot value (null where there are none).

    Listing the values avoids the extra job that discovers them and fixes the output schema.
    """
    staged = df.withColumn("__pivot", pivot)
    counted = staged.groupBy(*keys).pivot("__pivot", list(values)).agg(F.count(F.lit(1)))
    renamed = counted
    for v, n in zip(values, names):
        renamed = renamed.withColumnRenamed(str(v), n)
    return renamed.select(*keys, *names)


def conform(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Bring one extract to ``schema``: rename drifted columns, cast, and fill absent columns
    with nulls, in the declared order. Casts that fail give null rather than an error."""
    renames = dict(renames or {})
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name in present:
            src = F.col(f"`{present[f.name]}`")
            cols.append(src.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_conformed(frames: Sequence[DataFrame], schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Conform every extract to ``schema`` and union them by column name."""
    out = None
    for df in frames:
        c = conform(df, schema, renames)
        out = c if out is None else out.unionByName(c)
    return out
