"""Latest version per key in an append-only table, and merging a change batch into a base table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per key: ``cols`` of the row that is greatest under ``order``.

    ``max_by`` over a struct ordering is a partial aggregate, so each task sends one candidate
    per key to the shuffle; a key holding a large share of the rows costs no more than others.
    """
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("__w")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in cols])


def upsert(base: DataFrame, winners: DataFrame, key: str, cols: Sequence[str], marker: str) -> DataFrame:
    """Base rows replaced by the winning change of their key; keys only in the changes added.

    ``marker`` is a never-null column of ``winners`` that tells a matched change from none, so
    a change's nulls replace base values too. One full outer join on the unique key.
    """
    b = base.select(key, *[F.col(c).alias(f"__b_{c}") for c in cols])
    w = winners.select(key, F.col(marker).alias("__m"), *[F.col(c).alias(f"__w_{c}") for c in cols])
    j = b.join(w, key, "full")
    has = F.col("__m").isNotNull()
    return j.select(key, *[F.when(has, F.col(f"__w_{c}")).otherwise(F.col(f"__b_{c}")).alias(c) for c in cols])
