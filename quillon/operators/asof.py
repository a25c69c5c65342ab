"""As-of join: each row meets the latest earlier row of another table that has its key.

A key may hold a large share of both tables, so its rows are cut into time buckets. A task gets one
bucket of one key from both sides, plus the last row that the bucket before left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillon.functions.dates import MICROS_PER_DAY
from quillon.operators.ordered import time_bucket


def _merged(rows: pa.Table, earlier: pa.Table, at: str, since: str, ties: Sequence[str], added: Sequence[str]) -> pa.Table:
    """``rows`` with the columns ``added`` of the last row of ``earlier`` that is not later."""
    earlier = earlier.sort_by([(c, "ascending") for c in (since, *ties)])
    times = earlier[since].cast(pa.int64()).to_numpy()
    place = np.searchsorted(times, rows[at].cast(pa.int64()).fill_null(-(1 << 63)).to_numpy(), side="right") - 1
    found = earlier.select(added).take(pa.array(place, mask=place < 0))
    for name in added:
        rows = rows.append_column(name, found[name])
    return rows


def latest_before(
    df: DataFrame, other: DataFrame, keys: Sequence[str], at: str, since: str, ties: Sequence[str] = (), bucket_micros: int = 7 * MICROS_PER_DAY
) -> DataFrame:
    """``df`` with the columns of that row of ``other`` which has the same ``keys`` and the largest
    ``since`` that is not after ``at``; nulls if there is none. Among equal times the row with the
    largest ``ties`` counts. Keys that are null are equal. Rows without a time are never found and find
    nothing. Both times are timestamps, and apart from the keys the tables share no column names.

    Choose ``bucket_micros`` so that one key's rows of that time fit in a task."""
    added = [c for c in other.columns if c not in keys]
    rows = df.withColumn("__bucket", time_bucket(F.col(at), bucket_micros))
    others = other.where(F.col(since).isNotNull()).withColumn("__bucket", time_bucket(F.col(since), bucket_micros))
    place = [*keys, "__bucket"]

    # One row for each bucket of each key: the last that came before it.
    last = others.groupBy(*place).agg(F.max_by(F.struct(*added), F.struct(since, *ties)).alias("last"))
    places = last.unionByName(rows.select(*place), allowMissingColumns=True).groupBy(*place).agg(F.first("last", ignorenulls=True).alias("last"))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = places.withColumn("last", F.last("last", ignorenulls=True).over(before)).where("last is not null").select(*place, "last.*")

    schema = StructType(rows.schema.fields + [other.schema[c] for c in added])

    def merged(left: pa.Table, right: pa.Table) -> pa.Table:
        return _merged(left, right, at, since, ties, added)

    both = rows.groupBy(*place).cogroup(others.unionByName(carried).groupBy(*place))
    return both.applyInArrow(merged, schema).drop("__bucket")
