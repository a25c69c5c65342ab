"""File layouts in which filters on several columns skip most files.

Sorting by one column helps filters on that column alone. Here rows follow a curve through all
columns at once (Z-order): each file holds a narrow range of every column, so the smallest and largest
values in its footer rule it out for most filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = 6) -> Column:
    """The place of a row on the curve through numeric ``columns``. Each column is cut into up to
    ``2 ** bits`` ranges with about as many rows each; nulls come first."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(c, shares, 100 * 2**bits).alias(c) for c in columns]).first()
    place = F.lit(0).cast("long")
    for i, name in enumerate(columns):
        steps = F.array(*[F.lit(cut) for cut in sorted(set(cuts[name] or []))])
        rank = F.coalesce(F.size(F.filter(steps, lambda cut: cut <= F.col(name))), F.lit(0)).cast("long")
        rank = F.when(F.col(name).isNull(), 0).otherwise(rank)
        for bit in range(bits):
            at = bit * len(columns) + i
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), at)
    return place


def write_along_curve(df: DataFrame, path: str, columns: Sequence[str], files: int, bits: int = 6) -> None:
    """Write ``df`` to the new folder ``path`` in about ``files`` files along the curve."""
    placed = df.withColumn("__place", curve_position(df, columns, bits))
    placed.repartitionByRange(files, "__place").sortWithinPartitions("__place").drop("__place").write.parquet(path)
