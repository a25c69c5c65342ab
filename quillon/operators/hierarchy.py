"""Self-referencing tables (each row names its parent): parent lookup, depth below the roots,
subtrees under chosen rows, and cascading deletes.

All traversals look up, since a row has one parent but may have any number of children. Each round
doubles the distance that every row has looked, so a chain of a thousand rows takes ten rounds. No
depth limit truncates a result, and loops end because a round that finds nothing is the last: where
something is found further up, the row just below it finds the same a step earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parent(df: DataFrame, id_col: str, parent_col: str, parent_cols: list[str], prefix: str) -> DataFrame:
    """Each row with columns of the row its ``parent_col`` names (null when none matches)."""
    parents = df.select(F.col(id_col).alias("__pid"), *[F.col(c).alias(prefix + c) for c in parent_cols])
    return df.join(parents, df[parent_col] == parents["__pid"], "left").drop("__pid")


def nearest_above(df: DataFrame, id_col: str, parent_col: str, chosen: Column) -> DataFrame:
    """(id, start_id, depth) for each ``chosen`` row, itself at depth 0, and each row with a chosen row
    above it, of which the nearest counts."""
    start = F.when(F.coalesce(chosen, F.lit(False)), F.col(id_col))
    rows = df.select(F.col(id_col).alias("node"), F.col(parent_col).alias("up"), start.alias("start"), F.lit(0).alias("depth")).checkpoint()
    # ``up`` is the row ``distance`` above, for rows that have found nothing up to there.
    distance, going = 1, True
    while going:
        above = rows.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("start").alias("found"), F.col("depth").alias("further"))
        looked = rows.where("start is null").join(above, "up").select(
            "node", F.col("next").alias("up"), F.col("found").alias("start"), (F.col("further") + distance).alias("depth")
        )
        rows = rows.where("start is not null").union(looked.where("start is not null or up is not null")).checkpoint()
        going = not rows.where((F.col("start").isNotNull()) & (F.col("depth") >= distance)).isEmpty()
        distance *= 2
    return rows.where("start is not null").select(F.col("node").alias(id_col), F.col("start").alias("start_id"), "depth")


def levels(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """(id, root_id, depth) for every row below a root (null parent), and the roots. Rows in loops or
    under missing parents never meet a root and are left out."""
    return nearest_above(df, id_col, parent_col, F.col(parent_col).isNull()).withColumnRenamed("start_id", "root_id")


def subtrees(df: DataFrame, id_col: str, parent_col: str, chosen: Column) -> DataFrame:
    """(start_id, id, depth) for each ``chosen`` row and every row below it, the chosen row itself at
    depth 0. In a loop, the shortest way counts.

    Rows that lie under several chosen rows reach the others through the nearest one, so only the
    chosen rows are combined with each other."""
    nearest = nearest_above(df, id_col, parent_col, chosen).checkpoint()
    above = nearest.select(F.col(id_col).alias(parent_col), F.col("start_id").alias("next"), (F.col("depth") + 1).alias("way"))
    jumps = df.where(chosen).join(above, parent_col).select(F.col(id_col).alias("start_id"), "next", "way").checkpoint()
    starts = nearest.where("depth = 0").select("start_id", F.col("start_id").alias("top"), F.lit(0).alias("rise")).checkpoint()
    known, size = starts.count(), 0
    while known > size:
        onward = jumps.select(F.col("start_id").alias("top"), "next", "way")
        more = starts.join(onward, "top").select("start_id", F.col("next").alias("top"), (F.col("rise") + F.col("way")).alias("rise"))
        starts = starts.union(more).groupBy("start_id", "top").agg(F.min("rise").alias("rise")).checkpoint()
        twice = jumps.select(F.col("start_id").alias("next"), F.col("next").alias("last"), F.col("way").alias("rest"))
        jumps = jumps.join(twice, "next").select("start_id", F.col("last").alias("next"), (F.col("way") + F.col("rest")).alias("way")).checkpoint()
        size, known = known, starts.count()
    return nearest.join(starts, "start_id").select(F.col("top").alias("start_id"), id_col, (F.col("depth") + F.col("rise")).alias("depth"))


def cascade_delete(df: DataFrame, id_col: str, parent_col: str, condition: Column) -> DataFrame:
    """Rows left after deleting the rows matching ``condition`` and every row below them, as a
    cascading foreign key would."""
    return df.join(nearest_above(df, id_col, parent_col, condition), id_col, "left_anti")
