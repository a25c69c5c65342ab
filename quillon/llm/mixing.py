"""Mixing sources to target weights, to the word.

Each document gets a random key from its content and id, and the keys of a source are cut into
ranges of about equal weight. Sums over ranges, then within them, give every document the number
of words of its source before it, without sorting a whole source in one task. The mix takes the
documents in that order up to the source's budget, in whole epochs first where it is larger than
the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents in a range of keys, on average.
RANGE_ROWS = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sources: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``target`` words for each of the ``sources`` (source, source_size).

    The sources, by code point and null last, weigh as ``weights``, repeated, and share ``share``
    times all words. No source gives more than ``most_epochs`` times its size; what is above is
    shared among the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    # The sources that are full are those with the least size for their weight. With them in that
    # order, one is full if the even share of what the earlier ones leave is above its own limit.
    limit = most_epochs * F.col("source_size")
    ranked = sources.withColumn("weight", weight).withColumn("limit", limit)
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = ranked.withColumn("level", left / weight_left)
    full = F.col("level") * F.col("weight") >= F.col("limit")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return levelled.withColumn("target", F.when(full, F.col("limit")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def mix(
    documents: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most_epochs: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """(id, source, size, source_size, target, taken) of each row: its words, its source's words
    and budget, and the words of it that the mix takes, counted again in each epoch. The
    ``carried`` columns of the row follow.

    The words taken from a source sum to its budget, rounded down: the document at the cut is
    taken in part. Null and empty texts have size 0. Null is a source of its own. Of rows equal in
    id, source and size, which come first makes no difference. An empty table gives no rows. The
    result depends on the rows and the seed, not on their order or partitions.
    """
    whole = documents.select(
        F.col(id_column).alias("id"),
        F.col(source).cast("string").alias("source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text)).alias("key"),
        *carried,
    )
    rows = whole.drop(*carried).checkpoint()  # what the sums need
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = budgets(totals, weights, share, most_epochs).join(totals.select(F.col("source").alias("__s"), "n"), F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
    ranges = F.ceil(F.col("n") / RANGE_ROWS)
    uniform = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    targets = targets.withColumnRenamed("source", "__s")

    def ranged(found: DataFrame) -> DataFrame:
        return found.join(targets, F.col("source").eqNullSafe(F.col("__s"))).drop("__s").withColumn("range", F.floor(uniform * ranges)).withColumn("order", uniform)

    # One row for each range, so this window is small.
    sums = ranged(rows).groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("__s"), F.col("range").alias("__r"), F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("ranges_before"))
    within = Window.partitionBy("source", "range").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = ranged(whole if carried else rows).withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("__s")) & (F.col("range") == F.col("__r")))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("ranges_before") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return rows.select(F.col("id").alias(id_column), F.col("source").alias(source), "size", "source_size", "target", taken.cast("long").alias("taken"), *carried)
