"""Finding test items inside training documents.

An item of a few dozen words is a tiny part of a long document, so their whole MinHash signatures
say nothing. The search is for containment instead: each item is represented by the smallest hashes of
its runs of words, and documents are searched for these. How many it takes follows from the item's
size: a document that lacks no more runs than allowed must have some of them. Documents that do are then
compared with the item on all runs, so no match is missed and none is wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of an item's smallest hashes, those that a matching document has for certain (fewer for tiny items).
CERTAIN = 3
#: Runs of items that are sent to all executors at once.
BLOCK_RUNS = 1 << 20
#: Groups that ids fall into by their hash. Those of the documents looked for are sent to all executors.
ID_GROUPS = 1 << 21


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``rows`` (id, words) with one row for the hash of each run of as many words as one of ``lengths``."""
    hashed = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    after = F.arrays_zip(*[F.slice("hashes", F.lit(k + 1), F.size("hashes")).alias(f"w{k}") for k in range(max(lengths))])
    # Past the end of a text the words are null.
    runs = [F.when(F.col(f"w{n - 1}").isNotNull(), F.xxhash64(F.lit(n), *[f"w{k}" for k in range(n)])) for n in lengths]
    starts = hashed.select("id", F.inline(after))
    return starts.select("id", (runs[0] if len(runs) == 1 else F.explode(F.array(*runs))).alias("run")).where("run is not null")


def _shared(words: DataFrame, lengths: Sequence[int], wanted: DataFrame) -> DataFrame:
    """``wanted`` (item, n, run) counted: (id, item, n, shared) of each document with some of an item's
    runs. Runs are sent in blocks by their hash, so that no item is too large for one."""
    blocks = 1 + wanted.count() // BLOCK_RUNS
    block = F.pmod(F.xxhash64("run"), F.lit(blocks))
    found = [_runs(words, lengths).join(F.broadcast(wanted.where(block == k)), "run") for k in range(blocks)]
    return reduce(DataFrame.union, found).groupBy("id", "item", "n").agg(F.count_distinct("run").alias("shared"))


def _with_ids(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is among those of ``wanted``. The join on the id shuffles whole
    texts, so it gets only those that share a group with a wanted id."""
    group = F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS)).alias("id_group")
    groups = wanted.select(group).distinct()
    near = texts.select("*", group).join(F.broadcast(groups), "id_group", "left_semi").drop("id_group")
    return near.join(wanted.select("id").distinct(), "id")


def contaminated(
    documents: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    size: int = 5,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """(id, item, containment) of each document that has at least the share ``containment`` of an
    item's distinct runs of ``size`` words.

    An item with fewer words is searched as one run of all its words. Items and documents that are
    null or without words, or without an id, match nothing. Rows that share an id are judged
    together, and so are items that do. Each item and document is one row however often it matches.
    """
    told = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("id"), _words(F.col(text)).alias("words")).where(F.size("words") > 0)
    told = told.withColumn("length", F.least(F.size("words"), F.lit(size)))
    lengths = sorted(r[0] for r in told.select("length").distinct().collect())
    texts = documents.where(F.col(id_column).isNotNull() & F.col(text).isNotNull()).select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    if not lengths:
        none = texts.join(told.select(F.col("id").alias("item")), F.lit(False))
        return none.select(F.col("id").alias(id_column), F.col("item").alias(item_column), F.lit(0.0).alias("containment"))

    own = reduce(DataFrame.union, [_runs(told.where(F.col("length") == n), [n]) for n in lengths]).distinct().withColumnRenamed("id", "item")
    own = own.join(own.groupBy("item").agg(F.count("*").alias("n")), "item").select("item", "n", "run").checkpoint()
    lacking = F.col("n") - F.ceil(F.col("n") * containment - 1e-9)
    certain = F.least(F.lit(CERTAIN), F.col("n") - lacking)
    smallest = Window.partitionBy("item").orderBy("run")
    rare = own.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= lacking + certain).drop("place").checkpoint()

    words = texts.select("id", _words(F.col("text")).alias("words"))
    candidates = _shared(words, lengths, rare).where(F.col("shared") >= certain).select("id", "item").checkpoint()
    suspects = _with_ids(texts, candidates).select("id", _words(F.col("text")).alias("words"))
    whole = own.join(candidates.select("item").distinct(), "item", "left_semi").select("item", "n", "run").checkpoint()
    common = _shared(suspects, lengths, whole).withColumn("containment", F.col("shared") / F.col("n"))
    return common.where(F.col("containment") >= containment).select(F.col("id").alias(id_column), F.col("item").alias(item_column), "containment")
