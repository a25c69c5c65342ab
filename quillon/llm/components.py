"""Connected components of links between documents, as repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task holds between rounds.
TASK_LINKS = 1 << 19


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id it is connected to) for the ids of the links a[i] to b[i]: as few links as
    connect the same ids."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return ids, ids[root]
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of the links (a, b), the smallest node it reaches.

    Alternates two steps until nothing changes: larger neighbours of a node are hung on its
    smallest neighbour, then its smaller neighbours are. The number of links never grows, and the
    rounds grow with the logarithm of the longest path. Each round is checkpointed in the
    session's shared checkpoint folder. Links with a null or equal ends are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.unionByName(least.withColumnRenamed("least", "b")).distinct()
        links = links.coalesce(1 + state[0] // TASK_LINKS).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
