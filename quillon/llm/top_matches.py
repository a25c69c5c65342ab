"""The vectors with the highest inner product with each query, found exactly.

Components are turned into whole numbers, so that scores are exact and ties are real. Each task
puts the vectors it reads in order of their closest landmark and cuts them into short blocks. The
largest and smallest value of each component in a block bound what a query can score there. Every
query takes the blocks in order of that bound and stops when it falls below its k-th best score.

The vectors are never shuffled: a task returns no more than k rows for each query. The queries
are sent to all tasks in groups of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to all tasks at once, vectors that a task puts in order together, and those in a block.
GROUP, BUFFER, BLOCK = 8192, 32768, 64
LANDMARKS = 256
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0**53
_FOUND_DDL = "query_id long, vec_id long, score long"


def _usable(rows: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """(id, vector) of the rows that take part, with whole numbers as components."""
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x * float(scale)))
    return rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, and what lies beyond ``width`` is cut."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors.to_numpy(zero_copy_only=False)):
        row[: len(v)] = v[:width]
    return np.floor(rows)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` and ``b``; those beyond 64 bits count as the nearest
    number within."""
    with np.errstate(over="ignore", invalid="ignore"):
        exact = np.abs(a) @ np.abs(b).max(axis=0) < EXACT
    out = np.empty((len(a), len(b)), np.int64)
    out[exact] = a[exact] @ b.T
    if not exact.all():
        whole = [[int(y) for y in row] for row in b]
        for i in np.flatnonzero(~exact):
            row = [int(x) for x in a[i]]
            out[i] = [max(1 - 2**63, min(2**63 - 1, sum(x * y for x, y in zip(row, other)))) for other in whole]
    return out


class TopMatches:
    """The best ``k`` matches of some queries among the vectors seen so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.rows = self.ids = self.scores = np.zeros(0, np.int64)
        #: The score that a further match must reach.
        self.least = np.full(len(queries), -np.inf)
        self.compared = 0

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        near = np.argmax(vectors @ self.queries[:LANDMARKS].T, axis=1)
        order = np.lexsort((ids, near))
        ids, vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        with np.errstate(over="ignore", invalid="ignore"):
            bounds = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
            rounded = ~(np.abs(self.queries) @ np.maximum(np.abs(high), np.abs(low)).T < EXACT)
        bounds[rounded] = np.inf
        blocks = np.argsort(-bounds, axis=1, kind="stable")
        # Each round takes twice as many blocks as the one before.
        at, step = 0, 1
        while at < len(starts):
            best = blocks[:, at : at + step]
            open_ = np.take_along_axis(bounds, best, axis=1) >= self.least[:, None]
            if not open_.any():
                break
            row, place = np.nonzero(open_)
            self._score(row, best[row, place], ids, vectors)
            at, step = at + step, 2 * step

    def _score(self, rows: np.ndarray, blocks: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(blocks, kind="stable")
        rows, blocks = rows[order], blocks[order]
        found = [(self.rows, self.ids, self.scores)]
        for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(blocks)) + 1):
            queries, at = rows[part], int(blocks[part[0]]) * BLOCK
            scores = inner_products(self.queries[queries], vectors[at : at + BLOCK])
            self.compared += scores.size
            others = self.query_ids[queries][:, None] != ids[None, at : at + BLOCK]
            i, j = np.nonzero((scores >= self.least[queries][:, None]) & others)
            found.append((queries[i], ids[at + j], scores[i, j]))
        rows, ids, scores = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.least[rows[rank == self.k - 1]] = scores[rank == self.k - 1]
        kept = rank < self.k
        self.rows, self.ids, self.scores = rows[kept], ids[kept], scores[kept]


def _search(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The best matches that each task finds for some queries."""
    width = max(1, *(len(v) for v in queries["vector"].to_pylist()))
    query_ids, rows = queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks(), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = TopMatches(query_ids, rows, k), [], 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch.column("id").to_numpy(), _matrix(batch.column("vector"), width)))
                size += batch.num_rows
            if size >= BUFFER:
                best.add(*(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
        if held:
            best.add(*(np.concatenate(x) for x in zip(*held)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[best.rows], best.ids, best.scores)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, _FOUND_DDL)


def top_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest score for each query,
    or all where there are fewer. Equal scores go to the smaller id.

    A component ``x`` counts as ``floor(scale * x)``; the score is the inner product of these whole
    numbers. A shorter vector counts as filled up with zeros. Rows without an id, and vectors that
    are null or have a null, non-finite or overflowing component, take no part. No vector with the
    query's own id is a match. Of queries that share an id, the smallest vector is asked for; of
    vectors that share one, each is a match of its own.
    """
    spark = vectors.sparkSession
    asked = _usable(queries, id_column, vector, scale).groupBy("id").agg(F.min("vector").alias("vector")).checkpoint()
    rows = _usable(vectors, id_column, vector, scale)
    groups = -(-asked.count() // GROUP)
    found = [spark.createDataFrame([], _FOUND_DDL)]
    for group in range(groups):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        if block.num_rows:
            found.append(_search(rows, block, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


#: The result of ``top_matches`` for each fiftieth id of a table ``embeddings``.
FIVE_BEST_MATCHES_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
