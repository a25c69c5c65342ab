"""Linking all vectors whose cosine reaches a threshold, without missing any.

The vectors are turned to their principal components, largest first, and cut into tiles along
the first. Two tiles are compared by matrix products over a few leading components at a time.
After each, the product of the lengths of what remains of two vectors bounds what their cosine
can still gain, and pairs that cannot reach the threshold are dropped. Tiles too far apart along
the first component are never paired.

Neighbouring tiles form groups, and a task compares all tiles of two groups. So a tile is sent once for
each other group, not for each other tile. Up to ``GROUP_BYTES`` times ``LEAST_GROUPS`` of vectors the
data sent is in proportion to the input.

A pair of groups returns link counts and a few links that connect the same vectors as all of its
links do, so a large group of near copies gives rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.llm.components import connected_components, local_roots

#: Vectors in a tile, those of one tile compared at a time, and components added at a time.
TILE, STRIP, STEP = 4096, 256, 16
#: Bytes of the tiles in a group, and groups at least, so that small inputs keep all tasks busy.
GROUP_BYTES, LEAST_GROUPS = 1 << 25, 5
#: Vectors from which the principal components are found. They only set the order of work: a
#: turned space has the same cosines whatever the axes.
FITTED = 8192
_TILE_DDL = "part long, low double, high double, ids binary, copies binary, vectors binary"


def _axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal columns, the direction with the largest spread first."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(FITTED).select("vector").toPandas()["vector"]
    rows = _unit(list(sample), vectors.agg(F.max(F.size("vector"))).first()[0])
    _, axes = np.linalg.eigh(rows.T @ rows)
    return np.ascontiguousarray(axes[:, ::-1])


def _unit(vectors: list[np.ndarray], width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        row[: len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Rows of up to ``TILE`` vectors that are neighbours along the first component, with the number of
    the group they belong to."""

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _unit(batch.column("vector").to_numpy(zero_copy_only=False), len(axes)) @ axes
                arrays = [pa.array(rows[:, 0]), batch.column("id"), batch.column("copies")]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([r.tobytes() for r in rows], pa.binary())], ["lead", "id", "copies", "turned"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, TILE - size)
                batch = batch.slice(part.num_rows)
                held.append(part)
                size += part.num_rows
                if size == TILE:
                    yield tile(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield tile(pa.Table.from_batches(held))

    def tile(table: pa.Table) -> pa.RecordBatch:
        lead, ids, copies = (table[c].to_numpy() for c in ("lead", "id", "copies"))
        row = (TaskContext.get().partitionId(), lead[0], lead[-1], ids.tobytes(), copies.tobytes(), b"".join(table["turned"].to_pylist()))
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "low", "high", "ids", "copies", "vectors"])

    points = vectors.mapInArrow(turned, "lead double, id long, copies long, turned binary")
    parts = -(-vectors.count() // TILE)
    groups = min(parts, max(LEAST_GROUPS, -(-parts * TILE * len(axes) * 8 // GROUP_BYTES)))
    tiles = points.repartitionByRange(parts, "lead").sortWithinPartitions("lead").mapInArrow(packed, _TILE_DDL)
    return tiles.withColumn("group", F.floor(F.col("part") * groups / parts))


def _close(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of rows whose product reaches the threshold. ``rest_x[k]`` holds the
    lengths of what the rows have from the k-th step on."""
    width, slack = a.shape[1], 1e-12
    sums = a[:, :STEP] @ b[:, :STEP].T
    for k in range(1, len(rest_a)):
        at = k * STEP
        alive = sums + np.outer(rest_a[k], rest_b[k]) >= threshold - slack
        i, j = np.nonzero(alive)
        if 8 * len(i) < alive.size:  # few are left: finish them one by one
            found = sums[i, j]
            while at < width and len(i):
                found = found + np.einsum("ij,ij->i", a[i, at : at + STEP], b[j, at : at + STEP])
                at, k = at + STEP, k + 1
                keep = found + (rest_a[k, i] * rest_b[k, j] if at < width else 0) >= threshold - (slack if at < width else 0)
                i, j, found = i[keep], j[keep], found[keep]
            return i, j
        sums += a[:, at : at + STEP] @ b[:, at : at + STEP].T
    return np.nonzero(sums >= threshold)


def _rests(vectors: np.ndarray) -> np.ndarray:
    squares = np.add.reduceat(vectors**2, range(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]).T.copy()


_NO_LINKS = pa.table({name: pa.array([], pa.int64()) for name in ("id", "links", "root")})


def _links(tile_a: dict, tile_b: dict, same: bool, width: int, threshold: float) -> pa.Table:
    """(id, links, root) of the vectors of two tiles that link: rows with their number of links, and rows
    with the smallest id they are connected to."""
    ids, copies, vectors = ([np.frombuffer(t[name], kind) for t in (tile_a, tile_b)] for name, kind in (("ids", np.int64), ("copies", np.int64), ("vectors", np.float64)))
    a, b = (v.reshape(-1, width) for v in vectors)
    rest_a, rest_b = _rests(a), _rests(b)
    links, edges = [np.zeros(len(x)) for x in ids], [(ids[0][:0], ids[0][:0])]
    for at in range(0, len(a), STRIP):
        strip, past = slice(at, at + STRIP), at if same else 0
        i, j = _close(a[strip], b[past:], rest_a[:, strip], rest_b[:, past:], threshold)
        i, j = i + at, j + past
        if same:
            i, j = i[i < j], j[i < j]
        if len(i):
            links[0] += np.bincount(i, copies[1][j], len(a))
            links[1] += np.bincount(j, copies[0][i], len(b))
            edges.append(local_roots(ids[0][i], ids[1][j]))
    counted = [(x[n > 0], n[n > 0]) for x, n in zip(ids, links)]
    node, root = (np.concatenate(x) for x in zip(*edges))
    columns = [np.concatenate([counted[0][0], counted[1][0], node]), np.concatenate([counted[0][1], counted[1][1], np.zeros(len(node))]).astype(np.int64)]
    columns.append(np.concatenate([counted[0][0], counted[1][0], root]))
    return pa.table([pa.array(c, pa.int64()) for c in columns], _NO_LINKS.column_names)


def near_vectors(
    embeddings: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id, kept) of each row: the number of other vectors with a cosine
    of ``threshold`` or more, the smallest id reachable over such links, and whether that is its own.

    Cosines are taken in double precision; a shorter vector counts as filled up with zeros. A
    vector that is null, empty, zero or has a null or non-finite component links with nothing. A
    row without an id is compared with nothing and not kept. Rows that share an id are rows of their own:
    copies of each other if their vectors are equal, and apart from each other if not.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = whole & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    # Exact copies are compared once, under a number of their own.
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    if distinct.isEmpty():
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))

    axes = _axes(distinct)
    width = len(axes)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9  # the distance of two unit vectors that link
    tiles = _tiles(distinct, axes).checkpoint()

    def compared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own, other = (k.as_py() for k in key)
        tiles = table.drop_columns(["group_a", "group_b"]).to_pylist()
        found = [_NO_LINKS]
        for k, a in enumerate(tiles):
            for b in tiles[k:] if own == other else tiles:
                if a["group"] == own and b["group"] == other and a["low"] - b["high"] <= reach and b["low"] - a["high"] <= reach:
                    found.append(_links(a, b, a is b, width, threshold))
        return pa.concat_tables(found)

    # Groups meet in the cells of width `reach` along the first component that both touch or lie
    # next to; only the first such cell of a pair counts.
    ranges = tiles.groupBy("group").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    cells = ranges.select("*", F.floor(F.col("low") / reach).alias("first"), F.floor(F.col("high") / reach).alias("last"))
    ends = [cells.select(*[F.col(c).alias(f"{c}_{x}") for c in cells.columns], F.explode(F.sequence("first", F.col("last") + 1)).alias("cell")) for x in "ab"]
    near = (F.col("group_a") <= F.col("group_b")) & (F.col("low_a") - F.col("high_b") <= reach) & (F.col("low_b") - F.col("high_a") <= reach)
    pairs = ends[0].join(ends[1], "cell").where(near & (F.col("cell") == F.greatest("first_a", "first_b"))).select("group_a", "group_b")
    sent = pairs.select("*", F.explode(F.array_distinct(F.array("group_a", "group_b"))).alias("group"))
    found = sent.join(tiles, "group").groupBy("group_a", "group_b").applyInArrow(compared, "id long, links long, root long").checkpoint()

    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = reached.withColumnRenamed("node", "id")
    least = reached.join(distinct.select("id", "least"), "id").groupBy("component").agg(F.min("least").alias("smallest"))
    named = distinct.join(counts, "id", "left").join(reached, "id", "left").join(least, "component", "left")
    named = named.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("smallest", "least").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
