"""Exact search against plain Python and SQL."""

import duckdb
import numpy as np

from quillon.llm import top_matches

SCHEMA = "vec_id long, embedding array<double>, score string"


def _expected(rows, asked, k, scale=256):
    usable = [(i, [int(np.floor(scale * x)) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, vector in usable:
        if q in asked:
            found = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, v in usable if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(found)]
    return sorted(out)


def _matches(df, asked, k):
    return sorted(tuple(r) for r in top_matches.top_matches(df.where(df.vec_id.isin(list(asked))), df, k).collect())


def test_odd_vectors(spark):
    """Ties, copies, zeros, missing parts, shorter vectors, and scores beyond double precision."""
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [1.0, 0.0], [0.0, 0.0], [-1.0, 0.5], None, [None, 1.0], [nan, 1.0], [inf, 1.0], [0.5], [], [4e6, 1.0], [4e6, 1.01]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(None, [9.0, 9.0], "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for k in (1, 4, 50):
        assert _matches(df, set(range(12)), k) == _expected(rows, set(range(12)), k)
    assert _matches(df, {4, 5}, 3) == [] and _matches(df.limit(0), {1}, 3) == []


def test_groups_buffers_and_blocks(spark, monkeypatch):
    """Several groups of queries, and clusters that let most blocks be passed over."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + rng.normal(scale=0.05, size=(3000, 16))
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, value in (("GROUP", 20), ("BUFFER", 300)):
        monkeypatch.setattr(top_matches, name, value)
    asked = set(range(0, 3000, 60))
    assert _matches(df, asked, 5) == _expected(rows, asked, 5)

    whole = np.floor(256 * vectors)
    best = top_matches.TopMatches(np.arange(30), whole[:30], 5)
    best.add(np.arange(3000), whole)
    assert best.compared < 30 * 3000 / 4


def test_stored_vectors(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf001}/embeddings.parquet')")
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got = top_matches.top_matches(df.where("vec_id % 50 = 0"), df).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(top_matches.FIVE_BEST_MATCHES_SQL).fetchall())
