"""Source divergences against plain Python and SQL."""

import re
from collections import Counter

import duckdb
import numpy as np

from quillon.llm import divergence

# Texts made up for the test.
ROWS = [
    ("the cat sat on the mat", "en", "a"), ("The CAT ate the rat", "en", "a"), ("the cat, the dog; the end", "en", "b"),
    ("the cat is a cat", "en", "b"), ("the dog and the cat", "en", None), (None, "en", "c"), ("", "en", "c"),
    ("Öl öl ÖL", "de", "a"), ("über Öl", "de", "b"), ("Öl", "de", "b"), ("rare words only", "fr", "a"), ("1 2 3", "fr", "b"),
    ("x\x00y x y", None, None), ("x y", None, None), ("x y " * 30_000, None, None), ("x y", None, "z"),
]


def _expected(rows, least, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(str.maketrans(*["".join(map(chr, range(a, a + 26))) for a in (65, 97)]))) for t, _, _ in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        docs = Counter(w for x, r in zip(words, rows) if r[1] == lang for w in set(x))
        kept = [w for w, n in docs.items() if n >= least]
        counts = {s: Counter() for _, k, s in rows if k == lang}
        for x, (_, k, s) in zip(words, rows):
            if k == lang:
                counts[s].update(w for w in x if w in kept)
        whole = sum(counts.values(), Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 1) // (sum(c.values()) + len(kept))
        f = lambda p, q: (p - q) ** 2 // q
        for s, c in counts.items():
            pairs = [(o, sum(f(share(c, w), share(d, w)) for w in kept)) for o, d in counts.items() if o != s]
            terms = [(w, f(share(c, w), share(whole, w))) for w in kept if c[w] and share(c, w) > share(whole, w)]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])}
    return out


def test_small_rows(spark):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "text string, lang string, source string, term string").repartition(5)
    for least, top in ((3, 200), (1, 2)):
        assert {tuple(r) for r in divergence.divergences(df, least, top).collect()} == _expected(ROWS, least, top)
    assert divergence.divergences(df.limit(0)).count() == 0


def test_small_shards_give_the_same(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "text string, lang string, source string")
    monkeypatch.setattr(divergence, "SHARD_CELLS", 3)
    assert {tuple(r) for r in divergence.divergences(df, 1).collect()} == _expected(ROWS, 1, 200)


def test_stored_documents(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf0001}/documents.parquet')")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert {tuple(r) for r in divergence.divergences(documents).collect()} == set(con.execute(divergence.SOURCE_DIVERGENCES_SQL).fetchall())


def test_shares_of_very_large_counts():
    counts, total = np.array([0, 7, 10**14, 8 * 10**15]), 9 * 10**15
    assert divergence.shares(counts, np.array([total])).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
