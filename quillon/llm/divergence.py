"""How far the word use of each source departs from that of its language and of other sources.

Texts are lower-cased, split and counted by Arrow's own functions, a task at a time, so that only
counts of distinct words are shuffled. The counts of a language are then cut into shards of
bounded size. A shard holds a table of all its words by all sources of the language and gives
its part of every divergence; the parts add up.

A source's share of a word is a whole number of billionths, smoothed so that no word has none. The
divergence of a share p from a share q is ``(p - q)**2 / q``, rounded down. All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillon.llm.arrow import chunks

#: Everything between two words: ASCII characters that are not letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
BILLION = 1_000_000_000
#: Distinct words that a task holds before it passes them on, and cells of a shard.
HELD_TERMS, SHARD_CELLS = 1 << 19, 1 << 18
#: Slices in which the words of a language learn their number of shards.
SLICES = 256
_GROUP = ["lang", "source", "term"]
_COUNTS_DDL = "lang string, source string, term string, count long, docs long"
_PARTS_DDL = "source string, part string, item string, value long"


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of each word and texts that have it, by language and source. A space before
    each text makes an empty piece, which counts as a word too, so that each text gives a row."""
    spaced = pc.binary_join_element_wise("", batch.column("text"), " ")
    texts = pc.split_pattern_regex(pc.ascii_lower(spaced), SEPARATORS)
    terms = pc.list_flatten(texts).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(texts), "place": terms.indices})
    found = found.group_by(["row", "place"]).aggregate([([], "count_all")])
    columns = {c: pc.take(batch.column(c), found["row"]) for c in ("lang", "source")}
    columns["term"] = pc.take(terms.dictionary, found["place"])
    columns |= {"count": found["count_all"], "docs": pa.array(np.ones(len(found), np.int64))}
    return _merged([pa.table(columns)])


def _merged(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(_GROUP).aggregate([("count", "sum"), ("docs", "sum")]).rename_columns([*_GROUP, "count", "docs"])


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) of all texts; null counts as empty. Each language and source
    also has a row with an empty term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chunks(batches, "text"):
            held.append(_counted(part))
            size += len(held[-1])
            if size > HELD_TERMS:
                held = [_merged(held)]
                size = len(held[0])
                if size > HELD_TERMS // 2:
                    yield from held.pop().combine_chunks().to_batches()
                    size = 0
        if held:
            yield from _merged(held).combine_chunks().to_batches()

    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return rows.mapInArrow(run, _COUNTS_DDL).repartition("lang", "term").groupBy(_GROUP).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + BILLION * (counts + 1) // total``, a thousand at a time so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def _divergences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compared(shard: pa.Table, top: int) -> pa.Table:
    """Divergences between all sources over the words of a shard, and for each source the ``top``
    words that it uses more than its language does. Rows without a word name the sources and
    their totals."""
    named = shard.filter(pc.is_null(shard["term"]))
    sources = named["source"].to_pylist()
    counted = shard.filter(pc.is_valid(shard["term"]))
    terms = counted["term"].combine_chunks().dictionary_encode()
    names = terms.dictionary.to_pylist()
    counts = np.zeros((len(sources), len(names)), np.int64)
    row = pc.index_in(counted["source"], value_set=named["source"].combine_chunks()).to_numpy()
    counts[row, terms.indices.to_numpy()] = counted["count"].to_numpy()
    totals = named["total"].to_numpy()
    p = shares(counts, totals[:, None])
    out = [[], [], [], []]
    for i, source in enumerate(sources):
        others = [j for j in range(len(sources)) if j != i]
        values = [int(_divergences(p[i], p[j]).sum()) for j in others]
        _add(out, source, "pair", [sources[j] for j in others], values)
    if names:
        q = shares(counts.sum(axis=0), named["lang_total"].to_numpy()[:1])
        order = np.argsort(np.argsort([n.encode() for n in names]))
        for i, source in enumerate(sources):
            more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            values = _divergences(p[i, more], q[more])
            best = np.lexsort((order[more], -values))[:top]
            _add(out, source, "term", [names[t] for t in more[best]], values[best].tolist())
    return pa.table([pa.array(x, t) for x, t in zip(out, (pa.string(), pa.string(), pa.string(), pa.int64()))], ["source", "part", "item", "value"])


def _add(out: list[list], source: str, part: str, items: list[str], values: list[int]) -> None:
    for column, more in zip(out, ([source] * len(items), [part] * len(items), items, values)):
        column.extend(more)


def divergences(documents: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source of ``documents``,
    which has columns ``text``, ``lang`` and ``source``.

    Part ``pair`` has the divergence of the source from each other source of its language, summed
    over all words of the language. Part ``term`` has the ``top`` words with the largest divergence
    that the source uses more than its language as a whole. Ranks begin at 1 with the largest value;
    equal values go by item.

    A word is a run of letters and non-ASCII characters; only A to Z are lower-cased. Words in fewer
    than ``least_documents`` texts of their language don't count. Null texts, languages and sources
    count as empty strings. A language without words has divergences of 0.
    """
    # All rows of a word are in one task, so that its texts are added up where they are.
    word = Window.partitionBy("lang", "term")
    counted = term_counts(documents).select(
        "lang", "source", "term", "count",
        F.sum("docs").over(word).alias("docs"),
        (F.row_number().over(word.orderBy("source")) == 1).cast("long").alias("first"),
    )
    counts = counted.where((F.col("term") == "") | (F.col("docs") >= least_documents)).drop("docs").checkpoint()
    words = counts.where("term <> ''")
    languages = words.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("count").alias("words"))
    sizes = words.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = counts.select("lang", "source").distinct()

    # One row for each source in each shard of its language.
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    languages = n_sources.join(languages, "lang", "left").na.fill(0, ["terms", "words"])
    languages = languages.select("lang", "terms", F.col("words").alias("lang_words"), (1 + F.floor(F.col("terms") * F.col("sources") / SHARD_CELLS)).alias("shards"))
    named = groups.join(sizes, ["lang", "source"], "left").join(languages, "lang").select(
        "lang",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
        "source",
        F.lit(None).cast("string").alias("term"),
        F.lit(0).cast("long").alias("count"),
        F.greatest(F.coalesce("words", F.lit(0)) + F.col("terms"), F.lit(1)).alias("total"),
        F.greatest(F.col("lang_words") + F.col("terms"), F.lit(1)).alias("lang_total"),
    )
    none = F.lit(0).cast("long")
    # A few languages have nearly all words, so they are not gathered by language alone.
    sliced = languages.select("lang", "shards", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    placed = words.withColumn("slice", F.pmod(F.hash("term"), SLICES)).join(sliced, ["lang", "slice"]).select(
        "lang", F.pmod(F.xxhash64("term"), "shards").alias("shard"), "source", "term", "count", none.alias("total"), none.alias("lang_total")
    )

    def compared(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        found = _compared(shard, top)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    found = named.union(placed).groupBy("lang", "shard").applyInArrow(compared, f"lang string, {_PARTS_DDL}").checkpoint()
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(ranks)).unionByName(terms)


#: The result of ``divergences`` with its standard settings over a table ``documents``.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
    FROM documents
), found AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                  '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM found GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), lang_size AS (
    SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL
), group_size AS (
    SELECT lang, source, coalesce(sum(n), 0) AS n FROM groups LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT k.lang, g.source, k.term, coalesce(c.n, 0) AS n,
        1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (g.n + l.v) AS p,
        1 + 1000000000::HUGEINT * (k.n + 1) // (l.n + l.v) AS q
    FROM kept k JOIN lang_size l USING (lang) JOIN group_size g USING (lang)
    LEFT JOIN counts c ON c.lang = k.lang AND c.source = g.source AND c.term = k.term
), pair_values AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pair_values v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
