"""Linking documents whose sets of word n-grams are nearly equal, exactly and for all pairs.

Size-aware join: two similar small sets share a subset that lacks few elements of either, so a
small set lists all such subsets. A large set has too many; it is dealt into more segments than
similar sets can have differences, so at least one segment is the same in both, and the segments
are its keys in the inverted lists. Where small ends is chosen by the cost of both.

Each list is first compared with its best connected member, which joins most groups of near copies
at the cost of their size. Members that this leaves apart are compared in blocks, by matrix products
of bit signatures. A bit tells whether the number of elements with that place is odd, so an element
in just one of two sets changes one bit. Signatures thus never differ in more bits than the sets do in
elements: they rule out most pairs and no similar one. The others are confirmed on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillon.llm import postings, words
from quillon.llm.arrow import chunks
from quillon.llm.components import connected_components

#: Sizes up to which subsets may be listed, and the cost of a key in an inverted list against
#: that of a subset: keys of large sets also bring pairs that turn out different.
_LARGEST_SMALL, _KEY_COST = 40, 2.0
#: Each class of large sets reaches to this multiple of its smallest size.
_CLASS_RATIO = 1.5
#: Bits of a key that count: few enough to pack well, and a chance match only costs a comparison.
_KEY_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)
#: Sets with the shortest signatures that a block may hold, and the 64-bit words of such a signature.
#: Larger sets have longer signatures, and a block holds fewer of them.
_BLOCK_SETS, _LEAST_WORDS = 1024, 32


class Similarity:
    """Two sets are similar if ``percent`` % of their union, or more, is common to them."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")
        self.percent = percent
        self.classes = [1]
        while self.classes[-1] < 1 << 40:
            self.classes.append(int(self.classes[-1] * _CLASS_RATIO) + 1)

    def missing(self, size: int) -> int:
        """Elements of a set that a similar set may lack."""
        return size * (100 - self.percent) // 100

    def subsets(self, size: int) -> int:
        return sum(math.comb(size, k) for k in range(self.missing(size) + 1))

    def differences(self, total: int) -> int:
        """Elements in just one of two similar sets with ``total`` elements together."""
        return total - 2 * -(-self.percent * total // (100 + self.percent))

    @lru_cache(maxsize=None)
    def segments(self, size_class: int) -> tuple[int, int]:
        """For pairs whose larger set is of the class: the most differences, and a number of
        segments of which more than that will nearly always have an element."""
        low, high = self.classes[size_class], self.classes[size_class + 1] - 1
        most = max(self.differences(t) for t in range(max(2, 2 * high - 5), 2 * high + 1))
        count = most + 1
        smallest = low * self.percent / 100
        while count < 3 * most and count * (1 - math.exp(-smallest / count)) < most + 1 + math.sqrt(count) / 2:
            count += 1
        return most, count

    def classes_of(self, size: int) -> range:
        """Its own class and those of possible larger partners."""
        at = lambda n: int(np.searchsorted(self.classes, n, "right")) - 1
        return range(at(size), at(size * 100 // self.percent) + 1)

    def largest_small(self, counts: dict[int, int]) -> int:
        """The size up to which listing subsets is the cheaper way, for so many sets of each size."""
        def cost(limit: int) -> float:
            total = 0.0
            for size, n in counts.items():
                total += n * self.subsets(size) if size <= limit * 100 // self.percent else 0
                total += n * _KEY_COST * sum(self.segments(c)[1] for c in self.classes_of(size)) if size > limit else 0
            return total

        exact = 100 // max(1, 100 - self.percent) - 1  # up to here, similar sets are equal
        return min(range(min(exact, _LARGEST_SMALL), _LARGEST_SMALL + 1), key=cost)


def _sets(batches: Iterator[pa.RecordBatch], id_column: str, text: str, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row id and sorted shingle hashes of each text that has words."""
    for part in chunks(batches, text):
        table = words.split(part.column(text))
        hashes = table.hashes(fold_case=True)
        shingles, start = table.windows(hashes, size)
        bounds = np.searchsorted(start, table.first)
        for row, doc in enumerate(part.column(id_column).to_pylist()):
            low, high = table.first[row], table.first[row + 1]
            if high - low >= size:
                yield doc, np.unique(shingles[bounds[row] : bounds[row + 1]])
            elif high > low:
                yield doc, words.range_hashes(hashes, np.array([low]), np.array([high]))


def _mark(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(words.mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """At least a bit for each element, and a power of two in all. The two halves of a signature,
    laid over each other, are the signature of half the length."""
    bits = max(64 * _LEAST_WORDS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _likely(a: str, b: str, similar: Similarity) -> Column:
    """Whether the signatures ``bits_a`` and ``bits_b`` of sets of ``n_a`` and ``n_b`` elements allow a
    link. Similar sets are less than twice as large as each other, so one signature is folded at most once."""
    bits = {}
    for x, y in ((a, b), (b, a)):
        own, half = F.col(f"bits_{x}"), (F.size(f"bits_{x}") / 2).cast("int")
        folded = F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        bits[x] = F.when(F.size(own) > F.size(f"bits_{y}"), folded).otherwise(own)
    differing = F.aggregate(F.zip_with(bits[a], bits[b], lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, m: n + m)
    total = F.col(f"n_{a}") + F.col(f"n_{b}")
    return differing <= total - 2 * F.ceil(similar.percent * total / (100 + similar.percent))


def _keys(shingles: np.ndarray, similar: Similarity, largest_small: int) -> np.ndarray:
    size, total, keys = len(shingles), shingles.sum(dtype=np.uint64), []
    if size <= largest_small * 100 // similar.percent:
        for lacking in range(similar.missing(size) + 1):
            if lacking == 0:
                sums = np.array([total])
            elif lacking == 1:
                sums = total - shingles
            else:
                sums = total - np.array([shingles[list(c)].sum(dtype=np.uint64) for c in combinations(range(size), lacking)])
            keys.append(words.mix(sums + np.uint64(size - lacking)))
    if size > largest_small:
        for size_class in similar.classes_of(size):
            most, count = similar.segments(size_class)
            cuts = np.searchsorted(shingles, _segment_starts(count))
            filled = np.flatnonzero(np.diff(np.append(cuts, size)))
            sums = np.zeros(count, np.uint64)
            sums[filled] = np.add.reduceat(shingles, cuts[filled])
            salted = words.mix(sums + np.uint64(size_class)) + np.arange(count, dtype=np.uint64)
            # An empty segment says little; it is a key only where the others could all differ.
            keys.append(words.mix(salted if len(filled) <= most else salted[filled]))
    return np.concatenate(keys) & _KEY_BITS


@lru_cache(maxsize=None)
def _segment_starts(count: int) -> np.ndarray:
    return np.array([(k << 64) // count for k in range(count)], np.uint64)


def shingle_sets(documents: DataFrame, size: int, id_column: str, text: str) -> DataFrame:
    """(row, n_shingles, mark, signature) of each row; a text without words has 0 and nulls."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, len(s), _mark(s), _signature(s)) for doc, s in _sets([batch], "row", text, size)]
            arrays = [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int64()] * 3 + [pa.list_(pa.int64())])]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "n_shingles", "mark", "signature"])

    kinds = "row long, n_shingles long, mark long, signature array<long>"
    rows = documents.select(F.col(id_column).cast("long").alias("row"), text)
    some = F.regexp_like(text, F.lit(r"[^\x20\x09-\x0D]"))
    none = rows.where(~F.coalesce(some, F.lit(False))).select("row", F.lit(0).cast("long").alias("n_shingles"))
    return rows.mapInArrow(run, kinds).unionByName(none, allowMissingColumns=True)


def _shared_keys(documents: DataFrame, similar: Similarity, size: int, largest_small: int, id_column: str, text: str) -> DataFrame:
    """(key, mark) for all keys that two or more different sets have. Equal sets count once."""
    slices = postings.slices_for(documents, text, (1 - similar.percent / 100) / 3)

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, marks = _distinct(*(np.concatenate(x) for x in zip(*held)))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.repeat(np.diff(np.append(starts, len(keys))) > 1, np.diff(np.append(starts, len(keys))))
        # Pairs known to be shared already go past the slices, which get one of each key.
        own = -1 - postings.slice_of(words.mix(marks[several].view(np.uint64)), slices)
        slice_keys = np.concatenate([postings.slice_of(keys[starts], slices), own])
        yield from postings.blocks(slice_keys, np.concatenate([keys[starts], keys[several]]), np.concatenate([marks[starts], marks[several]]))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], 0
        for _, shingles in _sets(batches, "row", text, size):
            keys = _keys(shingles, similar, largest_small)
            held.append((keys, np.full(len(keys), _mark(shingles))))
            pairs += len(keys)
            if pairs >= postings.BATCH_PAIRS:
                yield from dealt(held)
                held, pairs = [], 0
        if held:
            yield from dealt(held)

    def shared(table: pa.Table) -> pa.Table:
        keys, marks = _distinct(*postings.pairs_of(table))
        if table["slice"][0].as_py() >= 0:
            same = keys[1:] == keys[:-1]
            several = np.append(same, False) | np.concatenate([[False], same])
            keys, marks = keys[several], marks[several]
        return pa.table([keys.view(np.int64), marks], names=["key", "mark"])

    texts = documents.where(F.col(id_column).isNotNull()).select(F.lit(0).alias("row"), text)
    dealt_out = texts.mapInArrow(keyed, postings.BLOCK_DDL)
    return dealt_out.groupBy("slice").applyInArrow(shared, "key long, mark long").distinct()


def _distinct(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((marks, keys))
    keys, marks = keys[order], marks[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (marks[1:] != marks[:-1])])[: len(keys)]
    return keys[new], marks[new]


def similar_documents(
    documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) of each row: the number of distinct runs of ``size`` words,
    A-Z in lower case, and the smallest id reachable over links between rows of which
    ``percent`` % of all such runs, or more, are common to both.

    A text with fewer words is one run. A null text, or one without words, has 0 runs and its
    own id. ``id_column`` must be a whole number; a row without one is compared with nothing and
    has no component. Rows that share an id are judged by their own texts.
    """
    similar = Similarity(percent)
    sets = shingle_sets(documents, size, id_column, text).checkpoint()
    by_mark = sets.where("mark is not null and row is not null").groupBy("mark").agg(F.min("row").alias("row"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature"))
    counts = dict(by_mark.where(F.col("n_shingles") <= 2 * _LARGEST_SMALL).groupBy("n_shingles").count().collect())
    lists = _shared_keys(documents, similar, size, similar.largest_small(counts), id_column, text).checkpoint()
    links = _links(documents, by_mark, lists, similar, size, id_column, text)
    roots = by_mark.select("mark", "row")
    if links is not None:
        reached = connected_components(links)
        roots = roots.join(reached.withColumnRenamed("node", "mark"), "mark", "left")
    else:
        roots = roots.withColumn("component", F.lit(None).cast("long"))
    roots = roots.select("mark", "row", F.coalesce("component", "mark").alias("root"))
    least = roots.groupBy("root").agg(F.min("row").alias("component_id"))
    named = roots.select("mark", "root").join(least, "root").select("mark", "component_id")
    return sets.join(named, "mark", "left").select(
        F.col("row").alias(id_column),
        "n_shingles",
        F.when(F.col("row").isNotNull(), F.coalesce("component_id", "row")).alias("component_id"),
    )


def _links(documents, by_mark, lists, similar, size, id_column, text) -> DataFrame | None:
    """Links (a, b) between different sets that connect all that are similar."""
    # The more keys a set shares, the nearer it is to the middle of its group.
    weights = lists.groupBy("mark").agg(F.count("*").alias("weight"))
    known = weights.join(by_mark, "mark").checkpoint()
    if known.isEmpty():
        return None
    ranked = lists.join(known.select("mark", "weight", "n_shingles"), "mark").select("key", F.struct("weight", "mark", "n_shingles").alias("rank"))
    leaders = ranked.groupBy("key").agg(F.max("rank").alias("first"))
    met = ranked.join(leaders, "key").select(F.col("first.mark").alias("leader"), F.col("first.n_shingles").alias("n_leader"), F.col("rank.mark").alias("mark"), F.col("rank.n_shingles").alias("n_mark"))
    met = met.where("mark <> leader").distinct().checkpoint()
    led = met.select("leader", "mark", "n_mark")

    a, b = (known.select(F.col("mark").alias(x), F.col("signature").alias(f"bits_{x}")) for x in ("leader", "mark"))
    near = met.where(100 * F.least("n_leader", "n_mark") >= similar.percent * F.greatest("n_leader", "n_mark"))
    stars = near.join(b, "mark").join(a, "leader").where(_likely("leader", "mark", similar)).select(F.col("leader").alias("a"), F.col("mark").alias("b")).checkpoint()

    # Two members of a list are both led by its leader. First those that no likely link connects.
    joined = connected_components(stars).select(F.col("node").alias("mark"), "component").checkpoint()
    pairs = stars.unionByName(_likely_pairs(led, joined, known, similar)).distinct().checkpoint()
    marks = pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct()
    sets = _whole_sets(documents, known.join(marks, "mark").select("row"), size, id_column, text).checkpoint()
    links = _confirmed(pairs, sets, similar)
    # Then those that were connected only by likely links that turned out wrong.
    if stars.join(links, ["a", "b"], "left_anti").isEmpty():
        return links
    groups = led.join(joined, "mark").select(F.xxhash64("leader", "component").alias("leader"), "mark", "n_mark")
    reached = connected_components(links).select(F.col("node").alias("mark"), "component")
    return links.unionByName(_confirmed(_likely_pairs(groups, reached, known, similar).distinct(), sets, similar))


def _likely_pairs(led: DataFrame, joined: DataFrame, known: DataFrame, similar: Similarity) -> DataFrame:
    """For ``led`` (leader, mark, n_mark), pairs (a, b) with one leader and different components whose signatures allow a link."""
    led = led.join(joined, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    shortest = 64 * _LEAST_WORDS
    parts = F.ceil(F.sum(F.greatest("n_mark", F.lit(shortest))) / (_BLOCK_SETS * shortest)).alias("parts")
    apart = led.groupBy("leader").agg(parts, F.min("component").alias("low"), F.max("component").alias("high"))
    members = led.join(apart.where("low <> high").select("leader", "parts"), "leader").drop("n_mark").join(known, "mark")
    of_set = F.struct("mark", "component", "n_shingles", "signature")
    blocks = members.groupBy("leader", F.pmod(F.xxhash64("mark"), "parts").alias("block")).agg(F.collect_list(of_set).alias("sets")).checkpoint()
    others = blocks.select("leader", F.col("block").alias("other_block"), F.col("sets").alias("other"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = _compare(batch["sets"][row].values, batch["other"][row].values, similar.percent)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return blocks.join(others, "leader").where("block <= other_block").select("sets", "other").mapInArrow(compared, "a long, b long")


def _compare(a: pa.StructArray, b: pa.StructArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the sets of two blocks that are in different components and may be similar."""
    (marks_a, in_a, n_a), (marks_b, in_b, n_b) = ([x.field(k).to_numpy() for k in range(3)] for x in (a, b))
    signed_a, signed_b = (x.field(3).to_numpy(zero_copy_only=False) for x in (a, b))
    words_a, words_b = (np.array([len(s) for s in signed]) for signed in (signed_a, signed_b))
    found = []
    for of_a in np.unique(words_a):
        for of_b in (of_a // 2, of_a, of_a * 2):  # similar sets are less than twice as large as each other
            i, j = np.flatnonzero(words_a == of_a), np.flatnonzero(words_b == of_b)
            if not len(j):
                continue
            differing = _differing(_folded(signed_a[i], min(of_a, of_b)), _folded(signed_b[j], min(of_a, of_b)))
            total = n_a[i, None] + n_b[None, j]
            allowed = total - 2 * -(-percent * total // (100 + percent))
            sizes = 100 * np.minimum(n_a[i, None], n_b[None, j]) >= percent * np.maximum(n_a[i, None], n_b[None, j])
            k, m = np.nonzero((differing <= allowed) & sizes & (in_a[i, None] != in_b[None, j]))
            found.append((marks_a[i[k]], marks_b[j[m]]))
    return tuple(np.concatenate([marks_a[:0], *marks]) for marks in zip(*found)) if found else (marks_a[:0], marks_b[:0])


def _folded(signatures: np.ndarray, length: int) -> np.ndarray:
    """Signatures of one length as rows, folded to ``length`` words."""
    rows = np.stack(signatures)
    return rows if rows.shape[1] == length else rows[:, :length] ^ rows[:, length:]


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which each row of ``a`` differs from each row of ``b``, some columns at a time."""
    differing = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _LEAST_WORDS):
        x, y = (np.unpackbits(np.ascontiguousarray(s[:, at : at + _LEAST_WORDS]).view(np.uint8), axis=1).astype(np.float32) for s in (a, b))
        differing += x.sum(axis=1)[:, None] + y.sum(axis=1)[None] - 2 * (x @ y.T)
    return differing


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: Similarity) -> DataFrame:
    """The pairs that are similar, compared on their whole sets."""
    a, b = (sets.select(F.col("mark").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(b, "b").join(a, "a").where(100 * common >= similar.percent * union).select("a", "b").checkpoint()


def _whole_sets(documents: DataFrame, rows: DataFrame, size: int, id_column: str, text: str) -> DataFrame:
    """(mark, shingles) of the named rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_mark(s), s.view(np.int64)) for _, s in _sets([batch], "row", text, size)]
            arrays = [pa.array([m for m, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["mark", "shingles"])

    wanted = documents.select(F.col(id_column).cast("long").alias("row"), text).join(rows.distinct(), "row")
    return wanted.mapInArrow(run, "mark long, shingles array<long>")
