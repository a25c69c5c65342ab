"""Grouping of words that are spelt almost alike, so that rare misspellings find their usual form.

Two words are near if one inserted, deleted or replaced character turns one into the other. That is
a composition of three automata: an acceptor of the vocabulary, a transducer that makes exactly one
edit, and the acceptor again. The words of a near pair agree in their first or in their last half, so
the vocabulary is divided by halves. Each half leads to one initial state, and all pairs accepted
from there are enumerated. Acceptors are minimal: equal endings are one state, compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The letters of the Latin-1 range, with the two signs among them.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: States kept for the next initial states before an acceptor is begun anew.
MOST_STATES = 200_000
#: Characters that an acceptor reads; longer words are divided by halves again.
MOST_READ = 64
_NEAR_DDL = "word string, n long, n_near long, form_n long, form string"


class Acceptor:
    """A minimal automaton of words without repeats. A state is a number; its arcs lead from a
    character to a state, and the empty character marks the end of a word."""

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._arcs: list[dict[str, int]] = []
        self._shared: dict[tuple[int, int], list[str]] = {}

    def __len__(self) -> int:
        return len(self._arcs) + len(self._shared)

    def add(self, words: list[str], depth: int = 0) -> int:
        """The initial state of a sorted list of words, whose first ``depth`` characters are read."""
        arcs = {}
        for character, rest in groupby(words, lambda w: w[depth : depth + 1]):
            arcs[character] = self.add(list(rest), depth + 1) if character else -1
        key = tuple(arcs.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._arcs)
            self._arcs.append(arcs)
        return self._numbers[key]

    def shared(self, a: int, b: int) -> list[str]:
        """All endings accepted from both states."""
        if a < 0 or b < 0:
            return [""] if a == b else []
        key = (a, b) if a < b else (b, a)
        if key not in self._shared:
            others = self._arcs[b]
            self._shared[key] = [c + end for c, to in self._arcs[a].items() if c in others for end in self.shared(to, others[c])]
        return self._shared[key]

    def one_edit_apart(self, state: int, read: str = "") -> Iterator[tuple[str, str]]:
        """All pairs of words accepted from a state that are one edit apart, each pair once. The
        edit is made at the first character in which they differ."""
        arcs = [(c, to) for c, to in self._arcs[state].items() if c]
        for i, (c, to) in enumerate(arcs):
            for other, other_to in arcs[:i]:
                for end in self.shared(to, other_to):
                    yield read + c + end, read + other + end
            for end in self.shared(to, state):
                if end[:1] != c:
                    yield read + c + end, read + end
            yield from self.one_edit_apart(to, read + c)


def _halves() -> Column:
    """Where a word of ``length`` characters meets the others: for each length that the shorter of
    two near words can have, those that begin alike and those that end alike."""
    length, places = F.length("word"), []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        places.append(F.struct(shorter.alias("shorter"), F.lit(True).alias("begin"), F.substring("word", F.lit(1), half).alias("half")))
        places.append(F.struct(shorter.alias("shorter"), F.lit(False).alias("begin"), F.substring("word", half - shorter, shorter - half).alias("half")))
    return F.explode(F.array(*places))


def _from_half(acceptor: Acceptor, shorter: int, begin: bool, half: str, words: list[str]) -> Iterator[tuple[str, str]]:
    """The near pairs that meet at a half which all ``words`` share, each at one half only. A pair
    belongs to the length of its shorter word and, if it could meet at both halves, to the first."""
    rest = slice(len(half), None) if begin else slice(None, -len(half))
    for a, b in _pairs(acceptor, [w[rest] for w in words]):
        if len(b) == shorter - len(half) and (begin or a[:-1] != b):
            yield (half + a, half + b) if begin else (a + half, b + half)


def _pairs(acceptor: Acceptor, words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of ``words`` one edit apart, the longer word first."""
    if max(map(len, words)) <= MOST_READ:
        yield from acceptor.one_edit_apart(acceptor.add(sorted(words)))
        return
    places: dict[tuple, list[str]] = {}
    for word in words:
        for shorter in (len(word), len(word) - 1):
            half = shorter // 2
            places.setdefault((shorter, True, word[:half]), []).append(word)
            places.setdefault((shorter, False, word[len(word) - shorter + half :]), []).append(word)
    for place, met in places.items():
        if len(met) > 1:
            yield from _from_half(acceptor, *place, met)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each half: its near words, and the most frequent of them. Rows come in
    order of their halves."""
    acceptor = Acceptor()

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("shorter", "begin", "half", "word", "n")))

    out = []
    for place, group in groupby(rows(), lambda r: r[:3]):
        counts = {r[3]: r[4] for r in group}
        if len(counts) == 1:
            continue
        if len(acceptor) > MOST_STATES:
            acceptor = Acceptor()
        near: dict[str, list] = {}
        for a, b in _from_half(acceptor, *place, list(counts)):
            for word, other in ((a, b), (b, a)):
                best = near.setdefault(word, [0, 0, ""])
                best[0] += 1
                if (-counts[other], other) < (-best[1], best[2]):
                    best[1:] = counts[other], other
        out.extend((word, counts[word], *best) for word, best in near.items())
        if len(out) > 10_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "n_near", "form_n", "form"])


def word_counts(documents: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words of all texts: longest runs of letters, A to Z lower-cased."""
    words = F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0)))
    counts = documents.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that is reached from each word; each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n).

    ``n_near`` is the number of near words. ``form`` is the most frequent of them, the first in
    order of characters among equals, if it has at least ``ratio`` times the count of the word, and
    ``form_n`` its count; otherwise both are null. ``root`` is the end of the chain of forms, the word
    itself if it has none. Words must have two characters or more and counts above 0; shorter and
    null words are left out. The counts of repeated words are added up.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that chains of forms end")
    words = words.where(F.length("word") > 1).groupBy("word").agg(F.sum("n").cast("long").alias("n")).checkpoint()
    placed = words.select(_halves().alias("place"), "word", "n").select("place.*", "word", "n")
    place = ["shorter", "begin", "half"]
    found = placed.repartition(*place).sortWithinPartitions(*place).mapInArrow(_near, _NEAR_DDL)
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    near = alone.union(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    near = near.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
