"""Word variants against plain Python over all pairs."""

import random
from collections import Counter

import pytest

from quillon.llm import spellings


def _one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _variants(counts, ratio):
    near = {w: [x for x in counts if _one_edit_apart(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def test_variants_of_random_words(spark):
    """Few letters, so that runs of one letter, ties and chains of forms occur."""
    rng = random.Random(5)
    counts = {}
    for length in (2, 3, 4, 7, 8, 9):
        for _ in range(60):
            counts["".join(rng.choice("abé") for _ in range(length))] = 10 ** rng.randrange(5) * rng.randrange(1, 4)
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = {tuple(r) for r in spellings.spelling_variants(rows, ratio=5).collect()}
    assert got == _variants(counts, 5)
    assert any(form and form != root for _, form, root, *_ in got)


def test_long_words(spark):
    """Words of thousands of letters, and the same rule where halves are divided several times."""
    rng = random.Random(3)
    long = "".join(rng.choice("abcd") for _ in range(50_000))
    counts = {long: 30, long[:20_000] + long[20_001:]: 2, long[:49_990] + "x" + long[49_991:]: 1, "y" * 9_000: 5, "y" * 8_999: 50}
    got = {tuple(r) for r in spellings.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == _variants(counts, 10)

    words = sorted({"".join(rng.choice("ab") for _ in range(length)) for length in (6, 7, 8, 9) for _ in range(150)})
    found = Counter(frozenset(p) for p in spellings._pairs(spellings.Acceptor(), words))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spellings, "MOST_READ", 2)
        assert Counter(frozenset(p) for p in spellings._pairs(spellings.Acceptor(), words)) == found
    assert set(found.values()) == {1} and found.keys() == {frozenset((a, b)) for a in words for b in words if _one_edit_apart(a, b)}


def test_repeated_and_missing_words(spark):
    rows = [("letters", 6), ("letters", 6), ("leters", 1), (None, 3), ("a", 9), ("", 9)]
    got = {tuple(r) for r in spellings.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {("letters", None, "letters", 12, 1, None), ("leters", "letters", "letters", 1, 1, 12)}
    assert spellings.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_acceptor_shares_equal_endings():
    acceptor = spellings.Acceptor()
    first = acceptor.add(["baking", "making", "taking"])
    assert len(acceptor) == 7  # one state for each letter read, and the end
    assert acceptor.add(["baking", "making", "taking"]) == first
    assert set(acceptor.one_edit_apart(first)) == {("making", "baking"), ("taking", "baking"), ("taking", "making")}


def test_word_counts(spark):
    texts = [("Naïve naïve ÉTUDES études don't",), ("x" * 100_000 + " " + "x" * 100_000,), (None,), ("",), ("12 34",)]
    got = dict(spellings.word_counts(spark.createDataFrame(texts, "text string"), least_length=5).collect())
    assert got == {"naïve": 2, "x" * 100_000: 2}
