"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed features of a text gives its quality; ordered thresholds cut that
scale into grades (a cumulative-link model). So each text gets an expected grade and the
probability of reaching a grade, which selection uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.llm.arrow import chunks, with_columns
from quillon.llm.sampling import labelled_texts
from quillon.llm.words import split

#: Places for words, then for their shapes, then one for a word that repeats the one before.
_WORDS, _SHAPES = 1 << 16, 1 << 12
FEATURES = _WORDS + _SHAPES + 1
#: Features that a step of the fit takes at a time, so that it needs little memory beside them.
_AT_A_TIME = 1 << 16
#: 0 for letters, 1 for digits, and each other ASCII character for itself.
_KIND = np.array([0 if c >= 128 or chr(c).isalpha() else 1 if chr(c).isdigit() else c for c in range(256)], np.uint32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one less than there are grades


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and values of what each text has: its words, the kinds of their first, last but one
    and last characters, and repeated words, by the logarithm of their counts, scaled to length 1."""
    table = split(texts)
    hashes = table.hashes(fold_case=True)
    data, last = table.data, table.end - 1
    shape = _KIND[data[table.start]] + np.uint32(131) * _KIND[data[np.maximum(last - 1, table.start)]] + np.uint32(17161) * _KIND[data[last]]
    shape = (shape * np.uint32(0x9E3779B1)) >> np.uint32(20)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    places = np.stack([hashes & np.uint64(_WORDS - 1), _WORDS + shape.astype(np.uint64)]).astype(np.int32)
    for low, high in zip(table.first, table.first[1:]):
        repeats = np.full(int(same[low + 1 : high].sum()), FEATURES - 1, np.int32)
        found, counts = np.unique(np.concatenate([places[0, low:high], places[1, low:high], repeats]), return_counts=True)
        values = np.log1p(counts).astype(np.float32)
        yield found, values / max(float(np.sqrt((values**2).sum())), 1e-9)


def fit(documents: DataFrame, ratings: DataFrame, grade: str, per_grade: int = 3000, steps: int = 200, decay: float = 2e-5) -> QualityModel:
    """Learn from about ``per_grade`` documents of each grade; grades are whole numbers from 0.
    Each grade weighs as much as all its ratings do."""
    sample, counts = labelled_texts(documents, ratings, grade, per_grade)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            places, values = zip(*features(part.column("text")))
            arrays = [part.column("label"), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
            found = pa.RecordBatch.from_arrays(arrays, ["grade", "places", "values"])
            yield found.filter(pc.greater(pc.list_value_length(found["places"]), 0))

    rows = sample.mapInArrow(described, "grade long, places array<int>, values array<float>").toArrow()
    grades = max(counts, default=0) + 1
    if not len(rows) or grades < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), np.full(max(grades - 1, 1), -10.0))
    y, sizes = rows["grade"].to_numpy(), pc.list_value_length(rows["places"]).to_numpy()
    places, values = (pc.list_flatten(rows[c]).to_numpy() for c in ("places", "values"))
    starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, starts[-1], _AT_A_TIME)), len(y)))
    parts = [(slice(i, j), slice(starts[i], starts[j])) for i, j in zip(cuts, cuts[1:])]
    sampled = np.bincount(y, minlength=grades)
    share = np.array([counts.get(g, 0) for g in range(grades)]) / np.maximum(sampled, 1)
    weight = share[y] / share[y].sum()

    # The parameters: feature weights, the first threshold, logarithms of the steps to the next.
    p = np.zeros(FEATURES + grades - 1)
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        quality = np.concatenate([np.add.reduceat(p[places[at]] * values[at], starts[texts] - at.start) for texts, at in parts])
        gaps = np.exp(p[FEATURES + 1 :])
        thresholds = p[FEATURES] + np.concatenate([[0.0], np.cumsum(gaps)])
        below = 1 / (1 + np.exp(np.clip(quality[:, None] - thresholds, -30, 30)))  # P(grade <= k)
        below = np.hstack([np.zeros((len(y), 1)), below, np.ones((len(y), 1))])
        rows_at = np.arange(len(y))
        chance = np.maximum(below[rows_at, y + 1] - below[rows_at, y], 1e-12)
        slope = below * (1 - below)
        by_threshold = np.zeros((len(y), grades + 1))
        by_threshold[rows_at, y + 1] -= weight * slope[rows_at, y + 1] / chance
        by_threshold[rows_at, y] += weight * slope[rows_at, y] / chance
        by_threshold = by_threshold[:, 1:-1]
        gradient = np.zeros_like(p)
        gradient[:FEATURES] = decay * p[:FEATURES]
        by_text = by_threshold.sum(axis=1)
        for texts, at in parts:
            gradient[:FEATURES] -= np.bincount(places[at], np.repeat(by_text[texts], sizes[texts]) * values[at], FEATURES)
        totals = by_threshold.sum(axis=0)
        gradient[FEATURES] = totals.sum()
        gradient[FEATURES + 1 :] = np.cumsum(totals[::-1])[::-1][1:] * gaps
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2  # Adam
        p -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return QualityModel(p[:FEATURES].astype(np.float32), p[FEATURES] + np.concatenate([[0.0], np.cumsum(np.exp(p[FEATURES + 1 :]))]))


def grade(documents: DataFrame, model: QualityModel, reach: int = 1, text: str = "text") -> DataFrame:
    """``documents`` with ``expected_grade`` and ``reach_probability``, the chance that the whole
    text has grade ``reach`` or better. A text that is null or has no words has 0 in both.
    Columns of these names are replaced."""
    def graded(part: pa.RecordBatch) -> list:
        quality = np.array([float(model.weights[places] @ values) if len(places) else -np.inf for places, values in features(part.column(text))])
        above = 1 / (1 + np.exp(np.clip(model.thresholds - quality[:, None], -30, 30)))
        above[np.isneginf(quality)] = 0
        return [above.sum(axis=1), above[:, reach - 1]]

    return with_columns(documents, text, "expected_grade double, reach_probability double", graded)
