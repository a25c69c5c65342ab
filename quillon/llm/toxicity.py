"""Toxic passages as maximum-scoring segments.

Each word has the log-odds of toxic against other labelled texts under a Dirichlet prior, less
some standard errors, so that only well attested words count. A linear scan finds every
segment of a text whose sum cannot be raised by making it longer or shorter. How high such sums
get by chance follows an extreme-value distribution, whose parameters come from the other texts;
the surprise of all segments together becomes a probability.

Words that were not seen often enough, or lean to one kind of text without being sure, take the
log-odds of their first five bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.llm.arrow import chunks, with_columns
from quillon.llm.sampling import labelled_texts
from quillon.llm.words import FOLDED_BYTES, NOT_ALPHANUMERIC, Words, mix, range_hashes, split

#: Texts that a word or beginning must be in to be learned.
LEAST_TEXTS = 4
#: The prior's weight against the counts, and the standard errors taken off each word's log-odds:
#: of a hundred thousand words, some are always more frequent in toxic texts by chance.
PRIOR, CAUTION = 0.05, 3.0
#: What each word costs a segment, so that segments end where toxic words do.
DRIFT = 0.5
_BEGINNINGS = (None, 5)


@dataclass(frozen=True)
class ToxicityModel:
    tokens: np.ndarray  # sorted hashes
    log_odds: np.ndarray
    decay: float = 1.0  # of the chance that a segment's sum is exceeded
    scale: float = 1.0  # expected segments above 0 for each word
    intercept: float = 0.0
    slope: float = 0.0


def _tokens(table: Words) -> list[np.ndarray]:
    """Hashes of all words, then of their beginnings."""
    out = []
    for level, length in enumerate(_BEGINNINGS):
        end = table.end if length is None else np.minimum(table.end, table.start + length)
        out.append(mix(range_hashes(table.data, table.start, end, FOLDED_BYTES) + np.uint64(level)))
    return out


def _word_scores(table: Words, model: ToxicityModel) -> np.ndarray:
    scores, known = np.zeros(len(table.start)), np.zeros(len(table.start), bool)
    if len(model.tokens):
        for hashes in _tokens(table):
            at = np.minimum(np.searchsorted(model.tokens, hashes), len(model.tokens) - 1)
            new = ~known & (model.tokens[at] == hashes)
            scores[new] = model.log_odds[at[new]]
            known |= new
    return scores - DRIFT


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, end, sum) of all maximal segments with a positive sum, in order, in linear time."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # first, end, sum before, sum after, last earlier one that starts lower
    for at in np.flatnonzero(scores > 0).tolist():
        new = [at, at + 1, total[at], total[at + 1]]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k = found[k][4]
            if k < 0 or found[k][3] >= new[3]:
                found.append([*new, k])
                break
            new[0], new[2] = found[k][0], found[k][2]
            del found[k:]
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _evidence(sums: list[float], words: int, model: ToxicityModel) -> float:
    """Surprise of the segments: for each, the logarithm of how many as good are expected by chance."""
    surprise = model.decay * np.array(sums) - np.log(max(model.scale * words, 1e-9))
    return float(surprise[surprise > 0].sum())


def _texts(part: pa.RecordBatch, text: str, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    table = split(part.column(text), NOT_ALPHANUMERIC)
    scores = _word_scores(table, model)
    promising = np.concatenate([[0], np.cumsum(scores > 0)])[table.first]
    for row, (low, high) in enumerate(zip(table.first, table.first[1:])):
        yield int(high - low), segments(scores[low:high]) if promising[row + 1] > promising[row] else []


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 5000, vocabulary: int = 1 << 17) -> ToxicityModel:
    """Learn from about ``per_label`` documents with label 1 and as many with label 0. The model keeps
    ``vocabulary`` words and beginnings of words at most, those in the most texts."""
    sample, counts = labelled_texts(documents, labels.where(F.col(label).isin(0, 1)), label, per_label)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            table = split(part.column("text"), NOT_ALPHANUMERIC)
            tokens, rows = np.concatenate(_tokens(table)), np.tile(table.rows(), len(_BEGINNINGS))
            # Once for each text: a word that one text repeats says little about others.
            _, once = np.unique(mix(tokens + rows.astype(np.uint64)), return_index=True)
            toxic = (part.column("label").to_numpy() == 1)[rows[once]]
            hashes, at = np.unique(tokens[once], return_inverse=True)
            columns = [np.bincount(at, kind, len(hashes)).astype(np.int64) for kind in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hashes.view(np.int64), *columns)], ["token", "toxic", "other"])

    tokens = sample.mapInArrow(counted, "token long, toxic long, other long").groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    frequent = tokens.where(F.col("toxic") + F.col("other") >= LEAST_TEXTS).orderBy(F.desc(F.col("toxic") + F.col("other")), "token").limit(vocabulary).toPandas()
    toxic, other = frequent["toxic"].to_numpy(float), frequent["other"].to_numpy(float)
    if not toxic.sum() or not other.sum():  # nothing to tell apart
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), intercept=-3.0)
    both = toxic + other
    prior = PRIOR * both  # the share of each word is the same in both kinds, before counting
    odds = [np.log((n + prior) / (n.sum() + prior.sum() - n - prior)) for n in (toxic, other)]
    leaning = odds[0] - odds[1]
    log_odds = leaning * np.maximum(1 - CAUTION / np.maximum(_deviations(toxic, other), 1e-9), 0)
    hashes = frequent["token"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    order = order[((log_odds != 0) | (np.abs(leaning) <= DRIFT))[order]]  # the others are as good as unseen
    model = ToxicityModel(hashes[order], log_odds[order])
    return _calibrated(sample, counts, model, _decay(log_odds - DRIFT, other / other.sum()))


def _deviations(toxic: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many standard errors each word's counts are from equal shares in both kinds of text, by
    the likelihood ratio. Unlike the error of the log-odds, it holds where one count is 0; counts
    move half a text towards the expected ones, as they come in whole texts."""
    share = toxic.sum() / (toxic.sum() + other.sum())
    expected = (toxic + other) * share, (toxic + other) * (1 - share)
    half = np.clip(expected[0] - toxic, -0.5, 0.5)
    ratio = sum(n * np.log(np.maximum(n, 1e-9) / e) for n, e in zip((toxic + half, other - half), expected))
    return np.sqrt(2 * np.maximum(ratio, 0))


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over words of texts that are not toxic."""
    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return max(low, 0.05)


def _calibrated(sample: DataFrame, counts: dict, model: ToxicityModel, decay: float) -> ToxicityModel:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            rows = [(n, [s for *_, s in found]) for n, found in _texts(part, "text", model)]
            arrays = [part.column("label"), pa.array([n for n, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["label", "words", "sums"])

    rows = sample.mapInArrow(scanned, "label long, words long, sums array<double>").toPandas()
    toxic, words = rows["label"].to_numpy() == 1, rows["words"].to_numpy(float)
    best = np.array([max(s, default=0.0) for s in rows["sums"]])
    # words * exp(-decay * best) is exponential with mean 1 / scale in texts that are not toxic.
    chance = (words * np.exp(-decay * best))[~toxic & (words > 0)]
    model = ToxicityModel(model.tokens, model.log_odds, decay, 1 / max(chance.mean(), 1e-9) if len(chance) else 1.0)
    surprise = np.log1p([_evidence(list(s), n, model) for s, n in zip(rows["sums"], words)])
    weight = np.where(toxic, counts[1] / max(toxic.sum(), 1), counts[0] / max((~toxic).sum(), 1))
    a = b = 0.0
    for _ in range(50):  # Newton's method for a logistic curve, with a slight pull to 0
        p = 1 / (1 + np.exp(-np.clip(a + b * surprise, -30, 30)))
        error, curve = weight * (toxic - p), weight * p * (1 - p)
        gradient = np.array([error.sum() - 0.01 * a, (error * surprise).sum() - 0.01 * b])
        hessian = np.array([[curve.sum() + 0.01, (curve * surprise).sum()], [(curve * surprise).sum(), (curve * surprise**2).sum() + 0.01]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return ToxicityModel(model.tokens, model.log_odds, decay, model.scale, float(a), float(b))


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, the probability that the whole text is toxic, and
    ``passages``: first word, end and sum of each segment that is better than chance.

    Words are runs of letters and digits, counted from 0. Null and empty texts have no passage
    and the probability of a text without any. Columns of these names are replaced.
    """
    def scored(part: pa.RecordBatch) -> list:
        probability, passages = [], []
        for words, found in _texts(part, text, model):
            evidence = np.log1p(_evidence([s for *_, s in found], words, model)) if found else 0.0
            probability.append(1 / (1 + np.exp(-np.clip(model.intercept + model.slope * evidence, -30, 30))))
            least = np.log(max(model.scale * words, 1e-9)) / model.decay
            passages.append([{"first": f, "end": e, "sum": s} for f, e, s in found if s > least])
        return [probability, passages]

    return with_columns(documents, text, "toxicity double, passages array<struct<first:long,end:long,sum:double>>", scored)
