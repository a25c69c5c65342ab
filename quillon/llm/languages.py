"""Language identification with string kernels.

Two texts are alike to the degree that the same n-grams of two, three and four bytes occur in
both (a blended-spectrum presence kernel, scaled so that a text has 1 with itself). A sample of
the labelled texts serves as landmarks (Nystroem), and kernel ridge regression is fitted for each
language against the rest. As the kernel is a product of n-gram presences, landmarks and
regression weights fold into one matrix, and texts are scored by products of batches with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.llm.arrow import chunks, with_columns
from quillon.llm.sampling import per_label
from quillon.llm.words import text_bytes

#: Places for n-grams; an n-gram's place follows from its bytes.
PLACES = 1 << 14
LENGTHS = (2, 3, 4)
UNDETERMINED = "und"
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_ANY_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row for each n-gram place, one column for each language


def presence(texts: pa.Array) -> np.ndarray:
    """For each text, 1 at the places of the n-grams that occur in it. Case is folded; ASCII
    characters other than letters count as spaces."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.string())))
    found = np.zeros(len(texts) * PLACES + 1, np.uint8)
    codes = np.where(_LETTER[data] | (data >= 128), data, np.uint8(32)).astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32) * np.int32(PLACES), np.diff(offsets))
    gram = codes.copy()
    for k in range(1, max(LENGTHS)):
        gram = gram[:-1] | codes[k:] << np.uint32(8 * k)
        if k + 1 in LENGTHS:
            place = ((gram * np.uint32(0x9E3779B1)) ^ np.uint32(k * 0x5BD1)) >> np.uint32(32 - PLACES.bit_length() + 1)
            at = row[: len(place)] + place.astype(np.int32)
            for back in range(1, k + 1):  # n-grams do not reach into the next text
                ends = offsets[1:] - back
                at[ends[(ends >= 0) & (ends < len(at))]] = len(found) - 1
            found[at] = 1
    return found[:-1].reshape(len(texts), PLACES)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = 400, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Learn from about ``per_language`` texts of each non-null language. Only the n-grams that
    each of them has, as bits, reach the driver."""
    sample, counts = per_label(labelled.select(F.col(language).alias("language"), F.col(text).alias("text")), "language", per_language)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            bits = np.packbits(presence(part.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("language"), pa.array([b.tobytes() for b in bits])], ["language", "bits"])

    rows = sample.mapInArrow(grams, "language string, bits binary").toPandas()
    languages = sorted(counts)
    if rows.empty:
        return LanguageModel(languages, np.zeros((PLACES, len(languages)), np.float32))
    x = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    marks = x[np.random.default_rng(0).permutation(len(x))[:landmarks]]
    to_marks, among = (x @ marks.T).astype(float), (marks @ marks.T).astype(float)
    truth = (rows["language"].to_numpy()[:, None] == np.array(languages, object)[None]).astype(float)
    system = to_marks.T @ to_marks + ridge * len(x) * among + 1e-6 * np.eye(len(marks))
    return LanguageModel(languages, (marks.T @ np.linalg.solve(system, to_marks.T @ truth)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, the language whose regression is highest on the whole
    text, and ``score``, that regression's value cut to 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model
    has no language. Columns of these names are replaced.
    """
    def predict(part: pa.RecordBatch) -> list:
        texts = part.column(text)
        found = presence(texts)
        values = found.astype(np.float32) @ model.weights / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True, dtype=np.float32), 1))
        data, offsets = text_bytes(texts)
        letters = np.concatenate([[0], np.cumsum(_LETTER[data])])[offsets]
        known = letters[1:] > letters[:-1]
        for row in np.flatnonzero(~known & (np.diff(offsets) > 0)):
            known[row] = _ANY_LETTER.search(texts[row].as_py()) is not None
        if not model.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        best = values.argmax(axis=1)
        names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return [names, np.where(known, np.clip(values.max(axis=1), 0, 1), 0.0).astype(float)]

    return with_columns(documents, text, "lang_pred string, score double", predict)
