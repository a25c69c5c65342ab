"""Words of Arrow string columns and their hashes, by whole-array arithmetic.

A word is a longest run of bytes that are not separators. Hashes are Rabin-Karp polynomials
modulo 2**64 taken from prefix sums, first over the bytes of a word, then over the words of a
window, each followed by a mixing step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Values whose prefix sums are held at once; small enough to stay in the processor's cache.
_SPAN = 1 << 17

#: Space and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters and digits.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(_SPAN + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
FOLDED_BYTES = _BYTES.copy()
FOLDED_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range; starts and ends must both rise. With a
    ``table``, the values are places in it."""
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = int(start[i])
        j = int(np.searchsorted(end, low + _SPAN, "right"))
        if j <= i:  # longer than a span: add up its pieces
            total = 0
            for at in range(low, int(end[i]), _SPAN):
                piece = values[at : min(at + _SPAN, int(end[i]))]
                piece = piece if table is None else table[piece]
                total += int((piece * _POWERS[: len(piece)]).sum()) * pow(_BASE, at - low, 1 << 64)
            out[i] = total % (1 << 64)
            i += 1
            continue
        high = int(end[j - 1])
        piece = values[low:high] if table is None else table[values[low:high]]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(piece * _POWERS[: high - low], out=sums[1:])
        first = start[i:j] - low
        out[i:j] = (sums[end[i:j] - low] - sums[first]) * _INVERSES[first]
        i = j
    return mix(out)


@dataclass
class Words:
    """All words of some texts: their byte ranges in ``data``, and for each text the number of
    words before it (``first``, one more entry than texts)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return range_hashes(self.data, self.start, self.end, FOLDED_BYTES if fold_case else _BYTES)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words that lies in one text, and the run's first word."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        skipped = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        start = np.arange(len(skipped)) + skipped
        return range_hashes(hashes, start, start + size), start


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    word = ~separators[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))
