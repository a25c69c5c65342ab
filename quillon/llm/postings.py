"""Exchanging very many (hash, number) pairs between tasks in packed form.

A corpus has about as many windows or shingles as words, so a row for each would cost far more
than the text itself. Here a task sorts the pairs of a few thousand documents by hash and sends
them as compressed blocks, one for each slice of the hash range. The number of slices follows
the size of the corpus, so that a slice fits in a task at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that a task sorts together, and those that a slice should receive.
BATCH_PAIRS = 1 << 20
SLICE_PAIRS = 1 << 20
BLOCK_DDL = "slice long, pairs long, block binary"
_BLOCK = pa.schema([("slice", pa.int64()), ("pairs", pa.int64()), ("block", pa.binary())])
_CODEC = "zstd"


def slices_for(documents: DataFrame, text: str, pairs_per_byte: float) -> int:
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + int(size * pairs_per_byte / SLICE_PAIRS)


def pack(hashes: np.ndarray, numbers: np.ndarray) -> bytes:
    """``hashes`` must rise: their differences are small. Numbers repeat, so each is written once,
    with a place for every pair. Equal bytes of a column are put together."""
    distinct, places = np.unique(numbers, return_inverse=True)
    columns = [np.diff(hashes, prepend=np.uint64(0)), np.diff(distinct, prepend=distinct[:0].dtype.type(0)), places.astype(np.uint32)]
    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
    return len(distinct).to_bytes(4, "little") + pa.compress(planes, codec=_CODEC, asbytes=True)


def unpack(pairs: int, block: bytes) -> tuple[np.ndarray, np.ndarray]:
    distinct = int.from_bytes(block[:4], "little")
    planes = pa.decompress(block[4:], decompressed_size=12 * pairs + 8 * distinct, codec=_CODEC, asbytes=True)
    columns, at = [], 0
    for size, kind in ((pairs, np.uint64), (distinct, np.int64), (pairs, np.uint32)):
        width = np.dtype(kind).itemsize
        part = np.frombuffer(planes, np.uint8, size * width, at).reshape(width, size)
        columns.append(part.T.copy().view(kind).ravel())
        at += size * width
    return np.cumsum(columns[0]), np.cumsum(columns[1])[columns[2]]


def blocks(keys: np.ndarray, hashes: np.ndarray, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One block for each slice named in ``keys``."""
    order = np.lexsort((hashes, keys))
    keys, hashes, numbers = keys[order], hashes[order], numbers[order]
    edges = np.flatnonzero(np.diff(keys)) + 1
    rows = [
        (int(keys[i]), j - i, pack(hashes[i:j], numbers[i:j].astype(np.int64)))
        for i, j in zip([0, *edges.tolist()], [*edges.tolist(), len(keys)])
        if j > i
    ]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK.types)] if rows else [[], [], []], schema=_BLOCK)


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of the hash range, from 0; equal hashes share one."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def pairs_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a slice's blocks."""
    parts = [unpack(n, b) for n, b in zip(table["pairs"].to_pylist(), table["block"].to_pylist())]
    return np.concatenate([h for h, _ in parts]), np.concatenate([n for _, n in parts])
