"""Removing passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark deals the hashes out by
range, finds those that occur in more than one document, and sends them back to all documents
but the first. There, overlapping repeated windows merge into the longest intervals and are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.llm import postings, words
from quillon.llm.arrow import chunks, with_columns

_HITS = pa.schema([("repeated_in", pa.int64()), ("hashes", pa.binary())])


def _later(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once with its smallest id, then the pairs that have a larger id than that."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    least = np.minimum.reduceat(ids, first)
    later = ids > np.repeat(least, np.diff(np.append(first, len(ids))))
    return hashes[first], least, hashes[later], ids[later]


def repeated_windows(documents: DataFrame, window: int, id_column: str, text: str) -> DataFrame:
    """(repeated_in, hashes): hashes of the windows of a document that also start in one with a
    smaller id, one row for each document that has any.

    A task settles repeats between its own documents itself and passes each hash on once, so a
    passage that a third of all documents share weighs no more than any other.
    """
    slices = postings.slices_for(documents, text, 1 / 6)

    def by_document(ids: np.ndarray) -> np.ndarray:
        return postings.slice_of(words.mix(ids.view(np.uint64)), slices)

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, ids = (np.concatenate(x) for x in zip(*held))
        if len(hashes):
            hashes, least, later, later_ids = _later(hashes, ids)
            # Settled pairs, in negative slices, are spread by document.
            keys = np.concatenate([postings.slice_of(hashes, slices), -1 - by_document(later_ids)])
            yield from postings.blocks(keys, np.concatenate([hashes, later]), np.concatenate([least, later_ids]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], 0
        for part in chunks(batches, text):
            table = words.split(part.column(text))
            hashes, start = table.windows(table.hashes(), window)
            held.append((hashes, part.column(id_column).to_numpy()[table.rows()[start]]))
            pairs += len(hashes)
            if pairs >= postings.BATCH_PAIRS:
                yield from dealt(held)
                held, pairs = [], 0
        if held:
            yield from dealt(held)

    def found(table: pa.Table) -> pa.Table:
        hashes, ids = postings.pairs_of(table)
        if table["slice"][0].as_py() >= 0:
            _, _, hashes, ids = _later(hashes, ids)
        return pa.Table.from_batches(postings.blocks(by_document(ids), hashes, ids))

    def gathered(table: pa.Table) -> pa.Table:
        hashes, ids = postings.pairs_of(table)
        order = np.argsort(ids, kind="stable")
        hashes, ids = hashes[order], ids[order]
        edges = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        rows = [(int(ids[i]), hashes[i:j].tobytes()) for i, j in zip(edges, edges[1:])]
        return pa.table(list(zip(*rows)), schema=_HITS)

    source = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text)
    repeated = source.mapInArrow(hashed, postings.BLOCK_DDL).groupBy("slice").applyInArrow(found, postings.BLOCK_DDL)
    return repeated.groupBy("slice").applyInArrow(gathered, "repeated_in long, hashes binary")


def remove_repeated(documents: DataFrame, window: int = 13, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``documents``, with ``text`` less every word covered by a window of
    ``window`` words that also starts in a document with a smaller id, plus ``n_words`` (before)
    and ``n_removed``.

    Windows are judged on the text as given. The white space before a removed interval stays,
    that after it goes. A null text stays null with 0 words; a text shorter than a window stays
    as it is; of rows that share an id, none counts as earlier than the others; a row without an
    id keeps its text and removes nothing elsewhere. Columns named like the added ones are replaced.
    """
    hits = repeated_windows(documents, window, id_column, text)
    hits = hits.withColumnRenamed("hashes", "__repeated")
    joined = documents.join(hits, documents[id_column] == hits["repeated_in"], "left").drop("repeated_in")

    def cut(part: pa.RecordBatch) -> list[pa.Array]:
        texts, repeated = part.column(text), part.column("__repeated")
        table = words.split(texts)
        n_words, covered = np.diff(table.first), np.zeros(len(table.start) + 1, np.int32)
        marked = np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False))
        if not len(marked):
            return [texts, n_words, np.zeros(len(n_words), np.int64)]
        hashes, start = table.windows(table.hashes(), window)
        bounds = np.searchsorted(start, table.first)
        for row in marked:
            low, high = bounds[row], bounds[row + 1]
            wanted = np.frombuffer(repeated[row].as_py(), np.uint64)
            hit = start[low:high][np.isin(hashes[low:high], wanted)]
            covered[hit] += 1
            covered[hit + window] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[table.first])
        data, offsets = words.text_bytes(texts)
        following = np.append(table.start[1:], len(data))
        last = table.first[1:][n_words > 0] - 1
        following[last] = offsets[1:][n_words > 0]
        edge = np.zeros(len(data) + 1, np.int8)
        edge[table.start[gone]] += 1
        edge[following[gone]] -= 1
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
        left = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))
        return [pc.if_else(texts.is_valid(), left, None), n_words, n_removed]

    cut_text = with_columns(joined, text, f"`{text}` string, n_words long, n_removed long", cut)
    added = {"n_words", "n_removed"}
    return cut_text.select(*[c for c in documents.columns if c.lower() not in added], "n_words", "n_removed")
