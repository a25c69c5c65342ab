"""Adding computed columns to a DataFrame through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 512


def chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``CHUNK_BYTES`` of text each. A longer text is a slice
    of its own, never cut, so that memory follows the longest text and not the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = int(np.searchsorted(ends, before + CHUNK_BYTES, "right"))
            stop = min(max(stop, row + 1), row + CHUNK_ROWS)
            yield batch.slice(row, stop - row)
            row = stop


def with_columns(
    df: DataFrame, text: str, added: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, which ``compute`` returns for each
    slice of rows. Columns of ``df`` that already have one of these names are replaced."""
    new = StructType.fromDDL(added)
    replaced = {name.lower() for name in new.names}
    kept = [name for name in df.columns if name.lower() not in replaced]
    schema = StructType([df.schema[name] for name in kept] + new.fields)
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            arrays = [pa.array(x, t) if not isinstance(x, pa.Array) else x.cast(t) for x, t in zip(compute(part), types)]
            yield pa.RecordBatch.from_arrays([part.column(name) for name in kept] + arrays, names=schema.names)

    return df.mapInArrow(run, schema)
