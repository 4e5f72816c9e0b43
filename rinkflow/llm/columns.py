"""Map-only operators: compute columns from a text column, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rinkflow.llm.words import SLICE_BYTES, text_slices


def with_text_columns(docs: DataFrame, text: str, fields: str,
                      compute: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], list[pa.Array]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns that ``compute`` derives from ``text``, like ``withColumn``.

    ``compute`` gets the UTF-8 bytes of some rows' texts, end to end, the
    offsets between them, and the rows themselves, and returns one array per column of ``fields`` (a
    schema string); a null text comes as an empty one.  Rows keep their
    order, and a new column replaces one of the same name.
    """
    added = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    positions = [i for i, f in enumerate(docs.schema) if f.name.lower() not in names]
    out = [f.name for f in kept] + [f.name for f in added]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, size, data, offsets in text_slices(batch, text, slice_bytes):
                rows = batch.slice(row, size)
                yield pa.RecordBatch.from_arrays([rows.column(i) for i in positions] + compute(data, offsets, rows), out)

    return docs.mapInArrow(add, T.StructType(kept + list(added)))


def strings(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The texts of a slice as Python strings."""
    whole = data.tobytes()
    ends = offsets.tolist()
    return [whole[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
