"""Text spans of several kinds: counts, listings and replacement."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rinkflow.llm.columns import with_text_columns

Span = tuple[int, int, int]


def span_columns(kinds: tuple[str, ...]) -> str:
    """Schema of the columns that ``KindSpans`` gives."""
    return ", ".join([f"n_{k} long" for k in kinds] + ["base_spans string", "spans string"])


class Covered:
    """The characters that some spans cover, as disjoint stretches."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Whether any character from ``start`` to ``end`` is covered."""
        last = bisect_left(self.starts, end) - 1
        return last >= 0 and self.ends[last] > start


class KindSpans:
    """Collects, per text, fixed matches and added ones as (start, kind number, end)."""

    def __init__(self, kinds: tuple[str, ...]):
        self.kinds = kinds
        self.counts: list[list[int]] = [[] for _ in kinds]
        self.base: list[str] = []
        self.all: list[str] = []

    def add(self, base: list[Span], more: list[Span]) -> None:
        for number, counts in enumerate(self.counts):
            counts.append(sum(kind == number for _, kind, _ in base))
        self.base.append(self._listed(base))
        self.all.append(self._listed(base + more) if more else self.base[-1])

    def _listed(self, spans: list[Span]) -> str:
        return ",".join(f"{self.kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))

    def arrays(self) -> list[pa.Array]:
        return [pa.array(c, pa.int64()) for c in self.counts] + [pa.array(self.base, pa.string()), pa.array(self.all, pa.string())]


def replaced(docs: DataFrame, spans: str, text: str, mark: str) -> DataFrame:
    """Replace the listed spans of each text by ``mark``; overlapping spans are joined.

    Texts without spans, null texts among them, stay as they are.
    """
    def cut(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        old = rows.column(rows.schema.get_field_index(text)).to_pylist()
        listed = rows.column(rows.schema.get_field_index(spans)).to_pylist()
        out = []
        for value, marks in zip(old, listed):
            if value is not None and marks:
                parts, at = [], 0
                for start, end in sorted(tuple(map(int, m.split(":")[1:])) for m in marks.split(",")):
                    if start >= at:
                        parts += [value[at:start], mark]
                    at = max(at, end)
                value = "".join(parts) + value[at:]
            out.append(value)
        return [pa.array(out, pa.string())]

    order = docs.columns
    return with_text_columns(docs, text, f"`{text}` string", cut).select(*[f"`{c}`" for c in order])
