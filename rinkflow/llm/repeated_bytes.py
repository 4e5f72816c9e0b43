"""Removes every byte of long strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated if it starts at two places, in one
text or in two.  Exact search for them runs in these steps:

1. In each window of ``length`` bytes, the short gram with the smallest hash
   is its anchor.  Equal windows have equal anchors, and neighbouring windows
   mostly share one, so anchors are some 70 times fewer than windows.
2. Anchors that occur once cannot lie in a repeated window and are dropped.
3. The others are grouped by gram, with the text of the windows around them.
   Windows of a group with equal hashes are repeated.
4. Their union is cut from the texts.

Equal texts count as one in all steps and are cut as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.staging import is_marked, marked_rows, marks, staged
from rinkflow.llm.words import mix, text_slices

#: Bytes of an anchor gram.
GRAM = 64

#: Text bytes hashed at once; small enough for the processor's cache.
SLICE = 300_000

_POSITION = np.uint64((1 << 31) - 1)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position; the last ``length - 1`` positions have none.

    Hashes of 1, 2, 4, ... bytes are joined pairwise; the binary digits of
    ``length`` say which of them to append.
    """
    part = mix(data.astype(np.uint64) + np.uint64(1))
    out, done, width = None, 0, 1
    while True:
        if length & width:
            here = part[done:]
            out = here.copy() if out is None else _joined(out[:len(here)], here)
            done += width
        if width * 2 > length:
            return out[:max(0, len(data) - length + 1)]
        part = _joined(part[:-width], part[width:]) if len(part) > width else part[:0]
        width *= 2


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9FB21C651E98DF25)
    out ^= out >> np.uint64(32)
    out += right
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes, its anchor's position; and the hashes of all grams."""
    hashes = window_hashes(data, GRAM)
    low = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    return (low & _POSITION).astype(np.int64), hashes


def _windows(offsets: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which windows lie within one text."""
    inside = np.zeros(max(0, total - length + 1), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[start:max(start, end - length + 1)] = True
    return inside


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Anchor hash, text number, first window and number of windows, for windows that share an anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    anchor, hashes = anchors(data, length)
    at = np.flatnonzero(_windows(offsets, length, len(data)))
    text = np.searchsorted(offsets, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return hashes[anchor[at[first]]].view(np.int64), text[first], at[first], np.diff(np.append(first, len(at)))


def _new_texts(batch: pa.RecordBatch, seen: set[int]) -> pa.RecordBatch:
    """Rows whose text (by the key in the first column) has not come before."""
    keep = []
    for key in batch.column(0).to_pylist():
        keep.append(key not in seen)
        seen.add(key)
    return batch.filter(pa.array(keep, pa.bool_()))


def _grams(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in text_slices(_new_texts(batch, seen), "text", SLICE):
                gram, _, _, _ = _anchor_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(gram)], ["gram"])
    return find


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values that come more than once in a sorted column, once each."""
    last, told = None, False
    for batch in batches:
        values = batch.column(0).to_numpy()
        if not len(values):
            continue
        if last is not None:
            values = np.concatenate(([last], values))
        again = np.unique(values[1:][values[1:] == values[:-1]])
        if told and len(again) and again[0] == last:
            again = again[1:]
        told = bool(len(again) and again[-1] == values[-1]) or (told and last == values[-1])
        last = values[-1]
        yield pa.RecordBatch.from_arrays([pa.array(again)], ["gram"])


def _contexts(length: int, shared):
    """Anchors that may be repeated, with the bytes of their windows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows = _new_texts(batch, seen)
            for row, size, data, offsets in text_slices(rows, "text", SLICE):
                gram, text, first, count = _anchor_runs(data, offsets, length)
                some = marks(shared.value, gram)
                gram, text, first, count = gram[some], text[some], first[some], count[some]
                raw = data.tobytes()
                bytes_ = [raw[a:a + n + length - 1] for a, n in zip(first.tolist(), count.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), rows.column(0).slice(row, size).take(pa.array(text)), pa.array(first - offsets[text]), pa.array(bytes_, pa.binary())],
                    ["gram", "key", "start", "bytes"])
    return find


def _repeats(length: int):
    """Spans of repeated windows, from contexts sorted by gram.

    Of a gram that goes on in the next batch, one window of each content is
    carried over, so memory does not grow with the number of copies.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # gram, hash, key, start, told
        for batch in batches:
            if batch.num_rows == 0:
                continue
            contexts = batch.column(3).to_pylist()
            sizes = np.array([len(c) for c in contexts], np.int64)
            begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            hashes = window_hashes(np.frombuffer(b"".join(contexts), np.uint8), length)
            count = sizes - length + 1
            row = np.repeat(np.arange(len(sizes)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            gram, key, start = (batch.column(i).to_numpy()[row] for i in range(3))
            now = gram, hashes[begins[row] + step], key, start + step, np.zeros(len(row), bool)
            if held is not None:
                now = tuple(np.concatenate(x) for x in zip(held, now))
            order = np.lexsort((now[1], now[0]))
            gram, hashes, key, start, told = (x[order] for x in now)
            new = np.concatenate(([True], (gram[1:] != gram[:-1]) | (hashes[1:] != hashes[:-1])))
            group = np.cumsum(new) - 1
            several = np.bincount(group)[group] > 1
            yield _spans(key[several & ~told], start[several & ~told], length)
            goes_on = new & (gram == gram[-1])
            # A window that was told stays told; one that is alone may still find its like.
            held = gram[goes_on], hashes[goes_on], key[goes_on], start[goes_on], (told | several)[goes_on]
    return find


def _spans(key: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """Windows of equal keys and following starts as (key, start, end)."""
    order = np.lexsort((start, key))
    key, start = key[order], start[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key))[:len(first)] - 1
    return pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(start[first]), pa.array(start[last] + length)], ["key", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the spans of each text: bytes removed, number of removed runs, and what is left."""
    for batch in batches:
        removed, runs, digests = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
            raw, at, kept, count = (text.as_py() or "").encode(), 0, [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                if span["start"] > at or not count:
                    kept.append(raw[at:span["start"]])
                    count += 1
                at = max(at, span["end"])
            kept.append(raw[at:])
            left = b"".join(kept)
            removed.append(len(raw) - len(left))
            runs.append(count)
            digests.append(hashlib.sha256(left).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Remove all strings of ``length`` UTF-8 bytes that start at more than one place.

    Returns one row per input row: the id column, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the remaining
    bytes, joined).  Strings are judged on the input, not on what is left, and
    never cross texts.  Null texts are empty; texts shorter than ``length``
    stay.  Rows that repeat a text, or an id and a text, are copies of each
    other.
    """
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.xxhash64(value).alias("key"), value.alias("text"), F.col(id_column).alias("id"))
    texts = rows.select("key", "text").where(F.octet_length("text") >= length)

    grams = texts.mapInArrow(_grams(length), "gram long")
    repeated = grams.repartition(width, "gram").sortWithinPartitions("gram").mapInArrow(_repeated, "gram long")
    shared = spark.sparkContext.broadcast(marked_rows(repeated))
    contexts = texts.mapInArrow(_contexts(length, shared), "gram long, key long, start long, bytes binary")
    spans = staged(contexts.repartition(width, "gram").sortWithinPartitions("gram")
                   .mapInArrow(_repeats(length), "key long, start long, end long"), "spans")
    copies = texts.groupBy("key").agg(F.count("*").alias("places"), F.max(F.octet_length("text")).cast("long").alias("end"))
    copies = copies.where("places > 1").select("key", F.lit(0).cast("long").alias("start"), "end")
    cuts = staged(spans.unionAll(copies).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "cuts")

    # Texts without cuts are finished where they lie; only the others meet their spans.
    size = F.octet_length("text").cast("long")
    flagged = rows.withColumn("marked", is_marked(spark, marked_rows(cuts.select("key")), F.col("key")))
    whole = flagged.where("NOT marked").select("id", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                               F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    joined = flagged.where("marked").join(cuts, "key", "left").select("id", "text", F.coalesce("spans", none).alias("spans"), size.alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = joined.mapInArrow(_cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return whole.unionAll(cut).withColumnRenamed("id", id_column)
