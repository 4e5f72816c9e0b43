"""Packs tokenised documents into training sequences of a fixed length.

Documents become pieces of at most one sequence.  Packing works on the
histogram of piece lengths, not on pieces: lengths are placed longest first,
each into the open packing pattern with the most room (shortest pack first),
and a pattern counts how many sequences follow it.  The histogram and the
patterns are bounded by the sequence length, however many documents there
are.  Pieces then find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkflow.llm.columns import strings
from rinkflow.llm.staging import staged
from rinkflow.llm.words import text_slices

#: How byte-level vocabularies split text before merging.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteLevelEncoder:
    """Token ids of a byte-level tokenizer JSON file.

    The file's vocabulary runs in a faster library with the same ids; texts
    that it refuses (runs of millions of blanks) go through the file's own.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # The file writes each byte as a printable character: itself if printable, else one from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}
        self.path = path
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)
        except ValueError:
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


class Patterns:
    """Packing patterns for a histogram of piece lengths.

    ``slots`` lists, per pattern and length, which ranks of that length go
    where: ``(length, first_rank, end_rank, first_sequence, per_sequence,
    offset)``.  Rank ``r`` lies in sequence ``first_sequence +
    (r - first_rank) // per_sequence``.
    """

    def __init__(self, histogram: dict[int, int], size: int):
        # Open patterns by room left: [number of sequences, [(length, how many), ...]].
        rooms: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
        for length in sorted(histogram, reverse=True):
            left = histogram[length]
            while left:
                room = max((r for r in rooms if r >= length and rooms[r]), default=None)
                if room is None:
                    # No open pattern has room: open as few sequences as hold the rest.
                    times = size // length
                    for count, some in ((left // times, times), (int(left % times > 0), left % times)):
                        if count:
                            rooms[size - some * length].append((count, [(length, some)]))
                    break
                count, pattern = rooms[room].pop()
                used = min(count, left)
                if count > used:
                    rooms[room].append((count - used, pattern))
                filled = pattern[:-1] + [(length, pattern[-1][1] + 1)] if pattern[-1][0] == length else pattern + [(length, 1)]
                rooms[room - length].append((used, filled))
                left -= used
        self.slots: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        rank: dict[int, int] = defaultdict(int)
        for count, pattern in (p for room in sorted(rooms) for p in rooms[room]):
            offset = 0
            for length, times in pattern:
                self.slots.append((length, rank[length], rank[length] + count * times, self.sequences, times, offset))
                rank[length] += count * times
                offset += length * times
            self.sequences += count


def _pieces(path: str, size: int, end_token: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(path)
        end = np.array([end_token], np.uint32)
        task = TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for batch in batches:
            for row, rows, data, offsets in text_slices(batch, "text"):
                out = []
                for i, text in enumerate(strings(data, offsets)):
                    ids = np.concatenate((encoder.ids(text), end))
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        out.append((i, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), task, ranks[len(piece)]))
                        ranks[len(piece)] += 1
                columns = np.array(out, np.int64).reshape(-1, 7).T
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + columns[0])), *map(pa.array, columns[1:])],
                                                 ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"])
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text",
                   size: int = 2048, end_token: int = 1) -> DataFrame:
    """Pack all texts into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer JSON file that every
    executor can open.  Each text's ids are followed by ``end_token``; null
    and empty texts are that token alone.  Texts of more than ``size`` tokens
    are cut into full pieces and a rest.  Returns one row per piece: the id
    column, ``start`` (tokens of the text before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence, without
    gaps from 0).  Rows that repeat an id are packed each on its own.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    pieces = staged(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(
        _pieces(tokenizer, size, end_token),
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, task long, task_rank long"), "pieces")
    # One row per task and length: ranks within tasks become ranks over all pieces of a length.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("count")).withColumnRenamed("length", "of")
    counts = staged(counts, "lengths")
    histogram = {r.of: r.total for r in counts.groupBy("of").agg(F.sum("count").alias("total")).collect()}
    before = counts.select("of", F.col("task").alias("by"), F.expr(
        "coalesce(sum(count) OVER (PARTITION BY of ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("before"))
    ranked = pieces.join(before, (F.col("length") == F.col("of")) & (F.col("task") == F.col("by")))
    ranked = ranked.withColumn("rank", F.col("task_rank") + F.col("before"))
    slots = docs.sparkSession.createDataFrame(
        Patterns(histogram, size).slots,
        "slot_length long, first_rank long, end_rank long, first_sequence long, times long, first_offset long")
    place = (F.col("rank") - F.col("first_rank"))
    return ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank"))
                       & (F.col("rank") < F.col("end_rank"))).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.floor(place / F.col("times"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + place % F.col("times") * F.col("length")).cast("long").alias("offset"))
