"""Aligns the tokens that two tokenizers make of one text.

Tokens of both sides that end at the same byte cut a text into groups; within
a group no smaller parts correspond.  The cuts are found by dividing: look
for a shared end near the middle of an interval, bisecting the other side's
ends, and go on with both halves until an interval has no shared end left.
Intervals of many texts are divided at the same time, so the work is done in
array operations.

Token pairs that end together are counted over the whole corpus.  Of two such
tokens, one is always a suffix of the other, so the number of different pairs
is bounded by the vocabularies, however large the corpus is: a few hundred
thousand for vocabularies of 50,000 and 32,000.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rinkflow.llm.columns import strings, with_text_columns
from rinkflow.llm.packing import ByteLevelEncoder

#: Characters that the piece tokenizer gets at once; its working memory is many times their size.
PIECE_CHARACTERS = 200_000


class ByteLevelTokens:
    """Ids of a byte-level tokenizer JSON file, and the bytes of each id.  Special tokens' strings are plain text."""

    def __init__(self, path: str):
        self.path = path
        self.encoding = ByteLevelEncoder(path).encoding
        self.bytes = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(t) for t in texts]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # runs of millions of blanks
            tokenizer = Tokenizer.from_file(self.path)
            tokenizer.encode_special_tokens = True
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokens:
    """Ids of a sentencepiece model, which puts a space before each text, and the bytes of each id."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # Where no piece holds a space after another character, no merge crosses such a place.
        self.divisible = not any(re.search(r"[^ ] ", p.replace("▁", " ")) for p in pieces)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        parts, of = [], []
        for i, text in enumerate(texts):
            start = 0
            while self.divisible and len(text) - start > PIECE_CHARACTERS:
                space = re.compile(r"(?<=[^ ]) ").search(text, start + PIECE_CHARACTERS)
                if space is None:
                    break
                parts.append(text[start:space.start()])
                of.append(i)
                start = space.end()
            parts.append(text[start:])
            of.append(i)
        ids = [np.array(p, np.int64) for p in self.model.encode(parts, num_threads=1)]
        if len(parts) == len(texts):
            return ids
        edges = np.searchsorted(of, np.arange(len(texts) + 1)).tolist()
        return [np.concatenate(ids[a:b]) for a, b in zip(edges, edges[1:])]


def shared_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that ``b`` holds too; both are ascending.

    ``first`` and ``last`` are positions in ``a`` of intervals that end in a shared value.
    """
    found = [last]
    low, high, reach = first, last, np.ones(len(first), np.int64)
    while True:
        some = low < high
        low, high, reach = low[some], high[some], reach[some]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle = (low + high) // 2
        start, stop = np.maximum(low, middle - reach), np.minimum(high, middle + reach + 1)
        # Bisect b for all ends within reach of the middles, and take the nearest shared one.
        sizes = stop - start
        at = np.cumsum(sizes) - sizes
        near = np.repeat(start - at, sizes) + np.arange(sizes.sum())
        values = a[near]
        place = np.searchsorted(b, values)
        shared = b[np.minimum(place, len(b) - 1)] == values
        distance = np.where(shared, np.abs(near - np.repeat(middle, sizes)) * 2 + (near > np.repeat(middle, sizes)), np.iinfo(np.int64).max)
        best = np.minimum.reduceat(distance, at)
        hit = best < np.iinfo(np.int64).max
        cut = middle[hit] + np.where(best[hit] & 1, 1, -1) * (best[hit] >> 1)
        found.append(cut)
        wider = ~hit & ((start > low) | (stop < high))
        low, high, reach = (np.concatenate(parts) for parts in (
            (low[hit], cut + 1, low[wider]), (cut, high[hit], high[wider]), (np.ones(2 * len(cut), np.int64), reach[wider] * 4)))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Add the alignment of each text's tokens under two tokenizers.

    ``byte_level`` and ``pieces`` are the paths of a byte-level tokenizer JSON
    file (A) and of a sentencepiece model (B) that every executor can open.
    Both see the text after one space.  Adds ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of A and B in order)
    and ``pairs`` (per two tokens that end together, A's id times 2**32 plus
    B's).  Null and empty texts, and texts that a tokenizer does not give
    back byte for byte, have no tokens.  Columns that already have these
    names are replaced; all rows stay.
    """
    loaded: list = []

    def align(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        if not loaded:
            sides = ByteLevelTokens(byte_level), PieceTokens(pieces)
            # Each id as text, followed by what separates it from the next: within its side, and at the end of its side.
            listed = [f"{i}{mark}" for side, end in zip(sides, "|;") for mark in ("," + end) for i in range(len(side.bytes))]
            loaded.extend((*sides, [np.array(list(map(len, side.bytes))) for side in sides], listed))
        a_side, b_side, lengths, listed = loaded
        whole, edges = data.tobytes(), offsets.tolist()
        texts = strings(data, offsets)
        a_ids, b_ids = a_side.ids([" " + t for t in texts]), b_side.ids(texts)
        for i, (begin, end) in enumerate(zip(edges, edges[1:])):
            expected = b" " + whole[begin:end]
            if begin == end or any(b"".join(map(side.bytes.__getitem__, ids[i].tolist())) != expected
                                   for side, ids in ((a_side, a_ids), (b_side, b_ids))):
                a_ids[i] = b_ids[i] = np.zeros(0, np.int64)
        n_a, n_b = (np.array(list(map(len, ids)), np.int64) for ids in (a_ids, b_ids))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        last = np.cumsum(n_a)
        filled = n_a > 0
        a_ends, b_ends = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
        a_cut = shared_ends(a_ends, b_ends, (last - n_a)[filled], last[filled] - 1)
        b_cut = np.searchsorted(b_ends, a_ends[a_cut])
        group_edges = np.concatenate(([0], np.searchsorted(a_cut, last)))
        # Lay out each group's ids of A, then those of B.
        sizes_a, sizes_b = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
        codes = np.empty(len(a) + len(b), np.int64)
        closing_a, closing_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closing_a[a_cut] = closing_b[b_cut] = 1
        codes[np.arange(len(a)) + np.repeat(b_cut + 1 - sizes_b, sizes_a)] = a + closing_a * len(a_side.bytes)
        codes[np.arange(len(b)) + np.repeat(a_cut + 1, sizes_b)] = b + closing_b * len(b_side.bytes) + 2 * len(a_side.bytes)
        code_edges = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
        groups = ["".join(map(listed.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(code_edges, code_edges[1:])]
        pairs = pa.ListArray.from_arrays(pa.array(group_edges, pa.int32()), pa.array((a[a_cut] << 32) + b[b_cut]))
        return [pa.array(n_a), pa.array(n_b), pa.array(np.diff(group_edges)), pa.array(groups, pa.string()), pairs]

    return with_text_columns(docs, text, "n_a long, n_b long, n_groups long, groups string, pairs array<long>", align)


def with_pair_counts(aligned: DataFrame, pairs: str = "pairs") -> DataFrame:
    """Replace the pairs of ``align_tokens`` by how often they occur in all texts.

    Adds ``n_links`` (pairs of the text), ``n_best`` (those that are the most
    frequent pair of their B id, ties included) and ``count_sum`` (over the
    text's pairs, of their occurrences in all texts).  ``aligned`` is read
    twice, so it should be a stored table.
    """
    spark = aligned.sparkSession
    counted = aligned.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).toArrow()
    # The module's description says why this table stays small.
    keys, counts = (counted.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    b_ids = keys & 0xFFFFFFFF
    highest = np.zeros(int(b_ids.max()) + 1 if len(b_ids) else 0, np.int64)
    np.maximum.at(highest, b_ids, counts)
    shared = spark.sparkContext.broadcast((keys, counts, counts == highest[b_ids]))
    kept = [f for f in aligned.schema if f.name.lower() not in {pairs.lower(), "n_links", "n_best", "count_sum"}]
    names = [f.name for f in kept] + ["n_links", "n_best", "count_sum"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(pairs))
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.searchsorted(keys, column.flatten().to_numpy())
            ends = np.cumsum(sizes)
            sums = [np.concatenate(([0], np.cumsum(values[at], dtype=np.int64))) for values in (best, counts)]
            added = [sizes] + [s[ends] - s[ends - sizes] for s in sums]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(f.name)) for f in kept] + [pa.array(c) for c in added], names)

    return aligned.mapInArrow(look_up, T.StructType(kept + [T.StructField(n, T.LongType()) for n in names[len(kept):]]))
