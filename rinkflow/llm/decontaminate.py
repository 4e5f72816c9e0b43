"""Finds test passages in training texts with one full-text index per shard.

A shard is a run of texts within a task.  Its words become a sequence of
vocabulary numbers of the benchmark; stretches too short to hold a test
phrase are left out, and the rest is indexed (``fm_index``).  All phrases are
searched backwards at once, located, and their spans merged per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.columns import with_text_columns
from rinkflow.llm.fm_index import FmIndex
from rinkflow.llm.words import split_words

#: ASCII bytes that are no letter or digit; all other bytes belong to words.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]).translate(None, bytes(range(0x41, 0x5B)))

#: Benchmark characters searched in one pass; a larger benchmark takes more passes.
BLOCK_CHARS = 20_000_000

#: Text bytes per index.
SHARD_BYTES = 1_500_000


class Phrases:
    """Distinct windows of ``n`` words of test items, as rows of vocabulary numbers from 1."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        data = [(text or "").encode() for _, text in items]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in data]))).astype(np.int64)
        words = split_words(np.frombuffer(b"".join(data), np.uint8), offsets, NOT_ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple[int, ...], set[str]] = {}
        for (item, _), first, count in zip(items, words.first.tolist(), words.counts.tolist()):
            sequence = (numbers[first:first + count] + 1).tolist()
            for i in range(max(1, count - n + 1) if count else 0):
                names = found.setdefault(tuple(sequence[i:i + n]), set())
                if item is not None:
                    names.add(item)
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.rows = np.zeros((len(found), n), np.int64)
        for i, phrase in enumerate(found):
            self.rows[i, n - len(phrase):] = phrase
        self.shortest = int(self.lengths.min(initial=n))

    def occurrences(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and first words of all occurrences; ``text`` is the text each word belongs to."""
        none = np.zeros(0, np.int64)
        if not len(self.rows) or not len(words):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        # Runs of known words of one text, long enough for the shortest phrase.
        breaks = np.flatnonzero(np.concatenate(([True], (known[1:] != known[:-1]) | (text[1:] != text[:-1]), [True])))
        starts, lengths = breaks[:-1], np.diff(breaks)
        long = known[starts] & (lengths >= self.shortest)
        starts, lengths = starts[long], lengths[long]
        if not len(starts):
            return none, none
        # The runs one after the other, each followed by a 0.
        begins = np.concatenate(([0], np.cumsum(lengths + 1)))
        word = np.repeat(starts - begins[:-1], lengths + 1) + np.arange(begins[-1])
        symbols = np.append(at, 0)[word] + 1
        symbols[begins[1:] - 1] = 0
        phrase, position = FmIndex(symbols).find(self.rows, self.lengths)
        return phrase, word[position]


def _merge(spans: list[int], more: list[tuple[int, int]]) -> list[int]:
    """Union of spans, as a flat list of first and next positions in order."""
    out: list[int] = []
    for begin, end in sorted([*zip(spans[::2], spans[1::2]), *more]):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def _search(phrases, first_block: bool):
    """Column function that adds one block's findings to those of the blocks before."""
    def search(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        found = phrases.value
        words = split_words(data, offsets, NOT_ALPHANUMERIC)
        size = len(words.counts)
        text = np.repeat(np.arange(size), words.counts)
        phrase, first = found.occurrences(words.hashes, text)
        begin = first - words.first[text[first]]
        new: dict[int, list[tuple[int, int]]] = {}
        spans = [[]] * size if first_block else rows.column(rows.schema.get_field_index("hit_spans")).to_pylist()
        items = [[]] * size if first_block else rows.column(rows.schema.get_field_index("items")).to_pylist()
        names: dict[int, set[str]] = {}
        for t, p, start, end in zip(text[first].tolist(), phrase.tolist(), begin.tolist(), (begin + found.lengths[phrase]).tolist()):
            new.setdefault(t, []).append((start, end))
            names.setdefault(t, set()).update(found.items[p])
        for t in new:
            spans[t] = _merge(spans[t], new[t])
            items[t] = sorted(names[t].union(items[t]))
        hit = np.array([sum(s[1::2]) - sum(s[::2]) for s in spans], np.int64)
        return [pa.array(words.counts, pa.int64()), pa.array(hit), pa.array(spans, pa.list_(pa.int64())),
                pa.array(items, pa.list_(pa.string())), pa.array((hit > 0) & (20 * hit >= words.counts))]
    return search


def test_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  n: int = 13) -> DataFrame:
    """Add what each text shares with a benchmark to ``docs``.

    A phrase is ``n`` consecutive words of an item, or a whole shorter item.
    Words are runs of ASCII letters, digits and all non-ASCII characters;
    A-Z equal a-z.  New columns: ``n_words``, ``n_hit`` (words inside any
    phrase), ``hit_spans`` (merged pairs of first and next word number, flat),
    ``items`` (ids whose phrases occur, as sorted strings) and
    ``contaminated`` (at least one word in twenty is hit).

    Null and empty texts have no words and no hits; null and empty items are
    never found; an item without an id counts for hits but is not listed;
    repeated ids are listed once.  The benchmark is searched in blocks of
    bounded size, one pass over the texts for each.
    """
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    rows = benchmark.select(F.col(item).cast("string"), item_text)
    part = F.pmod(F.xxhash64(item, item_text), F.lit(blocks))
    for block in range(blocks):
        items = [tuple(r) for r in rows.where(part == block).collect()]
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(items, n))
        docs = with_text_columns(
            docs, text, "n_words long, n_hit long, hit_spans array<long>, items array<string>, contaminated boolean",
            _search(phrases, block == 0), SHARD_BYTES)
    return docs
