"""Personal data: fixed patterns, and contexts learned from what they find.

Matches of the fixed patterns are seeds.  The words right before seeds are
candidate contexts; those that seldom precede anything else stay.  Contexts
and the tokens that follow them form a graph, which Spark scores in rounds:
a context is as good as the tokens it introduces, a token as good as the
contexts it follows.  Good contexts then reveal identifiers whose format no
fixed pattern knows.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.columns import strings, with_text_columns
from rinkflow.llm.spans import Covered, KindSpans, Span, span_columns
from rinkflow.llm.staging import staged
from rinkflow.llm.words import Words, grams, split_words, text_slices

#: Kinds of personal data, in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone")

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: A context needs seeds of one kind in at least this many places, and one in ``SEED_SHARE`` of all seeds.
LEAST_SEEDS = 20
SEED_SHARE = 10_000

#: Share of a context's uses that introduce seeds: to enter the graph, and to be trusted after scoring.
ENTRY_SCORE = 0.2
TRUSTED_SCORE = 0.8

ROUNDS = 3


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def fixed_matches(text: str) -> list[Span]:
    """(start, kind number, end) of emails, IPv4 addresses, card and phone numbers."""
    found: list[Span] = []
    last = 0
    for domain in _DOMAIN.finditer(text):
        # The local part is the run of its characters before the @, as far as the last address.
        begin = domain.start()
        while begin > last and text[begin - 1] in _LOCAL_PART:
            begin -= 1
        if begin < domain.start():
            last = domain.end()
            found.append((begin, 0, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() <= 40:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return found


_MARKS = np.zeros(256, bool)
_MARKS[[*range(0x30, 0x3A), 0x40]] = True


def _marked(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a digit or @, without which nothing can match."""
    return np.diff(np.concatenate(([0], np.cumsum(_MARKS[data], dtype=np.int64)))[offsets]) > 0


def _contexts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the hashes of the one and the two words before it."""
    one, two = np.zeros(len(words.hashes), np.uint64), np.zeros(len(words.hashes), np.uint64)
    one[1:] = grams(words.hashes, 1)[:-1]
    two[2:] = grams(words.hashes, 2)[:-1]
    one[words.first[words.counts > 0]] = 0
    two[words.first[words.counts > 0]] = 0
    two[words.first[words.counts > 1] + 1] = 0
    return one, two


def _seed_contexts(text: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, text):
                before, kinds = [], []
                texts = strings(data, offsets)
                for i in np.flatnonzero(_marked(data, offsets)):
                    for start, kind, _ in fixed_matches(texts[i]):
                        # A stand-in word after the last words before the seed takes their contexts.
                        before.append(" ".join(texts[i][max(0, start - 200):start].split()[-2:]).encode() + b" x")
                        kinds.append(kind)
                ends = np.concatenate(([0], np.cumsum([len(b) for b in before]))).astype(np.int64)
                words = split_words(np.frombuffer(b"".join(before), np.uint8), ends, SPACES)
                at = words.first + words.counts - 1
                for hashes in _contexts(words):
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(kinds, pa.int64())], ["context", "kind"])
    return find


def _uses(contexts, text: str, tokens: bool):
    """How often each context occurs before any word, or the (context, token) pairs themselves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = contexts.value
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, text):
                words = split_words(data, offsets, SPACES)
                for hashes in _contexts(words):
                    at = np.flatnonzero(np.isin(hashes, known))
                    values = pa.array(hashes[at].view(np.int64))
                    if tokens:
                        yield pa.RecordBatch.from_arrays([values, pa.array([_token(data, words, i)[2] for i in at], pa.string())], ["context", "token"])
                    else:
                        values, uses = np.unique(hashes[at].view(np.int64), return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(uses)], ["context", "uses"])
    return count


def _token(data: np.ndarray, words: Words, i: int) -> tuple[int, int, str]:
    """Byte span and text of a word without the punctuation around it."""
    start, end = int(words.starts[i]), int(words.ends[i])
    raw = data[start:end].tobytes()
    left = len(raw) - len(raw.lstrip(b"\"'([{<:;,."))
    raw = raw[left:].rstrip(b"\"')]}>:;,.!?")
    return start + left, start + left + len(raw), raw.decode("utf-8", "replace")


def _identifier(token: str) -> bool:
    """Whether a token could identify someone: six or more characters with four digits, or an @."""
    return len(token) >= 6 and ("@" in token[1:] or sum(c.isdigit() for c in token) >= 4)


def _kind(token: str) -> int | None:
    """Kind of a token that is one fixed match as a whole."""
    return next((kind for start, kind, end in fixed_matches(token) if start == 0 and end == len(token)), None)


def trusted_contexts(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """Contexts that almost always introduce one kind of personal data: hash to kind number.

    At most ``SEED_SHARE`` contexts of each length and kind can have enough
    seeds, so the tables that the driver hands to tasks are bounded.
    """
    spark = docs.sparkSession
    seeds = staged(docs.select(text).mapInArrow(_seed_contexts(text), "context long, kind long")
                   .where("context != 0").groupBy("context", "kind").count(), "seeds")
    total = seeds.agg(F.sum("count")).first()[0] or 0
    strong = {(r.context, r.kind): r["count"] for r in seeds.where(F.col("count") >= max(LEAST_SEEDS, total / SEED_SHARE)).collect()}

    def known(pairs) -> np.ndarray:
        return np.unique(np.array([c for c, _ in pairs], np.int64)).view(np.uint64)

    if strong:
        shared = spark.sparkContext.broadcast(known(strong))
        uses = docs.select(text).mapInArrow(_uses(shared, text, False), "context long, uses long").groupBy("context").agg(F.sum("uses").alias("uses"))
        uses = {r.context: r.uses for r in uses.collect()}
        strong = {k: n for k, n in strong.items() if n >= ENTRY_SCORE * uses.get(k[0], n)}
    if not strong:
        return {}

    shared = spark.sparkContext.broadcast(known(strong))
    kind_of = F.udf(_kind, "long")
    edges = staged(docs.select(text).mapInArrow(_uses(shared, text, True), "context long, token string")
                   .groupBy("context", "token").count().withColumn("seed", kind_of("token"))
                   .withColumn("open", F.udf(_identifier, "boolean")("token")), "edges")
    seeds = edges.select("token", F.col("seed").alias("kind")).where("kind IS NOT NULL").distinct().withColumn("score", F.lit(1.0))
    scores = seeds
    for _ in range(ROUNDS):
        uses = edges.groupBy("context").agg(F.sum("count").alias("uses"))
        contexts = (edges.join(scores, "token").groupBy("context", "kind").agg(F.sum(F.col("count") * F.col("score")).alias("good"))
                    .join(uses, "context").select("context", "kind", (F.col("good") / F.col("uses")).alias("trust")))
        found = (edges.where("open AND seed IS NULL").join(contexts, "context").groupBy("token", "kind")
                 .agg((1 - F.exp(F.sum(F.log(1.0001 - F.col("trust"))))).alias("score")).where("score >= 0.5"))
        scores = staged(seeds.unionAll(found), "scores")
    best = contexts.where(F.col("trust") >= TRUSTED_SCORE).groupBy("context").agg(F.max_by("kind", "trust").alias("kind"))
    return {r.context: r.kind for r in best.collect()}


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the personal data of each text to ``docs``.

    New columns: ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (matches
    of the fixed patterns), ``base_spans`` and ``spans``.  Both span columns
    list ``kind:start:end`` in code points, comma-joined by start; ``spans``
    adds identifiers found by their context where no fixed match lies.

    Null and empty texts have no personal data.
    """
    learned = trusted_contexts(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast((np.array(sorted(learned), np.int64).view(np.uint64), learned))

    def scan(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        known, kinds = shared.value
        more: dict[int, list[Span]] = {}
        if len(known):
            words = split_words(data, offsets, SPACES)
            # Characters before each byte: all bytes but those that continue a character.
            characters = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
            for hashes in _contexts(words):
                for i in np.flatnonzero(np.isin(hashes, known)):
                    start, end, token = _token(data, words, i)
                    if _identifier(token):
                        row = int(np.searchsorted(offsets, start, "right")) - 1
                        begin = int(characters[start] - characters[offsets[row]])
                        more.setdefault(row, []).append((begin, kinds[int(hashes[i:i + 1].view(np.int64)[0])], begin + len(token)))
        out = KindSpans(KINDS)
        texts, marked = strings(data, offsets), _marked(data, offsets).tolist()
        for row, value in enumerate(texts):
            base = fixed_matches(value) if marked[row] else []
            covered = Covered(base)
            out.add(base, [m for m in sorted(set(more.get(row, []))) if not covered.meets(m[0], m[2])])
        return out.arrays()

    return with_text_columns(docs, text, span_columns(KINDS), scan)
