"""Secret scan: fixed patterns, and a compression test for unknown formats.

A candidate is a long token of credential characters shortly after a name
with a sensitive word, as in ``name=value``, ``name = "value"`` or prose.  Its novelty is the number of bytes by which it lengthens the
zstandard frame of the text before it, with a dictionary of the identifiers
and words that surround candidates everywhere in the corpus.  Ordinary
identifiers and words are cheap to encode; random keys are not.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.columns import strings, with_text_columns
from rinkflow.llm.spans import Covered, KindSpans, span_columns
from rinkflow.llm.words import text_slices

#: Kinds of secrets, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")

ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

#: A word that announces a credential, anywhere in a name.
SENSITIVE = re.compile(r"passw|secret|token|api|key|credential|bearer|auth|private|signature", re.I | re.A)

#: A run of credential characters that can hold a value; ``name=value`` is one run.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{16,}+", re.A)

#: Parts of a run between equals signs; those at its end are padding.
PART = re.compile(r"[^=]++(?:=++\Z)?")

#: Characters of names, and characters that cannot stand between a name and its value.
NAME_CHARACTERS = frozenset(string.ascii_letters + string.digits + "_.-")
VALUE_CHARACTERS = NAME_CHARACTERS | frozenset("+/")

#: Most characters between a name and its value.
GAP = 24

#: Characters of surrounding text a candidate is measured against.
CONTEXT = 400

#: Size of the identifier dictionary.
DICTIONARY_BYTES = 65_536

#: Compressed bytes per character from which a candidate counts as random; base64 text has 0.75, hex 0.5.
NOVELTY = 0.6

_IDENTIFIER = re.compile(r"[^\W\d_]{3,}|[A-Za-z_][A-Za-z0-9_.-]{5,}")


def _announced(text: str, start: int) -> bool:
    """Whether the name before ``start`` has a sensitive word."""
    end = start
    while end > max(0, start - GAP) and text[end - 1] not in VALUE_CHARACTERS:
        end -= 1
    begin = end
    while begin > 0 and text[begin - 1] in NAME_CHARACTERS:
        begin -= 1
    return end < start and SENSITIVE.search(text, begin, end) is not None


def _mixed(text: str, start: int, end: int) -> bool:
    token = text[start:end]
    return end - start >= 16 and re.search(r"[0-9]", token) is not None and re.search(r"[A-Za-z]", token) is not None


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mixed tokens after sensitive names; a token with equals signs inside comes before its parts."""
    for run in RUN.finditer(text):
        named = False
        for part in PART.finditer(text, *run.span()):
            start, end = part.span()
            if not named:
                named = _announced(text, start)
                if named and end < run.end() and _mixed(text, start, run.end()):
                    yield start, run.end()
            if named and _mixed(text, start, end):
                yield start, end


def _surroundings(text: str, start: int) -> str:
    return text[max(0, start - CONTEXT):start]


def identifier_dictionary(docs: DataFrame, text: str = "text") -> bytes:
    """The most frequent words and identifiers before candidates, the most frequent last.

    All texts are scanned; the counts are summed in Spark and cut to
    ``DICTIONARY_BYTES``.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, text):
                found = [w for t in strings(data, offsets) for start in {start for start, _ in _candidates(t)} for w in _IDENTIFIER.findall(_surroundings(t, start))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["word"])

    counts = docs.select(text).mapInArrow(words, "word string").groupBy("word").count()
    # Every word takes at least four bytes, so this many always fill the dictionary.
    top = counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_BYTES // 4).collect()
    joined = b""
    for row in top:
        word = row.word.encode() + b" "
        if len(joined) + len(word) > DICTIONARY_BYTES:
            break
        joined = word + joined
    return joined


class NoveltyMeter:
    """Marginal compressed size of tokens after their surroundings."""

    def __init__(self, dictionary: bytes):
        primed = {"dict_data": zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if dictionary else {}
        self.compressor = zstandard.ZstdCompressor(level=9, write_content_size=False, **primed)

    def bytes_added(self, before: str, token: str) -> int:
        head = before.encode()
        return len(self.compressor.compress(head + token.encode())) - len(self.compressor.compress(head))


def _base(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns' matches."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return found


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the secrets of each text to ``docs``.

    New columns: ``n_assign``, ``n_access`` and ``n_hex`` (matches of the
    fixed patterns: a value of 6 or more characters assigned to a password,
    secret, token or key; an access key id; 24 or more hex digits),
    ``base_spans`` and ``spans``.  Both span columns list ``kind:start:end``
    in code points, comma-joined by start; ``spans`` adds tokens that the
    compression test reports, as ``assign``, where no fixed match lies.

    Null and empty texts have no secrets.
    """
    dictionary = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(docs, text))

    def scan(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        meter = NoveltyMeter(dictionary.value)
        out = KindSpans(KINDS)
        for t in strings(data, offsets):
            base = _base(t)
            covered, more = Covered(base), []
            for start, end in _candidates(t):
                # Candidates come by start, so only the last one reported can reach this one.
                if not covered.meets(start, end) and (not more or more[-1][2] <= start):
                    if meter.bytes_added(_surroundings(t, start), t[start:end]) >= NOVELTY * (end - start):
                        more.append((start, 0, end))
            out.add(base, more)
        return out.arrays()

    return with_text_columns(docs, text, span_columns(KINDS), scan)

