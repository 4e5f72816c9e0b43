"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of its frequent n-grams.  The filters lie
bit-sliced in one table: slot ``i`` holds a bitmask of the languages whose
filter has bit ``i`` set, so ANDing an n-gram's slots gives all languages
that contain it.  Counts per language over a text, corrected for false
positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.columns import strings, with_text_columns
from rinkflow.llm.words import grams, text_slices

#: Letters of an n-gram; a run of other characters counts as one letter.
N = 4

#: Slots of the table and slots per n-gram.
SLOTS = 1 << 20
PROBES = 2

#: About so many labelled texts of each language are used to fit the filters.
SAMPLE_TEXTS = 2000

#: Most frequent n-grams kept of each language.
FILTER_GRAMS = 30_000

#: An n-gram belongs to a language if it is at least this frequent there, against the language that uses it most.
SHARE = 0.25

UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of each letter up to the last plane with letters; 0 for other characters."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x32400):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            codes[code] = ord(low) if len(low) == 1 else code
    return codes


def _text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of a slice, first and end n-gram of each text, and each text's number of letters."""
    texts = strings(data, offsets)
    # Two breaks stand before each text and two after, so that one letter already gives n-grams.
    lengths = np.array([len(t) for t in texts], np.int64) + 4
    begins = np.concatenate(([0], np.cumsum(lengths)))
    codes = np.frombuffer(("\n\n" + "\n\n\n\n".join(texts) + "\n\n").encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    some = letter != 0
    keep = some.copy()
    keep[1:] |= some[:-1]
    for shift in (0, 1):
        keep[begins[:-1] + shift] = True
        keep[begins[1:] - 1 - shift] = True
    place = np.concatenate(([0], np.cumsum(keep)))[begins]
    count = np.concatenate(([0], np.cumsum(some)))[begins]
    return grams(letter[keep].astype(np.uint64), N), place[:-1], place[1:] - N + 1, np.diff(count)


class LanguageFilters:
    """The slot table, the languages of its bits and their false-positive rates."""

    def __init__(self, grams_of: dict[str, np.ndarray]):
        self.languages = sorted(grams_of)
        kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(self.languages) <= np.iinfo(t).bits), np.uint64)
        # A row of the table holds one word of all slots' bitmasks; more than 64 languages need several.
        self.slots = np.zeros((max(1, -(-len(self.languages) // 64)), SLOTS), kind)
        for i, language in enumerate(self.languages):
            for slot in self._slots(grams_of[language]):
                self.slots[i // 64, slot] |= kind(1 << i % 64)
        self.false_rate = np.array([np.mean(self._bit(self.slots, i)) ** PROBES for i in range(len(self.languages))])

    @staticmethod
    def _bit(masks: np.ndarray, language: int) -> np.ndarray:
        """The bit of one language in each bitmask."""
        return masks[language // 64] >> masks.dtype.type(language % 64) & masks.dtype.type(1)

    @staticmethod
    def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
        for probe in range(PROBES):
            yield (hashes >> np.uint64(24 * probe)) & np.uint64(SLOTS - 1)

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """Bitmask of the languages that contain each n-gram, one row per word of the bitmasks."""
        first, *others = self._slots(hashes)
        masks = self.slots[:, first]
        for slot in others:
            masks &= self.slots[:, slot]
        return masks

    def counts(self, hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Corrected n-gram counts, one row per text and one column per language."""
        masks = self.containing(hashes)
        total = end - first
        out = np.zeros((len(first), len(self.languages)))
        for i, rate in enumerate(self.false_rate):
            sums = np.concatenate(([0], np.cumsum(self._bit(masks, i), dtype=np.int64)))
            out[:, i] = np.maximum(0, (sums[end] - sums[first] - rate * total) / max(1 - rate, 1e-9))
        return out


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Fit filters on about ``SAMPLE_TEXTS`` texts of each language in ``labelled``.

    Rows with a null text or language are left out; fewer texts than the
    bound are all used.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    texts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not texts:
        return LanguageFilters({})
    share = F.create_map(*[F.lit(x) for k, v in texts.items() for x in (k, min(1.0, SAMPLE_TEXTS / v))])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, size, data, offsets in text_slices(batch, "text"):
                hashes, first, end, _ = _text_grams(data, offsets)
                names = np.array(batch.column(1).slice(row, size).to_pylist())
                for name in np.unique(names):
                    own = [hashes[a:b] for a, b in zip(first[names == name], end[names == name])]
                    values, seen = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(values)), pa.array(values.view(np.int64)), pa.array(seen)],
                                                     ["lang", "gram", "seen"])

    seen = sample.mapInArrow(count, "lang string, gram long, seen long").groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    own = Window.partitionBy("lang")
    rates = (seen.where("seen > 1")
             .select("lang", "gram", (F.col("seen") / F.sum("seen").over(own)).alias("rate"),
                     F.row_number().over(own.orderBy(F.desc("seen"), "gram")).alias("place"))
             .where(F.col("place") <= FILTER_GRAMS))
    typical = (rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") >= SHARE * F.col("most"))
               .groupBy("lang").agg(F.collect_list("gram").alias("grams")))
    found = {r.lang: np.array(r.grams, np.int64).view(np.uint64) for r in typical.toLocalIterator()}
    return LanguageFilters({name: found.get(name, np.zeros(0, np.uint64)) for name in texts})


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs``.

    ``lang_pred`` is the language with the highest corrected count (the first
    by name among equals), or ``und`` if the text is null or has no letter,
    or no language was learned.  ``lang_score`` is the share of the text's
    n-grams that this language contains, 0 to 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(data: np.ndarray, offsets: np.ndarray, rows: pa.RecordBatch) -> list[pa.Array]:
        filters = shared.value
        hashes, first, end, letters = _text_grams(data, offsets)
        if not filters.languages:
            return [pa.array([UNDETERMINED] * len(letters)), pa.array(np.zeros(len(letters)))]
        counts = filters.counts(hashes, first, end)
        best = counts.argmax(1)
        score = np.where(letters > 0, np.minimum(1, counts[np.arange(len(best)), best] / np.maximum(1, end - first)), 0.0)
        return [pa.array([filters.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), letters.tolist())], pa.string()),
                pa.array(score)]

    return with_text_columns(docs, text, "lang_pred string, lang_score double", predict)
