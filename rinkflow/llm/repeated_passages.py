"""Finds passages that texts share, by a similarity join of short paragraphs.

Texts are cut into paragraphs of a few words, at line and sentence ends where
there are any nearby and otherwise at places that hashes of the words choose.
These places depend only on the words around them, so a passage pasted into
other text has the same paragraphs there, whatever its lines and punctuation.  Equal and similar paragraphs form clusters, and neighbouring
clustered paragraphs of a text form passages.

Each paragraph is filed under a prefix of its shingles, in one order that
puts frequent shingles last.  Paragraphs as similar as the threshold share a
shingle of their prefixes, so they always meet in some bucket.  A comparison
with one paragraph of each bucket links most of them; buckets that still
hold several clusters are then searched for all remaining pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.near_copies import SPACES, bitmap_of, distinct_shared, frequent_shingles, open_links, verified_pairs
from rinkflow.llm.staging import connected_components, marked_rows, marks, staged
from rinkflow.llm.words import Words, grams, mix, split_words, text_slices

#: Fewest words of a paragraph within a text.
LEAST_WORDS = 5

#: Longer stretches without a cut, as in text that repeats a few words, are cut in steps.
#: Steps are a multiple of short periods, so that such text gives equal paragraphs.
LONGEST, STEP = 24, 12

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def paragraph_ends(words: Words, data: np.ndarray) -> np.ndarray:
    """Number of the word after each paragraph, over all texts of a slice."""
    count = len(words.hashes)
    if not count:
        return np.zeros(0, np.int64)
    # The rank of the place before each word; a place is a cut if it ranks below all within LEAST_WORDS - 1 words.
    rank = np.full(count + 1, np.iinfo(np.uint64).max, np.uint64)
    rank[1:count] = grams(words.hashes, 2) >> np.uint64(2)
    natural = np.zeros(count + 1, bool)
    natural[1:] = _ENDS[data[words.ends - 1]]
    # Line ends count from the number of line feeds before each word.
    natural[1:count] |= np.diff(np.concatenate(([0], np.cumsum(data == 0x0A)))[words.starts]) > 0
    rank[1:count][~natural[1:count]] |= np.uint64(1 << 62)
    last = (words.first + words.counts)[words.counts > 0]
    rank[0] = rank[last] = 0
    reach = LEAST_WORDS - 1
    padded = np.pad(rank, reach, constant_values=np.iinfo(np.uint64).max)
    lowest = np.min([padded[reach + i:reach + i + count + 1] for i in range(-reach, reach + 1) if i], axis=0)
    ends = np.union1d(np.flatnonzero(rank < lowest), last)
    ends = ends[ends > 0]
    starts = np.concatenate(([0], ends[:-1]))
    steps = np.where(ends - starts > LONGEST, (ends - starts) // STEP - 1, 0)
    nth = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    return np.union1d(ends, np.repeat(starts, steps) + STEP * nth)


class Paragraphs:
    """Paragraphs of ``n`` words or more in a slice of texts.

    ``keys`` are hashes of their shingles, repeats included; ``starts`` and
    ``ends`` are word numbers in the slice.
    """

    def __init__(self, words: Words, data: np.ndarray, n: int):
        ends = paragraph_ends(words, data)
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        long = ends - starts >= n
        self.starts, self.ends = starts[long], ends[long]
        self.grams, self.n = grams(words.hashes, n), n
        # Shingles within paragraphs, end to end.
        count = self.ends - self.starts - n + 1
        self.first = np.cumsum(count) - count
        self.inside = self.grams[np.repeat(self.starts - self.first, count) + np.arange(count.sum())]
        self.keys = np.add.reduceat(mix(self.inside), self.first) if len(count) else np.zeros(0, np.uint64)

    def shingles(self, i: int) -> np.ndarray:
        """Sorted distinct shingles of one paragraph."""
        return np.unique(self.grams[self.starts[i]:self.ends[i] - self.n + 1])

    def prefixes(self, often: np.ndarray, weight: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Paragraph numbers and shingles of all prefixes, and each paragraph's number of distinct shingles.

        ``often`` are the frequent shingles, sorted, and ``weight`` their counts.
        """
        owner = np.repeat(np.arange(len(self.keys)), self.ends - self.starts - self.n + 1)
        late = np.zeros(len(owner), np.int64)
        if len(often):
            at = np.minimum(np.searchsorted(often, self.inside), len(often) - 1)
            late = np.where(often[at] == self.inside, weight[at], 0)
        order = np.lexsort((self.inside, late, owner))
        owner, tokens = owner[order], self.inside[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (tokens[1:] != tokens[:-1])
        owner, tokens = owner[new], tokens[new]
        sizes = np.bincount(owner, minlength=len(self.keys))
        rank = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        keep = rank <= (sizes - -(-percent * sizes // 100))[owner]
        return owner[keep], tokens[keep], sizes


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80,
                      least_words: int = 25, gap: int = 12) -> DataFrame:
    """Passages of ``least_words`` or more words that occur in several texts.

    Returns one row per occurrence: the id column, ``first_word`` and
    ``end_word`` (word numbers in the text), ``cluster_id`` (equal for
    paragraphs that similarity connects), ``kept_in`` (smallest id with
    the passage's first paragraph) and ``removed`` (false where every paragraph
    is the first of its cluster).  Paragraphs are similar when the Jaccard
    similarity of their ``n``-word shingles is ``percent`` / 100 or more; up to
    ``gap`` words between two repeated paragraphs belong to the passage.

    Null and empty texts have no passages.  Rows that repeat an id count as one
    text; those without an id share passages only within known texts.
    """
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    frequent = frequent_shingles(docs, "text", n)
    often = np.sort(np.array(list(frequent), np.int64).view(np.uint64))
    order = spark.sparkContext.broadcast((often, np.array([frequent[t] for t in often.view(np.int64).tolist()], np.int64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_slices(batch, "text"):
                words = split_words(data, offsets, SPACES)
                found = Paragraphs(words, data, n)
                own = np.searchsorted(words.first + words.counts, found.starts, "right")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + own)), pa.array((found.starts - words.first[own]).astype(np.int32)),
                     pa.array((found.ends - words.first[own]).astype(np.int32)), pa.array(found.keys.view(np.int64))],
                    ["id", "start", "end", "key"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, "text"):
                found = Paragraphs(split_words(data, offsets, SPACES), data, n)
                owner, tokens, sizes = found.prefixes(*order.value, percent)
                yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(found.keys[owner].view(np.int64)), pa.array(sizes[owner])],
                                                 ["token", "key", "size"])

    kind = docs.schema["id"].dataType.simpleString()
    places = staged(docs.mapInArrow(cut, f"id {kind}, start int, end int, key long"), "paragraphs")
    shared = staged(docs.mapInArrow(post, "token long, key long, size long").repartition(width, "token").sortWithinPartitions("token", "key")
                    .mapInArrow(distinct_shared, "token long, key long, size long"), "shared")

    def sets_of(words: Words, data: np.ndarray):
        found = Paragraphs(words, data, n)
        return found.keys, found.shingles

    def verified(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("key")).unionAll(pairs.select(F.col("b").alias("key"))).distinct()
        ids = places.join(wanted, "key", "left_semi").groupBy("key").agg(F.min("id").alias("id"))
        return verified_pairs(pairs, docs, ids, "text", sets_of, percent, several=True)

    def bitmaps(keys: DataFrame) -> DataFrame:
        chosen = spark.sparkContext.broadcast(marked_rows(keys))

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, _, data, offsets in text_slices(batch, "text"):
                    found = Paragraphs(split_words(data, offsets, SPACES), data, n)
                    at = np.flatnonzero(marks(chosen.value, found.keys))
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys[at].view(np.int64)), pa.array([bitmap_of(found.shingles(i)) for i in at], pa.binary())],
                                                     ["key", "bitmap"])
        return docs.mapInArrow(draw, "key long, bitmap binary").join(keys, "key", "left_semi").dropDuplicates(["key"])

    # Each paragraph of a bucket with the bucket's smallest; exact repeats have one key and need no pair.
    first = shared.groupBy("token").agg(F.min(F.struct("key", "size")).alias("first"))
    alike = percent * F.greatest("size", "first.size") <= 100 * F.least("size", "first.size")
    pairs = staged(shared.join(first, "token").where((F.col("first.key") != F.col("key")) & alike)
                   .select(F.col("first.key").alias("a"), F.col("key").alias("b")).distinct(), "pairs")
    links = verified(pairs)
    clusters = connected_components(links)
    # Then all that remain between clusters: the best candidate of each paragraph, and the others.
    for best in (True, False):
        labelled = (shared.join(clusters.withColumnRenamed("node", "key"), "key", "left")
                    .select("token", "key", "size", F.coalesce("component", "key").alias("component")))
        mixed = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
        opened = staged(labelled.join(mixed, "token", "left_semi"), "opened")
        if opened.isEmpty():
            break
        pairs = staged(opened.join(bitmaps(opened.select("key").distinct()), "key").select("token", "key", "size", "bitmap", "component")
                       .repartition(width, "token").sortWithinPartitions("token").mapInArrow(open_links(percent, best), "a long, b long").distinct(), "pairs")
        if pairs.isEmpty():
            break
        links = links.unionAll(verified(pairs))
        clusters = connected_components(links)
    clusters = clusters.select(F.col("node").alias("key"), "component")

    places = places.distinct().join(clusters, "key", "left").withColumn("cluster", F.coalesce("component", "key")).drop("key", "component")
    repeated = (places.groupBy("cluster").agg(F.max("id").alias("last"), F.min(F.struct("id", "start")).alias("first"))
                .where("first.id < last").drop("last"))
    found = places.join(repeated, "cluster").withColumn("extra", ~F.struct("id", "start").eqNullSafe(F.col("first")))
    order = Window.partitionBy("id").orderBy("start")
    found = found.withColumn("new", (F.col("start") > F.lag("end").over(order) + gap).cast("int"))
    found = found.withColumn("run", F.sum(F.coalesce("new", F.lit(0))).over(order))
    return (found.groupBy("id", "run").agg(
        F.min("start").alias("first_word"), F.max("end").alias("end_word"), F.min_by("cluster", "start").alias("cluster_id"),
        F.min_by(F.col("first.id"), "start").alias("kept_in"), F.max("extra").alias("removed"), F.sum(F.col("end") - F.col("start")).alias("words"))
        .where(F.col("words") >= least_words)
        .select(F.col("id").alias(id_column), "first_word", "end_word", "cluster_id", "kept_in", "removed"))
