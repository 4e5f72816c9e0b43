"""Exact similarity join of texts on word shingles, with signature trees.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join runs in these steps:

1. Texts with equal shingle sets form one class; only classes are compared.
2. Each class is filed under a prefix of its shingles, in one global order
   that puts frequent shingles last.  Sets as similar as the threshold share
   a shingle of their prefixes, so partners always meet in some bucket.
   Large sets are cut into parts by ranges of shingle hashes, and each part
   is filed as a set of its own: sets that reach the threshold reach it in
   at least one part, and a part is small enough for its bitmap to tell.
3. In some of the buckets, every class is compared with one random class of
   the bucket.  These few links already connect most near copies.
4. In buckets that still hold several components, a signature tree finds the
   remaining candidates: nodes hold the OR of their members' token bitmaps
   and their range of sizes, and a dual traversal drops node pairs whose
   largest possible overlap is too small or that are connected already.  A
   first pass takes each class's best candidate, a second one all that remain.
5. Candidates of all steps are verified on the full shingle sets.

No link between different components is missed, and copies are never
expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.staging import connected_components, is_marked, marked_rows, marks, staged
from rinkflow.llm.words import Words, mix, shingle_sets, split_words, text_slices

#: Bytes between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

#: 64-bit words of a token bitmap.
BITMAP_WORDS = 16

#: Most shingles of a part, by the size of the whole set; a bitmap tells larger sets apart badly.
PART_SHINGLES = 1000

#: Members of a leaf and children of an inner node of a signature tree.
FANOUT = 16

#: Node pairs opened at once; each gives up to FANOUT * FANOUT pairs of children.
PAIRS_AT_ONCE = 200

#: Pairs that a task remembers so as not to repeat them; repeats are also dropped later.
TOLD_PAIRS = 100_000

#: One bucket in this many gives first links; they only spare the trees work.
FIRST_BUCKETS = 4

#: A shingle is frequent when more than one text in this many holds it.
FREQUENT_SHARE = 2000


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def frequent_shingles(docs: DataFrame, text: str, n: int) -> dict[int, int]:
    """Estimated document counts of shingles that more than 1 in ``FREQUENT_SHARE`` texts hold.

    Each task counts the shingles that repeat within its slices, over all its
    texts, and reports those frequent there; the sums are filtered again, so
    at most ``FREQUENT_SHARE`` times the mean set size remain.  The counts
    only decide the order of shingles, never which texts link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, totals, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            for _, size, data, offsets in text_slices(batch, text):
                rows += size
                values, seen = np.unique(np.concatenate(shingle_sets(split_words(data, offsets, SPACES), n)), return_counts=True)
                often = seen > 1 + size // FREQUENT_SHARE
                both = np.concatenate((tokens, values[often]))
                weights = np.concatenate((totals, seen[often]))
                tokens, where = np.unique(both, return_inverse=True)
                totals = np.bincount(where, weights, len(tokens)).astype(np.int64)
        keep = totals > rows // FREQUENT_SHARE
        yield pa.RecordBatch.from_arrays([_signed(tokens[keep]), pa.array(totals[keep]), pa.array(np.zeros(keep.sum(), np.int64))],
                                         ["token", "texts", "rows"])
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([0]), pa.array([rows])], ["token", "texts", "rows"])

    counts = staged(docs.select(text).mapInArrow(count, "token long, texts long, rows long"), "frequent")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    found = counts.groupBy("token").agg(F.sum("texts").alias("texts")).where(F.col("texts") > max(8, total // FREQUENT_SHARE))
    return {r.token: r.texts for r in found.collect()}


def _parities(tokens: np.ndarray, width: int) -> np.ndarray:
    """Packed bits, each set if an odd number of tokens falls on it; unlike plain marks they stay half empty."""
    counts = np.bincount((mix(tokens) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits(counts & 1 == 1)


def bitmap_of(tokens: np.ndarray) -> bytes:
    return _parities(tokens, BITMAP_WORDS * 64).tobytes()


def _cuts(size: int) -> int:
    """How often a set of ``size`` shingles is cut in four."""
    times = 0
    while size > PART_SHINGLES << 2 * times:
        times += 1
    return times


def set_parts(key: int, tokens: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, np.uint64]]:
    """Parts of a set: their keys, their shingles, and a mark that tells ways of cutting apart.

    A set is cut as its own size asks for and as that of its largest
    possible partner does, so partners always have parts of one kind.
    """
    for times in sorted({_cuts(len(tokens)), _cuts(100 * len(tokens) // percent)}):
        mark = np.uint64(times * 0x9E3779B97F4A7C15 % 2**64)
        if times == 0:
            yield key, tokens, mark
            continue
        edges = np.arange(1, 4 ** times, dtype=np.uint64) << np.uint64(64 - 2 * times)
        for i, part in enumerate(np.split(tokens, np.searchsorted(tokens, edges))):
            if len(part):
                yield int(mix(np.array([key], np.uint64) + mark + np.uint64(i + 1))[0]), part, mark


def _signatures(docs: DataFrame, id_column: str, text: str, n: int, percent: int) -> DataFrame:
    """Per text: id, set size, set key; on the first text of a set in each task also its parts with prefix and bitmap."""
    frequent = frequent_shingles(docs, text, n)
    often = np.array(sorted(frequent), np.int64).view(np.uint64)
    often = np.sort(often)
    weight = np.array([frequent[int(t)] for t in often.view(np.int64)], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((often, weight))

    def prefix(tokens: np.ndarray) -> np.ndarray:
        often, weight = shared.value
        size = len(tokens) - -(-percent * len(tokens) // 100) + 1
        if len(often):
            at = np.minimum(np.searchsorted(often, tokens), len(often) - 1)
            hot = often[at] == tokens
            if hot.any():
                rare = tokens[~hot]
                if len(rare) < size:
                    late = tokens[hot][np.lexsort((tokens[hot], weight[at[hot]]))]
                    rare = np.concatenate((rare, late))
                return rare[:size]
        return tokens[:size]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0)
            for row, size, data, offsets in text_slices(batch, text):
                sets = shingle_sets(split_words(data, offsets, SPACES), n)
                keys = set_keys(sets)
                names, sizes, prefixes, bitmaps, ends = [], [], [], [], [0]
                for key, tokens in zip(keys.tolist(), sets):
                    if len(tokens) and key not in seen:
                        seen.add(key)
                        for name, part, mark in set_parts(key, tokens, percent):
                            names.append(name)
                            sizes.append(len(part))
                            prefixes.append((prefix(part) + mark).view(np.int64))
                            bitmaps.append(bitmap_of(part))
                    ends.append(len(names))
                parts = pa.StructArray.from_arrays(
                    [_signed(np.array(names, np.uint64)), pa.array(sizes, pa.int64()),
                     pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                    ["part", "size", "prefix", "bitmap"])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, size), pa.array([len(t) for t in sets], pa.int64()), _signed(keys),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)],
                    ["id", "size", "key", "parts"])

    kind = docs.schema[id_column].dataType.simpleString()
    return staged(docs.select(F.col(id_column).alias("id"), F.col(text))
                  .mapInArrow(sign, f"id {kind}, size long, key long, "
                               "parts array<struct<part:long,size:long,prefix:array<long>,bitmap:binary>>"), "signatures")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``token`` so that no bucket is cut."""
    rest = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        tokens = table.column("token").to_numpy()
        if tokens[0] == tokens[-1]:
            rest = table
            continue
        cut = int(np.searchsorted(tokens, tokens[-1]))
        yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def distinct_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (token, part) rows of tokens with several parts, from rows sorted by both."""
    last = None  # the row before, and whether its token had another part
    for batch in batches:
        if batch.num_rows == 0:
            continue
        token, part, size = (batch.column(i).to_numpy() for i in range(3))
        if last is not None:
            token, part, size = (np.concatenate(([x], y)) for x, y in zip(last[:3], (token, part, size)))
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (part[1:] != part[:-1])
        token, part, size = token[new], part[new], size[new]
        same = token[1:] == token[:-1]
        several = np.zeros(len(token), bool)
        several[1:] |= same
        several[:-1] |= same
        several[0] |= last is not None and last[3]
        last = token[-1], part[-1], size[-1], bool(several[-1])
        out = several.copy()
        out[-1] = False  # decided with the next batch
        if out.any():
            yield pa.RecordBatch.from_arrays([pa.array(token[out]), pa.array(part[out]), pa.array(size[out])], ["token", "part", "size"])
    if last is not None and last[3]:
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in last[:3]], ["token", "part", "size"])


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    bitmaps = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(-1, BITMAP_WORDS)
    return *(table.column(c).to_numpy() for c in ("token", "key", "size")), bitmaps


def _differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Bits that differ between bitmaps; each stands for at least one token that only one of the sets has."""
    return np.bitwise_count(x ^ y).sum(1, dtype=np.int64)


def _possible(sizes, differing, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` together can be similar enough if at least so many tokens lie in one of them only."""
    return (100 + percent) * differing <= (100 - percent) * sizes


def _first_links(percent: int):
    """Candidates: each member of a bucket with the bucket's first row."""
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            token, key, size, bits = _columns(pa.Table.from_batches([batch]))
            if first is not None:
                token, key, size = (np.concatenate(([x], y)) for x, y in zip(first[:3], (token, key, size)))
                bits = np.concatenate((first[3][None], bits))
            lead = np.searchsorted(token, token)
            first = token[lead[-1]], key[lead[-1]], size[lead[-1]], bits[lead[-1]]
            good = (key != key[lead]) & _possible(size + size[lead], _differing(bits, bits[lead]), percent)
            pairs = set(zip(key[lead][good].tolist(), key[good].tolist())) - seen
            seen |= pairs
            if len(seen) > TOLD_PAIRS:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])
    return pair


class SignatureTree:
    """Bitmaps and sizes of sets, packed bottom-up into nodes of ``FANOUT`` children."""

    def __init__(self, size: np.ndarray, bits: np.ndarray, component: np.ndarray):
        self.order = np.lexsort((component, size))
        size, component = size[self.order], component[self.order]
        self.levels = [(bits[self.order], size, size, component, component, np.bitwise_count(bits[self.order]).sum(1, dtype=np.int64))]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, least, most, fewest = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.minimum.reduceat(fewest, at)))

    def open_pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of members in different components that may reach the threshold."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        step = np.arange(FANOUT)
        while stack:
            level, a, b = stack.pop()
            a, b = self._passing(level, a, b, percent)
            if level == 0:
                apart = a != b
                yield self.order[a[apart]], self.order[b[apart]]
                continue
            for i in range(0, len(a), PAIRS_AT_ONCE):
                x, y = a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]
                x = (x[:, None, None] * FANOUT + step[None, :, None] + np.zeros_like(step)[None, None, :]).ravel()
                y = (y[:, None, None] * FANOUT + step[None, None, :] + np.zeros_like(step)[None, :, None]).ravel()
                inside = (x <= y) & (y < len(self.levels[level - 1][1]))
                stack.append((level - 1, x[inside], y[inside]))

    def _passing(self, level: int, x: np.ndarray, y: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Node pairs (sizes of ``x`` at most those of ``y``) that may hold a wanted pair."""
        bits, low, high, least, most, fewest = self.levels[level]
        joined = (least[x] == most[x]) & (least[y] == most[y]) & (least[x] == least[y])
        good = (percent * low[y] <= 100 * high[x]) & ~joined
        x, y = x[good], y[good]
        both = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64)
        # Each member has at least `fewest` bits; those outside the other node's bitmap differ from all its members.
        differing = np.maximum(0, fewest[x] - both) + np.maximum(0, fewest[y] - both)
        good = _possible(high[x] + high[y], differing, percent)
        return x[good], y[good]


def open_links(percent: int, best: bool):
    """Candidates between components, from one signature tree per bucket.

    With ``best``, each member gives only its most similar candidate.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[tuple[int, int]] = set()
        for table in _buckets(batches):
            token, key, size, bits = _columns(table)
            component = table.column("component").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
            mixed = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
            ends = np.append(starts[1:], len(token))
            pairs: set[tuple[int, int]] = set()
            for start, end in zip(starts[mixed].tolist(), ends[mixed].tolist()):
                tree = SignatureTree(size[start:end], bits[start:end], component[start:end])
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
                for a, b in tree.open_pairs(percent):
                    a, b = a + start, b + start
                    found.append((a, b, _differing(bits[a], bits[b]) / (size[a] + size[b])))
                a, b, apart = (np.concatenate(x) for x in zip(*found))
                if best and len(a):
                    order = np.argsort(apart)
                    one, other = np.concatenate((a[order], b[order])), np.concatenate((b[order], a[order]))
                    one, at = np.unique(one, return_index=True)
                    a, b = one, other[at]
                a, b = key[a], key[b]
                pairs.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()))
            pairs -= told
            if len(told) > TOLD_PAIRS:
                told.clear()
            told |= pairs
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])
    return pair


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per shingle set."""
    return np.array([mix(t).sum(dtype=np.uint64) for t in sets], np.uint64)


def _passing(pairs: DataFrame, docs: DataFrame, ids: DataFrame, text: str, sets_of, pack, test, name: str, several: bool) -> DataFrame:
    """Pairs of set keys whose packed sets pass ``test``.

    Only texts that occur in a pair are read again; ``ids`` has one text's id
    for each key.  ``sets_of`` gives the keys of a slice's sets, and the sets
    of chosen keys.  With ``several``, texts hold several sets, so that one
    set can come from many texts; it is then kept once.
    """
    wanted = pairs.select(F.col("a").alias("key")).unionAll(pairs.select(F.col("b").alias("key"))).distinct()
    context = docs.sparkSession.sparkContext
    marked = context.broadcast(marked_rows(ids.join(wanted, "key", "left_semi").select(F.xxhash64("id").alias("mark"))))
    chosen = context.broadcast(marked_rows(wanted))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks(marked.value, batch.column(0).to_numpy())))
            for _, _, data, offsets in text_slices(batch, text):
                keys, sets = sets_of(split_words(data, offsets, SPACES), data)
                at = np.flatnonzero(marks(chosen.value, keys))
                yield pa.RecordBatch.from_arrays([_signed(keys[at]), pa.array([pack(sets(i)) for i in at.tolist()], pa.binary())],
                                                 ["key", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    texts = docs.select(F.xxhash64("id").alias("mark"), text)
    sets = texts.mapInArrow(expand, "key long, packed binary").join(wanted, "key", "left_semi")
    sets = staged(sets.dropDuplicates(["key"]) if several else sets, "sets")
    joined = (pairs.join(sets.select(F.col("key").alias("a"), F.col("packed").alias("x")), "a")
              .join(sets.select(F.col("key").alias("b"), F.col("packed").alias("y")), "b").select("a", "b", "x", "y"))
    return staged(joined.mapInArrow(compare, "a long, b long"), name)


def verified_pairs(pairs: DataFrame, docs: DataFrame, ids: DataFrame, text: str, sets_of, percent: int, several: bool = False) -> DataFrame:
    """Pairs of set keys whose full shingle sets reach the threshold.

    Outlines, a twentieth of the sets' size, leave few pairs that need the
    sets themselves.
    """
    likely = _passing(pairs, docs, ids, text, sets_of, _outline, partial(_outlines_allow, percent=percent), "likely", several)
    return _passing(likely, docs, ids, text, sets_of, np.ndarray.tobytes, partial(_similar, percent=percent), "verified", several)


def _outline(tokens: np.ndarray) -> bytes:
    """Whether an odd number of tokens falls on each bit, with 1 to 2 bits per token in a size that is a power of two."""
    width = max(64, 1 << max(0, len(tokens) - 1).bit_length())
    return _parities(tokens, width).tobytes() + len(tokens).to_bytes(8, "little")


def _outlines_allow(x: pa.Buffer, y: pa.Buffer, percent: int) -> bool:
    """Whether two sets can reach the threshold: each bit that differs stands for a token that one of them lacks."""
    x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    sizes = int(x[-8:].view(np.int64)[0]), int(y[-8:].view(np.int64)[0])
    x, y = x[:-8], y[:-8]
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, width)) for z in (x, y))
    return (100 + percent) * int(np.bitwise_count(x ^ y).sum(dtype=np.int64)) <= (100 - percent) * sum(sizes)


def _similar(x: pa.Buffer, y: pa.Buffer, percent: int) -> bool:
    """Whether two shingle sets reach the threshold."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose ``n``-word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    set) and ``component_id`` (smallest id that links reach, itself
    included).  Words are separated by ASCII white space; A-Z equal a-z.  A
    text of fewer than ``n`` words has its whole word sequence as its one
    shingle.  Null, empty and blank texts have no shingles and link with
    nothing.  Rows that repeat an id are judged each by its own text.  A row
    without an id joins others only if its shingle set equals one of theirs.
    Other columns are ignored.
    """
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def sets_of(words: Words, data: np.ndarray):
        sets = shingle_sets(words, n)
        return set_keys(sets), sets.__getitem__

    signatures = _signatures(docs, "id", "text", n, percent)
    filed = signatures.where(F.size("parts") > 0)
    parts = filed.select("key", F.inline("parts"))
    posted = parts.select(F.explode("prefix").alias("token"), "part", "size")
    shared = staged(posted.repartition("token").sortWithinPartitions("token", "part")
                    .mapInArrow(distinct_shared, "token long, part long, size long"), "shared")
    ids = filed.groupBy("key").agg(F.min("id").alias("id"))
    bitmaps = parts.select("part", "key", "bitmap").dropDuplicates(["part"])

    first = shared.where(F.col("token") % FIRST_BUCKETS == 0).join(bitmaps, "part").select("token", "key", "size", "bitmap")
    pairs = staged(first.repartition(width, "token").sortWithinPartitions("token", F.xxhash64("token", "key"))
                   .mapInArrow(_first_links(percent), "a long, b long").distinct(), "pairs")
    links = verified_pairs(pairs, docs, ids, "text", sets_of, percent)
    components = connected_components(links)

    for best in (True, False):
        labels = (parts.select("part", "key").distinct().join(components.withColumnRenamed("node", "key"), "key", "left")
                  .select("part", F.coalesce("component", "key").alias("component")))
        labelled = shared.join(labels, "part")
        # Buckets with several components; of those with the same members, one.
        mixed = (labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.bit_xor(F.xxhash64("part")).alias("members"), F.count("*").alias("count"))
                 .where("low < high").groupBy("members", "count").agg(F.min("token").alias("token")).select("token"))
        opened = (labelled.join(mixed, "token", "left_semi").join(bitmaps, "part")
                  .select("token", "key", "size", "bitmap", "component"))
        pairs = staged(opened.repartition(width, "token").sortWithinPartitions("token")
                       .mapInArrow(open_links(percent, best), "a long, b long").distinct(), "pairs")
        links = links.unionAll(verified_pairs(pairs, docs, ids, "text", sets_of, percent))
        components = connected_components(links)

    members = (signatures.select("id", "size", "key").join(components.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    lowest = members.where("size > 0").groupBy("component").agg(F.min("id").alias("lowest"))
    return members.join(lowest, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near copies, and all rows that belong to none.

    A row is known by its id and text; rows that repeat both are copies too,
    even if they are empty.  Only rows that may go are shuffled.
    """
    row = F.xxhash64(id_column, text)
    groups = staged(near_copies(docs.select(row.alias("row"), F.col(text).alias("text")), "row", "text", n, percent), "groups")
    gone = groups.where("component_id != row").select("row").distinct()
    again = groups.groupBy("row").count().where("count > 1").select("row")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("doc"), row.alias("row"))
    keyed = keyed.withColumn("marked", is_marked(docs.sparkSession, marked_rows(gone.unionAll(again)), F.col("row")))
    doubtful = keyed.where("marked").join(gone, "row", "left_anti").dropDuplicates(["row"])
    return keyed.where("NOT marked").select("doc.*").unionAll(doubtful.select("doc.*"))
