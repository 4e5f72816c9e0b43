"""Links vectors of high cosine similarity, with binary codes that say which pairs to recompute.

A random rotation turns each unit vector into one bit per dimension, the
signs.  The stored inner product of a vector with its own code corrects the
code's length: it makes the estimated inner product with any other vector
unbiased and bounds its error.  Pairs whose bound stays below the threshold
are passed over; all others are recomputed in double precision.

Candidates meet in hash tables whose keys are signs of further random
projections.  Equal vectors are one class and are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.staging import connected_components, staged

#: Vectors that share a bucket by chance, about; sets the bits per table key.
BUCKET = 128

#: Chance that no table brings two vectors just at the threshold together.
MISSED = 0.01

#: Deviations that the error bound of an estimate allows for.
DEVIATIONS = 4.0

#: Rows of a bucket that are compared at once.
BLOCK = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Codes:
    """Rotation, table projections and estimator for vectors of one length."""

    def __init__(self, dimensions: int, vectors: int, threshold: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        bits = max(4, math.ceil(math.log2(max(2, vectors / BUCKET))))
        together = (1 - math.acos(threshold) / math.pi) ** bits
        self.tables = math.ceil(math.log(MISSED) / math.log(1 - together))
        self.bits = min(bits, 62)
        self.planes = rng.standard_normal((dimensions, self.tables * self.bits))
        self.dimensions = dimensions

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """One bucket key per row and table."""
        signs = (unit @ self.planes > 0).reshape(len(unit), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rotated vectors, their sign codes of unit length, and the correction factors."""
        rotated = unit @ self.rotation
        code = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(self.dimensions)
        return rotated, code, (rotated * code).sum(1)

    def upper_bound(self, rotated: np.ndarray, code: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """Highest plausible inner product of each rotated vector (rows) with each coded one (columns)."""
        error = DEVIATIONS * np.sqrt((1 - factor ** 2) / factor ** 2 / max(1, self.dimensions - 1))
        return rotated @ code.T / factor + error


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Groups of vectors whose cosine similarity reaches ``threshold``.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id that links reach, itself
    included) and ``kept`` (whether that is its own id).  Null, empty and zero
    vectors and those with null, infinite or NaN components link with
    nothing; vectors of different lengths never link.  Rows that repeat an id
    count as rows of their own.  Pairs just at the threshold are missed with
    a chance of ``MISSED``; closer ones less often; no link lies below it.
    """
    spark = vectors.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    value = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(F.coalesce(usable, F.lit(False)), value).alias("value"))
    # The class of a row: a hash of its components, where -0 equals 0.
    rows = staged(rows.withColumn("key", F.when(F.col("value").isNotNull(), F.xxhash64(F.transform("value", lambda x: x + 0.0)))), "vectors")
    classes = rows.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("copies"), F.first("value").alias("value"))
    classes = staged(classes, "vector-classes")
    sizes = {r.n: r["count"] for r in classes.groupBy(F.size("value").alias("n")).count().collect()}
    codes = spark.sparkContext.broadcast({n: Codes(n, count, threshold) for n, count in sizes.items()})

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2)
            lengths = values.value_lengths().to_numpy()
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                matrix = values.take(pa.array(at)).flatten().to_numpy().reshape(len(at), n)
                # Scaled first, so that squares neither overflow nor vanish.
                unit = _unit(matrix / np.abs(matrix).max(1, keepdims=True))
                keys = codes.value[n].keys(unit)
                packed = pa.array([u.tobytes() for u in unit], pa.binary())
                for table in range(keys.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), n * 1000 + table, np.int64)), pa.array(keys[:, table]), batch.column(0).take(pa.array(at)),
                         batch.column(1).take(pa.array(at)), packed, pa.array([k.tobytes() for k in keys], pa.binary())],
                        ["table", "bucket", "key", "copies", "unit", "keys"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            kind, bucket = table.column("table").to_numpy(), table.column("bucket").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], (kind[1:] != kind[:-1]) | (bucket[1:] != bucket[:-1]), [True])))
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if end - start > 1:
                    yield from _bucket_links(table.slice(start, end - start).combine_chunks(), int(kind[start]) % 1000, codes.value, threshold)

    schema = "table long, bucket long, key long, copies long, unit binary, keys binary"
    filed = classes.select("key", "copies", "value").mapInArrow(file, schema)
    found = staged(filed.repartition(width, "table", "bucket").sortWithinPartitions("table", "bucket")
                   .mapInArrow(link, "key long, links long, leader long"), "vector-links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("leader IS NOT NULL").select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct())

    labelled = (rows.select("id", "key").join(classes.select("key", "copies"), "key", "left").join(links, "key", "left")
                .join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")))
    lowest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("lowest"))
    out = labelled.join(lowest, "component", "left").withColumn("component_id", F.coalesce("lowest", "id"))
    return out.select(F.col("id").alias(id_column), (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
                      "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket is cut."""
    rest: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        kind, bucket = table.column("table").to_numpy(), table.column("bucket").to_numpy()
        other = np.flatnonzero((kind != kind[-1]) | (bucket != bucket[-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if rest:
            before = rest[0].slice(0, 1)
            if cut or before.column("bucket")[0].as_py() != bucket[0] or before.column("table")[0].as_py() != kind[0]:
                yield pa.concat_tables([*rest, table.slice(0, cut)])
                rest = []
        elif cut:
            yield table.slice(0, cut)
        rest.append(table.slice(cut))
    if rest:
        yield pa.concat_tables(rest)


def _bucket_links(rows: pa.Table, table: int, codes: dict[int, Codes], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links in one bucket that no earlier table has found: per class their number, and a spanning tree.

    ``links`` counts linked rows; ``leader`` is a linked class.
    """
    key, copies = rows.column("key").to_numpy(), rows.column("copies").to_numpy()
    unit = _matrix(rows.column("unit"))
    keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.int64).reshape(len(key), -1)
    model = codes[unit.shape[1]]
    rotated, code, factor = model.encode(unit)
    links, leader = np.zeros(len(key), np.int64), np.arange(len(key))
    edges: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i in range(0, len(key), BLOCK):
        for j in range(i, len(key), BLOCK):
            a, b = np.nonzero(model.upper_bound(rotated[i:i + BLOCK], code[j:j + BLOCK], factor[j:j + BLOCK]) >= threshold)
            a, b = a + i, b + j
            later = a < b
            a, b = a[later], b[later]
            for at in range(0, len(a), 50_000):
                x, y = a[at:at + 50_000], b[at:at + 50_000]
                new = (np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold) & ~(keys[x, :table] == keys[y, :table]).any(1)
                x, y = x[new], y[new]
                links += np.bincount(x, copies[y], len(key)).astype(np.int64) + np.bincount(y, copies[x], len(key)).astype(np.int64)
                for u, v in zip(x.tolist(), y.tolist()):
                    if (p := root(u)) != (q := root(v)):
                        leader[q] = p
                        edges.append((u, v))
    some = np.flatnonzero(links)
    if len(some):
        yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.array(links[some]), pa.array([None] * len(some), pa.int64())],
                                         ["key", "links", "leader"])
        yield pa.RecordBatch.from_arrays([pa.array([key[u] for u, _ in edges], pa.int64()), pa.array([0] * len(edges), pa.int64()),
                                          pa.array([key[v] for _, v in edges], pa.int64())], ["key", "links", "leader"])
