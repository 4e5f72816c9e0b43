"""Intermediate tables and connected components for the operators.

Results that are read more than once are written to the session's shared
checkpoint folder and read back: lineage ends there, and a lost executor
costs a re-read instead of a recomputation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.sources.sinks import work_dir


#: Size of the table that marks rows by a hash; 1 MB of bits, whatever the number of rows.
MARKS = 1 << 23


def marked_rows(hashes: DataFrame) -> np.ndarray:
    """A bit table of ``MARKS`` flags, set at the low bits of the hashes in the one column of ``hashes``.

    Lets a scan pass over most rows that a later join would drop, without
    shuffling their texts.  A set flag may stand for other rows too, so the
    join still decides.
    """
    at = F.col(hashes.columns[0]).bitwiseAND(MARKS - 1)
    parts = hashes.groupBy((at / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(at % 32768).alias("bits"))
    flags = np.zeros(MARKS // 8, np.uint8)
    for part, bits in parts.collect():
        flags[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return flags


def marks(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The flags of 64-bit hashes in a table from ``marked_rows``."""
    at = hashes.view(np.int64) & (MARKS - 1)
    return flags[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def is_marked(spark: SparkSession, flags: np.ndarray, hashes: F.Column) -> F.Column:
    """Whether the table from ``marked_rows`` has the flag of each 64-bit hash."""
    shared = spark.sparkContext.broadcast(flags)
    return F.pandas_udf(lambda values: pd.Series(marks(shared.value, values.to_numpy())), "boolean")(hashes)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node of an undirected graph.

    ``edges`` has columns ``a`` and ``b`` of one type; direction, repeats and
    self-links do not matter.  Returns ``node`` and ``component``, one row
    per node that has a link to another node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step
    is an aggregate and a join, so hubs are pre-aggregated and skewed joins
    can be split; the number of rounds grows with the logarithm of the
    graph's diameter.
    """
    links = staged(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        links = staged(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionAll(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
