"""Writers: season-partitioned Parquet, exports with a manifest, recompression.

Season datasets are written partitioned by ``season_end`` with dynamic
partition overwrite, so a write replaces exactly the seasons it holds and
leaves every other season untouched; a rerun gives the same files' rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow.session import checkpoint_dir

SEASON_COLUMN = "season_end"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def season_buckets(spark: SparkSession, seasons: int) -> int:
    """Files per season partition: the shuffle width spread over the seasons written.

    A season's rows are spread over this many tasks (by a hash of the game),
    so no season is written by one task, and each task writes few files.
    """
    try:
        width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        width = spark.sparkContext.defaultParallelism
    return max(1, width // max(1, seasons))


def write_season(df: DataFrame, path: str, codec: str = "zstd", dedupe: bool = False) -> list[int]:
    """Replace the seasons present in ``df`` under ``path``; return them.

    An empty dataset writes nothing (and returns no seasons).  The season
    list is a small partial aggregate, bounded by the number of seasons, so
    it is safe to bring to the driver.  Rows are clustered by season and a
    game-hash bucket before writing, so each task writes one file per
    season it holds instead of one per season of the whole dataset;
    ``dedupe`` drops repeated rows within that same exchange.
    """
    seasons = sorted(r[0] for r in df.select(SEASON_COLUMN).distinct().collect())
    if not seasons:
        return []
    buckets = season_buckets(df.sparkSession, len(seasons))
    key = [F.col("game_id")] if "game_id" in df.columns else [F.col(c) for c in df.columns]
    clustered = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets))) \
        .repartition(SEASON_COLUMN, "_bucket")
    if dedupe:
        clustered = clustered.distinct()
    (clustered.drop("_bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", codec)
     .partitionBy(SEASON_COLUMN)
     .parquet(path))
    return seasons


def empty_seasons(df: DataFrame, path: str, seasons: set[int]) -> bool:
    """Replace the given seasons under ``path`` by no rows, where a dataset like ``df`` is stored; tell whether one is."""
    spark = df.sparkSession
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    for season in sorted(seasons):
        partition = f"{path}/{SEASON_COLUMN}={season}"
        if files.exists(context._jvm.org.apache.hadoop.fs.Path(partition)):
            none = spark.createDataFrame([], df.drop(SEASON_COLUMN).schema)
            none.write.mode("overwrite").parquet(partition)
    return True


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    Cuts the lineage of an expensive intermediate (parsed documents) with a
    written table that every later job reads column by column, and that
    survives the loss of any executor.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`stage_table` wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def season_game_counts(spark: SparkSession, path: str, seasons: list[int]) -> DataFrame:
    """Distinct games per written season, read back from storage."""
    schema = T.StructType([T.StructField(SEASON_COLUMN, T.IntegerType()), T.StructField("games", T.LongType())])
    if not seasons:
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path).where(F.col(SEASON_COLUMN).isin(seasons))
    return stored.groupBy(SEASON_COLUMN).agg(F.count_distinct("game_id").alias("games"))


def final_game_dataset(final_games: DataFrame) -> DataFrame:
    """Landed final documents as a dataset: one row per distinct (game, body)."""
    return final_games.select("game_id", "body", SEASON_COLUMN).distinct()


def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, since CSV holds flat values only."""
    flat = (T.ArrayType, T.StructType, T.MapType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, flat) else F.col(f.name)
                       for f in df.schema.fields])


def export_dataset(df: DataFrame, path: str, name: str, description: str,
                   formats: tuple[str, ...] = ("csv", "parquet")) -> DataFrame:
    """Export a dataset in each format and return its manifest rows.

    The manifest (name, format, path, rows, description, exported_at) is
    also written as JSON beside the exports.
    """
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for fmt in formats:
        target = f"{path.rstrip('/')}/{name}.{fmt}"
        if fmt == "csv":
            _csv_ready(persisted).write.mode("overwrite").option("header", True).csv(target)
        elif fmt == "parquet":
            persisted.write.mode("overwrite").parquet(target)
        else:
            raise ValueError(f"unsupported export format: {fmt}")
        rows.append((name, fmt, target))
    count = persisted.count()
    persisted.unpersist()
    manifest = spark.createDataFrame(
        [(n, f, t, count, description, stamp) for n, f, t in rows],
        "name string, format string, path string, rows long, description string, exported_at timestamp")
    manifest.coalesce(1).write.mode("overwrite").json(f"{path.rstrip('/')}/{name}.manifest")
    return manifest


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under ``path`` (from file metadata)."""
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("p"),
                                           F.col("_metadata.file_size").alias("s")).distinct()
    total = files.agg(F.sum("s")).first()[0]
    return int(total or 0)


def recompress_dataset(spark: SparkSession, src: str, dst: str, codec: str = "zstd") -> DataFrame:
    """Rewrite ``src`` with ``codec`` into ``dst``; report bytes before and after."""
    before = stored_bytes(spark, src)
    spark.read.parquet(src).write.mode("overwrite").option("compression", codec).parquet(dst)
    after = stored_bytes(spark, dst)
    change = round(100.0 * (after - before) / before, 2) if before else None
    return spark.createDataFrame(
        [(src, dst, codec, before, after, change)],
        "source string, target string, codec string, bytes_before long, bytes_after long, percent_change double")
