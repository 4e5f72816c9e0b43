"""Incremental refresh of the compiled seasons from newly landed documents.

Landed final-game documents are read as a file stream.  Each micro-batch
only says *which seasons* changed; the batch function then recompiles those
seasons from every document landed so far, so a late game, a corrected
document (landed under a new file name) or a rerun gives exactly the tables
a full batch compile would give.  Overwriting a season from the micro-batch
alone would drop its earlier games, which is why no streaming state is kept.
The stream's progress lives in a checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.plans import compile as CP

FINAL_GAMES_SCHEMA = "landing_id long, game_id long, season_end int, landed_at timestamp, body string"


def refresh_seasons(spark: SparkSession, landing: str, schedule: DataFrame, feeds: DataFrame, charts: DataFrame,
                    out: str, checkpoint: str) -> list[int]:
    """Process everything landed under ``landing`` since the last run; return the seasons rebuilt.

    ``landing`` is a folder (or glob) of Parquet files holding final-game
    rows.  The query runs with ``availableNow`` and stops when caught up.
    """
    rebuilt: list[int] = []

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        seasons = sorted(r[0] for r in batch.select("season_end").distinct().collect() if r[0] is not None)
        if not seasons:
            return
        everything = spark.read.schema(FINAL_GAMES_SCHEMA).parquet(landing)
        CP.compile_seasons(spark, everything, schedule, feeds, charts, out, seasons)
        rebuilt.extend(seasons)

    stream = spark.readStream.schema(FINAL_GAMES_SCHEMA).parquet(landing)
    query = (stream.select("season_end").writeStream
             .foreachBatch(rebuild)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return sorted(set(rebuilt))
