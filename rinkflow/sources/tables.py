"""Access to the landed input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def game_tasks(rows: DataFrame, per_task: int) -> int:
    """Tasks to deal games over, so that each gets about ``per_task`` rows at most, however many there are.

    Small tables get no more tasks than keep every core busy.
    """
    spark = rows.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(usual, 2 * spark.sparkContext.defaultParallelism), rows.count() // per_task + 1)


def deal_games(rows: DataFrame, tasks: int) -> DataFrame:
    """Put each game's rows into one of ``tasks`` tasks.

    The number is always given: Spark joins small tasks of a shuffle without
    one, by their compressed size, and what they then hold grows with the table.
    """
    return rows.repartition(tasks, "game_id")
