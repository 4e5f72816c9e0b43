"""Shift charts → shift intervals → line-change events.

The largest input table.  Everything is keyed by ``game_id`` first: one hash
exchange on ``game_id`` (the per-game record count) is reused by every later
grouping whose keys start with ``game_id``.  Games are small and similar in
size, so this partitioning is free of skew even though one club appears in a
fifth of all games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions import rules as R
from rinkflow.sources.tables import deal_games, game_tasks

#: Shift records per task, about as many as 64 games have.
TASK_RECORDS = 50_000
MIN_RECORDS_PER_GAME = 10


def shift_intervals(charts: DataFrame, tasks: int | None = None) -> DataFrame:
    """One interval per shift in integer seconds within the period.

    Games with fewer than ten raw records (repeats counted) yield nothing;
    empty shifts (null or ``00:00`` duration) are dropped; exact repeats
    count once.  The number of ``tasks`` grows with the records.
    """
    per_game = Window.partitionBy("game_id")
    counted = deal_games(charts, tasks or game_tasks(charts, TASK_RECORDS)).withColumn("_n", F.count(F.lit(1)).over(per_game))
    kept = counted.where((F.col("_n") >= MIN_RECORDS_PER_GAME) & F.col("duration").isNotNull()
                         & (R.mmss_seconds(F.col("duration")) != 0))
    return kept.select(
        "game_id", "player_id", "team_id", "period",
        R.mmss_seconds(F.col("start_time")).alias("start_s"),
        R.mmss_seconds(F.col("end_time")).alias("end_s"),
        R.mmss_seconds(F.col("duration")).alias("duration_s"),
    ).distinct()


def shift_changes(intervals: DataFrame) -> DataFrame:
    """Line-change events: per team, period and second, who came on and off.

    Each shift becomes an ``on`` row at its start and an ``off`` row at its
    end; one aggregation then builds both sides, so no outer join is needed.
    """
    ends = intervals.select(
        "game_id", "team_id", "period", "player_id",
        F.inline(F.array(
            F.struct(F.col("start_s").alias("period_seconds"), F.lit(True).alias("on")),
            F.struct(F.col("end_s").alias("period_seconds"), F.lit(False).alias("on")))))
    grouped = ends.groupBy("game_id", "team_id", "period", "period_seconds").agg(
        F.sort_array(F.collect_set(F.when(F.col("on"), F.col("player_id")))).alias("ids_on"),
        F.sort_array(F.collect_set(F.when(~F.col("on"), F.col("player_id")))).alias("ids_off"),
    )
    gs = R.game_seconds(F.col("period_seconds"), F.col("period"))
    return grouped.select(
        "game_id", "team_id", "period", F.col("period_seconds").cast("int").alias("period_seconds"),
        gs.alias("game_seconds"), (F.lit(3600) - gs).cast("int").alias("game_seconds_remaining"),
        F.when(F.size("ids_on") > 0, F.size("ids_on")).cast("int").alias("num_on"), "ids_on",
        F.when(F.size("ids_off") > 0, F.size("ids_off")).cast("int").alias("num_off"), "ids_off",
    )
