"""Reports over scored shots: calibration, team and player xG, fits, leaders.

Input is a table of scored unblocked attempts with ``season_end``,
``game_id``, ``play_index``, ``team_id``, ``player_id``, ``y`` (1 for a goal)
and ``p`` (the expected-goal probability).  Each report is one or two grouped
aggregations; top-k reports rank with Spark's per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calibration(shots: DataFrame, width: float = 0.05) -> DataFrame:
    """Scores binned to the nearest multiple of ``width`` (halves away from zero)."""
    binned = shots.withColumn("bin", F.round(F.round(F.col("p") / width, 0) * width, 2))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(F.col("y").cast("long")).alias("goals"),
    ).withColumn("goal_rate", F.col("goals") / F.col("attempts"))


def team_season_xg(shots: DataFrame) -> DataFrame:
    agg = shots.groupBy("season_end", "team_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(F.col("y").cast("long")).alias("goals"), F.sum("p").alias("xg"))
    return agg.withColumn("gax", F.col("goals") - F.col("xg"))


def player_season_xg(shots: DataFrame) -> DataFrame:
    """Per shooter and season, for players with at least one goal."""
    agg = shots.groupBy("season_end", "player_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum(F.col("y").cast("long")).alias("goals"), F.sum("p").alias("xg"))
    return agg.where(F.col("goals") > 0).withColumn("gax", F.col("goals") - F.col("xg"))


def goalie_seasons(shots: DataFrame) -> DataFrame:
    """Per goalie and season: shots faced, saves, goals against and goals saved above expectation.

    ``shots`` are goals and saved shots with ``goalie_id``; a shot without a
    goalie counts for nobody, one without a score adds nothing to ``xga``.
    """
    agg = shots.where(F.col("goalie_id").isNotNull()).groupBy("season_end", F.col("goalie_id").alias("player_id")).agg(
        F.count_distinct("game_id").cast("int").alias("games"), F.count(F.lit(1)).cast("int").alias("shots_against"),
        F.sum("y").cast("int").alias("goals_against"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("xga"))
    saves = F.col("shots_against") - F.col("goals_against")
    return agg.select("season_end", "player_id", "games", "shots_against", "goals_against", saves.alias("saves"),
                      (saves / F.col("shots_against")).alias("save_perc"), "xga", (F.col("xga") - F.col("goals_against")).alias("gsax"))


def goal_fit(levels: dict[str, DataFrame]) -> DataFrame:
    """Least-squares line of goals on xG, with R squared, for each named table."""
    frames = []
    for level, table in levels.items():
        frames.append(table.agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(F.col("goals").cast("double"), F.col("xg")).alias("slope"),
            F.regr_intercept(F.col("goals").cast("double"), F.col("xg")).alias("intercept"),
            F.round(F.regr_r2(F.col("goals").cast("double"), F.col("xg")), 3).alias("r_squared"),
        ).select(F.lit(level).alias("level"), "n", "slope", "intercept", "r_squared"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def season_ratio(shots: DataFrame) -> DataFrame:
    """Goals, xG (1 dp) and xG per goal by season, plus an overall row from the rounded seasons."""
    seasons = shots.groupBy("season_end").agg(
        F.sum(F.col("y").cast("long")).alias("goals"), F.round(F.sum("p"), 1).alias("xg"))
    seasons = seasons.withColumn("xg_per_goal", F.round(F.try_divide(F.col("xg"), F.col("goals")), 3))
    overall = seasons.agg(F.sum("goals").alias("goals"), F.sum("xg").alias("xg")).select(
        F.lit(None).cast("int").alias("season_end"), "goals", "xg",
        F.round(F.try_divide(F.col("xg"), F.col("goals")), 3).alias("xg_per_goal"))
    return seasons.select("season_end", "goals", "xg", "xg_per_goal").unionByName(overall)


def xg_leaders(shots: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` player-seasons by rounded xG (ties by player id), with last team."""
    latest = F.struct("game_id", "play_index")
    agg = shots.groupBy("season_end", "player_id").agg(
        F.max_by("team_id", latest).alias("last_team_id"), F.sum(F.col("y").cast("long")).alias("goals"),
        F.round(F.sum("p"), 1).alias("xg"))
    agg = agg.withColumn("gax", F.col("goals") - F.col("xg"))
    order = Window.orderBy(F.col("xg").desc(), F.col("player_id").asc(), F.col("season_end").asc())
    return agg.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k).drop("_r") \
        .orderBy(F.col("xg").desc(), "player_id", "season_end")
