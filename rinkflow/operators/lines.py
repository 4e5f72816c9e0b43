"""Forward trios and defence pairs: what they play together at five on five."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions import rules as R
from rinkflow.operators import timeline as TL


def game_positions(rosters: DataFrame) -> DataFrame:
    """Per game the ids of its forwards, defenders and goalies, ascending."""
    return rosters.groupBy("game_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("position_group") == group, F.col("player_id")))).alias(f"_{group}") for group in "FDG"])


def line_moments(plays: DataFrame, intervals: DataFrame) -> DataFrame:
    """The moments that count for lines, with both sides' players on the ice.

    A kept line change has the ``seconds`` up to the next one, as in time on
    ice; a shot attempt has its acting team and no seconds.  Shootouts and
    plays without a team are left out.  ``plays`` need the columns of the
    log's order only, so the wide log is not built.
    """
    log = TL.on_ice_state(TL.merge_timeline(plays, TL.change_events(intervals)))
    counted = ~((F.col("period") == 5) & (F.col("game_type") == 2))
    anyone = F.size(F.coalesce("home_on", F.array())) + F.size(F.coalesce("away_on", F.array())) > 0
    change = (F.col("event_type") == "CHANGE") & anyone
    log = log.where(change | F.col("event_type").isin(*R.CORSI_TYPES))
    # The last change of each second is kept, and lasts until the next one that is.
    last = F.max(F.when(change, F.col("event_idx"))).over(Window.partitionBy("game_id", "game_seconds"))
    log = log.withColumn("_kept", change & (F.col("event_idx") == last))
    later = Window.partitionBy("game_id").orderBy(F.col("game_seconds").desc(), F.col("event_idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(F.when(F.col("_kept"), F.col("game_seconds")), ignorenulls=True).over(later)
    seconds = F.coalesce(following, F.col("game_seconds") + 1) - F.greatest(F.col("game_seconds"), F.lit(1))
    return log.select(
        "game_id", "home_id", "away_id", "home_on", "away_on", F.when(F.col("_kept") & counted, seconds).otherwise(0).cast("long").alias("seconds"),
        F.when((F.col("event_type") != "CHANGE") & counted, F.col("event_team_id")).alias("shooting_team"), (F.col("event_type") == "GOAL").alias("goal")) \
        .where("seconds > 0 OR shooting_team IS NOT NULL")


def line_combinations(moments: DataFrame, rosters: DataFrame) -> DataFrame:
    """Per team and unit: games, shared seconds, and shot attempts and goals for and against.

    Counts only moments with exactly five skaters on each side.  A side's
    unit is its forwards if there are three, and its defenders if there are two.
    """
    def on(side: str) -> Column:
        return F.coalesce(F.col(f"{side}_on"), F.array().cast("array<bigint>"))

    def unit(side: str, group: str, size: int) -> Column:
        # The roster's ids are ascending, and so are those that it shares with the ice.
        players = F.array_intersect(F.col(f"_{group}"), on(side))
        return F.when(F.size(players) == size, F.struct(
            F.col(f"{side}_id").alias("team_id"), F.array_join(players.cast("array<string>"), "-").alias("unit"), F.lit(group).alias("unit_type")))

    placed = moments.join(game_positions(rosters), "game_id")
    five = [F.size(F.array_except(on(side), F.col("_G"))) == 5 for side in ("home", "away")]
    units = F.array_compact(F.array(*[unit(side, group, size) for side in ("home", "away") for group, size in (("F", 3), ("D", 2))]))
    rows = placed.where(five[0] & five[1]).select("game_id", "seconds", "shooting_team", "goal", F.inline(units))
    own, other = F.col("shooting_team") == F.col("team_id"), F.col("shooting_team") != F.col("team_id")
    per_game = rows.groupBy("team_id", "unit", "unit_type", "game_id").agg(
        F.sum("seconds").alias("seconds"), F.count_if(own).alias("cf"), F.count_if(other).alias("ca"),
        F.count_if(own & F.col("goal")).alias("gf"), F.count_if(other & F.col("goal")).alias("ga"))
    return per_game.groupBy("team_id", "unit", "unit_type").agg(
        F.count(F.lit(1)).cast("int").alias("games"), F.sum("seconds").alias("seconds"), *[F.sum(c).cast("int").alias(c) for c in ("cf", "ca", "gf", "ga")])
