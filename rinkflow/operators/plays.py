"""Per-play operators over the current feeds.

:func:`explode_plays` turns each current feed into one row per element of
``plays`` (``play_index`` is the 0-based array position) with the game header
alongside.  The other functions add columns with built-in expressions only, so
a chain of them compiles to one whole-stage-codegen projection over the plays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions import rules as R

SEASON_TYPES = {1: "PRE", 2: "REG", 3: "POST", 4: "ALLSTAR"}

DETAIL_COLUMNS = {
    "event_owner_team_id": "eventOwnerTeamId", "x": "xCoord", "y": "yCoord",
    "scoring_player_id": "scoringPlayerId", "shooting_player_id": "shootingPlayerId",
    "hitting_player_id": "hittingPlayerId", "winning_player_id": "winningPlayerId",
    "committed_by_player_id": "committedByPlayerId", "player_id": "playerId",
    "assist1_player_id": "assist1PlayerId", "assist2_player_id": "assist2PlayerId",
    "blocking_player_id": "blockingPlayerId", "goalie_in_net_id": "goalieInNetId",
    "hittee_player_id": "hitteePlayerId", "losing_player_id": "losingPlayerId",
    "drawn_by_player_id": "drawnByPlayerId", "served_by_player_id": "servedByPlayerId",
    "shot_type_raw": "shotType", "desc_key": "descKey", "type_code": "typeCode",
    "duration": "duration", "reason": "reason", "secondary_reason": "secondaryReason",
    "home_score_raw": "homeScore", "away_score_raw": "awayScore",
}


def explode_plays(current: DataFrame, **once: Column) -> DataFrame:
    """One row per play of each current feed, with typed, flat columns.

    ``once`` are values of the whole game, which only its first play carries.
    """
    f = F.col("feed")
    games = current.select(
        "game_id", "season_end",
        f["season"].try_cast("int").alias("season"),
        f["gameType"].alias("game_type"),
        f["gameDate"].try_cast("date").alias("game_date"),
        f["homeTeam"]["id"].alias("home_id"), f["homeTeam"]["abbrev"].alias("home_abbr"),
        f["awayTeam"]["id"].alias("away_id"), f["awayTeam"]["abbrev"].alias("away_abbr"),
        *[value.alias(name) for name, value in once.items()],
        F.posexplode(f["plays"]).alias("play_index", "p"),
    )
    p = F.col("p")
    d = p["details"]
    cols = [
        "game_id", "season_end", "season", "game_type", "game_date",
        "home_id", "home_abbr", "away_id", "away_abbr",
        F.col("play_index").cast("int").alias("play_index"),
        p["eventId"].alias("event_id_raw"),
        p["typeDescKey"].alias("type_desc_key"),
        p["periodDescriptor"]["number"].alias("period"),
        p["timeInPeriod"].alias("time_in_period"),
        p["timeRemaining"].alias("time_remaining"),
        p["situationCode"].alias("situation_code"),
        p["homeTeamDefendingSide"].alias("home_defending_side"),
    ] + [d[src].alias(dst) for dst, src in DETAIL_COLUMNS.items()]
    cols += [F.when(F.col("play_index") == 0, F.col(name)).alias(name) for name in once]
    return games.select(*cols)


def season_type(game_type: Column) -> Column:
    return R.map_lookup(SEASON_TYPES, game_type)


def with_event_types(plays: DataFrame) -> DataFrame:
    return plays.withColumns({
        "event_type": R.event_type(F.col("type_desc_key")),
        "secondary_type": F.coalesce(F.col("shot_type_raw"), F.col("desc_key")),
    })


def with_event_team(plays: DataFrame) -> DataFrame:
    """Acting team: the owner, except blocked shots go to the shooting team."""
    owner, home, away = F.col("event_owner_team_id"), F.col("home_id"), F.col("away_id")
    blocked = F.col("type_desc_key") == "blocked-shot"
    team = (F.when(~blocked | blocked.isNull(), owner)
            .when(owner == home, away)
            .when(owner == away, home))
    plays = plays.withColumn("event_team_id", team.cast("int"))
    return plays.withColumn("event_team_type", R.side_of(F.col("event_team_id"), home, away))


def with_player_roles(plays: DataFrame) -> DataFrame:
    """Four event-player slots with roles, and the event goalie."""
    c = F.col
    key = c("type_desc_key")
    a1, a2, goalie = c("assist1_player_id"), c("assist2_player_id"), c("goalie_in_net_id")
    penalty_without_offender = (key == "penalty") & c("committed_by_player_id").isNull()
    p1 = F.coalesce(c("scoring_player_id"), c("shooting_player_id"), c("hitting_player_id"),
                    c("winning_player_id"), c("committed_by_player_id"), c("player_id"))
    p2 = F.coalesce(a1, c("blocking_player_id"), goalie, c("hittee_player_id"),
                    c("losing_player_id"), c("drawn_by_player_id"))
    p3 = (F.when(a1.isNotNull() & a2.isNull(), goalie)
          .when(penalty_without_offender, c("served_by_player_id"))
          .otherwise(a2))
    p4 = F.when(a2.isNotNull(), goalie)
    t1 = (F.when(key == "goal", "Scorer").when(key.isin("shot-on-goal", "missed-shot", "blocked-shot"), "Shooter")
          .when(key == "faceoff", "Winner").when(key == "hit", "Hitter").when(key == "penalty", "PenaltyOn"))
    t2 = (F.when((key == "goal") & a1.isNotNull(), "Assist")
          .when(key.isin("shot-on-goal", "missed-shot"), "Goalie")
          .when(key == "blocked-shot", "Blocker").when(key == "faceoff", "Loser")
          .when(key == "hit", "Hittee").when(key == "penalty", "DrewBy"))
    t3 = (F.when((key == "goal") & a2.isNotNull(), "Assist")
          .when((key == "goal") & a1.isNotNull(), "Goalie")
          .when(penalty_without_offender, "ServedBy"))
    t4 = F.lit("Goalie")
    plays = plays.withColumns({
        "event_player_1_id": p1, "event_player_2_id": p2, "event_player_3_id": p3, "event_player_4_id": p4,
    })
    plays = plays.withColumns({
        f"event_player_{i}_type": F.when(c(f"event_player_{i}_id").isNotNull(), t)
        for i, t in ((1, t1), (2, t2), (3, t3), (4, t4))
    })
    goalie_of = F.coalesce(*[F.when(c(f"event_player_{i}_type") == "Goalie", c(f"event_player_{i}_id"))
                             for i in (2, 3, 4)])
    return plays.withColumn("event_goalie_id", goalie_of)


def with_fixed_coordinates(plays: DataFrame) -> DataFrame:
    x_fixed, y_fixed = R.fixed_coordinates(F.col("x"), F.col("y"), F.col("home_defending_side"),
                                           F.col("event_owner_team_id"))
    return plays.withColumns({"x_fixed": x_fixed, "y_fixed": y_fixed})


def with_penalty_details(plays: DataFrame) -> DataFrame:
    is_penalty = F.col("type_desc_key") == "penalty"
    return plays.withColumns({
        "penalty_severity": F.when(is_penalty, R.map_lookup(R.PENALTY_SEVERITY, F.col("type_code"))),
        "penalty_minutes": F.when(is_penalty, F.col("duration")),
        "penalty_name": F.when(is_penalty, F.col("desc_key")),
    })


def with_situation(plays: DataFrame) -> DataFrame:
    code = F.col("situation_code")
    return plays.withColumns({
        "away_goalie_digit": R.situation_digit(code, 1),
        "away_skaters": R.situation_digit(code, 2),
        "home_skaters": R.situation_digit(code, 3),
        "home_goalie_digit": R.situation_digit(code, 4),
    }).withColumns({
        "away_goalie_in": R.goalie_in(F.col("away_goalie_digit")),
        "home_goalie_in": R.goalie_in(F.col("home_goalie_digit")),
    })


def with_net_flags(plays: DataFrame) -> DataFrame:
    """Requires event team and situation columns."""
    side = F.col("event_team_type")
    own_goalie = F.when(side == "home", F.col("home_goalie_digit")).when(side == "away", F.col("away_goalie_digit"))
    opp_goalie = F.when(side == "home", F.col("away_goalie_digit")).when(side == "away", F.col("home_goalie_digit"))
    corsi = F.col("type_desc_key").isin(*R.CORSI_KEYS)
    return plays.withColumns({
        "extra_attacker": F.coalesce(own_goalie == 0, F.lit(False)),
        "empty_net": F.coalesce(corsi & (opp_goalie == 0), F.lit(False)),
    })


def with_strength(plays: DataFrame) -> DataFrame:
    """Requires event team and situation columns."""
    return plays.withColumns(R.strength_columns(F.col("event_team_type"), F.col("home_skaters"),
                                                F.col("away_skaters")))


def with_period_labels(plays: DataFrame) -> DataFrame:
    st = season_type(F.col("game_type"))
    return plays.withColumns({
        "season_type": st,
        "period_type": R.period_type(F.col("period"), st),
        "period_ordinal": R.ordinal(F.col("period")),
    })


def with_clock(plays: DataFrame) -> DataFrame:
    ps = R.mmss_seconds(F.col("time_in_period"))
    return plays.withColumn("period_seconds", ps).withColumns({
        "game_seconds": R.game_seconds(F.col("period_seconds"), F.col("period")),
        "game_seconds_remaining": R.game_seconds_remaining(F.col("period_seconds"), F.col("period")),
    })


def with_shot_geometry(plays: DataFrame) -> DataFrame:
    """Distance and angle for unblocked attempts; requires fixed coordinates and event team."""
    fenwick = F.col("type_desc_key").isin(*R.FENWICK_KEYS)
    dx = R.net_dx(F.col("x_fixed"), F.col("event_team_type"))
    return plays.withColumns({
        "shot_distance": F.when(fenwick, R.shot_distance(dx, F.col("y_fixed"))),
        "shot_angle": F.when(fenwick, R.shot_angle(dx, F.col("y_fixed"))),
    })


def with_event_zone(plays: DataFrame) -> DataFrame:
    return plays.withColumn("event_zone", R.zone(F.col("x_fixed"), F.col("event_team_type")))


def with_shot_type(plays: DataFrame) -> DataFrame:
    return plays.withColumn("shot_type", R.shot_type_label(F.col("shot_type_raw")))


def decorate(plays: DataFrame) -> DataFrame:
    """All per-play rules at once: types, team, roles, coordinates, clock, strength."""
    out = plays
    for step in (with_event_types, with_event_team, with_player_roles, with_fixed_coordinates,
                 with_penalty_details, with_situation, with_net_flags, with_strength,
                 with_period_labels, with_clock, with_shot_geometry, with_event_zone, with_shot_type):
        out = step(out)
    return out


# --- ordering windows -------------------------------------------------------

def priority(type_desc_key: Column, period: Column, game_type: Column) -> Column:
    """Rank of a play within its second; every regular-season shootout play is 0."""
    base = F.coalesce(R.map_lookup(R.EVENT_PRIORITY, type_desc_key), F.lit(0))
    return F.when((period == 5) & (game_type == 2), F.lit(0)).otherwise(base)


def with_sequence(plays: DataFrame) -> DataFrame:
    """``event_idx`` (dense, 0-based, per game) and ``event_id``.

    Sorted by period, period second, priority and feed position, within a
    window partitioned by ``game_id`` so no game is ever split or gathered.
    """
    ps = R.mmss_seconds(F.col("time_in_period"))
    plays = plays.withColumns({
        "_sec": ps, "_prio": priority(F.col("type_desc_key"), F.col("period"), F.col("game_type")),
    })
    order = Window.partitionBy("game_id").orderBy("period", "_sec", "_prio", "play_index")
    plays = plays.withColumn("event_idx", (F.row_number().over(order) - 1).cast("int"))
    return plays.withColumn("event_id", F.col("game_id") * 10000 + F.col("event_idx")).drop("_sec", "_prio")


def is_shootout(period: Column, game_type: Column) -> Column:
    return (period == 5) & game_type.isin(1, 2)


def with_running_score(plays: DataFrame, order: str = "event_idx") -> DataFrame:
    """Score at each play: last play at or before it, by ``order``, with both scores set; 0-0 before."""
    both = (F.col("home_score_raw").isNotNull() & F.col("away_score_raw").isNotNull()
            & ~is_shootout(F.col("period"), F.col("game_type")))
    score = F.when(both, F.struct(F.col("home_score_raw").alias("h"), F.col("away_score_raw").alias("a")))
    running = Window.partitionBy("game_id").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(score, ignorenulls=True).over(running)
    return plays.withColumn("_score", last).withColumns({
        "home_score": F.coalesce(F.col("_score.h"), F.lit(0)).cast("int"),
        "away_score": F.coalesce(F.col("_score.a"), F.lit(0)).cast("int"),
    }).drop("_score")


def final_score_columns(over: Callable[[Column], Column] = lambda aggregate: aggregate) -> dict[str, Column]:
    """Each side's final goals: last known score of periods 1-4, plus the shootout winner's goal.

    The columns are aggregates over one game's rows, which need ``event_idx``
    and ``event_team_type``; ``over`` can put each aggregate in a window.
    """
    shootout_goal = (F.col("period") == 5) & (F.col("game_type") == 2) & (F.col("type_desc_key") == "goal")
    won = {side: over(F.count_if(shootout_goal & (F.col("event_team_type") == side))) for side in ("home", "away")}

    def goals(side: str, other: str) -> Column:
        score = F.col(f"{side}_score_raw")
        known = F.when(F.col("period").between(1, 4) & score.isNotNull(), F.col("event_idx"))
        return (F.coalesce(over(F.max_by(score, known)), F.lit(0)) + F.when(won[side] > won[other], 1).otherwise(0)).cast("int")

    return {"home_final": goals("home", "away"), "away_final": goals("away", "home")}


def final_scores(plays: DataFrame) -> DataFrame:
    """Final score and number of plays per game (see :func:`final_score_columns`)."""
    return plays.groupBy("game_id").agg(*[c.alias(name) for name, c in final_score_columns().items()],
                                        F.count(F.lit(1)).cast("int").alias("n_plays"))


def with_previous_event(plays: DataFrame) -> DataFrame:
    """The previous play's type, team, raw coordinates, zone, gap and distance.

    Within game and period in log order; ``CHANGE`` rows, if any, are skipped
    by computing the lag over the non-change rows only.
    """
    by_period = Window.partitionBy("game_id", "period").orderBy("event_idx")
    is_change = F.coalesce(F.col("event_type") == "CHANGE", F.lit(False))
    prev = F.struct(
        F.col("event_type").alias("t"), F.col("event_team_id").alias("team"), F.col("x").alias("x"),
        F.col("y").alias("y"), F.col("event_zone").alias("z"), F.col("period_seconds").alias("s"),
    )
    lagged = plays.where(~is_change).withColumn("_prev", F.lag(prev).over(by_period))
    dist = F.sqrt((F.col("x") - F.col("_prev.x")) ** 2 + (F.col("y") - F.col("_prev.y")) ** 2)
    return lagged.withColumns({
        "last_event_type": F.col("_prev.t"),
        "last_event_team_id": F.col("_prev.team"),
        "last_x": F.col("_prev.x"),
        "last_y": F.col("_prev.y"),
        "last_event_zone": F.col("_prev.z"),
        "time_since_last": (F.col("period_seconds") - F.col("_prev.s")).cast("int"),
        "distance_from_last": F.round(dist, 1),
    }).drop("_prev")
