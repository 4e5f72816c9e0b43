"""Play-by-play builders: the full event log, its no-shift fallback, and the
log for one day's or one season's scheduled games.

``build_pbp`` is one lazy plan over any number of games.  Its exchanges are:
current-feed selection and shift counting, both by ``game_id``.  Every
window is partitioned by ``game_id``, so a game is never split and no window
spans more than one game.  Each game's roster travels with its first play and
is read by a window, so that feeds are parsed once and the wide log, which
that window leaves in order, is never sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions import rules as R
from rinkflow.operators import plays as P
from rinkflow.operators import timeline as TL
from rinkflow.sources import feeds as FD
from rinkflow.sources import shifts as SH
from rinkflow.sources.tables import game_tasks

Scorer = Callable[[DataFrame], DataFrame]


def roster_lookups() -> Column:
    """A feed's ``players`` in roster order, their ``names`` (player id → full name) and the ``goalies``."""
    # Roster entries without a player id name nobody.
    spots = F.filter("feed.rosterSpots", lambda s: s["playerId"].isNotNull())
    ids = F.array_distinct(F.transform(spots, lambda s: s["playerId"]))

    def first_spot(k):
        return F.get(F.filter(spots, lambda s: s["playerId"] == k), 0)

    names = F.transform(ids, lambda k: F.concat(first_spot(k)["firstName"]["default"], F.lit(" "),
                                                first_spot(k)["lastName"]["default"]))
    goalies = F.transform(F.filter(spots, lambda s: s["positionCode"] == "G"), lambda s: s["playerId"])
    return F.named_struct(F.lit("players"), ids, F.lit("names"), F.map_from_arrays(ids, names),
                          F.lit("goalies"), F.array_distinct(goalies))


def _name(names: Column, player: Column) -> Column:
    return F.try_element_at(names, player)


def attach_names(pbp: DataFrame) -> DataFrame:
    """Names for event players, the goalies, changes and on-ice slots."""
    names = F.col("_roster.names")
    cols = {f"event_player_{i}_name": _name(names, F.col(f"event_player_{i}_id")) for i in range(1, 5)}
    cols["event_goalie_name"] = _name(names, F.col("event_goalie_id"))
    for side in ("home", "away"):
        cols[f"{side}_goalie_name"] = _name(names, F.col(f"{side}_goalie"))
        cols[f"{side}_slot_names"] = F.transform(f"{side}_slots", lambda p: _name(names, p))
    cols["players_on"] = F.transform(F.col("ids_on"), lambda p: F.coalesce(_name(names, p), p.cast("string")))
    cols["players_off"] = F.transform(F.col("ids_off"), lambda p: F.coalesce(_name(names, p), p.cast("string")))
    return pbp.withColumns(cols)


def attach_teams(pbp: DataFrame, teams: DataFrame) -> DataFrame:
    """Event team abbreviation and name, and both teams' names.

    The franchise table is broadcast: its size is bounded by the number of
    franchises, not by the data.
    """
    t = F.broadcast(teams.select("team_id", "team_abbr", "full_team_name"))
    out = pbp.join(t.select(F.col("team_id").alias("event_team_id"), F.col("team_abbr").alias("event_team_abbr"),
                            F.col("full_team_name").alias("event_team")), "event_team_id", "left")
    out = out.join(t.select(F.col("team_id").alias("home_id"), F.col("full_team_name").alias("home_name")),
                   "home_id", "left")
    return out.join(t.select(F.col("team_id").alias("away_id"), F.col("full_team_name").alias("away_name")),
                    "away_id", "left")


#: Play columns that ordering, line-ups, strength and scores work with.
WORKING_COLUMNS = ("game_id", *TL.GAME_COLUMNS, "play_index", "type_desc_key", "event_type", "secondary_type", "event_team_id", "event_team_type",
                   "period", "period_seconds", "game_seconds", "game_seconds_remaining", "home_skaters", "away_skaters", "home_score_raw",
                   "away_score_raw")
#: Play columns that names and sentences are made from.
TOLD_COLUMNS = (*[f"event_player_{i}_{kind}" for i in range(1, 5) for kind in ("id", "type")], "event_goalie_id", "type_code", "reason",
                "secondary_reason", "shot_type_raw")
#: Play columns that the log works out anew from its own rows.
RENEWED_COLUMNS = ("strength_state", "strength_code", "strength", "season_type", "period_type", "period_ordinal")


def build_pbp(feeds: DataFrame, charts: DataFrame, teams: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """The full ordered play-by-play log of every game.

    ``feeds`` are landed game-feed rows, ``charts`` raw shift records and
    ``teams`` the franchise table.  Games with shift records get line
    changes, on-ice players and strength; games without fall back to feed
    order with coordinates oriented from where each team shoots.  ``scorer``
    (see :mod:`rinkflow.operators.model`) adds ``xg``; without one ``xg`` is
    null.
    """
    # Plays and changes are dealt alike, so that they meet without another exchange.
    tasks = game_tasks(feeds, FD.TASK_FEEDS)
    current = FD.load_current_feeds(feeds, tasks)
    plays = P.decorate(P.explode_plays(current, _roster=roster_lookups()))

    # Everything else about a play travels as one value through the sorts and
    # windows below, which copy their rows many times over.
    carried = [c for c in plays.columns if c not in (*WORKING_COLUMNS, *RENEWED_COLUMNS, "_roster")]
    plays = plays.select(*WORKING_COLUMNS, "x", "y", "_roster", F.struct(*carried).alias("_play"))

    # Orientation from shooting positions, used by games without shifts.  It
    # needs plays only, so it runs on the plays before the change rows and
    # the wide log exist.
    geometry = ("x_fixed", "y_fixed", "shot_distance", "shot_angle", "event_zone")
    plays = TL.infer_attack_direction(plays).select(*WORKING_COLUMNS, "_roster", "_play", F.struct(*geometry).alias("_inferred"))

    changes = TL.change_events(SH.shift_intervals(charts, tasks))
    log = TL.merge_timeline(plays, changes)
    log = TL.on_ice_state(log)
    sh = F.col("has_shifts")

    # Games without shifts have no line-ups.
    log = log.withColumns({
        "home_on": F.when(sh, F.coalesce(F.col("home_on"), F.array().cast("array<bigint>"))),
        "away_on": F.when(sh, F.coalesce(F.col("away_on"), F.array().cast("array<bigint>"))),
    })

    # Skater counts and strength (shift games only).
    log = TL.fill_skater_counts(log)
    log = P.with_strength(log)
    log = TL.mask_boundary_strength(log)
    log = log.withColumns({c: F.when(sh, F.col(c)) for c in ("strength_state", "strength_code", "strength")})
    log = log.withColumns({
        "season_type": P.season_type(F.col("game_type")),
        "period_type": R.period_type(F.col("period"), P.season_type(F.col("game_type"))),
        "period_ordinal": R.ordinal(F.col("period")),
    })

    # Scores: running and final.
    log = P.with_running_score(log, TL.ORDER)
    log = log.withColumns({
        "home_score": F.when(sh, F.col("home_score")).otherwise(F.col("home_score_raw")),
        "away_score": F.when(sh, F.col("away_score")).otherwise(F.col("away_score_raw")),
    })
    game = Window.partitionBy("game_id")
    log = log.withColumns(P.final_score_columns(lambda aggregate: aggregate.over(game)))

    log = TL.classify_changes(log)

    # Names, slots, text.
    log = attach_teams(log, teams).withColumns({c: F.col("_play")[c] for c in TOLD_COLUMNS})
    log = log.withColumn("_roster", F.first("_roster", ignorenulls=True).over(game))
    log = TL.on_ice_slots(log, F.col("_roster.players"), F.col("_roster.goalies"))
    log = attach_names(log).drop("_roster")
    log = TL.describe_events(log)
    log = TL.flag_penalty_shots(log).drop(TL.ORDER)
    log = P.with_shot_type(log.withColumn("shot_type_raw", F.coalesce(
        F.when(F.col("secondary_type") == "Penalty Shot", F.lit("Penalty Shot")), F.col("shot_type_raw"))))

    # Only now do rows get all their columns: each step copies its rows, and wide ones cost most of the time.
    # Games without shifts take the inferred orientation.
    unpacked = {c: F.when(sh, F.col("_play")[c]).otherwise(F.col("_inferred")[c]) for c in geometry}
    unpacked |= {c: F.col("_play")[c] for c in carried if c not in (*geometry, *log.columns)}
    for side in ("home", "away"):
        for i in range(1, 8):
            unpacked |= {f"{side}_on_{i}": F.get(f"{side}_slots", i - 1), f"{side}_on_{i}_name": F.get(f"{side}_slot_names", i - 1)}
    packed = ("_play", "_inferred", *[f"{side}_{kind}" for side in ("home", "away") for kind in ("slots", "slot_names")])
    log = log.select(*[c for c in log.columns if c not in packed], *[value.alias(c) for c, value in unpacked.items()])
    log = log.withColumn("xg", F.lit(None).cast("double"))
    if scorer is not None:
        log = scorer(log)
    return log


def pbp_lite(pbp: DataFrame) -> DataFrame:
    """The log without change rows (and without rows lacking an event type)."""
    return pbp.where(F.col("event_type").isNotNull() & (F.col("event_type") != "CHANGE"))


def build_pbp_without_shifts(feeds: DataFrame, teams: DataFrame) -> DataFrame:
    """The fallback log for every game as if it had no shift records."""
    empty = feeds.sparkSession.createDataFrame([], SH_SCHEMA)
    return build_pbp(feeds, empty, teams)


SH_SCHEMA = ("game_id long, player_id long, first_name string, last_name string, team_id int, "
             "team_abbrev string, team_name string, period int, start_time string, end_time string, "
             "duration string, landed_at timestamp")


def build_pbp_for(schedule: DataFrame, feeds: DataFrame, charts: DataFrame, teams: DataFrame,
                  day: str | None = None, season: int | None = None, game_types=(2, 3),
                  scorer: Scorer | None = None) -> DataFrame:
    """The log for the scheduled games of one day or season and the given types.

    The schedule is reduced to the wanted game ids first, and both raw inputs
    are semi-joined to them before any parsing, so only those games are read
    past the scan.
    """
    games = schedule.where(F.col("game_type").isin(*game_types))
    if day is not None:
        games = games.where(F.col("game_date") == F.lit(str(day)))
    if season is not None:
        games = games.where(F.substring(F.col("game_id").cast("string"), 1, 4).cast("int") == season - 1)
    ids = games.select("game_id").distinct()
    return build_pbp(feeds.join(ids, "game_id", "left_semi"), charts.join(ids, "game_id", "left_semi"), teams, scorer)
