"""Ready-made jobs: each takes a session and the folder holding the landed
tables (``{root}/{table}.parquet``) and returns the result as a DataFrame.

The jobs compose the operators of :mod:`rinkflow.operators` and
:mod:`rinkflow.sources`; none of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions import rules as R
from rinkflow.operators import plays as P
from rinkflow.sources import feeds as FD
from rinkflow.sources.tables import read_table


# --- shared inputs ------------------------------------------------------------

def current_feeds(spark: SparkSession, root: str) -> DataFrame:
    return FD.load_current_feeds(read_table(spark, root, "game_feeds"))


def feed_plays(spark: SparkSession, root: str) -> DataFrame:
    """Flat plays of every current feed."""
    return P.explode_plays(current_feeds(spark, root))


def _key(df: DataFrame, *cols) -> DataFrame:
    return df.select("game_id", "play_index", *cols)


# --- landing ------------------------------------------------------------------

def quarantine_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the feeds under ``out``, damaged rows apart from the games; the quarantined rows."""
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "landing")
    FD.land_feeds(read_table(spark, root, "game_feeds"), out)
    return spark.read.parquet(f"{out}/quarantine")


def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    plays = feed_plays(spark, root)
    return plays.select(
        "game_id", "play_index", F.col("event_id_raw").alias("event_id"), "type_desc_key", "type_code",
        "period", "time_in_period", "situation_code", "home_defending_side", "event_owner_team_id",
        F.col("x").cast("int"), F.col("y").cast("int"))


def game_info(spark: SparkSession, root: str) -> DataFrame:
    return FD.game_headers(current_feeds(spark, root))


def game_rosters(spark: SparkSession, root: str) -> DataFrame:
    return FD.game_rosters(current_feeds(spark, root))


def game_teams(spark: SparkSession, root: str) -> DataFrame:
    return FD.game_teams(current_feeds(spark, root))


def season_rosters(spark: SparkSession, root: str) -> DataFrame:
    return FD.season_rosters(current_feeds(spark, root))


# --- per-play rules -----------------------------------------------------------

def classify_events(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_event_types(feed_plays(spark, root)), "event_type", "secondary_type")


def attribute_team(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_event_team(feed_plays(spark, root)), "event_team_id", "event_team_type")


def assign_player_roles(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"event_player_{i}_{k}" for i in range(1, 5) for k in ("id", "type")] + ["event_goalie_id"]
    return _key(P.with_player_roles(feed_plays(spark, root)), *cols)


def orient_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_fixed_coordinates(feed_plays(spark, root)), "x", "y", "x_fixed", "y_fixed")


def penalty_details(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_penalty_details(feed_plays(spark, root)), "penalty_severity", "penalty_minutes",
                "penalty_name")


def decode_situation(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_situation(feed_plays(spark, root)), "situation_code", "away_goalie_in",
                "away_skaters", "home_skaters", "home_goalie_in")


def net_flags(spark: SparkSession, root: str) -> DataFrame:
    plays = P.with_net_flags(P.with_situation(P.with_event_team(feed_plays(spark, root))))
    return _key(plays, "extra_attacker", "empty_net")


def strength_state(spark: SparkSession, root: str) -> DataFrame:
    plays = P.with_strength(P.with_situation(P.with_event_team(feed_plays(spark, root))))
    return _key(plays, "strength_state", "strength_code", "strength")


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_period_labels(feed_plays(spark, root)), "period", "period_type", "period_ordinal")


def game_clock(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_clock(feed_plays(spark, root)), "period_seconds", "game_seconds",
                "game_seconds_remaining")


def shot_geometry(spark: SparkSession, root: str) -> DataFrame:
    plays = P.with_shot_geometry(P.with_fixed_coordinates(P.with_event_team(feed_plays(spark, root))))
    rows = plays.where(F.col("type_desc_key").isin(*R.FENWICK_KEYS) & F.col("period").between(1, 4)
                       & F.col("x").isNotNull() & F.col("y").isNotNull())
    return _key(rows, "x_fixed", "y_fixed", "shot_distance", "shot_angle")


def event_zone(spark: SparkSession, root: str) -> DataFrame:
    plays = P.with_event_zone(P.with_fixed_coordinates(P.with_event_team(feed_plays(spark, root))))
    return _key(plays, "event_zone")


def normalize_shot_types(spark: SparkSession, root: str) -> DataFrame:
    plays = P.with_shot_type(feed_plays(spark, root)).where(F.col("shot_type_raw").isNotNull())
    return _key(plays, F.col("shot_type_raw").alias("raw_shot_type"), "shot_type")


def sequence_events(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_sequence(feed_plays(spark, root)), "event_idx", "event_id")


def running_score(spark: SparkSession, root: str) -> DataFrame:
    return _key(P.with_running_score(P.with_sequence(feed_plays(spark, root))), "home_score", "away_score")


def final_score(spark: SparkSession, root: str) -> DataFrame:
    plays = P.with_event_team(P.with_sequence(feed_plays(spark, root)))
    return P.final_scores(plays)


def previous_event(spark: SparkSession, root: str) -> DataFrame:
    plays = feed_plays(spark, root)
    for step in (P.with_event_types, P.with_event_team, P.with_fixed_coordinates, P.with_event_zone,
                 P.with_clock, P.with_sequence, P.with_previous_event):
        plays = step(plays)
    return _key(plays, "last_event_type", "last_event_team_id", "last_x", "last_y", "time_since_last",
                "distance_from_last")


# --- statistics and reports ---------------------------------------------------

def _strength_plays(spark: SparkSession, root: str) -> DataFrame:
    return P.with_strength(P.with_situation(P.with_event_team(feed_plays(spark, root))))


def individual_stats(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import stats as ST
    plays = feed_plays(spark, root).where(F.col("game_type").isin(2, 3) & F.col("period").between(1, 4))
    return ST.individual_stats(plays)


def strength_distribution(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import reports as RP
    return RP.strength_distribution(_strength_plays(spark, root))


def shooting_by_strength(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import reports as RP
    return RP.shooting_by_strength(_strength_plays(spark, root))


def strength_audit(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import reports as RP
    return RP.strength_audit(_strength_plays(spark, root))


def penalty_shot_rate(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import reports as RP
    return RP.penalty_shot_rate(feed_plays(spark, root))


def vocabulary_profile(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import reports as RP
    return RP.vocabulary_profile(feed_plays(spark, root))


def shot_map(spark: SparkSession, root: str, games: list[int] | None = None) -> DataFrame:
    """Shot map of ``games``; without a list, of every game."""
    from rinkflow.operators import reports as RP
    plays = P.with_fixed_coordinates(feed_plays(spark, root))
    return RP.shot_map(plays, read_table(spark, root, "teams"), games)


# --- schedules ----------------------------------------------------------------

def season_labels(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import schedules as SC
    return SC.season_labels(read_table(spark, root, "schedule_rows"))


def master_schedule(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import schedules as SC
    return SC.master_schedule(read_table(spark, root, "schedule_rows"))


def season_schedule(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Schedule of season ``season`` (end year); every season when omitted."""
    from rinkflow.sources import schedules as SC
    return SC.season_schedule(read_table(spark, root, "schedule_rows"), season)


def day_schedule(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Games of ``day``; every day held when omitted."""
    from rinkflow.sources import schedules as SC
    return SC.day_schedule(read_table(spark, root, "league_docs"), day)


def games_with_pbp(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import schedules as SC
    return SC.games_with_pbp(read_table(spark, root, "schedule_rows"), current_feeds(spark, root))


# --- final game documents -----------------------------------------------------

def current_documents(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import final_games as FG
    return FG.load_current_documents(read_table(spark, root, "final_games"))


def read_final_games(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import final_games as FG
    return FG.read_final_games(read_table(spark, root, "final_games"), read_table(spark, root, "schedule_rows"))


def _section(fn_name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        from rinkflow.sources import final_games as FG
        return getattr(FG, fn_name)(current_documents(spark, root))
    job.__name__ = fn_name
    job.__doc__ = f"The ``{fn_name}`` table of every game's current final document."
    return job


scoring_summary = _section("scoring_summary")
penalty_summary = _section("penalty_summary")
linescore = _section("linescore")
three_stars = _section("three_stars")
scratches = _section("scratches")
officials = _section("officials")
shots_by_period = _section("shots_by_period")
shootout_attempts = _section("shootout_attempts")


def extract_sections(spark: SparkSession, root: str) -> DataFrame:
    """The flat sections stacked: one row per section element, as JSON text."""
    from rinkflow.sources import final_games as FG
    docs = current_documents(spark, root)
    frames = []
    for name in ("pbp", "skater_box", "goalie_box", "team_box", "game_rosters", "game_info"):
        table = FG.section_tables(docs)[name] if name == "game_info" else \
            FG.flat_section(docs, FG.schemas.FLAT_SECTIONS[name])
        payload = [c for c in table.columns if c not in ("game_id", "season_end")]
        frames.append(table.select(F.lit(name).alias("section"), "game_id", "season_end",
                                   F.to_json(F.struct(*payload)).alias("record")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- league documents -----------------------------------------------------------

def _latest_season(docs: DataFrame, kind: str) -> int | None:
    row = docs.where(F.col("kind") == kind).agg(F.max("season")).first()
    return row[0] if row else None


def standings(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import league as LG
    return LG.standings(read_table(spark, root, "league_docs"))


def team_rosters(spark: SparkSession, root: str, team=None, season: int | None = None) -> DataFrame:
    """Rosters of ``team`` (all teams when omitted) in ``season``; the latest season held when omitted."""
    from rinkflow.sources import league as LG
    docs = read_table(spark, root, "league_docs")
    season = season if season is not None else _latest_season(docs, "team_roster")
    return LG.team_rosters(docs, read_table(spark, root, "teams"), team, season)


def current_rosters(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    from rinkflow.sources import league as LG
    docs = read_table(spark, root, "league_docs")
    season = season if season is not None else _latest_season(docs, "team_roster")
    return LG.current_rosters(docs, read_table(spark, root, "teams"), season)


def draft_picks(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    from rinkflow.sources import league as LG
    return LG.draft_picks(read_table(spark, root, "league_docs"), year)


def draft_details(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    from rinkflow.sources import league as LG
    return LG.draft_details(read_table(spark, root, "league_docs"), year)


def resolve_teams(spark: SparkSession, root: str, names: list[str] | None = None,
                  season: int | None = None) -> DataFrame:
    """Teams matching ``names`` in ``season`` (start year); all active teams of the latest season by default."""
    from rinkflow.sources import league as LG
    teams = read_table(spark, root, "teams")
    if season is None:
        season = teams.agg(F.max("last_season")).first()[0]
    return LG.resolve_teams(teams, names, season)


def player_page_key(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import league as LG
    return LG.player_page_keys(read_table(spark, root, "league_docs"))


# --- shifts -------------------------------------------------------------------

def shift_intervals(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import shifts as SH
    return SH.shift_intervals(read_table(spark, root, "shift_charts"))


def shift_changes(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import shifts as SH
    return SH.shift_changes(SH.shift_intervals(read_table(spark, root, "shift_charts")))


# --- landing and storage ------------------------------------------------------

def ingest_game_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse landed feeds, write rejects and current games, summarise the games.

    Rejects go to ``{out}/quarantine``; current feeds to ``{out}/games``,
    partitioned by season.  The summary is read back from the written games,
    so its lineage starts at storage.
    """
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "ingest")
    FD.land_feeds(read_table(spark, root, "game_feeds"), out)
    stored = spark.read.parquet(f"{out}/games")
    plays = F.col("feed.plays")
    return stored.select(
        "game_id", "landing_id", "landed_at", F.col("feed.gameState").alias("game_state"),
        F.when(plays.isNull(), 0).otherwise(F.size(plays)).cast("int").alias("n_plays"), "landings")


def write_season(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the final documents as a season-partitioned dataset; games per season written."""
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "final-games")
    seasons = SK.write_season(SK.final_game_dataset(read_table(spark, root, "final_games")), out)
    return SK.season_game_counts(spark, out, seasons)


def export_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the compiled line scores as CSV and Parquet with a manifest."""
    from rinkflow.sources import final_games as FG
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "export")
    table = FG.linescore(current_documents(spark, root))
    return SK.export_dataset(table, out, "linescore", "One row per game: each side's goals and shots, and shootouts.")


def recompress_dataset(spark: SparkSession, root: str, out: str | None = None, codec: str = "zstd") -> DataFrame:
    """Rewrite the landed game feeds with ``codec`` and report the size change."""
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "recompress")
    return SK.recompress_dataset(spark, f"{root.rstrip('/')}/game_feeds.parquet", out, codec)


# --- play-by-play -----------------------------------------------------------------

def _pbp_inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "game_feeds"), read_table(spark, root, "shift_charts"),
            read_table(spark, root, "teams"))


def build_pbp(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.plans import pbp as PB
    return PB.build_pbp(*_pbp_inputs(spark, root))


def _pbp(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.plans import pbp as PB
    return PB.build_pbp(*_pbp_inputs(spark, root))


LOG_KEY = ("game_id", "event_idx", "event_id", "period", "period_seconds", "event_type")
#: Columns of the log that goal models work with.
SHOT_COLUMNS = (*LOG_KEY, "play_index", "type_desc_key", "game_type", "season", "season_end", "period_type", "game_seconds", "secondary_type", "shot_type", "event_team_id",
                "event_team_type", "event_zone", "x", "y", "shot_distance", "shot_angle", "empty_net", "home_skaters", "away_skaters", "strength_state")
#: Columns of the log that player statistics work with.
PLAYER_COLUMNS = (*LOG_KEY, "type_desc_key", "season_type", "period_type", "game_seconds", "event_team_type", "strength_state", "home_abbr", "away_abbr",
                  "home_skaters", "away_skaters", "home_on", "away_on", "scoring_player_id", "shooting_player_id", "hitting_player_id",
                  "winning_player_id", "committed_by_player_id", "player_id", "assist1_player_id", "assist2_player_id",
                  *[f"{side}_on_{i}{kind}" for side in ("home", "away") for i in range(1, 8) for kind in ("", "_name")])


def _stored_pbp(spark: SparkSession, root: str, columns) -> DataFrame:
    """Some columns of the log, stored once for jobs that read it several times."""
    from rinkflow.sources import sinks as SK
    return SK.stage_table(_pbp(spark, root).select(*dict.fromkeys(columns)), SK.work_dir(spark, "log"))


def _scored_pbp(spark: SparkSession, root: str, models: str | None = None, columns=()) -> DataFrame:
    """``columns`` and ``SHOT_COLUMNS`` of the log with xG from stored models; no game is scored by a model that saw it."""
    from rinkflow.operators import model as M
    log = _stored_pbp(spark, root, (*SHOT_COLUMNS, *columns))
    return M.score_xg(log, _models(spark, root, models, log))


def on_ice_state(spark: SparkSession, root: str) -> DataFrame:
    """Each row of the log with both sides' line-ups at that moment."""
    return _pbp(spark, root).select(*LOG_KEY, "event_team_abbr", "home_on", "away_on", "has_shifts")


def on_ice_slots(spark: SparkSession, root: str) -> DataFrame:
    slots = [f"{s}_on_{i}" for s in ("home", "away") for i in range(1, 8)]
    names = [f"{c}_name" for c in slots]
    return _pbp(spark, root).select(*LOG_KEY, *slots, "home_goalie", "away_goalie", *names,
                                    "home_goalie_name", "away_goalie_name")


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    return _pbp(spark, root).where(F.col("event_type") == "CHANGE").select(
        *LOG_KEY, "event_team_abbr", "secondary_type", "num_on", "players_on", "num_off", "players_off")


def flag_penalty_shots(spark: SparkSession, root: str) -> DataFrame:
    return _pbp(spark, root).where(F.col("event_type").isin(*R.FENWICK_TYPES)).select(
        *LOG_KEY, "secondary_type", "shot_type", "description")


def fill_skater_counts(spark: SparkSession, root: str) -> DataFrame:
    return _pbp(spark, root).select(*LOG_KEY, "situation_code", "home_skaters", "away_skaters")


def mask_boundary_strength(spark: SparkSession, root: str) -> DataFrame:
    return _pbp(spark, root).select(*LOG_KEY, "strength_state", "strength_code", "strength")


def describe_events(spark: SparkSession, root: str) -> DataFrame:
    return _pbp(spark, root).select(*LOG_KEY, "description")


def infer_attack_direction(spark: SparkSession, root: str) -> DataFrame:
    """Fixed coordinates of the games without shift records."""
    return _pbp(spark, root).where(~F.col("has_shifts")).select(
        *LOG_KEY, "event_team_type", "x", "y", "x_fixed", "y_fixed", "shot_distance", "shot_angle")


def pbp_lite(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.plans import pbp as PB
    return PB.pbp_lite(_pbp(spark, root))


def filter_situation(spark: SparkSession, root: str, season_types=("REG", "POST"), strengths=None) -> DataFrame:
    from rinkflow.operators import stats as ST
    return ST.filter_situation(_pbp(spark, root), season_types, strengths)


def build_pbp_without_shifts(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.plans import pbp as PB
    feeds, _, teams = _pbp_inputs(spark, root)
    return PB.build_pbp_without_shifts(feeds, teams)


def build_pbp_for(spark: SparkSession, root: str, day: str | None = None, season: int | None = None,
                  game_types=(2, 3)) -> DataFrame:
    """The log of scheduled games of ``game_types`` on ``day`` or in ``season`` (all when omitted)."""
    from rinkflow.plans import pbp as PB
    return PB.build_pbp_for(read_table(spark, root, "schedule_rows"), *_pbp_inputs(spark, root),
                            day=day, season=season, game_types=game_types)


def last_change_per_second(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import stats as ST
    return ST.last_change_per_second(_pbp(spark, root)).select(*LOG_KEY, "game_seconds", "home_on", "away_on")


def on_ice_by_second(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import stats as ST
    return ST.on_ice_by_second(_pbp(spark, root))


def time_on_ice(spark: SparkSession, root: str, strengths=None) -> DataFrame:
    from rinkflow.operators import stats as ST
    return ST.time_on_ice(_pbp(spark, root), strengths)


def on_ice_stats(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """On-ice counts with xG from the models stored under ``models`` (see ``_models``)."""
    from rinkflow.operators import stats as ST
    return ST.on_ice_stats(ST.filter_situation(_scored_pbp(spark, root, models, PLAYER_COLUMNS)))


def individual_rates(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    from rinkflow.operators import stats as ST
    pbp = ST.filter_situation(_scored_pbp(spark, root, models, PLAYER_COLUMNS))
    return ST.individual_rates(ST.individual_stats(pbp), ST.time_on_ice(pbp))


def on_ice_rates(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    from rinkflow.operators import stats as ST
    pbp = ST.filter_situation(_scored_pbp(spark, root, models, PLAYER_COLUMNS))
    return ST.on_ice_rates(ST.on_ice_stats(pbp), ST.time_on_ice(pbp))


def rate_leaders(spark: SparkSession, root: str, k: int = 10, min_toi: float = 300.0) -> DataFrame:
    """Per-60 scoring leaders among skaters with at least ``min_toi`` minutes."""
    from rinkflow.operators import stats as ST
    pbp = ST.filter_situation(_stored_pbp(spark, root, PLAYER_COLUMNS))
    return ST.rate_leaders(ST.individual_stats(pbp), ST.time_on_ice(pbp), k, min_toi)


def line_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Forward trios and defence pairs at five on five, in regular-season and playoff games."""
    from rinkflow.operators import lines as LN
    from rinkflow.sources import shifts as SH
    current = current_feeds(spark, root)
    plays = P.decorate(P.explode_plays(current)).where(F.col("game_type").isin(2, 3))
    plays = plays.select("game_id", *LN.TL.GAME_COLUMNS, "play_index", "type_desc_key", "event_type", "event_team_id", "event_team_type", "period",
                         "period_seconds", "game_seconds_remaining")
    moments = LN.line_moments(plays, SH.shift_intervals(read_table(spark, root, "shift_charts")))
    return LN.line_combinations(moments, FD.game_rosters(current))


# --- expected goals -----------------------------------------------------------------

def _feed_log(spark: SparkSession, root: str) -> DataFrame:
    """Decorated plays of every current feed in log order (no shift records needed)."""
    plays = P.with_sequence(P.decorate(feed_plays(spark, root)))
    return plays


def _features(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import model as M
    return M.shot_features(_feed_log(spark, root))


def xg_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def tactical_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rebound, rush and cross-ice flags of each modelled shot."""
    return _features(spark, root).select("game_id", "play_index", "event_idx", "rebound", "rush", "cross_ice_event",
                                         "empty_net", "goal")


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import model as M
    _, report = M.complete_cases(_features(spark, root))
    return report


def _fenwick_shots(spark: SparkSession, root: str) -> DataFrame:
    return feed_plays(spark, root).where(F.col("type_desc_key").isin(*R.FENWICK_KEYS))


def split_by_game(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import model as M
    return M.split_by_game(_fenwick_shots(spark, root))


def game_folds(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import model as M
    return M.game_folds(_fenwick_shots(spark, root))


def _penalty_constant(plays: DataFrame) -> float:
    from rinkflow.operators import reports as RP
    return float(RP.penalty_shot_rate(plays).first()["rate"])


def _training_shots(spark: SparkSession, log: DataFrame):
    """A log's shots with their features, stored; the folds of the training games; and the shots of the test games."""
    from rinkflow.operators import model as M
    from rinkflow.sources import sinks as SK
    shots = SK.stage_table(M.shot_features(log), SK.work_dir(spark, "shots"))
    sets = SK.stage_table(M.split_by_game(shots), SK.work_dir(spark, "game-sets"))
    train = shots.join(sets.where(F.col("set") == "train"), "game_id", "left_semi")
    folds = SK.stage_table(M.game_folds(train), SK.work_dir(spark, "folds"))
    return shots, folds, shots.join(sets.where(F.col("set") == "test"), "game_id", "left_semi")


def _models(spark: SparkSession, root: str, path: str | None = None, log: DataFrame | None = None):
    """The models stored under ``path``.

    Without a path, those of the landed feeds: fitted when first asked for,
    stored under a name that stands for the feeds' files, and loaded from then on.
    They are fitted on ``log`` if the caller has it at hand.
    """
    from pyspark.errors import AnalysisException
    from rinkflow.operators import model as M
    from rinkflow.session import checkpoint_dir
    if path:
        return M.load_bundle(path)
    files = read_table(spark, root, "game_feeds").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    path = f"{checkpoint_dir(spark).rstrip('/')}/xg-models-{state[0]}-{state[1]}"
    try:
        return M.load_bundle(path)
    except AnalysisException:
        log = _stored_pbp(spark, root, SHOT_COLUMNS) if log is None else log
        shots, folds, _ = _training_shots(spark, log)
        M.save_bundle(M.train_xg(shots, folds, penalty_shot_xg=_penalty_constant(log)), path)
        return M.load_bundle(path)


def train_xg(spark: SparkSession, root: str, child_weights=range(1, 11)) -> DataFrame:
    """Tune and fit both models on the training games; log-loss and AUC of each on the test games."""
    from rinkflow.operators import model as M
    log = _stored_pbp(spark, root, SHOT_COLUMNS)
    shots, folds, test = _training_shots(spark, log)
    bundle = M.train_xg(shots, folds, child_weights=child_weights, penalty_shot_xg=_penalty_constant(log))
    return M.evaluate(M.scored_shots(test, bundle), bundle)


def train_xg_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Fit both models on all games with goals weighted by non-goals over goals; each game is scored by the fit that left it out."""
    from rinkflow.operators import model as M
    from rinkflow.sources import sinks as SK
    log = _stored_pbp(spark, root, SHOT_COLUMNS)
    shots, _, _ = _training_shots(spark, log)
    folds = SK.stage_table(M.game_folds(shots), SK.work_dir(spark, "folds"))
    bundle = M.train_xg(shots, folds, weighted=True, penalty_shot_xg=_penalty_constant(log))
    return M.evaluate(M.scored_shots(shots, bundle), bundle)


def score_xg(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Every row of the log with its xG from the stored models or the penalty-shot constant."""
    return _scored_pbp(spark, root, models).select(*LOG_KEY, "strength_state", "secondary_type", "shot_distance", "xg")


def feature_importance(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    from rinkflow.operators import model as M
    return M.feature_importance(_models(spark, root, models))


def persist_xg(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the models, reload them and compare: what is stored of each, and the largest change of a shot's score."""
    from rinkflow.operators import model as M
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "xg-model")
    bundle = _models(spark, root)
    M.save_bundle(bundle, out)
    loaded = M.load_bundle(out)
    shots = SK.stage_table(_features(spark, root), SK.work_dir(spark, "shots"))
    both = M.scored_shots(shots, bundle).join(M.scored_shots(shots, loaded).select("game_id", "play_index", F.col("p").alias("again")), ["game_id", "play_index"])
    changes = {r.model: r for r in both.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("p") - F.col("again"))).alias("change")).collect()}
    rows = [(name, len(M.FEATURES[name]), loaded.penalty_shot_xg, loaded.counts[name], loaded.params[name]["min_child_weight"], loaded.metrics[name].get("rounds"),
             loaded.metrics[name].get("held_out_log_loss"), changes[name].n if name in changes else 0, changes[name].change if name in changes else None, out)
            for name in loaded.trees]
    return spark.createDataFrame(rows, "model string, n_features int, penalty_shot_xg double, train_rows long, min_child_weight double, rounds int, "
                                       "held_out_log_loss double, compared_rows long, max_abs_difference double, path string")


def cross_validate_xg(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.operators import model as M
    shots, folds, _ = _training_shots(spark, _feed_log(spark, root))
    return M.cross_validate_xg(shots, folds)


def tune_xg(spark: SparkSession, root: str, child_weights=range(1, 11)) -> DataFrame:
    """Cross-validated loss of each least child weight, with the best one marked."""
    from rinkflow.operators import model as M
    shots, folds, _ = _training_shots(spark, _feed_log(spark, root))
    return M.tune_xg(shots, folds, child_weights)


# --- statistics pages ---------------------------------------------------------------

def _page_rows(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.table_rows(read_table(spark, root, "stat_pages"))


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return _page_rows(spark, root).select("page_id", "url", "table_id", "row_number", "names", "cells", "links")


def skater_season_stats(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.skater_season_stats(_page_rows(spark, root))


def goalie_season_stats(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.goalie_season_stats(_page_rows(spark, root))


def player_career_stats(spark: SparkSession, root: str, seasons: list[int] | None = None,
                        league: str = "NHL") -> DataFrame:
    """Statistics of every player with a page; without any in ``league`` their row has nulls."""
    from rinkflow.sources import pages as PG
    return PG.player_career_stats(_page_rows(spark, root), seasons, league, PG.page_players(read_table(spark, root, "stat_pages")))


def roster_bios(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.roster_bios(_page_rows(spark, root))


def jersey_history(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.jersey_history(_page_rows(spark, root))


def team_season_index(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.team_season_index(_page_rows(spark, root))


def team_records(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.sources import pages as PG
    return PG.team_records(_page_rows(spark, root))


def stat_leaders(spark: SparkSession, root: str, by: str = "goals", k: int = 10) -> DataFrame:
    """Top skater seasons by ``by`` with team colours."""
    from rinkflow.sources import pages as PG
    stats = PG.skater_season_stats(_page_rows(spark, root))
    return PG.stat_leaders(stats.select("season", "player_id", "player", "team", "goals", "assists", "points"),
                           read_table(spark, root, "teams"), by, k)


def team_leaders(spark: SparkSession, root: str, by: str = "st_points", k: int = 10) -> DataFrame:
    """Each season's top teams with their colours."""
    from rinkflow.sources import pages as PG
    return PG.team_leaders(_page_rows(spark, root), read_table(spark, root, "stat_pages"), read_table(spark, root, "teams"), by, k)


# --- season tables from the games ----------------------------------------------------

def league_table(spark: SparkSession, root: str) -> DataFrame:
    """Standings of every season, worked out from its games."""
    from rinkflow.operators import league_tables as LT
    return LT.league_table(current_feeds(spark, root))


def reconcile_games(spark: SparkSession, root: str) -> DataFrame:
    """Scores and play counts of each game by source, and whether they agree."""
    from rinkflow.operators import league_tables as LT
    return LT.reconcile_games(current_feeds(spark, root), current_documents(spark, root), read_table(spark, root, "schedule_rows"))


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """Name, position, latest team and games of every player."""
    from rinkflow.operators import league_tables as LT
    return LT.player_directory(current_feeds(spark, root), read_table(spark, root, "teams"))


def roster_with_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every season roster with each player's regular-season counts."""
    from rinkflow.operators import league_tables as LT
    from rinkflow.sources import league as LG
    rosters = LG.season_team_rosters(read_table(spark, root, "league_docs"), read_table(spark, root, "teams"))
    return LT.roster_with_stats(rosters, current_feeds(spark, root))


def read_schedules(spark: SparkSession, root: str, first: int | None = None, last: int | None = None, out: str | None = None) -> DataFrame:
    """Store the schedule by season, then load the seasons from ``first`` to ``last``."""
    from rinkflow.sources import schedules as SC
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "schedules")
    schedule = read_table(spark, root, "schedule_rows")
    if not SC.store_schedules(schedule, out):
        return SC.schedule_games(schedule).select(F.lit(0).alias("season_end"), "*").where("false")
    return SC.read_schedules(spark, out, first, last)


# --- season compilation -------------------------------------------------------------

def compile_seasons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compile every season into ``out``; the dataset summary of what was written."""
    from rinkflow.plans import compile as CP
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "seasons")
    return CP.compile_seasons(spark, read_table(spark, root, "final_games"), read_table(spark, root, "schedule_rows"),
                              read_table(spark, root, "game_feeds"), read_table(spark, root, "shift_charts"), out)


def availability_flags(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.plans import compile as CP
    from rinkflow.sources import final_games as FG
    from rinkflow.sources import shifts as SH
    schedule = read_table(spark, root, "schedule_rows")
    docs = FG.read_final_games_documents(read_table(spark, root, "final_games"), schedule)
    return CP.availability_flags(schedule, docs, current_feeds(spark, root),
                                 SH.shift_intervals(read_table(spark, root, "shift_charts")))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and season, computed from the documents without writing them."""
    from rinkflow.plans import compile as CP
    from rinkflow.sources import final_games as FG
    from rinkflow.sources import shifts as SH
    schedule = read_table(spark, root, "schedule_rows")
    docs = FG.read_final_games_documents(read_table(spark, root, "final_games"), schedule)
    shifts = CP.season_shifts(SH.shift_intervals(read_table(spark, root, "shift_charts")))
    return CP.dataset_summary(CP.season_tables(docs) | {"shifts": shifts}, availability_flags(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    from rinkflow.plans import compile as CP
    return CP.schema_drift(read_table(spark, root, "game_feeds"))


def load_pbp(spark: SparkSession, root: str, seasons=None, shift_events: bool = False, out: str | None = None) -> DataFrame:
    """Store the documents' play logs by season, then load ``seasons`` (all from 2011 by default)."""
    from rinkflow.plans import compile as CP
    from rinkflow.sources import final_games as FG
    from rinkflow.sources import sinks as SK
    out = out or SK.work_dir(spark, "pbp-store")
    docs = FG.load_current_documents(read_table(spark, root, "final_games"))
    tables = CP.season_tables(docs)
    for name in ("pbp", "pbp_lite"):
        SK.write_season(tables[name], f"{out}/{name}")
    if seasons is None:
        seasons = [r[0] for r in spark.read.parquet(f"{out}/pbp").select("season_end").distinct().collect()]
    return CP.load_pbp(spark, out, seasons, shift_events)


def refresh_seasons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the landed final documents into compiled seasons; summary of the refreshed tables."""
    from rinkflow.plans import compile as CP
    from rinkflow.sources import sinks as SK
    from rinkflow.streaming import refresh as RF
    out = out or SK.work_dir(spark, "refresh")
    schedule = read_table(spark, root, "schedule_rows")
    landing = f"{root.rstrip('/')}/final_games*.parquet"
    RF.refresh_seasons(spark, landing, schedule, read_table(spark, root, "game_feeds"),
                       read_table(spark, root, "shift_charts"), f"{out}/tables", f"{out}/_checkpoint")
    from pyspark.errors import AnalysisException
    tables = {}
    for name in ("pbp", "skater_box", "goalie_box", "team_box", "game_info", "game_rosters", "scoring", "penalties",
                 "linescore", "three_stars", "scratches", "officials", "shots_by_period", "shootout", "player_box",
                 "season_rosters", "pbp_lite", "shifts"):
        try:
            tables[name] = spark.read.parquet(f"{out}/tables/{name}")
        except AnalysisException:
            continue  # an empty dataset is never written
    return CP.dataset_summary(tables, spark.read.parquet(f"{out}/tables/schedule"))
