"""League documents: standings, team rosters, drafts and prospects.

Each document kind is parsed with its declared schema and unnested with
``explode``/``inline``.  When a document is fetched more than once, the
latest fetch wins; that choice is a ``max_by`` aggregate, which Spark
computes partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow import schemas
from rinkflow.sources.feeds import parse_json


def _kind(docs: DataFrame, kind: str, schema) -> DataFrame:
    return docs.where(F.col("kind") == kind).select(
        "doc_id", "season", "fetched_at", parse_json(F.col("body"), schema).alias("d"))


def _latest(df: DataFrame, keys: list[str], value: Column, alias: str = "v") -> DataFrame:
    """Per key, ``value`` from the latest fetch (ties: larger doc id)."""
    order = F.struct(F.col("fetched_at"), F.col("doc_id"))
    return df.groupBy(*keys).agg(F.max_by(value, order).alias(alias))


def position_group(code: Column) -> Column:
    return F.when(code.isin("C", "L", "R", "LW", "RW"), "F").when(code == "D", "D").when(code == "G", "G")


def standings(docs: DataFrame) -> DataFrame:
    """One row per team and season, flattened from standings documents."""
    rows = _kind(docs, "standings", schemas.STANDINGS) \
        .select("doc_id", "season", "fetched_at", F.explode("d.records").alias("r")) \
        .select("doc_id", "season", "fetched_at", "r.division", "r.conference",
                F.explode("r.teamRecords").alias("t"))
    rows = rows.withColumn("team_id", F.col("t.team.id"))
    value = F.struct(
        F.col("t.team.name").alias("team_name"), F.col("division.name").alias("division_name"),
        F.col("conference.name").alias("conference_name"), F.col("t.leagueRecord.wins").alias("wins"),
        F.col("t.leagueRecord.losses").alias("losses"), F.col("t.leagueRecord.ot").alias("ot"),
        F.col("t.points").alias("points"), F.col("t.gamesPlayed").alias("games_played"),
        F.col("t.streak.streakCode").alias("streak_code"))
    return _latest(rows, ["season", "team_id"], value).select("season", "team_id", "v.*")


def resolve_teams(teams: DataFrame, names: list[str] | None = None, season: int | None = None) -> DataFrame:
    """Teams active in ``season`` (start year) matching any of ``names``."""
    active = teams
    if season is not None:
        active = active.where((F.col("first_season") <= season) & (F.col("last_season") >= season))
    if names is not None:
        wanted = [n.strip().lower() for n in names if n is not None]
        match = (F.lower(F.trim("team_abbr")).isin(wanted) | F.lower(F.trim("full_team_name")).isin(wanted)
                 | F.lower(F.trim("team_nick")).isin(wanted))
        active = active.where(match)
    return active.select("team_id", "team_abbr", "full_team_name")


def _team_filter(teams: DataFrame, team) -> DataFrame:
    """Team ids meaning ``team``: an id, a full name or an abbreviation."""
    text = str(team).strip().lower()
    cond = (F.lower(F.trim("full_team_name")) == text) | (F.lower(F.trim("team_abbr")) == text)
    if text.lstrip("-").isdigit():
        cond = cond | (F.col("team_id") == int(text))
    return teams.where(cond).select("team_id")


def team_rosters(docs: DataFrame, teams: DataFrame, team=None, season: int | None = None) -> DataFrame:
    """Players of one team (or all teams) for a season, latest document per team."""
    return season_team_rosters(docs, teams, team, season).drop("season")


def season_team_rosters(docs: DataFrame, teams: DataFrame, team=None, season: int | None = None) -> DataFrame:
    """Roster rows with their ``season``; all teams and seasons unless given."""
    parsed = _kind(docs, "team_roster", schemas.TEAM_ROSTER)
    if season is not None:
        parsed = parsed.where(F.col("season") == season)
    parsed = parsed.withColumn("team_id", F.col("d.teamId"))
    latest = _latest(parsed, ["season", "team_id"], F.col("d.roster"), "roster")
    if team is not None:
        latest = latest.join(F.broadcast(_team_filter(teams, team)), "team_id", "left_semi")
    rows = latest.select("season", "team_id", F.explode("roster").alias("r"))
    code = F.col("r.position.code")
    jersey = F.col("r.jerseyNumber")
    return rows.select(
        "season", "team_id", F.col("r.person.id").alias("player_id"), F.col("r.person.fullName").alias("player_name"),
        F.when(F.trim(jersey).rlike("^[0-9]+$"), F.trim(jersey).try_cast("int")).alias("jersey_number"),
        code.alias("position"), position_group(code).alias("position_group"),
    )


def current_rosters(docs: DataFrame, teams: DataFrame, season: int | None) -> DataFrame:
    """All rosters of a season with team name and abbreviation.

    The franchise table is broadcast: its size is bounded by the number of
    franchises, not by the data.
    """
    rosters = team_rosters(docs, teams, None, season)
    names = teams.select("team_id", "full_team_name", "team_abbr")
    return rosters.join(F.broadcast(names), "team_id", "left").select(
        "team_id", "full_team_name", "team_abbr", "player_id", "player_name", "jersey_number", "position")


def draft_picks(docs: DataFrame, year: int | None = None) -> DataFrame:
    parsed = _kind(docs, "draft", schemas.DRAFT)
    drafts = parsed.select("doc_id", "fetched_at", F.explode("d.drafts").alias("dr"))
    if year is not None:
        drafts = drafts.where(F.col("dr.draftYear") == year)
    rounds = drafts.select("doc_id", "fetched_at", F.col("dr.draftYear").alias("draft_year"),
                           F.explode("dr.rounds").alias("ro"))
    picks = rounds.select("doc_id", "fetched_at", "draft_year", F.col("ro.roundNumber").alias("round"),
                          F.explode("ro.picks").alias("p"))
    picks = picks.withColumn("pick_overall", F.col("p.pickOverall"))
    value = F.struct(
        F.col("round"), F.col("p.pickInRound").alias("pick_in_round"), F.col("p.team.id").alias("team_id"),
        F.col("p.team.name").alias("team_name"), F.col("p.prospect.id").alias("prospect_id"),
        F.col("p.prospect.fullName").alias("prospect_name"))
    out = _latest(picks, ["draft_year", "pick_overall"], value)
    return out.select("draft_year", "v.round", "pick_overall", "v.pick_in_round", "v.team_id", "v.team_name",
                      "v.prospect_id", "v.prospect_name")


def prospects(docs: DataFrame) -> DataFrame:
    rows = _kind(docs, "prospects", schemas.PROSPECTS).select(
        "doc_id", "fetched_at", F.explode("d.prospects").alias("p"))
    rows = rows.withColumn("prospect_id", F.col("p.id"))
    return _latest(rows, ["prospect_id"], F.col("p"), "p")


def draft_details(docs: DataFrame, year: int | None = None) -> DataFrame:
    """Picks after 1982 with the prospect's details; voided picks keep nulls."""
    picks = draft_picks(docs, year).where(F.col("draft_year") > 1982)
    joined = picks.join(prospects(docs), "prospect_id", "left")
    code = F.col("p.primaryPosition.code")
    return joined.select(
        "draft_year", "pick_overall", "prospect_id", F.col("p.nhlPlayerId").alias("player_id"),
        code.alias("position"), position_group(code).alias("position_group"),
        F.col("p.prospectCategory.shortName").alias("category"),
        F.col("p.amateurTeam.name").alias("amateur_team"), F.col("p.amateurLeague.name").alias("amateur_league"),
        F.col("p.birthDate").try_cast("date").alias("birth_date"),
    )


def page_key(full_name: Column) -> Column:
    """Stats-page key: last initial, '/', five letters of last, two of first, '01'."""
    first = F.split_part(full_name, F.lit(" "), F.lit(1))
    rest = F.when(F.instr(full_name, " ") > 0, F.substring(full_name, F.instr(full_name, " ") + 1, 1 << 20)) \
        .otherwise(F.lit(""))
    last = F.regexp_replace(rest, " ", "")
    return F.lower(F.concat(F.substring(last, 1, 1), F.lit("/"), F.substring(last, 1, 5),
                            F.substring(first, 1, 2), F.lit("01")))


def player_page_keys(docs: DataFrame) -> DataFrame:
    rows = _kind(docs, "team_roster", schemas.TEAM_ROSTER).select(F.explode("d.roster").alias("r")) \
        .select(F.col("r.person.id").alias("player_id"), F.col("r.person.fullName").alias("full_name")) \
        .where(F.col("full_name").isNotNull()).distinct()
    return rows.withColumn("page_key", page_key(F.col("full_name")))
