"""Final game documents: parse once, keep each game's current document, and
unnest its sections into season tables.

Every section table carries ``game_id`` and ``season_end`` so rows of
different games never collapse into one another when de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow import schemas
from rinkflow.sources.feeds import complete_object, read_json


def parse_final_games(raw: DataFrame) -> DataFrame:
    parsed = raw.repartition("game_id").select("landing_id", "game_id", "season_end", "landed_at", "body",
                        read_json(F.col("body"), schemas.FINAL_GAME).alias("doc"))
    return parsed.withColumn("parsable", complete_object(F.col("body")))


def current_documents(parsed: DataFrame) -> DataFrame:
    """The latest parsable document per game (ties: larger landing id)."""
    latest = Window.partitionBy("game_id").orderBy(F.col("landed_at").desc(), F.col("landing_id").desc())
    return parsed.where("parsable").withColumn("_rank", F.row_number().over(latest)) \
        .where("_rank = 1").drop("_rank", "parsable")


def load_current_documents(raw: DataFrame) -> DataFrame:
    return current_documents(parse_final_games(raw))


def scheduled_with_document(schedule: DataFrame) -> DataFrame:
    """Game ids whose listing says a final document exists."""
    return schedule.where(F.col("game_json")).select("game_id").distinct()


def read_final_games_documents(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """Current parsed document of each scheduled game whose listing promises one."""
    return load_current_documents(raw).join(scheduled_with_document(schedule), "game_id", "left_semi")


def read_final_games(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """Current document of each scheduled game whose listing promises one, with its section count."""
    docs = read_final_games_documents(raw, schedule)
    return docs.select("game_id", "landing_id", "season_end",
                       F.size(F.json_object_keys("body")).cast("int").alias("sections"))


def game_info_struct(text: Column) -> Column:
    """``game_info`` is an object, or a one-element array holding it."""
    as_array = F.get(F.from_json(text, T.ArrayType(schemas.GAME_INFO)), 0)
    as_object = F.from_json(text, schemas.GAME_INFO)
    return F.when(F.ltrim(text).startswith("["), as_array).otherwise(as_object)


def _keyed(docs: DataFrame, *cols) -> DataFrame:
    return docs.select("game_id", "season_end", *cols)


def scoring_summary(docs: DataFrame) -> DataFrame:
    """One row per goal, numbered in block then array order."""
    goals = F.flatten(F.transform(
        F.col("doc.scoring"),
        lambda b: F.transform(b["goals"], lambda g: F.struct(b["periodDescriptor"].alias("pd"), g.alias("g")))))
    rows = _keyed(docs, F.posexplode(goals).alias("i", "r"))
    r = F.col("r")
    return rows.select(
        "game_id", "season_end", (F.col("i") + 1).cast("int").alias("goal_seq"),
        r["pd"]["number"].alias("period_number"), r["pd"]["periodType"].alias("period_type"),
        r["g"]["playerId"].alias("player_id"), r["g"]["teamAbbrev"].alias("team_abbr"),
        r["g"]["timeInPeriod"].alias("time_in_period"), r["g"]["strength"].alias("strength"),
        F.coalesce(F.size(r["g"]["assists"]), F.lit(0)).cast("int").alias("assists"),
        r["g"]["homeScore"].alias("home_score"), r["g"]["awayScore"].alias("away_score"),
    )


def penalty_summary(docs: DataFrame) -> DataFrame:
    """One row per penalty, numbered in block then array order."""
    pens = F.flatten(F.transform(
        F.col("doc.penalties"),
        lambda b: F.transform(b["penalties"], lambda p: F.struct(b["periodDescriptor"].alias("pd"), p.alias("p")))))
    rows = _keyed(docs, F.posexplode(pens).alias("i", "r"))
    r = F.col("r")
    return rows.select(
        "game_id", "season_end", (F.col("i") + 1).cast("int").alias("penalty_seq"),
        r["pd"]["number"].alias("period_number"), r["pd"]["periodType"].alias("period_type"),
        r["p"]["committedByPlayerId"].alias("player_id"), r["p"]["teamAbbrev"].alias("team_abbr"),
        r["p"]["type"].alias("penalty_code"), r["p"]["descKey"].alias("desc_key"),
        r["p"]["duration"].alias("minutes"), r["p"]["timeInPeriod"].alias("time_in_period"),
    )


def linescore(docs: DataFrame) -> DataFrame:
    t = F.col("doc.linescore.teams")
    return _keyed(
        docs,
        t["home"]["team"]["id"].alias("home_id"), t["home"]["team"]["abbreviation"].alias("home_abbr"),
        t["home"]["goals"].alias("home_goals"), t["home"]["shotsOnGoal"].alias("home_shots"),
        t["away"]["team"]["id"].alias("away_id"), t["away"]["team"]["abbreviation"].alias("away_abbr"),
        t["away"]["goals"].alias("away_goals"), t["away"]["shotsOnGoal"].alias("away_shots"),
        F.coalesce(F.col("doc.linescore.shootout.hasShootout"), F.lit(False)).alias("has_shootout"),
    )


def three_stars(docs: DataFrame) -> DataFrame:
    d = F.col("doc.decisions")
    rows = _keyed(docs, d["winner"].alias("w"), d["loser"].alias("l"), F.explode(d["threeStars"]).alias("s"))
    return rows.select(
        "game_id", "season_end", F.col("s.star").alias("star"), F.col("s.playerId").alias("player_id"),
        F.col("s.name").alias("name"), F.col("w.id").alias("winner_id"), F.col("w.name").alias("winner_name"),
        F.col("l.id").alias("loser_id"), F.col("l.name").alias("loser_name"),
    )


def scratches(docs: DataFrame) -> DataFrame:
    rows = _keyed(docs, F.explode("doc.scratches").alias("s"))
    return rows.select("game_id", "season_end", F.col("s.id").alias("player_id"),
                       F.col("s.firstName").alias("first_name"), F.col("s.lastName").alias("last_name"))


def _dated(docs: DataFrame) -> DataFrame:
    return docs.withColumn("game_date", game_info_struct(F.col("doc.game_info"))["game_date"].try_cast("date"))


def officials(docs: DataFrame) -> DataFrame:
    rows = _dated(docs).select("game_id", "season_end", "game_date", F.posexplode("doc.officials").alias("i", "o"))
    return rows.select("game_id", "season_end", "game_date", (F.col("i") + 1).cast("int").alias("official_seq"),
                       F.col("o.name").alias("name"), F.col("o.role").alias("role"))


def shots_by_period(docs: DataFrame) -> DataFrame:
    rows = _dated(docs).select("game_id", "season_end", "game_date", F.explode("doc.shots_by_period").alias("s"))
    return rows.select("game_id", "season_end", "game_date", F.col("s.teamAbbrev").alias("team_abbr"),
                       F.col("s.period").alias("period"), F.col("s.shots").alias("shots"))


def shootout_attempts(docs: DataFrame) -> DataFrame:
    rows = _dated(docs).select("game_id", "season_end", "game_date", F.explode("doc.shootout").alias("s"))
    return rows.select("game_id", "season_end", "game_date", F.col("s.sequence").alias("sequence"),
                       F.col("s.playerId").alias("player_id"), F.col("s.teamAbbrev").alias("team_abbr"),
                       F.col("s.result").alias("result"))


def game_info_section(docs: DataFrame) -> DataFrame:
    gi = game_info_struct(F.col("doc.game_info"))
    return _keyed(docs, gi["season"].try_cast("int").alias("season"), gi["game_date"].try_cast("date").alias("game_date"),
                  gi["home_abbr"].alias("home_abbr"), gi["away_abbr"].alias("away_abbr"), gi["venue"].alias("venue"))


def flat_section(docs: DataFrame, section: str) -> DataFrame:
    """One row per element of a flat array section, its fields as columns."""
    rows = docs.select("game_id", "season_end", F.explode(F.col(f"doc.{section}")).alias("r"))
    fields = [f for f in rows.schema["r"].dataType.fields if f.name != "game_id"]
    return rows.select("game_id", "season_end", *[F.col("r")[f.name].alias(f.name) for f in fields])


def player_box(docs: DataFrame) -> DataFrame:
    """Skater and goalie box scores stacked, with the columns each lacks as nulls."""
    skaters = flat_section(docs, "skater_stats").withColumn("role", F.lit("skater"))
    goalies = flat_section(docs, "goalie_stats").withColumn("role", F.lit("goalie"))
    return skaters.unionByName(goalies, allowMissingColumns=True)


def section_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """Every season table a set of current documents feeds, by dataset name."""
    tables = {name: flat_section(docs, src) for name, src in schemas.FLAT_SECTIONS.items()}
    tables.update({
        "game_info": game_info_section(docs),
        "scoring": scoring_summary(docs),
        "penalties": penalty_summary(docs),
        "linescore": linescore(docs),
        "three_stars": three_stars(docs),
        "scratches": scratches(docs),
        "officials": officials(docs),
        "shots_by_period": shots_by_period(docs),
        "shootout": shootout_attempts(docs),
        "player_box": player_box(docs),
    })
    return tables
