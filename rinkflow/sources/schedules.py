"""Schedules: club listings, day documents and the master index.

Each game is listed by both clubs, sometimes repeatedly and with differing
states; every function here collapses listings to one row per game with one
aggregation keyed by ``game_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow import schemas
from rinkflow.sources.feeds import parse_json
from rinkflow.sources.sinks import write_season

EASTERN = "America/New_York"
SEASON_DAYS_OFFSET = 184


def utc_instant(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def eastern_date_and_time(instant: Column) -> tuple[Column, Column]:
    local = F.from_utc_timestamp(instant, EASTERN)
    return F.to_date(local), F.date_format(local, "hh:mm a")


def season_type_of(game_type: Column) -> Column:
    return F.when(game_type == 2, "REG").when(game_type == 3, "POST")


def season_labels(schedule: DataFrame) -> DataFrame:
    """Every spelling of each scheduled game's season."""
    games = schedule.groupBy("game_id").agg(F.min(F.col("game_date").try_cast("date")).alias("d"))
    end = F.year(F.date_add(F.col("d"), SEASON_DAYS_OFFSET))
    games = games.withColumn("end_year", end.cast("int"))
    start = (F.col("end_year") - 1).cast("string")
    yy = F.lpad((F.col("end_year") % 100).cast("string"), 2, "0")
    return games.select(
        "game_id", "end_year",
        ((F.col("end_year") - 1) * 10000 + F.col("end_year")).cast("int").alias("code"),
        F.concat(start, F.lit("-"), F.col("end_year").cast("string")).alias("long"),
        F.concat(start, F.lit("-"), yy).alias("short"),
        F.concat(start, F.lit("_"), yy).alias("snake"),
    )


def master_schedule(schedule: DataFrame) -> DataFrame:
    """All seasons in one index, one row per game, newest first."""
    return schedule_games(schedule).orderBy(F.col("start_time").desc_nulls_last(), F.col("game_id").desc())


def schedule_games(schedule: DataFrame) -> DataFrame:
    """One row per scheduled game (latest listing's fields; document flag if any listing says so)."""
    latest = F.struct("listed_at", "season", "game_type", "game_date", "start_time_utc", "home_abbrev",
                      "away_abbrev")
    games = schedule.groupBy("game_id").agg(
        F.max(latest).alias("l"), F.bool_or("game_json").alias("game_json"))
    out = games.select(
        "game_id", F.col("l.season").alias("season"), F.col("l.game_type").alias("game_type"),
        F.col("l.game_date").try_cast("date").alias("game_date"),
        utc_instant(F.col("l.start_time_utc")).alias("start_time"),
        F.col("l.home_abbrev").alias("home_abbr"), F.col("l.away_abbrev").alias("away_abbr"),
        "game_json",
    )
    return out


def store_schedules(schedule: DataFrame, path: str) -> list[int]:
    """Write one row per game under ``path``, partitioned by season end year; return the seasons written."""
    return write_season(schedule_games(schedule).withColumn("season_end", (F.col("season") % 10000).cast("int")), path)


def read_schedules(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Stored schedules of the seasons from ``first`` to ``last`` (end years, both included; null means no bound).

    The range is a partition filter, so other seasons are not read; seasons
    that are not stored add no rows.
    """
    games = spark.read.parquet(path)
    if first is not None:
        games = games.where(F.col("season_end") >= first)
    if last is not None:
        games = games.where(F.col("season_end") <= last)
    return games.select("season_end", "game_id", "season", "game_type", "game_date", "start_time", "home_abbr", "away_abbr", "game_json")


def season_schedule(schedule: DataFrame, season: int | None = None) -> DataFrame:
    """Regular-season and playoff games of season ``season`` (end year).

    With ``season=None`` every season's games are returned, each game still
    once, in the same order.
    """
    rows = schedule.where(F.col("game_type").isin(2, 3))
    if season is not None:
        rows = rows.where(F.substring(F.col("game_id").cast("string"), 1, 4).cast("int") == season - 1)
    both = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    final = F.when(both, F.struct("listed_at", "home_score", "away_score"))
    latest = F.struct("listed_at", "game_type", "start_time_utc", "home_abbrev", "away_abbrev")
    games = rows.groupBy("game_id").agg(F.max(latest).alias("l"), F.max(final).alias("f"))
    instant = utc_instant(F.col("l.start_time_utc"))
    day, clock = eastern_date_and_time(instant)
    out = games.select(
        "game_id", season_type_of(F.col("l.game_type")).alias("season_type"),
        day.alias("game_date"), clock.alias("game_time"),
        F.col("l.home_abbrev").alias("home_abbr"), F.col("l.away_abbrev").alias("away_abbr"),
        F.col("f.home_score").alias("home_score"), F.col("f.away_score").alias("away_score"),
        instant.alias("_start"),
    )
    return out.orderBy("_start", "game_id").drop("_start")


def day_schedule(docs: DataFrame, day: str | None = None) -> DataFrame:
    """Games of ``day`` from day-schedule documents (first ``gameWeek`` entry only).

    With ``day=None`` every document's first day is used, so the result is
    the union of all days held.
    """
    parsed = docs.where(F.col("kind") == "day_schedule").select(
        parse_json(F.col("body"), schemas.DAY_SCHEDULE).alias("d"))
    first = parsed.select(F.get(F.col("d.gameWeek"), 0).alias("w"))
    if day is not None:
        first = first.where(F.col("w.date") == F.lit(str(day)))
    games = first.select(F.explode("w.games").alias("g")).where(F.col("g.gameType").isin(2, 3))
    g = F.col("g")
    one = games.groupBy(g["id"].alias("game_id")).agg(F.max(g).alias("g"))
    instant = utc_instant(g["startTimeUTC"])
    local_day, clock = eastern_date_and_time(instant)
    return one.select(
        "game_id", season_type_of(g["gameType"]).alias("season_type"),
        local_day.alias("game_date"), clock.alias("game_time"),
        g["homeTeam"]["abbrev"].alias("home_abbr"), g["awayTeam"]["abbrev"].alias("away_abbr"),
        g["homeTeam"]["score"].alias("home_score"), g["awayTeam"]["score"].alias("away_score"),
    )


def games_with_pbp(schedule: DataFrame, current: DataFrame) -> DataFrame:
    """Scheduled games whose current feed is finished and has plays, newest first."""
    finished = current.where(F.col("feed.gameState").isin("OFF", "FINAL")) \
        .select("game_id", F.size("feed.plays").cast("int").alias("n_plays")) \
        .where(F.col("n_plays") > 0)
    dates = schedule.groupBy("game_id").agg(F.min(F.col("game_date").try_cast("date")).alias("game_date"))
    out = dates.join(finished, "game_id", "inner").select("game_id", "game_date", "n_plays")
    return out.orderBy(F.col("game_date").desc(), F.col("game_id").desc())
