"""Landed game feeds: parse once, set rejects aside, keep each game's current feed.

A landed row is *parsable* when its body is one complete JSON object with a
non-null ``id``, whatever the types of its values.  Values stored under another
type (``12.0`` or ``"12"`` for a whole number) are read where that keeps them
exactly and are null otherwise.  A game's *current* feed is its
parsable row with the latest ``landed_at`` (ties: the larger ``landing_id``).
Unparsable rows never stop a batch: they are returned by
:func:`quarantine_rows` instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow import schemas
from rinkflow.functions.casts import as_text, from_text
from rinkflow.sources.sinks import write_season
from rinkflow.sources.tables import deal_games, game_tasks

#: Feeds per task: their plays pass through several sorts at once, which should fit in memory.
TASK_FEEDS = 64
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT}


def parse_json(body: Column, schema) -> Column:
    """``from_json`` with the declared schema and a corrupt-record column."""
    return F.from_json(body, schema, JSON_OPTIONS)


def complete_object(body: Column) -> Column:
    """Whether a text is one JSON object with nothing but blanks around it.

    The text is put into a larger object, before a key made from its hash.
    Only a complete value leaves exactly these two keys: parsers on their own
    stop at the end of the first value and don't see what follows.
    """
    last = F.xxhash64(body).cast("string")
    keys = F.json_object_keys(F.concat(F.lit('{"whole":'), body, F.lit(',"'), last, F.lit('":0}')))
    return F.coalesce(body.rlike(r"^\s*\{") & (keys == F.array(F.lit("whole"), last)), F.lit(False))


def read_json(body: Column, schema) -> Column:
    """``parse_json``, with values of other types than declared cast exactly instead of lost.

    Only bodies that hold such values are parsed a second time.
    """
    def lenient(parsed: Column) -> Column:
        return F.when(parsed[schemas.CORRUPT].isNull(), parsed).otherwise(from_text(F.from_json(body, as_text(schema), JSON_OPTIONS), schema))
    # The array makes one parse serve both the test and the result.
    return F.transform(F.array(parse_json(body, schema)), lenient)[0]


def parse_feeds(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Parse every landed row once; adds ``feed`` (struct) and ``parsable``.

    Rows are hash-partitioned by ``game_id`` before parsing.  Choosing each
    game's current feed needs that exchange anyway, and placing it first
    spreads the JSON parsing (the costliest step) over every task instead
    of the scan's splits.  The number of ``tasks`` grows with the feeds, so
    that what one task holds does not.
    """
    parsed = deal_games(raw, tasks or game_tasks(raw, TASK_FEEDS)).select(
        "landing_id", "game_id", "landed_at", "body",
        read_json(F.col("body"), schemas.FEED).alias("feed"), complete_object(F.col("body")).alias("_complete"),
    )
    has_id = F.coalesce(F.col("feed.id").cast("string"), F.get_json_object("body", "$.id")).isNotNull()
    return parsed.withColumn("parsable", F.col("_complete") & has_id).drop("_complete")


def land_feeds(raw: DataFrame, out: str) -> None:
    """Write a batch of landed rows: rejects to ``{out}/quarantine``, current feeds to ``{out}/games`` by season.

    Damaged rows never stop the batch; a game with only such rows has no feed.
    """
    parsed = parse_feeds(raw).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine_rows(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    write_season(current_feeds(parsed, with_landings=True), f"{out}/games")
    parsed.unpersist()


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose body is not complete JSON or has no id, one row per landing."""
    return parsed.where(~F.col("parsable")).select(
        "landing_id", "game_id", "landed_at", F.length("body").cast("int").alias("body_chars"),
    )


def season_end_of(game_id: Column) -> Column:
    """End year of the season a game id belongs to (its first four digits + 1)."""
    return (F.substring(game_id.cast("string"), 1, 4).cast("int") + 1)


def current_feeds(parsed: DataFrame, with_landings: bool = False) -> DataFrame:
    """One row per game: its current feed as ``feed`` plus its landing keys.

    The only shuffle is a hash exchange on ``game_id``; every later per-game
    window over the plays reuses it.
    """
    by_game = Window.partitionBy("game_id")
    latest = by_game.orderBy(F.col("landed_at").desc(), F.col("landing_id").desc())
    frame = parsed
    if with_landings:
        frame = frame.withColumn("landings", F.count(F.lit(1)).over(by_game).cast("int"))
    frame = frame.where("parsable")
    frame = frame.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    cols = ["game_id", "landing_id", "landed_at", "feed"] + (["landings"] if with_landings else [])
    return frame.select(*cols).withColumn("season_end", season_end_of(F.col("game_id")))


def load_current_feeds(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Landed rows → current feed per game (parsing included)."""
    return current_feeds(parse_feeds(raw, tasks))


def game_headers(current: DataFrame) -> DataFrame:
    """One header row per game from its current feed (see ``game_info``)."""
    f = F.col("feed")
    season_types = F.when(f["gameType"] == 1, "PRE").when(f["gameType"] == 2, "REG") \
        .when(f["gameType"] == 3, "POST").when(f["gameType"] == 4, "ALLSTAR")
    return current.select(
        "game_id",
        f["season"].try_cast("int").alias("season"),
        season_types.alias("season_type"),
        f["gameDate"].try_cast("date").alias("game_date"),
        F.try_to_timestamp(f["startTimeUTC"], F.lit("yyyy-MM-dd'T'HH:mm:ssX")).alias("game_start"),
        f["gameState"].alias("game_state"),
        f["venue"]["default"].alias("venue"),
        f["homeTeam"]["id"].alias("home_id"),
        f["homeTeam"]["abbrev"].alias("home_abbr"),
        f["awayTeam"]["id"].alias("away_id"),
        f["awayTeam"]["abbrev"].alias("away_abbr"),
    )


def game_rosters(current: DataFrame) -> DataFrame:
    """One row per dressed player per game, with name, position and group."""
    spots = current.select("game_id", F.explode("feed.rosterSpots").alias("s"))
    code = F.col("s.positionCode")
    position = F.when(code == "L", "LW").when(code == "R", "RW").otherwise(code)
    return spots.select(
        "game_id",
        F.col("s.teamId").alias("team_id"),
        F.col("s.playerId").alias("player_id"),
        F.concat(F.col("s.firstName.default"), F.lit(" "), F.col("s.lastName.default")).alias("player_name"),
        position.alias("position"),
        position_group(position).alias("position_group"),
    )


def position_group(position: Column) -> Column:
    """F for forwards, D for defence, G for goalies, else null."""
    return (F.when(position.isin("C", "LW", "RW", "L", "R"), "F")
            .when(position.isin("D", "LD", "RD"), "D")
            .when(position == "G", "G"))


def game_teams(current: DataFrame) -> DataFrame:
    """Each game as a home row and an away row with team, opponent and goals."""
    f = F.col("feed")
    home = F.struct(F.lit("home").alias("side"), f["homeTeam"]["id"].alias("team_id"),
                    f["homeTeam"]["abbrev"].alias("team_abbr"), f["awayTeam"]["abbrev"].alias("opponent_abbr"),
                    f["homeTeam"]["score"].alias("goals_for"), f["awayTeam"]["score"].alias("goals_against"))
    away = F.struct(F.lit("away").alias("side"), f["awayTeam"]["id"].alias("team_id"),
                    f["awayTeam"]["abbrev"].alias("team_abbr"), f["homeTeam"]["abbrev"].alias("opponent_abbr"),
                    f["awayTeam"]["score"].alias("goals_for"), f["homeTeam"]["score"].alias("goals_against"))
    return current.select("game_id", f["season"].try_cast("int").alias("season"),
                          F.inline(F.array(home, away))) \
        .select("game_id", "side", "season", "team_id", "team_abbr", "opponent_abbr", "goals_for", "goals_against")


def season_rosters(current: DataFrame) -> DataFrame:
    """Per-game rosters collapsed to one row per season, team and player.

    The name is taken from the player's game with the largest id, via
    ``max_by``, which aggregates partially before the shuffle.
    """
    rows = game_rosters(current).withColumn("season_end", season_end_of(F.col("game_id")))
    return rows.groupBy("season_end", "team_id", "player_id").agg(
        F.max_by("player_name", "game_id").alias("player_name"),
        F.count_distinct("game_id").cast("int").alias("games"),
    )
