"""Season compilation: final game documents → season tables, flagged
schedules and master indexes, each written partitioned by season.

The documents are parsed once and staged as Parquet in the run's folder;
every section table is then a projection of that one parse that reads only
its own nested column.  Each table is written with
dynamic partition overwrite, so compiling a season replaces exactly that
season and a rerun changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow import schemas
from rinkflow.sources import feeds as FD
from rinkflow.sources import final_games as FG
from rinkflow.sources import schedules as SC
from rinkflow.sources import shifts as SH
from rinkflow.sources import sinks as SK

# Datasets whose membership is flagged on the schedule, and the document
# section (or landed table) that tells whether a game is in each.
DOCUMENT_FLAGS = {
    "pbp": "all_plays", "skater_box": "skater_stats", "goalie_box": "goalie_stats", "team_box": "team_box_parsed",
    "game_rosters": "rosters", "scoring": "scoring", "penalties": "penalties", "three_stars": "decisions.threeStars",
    "scratches": "scratches", "officials": "officials", "shots_by_period": "shots_by_period",
    "shootout": "shootout",
}


def season_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """Every season table of a set of current documents.

    There is one document per game, so rows that look alike are separate
    elements of it and all stay; only the season rosters, which span games,
    hold each row once.
    """
    tables = FG.section_tables(docs)
    tables["pbp_lite"] = tables["pbp"].where(F.col("event_type").isNotNull() & (F.col("event_type") != "CHANGE"))
    tables["season_rosters"] = tables["game_rosters"].drop("game_id").distinct()
    return tables


def season_shifts(intervals: DataFrame) -> DataFrame:
    """The season table of shifts, which come from shift records instead of documents."""
    return intervals.withColumn("season_end", FD.season_end_of(F.col("game_id")))


def document_flags(docs: DataFrame) -> DataFrame:
    """Per game: which document-backed datasets hold at least one of its rows."""
    def has(path: str) -> Column:
        return F.coalesce(F.size(F.col(f"doc.{path}")) > 0, F.lit(False))

    cols = {f"in_{name}": has(path) for name, path in DOCUMENT_FLAGS.items()}
    cols["in_game_info"] = F.col("doc.game_info").isNotNull()
    cols["in_linescore"] = F.col("doc.linescore").isNotNull()
    return docs.select("game_id", *[v.alias(k) for k, v in cols.items()])


FLAG_NAMES = ["in_pbp", "in_skater_box", "in_goalie_box", "in_team_box", "in_game_info", "in_game_rosters",
              "in_scoring", "in_penalties", "in_linescore", "in_three_stars", "in_scratches", "in_officials",
              "in_shots_by_period", "in_shootout", "in_feed_pbp", "in_shifts"]


def availability_flags(schedule: DataFrame, docs: DataFrame, feeds_current: DataFrame,
                       intervals: DataFrame) -> DataFrame:
    """The master schedule with sixteen booleans: which datasets hold each game.

    Every input is reduced to one row per game before the joins, so each
    join is between per-game tables keyed by ``game_id``.
    """
    games = SC.schedule_games(schedule)
    feed_flag = feeds_current.where(F.size("feed.plays") > 0).select("game_id", F.lit(True).alias("in_feed_pbp"))
    shift_flag = intervals.select("game_id").distinct().withColumn("in_shifts", F.lit(True))
    out = games.join(document_flags(docs), "game_id", "left") \
        .join(feed_flag, "game_id", "left").join(shift_flag, "game_id", "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in FLAG_NAMES})
    return out.orderBy(F.col("start_time").desc_nulls_last(), F.col("game_id").desc())


def dataset_summary(tables: dict[str, DataFrame], flagged_schedule: DataFrame) -> DataFrame:
    """Rows per dataset and season with each dataset's season span, and the
    season's scheduled games against games with play-by-play."""
    counts = None
    for name, df in tables.items():
        c = df.groupBy("season_end").agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    span = Window.partitionBy("dataset")
    counts = counts.withColumns({"first_season": F.min("season_end").over(span),
                                 "last_season": F.max("season_end").over(span)})
    sched = flagged_schedule.withColumn("season_end", (F.col("season") % 10000).cast("int")).groupBy("season_end").agg(
        F.count(F.lit(1)).alias("scheduled_games"), F.count_if("in_pbp").alias("games_with_pbp"))
    return counts.join(sched, "season_end", "left").select(
        "dataset", "season_end", "rows", "first_season", "last_season", "scheduled_games", "games_with_pbp") \
        .orderBy("dataset", "season_end")


def compile_seasons(spark: SparkSession, final_games: DataFrame, schedule: DataFrame, feeds: DataFrame,
                    charts: DataFrame, out: str, seasons: list[int] | None = None) -> DataFrame:
    """Write every season table, the flagged schedule and both master indexes.

    ``seasons`` (end years) limits the run to those seasons; other seasons
    already under ``out`` are left untouched, and rows of other seasons are
    dropped before anything is parsed.  A table that no longer has rows for a
    compiled season loses those it held.  Returns the dataset summary read
    back from what was written.
    """
    if seasons is not None:
        final_games = final_games.where(F.col("season_end").isin(*seasons))
        schedule = schedule.where((F.col("season") % 10000).isin(*seasons))
        feeds, charts = (t.where(FD.season_end_of(F.col("game_id")).isin(*seasons)) for t in (feeds, charts))
    docs = FG.read_final_games_documents(final_games, schedule)
    staged = f"{out}/_documents"
    docs = SK.stage_table(docs.select("game_id", "landing_id", "season_end", "doc"), staged)
    intervals = SH.shift_intervals(charts)
    tables = season_tables(docs) | {"shifts": season_shifts(intervals)}
    written = {}
    for name, df in tables.items():
        found = SK.write_season(df, f"{out}/{name}")
        gone = set(seasons or []) - set(found)
        if SK.empty_seasons(df, f"{out}/{name}", gone) or found:
            written[name] = spark.read.parquet(f"{out}/{name}")
    current = FD.load_current_feeds(feeds)
    flagged = availability_flags(schedule, docs, current, intervals)
    flagged = flagged.withColumn("season_end", (F.col("season") % 10000).cast("int"))
    SK.write_season(flagged, f"{out}/schedule")
    SK.remove_staged(spark, staged)
    stored = spark.read.parquet(f"{out}/schedule")
    master = stored.orderBy(F.col("start_time").desc_nulls_last(), F.col("game_id").desc())
    master.write.mode("overwrite").parquet(f"{out}/master_schedule")
    master.where("in_pbp").write.mode("overwrite").parquet(f"{out}/games_with_pbp")
    return dataset_summary(written, stored)


def parse_season(label) -> int | None:
    """Any season spelling (2021, 20202021, 2020-2021, 2020-21, 2020_21) → end year."""
    import re
    text = str(label).strip()
    if re.fullmatch(r"\d{8}", text):
        return int(text[4:])
    m = re.fullmatch(r"(\d{4})[-_](\d{2}|\d{4})", text)
    if m:
        return int(m.group(1)) + 1
    if re.fullmatch(r"\d{4}", text):
        return int(text)
    return None


FIRST_STORED_SEASON = 2011


def load_pbp(spark: SparkSession, root: str, seasons, shift_events: bool = False) -> DataFrame:
    """Stored season logs for ``seasons`` in any spelling, from 2011 on; lite unless ``shift_events``.

    Seasons are a partition filter on ``season_end``, so only their files are
    read; unknown or earlier seasons add no rows.
    """
    wanted = sorted({s for s in (parse_season(x) for x in seasons) if s and s >= FIRST_STORED_SEASON})
    name = "pbp" if shift_events else "pbp_lite"
    df = spark.read.parquet(f"{root}/{name}")
    return df.where(F.col("season_end").isin(wanted)) if wanted else df.where(F.lit(False))


def declared_fields(kind: T.DataType, path: str = "$") -> dict[str, dict[str, str]]:
    """Declared type of every plain value, by the path of its list (``$`` outside lists) and its path in there."""
    found: dict[str, dict[str, str]] = {"$": {}}
    for f in kind:
        if f.name == schemas.CORRUPT:
            continue
        if isinstance(f.dataType, T.StructType):
            found["$"] |= {f"{f.name}.{inner}": declared for inner, declared in declared_fields(f.dataType)["$"].items()}
        elif isinstance(f.dataType, T.ArrayType):
            found[f.name] = declared_fields(f.dataType.elementType)["$"]
        else:
            found["$"][f.name] = f.dataType.simpleString()
    return found


#: Feed values whose declared type is text only because they drift, and what they are used as.
USED_AS = {"season": "int", "gameDate": "date", "startTimeUTC": "timestamp"}


def schema_drift(feeds: DataFrame) -> DataFrame:
    """Values of landed feeds by season and stored type, and those lost to the declared type.

    Every complete document counts, whether or not its types are as declared.
    Values are looked up by their exact path, inside plays and roster spots
    too (``plays[].details.xCoord``).  ``drifts`` marks fields whose type
    differs, nulls aside.
    """
    documents = feeds.where(FD.complete_object(F.col("body"))).select(
        FD.season_end_of(F.col("game_id")).alias("season_end"), F.try_parse_json("body").alias("document"))
    frames = []
    for holder, fields in declared_fields(schemas.FEED).items():
        rows = documents if holder == "$" else documents.select(
            "season_end", F.explode(F.try_variant_get("document", f"$.{holder}", "array<variant>")).alias("document"))
        label = "" if holder == "$" else f"{holder}[]."
        probes = []
        for path, kind in fields.items():
            kind = USED_AS.get(path, kind) if holder == "$" else kind
            value = F.try_variant_get("document", f"$.{path}", "variant")
            # The type's name without its parameters, such as a decimal's digits.
            stored = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
            known = value.isNotNull() & (stored != "VOID")
            probes.append(F.struct(F.lit(label + path).alias("field"), F.lit(kind).alias("declared_type"),
                                   F.when(value.isNull(), "ABSENT").when(stored == "VOID", "NULL").otherwise(stored).alias("stored_type"),
                                   (known & F.try_variant_get(value, "$", kind).isNull()).alias("lost")))
        frames.append(rows.select("season_end", F.inline(F.array(*probes))).groupBy("field", "declared_type", "season_end", "stored_type").agg(
            F.count(F.lit(1)).alias("values"), F.count_if("lost").alias("lost_values")))
    counts = reduce(DataFrame.unionAll, frames)
    types = F.collect_set(F.when(~F.col("stored_type").isin("ABSENT", "NULL"), F.col("stored_type"))).over(Window.partitionBy("field"))
    return counts.withColumn("drifts", F.size(types) > 1).orderBy("field", "season_end", "stored_type")
