"""End-to-end checks of the log builder, season writes, refresh and splits."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from rinkflow.plans import compile as CP
from rinkflow.plans import jobs
from rinkflow.plans import pbp as PB
from rinkflow.sources import sinks as SK
from rinkflow.streaming import refresh as RF


def _feed(spark):
    """A made-up game: a goal, a faceoff and a line change in the same second."""
    def play(i, key, t, details=None):
        return {"eventId": i, "typeCode": 0, "typeDescKey": key, "periodDescriptor": {"number": 1, "periodType": "REG"},
                "timeInPeriod": t, "timeRemaining": "00:00", "situationCode": "1551",
                "homeTeamDefendingSide": "left", "details": details or {}}
    plays = [play(1, "period-start", "00:00"), play(2, "faceoff", "00:10", {"eventOwnerTeamId": 1, "winningPlayerId": 11}),
             play(3, "goal", "00:10", {"eventOwnerTeamId": 1, "scoringPlayerId": 12, "goalieInNetId": 29,
                                        "xCoord": 80, "yCoord": 0, "homeScore": 1, "awayScore": 0})]
    roster = [{"teamId": 1, "playerId": p, "firstName": {"default": "A"}, "lastName": {"default": str(p)},
               "positionCode": "C"} for p in (11, 12, 13)]
    body = {"id": 202202000001, "season": 20222023, "gameType": 2, "gameDate": "2022-10-10",
            "startTimeUTC": "2022-10-10T23:00:00Z", "gameState": "OFF", "venue": {"default": "V"},
            "homeTeam": {"id": 1, "abbrev": "AAA", "score": 1}, "awayTeam": {"id": 2, "abbrev": "BBB", "score": 0},
            "rosterSpots": roster, "plays": plays}
    feeds = spark.createDataFrame([(1, 202202000001, "f", json.dumps(body))],
                                  "landing_id long, game_id long, source_file string, body string") \
        .withColumn("landed_at", F.current_timestamp())
    shifts = [(202202000001, 11, 1, 1, "00:00", "00:10", "00:10"), (202202000001, 12, 1, 1, "00:00", "00:10", "00:10")]
    shifts += [(202202000001, 13, 1, 1, "00:10", "00:50", "00:40")] * 9
    charts = spark.createDataFrame(shifts, "game_id long, player_id long, team_id int, period int, start_time string, "
                                           "end_time string, duration string") \
        .withColumns({"first_name": F.lit("A"), "last_name": F.lit("B"), "team_abbrev": F.lit("AAA"),
                      "team_name": F.lit("A"), "landed_at": F.current_timestamp()})
    teams = spark.createDataFrame([(1, "AAA", "Alpha"), (2, "BBB", "Beta")], "team_id int, team_abbr string, full_team_name string")
    return feeds, charts, teams


def test_goal_keeps_outgoing_line_and_faceoff_gets_incoming(spark):
    feeds, charts, teams = _feed(spark)
    log = PB.build_pbp(feeds, charts, teams).orderBy("event_idx").collect()
    order = [r.event_type for r in log]
    assert order == ["PERIOD_START", "CHANGE", "GOAL", "CHANGE", "FACEOFF", "CHANGE"]
    by_type = {r.event_type: r for r in log}
    assert sorted(by_type["GOAL"].home_on) == [11, 12]
    assert by_type["FACEOFF"].home_on == [13]
    assert [r.event_idx for r in log] == list(range(len(log)))


def test_write_season_replaces_only_its_seasons(spark):
    out = tempfile.mkdtemp(prefix="rinkflow-test-")
    rows = [(1, 2020, "a"), (2, 2021, "b")]
    SK.write_season(spark.createDataFrame(rows, "game_id long, season_end int, v string"), out)
    SK.write_season(spark.createDataFrame([(3, 2021, "c")], "game_id long, season_end int, v string"), out)
    SK.write_season(spark.createDataFrame([(3, 2021, "c")], "game_id long, season_end int, v string"), out)
    got = sorted((r.game_id, r.season_end) for r in spark.read.parquet(out).collect())
    assert got == [(1, 2020), (3, 2021)]
    assert SK.write_season(spark.createDataFrame([], "game_id long, season_end int, v string"), out) == []


def test_write_season_dedupes_and_spreads_seasons(spark):
    out = tempfile.mkdtemp(prefix="rinkflow-test-")
    rows = [(g, 2020 + g % 3, f"v{g % 5}") for g in range(60)]
    rows += rows[:10]  # repeated rows, as from a document landed twice
    df = spark.createDataFrame(rows, "game_id long, season_end int, v string")
    assert SK.write_season(df, out, dedupe=True) == [2020, 2021, 2022]
    stored = spark.read.parquet(out)
    assert stored.count() == 60
    assert sorted(tuple(r) for r in stored.select("game_id", "season_end", "v").collect()) == sorted(set(rows))
    files = stored.select(F.input_file_name().alias("f"), "season_end").distinct()
    per_season = {r.season_end: r.n for r in files.groupBy("season_end").agg(F.count("*").alias("n")).collect()}
    buckets = SK.season_buckets(spark, 3)
    assert all(1 <= n <= buckets for n in per_season.values())


def test_refresh_in_two_landings_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    final = spark.read.parquet(f"{root}/final_games.parquet")
    schedule = spark.read.parquet(f"{root}/schedule_rows.parquet")
    feeds = spark.read.parquet(f"{root}/game_feeds.parquet")
    charts = spark.read.parquet(f"{root}/shift_charts.parquet")
    work = tempfile.mkdtemp(prefix="rinkflow-test-")
    cut = final.agg(F.percentile_approx("landing_id", 0.5)).first()[0]
    final.where(F.col("landing_id") <= cut).write.parquet(f"{work}/landing/part1")
    RF.refresh_seasons(spark, f"{work}/landing/*", schedule, feeds, charts, f"{work}/stream", f"{work}/ckpt")
    final.where(F.col("landing_id") > cut).write.parquet(f"{work}/landing/part2")
    RF.refresh_seasons(spark, f"{work}/landing/*", schedule, feeds, charts, f"{work}/stream", f"{work}/ckpt")
    CP.compile_seasons(spark, final, schedule, feeds, charts, f"{work}/batch")
    for name in ("scoring", "linescore", "officials", "schedule"):
        a = spark.read.parquet(f"{work}/stream/{name}")
        b = spark.read.parquet(f"{work}/batch/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    # Made-up corrections without officials: the refreshed table must lose the rows it held.
    corrected = final.withColumns({"body": F.replace("body", F.lit('"officials"'), F.lit('"removed"')),
                                   "landing_id": F.col("landing_id") + 1_000_000, "landed_at": F.col("landed_at") + F.expr("INTERVAL 1 DAY")})
    corrected.select(final.columns).write.parquet(f"{work}/landing/part3")
    assert spark.read.parquet(f"{work}/stream/officials").count() > 0
    RF.refresh_seasons(spark, f"{work}/landing/*", schedule, feeds, charts, f"{work}/stream", f"{work}/ckpt")
    assert spark.read.parquet(f"{work}/stream/officials").count() == 0
    assert spark.read.parquet(f"{work}/stream/linescore").count() == spark.read.parquet(f"{work}/batch/linescore").count()


def test_split_sizes_and_folds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sets = jobs.split_by_game(spark, root).collect()
    n = len(sets)
    assert sum(r.set == "train" for r in sets) == int(0.8 * n)
    folds = jobs.game_folds(spark, root).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
