"""Hand-computed cases for the rules of the log, on small rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from rinkflow.functions import rules as R
from rinkflow.operators import model as M
from rinkflow.sources import feeds as FD
from rinkflow.sources import pages as PG


def test_shot_geometry_examples(spark):
    rows = [(59, 40), (89, 5), (94, 5), (89, 0)]
    df = spark.createDataFrame(rows, "x int, y int").withColumn("dx", R.net_dx(F.col("x"), F.lit("home")))
    got = df.select(R.shot_distance(F.col("dx"), F.col("y")).alias("d"),
                    R.shot_angle(F.col("dx"), F.col("y")).alias("a")).collect()
    assert [(r.d, r.a) for r in got] == [(50.0, 53.1), (5.0, 90.0), (7.1, 135.0), (0.0, None)]


def test_game_clock_examples(spark):
    df = spark.createDataFrame([(2, "05:30"), (4, "01:00")], "period int, clock string")
    ps = R.mmss_seconds(F.col("clock"))
    got = df.select(R.game_seconds(ps, F.col("period")).alias("g"),
                    R.game_seconds_remaining(ps, F.col("period")).alias("r")).collect()
    assert [(r.g, r.r) for r in got] == [(1530, 2070), (3660, -60)]


def test_pulled_goalie_strength(spark):
    df = spark.createDataFrame([("home",), ("away",)], "side string").withColumn("code", F.lit("0651"))
    home_sk, away_sk = R.situation_digit(F.col("code"), 3), R.situation_digit(F.col("code"), 2)
    cols = R.strength_columns(F.col("side"), home_sk, away_sk)
    got = df.select(cols["strength_state"].alias("s"), cols["strength_code"].alias("c")).collect()
    assert [(r.s, r.c) for r in got] == [("5v6", "SH"), ("6v5", "PP")]


def test_period_labels_by_season_type(spark):
    df = spark.createDataFrame([(5, "REG"), (5, "POST"), (4, "PRE"), (6, "POST")], "p int, t string")
    got = [r[0] for r in df.select(R.period_type(F.col("p"), F.col("t"))).collect()]
    assert got == ["SHOOTOUT", "OVERTIME", "OVERTIME", "OVERTIME"]


def test_shot_type_spellings(spark):
    df = spark.createDataFrame([(" Wrist ",), ("tip in",), ("WRAPAROUND",), ("knuckler",), (None,)], "s string")
    got = [r[0] for r in df.select(R.shot_type_label(F.col("s"))).collect()]
    assert got == ["Wrist Shot", "Tip-In", "Wrap-around", "knuckler", None]


def test_rank_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "p double, y int")
    row = M.rank_auc(df).first()
    assert (row.n1, row.n0, row.auc) == (2, 2, 0.875)


def test_log_loss_clips(spark):
    df = spark.createDataFrame([(1.0, 0), (0.5, 1)], "p double, y int")
    row = M.log_loss(df).first()
    assert row.n == 2 and row.log_loss == pytest.approx((34.538776394910684 + 0.6931471805599453) / 2)


def _stint_rows(spark, changes):
    """A tiny log of change rows: (second, home skaters on the ice)."""
    rows = []
    for i, (t, ids) in enumerate(changes):
        slots = (ids + [None] * 7)[:7]
        rows.append((1, i, t, "CHANGE", ids, [], 5, 5, *slots, *[f"p{p}" if p else None for p in slots]))
    slot_cols = ", ".join(f"home_on_{i} long" for i in range(1, 8))
    name_cols = ", ".join(f"home_on_{i}_name string" for i in range(1, 8))
    schema = (f"game_id long, event_idx int, game_seconds int, event_type string, home_on array<long>, "
              f"away_on array<long>, home_skaters int, away_skaters int, {slot_cols}, {name_cols}")
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({f"away_on_{i}": F.lit(None).cast("long") for i in range(1, 8)}) \
        .withColumns({f"away_on_{i}_name": F.lit(None).cast("string") for i in range(1, 8)})


def test_mean_time_on_ice_rounds_before_formatting(spark):
    df = spark.createDataFrame([(779.6,)], "s double")
    assert df.select(R.format_minutes_seconds(F.col("s"))).first()[0] == "13:00"


def test_quarantine_sets_aside_bad_bodies(spark):
    # Made-up landed feeds: one good, one truncated, one without an id.
    good = json.dumps({"id": 1, "season": 20222023, "plays": []})
    rows = [(1, 1, good), (2, 1, good[:-5]), (3, 2, json.dumps({"season": 1}))]
    raw = spark.createDataFrame(rows, "landing_id long, game_id long, body string") \
        .withColumn("landed_at", F.current_timestamp())
    parsed = FD.parse_feeds(raw)
    assert sorted(r.landing_id for r in FD.quarantine_rows(parsed).collect()) == [2, 3]
    assert [r.landing_id for r in FD.current_feeds(parsed).collect()] == [1]


def test_roster_jersey_and_record_pages(spark):
    # A made-up page with the three table kinds used by the bios, jersey and standings readers.
    html = ("<table id='roster'><thead><tr><th>No.</th><th>Player</th><th>Pos</th><th>Ht</th><th>Wt</th>"
            "<th>S/C</th><th>Exp</th></tr></thead><tbody><tr><td>7</td><td><a href='/players/a/1.html'>Ann Alpha"
            "</a> (C)</td><td>C</td><td>6-2</td><td>190</td><td>L</td><td>R</td></tr></tbody></table>"
            "<table id='numbers'><thead><tr><th>Player</th><th>Team(s)</th></tr></thead><tbody><tr><td>"
            "<a href='/players/a/1.html'>Ann Alpha</a></td><td>Alpha (98, 99), Beta (00)</td></tr></tbody></table>"
            "<table id='expanded_standings'><thead><tr><th>Rk</th><th>Team</th><th>Overall</th></tr></thead>"
            "<tbody><tr><th>1</th><td><a href='/teams/A/2020.html'>Alpha</a></td><td>50-20-12</td></tr></tbody>"
            "</table>")
    pages = spark.createDataFrame([(1, "https://x.test/numbers/7_2020.html", html)], "page_id long, url string, html string") \
        .withColumn("fetched_at", F.current_timestamp())
    rows = PG.table_rows(pages)
    bio = PG.roster_bios(rows).first()
    assert (bio.player_name, bio.jersey, bio.height_cm, bio.experience) == ("Ann Alpha", 7, 187.96, 0)
    seasons = sorted((r.team, r.season) for r in PG.jersey_history(rows).collect())
    assert seasons == [("Alpha", 1998), ("Alpha", 1999), ("Beta", 2000)]
    rec = PG.team_records(rows).first()
    assert (rec.wins, rec.losses, rec.otl, rec.st_points) == (50, 20, 12, 112)


def test_header_names_are_snake_case():
    assert PG.snake_names(["Rk", "+/-", "S%", "EV", "EV", "T/O", ""]) == \
        ["rk", "x", "s_percent", "ev", "ev_2", "t_o", "x_2"]


def test_event_types_known_and_unseen_keys(spark):
    keys = ["shot-on-goal", "stoppage", "blocked-shot", "faceoff", "some-new-kind", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.t for r in df.select(R.event_type(F.col("k")).alias("t")).collect()]
    assert got == ["SHOT", "STOP", "BLOCKED_SHOT", "FACEOFF", "SOME_NEW_KIND", None]


def test_shot_type_labels_any_spelling(spark):
    raws = ["Wrist Shot", "wrist", " WRIST SHOT ", "tip-in", "Tip-In", "Wrap-around", "between-legs", "knuckler", None]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r.s for r in df.select(R.shot_type_label(F.col("raw")).alias("s")).collect()]
    assert got == ["Wrist Shot", "Wrist Shot", "Wrist Shot", "Tip-In", "Tip-In", "Wrap-around", "Between Legs",
                   "knuckler", None]
