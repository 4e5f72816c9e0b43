"""Damaged, odd and good landed documents: what is set aside, what is read, and which types drift."""

import datetime as dt
import json

import pytest

from rinkflow.plans import compile as CP
from rinkflow.sources import feeds as FD
from rinkflow.sources import final_games as FG
from rinkflow.sources.sinks import work_dir

# Made-up feeds; some are damaged on purpose.
PLAY = {"eventId": 5, "typeDescKey": "hit", "details": {"xCoord": 12.0, "yCoord": "-7", "eventOwnerTeamId": 3.5}}
GOOD = {"id": 1, "season": "20132014", "homeTeam": {"id": 3, "abbrev": "AAA"}, "awayTeam": {"id": 4}}
BODIES = {
    10: json.dumps(GOOD), 11: json.dumps(GOOD | {"plays": [PLAY]}), 12: json.dumps(GOOD | {"homeTeam": {"id": "3"}, "season": 20242025}),
    13: f" \n{json.dumps(GOOD)}\n", 14: json.dumps(GOOD | {"id": "1"}), 15: json.dumps(GOOD | {"gameType": "preseason"}),
    20: json.dumps(GOOD)[:-4], 21: '{"id": 2} x', 22: '{"id": 2}{"id": 3}', 23: '{"id": 2}, "more": {}', 24: '{"id": null}', 25: '{"season": 1}',
    26: "[1]", 27: "", 28: '[{"id": 2}]', 29: "null", 30: '{"id": 2}}', 31: None,
}


@pytest.fixture(scope="module")
def feeds(spark):
    rows = [(i, 202402000000 + i, dt.datetime(2025, 1, 1), "file", body) for i, body in BODIES.items()]
    return spark.createDataFrame(rows, "landing_id long, game_id long, landed_at timestamp, source_file string, body string")


def test_damaged_feeds_are_set_aside_and_the_rest_lands(spark, feeds):
    out = work_dir(spark, "landing")
    FD.land_feeds(feeds, out)
    rejects = {r.landing_id: r.body_chars for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejects == {i: None if body is None else len(body) for i, body in BODIES.items() if i >= 20}
    games = {r.landing_id: r for r in spark.read.parquet(f"{out}/games").collect()}
    assert sorted(games) == [i for i in BODIES if i < 20]
    assert all(g.feed.id == 1 and g.feed.homeTeam.id == 3 and g.season_end == 2025 for g in games.values())
    details = games[11].feed.plays[0].details
    assert (details.xCoord, details.yCoord, details.eventOwnerTeamId) == (12, -7, None)
    assert games[12].feed.season == "20242025" and games[15].feed.gameType is None and games[15].feed.awayTeam.id == 4


def test_final_documents_with_other_types_are_kept(spark):
    body = json.dumps({"all_plays": [{"x": 3.0, "y": "4", "period": "two"}]})
    rows = [(1, 7, 2020, dt.datetime(2020, 1, 1), body), (2, 7, 2020, dt.datetime(2020, 1, 2), body + "]")]
    docs = FG.load_current_documents(spark.createDataFrame(rows, "landing_id long, game_id long, season_end int, landed_at timestamp, body string")).collect()
    assert [(d.landing_id, *d.doc.all_plays[0][2:3], d.doc.all_plays[0].x, d.doc.all_plays[0].y) for d in docs] == [(1, None, 3, 4)]


def test_drifting_types_are_reported_by_exact_path(feeds):
    rows = {(r.field, r.stored_type): r for r in CP.schema_drift(feeds.where("landing_id < 20")).collect()}
    assert rows["homeTeam.id", "STRING"]["values"] == 1 and rows["homeTeam.id", "BIGINT"]["values"] == 5
    assert rows["homeTeam.id", "STRING"].drifts and rows["homeTeam.id", "STRING"].lost_values == 0
    assert not rows["awayTeam.id", "BIGINT"].drifts and rows["season", "STRING"].drifts
    assert rows["gameType", "STRING"].lost_values == 1 and not rows["gameType", "STRING"].drifts
    assert rows["plays[].details.yCoord", "STRING"].lost_values == 0 and rows["plays[].details.xCoord", "DECIMAL"]["values"] == 1
    assert rows["plays[].details.duration", "ABSENT"]["values"] == 1
