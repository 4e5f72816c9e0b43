"""Season tables worked out from games, checked against each other and against the jobs they build on."""

import os

import pytest
from pyspark.sql import functions as F

from rinkflow.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_league_table_balances(spark, folder):
    seasons = {}
    for r in jobs.league_table(spark, folder).collect():
        seasons.setdefault(r.season_end, []).append(r)
    assert seasons
    for rows in seasons.values():
        assert sum(r.wins for r in rows) == sum(r.losses + r.otl for r in rows)
        assert sum(r.goals_for for r in rows) == sum(r.goals_against for r in rows)
        rows.sort(key=lambda r: (-r.st_points, -r.wins, r.team_id))
        assert [r.place for r in rows] == list(range(1, len(rows) + 1))


def test_reconciled_scores_are_those_of_the_sources(spark, folder):
    found = {r.game_id: r for r in jobs.reconcile_games(spark, folder).collect()}
    scores = {r.game_id: (r.home_final, r.away_final, r.n_plays) for r in jobs.final_score(spark, folder).collect()}
    lines = {r.game_id: (r.home_goals, r.away_goals) for r in jobs.linescore(spark, folder).collect()}
    assert {g: (r.feed_home, r.feed_away, r.feed_plays) for g, r in found.items() if r.feed_plays} == scores
    assert {g: (r.doc_home, r.doc_away) for g, r in found.items() if g in lines} == lines
    for r in found.values():
        pairs = [p for p in ((r.feed_home, r.feed_away), (r.doc_home, r.doc_away), (r.listed_home, r.listed_away)) if None not in p]
        assert r.scores_agree == (None if len(pairs) < 2 else len(set(pairs)) == 1)


def test_player_directory_has_each_player_once(spark, folder):
    rows = jobs.player_directory(spark, folder).collect()
    assert len({r.player_id for r in rows}) == len(rows) > 0
    names = {(r.player_id, r.player_name) for r in jobs.game_rosters(spark, folder).collect()}
    assert all(r.player_name is None or (r.player_id, r.player_name) in names for r in rows)


def test_rosters_keep_every_player(spark, folder):
    rows = jobs.roster_with_stats(spark, folder).collect()
    assert len({(r.season, r.team_id, r.player_id) for r in rows}) == len(rows) > 0
    for r in rows:
        assert (r.gp is None) == (r.goals is None) == (r.isog is None)
        assert r.gp is None or (r.points == r.goals + r.assists and r.isog >= r.goals)
        assert r.position_group == "G" or r.saves is None
        assert r.saves is None or r.saves == r.shots_against - r.goals_against


def test_schedules_of_a_range_of_seasons(spark, folder):
    master = {r.game_id: r.season % 10000 for r in jobs.master_schedule(spark, folder).collect()}
    stored = {r.game_id: r.season_end for r in jobs.read_schedules(spark, folder).collect()}
    assert stored == master
    last = max(master.values())
    assert {r.game_id for r in jobs.read_schedules(spark, folder, first=last).collect()} == {g for g, s in master.items() if s == last}
    assert jobs.read_schedules(spark, folder, first=last + 1).count() == 0


def test_team_leaders_are_the_best_records(spark, folder):
    rows = jobs.team_leaders(spark, folder, by="wins", k=3).collect()
    best = jobs.team_records(spark, folder).groupBy("season").agg(F.max("wins").alias("wins"))
    assert {(r.season, r.wins) for r in rows if r.place == 1} == {tuple(r) for r in best.collect()}
    assert max(r.place for r in rows) <= 3
