"""Career statistics of chosen players, those without any included."""

import pytest

from rinkflow.sources import pages as PG

# Made-up career tables: player 1 has two leagues, player 2 played elsewhere only, player 3 has a page without a table.
ROWS = [(10, "/players/a/1.html", "stats_basic_nhl", {"season": "2019-20", "tm": "AAA", "lg": "NHL", "gp": "50", "g": "9"}),
        (10, "/players/a/1.html", "stats_basic_nhl", {"season": "2019-20", "tm": "TOT", "lg": "NHL", "gp": "60", "g": "10"}),
        (10, "/players/a/1.html", "stats_basic_nhl", {"season": "Career", "tm": "", "lg": "NHL", "gp": "70", "g": "12"}),
        (11, "/players/b/2.html", "stats_basic_nhl", {"season": "Career", "tm": "", "lg": "AHL", "gp": "5", "g": "1"})]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, table_id string, record map<string,string>")


def test_unmatched_players_stay(spark, rows):
    pages = spark.createDataFrame([(r[1],) for r in ROWS] + [("/players/c/3.html",), ("/teams/AAA.html",)], "url string")
    players = PG.page_players(pages)
    career = {r.player_id: (r.games_played, r.goals) for r in PG.player_career_stats(rows, players=players).collect()}
    assert career == {1: (70, 12), 2: (None, None), 3: (None, None)}
    season = {r.player_id: (r.season, r.team, r.goals) for r in PG.player_career_stats(rows, [2020], players=players).collect()}
    assert season == {1: (2020, "AAA", 9), 2: (None, None, None), 3: (None, None, None)}


def test_without_a_list_only_matches_are_given(rows):
    assert [r.player_id for r in PG.player_career_stats(rows, league="AHL").collect()] == [2]
