"""Forward trios and defence pairs of a made-up game."""

import os

from pyspark.sql import functions as F

from rinkflow.operators import lines as LN
from rinkflow.plans import jobs

HOME, AWAY = [1, 2, 3, 4, 5, 9], [11, 12, 13, 14, 15, 19]


def test_units_of_made_up_moments(spark):
    rosters = [(7, i, g) for base in (0, 10) for i, g in zip(range(base + 1, base + 10), "FFFDDFFDG")]
    shorthanded = [11, 12, 14, 15, 19]
    moments = [(7, 100, 200, HOME, AWAY, 40, None, False), (7, 100, 200, HOME, AWAY, 0, 100, True), (7, 100, 200, HOME, AWAY, 0, 200, False),
               # A fourth forward makes no trio, a power play and an empty net do not count.
               (7, 100, 200, [1, 2, 3, 6, 4, 9], AWAY, 5, None, False), (7, 100, 200, HOME, shorthanded, 30, None, False),
               (7, 100, 200, [1, 2, 3, 4, 5, 6], AWAY, 20, 100, True), (7, 100, 200, None, AWAY, 9, None, False)]
    df = spark.createDataFrame(moments, "game_id long, home_id int, away_id int, home_on array<long>, away_on array<long>, seconds long, shooting_team int, goal boolean")
    rows = {(r.team_id, r.unit): tuple(r)[2:] for r in LN.line_combinations(df, spark.createDataFrame(rosters, "game_id long, player_id long, position_group string")).collect()}
    assert rows == {(100, "1-2-3"): ("F", 1, 40, 1, 1, 1, 0), (100, "4-5"): ("D", 1, 40, 1, 1, 1, 0),
                    (200, "11-12-13"): ("F", 1, 45, 1, 1, 0, 1), (200, "14-15"): ("D", 1, 45, 1, 1, 0, 1)}


def test_units_agree_with_the_log(spark, data_dir):
    """Attempts at five on five, counted from the full log's line-ups."""
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.line_combinations(spark, root)
    log = jobs.build_pbp(spark, root).where("game_type IN (2, 3) AND NOT (period = 5 AND game_type = 2) AND event_team_id IS NOT NULL")
    skaters = [F.size(F.array_except(f"{s}_on", F.array(f"{s}_goalie"))) == 5 for s in ("home", "away")]
    shots = log.where(F.col("event_type").isin("GOAL", "SHOT", "MISSED_SHOT", "BLOCKED_SHOT") & skaters[0] & skaters[1])
    rosters = {(r.game_id, r.player_id): r.position_group for r in jobs.game_rosters(spark, root).collect()}
    expected = {}
    for r in shots.select("game_id", "home_id", "away_id", "home_on", "away_on", "event_team_id").collect():
        for team, on in ((r.home_id, r.home_on), (r.away_id, r.away_on)):
            for group, size in (("F", 3), ("D", 2)):
                unit = sorted(p for p in on if rosters.get((r.game_id, p)) == group)
                if len(unit) == size:
                    counts = expected.setdefault((team, "-".join(map(str, unit))), [0, 0])
                    counts[team != r.event_team_id] += 1
    found = {(r.team_id, r.unit): [r.cf, r.ca] for r in rows.collect()}
    assert {k: v for k, v in found.items() if sum(v)} == expected and len(expected) > 20
    assert rows.where("seconds = 0 AND cf + ca = 0").count() == 0
