"""Hand-computed cases for the log's sentences, change labels, scores and on-ice xG.

All rows are made up for these tests.
"""

from pyspark.sql import functions as F

from rinkflow.operators import plays as P
from rinkflow.operators import timeline as TL

EVENT = ("game_id long, event_idx int, event_type string, period int, event_team_abbr string, secondary_type string, "
         "type_code string, reason string, secondary_reason string, event_player_1_name string, "
         "event_player_2_name string, event_player_2_type string, event_player_3_name string, "
         "event_player_3_type string, event_goalie_name string, players_on array<string>, players_off array<string>")


def events(spark, *rows):
    names = [part.split()[0] for part in EVENT.split(", ")]
    return spark.createDataFrame([tuple({"game_id": 1, "event_idx": i, **row}.get(n) for n in names)
                                  for i, row in enumerate(rows)], EVENT)


def test_sentences_leave_out_missing_parts(spark):
    log = events(
        spark,
        dict(event_type="GOAL", event_team_abbr="AAA", event_player_1_name="Ann", event_player_2_name="Bo",
             event_player_2_type="Assist", event_player_3_name="Cy", event_player_3_type="Goalie"),
        dict(event_type="HIT", event_player_2_name="Bo"),
        dict(event_type="CHANGE", event_team_abbr="AAA", players_on=["Ann", "Bo"], players_off=[]),
        dict(event_type="OTHER"))
    got = [r.description for r in TL.describe_events(log).orderBy("event_idx").collect()]
    assert got == ["Goal for AAA by Ann set up by Bo", "Hit on Bo", "Change for AAA with Ann, Bo coming on", None]


def test_attempt_before_an_awarded_penalty_shot_is_marked(spark):
    log = events(spark, dict(event_type="SHOT", secondary_type="Wrist Shot"),
                 dict(event_type="PENALTY", type_code="PS", secondary_type="hooking"),
                 dict(event_type="SHOT", secondary_type="Wrist Shot"),
                 dict(event_type="PENALTY", type_code="MIN", secondary_type="hooking"))
    got = TL.flag_penalty_shots(TL.describe_events(log)).orderBy("event_idx").collect()
    assert [r.secondary_type for r in got] == ["Penalty Shot", "hooking", "Wrist Shot", "hooking"]


def test_change_labels_depend_on_neighbours(spark):
    kinds = ["CHANGE", "FACEOFF", "CHANGE", "SHOT", "GOAL", "CHANGE", "HIT"]
    log = events(spark, *[dict(event_type=k) for k in kinds])
    got = TL.classify_changes(log).where("event_type = 'CHANGE'").orderBy("event_idx").collect()
    assert [r.secondary_type for r in got] == ["Line change", "On the fly", "Line change"]


def test_shootout_winner_gets_one_goal(spark):
    rows = [(1, 0, 3, "goal", "home", 2, 1), (1, 1, 3, "goal", "away", 2, 2), (1, 2, 5, "goal", "away", 2, 3),
            (1, 3, 5, "goal", "away", 2, 4)]
    plays = spark.createDataFrame(rows, "game_id long, event_idx int, period int, type_desc_key string, "
                                        "event_team_type string, home_score_raw int, away_score_raw int") \
        .withColumn("game_type", F.lit(2))
    r = P.final_scores(plays).first()
    assert (r.home_final, r.away_final, r.n_plays) == (2, 3, 4)
