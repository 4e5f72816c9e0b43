"""Jobs that read the game log several times build it once."""

import os

from rinkflow.plans import jobs


def test_rate_leaders_read_a_stored_log(spark, data_dir):
    leaders = jobs.rate_leaders(spark, os.path.join(data_dir, "sf0.001"), min_toi=0.0)
    assert leaders.count() > 0
    files = leaders.inputFiles()
    assert files and not [f for f in files if "/log-" not in f]


def test_scores_and_goal_models_share_one_log(spark, data_dir, monkeypatch):
    built, given = [], []
    build = jobs._pbp
    monkeypatch.setattr(jobs, "_pbp", lambda *args: built.append(args) or build(*args))
    monkeypatch.setattr(jobs, "_models", lambda spark, root, path, log: given.append(log))
    monkeypatch.setattr("rinkflow.operators.model.score_xg", lambda log, bundle: log)
    log = jobs._scored_pbp(spark, os.path.join(data_dir, "sf0.001"))
    assert len(built) == 1 and given[0].inputFiles() == log.inputFiles() != []


def test_penalty_shots_are_counted_in_the_stored_log(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    log = jobs._stored_pbp(spark, root, jobs.SHOT_COLUMNS)
    assert jobs._penalty_constant(log) == jobs.penalty_shot_rate(spark, root).first().rate
