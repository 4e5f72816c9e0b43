"""The log's rows are sorted once and get their many columns last.  All rows are made up for these tests."""

import os
import re

from pyspark.sql import functions as F

from rinkflow.operators import timeline as TL
from rinkflow.plans import jobs


def test_log_is_put_in_order_once_from_feeds_read_once(spark, data_dir, capsys):
    log = jobs.build_pbp(spark, os.path.join(data_dir, "sf0.001"))
    capsys.readouterr()
    log.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Sort \[game_id#\w+ ASC NULLS FIRST, (?:_order|event_idx)#", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[[^\]]*body#", plan)) == 1


def test_skater_counts_take_the_next_known_value_else_the_last(spark):
    counts = [None, 5, None, None, 4, None]
    log = spark.createDataFrame([(1, i, n, n) for i, n in enumerate(counts)], "game_id long, event_idx int, home_skaters int, away_skaters int")
    got = TL.fill_skater_counts(log).orderBy("event_idx").collect()
    assert [r.home_skaters for r in got] == [r.away_skaters for r in got] == [5, 5, 4, 4, 4, 4]


def test_slots_follow_the_roster_and_leave_out_the_goalie(spark):
    log = spark.createDataFrame([([1, 2, 3, 9, 8], None)], "home_on array<long>, away_on array<long>")
    ids = [F.array(*map(F.lit, players)).cast("array<long>") for players in ((3, 2, 1, 4), (2, 4))]
    r = TL.on_ice_slots(log, *ids).first()
    assert (r.home_slots, r.home_goalie, r.away_slots, r.away_goalie) == ([3, None, 1, 8, 9], 2, [], None)
