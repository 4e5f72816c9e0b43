"""Jobs over games use more tasks as the games grow, so that a task's share stays the same."""

from rinkflow.sources import feeds as FD
from rinkflow.sources import shifts as SH
from rinkflow.sources.tables import deal_games, game_tasks


def test_tasks_grow_with_rows(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert game_tasks(spark.range(10), 100) == usual
    assert game_tasks(spark.range(5000), 100) == 51
    games = spark.range(5000).selectExpr("id % 500 AS game_id", "id")
    dealt = deal_games(games, 51)
    assert dealt.rdd.getNumPartitions() == 51
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, games.collect()))


def test_shifts_and_feeds_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(SH, "TASK_RECORDS", 10)
    monkeypatch.setattr(FD, "TASK_FEEDS", 10)
    charts = spark.range(400).selectExpr("id % 20 AS game_id", "id AS player_id", "1 AS team_id", "1 AS period", "'00:10' AS start_time",
                                         "'00:50' AS end_time", "'00:40' AS duration")
    intervals = SH.shift_intervals(charts)
    assert intervals.rdd.getNumPartitions() == 41 and intervals.count() == 400
    feeds = spark.range(400).selectExpr("id AS landing_id", "id AS game_id", "timestamp'2024-01-01' AS landed_at", "'{\"id\": 1}' AS body")
    current = FD.load_current_feeds(feeds)
    assert current.rdd.getNumPartitions() == 41 and current.count() == 400


def test_small_tasks_are_not_joined_beyond_their_share(spark, monkeypatch):
    """With many shuffle partitions Spark would join all of these records into a few tasks, however many there are."""
    monkeypatch.setattr(SH, "TASK_RECORDS", 100)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        charts = spark.range(20_000).selectExpr("id % 2000 AS game_id", "id AS player_id", "1 AS team_id", "1 AS period", "'00:10' AS start_time",
                                                "'00:50' AS end_time", "'00:40' AS duration")
        sizes = SH.shift_intervals(charts).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(sizes) == 20_000 and max(sizes) <= 300


def test_feeds_are_not_joined_into_larger_tasks(spark, monkeypatch):
    monkeypatch.setattr(FD, "TASK_FEEDS", 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        feeds = spark.range(2000).selectExpr("id AS landing_id", "id AS game_id", "timestamp'2024-01-01' AS landed_at", "'{\"id\": 1}' AS body")
        sizes = FD.load_current_feeds(feeds).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert sum(sizes) == 2000 and max(sizes) <= 60
