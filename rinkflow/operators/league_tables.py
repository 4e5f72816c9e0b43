"""Season tables worked out from the games themselves.

Each table is a grouped aggregate over current feeds; per-game values are
reduced before they meet other sources, so every join is between tables with
one row per game, or per game and player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.operators import plays as P
from rinkflow.sources import feeds as FD


def league_table(current: DataFrame) -> DataFrame:
    """Standings of every season from its finished regular-season games.

    A loss counts as an overtime loss if the score was level after the third
    period.  Places go by standings points, then wins, then team id.
    """
    plays = P.with_sequence(P.explode_plays(current.where("feed.gameType = 2")))
    scored = F.col("home_score_raw").isNotNull() & F.col("away_score_raw").isNotNull() & (F.col("period") <= 3)
    level = F.max_by(F.col("home_score_raw") == F.col("away_score_raw"), F.when(scored, F.col("event_idx")))
    regulation = plays.groupBy("game_id").agg((F.coalesce(level, F.lit(True)) & F.bool_or(F.col("period") == 3)).alias("level"))
    f = F.col("feed")
    finished = current.where((f["gameType"] == 2) & f["gameState"].isin("OFF", "FINAL")
                             & f["homeTeam"]["score"].isNotNull() & f["awayTeam"]["score"].isNotNull()).select("game_id", "season_end", "feed")
    games = FD.game_teams(finished).join(finished.select("game_id", "season_end"), "game_id").join(regulation, "game_id")
    won, lost = F.col("goals_for") > F.col("goals_against"), F.col("goals_for") < F.col("goals_against")
    teams = games.groupBy("season_end", "team_id").agg(
        F.count("*").cast("int").alias("games"), F.count_if(won).cast("int").alias("wins"),
        F.count_if(lost & ~F.col("level")).cast("int").alias("losses"), F.count_if(lost & F.col("level")).cast("int").alias("otl"),
        F.sum("goals_for").cast("int").alias("goals_for"), F.sum("goals_against").cast("int").alias("goals_against"))
    teams = teams.withColumn("st_points", (2 * F.col("wins") + F.col("otl")).cast("int"))
    order = Window.partitionBy("season_end").orderBy(F.desc("st_points"), F.desc("wins"), "team_id")
    return teams.select("season_end", "team_id", "games", "wins", "losses", "otl", "st_points", "goals_for", "goals_against",
                        F.row_number().over(order).alias("place"))


def reconcile_games(current: DataFrame, documents: DataFrame, schedule: DataFrame) -> DataFrame:
    """Final scores and play counts of each game in its feed, final document and latest listing, and whether they agree."""
    def count(plays) -> F.Column:
        return F.coalesce(F.when(plays.isNotNull(), F.size(plays)), F.lit(0)).cast("int")

    scores = P.final_scores(P.with_event_team(P.with_sequence(P.explode_plays(current))))
    feeds = current.select("game_id", count(F.col("feed.plays")).alias("feed_plays")).join(
        scores.select("game_id", F.col("home_final").alias("feed_home"), F.col("away_final").alias("feed_away")), "game_id", "left")
    sides = F.col("doc.linescore.teams")
    docs = documents.select("game_id", sides["home"]["goals"].cast("int").alias("doc_home"), sides["away"]["goals"].cast("int").alias("doc_away"),
                            count(F.col("doc.all_plays")).alias("doc_plays"))
    both = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    listed = schedule.groupBy("game_id").agg(F.max(F.when(both, F.struct("listed_at", "home_score", "away_score"))).alias("l")).select(
        "game_id", F.col("l.home_score").alias("listed_home"), F.col("l.away_score").alias("listed_away"))
    games = feeds.join(docs, "game_id", "full").join(listed, "game_id", "full")
    pairs = F.array_compact(F.array(*[
        F.when(F.col(f"{s}_home").isNotNull() & F.col(f"{s}_away").isNotNull(),
               F.struct(F.col(f"{s}_home").alias("home"), F.col(f"{s}_away").alias("away"))) for s in ("feed", "doc", "listed")]))
    return games.select("game_id", "feed_home", "feed_away", "doc_home", "doc_away", "listed_home", "listed_away",
                        F.when(F.size(pairs) > 1, F.size(F.array_distinct(pairs)) == 1).alias("scores_agree"),
                        "feed_plays", "doc_plays", (F.col("feed_plays") == F.col("doc_plays")).alias("plays_agree"))


def player_directory(current: DataFrame, teams: DataFrame) -> DataFrame:
    """Name, position, latest team and games of everyone who acted in a regular-season or playoff game."""
    plays = P.with_player_roles(P.with_event_team(P.with_sequence(P.explode_plays(current))))
    acted = plays.where(F.col("game_type").isin(2, 3) & F.col("period").between(1, 4) & F.col("event_player_1_id").isNotNull())
    per_game = acted.groupBy(F.col("event_player_1_id").cast("long").alias("player_id"), "game_id").agg(
        F.max_by("event_team_id", F.when(F.col("event_team_id").isNotNull(), F.col("event_idx"))).alias("team_id"))
    players = per_game.groupBy("player_id").agg(
        F.count("*").cast("int").alias("gp"), F.max("game_id").alias("game_id"),
        F.max_by("team_id", F.when(F.col("team_id").isNotNull(), F.col("game_id"))).alias("team_id"))
    names = FD.game_rosters(current).select("game_id", F.col("player_id").cast("long").alias("player_id"), "player_name", "position") \
        .dropDuplicates(["game_id", "player_id"])
    # One row per franchise, whatever the data's size.
    clubs = F.broadcast(teams.select("team_id", F.col("full_team_name").alias("team"), "team_abbr"))
    return players.join(names, ["game_id", "player_id"], "left").join(clubs, "team_id", "left").select(
        "player_id", "player_name", "position", "team", "team_abbr", "gp")


def roster_with_stats(rosters: DataFrame, current: DataFrame) -> DataFrame:
    """Season rosters with each player's regular-season counts for that team.

    A player without a game for the team keeps nulls.  Shots against, goals
    against and saves are given for goalies only.
    """
    current = current.where("feed.gameType = 2")
    dressed = FD.game_rosters(current).select("game_id", "team_id", F.col("player_id").cast("long").alias("player_id")).distinct()
    plays = P.explode_plays(current).where(F.col("period").between(1, 4) & F.col("type_desc_key").isin("goal", "shot-on-goal"))
    goal = F.col("type_desc_key") == "goal"

    def credit(player: str, **counts: F.Column) -> F.Column:
        return F.struct(F.col(player).cast("long").alias("player_id"),
                        *[F.coalesce(counts.get(c, F.lit(False)), F.lit(False)).cast("int").alias(c) for c in counted])

    counted = ["goals", "assists", "isog", "shots_against", "goals_against"]
    credits = plays.select("game_id", F.inline(F.array(
        credit("scoring_player_id", goals=goal, isog=goal), credit("shooting_player_id", isog=~goal),
        credit("assist1_player_id", assists=goal), credit("assist2_player_id", assists=goal),
        credit("goalie_in_net_id", shots_against=F.lit(True), goals_against=goal)))).where("player_id IS NOT NULL")
    per_game = credits.groupBy("game_id", "player_id").agg(*[F.sum(c).alias(c) for c in counted])
    season = FD.season_end_of(F.col("game_id")).alias("season")
    stats = dressed.join(per_game, ["game_id", "player_id"], "left").groupBy(season, "team_id", "player_id").agg(
        F.count("*").cast("int").alias("gp"), *[F.coalesce(F.sum(c), F.lit(0)).cast("int").alias(c) for c in counted])
    goalie = F.col("position_group") == "G"
    return rosters.join(stats, ["season", "team_id", "player_id"], "left").select(
        "season", "team_id", "player_id", "player_name", "jersey_number", "position", "position_group", "gp", "goals", "assists",
        (F.col("goals") + F.col("assists")).alias("points"), "isog", F.when(goalie, F.col("shots_against")).alias("shots_against"),
        F.when(goalie, F.col("goals_against")).alias("goals_against"),
        F.when(goalie, F.col("shots_against") - F.col("goals_against")).alias("saves"))
