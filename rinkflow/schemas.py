"""Declared schemas for every JSON document the library reads.

Documents are parsed once, at the edge, with these schemas.  Fields whose
type drifts between seasons (``season`` is text before 2014-15 and a number
after) are declared as text and cast where they are used, so a drifted value
never marks a good document as corrupt.  ``_corrupt_record`` receives the raw
text of any body that is not complete JSON.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()
DEFAULT_TEXT = _s(("default", S))

FEED_TEAM = _s(("id", I), ("abbrev", S), ("score", I))

ROSTER_SPOT = _s(
    ("teamId", I), ("playerId", L), ("firstName", DEFAULT_TEXT), ("lastName", DEFAULT_TEXT),
    ("positionCode", S), ("sweaterNumber", I),
)

PLAY_DETAILS = _s(
    ("eventOwnerTeamId", I), ("xCoord", I), ("yCoord", I),
    ("scoringPlayerId", L), ("shootingPlayerId", L), ("hittingPlayerId", L),
    ("winningPlayerId", L), ("committedByPlayerId", L), ("playerId", L),
    ("assist1PlayerId", L), ("assist2PlayerId", L), ("blockingPlayerId", L),
    ("goalieInNetId", L), ("hitteePlayerId", L), ("losingPlayerId", L),
    ("drawnByPlayerId", L), ("servedByPlayerId", L),
    ("shotType", S), ("descKey", S), ("typeCode", S), ("duration", I),
    ("reason", S), ("secondaryReason", S), ("homeScore", I), ("awayScore", I),
)

PLAY = _s(
    ("eventId", L), ("typeCode", I), ("typeDescKey", S),
    ("periodDescriptor", _s(("number", I), ("periodType", S))),
    ("timeInPeriod", S), ("timeRemaining", S), ("situationCode", S),
    ("homeTeamDefendingSide", S), ("details", PLAY_DETAILS),
)

FEED = _s(
    ("id", L), ("season", S), ("gameType", I), ("gameDate", S), ("startTimeUTC", S),
    ("gameState", S), ("venue", DEFAULT_TEXT), ("homeTeam", FEED_TEAM), ("awayTeam", FEED_TEAM),
    ("rosterSpots", T.ArrayType(ROSTER_SPOT)), ("plays", T.ArrayType(PLAY)),
    (CORRUPT, S),
)

# Final game documents.  ``game_info`` is an object in most documents and a
# one-element array in others, so it is captured as raw text and decoded by
# ``GAME_INFO`` afterwards.
GAME_INFO = _s(
    ("game_id", L), ("season", S), ("game_date", S), ("home_abbr", S), ("away_abbr", S), ("venue", S),
)
PERIOD = _s(("number", I), ("periodType", S))
LINESCORE_SIDE = _s(("team", _s(("id", I), ("abbreviation", S))), ("goals", I), ("shotsOnGoal", I))

FINAL_GAME = _s(
    ("game_info", S),
    ("all_plays", T.ArrayType(_s(
        ("game_id", L), ("event_type", S), ("period", I), ("period_time", S),
        ("event_team_abbr", S), ("x", I), ("y", I), ("event_player_1_id", L)))),
    ("skater_stats", T.ArrayType(_s(
        ("playerId", L), ("name", S), ("teamAbbrev", S), ("position", S), ("goals", I),
        ("assists", I), ("shots", I), ("hits", I), ("toi", S)))),
    ("goalie_stats", T.ArrayType(_s(
        ("playerId", L), ("name", S), ("teamAbbrev", S), ("starter", B), ("toi", S)))),
    ("team_box_parsed", T.ArrayType(_s(("team_abbr", S), ("side", S), ("goals", I), ("shots", I)))),
    ("rosters", T.ArrayType(_s(
        ("playerId", L), ("firstName", S), ("lastName", S), ("teamId", I), ("positionCode", S)))),
    ("scoring", T.ArrayType(_s(
        ("periodDescriptor", PERIOD),
        ("goals", T.ArrayType(_s(
            ("playerId", L), ("teamAbbrev", S), ("timeInPeriod", S), ("strength", S),
            ("assists", T.ArrayType(L)), ("homeScore", I), ("awayScore", I))))))),
    ("penalties", T.ArrayType(_s(
        ("periodDescriptor", PERIOD),
        ("penalties", T.ArrayType(_s(
            ("committedByPlayerId", L), ("teamAbbrev", S), ("type", S), ("descKey", S),
            ("duration", I), ("timeInPeriod", S))))))),
    ("linescore", _s(
        ("teams", _s(("home", LINESCORE_SIDE), ("away", LINESCORE_SIDE))),
        ("shootout", _s(("hasShootout", B))))),
    ("decisions", _s(
        ("threeStars", T.ArrayType(_s(("star", I), ("playerId", L), ("name", S)))),
        ("winner", _s(("id", L), ("name", S))),
        ("loser", _s(("id", L), ("name", S))))),
    ("scratches", T.ArrayType(_s(("id", L), ("firstName", S), ("lastName", S)))),
    ("officials", T.ArrayType(_s(("name", S), ("role", S)))),
    ("shots_by_period", T.ArrayType(_s(("teamAbbrev", S), ("period", I), ("shots", I)))),
    ("shootout", T.ArrayType(_s(("sequence", I), ("playerId", L), ("teamAbbrev", S), ("result", S)))),
    (CORRUPT, S),
)

# The seven flat sections of a final document and the season table each feeds.
FLAT_SECTIONS = {
    "pbp": "all_plays",
    "skater_box": "skater_stats",
    "goalie_box": "goalie_stats",
    "team_box": "team_box_parsed",
    "game_rosters": "rosters",
}

# League documents, one schema per kind.
POSITION = _s(("code", S), ("name", S), ("type", S), ("abbreviation", S))

TEAM_ROSTER = _s(
    ("teamId", I),
    ("roster", T.ArrayType(_s(
        ("person", _s(("id", L), ("fullName", S), ("link", S))),
        ("jerseyNumber", S), ("position", POSITION)))),
    (CORRUPT, S),
)

DAY_SCHEDULE = _s(
    ("gameWeek", T.ArrayType(_s(
        ("date", S), ("numberOfGames", I),
        ("games", T.ArrayType(_s(
            ("id", L), ("season", S), ("gameType", I), ("startTimeUTC", S),
            ("homeTeam", _s(("abbrev", S), ("score", I))),
            ("awayTeam", _s(("abbrev", S), ("score", I))))))))),
    (CORRUPT, S),
)

PROSPECTS = _s(
    ("prospects", T.ArrayType(_s(
        ("id", L), ("fullName", S), ("link", S), ("nhlPlayerId", L),
        ("primaryPosition", POSITION),
        ("prospectCategory", _s(("id", I), ("shortName", S), ("name", S))),
        ("amateurTeam", _s(("name", S), ("link", S))),
        ("amateurLeague", _s(("name", S), ("link", S))),
        ("birthDate", S)))),
    (CORRUPT, S),
)

DRAFT = _s(
    ("drafts", T.ArrayType(_s(
        ("draftYear", I),
        ("rounds", T.ArrayType(_s(
            ("round", S), ("roundNumber", I),
            ("picks", T.ArrayType(_s(
                ("year", I), ("round", I), ("pickOverall", I), ("pickInRound", I),
                ("team", _s(("id", I), ("name", S), ("link", S))),
                ("prospect", _s(("id", L), ("fullName", S), ("link", S)))))))))))),
    (CORRUPT, S),
)

STANDINGS = _s(
    ("records", T.ArrayType(_s(
        ("standingsType", S),
        ("league", _s(("id", I), ("name", S))),
        ("division", _s(("id", I), ("name", S))),
        ("conference", _s(("id", I), ("name", S))),
        ("teamRecords", T.ArrayType(_s(
            ("team", _s(("id", I), ("name", S))),
            ("leagueRecord", _s(("wins", I), ("losses", I), ("ot", I), ("type", S))),
            ("points", I), ("gamesPlayed", I),
            ("streak", _s(("streakType", S), ("streakNumber", I), ("streakCode", S))),
            ("divisionRank", S), ("leagueRank", S))))))),
    (CORRUPT, S),
)
