"""Reference statements (DuckDB SQL) for the jobs whose output is exactly
specified, written independently of the Spark plans.

Each constant computes the same table as the job of the same name from the
landed tables registered as views under their table names.  The test suite
runs both and compares them; the statements are never used by the jobs.
"""

from __future__ import annotations

# Current feed per game: parsable bodies with an id, latest landing wins.
CURRENT_FEEDS = """
cur AS (
  SELECT game_id, landing_id, landed_at, j FROM (
    SELECT game_id, landing_id, landed_at, CAST(body AS JSON) AS j FROM game_feeds
    WHERE json_valid(body) AND json_type(json_extract(body, '$.id')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
  ) QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, landing_id DESC) = 1
)"""

# Flat plays of the current feeds, one row per element of plays.
PLAYS = CURRENT_FEEDS + """,
raw_plays AS (
  SELECT c.game_id, CAST(json_extract(c.j, '$.gameType') AS INT) AS game_type,
         CAST(json_extract(c.j, '$.homeTeam.id') AS INT) AS home_id,
         CAST(json_extract(c.j, '$.awayTeam.id') AS INT) AS away_id,
         CAST(p.i - 1 AS INT) AS play_index, p.v AS play
  FROM cur c, unnest(CAST(json_extract(c.j, '$.plays') AS JSON[])) WITH ORDINALITY AS p(v, i)
),
plays AS (
  SELECT game_id, game_type, home_id, away_id, play_index,
    CAST(json_extract(play, '$.eventId') AS BIGINT) AS event_id,
    json_extract_string(play, '$.typeDescKey') AS k,
    CAST(json_extract(play, '$.periodDescriptor.number') AS INT) AS period,
    json_extract_string(play, '$.timeInPeriod') AS time_in_period,
    json_extract_string(play, '$.situationCode') AS situation_code,
    json_extract_string(play, '$.homeTeamDefendingSide') AS side,
    CAST(json_extract(play, '$.details.eventOwnerTeamId') AS INT) AS owner,
    CAST(json_extract(play, '$.details.xCoord') AS INT) AS x,
    CAST(json_extract(play, '$.details.yCoord') AS INT) AS y,
    json_extract_string(play, '$.details.typeCode') AS type_code,
    json_extract_string(play, '$.details.shotType') AS shot_type,
    json_extract_string(play, '$.details.descKey') AS desc_key,
    CAST(json_extract(play, '$.details.duration') AS INT) AS duration,
    CAST(json_extract(play, '$.details.homeScore') AS INT) AS home_score,
    CAST(json_extract(play, '$.details.awayScore') AS INT) AS away_score,
    CAST(json_extract(play, '$.details.scoringPlayerId') AS BIGINT) AS scorer,
    CAST(json_extract(play, '$.details.shootingPlayerId') AS BIGINT) AS shooter,
    CAST(json_extract(play, '$.details.hittingPlayerId') AS BIGINT) AS hitter,
    CAST(json_extract(play, '$.details.winningPlayerId') AS BIGINT) AS winner,
    CAST(json_extract(play, '$.details.committedByPlayerId') AS BIGINT) AS committed,
    CAST(json_extract(play, '$.details.playerId') AS BIGINT) AS player,
    CAST(json_extract(play, '$.details.assist1PlayerId') AS BIGINT) AS a1,
    CAST(json_extract(play, '$.details.assist2PlayerId') AS BIGINT) AS a2,
    CAST(json_extract(play, '$.details.blockingPlayerId') AS BIGINT) AS blocker,
    CAST(json_extract(play, '$.details.goalieInNetId') AS BIGINT) AS goalie,
    CAST(json_extract(play, '$.details.hitteePlayerId') AS BIGINT) AS hittee,
    CAST(json_extract(play, '$.details.losingPlayerId') AS BIGINT) AS loser,
    CAST(json_extract(play, '$.details.drawnByPlayerId') AS BIGINT) AS drawn,
    CAST(json_extract(play, '$.details.servedByPlayerId') AS BIGINT) AS served
  FROM raw_plays
),
teamed AS (
  SELECT *,
    CASE WHEN k = 'blocked-shot' THEN CASE WHEN owner = home_id THEN away_id WHEN owner = away_id THEN home_id END
         ELSE owner END AS team,
    CASE WHEN side = 'right' AND owner IS NOT NULL THEN -x ELSE x END AS xf,
    CASE WHEN side = 'right' AND owner IS NOT NULL THEN -y ELSE y END AS yf,
    CASE WHEN regexp_full_match(situation_code, '[0-9]{4}') THEN CAST(substr(situation_code, 1, 1) AS INT) END AS ag,
    CASE WHEN regexp_full_match(situation_code, '[0-9]{4}') THEN CAST(substr(situation_code, 2, 1) AS INT) END AS ask,
    CASE WHEN regexp_full_match(situation_code, '[0-9]{4}') THEN CAST(substr(situation_code, 3, 1) AS INT) END AS hsk,
    CASE WHEN regexp_full_match(situation_code, '[0-9]{4}') THEN CAST(substr(situation_code, 4, 1) AS INT) END AS hg,
    CAST(split_part(time_in_period, ':', 1) AS INT) * 60 + CAST(split_part(time_in_period, ':', 2) AS INT) AS ps
  FROM plays
),
sided AS (
  SELECT *, CASE WHEN team = home_id THEN 'home' WHEN team = away_id THEN 'away' END AS team_side FROM teamed
)"""

FLATTEN_PLAYS_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, event_id, k AS type_desc_key, type_code, period, time_in_period, situation_code,
       side AS home_defending_side, owner AS event_owner_team_id, x, y FROM plays"""

GAME_INFO_SQL = f"""WITH {CURRENT_FEEDS}
SELECT game_id, CAST(json_extract_string(j, '$.season') AS INT) AS season,
  CASE CAST(json_extract(j, '$.gameType') AS INT) WHEN 1 THEN 'PRE' WHEN 2 THEN 'REG' WHEN 3 THEN 'POST'
       WHEN 4 THEN 'ALLSTAR' END AS season_type,
  TRY_CAST(json_extract_string(j, '$.gameDate') AS DATE) AS game_date,
  CAST(strptime(json_extract_string(j, '$.startTimeUTC'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS game_start,
  json_extract_string(j, '$.gameState') AS game_state, json_extract_string(j, '$.venue.default') AS venue,
  CAST(json_extract(j, '$.homeTeam.id') AS INT) AS home_id, json_extract_string(j, '$.homeTeam.abbrev') AS home_abbr,
  CAST(json_extract(j, '$.awayTeam.id') AS INT) AS away_id, json_extract_string(j, '$.awayTeam.abbrev') AS away_abbr
FROM cur"""

GAME_ROSTERS_SQL = f"""WITH {CURRENT_FEEDS}, spots AS (
  SELECT c.game_id, s.v AS s FROM cur c, unnest(CAST(json_extract(c.j, '$.rosterSpots') AS JSON[])) AS s(v)
), p AS (
  SELECT game_id, CAST(json_extract(s, '$.teamId') AS INT) AS team_id,
    CAST(json_extract(s, '$.playerId') AS BIGINT) AS player_id,
    json_extract_string(s, '$.firstName.default') || ' ' || json_extract_string(s, '$.lastName.default') AS player_name,
    CASE json_extract_string(s, '$.positionCode') WHEN 'L' THEN 'LW' WHEN 'R' THEN 'RW'
         ELSE json_extract_string(s, '$.positionCode') END AS position
  FROM spots
)
SELECT *, CASE WHEN position IN ('C', 'LW', 'RW') THEN 'F' WHEN position IN ('D', 'LD', 'RD') THEN 'D'
               WHEN position = 'G' THEN 'G' END AS position_group FROM p"""

CLASSIFY_EVENTS_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index,
  CASE upper(replace(k, '-', '_')) WHEN 'SHOT_ON_GOAL' THEN 'SHOT' WHEN 'STOPPAGE' THEN 'STOP'
       ELSE upper(replace(k, '-', '_')) END AS event_type,
  coalesce(shot_type, desc_key) AS secondary_type
FROM plays"""

ATTRIBUTE_TEAM_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, team AS event_team_id, team_side AS event_team_type FROM sided"""

ASSIGN_PLAYER_ROLES_SQL = f"""WITH {PLAYS}, slots AS (
  SELECT game_id, play_index, k,
    coalesce(scorer, shooter, hitter, winner, committed, player) AS p1,
    coalesce(a1, blocker, goalie, hittee, loser, drawn) AS p2,
    CASE WHEN a1 IS NOT NULL AND a2 IS NULL THEN goalie
         WHEN k = 'penalty' AND committed IS NULL THEN served ELSE a2 END AS p3,
    CASE WHEN a2 IS NOT NULL THEN goalie END AS p4, a1, a2, committed
  FROM plays
), typed AS (
  SELECT game_id, play_index, p1, p2, p3, p4,
    CASE WHEN p1 IS NULL THEN NULL WHEN k = 'goal' THEN 'Scorer'
         WHEN k IN ('shot-on-goal', 'missed-shot', 'blocked-shot') THEN 'Shooter' WHEN k = 'faceoff' THEN 'Winner'
         WHEN k = 'hit' THEN 'Hitter' WHEN k = 'penalty' THEN 'PenaltyOn' END AS t1,
    CASE WHEN p2 IS NULL THEN NULL WHEN k = 'goal' AND a1 IS NOT NULL THEN 'Assist'
         WHEN k IN ('shot-on-goal', 'missed-shot') THEN 'Goalie' WHEN k = 'blocked-shot' THEN 'Blocker'
         WHEN k = 'faceoff' THEN 'Loser' WHEN k = 'hit' THEN 'Hittee' WHEN k = 'penalty' THEN 'DrewBy' END AS t2,
    CASE WHEN p3 IS NULL THEN NULL WHEN k = 'goal' AND a2 IS NOT NULL THEN 'Assist'
         WHEN k = 'goal' AND a1 IS NOT NULL THEN 'Goalie'
         WHEN k = 'penalty' AND committed IS NULL THEN 'ServedBy' END AS t3,
    CASE WHEN p4 IS NOT NULL THEN 'Goalie' END AS t4
  FROM slots
)
SELECT game_id, play_index, p1 AS event_player_1_id, t1 AS event_player_1_type, p2 AS event_player_2_id,
  t2 AS event_player_2_type, p3 AS event_player_3_id, t3 AS event_player_3_type, p4 AS event_player_4_id,
  t4 AS event_player_4_type,
  CASE WHEN t2 = 'Goalie' THEN p2 WHEN t3 = 'Goalie' THEN p3 WHEN t4 = 'Goalie' THEN p4 END AS event_goalie_id
FROM typed"""

ORIENT_COORDINATES_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, x, y, xf AS x_fixed, yf AS y_fixed FROM teamed"""

PENALTY_DETAILS_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index,
  CASE WHEN k = 'penalty' THEN CASE type_code WHEN 'MIN' THEN 'Minor' WHEN 'MAJ' THEN 'Major'
                                              WHEN 'BEN' THEN 'Bench Minor' END END AS penalty_severity,
  CASE WHEN k = 'penalty' THEN duration END AS penalty_minutes,
  CASE WHEN k = 'penalty' THEN desc_key END AS penalty_name
FROM plays"""

DECODE_SITUATION_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, situation_code,
  CASE ag WHEN 1 THEN true WHEN 0 THEN false END AS away_goalie_in, ask AS away_skaters, hsk AS home_skaters,
  CASE hg WHEN 1 THEN true WHEN 0 THEN false END AS home_goalie_in
FROM teamed"""

NET_FLAGS_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index,
  coalesce(CASE team_side WHEN 'home' THEN hg = 0 WHEN 'away' THEN ag = 0 END, false) AS extra_attacker,
  coalesce(k IN ('goal', 'shot-on-goal', 'missed-shot', 'blocked-shot')
           AND CASE team_side WHEN 'home' THEN ag = 0 WHEN 'away' THEN hg = 0 END, false) AS empty_net
FROM sided"""

STRENGTH_STATE_SQL = f"""WITH {PLAYS}, o AS (
  SELECT *, CASE WHEN team_side = 'away' THEN ask ELSE hsk END AS own,
            CASE WHEN team_side = 'away' THEN hsk ELSE ask END AS opp FROM sided
)
SELECT game_id, play_index, CAST(own AS VARCHAR) || 'v' || CAST(opp AS VARCHAR) AS strength_state,
  CASE WHEN own IS NULL OR opp IS NULL THEN NULL WHEN own = opp THEN 'EV' WHEN team_side IS NULL THEN NULL
       WHEN own > opp THEN 'PP' ELSE 'SH' END AS strength_code,
  CASE WHEN own IS NULL OR opp IS NULL THEN NULL WHEN own = opp THEN 'Even' WHEN team_side IS NULL THEN NULL
       WHEN own > opp THEN 'Power Play' ELSE 'Shorthanded' END AS strength
FROM o"""

PERIOD_LABELS_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, period,
  CASE WHEN period BETWEEN 1 AND 3 THEN 'REGULAR'
       WHEN game_type IN (1, 2) AND period = 4 THEN 'OVERTIME'
       WHEN game_type IN (1, 2) AND period = 5 THEN 'SHOOTOUT'
       WHEN game_type = 3 AND period >= 4 THEN 'OVERTIME' END AS period_type,
  CASE period WHEN 1 THEN '1st' WHEN 2 THEN '2nd' WHEN 3 THEN '3rd' ELSE CAST(period AS VARCHAR) || 'th' END
    AS period_ordinal
FROM plays"""

GAME_CLOCK_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, ps AS period_seconds, ps + 1200 * (period - 1) AS game_seconds,
  CASE WHEN period <= 3 THEN (3 - period) * 1200 + (1200 - ps) ELSE -ps END AS game_seconds_remaining
FROM teamed"""

SHOT_GEOMETRY_SQL = f"""WITH {PLAYS}, d AS (
  SELECT *, CASE team_side WHEN 'home' THEN 89 - xf WHEN 'away' THEN 89 + xf END AS dx FROM sided
  WHERE k IN ('goal', 'shot-on-goal', 'missed-shot') AND period BETWEEN 1 AND 4 AND x IS NOT NULL AND y IS NOT NULL
)
SELECT game_id, play_index, xf AS x_fixed, yf AS y_fixed, round(sqrt(dx * dx + yf * yf), 1) AS shot_distance,
  CASE WHEN dx IS NULL THEN NULL WHEN dx = 0 AND yf = 0 THEN NULL WHEN dx = 0 THEN 90.0
       WHEN dx < 0 THEN 180 - round(abs(degrees(atan(yf / dx))), 1)
       ELSE round(abs(degrees(atan(yf / dx))), 1) END AS shot_angle
FROM d"""

EVENT_ZONE_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index,
  CASE WHEN team_side IS NULL OR xf IS NULL THEN NULL WHEN xf BETWEEN -25 AND 25 THEN 'NZ'
       WHEN (team_side = 'home' AND xf > 25) OR (team_side = 'away' AND xf < -25) THEN 'OZ'
       WHEN (team_side = 'home' AND xf < -25) OR (team_side = 'away' AND xf > 25) THEN 'DZ' END AS event_zone
FROM sided"""

NORMALIZE_SHOT_TYPES_SQL = f"""WITH {PLAYS}
SELECT game_id, play_index, shot_type AS raw_shot_type,
  CASE lower(trim(shot_type))
    WHEN 'wrist' THEN 'Wrist Shot' WHEN 'wrist shot' THEN 'Wrist Shot'
    WHEN 'snap' THEN 'Snap Shot' WHEN 'snap shot' THEN 'Snap Shot'
    WHEN 'slap' THEN 'Slap Shot' WHEN 'slap shot' THEN 'Slap Shot'
    WHEN 'backhand' THEN 'Backhand'
    WHEN 'tip-in' THEN 'Tip-In' WHEN 'tip in' THEN 'Tip-In' WHEN 'tip' THEN 'Tip-In'
    WHEN 'deflected' THEN 'Deflected' WHEN 'deflection' THEN 'Deflected'
    WHEN 'wrap-around' THEN 'Wrap-around' WHEN 'wraparound' THEN 'Wrap-around'
    WHEN 'bat' THEN 'Batted' WHEN 'batted' THEN 'Batted'
    WHEN 'poke' THEN 'Poke'
    WHEN 'between-legs' THEN 'Between Legs' WHEN 'between legs' THEN 'Between Legs'
    WHEN 'cradle' THEN 'Cradle'
    WHEN 'penalty-shot' THEN 'Penalty Shot' WHEN 'penalty shot' THEN 'Penalty Shot'
    ELSE shot_type END AS shot_type
FROM plays WHERE shot_type IS NOT NULL"""

# Log order: period, second, priority within the second, feed position.
SEQUENCED = PLAYS + """,
seq AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY game_id ORDER BY period, ps,
    CASE WHEN period = 5 AND game_type = 2 THEN 0
         WHEN k IN ('takeaway', 'giveaway', 'missed-shot', 'hit', 'shot-on-goal', 'blocked-shot') THEN 1
         WHEN k = 'goal' THEN 2 WHEN k = 'stoppage' THEN 3 WHEN k = 'penalty' THEN 4 WHEN k = 'period-end' THEN 6
         WHEN k = 'game-end' THEN 7 WHEN k = 'faceoff' THEN 8 ELSE 0 END, play_index) - 1 AS INT) AS event_idx
  FROM sided
)"""

SEQUENCE_EVENTS_SQL = f"""WITH {SEQUENCED}
SELECT game_id, play_index, event_idx, game_id * 10000 + event_idx AS event_id FROM seq"""

RUNNING_SCORE_SQL = f"""WITH {SEQUENCED}, m AS (
  SELECT *, CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL
                  AND NOT (period = 5 AND game_type IN (1, 2)) THEN event_idx END AS mark FROM seq
), l AS (
  SELECT *, max(mark) OVER (PARTITION BY game_id ORDER BY event_idx ROWS UNBOUNDED PRECEDING) AS last_mark FROM m
)
SELECT a.game_id, a.play_index, CAST(coalesce(b.home_score, 0) AS INT) AS home_score,
       CAST(coalesce(b.away_score, 0) AS INT) AS away_score
FROM l a LEFT JOIN seq b ON a.game_id = b.game_id AND a.last_mark = b.event_idx"""

FINAL_SCORE_SQL = f"""WITH {SEQUENCED}, g AS (
  SELECT game_id,
    arg_max(home_score, event_idx) FILTER (WHERE period BETWEEN 1 AND 4 AND home_score IS NOT NULL) AS h,
    arg_max(away_score, event_idx) FILTER (WHERE period BETWEEN 1 AND 4 AND away_score IS NOT NULL) AS a,
    count(*) FILTER (WHERE period = 5 AND game_type = 2 AND k = 'goal' AND team_side = 'home') AS sh,
    count(*) FILTER (WHERE period = 5 AND game_type = 2 AND k = 'goal' AND team_side = 'away') AS sa,
    count(*) AS n
  FROM seq GROUP BY game_id
)
SELECT game_id, CAST(coalesce(h, 0) + CASE WHEN sh > sa THEN 1 ELSE 0 END AS INT) AS home_final,
  CAST(coalesce(a, 0) + CASE WHEN sa > sh THEN 1 ELSE 0 END AS INT) AS away_final, CAST(n AS INT) AS n_plays FROM g"""

PREVIOUS_EVENT_SQL = f"""WITH {SEQUENCED}, t AS (
  SELECT *, CASE upper(replace(k, '-', '_')) WHEN 'SHOT_ON_GOAL' THEN 'SHOT' WHEN 'STOPPAGE' THEN 'STOP'
            ELSE upper(replace(k, '-', '_')) END AS et FROM seq
), l AS (
  SELECT *, lag(et) OVER w AS last_event_type, lag(team) OVER w AS last_event_team_id, lag(x) OVER w AS last_x,
    lag(y) OVER w AS last_y, lag(ps) OVER w AS last_ps
  FROM t WINDOW w AS (PARTITION BY game_id, period ORDER BY event_idx)
)
SELECT game_id, play_index, last_event_type, last_event_team_id, last_x, last_y,
  CAST(ps - last_ps AS INT) AS time_since_last,
  round(sqrt((x - last_x) * (x - last_x) + (y - last_y) * (y - last_y)), 1) AS distance_from_last
FROM l"""

INDIVIDUAL_STATS_SQL = f"""WITH {PLAYS}, p AS (
  SELECT * FROM plays WHERE game_type IN (2, 3) AND period BETWEEN 1 AND 4
), credits AS (
  SELECT game_id, pid, 'appear' AS c FROM p, unnest([scorer, shooter, hitter, winner, committed, player]) AS u(pid)
  UNION ALL SELECT game_id, scorer, 'goal' FROM p WHERE k = 'goal'
  UNION ALL SELECT game_id, shooter, CASE k WHEN 'shot-on-goal' THEN 'sog' WHEN 'missed-shot' THEN 'miss'
                                      ELSE 'block' END FROM p WHERE k IN ('shot-on-goal', 'missed-shot', 'blocked-shot')
  UNION ALL SELECT game_id, a1, 'a1' FROM p WHERE k = 'goal'
  UNION ALL SELECT game_id, a2, 'a2' FROM p WHERE k = 'goal'
), agg AS (
  SELECT pid AS player_id,
    CAST(count(DISTINCT game_id) FILTER (WHERE c = 'appear') AS INT) AS gp,
    CAST(count(*) FILTER (WHERE c = 'goal') AS INT) AS goals,
    CAST(count(*) FILTER (WHERE c = 'a1') AS INT) AS assists_primary,
    CAST(count(*) FILTER (WHERE c = 'a2') AS INT) AS assists_secondary,
    CAST(count(*) FILTER (WHERE c IN ('goal', 'sog', 'miss', 'block')) AS INT) AS icf,
    CAST(count(*) FILTER (WHERE c IN ('goal', 'sog', 'miss')) AS INT) AS iff,
    CAST(count(*) FILTER (WHERE c IN ('goal', 'sog')) AS INT) AS isog
  FROM credits WHERE pid IS NOT NULL GROUP BY pid
)
SELECT player_id, gp, goals, assists_primary + assists_secondary AS assists, assists_primary, assists_secondary,
  goals + assists_primary + assists_secondary AS points, goals + assists_primary AS points_primary, icf, iff, isog,
  CASE WHEN isog > 0 THEN goals / isog END AS sh_perc
FROM agg"""

STRENGTH_SIDED = PLAYS + """,
st AS (
  SELECT *, CAST(CASE WHEN team_side = 'away' THEN ask ELSE hsk END AS VARCHAR) || 'v'
            || CAST(CASE WHEN team_side = 'away' THEN hsk ELSE ask END AS VARCHAR) AS state
  FROM sided WHERE period BETWEEN 1 AND 4
)"""

STRENGTH_DISTRIBUTION_SQL = f"""WITH {STRENGTH_SIDED}, c AS (
  SELECT state AS strength_state, count(*) AS attempts FROM st
  WHERE k IN ('goal', 'shot-on-goal', 'missed-shot') AND state IS NOT NULL GROUP BY state
)
SELECT strength_state, attempts, round(100.0 * attempts / sum(attempts) OVER (), 2) AS percent FROM c
ORDER BY attempts DESC, strength_state LIMIT 15"""

SHOOTING_BY_STRENGTH_SQL = f"""WITH {STRENGTH_SIDED}, groups(state, grp) AS (VALUES
  ('5v5', 'Even Strength'), ('4v4', 'Even Strength'), ('3v3', 'Even Strength'), ('3v4', 'Shorthanded'),
  ('3v5', 'Shorthanded'), ('4v5', 'Shorthanded'), ('5v4', 'Power Play'), ('5v3', 'Power Play'),
  ('4v3', 'Power Play'), ('6v4', 'Power Play'), ('6v5', 'Extra Attacker'))
SELECT g.state AS strength_state, g.grp AS strength_group, count(*) AS shots_on_goal,
  count(*) FILTER (WHERE k = 'goal') AS goals,
  round(100.0 * count(*) FILTER (WHERE k = 'goal') / count(*), 2) AS shooting_percent
FROM st JOIN groups g ON st.state = g.state WHERE k IN ('goal', 'shot-on-goal') GROUP BY ALL"""

STRENGTH_AUDIT_SQL = f"""WITH {STRENGTH_SIDED}, g AS (
  SELECT state IN ('5v5', '5v4', '5v3', '6v5', '6v4', '4v4', '4v3', '3v3', '4v5', '3v5', '5v6', '4v6', '3v4',
                   '6v3', '3v6') AS valid FROM st WHERE k = 'goal' AND state IS NOT NULL
)
SELECT count(*) FILTER (WHERE valid) AS valid_goals, count(*) FILTER (WHERE NOT valid) AS invalid_goals,
  round(100.0 * count(*) FILTER (WHERE NOT valid) / nullif(count(*), 0), 3) AS percent_invalid FROM g"""

PENALTY_SHOT_RATE_SQL = f"""WITH {PLAYS}, a AS (
  SELECT k FROM plays WHERE period = 5 AND game_type = 2 AND k IN ('goal', 'shot-on-goal', 'missed-shot')
)
SELECT count(*) AS attempts, count(*) FILTER (WHERE k = 'goal') AS goals,
  coalesce(count(*) FILTER (WHERE k = 'goal') / nullif(count(*), 0), 0.326) AS rate FROM a"""

GAME_TEAMS_SQL = f"""WITH {CURRENT_FEEDS}
SELECT game_id, 'home' AS side, CAST(json_extract_string(j, '$.season') AS INT) AS season,
  CAST(json_extract(j, '$.homeTeam.id') AS INT) AS team_id, json_extract_string(j, '$.homeTeam.abbrev') AS team_abbr,
  json_extract_string(j, '$.awayTeam.abbrev') AS opponent_abbr, CAST(json_extract(j, '$.homeTeam.score') AS INT) AS goals_for,
  CAST(json_extract(j, '$.awayTeam.score') AS INT) AS goals_against FROM cur
UNION ALL
SELECT game_id, 'away', CAST(json_extract_string(j, '$.season') AS INT), CAST(json_extract(j, '$.awayTeam.id') AS INT),
  json_extract_string(j, '$.awayTeam.abbrev'), json_extract_string(j, '$.homeTeam.abbrev'),
  CAST(json_extract(j, '$.awayTeam.score') AS INT), CAST(json_extract(j, '$.homeTeam.score') AS INT) FROM cur"""

QUARANTINE_GAMES_SQL = """
SELECT landing_id, game_id, landed_at, CAST(length(body) AS INT) AS body_chars FROM game_feeds
WHERE NOT json_valid(body) OR json_type(json_extract(body, '$.id')) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
   OR json_extract(body, '$.id') IS NULL"""

# Current final document per game.
CURRENT_DOCUMENTS = """
docs AS (
  SELECT game_id, landing_id, season_end, CAST(body AS JSON) AS j FROM final_games WHERE json_valid(body)
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, landing_id DESC) = 1
)"""

LINESCORE_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT game_id, season_end,
  CAST(json_extract(j, '$.linescore.teams.home.team.id') AS INT) AS home_id,
  json_extract_string(j, '$.linescore.teams.home.team.abbreviation') AS home_abbr,
  CAST(json_extract(j, '$.linescore.teams.home.goals') AS INT) AS home_goals,
  CAST(json_extract(j, '$.linescore.teams.home.shotsOnGoal') AS INT) AS home_shots,
  CAST(json_extract(j, '$.linescore.teams.away.team.id') AS INT) AS away_id,
  json_extract_string(j, '$.linescore.teams.away.team.abbreviation') AS away_abbr,
  CAST(json_extract(j, '$.linescore.teams.away.goals') AS INT) AS away_goals,
  CAST(json_extract(j, '$.linescore.teams.away.shotsOnGoal') AS INT) AS away_shots,
  coalesce(CAST(json_extract(j, '$.linescore.shootout.hasShootout') AS BOOLEAN), false) AS has_shootout
FROM docs"""

SCORING_SUMMARY_SQL = f"""WITH {CURRENT_DOCUMENTS}, b AS (
  SELECT d.game_id, d.season_end, blk.i AS bi, blk.v AS block
  FROM docs d, unnest(CAST(json_extract(d.j, '$.scoring') AS JSON[])) WITH ORDINALITY AS blk(v, i)
), g AS (
  SELECT b.*, gl.i AS gi, gl.v AS goal
  FROM b, unnest(CAST(json_extract(b.block, '$.goals') AS JSON[])) WITH ORDINALITY AS gl(v, i)
)
SELECT game_id, season_end, CAST(row_number() OVER (PARTITION BY game_id ORDER BY bi, gi) AS INT) AS goal_seq,
  CAST(json_extract(block, '$.periodDescriptor.number') AS INT) AS period_number,
  json_extract_string(block, '$.periodDescriptor.periodType') AS period_type,
  CAST(json_extract(goal, '$.playerId') AS BIGINT) AS player_id, json_extract_string(goal, '$.teamAbbrev') AS team_abbr,
  json_extract_string(goal, '$.timeInPeriod') AS time_in_period, json_extract_string(goal, '$.strength') AS strength,
  CAST(coalesce(json_array_length(json_extract(goal, '$.assists')), 0) AS INT) AS assists,
  CAST(json_extract(goal, '$.homeScore') AS INT) AS home_score, CAST(json_extract(goal, '$.awayScore') AS INT) AS away_score
FROM g"""

OFFICIALS_SQL = f"""WITH {CURRENT_DOCUMENTS}, d AS (
  SELECT *, CASE WHEN json_type(json_extract(j, '$.game_info')) = 'ARRAY' THEN json_extract(j, '$.game_info[0]')
                 ELSE json_extract(j, '$.game_info') END AS gi FROM docs
)
SELECT d.game_id, d.season_end, TRY_CAST(json_extract_string(gi, '$.game_date') AS DATE) AS game_date,
  CAST(o.i AS INT) AS official_seq, json_extract_string(o.v, '$.name') AS name, json_extract_string(o.v, '$.role') AS role
FROM d, unnest(CAST(json_extract(d.j, '$.officials') AS JSON[])) WITH ORDINALITY AS o(v, i)"""

SEASON_LABELS_SQL = """
WITH g AS (SELECT game_id, min(TRY_CAST(game_date AS DATE)) AS d FROM schedule_rows GROUP BY game_id),
e AS (SELECT game_id, CAST(year(d + INTERVAL 184 DAY) AS INT) AS end_year FROM g)
SELECT game_id, end_year, (end_year - 1) * 10000 + end_year AS code,
  CAST(end_year - 1 AS VARCHAR) || '-' || CAST(end_year AS VARCHAR) AS long,
  CAST(end_year - 1 AS VARCHAR) || '-' || lpad(CAST(end_year % 100 AS VARCHAR), 2, '0') AS short,
  CAST(end_year - 1 AS VARCHAR) || '_' || lpad(CAST(end_year % 100 AS VARCHAR), 2, '0') AS snake
FROM e"""

SHIFT_INTERVALS_SQL = """
WITH n AS (SELECT game_id FROM shift_charts GROUP BY game_id HAVING count(*) >= 10),
s AS (
  SELECT DISTINCT game_id, player_id, team_id, period,
    CAST(split_part(start_time, ':', 1) AS INT) * 60 + CAST(split_part(start_time, ':', 2) AS INT) AS start_s,
    CAST(split_part(end_time, ':', 1) AS INT) * 60 + CAST(split_part(end_time, ':', 2) AS INT) AS end_s,
    CAST(split_part(duration, ':', 1) AS INT) * 60 + CAST(split_part(duration, ':', 2) AS INT) AS duration_s
  FROM shift_charts WHERE game_id IN (SELECT game_id FROM n) AND duration IS NOT NULL
)
SELECT * FROM s WHERE duration_s <> 0"""

SHIFT_CHANGES_SQL = f"""WITH iv AS ({SHIFT_INTERVALS_SQL}), e AS (
  SELECT game_id, team_id, period, start_s AS t, player_id, true AS is_on FROM iv
  UNION ALL SELECT game_id, team_id, period, end_s, player_id, false FROM iv
), g AS (
  SELECT game_id, team_id, period, t,
    list_sort(list_distinct(list(player_id) FILTER (WHERE is_on))) AS ids_on,
    list_sort(list_distinct(list(player_id) FILTER (WHERE NOT is_on))) AS ids_off
  FROM e GROUP BY ALL
)
SELECT game_id, team_id, period, CAST(t AS INT) AS period_seconds, CAST(t + 1200 * (period - 1) AS INT) AS game_seconds,
  CAST(3600 - (t + 1200 * (period - 1)) AS INT) AS game_seconds_remaining,
  CAST(nullif(len(coalesce(ids_on, [])), 0) AS INT) AS num_on, coalesce(ids_on, []) AS ids_on,
  CAST(nullif(len(coalesce(ids_off, [])), 0) AS INT) AS num_off, coalesce(ids_off, []) AS ids_off
FROM g"""

STANDINGS_SQL = """
WITH d AS (SELECT doc_id, season, fetched_at, CAST(body AS JSON) AS j FROM league_docs
           WHERE kind = 'standings' AND json_valid(body)),
r AS (SELECT d.*, rec.v AS rec FROM d, unnest(CAST(json_extract(d.j, '$.records') AS JSON[])) AS rec(v)),
t AS (SELECT r.*, tr.v AS tr FROM r, unnest(CAST(json_extract(r.rec, '$.teamRecords') AS JSON[])) AS tr(v))
SELECT season, CAST(json_extract(tr, '$.team.id') AS INT) AS team_id, json_extract_string(tr, '$.team.name') AS team_name,
  json_extract_string(rec, '$.division.name') AS division_name, json_extract_string(rec, '$.conference.name') AS conference_name,
  CAST(json_extract(tr, '$.leagueRecord.wins') AS INT) AS wins, CAST(json_extract(tr, '$.leagueRecord.losses') AS INT) AS losses,
  CAST(json_extract(tr, '$.leagueRecord.ot') AS INT) AS ot, CAST(json_extract(tr, '$.points') AS INT) AS points,
  CAST(json_extract(tr, '$.gamesPlayed') AS INT) AS games_played, json_extract_string(tr, '$.streak.streakCode') AS streak_code
FROM t QUALIFY row_number() OVER (PARTITION BY season, CAST(json_extract(tr, '$.team.id') AS INT)
                                  ORDER BY fetched_at DESC, doc_id DESC) = 1"""

DRAFT_PICKS_SQL = """
WITH d AS (SELECT doc_id, fetched_at, CAST(body AS JSON) AS j FROM league_docs WHERE kind = 'draft' AND json_valid(body)),
dr AS (SELECT d.doc_id, d.fetched_at, x.v AS dr FROM d, unnest(CAST(json_extract(d.j, '$.drafts') AS JSON[])) AS x(v)),
ro AS (SELECT dr.*, x.v AS ro FROM dr, unnest(CAST(json_extract(dr.dr, '$.rounds') AS JSON[])) AS x(v)),
pk AS (SELECT ro.*, x.v AS p FROM ro, unnest(CAST(json_extract(ro.ro, '$.picks') AS JSON[])) AS x(v))
SELECT CAST(json_extract(dr, '$.draftYear') AS INT) AS draft_year, CAST(json_extract(ro, '$.roundNumber') AS INT) AS round,
  CAST(json_extract(p, '$.pickOverall') AS INT) AS pick_overall, CAST(json_extract(p, '$.pickInRound') AS INT) AS pick_in_round,
  CAST(json_extract(p, '$.team.id') AS INT) AS team_id, json_extract_string(p, '$.team.name') AS team_name,
  CAST(json_extract(p, '$.prospect.id') AS BIGINT) AS prospect_id, json_extract_string(p, '$.prospect.fullName') AS prospect_name
FROM pk QUALIFY row_number() OVER (PARTITION BY draft_year, pick_overall ORDER BY fetched_at DESC, doc_id DESC) = 1"""

PLAYER_PAGE_KEY_SQL = """
WITH d AS (SELECT CAST(body AS JSON) AS j FROM league_docs WHERE kind = 'team_roster' AND json_valid(body)),
p AS (SELECT DISTINCT CAST(json_extract(r.v, '$.person.id') AS BIGINT) AS player_id,
        json_extract_string(r.v, '$.person.fullName') AS full_name
      FROM d, unnest(CAST(json_extract(d.j, '$.roster') AS JSON[])) AS r(v)),
s AS (SELECT *, split_part(full_name, ' ', 1) AS first,
        CASE WHEN strpos(full_name, ' ') > 0 THEN replace(substr(full_name, strpos(full_name, ' ') + 1), ' ', '')
             ELSE '' END AS last FROM p WHERE full_name IS NOT NULL)
SELECT player_id, full_name, lower(substr(last, 1, 1) || '/' || substr(last, 1, 5) || substr(first, 1, 2) || '01') AS page_key
FROM s"""

RESOLVE_TEAMS_SQL = """
SELECT team_id, team_abbr, full_team_name FROM teams
WHERE first_season <= (SELECT max(last_season) FROM teams) AND last_season >= (SELECT max(last_season) FROM teams)"""

MASTER_SCHEDULE_SQL = """
SELECT game_id, arg_max(season, listed_at) AS season, arg_max(game_type, listed_at) AS game_type,
  TRY_CAST(arg_max(game_date, listed_at) AS DATE) AS game_date,
  CAST(strptime(arg_max(start_time_utc, listed_at), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS start_time,
  arg_max(home_abbrev, listed_at) AS home_abbr, arg_max(away_abbrev, listed_at) AS away_abbr,
  bool_or(game_json) AS game_json
FROM schedule_rows GROUP BY game_id ORDER BY start_time DESC, game_id DESC"""

READ_FINAL_GAMES_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT game_id, landing_id, season_end, CAST(len(json_keys(j)) AS INT) AS sections FROM docs
WHERE game_id IN (SELECT game_id FROM schedule_rows WHERE game_json)"""

SEASON_ROSTERS_SQL = f"""WITH r AS ({GAME_ROSTERS_SQL})
SELECT CAST(game_id // 100000000 + 1 AS INT) AS season_end, team_id, player_id, arg_max(player_name, game_id) AS player_name,
  CAST(count(DISTINCT game_id) AS INT) AS games FROM r GROUP BY ALL"""

VOCABULARY_PROFILE_SQL = f"""WITH {PLAYS}
SELECT CAST(game_id // 100000000 + 1 AS INT) AS season_end, list_sort(list_distinct(list(k))) AS event_types,
  list_sort(list_distinct(list(shot_type) FILTER (WHERE k IN ('goal', 'shot-on-goal', 'missed-shot')
                                                  AND shot_type IS NOT NULL))) AS shot_types
FROM plays GROUP BY ALL"""

SEASON_SCHEDULE_SQL = """
WITH g AS (
  SELECT game_id, arg_max(game_type, listed_at) AS game_type, arg_max(start_time_utc, listed_at) AS start_utc,
    arg_max(home_abbrev, listed_at) AS home_abbr, arg_max(away_abbrev, listed_at) AS away_abbr,
    arg_max(home_score, listed_at) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS home_score,
    arg_max(away_score, listed_at) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS away_score
  FROM schedule_rows WHERE game_type IN (2, 3) GROUP BY game_id
), t AS (SELECT *, timezone('America/New_York', CAST(strptime(start_utc, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC') AS local FROM g)
SELECT game_id, CASE game_type WHEN 2 THEN 'REG' WHEN 3 THEN 'POST' END AS season_type, CAST(local AS DATE) AS game_date,
  strftime(local, '%I:%M %p') AS game_time, home_abbr, away_abbr, home_score, away_score FROM t"""

DAY_SCHEDULE_SQL = """
WITH d AS (SELECT CAST(body AS JSON) AS j FROM league_docs WHERE kind = 'day_schedule' AND json_valid(body)),
g AS (SELECT x.v AS g FROM d, unnest(CAST(json_extract(d.j, '$.gameWeek[0].games') AS JSON[])) AS x(v)),
f AS (SELECT DISTINCT CAST(json_extract(g, '$.id') AS BIGINT) AS game_id, CAST(json_extract(g, '$.gameType') AS INT) AS game_type,
        json_extract_string(g, '$.startTimeUTC') AS start_utc, json_extract_string(g, '$.homeTeam.abbrev') AS home_abbr,
        json_extract_string(g, '$.awayTeam.abbrev') AS away_abbr, CAST(json_extract(g, '$.homeTeam.score') AS INT) AS home_score,
        CAST(json_extract(g, '$.awayTeam.score') AS INT) AS away_score FROM g),
t AS (SELECT *, timezone('America/New_York', CAST(strptime(start_utc, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC') AS local
      FROM f WHERE game_type IN (2, 3))
SELECT game_id, CASE game_type WHEN 2 THEN 'REG' WHEN 3 THEN 'POST' END AS season_type, CAST(local AS DATE) AS game_date,
  strftime(local, '%I:%M %p') AS game_time, home_abbr, away_abbr, home_score, away_score FROM t"""

GAMES_WITH_PBP_SQL = f"""WITH {CURRENT_FEEDS}, s AS (SELECT game_id, min(TRY_CAST(game_date AS DATE)) AS game_date FROM schedule_rows GROUP BY game_id)
SELECT s.game_id, s.game_date, CAST(json_array_length(json_extract(c.j, '$.plays')) AS INT) AS n_plays
FROM s JOIN cur c ON s.game_id = c.game_id
WHERE json_extract_string(c.j, '$.gameState') IN ('OFF', 'FINAL') AND json_array_length(json_extract(c.j, '$.plays')) > 0
ORDER BY game_date DESC, game_id DESC"""

INGEST_GAME_FEEDS_SQL = f"""WITH {CURRENT_FEEDS}, n AS (SELECT game_id, CAST(count(*) AS INT) AS landings FROM game_feeds GROUP BY game_id)
SELECT c.game_id, c.landing_id, CAST(c.landed_at AS TIMESTAMP) AS landed_at, json_extract_string(c.j, '$.gameState') AS game_state,
  CAST(coalesce(json_array_length(json_extract(c.j, '$.plays')), 0) AS INT) AS n_plays, n.landings
FROM cur c JOIN n USING (game_id)"""

WRITE_SEASON_SQL = """
SELECT season_end, count(DISTINCT game_id) AS games FROM (SELECT DISTINCT game_id, body, season_end FROM final_games)
GROUP BY season_end"""

PENALTY_SUMMARY_SQL = f"""WITH {CURRENT_DOCUMENTS}, b AS (
  SELECT d.game_id, d.season_end, blk.i AS bi, blk.v AS block
  FROM docs d, unnest(CAST(json_extract(d.j, '$.penalties') AS JSON[])) WITH ORDINALITY AS blk(v, i)
), p AS (
  SELECT b.*, x.i AS pi, x.v AS pen FROM b, unnest(CAST(json_extract(b.block, '$.penalties') AS JSON[])) WITH ORDINALITY AS x(v, i)
)
SELECT game_id, season_end, CAST(row_number() OVER (PARTITION BY game_id ORDER BY bi, pi) AS INT) AS penalty_seq,
  CAST(json_extract(block, '$.periodDescriptor.number') AS INT) AS period_number,
  json_extract_string(block, '$.periodDescriptor.periodType') AS period_type,
  CAST(json_extract(pen, '$.committedByPlayerId') AS BIGINT) AS player_id, json_extract_string(pen, '$.teamAbbrev') AS team_abbr,
  json_extract_string(pen, '$.type') AS penalty_code, json_extract_string(pen, '$.descKey') AS desc_key,
  CAST(json_extract(pen, '$.duration') AS INT) AS minutes, json_extract_string(pen, '$.timeInPeriod') AS time_in_period
FROM p"""

THREE_STARS_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT d.game_id, d.season_end, CAST(json_extract(s.v, '$.star') AS INT) AS star, CAST(json_extract(s.v, '$.playerId') AS BIGINT) AS player_id,
  json_extract_string(s.v, '$.name') AS name, CAST(json_extract(d.j, '$.decisions.winner.id') AS BIGINT) AS winner_id,
  json_extract_string(d.j, '$.decisions.winner.name') AS winner_name, CAST(json_extract(d.j, '$.decisions.loser.id') AS BIGINT) AS loser_id,
  json_extract_string(d.j, '$.decisions.loser.name') AS loser_name
FROM docs d, unnest(CAST(json_extract(d.j, '$.decisions.threeStars') AS JSON[])) AS s(v)"""

SCRATCHES_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT d.game_id, d.season_end, CAST(json_extract(s.v, '$.id') AS BIGINT) AS player_id, json_extract_string(s.v, '$.firstName') AS first_name,
  json_extract_string(s.v, '$.lastName') AS last_name
FROM docs d, unnest(CAST(json_extract(d.j, '$.scratches') AS JSON[])) AS s(v)"""

DATED_DOCUMENTS = CURRENT_DOCUMENTS + """,
dated AS (
  SELECT *, TRY_CAST(json_extract_string(CASE WHEN json_type(json_extract(j, '$.game_info')) = 'ARRAY'
         THEN json_extract(j, '$.game_info[0]') ELSE json_extract(j, '$.game_info') END, '$.game_date') AS DATE) AS game_date
  FROM docs
)"""

SHOTS_BY_PERIOD_SQL = f"""WITH {DATED_DOCUMENTS}
SELECT d.game_id, d.season_end, d.game_date, json_extract_string(s.v, '$.teamAbbrev') AS team_abbr,
  CAST(json_extract(s.v, '$.period') AS INT) AS period, CAST(json_extract(s.v, '$.shots') AS INT) AS shots
FROM dated d, unnest(CAST(json_extract(d.j, '$.shots_by_period') AS JSON[])) AS s(v)"""

SHOOTOUT_ATTEMPTS_SQL = f"""WITH {DATED_DOCUMENTS}
SELECT d.game_id, d.season_end, d.game_date, CAST(json_extract(s.v, '$.sequence') AS INT) AS sequence,
  CAST(json_extract(s.v, '$.playerId') AS BIGINT) AS player_id, json_extract_string(s.v, '$.teamAbbrev') AS team_abbr,
  json_extract_string(s.v, '$.result') AS result
FROM dated d, unnest(CAST(json_extract(d.j, '$.shootout') AS JSON[])) AS s(v)"""

SHOT_MAP_SQL = f"""WITH {PLAYS}
SELECT p.game_id, p.play_index, p.xf AS x_fixed, p.yf AS y_fixed, p.k = 'goal' AS goal, t.team_abbr, t.team_color1
FROM teamed p LEFT JOIN teams t ON t.team_id = p.owner
WHERE p.k IN ('goal', 'shot-on-goal', 'missed-shot') AND p.period BETWEEN 1 AND 4"""

DRAFT_DETAILS_SQL = f"""WITH picks AS ({DRAFT_PICKS_SQL}),
pd AS (SELECT doc_id, fetched_at, CAST(body AS JSON) AS j FROM league_docs WHERE kind = 'prospects' AND json_valid(body)),
pr AS (SELECT CAST(json_extract(x.v, '$.id') AS BIGINT) AS id, x.v AS p, fetched_at, doc_id
       FROM pd, unnest(CAST(json_extract(pd.j, '$.prospects') AS JSON[])) AS x(v)
       QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(x.v, '$.id') AS BIGINT) ORDER BY fetched_at DESC, doc_id DESC) = 1)
SELECT k.draft_year, k.pick_overall, k.prospect_id, CAST(json_extract(pr.p, '$.nhlPlayerId') AS BIGINT) AS player_id,
  json_extract_string(pr.p, '$.primaryPosition.code') AS position,
  CASE WHEN json_extract_string(pr.p, '$.primaryPosition.code') IN ('C', 'L', 'R', 'LW', 'RW') THEN 'F'
       WHEN json_extract_string(pr.p, '$.primaryPosition.code') = 'D' THEN 'D'
       WHEN json_extract_string(pr.p, '$.primaryPosition.code') = 'G' THEN 'G' END AS position_group,
  json_extract_string(pr.p, '$.prospectCategory.shortName') AS category, json_extract_string(pr.p, '$.amateurTeam.name') AS amateur_team,
  json_extract_string(pr.p, '$.amateurLeague.name') AS amateur_league, TRY_CAST(json_extract_string(pr.p, '$.birthDate') AS DATE) AS birth_date
FROM picks k LEFT JOIN pr ON k.prospect_id = pr.id WHERE k.draft_year > 1982"""

CURRENT_ROSTERS_SQL = """
WITH d AS (SELECT doc_id, season, fetched_at, CAST(body AS JSON) AS j FROM league_docs
           WHERE kind = 'team_roster' AND json_valid(body)
             AND season = (SELECT max(season) FROM league_docs WHERE kind = 'team_roster')),
l AS (SELECT *, CAST(json_extract(j, '$.teamId') AS INT) AS team_id FROM d
      QUALIFY row_number() OVER (PARTITION BY season, CAST(json_extract(j, '$.teamId') AS INT) ORDER BY fetched_at DESC, doc_id DESC) = 1),
r AS (SELECT l.team_id, x.v AS r FROM l, unnest(CAST(json_extract(l.j, '$.roster') AS JSON[])) AS x(v))
SELECT r.team_id, t.full_team_name, t.team_abbr, CAST(json_extract(r, '$.person.id') AS BIGINT) AS player_id,
  json_extract_string(r, '$.person.fullName') AS player_name,
  CASE WHEN regexp_full_match(trim(json_extract_string(r, '$.jerseyNumber')), '[0-9]+')
       THEN TRY_CAST(trim(json_extract_string(r, '$.jerseyNumber')) AS INT) END AS jersey_number,
  json_extract_string(r, '$.position.code') AS position
FROM r LEFT JOIN teams t ON t.team_id = r.team_id"""

# Query name → reference statement.
STATEMENTS = {
    "flatten_plays": FLATTEN_PLAYS_SQL, "game_info": GAME_INFO_SQL, "game_rosters": GAME_ROSTERS_SQL,
    "classify_events": CLASSIFY_EVENTS_SQL, "attribute_team": ATTRIBUTE_TEAM_SQL,
    "assign_player_roles": ASSIGN_PLAYER_ROLES_SQL, "orient_coordinates": ORIENT_COORDINATES_SQL,
    "penalty_details": PENALTY_DETAILS_SQL, "decode_situation": DECODE_SITUATION_SQL, "net_flags": NET_FLAGS_SQL,
    "strength_state": STRENGTH_STATE_SQL, "period_labels": PERIOD_LABELS_SQL, "game_clock": GAME_CLOCK_SQL,
    "shot_geometry": SHOT_GEOMETRY_SQL, "event_zone": EVENT_ZONE_SQL, "normalize_shot_types": NORMALIZE_SHOT_TYPES_SQL,
    "sequence_events": SEQUENCE_EVENTS_SQL, "running_score": RUNNING_SCORE_SQL, "final_score": FINAL_SCORE_SQL,
    "previous_event": PREVIOUS_EVENT_SQL, "individual_stats": INDIVIDUAL_STATS_SQL,
    "strength_distribution": STRENGTH_DISTRIBUTION_SQL, "shooting_by_strength": SHOOTING_BY_STRENGTH_SQL,
    "strength_audit": STRENGTH_AUDIT_SQL, "penalty_shot_rate": PENALTY_SHOT_RATE_SQL, "game_teams": GAME_TEAMS_SQL,
    "quarantine_games": QUARANTINE_GAMES_SQL, "linescore": LINESCORE_SQL, "scoring_summary": SCORING_SUMMARY_SQL,
    "officials": OFFICIALS_SQL, "season_labels": SEASON_LABELS_SQL, "shift_intervals": SHIFT_INTERVALS_SQL,
    "shift_changes": SHIFT_CHANGES_SQL, "standings": STANDINGS_SQL, "draft_picks": DRAFT_PICKS_SQL,
    "player_page_key": PLAYER_PAGE_KEY_SQL, "resolve_teams": RESOLVE_TEAMS_SQL,
    "master_schedule": MASTER_SCHEDULE_SQL, "read_final_games": READ_FINAL_GAMES_SQL,
    "season_rosters": SEASON_ROSTERS_SQL, "vocabulary_profile": VOCABULARY_PROFILE_SQL,
    "season_schedule": SEASON_SCHEDULE_SQL, "day_schedule": DAY_SCHEDULE_SQL, "games_with_pbp": GAMES_WITH_PBP_SQL,
    "ingest_game_feeds": INGEST_GAME_FEEDS_SQL, "write_season": WRITE_SEASON_SQL, "penalty_summary": PENALTY_SUMMARY_SQL,
    "three_stars": THREE_STARS_SQL, "scratches": SCRATCHES_SQL, "shots_by_period": SHOTS_BY_PERIOD_SQL,
    "shootout_attempts": SHOOTOUT_ATTEMPTS_SQL, "shot_map": SHOT_MAP_SQL, "draft_details": DRAFT_DETAILS_SQL,
    "current_rosters": CURRENT_ROSTERS_SQL,
}
