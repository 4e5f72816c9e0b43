"""Column expressions for the rules of the game log.

Everything here returns a ``Column`` built from built-in Spark functions, so
the rules run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_SECONDS = 1200
NET_X = 89
NEUTRAL_ZONE_X = 25

# Event groups of the log vocabulary (feed spellings).
CORSI_KEYS = ("goal", "shot-on-goal", "missed-shot", "blocked-shot")
FENWICK_KEYS = ("goal", "shot-on-goal", "missed-shot")
# The same groups in the log's event_type spelling.
CORSI_TYPES = ("GOAL", "SHOT", "MISSED_SHOT", "BLOCKED_SHOT")
FENWICK_TYPES = ("GOAL", "SHOT", "MISSED_SHOT")

# Order of plays within one game second (feed spellings); unlisted types are 0.
EVENT_PRIORITY = {
    "takeaway": 1, "giveaway": 1, "missed-shot": 1, "hit": 1, "shot-on-goal": 1, "blocked-shot": 1,
    "goal": 2, "stoppage": 3, "penalty": 4, "change": 5, "period-end": 6, "game-end": 7, "faceoff": 8,
}

# Shot-type spellings (lower case, trimmed) and the label each one means.
SHOT_TYPE_LABELS = {
    "wrist": "Wrist Shot", "wrist shot": "Wrist Shot",
    "snap": "Snap Shot", "snap shot": "Snap Shot",
    "slap": "Slap Shot", "slap shot": "Slap Shot",
    "backhand": "Backhand",
    "tip-in": "Tip-In", "tip in": "Tip-In", "tip": "Tip-In",
    "deflected": "Deflected", "deflection": "Deflected",
    "wrap-around": "Wrap-around", "wraparound": "Wrap-around",
    "bat": "Batted", "batted": "Batted",
    "poke": "Poke",
    "between-legs": "Between Legs", "between legs": "Between Legs",
    "cradle": "Cradle",
    "penalty-shot": "Penalty Shot", "penalty shot": "Penalty Shot",
}

PENALTY_SEVERITY = {"MIN": "Minor", "MAJ": "Major", "BEN": "Bench Minor"}


def mmss_seconds(clock: Column) -> Column:
    """``mm:ss`` text → whole seconds; malformed text gives null."""
    parts = F.split(clock, ":")
    return (F.get(parts, 0).try_cast("int") * 60 + F.get(parts, 1).try_cast("int")).cast("int")


def game_seconds(period_seconds: Column, period: Column) -> Column:
    return (period_seconds + F.lit(PERIOD_SECONDS) * (period - 1)).cast("int")


def game_seconds_remaining(period_seconds: Column, period: Column) -> Column:
    regulation = (F.lit(3) - period) * PERIOD_SECONDS + (F.lit(PERIOD_SECONDS) - period_seconds)
    return F.when(period <= 3, regulation).otherwise(-period_seconds).cast("int")


def map_lookup(mapping: dict, key: Column) -> Column:
    """Look ``key`` up in a literal map; a missing key gives null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


# Feed play types and their log event type; any other key is upper-cased with
# dashes as underscores.
EVENT_TYPES = {
    "faceoff": "FACEOFF", "hit": "HIT", "giveaway": "GIVEAWAY", "takeaway": "TAKEAWAY",
    "shot-on-goal": "SHOT", "missed-shot": "MISSED_SHOT", "blocked-shot": "BLOCKED_SHOT", "goal": "GOAL",
    "penalty": "PENALTY", "delayed-penalty": "DELAYED_PENALTY", "stoppage": "STOP",
    "period-start": "PERIOD_START", "period-end": "PERIOD_END", "game-end": "GAME_END",
    "shootout-complete": "SHOOTOUT_COMPLETE", "failed-shot-attempt": "FAILED_SHOT_ATTEMPT", "change": "CHANGE",
}


def event_type(type_desc_key: Column) -> Column:
    """Feed ``typeDescKey`` → log event type (``SHOT``, ``STOP``, ...).

    Known keys are an exact lookup; case mapping (costly per row under ICU)
    runs only for keys outside the vocabulary.
    """
    def general(key: Column) -> Column:
        t = F.upper(F.regexp_replace(key, "-", "_"))
        return F.when(t == "SHOT_ON_GOAL", "SHOT").when(t == "STOPPAGE", "STOP").otherwise(t)
    return F.coalesce(map_lookup(EVENT_TYPES, type_desc_key), general(type_desc_key))


def shot_type_label(raw: Column) -> Column:
    """Old and new shot-type spellings → one label; unknown text passes through.

    Spellings already in the table's keys or labels match exactly; only other
    text is trimmed and lower-cased before the lookup.
    """
    exact = {**SHOT_TYPE_LABELS, **{label: label for label in SHOT_TYPE_LABELS.values()}}
    return F.coalesce(map_lookup(exact, raw), map_lookup(SHOT_TYPE_LABELS, F.lower(F.trim(raw))), raw)


def situation_digit(code: Column, position: int) -> Column:
    """Digit ``position`` (1-based) of a four-digit situation code, else null."""
    valid = code.rlike("^[0-9]{4}$")
    return F.when(valid, F.substring(code, position, 1).cast("int"))


def goalie_in(digit: Column) -> Column:
    return F.when(digit == 1, True).when(digit == 0, False)


def side_of(team_id: Column, home_id: Column, away_id: Column) -> Column:
    return F.when(team_id == home_id, "home").when(team_id == away_id, "away")


def strength_columns(side: Column, home_skaters: Column, away_skaters: Column) -> dict[str, Column]:
    """``NvM`` from the acting side (home when none) with code and label."""
    own = F.when(side == "away", away_skaters).otherwise(home_skaters)
    opp = F.when(side == "away", home_skaters).otherwise(away_skaters)
    known = own.isNotNull() & opp.isNotNull()
    state = F.when(known, F.concat(own.cast("string"), F.lit("v"), opp.cast("string")))
    code = (F.when(~known, None)
            .when(own == opp, "EV")
            .when(side.isNull(), None)
            .when(own > opp, "PP")
            .otherwise("SH"))
    label = F.when(code == "EV", "Even").when(code == "PP", "Power Play").when(code == "SH", "Shorthanded")
    return {"strength_state": state, "strength_code": code, "strength": label}


def period_type(period: Column, season_type: Column) -> Column:
    """REGULAR, OVERTIME or SHOOTOUT; playoffs have no shootout."""
    regular_kind = season_type.isin("PRE", "REG", "PR", "R")
    playoff_kind = season_type.isin("POST", "P")
    return (F.when(period.between(1, 3), "REGULAR")
            .when(regular_kind & (period == 4), "OVERTIME")
            .when(regular_kind & (period == 5), "SHOOTOUT")
            .when(playoff_kind & (period >= 4), "OVERTIME"))


def ordinal(n: Column) -> Column:
    return (F.when(n == 1, "1st").when(n == 2, "2nd").when(n == 3, "3rd")
            .otherwise(F.concat(n.cast("string"), F.lit("th"))))


def fixed_coordinates(x: Column, y: Column, defending_side: Column, owner: Column) -> tuple[Column, Column]:
    """Raw → fixed frame in which the home team attacks positive x."""
    flip = (defending_side == "right") & owner.isNotNull()
    return (F.when(flip, -x).otherwise(x).cast("int"), F.when(flip, -y).otherwise(y).cast("int"))


def net_dx(x_fixed: Column, side: Column) -> Column:
    """Signed distance along x from the shot to the attacked net."""
    return F.when(side == "home", F.lit(NET_X) - x_fixed).when(side == "away", F.lit(NET_X) + x_fixed)


def shot_distance(dx: Column, y: Column) -> Column:
    return F.round(F.sqrt(dx * dx + y * y), 1)


def shot_angle(dx: Column, y: Column) -> Column:
    """Angle to the net in degrees; 180 minus it from behind the net."""
    base = F.abs(F.degrees(F.atan(F.try_divide(y.cast("double"), dx.cast("double")))))
    return (F.when(dx.isNull() | y.isNull(), None)
            .when((dx == 0) & (y == 0), None)
            .when(dx == 0, F.lit(90.0))
            .when(dx < 0, F.round(F.lit(180.0) - F.round(base, 1), 1))
            .otherwise(F.round(base, 1)))


def zone(x_fixed: Column, side: Column) -> Column:
    """NZ, OZ or DZ from the acting side's view; null without side or x."""
    return (F.when(side.isNull() | x_fixed.isNull(), None)
            .when(x_fixed.between(-NEUTRAL_ZONE_X, NEUTRAL_ZONE_X), "NZ")
            .when((side == "home") & (x_fixed > NEUTRAL_ZONE_X), "OZ")
            .when((side == "away") & (x_fixed < -NEUTRAL_ZONE_X), "OZ")
            .when((side == "home") & (x_fixed < -NEUTRAL_ZONE_X), "DZ")
            .when((side == "away") & (x_fixed > NEUTRAL_ZONE_X), "DZ"))


def format_minutes_seconds(seconds: Column) -> Column:
    """Whole seconds → ``M:SS`` with unbounded minutes."""
    s = F.round(seconds).cast("long")
    return F.format_string("%d:%02d", F.floor(s / 60).cast("long"), (s % 60).cast("long"))
