"""The game timeline: plays and line changes in one ordered log with the
players on the ice.

Line-ups are built without pairing changes with shifts.  Within each game,
team and period the distinct change seconds are numbered ``k = 1, 2, ...``;
a shift starting at change ``ks`` and ending at change ``ke`` is on the ice
after changes ``ks .. ke-1``.  Exploding that short range per shift (a shift
spans a handful of changes) gives every line-up in linear work, and one
aggregation keyed by ``(game_id, team_id, period, k)`` builds ``ids_on``,
``ids_off`` and the line-up together.

Everything is partitioned by ``game_id``: the windows that order, carry
line-ups forward and fill game columns all share one exchange.  They also
share one sort: a merged log keeps the column that its rows were ordered by
(``ORDER``), and Spark sorts anew only for windows ordered by another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions import rules as R


def change_events(intervals: DataFrame) -> DataFrame:
    """Line changes per team, period and second with the line-up after each."""
    ends = intervals.select(
        "game_id", "team_id", "period", "player_id", "start_s", "end_s",
        F.inline(F.array(F.struct(F.col("start_s").alias("t"), F.lit(True).alias("is_start")),
                         F.struct(F.col("end_s").alias("t"), F.lit(False).alias("is_start")))))
    by_period = Window.partitionBy("game_id", "team_id", "period").orderBy("t")
    ends = ends.withColumn("k", F.dense_rank().over(by_period))
    shifts = ends.groupBy("game_id", "team_id", "period", "player_id", "start_s", "end_s").agg(
        F.min(F.when(F.col("is_start"), F.col("k"))).alias("ks"),
        F.min(F.when(~F.col("is_start"), F.col("k"))).alias("ke"),
    )
    span = F.when(F.col("ke") > F.col("ks"), F.sequence(F.col("ks"), F.col("ke") - 1)) \
        .otherwise(F.array().cast("array<int>"))
    marks = F.concat(
        F.array(F.struct(F.col("ks").alias("k"), F.lit("on").alias("kind"), F.col("start_s").alias("t")),
                F.struct(F.col("ke").alias("k"), F.lit("off").alias("kind"), F.col("end_s").alias("t"))),
        F.transform(span, lambda k: F.struct(k.alias("k"), F.lit("lineup").alias("kind"),
                                             F.lit(None).cast("int").alias("t"))))
    rows = shifts.select("game_id", "team_id", "period", "player_id", F.inline(marks))

    def ids(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("player_id"))))

    grouped = rows.groupBy("game_id", "team_id", "period", "k").agg(
        F.max("t").alias("period_seconds"), ids("on").alias("ids_on"), ids("off").alias("ids_off"),
        ids("lineup").alias("lineup"))
    return grouped.select(
        "game_id", "team_id", "period", F.col("period_seconds").cast("int").alias("period_seconds"),
        F.when(F.size("ids_on") > 0, F.size("ids_on")).cast("int").alias("num_on"), "ids_on",
        F.when(F.size("ids_off") > 0, F.size("ids_off")).cast("int").alias("num_off"), "ids_off", "lineup")


#: What a merged log's rows are ordered by within their game.
ORDER = "_order"
GAME_COLUMNS = ("season_end", "season", "game_type", "game_date", "home_id", "home_abbr", "away_id", "away_abbr")


def merge_timeline(plays: DataFrame, changes: DataFrame) -> DataFrame:
    """Union plays and change rows, stamp game columns on the changes, and
    number every row of each game in log order (``event_idx``, ``event_id``).
    The order itself stays in the column ``ORDER``, for later windows.

    ``plays`` must carry ``period_seconds``.  Change rows take the game
    columns from their game's plays through a window over the game (no
    join); games with change rows but no plays are dropped.
    """
    change_rows = changes.select(
        "game_id", "period", "period_seconds", F.col("team_id").alias("event_team_id"),
        F.lit("change").alias("type_desc_key"), F.lit("CHANGE").alias("event_type"),
        "num_on", "ids_on", "num_off", "ids_off", "lineup",
    )
    merged = plays.withColumn("lineup", F.lit(None).cast("array<bigint>")) \
        .unionByName(change_rows, allowMissingColumns=True)
    game = Window.partitionBy("game_id")
    is_change = F.col("type_desc_key") == "change"
    merged = merged.withColumns({
        **{c: F.coalesce(F.col(c), F.max(c).over(game)) for c in GAME_COLUMNS},
        "_has_plays": F.max(F.col("play_index").isNotNull()).over(game),
        "has_shifts": F.max(F.coalesce(is_change, F.lit(False))).over(game),
    }).where("_has_plays").drop("_has_plays")
    merged = merged.withColumn("event_team_type", F.when(
        is_change, R.side_of(F.col("event_team_id"), F.col("home_id"), F.col("away_id"))
    ).otherwise(F.col("event_team_type")))
    team_abbr = F.when(F.col("event_team_type") == "home", F.col("home_abbr")).otherwise(F.col("away_abbr"))
    prio = F.when((F.col("period") == 5) & (F.col("game_type") == 2), F.lit(0)) \
        .otherwise(F.coalesce(R.map_lookup(R.EVENT_PRIORITY, F.col("type_desc_key")), F.lit(0)))
    # Games with shift records follow the clock; games without keep feed order.
    sh = F.col("has_shifts")
    merged = merged.withColumn(ORDER, F.struct(
        F.when(sh, F.col("period")).alias("period"), F.when(sh, F.col("period_seconds")).alias("second"), F.when(sh, prio).alias("priority"),
        F.when(sh & is_change & F.col("num_on").isNull(), 1).otherwise(0).alias("leaving"),
        F.when(is_change, team_abbr).alias("team"), F.col("play_index")))
    merged = merged.withColumn("event_idx", (F.row_number().over(_game_order(merged)) - 1).cast("int"))
    return merged.withColumns({
        "event_id": F.col("game_id") * 10000 + F.col("event_idx"),
        "game_seconds": R.game_seconds(F.col("period_seconds"), F.col("period")),
        "game_seconds_remaining": F.when(is_change, (F.lit(3600) - R.game_seconds(F.col("period_seconds"), F.col("period"))).cast("int"))
        .otherwise(F.col("game_seconds_remaining")),
    })


def _game_order(log: DataFrame, frame=None) -> Window:
    """Each game's rows in log order."""
    w = Window.partitionBy("game_id").orderBy(ORDER if ORDER in log.columns else "event_idx")
    return w if frame is None else w.rowsBetween(*frame)


def on_ice_state(timeline: DataFrame) -> DataFrame:
    """Each side's latest line-up at or before every row (``home_on``, ``away_on``).

    An empty ice is an empty array, never null, so a stale line-up is never
    carried over it.
    """
    running = _game_order(timeline, (Window.unboundedPreceding, Window.currentRow))
    side = F.col("event_team_type")
    is_change = F.col("type_desc_key") == "change"
    home = F.last(F.when(is_change & (side == "home"), F.col("lineup")), ignorenulls=True).over(running)
    away = F.last(F.when(is_change & (side == "away"), F.col("lineup")), ignorenulls=True).over(running)
    return timeline.withColumns({"home_on": home, "away_on": away})


def on_ice_slots(pbp: DataFrame, roster: Column, goalies: Column) -> DataFrame:
    """Spread ``home_on``/``away_on`` over ``home_slots``/``away_slots``, arrays in roster order.

    ``roster`` and ``goalies`` are arrays of the game's players, in roster
    order.  Players outside the roster come last, by id.  The first goalie of
    a line-up moves to ``{side}_goalie`` and its slot is left empty.
    """
    nobody = F.array().cast("array<bigint>")
    roster, goalies = F.coalesce(roster, nobody), F.coalesce(goalies, nobody)
    sides = ("home", "away")
    on = {side: F.coalesce(F.col(f"{side}_on"), nobody) for side in sides}
    # array_intersect keeps the order of its first array.
    out = pbp.withColumns({f"{side}_slots": F.concat(F.array_intersect(roster, on[side]), F.sort_array(F.array_except(on[side], roster))) for side in sides})
    out = out.withColumns({f"{side}_goalie": F.get(F.array_intersect(f"{side}_slots", goalies), 0) for side in sides})

    def skaters(side: str) -> Column:
        goalie = F.col(f"{side}_goalie")
        return F.transform(f"{side}_slots", lambda p: F.when(p == goalie, None).otherwise(p))

    return out.withColumns({f"{side}_slots": skaters(side) for side in sides})


def fill_skater_counts(pbp: DataFrame) -> DataFrame:
    """Null skater counts take the next known value, else the previous one."""
    order = ORDER if ORDER in pbp.columns else "event_idx"
    behind = _game_order(pbp, (Window.unboundedPreceding, Window.currentRow))
    return pbp.withColumns({
        c: F.coalesce(F.col(c), F.expr(f"lead({c}) IGNORE NULLS OVER (PARTITION BY game_id ORDER BY {order})"), F.last(c, ignorenulls=True).over(behind))
        for c in ("home_skaters", "away_skaters")})


BOUNDARY_TYPES = ("PERIOD_START", "PERIOD_END", "GAME_END")


def mask_boundary_strength(pbp: DataFrame) -> DataFrame:
    """Null strength code and label within two rows of a period or game boundary."""
    near = _game_order(pbp, (-2, 2))
    flag = F.max(F.coalesce(F.col("event_type").isin(*BOUNDARY_TYPES), F.lit(False)).cast("int")).over(near)
    return pbp.withColumn("_near", flag).withColumns({
        "strength_code": F.when(F.col("_near") == 1, None).otherwise(F.col("strength_code")),
        "strength": F.when(F.col("_near") == 1, None).otherwise(F.col("strength")),
    }).drop("_near")


def classify_changes(pbp: DataFrame) -> DataFrame:
    """Change rows: ``Line change`` next to faceoffs, stoppages, goals and period ends; else ``On the fly``."""
    w = _game_order(pbp)
    t = F.col("event_type")

    def at(offset: int) -> Column:
        return F.lead(t, offset).over(w) if offset > 0 else F.lag(t, -offset).over(w)

    line = ((at(1) == "FACEOFF") | (at(-1) == "STOP") | (at(-1) == "GOAL")
            | (at(1) == "PERIOD_END") | (at(-1) == "PERIOD_END") | (at(2) == "PERIOD_END") | (at(-2) == "PERIOD_END"))
    label = F.when(F.coalesce(line, F.lit(False)), "Line change").otherwise("On the fly")
    return pbp.withColumn("secondary_type", F.when(t == "CHANGE", label).otherwise(F.col("secondary_type")))


def flag_penalty_shots(pbp: DataFrame) -> DataFrame:
    """An unblocked attempt becomes ``Penalty Shot`` when the next row's description contains ``PS -``."""
    nxt = F.lead("description").over(_game_order(pbp))
    hit = F.coalesce(nxt.contains("PS -"), F.lit(False)) & F.col("event_type").isin(*R.FENWICK_TYPES)
    return pbp.withColumn("secondary_type", F.when(hit, F.lit("Penalty Shot")).otherwise(F.col("secondary_type")))


#: Parts of the sentence for each event type.  ``{field}`` stands for a column;
#: a part whose column is null is left out.
SENTENCES = {
    "PERIOD_START": ("Play begins", "in period {period}"),
    "PERIOD_END": ("Play ends", "in period {period}"),
    "GAME_END": ("The game is over",),
    "FACEOFF": ("Faceoff", "for {event_team_abbr}", "taken by {event_player_1_name}", "from {event_player_2_name}"),
    "HIT": ("Hit", "by {event_player_1_name}", "on {event_player_2_name}"),
    "GIVEAWAY": ("Puck lost", "by {event_player_1_name}"),
    "TAKEAWAY": ("Puck won", "by {event_player_1_name}"),
    "SHOT": ("Attempt", "by {event_player_1_name}", "({secondary_type})", "stopped", "by {event_goalie_name}"),
    "MISSED_SHOT": ("Attempt", "by {event_player_1_name}", "({secondary_type})", "off target", "({reason})"),
    "BLOCKED_SHOT": ("Attempt", "by {event_player_1_name}", "cut off", "by {event_player_2_name}"),
    "GOAL": ("Goal", "for {event_team_abbr}", "by {event_player_1_name}", "({secondary_type})", "set up by {_assists}"),
    "PENALTY": ("Penalty", "to {event_team_abbr}", "({event_player_1_name})", "for {secondary_type}",
                "drawn by {event_player_2_name}", "(PS - {_penalty_shot})"),
    "STOP": ("Whistle", "for {reason}", "and {secondary_reason}"),
    "CHANGE": ("Change", "for {event_team_abbr}", "with {_entering} coming on", "with {_leaving} going off"),
}


def _part(text: str) -> Column:
    before, _, rest = text.partition("{")
    field, _, after = rest.partition("}")
    return F.concat(F.lit(before), F.col(field).cast("string"), F.lit(after)) if field else F.lit(text)


def describe_events(pbp: DataFrame) -> DataFrame:
    """Add ``description``: one sentence per event from ``SENTENCES``; other types get null.

    A penalty that awards a penalty shot is marked ``PS -``, which
    :func:`flag_penalty_shots` looks for.
    """
    assists = [F.when(F.col(f"event_player_{i}_type") == "Assist", F.col(f"event_player_{i}_name")) for i in (2, 3)]
    lists = {
        "_assists": F.nullif(F.concat_ws(" and ", *assists), F.lit("")),
        "_entering": F.nullif(F.array_join("players_on", ", "), F.lit("")),
        "_leaving": F.nullif(F.array_join("players_off", ", "), F.lit("")),
        "_penalty_shot": F.when(F.col("type_code") == "PS", F.coalesce("secondary_type", F.lit("foul"))),
    }
    sentences = [F.when(F.col("event_type") == kind, F.concat_ws(" ", *map(_part, parts))) for kind, parts in SENTENCES.items()]
    return pbp.withColumns(lists).withColumn("description", F.coalesce(*sentences)).drop(*lists)


def infer_attack_direction(plays: DataFrame) -> DataFrame:
    """Fixed coordinates for games without shifts, from where each team shoots.

    The median raw x of a team's unblocked attempts in a period tells which
    net it attacks: home events flip when it is negative, away events when it
    is positive, and a zero or missing median leaves no coordinates.  Shot
    distance and angle are recomputed from the result.
    """
    fenwick = F.col("type_desc_key").isin(*R.FENWICK_KEYS)
    grp = Window.partitionBy("game_id", "event_team_id", "period")
    med = F.percentile(F.when(fenwick, F.col("x")), F.lit(0.5)).over(grp)
    plays = plays.withColumn("_median_x", med)
    side = F.col("event_team_type")
    keep = ((side == "home") & (F.col("_median_x") > 0)) | ((side == "away") & (F.col("_median_x") < 0))
    flip = ((side == "home") & (F.col("_median_x") < 0)) | ((side == "away") & (F.col("_median_x") > 0))
    x_fixed = F.when(keep, F.col("x")).when(flip, -F.col("x")).cast("int")
    y_fixed = F.when(keep, F.col("y")).when(flip, -F.col("y")).cast("int")
    plays = plays.withColumns({"x_fixed": x_fixed, "y_fixed": y_fixed}).drop("_median_x")
    dx = R.net_dx(F.col("x_fixed"), side)
    return plays.withColumns({
        "shot_distance": F.when(fenwick, R.shot_distance(dx, F.col("y_fixed"))),
        "shot_angle": F.when(fenwick, R.shot_angle(dx, F.col("y_fixed"))),
        "event_zone": R.zone(F.col("x_fixed"), side),
    })
