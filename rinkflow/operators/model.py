"""Expected goals: the shot model table, game-grouped splits, boosted-tree
models, scoring and evaluation.

Two models are fitted: one for 5v5 shots and one for special-teams shots
(which adds skater-count features).  Penalty shots take a constant, the goal
rate of shootout attempts.  Everything runs as Spark jobs: feature building
is one window over ``(game_id, period)``, splits use the distributed global
rank in :mod:`rinkflow.operators.ranking`, and trees grow from the histograms
of :mod:`rinkflow.operators.boosting`.

Each model is fitted once on all training games and once more without each
fold of them.  A training game is scored by the fit that left it out, any
other game by the fit on all of them: no game is scored by a model that saw it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.functions import rules as R
from rinkflow.operators.boosting import BoostParams, Fit, Tree, boost, to_bins, total_values, tree_from, tree_record
from rinkflow.operators.ranking import global_row_number, global_running_sum
from rinkflow.sources.sinks import stage_table, work_dir

# Previous-event types a modelled shot may follow, and their feature names.
PREVIOUS_TYPES = ("FACEOFF", "GIVEAWAY", "TAKEAWAY", "BLOCKED_SHOT", "HIT", "MISSED_SHOT", "SHOT", "STOP",
                  "PENALTY", "GOAL")
# Shot-type labels used as features (Penalty Shot is a label but never a feature).
SHOT_TYPE_FEATURES = ("Wrist Shot", "Snap Shot", "Slap Shot", "Backhand", "Deflected", "Tip-In", "Wrap-around",
                      "Batted", "Poke", "Between Legs", "Cradle")
# Eras by season end year: (feature, first end year, last end year).
ERAS = (("era_2011_2013", 2011, 2013), ("era_2014_2018", 2014, 2018), ("era_2019_2021", 2019, 2021),
        ("era_2022_2024", 2022, 2024), ("era_2025_on", 2025, 9999))

NUMERIC_FEATURES = ("shot_distance", "shot_angle", "rebound", "rush", "time_since_last", "distance_from_last",
                    "cross_ice_event", "empty_net", "last_x", "last_y")
IMPUTED_FEATURES = ("time_since_last", "distance_from_last", "last_x", "last_y")


def snake(label: str) -> str:
    return label.lower().replace("-", "_").replace(" ", "_")


FEATURES_5V5 = (list(NUMERIC_FEATURES) + [e[0] for e in ERAS] + [snake(t) for t in SHOT_TYPE_FEATURES]
                + [f"last_{snake(t)}" for t in PREVIOUS_TYPES])
FEATURES_ST = FEATURES_5V5 + ["total_skaters_on", "event_team_advantage"]

PENALTY_SHOT_FALLBACK = 0.326


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def shot_features(pbp: DataFrame, keep_all_rows: bool = False) -> DataFrame:
    """The model table: one row per eligible unblocked shot, 36 + 2 features.

    ``pbp`` needs the decorated play columns and ``event_idx``.  The previous
    event is the last earlier row of the same game and period that is not a
    change, a shootout play or a penalty shot.  With ``keep_all_rows`` every
    input row is kept and ``eligible`` tells the modelled shots apart (used
    for scoring without a join).
    """
    c = F.col
    included = ~(F.coalesce(c("event_type") == "CHANGE", F.lit(False))
                 | F.coalesce(c("period_type") == "SHOOTOUT", F.lit(False))
                 | F.coalesce(R.shot_type_label(c("secondary_type")) == "Penalty Shot", F.lit(False)))
    prev = F.when(included, F.struct(
        c("event_type").alias("t"), c("event_team_id").alias("team"), c("game_seconds").alias("s"),
        c("x").alias("x"), c("y").alias("y"), c("event_zone").alias("z")))
    before = Window.partitionBy("game_id", "period").orderBy("event_idx").rowsBetween(Window.unboundedPreceding, -1)
    df = pbp.withColumn("_prev", F.last(prev, ignorenulls=True).over(before)).withColumn("_included", included)
    tsl = (c("game_seconds") - c("_prev.s")).cast("int")
    side = c("event_team_type")
    own = F.when(side == "home", c("home_skaters")).when(side == "away", c("away_skaters"))
    opp = F.when(side == "home", c("away_skaters")).when(side == "away", c("home_skaters"))
    cols = {
        "last_event_type": c("_prev.t"),
        "last_event_team_id": c("_prev.team"),
        "last_event_zone": c("_prev.z"),
        "time_since_last": tsl,
        "last_x": c("_prev.x").cast("double"),
        "last_y": c("_prev.y").cast("double"),
        "distance_from_last": F.round(F.sqrt((c("x") - c("_prev.x")) ** 2 + (c("y") - c("_prev.y")) ** 2), 1),
        "rebound": _flag(c("_prev.t").isin(*R.FENWICK_TYPES) & (tsl <= 2)),
        "rush": _flag(c("_prev.z").isin("NZ", "DZ") & (tsl <= 4)),
        "cross_ice_event": _flag((c("_prev.z") == "OZ")
                                 & (((c("_prev.y") > 3) & (c("y") < -3)) | ((c("_prev.y") < -3) & (c("y") > 3)))
                                 & (tsl <= 2)),
        "empty_net": _flag(c("empty_net")),
        "goal": _flag(c("event_type") == "GOAL"),
        "total_skaters_on": (own + opp).cast("double"),
        "event_team_advantage": (own - opp).cast("double"),
    }
    cols.update({name: _flag(c("season_end").between(lo, hi)) for name, lo, hi in ERAS})
    cols.update({snake(t): _flag(c("shot_type") == t) for t in SHOT_TYPE_FEATURES})
    cols.update({f"last_{snake(t)}": _flag(c("_prev.t") == t) for t in PREVIOUS_TYPES})
    df = df.withColumns(cols).drop("_prev")
    eligible = (c("_included") & c("event_type").isin(*R.FENWICK_TYPES)
                & F.coalesce(c("last_event_type").isin(*PREVIOUS_TYPES), F.lit(False)))
    df = df.withColumn("eligible", eligible).drop("_included")
    df = df.withColumn("model", F.when(c("strength_state") == "5v5", "5v5")
                       .when(c("strength_state").isNotNull(), "st"))
    if keep_all_rows:
        return df
    keys = [k for k in ("season", "season_end", "game_id", "play_index", "event_idx", "event_id", "strength_state")
            if k in df.columns]
    return df.where("eligible").select(*keys, "model", "goal", *FEATURES_ST)


def complete_cases(features: DataFrame, columns=tuple(FEATURES_ST)) -> tuple[DataFrame, DataFrame]:
    """Shots with every feature present, and a one-row report of what was removed."""
    cols = [c for c in columns if c in features.columns]
    complete = F.lit(True)
    for col in cols:
        complete = complete & F.col(col).isNotNull()
    flagged = features.withColumn("_complete", complete)
    report = flagged.groupBy(F.coalesce(F.col("model"), F.lit("other")).alias("model")).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if("_complete").alias("rows_kept"),
        F.count_if(~F.col("_complete")).alias("rows_removed"),
        F.avg(F.when(F.col("_complete"), F.col("goal"))).alias("goal_rate"))
    return flagged.where("_complete").drop("_complete"), report


def split_by_game(shots: DataFrame, fraction: float = 0.8, seed: int = 37) -> DataFrame:
    """Assign whole games to ``train`` or ``test``: exactly floor(fraction * games) train.

    Games are ordered by a seeded hash of their id and ranked with a
    distributed global rank; no game is ever split.
    """
    games = shots.groupBy("game_id").agg(F.count(F.lit(1)).cast("int").alias("shots"))
    keyed = games.withColumn("_key", F.xxhash64(F.col("game_id"), F.lit(seed)))
    ranked = global_row_number(keyed, ["_key", "game_id"], "_rank")
    n_games = games.count()
    n_train = int(fraction * n_games)
    return ranked.select("game_id", F.when(F.col("_rank") <= n_train, "train").otherwise("test").alias("set"),
                         "shots")


def game_folds(shots: DataFrame, k: int = 5, seed: int = 37) -> DataFrame:
    """Balanced folds of whole games: fold sizes differ by at most one game."""
    games = shots.select("game_id").distinct().withColumn("_key", F.xxhash64(F.col("game_id"), F.lit(seed + 1)))
    ranked = global_row_number(games, ["_key", "game_id"], "_rank")
    return ranked.select("game_id", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


# --- evaluation ------------------------------------------------------------------

def log_loss(scored: DataFrame, p: str = "p", y: str = "y") -> DataFrame:
    """Mean binary log-loss with probabilities clipped at 1e-15."""
    rows = scored.where(F.col(p).isNotNull())
    eps = F.lit(1e-15)
    term = F.col(y) * F.log(F.greatest(F.col(p), eps)) + (1 - F.col(y)) * F.log(F.greatest(1 - F.col(p), eps))
    return rows.agg(F.count(F.lit(1)).alias("n"), (-F.avg(term)).alias("log_loss"))


def rank_auc(scored: DataFrame, p: str = "p", y: str = "y") -> DataFrame:
    """Area under the ROC curve from average ranks (ties share their mean rank).

    Scores are grouped first, then a distributed running count over the
    sorted distinct scores gives each group's rank range.
    """
    groups = scored.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(y).cast("long")).alias("_pos"))
    ranked = global_running_sum(groups, ["_p"], "_n", "_cum")
    avg_rank = F.col("_cum") - (F.col("_n") - 1) / 2.0
    totals = ranked.agg(F.sum("_pos").alias("n1"), (F.sum("_n") - F.sum("_pos")).alias("n0"),
                        F.sum(F.col("_pos") * avg_rank).alias("_s"))
    auc = F.try_divide(F.col("_s") - F.col("n1") * (F.col("n1") + 1) / 2.0,
                       F.when((F.col("n1") > 0) & (F.col("n0") > 0), F.col("n1") * F.col("n0")))
    return totals.select(F.col("n1").cast("long"), F.col("n0").cast("long"), auc.alias("auc"))


# --- models ------------------------------------------------------------------------

FEATURES = {"5v5": FEATURES_5V5, "st": FEATURES_ST}
CV_SCHEMA = ("model string, min_child_weight double, folds int, best_round int, rounds_grown int, log_loss double, chosen boolean")


@dataclass
class XgBundle:
    """Fitted models with all that scoring needs.

    ``trees`` has a list of trees per model and left-out fold; the fit on all
    training games has the key -1.  ``folds`` gives each training game's fold.
    """
    trees: dict[str, dict[int, list[Tree]]]
    edges: list[list[float]]
    priors: dict[str, float]
    folds: DataFrame
    penalty_shot_xg: float
    medians: dict[str, float]
    params: dict[str, dict] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    metrics: dict[str, dict] = field(default_factory=dict)
    trials: list[tuple] = field(default_factory=list)


def feature_medians(shots: DataFrame) -> dict[str, float]:
    """Training medians of the previous-event features, used to fill gaps when scoring."""
    row = shots.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in IMPUTED_FEATURES]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in IMPUTED_FEATURES}


def train_xg(features: DataFrame, folds: DataFrame, params: BoostParams | None = None, child_weights: Iterable[float] | None = None,
             penalty_shot_xg: float = PENALTY_SHOT_FALLBACK, weighted: bool = False, models: tuple[str, ...] = ("5v5", "st"),
             final: bool = True) -> XgBundle:
    """Cross-validate and fit the models on complete shots of the games in ``folds``.

    Boosting ends by itself: a model keeps the number of trees with the lowest
    mean loss on held-out folds.  Of several ``child_weights`` each model takes
    the one with the lowest such loss.  With ``weighted`` every goal is weighted
    by non-goals over goals (this inflates probabilities; off by default).
    Without ``final`` only the fits of the folds are grown.  All fits grow in the same passes over the shots.
    """
    params = params or BoostParams()
    complete, _ = complete_cases(features.where(F.col("model").isin(*models)))
    rows = stage_table(complete.join(folds, "game_id").select(
        F.xxhash64("game_id", "play_index").alias("key"), F.col("model").alias("grp"), "fold", F.col("goal").alias("label"),
        *FEATURES_ST), work_dir(features.sparkSession, "training-shots"))
    found = {r.grp: r for r in rows.groupBy("grp").agg(F.sum("label").alias("goals"), F.count(F.lit(1)).alias("n")).collect()}
    fold_ids = sorted(r.fold for r in rows.select("fold").distinct().collect())
    grown = {}
    for name in models:
        goals, n = (found[name].goals, found[name].n) if name in found else (0, 0)
        weight = (n - goals) / goals if weighted and goals else 1.0
        for child_weight in child_weights or (params.min_child_weight,):
            own = replace(params, min_child_weight=float(child_weight))
            grown[name, float(child_weight)] = [Fit(name, own, f, weight, len(FEATURES[name])) for f in fold_ids + [None] * final]
    edges, priors, histories = boost(rows, FEATURES_ST, [f for fits in grown.values() for f in fits], params.bins)
    bundle = XgBundle({}, edges, priors, folds, penalty_shot_xg, feature_medians(rows))
    for name in models:
        tried = []
        for (model, child_weight), fits in grown.items():
            if model == name and fits:
                history = histories[fits[0].family]
                loss = history.losses[history.best_round] if history.losses else None
                tried.append((name, child_weight, len(fold_ids), history.best_round, max(len(history.losses) - 1, 0), loss))
        best = min(tried, key=lambda t: (t[5] is None or np.isnan(t[5]), t[5], t[1]), default=None)
        bundle.trials += [(*t, t is best) for t in tried]
        fits = grown[name, best[1]] if best else []
        bundle.trees[name] = {-1 if f.held_out is None else f.held_out: f.trees for f in fits}
        bundle.params[name] = asdict(fits[0].params) if fits else asdict(params)
        bundle.counts[name] = found[name].n if name in found else 0
        bundle.metrics[name] = {"rounds": best[3], "held_out_log_loss": best[5]} if best else {}
    return bundle


def goal_probability(bundle: XgBundle, model: Column, fold: Column) -> Column:
    """Goal probability of a row by the fit of ``model`` that left out ``fold`` (null: the fit on all training games).

    Rows without a model get null.  Features are columns of the table.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast((bundle.trees, bundle.edges, bundle.priors))

    def predict(models: pd.Series, folds: pd.Series, *values: pd.Series) -> pd.Series:
        trees, edges, priors = shared.value
        out = np.full(len(models), np.nan)
        some = np.flatnonzero(models.notna())
        if len(some):
            bins = to_bins(np.stack([v.to_numpy(float)[some] for v in values], axis=1), edges)
            names, left_out = models.to_numpy()[some], folds.fillna(-1).to_numpy(int)[some]
            for name, fold in {*zip(names.tolist(), left_out.tolist())}:
                rows = np.flatnonzero((names == name) & (left_out == fold))
                margin = priors[name] + total_values(trees[name][fold], bins[rows])
                out[some[rows]] = 1 / (1 + np.exp(-margin))
        return pd.Series(out).astype(object).where(~np.isnan(out), None)

    return F.pandas_udf(predict, "double")(model, fold, *[F.col(f).cast("double") for f in FEATURES_ST])


def score_xg(pbp: DataFrame, bundle: XgBundle) -> DataFrame:
    """Add ``xg`` to every row of a log: 5v5 model, special-teams model or the
    penalty-shot constant; every other row gets null.

    Gaps in previous-event features take the training medians; a shot without
    a location gets no xG.
    """
    kept = [c for c in pbp.columns if c != "xg"]
    written = set(FEATURES_ST) | {"goal", "eligible", "model", "last_event_type", "last_event_team_id", "last_event_zone"}
    stash = {f"_orig_{c}": F.col(c) for c in kept if c in written}
    df = shot_features(pbp.withColumns(stash), keep_all_rows=True)
    df = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(bundle.medians.get(c, 0.0))) for c in IMPUTED_FEATURES})
    df = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES_ST if c not in (*IMPUTED_FEATURES, "shot_distance")})
    df = df.join(bundle.folds.select("game_id", F.col("fold").alias("_fold")), "game_id", "left")
    modelled = F.when(F.col("eligible") & F.col("shot_distance").isNotNull(), F.col("model"))
    df = df.withColumn("_p", goal_probability(bundle, modelled, F.col("_fold")))
    penalty_shot = (R.shot_type_label(F.col("secondary_type")) == "Penalty Shot") & F.col("event_type").isin(*R.FENWICK_TYPES)
    return df.withColumn("xg", F.when(penalty_shot, F.lit(bundle.penalty_shot_xg)).otherwise(F.col("_p"))).select(
        *[F.col(f"_orig_{c}").alias(c) if c in written else F.col(c) for c in kept], "xg")


def scorer(bundle: XgBundle):
    """A function adding ``xg`` to a log, for :func:`rinkflow.plans.pbp.build_pbp`."""
    return lambda pbp: score_xg(pbp, bundle)


def scored_shots(features: DataFrame, bundle: XgBundle) -> DataFrame:
    """Complete shots with ``p``, their goal probability, and ``y``, whether they were goals."""
    complete, _ = complete_cases(features.where(F.col("model").isin(*bundle.trees)))
    scored = complete.join(bundle.folds.select("game_id", F.col("fold").alias("_fold")), "game_id", "left")
    return scored.select("game_id", "play_index", "model", F.col("_fold").alias("fold"),
                         goal_probability(bundle, F.col("model"), F.col("_fold")).alias("p"), F.col("goal").alias("y"))


def evaluate(scored: DataFrame, bundle: XgBundle) -> DataFrame:
    """Log-loss and AUC of each model over scored shots."""
    frames = []
    for name in bundle.trees:
        rows = scored.where(F.col("model") == name)
        frames.append(log_loss(rows).crossJoin(rank_auc(rows)).select(
            F.lit(name).alias("model"), F.lit(bundle.counts[name]).cast("long").alias("train_rows"),
            F.lit(bundle.metrics[name].get("rounds")).cast("int").alias("rounds"),
            F.lit(bundle.params[name]["min_child_weight"]).alias("min_child_weight"),
            F.col("n").alias("test_rows"), "log_loss", "auc"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def feature_importance(bundle: XgBundle) -> DataFrame:
    """Each feature's share of the gain of all splits, per model, largest first."""
    rows = []
    for name, fits in bundle.trees.items():
        gains = dict.fromkeys(FEATURES[name], 0.0)
        for tree in fits.get(-1, []):
            for feature, gain in zip(tree.feature.tolist(), tree.gain.tolist()):
                if feature >= 0:
                    gains[FEATURES_ST[feature]] += gain
        total = sum(gains.values()) or 1.0
        rows += [(name, feature, gain / total) for feature, gain in gains.items()]
    df = SparkSession.getActiveSession().createDataFrame(rows, "model string, feature string, gain double")
    return df.orderBy("model", F.col("gain").desc(), "feature")


def save_bundle(bundle: XgBundle, path: str) -> None:
    """Write the models to a folder without any: their folds as a table, then everything else as one line of JSON.

    The table has a name of its own, so a run that broke off before the
    models were written can be repeated.
    """
    session = SparkSession.getActiveSession()
    folds = f"folds-{uuid.uuid4().hex[:12]}"
    bundle.folds.select("game_id", "fold").write.parquet(f"{path}/{folds}")
    content = {name: value for name, value in vars(bundle).items() if name not in ("trees", "folds")}
    content |= {"features": FEATURES_ST, "folds": folds}
    content["trees"] = {name: {fold: [tree_record(t) for t in trees] for fold, trees in fits.items()} for name, fits in bundle.trees.items()}
    session.createDataFrame([(json.dumps(content),)], "content string").coalesce(1).write.text(f"{path}/models")


def load_bundle(path: str) -> XgBundle:
    """Read models that :func:`save_bundle` wrote; they must have been fitted on today's features."""
    session = SparkSession.getActiveSession()
    content = json.loads(session.read.text(f"{path}/models").first()[0])
    if content.pop("features") != FEATURES_ST:
        raise ValueError(f"{path}: the models were fitted on other features")
    content["trees"] = {name: {int(fold): [tree_from(t) for t in trees] for fold, trees in fits.items()} for name, fits in content["trees"].items()}
    content["trials"] = [tuple(t) for t in content["trials"]]
    content["folds"] = session.read.parquet(f"{path}/{content['folds']}")
    return XgBundle(**content)


def cross_validate_xg(features: DataFrame, folds: DataFrame, params: BoostParams | None = None, name: str = "5v5") -> DataFrame:
    """The best boosting round for ``params``, with the log-loss and AUC of held-out shots.

    ``mean_log_loss`` and ``mean_auc`` are means over the folds at the best round.
    """
    bundle = train_xg(features, folds, params, models=(name,), final=False)
    known = features.join(folds, "game_id", "left_semi")
    scored = stage_table(scored_shots(known, bundle), work_dir(features.sparkSession, "held-out-scores"))
    found = [(log_loss(scored.where(F.col("fold") == f)).first().log_loss, rank_auc(scored.where(F.col("fold") == f)).first().auc)
             for f in sorted(bundle.trees[name])]
    means = [float(np.mean([v for v in values if v is not None])) if any(v is not None for v in values) else None
             for values in (zip(*found) if found else ((), ()))]
    return features.sparkSession.createDataFrame(
        [(name, len(found), bundle.metrics[name].get("rounds"), *means)],
        "model string, folds int, best_round int, mean_log_loss double, mean_auc double")


def tune_xg(features: DataFrame, folds: DataFrame, child_weights: Iterable[float] = range(1, 11), params: BoostParams | None = None,
            name: str = "5v5") -> DataFrame:
    """Cross-validate each least child weight with early stopping; ``chosen`` marks the lowest log-loss."""
    bundle = train_xg(features, folds, params, child_weights, models=(name,), final=False)
    return features.sparkSession.createDataFrame(bundle.trials, CV_SCHEMA)
