"""Scoring jobs with boosted trees: the full stack, the three-model ensemble, the fast blend,
and scoring raw-feed customers.

Each job is one entry point taking the input folder and an output folder. The
query functions run the job into the shared scratch folder and return its main
table. Fitted results are kept per input folder within a process, so the queries
that share a job's models do not fit them again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.functions.columns import clip_probability, zero_non_finite_sql
from stresslab.operators import blend as B
from stresslab.operators import prep as P
from stresslab.operators.boosting import BoostConfig, BoostedModel, assemble, fit_boosted, fit_fixed_rounds
from stresslab.operators.features import build_features, union_snapshots
from stresslab.operators.metrics import assert_unique, auc_and_logloss
from stresslab.operators.models import fit_logistic, probability_of_one
from stresslab.operators.ranking import percentile_rank
from stresslab.operators.scores import score_ranges
from stresslab.plans.common import kept, snapshots
from stresslab.plans.features import clean_features
from stresslab.plans.ledger import built_snapshots
from stresslab.session import cut_lineage, scratch_path
from stresslab.sources.sinks import write_json_document, write_json_report, write_score_file, write_table

# Model settings: depth, learning rate, round limit, stopping metric and patience,
# seed, row and feature sampling, and leaf size. Trees are limited by depth, not by
# their number of leaves; leaf L1, random strength and bagging temperature are not offered.
FULL_MODEL_1 = BoostConfig("model_1", max_depth=8, learning_rate=0.04, rounds=1800, seed=42, metric="auc", patience=150)
FULL_MODEL_2 = BoostConfig("model_2", max_depth=5, learning_rate=0.03, rounds=2200, seed=42, metric="auc", patience=150,
                           row_share=0.85, feature_share=0.75, min_rows_per_leaf=80)
FULL = [(FULL_MODEL_1, "target"), (FULL_MODEL_2, "ordinal")]  # with the encoding of the categories
ENSEMBLE = [
    BoostConfig("m1", max_depth=8, learning_rate=0.06, rounds=1100, seed=42, metric="auc", patience=120),
    BoostConfig("m2", max_depth=7, learning_rate=0.07, rounds=1000, seed=43, metric="logloss", patience=120),
    BoostConfig("m3", max_depth=6, learning_rate=0.08, rounds=900, seed=44, metric="auc", patience=120),
]
FAST = [
    BoostConfig("fast_1", max_depth=7, learning_rate=0.08, rounds=900, seed=42, patience=None),
    BoostConfig("fast_2", max_depth=8, learning_rate=0.07, rounds=1100, seed=43, patience=None),
]
MIN_ROUNDS = 250  # the least round count that a fit without early stopping is given


def fit_names(fit, names: list[str]):
    """The same fitted stacker applied to differently named score columns (validation -> test)."""
    from stresslab.operators.models import LogisticFit

    return LogisticFit(list(names), list(fit.coefficients), fit.intercept)


def encoded_frames(train_part: DataFrame, others: dict[str, DataFrame], categorical: list[str],
                   encoding: str, labelled: DataFrame | None = None) -> tuple[dict[str, DataFrame], list[str]]:
    """Feature tables with the categories replaced by numbers fitted on ``train_part``.

    Level codes, which hold nothing of the labels, are fitted on all ``labelled`` rows, so that a level has the
    same code whichever rows a model is trained on.

    'target': smoothed label means, out of fold for the training rows; 'ordinal':
    code-point-ordered level codes; 'none': the categories are dropped. Encodings
    are applied with broadcast lookups, so no feature table is shuffled.
    """
    feats = [c for c in train_part.columns if c not in (layout.ID, layout.LABEL, "split", *categorical)]
    frames = {"train": train_part, **others}
    if encoding == "none":
        return {k: v.drop(*categorical) for k, v in frames.items()}, feats
    if encoding == "ordinal":
        levels = P.category_levels(train_part if labelled is None else labelled, categorical, fill=P.UNKNOWN)
        out = {k: P.ordinal_encode(v, levels, categorical, suffix="__code").drop(*categorical) for k, v in frames.items()}
        return out, feats + [f"{c}__code" for c in categorical]
    table, prior = P.fit_target_encoding(train_part, categorical, layout.LABEL)
    table = cut_lineage(table)
    out = {k: P.apply_target_encoding(v, table, prior, categorical, out_of_fold=(k == "train")).drop(*categorical)
           for k, v in frames.items()}
    return out, feats + [f"{c}__target" for c in categorical]


def vectors(df: DataFrame, feats: list[str]) -> DataFrame:
    """(ID, y, features) with non-finite numbers zeroed; ``y`` is NULL where there is no label."""
    y = f"CAST({layout.LABEL} AS DOUBLE)" if layout.LABEL in df.columns else "CAST(NULL AS DOUBLE)"
    cleaned = df.selectExpr(layout.ID, f"{y} AS y", *[zero_non_finite_sql(c) for c in feats])
    return cut_lineage(assemble(cleaned, feats, [layout.ID, "y"]))


def model_inputs(train_feats: DataFrame, test_feats: DataFrame, encoding: str, validate: bool = True,
                 seed: int = 42) -> dict[str, DataFrame]:
    """Vector frames (ID, features, y) for the training part, validation part and test rows.

    The split is a per-row projection (the row's id hash against its class cutoff).
    """
    if validate:
        cutoffs = P.split_cutoffs(train_feats.select(layout.ID, layout.LABEL), layout.LABEL, seed=seed)
        labelled = train_feats.withColumn("split", P.split_column(layout.LABEL, cutoffs, seed=seed))
        train_part = labelled.filter(F.col("split") == "train").drop("split")
        others = {"valid": labelled.filter(F.col("split") == "valid").drop("split"), "test": test_feats}
    else:
        train_part, others = train_feats, {"test": test_feats}
    frames, feats = encoded_frames(train_part, others, layout.CATEGORICAL, encoding, labelled=train_feats)
    return {k: vectors(v, feats) for k, v in frames.items()}


def full_features(spark: SparkSession, data_dir: str, flow_trends: bool) -> tuple[DataFrame, DataFrame]:
    """Train and test feature tables with categories named and non-finite numbers zeroed."""
    train, test = snapshots(spark, data_dir)
    assert_unique(train, layout.ID, "train_snapshots")
    assert_unique(test, layout.ID, "test_snapshots")
    both = cut_lineage(clean_features(build_features(union_snapshots(train, test), flow_trends=flow_trends)))
    labelled = F.col(layout.LABEL).isNotNull()
    return both.filter(labelled), both.filter(~labelled).drop(layout.LABEL)


def _scores(model, frame: DataFrame, name: str) -> DataFrame:
    return model.predict(frame, out=name).select(layout.ID, "y", name)


def _model_summary(model, frame: DataFrame, score: str, eps: float, fallback: int, floor: int = 0) -> dict:
    metrics = auc_and_logloss(frame, "y", score, eps).first()
    best = model.kept - 1
    reported = best if best > 0 else fallback
    return {"valid_auc": metrics["auc"], "valid_logloss": metrics["logloss"], "best_iteration": max(reported, floor),
            "best_iteration_raw": best, "trees_fitted": len(model.trees), "trees_kept": model.kept}


def full_frames(spark: SparkSession, data_dir: str, number: int) -> dict[str, DataFrame]:
    """Vector frames of the 503 features for one model of the full job, split into training, validation and test rows."""
    def build():
        train, test = kept(spark, data_dir, "full features", lambda: full_features(spark, data_dir, flow_trends=True))
        return model_inputs(train, test, FULL[number][1])
    return kept(spark, data_dir, f"full frames {number}", build)


def full_model(spark: SparkSession, data_dir: str, number: int):
    """One early-stopped model of the full job. Each is kept by itself, so a query fits only what it needs."""
    def build():
        frames = full_frames(spark, data_dir, number)
        return fit_boosted(frames["train"], FULL[number][0], frames["valid"])
    return kept(spark, data_dir, f"full model {number}", build)


def full_stack_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Two early-stopped boosted models on the 503 features, a logistic stacker and a tuned rank blend."""
    frames_1, frames_2 = (full_frames(spark, data_dir, number) for number in range(len(FULL)))
    with ThreadPoolExecutor(len(FULL)) as pool:  # the fits are independent; Spark runs their jobs side by side
        m1, m2 = pool.map(lambda number: full_model(spark, data_dir, number), range(len(FULL)))
    valid = _scores(m1, frames_1["valid"], "v1").join(_scores(m2, frames_2["valid"], "v2").drop("y"), layout.ID)
    test = _scores(m1, frames_1["test"], "p1").join(_scores(m2, frames_2["test"], "p2").drop("y"), layout.ID)
    valid, test = cut_lineage(valid), cut_lineage(test)
    eps = 1e-6
    linear = B.linear_blend_search(valid, "y", "v1", "v2", steps=80, eps=eps).collect()
    ranked = B.rank_blend_search(valid, "y", "v1", "v2", steps=80, eps=eps).collect()
    stacker = fit_logistic(valid, ["v1", "v2"], "y", C=1.0)
    stacked_valid = valid.withColumn("s", stacker.probability())
    w = [r for r in ranked if r["criterion"] == "best_auc"][0]["weight"]
    test_stacker = fit_names(stacker, ["p1", "p2"])
    scored = test.withColumn(layout.SCORE_LOGLOSS, clip_probability(test_stacker.probability(), eps))
    scored = percentile_rank(percentile_rank(scored, "p1", "__r1"), "p2", "__r2")
    scored = scored.withColumn(layout.SCORE_RAUC, clip_probability(F.lit(w) * F.col("__r1") + F.lit(1 - w) * F.col("__r2"), eps))
    scores = cut_lineage(scored.select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC, "p1", "p2"))
    s1 = _model_summary(m1, valid.withColumnRenamed("v1", "s1"), "s1", eps, 600)
    s2 = _model_summary(m2, valid.withColumnRenamed("v2", "s2"), "s2", eps, 600)
    st = auc_and_logloss(stacked_valid, "y", "s", eps).first()
    rows = [
        ("model_1", None, s1["valid_auc"], s1["valid_logloss"], s1["best_iteration"]),
        ("model_2", None, s2["valid_auc"], s2["valid_logloss"], s2["best_iteration"]),
    ]
    for prefix, found in (("linear", linear), ("rank", ranked)):
        for r in found:
            rows.append((f"{prefix}_{r['criterion']}", r["weight"], r["auc"], r["logloss"], None))
    rows.append(("stacker", None, st["auc"], st["logloss"], None))
    report = spark.createDataFrame(rows, "entry string, weight double, valid_auc double, valid_logloss double, "
                                         "best_iteration bigint")
    score_path = write_score_file(scores.select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC), f"{out_dir}/scores")
    nested = {r[0]: {"weight": r[1], "valid_auc": r[2], "valid_logloss": r[3], "best_iteration": r[4]} for r in rows}
    nested["score_file"] = score_path
    write_json_document(spark, nested, f"{out_dir}/training_report")
    return {"scores": scores, "report": report, "models": (m1, m2), "report_json": nested}


def _full(spark: SparkSession, data_dir: str) -> dict:
    return kept(spark, data_dir, "full", lambda: full_stack_job(spark, data_dir, scratch_path(spark, "full-stack")))


def score_full_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full(spark, data_dir)["scores"].select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC)


def full_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full(spark, data_dir)["report"]


def _full_model_scores(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    """Test scores of one model of the full job, with its number of trees."""
    model = full_model(spark, data_dir, number)
    scores = _scores(model, full_frames(spark, data_dir, number)["test"], "probability")
    return scores.select(layout.ID, "probability", F.lit(model.kept).cast("int").alias("trees"))


def boosted_early_stop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_model_scores(spark, data_dir, 0)


def boosted_sampled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_model_scores(spark, data_dir, 1)


def ensemble_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Vector frames of the 467 features, split into training, validation and test rows."""
    return kept(spark, data_dir, "ensemble frames",
                 lambda: model_inputs(*full_features(spark, data_dir, flow_trends=False), "target"))


def ensemble_model(spark: SparkSession, data_dir: str, number: int):
    """One early-stopped model of the ensemble. Each is kept by itself, so a query fits only what it needs."""
    def build():
        frames = ensemble_frames(spark, data_dir)
        return fit_boosted(frames["train"], ENSEMBLE[number], frames["valid"], track_train_loss=ENSEMBLE[number].name == "m3")
    return kept(spark, data_dir, f"ensemble model {number}", build)


def ensemble_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Three early-stopped models on the 467 features, a logistic stacker and a searched three-way rank blend."""
    frames = ensemble_frames(spark, data_dir)
    eps = 1e-7
    with ThreadPoolExecutor(len(ENSEMBLE)) as pool:
        models = list(pool.map(lambda number: ensemble_model(spark, data_dir, number), range(len(ENSEMBLE))))
    valid, test = None, None
    for i, model in enumerate(models, start=1):
        v = _scores(model, frames["valid"], f"v{i}")
        p = _scores(model, frames["test"], f"p{i}").drop("y")
        valid = v if valid is None else valid.join(v.drop("y"), layout.ID)
        test = p if test is None else test.join(p, layout.ID)
    valid, test = cut_lineage(valid), cut_lineage(test)
    weights = B.rank_weight_search(valid, "y", ["v1", "v2", "v3"]).first()
    stacker = fit_logistic(valid, ["v1", "v2", "v3"], "y", C=1.0)
    scored = test.withColumn(layout.SCORE_LOGLOSS, clip_probability(fit_names(stacker, ["p1", "p2", "p3"]).probability(), eps))
    for i in (1, 2, 3):
        scored = percentile_rank(scored, f"p{i}", f"__r{i}")
    rank = sum((F.lit(weights[f"w{i}"]) * F.col(f"__r{i}") for i in (1, 2, 3)), F.lit(0.0))
    scored = scored.withColumn(layout.SCORE_RAUC, clip_probability(rank, eps))
    scores = cut_lineage(scored.select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC, "p1", "p2", "p3"))
    main = scores.select(layout.ID, F.col(layout.SCORE_LOGLOSS).alias("__S"), F.col(layout.SCORE_RAUC).alias("__R"),
                         "p1", "p2", "p3")
    alt = cut_lineage(B.shrink_to_mean(main, "__S", "__R", ["p1", "p2", "p3"], eps=eps).select(
        layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC))
    summaries = []
    for i, (cfg, model) in enumerate(zip(ENSEMBLE, models), start=1):
        s = _model_summary(model, valid.withColumnRenamed(f"v{i}", "s"), "s", eps, cfg.rounds, floor=MIN_ROUNDS)
        summaries.append((cfg.name, cfg.metric, s))
    write_score_file(scores.select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC), f"{out_dir}/scores")
    write_score_file(alt, f"{out_dir}/scores_alt")
    report = spark.createDataFrame(
        [(name, metric, s["valid_auc"], s["valid_logloss"], s["best_iteration"], s["trees_fitted"])
         for name, metric, s in summaries],
        "model string, metric string, valid_auc double, valid_logloss double, best_iteration bigint, trees_fitted bigint")
    write_json_report(report, f"{out_dir}/model_report")
    stacked = auc_and_logloss(valid.withColumn("s", stacker.probability()), "y", "s", eps).first()
    blend = spark.createDataFrame(
        [(stacked["logloss"], weights["auc"], weights["w1"], weights["w2"], weights["w3"])],
        "stacked_logloss double, rank_blend_auc double, w1 double, w2 double, w3 double")
    write_json_report(blend, f"{out_dir}/blend_report")
    return {"scores": scores, "alt": alt, "models": models, "summaries": summaries, "blend": blend}


def _ensemble(spark: SparkSession, data_dir: str) -> dict:
    return kept(spark, data_dir, "ensemble", lambda: ensemble_job(spark, data_dir, scratch_path(spark, "ensemble")))


def score_three_model_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ensemble(spark, data_dir)["scores"].select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC)


def ensemble_alternate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ensemble(spark, data_dir)["alt"]


def ensemble_blend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss of the stacked score, AUC of the rank blend, and the rank weights applied to the test rows."""
    return _ensemble(spark, data_dir)["blend"]


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    ens = _ensemble(spark, data_dir)
    rows = [(name, metric, s["best_iteration_raw"], s["trees_fitted"], s["best_iteration"]) for name, metric, s in ens["summaries"]]
    return spark.createDataFrame(rows, "model string, metric string, best_iteration int, trees_fitted int, reported int")


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the ensemble's third model after each round; fits that model only."""
    model = ensemble_model(spark, data_dir, 2)
    rows = [(r["iteration"], r.get("train_logloss"), r.get("valid_auc"), r.get("valid_logloss")) for r in model.curve]
    return spark.createDataFrame(rows, "iteration int, train_logloss double, valid_auc double, valid_logloss double")


def fast_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Vector frames of the fast job: every feature coerced to a number, all labelled rows for training."""
    train, test = snapshots(spark, data_dir)
    assert_unique(train, layout.ID, "train_snapshots")
    assert_unique(test, layout.ID, "test_snapshots")
    # Cut here, or the planner inlines the stacked feature expressions into every coerced column.
    both = cut_lineage(build_features(union_snapshots(train, test)))
    feats = [c for c in both.columns if c not in (layout.ID, layout.LABEL)]
    coerced = P.coerce_numeric(both, feats).select(layout.ID, F.col(layout.LABEL).cast("double").alias("y"), *feats)
    vectors = cut_lineage(assemble(coerced, feats, [layout.ID, "y"]))
    return {"train": vectors.filter(F.col("y").isNotNull()), "test": vectors.filter(F.col("y").isNull())}


def _fast_scores(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    """Test scores of one fixed-round model. Each model is kept by itself, so a query fits only what it returns."""
    def build() -> DataFrame:
        frames = kept(spark, data_dir, "fast frames", lambda: fast_frames(spark, data_dir))
        model = fit_fixed_rounds(frames["train"], FAST[number])
        return cut_lineage(model.transform(frames["test"]).select(layout.ID, probability_of_one().alias(f"p{number + 1}")))
    return kept(spark, data_dir, f"fast model {number}", build)


def fast_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Two fixed-round models on all labelled rows, combined by fixed linear and rank blends."""
    kept(spark, data_dir, "fast frames", lambda: fast_frames(spark, data_dir))
    with ThreadPoolExecutor(len(FAST)) as pool:  # the fits are independent; Spark runs their jobs side by side
        first, second = pool.map(lambda number: _fast_scores(spark, data_dir, number), range(len(FAST)))
    eps = 1e-7
    scored = first.join(second, layout.ID).withColumn(layout.SCORE_LOGLOSS, B.linear_blend(["p1", "p2"], [0.7, 0.3], eps=eps))
    scored = B.rank_blend(scored, ["p1", "p2"], [0.5, 0.5], layout.SCORE_RAUC, eps=eps)
    scores = cut_lineage(scored)
    ranges = score_ranges(scores, ["p1", "p2", layout.SCORE_LOGLOSS, layout.SCORE_RAUC])
    write_json_report(ranges, f"{out_dir}/score_ranges")
    write_score_file(scores.select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC), f"{out_dir}/scores")
    return {"scores": scores, "ranges": ranges}


def _fast(spark: SparkSession, data_dir: str) -> dict:
    return kept(spark, data_dir, "fast", lambda: fast_job(spark, data_dir, scratch_path(spark, "fast")))


def score_fast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fast(spark, data_dir)["scores"].select(layout.ID, layout.SCORE_LOGLOSS, layout.SCORE_RAUC)


def boosted_fixed_rounds_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fast_scores(spark, data_dir, 0).select(layout.ID, F.col("p1").alias("probability"))


def ledger_rounds(spark: SparkSession, data_dir: str) -> dict:
    """Round count for the raw-feed model: the ensemble's third model has its settings and stops early on a holdout."""
    def build() -> dict:
        model = ensemble_model(spark, data_dir, 2)
        valid = _scores(model, ensemble_frames(spark, data_dir)["valid"], "s")
        return _model_summary(model, valid, "s", 1e-7, ENSEMBLE[2].rounds, floor=MIN_ROUNDS)
    return kept(spark, data_dir, "ledger rounds", build)


def score_ledger_customers_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    found = ledger_rounds(spark, data_dir)
    row = (found["best_iteration_raw"], found["trees_fitted"], found["best_iteration"], found["valid_auc"], found["valid_logloss"])
    return spark.createDataFrame(
        [row], "best_iteration int, trees_fitted int, rounds int, valid_auc double, valid_logloss double")


@dataclass(frozen=True)
class SnapshotModel:
    """Boosted trees with the category encoding they were fitted with; scores any snapshots, equal ones equally."""

    encoding: DataFrame
    prior: float
    features: list[str]
    trees: BoostedModel

    def score(self, table: DataFrame, out: str) -> DataFrame:
        """(ID, ``out``): the probability of stress of each row of a table of :func:`snapshot_features`."""
        encoded = P.apply_target_encoding(table, self.encoding, self.prior, layout.CATEGORICAL, out_of_fold=False)
        return self.trees.transform(vectors(encoded, self.features)).select(layout.ID, probability_of_one().alias(out))


def snapshot_features(built: DataFrame) -> DataFrame:
    """The 467 features of each snapshot, stored: otherwise the planner inlines their expressions into every encoded column."""
    return cut_lineage(clean_features(build_features(built)))


def fit_snapshot_model(table: DataFrame, rounds: int) -> SnapshotModel:
    """Fit the raw-feed model on the features of all labelled snapshots, for a fixed number of rounds."""
    encoding, prior = P.fit_target_encoding(table, layout.CATEGORICAL, layout.LABEL)
    encoding = cut_lineage(encoding)
    encoded = P.apply_target_encoding(table, encoding, prior, layout.CATEGORICAL, out_of_fold=True).drop(*layout.CATEGORICAL)
    features = [c for c in encoded.columns if c not in (layout.ID, layout.LABEL)]
    trees = fit_fixed_rounds(vectors(encoded, features), replace(ENSEMBLE[2], name="ledger", rounds=rounds, patience=None))
    return SnapshotModel(encoding, prior, features, trees)


def ledger_model(spark: SparkSession, data_dir: str) -> SnapshotModel:
    """The model that scores raw-feed customers, fitted on the labelled snapshots."""
    return kept(spark, data_dir, "ledger model", lambda: fit_snapshot_model(
        snapshot_features(snapshots(spark, data_dir)[0]), ledger_rounds(spark, data_dir)["best_iteration"]))


def ledger_scoring_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build snapshots from the raw feed, fit on the labelled snapshots, score every profiled customer."""
    built = spark.read.parquet(write_table(built_snapshots(spark, data_dir), f"{out_dir}/built_snapshots"))
    scores = ledger_model(spark, data_dir).score(snapshot_features(built), "stress_probability").withColumnRenamed(layout.ID, "customer_id")
    return spark.read.parquet(write_table(scores, f"{out_dir}/scores"))


def score_ledger_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept(spark, data_dir, "ledger", lambda: ledger_scoring_job(spark, data_dir, scratch_path(spark, "ledger-scores")))
