"""The baseline job: one-hot encode, median-impute and standardize the raw columns,
fit a class-balanced L2 logistic regression, score the test snapshots, and report
validation quality and permutation importance.

All fitted values (medians, levels, means and scales, class weights) come from
the rows the model is fitted on. The intercept is penalised like a coefficient
(C = 1), and the fit is the exact optimum of that objective.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.functions.columns import threshold_label
from stresslab.operators import metrics as M
from stresslab.operators import prep as P
from stresslab.operators.models import LogisticFit, fit_logistic, risk_drivers
from stresslab.operators.ranking import cumulative_before, hash_order
from stresslab.operators.scores import attach_scores
from stresslab.plans.common import kept, numeric_features, snapshots, stored
from stresslab.plans.preparation import input_names, model_matrix, score_template
from stresslab.session import cut_lineage
from stresslab.sources.sinks import write_score_file, write_table


@dataclass
class Baseline:
    """A fitted baseline: preprocessing values and the logistic fit on standardized inputs."""

    medians: dict
    cols: list
    dummies: list
    scale: dict
    fit: LogisticFit
    names: dict

    def standardized(self, df: DataFrame, keep: list[str]) -> DataFrame:
        matrix = model_matrix(df, self.medians, self.cols, self.dummies, keep)
        return matrix.select(*keep, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in self.scale.items()])

    def score(self, df: DataFrame, keep: list[str], out: str = "probability") -> DataFrame:
        return self.standardized(df, keep).select(*keep, self.fit.probability().alias(out))

    def coefficients(self) -> list[tuple[str, float]]:
        rows = [(self.names[c], b) for c, b in zip(self.fit.features, self.fit.coefficients)]
        return rows + [("intercept", float(self.fit.intercept))]


def fit_baseline(train: DataFrame, label: str = layout.LABEL) -> Baseline:
    """Fit every preprocessing value and the model on ``train``."""
    cols = numeric_features(train)
    medians = {r["column_name"]: r["median"] for r in P.exact_medians(train, cols).collect()}
    dummies = P.one_hot_levels(train, layout.CATEGORICAL)
    matrix = cut_lineage(model_matrix(train, medians, cols, dummies, [layout.ID, label]))
    inputs = [c for c in matrix.columns if c not in (layout.ID, label)]
    scale = {r["column_name"]: (r["mean"], r["scale"]) for r in P.scaler_stats(matrix, inputs).collect()}
    scale = {c: scale[c] for c in inputs}
    weights = {r["label"]: r["weight"] for r in P.class_weights(matrix, label).collect()}
    wcol = F.lit(0.0)
    for k, w in weights.items():
        wcol = F.when(F.col(label) == k, F.lit(w)).otherwise(wcol)
    std = matrix.select(label, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in scale.items()],
                        wcol.alias("__weight"))
    fit = fit_logistic(cut_lineage(std), inputs, label, weight_col="__weight", C=1.0, penalize_intercept=True)
    return Baseline(medians, cols, dummies, scale, fit, input_names(cols, dummies))


def save_baseline(spark: SparkSession, model: Baseline, path: str) -> str:
    """Write a fitted model with all its preparation values as one JSON document; fails where ``path`` exists."""
    fields = {k: v for k, v in vars(model).items() if k != "fit"} | {"fit": vars(model.fit)}
    spark.createDataFrame([(json.dumps(fields),)], "value string").coalesce(1).write.text(path)
    return path


def load_baseline(spark: SparkSession, path: str) -> Baseline:
    """The model that :func:`save_baseline` wrote, with every number as it was."""
    fields = json.loads(spark.read.text(path).first()["value"])
    fields["dummies"] = [tuple(d) for d in fields["dummies"]]
    fields["scale"] = {c: tuple(v) for c, v in fields["scale"].items()}
    return Baseline(**fields | {"fit": LogisticFit(**fields["fit"])})


def save_model_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Fit the baseline on all labelled snapshots and save it for scoring rows that arrive later."""
    return {"model": save_baseline(spark, full_fit(spark, data_dir), f"{out_dir}/model")}


def full_fit(spark: SparkSession, data_dir: str) -> Baseline:
    return kept(spark, data_dir, "all", lambda: fit_baseline(snapshots(spark, data_dir)[0]))


def split_fit(spark: SparkSession, data_dir: str) -> tuple[Baseline, DataFrame]:
    """The baseline fitted on the stratified 80% and its validation probabilities."""
    def build():
        train, _ = snapshots(spark, data_dir)
        split = P.stratified_split(train, layout.LABEL, seed=42)
        split = cut_lineage(split)
        part = split.filter(F.col("split") == "train").drop("split")
        valid = split.filter(F.col("split") == "valid").drop("split")
        model = fit_baseline(part)
        scored = cut_lineage(model.score(valid, [layout.ID, layout.LABEL]))
        return model, valid, scored
    return kept(spark, data_dir, "split", build)


def baseline_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(full_fit(spark, data_dir).coefficients(), "term string, coefficient double")


def score_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = snapshots(spark, data_dir)
    scored = full_fit(spark, data_dir).score(test, [layout.ID])
    return scored.select(layout.ID, F.col("probability").alias(layout.SCORE_LOGLOSS),
                         F.col("probability").alias(layout.SCORE_RAUC))


def customer_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five inputs that raise each test customer's stress probability most, so that staff see why one is flagged."""
    model = full_fit(spark, data_dir)
    terms = {c: (model.names[c], beta) for c, beta in zip(model.fit.features, model.fit.coefficients)}
    standardized = cut_lineage(model.standardized(snapshots(spark, data_dir)[1], [layout.ID]))
    return risk_drivers(standardized, layout.ID, terms)


def baseline_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scored = split_fit(spark, data_dir)
    pred = scored.withColumn("__pred", threshold_label("probability", 0.5))
    report = M.classification_report(pred, layout.LABEL, "__pred")
    auc = M.roc_auc(scored, layout.LABEL, "probability").select("auc").first()["auc"]
    return report.withColumn("roc_auc", F.lit(auc).cast("double"))


def baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, scored = split_fit(spark, data_dir)
    return M.confusion_matrix(scored.withColumn("__pred", threshold_label("probability", 0.5)), layout.LABEL, "__pred")


def baseline_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = score_logistic_baseline(spark, data_dir)
    answers = stored(spark, data_dir, "holdout_labels")
    out = M.evaluate_holdout(scores, answers, layout.ID, layout.SCORE_LOGLOSS, layout.ANSWER_LABEL, eps=1e-15)
    return out.select("rows", F.col("logloss").alias("log_loss"), F.col("auc").alias("roc_auc"))


def permutation_importance_table(model: Baseline, valid: DataFrame, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Mean drop in validation accuracy when one input's values are shuffled among the rows.

    Each repeat draws one permutation: the rows are put in a seeded hash order, and each
    row's donor is the row at the same position of the id order. The donor lends one
    input at a time, so a repeat costs one join of plain rows, whatever the number of
    inputs. The model is linear: the shuffled margin is the margin plus ``beta * (donor - own)``.
    """
    std = cut_lineage(model.standardized(valid, [layout.ID, layout.LABEL]))
    inputs = list(model.scale)
    beta = dict(zip(model.fit.features, model.fit.coefficients))
    base = std.select(layout.ID, layout.LABEL, model.fit.margin().alias("margin"),
                      F.array(*[F.col(c) for c in inputs]).alias("own"))
    base = base.withColumn("__h", hash_order(layout.ID, seed)).withColumn("__one", F.lit(1))
    pos = cumulative_before(base, "__h", ["__one"]).withColumnRenamed("before___one", "pos")
    pos = cut_lineage(pos)
    correct = (threshold_label(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))), 0.5) == F.col(layout.LABEL)).cast("double")
    baseline_acc = pos.agg(F.avg(correct)).first()[0]
    trials = pos.select(layout.ID, layout.LABEL, "margin", "own", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("r"))
    order = trials.select("r", layout.ID, F.xxhash64(F.lit(seed), F.col("r"), F.col(layout.ID)).alias("__k"), F.lit(1).alias("__one"))
    drawn = cumulative_before(order, "__k", ["__one"], ["r"]).select("r", layout.ID, F.col("before___one").alias("pos"))
    paired = trials.join(drawn, ["r", layout.ID]).join(pos.select("pos", F.col("own").alias("donor")), "pos")
    hits = [F.expr(f"avg(IF(CAST(margin + {float(beta[c])!r}D * (donor[{j}] - own[{j}]) >= 0 AS INT) = {layout.LABEL}, 1D, 0D))").alias(f"h{j}")
            for j, c in enumerate(inputs)]
    entries = ", ".join(f"named_struct('name', '{c}', 'acc', h{j})" for j, c in enumerate(inputs))
    acc = cut_lineage(paired.groupBy("r").agg(*hits)).selectExpr("r", f"inline(array({entries}))")
    out = acc.groupBy("name").agg((F.lit(baseline_acc) - F.avg("acc")).alias("importance"),
                                  F.stddev_pop(F.lit(baseline_acc) - F.col("acc")).alias("importance_std"))
    names = model.names
    lookup = valid.sparkSession.createDataFrame([(c, names[c]) for c in inputs], "name string, feature string")
    return out.join(F.broadcast(lookup), "name").select("feature", "importance", "importance_std")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, valid, _ = split_fit(spark, data_dir)
    return kept(spark, data_dir, "perm", lambda: cut_lineage(permutation_importance_table(model, valid)))


def top_feature_importance(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k largest importances, listed in ascending order (ties by name)."""
    top = permutation_importance(spark, data_dir).orderBy(F.col("importance").desc(), "feature").limit(k)
    return top.orderBy("importance", F.col("feature").desc())


def baseline_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The whole baseline: profiles, validation report, importance, scores and holdout evaluation."""
    from stresslab.plans import profiling

    outputs = {
        "table_profile": profiling.table_profile(spark, data_dir),
        "top_missing_columns": profiling.top_missing_columns(spark, data_dir),
        "class_counts": profiling.class_counts(spark, data_dir),
        "feature_histograms": profiling.feature_histograms(spark, data_dir),
        "validation_report": baseline_validation_report(spark, data_dir),
        "confusion_matrix": baseline_confusion(spark, data_dir),
        "permutation_importance": permutation_importance(spark, data_dir),
        "top_feature_importance": top_feature_importance(spark, data_dir),
        "test_evaluation": baseline_test_evaluation(spark, data_dir),
    }
    paths = {name: write_table(df, f"{out_dir}/{name}") for name, df in outputs.items()}
    scores, unscored = attach_scores(score_template(spark, data_dir), score_logistic_baseline(spark, data_dir))
    paths["scores"] = write_score_file(scores, f"{out_dir}/scores")
    paths["unscored_ids"] = write_table(unscored, f"{out_dir}/unscored_ids")
    return paths
