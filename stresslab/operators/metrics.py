"""Exact evaluation aggregates: ROC AUC, log loss, confusion counts, classification report.

All take optional grouping columns so one job can score many models, segments
or blend candidates. AUC is exact (ties count half): rows are reduced to one
per distinct (group, score) with positive and negative counts, and the
negatives below each score come from :func:`ranking.cumulative_before`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stresslab.functions.columns import clip_probability
from stresslab.operators.ranking import cumulative_before

EXACT = "decimal(38,0)"


def roc_auc(df: DataFrame, label: str, score: str, group_cols: list[str] | None = None,
            logloss_eps: float | None = None, with_logloss: bool = False) -> DataFrame:
    """Per group: rows, positives, auc, and ``auc_num`` = 2 * P * N * auc as an exact integer.

    auc is NULL when a group lacks either class. ``auc_num`` lets callers compare
    candidates scored on the same rows without rounding. With ``with_logloss`` the
    same pass adds ``logloss`` (probabilities clipped to [eps, 1 - eps] when
    ``logloss_eps`` is given): the loss of a row depends only on its label and
    score, so it is summed per distinct score.
    """
    group_cols = list(group_cols or [])
    y = F.col(label).cast("bigint")
    counts = df.filter(F.col(score).isNotNull()).groupBy(*group_cols, score).agg(
        F.sum(y).alias("__pos"), F.sum(1 - y).alias("__neg")
    )
    return auc_of_counts(counts, score, group_cols, logloss_eps, with_logloss)


def auc_of_counts(counts: DataFrame, score: str, group_cols: list[str], logloss_eps: float | None = None,
                  with_logloss: bool = False) -> DataFrame:
    """:func:`roc_auc` from one row per group and distinct score, with its rows of label 1 in ``__pos`` and of 0 in ``__neg``."""
    cum = cumulative_before(counts, score, ["__neg"], group_cols)
    term = F.col("__pos").cast(EXACT) * (2 * F.col("before___neg") + F.col("__neg")).cast(EXACT)
    aggs = [
        F.sum(F.col("__pos") + F.col("__neg")).cast("bigint").alias("rows"),
        F.sum("__pos").cast("bigint").alias("positives"),
        F.sum("__neg").cast("bigint").alias("__n"),
        F.sum(term).cast(EXACT).alias("auc_num"),
    ]
    if with_logloss:
        p = F.col(score).cast("double")
        if logloss_eps is not None:
            p = clip_probability(p, logloss_eps)
        loss = F.col("__pos") * -F.log(p) + F.col("__neg") * -F.log(F.lit(1.0) - p)
        loss = F.when(F.col("__pos") == 0, F.col("__neg") * -F.log(F.lit(1.0) - p)).when(
            F.col("__neg") == 0, F.col("__pos") * -F.log(p)).otherwise(loss)
        aggs.append(F.sum(loss).alias("__loss"))
    agg = cum.groupBy(*group_cols).agg(*aggs)
    denom = 2.0 * F.col("positives").cast("double") * F.col("__n").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("__n") > 0), F.col("auc_num").cast("double") / denom)
    extra = [(F.col("__loss") / F.col("rows")).alias("logloss")] if with_logloss else []
    return agg.select(*group_cols, "rows", "positives", auc.alias("auc"), *extra, "auc_num")


def row_log_loss(label: str | Column, p: str | Column, eps: float | None = None) -> Column:
    """``-(y ln p + (1 - y) ln(1 - p))`` for one row, after clipping p to [eps, 1 - eps].

    Without ``eps`` the smallest step of a double at 1 is used, so a certain but wrong row keeps a finite loss."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(p) if isinstance(p, str) else p
    p = clip_probability(p, 2.0**-52 if eps is None else eps)
    return -F.when(y == 1, F.log(p)).otherwise(F.log(F.lit(1.0) - p))


def log_loss(df: DataFrame, label: str, p: str, eps: float | None = None,
             group_cols: list[str] | None = None) -> DataFrame:
    """Mean natural-log cross-entropy per group."""
    group_cols = list(group_cols or [])
    return df.filter(F.col(p).isNotNull()).groupBy(*group_cols).agg(
        F.avg(row_log_loss(label, p, eps)).alias("logloss")
    )


def auc_and_logloss(df: DataFrame, label: str, score: str, eps: float | None = None,
                    group_cols: list[str] | None = None) -> DataFrame:
    """rows, positives, auc and logloss per group in one pass."""
    return roc_auc(df, label, score, group_cols, logloss_eps=eps, with_logloss=True)


def confusion_matrix(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Four rows (actual, predicted) in {0, 1} x {0, 1} with their counts, 0 when none."""
    counts = df.agg(*[
        F.count(F.when((F.col(label) == a) & (F.col(predicted) == p), F.lit(1))).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("rows"))
             for a in (0, 1) for p in (0, 1)]
    return counts.select(F.inline(F.array(*cells)))


def classification_report(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Any 0/0 ratio is 0. Built from the four confusion counts in one aggregate.
    """
    counts = df.agg(*[
        F.count(F.when((F.col(label) == a) & (F.col(predicted) == p), F.lit(1))).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    c = F.col
    stats = {}
    for k, other in ((0, 1), (1, 0)):
        tp = c(f"c{k}{k}")
        predicted_k = c(f"c{k}{k}") + c(f"c{other}{k}")
        actual_k = c(f"c{k}{k}") + c(f"c{k}{other}")
        prec = ratio(tp, predicted_k)
        rec = ratio(tp, actual_k)
        stats[k] = (prec, rec, ratio(2 * prec * rec, prec + rec), actual_k)
    total = c("c00") + c("c01") + c("c10") + c("c11")
    accuracy = ratio(c("c00") + c("c11"), total)

    def row(name: str, prec: Column | None, rec: Column | None, f1: Column, support: Column) -> Column:
        none = F.lit(None).cast("double")
        return F.struct(F.lit(name).alias("row"),
                        (prec if prec is not None else none).alias("precision"),
                        (rec if rec is not None else none).alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    s0, s1 = stats[0], stats[1]
    w0 = ratio(s0[3], total)
    w1 = ratio(s1[3], total)
    rows = [
        row("0", s0[0], s0[1], s0[2], s0[3]),
        row("1", s1[0], s1[1], s1[2], s1[3]),
        row("accuracy", None, None, accuracy, total),
        row("macro avg", (s0[0] + s1[0]) / 2, (s0[1] + s1[1]) / 2, (s0[2] + s1[2]) / 2, total),
        row("weighted avg", w0 * s0[0] + w1 * s1[0], w0 * s0[1] + w1 * s1[1], w0 * s0[2] + w1 * s1[2], total),
    ]
    return counts.select(F.inline(F.array(*rows)))


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when ``key`` repeats: a join on it would multiply rows."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} has repeated {key} values, e.g. {dup[0][key]!r}")


def evaluate_holdout(scores: DataFrame, answers: DataFrame, id_col: str, score: str, answer_label: str,
                     eps: float = 1e-6) -> DataFrame:
    """Log loss and AUC of scores against an answer table, inner-joined on the id."""
    assert_unique(scores, id_col, "score table")
    assert_unique(answers, id_col, "answer table")
    joined = scores.select(id_col, score).join(answers.select(id_col, F.col(answer_label).alias("__y")), id_col)
    out = auc_and_logloss(joined, "__y", score, eps)
    return out.select("rows", "positives", "auc", "logloss")
