"""Logistic regression fits.

``fit_logistic`` solves the L2-penalised problem exactly with Newton's method
(iteratively reweighted least squares): every iteration is one pass over the
rows in which each partition turns its Arrow batches into NumPy arrays and
returns its gradient and Hessian partials, and ``treeReduce`` sums them on the
executors. Only the d x d system (d = number of inputs) reaches the driver.
Any subset of coefficients can be penalised, the intercept included, which
MLlib's solver cannot do (it gives a constant column a zero coefficient).

``fit_logistic_mllib`` uses MLlib's L-BFGS. MLlib minimises ``(1 / sum w) * sum w_i * loss_i + (regParam / 2) * |beta|^2``.
With ``regParam = 1 / (C * sum w)`` this is the usual ``C``-scaled objective
``sum w_i * loss_i + |beta|^2 / (2 C)``. MLlib never penalises its intercept, so an
intercept that must be penalised is fitted as the coefficient of a constant
feature instead. ``standardization=False`` keeps the penalty on the given scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def risk_drivers(standardized: DataFrame, id_col: str, terms: dict[str, tuple[str, float]], top: int = 5) -> DataFrame:
    """Per row, the ``top`` terms that add most to the log-odds, largest first, ties by name.

    ``terms`` maps each input column to its shown name and coefficient. Only contributions above 0 are
    listed, so a row can have fewer. Every row is worked out by itself, without a shuffle."""
    parts = F.array(*[F.struct((F.col(c) * F.lit(-float(beta))).alias("less"), F.lit(name).alias("term"))
                      for c, (name, beta) in terms.items()])
    ranked = F.slice(F.array_sort(F.filter(parts, lambda part: part["less"] < 0)), 1, top)
    return standardized.select(id_col, F.posexplode(ranked).alias("place", "part")).select(
        id_col, (F.col("place") + 1).alias("position"), F.col("part.term").alias("term"),
        (-F.col("part.less")).alias("contribution"))


@dataclass
class LogisticFit:
    """Fitted coefficients of a logistic regression, by input name."""

    features: list[str]
    coefficients: list[float]
    intercept: float

    def margin(self) -> Column:
        total = F.lit(float(self.intercept))
        for name, beta in zip(self.features, self.coefficients):
            total = total + F.lit(float(beta)) * F.col(name).cast("double")
        return total

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def rows(self) -> list[tuple[str, float]]:
        return list(zip(self.features, self.coefficients)) + [("intercept", float(self.intercept))]


def _newton_partials(d: int, beta_bc):
    import numpy as np
    import pyarrow as pa

    def run(batches):
        beta = beta_bc.value
        g = np.zeros(d)
        h = np.zeros((d, d))
        loss = 0.0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.asarray(batch.column("x").flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(-1, d - 1)
            x = np.hstack([x, np.ones((x.shape[0], 1))])
            y = batch.column("y").to_numpy(zero_copy_only=False).astype(float)
            w = batch.column("w").to_numpy(zero_copy_only=False).astype(float)
            m = x @ beta
            p = 1.0 / (1.0 + np.exp(-m))
            g += x.T @ (w * (p - y))
            h += (x * (w * p * (1.0 - p))[:, None]).T @ x
            loss += float(np.sum(w * (np.logaddexp(0.0, m) - y * m)))
        yield pa.RecordBatch.from_pydict({"g": [g.tolist()], "h": [h.ravel().tolist()], "loss": [loss]})

    return run


def fit_logistic(df: DataFrame, features: list[str], label: str, weight_col: str | None = None, C: float = 1.0,
                 penalize_intercept: bool = False, max_iter: int = 100, tol: float = 1e-10) -> LogisticFit:
    """Minimise ``sum w_i * loss_i + (|beta|^2 [+ b^2]) / (2 C)`` exactly with distributed Newton steps."""
    import numpy as np

    spark = df.sparkSession
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    rows = df.select(F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                     F.col(label).cast("double").alias("y"), w.alias("w"))
    d = len(features) + 1
    penalty = np.full(d, 1.0 / C)
    if not penalize_intercept:
        penalty[-1] = 0.0
    beta = np.zeros(d)
    sc = spark.sparkContext
    for _ in range(max_iter):
        bc = sc.broadcast(beta)
        parts = rows.mapInArrow(_newton_partials(d, bc), "g array<double>, h array<double>, loss double")
        g, h, _loss = parts.rdd.map(lambda r: (np.array(r["g"]), np.array(r["h"]), r["loss"])).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]))
        bc.unpersist()
        grad = g + penalty * beta
        hess = h.reshape(d, d) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(beta))):
            break
    return LogisticFit(list(features), [float(v) for v in beta[:-1]], float(beta[-1]))


def fit_logistic_mllib(df: DataFrame, features: list[str], label: str, weight_col: str | None = None, C: float = 1.0,
                       max_iter: int = 1000, tol: float = 1e-12) -> LogisticFit:
    """MLlib L-BFGS fit with an unpenalised intercept and ``regParam = 1 / (C * sum w)``."""
    cols = list(features)
    staged = df.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(label).cast("double").alias("__y"),
                       *([F.col(weight_col).cast("double").alias("__w")] if weight_col else []))
    assembled = VectorAssembler(inputCols=cols, outputCol="__features", handleInvalid="error").transform(staged)
    total_weight = assembled.agg(F.sum("__w") if weight_col else F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(featuresCol="__features", labelCol="__y", regParam=1.0 / (C * float(total_weight)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    if weight_col:
        lr = lr.setWeightCol("__w")
    model = lr.fit(assembled)
    return LogisticFit(cols, [float(x) for x in model.coefficients.toArray()], float(model.intercept))


def probability_of_one(column: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(column))[1]
