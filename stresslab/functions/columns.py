"""Scalar Column builders shared by the operators.

Missing means NULL; NaN is turned into NULL where a statistic needs it, and
infinities are tested for explicitly because ``fillna`` leaves them alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_nan_or_null(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_infinite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (F.abs(c.cast("double")) == F.lit(INF))


def is_non_finite(c: str | Column) -> Column:
    """NaN, +Infinity or -Infinity (not NULL)."""
    c = col(c)
    return c.isNotNull() & (F.isnan(c) | (F.abs(c.cast("double")) == F.lit(INF)))


def is_missing_or_non_finite(c: str | Column) -> Column:
    """NULL, NaN, +Infinity or -Infinity."""
    c = col(c)
    return F.coalesce(is_nan_or_null(c) | (F.abs(c.cast("double")) == F.lit(INF)), F.lit(True))


def finite_or_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(is_missing_or_non_finite(c), F.lit(None)).otherwise(c.cast("double"))


def zero_non_finite(c: str | Column) -> Column:
    """NULL, NaN and infinities become 0.0; finite values are kept."""
    c = col(c)
    return F.when(is_missing_or_non_finite(c), F.lit(0.0)).otherwise(c.cast("double"))


def safe_divide(a: str | Column, b: str | Column, eps: float = 1.0) -> Column:
    """``a / (|b| + eps)``; eps is always added, and a missing input gives a missing result."""
    return col(a) / (F.abs(col(b)) + F.lit(eps))


def clip_probability(p: str | Column, eps: float) -> Column:
    """Clamp to ``[eps, 1 - eps]``; NULL stays NULL (``least(greatest(NULL, ...))`` would not)."""
    p = col(p)
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def sigmoid(x: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


def threshold_label(p: str | Column, threshold: float = 0.5) -> Column:
    """1 when ``p >= threshold``, else 0."""
    return (col(p) >= F.lit(threshold)).cast("int")


def sum_present(cols: list[Column]) -> Column:
    """Sum with missing terms counted as 0 (an all-missing sum is 0)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(nan_to_null(c).cast("double"), F.lit(0.0))
    return total


def zero_non_finite_sql(name: str) -> str:
    """SQL form of :func:`zero_non_finite` for one column, aliased to its name."""
    quoted = "`" + name.replace("`", "``") + "`"
    value = f"CAST({quoted} AS DOUBLE)"
    return (f"CASE WHEN {value} IS NULL OR isnan({value}) OR abs({value}) = double('inf') THEN 0D "
            f"ELSE {value} END AS {quoted}")
