"""Row-wise trend statistics of one month family, as SQL expressions.

A family is a list of columns ordered newest to oldest. NULL and NaN are
missing, infinities follow IEEE arithmetic and a NaN result becomes NULL.

The statistics are built in stages so each expression stays small and is
evaluated once: cleaned copies of the inputs, then counts and sums, then means,
then the figures built on the means (deviation, gap, ratio). Expressions are
SQL strings so a 500-column table is planned in one parse per column rather
than thousands of driver-side calls.
"""

from __future__ import annotations


def q(name: str) -> str:
    """Quote an identifier for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def clean_name(column: str) -> str:
    return f"__x_{column}"


def clean_expr(column: str) -> str:
    """The column as double with NaN turned into NULL."""
    return f"nanvl(CAST({q(column)} AS DOUBLE), CAST(NULL AS DOUBLE)) AS {q(clean_name(column))}"


def _count(cols: list[str]) -> str:
    return "(" + " + ".join(f"IF({q(clean_name(c))} IS NULL, 0, 1)" for c in cols) + ")"


def _sum(cols: list[str]) -> str:
    return "(" + " + ".join(f"coalesce({q(clean_name(c))}, 0D)" for c in cols) + ")"


def _mean(cols: list[str]) -> str:
    if not cols:
        return "CAST(NULL AS DOUBLE)"
    return f"nanvl(try_divide({_sum(cols)}, {_count(cols)}), CAST(NULL AS DOUBLE))"


def mean_exprs(prefix: str, cols: list[str]) -> list[str]:
    """mean6, recent3_mean and old3_mean; the inputs are the cleaned copies."""
    return [
        f"{_mean(cols)} AS {q(prefix + '__mean6')}",
        f"{_mean(cols[:3])} AS {q(prefix + '__recent3_mean')}",
        f"{_mean(cols[3:])} AS {q(prefix + '__old3_mean')}",
    ]


def rest_exprs(prefix: str, cols: list[str]) -> list[str]:
    """std6, min6, max6, m1_m6_diff, recent_old_gap and recent_old_ratio.

    Refer to the cleaned copies and to the means of :func:`mean_exprs`.
    """
    xs = [q(clean_name(c)) for c in cols]
    mean = q(prefix + "__mean6")
    recent = q(prefix + "__recent3_mean")
    old = q(prefix + "__old3_mean")
    sq = "(" + " + ".join(f"IF({x} IS NULL, 0D, ({x} - {mean}) * ({x} - {mean}))" for x in xs) + ")"
    n = _count(cols)
    lo = f"least({', '.join(xs)})" if len(xs) > 1 else xs[0]
    hi = f"greatest({', '.join(xs)})" if len(xs) > 1 else xs[0]
    nan_null = "CAST(NULL AS DOUBLE)"
    return [
        f"IF({n} > 1, nanvl(sqrt({sq} / ({n} - 1)), {nan_null}), {nan_null}) AS {q(prefix + '__std6')}",
        f"{lo} AS {q(prefix + '__min6')}",
        f"{hi} AS {q(prefix + '__max6')}",
        f"nanvl({xs[0]} - {xs[-1]}, {nan_null}) AS {q(prefix + '__m1_m6_diff')}",
        f"nanvl({recent} - {old}, {nan_null}) AS {q(prefix + '__recent_old_gap')}",
        f"nanvl({recent} / (abs({old}) + 1D), {nan_null}) AS {q(prefix + '__recent_old_ratio')}",
    ]
