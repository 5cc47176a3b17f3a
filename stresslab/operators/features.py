"""Snapshot features: per-period cash flows and trend statistics of month families.

Everything here works across the columns of one row, so the whole feature
table is a few stacked projections with no shuffle. The full job's table has
503 features (467 plus statistics of the four flow series); the others use 467.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresslab import layout
from stresslab.functions.trend import clean_expr, mean_exprs, q, rest_exprs
from stresslab.operators.families import month_families


def _flow_set(period: int, measure: str, columns: set[str]) -> tuple[list[str], list[str]] | None:
    ins = [f"m{period}_{c}_{measure}" for c in layout.INFLOW_CHANNELS]
    outs = [f"m{period}_{c}_{measure}" for c in layout.OUTFLOW_CHANNELS]
    if all(c in columns for c in ins + outs):
        return ins, outs
    return None


def _present_sum(cols: list[str]) -> str:
    return "(" + " + ".join(f"coalesce(nanvl(CAST({q(c)} AS DOUBLE), CAST(NULL AS DOUBLE)), 0D)" for c in cols) + ")"


def flow_exprs(columns: list[str]) -> list[tuple[str, str]]:
    """(name, SQL expression) of the per-period flow columns that can be built.

    Per period: net value and inflow/outflow value ratio from ``total_value``,
    then the same from ``volume``. A set is built only when its seven columns exist;
    NULL and NaN count as 0.
    """
    present = set(columns)
    out = []
    for k in layout.PERIODS:
        for measure, net_name, ratio_name in (
            ("total_value", "net_total_value", "inflow_to_outflow_value_ratio"),
            ("volume", "net_volume", "inflow_to_outflow_volume_ratio"),
        ):
            sets = _flow_set(k, measure, present)
            if sets is None:
                continue
            inflow, outflow = _present_sum(sets[0]), _present_sum(sets[1])
            out.append((f"m{k}_{net_name}", f"{inflow} - {outflow}"))
            out.append((f"m{k}_{ratio_name}", f"{inflow} / (abs({outflow}) + 1D)"))
    return out


def flow_families(flow_names: list[str], min_months: int = 3) -> list[tuple[str, list[str]]]:
    """The derived flow series as families, in the full job's order."""
    present = set(flow_names)
    out = []
    for series in layout.FLOW_SERIES:
        cols = [f"m{k}_{series}" for k in layout.PERIODS if f"m{k}_{series}" in present]
        if len(cols) >= min_months:
            out.append((series, cols))
    return out


def with_flows(df: DataFrame) -> tuple[DataFrame, list[str]]:
    flows = flow_exprs(df.columns)
    return df.selectExpr("*", *[f"{e} AS {q(n)}" for n, e in flows]), [n for n, _ in flows]


def trend_blocks(df: DataFrame, families: list[tuple[str, list[str]]]) -> tuple[DataFrame, list[str]]:
    """Adds the nine statistics of each family; returns the frame and the new names in block order.

    Helper columns (cleaned inputs and means) stay in the frame; callers select what they need.
    """
    members = list(dict.fromkeys(c for _, cols in families for c in cols))
    staged = df.selectExpr("*", *[clean_expr(c) for c in members])
    staged = staged.selectExpr("*", *[e for name, cols in families for e in mean_exprs(name, cols)])
    staged = staged.selectExpr("*", *[e for name, cols in families for e in rest_exprs(name, cols)])
    names = [f"{name}__{s}" for name, _ in families for s in layout.TREND_STATS]
    return staged, names


def build_features(df: DataFrame, flow_trends: bool = False, id_col: str = layout.ID) -> DataFrame:
    """Input columns, then flow columns, then the statistic blocks.

    ``flow_trends=False`` gives the 467-feature table of the ensemble and fast jobs,
    ``True`` the 503-feature table of the full job.
    """
    inputs = df.columns
    families = [(f, cols) for f, _, cols in month_families(inputs)]
    staged, flow_names = with_flows(df)
    if flow_trends:
        families = families + flow_families(flow_names)
    staged, stat_names = trend_blocks(staged, families)
    return staged.select(*inputs, *flow_names, *stat_names)


def feature_names(df: DataFrame, id_col: str = layout.ID, label: str = layout.LABEL) -> list[str]:
    return [c for c in df.columns if c not in (id_col, label)]


def month_trend_stats(df: DataFrame, id_col: str = layout.ID) -> DataFrame:
    """ID plus the nine statistics of every input family (261 for a full snapshot)."""
    families = [(f, cols) for f, _, cols in month_families(df.columns)]
    staged, names = trend_blocks(df, families)
    return staged.select(id_col, *names)


def flow_features(df: DataFrame, id_col: str = layout.ID) -> DataFrame:
    staged, names = with_flows(df)
    return staged.select(id_col, *names)


def flow_trend_stats(df: DataFrame, id_col: str = layout.ID) -> DataFrame:
    """ID plus the nine statistics of each derived flow series (36 columns)."""
    staged, flow_names = with_flows(df)
    staged, names = trend_blocks(staged, flow_families(flow_names))
    return staged.select(id_col, *names)


def to_long(df: DataFrame, id_col: str, text_cols: list[str] | None = None,
            feature_col: str = "feature", value_col: str = "value", text_col: str | None = "text",
            names: dict[str, str] | None = None) -> DataFrame:
    """One row per (id, column): numbers in ``value`` as double, text columns in ``text``.

    Built with one ``inline`` generator over an array of structs, so the wide row
    is read once and never shuffled. ``names`` maps column names to the feature
    names shown in the output.
    """
    text_cols = set(text_cols or [])
    entries = []
    for name in df.columns:
        if name == id_col:
            continue
        is_text = name in text_cols
        shown = (names or {}).get(name, name)
        literal = "'" + shown.replace("\\", "\\\\").replace("'", "\\'") + "'"
        value = "CAST(NULL AS DOUBLE)" if is_text else f"CAST({q(name)} AS DOUBLE)"
        parts = [f"'{feature_col}', {literal}", f"'{value_col}', {value}"]
        if text_col is not None:
            text = f"CAST({q(name)} AS STRING)" if is_text else "CAST(NULL AS STRING)"
            parts.append(f"'{text_col}', {text}")
        entries.append("named_struct(" + ", ".join(parts) + ")")
    return df.selectExpr(q(id_col), "inline(array(" + ", ".join(entries) + "))")


def union_snapshots(train: DataFrame, test: DataFrame, label: str = layout.LABEL) -> DataFrame:
    """Train and test rows together, the label NULL for test rows, in train's column order."""
    if label in train.columns and label not in test.columns:
        test = test.withColumn(label, F.lit(None).cast(train.schema[label].dataType))
    return train.unionByName(test.select(*train.columns))
