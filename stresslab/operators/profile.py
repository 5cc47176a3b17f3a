"""Table profiles: types, fill counts, missing cells, distributions and schema checks.

Charts are represented by the tables behind them (bin counts, density curves).
Per-column figures of a wide table come from one aggregate with one expression
per column, or from the long form when a per-column shuffle is cheaper.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslab import layout
from stresslab.functions.columns import is_nan_or_null
from stresslab.functions.trend import q
from stresslab.operators.prep import long_values
from stresslab.operators.ranking import cumulative_before
from stresslab.session import cut_lineage

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _nan_or_null(name: str, data_type: T.DataType) -> F.Column:
    c = F.col(q(name))
    if isinstance(data_type, FLOAT_TYPES):
        return is_nan_or_null(c)
    return c.isNull()


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, spark_type, rows, non_null); NaN counts as missing."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count(F.when(~_nan_or_null(f.name, f.dataType), F.lit(1))).alias(f"n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("spark_type"), F.col(f"n{i}").alias("non_null"))
               for i, f in enumerate(fields)]
    out = wide.select("__rows", F.inline(F.array(*entries)))
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "position", "spark_type",
                      F.col("__rows").alias("rows"), "non_null")


def missing_by_column(df: DataFrame) -> DataFrame:
    """(column_name, position, missing) with missing = NULL or NaN cells."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.when(_nan_or_null(f.name, f.dataType), F.lit(1))).alias(f"n{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.col(f"n{i}").alias("missing"))
               for i, f in enumerate(fields)]
    return wide.select(F.inline(F.array(*entries)))


def top_missing(df: DataFrame, k: int = 20) -> DataFrame:
    """The k columns with the most missing cells (above 0), ties by name; position 1 first."""
    counts = missing_by_column(df).filter(F.col("missing") > 0)
    top = counts.orderBy(F.col("missing").desc(), F.col("column_name").asc()).limit(k)
    # top is at most k rows: numbering them needs no distributed rank.
    rows = top.collect()
    spark = df.sparkSession
    return spark.createDataFrame([(r["column_name"], int(r["missing"]), i + 1) for i, r in enumerate(rows)],
                                 "column_name string, missing bigint, position int")


def missing_total(df: DataFrame, table_name: str, exclude: tuple[str, ...] = (layout.ID, layout.LABEL)) -> DataFrame:
    """(table_name, feature_cells, missing_cells) over the feature columns."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    per_row = sum((_nan_or_null(f.name, f.dataType).cast("bigint") for f in fields), F.lit(0).cast("bigint"))
    return df.agg(F.lit(table_name).alias("table_name"),
                  (F.count(F.lit(1)) * F.lit(len(fields))).cast("bigint").alias("feature_cells"),
                  F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("missing_cells"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def _type_ok(declared: str | None, data_type: T.DataType | None) -> bool | None:
    """Declared type against the stored type; None means the binary check needs the data."""
    if declared is None or data_type is None:
        return False
    d = declared.strip().lower()
    if d in ("string", "object"):
        return isinstance(data_type, T.StringType)
    if d == "int64":
        return isinstance(data_type, INTEGER_TYPES)
    if d == "float64":
        return isinstance(data_type, FLOAT_TYPES + INTEGER_TYPES)
    if d == "binary":
        return None if isinstance(data_type, INTEGER_TYPES) else False
    return False


def validate_schema(df: DataFrame, table_name: str, declared: list[tuple[str, str]], strict: bool = False,
                    optional: tuple[str, ...] = (layout.LABEL,)) -> DataFrame:
    """Each dictionary column (and each undeclared table column) of one table.

    (table_name, column_name, declared_type, present, type_ok, rows, nulls, non_finite).
    With ``strict``, a declared column other than the optional ones that is absent raises.
    """
    spark = df.sparkSession
    stored = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c, _ in declared] + [c for c in df.columns if c not in dict(declared)]
    decl = dict(declared)
    missing = [c for c in decl if c not in stored and c not in optional]
    if strict and missing:
        raise ValueError(f"{table_name} lacks declared columns: {missing}")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(names):
        if c not in stored:
            continue
        t = stored[c]
        aggs.append(F.count(F.when(F.col(q(c)).isNull(), F.lit(1))).alias(f"nl{i}"))
        if isinstance(t, FLOAT_TYPES):
            aggs.append(F.count(F.when(F.isnan(q(c)) | (F.abs(F.col(q(c))) == F.lit(float("inf"))), F.lit(1))).alias(f"nf{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nf{i}"))
        if _type_ok(decl.get(c), t) is None:
            aggs.append(F.count(F.when(F.col(q(c)).isNotNull() & ~F.col(q(c)).isin(0, 1), F.lit(1))).alias(f"nb{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, c in enumerate(names):
        present = c in stored
        ok = _type_ok(decl.get(c), stored.get(c))
        ok_col = (F.col(f"nb{i}") == 0) if ok is None else F.lit(ok)
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(decl.get(c)).cast("string").alias("declared_type"),
            F.lit(present).alias("present"), ok_col.alias("type_ok"),
            F.col("__rows").alias("rows"),
            (F.col(f"nl{i}") if present else F.lit(None).cast("bigint")).alias("nulls"),
            (F.col(f"nf{i}").cast("bigint") if present else F.lit(None).cast("bigint")).alias("non_finite"),
        ))
    out = wide.select(F.inline(F.array(*entries)))
    return out.select(F.lit(table_name).alias("table_name"), *[c for c in
                      ["column_name", "declared_type", "present", "type_ok", "rows", "nulls", "non_finite"]])


def unseen_levels(train: DataFrame, test: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, level, test_rows) for test values never seen in the same train column."""
    def long(df: DataFrame) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols]
        return df.select(F.inline(F.array(*entries))).filter(F.col("level").isNotNull())

    test_counts = long(test).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("test_rows"))
    seen = long(train).distinct()
    return test_counts.join(seen, ["column_name", "level"], "left_anti")


def order_statistics(values: DataFrame, requests: DataFrame) -> DataFrame:
    """Exact order statistics of long values (column_name, value).

    ``requests`` holds (column_name, pos) with 0-based positions; the result adds
    ``value``, the pos-th smallest value of that column. Values are counted per
    distinct (column, value) and ranked with :func:`cumulative_before`.
    """
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = cumulative_before(counts, "value", ["cnt"], ["column_name"])
    req = F.broadcast(requests) if requests.count() < 1_000_000 else requests
    joined = cum.join(req, "column_name")
    hit = joined.filter((F.col("pos") >= F.col("before_cnt")) & (F.col("pos") < F.col("before_cnt") + F.col("cnt")))
    return hit.select(*requests.columns, "value")


def column_summary(values: DataFrame) -> DataFrame:
    """(column_name, n, min_v, max_v, mean, sd) of long values; sd is the sample deviation."""
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_v"), F.max("value").alias("max_v"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))


def histograms(df: DataFrame, cols: list[str]) -> DataFrame:
    """Equal-width bin counts per column with an automatic bin count.

    Width: the smaller of the Sturges width R / (log2 n + 1) and the
    Freedman-Diaconis width 2 IQR n^(-1/3) (Sturges alone when IQR is 0);
    k = ceil(R / h), or 1 when R is 0. Quartiles interpolate linearly between exact
    order statistics. Bins are [lower, upper) except the last, which holds the maximum.
    """
    spark = df.sparkSession
    values = long_values(df, cols)
    summary = column_summary(values).collect()
    if not summary:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, rows bigint")
    reqs = []
    for r in summary:
        for p in (0.25, 0.75):
            h = (r["n"] - 1) * p
            reqs += [(r["column_name"], p, int(math.floor(h)), h - math.floor(h)),
                     (r["column_name"], p, min(int(math.floor(h)) + 1, r["n"] - 1), h - math.floor(h))]
    requests = spark.createDataFrame(sorted(set(reqs)), "column_name string, p double, pos long, frac double")
    stats = order_statistics(values, requests.select("column_name", "pos").distinct()).collect()
    at = {(s["column_name"], s["pos"]): s["value"] for s in stats}
    plans = []
    for r in summary:
        name, n, lo, hi = r["column_name"], r["n"], r["min_v"], r["max_v"]
        quart = {}
        for p in (0.25, 0.75):
            h = (n - 1) * p
            i = int(math.floor(h))
            j = min(i + 1, n - 1)
            quart[p] = at[(name, i)] + (h - i) * (at[(name, j)] - at[(name, i)])
        rng = hi - lo
        iqr = quart[0.75] - quart[0.25]
        if rng == 0:
            k = 1
        else:
            sturges = rng / (math.log2(n) + 1.0)
            width = min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0)) if iqr > 0 else sturges
            k = int(math.ceil(rng / width))
        plans.append((name, float(lo), float(hi), k))
    plan = spark.createDataFrame(plans, "column_name string, lo double, hi double, k int")
    width = (F.col("hi") - F.col("lo")) / F.col("k")

    def lower_of(b: F.Column) -> F.Column:
        return F.col("lo") + (b - 1) * width

    staged = values.join(F.broadcast(plan), "column_name")
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(1)), F.col("k"))
    guess = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(guess)
    staged = staged.withColumn("__b", guess)
    fixed = (F.when((F.col("__b") > 1) & (F.col("value") < lower_of(F.col("__b"))), F.col("__b") - 1)
             .when((F.col("__b") < F.col("k")) & (F.col("value") >= lower_of(F.col("__b") + 1)), F.col("__b") + 1)
             .otherwise(F.col("__b")))
    counts = staged.select("column_name", fixed.alias("bin")).groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    bins = plan.select("column_name", "lo", "hi", "k", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    bins = bins.select("column_name", "bin", lower_of(F.col("bin")).alias("lower"),
                       F.when(F.col("bin") == F.col("k"), F.col("hi")).otherwise(lower_of(F.col("bin") + 1)).alias("upper"))
    out = bins.join(counts, ["column_name", "bin"], "left")
    return out.select("column_name", "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# exp(-39^2 / 2) is 0 in double arithmetic, so a value adds nothing to points further away than so many bandwidths.
KERNEL_REACH = 39.0


def density_curves(df: DataFrame, cols: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott bandwidth ``sd * n^(-1/5)``.

    Each value meets the grid points that it adds something to. The bandwidth shrinks as the table grows, and
    with it the number of these points. The sums aggregate map-side into columns x points groups. Columns with
    n < 2 or sd = 0 give no rows.
    """
    values = long_values(df, cols)
    summary = column_summary(values).filter((F.col("n") >= 2) & (F.col("sd") > 0))
    step = (F.col("max_v") - F.col("min_v")) / F.lit(float(points - 1))
    summary = cut_lineage(summary.select("column_name", "n", "min_v", "max_v", step.alias("step"),
                                         (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("bw")))
    staged = values.join(F.broadcast(summary), "column_name")
    reach = F.lit(KERNEL_REACH) * F.col("bw")
    first = F.greatest(F.lit(0), F.floor((F.col("value") - reach - F.col("min_v")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.ceil((F.col("value") + reach - F.col("min_v")) / F.col("step")).cast("int"))
    staged = staged.select("*", F.explode(F.sequence(first, last)).alias("point"))
    grid_x = F.when(F.col("point") == points - 1, F.col("max_v")).otherwise(F.col("point") * F.col("step") + F.col("min_v"))
    u = (grid_x - F.col("value")) / F.col("bw")
    sums = staged.groupBy("column_name", "point").agg(F.sum(F.exp(-0.5 * u * u) / F.lit(math.sqrt(2.0 * math.pi))).alias("__s"))
    grid = summary.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn("x", grid_x)
    return (grid.join(sums, ["column_name", "point"], "left")
            .select("column_name", "point", "x", (F.coalesce("__s", F.lit(0.0)) / (F.col("n") * F.col("bw"))).alias("density")))


def numeric_quality(long: DataFrame) -> DataFrame:
    """(feature, missing, infinite, min_value, max_value) of long (feature, value) cells."""
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return long.groupBy("feature").agg(
        F.count(F.when(v.isNull() | F.isnan(v), F.lit(1))).alias("missing"),
        F.count(F.when(v.isNotNull() & (F.abs(v) == F.lit(float("inf"))), F.lit(1))).alias("infinite"),
        F.min(F.when(finite, v)).alias("min_value"),
        F.max(F.when(finite, v)).alias("max_value"),
    )


def preview(df: DataFrame, id_col: str = layout.ID, n: int = 5) -> DataFrame:
    """The first n rows by id: a deterministic look at a table (a top-n, not a sample)."""
    return df.orderBy(id_col).limit(n)
