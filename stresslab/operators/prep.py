"""Cleaning, encoding and splitting.

Every statistic is fitted on the training table only and then applied to any
table: medians, category levels, scaling and label statistics. Fitted values
are small (one row per column or level) and are the only things that reach
the driver; the rows never do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslab import layout
from stresslab.functions.columns import finite_or_null, is_missing_or_non_finite, zero_non_finite
from stresslab.functions.trend import q
from stresslab.operators.ranking import BROADCAST_ROWS, cumulative_before, hash_order
from stresslab.session import cut_lineage

UNKNOWN = "Unknown"
# A decimal numeral: optional sign, digits with an optional decimal point, optional exponent.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_columns(df: DataFrame, exclude: tuple[str, ...] = (layout.ID, layout.LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (layout.ID, layout.LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType) and f.name not in exclude]


def column_roles(df: DataFrame, id_col: str = layout.ID, label: str = layout.LABEL) -> list[tuple[str, int, str]]:
    """(column, position, role): 'id', 'label', 'categorical' for other text columns, else 'numeric'."""
    out = []
    for i, f in enumerate(df.schema.fields):
        if f.name == id_col:
            role = "id"
        elif f.name == label:
            role = "label"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "numeric"
        out.append((f.name, i, role))
    return out


def fill_categorical(df: DataFrame, cols: list[str], value: str = UNKNOWN) -> DataFrame:
    """Missing category becomes ``value``; other text is kept byte for byte."""
    cols = set(cols)
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(value)).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def coerce_number(c: str, data_type: T.DataType) -> Column:
    """A column as a number: text that spells a decimal numeral (after trimming) is parsed, other text is 0;
    then NULL, NaN and infinities become 0."""
    if isinstance(data_type, T.StringType):
        text = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
        parsed = F.when(text.rlike(NUMERAL), text.try_cast("double"))
        return zero_non_finite(F.coalesce(parsed, F.lit(0.0)))
    return zero_non_finite(F.col(c))


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    cols = set(cols)
    return df.select(*[coerce_number(c, df.schema[c].dataType).alias(c) if c in cols else F.col(c) for c in df.columns])


def zero_non_finite_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    cols = set(cols)
    return df.select(*[zero_non_finite(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def long_values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., column_name, value) with missing and non-finite cells dropped."""
    keep = keep or []
    entries = ", ".join(
        f"named_struct('column_name', '{c}', 'value', IF(isnan(CAST({q(c)} AS DOUBLE)) OR "
        f"abs(CAST({q(c)} AS DOUBLE)) = double('inf'), CAST(NULL AS DOUBLE), CAST({q(c)} AS DOUBLE)))"
        for c in cols)
    out = df.selectExpr(*[q(k) for k in keep], f"inline(array({entries}))")
    return out.filter(F.col("value").isNotNull())


BRACKET_ACCURACY = 1000


def median_brackets(df: DataFrame, cols: list[str], accuracy: int = BRACKET_ACCURACY) -> dict[str, tuple[int, float, float]]:
    """(finite values, low, high) per column: the middle values lie from ``low`` to ``high``.

    Quantile sketches give both ends in one scan. Their rank error is at most 1 in ``accuracy``, and the ends
    are asked for twice as far from the middle. Columns without a finite value are left out."""
    ends = f"array({0.5 - 2 / accuracy}D, {0.5 + 2 / accuracy}D), {accuracy}"
    values = [f"CAST({q(c)} AS DOUBLE) AS v{i}" for i, c in enumerate(cols)]
    finite = [f"IF(isnan(v{i}) OR abs(v{i}) = double('inf'), NULL, v{i}) AS v{i}" for i in range(len(cols))]
    sketches = ", ".join(f"percentile_approx(v{i}, {ends})" for i in range(len(cols)))
    counts = ", ".join(f"count(v{i})" for i in range(len(cols)))
    found = df.selectExpr(*values).selectExpr(*finite).selectExpr(f"array({counts}) AS n", f"array({sketches}) AS ends").first()
    return {c: (n, *low_high) for c, n, low_high in zip(cols, found["n"], found["ends"]) if n}


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact median of each column's finite values (mean of the two middle values for an even count).

    A first scan brackets each median, a second one keeps the values inside the bracket and only counts those
    below it. So less than one cell in a hundred is shuffled, apart from ties, which are one row each. The
    ranks come from :func:`cumulative_before`; no group is collected into one task. NULL when a column has no
    finite value.
    """
    brackets = median_brackets(df, cols)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    if not brackets:
        return names.orderBy("position").select("column_name", F.lit(None).cast("double").alias("median"))
    entries = []
    for c, (_, low, high) in brackets.items():
        value = f"CAST({q(c)} AS DOUBLE)"
        # All values below the bracket become one, so they are counted before anything is shuffled.
        entries.append(f"named_struct('column_name', '{c}', 'value', CASE WHEN isnan({value}) OR abs({value}) = double('inf') THEN NULL "
                       f"WHEN {value} < {low!r}D THEN double('-inf') WHEN {value} <= {high!r}D THEN {value} END)")
    counts = (df.selectExpr(f"inline(array({', '.join(entries)}))").where("value IS NOT NULL")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    sizes = df.sparkSession.createDataFrame([(c, n) for c, (n, _, _) in brackets.items()], "column_name string, m long")
    cum = cumulative_before(counts, "value", ["cnt"], ["column_name"]).join(F.broadcast(sizes), "column_name")
    start, end = F.col("before_cnt") + 1, F.col("before_cnt") + F.col("cnt")
    middle = [F.expr("(m + 1) div 2"), F.expr("(m + 2) div 2")]
    med = cum.groupBy("column_name").agg(sum(F.max(F.when(rank.between(start, end), F.col("value"))) for rank in middle).alias("twice"))
    return (F.broadcast(names).join(med, "column_name", "left").orderBy("position")
            .select("column_name", (F.col("twice") / 2.0).alias("median")))


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate medians from mergeable quantile sketches, one aggregate for all columns.

    ``percentile_approx`` returns a value of the column whose rank is within
    ``m / accuracy`` of the middle rank.
    """
    aggs = [F.percentile_approx(finite_or_null(c), 0.5, accuracy).alias(c) for c in cols]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(q(c)).cast("double").alias("median")) for c in cols]
    return wide.select(F.inline(F.array(*entries)))


def impute(df: DataFrame, medians: dict[str, float | None], default: float = 0.0) -> DataFrame:
    """Missing and non-finite cells of the given columns take the fitted value (``default`` when none)."""
    out = []
    for c in df.columns:
        if c in medians:
            fill = medians[c] if medians[c] is not None else default
            out.append(F.when(is_missing_or_non_finite(c), F.lit(float(fill))).otherwise(F.col(c).cast("double")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def missing_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, missing) where missing means NULL, NaN or infinite."""
    # As SQL text: one parse a column is much quicker than building its expression piece by piece.
    values = df.selectExpr(*[f"CAST({q(c)} AS DOUBLE) AS v{i}" for i, c in enumerate(cols)])
    wide = values.selectExpr(*[f"count_if(v{i} IS NULL OR isnan(v{i}) OR abs(v{i}) = double('inf')) AS v{i}" for i in range(len(cols))])
    entries = ", ".join(f"named_struct('column_name', '{c}', 'missing', v{i})" for i, c in enumerate(cols))
    return wide.selectExpr(f"inline(array({entries}))")


def category_levels(train: DataFrame, cols: list[str], fill: str | None = None) -> DataFrame:
    """(column_name, level, code): distinct train values per column in code-point order, 0-based.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    entries = [F.struct(F.lit(c).alias("column_name"),
                        (F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)).alias("level")) for c in cols]
    levels = train.select(F.inline(F.array(*entries))).filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    return levels.select("column_name", "level", (F.row_number().over(w) - 1).alias("code"))


def ordinal_encode(df: DataFrame, levels: DataFrame, cols: list[str], id_col: str = layout.ID,
                   fill: str = UNKNOWN, keep: list[str] | None = None, suffix: str = "") -> DataFrame:
    """Integer codes per column; a value that is not a train level gets the number of levels.

    One broadcast lookup per column (levels are few and their count is checked), so
    the table itself is never shuffled.
    """
    counts = {r["column_name"]: r["n"] for r in levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in cols:
        lookup = levels.filter(F.col("column_name") == F.lit(c)).select(F.col("level").alias("__lvl"),
                                                                         F.col("code").alias("__code"))
        if counts.get(c, 0) <= BROADCAST_ROWS:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, F.coalesce(F.col(c), F.lit(fill)) == F.col("__lvl"), "left")
        out = out.withColumn(f"{c}{suffix}" if suffix else f"__code_{c}",
                             F.coalesce(F.col("__code"), F.lit(counts.get(c, 0))).cast("int")).drop("__lvl", "__code")
    if suffix:
        return out
    keep = keep if keep is not None else [id_col]
    return out.select(*keep, *[F.col(f"__code_{c}").alias(c) for c in cols])


def one_hot_levels(train: DataFrame, cols: list[str]) -> list[tuple[str, str]]:
    """(column, level) of every dummy: the sorted distinct non-NULL train levels but the first.

    The level list is schema information (it names the dummy columns), so it is collected.
    """
    levels = category_levels(train, cols).filter(F.col("code") > 0)
    rows = levels.orderBy("column_name", "code").collect()
    order = {c: i for i, c in enumerate(cols)}
    return sorted(((r["column_name"], r["level"]) for r in rows), key=lambda t: (order[t[0]], t[1].encode("utf-8")))


def dummy_name(column: str, level: str) -> str:
    """The display name of a dummy: ``{column}_{level}``."""
    return f"{column}_{level}"


def dummy_columns(dummies: list[tuple[str, str]]) -> list[str]:
    """Internal column names of the dummies.

    Display names can differ only in case or trailing blanks ('Male' and 'male '),
    which Spark's case-insensitive resolution would confuse, so the columns are
    numbered and the display names travel beside them.
    """
    return [f"__oh{i}" for i in range(len(dummies))]


def one_hot(df: DataFrame, dummies: list[tuple[str, str]], keep: list[str], dtype: str = "int") -> DataFrame:
    """Adds one 0/1 column per dummy (named by :func:`dummy_columns`); NULL and unseen values give 0."""
    names = dummy_columns(dummies)
    exprs = [F.coalesce((F.col(c) == F.lit(level)).cast(dtype), F.lit(0).cast(dtype)).alias(n)
             for (c, level), n in zip(dummies, names)]
    return df.select(*keep, *exprs)


def scaler_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, mean, std_pop, scale): scale is the population deviation, or 1 when it is 0."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(q(c)).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(q(c)).cast("double")).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(q(f"m_{c}")).alias("mean"), F.col(q(f"s_{c}")).alias("std_pop"))
               for c in cols]
    out = wide.select(F.inline(F.array(*entries)))
    return out.withColumn("scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    """(x - mean) / scale for each column in ``stats``."""
    return df.select(*keep, *[((F.col(q(c)).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in stats.items()])


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, rows, weight) with weight = n / (2 * rows)."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", "rows", (total / (2.0 * F.col("rows"))).alias("weight"))


def split_cutoffs(df: DataFrame, label: str, id_col: str = layout.ID, valid_share: float = 0.2,
                  seed: int = 42) -> dict:
    """Per class, the largest seeded id hash that goes to 'valid' (None when the class gets no valid rows).

    'valid' holds ceil(share * n) rows; each class gets floor(share * n_c) or one
    more, the extra rows going to the classes with the largest remainders. Inside
    a class, rows are taken in ``md5(seed:id)`` order, so the split depends only on
    the seed and the ids, never on row order or partitioning.
    """
    denom = round(1 / valid_share)
    if abs(1 / valid_share - denom) > 1e-9:
        raise ValueError("valid_share must be 1/k for an integer k")
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    total_valid = -(-n // denom)
    quota = {k: c // denom for k, c in counts.items()}
    left = total_valid - sum(quota.values())
    for k in sorted(counts, key=lambda k: (-(counts[k] % denom), k))[:left]:
        quota[k] += 1
    staged = df.select(F.col(label).alias("__label"), hash_order(id_col, seed).alias("__h"), F.lit(1).alias("__one"))
    ranked = cumulative_before(staged, "__h", ["__one"], ["__label"])
    wanted = None
    for k, q in quota.items():
        if q == 0:
            continue
        term = (F.col("__label") == F.lit(k)) & (F.col("before___one") == F.lit(q - 1))
        wanted = term if wanted is None else wanted | term
    cutoffs = {k: None for k in quota}
    if wanted is not None:
        for r in ranked.filter(wanted).select("__label", "__h").collect():
            cutoffs[r["__label"]] = r["__h"]
    return cutoffs


def split_column(label: str, cutoffs: dict, id_col: str = layout.ID, seed: int = 42) -> Column:
    """'valid' or 'train' for a row, from its own id hash and its class cutoff: no join needed."""
    h = hash_order(id_col, seed)
    valid = F.lit(False)
    for k, cut in cutoffs.items():
        if cut is not None:
            valid = F.when(F.col(label) == F.lit(k), h <= F.lit(cut)).otherwise(valid)
    return F.when(valid, F.lit("valid")).otherwise(F.lit("train"))


def stratified_split(df: DataFrame, label: str, id_col: str = layout.ID, valid_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'valid') to every row; see :func:`split_cutoffs`."""
    cutoffs = split_cutoffs(df, label, id_col, valid_share, seed)
    return df.withColumn("split", split_column(label, cutoffs, id_col, seed))


LOOKUP_BYTES = 64 << 20  # encodings up to this size are sent to every executor


def _fold(id_col: str, seed: int, folds: int) -> Column:
    return F.pmod(hash_order(id_col, seed + 1), F.lit(folds)).cast("int")


def fit_target_encoding(train: DataFrame, cols: list[str], label: str, id_col: str = layout.ID, folds: int = 5,
                        smoothing: float = 1.0, seed: int = 42, fill: str = UNKNOWN) -> tuple[DataFrame, float]:
    """Smoothed label statistics per (column, level, fold): a small table, one row per level and fold.

    ``oof``: the encoding of a training row of that fold (statistics of the other
    folds); ``full``: the encoding of any other row (all training rows). Encodings
    are ``(sum + a * prior) / (count + a)``.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(fill)).alias("level")) for c in cols]
    tl = train.select(F.col(label).cast("double").alias("__y"), _fold(id_col, seed, folds).alias("fold"),
                      F.inline(F.array(*entries)))
    prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    per_fold = tl.groupBy("column_name", "level", "fold").agg(F.sum("__y").alias("fold_sum"),
                                                              F.count(F.lit(1)).alias("fold_rows"))
    per_level = per_fold.groupBy("column_name", "level").agg(F.sum("fold_sum").alias("level_sum"),
                                                             F.sum("fold_rows").alias("level_rows"))
    every_fold = per_level.select("*", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    stats = every_fold.join(per_fold, ["column_name", "level", "fold"], "left").na.fill(0, ["fold_sum", "fold_rows"])
    table = stats.select(
        "column_name", "level", "fold",
        ((F.col("level_sum") - F.col("fold_sum") + smoothing * prior)
         / (F.col("level_rows") - F.col("fold_rows") + smoothing)).alias("oof"),
        ((F.col("level_sum") + smoothing * prior) / (F.col("level_rows") + smoothing)).alias("full"))
    return table, prior


def apply_target_encoding(df: DataFrame, table: DataFrame, prior: float, cols: list[str], out_of_fold: bool,
                          id_col: str = layout.ID, folds: int = 5, seed: int = 42, fill: str = UNKNOWN,
                          suffix: str = "__target") -> DataFrame:
    """Adds ``{column}{suffix}`` for each column with one lookup per column.

    Lookups up to ``LOOKUP_BYTES`` in total are broadcast, so ``df`` is not shuffled; larger ones are joined by level.
    Training rows (``out_of_fold``) use the statistics of the other folds; levels
    never seen in training get the prior.
    """
    size = table.agg(F.sum(F.coalesce(F.octet_length("level"), F.lit(0)) + 32)).first()[0] or 0
    out = df.withColumn("__fold", _fold(id_col, seed, folds)) if out_of_fold else df
    for c in cols:
        lookup = table.filter(F.col("column_name") == F.lit(c))
        if out_of_fold:
            lookup = lookup.select(F.col("level").alias("__lvl"), F.col("fold").alias("__fold"), F.col("oof").alias("__enc"))
            keys = [F.coalesce(F.col(c), F.lit(fill)) == F.col("__lvl"), out["__fold"] == F.col("__fold_r")]
            lookup = lookup.withColumnRenamed("__fold", "__fold_r")
        else:
            lookup = lookup.filter(F.col("fold") == 0).select(F.col("level").alias("__lvl"), F.col("full").alias("__enc"))
            keys = [F.coalesce(F.col(c), F.lit(fill)) == F.col("__lvl")]
        cond = keys[0] if len(keys) == 1 else keys[0] & keys[1]
        out = out.join(F.broadcast(lookup) if size <= LOOKUP_BYTES else lookup, cond, "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col("__enc"), F.lit(float(prior))))
        out = out.drop("__lvl", "__enc", "__fold_r")
    return out.drop("__fold") if out_of_fold else out


def target_encode(train: DataFrame, apply_to: DataFrame | None, cols: list[str], label: str,
                  id_col: str = layout.ID, folds: int = 5, smoothing: float = 1.0, seed: int = 42,
                  fill: str = UNKNOWN) -> DataFrame:
    """Long form (id, part, column_name, level, encoded): 'train' rows out of fold, 'apply' rows with
    full-train statistics."""
    table, prior = fit_target_encoding(train, cols, label, id_col, folds, smoothing, seed, fill)
    table = cut_lineage(table)

    def long(df: DataFrame, part: str, oof: bool) -> DataFrame:
        enc = apply_target_encoding(df.select(id_col, *cols), table, prior, cols, oof, id_col, folds, seed, fill)
        entries = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(fill)).alias("level"),
                            F.col(f"{c}__target").alias("encoded")) for c in cols]
        return enc.select(id_col, F.lit(part).alias("part"), F.inline(F.array(*entries)))

    out = long(train, "train", True)
    return out if apply_to is None else out.unionByName(long(apply_to, "apply", False))


def column_alignment(train_cols: list[str], test_cols: list[str], label: str = layout.LABEL) -> list[tuple]:
    """(column_name, in_train, in_test, action) for every name in either table."""
    names = list(dict.fromkeys(list(train_cols) + list(test_cols)))
    out = []
    for n in names:
        a, b = n in train_cols, n in test_cols
        if n == label:
            action = "label"
        elif a and b:
            action = "keep"
        elif a:
            action = "add_zero"
        else:
            action = "drop"
        out.append((n, a, b, action))
    return out


def align_to(test: DataFrame, train_cols: list[str], label: str = layout.LABEL, fill: float = 0.0) -> DataFrame:
    """Test with exactly train's columns minus the label, in train's order; absent columns are ``fill``."""
    present = set(test.columns)
    return test.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in train_cols if c != label])
