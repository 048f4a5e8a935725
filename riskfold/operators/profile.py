"""Profiling: each function returns the table behind a usual chart, as a DataFrame.

Statistics of many columns are computed together: columns are unpivoted into
long ``(column_name, value)`` form or batched into one aggregation, so a profile
scans its table once.  Anything global (cumulative positions, rank sums) is
computed over value counts split into range buckets with per-bucket offsets,
never by sorting all rows on one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, NumericType, StructField, StructType

from riskfold.functions.arith import as_col, flag
from riskfold.operators.quantiles import exact_quantiles, rank_values


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegerType, LongType, DoubleType, FloatType)) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in exclude]


def unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), cast: str | None = "double",
            name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one row per input row and column, with ``keep`` columns carried along."""
    items = [F.struct(F.lit(c).alias(name), (as_col(c).cast(cast) if cast else as_col(c)).alias(value))
             for c in cols]
    return (df.select(*[as_col(k) for k in keep], F.explode(F.array(*items)).alias("_u"))
            .select(*keep, f"_u.{name}", f"_u.{value}"))


# --------------------------------------------------------------------------- schema and quality

def profile_schema(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, data_type, rows, non_null) from one aggregation."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(as_col(c)).alias(f"_n{i}")
                                                     for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(types[c]).alias("data_type"), F.col("_rows").alias("rows"),
                        F.col(f"_n{i}").alias("non_null")) for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_missing(df: DataFrame, table: str, only_missing: bool = True) -> DataFrame:
    """Missing count and percent per column, ranked within the table (most missing first).

    NaN counts as missing.
    """
    def missing(c: str) -> Column:
        x = as_col(c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            return F.count_if(x.isNull() | F.isnan(x))
        return F.count_if(x.isNull())
    row = df.agg(*[missing(c).alias(f"_m{i}") for i, c in enumerate(df.columns)],
                 F.count(F.lit(1)).alias("_rows"))
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
               for i, c in enumerate(df.columns)]
    long = row.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")) \
        .select(F.lit(table).alias("table_name"), "e.column_name", "e.missing", "rows")
    if only_missing:
        long = long.where(F.col("missing") > 0)
    w = Window.partitionBy("table_name").orderBy(F.col("missing").desc(), F.col("column_name").asc())
    return long.select("table_name", "column_name", "missing",
                       (F.col("missing") * 100.0 / F.col("rows")).alias("percent"),
                       F.row_number().over(w).alias("rank"))


def _distinct_key(df: DataFrame, c: str) -> Column:
    """Value in a comparable text form; -0.0 and 0.0 are made one value."""
    x = as_col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return (x.cast("double") + F.lit(0.0)).cast("string")
    return x.cast("string")


def profile_cardinality(df: DataFrame, table: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null count per column, and the count with null as one more value.

    All columns are counted by one job over long ``(column, value)`` pairs:
    pairs are de-duplicated by a shuffle (map-side first), then counted per
    column.  Unlike one ``count(distinct)`` per column, the work does not grow
    by a factor of the column count inside a single operator.
    """
    cols = list(cols or df.columns)
    names = F.array(*[F.lit(c) for c in cols])
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _distinct_key(df, c).alias("v")) for i, c in enumerate(cols)])).alias("p"))
    counts = (pairs.select("p.i", "p.v").where(F.col("v").isNotNull()).distinct()
              .groupBy("i").agg(F.count(F.lit(1)).alias("distinct")))
    nulls = df.agg(*[F.max(as_col(c).isNull().cast("int")).alias(f"_z{i}") for i, c in enumerate(cols)])
    has_null = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.coalesce(F.col(f"_z{i}"), F.lit(0)).alias("z"))
        for i in range(len(cols))])).alias("e")).select("e.*")
    out = has_null.join(counts, "i", "left").withColumn("distinct", F.coalesce(F.col("distinct"), F.lit(0)))
    return out.select(F.lit(table).alias("table_name"), F.element_at(names, F.col("i") + 1).alias("column_name"),
                      F.col("distinct").cast("long").alias("distinct"),
                      (F.col("distinct") + F.col("z")).cast("long").alias("distinct_with_null"))


def count_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """rows, duplicates (rows minus distinct combinations) and groups occurring more than once.

    Missing values compare equal to each other.
    """
    keys = list(subset or df.columns)
    counts = df.groupBy(*[as_col(k) for k in keys]).count()
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
                      (F.coalesce(F.sum("count"), F.lit(0)) - F.count(F.lit(1))).alias("duplicates"),
                      F.count_if(F.col("count") > 1).alias("groups"))


# --------------------------------------------------------------------------- frequencies

def value_counts(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Count and percent of every non-missing value of each column (within ``by`` classes).

    percent = 100 * count / non-missing rows of the column (in the class).
    """
    keep = [by] if by else []
    long = unpivot(df, cols, keep, cast="string").where(F.col("value").isNotNull())
    part = ["column_name", *keep]
    counts = long.groupBy(*part, "value").count().alias("c")
    # One row per column and class.
    totals = counts.groupBy(*part).agg(F.sum("count").alias("total")).alias("t")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in part]
    return counts.join(F.broadcast(totals), same).select(
        "c.*", (F.col("count") * 100.0 / F.col("total")).alias("percent"))


def lump_rare(df: DataFrame, col: str, min_percent: float = 2.0, other: str = "other") -> DataFrame:
    """Frequencies with values under ``min_percent`` pooled as ``other`` (always present)."""
    counts = value_counts(df, [col]).select("value", "count", "percent")
    rare = F.col("percent") < min_percent
    kept = counts.where(~rare)
    pooled = counts.agg(F.coalesce(F.sum(F.when(rare, F.col("count"))), F.lit(0)).alias("count"),
                        F.coalesce(F.sum(F.when(rare, F.col("percent"))), F.lit(0.0)).alias("percent"))
    return kept.unionByName(pooled.select(F.lit(other).alias("value"), "count", "percent"))


def target_rate(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per category of each column: count, share, positive rate (0 when no positive) and rank.

    rank 1 is the highest rate within the column; ties go to the larger count,
    then the smaller value.  A column may have any number of values: their order
    is found in ranges, not in one task per column.
    """
    long = unpivot(df, cols, [label], cast="string").where(F.col("value").isNotNull())
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"),
                                                 F.avg(F.col(label).cast("double")).alias("rate"))
    order = F.struct(F.col("rate").isNull(), -F.col("rate"), -F.col("count"), F.col("value"))
    ranked = rank_values(g.withColumns({"order": order, "one": F.lit(1)}), ["column_name"], "order", ["count", "one"])
    return ranked.select("column_name", "value", "count", "rate", (F.col("count") / F.col("all_count")).alias("share"),
                         (F.col("below_one") + 1).cast("int").alias("rank"))


def crosstab_percent(df: DataFrame, rows: str, col: str) -> DataFrame:
    """Zero-filled contingency counts with row percentages, in long form.

    Both vocabularies come from the table; the zero-filled grid is produced by
    pivoting with the (small, size-checked) column vocabulary, not by a cross join.
    """
    from riskfold.operators.encode import fit_vocabulary
    values = fit_vocabulary(df, [col])[col]
    wide = df.where(as_col(rows).isNotNull()).groupBy(as_col(rows).alias("_r")).pivot(col, values).count()
    entries = [F.struct(F.lit(v).alias("_c"), F.coalesce(F.col(f"`{v}`"), F.lit(0)).alias("count"))
               for v in values]
    long = wide.select("_r", F.explode(F.array(*entries)).alias("e")).select("_r", "e._c", "e.count")
    total = F.sum("count").over(Window.partitionBy("_r"))
    return long.withColumn("percent", F.col("count") * 100.0 / total)


def flag_prevalence(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per flag column: non-missing rows and percent of ones and zeros."""
    aggs = []
    for i, c in enumerate(cols):
        x = as_col(c)
        aggs += [F.count(x).alias(f"_n{i}"), F.count_if(x == 1).alias(f"_o{i}"), F.count_if(x == 0).alias(f"_z{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"),
                        F.when(F.col(f"_n{i}") > 0, F.col(f"_o{i}") * 100.0 / F.col(f"_n{i}")).alias("percent_one"),
                        F.when(F.col(f"_n{i}") > 0, F.col(f"_z{i}") * 100.0 / F.col(f"_n{i}")).alias("percent_zero"))
               for i, c in enumerate(cols)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def condition_rate(df: DataFrame, condition: Column, by: str, label: str | None = None) -> DataFrame:
    """Per class: rows, rows meeting the condition and their share."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                              F.count_if(condition).alias("condition_rows")) \
        .withColumn("share", F.col("condition_rows") / F.col("rows"))


# --------------------------------------------------------------------------- distributions

def describe_numeric(df: DataFrame, cols: Sequence[str], by: str | None = None,
                     exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (interpolated) and max per column and class."""
    keep = [by] if by else []
    part = ["column_name", *keep]
    long = unpivot(df, cols, keep)
    stats = long.groupBy(*part).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        *([] if exact else [F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], 10000).alias("_q")]))
    if exact:
        q = exact_quantiles(long, part, "value", [0.25, 0.5, 0.75], out="_q").alias("_x")
        stats = stats.alias("_s").join(q, [F.col(f"_s.{k}").eqNullSafe(F.col(f"_x.{k}")) for k in part], "left") \
            .select("_s.*", "_x._q")
    return stats.select(*part, "count", "mean", "std", "min",
                        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
                        "max")


def _grid_counts(counts: DataFrame, part: Sequence[str], key: str, size: int) -> DataFrame:
    """Zero-fill per-part counts over keys 1..size (at most ``size`` entries per part)."""
    per = counts.groupBy(*part).agg(F.map_from_entries(F.collect_list(F.struct(key, "count"))).alias("_m"))
    return per.select(*part, F.explode(F.sequence(F.lit(1), F.lit(size))).alias(key), "_m") \
        .select(*part, key, F.coalesce(F.element_at("_m", F.col(key)), F.lit(0)).cast("long").alias("count"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int, by: str | None = None) -> DataFrame:
    """Equal-width histograms from each column's overall min to max, empty bins included.

    Bin b (1..bins) covers [lower, upper); the last bin also holds the maximum.
    A constant column puts every value in bin 1 with lower = upper = the value.
    """
    keep = [by] if by else []
    long = unpivot(df, cols, keep).where(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = long.join(rng, "column_name").withColumn("bin", b).groupBy("column_name", *keep, "bin").count()
    grid = _grid_counts(counts, ["column_name", *keep], "bin", bins).join(rng, "column_name")
    const = F.col("hi") == F.col("lo")
    lower = F.when(const, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    upper = F.when(const, F.col("lo")).when(F.col("bin") == bins, F.col("hi")).otherwise(
        F.col("lo") + F.col("bin") * width)
    return grid.select("column_name", *keep, "bin", lower.alias("lower"), upper.alias("upper"), "count")


def joint_histogram(df: DataFrame, x: str, y: str, bins: int, by: str | None = None) -> DataFrame:
    """Counts on a bins x bins grid of two columns (rows where both are present), non-empty cells."""
    keep = [by] if by else []
    d = df.where(as_col(x).isNotNull() & as_col(y).isNotNull())
    r = d.agg(F.min(x).alias("xl"), F.max(x).alias("xh"), F.min(y).alias("yl"), F.max(y).alias("yh")).first()

    def axis(c, lo, hi):
        if lo is None or hi == lo:
            return F.lit(1)
        return F.least(F.floor((as_col(c) - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1, F.lit(bins))
    return d.groupBy(*keep, axis(x, r["xl"], r["xh"]).alias("x_bin"),
                     axis(y, r["yl"], r["yh"]).alias("y_bin")).count()


def box_stats(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts.

    Exact quartiles per (column, class) come from :func:`exact_quantiles`; the
    quartile table (one row per column and class) is joined back to the values.
    """
    keep = [by] if by else []
    part = ["column_name", *keep]
    long = unpivot(df, cols, keep).where(F.col("value").isNotNull())
    n = long.groupBy(*part).agg(F.count("value").alias("n"))
    q = n.join(exact_quantiles(long, part, "value", [0.25, 0.5, 0.75], out="_q"), part)
    q = q.select(*part, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("value")
    whisk = long.join(q, part).groupBy(*part).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"), F.max(F.when(v <= hi, v)).alias("upper_whisker"))
    out = q.join(whisk, part)
    outliers = long.join(out.select(*part, "lower_whisker", "upper_whisker"), part).groupBy(*part).agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("outliers"))
    return out.join(outliers, part).select(*part, "n", "q1", "median", "q3", "lower_whisker",
                                           "upper_whisker", "outliers")


def density(df: DataFrame, cols: Sequence[str], by: str | None = None, points: int = 200,
            bandwidth_factor: float | None = None) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid per column and class.

    Bandwidth h = s * n^(-1/5) (s the sample deviation), or s * ``bandwidth_factor``.
    The grid spans min - 3h to max + 3h.  Every task adds its values' kernels up
    on the grid, so it passes on at most ``points`` rows per column and class.
    """
    keep = [by] if by else []
    part = ["column_name", *keep]
    long = unpivot(df, cols, keep).where(F.col("value").isNotNull())
    st = long.groupBy(*part).agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s"),
                                 F.min("value").alias("lo"), F.max("value").alias("hi"))
    h = (F.col("s") * (F.pow(F.col("n"), -0.2) if bandwidth_factor is None else F.lit(bandwidth_factor)))
    st = st.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", h).select(
        *part, "n", "h", (F.col("lo") - 3 * F.col("h")).alias("x0"),
        ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)).alias("dx"))
    names = st.columns

    def on_grid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, values in batch.groupby(names)["value"]:
                width, start, step = key[-3:]
                x = start + np.arange(points) * step
                total = sums.setdefault(key, np.zeros(points))
                for some in np.array_split(values.to_numpy(), len(values) // 1000 + 1):
                    total += np.exp(-((x - some[:, None]) ** 2) / (2 * width ** 2)).sum(axis=0)
        for key, total in sums.items():
            yield pd.DataFrame({**dict(zip(names, key)), "point": np.arange(points), "k": total})

    # The statistics have one row per column and class.
    joined = long.join(F.broadcast(st), part).select(*names, "value")
    schema = StructType([*joined.select(*names).schema, StructField("point", IntegerType()), StructField("k", DoubleType())])
    dens = joined.mapInPandas(on_grid, schema).groupBy(*part, "point").agg(
        F.sum("k").alias("_k"), *[F.first(c).alias(c) for c in ("n", "h", "x0", "dx")])
    return dens.select(*part, "point", (F.col("x0") + F.col("point") * F.col("dx")).alias("x"),
                       (F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def running_totals(counts: DataFrame, value: str, totals: Sequence[str], buckets: int = 64) -> DataFrame:
    """Adds ``below_<t>``: the sum of ``t`` over all rows with a smaller ``value``.

    ``counts`` holds one row per distinct value.  Values are split into range
    buckets from approximate quantiles; bucket totals (one row per bucket) give
    each bucket's offset, and a window sorted within each bucket adds the rest.
    No task ever sees more than one bucket.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(e for e in counts.approxQuantile(value, probs, 0.001) if e is not None))
    arr = F.array(*[F.lit(float(e)) for e in edges]) if edges else F.array().cast("array<double>")
    bucket = F.size(F.filter(arr, lambda e: e < F.col(value).cast("double")))
    df = counts.withColumn("_b", bucket)
    sums = df.groupBy("_b").agg(*[F.sum(t).alias(t) for t in totals]).collect()
    offsets: dict[str, dict[int, float]] = {t: {} for t in totals}
    for t in totals:
        acc = 0
        for r in sorted(sums, key=lambda r: r["_b"]):
            offsets[t][r["_b"]] = acc
            acc += r[t] or 0
    w = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = df
    for t in totals:
        m = F.create_map(*[e for b, o in offsets[t].items() for e in (F.lit(b), F.lit(o))]) \
            if offsets[t] else F.create_map()
        out = out.withColumn(f"below_{t}", F.coalesce(F.sum(t).over(w), F.lit(0))
                             + F.coalesce(F.element_at(m, F.col("_b")), F.lit(0)))
    return out.drop("_b")


def ecdf(df: DataFrame, col: str) -> DataFrame:
    """Per distinct non-missing value: count and the first and last position / (n - 1)."""
    counts = df.where(as_col(col).isNotNull()).groupBy(as_col(col).alias("value")).count()
    n = counts.agg(F.sum("count")).first()[0] or 0
    rt = running_totals(counts, "value", ["count"])
    denom = F.lit(float(max(n - 1, 1)))
    first = F.col("below_count") / denom
    last = (F.col("below_count") + F.col("count") - 1) / denom
    return rt.select("value", "count", F.when(F.lit(n) > 1, first).otherwise(F.lit(0.0)).alias("first_position"),
                     F.when(F.lit(n) > 1, last).otherwise(F.lit(0.0)).alias("last_position"))


def roc_auc(df: DataFrame, label: str, score: str) -> tuple[int, int, float | None]:
    """Exact ROC AUC (ties count one half) from the rank sum over distinct scores."""
    d = df.where(as_col(score).isNotNull() & as_col(label).isNotNull())
    counts = d.groupBy(as_col(score).cast("double").alias("s")).agg(
        F.count_if(as_col(label) == 1).alias("pos"), F.count_if(as_col(label) != 1).alias("neg"))
    rt = running_totals(counts, "s", ["neg"])
    r = rt.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
               F.sum(F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))).alias("W")).first()
    p, n = int(r["P"] or 0), int(r["N"] or 0)
    auc = (r["W"] / (p * n)) if p and n else None
    return p + n, p, auc


# --------------------------------------------------------------------------- correlations

def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair over pairwise-complete rows, long form.

    Each task turns its Arrow batches into masked matrix products (counts, sums,
    cross products of centred values for all pairs at once); Spark sums those
    partial matrices per pair.  Values are centred by the overall column means
    first, so the sums stay accurate.  r is missing for fewer than two rows or a
    column constant over the pair's rows.
    """
    cols = list(cols)
    p = len(cols)
    means_row = df.agg(*[F.avg(as_col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = np.array([means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0 for i in range(p)])
    sel = df.select(*[as_col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    iu = np.triu_indices(p, 1)

    def partial(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - means
            m = ~np.isnan(x)
            xz = np.where(m, x, 0.0)
            mf = m.astype("float64")
            parts = (mf.T @ mf, xz.T @ mf, xz.T @ xz, (xz * xz).T @ mf)
            acc = parts if acc is None else tuple(a + b for a, b in zip(acc, parts))
        if acc is None:
            return
        n, sx, sxy, sxx = acc
        yield pd.DataFrame({"i": iu[0], "j": iu[1], "n": n[iu], "sx": sx[iu], "sy": sx.T[iu],
                            "sxy": sxy[iu], "sxx": sxx[iu], "syy": sxx.T[iu]})

    schema = "i int, j int, n double, sx double, sy double, sxy double, sxx double, syy double"
    sums = sel.mapInPandas(partial, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxy", "sxx", "syy"]])
    n = F.col("n")
    # Columns that never occur together have no rows to divide by.
    rows = F.when(n > 0, n)
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / rows
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / rows
    vy = F.col("syy") - F.col("sy") * F.col("sy") / rows
    tiny = 1e-9
    ok = (n >= 2) & (vx > tiny * F.col("sxx")) & (vy > tiny * F.col("syy")) & (vx > 0) & (vy > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    names = F.array(*[F.lit(c) for c in cols])
    a, b = F.element_at(names, F.col("i") + 1), F.element_at(names, F.col("j") + 1)
    lo = F.when(a < b, a).otherwise(b)
    hi = F.when(a < b, b).otherwise(a)
    return sums.select(lo.alias("column_a"), hi.alias("column_b"), n.cast("long").alias("n"), r.alias("r"))


def is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NumericType)


def binned_means(df: DataFrame, bin_col: Column, bins: Sequence, stats: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows and means per bin, every bin present (empty bins: 0 rows, missing means).

    ``bins`` lists the bin labels; the zero-filled result comes from one
    conditional aggregate per bin, unfolded (no join with a bin table).
    """
    entries = []
    for b in bins:
        inside = bin_col == F.lit(b)
        entries.append(F.struct(F.lit(b).alias("bin"), F.count_if(inside).alias("rows"),
                                *[F.avg(F.when(inside, e)).alias(n) for n, e in stats]))
    return df.agg(F.array(*entries).alias("_b")).select(F.explode("_b").alias("e")).select("e.*")


def flag_column(cond: Column) -> Column:
    return flag(cond)
