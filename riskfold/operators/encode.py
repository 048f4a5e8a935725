"""Encoding and binning: one-hot indicators, target encoding, fixed and quantile bins.

Fitted encodings and quantile edges that are small are applied as literal expressions, so the data
is neither joined nor shuffled; encodings with more levels are joined.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.arith import as_col, safe_name
from riskfold.session import cut_lineage

# Encodings with more levels than this are joined instead of written into the plan.
LITERAL_LEVELS = 10_000

# Target-encoding smoothing: weight 1 / (1 + exp(-(n - MIN_SAMPLES_LEAF) / SMOOTHING)).
MIN_SAMPLES_LEAF = 20
SMOOTHING = 10.0


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs of ``cols`` as strings, one per row and column."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_col(c).cast("string").alias("value"))
        for c in cols])).alias("_p")).select("_p.column_name", "_p.value")


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column (exact match), for values that become columns."""
    if not cols:
        return {}
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in _long_values(df, cols).where(F.col("value").isNotNull()).distinct().collect():
        vocab[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot(df: DataFrame, cols: Sequence[str] | None = None,
            vocab: Mapping[str, Sequence[str]] | None = None,
            null_category: bool = False) -> tuple[DataFrame, list[str]]:
    """Replace each column by 0/1 indicators ``<col>_<value>`` (names in safe form).

    ``cols`` defaults to every string column; ``vocab`` defaults to the values
    seen.  With ``null_category`` a missing value gets its own ``<col>_nan``
    indicator; otherwise a missing value gives all zeros.  Returns the frame and
    the new column names.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    vocab = dict(vocab) if vocab is not None else fit_vocabulary(df, cols)
    new: dict[str, Column] = {}
    for c in cols:
        for v in vocab[c]:
            new[f"{safe_name(c)}_{safe_name(v)}"] = F.coalesce((as_col(c) == F.lit(v)).cast("int"),
                                                              F.lit(0))
        if null_category:
            new[f"{safe_name(c)}_nan"] = as_col(c).isNull().cast("int")
    return df.withColumns(new).drop(*cols), list(new)


def fit_target_encoding(train: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Smoothed default rate of every value of every column, fitted on ``train``.

    Columns: column_name, value (null for the missing level), n, positive_mean,
    encoded = w * positive_mean + (1 - w) * prior with
    w = 1 / (1 + exp(-(n - 20) / 10)); a value seen once is encoded as the prior.
    The prior (overall mean label) is one scalar brought to the driver.
    """
    prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    pairs = train.select(F.col(label).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_col(c).cast("string").alias("value"))
        for c in cols])).alias("_p")).select("_p.column_name", "_p.value", "_y")
    stats = pairs.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("positive_mean"))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - MIN_SAMPLES_LEAF) / SMOOTHING))
    p = F.lit(prior).cast("double")
    enc = F.when(F.col("n") == 1, p).otherwise(p * (1 - w) + F.col("positive_mean") * w)
    return stats.withColumn("encoded", enc).withColumn("prior", p)


def apply_target_encoding(df: DataFrame, table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its encoded value; unseen values get the prior.

    A small fitted table is applied as literal maps; one with over ``LITERAL_LEVELS`` rows is
    joined, column by column.
    """
    rows = table.limit(LITERAL_LEVELS + 1).collect()
    if not rows:
        return df
    prior = rows[0]["prior"]
    if len(rows) > LITERAL_LEVELS:
        names = df.columns
        table = cut_lineage(table)
        for c in cols:
            levels = table.where(F.col("column_name") == c).select(F.col("value").alias("_value"),
                                                                   F.col("encoded").alias("_encoded"))
            df = df.join(levels, as_col(c).cast("string").eqNullSafe(F.col("_value")), "left")
            df = df.withColumn(c, F.coalesce("_encoded", F.lit(prior).cast("double"))).select(*names)
        return df
    by_col: dict[str, dict] = {c: {} for c in cols}
    null_level: dict[str, float] = {}
    for r in rows:
        if r["column_name"] not in by_col:
            continue
        if r["value"] is None:
            null_level[r["column_name"]] = r["encoded"]
        else:
            by_col[r["column_name"]][r["value"]] = r["encoded"]
    out = {}
    for c in cols:
        x = as_col(c).cast("string")
        entries = by_col[c]
        if entries:
            m = F.create_map(*[e for k, v in sorted(entries.items())
                               for e in (F.lit(k), F.lit(float(v)))])
            seen = F.element_at(m, x)
        else:
            seen = F.lit(None).cast("double")
        missing = F.lit(null_level.get(c, prior)).cast("double")
        out[c] = F.when(x.isNull(), missing).otherwise(F.coalesce(seen, F.lit(prior).cast("double")))
    return df.withColumns(out)


def bin_edges(x: str | Column, edges: Sequence[float], labels: Sequence | None = None,
              closed: str = "left", default=None) -> Column:
    """Label of the fixed bin holding ``x``.

    ``closed='left'`` makes bins [e_i, e_{i+1}); ``'right'`` makes (e_i, e_{i+1}].
    Values outside every bin (and missing values) get ``default``.
    """
    x = as_col(x)
    labels = list(labels) if labels is not None else list(range(len(edges) - 1))
    expr = None
    for i, lab in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if closed == "left":
            cond = (x >= lo) & (x < hi) if not math.isinf(hi) else (x >= lo)
        else:
            cond = (x > lo) & (x <= hi) if not math.isinf(lo) else (x <= hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(default))


class DuplicateEdges(ValueError):
    """Two quantile edges are equal, so the bins are not well defined."""


def quantile_edges(df: DataFrame, col: str, q: int) -> list[float]:
    """The 0, 1/q, ..., 1 quantiles of ``col`` (nulls skipped), exact and linearly interpolated."""
    from riskfold.operators.quantiles import exact_quantiles
    probs = [i / q for i in range(q + 1)]
    rows = exact_quantiles(df, [], col, probs).collect()
    return list(rows[0]["q"]) if rows else []


def bin_quantiles(df: DataFrame, col: str, q: int, out: str) -> DataFrame:
    """Zero-based right-closed quantile bin of ``col``; equal values share a bin.

    The first bin also holds the minimum.  Raises :class:`DuplicateEdges` when two
    edges coincide.
    """
    edges = quantile_edges(df, col, q)
    if not edges:
        return df.withColumn(out, F.lit(None).cast("int"))
    if len(set(edges)) < len(edges):
        raise DuplicateEdges(f"quantile edges of {col} are not unique: {edges}")
    x = F.col(col).cast("double")
    idx = sum((F.when(x > F.lit(e), 1).otherwise(0) for e in edges[1:-1]), F.lit(0))
    return df.withColumn(out, F.when(x.isNotNull(), idx.cast("int")))


def indicator_numbers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numbers every distinct value of ``cols`` from 0, column after column, in byte order of the text.

    After the values of each column comes one more indicator, for missing.  Values are ranked in ranges,
    so their number is no concern.  Returns ``number, column_name, value, rows``; the value of the
    indicator for missing is null.
    """
    from riskfold.operators.quantiles import rank_values
    place = F.struct(F.col("at"), F.col("value").isNull().alias("missing"), F.col("value"))
    found = df.select(F.posexplode(F.array(*[as_col(c) for c in cols])).alias("at", "value")).groupBy("at", "value").count()
    missing = df.sparkSession.createDataFrame([(i, None, 0) for i in range(len(cols))], "at int, value string, count long")
    every = found.unionByName(missing).groupBy("at", "value").agg(F.sum("count").alias("rows"))
    ranked = rank_values(every.select(place.alias("place"), "rows", F.lit(1).alias("n")), [], "place", ["n"])
    return ranked.select(F.col("below_n").cast("int").alias("number"),
                         F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("place.at") + 1).alias("column_name"),
                         F.col("place.value").alias("value"), "rows")


def sparse_indicators(df: DataFrame, key: str, cols: Sequence[str], numbers: DataFrame,
                      frequent: int = LITERAL_LEVELS) -> DataFrame:
    """``key, size, positions``: the numbers of the indicators that are 1 for each row, ascending.

    ``numbers`` comes from :func:`indicator_numbers` of the same rows.  The ``frequent`` most frequent
    values are sent to every task; only other values are looked up by a join on the value, which no
    frequent one can overload.
    """
    size = numbers.count()
    missing = {r["column_name"]: r["number"] for r in numbers.where("value is null").collect()}
    values = numbers.where("value is not null")
    sent = cut_lineage(values.orderBy(F.desc("rows"), "number").limit(frequent))
    found = df.select(F.monotonically_increasing_id().alias("_row"), as_col(key).alias(key),
                      *[as_col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    for i, c in enumerate(cols):
        known = sent.where(F.col("column_name") == c).select(F.col("value").alias(f"v{i}"), F.col("number").alias(f"n{i}"))
        found = found.join(F.broadcast(known), f"v{i}", "left").withColumn(
            f"n{i}", F.when(F.col(f"v{i}").isNull(), F.lit(missing[c])).otherwise(F.col(f"n{i}")))
    open_values = [F.when(F.col(f"n{i}").isNull(), F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("value")))
                   for i, c in enumerate(cols)]
    found = cut_lineage(found.select("_row", key, F.array_compact(F.array(*[F.col(f"n{i}") for i in range(len(cols))])).alias("positions"),
                                     F.array_compact(F.array(*open_values)).alias("open")))
    rare = found.where("size(open) > 0")
    others = (rare.select("_row", F.explode("open").alias("e")).select("_row", "e.*")
              .join(values, ["column_name", "value"]).groupBy("_row").agg(F.collect_list("number").alias("more")))
    full = rare.join(others, "_row").withColumn("positions", F.concat("positions", "more")).select(key, "positions")
    return (found.where("size(open) = 0").select(key, "positions").unionByName(full)
            .select(key, F.lit(size).cast("int").alias("size"), F.array_sort("positions").alias("positions")))
