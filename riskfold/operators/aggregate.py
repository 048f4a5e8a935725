"""Grouped statistics driven by declarative specs.

A spec maps a column to statistic names, e.g. ``{"AMT_CREDIT": ["max", "mean"]}``;
outputs are named ``<prefix><column>_<STAT>``.  Statistics follow these rules:

* missing values are skipped; ``size`` counts rows, ``count`` non-missing values
  and ``nunique`` distinct non-missing values;
* ``sum`` of no values is 0; ``var`` and ``std`` divide by n - 1 and are missing
  below two values;
* an infinity carries into ``sum``, ``mean``, ``min`` and ``max``; opposite
  infinities give missing, as floating point NaN would;
* ``last`` / ``first`` is the last / first non-missing value in a given order.

Segments (a subset of rows such as "active loans") are expressed as conditional
aggregates, so a whole family of segment specs is computed by **one** ``groupBy``
over the table instead of one filter, aggregation and join per segment.  A group
with no row in a segment gets missing for every statistic of that segment, counts
and sums included.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.arith import as_col, flag, safe_name

AggSpec = Mapping[str, Sequence[str]]


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def resolve(df_columns: Sequence[str], name: str) -> str:
    """Column of ``df`` for a spec entry; one-hot names match in safe form."""
    if name in df_columns:
        return name
    if safe_name(name) in df_columns:
        return safe_name(name)
    raise KeyError(f"no column {name!r}")


def stat_expr(x: Column, stat: str, segment: Column | None = None,
              order: Column | None = None) -> Column:
    """One aggregate expression of ``x`` over the rows where ``segment`` holds."""
    xs = x if segment is None else F.when(segment, x)
    stat = stat.lower()
    if stat == "size":
        return F.count(F.lit(1)) if segment is None else F.count(F.when(segment, F.lit(1)))
    if stat == "count":
        return F.count(xs)
    if stat == "nunique":
        return F.count_distinct(xs)
    if stat == "min":
        return F.min(xs)
    if stat == "max":
        return F.max(xs)
    if stat == "mean":
        return _no_nan(F.avg(xs))
    if stat == "sum":
        return _no_nan(F.coalesce(F.sum(xs), F.lit(0)))
    if stat == "var":
        return _no_nan(F.var_samp(xs))
    if stat == "std":
        return _no_nan(F.stddev_samp(xs))
    if stat == "median":
        return F.median(xs)
    if stat in ("last", "first"):
        if order is None:
            raise ValueError(f"statistic {stat!r} needs an order")
        key = F.when(xs.isNotNull(), order)
        return F.max_by(xs, key) if stat == "last" else F.min_by(xs, key)
    raise ValueError(f"unknown statistic {stat!r}")


def agg_columns(columns: Sequence[str], spec: AggSpec, prefix: str = "",
                segment: Column | None = None, order: Column | None = None,
                upper: bool = True, source: Mapping[str, str] | None = None,
                unique: Sequence[str] = ()) -> list[Column]:
    """Aggregate columns for ``spec``; segment statistics are guarded (see module doc).

    ``source`` optionally reads a spec entry from another column (the output
    keeps the spec's name), e.g. a raw copy kept before a cleaning step.
    ``unique`` names columns known to hold no value twice in the table; their
    ``nunique`` is a plain count, which spares the extra shuffle (and the row
    expansion when several segments count distinct values) of ``count(distinct)``.
    """
    out = []
    seg_rows = None if segment is None else F.count(F.when(segment, F.lit(1)))
    for name, stats in spec.items():
        col = resolve(columns, (source or {}).get(name, name))
        for stat in stats:
            if stat.lower() == "nunique" and col in unique:
                stat_used = "count"
            else:
                stat_used = stat
            expr = stat_expr(as_col(col), stat_used, segment, order)
            if seg_rows is not None:
                expr = F.when(seg_rows > 0, expr)
            suffix = stat.upper() if upper else stat
            out.append(expr.alias(f"{prefix}{safe_name(name)}_{suffix}"))
    return out


def aggregate_spec(df: DataFrame, key: str | Sequence[str], spec: AggSpec, prefix: str = "",
                   order: Column | None = None) -> DataFrame:
    """Group ``df`` by ``key`` (rows with a missing key are left out) and apply ``spec``."""
    keys = [key] if isinstance(key, str) else list(key)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*agg_columns(df.columns, spec, prefix, order=order))


@dataclass(frozen=True)
class Segment:
    """A named subset of rows with its own spec; ``where=None`` means every row."""

    prefix: str
    spec: AggSpec
    where: Column | None = None
    order: Column | None = None
    extra: tuple = field(default=())
    source: Mapping[str, str] | None = None
    unique: tuple = field(default=())


def segment_columns(columns: Sequence[str], segments: Sequence[Segment]) -> list[Column]:
    out: list[Column] = []
    for seg in segments:
        out.extend(agg_columns(columns, seg.spec, seg.prefix, seg.where, seg.order,
                               source=seg.source, unique=seg.unique))
        out.extend(seg.extra)
    return out


def aggregate_segments(df: DataFrame, key: str, segments: Sequence[Segment]) -> DataFrame:
    """All segment specs in one ``groupBy(key)`` (one shuffle for the whole family)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(*segment_columns(df.columns, segments)))


def recent_segments(time: str, horizons: Sequence[int], spec: AggSpec, prefix_fmt: str,
                    scale: int = 1) -> list[Segment]:
    """Segments of the rows with ``time >= -scale * horizon`` (bound included)."""
    return [Segment(prefix_fmt.format(h), spec, F.col(time) >= -scale * h) for h in horizons]


def aggregate_recent(df: DataFrame, key: str, time: str, horizons: Sequence[int],
                     spec: AggSpec, prefix_fmt: str, scale: int = 1) -> DataFrame:
    """A spec over the rows inside each horizon."""
    return aggregate_segments(df, key, recent_segments(time, horizons, spec, prefix_fmt, scale))


def with_entity_latest(df: DataFrame, entity: Sequence[str], time: str,
                       name: str = "_entity_latest") -> DataFrame:
    """Adds the newest ``time`` of each entity (e.g. a loan) to its rows."""
    return df.withColumn(name, F.max(time).over(Window.partitionBy(*entity)))


def active_segments(time_latest: str, horizons: Sequence[int], spec: AggSpec,
                    prefix_fmt: str, scale: int = 1) -> list[Segment]:
    """Segments of whole entity histories whose newest row is inside each horizon."""
    return [Segment(prefix_fmt.format(h), spec, F.col(time_latest) >= -scale * h)
            for h in horizons]


def aggregate_active(df: DataFrame, key: str, entity: str, time: str, horizons: Sequence[int],
                     spec: AggSpec, prefix_fmt: str, scale: int = 1) -> DataFrame:
    """A spec over the whole history of entities with any row inside each horizon."""
    marked = with_entity_latest(df, [key, entity], time)
    return aggregate_segments(marked, key,
                              active_segments("_entity_latest", horizons, spec, prefix_fmt, scale))


def share_names(col: str, values: Sequence[str], prefix: str = "", suffix: str = "_MEAN") -> list[str]:
    """One column name per value.

    Names keep letters, digits and underscores and do not differ by case alone.  Where several values
    would share a name, the first keeps it and the others get a checksum of their own text.
    """
    names, taken = {}, set()
    for v in sorted(values):
        name = f"{prefix}{safe_name(col)}_{safe_name(v)}"
        if name.lower() in taken:
            name = f"{name}_{zlib.crc32(v.encode()):08x}"
        taken.add(name.lower())
        names[v] = name + suffix
    return [names[v] for v in values]


def share_columns(col: str, values: Sequence[str], prefix: str = "", suffix: str = "_MEAN",
                  segment: Column | None = None) -> list[Column]:
    """Share of rows equal to each value; missing values count in the denominator only.

    Each column's metadata names its ``source_column`` and ``source_value``.
    """
    out = []
    seg_rows = None if segment is None else F.count(F.when(segment, F.lit(1)))
    for v, name in zip(values, share_names(col, values, prefix, suffix)):
        ind = flag(F.col(col) == F.lit(v)).cast("double")
        expr = F.avg(ind) if segment is None else F.when(seg_rows > 0, F.avg(F.when(segment, ind)))
        out.append(expr.alias(name, metadata={"source_column": col, "source_value": v}))
    return out


def category_shares(df: DataFrame, key: str, cols: Sequence[str],
                    vocab: Mapping[str, Sequence[str]], prefix: str = "") -> DataFrame:
    """Wide share of each key's rows in each category of ``cols``."""
    shares = [c for col in cols for c in share_columns(col, vocab[col], prefix)]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*shares)


def aggregate_shape(df: DataFrame, key: str, col: str, stats: Sequence[str],
                    prefix: str = "", skip_nulls: bool = True) -> DataFrame:
    """Shape statistics with lower-case suffixes: count, mean, std, median, iqr, skew, kurt.

    ``skew`` and ``kurt`` are the biased moment forms (population moments);
    with ``skip_nulls=False`` any missing value in a group makes them missing.
    ``median`` and ``iqr`` use Spark's exact ``percentile``, whose buffer holds a
    group's distinct values: meant for summaries of bounded groups; use
    :func:`riskfold.operators.quantiles.exact_quantiles` for unbounded ones.
    """
    x = F.col(col)
    cols = []
    has_null = F.max(F.when(x.isNull(), 1).otherwise(0)) > 0
    for s in stats:
        if s == "count":
            e = F.count(x)
        elif s == "sum":
            e = F.coalesce(F.sum(x), F.lit(0))
        elif s in ("mean", "max", "min", "std", "median", "var"):
            e = stat_expr(x, s)
        elif s == "iqr":
            e = F.percentile(x, 0.75) - F.percentile(x, 0.25)
        elif s == "skew":
            e = F.skewness(x)
        elif s == "kurt":
            e = F.kurtosis(x)
        else:
            raise ValueError(f"unknown statistic {s!r}")
        if not skip_nulls and s in ("iqr", "skew", "kurt", "median"):
            e = F.when(~has_null, e)
        cols.append(e.alias(f"{prefix}{col}_{s}"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*cols)


def first_last(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
               cols: Sequence[str], which: str = "last", prefix: str = "") -> DataFrame:
    """First or last non-missing value of each column in ``order_by`` order."""
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct(*[F.col(c) for c in order_by])
    out = [stat_expr(F.col(c), which, order=order).alias(f"{prefix}{c}") for c in cols]
    return df.groupBy(*keys).agg(*out)


def aggregate_nested(df: DataFrame, key: str, entity: str, inner: Sequence[Column],
                     outer: Sequence[Column]) -> DataFrame:
    """Summarise each entity with ``inner`` columns, then aggregate those per key."""
    per_entity = df.groupBy(key, entity).agg(*inner)
    return per_entity.groupBy(key).agg(*outer)


def category_shares_long(df: DataFrame, key: str, cols: Sequence[str],
                         vocab: Mapping[str, Sequence[str]] | None = None,
                         names: tuple[str, str, str] = ("column_name", "value", "share")) -> DataFrame:
    """Long-form shares: one row per key, column and vocabulary value, zeros included.

    Rows are counted by key and value, then joined to every value of the column's vocabulary (by
    default all its distinct values), so any number of values will do.  Each part of the keys gets
    its own copy of the vocabulary: the join never rests on the few column names alone.
    Missing values count in the denominator only.
    """
    entries = [F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_value")) for c in cols]
    long = df.select(F.col(key), F.explode(F.array(*entries)).alias("_e")).select(key, "_e.*")
    if vocab is None:
        levels = long.where("_value is not null").select("_column", "_value").distinct()
    else:
        levels = df.sparkSession.createDataFrame([(c, v) for c in cols for v in vocab[c]],
                                                 "_column string, _value string")
    long = long.where(F.col(key).isNotNull())
    counts = long.groupBy(key, "_column", "_value").agg(F.count("*").alias("_n"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = levels.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    wanted = (counts.groupBy(key, "_column").agg(F.sum("_n").alias("_rows"))
              .withColumn("_part", F.pmod(F.hash(key), F.lit(parts))).join(levels, ["_column", "_part"]))
    share = F.coalesce("_n", F.lit(0)) / F.col("_rows")
    return wanted.join(counts.where("_value is not null"), [key, "_column", "_value"], "left").select(
        key, F.col("_column").alias(names[0]), F.col("_value").alias(names[1]), share.alias(names[2]))
