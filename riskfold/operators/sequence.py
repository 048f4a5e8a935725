"""Ordered operators: group statistics on every row, exponential means, latest rows.

Nothing here relies on file order; every ordered operator takes explicit order
columns, and ties are broken by further columns the caller names.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.arith import as_col
from riskfold.operators.aggregate import stat_expr
from riskfold.operators.quantiles import exact_quantiles

# Largest group table joined back by broadcast; larger ones use a shuffled join.
BROADCAST_GROUPS = 200_000


def with_group_stats(df: DataFrame, keys: Sequence[str],
                     stats: Sequence[tuple[str, str, str]], null_is_group: bool = True,
                     broadcast_limit: int = BROADCAST_GROUPS) -> DataFrame:
    """Adds group statistics to every row: ``stats`` holds (output, statistic, column).

    The statistics are computed by one ``groupBy(keys)`` (map-side partial
    aggregation, so a huge group costs no skew) and joined back on the keys.  A
    window would instead send all rows of one group to one task.  The group
    table is counted first: up to ``broadcast_limit`` rows it is broadcast, so
    the rows are never shuffled on a low-cardinality key; beyond that the keys
    are many and a shuffled join spreads well.  With ``null_is_group`` a missing
    key is one more group (null-safe join); otherwise such rows get missing
    statistics.
    """
    plain = [(out, s, c) for out, s, c in stats if s != "median"]
    medians = [(out, c) for out, s, c in stats if s == "median"]
    if plain:
        groups = df.groupBy(*keys).agg(*[stat_expr(as_col(c), s).alias(out) for out, s, c in plain])
    else:
        groups = df.select(*keys).distinct()
    for out, c in medians:
        # Exact medians without holding a group's distinct values in one buffer.
        med = exact_quantiles(df, keys, c, [0.5]).select(*keys, F.col("q")[0].alias(out)).alias("_m")
        groups = groups.alias("_a").join(med, [F.col(f"_a.{k}").eqNullSafe(F.col(f"_m.{k}")) for k in keys],
                                         "left").select("_a.*", f"_m.{out}")
    if not null_is_group:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        groups = groups.where(cond)
    groups = groups.persist()
    if groups.count() <= broadcast_limit:
        groups = F.broadcast(groups)
    g = groups.alias("_g")
    d = df.alias("_d")
    if null_is_group:
        on = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_g.{k}")) for k in keys]
    else:
        on = [F.col(f"_d.{k}") == F.col(f"_g.{k}") for k in keys]
    return d.join(g, on, "left").select("_d.*", *[F.col(f"_g.{out}") for out, _, _ in stats])


def with_group_mean(df, keys, col, name):
    return with_group_stats(df, keys, [(name, "mean", col)])


def with_group_median(df, keys, col, name):
    return with_group_stats(df, keys, [(name, "median", col)])


def with_group_std(df, keys, col, name):
    return with_group_stats(df, keys, [(name, "std", col)])


def with_group_sum(df, keys, col, name):
    return with_group_stats(df, keys, [(name, "sum", col)])


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def ewm_mean(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
             cols: Sequence[str], alpha: float, out: Sequence[str] | None = None,
             row_number: str | None = None) -> DataFrame:
    """Running exponentially weighted mean of each column within ``partition``.

    At each row ``EWM = sum (1-alpha)^k x_k / sum (1-alpha)^k`` over the current
    and all earlier rows whose value is present and finite, ``k`` counting rows back.
    Missing rows add no weight but still age older rows; before the first usable
    value the result is missing.

    Both sums are plain running sums of values scaled up by their place, which a
    double can hold for a block of rows; longer series carry the finished blocks'
    sums along.  The mean only changes at a value, so it is taken there and handed
    on to the rows that follow.
    """
    out = list(out) if out is not None else [f"EWM_{c}" for c in cols]
    beta = 1.0 - alpha
    block = max(1, int(100 / -math.log10(beta)))
    w = Window.partitionBy(*partition).orderBy(*order)
    rn = row_number or "_ewm_rn"
    res = df.withColumn(rn, F.row_number().over(w))
    place = (F.col(rn) - 1) % block
    res = res.withColumn("_ewm_block", F.floor((F.col(rn) - 1) / block))
    # Both windows read rows in one order, so all columns share a sort.
    inside = Window.partitionBy(*partition, "_ewm_block").orderBy(rn).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.partitionBy(*partition).orderBy("_ewm_block", rn)
    values = [F.col(f"`{c}`").cast("double") for c in cols]
    sums = {}
    for i, x in enumerate(values):
        for name, v in (("num", x), ("den", F.lit(1.0))):
            scaled = F.when(_usable(x), v * F.pow(F.lit(beta), -place))
            sums[f"_{name}{i}"] = F.coalesce(F.sum(scaled).over(inside), F.lit(0.0)) * F.pow(F.lit(beta), place)
    res = res.withColumns(sums)
    full = {f"_full{i}": F.collect_list(F.when(place == block - 1, F.struct(F.col(f"_num{i}").alias("num"), F.col(f"_den{i}").alias("den"))))
            .over(up_to.rowsBetween(Window.unboundedPreceding, -1)) for i in range(len(values))}
    res = res.withColumns(full)

    def total(name, i):
        before = F.aggregate(f"_full{i}", F.lit(0.0), lambda acc, b: acc * F.lit(beta ** block) + b[name])
        return F.col(f"_{name}{i}") + before * F.pow(F.lit(beta), place + 1)
    res = res.withColumns({o: F.when(_usable(x), total("num", i) / total("den", i)) for i, (x, o) in enumerate(zip(values, out))})
    res = res.withColumns({o: F.last(F.col(o), ignorenulls=True).over(up_to.rowsBetween(Window.unboundedPreceding, 0)) for o in out})
    res = res.drop(*sums, *full, "_ewm_block")
    if row_number is None:
        res = res.drop(rn)
    return res


def ewm_final(df: DataFrame, partition: Sequence[str], time: str, cols: Sequence[str], alpha: float,
              names: Sequence[str], newest: str) -> DataFrame:
    """The last :func:`ewm_mean` of each series (``partition``), and its greatest ``time`` as ``newest``.

    Rows of one ``time`` are ordered by the column's own value, descending, missing ones last.
    Rows are summed up per time first and these sums per series, so all columns share one pass
    although each has its own order.
    """
    beta = F.lit(1.0 - alpha)
    fields = [f"_{i}" for i in range(len(cols))]
    start = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"), F.lit(0).alias("gap"))

    def step(acc, part, rows):
        # ``gap`` counts the rows since the last value; weights are relative to that value's row.
        aged = F.pow(beta, acc["gap"] + rows - part["gap"])
        return F.when(part["den"] > 0, F.struct(
            (acc["num"] * aged + part["num"]).alias("num"), (acc["den"] * aged + part["den"]).alias("den"),
            part["gap"].alias("gap"))).otherwise(F.struct(
                acc["num"].alias("num"), acc["den"].alias("den"), (acc["gap"] + rows).alias("gap")))

    def one_time(field):
        ordered = F.array_sort(F.transform("_rows", lambda r: F.struct(r[field].isNull().alias("none"),
                                                                       (-r[field]).alias("v"))))

        def single(r):
            used = _usable(r["v"])
            return F.struct(F.when(used, -r["v"]).otherwise(0.0).alias("num"),
                            F.when(used, 1.0).otherwise(0.0).alias("den"), F.when(used, 0).otherwise(1).alias("gap"))
        return F.aggregate(ordered, start, lambda acc, r: step(acc, single(r), F.lit(1)))

    values = F.struct(*[F.col(f"`{c}`").cast("double").alias(f) for c, f in zip(cols, fields)])
    times = df.groupBy(*partition, time).agg(F.collect_list(values).alias("_rows"))
    times = times.select(*partition, F.struct(F.col(time).alias("time"), F.size("_rows").alias("rows"),
                                              *[one_time(f).alias(f) for f in fields]).alias("_t"))
    series = times.groupBy(*partition).agg(F.array_sort(F.collect_list("_t")).alias("_ts"), F.max("_t.time").alias(newest))

    def whole(field):
        return F.aggregate("_ts", start, lambda acc, t: step(acc, t[field], t["rows"])).alias(field)
    sums = series.select(*partition, newest, *[whole(f) for f in fields])
    return sums.select(*partition, newest, *[F.when(F.col(f)["den"] > 0, F.col(f)["num"] / F.col(f)["den"]).alias(n)
                                             for f, n in zip(fields, names)])


def latest_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               cols: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key (greatest ``order_by``), missing values included.

    Uses ``max_by`` over a struct, an aggregate with map-side partial results,
    rather than sorting every row of every key.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in order_by])
    return (df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def last_n(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int) -> DataFrame:
    """The last ``n`` rows per key in ``order_by`` order (``order_by`` descending = newest first)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n).drop("_pos")


def aggregate_latest_entity(df: DataFrame, key: str, entity: str, time: str,
                            stats: Sequence[Column], entity_out: str | None = None) -> DataFrame:
    """Statistics over all rows of the entity owning each key's newest ``time``.

    Stage one aggregates each (key, entity) once, keeping its newest ``time``;
    stage two keeps, per key, the entity with the greatest (time, entity).  No
    group is ever collected and no join back to the rows is needed.
    """
    per_entity = df.groupBy(key, entity).agg(F.max(time).alias("_latest"), *stats)
    stat_cols = [c for c in per_entity.columns if c not in (key, entity, "_latest")]
    best = F.max_by(F.struct(F.col(entity), *[F.col(c) for c in stat_cols]),
                    F.struct(F.col("_latest"), F.col(entity)))
    out = per_entity.groupBy(key).agg(best.alias("_b"))
    ent = [F.col(f"_b.{entity}").alias(entity_out)] if entity_out else []
    return out.select(key, *ent, *[F.col(f"_b.`{c}`").alias(c) for c in stat_cols])
