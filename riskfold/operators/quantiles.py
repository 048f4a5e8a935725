"""Exact sums over smaller values and interpolated quantiles, per group, for groups of any size.

Distinct values are counted per group and written once, range-partitioned by group and value.  A
partition then holds one stretch of a group's sorted values, so a window inside (partition, group)
plus the partition's offset ranks every value; no task sees a whole large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import cut_lineage


def rank_values(counts: DataFrame, keys: Sequence[str], value: str, totals: Sequence[str]) -> DataFrame:
    """Adds ``below_<t>`` and ``all_<t>`` for each column of ``totals``.

    ``counts`` holds one row per group and distinct value.  ``below_<t>`` sums ``t`` over the
    group's smaller values, ``all_<t>`` over all of them.
    """
    keys = list(keys)
    dealt = cut_lineage(counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()))
    # At most one row for each partition and group that meet: groups plus partitions in all.
    offsets = dealt.groupBy(*keys, "_part").agg(*[F.sum(t).alias(t) for t in totals])
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select(*keys, "_part", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_before_{t}")
                                               for t in totals],
                             *[F.sum(t).over(group).alias(f"all_{t}") for t in totals]).alias("o")
    smaller = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.withColumns({f"_in_{t}": F.coalesce(F.sum(t).over(smaller), F.lit(0)) for t in totals}).alias("d")
    same = [F.col("d._part") == F.col("o._part")] + [F.col(f"d.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
    return inside.join(offsets, same).select(
        *[F.col(f"d.{c}") for c in counts.columns],
        *[(F.col(f"d._in_{t}") + F.col(f"o._before_{t}")).alias(f"below_{t}") for t in totals],
        *[F.col(f"o.all_{t}") for t in totals])


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    out: str = "q") -> DataFrame:
    """One row per group with ``out``: the array of quantiles at ``probs`` (position p (n - 1)).

    Missing values are skipped; a group whose values are all missing is absent.
    """
    keys = [f"_g{i}" for i in range(len(groups))] or ["_g"]
    columns = [F.col(f"`{g}`").alias(k) for g, k in zip(groups, keys)] or [F.lit(0).alias("_g")]
    values = df.select(*columns, F.col(f"`{value}`").cast("double").alias("v")).where("v is not null and not isnan(v)")
    ranked = rank_values(values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")), keys, "v", ["c"])

    def at(position):
        inside = (F.col("below_c") <= position) & (position < F.col("below_c") + F.col("c"))
        return F.max(F.when(inside, F.col("v")))

    picks = [F.max("all_c").alias("n")]
    for i, p in enumerate(probs):
        low = F.floor(F.lit(float(p)) * (F.col("all_c") - 1))
        picks += [at(low).alias(f"lo{i}"), at(F.least(low + 1, F.col("all_c") - 1)).alias(f"hi{i}")]
    found = ranked.groupBy(*keys).agg(*picks)
    quantiles = []
    for i, p in enumerate(probs):
        exact = F.lit(float(p)) * (F.col("n") - 1)
        quantiles.append(F.col(f"lo{i}") + (exact - F.floor(exact)) * (F.col(f"hi{i}") - F.col(f"lo{i}")))
    return found.select(*[F.col(k).alias(g) for g, k in zip(groups, keys)], F.array(*quantiles).alias(out))


def quantiles_of_columns(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                         by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several columns (long form: column_name, by..., q)."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols]
    long = df.select(*[F.col(b) for b in by], F.explode(F.array(*items)).alias("_u")) \
        .select(*by, "_u.column_name", "_u.value")
    return exact_quantiles(long, ["column_name", *by], "value", probs)
