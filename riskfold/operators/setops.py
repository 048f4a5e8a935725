"""Ordering, stacking and splitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The ``k`` first rows in ``order_by`` order (give a tie-break for a total order).

    Planned as a per-partition top-k merged on one task, so only ``k`` rows per
    partition move; the optional rank is numbered over those ``k`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by))) if rank else top


def arg_max(df: DataFrame, value: str, order_by: Sequence[str]) -> object:
    """Value of ``value`` at the greatest ``order_by`` (one aggregate, no sort)."""
    return df.agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order_by]))).first()[0]


def stack_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name; columns absent from a frame become missing."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def split_labelled(df: DataFrame, label: str, key: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Labelled rows, unlabelled rows, and the feature names without key and label."""
    features = [c for c in df.columns if c not in (key, label)]
    return df.where(F.col(label).isNotNull()), df.where(F.col(label).isNull()), features
