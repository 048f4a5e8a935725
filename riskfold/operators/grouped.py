"""User functions per group, run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def apply_per_group(df: DataFrame, keys: Sequence[str], func: Callable, schema: str,
                    order_by: Sequence[str] = (), arrays: bool = False) -> DataFrame:
    """Run ``func`` on each group's rows and stack its outputs.

    ``func`` takes and returns a pandas frame, or, by its type hints, an iterator of frames.
    An iterator brings a group in batches, so a group of any size fits in memory.
    With ``order_by``, the rows of a group come in ascending order of these columns.

    With ``arrays``, ``func`` takes an iterator of dicts, from column name to numpy array, and returns
    one row as a tuple.  This suits very many small groups, where making frames would take most of the time.
    """
    if order_by or arrays:
        # Grouping needs no shuffle or sort beyond these, so this order lasts.
        df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    if not arrays:
        return df.groupBy(*keys).applyInPandas(func, schema)
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for _, parts in groupby(_pieces(batches, keys), key=lambda piece: piece[0]):
            rows.append(func(part for _, part in parts))
            if len(rows) == 10_000:
                yield pd.DataFrame.from_records(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, schema)


def _pieces(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """Cuts sorted batches where a key changes; missing keys are equal."""
    for batch in batches:
        if batch.empty:
            continue
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        new = np.arange(len(batch)) == 0
        missing = {k: batch[k].isna().to_numpy() for k in keys}
        for k in keys:
            new[1:] |= (columns[k][1:] != columns[k][:-1]) & ~(missing[k][1:] & missing[k][:-1])
        starts = np.flatnonzero(new).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield (tuple(None if missing[k][start] else columns[k][start] for k in keys),
                   {c: values[start:end] for c, values in columns.items()})
