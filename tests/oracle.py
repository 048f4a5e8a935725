"""Compare a Spark job's result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["application_train", "application_test", "bureau", "bureau_balance", "previous_application",
          "installments_payments", "pos_cash_balance", "credit_card_balance"]


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9,
            max_report: int = 5) -> list[str]:
    """Differences between two frames with the same columns, compared as sorted row multisets."""
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    extra = [c for c in duck_pdf.columns if c not in cols]
    if missing or extra:
        return [f"columns differ: spark-only {missing}, sql-only {extra}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(duck_pdf)}")
    a = [tuple(_norm(v) for v in r) for r in spark_pdf[cols].itertuples(index=False)]
    b = [tuple(_norm(v) for v in r) for r in duck_pdf[cols].itertuples(index=False)]

    def key(r):
        return tuple((0, "") if v is None else (1, v) if isinstance(v, str) else (2, round(v, 6))
                     if isinstance(v, float) else (3, str(v)) for v in r)
    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _close(x, y, rel, abs_):
                problems.append(f"{c}: spark {x!r} vs sql {y!r} in row {ra[:3]}")
                break
        if len(problems) >= max_report:
            break
    return problems
