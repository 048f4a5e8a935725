"""Jobs that watch the source tables: broken links, drift, status moves and the shape of histories.

Each takes ``(spark, data_dir)`` like the jobs of :mod:`riskfold.jobs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskfold.operators.quantiles import exact_quantiles, rank_values
from riskfold.session import cut_lineage, shared_folder
from riskfold.sources import load, run_folder, write_table

# Child table -> its links: (key column, parent table).
LINKS = {
    "bureau": [("SK_ID_CURR", "applicants")],
    "previous_application": [("SK_ID_CURR", "applicants")],
    "bureau_balance": [("SK_ID_BUREAU", "bureau")],
    "installments_payments": [("SK_ID_CURR", "applicants"), ("SK_ID_PREV", "previous_application")],
    "pos_cash_balance": [("SK_ID_CURR", "applicants"), ("SK_ID_PREV", "previous_application")],
    "credit_card_balance": [("SK_ID_CURR", "applicants"), ("SK_ID_PREV", "previous_application")],
}
DAY_COLUMNS = ["DAYS_DECISION", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE",
               "DAYS_LAST_DUE_1ST_VERSION", "DAYS_TERMINATION"]
NOT_YET = 365243


# --------------------------------------------------------------------------- links

def _checked_keys(rows: DataFrame, links: list[tuple[str, str]], parents: dict[str, DataFrame]) -> DataFrame:
    """Every combination of link keys in ``rows`` with its row count and what is wrong with it.

    Rows are counted per combination before any join, so a key with very many rows costs no more
    than one with few.
    """
    keys = [k for k, _ in links]
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    for key, parent in links:
        known = parents[parent].withColumnRenamed(key, "_key").withColumn("_known", F.lit(True))
        found = found.join(known, F.col(key) == F.col("_key"), "left").withColumn(
            f"orphan_{key}", F.col("_known").isNull())
        conflict = F.lit(False)
        if "_owner" in known.columns:
            conflict = F.coalesce(F.col("_known") & ~F.col("_owner").eqNullSafe(F.col("SK_ID_CURR")), F.lit(False))
        found = found.withColumn(f"conflict_{key}", conflict).drop("_key", "_known", "_owner")
    return cut_lineage(found)


def check_links(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Counts broken links of the history tables and writes the rows behind them to ``out_dir``.

    A row is an orphan if its key has no parent row, and in conflict if its loan belongs to another
    applicant.  The quarantine has one folder per table: the table's columns, ``source_table`` and
    ``reasons``, each row as often as it occurs.  Returns one row per link.
    """
    applicants = load(spark, data_dir, "application_train", ["SK_ID_CURR"]).unionByName(
        load(spark, data_dir, "application_test", ["SK_ID_CURR"]))
    parents = {
        "applicants": applicants.distinct(),
        "bureau": load(spark, data_dir, "bureau", ["SK_ID_BUREAU"]).distinct(),
        "previous_application": load(spark, data_dir, "previous_application", ["SK_ID_PREV", "SK_ID_CURR"])
        .groupBy("SK_ID_PREV").agg(F.min("SK_ID_CURR").alias("_owner")),
    }
    report = None
    for table, links in LINKS.items():
        rows = load(spark, data_dir, table)
        found = _checked_keys(rows, links, parents)
        reasons = []
        for key, parent in links:
            orphan, conflict = F.col(f"orphan_{key}"), F.col(f"conflict_{key}")
            per_key = found.groupBy(key).agg(
                F.sum("rows").alias("rows"), F.sum(F.when(orphan, F.col("rows"))).alias("orphans"),
                F.sum(F.when(conflict, F.col("rows"))).alias("conflicts"))
            line = per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum("orphans"), F.lit(0)).alias("orphan_rows"),
                F.count("orphans").alias("orphan_keys"),
                F.coalesce(F.sum("conflicts"), F.lit(0)).alias("conflict_rows"))
            line = line.select(F.lit(table).alias("child_table"), F.lit(key).alias("key_column"),
                               F.lit(parent).alias("parent_table"), "*")
            report = line if report is None else report.unionByName(line)
            reasons += [F.when(orphan, F.lit(f"{key} is not in {parent}")),
                        F.when(conflict, F.lit(f"{key} belongs to another applicant"))]
        broken = found.select(*[F.col(k).alias(f"_{k}") for k, _ in links],
                              F.array_compact(F.array(*reasons)).alias("reasons")).where(F.size("reasons") > 0)
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k, _ in links]
        write_table(rows.join(broken, same).select(*rows.columns, F.lit(table).alias("source_table"), "reasons"),
                    os.path.join(out_dir, f"{table}.parquet"))
    return report


def history_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links per history table; the rows go to a new quarantine in the shared folder."""
    return check_links(spark, data_dir, run_folder(os.path.join(shared_folder(spark), "quarantine")))


# --------------------------------------------------------------------------- drift

def table_drift(labelled: DataFrame, scored: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """How far each column that both tables have differs between them.

    Numbers: the greatest difference of the two cumulative distributions.  Text: half the summed
    differences of the values' shares.  Missing values only count in the missing shares.  Returns
    ``column_name, missing_labelled, missing_scored, distance``; the distance is missing if a table
    has no value, and a missing share if a table has no row.  Two empty tables give no row.
    """
    common = [f for f in labelled.schema.fields if f.name in scored.columns and f.name not in exclude]
    text = [f.name for f in common if f.dataType.simpleString() == "string"]
    numbers = [f.name for f in common if f.name not in text]

    def counted(columns: list[str], kind: str) -> DataFrame:
        def long(df: DataFrame, side: str) -> DataFrame:
            pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(kind).alias("value"))
                              for c in columns])
            return df.select(F.explode(pairs).alias("p")).select(
                "p.*", F.lit(int(side == "l")).alias("l"), F.lit(int(side == "s")).alias("s"))
        both = long(labelled, "l").unionByName(long(scored, "s"))
        return both.groupBy("column_name", "value").agg(F.sum("l").alias("l"), F.sum("s").alias("s"))

    def summary(counts: DataFrame) -> DataFrame:
        missing, known = F.col("value").isNull(), F.col("value").isNotNull()
        total = lambda c, where: F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0))
        return counts.groupBy("column_name").agg(
            *[F.try_divide(total(c, missing), F.sum(c)).alias(f"missing_{c}") for c in ("l", "s")],
            *[total(c, known).alias(f"n_{c}") for c in ("l", "s")])

    parts = []
    if numbers:
        counts = cut_lineage(counted(numbers, "double"))
        ranked = rank_values(counts.where("value is not null"), ["column_name"], "value", ["l", "s"])
        gap = F.abs(F.try_divide(F.col("below_l") + F.col("l"), F.col("all_l"))
                    - F.try_divide(F.col("below_s") + F.col("s"), F.col("all_s")))
        parts.append(summary(counts).join(ranked.groupBy("column_name").agg(F.max(gap).alias("distance")),
                                          "column_name", "left"))
    if text:
        counts = cut_lineage(counted(text, "string"))
        totals = summary(counts)
        # One row per column of the table's schema, so its size is known.
        shares = counts.where("value is not null").join(F.broadcast(totals), "column_name")
        gap = F.abs(F.try_divide("l", "n_l") - F.try_divide("s", "n_s"))
        parts.append(totals.join(shares.groupBy("column_name").agg((F.sum(gap) / 2).alias("distance")),
                                 "column_name", "left"))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("column_name", F.col("missing_l").alias("missing_labelled"),
                      F.col("missing_s").alias("missing_scored"), "distance")


def applicant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the applicants to be scored against those the model learns from."""
    return table_drift(load(spark, data_dir, "application_train"), load(spark, data_dir, "application_test"),
                       exclude=("SK_ID_CURR",))


# --------------------------------------------------------------------------- histories

def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of external loans from one month's status to the next month's.

    A month reported with two statuses takes part with both; a missing month gives no move.
    """
    months = load(spark, data_dir, "bureau_balance").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(
        F.collect_set("STATUS").alias("from_status"))
    # Now a loan has one row for each month of its history.
    loan = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = months.select("SK_ID_BUREAU", "from_status", F.when(
        F.lead("MONTHS_BALANCE").over(loan) == F.col("MONTHS_BALANCE") + 1,
        F.lead("from_status").over(loan)).alias("to_status"))
    moves = moves.withColumn("from_status", F.explode("from_status")).withColumn("to_status", F.explode("to_status"))
    rates = (moves.groupBy("SK_ID_BUREAU", "from_status", "to_status").count()
             .groupBy("from_status", "to_status").agg(F.sum("count").alias("moves"), F.count("*").alias("loans")))
    return rates.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))


def installment_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, interquartile range, skewness and kurtosis of each applicant's delays and overpayments.

    All but the median are missing if one of the applicant's values is.
    """
    pays = load(spark, data_dir, "installments_payments")
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    pays = pays.select("SK_ID_CURR", F.when(delay < 0, 0.0).otherwise(delay).alias("DPD"),
                       (F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")).alias("PAID_OVER_AMOUNT"))
    names = ["DPD", "PAID_OVER_AMOUNT"]
    shape = []
    for c in names:
        varied = (F.count(c) == F.count(F.lit(1))) & (F.min(c) < F.max(c))
        shape += [F.count(c).alias(f"{c}_count"), (F.count(c) == F.count(F.lit(1))).alias(f"{c}_whole"),
                  F.when(varied, F.skewness(c)).alias(f"{c}_skew"), F.when(varied, F.kurtosis(c)).alias(f"{c}_kurt")]
    out = pays.groupBy("SK_ID_CURR").agg(*shape)
    long = pays.select("SK_ID_CURR", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names])).alias("p")).select("SK_ID_CURR", "p.*")
    quantiles = exact_quantiles(long, ["SK_ID_CURR", "name"], "value", [0.25, 0.5, 0.75])
    quantiles = quantiles.groupBy("SK_ID_CURR").agg(*[F.max(F.when(F.col("name") == c, F.col("q"))).alias(f"{c}_q")
                                                      for c in names])
    out = out.join(quantiles, "SK_ID_CURR", "left")
    return out.select("SK_ID_CURR", *[x for c in names for x in (
        F.col(f"{c}_count"), F.col(f"{c}_q")[1].alias(f"{c}_median"),
        F.when(F.col(f"{c}_whole"), F.col(f"{c}_q")[2] - F.col(f"{c}_q")[0]).alias(f"{c}_iqr"),
        F.col(f"{c}_skew"), F.col(f"{c}_kurt"))])


def previous_day_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of the day columns of earlier applications per default class.

    The number of bins is the larger of Sturges' and of Freedman and Diaconis' choice.
    """
    labels = load(spark, data_dir, "application_train", ["SK_ID_CURR", "TARGET"])
    rows = load(spark, data_dir, "previous_application", ["SK_ID_CURR", *DAY_COLUMNS]).join(labels, "SK_ID_CURR")
    long = rows.select(F.col("TARGET").alias("target"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in DAY_COLUMNS])).alias("p")).select("target", "p.*").where(F.col("value") != NOT_YET)
    long = cut_lineage(long)
    group = ["column_name", "target"]
    values = long.groupBy(*group, "value").count()
    spans = values.groupBy(*group).agg(F.sum("count").alias("n"), F.min("value").alias("low"),
                                       (F.max("value") - F.min("value")).alias("r"))
    quartiles = exact_quantiles(long, group, "value", [0.25, 0.75])
    r, n, iqr = F.col("r"), F.col("n"), F.col("q")[1] - F.col("q")[0]
    by_spread = F.when(iqr > 0, r * F.pow(n, F.lit(1 / 3)) / (2 * iqr))
    bins = F.when(r == 0, 1).otherwise(F.ceil(F.greatest(F.log2(n) + 1, by_spread)))
    spans = spans.join(quartiles, group).select(*group, "low", "r", bins.cast("long").alias("bins"))
    # One row for each day column and default class, so its size is known.
    at = F.when(r == 0, 1).otherwise(F.least(F.floor((F.col("value") - F.col("low")) * F.col("bins") / r) + 1, "bins"))
    counts = values.join(F.broadcast(spans), group).groupBy(*group, at.cast("long").alias("bin"), "bins", "low", "r").agg(
        F.sum("count").alias("count"))
    edge = lambda b: F.col("low") + b * r / F.col("bins")
    return counts.select(*group, "bin", "bins", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                         "count")
