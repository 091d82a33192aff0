"""Monthly history: closing a month, rebuilding months from raw facts, checking and trending.

History is the pre-aggregated store the reports read. It is small (two units,
one row per month each). The jobs that write it commit a complete new version
of their output on every run and never change an earlier one, so a rerun or a
restart after a lost executor leaves the same visible table. A backfill also keeps
the months it has finished, so a restart computes only the others.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import OpenMonth, in_months, month_start, resolve_as_of
from tallyhouse.operators.reconcile import eligible_payments
from tallyhouse.plans.reports import all_reports, unit_measures
from tallyhouse.schemas import EXTERNAL_UNIT, FACT_TABLES, MEASURES, RAW_UNIT, REPORT_MEASURES, SCHEMAS
from tallyhouse.sources.store import committed_runs, write_table
from tallyhouse.sources.tables import Tables

HISTORY_COLUMNS: tuple[str, ...] = tuple(f.name for f in SCHEMAS["monthly_history"].fields)


def history_backfill(tables: Tables, unit: str = RAW_UNIT) -> DataFrame:
    """The raw unit's measures for every month with an eligible payment, from raw facts.

    One plan over all months: payments, links and vouchers are keyed by
    (month, id), so a payment only meets links and vouchers of its own month,
    exactly as if each month had been the open month in turn.
    """
    return unit_measures(tables, None, unit).select(*HISTORY_COLUMNS)


def payment_months(tables: Tables) -> DataFrame:
    """``month``: every month with an eligible payment."""
    return eligible_payments(tables.payments, None, keep_month=True).select("month").distinct()


def months_measures(tables: Tables, months: list[date], unit: str = RAW_UNIT) -> DataFrame:
    """:func:`history_backfill` for ``months`` only; the facts of other months aren't read."""
    facts = {t: getattr(tables, t) for t in FACT_TABLES}
    return history_backfill(replace(tables, **{t: df.where(in_months(df, "updated_at", months)) for t, df in facts.items()}), unit)


def write_backfill(
    tables: Tables, folder: str, unit: str = RAW_UNIT, inputs: str = "", months_at_once: int = 24
) -> DataFrame:
    """Write :func:`history_backfill` as a new run partitioned by month and return it.

    Months are computed ``months_at_once`` at a time, newest first, and each part is stored
    when it is done. A restart after a stop finds these parts and computes only the other
    months. ``inputs`` names the state of the inputs: parts made from another state don't count.
    """
    spark = tables.payments.sparkSession
    parts = f"{folder}/parts/{len(committed_runs(spark, folder))}-{inputs}"  # of the run that isn't committed yet
    done = [spark.read.parquet(path) for path in committed_runs(spark, parts)]
    finished = {r.month for part in done for r in part.select("month").collect()}
    months = sorted({r.month for r in payment_months(tables).collect()} - finished, reverse=True)
    for i in range(0, len(months), months_at_once):
        done.append(write_table(months_measures(tables, months[i : i + months_at_once], unit).coalesce(1), parts))
    rows = spark.createDataFrame([], SCHEMAS["monthly_history"]).select(*HISTORY_COLUMNS)
    for part in done:
        rows = rows.unionByName(part)
    return write_table(rows, folder, partition_by=["month"]).select(*HISTORY_COLUMNS)


def close_month_rows(history: DataFrame, live: DataFrame, close_month: date, unit: str = RAW_UNIT) -> DataFrame:
    """The new history: ``live``'s row replaces the unit's stored rows of ``close_month``.

    Rows of other units or months are kept unchanged, repeats included. When
    ``live`` has no row the stored rows of that month stay. The choice is made
    per (type, month) by a window over the stored rows of the closed month and
    the live row, a handful of rows, so no join is needed.
    """
    m = month_start(close_month)
    target = (F.col("type") == F.lit(unit)) & (F.col("month") == F.lit(m))
    others = history.where(~F.coalesce(target, F.lit(False))).select(*HISTORY_COLUMNS)
    candidates = (
        history.where(target)
        .select(*HISTORY_COLUMNS, F.lit(0).alias("_live"))
        .unionByName(live.select(*HISTORY_COLUMNS, F.lit(1).alias("_live")))
    )
    w = Window.partitionBy("type", "month")
    chosen = candidates.withColumn("_any_live", F.max("_live").over(w)).where(
        (F.col("_live") == 1) | (F.col("_any_live") == 0)
    )
    return others.unionByName(chosen.select(*HISTORY_COLUMNS))


def close_month(
    spark: SparkSession,
    tables: Tables,
    close_month_date: date,
    store_path: str,
    unit: str = RAW_UNIT,
) -> DataFrame:
    """Close a month into a versioned history store and return the new version.

    The new version is ``tables.monthly_history`` as it is now, with the unit's rows of
    the closed month replaced by the live row; other units and months are copied
    unchanged. Closing the same month again gives the same table. To close one month
    after another, pass the newest version as ``tables.monthly_history``.
    """
    m = month_start(close_month_date)
    base = tables.monthly_history.select(*HISTORY_COLUMNS)
    live = unit_measures(tables, OpenMonth.of(m), unit).select(*HISTORY_COLUMNS)
    return write_table(close_month_rows(base, live, m, unit), store_path).select(*HISTORY_COLUMNS)


def months_to_close(tables: Tables, opened: date, unit: str = RAW_UNIT) -> list[date]:
    """The month before ``opened``, and earlier ones with an eligible payment that history lacks."""
    stored = tables.monthly_history.where(F.col("type") == unit).select("month")
    missing = payment_months(tables).where(F.col("month") < F.lit(opened)).join(stored, "month", "left_anti")
    return sorted({month_start(opened - timedelta(days=1))} | {r.month for r in missing.collect()})


def month_rollover(tables: Tables, folder: str, as_of: date | None = None, unit: str = RAW_UNIT) -> DataFrame:
    """Close all finished months, then give the three reports from the closed history.

    The closed history is ``tables.monthly_history`` with the unit's rows of each month to close
    replaced by what its facts say now, stored as one new version under ``folder/history``;
    the input isn't changed. The report rows are stored under ``folder/reports``. Running
    again gives the same tables, so each closed month is there once.
    """
    opened = month_start(resolve_as_of(as_of))
    months = months_to_close(tables, opened, unit)
    closing = write_table(months_measures(tables, months, unit), f"{folder}/closed_months")
    kept = tables.monthly_history.select(*HISTORY_COLUMNS).join(closing.select("type", "month"), ["type", "month"], "left_anti")
    closed = write_table(kept.unionByName(closing), f"{folder}/history")
    reports = all_reports(replace(tables, monthly_history=closed), opened)
    month = F.lit(opened).alias("month")
    return write_table(reports.select("report", month, *REPORT_MEASURES, "margin"), f"{folder}/reports")


def history_problems(history: DataFrame, as_of: date | None = None) -> DataFrame:
    """One row per (history row, problem) for rows that distort the reports.

    Problems: 'unknown_type' (type not exactly 'idv' or 'ndi', NULL included),
    'repeated_month' (another row with the same type and month, NULL types equal),
    'null_measure' (any measure NULL) and 'open_month' (month on or after the
    first day of the reporting month).
    """
    opened = month_start(resolve_as_of(as_of))
    counts = history.groupBy("type", "month").agg(F.count(F.lit(1)).alias("_copies"))
    h = history.alias("h").join(
        counts.alias("c"),
        F.col("h.type").eqNullSafe(F.col("c.type")) & (F.col("h.month") == F.col("c.month")),
        "inner",
    )
    known = F.coalesce(F.col("h.type").isin(RAW_UNIT, EXTERNAL_UNIT), F.lit(False))
    any_null = F.lit(False)
    for m in MEASURES:
        any_null = any_null | F.col(f"h.{m}").isNull()
    problems = F.array(
        F.when(~known, F.lit("unknown_type")),
        F.when(F.col("_copies") > 1, F.lit("repeated_month")),
        F.when(any_null, F.lit("null_measure")),
        F.when(F.col("h.month") >= F.lit(opened), F.lit("open_month")),
    )
    flagged = h.select(
        F.col("h.type").alias("type"),
        F.col("h.month").alias("month"),
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    )
    return flagged


def _unit_months(history: DataFrame, measures: list[str]) -> DataFrame:
    known = history.where(F.col("type").isin(RAW_UNIT, EXTERNAL_UNIT))
    return known.groupBy("type", "month").agg(*[F.sum(m).alias(m) for m in measures])


def unit_month_change(history: DataFrame) -> DataFrame:
    """Month-over-month change of stored purchase revenue per unit.

    The previous value is that of the immediately preceding calendar month, found
    by an equi-join on (type, month - 1 month), so a gap gives NULL rather than
    the last month present.
    """
    cur = _unit_months(history, ["purchase"])
    prev = cur.select(
        F.col("type").alias("p_type"),
        F.add_months(F.col("month"), 1).alias("p_month"),
        F.col("purchase").alias("prev_purchase"),
    )
    j = cur.join(prev, (cur.type == prev.p_type) & (cur.month == prev.p_month), "left")
    return j.select("type", "month", "purchase", "prev_purchase", (F.col("purchase") - F.col("prev_purchase")).alias("change"))


def lifetime_running_totals(history: DataFrame) -> DataFrame:
    """Cumulative purchase, voucher revenue and margin per unit up to each stored month.

    The window runs over one row per unit and month after aggregation, so its
    partitions hold a unit's months, not its raw rows.
    """
    monthly = _unit_months(history, ["purchase", "idv_voucher"])
    w = Window.partitionBy("type").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = monthly.select(
        "type",
        "month",
        F.sum("purchase").over(w).alias("cum_purchase"),
        F.sum("idv_voucher").over(w).alias("cum_voucher"),
    )
    return cum.withColumn("cum_margin", F.col("cum_voucher") - F.col("cum_purchase"))


def unit_history_in_order(history: DataFrame, unit: str = RAW_UNIT) -> DataFrame:
    """One unit's stored rows in ascending month order (a range-partitioned global sort)."""
    return history.where(F.col("type") == F.lit(unit)).orderBy("month")
