"""Approximate aggregates and forward-looking estimates.

The sketches are Spark's own mergeable aggregates: HyperLogLog++ for distinct
counts and Greenwald-Khanna for quantiles. Each task builds a sketch of its
rows and only the sketches are shuffled, so memory per group is fixed by the
error bound, not by the group's size.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import OpenMonth, accepted, resolve_as_of, utc_date
from tallyhouse.operators.reconcile import eligible_payments
from tallyhouse.operators.wallet import wallet_totals
from tallyhouse.plans.reports import unit_measures
from tallyhouse.schemas import EXTERNAL_UNIT, MERCHANT_TOKEN, RAW_UNIT
from tallyhouse.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch. The estimate then
# lands within 5% of the exact count with overwhelming probability (5 sigma).
DISTINCT_RSD = 0.01

# Quantile sketch accuracy; the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_payments(payments: DataFrame, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Per month: exact rows with a payment id, and the estimated number of distinct ids."""
    p = eligible_payments(payments, None, token, keep_month=True)
    return p.groupBy("month").agg(
        F.count("trx_id").alias("payment_rows"),
        F.approx_count_distinct("trx_id", rsd=DISTINCT_RSD).cast("double").alias("estimated_ids"),
    )


def approx_amount_quantiles(events: DataFrame) -> DataFrame:
    """Per exact product value: accepted amounts and their approximate p50, p90 and p99."""
    df = events.where(accepted("accepted") & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY)
    g = df.groupBy("product").agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
    return g.select(
        "product",
        "amounts",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def month_end_forecast(tables: Tables, as_of: date | None = None, trailing_months: int = 3) -> DataFrame:
    """Forecast each unit's month-end purchase revenue.

    Month to date: for idv, the live measures over payments, links and vouchers
    updated from the first of the month up to the end of ``as_of``; for ndi, the
    external current view, which already holds the month so far. The run-rate
    projects that over the whole month by elapsed days. The baseline is the mean
    purchase of the unit's last ``trailing_months`` stored months before the open
    month. The forecast blends the two, weighting the run-rate by the share of
    the month elapsed; with one of them missing it is the other.
    """
    d = resolve_as_of(as_of)
    month = OpenMonth.of(d)
    days_in_month = calendar.monthrange(d.year, d.month)[1]
    elapsed = d.day
    to_date = OpenMonth(month.start, min(d + timedelta(days=1), month.end))
    # Global aggregates: exactly one row per unit, NULL when the month has nothing yet.
    idv_mtd = unit_measures(tables, to_date).agg(F.lit(RAW_UNIT).alias("unit"), F.sum("purchase").alias("mtd_purchase"))
    ndi_mtd = tables.external_current.agg(F.lit(EXTERNAL_UNIT).alias("unit"), F.sum("purchase").alias("mtd_purchase"))
    mtd = idv_mtd.unionByName(ndi_mtd)
    hist = tables.monthly_history.where(
        F.col("type").isin(RAW_UNIT, EXTERNAL_UNIT) & (F.col("month") < F.lit(month.start))
    )
    monthly = hist.groupBy(F.col("type").alias("unit"), "month").agg(F.sum("purchase").alias("purchase"))
    w = Window.partitionBy("unit").orderBy(F.col("month").desc())
    recent = monthly.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= trailing_months)
    baseline = recent.groupBy("unit").agg(F.avg("purchase").alias("baseline"))
    j = mtd.join(baseline, "unit", "left")
    weight = elapsed / days_in_month
    run_rate = F.col("mtd_purchase").cast("double") * F.lit(days_in_month / elapsed)
    forecast = (
        F.when(F.col("baseline").isNull(), run_rate)
        .when(F.col("mtd_purchase").isNull(), F.col("baseline"))
        .otherwise(run_rate * F.lit(weight) + F.col("baseline") * F.lit(1 - weight))
    )
    return j.select(
        "unit",
        F.lit(month.start).alias("month"),
        F.lit(elapsed).alias("days_elapsed"),
        F.lit(days_in_month).alias("days_in_month"),
        "mtd_purchase",
        run_rate.alias("run_rate_forecast"),
        F.col("baseline").alias("trailing_mean"),
        forecast.alias("forecast"),
    )


def revenue_anomaly_days(
    tables: Tables, window_days: int = 28, min_history: int = 7, threshold: float = 3.0, token: str = MERCHANT_TOKEN
) -> DataFrame:
    """Score each day's purchase and wallet revenue against the days before it.

    Per metric, the baseline is the mean and standard deviation of the previous
    ``window_days`` days; a day with at least ``min_history`` earlier days whose z-score
    exceeds ``threshold`` in absolute value is flagged. After days of one constant value,
    which have no z-score, any other value is flagged. The facts
    are first collapsed to one row per day and metric, so the windows run over
    days, not events.
    """
    pay = eligible_payments(tables.payments, None, token)
    purchase = pay.groupBy(utc_date(tables.payments, "updated_at").alias("day")).agg(F.sum("amount").alias("value"))
    purchase = purchase.select("day", F.lit("purchase").alias("metric"), "value")
    wallet = wallet_totals(
        tables.wallet_events, tables.publishers, None, by=("day", utc_date(tables.wallet_events, "updated_at"))
    )
    wallet = wallet.select(
        "day",
        F.lit("wallet").alias("metric"),
        (F.coalesce("rev_redeem", F.lit(0)) + F.coalesce("rev_spend", F.lit(0))).alias("value"),
    )
    found = purchase.unionByName(wallet)
    # A day without revenue is a day with 0, so an outage shows; a metric's days run from its first to the last of all.
    last = found.agg(F.max("day")).scalar()
    days = found.groupBy("metric").agg(F.explode(F.sequence(F.min("day"), last)).alias("day"))
    daily = days.join(found, ["metric", "day"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    w = Window.partitionBy("metric").orderBy("day").rowsBetween(-window_days, -1)
    scored = daily.select(
        "day",
        "metric",
        "value",
        F.count("value").over(w).alias("history_days"),
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_std"),
    )
    z = F.try_divide(F.col("value") - F.col("baseline_mean"), F.col("baseline_std"))
    departs = (F.col("baseline_std") == 0) & (F.col("value") != F.col("baseline_mean"))
    return scored.select(
        "day",
        "metric",
        "value",
        "baseline_mean",
        "baseline_std",
        z.alias("z_score"),
        F.coalesce((F.col("history_days") >= min_history) & (departs | (F.abs(z) > threshold)), F.lit(False)).alias(
            "is_anomaly"
        ),
    )
