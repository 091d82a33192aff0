"""Folding the batches of the stream jobs into bases, and what their results then hold.

The jobs fold their own tables from time to time; a scheduler can call :func:`fold_results`
as well, also while they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.streaming.jobs import fold_silver
from tallyhouse.streaming.sinks import fold_updates

# The keys of each job's results, and the column whose sum is reported.
RESULTS: dict[str, tuple[list[str], str]] = {
    "stream_wallet_month_totals": (["month"], "rev_spend"),
    "stream_payment_month_totals": (["month"], "purchase"),
    "stream_live_month_totals": (["month"], "purchase"),
    "stream_daily_publisher_redeem": (["publisher_id", "window_start"], "amount"),
}


def fold_results(spark: SparkSession, job: str, folder: str) -> None:
    """Fold what ``job`` left in ``folder``; its results stay the same."""
    if job == "stream_live_month_totals":
        fold_silver(spark, folder)
    else:
        fold_updates(spark, f"{folder}/updates", RESULTS[job][0])


def results_summary(results: dict[str, DataFrame]) -> DataFrame:
    """One row per job: how many rows its results have, and the sum of its amount."""
    rows = None
    for job, df in results.items():
        row = df.agg(F.lit(job).alias("result"), F.count(F.lit(1)).alias("row_count"), F.sum(RESULTS[job][1]).alias("amount"))
        rows = row if rows is None else rows.union(row)
    return rows
