"""Summing the nine measures across sources, and the report's renames and margin.

A plain global aggregate always returns exactly one row, also over no rows, and
``sum`` skips NULLs and is NULL only when nothing non-NULL was added: the
reports' NULL rules come from those two facts, so nothing is coalesced. Sums
run under ANSI arithmetic, so a BIGINT overflow raises instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import MEASURES, REPORT_RENAMES


def measures_only(df: DataFrame) -> DataFrame:
    """The nine measures of ``df``, in stored order and names."""
    return df.select(*MEASURES)


def measure_totals(df: DataFrame) -> DataFrame:
    """One row: each measure summed over every row of ``df``, NULLs skipped."""
    return df.agg(*[F.sum(m).alias(m) for m in MEASURES])


def merge_totals(*sources: DataFrame) -> DataFrame:
    """One row: each measure summed over all rows of all sources together.

    Equal to summing per-source totals, because a NULL total adds nothing. One
    aggregate over the union lets every task pre-aggregate its own rows.
    """
    stacked = measures_only(sources[0])
    for s in sources[1:]:
        stacked = stacked.unionByName(measures_only(s))
    return measure_totals(stacked)


def tagged_totals(source: str, df: DataFrame) -> DataFrame:
    """One row: ``source`` then the measure totals of ``df``."""
    return df.agg(F.lit(source).alias("source"), *[F.sum(m).alias(m) for m in MEASURES])


def stack_sources(*named: tuple[str, DataFrame]) -> DataFrame:
    """One totals row per named source, stacked."""
    out = tagged_totals(*named[0])
    for name, df in named[1:]:
        out = out.unionByName(tagged_totals(name, df))
    return out


def as_report(totals: DataFrame, with_margin: bool) -> DataFrame:
    """Rename stored measure names to report names and optionally add ``margin``.

    ``margin`` is voucher revenue minus purchase revenue of the totals, a
    difference of sums; NULL when either side is NULL.
    """
    cols = [F.col(m).alias(REPORT_RENAMES.get(m, m)) for m in MEASURES]
    if with_margin:
        cols.append((F.col("idv_voucher") - F.col("purchase")).alias("margin"))
    return totals.select(*cols)


def renamed_history(history: DataFrame) -> DataFrame:
    """Monthly history with its measures under report names, one row per stored row."""
    return history.select("type", "month", *[F.col(m).alias(REPORT_RENAMES.get(m, m)) for m in MEASURES])


def margin_by_type(history: DataFrame) -> DataFrame:
    """Per stored unit type (exact strings, NULL one group): voucher and purchase revenue and margin."""
    t = history.groupBy("type").agg(
        F.sum("idv_voucher").alias("rev_voucher"), F.sum("purchase").alias("rev_purchase")
    )
    return t.select("type", "rev_voucher", "rev_purchase", (F.col("rev_voucher") - F.col("rev_purchase")).alias("margin"))
