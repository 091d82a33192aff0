"""Dashboard tables derived from the one-row reports: cards, shares, panels, checks.

Each input report is a single row, so these plans only reshape a handful of
rows; none of them reads a fact table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import count_label, money_label
from tallyhouse.operators.totals import measure_totals
from tallyhouse.schemas import EXTERNAL_UNIT, MEASURES, RAW_UNIT, REPORT_MEASURES, REPORT_RENAMES

# Metric cards of the business-wide report, in display order: (metric, amount, count).
KPI_CARDS: tuple[tuple[str, str, str], ...] = (
    ("purchase", "rev_purchase", "total_trx"),
    ("voucher", "rev_voucher", "trx_voucher"),
    ("redeem", "rev_redeem", "trx_redeem"),
    ("spending", "rev_spending", "trx_spend"),
)

# Detail panels per unit, in display order: (metric, amount). The externally fed
# unit has no voucher line. "redeem" is gross redemption; spending is not subtracted.
UNIT_PANELS: dict[str, tuple[tuple[str, str], ...]] = {
    RAW_UNIT: (("purchase", "rev_purchase"), ("voucher", "rev_voucher"), ("redeem", "rev_redeem"), ("spending", "rev_spending")),
    EXTERNAL_UNIT: (("purchase", "rev_purchase"), ("redeem", "rev_redeem"), ("spending", "rev_spending")),
}


def _unit_revenues(idv_report: DataFrame, ndi_report: DataFrame) -> DataFrame:
    return idv_report.select(F.lit(RAW_UNIT).alias("unit"), F.col("rev_purchase").alias("revenue")).unionByName(
        ndi_report.select(F.lit(EXTERNAL_UNIT).alias("unit"), F.col("rev_purchase").alias("revenue"))
    )


def revenue_share(idv_report: DataFrame, ndi_report: DataFrame) -> DataFrame:
    """Each unit's share of the two units' combined purchase revenue, and the total's label.

    The total skips a NULL unit; a share is NULL when its revenue or the total is
    NULL or the total is 0. The window spans exactly two rows.
    """
    u = _unit_revenues(idv_report, ndi_report)
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    u = u.withColumn("total", total)
    return u.select(
        "unit",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("total").cast("double")).alias("share"),
        "total",
        money_label("total").alias("total_label"),
    )


def combined_revenue(idv_report: DataFrame, ndi_report: DataFrame) -> DataFrame:
    """One row: each unit's purchase revenue and their sum, a NULL one skipped."""
    u = _unit_revenues(idv_report, ndi_report)
    return u.agg(
        F.sum(F.when(F.col("unit") == RAW_UNIT, F.col("revenue"))).alias("idv_revenue"),
        F.sum(F.when(F.col("unit") == EXTERNAL_UNIT, F.col("revenue"))).alias("ndi_revenue"),
        F.sum("revenue").alias("combined"),
    )


def kpi_cards(main_report: DataFrame) -> DataFrame:
    """The four headline cards: each revenue measure with its count and display labels."""
    cards = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(metric).alias("metric"),
                F.col(amount).cast("bigint").alias("amount"),
                F.col(count).cast("bigint").alias("trx"),
            )
            for i, (metric, amount, count) in enumerate(KPI_CARDS)
        ]
    )
    rows = main_report.select(F.inline(cards))
    return rows.select(
        "position", "metric", "amount", "trx", money_label("amount").alias("amount_label"), count_label("trx").alias("trx_label")
    )


def _panel(report_row: DataFrame, unit: str) -> DataFrame:
    lines = F.array(
        *[
            F.struct(
                F.lit(unit).alias("unit"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(metric).alias("metric"),
                F.col(amount).cast("bigint").alias("amount"),
            )
            for i, (metric, amount) in enumerate(UNIT_PANELS[unit])
        ]
    )
    return report_row.select(F.inline(lines))


def unit_summary(idv_report: DataFrame, ndi_report: DataFrame) -> DataFrame:
    """Per-unit detail panels in long form; a NULL amount keeps its row."""
    rows = _panel(idv_report, RAW_UNIT).unionByName(_panel(ndi_report, EXTERNAL_UNIT))
    return rows.select("unit", "position", "metric", "amount", money_label("amount").alias("amount_label"))


def first_row(main_report: DataFrame) -> DataFrame:
    """The business-wide purchase revenue, one cell of the one-row report."""
    return main_report.select("rev_purchase")


def reports_reconcile(
    main_report: DataFrame, idv_report: DataFrame, ndi_report: DataFrame, history: DataFrame
) -> DataFrame:
    """Per measure: main, idv, ndi, other stored types, and main − (idv + ndi + other).

    ``other`` sums the history rows whose type is neither exactly 'idv' nor
    exactly 'ndi', NULL types included. The difference reads NULL as 0 and is 0
    for every measure when the reports agree.
    """
    known = F.coalesce(F.col("type").isin(RAW_UNIT, EXTERNAL_UNIT), F.lit(False))
    other = measure_totals(history.where(~known)).select(
        *[F.col(m).alias(REPORT_RENAMES.get(m, m)) for m in MEASURES]
    )
    tagged = None
    for tag, df in (("main", main_report), ("idv", idv_report), ("ndi", ndi_report), ("other", other)):
        part = df.select(F.lit(tag).alias("tag"), *REPORT_MEASURES)
        tagged = part if tagged is None else tagged.unionByName(part)
    wide = tagged.agg(
        *[
            F.sum(F.when(F.col("tag") == tag, F.col(m))).alias(f"{tag}__{m}")
            for tag in ("main", "idv", "ndi", "other")
            for m in REPORT_MEASURES
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                *[F.col(f"{tag}__{m}").alias(tag) for tag in ("main", "idv", "ndi", "other")],
            )
            for m in REPORT_MEASURES
        ]
    )
    long = wide.select(F.inline(rows))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return long.select(
        "measure", "main", "idv", "ndi", "other", (z("main") - (z("idv") + z("ndi") + z("other"))).alias("difference")
    )
