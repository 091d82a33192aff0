"""The whole dashboard refresh as one job.

Order of work: check all seven inputs, resolve the reporting date once, write
the live month, compute the three reports from that stored live month, write
them, then derive the cards, shares and panels from the stored reports. Every
output describes the same open month, the raw facts are read once per run,
and each step reads the previous step's written table, so a lost executor
only re-runs the step it was in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import month_start, resolve_as_of
from tallyhouse.plans.reports import all_reports, live_month
from tallyhouse.plans.summaries import kpi_cards, revenue_share, unit_summary
from tallyhouse.schemas import REPORT_MEASURES
from tallyhouse.sources.store import write_table
from tallyhouse.sources.tables import Tables

DASHBOARD_COLUMNS: tuple[str, ...] = ("report", "month", *REPORT_MEASURES, "margin")


def dashboard_refresh(spark: SparkSession, tables: Tables, out_dir: str, as_of: date | None = None) -> DataFrame:
    """Write reports, kpi_cards, revenue_share and unit_summary under ``out_dir``.

    ``tables`` is already checked against the declared schemas (see
    :class:`~tallyhouse.sources.tables.Tables`), so a missing column fails
    before anything is written. Returns the stored three report rows.
    """
    d = resolve_as_of(as_of)
    out = out_dir.rstrip("/")
    live = write_table(live_month(tables, d), f"{out}/live_month")
    reports = all_reports(tables, d, live).select(
        "report", F.lit(month_start(d)).alias("month"), *REPORT_MEASURES, "margin"
    )
    stored = write_table(reports, f"{out}/reports")

    def one(name: str) -> DataFrame:
        return stored.where(F.col("report") == F.lit(name))

    write_table(kpi_cards(one("main")), f"{out}/kpi_cards")
    write_table(revenue_share(one("idv"), one("ndi")), f"{out}/revenue_share")
    write_table(unit_summary(one("idv"), one("ndi")), f"{out}/unit_summary")
    return stored.select(*DASHBOARD_COLUMNS)
