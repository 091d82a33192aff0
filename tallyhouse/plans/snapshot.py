"""Stored report snapshots, reused while fresh and rebuilt when stale.

Every run writes all three reports of one month: rebuilt ones, and fresh ones copied
unchanged. The newest committed run is therefore the whole store, and nothing older is
read. A snapshot is fresh if it was computed less than ``ttl`` seconds ago for the same
open month; if all are, no input is opened. The month is part of the store's path, so a
young snapshot of last month is never served after the month changes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import month_start, resolve_as_of
from tallyhouse.plans.reports import REPORT_NAMES, live_month, named_report
from tallyhouse.schemas import REPORT_MEASURES
from tallyhouse.sources.store import read_latest, write_table
from tallyhouse.sources.tables import Tables

DEFAULT_TTL_SECONDS = 600

SNAPSHOT_COLUMNS: tuple[str, ...] = ("report", "month", "computed_at", *REPORT_MEASURES, "margin")


def _utc(now: datetime | None) -> datetime:
    if now is None:
        return datetime.now(timezone.utc)
    return now.replace(tzinfo=timezone.utc) if now.tzinfo is None else now.astimezone(timezone.utc)


def stored_snapshots(spark: SparkSession, store_path: str, month: date) -> DataFrame | None:
    """The stored snapshots of ``month``, one per report, or None when there are none."""
    return read_latest(spark, f"{store_path.rstrip('/')}/month={month.isoformat()}")


def report_snapshots(
    spark: SparkSession,
    open_tables: Callable[[], Tables],
    store_path: str,
    as_of: date | None = None,
    now: datetime | None = None,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
) -> DataFrame:
    """The three reports of the open month, from the store where fresh, else rebuilt.

    ``open_tables`` is only called if a report has to be rebuilt. Rebuilt reports share one
    live month.
    """
    d = resolve_as_of(as_of)
    m = month_start(d)
    now = _utc(now)
    stored = stored_snapshots(spark, store_path, m)
    fresh = None
    names: set[str] = set()
    if stored is not None:
        fresh = stored.where(F.col("computed_at") > F.lit(now - timedelta(seconds=ttl_seconds)))
        names = {r.report for r in fresh.select("report").collect()}
    stale = [n for n in REPORT_NAMES if n not in names]
    if not stale:
        return stored.select(*SNAPSHOT_COLUMNS)
    tables = open_tables()
    live = live_month(tables, d) if any(n in ("main", "idv") for n in stale) else None
    rows = reduce(DataFrame.unionByName, [named_report(tables, name, d, live) for name in stale]).select(
        "report", F.lit(m).alias("month"), F.lit(now).cast("timestamp").alias("computed_at"), *REPORT_MEASURES, "margin"
    )
    if names:
        rows = rows.unionByName(fresh.select(*SNAPSHOT_COLUMNS))
    return write_table(rows, f"{store_path.rstrip('/')}/month={m.isoformat()}").select(*SNAPSHOT_COLUMNS)
