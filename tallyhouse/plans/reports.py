"""The three revenue reports and the live month they share.

``report_main``  all stored history + the live month + the external current view, with margin
``report_idv``   stored history of unit idv + the live month, with margin
``report_ndi``   stored history of unit ndi + the external current view, no margin

Each report is one global aggregate over the union of its sources, so it always
returns exactly one row. The live month is the one part built from raw facts;
jobs that need several reports compute it once and pass it in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import OpenMonth
from tallyhouse.operators.reconcile import (
    chain_terms,
    eligible_payments,
    keyed_chain,
    month_vouchers,
    monthly_purchases,
    successful_links,
)
from tallyhouse.operators.totals import as_report, merge_totals, stack_sources
from tallyhouse.operators.wallet import open_month_groups, wallet_terms, wallet_totals, weighted_groups
from tallyhouse.schemas import EXTERNAL_UNIT, MEASURES, MERCHANT_TOKEN, RAW_UNIT, REPORT_MEASURES
from tallyhouse.sources.tables import Tables

REPORT_NAMES: tuple[str, ...] = ("main", "idv", "ndi")


def unit_measures(
    tables: Tables, month: OpenMonth | None, unit: str = RAW_UNIT, token: str = MERCHANT_TOKEN
) -> DataFrame:
    """The raw unit's nine measures per month, from payments, links, vouchers and wallet activity.

    Payments drive the result: a month has a row only if it has an eligible
    payment, and its wallet measures are NULL when it has no activity. With
    ``month`` None every month of the facts is computed at once, each as if it
    had been the open month.
    """
    if month is not None:
        return _open_month_measures(tables, month, unit, token)
    purchases = monthly_purchases(tables.payments, tables.voucher_links, tables.vouchers, month, token)
    wallet = wallet_totals(tables.wallet_events, tables.publishers, month)
    return merge_by_month(purchases, wallet).select(F.lit(unit).alias("type"), "month", *MEASURES)


_PURCHASE_COLS = ("total_trx", "purchase", "idv_voucher", "trx_voucher")
_WALLET_COLS = ("trx_redeem", "rev_redeem", "trx_spend", "rev_spend")


def _nulls(cols) -> list:
    return [F.lit(None).cast("bigint").alias(c) for c in cols]


def _open_month_measures(tables: Tables, month: OpenMonth, unit: str, token: str) -> DataFrame:
    """One month's measures as a single aggregate: zero rows or one.

    Per-payment chain rows and weighted wallet groups are stacked, each side
    leaving the other side's columns NULL, and summed once; the row is kept only
    when a payment row exists. This gives the same row as aggregating each side
    per month and left-joining them, with one shuffle instead of three.
    """
    k = keyed_chain(
        eligible_payments(tables.payments, month, token),
        successful_links(tables.voucher_links, month),
        month_vouchers(tables.vouchers, month),
        [],
    )
    p_terms = chain_terms()
    pay = k.select(F.lit(1).alias("_payment"), *[p_terms[c].alias(c) for c in _PURCHASE_COLS], *_nulls(_WALLET_COLS))
    w_terms = wallet_terms(F.col("listed"))
    groups = weighted_groups(open_month_groups(tables.wallet_events, month), tables.publishers)
    wal = groups.select(F.lit(0).alias("_payment"), *_nulls(_PURCHASE_COLS), *[w_terms[c].alias(c) for c in _WALLET_COLS])
    row = pay.unionByName(wal).agg(
        *[F.sum(c).alias(c) for c in _PURCHASE_COLS + _WALLET_COLS], F.sum("_payment").alias("_payments")
    )
    return row.where(F.col("_payments") > 0).select(
        F.lit(unit).alias("type"),
        F.lit(month.start).alias("month"),
        "total_trx",
        "purchase",
        "idv_voucher",
        "rev_redeem",
        "rev_spend",
        F.col("total_trx").alias("trx_purchase"),
        "trx_voucher",
        "trx_redeem",
        "trx_spend",
    )


def merge_by_month(purchases: DataFrame, wallet: DataFrame) -> DataFrame:
    """Left join of monthly purchase figures to monthly wallet figures, as a union.

    Both sides hold at most one row per month and no column on both, so stacking
    them and summing per month gives each column its one value (NULL stays
    NULL). Months without a purchase row are dropped, as a left join would. This
    needs one small shuffle and no join.
    """
    p_cols = [c for c in purchases.columns if c != "month"]
    w_cols = [c for c in wallet.columns if c != "month"]
    left = purchases.select("month", *p_cols, *[F.lit(None).cast("bigint").alias(c) for c in w_cols], F.lit(1).alias("_p"))
    right = wallet.select("month", *[F.lit(None).cast("bigint").alias(c) for c in p_cols], *w_cols, F.lit(0).alias("_p"))
    merged = left.unionByName(right).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in p_cols + w_cols], F.sum("_p").alias("_p")
    )
    return merged.where(F.col("_p") > 0).select("month", *p_cols, *w_cols)


def live_month(
    tables: Tables, as_of: date | None = None, unit: str = RAW_UNIT, token: str = MERCHANT_TOKEN
) -> DataFrame:
    """The open month's nine measures for the raw unit: zero rows or one."""
    return unit_measures(tables, OpenMonth.of(as_of), unit, token)


def _unit_history(history: DataFrame, unit: str) -> DataFrame:
    """History rows whose type equals ``unit`` exactly; NULL types never match."""
    return history.where(F.col("type") == F.lit(unit))


def report_main(tables: Tables, as_of: date | None = None, live: DataFrame | None = None) -> DataFrame:
    """Lifetime totals for the whole business, with margin; exactly one row."""
    live = live if live is not None else live_month(tables, as_of)
    return as_report(merge_totals(tables.monthly_history, live, tables.external_current), with_margin=True)


def report_idv(
    tables: Tables, as_of: date | None = None, live: DataFrame | None = None, unit: str = RAW_UNIT
) -> DataFrame:
    """Lifetime totals for the raw unit: its history plus the live month, with margin."""
    live = live if live is not None else live_month(tables, as_of, unit)
    return as_report(merge_totals(_unit_history(tables.monthly_history, unit), live), with_margin=True)


def report_ndi(tables: Tables, unit: str = EXTERNAL_UNIT) -> DataFrame:
    """Lifetime totals for the externally fed unit: its history plus the external view; no margin.

    Reads no fact table, so it does not depend on the reporting date.
    """
    return as_report(merge_totals(_unit_history(tables.monthly_history, unit), tables.external_current), with_margin=False)


def report(tables: Tables, name: str, as_of: date | None = None, live: DataFrame | None = None) -> DataFrame:
    """Report ``name`` ('main', 'idv' or 'ndi') as its own columns."""
    if name == "main":
        return report_main(tables, as_of, live)
    if name == "idv":
        return report_idv(tables, as_of, live)
    if name == "ndi":
        return report_ndi(tables)
    raise ValueError(f"unknown report {name!r}; expected one of {', '.join(REPORT_NAMES)}")


def named_report(tables: Tables, name: str, as_of: date | None = None, live: DataFrame | None = None) -> DataFrame:
    """One row: ``report`` = name, the report's measures, and margin (NULL for 'ndi')."""
    r = report(tables, name, as_of, live)
    margin = F.col("margin") if "margin" in r.columns else F.lit(None).cast("bigint")
    return r.select(F.lit(name).alias("report"), *REPORT_MEASURES, margin.alias("margin"))


def all_reports(tables: Tables, as_of: date | None = None, live: DataFrame | None = None) -> DataFrame:
    """The three named reports stacked, sharing one live month."""
    live = live if live is not None else live_month(tables, as_of)
    out = named_report(tables, "main", as_of, live)
    for name in ("idv", "ndi"):
        out = out.unionByName(named_report(tables, name, as_of, live))
    return out


def business_sources(tables: Tables, as_of: date | None = None, live: DataFrame | None = None) -> DataFrame:
    """The business-wide report's three per-source total rows: history, live, external."""
    live = live if live is not None else live_month(tables, as_of)
    return stack_sources(("history", tables.monthly_history), ("live", live), ("external", tables.external_current))


def unit_sources(
    tables: Tables, unit: str = RAW_UNIT, as_of: date | None = None, live: DataFrame | None = None
) -> DataFrame:
    """A unit's two per-source total rows: its history, then its current month."""
    hist = ("history", _unit_history(tables.monthly_history, unit))
    if unit == RAW_UNIT:
        live = live if live is not None else live_month(tables, as_of, unit)
        return stack_sources(hist, ("live", live))
    if unit == EXTERNAL_UNIT:
        return stack_sources(hist, ("external", tables.external_current))
    raise ValueError(f"unknown unit {unit!r}")
