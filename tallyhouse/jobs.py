"""Runnable jobs: each takes a Spark session and a folder of input tables.

``tables_dir`` holds ``payments.parquet``, ``voucher_links.parquet`` and the
other inputs, as files or folders. Every job reads only the inputs it needs,
checks them against their declared schemas before computing, resolves its
reporting date once and returns a lazy DataFrame; jobs that keep state write
it under their own folder in the session's shared checkpoint location.

The reporting date defaults to today in UTC. A scheduler can pin it for a run
with the session setting ``tallyhouse.as_of`` (``--conf tallyhouse.as_of=2025-06-15``),
which every job reads. After a month close, ``tallyhouse.history`` can name the folder
that the close wrote; every job then reads its newest version as the monthly history.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import __version__
from tallyhouse.functions.expressions import (
    OpenMonth,
    merchant_like,
    merchant_matches,
    month_start,
    month_start_instant,
    resolve_as_of,
    utc_date,
    utc_month,
)
from tallyhouse.functions.expressions import count_label as expr_count_label
from tallyhouse.functions.expressions import money_label as expr_money_label
from tallyhouse.operators import reconcile, settlement, totals, wallet
from tallyhouse.plans import audits, dashboard, estimates, history, reports, snapshot, summaries, tracing
from tallyhouse.plans.sql import BUSINESS_REPORT_SQL, sql_query as run_sql
from tallyhouse.schemas import FACT_TABLES, INPUT_TABLES, RAW_UNIT
from tallyhouse.sources.store import inputs_key, job_folder, read_latest, write_table
from tallyhouse.sources.tables import CATALOG, Tables, conform
from tallyhouse.streaming import compaction, jobs as streams, overdue
from tallyhouse.streaming.sources import file_version

AS_OF_SETTING = "tallyhouse.as_of"
HISTORY_SETTING = "tallyhouse.history"

CHAIN = ("payments", "voucher_links", "vouchers")
WALLET = ("wallet_events", "publishers")
LIVE = CHAIN + WALLET


def run_date(spark: SparkSession, as_of: date | str | None = None) -> date:
    """The run's reporting date: ``as_of``, else the ``tallyhouse.as_of`` setting, else today (UTC)."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_SETTING, None) or None
    return resolve_as_of(as_of)


def _month(spark: SparkSession, as_of) -> OpenMonth:
    return OpenMonth.of(run_date(spark, as_of))


def _folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_folder(spark, f"v{__version__}/{job}", tables_dir)


def _read(spark: SparkSession, tables_dir: str, names: tuple[str, ...], period: OpenMonth | None = None) -> Tables:
    """The named inputs; with ``period`` month-partitioned fact tables are pruned to it."""
    tables = Tables.read(spark, tables_dir, names, period)
    closed = spark.conf.get(HISTORY_SETTING, None) if "monthly_history" in names else None
    if not closed:
        return tables
    newest = read_latest(spark, closed)
    if newest is None:
        raise ValueError(f"{HISTORY_SETTING} names {closed}, which holds no closed history")
    return replace(tables, monthly_history=conform(newest, "monthly_history"))


# Reports


def live_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The open month's nine measures for unit idv: zero rows or one."""
    d = run_date(spark, as_of)
    return reports.live_month(_read(spark, tables_dir, LIVE, OpenMonth.of(d)), d)


def report_main(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Lifetime totals for the whole business, with margin."""
    d = run_date(spark, as_of)
    return reports.report_main(_read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), d)


def report_idv(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Lifetime totals for unit idv, with margin."""
    d = run_date(spark, as_of)
    return reports.report_idv(_read(spark, tables_dir, LIVE + ("monthly_history",), OpenMonth.of(d)), d)


def report_ndi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals for unit ndi; reads no fact table."""
    return reports.report_ndi(_read(spark, tables_dir, ("monthly_history", "external_current")))


def named_report(spark: SparkSession, tables_dir: str, name: str = "main", as_of=None) -> DataFrame:
    """Report ``name`` ('main', 'idv' or 'ndi') with its name as the first column."""
    if name not in reports.REPORT_NAMES:
        raise ValueError(f"unknown report {name!r}; expected one of {', '.join(reports.REPORT_NAMES)}")
    d = run_date(spark, as_of)
    return reports.named_report(_read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), name, d)


def compose_relations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The three reports stacked, sharing one live month built once in the plan."""
    d = run_date(spark, as_of)
    return reports.all_reports(_read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), d)


def union_all_sources(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The business-wide report's per-source total rows: history, live, external."""
    d = run_date(spark, as_of)
    return reports.business_sources(_read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), d)


def union_unit_sources(spark: SparkSession, tables_dir: str, unit: str = RAW_UNIT, as_of=None) -> DataFrame:
    """A unit's per-source total rows: stored history, then its current month."""
    d = run_date(spark, as_of)
    return reports.unit_sources(_read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), unit, d)


def catalog_reports(spark: SparkSession, names: dict[str, str] | None = None, as_of=None) -> DataFrame:
    """The three reports over catalog tables and views; ``names`` maps an input to its name, by default its own."""
    return reports.all_reports(Tables.from_catalog(spark, names), run_date(spark, as_of))


# Dashboard tables


def _three(spark: SparkSession, tables_dir: str, as_of) -> tuple[DataFrame, DataFrame, DataFrame, Tables]:
    d = run_date(spark, as_of)
    t = _read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d))
    live = reports.live_month(t, d)
    return reports.report_main(t, d, live), reports.report_idv(t, d, live), reports.report_ndi(t), t


def revenue_share(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each unit's share of the two units' combined purchase revenue."""
    _, idv, ndi, _ = _three(spark, tables_dir, as_of)
    return summaries.revenue_share(idv, ndi)


def combined_revenue(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Combined purchase revenue of the two units."""
    _, idv, ndi, _ = _three(spark, tables_dir, as_of)
    return summaries.combined_revenue(idv, ndi)


def kpi_cards(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The four headline cards of the business-wide report."""
    main, _, _, _ = _three(spark, tables_dir, as_of)
    return summaries.kpi_cards(main)


def unit_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per-unit detail panels in long form."""
    _, idv, ndi, _ = _three(spark, tables_dir, as_of)
    return summaries.unit_summary(idv, ndi)


def reports_reconcile(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """main − (idv + ndi + other stored types), measure by measure."""
    main, idv, ndi, t = _three(spark, tables_dir, as_of)
    return summaries.reports_reconcile(main, idv, ndi, t.monthly_history)


def first_row(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The business-wide purchase revenue."""
    main, _, _, _ = _three(spark, tables_dir, as_of)
    return summaries.first_row(main)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The whole dashboard: reports, cards, shares and panels, written as tables."""
    d = run_date(spark, as_of)
    t = _read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d))
    out = out_dir or _folder(spark, "dashboard_refresh", tables_dir)
    return dashboard.dashboard_refresh(spark, t, out, d)


def report_snapshot(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    now: datetime | None = None,
    ttl_seconds: int = snapshot.DEFAULT_TTL_SECONDS,
    store_path: str | None = None,
) -> DataFrame:
    """The three reports from the snapshot store when fresh, else rebuilt and stored."""
    d = run_date(spark, as_of)
    store = store_path or _folder(spark, "report_snapshot", tables_dir)
    return snapshot.report_snapshots(
        spark, lambda: _read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), store, d, now, ttl_seconds
    )


def sql_query(spark: SparkSession, tables_dir: str, text: str | None = None, args: dict | None = None, as_of=None) -> DataFrame:
    """Caller-supplied SQL over the seven inputs; by default the business-wide report in SQL."""
    t = _read(spark, tables_dir, INPUT_TABLES)
    if text is None:
        m = _month(spark, as_of)
        text = BUSINESS_REPORT_SQL
        args = {
            "month_start": datetime(m.start.year, m.start.month, 1, tzinfo=timezone.utc),
            "month_end": datetime(m.end.year, m.end.month, 1, tzinfo=timezone.utc),
        }
    return run_sql(spark, t, text, args)


# Reconciliation


def payment_voucher_chain(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each eligible payment of the open month followed to its links and vouchers."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, CHAIN, m)
    return reconcile.payment_voucher_chain(t.payments, t.voucher_links, t.vouchers, m)


def monthly_purchases(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Purchase and voucher figures of the open month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, CHAIN, m)
    return reconcile.monthly_purchases(t.payments, t.voucher_links, t.vouchers, m)


def join_links(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eligible payments left-joined to the month's successful links."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("payments", "voucher_links"), m)
    return reconcile.join_links(t.payments, t.voucher_links, m)


def join_vouchers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The month's successful links left-joined to the month's vouchers."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("voucher_links", "vouchers"), m)
    return reconcile.join_vouchers(t.voucher_links, t.vouchers, m)


def tag_unit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eligible payments tagged with unit and month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("payments",), m)
    return reconcile.tag_unit(t.payments, m, RAW_UNIT)


def unmatched_payments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eligible payments with no successful link in the month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("payments", "voucher_links"), m)
    return reconcile.unmatched_payments(t.payments, t.voucher_links, m)


def links_without_voucher(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Successful links of the month without a voucher in the month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("voucher_links", "vouchers"), m)
    return reconcile.links_without_voucher(t.voucher_links, t.vouchers, m)


def link_fanout_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Payment ids counted more than once by the month's reconciliation."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, CHAIN, m)
    return reconcile.link_fanout_audit(t.payments, t.voucher_links, t.vouchers, m)


def filter_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Payments updated in the open calendar month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("payments",), m)
    return reconcile.month_rows(t.payments, m)


def filter_successful(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher links with status 1, any month."""
    t = _read(spark, tables_dir, ("voucher_links",))
    return reconcile.successful_links(t.voucher_links, None)


def filter_merchant(spark: SparkSession, tables_dir: str, token: str = "IDV") -> DataFrame:
    """Payments whose upper-cased merchant contains the token, any month."""
    t = _read(spark, tables_dir, ("payments",))
    return t.payments.where(merchant_matches("merchant", token))


def eligible_payments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Payments the reconciliation counts."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, ("payments",), m)
    return reconcile.eligible_payments(t.payments, m)


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, payment rows and how many carry a payment id."""
    p = _read(spark, tables_dir, ("payments",)).payments
    return reconcile.payment_rows_per_month(p).select("month", "row_count", "with_trx_id")


def sum_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the total of payment amounts."""
    p = _read(spark, tables_dir, ("payments",)).payments
    return reconcile.payment_rows_per_month(p).select("month", "amount_sum")


def voucher_issue_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how long after a successful link its voucher was issued."""
    t = _read(spark, tables_dir, ("voucher_links", "vouchers"))
    return reconcile.voucher_issue_lag(t.voucher_links, t.vouchers)


def voucher_reissue_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher ids issued more than once in a month and what the repeats add."""
    t = _read(spark, tables_dir, CHAIN)
    return reconcile.voucher_reissue_audit(t.payments, t.voucher_links, t.vouchers)


def link_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and link status, link counts and amounts."""
    return reconcile.link_status_mix(_read(spark, tables_dir, ("voucher_links",)).voucher_links)


# Wallet


def wallet_activity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The open month's accepted events with their publisher names."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, WALLET, m)
    return wallet.wallet_activity(t.wallet_events, t.publishers, m)


def monthly_redeem(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Redemption count and revenue of the open month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, WALLET, m)
    return wallet.monthly_redeem(t.wallet_events, t.publishers, m, RAW_UNIT)


def monthly_spend(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Spending count and revenue of the open month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, WALLET, m)
    return wallet.monthly_spend(t.wallet_events, t.publishers, m, RAW_UNIT)


def join_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event paired with each publisher row of its id."""
    t = _read(spark, tables_dir, WALLET)
    return wallet.join_publishers(t.wallet_events, t.publishers)


def project_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events of all months, kept whole, with publisher names."""
    t = _read(spark, tables_dir, WALLET)
    return wallet.project_star(t.wallet_events, t.publishers)


def publisher_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly redemption and spending per publisher."""
    t = _read(spark, tables_dir, WALLET)
    return wallet.publisher_activity(t.wallet_events, t.publishers)


def top_publishers(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The k publishers with the most spending revenue in the open month."""
    m = _month(spark, as_of)
    t = _read(spark, tables_dir, WALLET, m)
    return wallet.top_publishers(t.wallet_events, t.publishers, m, k)


def publisher_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher ids listed more than once and the event rows the repeats add."""
    t = _read(spark, tables_dir, WALLET)
    return wallet.publisher_name_conflicts(t.wallet_events, t.publishers)


def classify_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct product value with its class and event count."""
    return wallet.classify_products(_read(spark, tables_dir, ("wallet_events",)).wallet_events)


def if_else(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's amount split into redemption and spending parts."""
    return wallet.split_amount(_read(spark, tables_dir, ("wallet_events",)).wallet_events)


def group_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet events and accepted events per UTC month."""
    return wallet.events_per_month(_read(spark, tables_dir, ("wallet_events",)).wallet_events)


def conditional_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, accepted events inside and outside the redemption class."""
    return wallet.class_counts_per_month(_read(spark, tables_dir, ("wallet_events",)).wallet_events)


def conditional_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, accepted event amounts inside and outside the redemption class."""
    return wallet.class_sums_per_month(_read(spark, tables_dir, ("wallet_events",)).wallet_events)


def join_redeem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly purchases left-joined to monthly redemptions, all months."""
    return _purchases_and_wallet(spark, tables_dir, ["trx_redeem", "rev_redeem"])


def join_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly purchases left-joined to monthly spending, all months."""
    return _purchases_and_wallet(spark, tables_dir, ["trx_spend", "rev_spend"])


def _purchases_and_wallet(spark: SparkSession, tables_dir: str, wallet_cols: list[str]) -> DataFrame:
    t = _read(spark, tables_dir, ("payments",) + WALLET)
    pay = reconcile.eligible_payments(t.payments, None, keep_month=True)
    purchases = pay.groupBy("month").agg(F.count("trx_id").alias("total_trx"), F.sum("amount").alias("purchase"))
    w = wallet.wallet_totals(t.wallet_events, t.publishers, None).select("month", *wallet_cols)
    return reports.merge_by_month(purchases, w)


# Totals over stored history


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly history with report names."""
    return totals.renamed_history(_read(spark, tables_dir, ("monthly_history",)).monthly_history)


def filter_unit(spark: SparkSession, tables_dir: str, unit: str = RAW_UNIT) -> DataFrame:
    """Monthly history rows of one unit, exact match."""
    h = _read(spark, tables_dir, ("monthly_history",)).monthly_history
    return h.where(F.col("type") == F.lit(unit))


def order_by_month(spark: SparkSession, tables_dir: str, unit: str = RAW_UNIT) -> DataFrame:
    """One unit's stored history in month order."""
    return history.unit_history_in_order(_read(spark, tables_dir, ("monthly_history",)).monthly_history, unit)


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored history collapsed to one row of nine totals."""
    return totals.measure_totals(_read(spark, tables_dir, ("monthly_history",)).monthly_history)


def merge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history and the external view combined into one row."""
    t = _read(spark, tables_dir, ("monthly_history", "external_current"))
    return totals.merge_totals(t.monthly_history, t.external_current)


def margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher revenue minus purchase revenue per stored unit type."""
    return totals.margin_by_type(_read(spark, tables_dir, ("monthly_history",)).monthly_history)


def money_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money label of each stored month's purchase."""
    h = _read(spark, tables_dir, ("monthly_history",)).monthly_history
    return h.select("type", "month", "purchase", expr_money_label("purchase").alias("label"))


def count_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count label of each stored month's total_trx."""
    h = _read(spark, tables_dir, ("monthly_history",)).monthly_history
    return h.select("type", "month", "total_trx", expr_count_label("total_trx").alias("label"))


# History jobs


def history_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """idv measures of every month with an eligible payment, written per month."""
    t = _read(spark, tables_dir, LIVE)
    out = out_dir or _folder(spark, "history_backfill", tables_dir)
    return history.write_backfill(t, out, inputs=_inputs_state(spark, tables_dir, t, LIVE))


def _inputs_state(spark: SparkSession, tables_dir: str, tables: Tables, names: tuple[str, ...]) -> str:
    """A short key that changes when a file of the named inputs is added, removed or replaced."""
    files = [f for t in names for f in sorted(getattr(tables, t).inputFiles())]
    if not tables_dir.startswith(CATALOG):
        files += [file_version(spark, _path(tables_dir, t)) for t in names]
    return inputs_key("\n".join(files))


def month_rollover(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Close the finished months into the stored history, then give the three reports from it."""
    t = _read(spark, tables_dir, INPUT_TABLES)
    return history.month_rollover(t, out_dir or _folder(spark, "month_rollover", tables_dir), run_date(spark, as_of))


def history_close_month(
    spark: SparkSession, tables_dir: str, close_month: date | str | None = None, store_path: str | None = None
) -> DataFrame:
    """Close a month into the history store; by default the month before the reporting month."""
    if close_month is None:
        close_month = month_start(month_start(run_date(spark)) - timedelta(days=1))
    closing = resolve_as_of(close_month)
    t = _read(spark, tables_dir, LIVE + ("monthly_history",), OpenMonth.of(closing))
    store = store_path or _folder(spark, "history_close_month", tables_dir)
    return history.close_month(spark, t, closing, store)


def history_quality_check(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """History rows that distort the reports, one row per problem."""
    h = _read(spark, tables_dir, ("monthly_history",)).monthly_history
    return history.history_problems(h, run_date(spark, as_of))


def unit_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of stored purchase revenue per unit."""
    return history.unit_month_change(_read(spark, tables_dir, ("monthly_history",)).monthly_history)


def lifetime_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative purchase, voucher revenue and margin per unit."""
    return history.lifetime_running_totals(_read(spark, tables_dir, ("monthly_history",)).monthly_history)


# Audits


def source_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rows, open-month rows and update range per raw fact table."""
    return audits.source_freshness(_read(spark, tables_dir, FACT_TABLES), _month(spark, as_of))


def duplicate_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per input table."""
    return audits.duplicate_rows_audit(_read(spark, tables_dir, INPUT_TABLES))


def merchant_breakdown(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Accepted payments of the open month per merchant spelling."""
    m = _month(spark, as_of)
    return audits.merchant_breakdown(_read(spark, tables_dir, ("payments",), m).payments, m)


def daily_revenue(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Day-by-day purchase and wallet figures of the open month."""
    m = _month(spark, as_of)
    return audits.daily_revenue(_read(spark, tables_dir, ("payments",) + WALLET, m), m)


# Tracing totals back to payments and vouchers


def settlement_groups(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Paid and issued amounts of each group of payments and vouchers that links tie together."""
    t = _read(spark, tables_dir, CHAIN)
    folder = work_dir or _folder(spark, "settlement_groups", tables_dir)
    return settlement.settlement_groups(t.payments, t.voucher_links, t.vouchers, folder)


def revenue_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue by merchant and item, with subtotals."""
    return tracing.revenue_drilldown(_read(spark, tables_dir, CHAIN))


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From reported revenue to money paid and vouchers issued, per month."""
    return tracing.revenue_bridge(_read(spark, tables_dir, CHAIN))


def payment_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments of each merchant were accepted, linked and issued a voucher."""
    return tracing.payment_funnel(_read(spark, tables_dir, CHAIN))


def misspelled_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue under names that look like the unit's but are spelled differently."""
    return tracing.misspelled_revenue(_read(spark, tables_dir, ("payments",) + WALLET))


def history_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored months beside the same months recomputed from today's facts."""
    return tracing.history_restatement(_read(spark, tables_dir, LIVE + ("monthly_history",)))


# Scalar functions applied to the inputs


def timestamp_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet event's update time and the first instant of its UTC month."""
    e = _read(spark, tables_dir, ("wallet_events",)).wallet_events
    return e.select("updated_at", month_start_instant(utc_month(e, "updated_at")).alias("month_start"))


def timestamp_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's id, update time and UTC date."""
    p = _read(spark, tables_dir, ("payments",)).payments
    return p.select("trx_id", "updated_at", utc_date(p, "updated_at").alias("day"))


def date_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payment day and the first day of its month."""
    p = _read(spark, tables_dir, ("payments",)).payments
    days = p.select(utc_date(p, "updated_at").alias("day")).distinct()
    return days.select("day", F.trunc("day", "month").alias("month"))


def upper_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct merchant and its Unicode upper-case form."""
    p = _read(spark, tables_dir, ("payments",)).payments
    return p.select("merchant").distinct().select("merchant", F.upper("merchant").alias("merchant_upper"))


def like_match(spark: SparkSession, tables_dir: str, pattern: str = "%IDV%") -> DataFrame:
    """Each distinct merchant tested against the unit's wildcard pattern."""
    p = _read(spark, tables_dir, ("payments",)).payments
    return p.select("merchant").distinct().select("merchant", merchant_like("merchant", pattern).alias("matches"))


# Scans into stored tables


def _scan(spark: SparkSession, tables_dir: str, table: str, store: bool = True) -> DataFrame:
    df = getattr(_read(spark, tables_dir, (table,)), table)
    if not store:
        return df
    return write_table(df, f"{_folder(spark, 'scans', tables_dir)}/{table}")


def scan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments under their declared schema, written to a stored table."""
    return _scan(spark, tables_dir, "payments")


def scan_voucher_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voucher links under their declared schema, written to a stored table."""
    return _scan(spark, tables_dir, "voucher_links")


def scan_vouchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vouchers under their declared schema, written to a stored table."""
    return _scan(spark, tables_dir, "vouchers")


def scan_wallet_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet events under their declared schema, written to a stored table."""
    return _scan(spark, tables_dir, "wallet_events")


def scan_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers under their declared schema, written to a stored table."""
    return _scan(spark, tables_dir, "publishers")


def scan_monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly history under its declared schema, written to a stored table."""
    return _scan(spark, tables_dir, "monthly_history")


def scan_external_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external current-month view under its declared schema."""
    return _scan(spark, tables_dir, "external_current", store=False)


# Estimates


def approx_distinct_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct unit payment ids per month."""
    return estimates.approx_distinct_payments(_read(spark, tables_dir, ("payments",)).payments)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of accepted event amounts per product."""
    return estimates.approx_amount_quantiles(_read(spark, tables_dir, ("wallet_events",)).wallet_events)


def month_end_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Month-end purchase revenue forecast per unit."""
    d = run_date(spark, as_of)
    return estimates.month_end_forecast(_read(spark, tables_dir, INPUT_TABLES, OpenMonth.of(d)), d)


def revenue_anomaly_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose purchase or wallet revenue departs sharply from earlier days."""
    return estimates.revenue_anomaly_days(_read(spark, tables_dir, ("payments",) + WALLET))


# Streams


def _path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def _stream_folder(spark: SparkSession, job: str, tables_dir: str, tables: tuple[str, ...]) -> str:
    """The job's folder for these inputs; a single file that was replaced starts a folder, and so a stream, of its own."""
    versions = "".join(file_version(spark, _path(tables_dir, t)) for t in tables)
    return _folder(spark, job, f"{tables_dir.rstrip('/')}?{versions}" if versions else tables_dir)


def stream_wallet_month_totals(
    spark: SparkSession, tables_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly redemption and spending totals kept current from the wallet event stream."""
    pubs = _read(spark, tables_dir, ("publishers",)).publishers
    out = folder or _stream_folder(spark, "stream_wallet_month_totals", tables_dir, ("wallet_events",))
    return streams.wallet_month_totals(spark, _path(tables_dir, "wallet_events"), pubs, out, max_files_per_trigger=max_files_per_trigger)


def stream_payment_month_totals(
    spark: SparkSession, tables_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly unit payment totals kept current from the payment stream."""
    out = folder or _stream_folder(spark, "stream_payment_month_totals", tables_dir, ("payments",))
    return streams.payment_month_totals(spark, _path(tables_dir, "payments"), out, max_files_per_trigger=max_files_per_trigger)


def stream_live_month_totals(
    spark: SparkSession, tables_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The idv unit's monthly measures kept current from four fact streams."""
    pubs = _read(spark, tables_dir, ("publishers",)).publishers
    out = folder or _stream_folder(spark, "stream_live_month_totals", tables_dir, FACT_TABLES)
    paths = {t: _path(tables_dir, t) for t in FACT_TABLES}
    return streams.live_month_totals(spark, paths, pubs, out, max_files_per_trigger=max_files_per_trigger)


def stream_event_dedup(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each distinct wallet event once, from the event stream."""
    out = folder or _stream_folder(spark, "stream_event_dedup", tables_dir, ("wallet_events",))
    return streams.event_dedup(spark, _path(tables_dir, "wallet_events"), out)


def stream_daily_publisher_redeem(
    spark: SparkSession, tables_dir: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily redemption count and amount per publisher from the event stream."""
    out = folder or _stream_folder(spark, "stream_daily_publisher_redeem", tables_dir, ("wallet_events",))
    return streams.daily_publisher_redeem(spark, _path(tables_dir, "wallet_events"), out, max_files_per_trigger=max_files_per_trigger)




def stream_overdue_vouchers(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Paid purchases without a voucher after 24 hours, kept current from three fact streams."""
    out = folder or _stream_folder(spark, "stream_overdue_vouchers", tables_dir, CHAIN)
    return overdue.overdue_vouchers(spark, {t: _path(tables_dir, t) for t in CHAIN}, out)


def stream_results_compaction(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring four stream jobs up to date, fold their batches into bases and sum up the results."""
    files = {"max_files_per_trigger": max_files_per_trigger}
    run = {
        "stream_wallet_month_totals": (stream_wallet_month_totals, ("wallet_events",)),
        "stream_payment_month_totals": (stream_payment_month_totals, ("payments",)),
        "stream_live_month_totals": (stream_live_month_totals, FACT_TABLES),
        "stream_daily_publisher_redeem": (stream_daily_publisher_redeem, ("wallet_events",)),
    }
    results = {}
    for name, (job, tables) in run.items():
        folder = _stream_folder(spark, f"{name}_folded", tables_dir, tables)
        job(spark, tables_dir, folder, **files)
        compaction.fold_results(spark, name, folder)
        results[name] = job(spark, tables_dir, folder, **files)
    return compaction.results_summary(results)
