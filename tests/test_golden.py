"""Reports on the hand-checked dataset, one test per rule the reports must keep."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

import golden
from golden import AS_OF, LIVE_ROW, REPORTS, frames
from tallyhouse.functions import expressions
from tallyhouse.functions.expressions import OpenMonth, money_label
from tallyhouse.operators import reconcile, wallet
from tallyhouse.plans import reports, snapshot, summaries
from tallyhouse.schemas import MEASURES, REPORT_MEASURES

M = OpenMonth.of(AS_OF)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def test_live_month_matches_hand_derived_row(t):
    assert one(reports.live_month(t, AS_OF)) == LIVE_ROW


def test_chain_and_activity_row_counts(t):
    assert reconcile.payment_voucher_chain(t.payments, t.voucher_links, t.vouchers, M).count() == 7
    assert wallet.wallet_activity(t.wallet_events, t.publishers, M).count() == 8


@pytest.mark.parametrize("name", ["main", "idv", "ndi"])
def test_reports(t, name):
    assert one(reports.report(t, name, AS_OF)) == REPORTS[name]


def test_q1_joins_fan_out(t):
    chain = reconcile.payment_voucher_chain(t.payments, t.voucher_links, t.vouchers, M)
    assert chain.where(F.col("trx_id") == 2).count() == 2
    totals = one(reconcile.monthly_purchases(t.payments, t.voucher_links, t.vouchers, M))
    assert totals[2] == 1750  # payment 2's amount counted twice


def test_q2_trx_voucher_counts_links_not_vouchers(t):
    row = one(reconcile.monthly_purchases(t.payments, t.voucher_links, t.vouchers, M))
    assert row[5] == 4  # payment 4's link counts although its voucher is in April
    assert row[3] == 110 + 120 + 130  # voucher amounts, never the link's own amount


def test_q3_null_ids_summed_not_counted(t):
    row = one(reconcile.monthly_purchases(t.payments, t.voucher_links, t.vouchers, M))
    assert row[1] == 6 and row[2] == 1750
    red = one(wallet.monthly_redeem(t.wallet_events, t.publishers, M, "idv"))
    assert red[2] == 3 and red[3] == 30  # a NULL amount is counted, not summed


def test_q4_inputs_cut_to_month_before_joins(t):
    chain = reconcile.payment_voucher_chain(t.payments, t.voucher_links, t.vouchers, M)
    p5 = chain.where(F.col("trx_id") == 5).collect()
    assert len(p5) == 1 and p5[0].link_trx_id is None  # February link does not match


def test_q5_whole_calendar_month(t):
    ids = {r.trx_id for r in reconcile.eligible_payments(t.payments, M).collect()}
    assert 3 in ids and 9 not in ids and 10 not in ids


def test_q6_spending_is_the_else_branch(t):
    spend = one(wallet.monthly_spend(t.wallet_events, t.publishers, M, "idv"))
    assert spend[2] == 5 and spend[3] == 40 + 5 + 7 + 100 + 100


def test_q7_publisher_join_drops_and_multiplies(t):
    act = wallet.wallet_activity(t.wallet_events, t.publishers, M)
    assert act.where(F.col("publisher_id") == 9).count() == 0
    assert act.where(F.col("publisher_id") == 2).count() == 2


def test_q8_payments_drive_the_live_month(spark):
    t = frames(spark, payments=[])
    assert reports.live_month(t, AS_OF).count() == 0
    idv = reports.report_idv(t, AS_OF).collect()[0]
    assert idv.rev_redeem == 7000 and idv.rev_spending == 4000


def test_q9_empty_links_leave_voucher_sum_null(spark):
    row = one(reports.live_month(frames(spark, voucher_links=[]), AS_OF))
    assert row[2] == 5 and row[3] == 1550 and row[4] is None and row[8] == 0


def test_q9_empty_events_leave_wallet_measures_null(spark):
    row = one(reports.live_month(frames(spark, wallet_events=[]), AS_OF))
    assert (row[5], row[6], row[9], row[10]) == (None, None, None, None)


def test_q9_no_redemption_gives_zero(spark):
    events = [(1, "game_item", 40, 1, golden.ts("2024-03-04"))]
    row = one(reports.live_month(frames(spark, wallet_events=events), AS_OF))
    assert row[9] == 0 and row[5] == 0


def test_q9_every_input_empty(spark):
    t = frames(spark, **{k: [] for k in golden.ROWS})
    for name in ("main", "idv", "ndi"):
        assert all(v is None for v in one(reports.report(t, name, AS_OF)))
    main = reports.report_main(t, AS_OF)
    labels = summaries.kpi_cards(main).collect()
    assert len(labels) == 4 and all(r.amount_label is None and r.trx_label is None for r in labels)
    share = summaries.revenue_share(reports.report_idv(t, AS_OF), reports.report_ndi(t)).collect()
    assert all(r.share is None and r.total_label is None for r in share)


def test_q10_main_reads_all_history_and_shares_use_the_units(t):
    main = one(reports.report_main(t, AS_OF))
    idv = one(reports.report_idv(t, AS_OF))
    ndi = one(reports.report_ndi(t))
    assert main[0] == idv[0] + ndi[0] + 1  # the 'other' history row
    rec = {r.measure: r.difference for r in summaries.reports_reconcile(
        reports.report_main(t, AS_OF), reports.report_idv(t, AS_OF), reports.report_ndi(t), t.monthly_history
    ).collect()}
    assert set(rec) == set(REPORT_MEASURES) and all(v == 0 for v in rec.values())


def test_q11_history_is_not_rewound(spark, t):
    live = tuple(LIVE_ROW)
    t2 = frames(spark, monthly_history=golden.HISTORY + [live])
    assert one(reports.report_idv(t2, AS_OF))[0] == 1512
    assert one(reports.report_idv(t, AS_OF))[0] == 1506


def test_q12_margin_is_difference_of_sums(t):
    idv = reports.report_idv(t, AS_OF).collect()[0]
    assert idv.margin == idv.rev_voucher - idv.rev_purchase == -400001390


def test_q13_purchase_counts_kept_apart(t):
    main = reports.report_main(t, AS_OF).collect()[0]
    assert main.total_trx == 1727 and main.trx_purchase == 1726


def test_q14_saldo_is_gross_redemption(t):
    rows = summaries.unit_summary(reports.report_idv(t, AS_OF), reports.report_ndi(t)).collect()
    got = {(r.unit, r.metric): r.amount_label for r in rows}
    assert len(rows) == 7
    assert got[("idv", "purchase")] == "Rp 1.50 B"
    assert got[("idv", "voucher")] == "Rp 1.10 B"
    assert got[("idv", "redeem")] == "Rp 7,030"
    assert got[("idv", "spending")] == "Rp 4,252"
    assert got[("ndi", "purchase")] == "Rp 500,000,000"
    assert got[("ndi", "redeem")] == "Rp 880"
    assert got[("ndi", "spending")] == "Rp 660"
    assert ("ndi", "voucher") not in got


def test_q15_merchant_test_is_case_insensitive_substring(spark):
    df = spark.createDataFrame(
        # Made-up merchant spellings for the test.
        [("IDV",), ("shop-idv-web",), (" IDV ",), ("I D V",), ("ıdv kiosk",), ("ＩＤＶ Outlet",), (None,)],
        "merchant string",
    )
    from tallyhouse.functions.expressions import merchant_matches

    got = {r.merchant: r.ok for r in df.select("merchant", merchant_matches("merchant").alias("ok")).collect()}
    assert got == {
        "IDV": True,
        "shop-idv-web": True,
        " IDV ": True,
        "I D V": False,
        "ıdv kiosk": True,
        "ＩＤＶ Outlet": False,
        None: False,
    }


@pytest.mark.parametrize(
    "value,label",
    [
        (0.0, "Rp 0"),
        (2.5, "Rp 2"),
        (999999999.0, "Rp 999,999,999"),
        (999999999.5, "Rp 1,000,000,000"),
        (1000000000.0, "Rp 1.00 B"),
        (1015000000.0, "Rp 1.01 B"),
        (1234500000000.0, "Rp 1234.50 B"),
        (-2000000000.0, "Rp -2,000,000,000"),
        (None, None),
    ],
)
def test_q16_money_labels(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(money_label("v")).collect()[0][0] == label


def test_q17_shares_and_labels(t):
    share = summaries.revenue_share(reports.report_idv(t, AS_OF), reports.report_ndi(t)).collect()
    got = {r.unit: r for r in share}
    assert round(got["idv"].share, 7) == 0.7500002 and round(got["ndi"].share, 7) == 0.2499998
    assert got["idv"].total == 2000001750 and got["idv"].total_label == "Rp 2.00 B"
    cards = summaries.kpi_cards(reports.report_main(t, AS_OF)).orderBy("position").collect()
    assert [(c.amount_label, c.trx_label) for c in cards] == [
        ("Rp 2.00 B", "1,727 Trx"),
        ("Rp 1.61 B", "1,113 Trx"),
        ("Rp 7,940", "84 Trx"),
        ("Rp 4,952", "53 Trx"),
    ]


def test_q17_zero_total_gives_null_share(spark):
    zero = [tuple([None, date(2024, 1, 1)] + [0] * len(MEASURES))]
    t = frames(spark, monthly_history=[("idv",) + zero[0][1:], ("ndi",) + zero[0][1:]], external_current=[], payments=[])
    share = summaries.revenue_share(reports.report_idv(t, AS_OF), reports.report_ndi(t)).collect()
    assert all(r.total == 0 and r.share is None for r in share)


def test_q18_snapshot_is_rebuilt_when_the_month_changes(spark, scratch_dir):
    t = frames(spark)
    store = f"{scratch_dir}/snapshots"
    march = datetime(2024, 3, 31, 23, 58, tzinfo=timezone.utc)
    april = datetime(2024, 4, 1, 0, 1, tzinfo=timezone.utc)
    first = snapshot.report_snapshots(spark, lambda: t, store, march.date(), now=march)
    assert {r.month for r in first.collect()} == {date(2024, 3, 1)}
    second = snapshot.report_snapshots(spark, lambda: t, store, april.date(), now=april).collect()
    assert {r.month for r in second} == {date(2024, 4, 1)}
    assert all(r.computed_at.replace(tzinfo=timezone.utc) == april for r in second)


def test_dates_of_far_years_are_exact(spark):
    df = spark.sql("select timestamp'2400-01-31 23:59:59.999999' t union all select timestamp'1969-12-31 23:59:59.999999'")
    got = {str(r[0]) for r in df.select(expressions.utc_date(df, "t")).collect()}
    assert got == {"2400-01-31", "1969-12-31"}


def test_a_backslash_in_a_pattern_matches_itself(spark):
    df = spark.createDataFrame([("a\\b",), ("ab",)], "merchant string")
    assert [r[0] for r in df.select(expressions.merchant_like("merchant", "A\\B")).collect()] == [True, False]
