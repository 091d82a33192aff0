"""Properties on random small inputs with NULLs, repeated keys and month edges."""

from __future__ import annotations

from datetime import date, datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import OpenMonth
from tallyhouse.operators import reconcile, wallet
from tallyhouse.plans import reports, summaries
from tallyhouse.schemas import SCHEMAS
from tallyhouse.sources.tables import Tables

INSTANTS = [
    datetime(2025, 4, 30, 23, 59, 59, 999999, tzinfo=timezone.utc),
    datetime(2025, 5, 1, tzinfo=timezone.utc),
    datetime(2025, 5, 15, 12, tzinfo=timezone.utc),
    datetime(2025, 5, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
    datetime(2025, 6, 1, tzinfo=timezone.utc),
    datetime(2025, 6, 20, tzinfo=timezone.utc),
]
ids = st.one_of(st.none(), st.integers(1, 4))
amounts = st.one_of(st.none(), st.integers(0, 1000))
flags = st.sampled_from([None, 0, 1, 1, 2])
when = st.sampled_from(INSTANTS)

payments = st.lists(
    st.tuples(ids, amounts, st.just("x"), st.sampled_from(["IDV", "shop-idv", "NDI", None]), flags, when), max_size=12
)
links = st.lists(st.tuples(ids, st.integers(10, 14), amounts, flags, when), max_size=12)
vouchers = st.lists(st.tuples(st.integers(10, 14), amounts, st.just("v"), when), max_size=10)
events = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 3)),
        st.sampled_from(["idv_credit", "idv_voucher", "IDV_CREDIT", "idv_credit ", "game", None]),
        amounts,
        flags,
        when,
    ),
    max_size=12,
)
publishers = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None])), max_size=5)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, p, lk, v, e, pub, hist=(), ext=()):
    rows = {
        "payments": p,
        "voucher_links": lk,
        "vouchers": v,
        "wallet_events": e,
        "publishers": pub,
        "monthly_history": list(hist),
        "external_current": list(ext),
    }
    return Tables.from_frames(**{k: spark.createDataFrame(r, SCHEMAS[k]) for k, r in rows.items()})


@SETTINGS
@given(p=payments, lk=links, v=vouchers)
def test_pre_aggregated_totals_equal_the_joined_chain(spark, p, lk, v):
    t = build(spark, p, lk, v, [], [])
    for month in (OpenMonth.of(date(2025, 5, 1)), OpenMonth.of(date(2025, 6, 1))):
        chain = reconcile.chain_totals(reconcile.payment_voucher_chain(t.payments, t.voucher_links, t.vouchers, month))
        fast = reconcile.monthly_purchases(t.payments, t.voucher_links, t.vouchers, month)
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, chain.collect()))


@SETTINGS
@given(p=payments, lk=links, v=vouchers, e=events, pub=publishers)
def test_backfill_equals_each_month_as_open_month(spark, p, lk, v, e, pub):
    t = build(spark, p, lk, v, e, pub)
    every = {r.month: tuple(r) for r in reports.unit_measures(t, None).collect()}
    one_by_one = {}
    for d in (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1)):
        for r in reports.live_month(t, d).collect():
            one_by_one[r.month] = tuple(r)
    assert every == one_by_one


@SETTINGS
@given(e=events, pub=publishers)
def test_redemption_and_spending_split_activity(spark, e, pub):
    t = build(spark, [], [], [], e, pub)
    month = OpenMonth.of(date(2025, 5, 1))
    act = wallet.wallet_activity(t.wallet_events, t.publishers, month).count()
    red = wallet.monthly_redeem(t.wallet_events, t.publishers, month, "idv").collect()
    spend = wallet.monthly_spend(t.wallet_events, t.publishers, month, "idv").collect()
    if act == 0:
        assert red == [] and spend == []
    else:
        assert red[0].trx_redeem + spend[0].trx_spend == act


@SETTINGS
@given(
    p=payments,
    lk=links,
    v=vouchers,
    e=events,
    pub=publishers,
    hist=st.lists(
        st.tuples(
            st.sampled_from(["idv", "ndi", "IDV", " ndi", "other", None]),
            st.just(date(2025, 1, 1)),
            *[st.one_of(st.none(), st.integers(0, 100))] * 9,
        ),
        max_size=6,
    ),
)
def test_business_report_is_the_units_plus_other_history(spark, p, lk, v, e, pub, hist):
    t = build(spark, p, lk, v, e, pub, hist, [(1, 2, 3, 4, 5, 6, 7, 8, 9)])
    d = date(2025, 5, 20)
    live = reports.live_month(t, d)
    rec = summaries.reports_reconcile(
        reports.report_main(t, d, live), reports.report_idv(t, d, live), reports.report_ndi(t), t.monthly_history
    )
    assert all(r.difference == 0 for r in rec.collect())
    row = live.collect()
    if row:
        assert row[0].trx_voucher <= row[0].total_trx == row[0].trx_purchase


@SETTINGS
@given(p=payments, lk=links, v=vouchers, e=events, pub=publishers)
def test_partitioning_and_row_order_change_nothing(spark, p, lk, v, e, pub):
    t = build(spark, p, lk, v, e, pub)
    shuffled = Tables(
        **{
            name: (df.repartition(3, F.rand(7)) if df is not None else None)
            for name, df in t.__dict__.items()
        }
    )
    d = date(2025, 6, 1)
    assert [tuple(r) for r in reports.live_month(t, d).collect()] == [tuple(r) for r in reports.live_month(shuffled, d).collect()]
