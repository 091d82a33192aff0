"""Settlement, drill-down, bridge, funnel, spelling and restatement on small cases worked out by hand.

All payments, links and vouchers are made up for the tests.
"""

from __future__ import annotations

from datetime import date

from golden import frames, ts
from tallyhouse.operators.settlement import connected_groups, settlement_groups
from tallyhouse.plans import tracing

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def paid(trx_id, amount, when="2024-03-05", merchant="IDV", item="a", accepted=1):
    return (trx_id, amount, item, merchant, accepted, ts(when))


def link(trx_id, t_id, when="2024-03-05", status=1):
    return (trx_id, t_id, 1, status, ts(when))


def issued(t_id, amount, when="2024-03-05"):
    return (t_id, amount, "v", ts(when))


def rows(df, *names):
    return sorted((tuple(r[n] for n in names or r.asDict()) for r in df.collect()), key=repr)


def test_groups_follow_long_chains_and_hot_ids(spark, scratch_dir):
    """A chain of 300 ids, an id with 500 neighbours, and a pair; ids are shuffled so order gives no help."""
    chain = [(i * 7919 % 300, (i + 1) * 7919 % 300) for i in range(299)]
    hot = [(1_000, 1_001 + i) for i in range(500)] + [(1_005, 1_000)]
    ties = spark.createDataFrame([*chain, *hot, (5_001, 5_000), (7, 7)], "a long, b long")
    got = {r.id: r.group_id for r in connected_groups(ties, scratch_dir).collect()}
    assert got == {i: 0 for i in range(1, 300)} | {i: 1_000 for i in range(1_001, 1_501)} | {5_001: 5_000}


def test_settlement_compares_whole_groups(spark, scratch_dir):
    payments = [
        paid(10, 100), paid(10, 100), paid(10, 30),  # an exact repeat counts once, another amount counts
        paid(11, 50, "2024-05-01"),  # tied to 10 through voucher 1, in another month
        paid(12, None, accepted=0),  # not eligible, but part of the group
        paid(20, 70),  # no link: a group of its own
        paid(30, 5, merchant="other"), paid(None, 9),  # a group without an eligible payment, and no id
    ]
    links = [link(10, 1), link(11, 1), link(11, 2), link(12, 2), link(5, 2), link(30, 3), link(20, 4, status=0), link(None, 1)]
    vouchers = [issued(1, 110), issued(1, 110), issued(1, 20), issued(2, None), issued(3, 6), issued(10, 1_000)]
    t = frames(spark, payments=payments, voucher_links=links, vouchers=vouchers)
    got = rows(settlement_groups(t.payments, t.voucher_links, t.vouchers, scratch_dir))
    # Payment 5 is known from a link only and names the group; voucher 10 isn't payment 10.
    assert got == [(20, 1, 0, 70, 0, -70), (5, 4, 2, 180, 130, -50)]


def test_drilldown_tells_a_null_merchant_from_a_subtotal(spark):
    payments = [paid(1, 100, item="x"), paid(2, 200, item=None), paid(3, 50, merchant="my idv", item="x"), paid(None, 7, item="x")]
    t = frames(spark, payments=payments, voucher_links=[link(1, 11), link(1, 12)], vouchers=[issued(11, 110)])
    names = ("level", "merchant", "item", "total_trx", "trx_voucher", "rev_purchase", "rev_voucher", "margin")
    assert rows(tracing.revenue_drilldown(t), *names) == sorted(
        [
            ("month", None, None, 4, 2, 457, 110, -347),  # payment 1 has two links and counts twice
            ("merchant", "IDV", None, 3, 2, 407, 110, -297),
            ("merchant", "my idv", None, 1, 0, 50, None, None),
            ("item", "IDV", "x", 2, 2, 207, 110, -97),
            ("item", "IDV", None, 1, 0, 200, None, None),
            ("item", "my idv", "x", 1, 0, 50, None, None),
        ],
        key=repr,
    )


def test_bridge_attributes_a_voucher_at_a_months_end_once(spark):
    payments = [paid(1, 100), paid(1, 100), paid(2, 200, "2024-03-31 23:59:59")]
    links = [link(1, 11), link(2, 21, "2024-04-01")]
    vouchers = [issued(11, 110), issued(21, 220, "2024-04-01"), issued(99, 1)]
    got = tracing.revenue_bridge(frames(spark, payments=payments, voucher_links=links, vouchers=vouchers))
    assert got.columns == [
        "month", "reported_purchase", "repeated_purchase", "paid", "reported_voucher", "repeated_voucher", "cutoff_voucher", "issued",
    ]
    assert rows(got) == [(MARCH, 400, 100, 300, 220, 110, 0, 110), (APRIL, 0, 0, 0, 0, 0, 220, 220)]


def test_funnel_counts_a_payment_with_two_links_once(spark):
    payments = [
        paid(1, 100, merchant=None), paid(2, 200, merchant=None), paid(2, 200, merchant=None),
        paid(3, 400, merchant=None, accepted=0), paid(None, None, merchant=None), paid(4, 800, merchant="shop"),
    ]
    links = [link(1, 11), link(1, 12), link(2, 21), link(3, 31), link(None, 11), link(4, 41, "2024-04-01")]
    vouchers = [issued(11, 1), issued(11, 1), issued(12, 1), issued(31, 1), issued(41, 1)]
    got = tracing.payment_funnel(frames(spark, payments=payments, voucher_links=links, vouchers=vouchers))
    assert rows(got) == sorted([(MARCH, None, 5, 4, 3, 1, 900, 500, 500, 100), (MARCH, "shop", 1, 1, 0, 0, 800, 800, 0, 0)], key=repr)


def test_misspelled_names_are_found_by_their_plain_form(spark):
    payments = [
        paid(1, 100, merchant="ＩＤＶ"), paid(2, None, merchant="ＩＤＶ"), paid(3, 10, merchant="i d　v"),  # full-width, and spaced
        paid(4, 1, merchant="idv"), paid(5, 1, merchant="shop"), paid(6, 1, merchant=None), paid(7, 1, merchant="ＩＤＶ", accepted=0),
    ]
    events = [
        (2, "IDV_Credit ", 10, 1, ts("2024-03-03")),  # publisher 2 is listed twice
        (1, "idv_credit", 10, 1, ts("2024-03-03")), (1, "idv_credits", 10, 1, ts("2024-03-03")), (9, "IDV_CREDIT", 10, 1, ts("2024-03-03")),
    ]
    got = tracing.misspelled_revenue(frames(spark, payments=payments, wallet_events=events))
    assert rows(got) == [
        ("payments", MARCH, "i d　v", 1, 10), ("payments", MARCH, "ＩＤＶ", 2, 100), ("wallet_events", MARCH, "IDV_Credit ", 2, 20),
    ]


def test_restatement_has_months_of_either_side(spark):
    stored = [("idv", date(2024, 1, 1), 5, 50, None, 1, 1, 5, 5, 1, 1), ("idv", MARCH, 1, 100, 1, 1, 1, 1, 1, 1, 1), ("idv", MARCH, 1, 100, 1, 1, 1, 1, 1, 1, 1)]
    t = frames(spark, payments=[paid(1, 150), paid(2, 7, "2024-04-02")], voucher_links=[], monthly_history=stored)
    got = {(r.month, r.measure): tuple(r)[2:] for r in tracing.history_restatement(t).collect()}
    assert len(got) == 27
    assert got[date(2024, 1, 1), "purchase"] == (1, 50, None, None) and got[date(2024, 1, 1), "idv_voucher"] == (1, None, None, None)
    assert got[MARCH, "purchase"] == (2, 200, 150, -50) and got[APRIL, "purchase"] == (0, None, 7, None)
