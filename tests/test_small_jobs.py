"""Filters, joins, groupings and labels over the hand-checked dataset, with answers worked out from its rows."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import golden
import pytest
from golden import AS_OF, HISTORY, LIVE_ROW, PAYMENTS, REPORTS
from tallyhouse import jobs

FEB, MARCH, APRIL, MARCH_2023 = date(2024, 2, 1), date(2024, 3, 1), date(2024, 4, 1), date(2023, 3, 1)
ELIGIBLE = [(1, 100), (2, 200), (3, 300), (4, 400), (5, 500), (None, 50)]  # accepted, IDV, and in March 2024
STORED = (1701, 1999000010, 1610000020, 7830, 4640, 1701, 1091, 79, 47)  # all history added up
STORED_IDV = (1500, 1500000000, 1100000000, 7000, 4000, 1500, 900, 70, 40)
LISTED = [  # accepted events of known publishers: publisher, product, amount, name
    (1, "idv_credit", 10, "Alpha"), (1, "idv_voucher", 20, "Alpha"), (1, "idv_credit", None, "Alpha"),
    (1, "game_item", 40, "Alpha"), (1, None, 5, "Alpha"), (1, "IDV_CREDIT", 7, "Alpha"),
    (2, "game_item", 100, "Beta"), (2, "game_item", 100, "Beta copy"), (1, "idv_credit", 3000, "Alpha"),
]

# For each job: the columns that are compared, and their rows.
ANSWERS = {
    "project_rename": ("type month rev_purchase rev_voucher rev_spending", [(r[0], r[1], r[3], r[4], r[6]) for r in HISTORY]),
    "tag_unit": ("type_trx trx_id amount month", [("idv", i, a, MARCH) for i, a in ELIGIBLE]),
    "project_star": ("publisher_id product amount publisher_name", LISTED),
    "compose_relations": ("report total_trx margin", [(n, r[0], r[9] if n != "ndi" else None) for n, r in REPORTS.items()]),
    "filter_month": ("trx_id", [(i,) for i in (1, 2, 3, 4, 5, None, 6, 7, 8)]),
    "filter_successful": ("trx_id t_id", [(1, 11), (2, 21), (2, 22), (4, 41), (5, 51), (None, 61)]),
    "filter_unit": ("type month total_trx", [("idv", date(2024, 1, 1), 1000), ("idv", FEB, 500)]),
    "classify_product": (
        "product is_redemption", [("idv_credit", True), ("idv_voucher", True), ("game_item", False), ("IDV_CREDIT", False), (None, False)],
    ),
    "join_publishers": ("publisher_id product amount name", [*LISTED, (1, "idv_credit", 2000, "Alpha")]),
    "join_links": ("trx_id link_trx_id t_id", [(1, 1, 11), (2, 2, 21), (2, 2, 22), (3, None, None), (4, 4, 41), (5, None, None), (None, None, None)]),
    "join_vouchers": ("t_id voucher_id voucher_amount", [(11, 11, 110), (21, 21, 120), (22, 22, 130), (41, None, None), (61, 61, 660)]),
    "join_redeem": (
        "month total_trx purchase trx_redeem rev_redeem", [(MARCH_2023, 1, 900, None, None), (MARCH, 5, 1550, 3, 30), (APRIL, 1, 1000, None, None)],
    ),
    "join_spend": (
        "month total_trx purchase trx_spend rev_spend", [(MARCH_2023, 1, 900, None, None), (MARCH, 5, 1550, 5, 252), (APRIL, 1, 1000, None, None)],
    ),
    "group_by_month": ("month events accepted_events", [(FEB, 1, 1), (MARCH, 9, 8)]),
    "count_non_null": ("month row_count with_trx_id", [(MARCH_2023, 1, 1), (MARCH, 9, 8), (APRIL, 1, 1)]),
    "sum_amount": ("month amount_sum", [(MARCH_2023, 900), (MARCH, 3650), (APRIL, 1000)]),
    "conditional_count": ("month redeem_events spend_events", [(FEB, 1, 0), (MARCH, 4, 4)]),
    "conditional_sum": ("month redeem_amount spend_amount", [(FEB, 3000, 0), (MARCH, 1030, 152)]),
    "source_totals": ("*", [STORED]),
    "merge_totals": ("*", [(1721, 2000000010, 1611100020, 7910, 4700, 1720, 1109, 81, 48)]),
    "first_row": ("*", [(REPORTS["main"][1],)]),
    "union_all_sources": ("*", [("history", *STORED), ("live", *LIVE_ROW[2:]), ("external", *golden.EXTERNAL[0])]),
    "union_unit_sources": ("*", [("history", *STORED_IDV), ("live", *LIVE_ROW[2:])]),
    "timestamp_month": ("month_start", [(datetime(2024, 2, 1),)] + [(datetime(2024, 3, 1),)] * 9),
    "date_month": ("day month", sorted({(r[5].date(), r[5].date().replace(day=1)) for r in PAYMENTS})),
    "upper_case": (
        "merchant merchant_upper", [("IDV", "IDV"), ("Idv", "IDV"), ("shop-idv-web", "SHOP-IDV-WEB"), ("NDI Store", "NDI STORE"), (None, None)],
    ),
    "if_else": (
        "product amount redeem_part spend_part",
        [("idv_credit", a, a, 0) for a in (10, 1000, 2000, 3000, None)]
        + [("idv_voucher", 20, 20, 0), ("game_item", 40, 0, 40), ("game_item", 100, 0, 100), (None, 5, 0, 5), ("IDV_CREDIT", 7, 0, 7)],
    ),
    "margin": ("type margin", [("idv", -400000000), ("ndi", 11000000), ("other", 10)]),
    "combined_revenue": ("*", [(1500001750, 500000000, 2000001750)]),
}


@pytest.fixture(scope="module")
def folder(spark):
    return golden.write_parquet(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.mark.parametrize("name", ANSWERS)
def test_answers_worked_out_by_hand(spark, folder, name):
    columns, want = ANSWERS[name]
    spark.conf.set(jobs.AS_OF_SETTING, AS_OF.isoformat())
    try:
        got = getattr(jobs, name)(spark, folder).select(*columns.split()).collect()
    finally:
        spark.conf.unset(jobs.AS_OF_SETTING)
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
