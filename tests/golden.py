"""A small hand-checked dataset with a known answer for every report.

Reporting date 2024-03-15. Each row is there for one rule; the comment says
which. All values are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tallyhouse.schemas import SCHEMAS
from tallyhouse.sources.tables import Tables

AS_OF = date(2024, 3, 15)


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if ":" in text else "%Y-%m-%d")
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


PAYMENTS = [
    (1, 100, "a", "IDV", 1, ts("2024-03-01")),  # first instant of the month; one link, one voucher
    (2, 200, "a", "shop-idv-web", 1, ts("2024-03-05")),  # two links (fan-out); substring match
    (3, 300, "a", "Idv", 1, ts("2024-03-31 23:59:59.999999")),  # after as_of but in the month; link failed
    (4, 400, "a", "IDV", 1, ts("2024-03-10")),  # link matches, voucher is in April
    (5, 500, "a", "IDV", 1, ts("2024-03-02")),  # link is in February
    (None, 50, "a", "IDV", 1, ts("2024-03-07")),  # summed, not counted
    (6, 600, "a", "IDV", 0, ts("2024-03-08")),  # not accepted
    (7, 700, "a", "NDI Store", 1, ts("2024-03-08")),  # other merchant
    (8, 800, "a", None, 1, ts("2024-03-08")),  # NULL merchant
    (9, 900, "a", "IDV", 1, ts("2023-03-15")),  # same month of another year
    (10, 1000, "a", "IDV", 1, ts("2024-04-01")),  # first instant of next month
]

LINKS = [
    (1, 11, 1, 1, ts("2024-03-01")),
    (2, 21, 1, 1, ts("2024-03-05")),
    (2, 22, 1, 1, ts("2024-03-05")),
    (3, 31, 1, 0, ts("2024-03-31")),
    (4, 41, 1, 1, ts("2024-03-10")),
    (5, 51, 1, 1, ts("2024-02-29")),
    (None, 61, 1, 1, ts("2024-03-07")),
]

VOUCHERS = [
    (11, 110, "v", ts("2024-03-01")),
    (21, 120, "v", ts("2024-03-05")),
    (22, 130, "v", ts("2024-03-05")),
    (31, 330, "v", ts("2024-03-31")),
    (41, 440, "v", ts("2024-04-01")),
    (51, 550, "v", ts("2024-03-02")),
    (61, 660, "v", ts("2024-03-07")),
]

PUBLISHERS = [(1, "Alpha"), (2, "Beta"), (2, "Beta copy")]

EVENTS = [
    (1, "idv_credit", 10, 1, ts("2024-03-03")),  # redemption
    (1, "idv_voucher", 20, 1, ts("2024-03-03")),  # redemption
    (1, "idv_credit", None, 1, ts("2024-03-03")),  # counted, not summed
    (1, "game_item", 40, 1, ts("2024-03-04")),  # spending
    (1, None, 5, 1, ts("2024-03-04")),  # NULL product is spending
    (1, "IDV_CREDIT", 7, 1, ts("2024-03-04")),  # other case is spending
    (2, "game_item", 100, 1, ts("2024-03-04")),  # publisher listed twice: counted twice
    (9, "idv_credit", 1000, 1, ts("2024-03-04")),  # unknown publisher: dropped
    (1, "idv_credit", 2000, 0, ts("2024-03-04")),  # not accepted
    (1, "idv_credit", 3000, 1, ts("2024-02-29")),  # February
]

HISTORY = [
    ("idv", date(2024, 1, 1), 1000, 1000000000, 1100000000, 5000, 3000, 1000, 900, 50, 30),
    ("idv", date(2024, 2, 1), 500, 500000000, None, 2000, 1000, 500, 0, 20, 10),  # NULL measure
    ("ndi", date(2024, 2, 1), 200, 499000000, 510000000, 800, 600, 200, 190, 8, 6),
    ("other", date(2024, 2, 1), 1, 10, 20, 30, 40, 1, 1, 1, 1),  # only in the business-wide report
]

EXTERNAL = [(20, 1000000, 1100000, 80, 60, 19, 18, 2, 1)]  # the two purchase counts differ

ROWS = {
    "payments": PAYMENTS,
    "voucher_links": LINKS,
    "vouchers": VOUCHERS,
    "wallet_events": EVENTS,
    "publishers": PUBLISHERS,
    "monthly_history": HISTORY,
    "external_current": EXTERNAL,
}

LIVE_ROW = ("idv", date(2024, 3, 1), 6, 1750, 360, 30, 252, 6, 4, 3, 5)

REPORTS = {
    "main": (1727, 2000001760, 1611100380, 7940, 4952, 1726, 1113, 84, 53, -388901380),
    "idv": (1506, 1500001750, 1100000360, 7030, 4252, 1506, 904, 73, 45, -400001390),
    "ndi": (220, 500000000, 511100000, 880, 660, 219, 208, 10, 7),
}


def frames(spark: SparkSession, **overrides) -> Tables:
    """The golden inputs as conformed tables; ``overrides`` replace a table's rows."""
    rows = {**ROWS, **overrides}
    return Tables.from_frames(**{t: spark.createDataFrame(rows[t], SCHEMAS[t]) for t in ROWS})


def write_parquet(spark: SparkSession, folder: str, **overrides) -> str:
    """Write the golden inputs as ``folder/<table>.parquet`` and return ``folder``."""
    rows = {**ROWS, **overrides}
    for t, r in rows.items():
        spark.createDataFrame(r, SCHEMAS[t]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder
