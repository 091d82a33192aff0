"""Column expressions: periods, predicates and display labels."""

from tallyhouse.functions.expressions import (
    OpenMonth,
    accepted,
    count_label,
    day_start_instant,
    in_month,
    is_redemption,
    merchant_like,
    merchant_matches,
    money_label,
    month_start,
    month_start_instant,
    next_month_start,
    resolve_as_of,
    utc_date,
    utc_month,
)

__all__ = [
    "OpenMonth",
    "accepted",
    "count_label",
    "day_start_instant",
    "in_month",
    "is_redemption",
    "merchant_like",
    "merchant_matches",
    "money_label",
    "month_start",
    "month_start_instant",
    "next_month_start",
    "resolve_as_of",
    "utc_date",
    "utc_month",
]
