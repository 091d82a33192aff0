"""Declared schemas of the seven inputs and the names of the nine measures.

Every column is nullable and no key is assumed unique. Money is whole rupiah in
BIGINT, counts are BIGINT, timestamps are instants (``TIMESTAMP``); inputs that
carry ``TIMESTAMP_NTZ`` are read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine additive measures, in report order, under their stored names.
MEASURES: tuple[str, ...] = (
    "total_trx",
    "purchase",
    "idv_voucher",
    "rev_redeem",
    "rev_spend",
    "trx_purchase",
    "trx_voucher",
    "trx_redeem",
    "trx_spend",
)

# Stored measure name -> name shown in the reports; the other six keep their names.
REPORT_RENAMES: dict[str, str] = {
    "purchase": "rev_purchase",
    "idv_voucher": "rev_voucher",
    "rev_spend": "rev_spending",
}

REPORT_MEASURES: tuple[str, ...] = tuple(REPORT_RENAMES.get(m, m) for m in MEASURES)

# Wallet products that count as redemptions; every other value, NULL included, is spending.
REDEMPTION_PRODUCTS: tuple[str, ...] = ("idv_credit", "idv_voucher")

# The business unit computed from raw facts and the one reported as finished totals.
RAW_UNIT = "idv"
EXTERNAL_UNIT = "ndi"

# Merchant token that selects the raw unit's payments (case-insensitive substring).
MERCHANT_TOKEN = "IDV"

# Currency prefix of money labels.
CURRENCY_PREFIX = "Rp "

_MEASURE_FIELDS = [T.StructField(m, T.LongType()) for m in MEASURES]

SCHEMAS: dict[str, T.StructType] = {
    "payments": T.StructType(
        [
            T.StructField("trx_id", T.LongType()),
            T.StructField("amount", T.LongType()),
            T.StructField("item", T.StringType()),
            T.StructField("merchant", T.StringType()),
            T.StructField("accepted", T.IntegerType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "voucher_links": T.StructType(
        [
            T.StructField("trx_id", T.LongType()),
            T.StructField("t_id", T.LongType()),
            T.StructField("amount", T.LongType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "vouchers": T.StructType(
        [
            T.StructField("trx_id", T.LongType()),
            T.StructField("amount", T.LongType()),
            T.StructField("item", T.StringType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "wallet_events": T.StructType(
        [
            T.StructField("publisher_id", T.LongType()),
            T.StructField("product", T.StringType()),
            T.StructField("amount", T.LongType()),
            T.StructField("accepted", T.IntegerType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "publishers": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "monthly_history": T.StructType(
        [T.StructField("type", T.StringType()), T.StructField("month", T.DateType())]
        + _MEASURE_FIELDS
    ),
    "external_current": T.StructType(list(_MEASURE_FIELDS)),
}

FACT_TABLES: tuple[str, ...] = ("payments", "voucher_links", "vouchers", "wallet_events")
INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)
