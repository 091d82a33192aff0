"""Data-quality and operational views over the raw inputs.

Each view is one aggregate per input, computed where the data sits: partial
aggregates per task, then one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import OpenMonth, accepted, in_month, merchant_matches, row_digest, utc_date
from tallyhouse.operators.reconcile import eligible_payments
from tallyhouse.operators.wallet import wallet_totals
from tallyhouse.schemas import FACT_TABLES, INPUT_TABLES, MERCHANT_TOKEN
from tallyhouse.sources.tables import Tables


def source_freshness(tables: Tables, month: OpenMonth) -> DataFrame:
    """Per raw fact table: rows, rows in the open month, earliest and latest update."""
    out = None
    for name in FACT_TABLES:
        df = getattr(tables, name)
        row = df.agg(
            F.lit(name).alias("source"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(in_month(df, "updated_at", month), F.lit(1))).alias("open_month_rows"),
            F.min(F.col("updated_at").cast("timestamp")).alias("earliest"),
            F.max(F.col("updated_at").cast("timestamp")).alias("latest"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def repeated_rows(df: DataFrame, source: str) -> DataFrame:
    """One row for ``df``: all rows, distinct rows and exact repeats.

    Rows are equal when all their columns are, NULL being equal to NULL. They are grouped
    by a SHA-256 digest of their values, so long texts aren't shuffled. Map-side partial
    aggregation collapses repeats inside each task first, so even a row repeated
    millions of times costs one shuffled digest per task.
    """
    groups = df.groupBy(row_digest(df).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("source", "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))


def duplicate_rows_audit(tables: Tables) -> DataFrame:
    """Per input table, how many rows are exact repeats of another row."""
    out = None
    for name in INPUT_TABLES:
        row = repeated_rows(getattr(tables, name), name)
        out = row if out is None else out.unionByName(row)
    return out


def merchant_breakdown(payments: DataFrame, month: OpenMonth, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Accepted payments of the month per exact merchant spelling, and whether the unit counts it."""
    df = payments.where(in_month(payments, "updated_at", month) & accepted("accepted"))
    g = df.groupBy("merchant").agg(F.count("trx_id").alias("payments"), F.sum("amount").alias("amount_sum"))
    return g.select("merchant", "payments", "amount_sum", merchant_matches("merchant", token).alias("counted"))


def daily_revenue(tables: Tables, month: OpenMonth, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Day-by-day purchase and wallet figures of the open month.

    Purchases are eligible payments without the link join; wallet figures are
    those of the live month, per UTC day. A day appears when either side has
    rows; counts are 0 on the missing side and sums NULL.
    """
    pay = eligible_payments(tables.payments, month, token)
    purchases = pay.groupBy(utc_date(tables.payments, "updated_at").alias("day")).agg(
        F.count("trx_id").alias("trx_purchase"), F.sum("amount").alias("purchase")
    )
    wallet = wallet_totals(tables.wallet_events, tables.publishers, month, by=("day", utc_date(tables.wallet_events, "updated_at")))
    counts = ["trx_purchase", "trx_redeem", "trx_spend"]
    p_cols = ["trx_purchase", "purchase"]
    w_cols = ["trx_redeem", "rev_redeem", "trx_spend", "rev_spend"]
    left = purchases.select("day", *p_cols, *[F.lit(None).cast("bigint").alias(c) for c in w_cols])
    right = wallet.select("day", *[F.lit(None).cast("bigint").alias(c) for c in p_cols], *w_cols)
    merged = left.unionByName(right).groupBy("day").agg(*[F.sum(c).alias(c) for c in p_cols + w_cols])
    return merged.select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in counts else F.col(c) for c in p_cols + w_cols],
    )
