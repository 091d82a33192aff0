"""Tracing report totals back to what happened: drill-down, revenue bridge, payment funnel, misspelled names.

All of them cover every month. Facts are aggregated per key before they are joined, so a
payment, voucher or merchant with a large share of all rows costs a few rows in each join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.expressions import accepted, is_redemption, merchant_matches, row_digest, utc_month
from tallyhouse.operators import reconcile
from tallyhouse.operators.wallet import accepted_events
from tallyhouse.plans.history import history_backfill
from tallyhouse.schemas import MEASURES, MERCHANT_TOKEN, RAW_UNIT, REDEMPTION_PRODUCTS
from tallyhouse.sources.tables import Tables


def revenue_drilldown(tables: Tables, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Each month's counts, revenues and margin: in total, by merchant, and by merchant and item.

    ``level`` says which of the three a row is, so a NULL merchant is told from a subtotal.
    Payments count as often as the reconciliation repeats them, so each level adds up to the
    one above and the months agree with the backfill.
    """
    paid = reconcile.eligible_payments(tables.payments, None, token, keep_month=True)
    sold = paid.groupBy("month", "merchant", "item", "trx_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("amount").alias("amount_sum")
    )
    chain = reconcile.chain_from_keys(
        sold,
        reconcile.voucher_keys(reconcile.month_vouchers(tables.vouchers, None, keep_month=True), ["month"]),
        reconcile.link_rows(reconcile.successful_links(tables.voucher_links, None, keep_month=True), ["month"]),
        ["month"],
    )
    terms = reconcile.chain_terms()
    names = {"total_trx": "total_trx", "trx_voucher": "trx_voucher", "purchase": "rev_purchase", "idv_voucher": "rev_voucher"}
    items = chain.groupBy("month", "merchant", "item").agg(*[F.sum(terms[t]).alias(n) for t, n in names.items()])
    levels = items.groupingSets([["month"], ["month", "merchant"], ["month", "merchant", "item"]], "month", "merchant", "item").agg(
        F.grouping_id().alias("_above"), *[F.sum(n).alias(n) for n in names.values()]
    )
    level = F.when(F.col("_above") == 0, "item").when(F.col("_above") == 1, "merchant").otherwise("month")
    margin = (F.col("rev_voucher") - F.col("rev_purchase")).alias("margin")
    return levels.select(level.alias("level"), "month", "merchant", "item", *names.values(), margin)


def _once(df: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the amount of different rows of ``df``; exact repeats of a row count once."""
    return df.select(*keys, "amount", row_digest(df).alias("_row")).distinct()


def revenue_bridge(tables: Tables, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Per month, how reported revenue differs from money paid and vouchers issued.

    Reports count a payment once for each of its links and vouchers, and only match within a
    month. Here each payment and voucher counts once, a voucher in its own month if any
    eligible payment reaches it. What remains are repeated rows and vouchers that the reports
    lose because their link or payment lies in another month.
    """
    eligible = reconcile.eligible_payments(tables.payments, None, token, keep_month=True)
    paid = _once(eligible, "month").groupBy("month").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid"))

    links = reconcile.successful_links(tables.voucher_links, None, keep_month=True)
    links = links.select("trx_id", "t_id", F.col("month").alias("link_month")).distinct()
    payers = eligible.select("trx_id", F.col("month").alias("paid_month")).distinct()
    both = F.when(F.col("link_month") == F.col("paid_month"), F.col("link_month"))
    tied = links.join(payers, "trx_id").groupBy(F.col("t_id").alias("trx_id")).agg(F.collect_set(both).alias("months"))
    vouchers = reconcile.month_vouchers(tables.vouchers, None, keep_month=True)
    issued = _once(vouchers, "month", "trx_id").groupBy("month", "trx_id").agg(F.sum("amount").alias("amount")).join(tied, "trx_id")
    same = F.when(F.array_contains("months", F.col("month")), F.col("amount"))
    issued = issued.groupBy("month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("issued"), F.coalesce(F.sum(same), F.lit(0)).alias("same_month")
    )
    reported = reconcile.monthly_purchases(tables.payments, tables.voucher_links, tables.vouchers, None, token)
    reported = reported.select("month", F.col("purchase").alias("reported_purchase"), F.col("idv_voucher").alias("reported_voucher"))

    columns = ["reported_purchase", "paid", "reported_voucher", "same_month", "issued"]
    rows = None
    for part in (reported, paid, issued):
        part = part.select("month", *[F.col(c) if c in part.columns else F.lit(0).cast("bigint").alias(c) for c in columns])
        rows = part if rows is None else rows.union(part)
    rows = rows.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    return rows.select(
        "month",
        "reported_purchase",
        (F.col("reported_purchase") - F.col("paid")).alias("repeated_purchase"),
        "paid",
        "reported_voucher",
        (F.col("reported_voucher") - F.col("same_month")).alias("repeated_voucher"),
        (F.col("issued") - F.col("same_month")).alias("cutoff_voucher"),
        "issued",
    )


def payment_funnel(tables: Tables) -> DataFrame:
    """Per month and merchant: payment attempts, and those accepted, linked and issued a voucher.

    A payment counts once at each stage, however many links and vouchers it has. Only links
    and vouchers of the payment's own month count.
    """
    p = tables.payments
    taken = F.coalesce(accepted("accepted"), F.lit(False))
    attempts = p.groupBy(
        utc_month(p, "updated_at").alias("month"), "merchant", taken.alias("taken"), F.when(taken, F.col("trx_id")).alias("trx_id")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount"))
    vouchers = reconcile.month_vouchers(tables.vouchers, None, keep_month=True)
    vouchers = vouchers.select("month", F.col("trx_id").alias("t_id"), F.lit(True).alias("issued")).distinct()
    links = reconcile.link_keys(reconcile.successful_links(tables.voucher_links, None, keep_month=True), ["month"])
    reached = links.join(vouchers, ["month", "t_id"], "left").groupBy("month", "trx_id").agg(F.max("issued").alias("issued"), F.lit(True).alias("linked"))
    followed = attempts.join(reached, ["month", "trx_id"], "left")
    stages = [
        ("attempts", "attempted_amount", F.lit(True)),
        ("accepted", "accepted_amount", F.col("taken")),
        ("linked", "linked_amount", F.col("linked")),
        ("issued", "issued_amount", F.col("issued")),
    ]
    return followed.groupBy("month", "merchant").agg(
        *[F.coalesce(F.sum(F.when(stage, F.col("rows"))), F.lit(0)).alias(name) for name, _, stage in stages],
        *[F.coalesce(F.sum(F.when(stage, F.col("amount"))), F.lit(0)).alias(name) for _, name, stage in stages],
    )


@F.pandas_udf(T.StringType())
def _compatible(texts: pd.Series) -> pd.Series:
    """Unicode form NFKC without white space."""
    return texts.str.normalize("NFKC").str.replace(r"\s+", "", regex=True)


def misspelled_revenue(tables: Tables, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Revenue that the reports miss or misclassify because a name is spelled differently.

    Rows are counted per month and spelling first; only these counts meet the Python function
    that folds full-width letters and white space.
    """
    p = tables.payments
    missed = (
        p.where(accepted("accepted") & F.col("merchant").isNotNull() & ~merchant_matches("merchant", token))
        .groupBy(utc_month(p, "updated_at").alias("month"), F.col("merchant").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("amount"))
        .where(F.upper(_compatible("spelling")).contains(token))
        .select(F.lit("payments").alias("source"), "month", "spelling", "row_count", "amount")
    )
    e = accepted_events(tables.wallet_events).where(F.col("product").isNotNull() & ~is_redemption("product"))
    groups = e.groupBy(utc_month(tables.wallet_events, "updated_at").alias("month"), F.col("product").alias("spelling"), "publisher_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum")
    )
    listed = tables.publishers.groupBy(F.col("id").alias("publisher_id")).agg(F.count(F.lit(1)).alias("listed"))
    taken = (
        groups.join(listed, "publisher_id")
        .groupBy("month", "spelling")
        .agg(F.sum(F.col("events") * F.col("listed")).alias("row_count"), F.sum(F.col("amount_sum") * F.col("listed")).alias("amount"))
        .where(F.upper(_compatible("spelling")).isin(*[p.upper() for p in REDEMPTION_PRODUCTS]))
        .select(F.lit("wallet_events").alias("source"), "month", "spelling", "row_count", "amount")
    )
    return missed.union(taken)


def history_restatement(tables: Tables) -> DataFrame:
    """Stored months of the raw unit beside the same months recomputed from today's facts, one row per measure."""
    def long(df: DataFrame, value: str, rows) -> DataFrame:
        measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))
        empty = F.lit(None).cast("bigint")
        values = [(F.col("m.value") if c == value else empty).alias(c) for c in ("stored", "recomputed")]
        return df.select("month", rows.alias("stored_rows"), measures.alias("m")).select("month", "m.measure", "stored_rows", *values)

    stored = tables.monthly_history.where(F.col("type") == RAW_UNIT).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(m).alias(m) for m in MEASURES]
    )
    both = long(stored, "stored", F.col("rows")).union(long(history_backfill(tables), "recomputed", F.lit(0).cast("bigint")))
    values = both.groupBy("month", "measure").agg(*[F.sum(c).alias(c) for c in ("stored_rows", "stored", "recomputed")])
    return values.withColumn("difference", F.col("recomputed") - F.col("stored"))
