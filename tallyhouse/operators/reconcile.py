"""Reconciling payments with the vouchers issued for them.

A payment reaches its vouchers through the link table: payment ``trx_id`` ->
link ``trx_id``; link ``t_id`` -> voucher ``trx_id``. Every input is cut to the
open month *before* the joins, so a link or voucher of another month leaves the
payment unmatched. Joins fan out: a payment with two links, or a voucher id
issued twice, is counted once per resulting row.

Two plans compute the same numbers:

* :func:`payment_voucher_chain` materialises the joined rows, for callers that
  need them row by row;
* :func:`purchase_totals` never builds the fan-out. It aggregates each side per
  join key first (vouchers per voucher id, links per payment id, payments per
  payment id), joins the aggregates and multiplies the row counts back in. Each
  shuffle then carries one row per key instead of one per joined row, and a hot
  key, NULL ids included, collapses map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import (
    OpenMonth,
    accepted,
    in_month,
    merchant_matches,
    utc_month,
)
from tallyhouse.schemas import MERCHANT_TOKEN

# Rows whose join key is NULL can never match, yet a hash shuffle would send all
# of them to one task. They are spread over this many buckets by a hash of the row.
NULL_KEY_BUCKETS = 256


def _with_month(df: DataFrame, month: OpenMonth | None) -> DataFrame:
    """Cut ``df`` to ``month`` (pushed to the scan), or key every row by its UTC month.

    A fixed month adds no column: a constant among the grouping and join keys
    would only make Spark hash-partition on it and shuffle again for the join.
    """
    if month is None:
        return df.withColumn("month", utc_month(df, "updated_at"))
    return df.where(in_month(df, "updated_at", month))


def month_rows(df: DataFrame, month: OpenMonth) -> DataFrame:
    """Rows of any fact table whose ``updated_at`` falls in ``month``; columns unchanged."""
    return df.where(in_month(df, "updated_at", month))


def eligible_payments(
    payments: DataFrame, month: OpenMonth | None, token: str = MERCHANT_TOKEN, keep_month: bool = False
) -> DataFrame:
    """Payments the reconciliation counts: in the month, accepted, and an IDV merchant.

    ``month`` None keeps every month. With ``keep_month`` a ``month`` key column is added.
    """
    df = _with_month(payments, month)
    df = df.where(accepted("accepted") & merchant_matches("merchant", token))
    return df if keep_month or month is not None else df.drop("month")


def successful_links(links: DataFrame, month: OpenMonth | None, keep_month: bool = False) -> DataFrame:
    """Links with ``status = 1``, cut to ``month`` (all months when None)."""
    df = _with_month(links, month).where(accepted("status"))
    return df if keep_month or month is not None else df.drop("month")


def month_vouchers(vouchers: DataFrame, month: OpenMonth | None, keep_month: bool = False) -> DataFrame:
    """Vouchers cut to ``month``, any content; vouchers carry no status."""
    df = _with_month(vouchers, month)
    return df if keep_month or month is not None else df.drop("month")


def spread_nulls(key: Column, *row_cols: Column) -> Column:
    """A salt column: 0 for a non-NULL key, else a bucket chosen by hashing the row.

    Joining on ``(key, salt)`` with salt 0 on the other side matches exactly as
    joining on ``key`` alone (NULL keys match nothing either way), but the NULL
    keys no longer land in a single shuffle partition. The hash is deterministic,
    so a retried task sends every row to the same bucket.
    """
    return F.when(key.isNull(), F.pmod(F.xxhash64(*row_cols), F.lit(NULL_KEY_BUCKETS))).otherwise(F.lit(0))


def unsalted(key: Column) -> Column:
    """The other side's salt: 0 for a non-NULL key, -1 (never matched) for NULL.

    It depends on the key, so the optimizer cannot fold it to a constant and drop
    it from the join keys, which would send every NULL key to one task again.
    """
    return F.when(key.isNull(), F.lit(-1)).otherwise(F.lit(0))


def join_links(payments: DataFrame, links: DataFrame, month: OpenMonth, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Eligible payments left-joined to the month's successful links on payment id."""
    p = eligible_payments(payments, month, token)
    p = p.select("trx_id", "amount", spread_nulls(F.col("trx_id"), F.col("amount"), F.col("updated_at")).alias("_salt"))
    lk = successful_links(links, month).select(
        F.col("trx_id").alias("link_trx_id"),
        "t_id",
        F.col("updated_at").alias("link_updated_at"),
        unsalted(F.col("trx_id")).alias("_lsalt"),
    )
    joined = p.join(lk, (p.trx_id == lk.link_trx_id) & (p._salt == lk._lsalt), "left")
    return joined.select("trx_id", "amount", "link_trx_id", "t_id", "link_updated_at")


def join_vouchers(links: DataFrame, vouchers: DataFrame, month: OpenMonth) -> DataFrame:
    """The month's successful links left-joined to the month's vouchers on voucher id."""
    lk = successful_links(links, month).select("trx_id", "t_id")
    v = month_vouchers(vouchers, month).select(
        F.col("trx_id").alias("voucher_id"),
        F.col("amount").alias("voucher_amount"),
        F.col("item").alias("voucher_item"),
    )
    return lk.join(v, lk.t_id == v.voucher_id, "left").select(
        "trx_id", "t_id", "voucher_id", "voucher_amount", "voucher_item"
    )


def payment_voucher_chain(
    payments: DataFrame,
    links: DataFrame,
    vouchers: DataFrame,
    month: OpenMonth,
    token: str = MERCHANT_TOKEN,
) -> DataFrame:
    """Each eligible payment followed to its successful links and their vouchers.

    Links are joined to vouchers first and payments to that result. This equals
    joining payments to links and then to vouchers, because the voucher condition
    only reads link columns, and it keeps the many payments without a link (and
    so without a voucher key) out of the voucher join.
    """
    lv = join_vouchers(links, vouchers, month).select(
        F.col("trx_id").alias("link_trx_id"), "t_id", "voucher_amount", unsalted(F.col("trx_id")).alias("_lsalt")
    )
    p = eligible_payments(payments, month, token)
    p = p.select("trx_id", "amount", spread_nulls(F.col("trx_id"), F.col("amount"), F.col("updated_at")).alias("_salt"))
    chain = p.join(lv, (p.trx_id == lv.link_trx_id) & (p._salt == lv._lsalt), "left")
    return chain.select(
        F.lit(month.start).alias("month"), "trx_id", "amount", "link_trx_id", "t_id", "voucher_amount"
    )


def chain_totals(chain: DataFrame) -> DataFrame:
    """Monthly purchase figures aggregated over joined chain rows (the row-level plan)."""
    return chain.groupBy("month").agg(
        F.count("trx_id").alias("total_trx"),
        F.sum("amount").alias("purchase"),
        F.sum("voucher_amount").alias("idv_voucher"),
        F.count("trx_id").alias("trx_purchase"),
        F.count("link_trx_id").alias("trx_voucher"),
    )


def payment_keys(payments_m: DataFrame, keys: list[str]) -> DataFrame:
    """Eligible payments per payment id (and ``keys``): rows and amount; NULL ids form one group."""
    return payments_m.groupBy(*keys, "trx_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("amount").alias("amount_sum")
    )


def voucher_keys(vouchers_m: DataFrame, keys: list[str]) -> DataFrame:
    """Vouchers per voucher id (and ``keys``): issues and amount."""
    return vouchers_m.groupBy(*keys, F.col("trx_id").alias("voucher_id")).agg(
        F.count(F.lit(1)).alias("n_vouchers"), F.sum("amount").alias("voucher_sum")
    )


def link_keys(links_m: DataFrame, keys: list[str]) -> DataFrame:
    """Successful links with a payment id per (payment id, voucher id): how many."""
    return (
        links_m.where(F.col("trx_id").isNotNull())
        .groupBy(*keys, "trx_id", "t_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def link_rows(links_m: DataFrame, keys: list[str]) -> DataFrame:
    """Successful links with a payment id, one row each, in the shape of :func:`link_keys`."""
    return links_m.where(F.col("trx_id").isNotNull()).select(*keys, "trx_id", "t_id", F.lit(1).cast("bigint").alias("links"))


def chain_from_keys(pa: DataFrame, va: DataFrame, lt: DataFrame, keys: list[str]) -> DataFrame:
    """Per payment id (and ``keys``), how the chain multiplies, from per-key inputs.

    ``pa`` is shaped like :func:`payment_keys`, ``va`` like :func:`voucher_keys`
    and ``lt`` like :func:`link_keys`. Every measure is linear in their counts
    and sums, so the inputs may also hold several partial rows per key (for
    example one per micro-batch): a link meeting ``n`` vouchers yields ``n``
    chain rows, a link meeting none yields one with a NULL voucher amount, and a
    payment without links yields one row. Columns: ``keys``, trx_id,
    payment_rows, amount_sum, link_rows (NULL without a link), links (the link
    count when ``va`` has one row per key), voucher_sum, chain_per_payment
    (chain rows per payment row).
    """
    lk = lt.select(*keys, F.col("trx_id").alias("link_trx_id"), "t_id", F.col("links").alias("n_links"))
    cond = lk.t_id == va.voucher_id
    for k in keys:
        cond = cond & (lk[k] == va[k])
    lv = lk.join(va, cond, "left").select(
        *[lk[k] for k in keys],
        "link_trx_id",
        "n_links",
        # A link with no voucher contributes its own row once, not once per voucher.
        F.when(F.col("voucher_id").isNull(), F.col("n_links")).otherwise(F.col("n_links") * F.col("n_vouchers")).alias("rows"),
        (F.col("n_links") * F.col("voucher_sum")).alias("vsum"),
    )
    la = lv.groupBy(*keys, F.col("link_trx_id").alias("trx_id")).agg(
        F.sum("rows").alias("link_rows"),
        F.sum("n_links").alias("links"),
        F.sum("vsum").alias("voucher_sum"),
    )
    j = pa.join(la, [*keys, "trx_id"], "left")
    return j.withColumn("chain_per_payment", F.coalesce("link_rows", F.lit(1)))


def keyed_chain(payments_m: DataFrame, links_m: DataFrame, vouchers_m: DataFrame, keys: list[str]) -> DataFrame:
    """Per payment id (and ``keys``, e.g. ``["month"]``), how the chain multiplies.

    ``payments_m``, ``links_m`` and ``vouchers_m`` must already be cut to eligible
    payments, successful links and vouchers. Payments are aggregated per id,
    vouchers per voucher id, and links meet their voucher aggregates before they
    are aggregated per payment id; only aggregates are joined.
    """
    return chain_from_keys(payment_keys(payments_m, keys), voucher_keys(vouchers_m, keys), link_rows(links_m, keys), keys)


def chain_terms() -> dict[str, Column]:
    """What one :func:`chain_from_keys` row adds to each purchase measure.

    ``count`` of payment ids over chain rows is ``payment_rows *
    chain_per_payment`` for a non-NULL id and 0 for NULL; the payment amount
    sum is ``amount_sum * chain_per_payment``; each payment row adds its links'
    voucher sum; rows with a link are ``payment_rows * link_rows``.
    """
    return {
        "total_trx": F.when(
            F.col("trx_id").isNotNull(), F.col("payment_rows") * F.col("chain_per_payment")
        ).otherwise(F.lit(0)),
        "purchase": F.col("amount_sum") * F.col("chain_per_payment"),
        "idv_voucher": F.col("payment_rows") * F.col("voucher_sum"),
        "trx_voucher": F.col("payment_rows") * F.coalesce("link_rows", F.lit(0)),
    }


def chain_month_totals(k: DataFrame, month: OpenMonth | None = None) -> DataFrame:
    """Monthly purchase figures from :func:`chain_from_keys` rows; no row for a month without payments."""
    terms = chain_terms()
    group = F.lit(month.start).alias("month") if month is not None else F.col("month")
    out = k.groupBy(group).agg(*[F.sum(t).alias(name) for name, t in terms.items()])
    return out.select(
        "month", "total_trx", "purchase", "idv_voucher", F.col("total_trx").alias("trx_purchase"), "trx_voucher"
    )


def purchase_totals(
    payments_m: DataFrame, links_m: DataFrame, vouchers_m: DataFrame, month: OpenMonth | None = None
) -> DataFrame:
    """Monthly purchase and voucher counts and revenue, without materialising the fan-out.

    Equal to :func:`chain_totals` over :func:`payment_voucher_chain`. With a
    fixed ``month`` the inputs carry no month column; otherwise they carry one
    and each month is separate.
    """
    keys = [] if month is not None else ["month"]
    return chain_month_totals(keyed_chain(payments_m, links_m, vouchers_m, keys), month)


def monthly_purchases(
    payments: DataFrame,
    links: DataFrame,
    vouchers: DataFrame,
    month: OpenMonth | None,
    token: str = MERCHANT_TOKEN,
) -> DataFrame:
    """Purchase figures of ``month`` (zero rows or one), or of every month when None.

    With every month, a payment only meets links and vouchers of its own month,
    exactly as if each month had been the open month.
    """
    return purchase_totals(
        eligible_payments(payments, month, token, keep_month=True),
        successful_links(links, month, keep_month=True),
        month_vouchers(vouchers, month, keep_month=True),
        month,
    )


def tag_unit(payments: DataFrame, month: OpenMonth, unit: str, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Eligible payments tagged with their unit and month, as the reconciliation reads them."""
    return eligible_payments(payments, month, token).select(
        F.lit(unit).alias("type_trx"), "trx_id", "amount", "item", F.lit(month.start).alias("month")
    )


def unmatched_payments(payments: DataFrame, links: DataFrame, month: OpenMonth, token: str = MERCHANT_TOKEN) -> DataFrame:
    """Eligible payments with no successful link of the month; NULL ids never match."""
    p = eligible_payments(payments, month, token)
    cols = p.columns
    p = p.withColumn("_salt", spread_nulls(F.col("trx_id"), *[F.col(c) for c in cols]))
    lk = successful_links(links, month).select(F.col("trx_id").alias("link_trx_id"), unsalted(F.col("trx_id")).alias("_lsalt"))
    return p.join(lk, (p.trx_id == lk.link_trx_id) & (p._salt == lk._lsalt), "left_anti").select(*cols)


def links_without_voucher(links: DataFrame, vouchers: DataFrame, month: OpenMonth) -> DataFrame:
    """Successful links of the month whose voucher id has no voucher in the month."""
    lk = successful_links(links, month)
    v = month_vouchers(vouchers, month).select(F.col("trx_id").alias("voucher_id"))
    return lk.join(v, lk.t_id == v.voucher_id, "left_anti")


def link_fanout_audit(
    payments: DataFrame, links: DataFrame, vouchers: DataFrame, month: OpenMonth, token: str = MERCHANT_TOKEN
) -> DataFrame:
    """Payment ids that the month's reconciliation counts more than once, and why."""
    k = keyed_chain(
        eligible_payments(payments, month, token),
        successful_links(links, month),
        month_vouchers(vouchers, month),
        [],
    ).where(F.col("trx_id").isNotNull())
    chain_rows = F.col("payment_rows") * F.col("chain_per_payment")
    return k.where(chain_rows > 1).select(
        "trx_id",
        "payment_rows",
        F.coalesce("links", F.lit(0)).alias("link_rows"),
        chain_rows.alias("chain_rows"),
        (F.col("amount_sum") * F.col("chain_per_payment")).alias("counted_amount"),
    )


def payment_rows_per_month(payments: DataFrame) -> DataFrame:
    """Per UTC month: all payment rows, rows with a payment id, and the amount total."""
    return payments.groupBy(utc_month(payments, "updated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("trx_id").alias("with_trx_id"),
        F.sum("amount").alias("amount_sum"),
    )


def voucher_issue_lag(links: DataFrame, vouchers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC month: how long after a successful link its voucher was issued, in seconds.

    Each successful link meets the vouchers of its voucher id in the same month,
    as in the reconciliation. Lags are approximate quantiles (rank error at most
    1/``accuracy``); ``negative_lags`` counts vouchers stamped before their link.
    """
    lk = successful_links(links, None, keep_month=True).select(
        "month", "t_id", F.col("updated_at").alias("linked_at")
    )
    v = month_vouchers(vouchers, None, keep_month=True).select(
        F.col("month").alias("v_month"), F.col("trx_id").alias("voucher_id"), F.col("updated_at").alias("issued_at")
    )
    pairs = lk.join(v, (lk.month == v.v_month) & (lk.t_id == v.voucher_id), "inner")
    lag = (F.unix_micros(F.col("issued_at").cast("timestamp")) - F.unix_micros(F.col("linked_at").cast("timestamp"))) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    out = pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("matched_links"),
        q.alias("_q"),
        F.max(lag).alias("max_lag_s"),
        F.count(F.when(lag < 0, F.lit(1))).alias("negative_lags"),
    )
    return out.select(
        "month",
        "matched_links",
        F.col("_q")[0].alias("median_lag_s"),
        F.col("_q")[1].alias("p90_lag_s"),
        "max_lag_s",
        "negative_lags",
    )


def link_status_mix(links: DataFrame) -> DataFrame:
    """Per UTC month and link status (NULL a status of its own): links and their amounts.

    Shows how much of the bridge sits in failed, pending or unknown states,
    which the reports never count as matches.
    """
    df = links.select(utc_month(links, "updated_at").alias("month"), "status", "amount")
    return df.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("links"), F.sum("amount").alias("link_amount")
    )


def voucher_reissue_audit(
    payments: DataFrame, links: DataFrame, vouchers: DataFrame, token: str = MERCHANT_TOKEN
) -> DataFrame:
    """Voucher ids issued more than once in a UTC month, and what the repeats add to the reports.

    The reconciliation pairs each eligible payment of the month, through each of its
    successful links, with every issue of the voucher id in that month. An id issued ``n``
    times therefore adds ``n - 1`` chain rows to each such pair, and all amounts but the
    first issue's. The first issue is the earliest, and of several at that time the one
    with the smallest amount. Every side is aggregated per key before it meets another.
    """
    first = F.min_by(F.struct("amount"), F.struct("updated_at", "amount"))
    issued = (
        month_vouchers(vouchers, None, keep_month=True)
        .groupBy("month", F.col("trx_id").alias("voucher_id"))
        .agg(
            F.count(F.lit(1)).alias("issues"),
            F.countDistinct("amount").alias("distinct_amounts"),
            F.sum("amount").alias("amount_sum"),
            first.alias("first_issue"),
        )
        .where((F.col("issues") > 1) & F.col("voucher_id").isNotNull())
    )
    paid = payment_keys(eligible_payments(payments, None, token, keep_month=True), ["month"])
    paid = paid.where(F.col("trx_id").isNotNull()).select("month", "trx_id", "payment_rows")
    counted = (
        link_keys(successful_links(links, None, keep_month=True), ["month"])
        .join(paid, ["month", "trx_id"])
        .groupBy("month", F.col("t_id").alias("voucher_id"))
        .agg(F.sum(F.col("links") * F.col("payment_rows")).alias("pairs"))
    )
    pairs = F.coalesce("pairs", F.lit(0))
    extra = F.coalesce("amount_sum", F.lit(0)) - F.coalesce("first_issue.amount", F.lit(0))
    return issued.join(counted, ["month", "voucher_id"], "left").select(
        "month",
        "voucher_id",
        "issues",
        "distinct_amounts",
        "amount_sum",
        pairs.alias("counted_links"),
        (pairs * (F.col("issues") - 1)).alias("extra_chain_rows"),
        (pairs * extra).alias("extra_voucher_amount"),
    )
