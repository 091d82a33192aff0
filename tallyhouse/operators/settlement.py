"""Settling payments against vouchers in groups of ids that links tie together.

A payment may be linked to several vouchers and a voucher to several payments, so amounts
can only be compared for whole groups. Every voucher ties its payments to the smallest
one of them; the groups are the connected components of these ties between payment ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import row_digest
from tallyhouse.operators.reconcile import eligible_payments, successful_links
from tallyhouse.schemas import MERCHANT_TOKEN
from tallyhouse.sources.store import write_table


def connected_groups(ties: DataFrame, folder: str) -> DataFrame:
    """``id, group_id`` for every tied id that isn't the smallest of its group.

    ``ties`` has two BIGINT columns, ``a`` and ``b``. Each round hangs the larger neighbours of
    an id, then the id and its smaller neighbours, on the smallest one it knows. The number
    of rounds grows with the logarithm of a chain's length, and no round has more ties than
    the one before it. Rounds are stored under ``folder``, so a lost executor repeats only one.
    """
    smaller, larger = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    ties = write_table(ties.where("a <> b").select(larger, smaller).distinct(), f"{folder}/ties")
    before = None
    while True:
        state = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return ties.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
        before = state
        around = ties.select("b", F.col("b").alias("near")).union(ties.select("a", "b")).union(ties.select("b", "a"))
        lowest = around.groupBy("b").agg(F.min("near").alias("low"))
        hung = write_table(ties.join(lowest, "b").select("a", F.col("low").alias("b")).distinct(), f"{folder}/larger")
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        others = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ties = write_table(others.union(lowest).distinct(), f"{folder}/smaller")


def _amounts(rows: DataFrame, name: str) -> DataFrame:
    """Per ``trx_id``, the amounts of different rows; exact repeats of a row count once."""
    once = rows.select("trx_id", "amount", row_digest(rows).alias("_row")).distinct()
    return once.groupBy("trx_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias(name))


def settlement_groups(
    payments: DataFrame, links: DataFrame, vouchers: DataFrame, folder: str, token: str = MERCHANT_TOKEN
) -> DataFrame:
    """One row per group with an eligible payment: what was paid, what was issued, and the gap.

    All months count. ``group_id`` is the group's smallest payment id, which may be one that
    only links name. A payment id without links is a group of its own.
    """
    tied = write_table(
        successful_links(links, None).where(F.col("trx_id").isNotNull() & F.col("t_id").isNotNull()).select("trx_id", "t_id").distinct(),
        f"{folder}/links",
    )
    first = tied.groupBy("t_id").agg(F.min("trx_id").alias("first"))
    groups = connected_groups(tied.join(first, "t_id").select(F.col("trx_id").alias("a"), F.col("first").alias("b")), folder)

    eligible = eligible_payments(payments, None, token).where(F.col("trx_id").isNotNull())
    paid = _amounts(eligible, "paid").withColumn("eligible", F.lit(1))
    named = tied.select("trx_id", F.lit(0).cast("bigint").alias("paid"), F.lit(0).alias("eligible"))
    ids = paid.union(named).groupBy("trx_id").agg(F.sum("paid").alias("paid"), F.max("eligible").alias("eligible"))
    issued = _amounts(vouchers, "issued").withColumnRenamed("trx_id", "t_id")
    members = ids.select(
        F.col("trx_id").alias("id"), F.lit(1).alias("payment_ids"), F.lit(0).alias("voucher_ids"), "paid", F.lit(0).alias("issued"), "eligible"
    ).union(
        first.join(issued, "t_id", "left").select(
            F.col("first").alias("id"), F.lit(0), F.lit(1), F.lit(0), F.coalesce("issued", F.lit(0)), F.lit(0)
        )
    )
    total = members.join(groups, "id", "left").groupBy(F.coalesce("group_id", "id").alias("group_id")).agg(
        *[F.sum(c).alias(c) for c in ("payment_ids", "voucher_ids", "paid", "issued", "eligible")]
    )
    return total.where("eligible > 0").select(
        "group_id", "payment_ids", "voucher_ids", "paid", "issued", (F.col("issued") - F.col("paid")).alias("gap")
    )
