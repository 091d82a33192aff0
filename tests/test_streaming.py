"""Streaming jobs equal their batch counterparts, however the input is batched or restarted.

Each test splits a table into several files in table order, streams the first
files, stops, adds the rest and restarts from the saved checkpoint.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import reconcile, wallet
from tallyhouse.plans import history
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming import jobs as streams


def split_files(spark, src: str, folder: str, parts: int) -> list:
    """Write ``src``'s rows in table order as ``parts`` files; return a writer per part."""
    df = spark.read.parquet(src).coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    step = n // parts + 1

    def writer(k):
        def write():
            part = df.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
            part.coalesce(1).write.mode("append").parquet(folder)

        return write

    return [writer(k) for k in range(parts)]


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_wallet_month_totals_survive_restart(spark, sf, scratch_dir):
    src = f"{scratch_dir}/events"
    parts = split_files(spark, f"{sf}/wallet_events.parquet", src, 4)
    pubs = Tables.read(spark, sf, ("publishers",)).publishers
    for w in parts[:2]:
        w()
    streams.wallet_month_totals(spark, src, pubs, f"{scratch_dir}/job", max_files_per_trigger=1)
    for w in parts[2:]:
        w()
    got = streams.wallet_month_totals(spark, src, pubs, f"{scratch_dir}/job", max_files_per_trigger=1)
    t = Tables.read(spark, sf, ("wallet_events", "publishers"))
    want = wallet.wallet_totals(t.wallet_events, t.publishers, None)
    assert bag(got) == bag(want.select(*got.columns))


def test_payment_month_totals_survive_restart(spark, sf, scratch_dir):
    src = f"{scratch_dir}/payments"
    parts = split_files(spark, f"{sf}/payments.parquet", src, 3)
    parts[0]()
    streams.payment_month_totals(spark, src, f"{scratch_dir}/job", max_files_per_trigger=1)
    parts[1]()
    parts[2]()
    got = streams.payment_month_totals(spark, src, f"{scratch_dir}/job", max_files_per_trigger=1)
    p = Tables.read(spark, sf, ("payments",)).payments
    e = reconcile.eligible_payments(p, None, keep_month=True)
    want = e.groupBy("month").agg(F.count("trx_id").alias("trx_purchase"), F.sum("amount").alias("purchase"))
    assert bag(got) == bag(want)


def test_event_dedup_emits_each_distinct_row_once(spark, sf, scratch_dir):
    src = f"{scratch_dir}/events"
    events = spark.read.parquet(f"{sf}/wallet_events.parquet")
    parts = split_files(spark, f"{sf}/wallet_events.parquet", src, 3)
    parts[0]()
    streams.event_dedup(spark, src, f"{scratch_dir}/job", max_files_per_trigger=1)
    parts[1]()
    parts[2]()
    # Copies arriving far apart: the first file again, as a late re-delivery.
    parts[0]()
    got = streams.event_dedup(spark, src, f"{scratch_dir}/job", max_files_per_trigger=1)
    assert got.count() == events.distinct().count()
    assert got.distinct().count() == got.count()


def test_daily_publisher_redeem_matches_batch(spark, sf, scratch_dir):
    src = f"{scratch_dir}/events"
    parts = split_files(spark, f"{sf}/wallet_events.parquet", src, 3)
    for w in parts:
        w()
    got = streams.daily_publisher_redeem(spark, src, f"{scratch_dir}/job", max_files_per_trigger=1)
    e = Tables.read(spark, sf, ("wallet_events",)).wallet_events
    from tallyhouse.functions.expressions import accepted, is_redemption

    kept = e.where(accepted("accepted") & is_redemption("product") & F.col("publisher_id").isNotNull())
    want = kept.groupBy("publisher_id", F.window("updated_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("amount").alias("amount")
    ).select("publisher_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "redemptions", "amount")
    assert bag(got) == bag(want)


def test_live_month_totals_equal_the_backfill(spark, sf, scratch_dir):
    tables = ("payments", "voucher_links", "vouchers", "wallet_events")
    writers = {t: split_files(spark, f"{sf}/{t}.parquet", f"{scratch_dir}/{t}", 2) for t in tables}
    paths = {t: f"{scratch_dir}/{t}" for t in tables}
    pubs = Tables.read(spark, sf, ("publishers",)).publishers
    # Links and vouchers first, their payments later: matches must still be found.
    for t in ("voucher_links", "vouchers", "wallet_events"):
        writers[t][0]()
    writers["payments"][1]()
    streams.live_month_totals(spark, paths, pubs, f"{scratch_dir}/job")
    writers["payments"][0]()
    for t in ("voucher_links", "vouchers", "wallet_events"):
        writers[t][1]()
    got = streams.live_month_totals(spark, paths, pubs, f"{scratch_dir}/job")
    want = history.history_backfill(Tables.read(spark, sf, ("payments", "voucher_links", "vouchers", "wallet_events", "publishers")))
    assert bag(got) == bag(want)


def test_a_replaced_single_file_is_read_anew(spark, sf, scratch_dir):
    import shutil

    from tallyhouse import jobs

    path = f"{scratch_dir}/payments.parquet"
    # The second file's rows are those of the odd-numbered payments only.
    half = f"{scratch_dir}/half"
    spark.read.parquet(f"{sf}/payments.parquet").where("trx_id % 2 = 1").coalesce(1).write.parquet(half)
    shutil.copyfile(f"{sf}/payments.parquet", path)
    whole = bag(jobs.stream_payment_month_totals(spark, scratch_dir))
    part = next(p for p in spark.read.parquet(half).inputFiles()).removeprefix("file://")
    shutil.copyfile(part, path)
    p = Tables.read(spark, scratch_dir, ("payments",)).payments
    want = reconcile.eligible_payments(p, None, keep_month=True).groupBy("month").agg(F.count("trx_id"), F.sum("amount"))
    got = bag(jobs.stream_payment_month_totals(spark, scratch_dir))
    assert got == bag(want) != whole
