"""Stream results stay the same while their batches are folded into bases, and rows can be withdrawn.

All payments, links and vouchers are made up for the tests.
"""

from __future__ import annotations

from datetime import timedelta

import pytest
from golden import ts
from pyspark.sql import functions as F
from tallyhouse.schemas import SCHEMAS
from tallyhouse.sources import store
from tallyhouse.streaming import compaction, jobs as streams, overdue, sinks


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def add(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def test_a_read_after_many_batches_opens_the_base_and_a_few(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 10)
    write = sinks.batch_writer(scratch_dir, ["k"])
    for i in range(34):
        write(spark.createDataFrame([(i % 3, i), (100 + i, i)], "k long, v long").coalesce(1), i)
    log = store.read_batches(spark, scratch_dir)
    assert len({f.rsplit("/", 1)[0] for f in log.inputFiles()}) == 1 + 4
    want = {k: max(i for i in range(34) if i % 3 == k) for k in range(3)} | {100 + i: i for i in range(34)}
    assert dict(bag(sinks.latest_per_key(spark, scratch_dir, ["k"], ["v"], "k long, v long"))) == want


def test_folds_skip_what_is_not_committed_and_ignore_replays(spark, scratch_dir):
    def batch(value, number):
        store.write_batch(spark.createDataFrame([(value,)], "v long").coalesce(1), scratch_dir, number)

    def fold():
        return store.fold_batches(spark, scratch_dir, lambda rows: rows.agg(F.sum("v").alias("v")))

    def total():
        return store.read_batches(spark, scratch_dir).agg(F.sum("v")).first()[0]

    batch(1, 0)
    batch(10, 1)
    before = store.read_batches(spark, scratch_dir)  # a reader that started before the fold
    assert fold() and not fold() and total() == 11
    batch(10, 1)  # replayed after a restart
    batch(100, 2)
    assert before.agg(F.sum("v")).first()[0] == 11 and total() == 111
    # Batch 3 is still being written, while 4 is there: the fold must not stand for 3.
    spark.createDataFrame([(1_000,)], "v long").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch_dir}/batch={3:012d}/run=a"
    )
    batch(10_000, 4)
    assert fold() and total() == 10_111
    batch(1_000, 3)
    assert total() == 11_111 and fold() and total() == 11_111


@pytest.mark.parametrize("folded", [False, True])
def test_live_months_are_right_after_folds_between_batches(spark, data_dir, scratch_dir, folded):
    """Half of each table, a fold, and the other half."""
    from tallyhouse.plans.history import history_backfill
    from tallyhouse.sources.tables import Tables

    facts = ("payments", "voucher_links", "vouchers", "wallet_events")
    t = Tables.read(spark, f"{data_dir}/sf0.001", (*facts, "publishers"))
    job = "stream_live_month_totals"
    for half in (0, 1):
        for table in facts:
            df = getattr(t, table)
            part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == half)
            part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}")
        got = streams.live_month_totals(spark, {n: f"{scratch_dir}/{n}" for n in facts}, t.publishers, f"{scratch_dir}/job")
        if folded:
            compaction.fold_results(spark, job, f"{scratch_dir}/job")
            got = streams.live_month_totals(spark, {n: f"{scratch_dir}/{n}" for n in facts}, t.publishers, f"{scratch_dir}/job")
    assert bag(got) == bag(history_backfill(t))
    assert bag(compaction.results_summary({job: got})) == [(job, got.count(), got.agg(F.sum("purchase")).first()[0])]


def test_a_large_month_is_folded_by_several_tasks(spark, scratch_dir):
    """One month of payments, which is larger than a task's share."""
    rows = spark.range(20_000).selectExpr("DATE'2024-01-01' AS month", "id AS trx_id", "1L AS payment_rows", "id AS amount_sum")
    for batch in (0, 1):
        store.write_batch(rows, f"{scratch_dir}/silver/payments", batch, ["month"])
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        streams.fold_silver(spark, scratch_dir)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    folded = store.read_batches(spark, f"{scratch_dir}/silver/payments", store.EVERY_MONTH)
    assert len(folded.inputFiles()) > 1
    assert folded.agg(F.count("trx_id"), F.sum("payment_rows"), F.sum("amount_sum")).first()[:] == (20_000, 40_000, 2 * sum(range(20_000)))


def test_overdue_payments_are_withdrawn_when_their_voucher_turns_up(spark, scratch_dir):
    paths = {t: f"{scratch_dir}/{t}" for t in overdue.STREAMS}

    def current():
        return bag(overdue.overdue_vouchers(spark, paths, f"{scratch_dir}/job", timedelta(hours=24)))

    first, second = ts("2024-01-31 12:00:00"), ts("2024-03-01 12:00:00")
    add(spark, scratch_dir, "payments", [(1, 10, "a", "IDV", 1, first), (1, 10, "a", "IDV", 1, first), (2, 20, "a", "shop", 1, first), (None, 30, "a", "idv", 1, first)])
    add(spark, scratch_dir, "voucher_links", [(1, 11, 1, 1, first), (9, 91, 1, 1, first)])
    add(spark, scratch_dir, "vouchers", [(91, 1, "v", first)])
    assert current() == []  # the clock hasn't passed any deadline
    add(spark, scratch_dir, "payments", [(3, 40, "a", "IDV", 1, second), (4, 50, "a", "IDV", 1, second)])
    unpaid = [(None, 30, "idv", first.replace(tzinfo=None), None)]
    missing = [(1, 10, "IDV", first.replace(tzinfo=None), None)] * 2
    assert current() == sorted(unpaid + missing, key=repr)  # each payment row counts
    overdue.fold_overdue(spark, f"{scratch_dir}/job")
    # The first voucher was issued in time and delivered late; payment 3 gets one too late.
    late = second + timedelta(hours=30)
    add(spark, scratch_dir, "vouchers", [(11, 1, "v", first + timedelta(hours=24)), (31, 1, "v", late)])
    add(spark, scratch_dir, "voucher_links", [(3, 31, 1, 1, second), (4, 41, 1, 0, second)])
    want = [*unpaid, (3, 40, "IDV", second.replace(tzinfo=None), late.replace(tzinfo=None)), (4, 50, "IDV", second.replace(tzinfo=None), None)]
    assert current() == sorted(want, key=repr)
    assert current() == sorted(want, key=repr)  # a restart without new rows
