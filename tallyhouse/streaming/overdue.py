"""Paid purchases whose voucher wasn't issued in time, kept current from three streams.

A row of this list can be withdrawn: a voucher that was issued in time may be delivered late.
The list is therefore kept by payment month. Each micro-batch stores its eligible payments,
links and vouchers, works out the months whose list may have changed, and writes those
months anew; a month's newest list counts. A month changes when payments of it arrive, when a
link or voucher reaches one of its payments, or when the clock passes their deadline. The
clock is the latest ``updated_at`` seen in any of the three tables, so the result depends
neither on how rows are batched nor on when the job runs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import accepted, merchant_matches, month_start, next_month_start, utc_month
from tallyhouse.schemas import MERCHANT_TOKEN
from tallyhouse.sources.store import EVERY_MONTH, fold_batches, read_batches, write_batch
from tallyhouse.streaming.jobs import start_stream, tagged
from tallyhouse.streaming.sinks import FOLD_EVERY
from tallyhouse.streaming.sources import fact_stream

STREAMS = ("payments", "voucher_links", "vouchers")
SCHEMAS = {
    "payments": "trx_id bigint, amount bigint, merchant string, updated_at timestamp, month date",
    "voucher_links": "trx_id bigint, t_id bigint",
    "vouchers": "t_id bigint, issued_at timestamp",
    "clock": "latest bigint",
}
LIST_SCHEMA = "trx_id bigint, amount bigint, merchant string, updated_at timestamp, issued_at timestamp"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _batch_tables(batch: DataFrame, token: str) -> dict[str, DataFrame]:
    """What one micro-batch adds to each stored table."""
    rows = {t: batch.where(F.col("source") == t) for t in STREAMS}
    payments = rows["payments"].where(accepted("accepted") & merchant_matches("merchant", token))
    links = rows["voucher_links"].where(accepted("status") & F.col("trx_id").isNotNull())
    return {
        "payments": payments.select("trx_id", "amount", "merchant", "updated_at", utc_month(batch, "updated_at").alias("month")),
        "voucher_links": links.select("trx_id", "t_id").distinct(),
        "vouchers": rows["vouchers"].groupBy(F.col("trx_id").alias("t_id")).agg(F.min("updated_at").alias("issued_at")),
        "clock": batch.agg(F.unix_micros(F.max("updated_at")).alias("latest")),
    }


def _months_between(after: int | None, until: int) -> set[date]:
    """The months of instants later than ``after`` and up to ``until`` (microseconds)."""
    if after is None or after >= until:
        return set()
    month, last = (month_start((_EPOCH + timedelta(microseconds=m)).date()) for m in (after, until))
    found = set()
    while month <= last:
        found.add(month)
        month = next_month_start(month)
    return found


def _writer(spark: SparkSession, folder: str, wait: timedelta, token: str):
    """``foreachBatch`` body of :func:`overdue_vouchers`."""
    wait_micros = wait // timedelta(microseconds=1)

    def stored(table: str, months: list[date] | str | None = None) -> DataFrame:
        found = read_batches(spark, f"{folder}/{table}", months)
        return spark.createDataFrame([], SCHEMAS[table]) if found is None else found

    def run(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        for table, rows in _batch_tables(kept, token).items():
            write_batch(rows, f"{folder}/{table}", batch_id, ["month"] if table == "payments" else None)
        kept.unpersist()

        clocks = stored("clock").groupBy((F.col("batch_id") < batch_id).alias("earlier")).agg(F.max("latest").alias("latest"))
        times = {r.earlier: r.latest for r in clocks.collect()}
        before, latest = times.get(True), max((t for t in times.values() if t is not None), default=None)
        if latest is None:
            return
        deadline = latest - wait_micros  # payments up to then are due

        links, vouchers, payments = stored("voucher_links"), stored("vouchers"), stored("payments", EVERY_MONTH)
        new = F.col("batch_id") == batch_id
        reached = links.where(new).select("trx_id").union(
            links.join(vouchers.where(new).select("t_id"), "t_id", "left_semi").select("trx_id")
        )
        touched = payments.where(new).select("month").union(payments.join(reached, "trx_id", "left_semi").select("month"))
        months = {r.month for r in touched.distinct().collect()}
        months = sorted(months | _months_between(None if before is None else before - wait_micros, deadline))
        if not months:
            return

        due = stored("payments", months).where(F.unix_micros("updated_at") <= deadline)
        issues = links.join(due, "trx_id", "left_semi").select("trx_id", "t_id").distinct().join(vouchers, "t_id")
        first = issues.groupBy("trx_id").agg(F.min("issued_at").alias("issued_at"))
        late = F.col("issued_at").isNull() | (F.unix_micros("issued_at") > F.unix_micros("updated_at") + wait_micros)
        found = due.join(first, "trx_id", "left").where(late)
        rows = found.select("month", F.struct(*[c.split()[0] for c in LIST_SCHEMA.split(", ")]).alias("row"))
        # A row without a payment says that the month was worked out, even if its list is empty now.
        empty = spark.createDataFrame([(m,) for m in months], "month date").select("month", F.lit(None).cast(rows.schema["row"].dataType))
        write_batch(rows.union(empty), f"{folder}/lists", batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            fold_overdue(spark, folder)

    return run


def _current(lists: DataFrame) -> DataFrame:
    """The rows of each month's newest list."""
    newest = lists.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    return lists.join(newest, ["month", "batch_id"]).where("row is not null")


def fold_overdue(spark: SparkSession, folder: str) -> None:
    """Fold the batches of all tables of :func:`overdue_vouchers` into bases."""
    fold_batches(spark, f"{folder}/payments", lambda rows: rows.drop("batch_id").hint("rebalance", "month"), ["month"])
    fold_batches(spark, f"{folder}/voucher_links", lambda rows: rows.select("trx_id", "t_id").distinct())
    fold_batches(spark, f"{folder}/vouchers", lambda rows: rows.groupBy("t_id").agg(F.min("issued_at").alias("issued_at")))
    fold_batches(spark, f"{folder}/clock", lambda rows: rows.agg(F.max("latest").alias("latest")))
    fold_batches(spark, f"{folder}/lists", lambda rows: _current(rows).select("month", "row"))


def overdue_vouchers(
    spark: SparkSession,
    paths: dict[str, str],
    folder: str,
    wait: timedelta = timedelta(hours=24),
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    token: str = MERCHANT_TOKEN,
) -> DataFrame:
    """Eligible payments that had no voucher ``wait`` after they were made, with the time of a later one.

    A payment reaches a voucher through a successful link, whatever their months. Each payment
    row counts, repeats included.
    """
    streams = [tagged(fact_stream(spark, paths[t], t, max_files_per_trigger), t) for t in STREAMS]
    union = streams[0].unionByName(streams[1]).unionByName(streams[2])
    start_stream(union.writeStream.foreachBatch(_writer(spark, folder, wait, token)), folder, trigger_once)
    lists = read_batches(spark, f"{folder}/lists")
    return spark.createDataFrame([], LIST_SCHEMA) if lists is None else _current(lists).select("row.*")
