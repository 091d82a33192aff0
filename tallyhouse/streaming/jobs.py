"""Streaming versions of the monthly figures, kept current as facts arrive.

Every job keeps its progress in a checkpoint under its own folder and writes
results idempotently, so stopping and restarting it neither loses nor double
counts rows. None uses a watermark: late and back-dated rows count in their
own period however late they arrive, and the state kept per period (a month,
a publisher-day) is one small row, so it stays bounded by the number of
periods rather than by the number of events.

``trigger_once`` runs until every file present at start is consumed and then
stops (``availableNow``); without it the query keeps running and the caller
owns its lifetime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.expressions import accepted, is_redemption, merchant_matches, utc_month
from tallyhouse.operators import reconcile, wallet
from tallyhouse.plans.reports import merge_by_month
from tallyhouse.schemas import MEASURES, MERCHANT_TOKEN, RAW_UNIT
from tallyhouse.sources.store import fold_batches, read_batches, write_batch
from tallyhouse.streaming.sinks import FOLD_EVERY, batch_writer, fold_updates, latest_per_key
from tallyhouse.streaming.sources import fact_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(stream_writer, folder: str, trigger_once: bool) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", f"{folder}/_checkpoint")
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="30 seconds")
    q = w.start()
    if trigger_once:
        q.awaitTermination()
    return q


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def wallet_month_totals(
    spark: SparkSession,
    events_path: str,
    publishers: DataFrame,
    folder: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running monthly redemption and spending totals of accepted events at known publishers.

    Each event meets the static publisher table collapsed to one row per id with
    its listing count, so a publisher listed twice still doubles its events, as
    the batch reports do. The planner broadcasts that table when it is small.
    """
    use_rocksdb(spark)
    events = fact_stream(spark, events_path, "wallet_events", max_files_per_trigger)
    listed = publishers.groupBy("id").agg(F.count(F.lit(1)).alias("listed"))
    ev = events.where(accepted("accepted")).join(listed, events.publisher_id == listed.id, "inner")
    r = is_redemption("product")
    rows = F.col("listed")
    amount = F.col("amount") * F.col("listed")
    agg = ev.groupBy(utc_month(events, "updated_at").alias("month")).agg(
        F.sum(F.when(r, rows).otherwise(F.lit(0))).alias("trx_redeem"),
        F.sum(F.when(r, amount).otherwise(F.lit(0))).alias("rev_redeem"),
        F.sum(F.when(r, F.lit(0)).otherwise(rows)).alias("trx_spend"),
        F.sum(F.when(r, F.lit(0)).otherwise(amount)).alias("rev_spend"),
    )
    updates = f"{folder}/updates"
    start_stream(agg.writeStream.outputMode("update").foreachBatch(batch_writer(updates, ["month"])), folder, trigger_once)
    values = ["trx_redeem", "rev_redeem", "trx_spend", "rev_spend"]
    return latest_per_key(
        spark, updates, ["month"], values, "month date, trx_redeem bigint, rev_redeem bigint, trx_spend bigint, rev_spend bigint"
    )


def payment_month_totals(
    spark: SparkSession,
    payments_path: str,
    folder: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    token: str = MERCHANT_TOKEN,
) -> DataFrame:
    """Running monthly count and amount of accepted payments of the unit's merchants."""
    use_rocksdb(spark)
    pay = fact_stream(spark, payments_path, "payments", max_files_per_trigger)
    eligible = pay.where(accepted("accepted") & merchant_matches("merchant", token))
    agg = eligible.groupBy(utc_month(pay, "updated_at").alias("month")).agg(
        F.count("trx_id").alias("trx_purchase"), F.sum("amount").alias("purchase")
    )
    updates = f"{folder}/updates"
    start_stream(agg.writeStream.outputMode("update").foreachBatch(batch_writer(updates, ["month"])), folder, trigger_once)
    return latest_per_key(
        spark, updates, ["month"], ["trx_purchase", "purchase"], "month date, trx_purchase bigint, purchase bigint"
    )


def daily_publisher_redeem(
    spark: SparkSession,
    events_path: str,
    folder: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily redemption count and amount per publisher, in one-day UTC event-time windows."""
    use_rocksdb(spark)
    events = fact_stream(spark, events_path, "wallet_events", max_files_per_trigger)
    kept = events.where(accepted("accepted") & is_redemption("product") & F.col("publisher_id").isNotNull())
    agg = kept.groupBy("publisher_id", F.window("updated_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("redemptions"), F.sum("amount").alias("amount")
    )
    out = agg.select(
        "publisher_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "redemptions",
        "amount",
    )
    updates = f"{folder}/updates"
    start_stream(out.writeStream.outputMode("update").foreachBatch(batch_writer(updates, ["publisher_id", "window_start"])), folder, trigger_once)
    return latest_per_key(
        spark,
        updates,
        ["publisher_id", "window_start"],
        ["window_end", "redemptions", "amount"],
        "publisher_id bigint, window_start timestamp, window_end timestamp, redemptions bigint, amount bigint",
    )


def event_dedup(
    spark: SparkSession,
    events_path: str,
    folder: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each distinct wallet event once, however far apart its copies arrive.

    Exact deduplication keeps every distinct row seen so far in the state store,
    spread over the shuffle partitions by a hash of the row; RocksDB keeps it on
    local disk. The Parquet file sink commits each batch once through its own
    log, so a restart never emits a row twice.
    """
    use_rocksdb(spark)
    events = fact_stream(spark, events_path, "wallet_events", max_files_per_trigger)
    distinct = events.dropDuplicates(list(events.columns))
    out = f"{folder}/events"
    start_stream(distinct.writeStream.outputMode("append").format("parquet").option("path", out), folder, trigger_once)
    if not _exists(spark, f"{out}/_spark_metadata"):
        # A continuous query that has not committed its first batch yet.
        return spark.createDataFrame([], events.schema)
    return spark.read.parquet(out).select(*events.columns)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


FACT_STREAM_COLUMNS: dict[str, str] = {
    "trx_id": "bigint",
    "t_id": "bigint",
    "amount": "bigint",
    "merchant": "string",
    "accepted": "int",
    "status": "int",
    "publisher_id": "bigint",
    "product": "string",
    "updated_at": "timestamp",
}


def tagged(df: DataFrame, source: str) -> DataFrame:
    cols = [
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in FACT_STREAM_COLUMNS.items()
    ]
    return df.select(F.lit(source).alias("source"), *cols)


UPDATE_SCHEMA = "type string, month date, " + ", ".join(f"{m} bigint" for m in MEASURES)

# Per-key aggregates each micro-batch stores, with the schema of an empty table.
_SILVER_SCHEMAS: dict[str, str] = {
    "payments": "month date, trx_id bigint, payment_rows bigint, amount_sum bigint",
    "voucher_links": "month date, trx_id bigint, t_id bigint, links bigint",
    "vouchers": "month date, voucher_id bigint, n_vouchers bigint, voucher_sum bigint",
    "wallet_events": "month date, publisher_id bigint, redeem boolean, events bigint, amount_sum bigint",
}


def fold_silver(spark: SparkSession, folder: str) -> None:
    """Fold the per-key aggregates and the update log of :func:`live_month_totals` into bases."""
    for table, schema in _SILVER_SCHEMAS.items():
        columns = [c.split()[0] for c in schema.split(", ")]
        sums = columns[-2:] if table != "voucher_links" else columns[-1:]
        keys = [c for c in columns if c not in sums]

        def added(rows: DataFrame, keys=keys, sums=sums) -> DataFrame:
            return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).hint("rebalance", "month")

        fold_batches(spark, f"{folder}/silver/{table}", added, ["month"])
    fold_updates(spark, f"{folder}/updates", ["month"])


def _batch_groups(batch: DataFrame, token: str) -> DataFrame:
    """One micro-batch's rows that count, collapsed per table, month and ids in a single pass."""
    source = F.col("source")
    counts = (
        F.when(source == "payments", accepted("accepted") & merchant_matches("merchant", token))
        .when(source == "voucher_links", accepted("status") & F.col("trx_id").isNotNull())
        .when(source == "wallet_events", accepted("accepted") & F.col("publisher_id").isNotNull())
        .otherwise(F.lit(True))
    )
    redeem = F.when(source == "wallet_events", is_redemption("product")).alias("redeem")
    keys = ["source", utc_month(batch, "updated_at").alias("month"), "trx_id", "t_id", "publisher_id", redeem]
    return batch.where(counts).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))


def _batch_aggregates(groups: DataFrame) -> dict[str, DataFrame]:
    """The per-key aggregates the live month needs, from :func:`_batch_groups`."""
    columns = {
        "payments": ["month", "trx_id", F.col("n").alias("payment_rows"), F.col("total").alias("amount_sum")],
        "voucher_links": ["month", "trx_id", "t_id", F.col("n").alias("links")],
        "vouchers": ["month", F.col("trx_id").alias("voucher_id"), F.col("n").alias("n_vouchers"), F.col("total").alias("voucher_sum")],
        "wallet_events": ["month", "publisher_id", "redeem", F.col("n").alias("events"), F.col("total").alias("amount_sum")],
    }
    return {table: groups.where(F.col("source") == table).select(*c) for table, c in columns.items()}


def _silver_writer(spark: SparkSession, folder: str, publishers: DataFrame, unit: str, token: str):
    """``foreachBatch`` body of :func:`live_month_totals`.

    1. Collapse the batch to per-key aggregates (eligible payments per payment
       id, successful links per payment and voucher id, vouchers per voucher id,
       accepted events per publisher and class) and commit each under
       ``silver/<table>/batch=<id>``, partitioned by month; a replayed batch
       commits another attempt and readers take one attempt per batch.
    2. Recompute the months the batch touched from those aggregates, reading
       only the touched month partitions, and commit them under
       ``updates/batch=<id>``.

    The measures are linear in the aggregates, so partial rows of several
    batches for one key add up exactly as the raw rows would.
    """
    silver = f"{folder}/silver"
    updates = f"{folder}/updates"

    def run(batch: DataFrame, batch_id: int) -> None:
        groups = _batch_groups(batch, token).persist()
        months = [r.month for r in groups.select("month").distinct().collect()]
        for table, agg in _batch_aggregates(groups).items():
            write_batch(agg, f"{silver}/{table}", batch_id, partition_by=["month"])
        groups.unpersist()
        if not months:
            return
        parts = {}
        for table, schema in _SILVER_SCHEMAS.items():
            cols = [c.split()[0] for c in schema.split(", ")]
            stored = read_batches(spark, f"{silver}/{table}", months)
            if stored is None:
                parts[table] = spark.createDataFrame([], schema)
            else:
                parts[table] = stored.where(F.col("month").isin(months)).select(*cols)
        vouchers = parts["vouchers"].groupBy("month", "voucher_id").agg(
            F.sum("n_vouchers").alias("n_vouchers"), F.sum("voucher_sum").alias("voucher_sum")
        )
        chain = reconcile.chain_from_keys(parts["payments"], vouchers, parts["voucher_links"], ["month"])
        purchases = reconcile.chain_month_totals(chain)
        wallet_rows = wallet.totals_from_groups(parts["wallet_events"], publishers, F.col("month"))
        rows = merge_by_month(purchases, wallet_rows).select(F.lit(unit).alias("type"), "month", *MEASURES)
        write_batch(rows, updates, batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            fold_silver(spark, folder)

    return run


def live_month_totals(
    spark: SparkSession,
    paths: dict[str, str],
    publishers: DataFrame,
    folder: str,
    trigger_once: bool = True,
    max_files_per_trigger: int | None = None,
    unit: str = RAW_UNIT,
    token: str = MERCHANT_TOKEN,
) -> DataFrame:
    """The raw unit's monthly measures while payments, links, vouchers and events stream in.

    The four streams are unioned into one query, so their rows arrive in any
    interleaving. Instead of stream-stream joins, which would need watermarks and
    would drop a link arriving long after its payment, each micro-batch stores
    its rows as per-key aggregates in month-partitioned tables and recomputes
    the months it touched from those aggregates: events shrink to one row per
    (month, publisher, class) per batch, and repeated payment or voucher ids to
    one row each. The result equals the backfill of every month however the
    rows were batched or ordered.
    """
    streams = [
        tagged(fact_stream(spark, paths[t], t, max_files_per_trigger), t)
        for t in ("payments", "voucher_links", "vouchers", "wallet_events")
    ]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    writer = union.writeStream.foreachBatch(_silver_writer(spark, folder, publishers, unit, token))
    start_stream(writer, folder, trigger_once)
    values = ["type", *MEASURES]
    out = latest_per_key(spark, f"{folder}/updates", ["month"], values, UPDATE_SCHEMA)
    return out.select("type", "month", *MEASURES)
