"""An idempotent results table for streaming aggregates.

Update-mode aggregations emit, per micro-batch, the new totals of the keys the
batch touched. Each batch's rows are committed as their own attempt under
``batch=<id>``; a batch replayed after a failure commits another attempt with
the same rows, and readers take one committed attempt per batch, so nothing is
counted twice and nothing is ever overwritten. The current result is the
newest row per key, found with ``max_by`` over the batch id, a plain
aggregate that pre-aggregates per task. After every ``FOLD_EVERY`` batches the
writer folds the log into a base, so a read opens the base and a few batches
however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.store import fold_batches, read_batches, write_batch


FOLD_EVERY = 100


def batch_writer(updates_path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing each batch's newest rows per ``keys`` under ``updates_path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_path, batch_id)
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            fold_updates(batch.sparkSession, updates_path, keys)

    return write


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key's newest batch."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, "_row.*")


def fold_updates(spark: SparkSession, updates_path: str, keys: list[str]) -> bool:
    """Fold the batches of an update log into a base that holds the newest row per key."""
    return fold_batches(spark, updates_path, lambda log: newest_rows(log, keys))


def latest_per_key(spark: SparkSession, updates_path: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The newest row per key across all committed batches; empty with ``schema`` before any batch."""
    log = read_batches(spark, updates_path)
    if log is None:
        return spark.createDataFrame([], schema)
    return newest_rows(log, keys).select(*keys, *values)
