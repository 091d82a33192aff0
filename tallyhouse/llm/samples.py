"""Splits by hashed id and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``; a NULL id has none."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones on every run: those whose hashed key is smallest.

    Hashes are spread evenly, so all but about twice ``most`` rows are left out before the
    sort, however many there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(2**40))
    share = min(1.0, (2 * most + 100) / max(rows.count(), 1))
    return rows.where(place <= int(share * 2**40)).orderBy(place, key).limit(most)


def bounded_samples(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """``rows`` with at most ``most`` of each group, chosen as in :func:`bounded_sample`.

    All groups are sampled at once. There must be few of them, such as languages: their sizes are sent to every task.
    """
    place = F.pmod(F.xxhash64(key), F.lit(2**40))
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size"))
    likely = rows.join(F.broadcast(sizes), group).where(place <= (2 * most + 100) / F.col("_size") * 2**40)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(place, key))
    return likely.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_size", "_rank")
