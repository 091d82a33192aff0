"""Intermediate tables and Bloom filters shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.store import shared_root, write_table

PAGE_BITS = 2**15  # bits in one of Spark's bitmaps


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return it read back.

    This cuts the lineage: later steps, and reruns after a lost executor, read the
    files instead of computing ``df`` again.
    """
    return write_table(df, f"{shared_root(df.sparkSession)}/tallyhouse/corpus/{name}")


def filter_bits(keys: int, bits_per_key: int = 16, largest: int = 2**28) -> int:
    """Size of a Bloom filter for ``keys`` keys: a power of two, at most ``largest`` (32 MB).

    Beyond about 17 million keys the filter lets more strangers through; it never
    misses a key.
    """
    wanted = max(keys * bits_per_key, PAGE_BITS)
    return min(1 << (wanted - 1).bit_length(), largest)


def key_slots(key: Column, bits: int) -> tuple[Column, Column]:
    """The two positions of a 64-bit ``key`` in a filter of ``bits`` bits."""
    return F.pmod(key, F.lit(bits)), F.pmod(F.xxhash64(key), F.lit(bits))


def packed_filter(slots: DataFrame, bits: int) -> Column:
    """The positions in column ``slot`` as one array of bitmaps, for :func:`in_filter`.

    Each task first folds its positions into bitmaps of 4 KB, so what is gathered is
    bounded by the filter's size, not by the number of rows.
    """
    found = slots.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1)).alias("bitmap")
    )
    pages = slots.sparkSession.range(1, bits // PAGE_BITS + 1).select(F.col("id").alias("page"))
    packed = pages.join(found, "page", "left").agg(
        F.sort_array(F.collect_list(F.struct("page", "bitmap"))).alias("pages")
    )
    return packed.select("pages.bitmap").scalar()


def in_filter(packed: Column, slot: Column) -> Column:
    """Whether position ``slot`` is set in ``packed``."""
    page = F.get(packed, F.floor(slot / PAGE_BITS).cast("int"))
    place = F.pmod(slot, F.lit(PAGE_BITS))
    byte = F.conv(F.hex(F.substring(page, F.floor(place / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, F.pmod(place, F.lit(8)).cast("int")).bitwiseAND(1)
    return F.coalesce(bit == 1, F.lit(False))


def members_filter(members: DataFrame, key: str) -> Column:
    """A test on column ``key``: true for every value of ``members``, rarely for others."""
    bits = filter_bits(members.count())
    slots = members.select(F.explode(F.array(*key_slots(F.xxhash64(key), bits))).alias("slot"))
    packed = packed_filter(slots, bits)
    first, second = key_slots(F.xxhash64(key), bits)
    return in_filter(packed, first) & in_filter(packed, second)


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``dropped``; only possible matches are shuffled."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped_ids")
    possible = members_filter(ids, "doc_id")
    return docs.where(~possible).union(docs.where(possible).join(ids, "doc_id", "left_anti").select(*docs.columns))
