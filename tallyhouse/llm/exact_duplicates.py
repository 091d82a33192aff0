"""Exact duplicates by two passes over the texts and a Bloom filter between them.

The first pass counts how often each filter position is hit and keeps the positions
hit twice or more. The second pass tests every row: a text that occurs twice always
passes the test. Only the rows that pass are shuffled, grouped by SHA-256 and
compared; all others go straight to the result as their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import filter_bits, in_filter, key_slots, packed_filter, stored

VERDICT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def _verdicts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts with the verdicts under names of their own: texts found once, and the others."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = filter_bits(docs.count())
    key = F.xxhash64(text)
    hits = docs.select(F.explode(F.array(*key_slots(key, bits))).alias("slot")).groupBy("slot").count()
    repeated = packed_filter(hits.where("count > 1").select("slot"), bits)
    first, second = key_slots(key, bits)
    tested = docs.withColumn("_suspect", in_filter(repeated, first) & in_filter(repeated, second))
    digest = F.sha2(text.cast("binary"), 256)

    alone = tested.where(~F.col("_suspect")).select(
        *docs.columns,
        F.col("doc_id").alias("_keep_id"),
        F.lit(1).cast("long").alias("_group_size"),
        F.lit(True).alias("_kept"),
        digest.alias("_text_sha256"),
    )
    suspects = tested.where("_suspect").drop("_suspect").withColumn("_text_sha256", digest)
    groups = stored(
        suspects.groupBy("_text_sha256").agg(F.max("doc_id").alias("_keep_id"), F.count("*").alias("_group_size")),
        "equal_texts",
    )
    kept = F.col("doc_id").eqNullSafe(F.col("_keep_id")).alias("_kept")
    judged = suspects.join(groups, "_text_sha256").select(*docs.columns, "_keep_id", "_group_size", kept, "_text_sha256")
    return alone, judged


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``keep_id, group_size, kept, text_sha256``, one row per input row.

    Texts are equal when their bytes are; a NULL text counts as an empty one. Of equal
    texts the row with the largest ``doc_id`` stays, and a NULL id is smaller than any
    other. Rows that repeat an id and its text get the same verdict. Input columns named
    like a result column are replaced. An empty table gives an empty result.
    """
    rows = docs.drop(*VERDICT_COLUMNS)
    alone, judged = _verdicts(rows)
    return alone.unionByName(judged).select(*rows.columns, *(F.col(f"_{c}").alias(c) for c in VERDICT_COLUMNS))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns; rows that repeat an id and its text leave one, too."""
    alone, judged = _verdicts(docs)
    return alone.unionByName(judged.where("_kept").dropDuplicates(["_text_sha256"])).select(*docs.columns)
