"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores what was measured and
one bit for each rule that failed. Policies are versioned sets of rules, applied to the
stored bits, so a new policy needs no new pass over the texts, and neither does the
question of what a policy would keep without one of its rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import WordHashes, window_hashes

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
)

# Each rule is the condition under which a document fails it; its bit is its place here.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "long_words": "word_chars > 12 * n_words",
}
BASE = ("few_words", "repeated_passages")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "2": (*BASE, "symbols", "repeated_lines", "capitals", "long_words"),
}


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more."""
    if len(hashes) <= window:
        return 0
    windows = window_hashes(hashes, window)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    edges = np.concatenate((starts, np.zeros(window, np.int64)))
    edges[window:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)[: len(hashes)]))


def measures(text: bytes, cache: WordHashes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    letters = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    lower = int(np.count_nonzero((letters >= ord("a")) & (letters <= ord("z"))))
    upper = int(np.count_nonzero((letters >= ord("A")) & (letters <= ord("Z"))))
    return (
        len(words),
        int(np.count_nonzero(letters & 0xC0 != 0x80)),  # bytes that begin a code point
        sum(text.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(cache.of(words)),
        len(lines),
        lower + upper,
        upper,
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in batches:
        rows = np.array([measures(t.as_py() or b"", cache) for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *MEASURES])


def mask(rules: Sequence[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def failed(rules: Sequence[str]) -> Column:
    """Whether a row of the ledger fails any of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, all measurements and ``failures`` (a bit for each failed rule) for every row.

    A NULL or empty text has no words and no lines. NULL and repeated ids are measured like
    any others, and other input columns don't matter. An empty table gives an empty ledger.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _measured, "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    )
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return rows.withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """The ledger with ``base_failed`` and ``kept`` under one policy."""
    base = failed(BASE)
    return ledger.withColumn("base_failed", base).withColumn("kept", ~base & ~failed(policies[policy]))


def ablation(ledger: DataFrame, policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Documents are first counted for each combination of failures, of which there are at
    most two to the power of the number of rules.
    """
    rules = policies[policy]
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("bits")).count()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules]))
    rows = combinations.select("bits", "count", each.alias("one")).select("bits", "count", "one.*")
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_only_this"),
    )
