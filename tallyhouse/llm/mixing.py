"""Mixing sources to target weights by Poisson replication.

A source whose share should double gets a mean of two copies for each document, one
whose share should halve a mean of one half. Each document's number of copies is drawn
from the Poisson distribution with that mean by inverting it at a number in (0, 1)
hashed from the document's id and a seed, so a rerun or a lost executor gives the same
copies. All copies are then shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 2**53


def poisson_steps(mean: float) -> list[float]:
    """The distribution function at 0, 1, 2, ... up to where double precision ends."""
    steps, total = [], 0.0
    for k in range(int(mean + 12 * math.sqrt(mean)) + 25):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean > 0 else float(k == 0)
        steps.append(min(total, 1.0))
    return steps


def repetition_rates(docs: DataFrame, weights: Mapping[str, float]) -> dict[str | None, float]:
    """Mean copies for each source in ``weights`` and, under None, for all the others.

    Shares are measured in characters of text. Rates keep the total size as it is. The
    sources that aren't listed share what the listed weights leave in proportion to
    their sizes. A weight of a source without text goes to the others.
    """
    if any(w < 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must be 0 or more and add up to 1 at most")
    group = F.when(F.col("source").isin(*weights), F.col("source")) if weights else F.lit(None).cast("string")
    sizes = docs.groupBy(group.alias("group")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    size = {r["group"]: r["size"] for r in sizes.collect() if r["size"]}  # a row for each weight, and one more
    wanted = {g: weights[g] if g is not None else max(0.0, 1 - sum(weights.values())) for g in size}
    total, share = sum(size.values()), sum(wanted.values())
    return {g: (wanted[g] / share) * total / size[g] if share else 1.0 for g in size}


def copies_of(mean: float, draw: Column) -> Column:
    """How many copies a document with the uniform number ``draw`` gets."""
    steps = F.lit(poisson_steps(mean)).cast("array<double>")
    return F.size(F.filter(steps, lambda step: step < draw))


def mix_sources(docs: DataFrame, weights: Mapping[str, float], seed: int = 1, copy: str = "copy") -> DataFrame:
    """``docs`` repeated so that ``source`` shares meet ``weights``, in random order, numbered from 0 in column ``copy``.

    A row without a source, or with one that isn't listed, belongs to the others. A row
    with a NULL id or text is drawn like any other; rows that repeat an id get the same
    number of copies. An input column of the name ``copy`` is replaced. An empty table gives an
    empty result.
    """
    rows = docs.drop(copy)
    rates = repetition_rates(rows, weights)
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DRAWS)) + 0.5) / DRAWS
    number = copies_of(rates.get(None, 1.0), draw)
    for source, rate in rates.items():
        if source is not None:
            number = F.when(F.col("source") == source, copies_of(rate, draw)).otherwise(number)
    counted = rows.withColumn("_copies", number).where("_copies > 0")
    repeated = counted.withColumn(copy, F.explode(F.expr("sequence(0, _copies - 1)"))).drop("_copies")
    place = F.xxhash64("doc_id", copy, F.lit(seed + 1))
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
