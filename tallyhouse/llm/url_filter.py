"""URL filtering by rules and a character language-model ratio.

Rules decide the addresses they fit. Those addresses also train two models of URL text,
one of accepted and one of rejected addresses: variable-order Markov models in which every
context of up to five characters is smoothed with the next shorter one. An address that no
rule fits is judged by the difference of its two log-likelihoods per character, against a
threshold calibrated on decided addresses that the models haven't seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.samples import bounded_sample, fold
from tallyhouse.llm.tables import stored

ORDER = 6
SAMPLE_URLS = 50_000  # decided addresses of each verdict that the models learn from
START, END = "\x02", "\x03"
ALLOW, BLOCK = "allow", "block"
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The host of an address, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *LOWER)


def path_of(url: Column) -> Column:
    """The path of an address, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """What the models read: the host and all that follows it, query and fragment included."""
    return F.concat(host_of(url), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does.

    A rule is a host, with all its subdomains, and the beginning of a path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, _, rest = text.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + rule_host)) & path.startswith("/" + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def grams(text: str) -> Iterator[str]:
    """Every character of a text after each of its contexts, the empty one included."""
    padded = START + text + END
    for i in range(1, len(padded)):
        for start in range(max(0, i - ORDER + 1), i + 1):
            yield padded[start : i + 1]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(grams(text))
        yield pa.RecordBatch.from_pydict({"gram": list(counts), "n": list(counts.values())})


class UrlModel:
    """A variable-order Markov model with Witten-Bell smoothing."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.totals: Counter = Counter()
        self.kinds: Counter = Counter()
        for gram, n in counts.items():
            self.totals[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1

    def log_likelihood(self, text: str) -> float:
        """Mean natural logarithm of the probabilities of a text's characters and its end."""
        padded, total = START + text + END, 0.0
        for i in range(1, len(padded)):
            chance = 1 / 256
            for start in range(i, max(0, i - ORDER + 1) - 1, -1):
                context = padded[start:i]
                if context not in self.totals:
                    break
                kinds = self.kinds[context]
                seen = self.counts.get(padded[start : i + 1], 0)
                chance = (seen + kinds * chance) / (self.totals[context] + kinds)
            total += math.log(chance)
        return total / (len(padded) - 1)


def _ratios(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepted, rejected = map(UrlModel, models.value)
        for batch in batches:
            ratios = [accepted.log_likelihood(t) - rejected.log_likelihood(t) for t in batch.column("address").to_pylist()]
            yield batch.append_column("ratio", pa.array(ratios, pa.float64()))

    return run


def best_threshold(ratios: np.ndarray, accepted: np.ndarray) -> float:
    """The ratio that tells accepted from rejected addresses with the fewest errors per class; 0 without both."""
    if not accepted.any() or accepted.all():
        return 0.0
    order = np.argsort(ratios, kind="stable")
    ratios, accepted = ratios[order], accepted[order]
    missed = np.concatenate(([0], np.cumsum(accepted))) / accepted.sum()
    passed = 1 - np.concatenate(([0], np.cumsum(~accepted))) / (~accepted).sum()
    at = int(np.argmin(missed + passed))
    edges = np.concatenate(([ratios[0] - 1], ratios, [ratios[-1] + 1]))
    return float((edges[at] + edges[at + 1]) / 2)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], sample: int = SAMPLE_URLS) -> DataFrame:
    """``page_id, host, path, rule, verdict, ratio`` for every row of ``pages``.

    The rule's verdict holds where a rule fits, else the models' one; ``ratio`` is the
    models' value, above the threshold for accepted addresses. The models learn from at
    most ``sample`` distinct addresses of each verdict; without decided addresses of both
    kinds, every other address is allowed. A NULL url, or one without ``://``, has an empty
    host and path. NULL or repeated ids are judged like any others, and other input columns
    don't matter. An empty table gives an empty result.
    """
    url = F.col("url")
    parts = pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address")
    )
    rule, decision = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), decision.alias("decision"))
    decided = parts.where("decision is not null").select("address", "decision").distinct()
    learned = {
        v: stored(bounded_sample(decided.where(F.col("decision") == v), "address", sample), f"{v}ed_addresses")
        for v in (ALLOW, BLOCK)
    }
    counts = []
    for rows in learned.values():
        own = rows.where(fold("address", 5) != 0).select("address").mapInArrow(_gram_counts, "gram string, n long")
        counts.append({r["gram"]: r["n"] for r in own.groupBy("gram").agg(F.sum("n").alias("n")).toLocalIterator()})
    models = pages.sparkSession.sparkContext.broadcast(counts)

    unseen = learned[ALLOW].union(learned[BLOCK]).where(fold("address", 5) == 0)
    rows = unseen.mapInArrow(_ratios(models), "address string, decision string, ratio double").collect()
    threshold = best_threshold(np.array([r["ratio"] for r in rows]), np.array([r["decision"] == ALLOW for r in rows], bool))
    judged = parts.mapInArrow(
        _ratios(models),
        "page_id long, host string, path string, address string, rule string, decision string, ratio double",
    )
    model = F.when(F.col("ratio") >= threshold, ALLOW).otherwise(BLOCK) if all(counts) else F.lit(ALLOW)
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("decision", model).alias("verdict"), "ratio"
    )
