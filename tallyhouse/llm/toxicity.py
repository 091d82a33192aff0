"""Toxicity by class-conditional Kneser-Ney models.

Two models predict the next character of a word from the four before it: one is counted
on toxic documents and one on ordinary ones. Both back off to the same continuation
counts, gathered over both classes, so an expression that neither class knows speaks for
neither. A passage's value is the difference of its two log-likelihoods divided by its
number of words; a document is as toxic as its most toxic passage, which keeps long
documents from hiding a short insult. A logistic curve, fitted on labelled documents that
the counts haven't seen, turns the values into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tallyhouse.llm.samples import bounded_sample, fold
from tallyhouse.llm.tables import stored

ORDER = 5
DISCOUNT = 0.75
PASSAGE_WORDS = (8, 40)
SAMPLE_DOCUMENTS = 12_000  # labelled documents of each class that the models learn from
THRESHOLD = 0.3
START, END = "\x02", "\x03"
PADDING = START * (ORDER - 1)


def plain(word: bytes) -> str:
    """A word as the models see it: lower case, without the characters around its letters."""
    return word.decode("utf-8", "replace").lower().strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def grams(word: str) -> list[str]:
    padded = PADDING + word + END
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[int, Counter] = defaultdict(Counter)
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words[toxic].update((text or b"").split())
        for toxic, found in words.items():
            counts: Counter = Counter()
            for word, n in found.items():
                for gram in grams(plain(word)):
                    counts[gram] += n
            yield pa.RecordBatch.from_pydict(
                {"toxic": pa.array([toxic] * len(counts), pa.int32()), "gram": list(counts), "n": list(counts.values())}
            )


def log_ratios(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """What each character sequence adds to log P(toxic) - log P(ordinary).

    ``counts`` has the ordinary and the toxic count of every sequence. The result also
    holds, under each context alone, what a character unseen after it adds: there both
    models use the shared backoff, and only its weight differs.
    """
    before: dict[str, set] = defaultdict(set)  # sequences without their first character: characters seen before
    for gram in counts:
        for k in range(1, ORDER):
            before[gram[k:]].add(gram[k - 1])
    continued, kinds = Counter(), Counter()
    for rest, seen in before.items():
        continued[rest[:-1]] += len(seen)
        kinds[rest[:-1]] += 1

    known: dict[str, float] = {}

    def backoff(rest: str) -> float:
        """Probability of the last character after the others, from continuation counts."""
        if rest not in known:
            context, lower = rest[:-1], backoff(rest[1:]) if len(rest) > 1 else 1 / 256
            total = continued[context]
            own = max(len(before.get(rest, ())) - DISCOUNT, 0) / total
            known[rest] = own + DISCOUNT * kinds[context] / total * lower
        return known[rest]

    totals = [Counter(), Counter()]
    types = [Counter(), Counter()]
    for gram, pair in counts.items():
        for c in (0, 1):
            totals[c][gram[:-1]] += pair[c]
            types[c][gram[:-1]] += pair[c] > 0

    def weight(c: int, context: str) -> float:
        n = totals[c][context]
        return DISCOUNT * types[c][context] / n if n else 1.0

    ratios = {context: math.log(weight(1, context) / weight(0, context)) for context in totals[0] | totals[1]}
    for gram, pair in counts.items():
        context, low = gram[:-1], backoff(gram[1:])
        chance = [
            max(pair[c] - DISCOUNT, 0) / max(totals[c][context], 1) + weight(c, context) * low for c in (0, 1)
        ]
        ratios[gram] = math.log(chance[1] / chance[0])
    return ratios


class WordRatios(dict):
    """Log-likelihood ratio of a word, remembered up to a number of words."""

    def __init__(self, ratios: dict[str, float], limit: int = 300_000):
        super().__init__()
        self.ratios, self.limit = ratios, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        ratios, text = self.ratios, plain(word)
        value = 0.0
        if text:
            for gram in grams(text):
                known = ratios.get(gram)
                value += ratios.get(gram[:-1], 0.0) if known is None else known
        self[word] = value
        return value


def passage_values(ratios: np.ndarray) -> list[float]:
    """The highest length-normalised ratio of any passage, for each passage length, then of the whole text."""
    if not len(ratios):
        return [0.0] * (len(PASSAGE_WORDS) + 1)
    again = np.concatenate(([False], ratios[1:] == ratios[:-1]))  # a word said again at once adds no evidence
    total = np.concatenate(([0.0], np.cumsum(np.where(again, 0.0, ratios))))
    best = [float((total[min(w, len(ratios)) :] - total[: -min(w, len(ratios))]).max()) / w for w in PASSAGE_WORDS]
    return [*best, float(total[-1]) / max(len(ratios), PASSAGE_WORDS[0])]


def _values(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordRatios(model.value)
        for batch in batches:
            values = []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                values.append(passage_values(np.fromiter(map(known.__getitem__, words), float, len(words))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["row", "passages"]
            )

    return run


def fitted_curve(values: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression (the last one is the constant), by Newton's method."""
    x = np.column_stack([values, np.ones(len(values))])
    weights = np.zeros(x.shape[1])
    if 0 < labels.sum() < len(labels):
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (labels - p) - 0.01 * weights
            weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(len(weights)), slope)
    else:
        weights[-1] = -20.0 if not labels.sum() else 20.0
    return weights


def score_rows(docs: DataFrame, labels: DataFrame, columns: Sequence[str], sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``row`` (a struct of ``columns``) and ``score`` for every row of ``docs``; see :func:`toxicity_scores`."""
    spark = docs.sparkSession
    text = F.col("text").cast("binary").alias("text")
    usable = labels.where((fold("doc_id", 4) != 2) & F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    chosen = bounded_sample(usable.where("toxic = 1"), "doc_id", sample).union(
        bounded_sample(usable.where("toxic = 0"), "doc_id", sample)
    )
    learned = stored(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id"), "labelled_texts")
    part = fold("doc_id", 5)
    counted = learned.where(part != 0).select("toxic", "text").mapInArrow(_gram_counts, "toxic int, gram string, n long")
    per_class = [F.coalesce(F.sum(F.when(F.col("toxic") == c, F.col("n"))), F.lit(0)).alias(f"n{c}") for c in (0, 1)]
    counts = {r["gram"]: (r["n0"], r["n1"]) for r in counted.groupBy("gram").agg(*per_class).toLocalIterator()}
    model = spark.sparkContext.broadcast(log_ratios(counts))

    unseen = learned.where(part == 0).select("toxic", "text").mapInArrow(_values(model), "row int, passages array<double>")
    rows = unseen.collect()
    width = len(PASSAGE_WORDS) + 1
    weights = fitted_curve(
        np.array([r["passages"] for r in rows], float).reshape(-1, width), np.array([r["row"] for r in rows], float)
    )
    logit = F.lit(float(weights[-1]))
    for i in range(width):
        logit = logit + F.col("passages")[i] * float(weights[i])
    row = F.struct(*columns).alias("row")
    schema = StructType(docs.select(row).schema.fields).add("passages", ArrayType(DoubleType()))
    return (
        docs.select(row, text)
        .mapInArrow(_values(model), schema)
        .select("row", (1 / (1 + F.exp(-logit))).alias("score"))
    )


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, threshold: float = THRESHOLD
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL is ignored). One of four folds of
    ids is held out and never learned from; at most ``sample`` documents of each class are.
    A NULL or empty text is scored as one without any evidence, and a row with a NULL id
    isn't held out. Rows that repeat an id are scored separately. Without labels of both
    classes, every score is near 0 or near 1, as the labels there are say. Other input
    columns don't matter. An empty table gives an empty result.
    """
    return score_rows(docs, labels, ["doc_id"], sample).select(
        "row.doc_id",
        F.coalesce(fold("row.doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""
    return score_rows(docs, labels, docs.columns).where(F.col("score") < threshold).select("row.*")
