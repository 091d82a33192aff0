"""Language identification by rank-order profiles of character n-grams.

A language's profile lists the n-grams of one to three characters that are most frequent
in its training texts. A document's own most frequent n-grams are compared with each
profile: every n-gram adds how far its two ranks are apart, or the profile's full length
if the profile lacks it. The language with the smallest sum is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.samples import bounded_samples, fold

PROFILE_SIZE = 400
SAMPLE_DOCUMENTS = 2_000  # training documents of each language
UNKNOWN = "und"
LETTERS = 2**18  # Unicode has no letters beyond
BITS, PAIR, TRIPLE = np.uint64(18), np.uint64(1 << 60), np.uint64(2 << 60)


def letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(LETTERS)], np.uint64)


def frequent_grams(text: str | None, letters: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, or the ``most`` frequent ones, and their counts; none without a letter.

    The most frequent ones come first, ties in order of code. Letters are in lower
    case, and each run of other characters counts as one word gap.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    codes = letters[np.where(points < LETTERS, points, 0)]
    codes = np.trim_zeros(codes[(codes > 0) | (np.roll(codes, 1) > 0)])
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.pad(codes, 1)
    pairs = codes[:-1] << BITS | codes[1:]
    triples = pairs[:-1] << BITS | codes[2:]
    found, counts = np.unique(np.concatenate((codes[codes > 0], pairs | PAIR, triples | TRIPLE)), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:most]
    return found[order], counts[order]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = letter_table()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found, counts = frequent_grams(text, letters)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(found), pa.string()), "gram": found.view(np.int64), "n": counts}
            )


def nearest_profile(found: np.ndarray, grams: np.ndarray, ranks: np.ndarray, size: int) -> tuple[int, float]:
    """The profile nearest to a document's n-grams (most frequent first), and how clearly it is.

    ``grams`` are the sorted n-grams of all profiles, ``ranks`` has their rank in each
    profile, and ``size`` where a profile lacks one. The second value is 0 where another
    profile is as near and 1 where all others have nothing in common with the document.
    """
    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
    known = grams[at] == found
    apart = np.abs(ranks[at] - np.arange(len(found))[:, None])
    apart = np.where(known[:, None] & (ranks[at] < size), apart, size)
    distance = apart.sum(axis=0)
    best = int(distance.argmin())
    others = np.delete(distance, best)
    return best, float(1 - distance[best] / max(others.min(), 1)) if len(others) else 1.0


def _predicted(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        names, grams, ranks = model.value
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                found, _ = frequent_grams(text.as_py(), letters, PROFILE_SIZE)
                if len(found) and names:
                    best, score = nearest_profile(found, grams, ranks, PROFILE_SIZE)
                    langs.append(names[best])
                    scores.append(score)
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return run


def language_profiles(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages of ``docs``, all n-grams of their profiles (sorted) and the ranks in each profile."""
    usable = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", "text")
    ids = bounded_samples(usable.select("doc_id", "lang"), "lang", "doc_id", sample)
    chosen = usable.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").select("lang", "text")
    counts = chosen.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top: dict[str, list[int]] = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        top.setdefault(r["lang"], []).append(r["gram"])
    langs, profiles = list(top), list(top.values())
    grams = np.array(sorted({g for p in profiles for g in p}), np.uint64)
    ranks = np.full((len(grams), len(langs)), PROFILE_SIZE)
    for i, profile in enumerate(profiles):
        ranks[np.searchsorted(grams, np.array(profile, np.uint64)), i] = np.arange(len(profile))
    return langs, grams, ranks


def identify_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    One of five folds of ids is held out; the profiles come from at most ``sample``
    documents of each language in the others. A text that is NULL or has no letter is
    ``und`` with score 0, as is every text if no document has a language. A row with a NULL
    id isn't held out and never learned from; rows that repeat an id are predicted
    separately. Other input columns don't matter. An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(language_profiles(docs.where(fold("doc_id", 5) != 0), sample))
    found = docs.select("doc_id", "text").mapInArrow(_predicted(model), "doc_id long, lang_pred string, score double")
    return found.select(
        "doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
