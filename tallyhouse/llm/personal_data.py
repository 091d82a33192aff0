"""Personal data by patterns and a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A
semi-Markov conditional random field adds what they miss, such as phone numbers without a
plus sign. It looks at groups of neighbouring words that hold a digit or an ``@``, scores
every run of up to ``LONGEST`` words as a whole for every kind, and chooses boundaries and
kinds together by dynamic programming. It learns from what the patterns find, and from the
same phone numbers with their plus sign removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.samples import bounded_sample

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LONGEST = 5
SAMPLE_GROUPS = 4_000  # groups of words that the model learns from
LEARNED_WORDS = 4 * LONGEST  # longest group of words that it learns from
SURE = 3.0  # natural logarithm of the odds from which an added span counts

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; the look-behind keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def passes_luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each is sought around its ``@``."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", domain.end() if domain else at + 1)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then by kind."""
    if not _SIGNS.search(text):
        return []
    spans = [(start, 0, end) for start, end in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(spans)


def word_groups(text: str) -> Iterator[list[tuple[int, int]]]:
    """Groups of neighbouring words with a digit or an ``@``, without punctuation around them."""
    group: list[tuple[int, int]] = []
    for m in re.finditer(r"\S+", text):
        if _SIGNS.search(m[0]):
            bare = m[0].rstrip(".,;:!?\"'")
            start = m.start() + len(bare) - len(bare.lstrip("\"'"))
            group.append((start, m.start() + len(bare)))
        elif group:
            yield group
            group = []
    if group:
        yield group


def features(text: str) -> list[float]:
    """What the model knows of a run of words as a whole."""
    digits = digits_of(text)
    n, letters = len(digits), any(c.isalpha() for c in text)
    parts = text.split(".")
    return [
        1, " " in text, letters, "@" in text, n < 7, 7 <= n < 10, 10 <= n < 12, 12 <= n < 16, n == 16, n > 16,
        text[0] == "+", "(" in text and ")" in text, "-" in text, len(text) > n + 8,
        len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts),
        12 <= n <= 19 and passes_luhn(digits), bool(_DOMAIN.fullmatch(text.partition("@")[2])),
    ]


def segments(text: str, group: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of up to ``LONGEST`` words of a group, as first and next word, and their features."""
    runs = [(i, j) for j in range(1, len(group) + 1) for i in range(max(0, j - LONGEST), j)]
    return np.array(runs), np.array([features(text[group[i][0] : group[j - 1][1]] or " ") for i, j in runs], float)


def run_scores(runs: np.ndarray, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each run for each kind; only single words can be of no kind."""
    scores = found @ weights.T
    scores[runs[:, 1] - runs[:, 0] > 1, OTHER] = -np.inf
    return scores


def chances(runs: np.ndarray, scores: np.ndarray, words: int) -> np.ndarray:
    """The probability of each run and kind over all ways to divide the group."""
    ahead, behind = np.full(words + 1, -np.inf), np.full(words + 1, -np.inf)
    ahead[0] = behind[words] = 0.0
    whole = np.logaddexp.reduce(scores, axis=1)
    for (i, j), score in zip(runs, whole):
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + score)
    for (i, j), score in zip(runs[::-1], whole[::-1]):
        behind[i] = np.logaddexp(behind[i], behind[j] + score)
    return np.exp(ahead[runs[:, 0], None] + scores + behind[runs[:, 1], None] - ahead[words])


def best_division(runs: np.ndarray, scores: np.ndarray, words: int) -> list[tuple[int, int]]:
    """The runs and kinds, as places in ``runs`` and ``KINDS``, of the best way to divide the group."""
    best, back = np.full(words + 1, -np.inf), [(0, 0)] * (words + 1)
    best[0] = 0.0
    kinds = scores.argmax(axis=1)
    for r, (i, j) in enumerate(runs):
        if best[i] + scores[r, kinds[r]] > best[j]:
            best[j], back[j] = best[i] + scores[r, kinds[r]], (r, int(kinds[r]))
    chosen, at = [], words
    while at:
        chosen.append(back[at])
        at = runs[back[at][0], 0]
    return chosen[::-1]


def trained_weights(texts: list[str], passes: int = 12, rate: float = 0.3) -> np.ndarray:
    """Weights that make the patterns' own spans likely, by gradient ascent on the likelihood."""
    examples = []
    for original in texts:
        spans = pattern_spans(original)
        plain, shifted, removed = original, [], 0
        for start, kind, end in spans:
            cut = kind == 3
            if cut:
                plain = plain[: start - removed] + plain[start - removed + 1 :]
            shifted.append((start - removed, kind, end - removed - cut))
            removed += cut
        for text, known in ((original, spans), (plain, shifted)) if removed else ((original, spans),):
            for group in word_groups(text):
                runs, found = segments(text, group)
                truth, covered = np.zeros((len(runs), OTHER + 1)), set()
                for r, (i, j) in enumerate(runs):
                    kind = next((k for s, k, e in known if (s, e) == (group[i][0], group[j - 1][1])), None)
                    if kind is not None and not covered & set(range(i, j)):
                        truth[r, kind] = 1
                        covered |= set(range(i, j))
                for r, (i, j) in enumerate(runs):
                    if j - i == 1 and i not in covered:
                        truth[r, OTHER] = 1
                examples.append((runs, found, truth, len(group)))
    weights = np.zeros((OTHER + 1, len(features("0"))))
    for step in range(passes):
        for runs, found, truth, words in examples:
            expected = chances(runs, run_scores(runs, found, weights), words)
            weights += rate / (1 + step) * ((truth - expected).T @ found - 1e-4 * weights)
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with the ones the model adds beside them."""
    base = pattern_spans(text)
    added = []
    if _SIGNS.search(text):
        starts = [start for start, _, _ in base]
        ends = list(accumulate((end for _, _, end in base), max))
        for group in word_groups(text):
            runs, found = segments(text, group)
            scores = run_scores(runs, found, weights)
            chosen = [(r, kind) for r, kind in best_division(runs, scores, len(group)) if kind != OTHER]
            sure = chances(runs, scores, len(group)) >= 1 / (1 + np.exp(-SURE)) if chosen else None
            for r, kind in chosen:
                start, end = group[runs[r, 0]][0], group[runs[r, 1] - 1][1]
                before = bisect_left(starts, end)  # the patterns' spans that begin before this one ends
                if sure[r, kind] and end > start and (not before or ends[before - 1] <= start):
                    added.append((start, kind, end))
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column(0).to_pylist():
            if text and _SIGNS.search(text):
                found += [text[g[0][0] : g[-1][1]] for g in word_groups(text) if len(g) <= LEARNED_WORDS]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["words"])


def _found(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [all_spans(t.as_py() or "", model.value) for t in batch.column(1)]
            counts = [pa.array([sum(s[1] == k for s in base) for base, _ in rows], pa.int64()) for k in range(len(KINDS))]
            spans = [pa.array([written(row[i]) for row in rows], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, *spans], ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"]
            )

    return run


def find_personal_data(docs: DataFrame, sample: int = SAMPLE_GROUPS) -> DataFrame:
    """``doc_id``, the patterns' counts ``n_email, n_ip, n_card, n_phone``, ``base_spans`` and ``spans``.

    Spans are written ``kind:start:end`` in code points, the end excluded; ``spans`` adds the
    model's to the patterns' own. A NULL or empty text has none. NULL and repeated ids are
    treated like any others, and other input columns don't matter. An empty table gives an
    empty result. The model learns from at most ``sample`` distinct groups of words, none longer
    than ``LEARNED_WORDS``.
    """
    groups = docs.select("text").mapInArrow(_groups, "words string").distinct()
    texts = [r["words"] for r in bounded_sample(groups, "words", sample).collect()]
    model = docs.sparkSession.sparkContext.broadcast(trained_weights(texts))
    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_found(model), schema)
