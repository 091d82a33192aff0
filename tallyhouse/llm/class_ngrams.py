"""Language-model scores from Brown class-based n-grams.

The probability of a word is that of its class after the previous word's class, times the
word's share of its class. Counts and classes cover every word of the training part of the
corpus.

Classes come from exchange clustering in two steps. First the most frequent words, and
groups of the others by their ending, move one at a time to the class that makes the corpus
likeliest. This names the classes that stand around a word. Then every word of the
vocabulary moves, all of them in parallel, to the class whose neighbours are most like its
own; the classes' neighbours are counted again between these sweeps. Only a word that
training never saw takes its class from its ending.

Texts are split into words once and stored as 64-bit keys. The most frequent words travel
with the scoring tasks, and all others are looked up by a join, so the vocabulary can grow
with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.samples import fold
from tallyhouse.llm.tables import stored
from tallyhouse.llm.words import lower_words

CLASSES = 32  # class 0 holds the end of a text alone, which also stands before its first word
CODES = 2 * CLASSES  # what stands beside a word: the next word's class, or CLASSES + the previous one's
OWN_UNITS = 383  # frequent words that the first step clusters on their own
ENDINGS = 128  # its groups of all other words
UNITS = 1 + OWN_UNITS + ENDINGS
SWEEPS = 2  # of the second step, over the whole vocabulary
FREQUENT_WORDS = 100_000  # words that are sent to every task
REMEMBERED = 300_000
SLICE = 2_000  # rows that a task works on at once
END = -1  # the key of the end of a text
EXTRA = 0.5  # added to every count
NO_CLASS = 255

Batches = Iterator[pa.RecordBatch]


def word_key(word: bytes) -> int:
    """56 bits of a word's hash, followed by the group of its last two bytes."""
    return xxhash.xxh3_64_intdigest(word) >> 8 << 7 | zlib.crc32(word[-2:]) % ENDINGS


def sliced(batches: Batches) -> Batches:
    """The same rows in smaller batches, so that a task's arrays stay small."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


class WordKeys(dict):
    """Keys of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        key = self[word] = word_key(word)
        return key


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values``; ``starts`` has the runs' starts and the last end."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows in one array, and where each row starts, with the last end."""
    size = np.dtype(dtype).itemsize
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8, starts[-1] - starts[0], starts[0]).view(dtype)
    return values, (starts - starts[0]) // size


def _texts_as_keys(batches: Batches) -> Batches:
    row, keys = TaskContext.get().partitionId() << 40, WordKeys()
    for batch in sliced(batches):
        texts = []
        for text in batch.column("text"):
            words = lower_words(text.as_py())
            texts.append(np.fromiter(chain(map(keys.__getitem__, words), (END,)), np.int64, len(words) + 1))
        starts = np.cumsum([0, *map(len, texts)])
        rows = pa.array(np.arange(row, row + len(texts)))
        row += len(texts)
        words = packed(np.concatenate(texts), starts)
        yield pa.RecordBatch.from_arrays(
            [rows, batch.column("doc_id"), batch.column("learned"), words], ["row", "doc_id", "learned", "words"]
        )


def _key_counts(batches: Batches) -> Batches:
    for batch in sliced(batches):
        keys, counts = np.unique(unpacked(batch.column("words"), np.int64)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])


def places_of(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is among the sorted keys ``known``, and whether it is there at all."""
    if not len(known):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def units_of(keys: np.ndarray, own: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The unit of each key: its own one, or that of its ending; 0 for the end of a text."""
    at, found = places_of(keys, own[0])
    units = 1 + OWN_UNITS + keys % ENDINGS
    units[found] = own[1][at[found]]
    units[keys == END] = 0
    return units


def _follow_counts(column: str, dtype: type, kinds: int, kind_of: Callable[[np.ndarray], np.ndarray]):
    """How often each kind of word follows each other, as ``before * kinds + after``."""

    def run(batches: Batches) -> Batches:
        pairs = np.zeros(kinds * kinds, np.int64)
        for batch in sliced(batches):
            found = kind_of(unpacked(batch.column(column), dtype)[0]).astype(np.int64)
            pairs += np.bincount(np.concatenate(([0], found[:-1])) * kinds + found, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["cell", "n"])

    return run


def summed(cells: DataFrame, rows: int, columns: int) -> np.ndarray:
    """The matrix whose cells, numbered by row, are added up in ``cell, n``; it bounds what is gathered."""
    total = np.zeros(rows * columns)
    for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        total[r["cell"]] = r["n"]
    return total.reshape(rows, columns)


def _n_log_n(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """A class for each unit, from how often each unit follows each other.

    Class 0 holds the end of a text alone. The others start with units in order of
    frequency, dealt out in turn. Each unit then moves to the class with the highest
    likelihood, until a sweep moves none.
    """
    sizes = pairs.sum(axis=0)
    found = np.zeros(len(pairs), int)
    order = 1 + np.argsort(-sizes[1:], kind="stable")
    found[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[found]
    between, total = member.T @ pairs @ member, member.T @ sizes
    for _ in range(sweeps):
        moved = 0
        for u in order:
            after, before, own = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            old = found[u]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            total[old] -= sizes[u]
            rows = _n_log_n(between + after) - _n_log_n(between)
            columns = _n_log_n(between + before[:, None]) - _n_log_n(between)
            diagonal = between.diagonal()
            gain = rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=0) - columns.diagonal()
            gain += _n_log_n(diagonal + after + before + own) - _n_log_n(diagonal)
            gain -= 2 * (_n_log_n(total + sizes[u]) - _n_log_n(total))
            new = 1 + int(gain[1:].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved += new != old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            total[new] += sizes[u]
            member[u, old], member[u, new], found[u] = 0, 1, new
            if new == old:
                member[u, old] = 1
        if not moved:
            break
    return found


def _neighbours(model):
    """How often each class stands before and after each word."""

    def run(batches: Batches) -> Batches:
        own, classes = model.value
        for batch in sliced(batches):
            keys, _ = unpacked(batch.column("words"), np.int64)
            around = classes[units_of(keys, own)]
            words, place = np.unique(keys, return_inverse=True)
            after = place * CODES + np.append(around[1:], 0)
            before = place * CODES + CLASSES + np.append(0, around[:-1])
            cells, counts = np.unique(np.concatenate((after, before)), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[cells // CODES]), pa.array(cells % CODES), pa.array(counts)], ["key", "code", "n"]
            )

    return run


def log_chances(beside: np.ndarray) -> np.ndarray:
    """For each code and class, the logarithm of how likely the class has that neighbour."""
    sides = [side + EXTRA for side in np.hsplit(beside, 2)]
    return np.hstack([np.log(side / side.sum(axis=1, keepdims=True)) for side in sides]).T


def _moved(fits, count: bool):
    """Move each word to the class that its neighbours fit best; then count those by class, or return the words."""

    def run(batches: Batches) -> Batches:
        beside = np.zeros(CLASSES * CODES, np.int64)
        for batch in sliced(batches):
            column = batch.column("beside")
            values = column.flatten().to_numpy()
            lengths = np.diff(column.offsets.to_numpy())
            starts = np.cumsum(lengths) - lengths
            n, code = values // CODES, values % CODES
            best = 1 + np.add.reduceat(n[:, None] * fits.value[code, 1:], starts).argmax(axis=1)
            best[batch.column("key").to_numpy() == END] = 0
            if count:
                np.add.at(beside, np.repeat(best, lengths) * CODES + code, n)
            else:
                total = np.add.reduceat(np.where(code < CLASSES, n, 0), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array(total), pa.array(best, pa.int32())], ["key", "n", "class"]
                )
        if count:
            seen = np.flatnonzero(beside)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(beside[seen])], ["cell", "n"])

    return run


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the most frequent words, without splitting words of one count, and the end of a text.

    The count from which words belong to them comes from how many words have each count,
    so no task and no driver sorts the vocabulary.
    """
    words, least = 0, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += r["words"]
        if words > most:
            least = r["n"]
            break
    return counts.where((F.col("n") > least) | (F.col("key") == END))


def word_classes(texts: DataFrame, sweeps: int = SWEEPS) -> tuple[DataFrame, np.ndarray]:
    """``key, n, class`` for every word of ``texts``, and the class of an unseen word by its ending."""
    context = texts.sparkSession.sparkContext
    counts = stored(
        texts.select("words").mapInArrow(_key_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
        "word_counts",
    )
    top = sorted(r["key"] for r in frequent_words(counts, OWN_UNITS).collect() if r["key"] != END)
    own = np.array(top, np.int64), 1 + np.arange(len(top))
    unit_follows = _follow_counts("words", np.int64, UNITS, lambda keys: units_of(keys, own))
    pairs = summed(texts.select("words").mapInArrow(unit_follows, "cell long, n long"), UNITS, UNITS)
    classes = exchange_classes(pairs)

    neighbours = texts.select("words").mapInArrow(_neighbours(context.broadcast((own, classes))), "key long, code long, n long")
    beside_words = stored(
        neighbours.groupBy("key", "code").agg(F.sum("n").alias("n"))
        .groupBy("key").agg(F.collect_list(F.col("n") * CODES + F.col("code")).alias("beside")),
        "word_neighbours",
    )
    member = np.eye(CLASSES)[classes]
    between = member.T @ pairs @ member
    fits = log_chances(np.hstack((between, between.T)))
    for _ in range(sweeps - 1):
        counted = beside_words.mapInArrow(_moved(context.broadcast(fits), True), "cell long, n long")
        fits = log_chances(summed(counted, CLASSES, CODES))
    words = beside_words.mapInArrow(_moved(context.broadcast(fits), False), "key long, n long, class int")
    return stored(words, "word_classes"), classes[1 + OWN_UNITS :]


def _known_words(frequent):
    """What the frequent words of each text add, and the texts' classes with gaps for all other words."""

    def run(batches: Batches) -> Batches:
        known, logs, classes = frequent.value
        for batch in sliced(batches):
            keys, starts = unpacked(batch.column("words"), np.int64)
            at, found = places_of(keys, known)
            counted, steps = np.zeros(len(keys)), np.full(len(keys), NO_CLASS, np.uint8)
            counted[found], steps[found] = logs[at[found]], classes[at[found]]
            sums = [np.diff(starts), np.add.reduceat(found.astype(np.int64), starts[:-1]), np.add.reduceat(counted, starts[:-1])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "learned")), *map(pa.array, sums), packed(steps, starts)],
                ["row", "doc_id", "learned", "n_tokens", "n_known", "counted", "steps"],
            )

    return run


def _other_words(frequent):
    """The words that aren't frequent, each with its text and its place there."""

    def run(batches: Batches) -> Batches:
        for batch in sliced(batches):
            keys, starts = unpacked(batch.column("words"), np.int64)
            at = np.flatnonzero(~places_of(keys, frequent.value[0])[1])
            text = np.searchsorted(starts, at, side="right") - 1
            rows = batch.column("row").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(at - starts[text]), pa.array(keys[at])], ["row", "place", "key"])

    return run


def _filled(batches: Batches) -> Batches:
    """Put the looked-up classes into the gaps of each text."""
    for batch in sliced(batches):
        steps, starts = unpacked(batch.column("steps"), np.uint8)
        steps, column = steps.copy(), batch.column("others")
        others = column.flatten().to_numpy()
        text = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
        steps[starts[text] + others // CLASSES] = others % CLASSES
        kept = ["doc_id", "learned", "n_tokens", "n_known", "counted"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), packed(steps, starts)], [*kept, "steps"])


def _scored(model):
    def run(batches: Batches) -> Batches:
        follow, share = model.value
        for batch in sliced(batches):
            steps, starts = unpacked(batch.column("steps"), np.uint8)
            logs = follow[np.concatenate(([0], steps[:-1])), steps] - share[steps]
            sums = pa.array(np.add.reduceat(logs, starts[:-1]))
            yield batch.drop_columns(["steps"]).append_column("by_class", sums)

    return run


def texts_as_keys(docs: DataFrame) -> DataFrame:
    """``row, doc_id, learned, words``: a number for each row, whether to learn from it, and its words' packed keys."""
    learned = F.coalesce(fold("doc_id", 5) != 1, F.lit(False)).alias("learned")
    texts = docs.select("doc_id", learned, F.col("text").cast("binary").alias("text"))
    return stored(
        texts.mapInArrow(_texts_as_keys, "row long, doc_id long, learned boolean, words binary"), "texts_as_keys"
    )


def score_texts(docs: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for every row.

    One of five folds of ids is held out, and all other documents are learned from. Tokens
    are words in lower case and one end of text. ``base_score`` is the log10 probability
    from single word counts, ``score`` the one of the class model, and ``perplexity`` that
    of the class model. A NULL or empty text is an end of text alone. A row with a NULL id
    is neither held out nor learned from, and rows that repeat an id are scored separately.
    Other input columns don't matter. An empty table gives an empty result; without any
    training document every word is unknown.
    """
    context = docs.sparkSession.sparkContext
    texts = texts_as_keys(docs)
    words, by_ending = word_classes(texts.where("learned"))
    kinds, sizes = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("class").agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect():
        kinds[r["class"]], sizes[r["class"]] = r["kinds"], r["n"]

    top = sorted((r["key"], r["n"], r["class"]) for r in frequent_words(words, frequent).collect())
    keys, counts, classes = np.array(top, np.int64).reshape(-1, 3).T
    known = context.broadcast((keys.copy(), np.log10(counts + EXTRA), classes.astype(np.uint8)))
    of_ending = F.get(F.lit(by_ending.tolist()), F.pmod("key", F.lit(ENDINGS)).cast("int"))
    own_class = F.when(F.col("key") == END, 0).otherwise(F.coalesce("class", of_ending))
    others = texts.select("row", "words").mapInArrow(_other_words(known), "row long, place long, key long")
    looked_up = others.join(words, "key", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + EXTRA)).alias("other_counted"),
        F.count("n").alias("other_known"),
        F.collect_list(F.col("place") * CLASSES + own_class).alias("others"),
    )
    columns = "doc_id long, learned boolean, n_tokens long, n_known long, counted double"
    placed = texts.mapInArrow(_known_words(known), f"row long, {columns}, steps binary").join(looked_up, "row", "left")
    classed = stored(
        placed.select(
            "doc_id", "learned", "n_tokens",
            (F.col("n_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
            (F.col("counted") + F.coalesce("other_counted", F.lit(0.0))).alias("counted"),
            "steps", F.coalesce("others", F.array().cast("array<long>")).alias("others"),
        ).mapInArrow(_filled, f"{columns}, steps binary"),
        "texts_as_classes",
    )

    class_follows = _follow_counts("steps", np.uint8, CLASSES, lambda steps: steps)
    follow = EXTRA + summed(classed.where("learned").select("steps").mapInArrow(class_follows, "cell long, n long"), CLASSES, CLASSES)
    share = np.log10(sizes + EXTRA * (kinds + 1))
    model = context.broadcast((np.log10(follow / follow.sum(axis=1, keepdims=True)), share))
    base = float(np.log10(sizes.sum() + EXTRA * (kinds.sum() + 1)))
    return classed.mapInArrow(_scored(model), f"{columns}, by_class double").select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 1, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(sizes.sum())).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("counted") + F.col("by_class")).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
