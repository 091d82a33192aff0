"""Best-fit packing of token pieces into fixed-length sequences by bin completion.

Pieces of one length are interchangeable, so the packing is planned on the histogram of
lengths, which has at most ``capacity`` entries however many pieces there are. The plan
takes the longest length left and searches, by branch and bound, for the set of shorter
lengths that completes its sequence with the least waste; the best-fit completion is the
first incumbent. The completed sequence is repeated as often as the histogram allows.
Tasks then look up the place of each piece from its length and its rank among the pieces
of that length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored

CAPACITY = 2048
END_OF_TEXT = 0
SEARCH_NODES = 2000  # of one completion; the best filling found so far then stands


# A word of lower-case letters, and punctuation that may follow it.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,;:!?#$%&*)]*)")
WORD_END = "</w>"


def merge_table(tokenizer_path: str) -> dict[bytes, int] | None:
    """Ids of the tokenizer's byte sequences, where byte 255 closes a word; None if ids don't say which merge comes first.

    Tokenizer files write the bytes that aren't printable as letters from U+0100 on.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    if model.get("end_of_word_suffix") != WORD_END:
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - printable))}
    known = {t: i for t, i in vocabulary.items() if i <= merged[-1]}
    return {bytes(letters[c] for c in t.removesuffix(WORD_END)) + b"\xff" * t.endswith(WORD_END): i for t, i in known.items()}


class WordTokens(dict):
    """Token ids, as little-endian 32-bit integers, of pieces of text between ASCII white space.

    Most words are letters with punctuation behind them. For these the tokenizer's merges are
    applied directly; its normalisation, which changes nothing else there than upper case,
    takes most of its time. Frequent words come early, so a full table takes no further ones.
    """

    def __init__(self, tokenizer_path: str, limit: int = 300_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.ends: dict[str, list[int]] = {"": []}  # ids of punctuation
        table = merge_table(tokenizer_path)
        self.merges = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=table, special_tokens={}) if table else None
        if table and self.plain("größe", "") + self.plain("tokens", ".") != self.by_tokenizer("größe tokens."):
            self.merges = None

    def by_tokenizer(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def plain(self, letters: str, end: str) -> list[int]:
        if end not in self.ends:
            self.ends[end] = self.by_tokenizer(end)
        return self.merges._encode_single_piece(letters.encode() + b"\xff") + self.ends[end]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = self.merges and PLAIN_WORD.fullmatch(text.lower())
        ids = array("I", self.plain(*parts.groups()) if parts else self.by_tokenizer(text)).tobytes()
        if len(self) < self.limit:
            self[word] = ids
        return ids


_tokens: dict[str, WordTokens] = {}  # kept by a Python worker from task to task


def _pieces(tokenizer_path: str, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if tokenizer_path not in _tokens:
            _tokens[tokenizer_path] = WordTokens(tokenizer_path)
        known = _tokens[tokenizer_path]
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [(t or b"").split() for t in part.column(1).to_pylist()]
                rows = []
                for doc, words in zip(part.column(0).to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + END_OF_TEXT.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        length = len(own) // 4
                        rank = seen[length] = seen.get(length, -1) + 1
                        row = (doc, piece, at // 4, length, zlib.crc32(own), task, rank)
                        rows.append((*row, np.frombuffer(own, "<i4")) if keep_ids else row)
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"] + ["ids"] * keep_ids
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 5] + [pa.list_(pa.int32())] * keep_ids
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """The token ids of every text, closed by an end-of-text id, cut into pieces of ``capacity`` ids.

    ``task`` and ``rank`` number the pieces of one length within the task that made them.
    With ``keep_ids`` the ids themselves follow.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _pieces(tokenizer_path, capacity, keep_ids), columns + ", ids array<int>" * keep_ids
    )


def completion(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from ``counts`` that together fill ``room`` with the least waste, longest first.

    A filling is dominated if a longer length could stand for one or more of its own, so
    a single length that fits exactly ends the search, and longer lengths are tried first.
    """
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    best, left = [], room  # best fit: the longest that fits, again and again
    used: dict[int, int] = {}
    for n in lengths:
        while n <= left and used.get(n, 0) < counts[n]:
            best.append(n)
            used[n] = used.get(n, 0) + 1
            left -= n
    least, nodes = left, 0
    stack = [(room, 0, ())]
    while stack and least and nodes < SEARCH_NODES:
        free, first, chosen = stack.pop()
        nodes += 1
        if free in counts and chosen.count(free) < counts[free]:
            return sorted((*chosen, free), reverse=True)
        if free < least:
            best, least = list(chosen), free
        further = []
        for i in range(first, len(lengths)):
            n = lengths[i]
            if n <= free and chosen.count(n) < counts[n]:
                further.append((free - n, i, (*chosen, n)))
                if len(further) == 64 or free - n >= n * 64:
                    break
        stack.extend(reversed(further))
    return best


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Where pieces go: ``length, first rank, first sequence, offset``, for runs of ranks.

    The piece of rank ``first rank + i`` goes to sequence ``first sequence + i``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    taken = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        rest = {n: c for n, c in left.items() if c}
        filling = [longest, *completion(rest, capacity - longest)]
        left[longest] += 1
        times = min(left[n] // filling.count(n) for n in set(filling))
        offset = 0
        for n in filling:
            plan.append((n, taken[n], sequence, offset))
            taken[n] += times
            left[n] -= times
            offset += n
        for n in set(filling):
            if not left[n]:
                del left[n]
        sequence += times
    return sorted(plan)


def _placed(plan: np.ndarray):
    keys = plan[:, 0] << 48 | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            entry = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(entry[:, 2] + rank - entry[:, 1]), pa.array(entry[:, 3])],
                [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` (and ``ids``).

    Only documents longer than ``capacity`` ids are cut. Pieces of a sequence follow each
    other without gaps from offset 0. A NULL or empty text is the end-of-text id alone. A
    NULL id stays NULL, and rows that repeat an id are packed as separate documents. Other
    input columns don't matter. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, keep_ids), "token_pieces")
    counts = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "length_counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(packing_plan(histogram, capacity), np.int64).reshape(-1, 4)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return ranked.select(*columns, "rank").mapInArrow(_placed(plan), schema + ", sequence_id long, offset long")
