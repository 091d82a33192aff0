"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes a space as the marker ▁. In the usual models no piece has a marker
after another character, so a text can be cut before each run of markers and every part
encoded on its own. Words repeat: a task encodes and decodes each distinct marked word once,
and puts the results back at the positions of the words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
WORD = re.compile("▁*[^▁]+|▁+")
SLICE_BYTES = 4_000_000  # of text that a task works on at once; a longer text is worked on alone


class MarkedWords(dict):
    """Ids (as 32-bit integers) and decoded text of marked words.

    Frequent words come early, so a full table keeps its words and forgets later ones.
    """

    def __init__(self, model_path: str, limit: int = 300_000):
        import sentencepiece

        super().__init__()
        self.limit = limit
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = next((p for p in pieces if MARK in p.lstrip(MARK)), None)
        if crossing or self.model.encode("  a ", out_type=str) != self.model.encode("▁ a▁", out_type=str):
            raise ValueError(f"{model_path}: texts can't be cut at white space ({crossing or 'white space is changed'})")

    def learn(self, words: set[str]) -> None:
        while len(self) > self.limit:
            self.popitem()
        new = [w for w in words if w not in self]
        # The model puts one marker before what it encodes, so the word's own first one is left out.
        found = self.model.encode([w[1:] for w in new], num_threads=1)
        found = [ids or [self.model.piece_to_id(MARK)] for ids in found]
        for word, ids, text in zip(new, found, self.model.decode(found, num_threads=1)):
            self[word] = array("i", ids).tobytes(), " " + text


_words: dict[str, MarkedWords] = {}  # kept by a Python worker from task to task


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with a bounded amount of text, but one row at least."""
    sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)])
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _encoded(model_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _words:
            _words[model_path] = MarkedWords(model_path)
        known = _words[model_path]
        for batch in batches:
            for part in _slices(batch):
                texts = [(t or b"").decode("utf-8", "replace") for t in part.column(1).to_pylist()]
                words = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
                known.learn(set().union(*words))
                ids, decoded = [], []
                for own in words:
                    found = [known[w] for w in own]
                    ids.append(b"".join([i for i, _ in found]))
                    decoded.append("".join([d for _, d in found])[1:])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return run


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the text's SentencePiece ids, and what they decode to.

    Both are those of the library's own ``encode`` and ``decode`` on the whole text, without
    begin or end ids. A NULL or empty text has no ids and decodes to an empty one. Rows with a
    NULL or repeated id are encoded like any other, other input columns don't matter, and an
    empty table gives an empty result. ``model_path`` must be readable on every executor.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_encoded(model_path), "doc_id long, ids array<int>, decoded string")
