"""SentencePiece ids and decoded texts against the library on whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from tallyhouse.llm import marked_words

SCHEMA = "doc_id long, text string, ids string, decoded string, lang string"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["a", "word", "Ünï", "中文", "\U00020000", "😀", " ", "  ", "\n", "\t", "\r\n", "▁", "▁▁", "\x00", "<s>", "</s>", "<0x0A>", "12,5", "　", "﻿"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", " ", "  ", "▁", "a ", " a", *texts, "x" * 30_000, "the end " * 20_000, "same text", "same text"]


def test_ids_and_texts_equal_the_librarys(spark, model_path):
    texts = odd_texts()
    rows = [(i, t, "a", "b", None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None), (3, "same id", None, None, None)]
    got = marked_words.encode_texts(spark.createDataFrame(rows, SCHEMA), model_path).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    want = [(i, model.encode(t or ""), model.decode(model.encode(t or ""))) for i, t, *_ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_a_full_table_forgets_only_later_words(model_path):
    known = marked_words.MarkedWords(model_path, limit=2)
    known.learn({"▁the", "▁end"})
    known.learn({"▁other"})
    assert set(known) == {"▁the", "▁end", "▁other"}
    known.learn({"▁the", "▁last"})
    assert set(known) == {"▁the", "▁end", "▁last"}


def test_an_empty_table_gives_an_empty_result(spark, model_path):
    assert marked_words.encode_texts(spark.createDataFrame([], SCHEMA), model_path).collect() == []
