"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Each applies one operator of this package, with the settings used in production, to its
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    class_ngrams,
    exact_duplicates as equal_texts,
    language_id,
    marked_words,
    mixing,
    near_duplicates as similar_texts,
    packing,
    personal_data as private_spans,
    quality_rules,
    toxicity as toxic_texts,
    url_filter,
)

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# The share of the mixed corpus that a source is held to; the others share the rest by size.
SOURCE_WEIGHTS = {"src0": 0.2}

URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return similar_texts.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=2)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    found = equal_texts.exact_duplicates(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *equal_texts.VERDICT_COLUMNS)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and decision for each document."""
    return toxic_texts.toxicity_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated or left out so that sources meet their target weights, in random order."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of all documents under the current quality policy."""
    return quality_rules.apply_policy(quality_rules.rule_ledger(read(spark, tables_dir, "documents")), "2")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a class-based language model of the corpus."""
    return class_ngrams.score_texts(read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of what the fixed patterns find."""
    found = private_spans.find_personal_data(read(spark, tables_dir, "documents"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *(f"n_{kind}" for kind in private_spans.KINDS), digest, "spans")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path())


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document."""
    return language_id.identify_languages(read(spark, tables_dir, "documents"))


def subword_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many SentencePiece ids each document has, with digests of the ids and of what they decode to."""
    found = marked_words.encode_texts(read(spark, tables_dir, "documents"), tokenizer_path(name=PIECE_MODEL))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
