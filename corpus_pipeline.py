"""From raw documents to packed training sequences.

Stages run in order. Each reads what its predecessor kept, and its result is stored before
the next one starts. A run that was stopped goes on after its last stored stage, as long as
the documents are still in the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_duplicates import drop_exact_duplicates
from tallyhouse.llm.jobs import SOURCE_WEIGHTS, read, tokenizer_path
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.store import committed_runs, inputs_key, job_folder, read_latest, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, learned from the folder's labels, accept."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_sources(docs, SOURCE_WEIGHTS, copy="_copy_number").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result.

    Results are stored under ``folder``, by default one in the session's shared folder.
    """
    docs = read(spark, sf_dir, "documents")
    files = inputs_key("\n".join([sf_dir, *sorted(docs.inputFiles())]))
    folder = f"{folder or job_folder(spark, 'corpus_pipeline', sf_dir)}/{files}"
    finished = len(committed_runs(spark, f"{folder}/run_*/{STAGES[-1][0]}"))  # a finished run isn't continued
    for name, stage in STAGES:
        path = f"{folder}/run_{finished}/{name}"
        done = read_latest(spark, path)
        docs = write_table(stage(spark, docs, sf_dir), path) if done is None else done
    return docs
