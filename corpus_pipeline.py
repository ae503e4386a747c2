"""From raw documents to token files, stage by stage.

Every stage works on all documents that the one before kept.  Its result is stored and read
again, so a run that loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.llm import decontamination, language_id, mixing, near_dedup, token_output
from shopmart.llm.common import store


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents without a language: null texts and those without a letter."""
    known = language_id.with_language(docs).where(f"lang_pred <> '{language_id.UNKNOWN}'")
    return known.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{source_root}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Take documents of every source up to its budget, repeating them where it is short."""
    return mixing.mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, source_root: str) -> DataFrame:
    """Write the mix as token files and list what they hold."""
    return token_output.tokenize_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, source_root: str) -> DataFrame:
    """Run all stages over the documents of ``source_root``."""
    docs = spark.read.parquet(f"{source_root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_root), f"corpus-{name}")
    return docs
