"""Prepares a corpus for training, from raw documents to token files.

Each stage works on the documents that the one before it kept. Its result is
stored in the shared folder and read back, so a failure repeats one stage at
most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, language_id, mixing, similarity_join, token_files
from ledgerline.sources.storage import shared_root


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without texts that have no letter or are in none of the corpus's languages."""
    return language_id.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold passages of the benchmark."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with the target weights of sources, languages and topics."""
    return mixing.balanced_sample(docs)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token files, listed as read back."""
    return token_files.tokenized_and_read_back(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    folder = f"{shared_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
