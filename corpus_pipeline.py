"""From raw documents to packed training sequences.

Each stage reads the documents that the one before it kept. Stages are written as
Parquet in between, so a lost executor repeats only the stage it was working on.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import contamination, near_copies, packing, quality_rules, secret_scan
from sensorlake.sources.tables import read_table
from sensorlake.workspace import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return quality_rules.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_copies.keep_one_of_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a test item of the benchmark."""
    found = contamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secret_scan.find_secrets(docs).withColumn("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that fill training sequences of 4096 token ids."""
    return packing.pack(docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())


STAGES = [
    ("quality rules", good_documents),
    ("near copies", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scan", documents_without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
