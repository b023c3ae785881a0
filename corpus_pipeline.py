"""Prepare a training corpus: five stages from raw documents to token files.

Each stage takes ``(spark, docs, data_folder)``. Its result is written as
Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import decontaminate, language, mixing, neardup, wavelet
from arrears.llm.common import new_folder

Docs = DataFrame


def identified(spark: SparkSession, docs: Docs, data: str) -> Docs:
    """Drop documents without any letter, whose language cannot be told."""
    profiles = language.learn_profiles(docs)
    if profiles.empty:  # without labelled documents no language can be told, but letters can
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.detect(docs, profiles)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def distinct(spark: SparkSession, docs: Docs, data: str) -> Docs:
    """Keep one document of each group of exact and near copies: the one with the lowest id."""
    return neardup.one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: Docs, data: str) -> Docs:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data}/benchmark.parquet")
    rows = neardup.with_row(docs)
    found = decontaminate.contamination(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: Docs, data: str) -> Docs:
    """Repeat or drop documents so that each source has its share of the mix."""
    rows = neardup.with_row(docs)
    mix = mixing.mix_sources(rows.select(F.col("_row").alias("doc_id"), "source", "text"))
    return mixing.take_copies(rows, mix, "_row").select(*docs.columns)


def tokenized(spark: SparkSession, docs: Docs, data: str) -> DataFrame:
    """Write the token files and report each document's place in them."""
    folder = new_folder(spark, "tokens")
    wavelet.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return wavelet.read_tokens(spark, folder)


STAGES = [
    ("language", identified),
    ("near duplicates", distinct),
    ("benchmark", uncontaminated),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages over the documents in ``data``; what each keeps is stored in shared storage."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for _, stage in STAGES:
        folder = new_folder(spark, "stage")
        stage(spark, docs, data).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
