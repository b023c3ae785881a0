"""Ready-made corpus jobs: ``(spark, data_folder, **parameters)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import (
    chunks,
    classlm,
    decontaminate,
    fingerprint,
    language,
    lines,
    mixing,
    neardup,
    phrases,
    pivots,
    suffixes,
    wavelet,
)
from arrears.llm.common import new_folder


def documents(spark: SparkSession, data: str) -> DataFrame:
    return spark.read.parquet(f"{data}/documents.parquet")


def token_files(spark: SparkSession, data: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Encode all documents into wavelet-matrix files and report each document's place and checksum from them.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``, ``out`` to a new folder in shared storage.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = out or new_folder(spark, "tokens")
    wavelet.write_tokens(documents(spark, data), out, tokenizer)
    return wavelet.read_tokens(spark, out)


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with sources weighted 5, 2, 1 in turn."""
    return mixing.mix_sources(documents(spark, data)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def edit_fingerprints(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprints of all documents, and how like each is to an edited version of itself and to the next document."""
    return fingerprint.compare_with_edits(documents(spark, data))


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's language with profiles learned from three quarters of the labelled documents."""
    docs = documents(spark, data).withColumn("held_out", language.held_out("doc_id", 4, 2))
    profiles = language.learn_profiles(docs.where("NOT held_out"))
    return language.detect(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """How many words of each document lie in 10-word passages of the benchmark, and of which items."""
    found = decontaminate.contamination(documents(spark, data), spark.read.parquet(f"{data}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier part of the same one, also has."""
    return chunks.drop_repeats(documents(spark, data)).select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def similar_documents(spark: SparkSession, data: str) -> DataFrame:
    """Groups and number of links of documents that share 80% of their five-word sequences."""
    return neardup.similar_documents(documents(spark, data))


def repeated_lines(spark: SparkSession, data: str) -> DataFrame:
    """All documents without long lines and runs of two or more lines that an earlier document, or part, also has."""
    return lines.drop_repeated_lines(documents(spark, data)).select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def repeated_strings(spark: SparkSession, data: str) -> DataFrame:
    """What remains of each document without the bytes of 200-byte strings that occur more than once."""
    return suffixes.drop_repeated_strings(documents(spark, data)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("_kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data: str) -> DataFrame:
    """log10 probability of every document under a class-based model learned from nine tenths of them."""
    docs = documents(spark, data).select("doc_id", language.held_out("doc_id", 10, 0).alias("held_out"), "text")
    return classlm.score_documents(docs, docs.where("NOT held_out"))


def phrase_collocations(spark: SparkSession, data: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that belong together most, to join or keep them as units."""
    return phrases.collocations(documents(spark, data))


def near_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Links and groups of all ``embeddings`` (``vec_id``, ``embedding``) with a cosine of 0.95 or more."""
    return pivots.near_vectors(spark.read.parquet(f"{data}/embeddings.parquet"))
