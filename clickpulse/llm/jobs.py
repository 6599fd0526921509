"""Corpus jobs: each is a function of a session and a folder of tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import byte_pairs, contamination, divergence, fingerprints, language_model, lines, packing, passages, secrets, suffixes, tokens, vectors
from clickpulse.llm.common import read_table


def default_vocabulary(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its SimHash fingerprint and the least doc_id of its near copies."""
    return fingerprints.near_duplicates(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of all documents, written to files and described from them."""
    return tokens.token_round_trip(read_table(spark, data_dir, "documents"), vocabulary or default_vocabulary())


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Each piece of a document with its place in a training sequence of 4096 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary or default_vocabulary())


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines found in five or more documents stay only in the last of them."""
    return lines.line_report(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens, access keys and long hexadecimal strings in each document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 20 words stay only where they stand first."""
    return passages.passage_report(read_table(spark, data_dir, "documents"))


def string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when 50-byte strings of earlier documents are removed."""
    return suffixes.string_report(read_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of a label with a cosine of 0.98 or more: links, and the least vec_id of each group."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items that stand in training documents."""
    return contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document is predicted from trusted text, and whether it is kept."""
    return language_model.quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-pair ids of all documents, and the texts that they spell again."""
    return byte_pairs.round_trip(read_table(spark, data_dir, "documents"), vocabulary or default_vocabulary("byte_bpe_50k.json"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ from each other in their words, and which words tell them apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))
