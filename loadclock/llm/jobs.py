"""Corpus jobs over a folder of ``<table>.parquet`` extracts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadclock.llm import (
    decontaminate,
    language,
    licenses,
    line_dedup,
    mixing,
    outliers,
    quality_model,
    shingle_join,
    token_counts,
    toxicity,
    wrappers,
)
from loadclock.llm.labelled import held_out, sample


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return outliers.judge(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and items it shares with the benchmark."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the weighted mix takes of it."""
    return mixing.mix_sizes(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat, or nearly repeat, an earlier one."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    documents = table(spark, folder, "documents")
    profiles = language.learn_profiles(documents)
    return language.identify(documents.select("doc_id", held_out(4, 2).alias("held_out"), "text"), profiles)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = table(spark, folder, "documents")
    lexicon = toxicity.learn(sample(documents, table(spark, folder, "labels"), "toxic", toxicity.SAMPLE))
    rows = documents.select("doc_id", held_out(3, 1).alias("held_out"), "text")
    return toxicity.score(rows, lexicon).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    documents = table(spark, folder, "documents")
    net = quality_model.train(sample(documents, table(spark, folder, "labels"), "quality", quality_model.SAMPLE))
    rows = documents.select("doc_id", held_out(3, 1).alias("held_out"), "text")
    return quality_model.score(rows, net).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Words and word pieces of every document.

    ``model`` is a SentencePiece file; by default ``piece_bpe_32k.model`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    pieces = token_counts.read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, folder, "documents").select("doc_id", "text"), pieces)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return wrappers.extract_text(table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.find_licenses(table(spark, folder, "documents"))
