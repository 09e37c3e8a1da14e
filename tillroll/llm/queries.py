"""Corpus jobs over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    byte_bpe, decontamination, personal_data, phrases, quality_classifier, quality_rules, simhash,
    token_files, word_bpe,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    tokens = byte_bpe.encode(_table(spark, tables_dir, "documents"))
    return byte_bpe.encoding_digests(byte_bpe.decode(tokens))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    documents, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(decontamination.find_passages(documents, benchmark))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of each document."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_rules.quality_report(quality_rules.judge(documents, quality_rules.fit_quality_model(documents, labels)))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_report(simhash.near_duplicates(_table(spark, tables_dir, "documents")))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and read them back."""
    return token_files.token_file_report(_table(spark, tables_dir, "documents"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from positive-unlabelled learning."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality_classifier.fit_quality_classifier(documents, labels)
    return quality_classifier.quality_scores(quality_classifier.score_quality(documents, model))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, plain and disguised."""
    return personal_data.personal_data_report(personal_data.detect(_table(spark, tables_dir, "documents")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that exceed chance most."""
    return phrases.collocations(phrases.frequent_phrases(_table(spark, tables_dir, "documents")))


def word_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the word tokenizer, decode the ids again, and give digests of both."""
    tokens = word_bpe.encode(_table(spark, tables_dir, "documents"))
    return word_bpe.encoding_digests(word_bpe.decode(tokens))
