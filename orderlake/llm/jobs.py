"""Corpus jobs over the tables of a data folder, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import (decontamination, language, licenses, line_dedup, ngram_join, packing, quality_rules,
                           secret_scan, sharding, token_alignment, url_filter, window_dedup)

#: Rules for the pages of a crawl.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    """The sentence piece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return ngram_join.near_duplicate_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what removing repeated 50-word passages leaves."""
    return window_dedup.window_dedup_digests(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged by rules learned from the labels."""
    documents = table(spark, data_dir, "documents")
    rules = quality_rules.fit_quality_rules(documents, table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(documents, rules)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of three or more lines seen before."""
    return line_dedup.line_dedup_report(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by its URL."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place."""
    return decontamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenized document with its place in a sequence."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the places of credentials in it."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its language, learned from two thirds of them."""
    return language.held_out_languages(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses it names."""
    return licenses.license_report(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in one of eight shards of even size."""
    return sharding.shard_report(table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how the tokens of two vocabularies line up in it."""
    return token_alignment.alignment_report(table(spark, data_dir, "documents"), tokenizer_file(), piece_model())
