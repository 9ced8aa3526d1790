"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, data_dir) and returns what it keeps, in the
columns of the documents table; the last one returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, jobs, language, line_dedup, ngram_join, packing
from orderlake.llm.tables import narrow, others, store, without


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language; fill in ``lang`` where it is missing.

    A given ``lang`` stays, even where the text looks like another language.
    A text that is null or has no letter is in none.  When no document has a
    ``lang`` to learn from, it stays null.
    """
    learned = language.learn_languages(docs)
    if not learned:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_languages(docs, learned).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of lines seen before, and documents of which none is left."""
    left = line_dedup.dedup_lines(docs, removed_col="n_removed").where("n_removed = 0 or text <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
                           ).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Of rows that repeat both ``doc_id`` and ``text``, one stays.
    """
    groups = ngram_join.near_duplicate_groups(docs)
    kept = without(docs, "doc_id", store(groups.where("doc_id <> component_id").select("doc_id"), "duplicates"))
    repeated = store(docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").select("doc_id"), "repeated")
    return others(kept, "doc_id", repeated).union(narrow(kept, "doc_id", repeated).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    leaks = decontamination.benchmark_matches(docs, jobs.table(spark, data_dir, "benchmark"))
    return without(docs, "doc_id", store(leaks.select("doc_id").distinct(), "leaks"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
