"""Prepares a document corpus for language-model training.

Each stage takes the documents its predecessor kept and returns a table with the
same columns; the last one returns token ids.  Between stages the documents are
written to shared storage, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import bpe, decontamination, language, personal_data, similarity_join
from roadwatch.llm.tables import table, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language."""
    return language.keep_identified(docs)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with ``_row``, a number that no two rows share.

    Decisions are taken by it, so they hold for rows whose doc_id is missing or
    not unique.  The numbers are stored, since Spark may count anew in each query.
    """
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of similar ones, and repeated rows once."""
    rows = numbered(docs)
    classes = similarity_join.join_similar(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = (rows.select("_row", "doc_id", F.xxhash64("text").alias("text"))
            .join(classes.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
            .groupBy("class_id").agg(F.min_by(F.struct("_row", "doc_id", "text"), F.struct(
                F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first.*"))
    # Texts of few words are similar to nothing, so a repeated row may still be there twice.
    once = kept.groupBy("doc_id", "text", F.when(F.col("doc_id").isNull(), F.col("_row"))).agg(F.min("_row").alias("_row"))
    return rows.join(once.select("_row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    rows = numbered(docs)
    items = decontamination.split_items(table(spark, sf_dir, "benchmark"))
    leaks = decontamination.find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), items)
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, such as ``[EMAIL]``."""
    return personal_data.redact_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and the text that they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return bpe.encode_texts(docs, "doc_id", "text", rank_file).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
