"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where folder holds the corpus tables and docs is what the stage
before it kept, and returns a DataFrame. All but the last return the columns of the documents table. run()
stores the result of each stage in the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.decontamination import contaminated_documents
from seasonvault.llm.languages import identified, language_model
from seasonvault.llm.lines import without_repeated_lines
from seasonvault.llm.near_duplicates import near_duplicates
from seasonvault.llm.packing import packed_documents
from seasonvault.llm.tables import broadcast_if_small, corpus_table, settled


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among ``rejected``."""
    return docs.join(broadcast_if_small(settled(rejected.select("doc_id"), "rejected")), "doc_id", "left_anti")


def in_a_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that the learnt languages together explain worse than chance."""
    found = identified(docs, *language_model(docs))
    return without(docs, found.where("fit IS NULL OR fit < 0"))


def with_new_lines_only(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that occurred before, and documents that held nothing else."""
    found = without_repeated_lines(docs)
    left = found.where((F.col("removed") == 0) | F.col("text").rlike(r"\S")).select("doc_id", F.col("text").alias("_text"))
    joined = docs.drop("text").join(left, "doc_id").withColumnRenamed("_text", "text")
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def one_of_each_kind(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("NOT kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without(docs, contaminated_documents(docs, corpus_table(spark, folder, "benchmark")).where(F.size("hit") > 0))


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", in_a_known_language),
    ("lines", with_new_lines_only),
    ("near_duplicates", one_of_each_kind),
    ("benchmarks", without_benchmarks),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name)
    return docs
