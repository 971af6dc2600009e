"""Corpus cleaning from raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  Its result is written
as a table and read back, so a stage can be looked at and a lost executor never
costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.llm.decontamination import without_benchmark_items
from placewise.llm.language import with_known_language
from placewise.llm.near_duplicates import without_near_duplicates
from placewise.llm.packing import packed, tokenizer_file
from placewise.llm.repeated_lines import without_repeated_lines
from placewise.llm.text import documents, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, or in which no language prevails."""
    return with_known_language(docs, docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out line runs that an earlier document has; drop documents of which nothing is left."""
    cut = without_repeated_lines(docs)
    left = (F.size("removed_lines") == 0) | (F.trim("text") != "")
    return cut.where(left).withColumn(
        "n_chars", F.when(F.size("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text"))
    ).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4,096 tokens."""
    return packed(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
