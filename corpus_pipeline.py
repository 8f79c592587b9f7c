"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage gets the documents that the one before kept, and returns those that it
keeps, with all their columns; the last one returns the packed sequences.  Nulls,
empty texts and extra columns are handled as the stages' operators say: documents
without words don't pass the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labour_analytics.llm import decontaminate, near_duplicates, packing, token_fertility, toxicity
from labour_analytics.llm.frames import saved
from labour_analytics.llm.jobs import held_out


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those that a tokenizer's vocabulary fits badly."""
    return token_fertility.keep_good(docs)


def civil_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with insulting or threatening clauses."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return toxicity.keep_civil(docs, toxicity.fit(docs, labels))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return decontaminate.remove_affected(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", civil_language),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
