"""From raw documents to a training corpus, stage by stage.

Every stage reads what its predecessor wrote and passes on the rows of ``documents`` that it
keeps, so a run can be followed, and resumed, between any two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, language, mixing, near_dedup, quality
from marquee.llm.storage import saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return language.in_known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; cutoffs are learned from the table ``labels``."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get more even shares."""
    return mixing.sample(docs)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
