"""Jobs over the corpus tables: each applies one operator to a whole table.

Every job takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment,
    decontamination,
    extraction,
    language,
    licenses,
    line_dedup,
    maxent,
    mixing,
    near_dedup,
    quality,
    token_counts,
    warc,
)
from marquee.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document, with cutoffs learned from ``labels``."""
    judged = quality.quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on three-word shingles from 85 percent."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.85)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated web archives and report the records read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    spans = licenses.license_spans(_table(spark, tables_dir, "documents"))
    named, quoted, starts = F.col("phrases.label"), F.col("spans.license"), F.col("phrases.first_word")
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return spans.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.when(F.size("phrases") > 0, 1.0), F.lit(0.0)).alias("score"),
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without the templates of its site."""
    return extraction.page_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512.

    The tokenizer's folder is taken from ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a language model of six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return maxent.score_texts(_table(spark, tables_dir, "documents"), held_out)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it is clearly in one."""
    return language.of_documents(_table(spark, tables_dir, "documents")).withColumn("kept", language.kept())


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from text, markup and address."""
    return language.of_pages(_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, and where."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def corpus_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to enter a corpus of more even sources, languages and topics."""
    return mixing.mixed(_table(spark, tables_dir, "documents")).drop("row")


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document stand in ten or more documents, and a digest of the rest."""
    rest = line_dedup.without_shared_lines(_table(spark, tables_dir, "documents"), min_documents=10, min_chars=1)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    The tokenizers' folder is taken from ``TOKENIZER_DIR``."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.link_strengths(_table(spark, tables_dir, "documents"), *paths, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
