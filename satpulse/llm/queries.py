"""The corpus jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from satpulse.llm import decontamination, language_id, near_duplicates, quality_rules, repeated_lines
from satpulse.llm import source_mixture, token_alignment, token_tables, url_filter, web_archives
from satpulse.sources import tables

#: Id that closes every document.
END_ID = 2
#: Part of their shingles that documents of a reported group share with a neighbour.
GROUP_SIMILARITY = 0.85
#: Verdicts by host and start of path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(folder, name))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the byte-level BPE, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of test items, and how much of them."""
    return decontamination.contamination_report(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with spans of mixed texts."""
    return language_id.language_report(_read(spark, folder, "documents"))


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and report each document's place and checksum."""
    path = tables.fresh_dir(spark, "tokens")
    token_tables.write_token_table(_read(spark, folder, "documents"), path, tokenizer_path(), END_ID)
    stored = token_tables.read_token_table(spark, path)
    return stored.select("doc_id", "start", "n_tokens", token_tables.ids_crc32("tokens").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch or keep, by rules and a learned classifier."""
    return url_filter.judge_urls(_read(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    packages = web_archives.write_packages(_read(spark, folder, "pages"), tables.fresh_dir(spark, "archives"))
    return web_archives.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of sources takes of each document."""
    return source_mixture.mixture(_read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies, and the document that stands for each."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), GROUP_SIMILARITY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that show poor text, and which documents to keep."""
    return quality_rules.quality_report(_read(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when lines found in several documents are dropped."""
    return repeated_lines.line_report(_read(spark, folder, "documents"))


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = _read(spark, folder, "documents")
    return token_alignment.alignment_report(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
