"""From crawled documents to training tokens.

    run(spark, folder)

reads ``documents`` and ``benchmark`` in ``folder``.  Every stage takes all documents that the one
before it kept, and its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satpulse.llm import decontamination, near_duplicates, quality_rules, queries, source_mixture, token_tables
from satpulse.sources import tables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no more than traces of test items."""
    benchmark = spark.read.parquet(tables.table_path(sf_dir, "benchmark"))
    return docs.where(~decontamination.is_contaminated(decontamination.benchmark_hits("text", benchmark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return source_mixture.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids, read back from its files."""
    path = tables.fresh_dir(spark, "tokens")
    token_tables.write_token_table(docs, path, queries.tokenizer_path(), queries.END_ID)
    return token_tables.read_token_table(spark, path).select("doc_id", "start", "n_tokens", "tokens")


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(tables.table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = tables.materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
