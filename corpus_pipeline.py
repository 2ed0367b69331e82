"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents its predecessor kept, as a table read from Parquet
files, and returns them in the same columns; the last one adds where each
document lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm.corpus import small_batches, staged, table
from keyedflow.llm.language_models import in_known_language
from keyedflow.llm.resharding import reshard
from keyedflow.llm.simhash import one_per_class
from keyedflow.llm.source_schedule import mixed_documents
from keyedflow.llm.template_leaks import without_leaks


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fit no known language."""
    small_batches(spark)
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    small_batches(spark)
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in shards of near equal bytes."""
    return reshard(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
