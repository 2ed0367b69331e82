"""The corpus operators as jobs over the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm import (
    collocations,
    credentials,
    language_models,
    personal_data,
    prefix_trie,
    repeated_passages,
    resharding,
    simhash,
    source_schedule,
    syncmers,
    template_leaks,
    toxicity,
    url_cascade,
)
from keyedflow.llm.corpus import table


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return personal_data.personal_data_report(table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return language_models.document_languages(table(spark, data_dir, "documents"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return simhash.fingerprint_report(table(spark, data_dir, "documents"))


def find_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with the parts of multipart credentials linked."""
    return credentials.credential_report(table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by URL rules and a list of blocked hosts."""
    return url_cascade.judge_pages(table(spark, data_dir, "pages"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other names and numbers."""
    leaks = template_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "n_words", "share", "verbatim")


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, moved from their present files."""
    return resharding.shard_report(table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of sources at target weights takes."""
    return source_schedule.mix_sources(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    return repeated_passages.repeated_passages(table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and of an edited version, compared."""
    return syncmers.edit_report(table(spark, data_dir, "documents"))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def share_conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which beginnings conversations share when each hundred opens alike, and what sharing saves."""
    return prefix_trie.spliced_conversation_trie(table(spark, data_dir, "conversations"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels that are not held out."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
