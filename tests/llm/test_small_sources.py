"""Sources far smaller than the rest of the corpus keep their share of the mixture."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedflow.llm import source_schedule


def test_small_sources_meet_their_targets_in_a_large_corpus(spark):
    large = spark.range(200).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 60000)").alias("text"), F.lit("large").alias("source"))
    small = spark.range(24).select(
        (F.col("id") + 1000).alias("doc_id"),
        F.expr("repeat('w ', if(id < 4, 5, 40))").alias("text"),
        F.when(F.col("id") < 4, "tiny").otherwise("small").alias("source"),
    )
    rows = source_schedule.mix_sources(large.unionByName(small), keep=("source",))
    sums = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 3
    for row in sums:
        assert abs(row.taken - row.target) <= 0.02 * row.target, row
