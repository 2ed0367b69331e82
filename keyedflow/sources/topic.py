"""Records from a message-broker topic (Kafka) as text values.

``read_topic`` builds the reader; ``decode_topic_records`` turns the broker's
record layout (binary ``value``, ``partition``, ``offset``, ``timestamp``) into
the columns the sales jobs use. Partition and offset are kept because ordering
holds only within a partition. The Kafka connector must be on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    stream: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``, from the earliest offsets by default."""
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if stream and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decode_topic_records(reader.load())


def decode_topic_records(records: DataFrame) -> DataFrame:
    """partition, offset, published_at (broker time) and value as UTF-8 text.

    A record without a value (a tombstone) gives a null value. Nothing is
    filtered, trimmed or deduplicated. Malformed bytes do not stop the job.
    """
    return records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )
