"""Raw input tables with explicit schemas.

Each ingest job reads its input with the schema declared here rather than
inferring one, so a malformed or drifting file fails loudly instead of changing
column types. Parquet scans with these schemas keep column pruning and filter
pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    # Raw event lines from a line feed: arrival number, arrival time, text.
    "tick_lines": "line_no bigint, received_at timestamp, line string",
    # Sales records from a message topic.
    "sales_log": "partition int, offset bigint, published_at timestamp, value string",
    # Free-text lines for word counting.
    "word_lines": "line_no bigint, received_at timestamp, text string",
    # (word, score) records stamped on arrival.
    "word_scores": "seq bigint, word string, score int, received_at timestamp",
    # Two keyed streams to be joined on name.
    "person_ages": "name string, age int, event_ms bigint",
    "person_sexes": "name string, sex string, event_ms bigint",
    # Keyed signed values for running state.
    "key_values": "seq bigint, key_id bigint, value bigint, event_ms bigint",
    # Reports, corrections and cancellations of trades.
    "trades": (
        "msg_no bigint, received_at timestamp, trade_id bigint, version int, code string, "
        "event_ms bigint, price bigint, quantity bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``data_dir`` with its declared schema, in file order."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast any timestamp-without-zone column to a zoned timestamp (session zone UTC)."""
    for field in df.schema.fields:
        if field.dataType.typeName() == "timestamp_ntz":
            df = df.withColumn(field.name, F.col(field.name).cast("timestamp"))
    return df
