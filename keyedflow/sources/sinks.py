"""Result sinks that survive reruns, crashes and replays.

A rerun of a batch job, or a micro-batch Spark replays after a failure, must
not duplicate rows, and a job must never delete data it did not produce. So
nothing is overwritten: every write goes to a new ``attempt=<n>`` folder inside
the result's folder, and readers take the latest complete one. Spark puts a
``_SUCCESS`` file into a folder once all of its rows are there, so half-written
attempts are never read. All of this is known from storage alone; a new process
goes on where a lost one stopped.

``BatchTableWriter`` writes each micro-batch to a result named by its batch id.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
ATTEMPT = "attempt"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths in storage that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _number(path: str, name: str) -> int:
    return int(re.search(rf"/{name}=(\d+)(/|$)", path)[1])


def _complete(spark: SparkSession, folder: str) -> list[str]:
    """Complete attempts below ``folder`` (which may hold wildcards), oldest first."""
    done = _matching(spark, os.path.join(folder, f"{ATTEMPT}=*", "_SUCCESS"))
    return sorted((path.removesuffix("/_SUCCESS") for path in done), key=lambda path: _number(path, ATTEMPT))


def save_attempt(spark: SparkSession, writer: DataFrameWriter, path: str, fmt: str = "parquet") -> str:
    """Save through ``writer`` as the newest attempt of the result at ``path``; returns its folder."""
    earlier = _matching(spark, os.path.join(path, f"{ATTEMPT}=*"))
    attempt = 1 + max((_number(folder, ATTEMPT) for folder in earlier), default=0)
    folder = os.path.join(path, f"{ATTEMPT}={attempt}")
    writer.mode("errorifexists").format(fmt).save(folder)
    return folder


def write_results(df: DataFrame, path: str) -> str:
    """Write ``df`` as the result at ``path``, in place of any earlier one; returns the folder written."""
    return save_attempt(df.sparkSession, df.write, path)


def read_results(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The latest complete result written to ``path``."""
    attempts = _complete(spark, path)
    if not attempts:
        raise FileNotFoundError(f"no complete result at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(attempts[-1])


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage at the folder."""
    return df.sparkSession.read.schema(df.schema).parquet(write_results(df, path))


def batch_path(path: str, batch_id: int) -> str:
    """Where the result of one micro-batch lies."""
    return os.path.join(path, f"{BATCH_COLUMN}={batch_id}")


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The latest micro-batch with a complete result under ``path``, or None."""
    return max((_number(folder, BATCH_COLUMN) for folder in _complete(spark, batch_path(path, "*"))), default=None)


class BatchTableWriter:
    """A ``foreachBatch`` callback writing each micro-batch to ``<path>/batch_id=<id>``.

    Spark may call it again for the same batch after a failure; the second
    attempt then counts instead of the first. Read the table back with
    ``read_batches``.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_results(batch, batch_path(self.path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row written by ``BatchTableWriter``, once, with its ``batch_id``."""
    latest = {_number(folder, BATCH_COLUMN): folder for folder in _complete(spark, batch_path(path, "*"))}
    if not latest:
        raise FileNotFoundError(f"no complete batch at {path}")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return reader.parquet(*latest.values()).drop(ATTEMPT)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: the row of each key from its latest micro-batch.

    ``row_number() == 1`` by descending batch id is planned as a window group
    limit, so each partition keeps one row per key before the shuffle.
    """
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (
        batches.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .select(*keys, *values)
    )
