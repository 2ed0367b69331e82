"""Results survive failed writes, new processes and replayed micro-batches."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from keyedflow.session import work_dir
from keyedflow.sources.sinks import BatchTableWriter, last_batch, read_batches, read_results, write_results

OTHER_PROCESS = """
import sys
from keyedflow.session import local_session
from keyedflow.sources.sinks import write_results
write_results(local_session(1).range(5), sys.argv[1])
"""


def _ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_the_earlier_result(spark):
    path = os.path.join(work_dir(spark, "sink"), "ids")
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        write_results(failing, path)
    with pytest.raises(FileNotFoundError):
        read_results(spark, path)
    write_results(spark.range(2), path)
    with pytest.raises(Exception, match="lost"):
        write_results(failing, path)
    assert _ids(read_results(spark, path)) == [0, 1]


def test_another_process_replaces_the_result(spark):
    path = os.path.join(work_dir(spark, "sink"), "ids")
    write_results(spark.range(2), path)
    subprocess.run([sys.executable, "-c", OTHER_PROCESS, path], check=True, timeout=120, capture_output=True)
    assert _ids(read_results(spark, path)) == [0, 1, 2, 3, 4]


def test_replayed_batch_counts_once(spark):
    path = os.path.join(work_dir(spark, "sink"), "batches")
    BatchTableWriter(path)(spark.range(2), 0)
    BatchTableWriter(path)(spark.range(2, 4), 1)
    BatchTableWriter(path)(spark.range(2, 4), 1)
    got = read_batches(spark, path)
    assert got.columns == ["id", "batch_id"]
    assert _ids(got) == [0, 1, 2, 3]
    assert last_batch(spark, path) == 1
