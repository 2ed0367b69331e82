"""Replay a stored table as a stream, in arrival order, over several micro-batches.

A file-stream query reads a *landing folder*. ``Replay`` appends the table to
that folder one arrival-order chunk at a time, and the runner in
``keyedflow.streaming.runner`` lets the query consume each chunk before the
next lands. So every micro-batch holds later arrivals than the one before, as
on a real feed, and the query can be stopped and restarted from its checkpoint
between any two chunks. Each chunk is a parallel Spark write filtered on the
order column (pushed down to the Parquet scan), never a pass through Spark's driver.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Replay:
    """``source`` delivered into ``landing`` in ranges of ``order``.

    There are at least ``chunks`` of them, and more for a large table, so that a
    micro-batch holds about ``rows_per_chunk`` rows at most whatever the table's size.

    ``order`` must be an integer or timestamp column giving arrival order. Chunks
    are cut at its quantiles, so idle gaps and bursts do not make them uneven; rows
    of one order value arrive together. Or pass ``bounds`` (microseconds for a
    timestamp order).
    """

    source: DataFrame
    order: str
    landing: str
    chunks: int = 4
    bounds: list[tuple[int, int]] | None = None
    rows_per_chunk: int = 50_000_000

    def __post_init__(self) -> None:
        if self.bounds is not None:
            # Explicit half-open [low, high) ranges of the order column, in arrival order.
            self._bounds = list(self.bounds)
            self.chunks = len(self._bounds)
            return
        if self.chunks < 1:
            raise ValueError("a replay needs at least one chunk")
        key = self._key()
        stats = self.source.agg(F.max(key).alias("last"), F.count(key).alias("n")).first()
        if stats is None or stats["last"] is None:
            self._bounds = [(0, 0)] * self.chunks
            return
        self.chunks = max(self.chunks, math.ceil(stats["n"] / self.rows_per_chunk))
        shares = [i / self.chunks for i in range(self.chunks)]
        starts = self.source.agg(F.percentile_approx(key, shares, max(10_000, 10 * self.chunks))).first()[0]
        # The value at each share ends its chunk; the first chunk starts at the least value.
        starts = [int(starts[0]), *(int(x) + 1 for x in starts[1:])]
        self._bounds = list(zip(starts, [*starts[1:], int(stats["last"]) + 1]))

    def _key(self):
        if dict(self.source.dtypes)[self.order] in ("timestamp", "timestamp_ntz"):
            return F.unix_micros(F.col(self.order).cast("timestamp"))
        return F.col(self.order)

    @property
    def schema(self):
        return self.source.schema

    def deliver(self, index: int) -> None:
        """Append chunk ``index`` to the landing folder."""
        lo, hi = self._bounds[index]
        key = self._key()
        chunk = self.source.where((key >= F.lit(lo)) & (key < F.lit(hi)))
        chunk.write.mode("append").parquet(self.landing)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The landing folder as a streaming DataFrame with the source's schema."""
        return spark.readStream.schema(self.source.schema).parquet(self.landing)


def _same_scheme(path: str) -> str:
    """Local paths appear with one slash or three, depending on who reports them."""
    return re.sub("^file:/+", "file:/", path)


def file_order(df: DataFrame, out: str = "arrival") -> DataFrame:
    """Number the rows of a Parquet scan in file order, for tables whose arrival order is their file order.

    The number is the row's place in its file; files follow each other by path, those of
    a partitioned table by partition folder first. It comes from the scan itself, so however
    the scan is split, every read gives the same.
    """
    paths = sorted(_same_scheme(path) for path in df.inputFiles())
    row = F.col("_metadata.row_index")
    if len(paths) < 2:
        return df.select("*", row.alias(out))
    # Made from pandas, the table of files has a known size, by which Spark picks the join.
    files = df.sparkSession.createDataFrame(pd.DataFrame({"file_path_": paths, "file_no_": range(len(paths))}))
    path = F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")
    placed = df.select("*", row.alias(out), path.alias("file_path_")).join(files, "file_path_")
    number = F.shiftleft(F.col("file_no_").cast("long"), 40) + F.col(out)
    return placed.withColumn(out, number).select(*df.columns, out)
