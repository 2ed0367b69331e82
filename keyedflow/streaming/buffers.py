"""State that is appended to, and timers: buffered release and firings by the clock.

Both steps run on Spark's ``transformWithState``. A buffer is a list in the state store:
new rows are appended, and the list is rewritten only when a group is released. What is
still buffered can be read from the checkpoint at any time, also after the query stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keyedflow.operators.windows import WINDOW_END, WINDOW_START
from keyedflow.streaming.exact import MISSING, integer_columns, restored, with_marked_nulls

PENDING = "pending"


class _Release(StatefulProcessor):
    """Hand on a shard's rows in groups of ``n``; ``columns`` begin with the order column."""

    def __init__(self, n: int, shard: str, columns: list[str], integers: list[str], row_schema: str) -> None:
        self.n, self.shard, self.columns, self.integers, self.row_schema = n, shard, columns, integers, row_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState(PENDING, self.row_schema)
        self.count = handle.getValueState("count", "seen long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Spark renames columns on the way here if their names are no Python identifiers.
        new = pd.concat(list(rows)).set_axis([self.shard, *self.columns, MISSING], axis=1)
        new = restored(new, self.integers)[self.columns].sort_values(self.columns[0], kind="stable")
        new = new.astype(object).where(new.notna(), None)
        seen = self.count.get()[0] if self.count.exists() else 0
        new["flush_id"] = (seen + np.arange(len(new))) // self.n
        self.count.update((seen + len(new),))
        complete = (seen + len(new)) // self.n
        stay = new["flush_id"] >= complete
        left = list(new[stay].itertuples(index=False, name=None))
        if seen // self.n == complete:
            self.pending.appendList(left)
            return
        released = new[~stay]
        if seen % self.n:
            held = pd.DataFrame(list(self.pending.get()), columns=new.columns, dtype=object)
            released = pd.concat([held, released])
        self.pending.clear()
        if left:
            self.pending.put(left)
        yield released.assign(**{self.shard: key[0]})[[self.shard, *new.columns]]

    def close(self) -> None:
        """Nothing to release: the state store belongs to the query."""


def stream_buffered_batches(stream: DataFrame, shard: str, order: str, n: int, carried: list[str]) -> DataFrame:
    """Release each shard's rows in complete groups of ``n``, in ``order``.

    Returns shard, order, the ``carried`` columns and ``flush_id``, the group's number within
    its shard. All rows of a group come out in the same micro-batch. A short last group stays
    in the checkpointed state, also over restarts, until later rows complete it; see
    :func:`pending_rows`. Later micro-batches must hold later rows of a shard.
    """
    if n < 1:
        raise ValueError("the group size must be at least 1")
    types = dict(stream.dtypes)
    columns = [order, *carried]
    row_schema = ", ".join(f"`{c}` {types[c]}" for c in columns) + ", flush_id long"
    integers = integer_columns(stream.select(*columns), [])
    marked = with_marked_nulls(stream, integers).select(shard, *columns, MISSING)
    return marked.groupBy(shard).transformWithStateInPandas(
        _Release(n, shard, columns, integers, row_schema),
        outputStructType=f"`{shard}` {types[shard]}, {row_schema}",
        outputMode="append",
        timeMode="none",
    )


def pending_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The rows that a query of :func:`stream_buffered_batches` still holds, from its checkpoint."""
    state = spark.read.format("statestore").option("stateVarName", PENDING).load(checkpoint)
    return state.select("key.*", "list_element.*")


class _ClockFirings(StatefulProcessor):
    """Sums per window of the processing clock, reported whenever a timer expires."""

    def __init__(self, key: str, size_ms: int, every_ms: int) -> None:
        self.key, self.size_ms, self.every_ms = key, size_ms, every_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sums = handle.getMapState("sums", "window_ms long", "total long, n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        window = (now // self.size_ms * self.size_ms,)
        total, n = 0, 0
        for chunk in rows:
            total += int(chunk["amount"].astype(object).sum())
            n += int(chunk["counts"].sum())
        if self.sums.containsKey(window):
            before = self.sums.getValue(window)
            total, n = total + before[0], n + before[1]
        else:
            self.handle.registerTimer(now // self.every_ms * self.every_ms + self.every_ms)
        self.sums.updateValue(window, (total, n))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        start = (fired - 1) // self.size_ms * self.size_ms
        end = start + self.size_ms
        total, n = self.sums.getValue((start,))
        if fired < end:
            self.handle.registerTimer(min(fired + self.every_ms, end))
        else:
            self.sums.removeKey((start,))
        times = {c: pd.to_datetime([ms], unit="ms") for c, ms in ((WINDOW_START, start), (WINDOW_END, end), ("fire_time", fired))}
        yield pd.DataFrame({self.key: [key[0]], **times, "total": pd.array([total if n else None], "Int64")})

    def close(self) -> None:
        """Nothing to release: the state store belongs to the query."""


def stream_clock_firings(stream: DataFrame, key: str, value: str, size_ms: int, every_ms: int) -> DataFrame:
    """Every ``every_ms`` of the wall clock, the running sum of each open window of ``size_ms``.

    Windows follow the clock at which rows are processed. A window fires at each multiple of
    ``every_ms`` until it closes, with or without new rows, and is forgotten after its last
    firing. Nulls add nothing; a window of nulls has a null sum.
    """
    kind = dict(stream.dtypes)[key]
    amounts = stream.select(
        key, F.coalesce(F.col(value).cast("long"), F.lit(0)).alias("amount"), F.col(value).isNotNull().cast("int").alias("counts")
    )
    return amounts.groupBy(key).transformWithStateInPandas(
        _ClockFirings(key, size_ms, every_ms),
        outputStructType=f"`{key}` {kind}, {WINDOW_START} timestamp, {WINDOW_END} timestamp, fire_time timestamp, total long",
        outputMode="append",
        timeMode="processingTime",
    )
