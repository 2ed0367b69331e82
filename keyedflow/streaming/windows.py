"""A caller's functions over event-time windows on a stream.

No row is dropped for lateness: a window that gets rows in a later micro-batch
is reported again, and the latest report counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keyedflow.operators.windows import WINDOW_END, WINDOW_START, fold, window_reduce, with_window
from keyedflow.sources.sinks import BATCH_COLUMN, batch_path, read_batches, write_results
from keyedflow.streaming.blocks import BLOCK, STRETCH, block_of, stretch_of_windows
from keyedflow.streaming.exact import MISSING, integer_columns, restored, with_marked_nulls

REPORT = "report_no"
# Few, since each call reaches its list state through a connection of its own.
BLOCKS = 64


class _WindowContents(StatefulProcessor):
    """Append a block's new rows to its state, and report on the windows that got any.

    The rows of a micro-batch are one entry, in Arrow's file format, which keeps every type exactly.
    """

    def __init__(self, group: list[str], columns: list[str], integers: list[str], func, many_windows: bool) -> None:
        self.group, self.columns, self.integers = group, columns, integers
        self.func, self.many_windows = func, many_windows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rows = handle.getListState("contents", "rows binary")
        self.reports = handle.getValueState("reports", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([chunk.set_axis([BLOCK, STRETCH, *self.group, *self.columns, MISSING], axis=1) for chunk in rows])
        new = restored(new, self.integers)[[*self.group, *self.columns]].reset_index(drop=True)
        report, earlier = 1, []
        if self.reports.exists():
            report += self.reports.get()[0]
            touched = new[self.group].drop_duplicates()
            earlier = [_unpacked(entry[0]).merge(touched, on=self.group) for entry in self.rows.get()]
        self.reports.update((report,))
        self.rows.appendValue((_packed(new),))
        contents = pd.concat([*(part for part in earlier if len(part)), new], ignore_index=True)
        if self.many_windows:
            yield self.func(contents).assign(**{REPORT: report})
        else:
            for _, window in contents.groupby(self.group, sort=False, dropna=False):
                yield self.func(window.reset_index(drop=True)).assign(**{REPORT: report})

    def close(self) -> None:
        """Nothing to release: the state store belongs to the query."""


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(entry: bytes) -> pd.DataFrame:
    return pa.ipc.open_file(pa.BufferReader(bytes(entry))).read_all().to_pandas()


def stream_window_apply(
    stream: DataFrame,
    keys: list[str],
    time: str,
    size: str,
    columns: list[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    many_windows: bool = False,
) -> DataFrame:
    """Run ``func`` over each key's whole window whenever the window has got new rows.

    ``func`` receives the key, the window bounds and ``columns`` of all rows the window has had
    so far and returns any number of rows of ``schema``, which must name ``keys`` and
    ``window_start``. With ``many_windows=True`` it receives several whole windows at once and
    returns the rows of all, which is much faster where most windows are small. Rows are kept in
    the query's checkpointed state, in blocks of keys and successive windows; a micro-batch
    writes only its new ones. Pass what the sink holds to ``latest_reports``.
    """
    windowed = with_window(stream, time, size).where(F.col(WINDOW_START).isNotNull())
    group = [*keys, WINDOW_START, WINDOW_END]
    columns = [c for c in columns if c not in group]
    integers = integer_columns(windowed.select(*group, *columns), [])
    dealt = windowed.select(block_of(keys, BLOCKS), stretch_of_windows(), *group, *columns)
    marked = with_marked_nulls(dealt, integers)
    return marked.groupBy(BLOCK, STRETCH).transformWithStateInPandas(
        _WindowContents(group, columns, integers, func, many_windows),
        outputStructType=f"{schema}, {REPORT} long",
        outputMode="append",
        timeMode="none",
    )


def latest_reports(reports: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key's and window's latest report."""
    latest = F.max(REPORT).over(Window.partitionBy(*keys, WINDOW_START))
    return reports.withColumn("latest", latest).where(F.col(REPORT) == F.col("latest")).drop(REPORT, "latest")


class WindowFolds:
    """A ``foreachBatch`` callback that folds each key's window with an associative ``reducer``.

    Micro-batches must follow each other in ``order``. Each one is folded by ``window_reduce``, so
    a busy key is spread over many tasks, and leaves one record per key and window it touched
    under its batch id; a replayed batch replaces its own. ``result`` folds these records on.
    """

    def __init__(
        self, path: str, keys: list[str], time: str, size: str, order: str, fields: list[str],
        reducer: Callable[[Column, Column], Column],
    ):
        self.path, self.keys, self.time, self.size = path, keys, time, size
        self.order, self.fields, self.reducer = order, fields, reducer

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folded = window_reduce(batch, self.keys, self.time, self.size, self.order, self.fields, self.reducer)
        write_results(folded, batch_path(self.path, batch_id))

    def result(self, spark: SparkSession) -> DataFrame:
        """Keys, window bounds and the record each window has been folded to so far."""
        record = F.struct(self.order, *self.fields).alias("record")
        parts = F.array_sort(F.collect_list(F.struct(BATCH_COLUMN, record)))
        folded = fold(F.transform(parts, lambda part: part["record"]), self.reducer).alias("folded")
        groups = read_batches(spark, self.path).groupBy(*self.keys, WINDOW_START, WINDOW_END)
        return groups.agg(folded).select(*self.keys, WINDOW_START, WINDOW_END, "folded.*")
