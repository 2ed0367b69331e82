"""Run streaming queries over replayed tables, restarting from the checkpoint.

The queries are described by a function that turns the landing streams into
configured, not yet started, ``DataStreamWriter`` objects (sink, output mode and
a checkpoint folder under the one given). For each chunk the runner first lets
the chunk land completely, then starts the queries with an ``availableNow``
trigger: they process everything that has arrived and stop. The next chunk
starts them again from the same checkpoint, so every chunk after the first is
a restart: offsets, state, watermark and each file sink's commit log carry
over, and no micro-batch can see half of a chunk that is still being written.

With ``own_trigger=True`` each of these runs keeps the trigger that its writer asks
for, say a micro-batch and checkpoint every few seconds, until all rows are read.

``live=True`` instead keeps the queries running with their own trigger while
chunks arrive at a steady pace, for jobs whose output depends on the wall clock.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyedflow.sources.replay import Replay

# Seconds between two arrivals while queries keep running.
LIVE_PACE = 5

BuildWriters = Callable[[list[DataFrame], str], "DataStreamWriter | list[DataStreamWriter]"]


def _as_list(items) -> list:
    return list(items) if isinstance(items, (list, tuple)) else [items]


def _finish(queries: list[StreamingQuery], progress: list[dict]) -> None:
    for q in queries:
        progress.extend(q.recentProgress)
        q.stop()
        if q.exception() is not None:
            raise q.exception()


def run_replay(
    spark: SparkSession,
    replays: Replay | Sequence[Replay],
    build: BuildWriters,
    checkpoint: str,
    live: bool = False,
    own_trigger: bool = False,
    linger: float | None = None,
) -> list[dict]:
    """Deliver every chunk and bring the queries up to date after each one.

    ``build(streams, checkpoint)`` receives one landing stream per replay. Live queries
    stop once they have read all rows, or ``linger`` seconds after the last arrival, for
    those that also act without new rows and so are never done.
    Returns the progress reports of all runs, oldest first.
    """
    replays = [replays] if isinstance(replays, Replay) else list(replays)
    chunks = max(r.chunks for r in replays)
    progress: list[dict] = []

    def deliver(index: int) -> None:
        for r in replays:
            if index < r.chunks:
                r.deliver(index)

    def writers() -> list[DataStreamWriter]:
        return _as_list(build([r.stream(spark) for r in replays], checkpoint))

    if live:
        deliver(0)
        queries = [w.start() for w in writers()]
        try:
            for index in range(1, chunks):
                time.sleep(LIVE_PACE)
                deliver(index)
            if linger is not None:
                time.sleep(linger)
            else:
                for q in queries:
                    q.processAllAvailable()
        finally:
            _finish(queries, progress)
        return progress

    for index in range(chunks):
        deliver(index)
        queries = [w.start() if own_trigger else w.trigger(availableNow=True).start() for w in writers()]
        try:
            for q in queries:
                q.processAllAvailable() if own_trigger else q.awaitTermination()
        finally:
            _finish(queries, progress)
    return progress
