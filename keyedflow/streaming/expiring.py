"""Per-key totals with expiring state on a stream, exact for rows however late.

Spark drops rows behind the watermark from a stateful operator that releases
state by event time. This job must keep them, so it holds its state in a table:
each micro-batch reads the live keys its predecessor left, runs the two-level
scan of the table jobs over them and its own rows, and writes the keys that are
still alive under its own batch id. A replayed batch reads the same predecessor
and gives the same rows, and a hot key is spread over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.prefix import Running, prefix
from keyedflow.operators.running import expiring_total
from keyedflow.sources.sinks import batch_path, read_results, write_and_read, write_results


class ExpiringTotals:
    """A ``foreachBatch`` callback; micro-batches must follow each other in ``order``.

    A row restarts its key's total if the event-time clock stands ``ttl_ms`` or
    more after the key's previous row. The clock shows the row's own time or the
    watermark, ``delay_ms`` behind the greatest time of all earlier rows,
    whichever is later. Keys the watermark has left behind are released.

    Results go to ``<folder>/rows`` (read them with ``read_batches``), live keys to
    ``<folder>/keys`` and the greatest time seen to ``<folder>/clock``.
    """

    def __init__(self, folder: str, key: str, order: str, value: str, time_ms: str, ttl_ms: int, delay_ms: int):
        self.rows, self.keys, self.clock = (os.path.join(folder, name) for name in ("rows", "keys", "clock"))
        self.key, self.order, self.value, self.time_ms = key, order, value, time_ms
        self.ttl_ms, self.delay_ms = ttl_ms, delay_ms

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(self.key, self.order, self.value, self.time_ms)
        seen = rows.agg(F.min(self.order).alias("first"), F.max(self.time_ms).alias("latest")).first()
        latest = None
        if batch_id > 0:
            latest = read_results(spark, batch_path(self.clock, batch_id - 1)).first()["latest"]

        earlier = prefix(rows, [], self.order, [Running("before", "max", F.col(self.time_ms))], inclusive=False)
        watermark = F.greatest("before", F.lit(latest).cast("long")) - self.delay_ms
        rows = earlier.withColumn("now", F.greatest(self.time_ms, watermark)).withColumn("held", F.lit(False)).drop("before")
        if batch_id > 0:
            # A live key enters as a row before all others that brings its total along.
            held = read_results(spark, batch_path(self.keys, batch_id - 1))
            before_all = F.lit((seen["first"] or 0) - 1).cast("long")
            rows = rows.unionByName(
                held.select(
                    self.key,
                    before_all.alias(self.order),
                    F.col("total").alias(self.value),
                    self.time_ms,
                    F.col(self.time_ms).alias("now"),
                    F.lit(True).alias("held"),
                )
            )
        totals = expiring_total(rows, self.key, self.order, self.value, self.time_ms, self.ttl_ms, now="now")
        totals = write_and_read(totals.drop("now"), batch_path(f"{self.rows}-with-state", batch_id))

        latest = max((ms for ms in (latest, seen["latest"]) if ms is not None), default=None)
        last = totals.groupBy(self.key).agg(F.max_by(F.struct(self.time_ms, "total"), self.order).alias("last"))
        alive = F.lit(latest).cast("long") - self.delay_ms - F.col(self.time_ms) < self.ttl_ms
        write_results(last.select(self.key, "last.*").where(alive), batch_path(self.keys, batch_id))
        write_results(spark.range(1).select(F.lit(latest).cast("long").alias("latest")), batch_path(self.clock, batch_id))
        write_results(totals.where(~F.col("held")).drop("held"), batch_path(self.rows, batch_id))
