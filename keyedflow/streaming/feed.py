"""Watch a feed of messages by its own clock: silent senders and messages sent again.

The clock of a feed stands at the greatest arrival time among a message and all before it,
so it never goes back, although messages of merged feeds arrive slightly out of step.
It runs across all keys, which no keyed state could follow; each micro-batch reads where
its predecessor left the clock and scans its own rows in blocks.

Both watchers are ``foreachBatch`` callbacks. What they remember lies in tables, one result
per batch id, so a replayed batch reads the same and gives the same. Nothing holds all rows
of a key in one task. Micro-batches must follow each other in ``order``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.prefix import Running, prefix
from keyedflow.sources.sinks import batch_path, latest_per_key, read_batches, read_results, write_and_read, write_results

FEED_TIME = "feed_time"


class FeedClock:
    """Where the clock stands at each row, and after each micro-batch."""

    def __init__(self, folder: str, order: str, arrived: str):
        self.folder, self.order, self.arrived = folder, order, arrived

    def before(self, spark: SparkSession, batch_id: int):
        """The clock as the batches before this one left it; None at the start."""
        return read_results(spark, batch_path(self.folder, batch_id - 1)).first()["latest"] if batch_id else None

    def stamp(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch with the column ``feed_time``."""
        before = F.lit(self.before(batch.sparkSession, batch_id)).cast("timestamp")
        stamped = prefix(batch, [], self.order, [Running(FEED_TIME, "max", F.col(self.arrived))])
        return stamped.withColumn(FEED_TIME, F.greatest(FEED_TIME, before))

    def advance(self, stamped: DataFrame, batch_id: int):
        """Save where the clock stands after a batch, and return it."""
        latest = stamped.agg(F.max(FEED_TIME)).first()[0] or self.before(stamped.sparkSession, batch_id)
        now = stamped.sparkSession.range(1).select(F.lit(latest).cast("timestamp").alias("latest"))
        write_results(now, batch_path(self.folder, batch_id))
        return latest


class SilenceAlarms:
    """Raise an alarm for each key that was silent for ``hours``, and complete it when the key returns.

    An alarm is raised by the first micro-batch after which the clock has passed it, and written
    again with its end by the one in which the key returns; ``alarms`` gives the latest state of each.
    The table of keys holds one small row per key.
    """

    def __init__(self, folder: str, key: str, order: str, arrived: str, hours: int):
        self.clock = FeedClock(os.path.join(folder, "clock"), order, arrived)
        self.keys, self.found = os.path.join(folder, "keys"), os.path.join(folder, "alarms")
        self.key, self.hours = key, F.expr(f"INTERVAL {int(hours)} HOURS")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.clock.stamp(batch.select(self.key, self.clock.order, self.clock.arrived), batch_id)
        # No silence fits into an hour, so a key's hours tell all; a busy key is summed up before the shuffle.
        ends = [F.min(FEED_TIME).alias("first"), F.max(FEED_TIME).alias("last")]
        heard = rows.groupBy(self.key, F.date_trunc("hour", FEED_TIME).alias("hour")).agg(*ends).drop("hour")
        heard = write_and_read(heard, batch_path(f"{self.found}-heard", batch_id))
        before = self.clock.before(spark, batch_id)
        now = self.clock.advance(heard.select(F.col("last").alias(FEED_TIME)), batch_id)
        if batch_id:
            known = read_results(spark, batch_path(self.keys, batch_id - 1))
            heard = heard.unionByName(known.select(self.key, F.col("last").alias("first"), "last"))
        alarm = F.col("last_seen") + self.hours
        in_order = Window.partitionBy(self.key).orderBy("last", "first")
        ended = heard.select(self.key, F.lag("last").over(in_order).alias("last_seen"), F.col("first").alias("resumed_at"))
        last = write_and_read(heard.groupBy(self.key).agg(F.max("last").alias("last")), batch_path(self.keys, batch_id))
        silent = last.select(self.key, F.col("last").alias("last_seen"), F.lit(None).cast("timestamp").alias("resumed_at"))
        new = F.coalesce(alarm > F.lit(before).cast("timestamp"), F.lit(True))
        alarms = ended.where(F.col("resumed_at") >= alarm).unionByName(silent.where((alarm <= F.lit(now)) & new))
        write_results(alarms.select(self.key, "last_seen", alarm.alias("alarm_at"), "resumed_at"), batch_path(self.found, batch_id))

    def alarms(self, spark: SparkSession) -> DataFrame:
        """One row per silence: key, last_seen, alarm_at and resumed_at, null while it lasts."""
        return latest_per_key(read_batches(spark, self.found), [self.key, "last_seen"])


class ResentFilter:
    """Pass each message on once; a copy passes again only ``hours`` or more after the last that did.

    Copies have equal ``keys``. The messages passed are the memory: a micro-batch reads those of
    the last ``hours`` before it and adds its own. Each round of a micro-batch finds the next
    copy of every message to pass; there are as many as spans of ``hours`` in the batch at most.
    """

    def __init__(self, folder: str, keys: list[str], order: str, arrived: str, hours: int):
        self.clock = FeedClock(os.path.join(folder, "clock"), order, arrived)
        self.memory, self.rounds = os.path.join(folder, "passed"), os.path.join(folder, "rounds")
        self.keys, self.hours = keys, F.expr(f"INTERVAL {int(hours)} HOURS")

    def _remembered(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Messages that passed less than ``hours`` before this batch."""
        since = F.lit(self.clock.before(spark, batch_id)) - self.hours
        recent = read_batches(spark, self.clock.folder).where((F.col("batch_id") < batch_id) & (F.col("latest") > since))
        first = recent.agg(F.min("batch_id")).first()[0]
        # Only the folders of these batches are read.
        passed = read_batches(spark, self.memory).where(F.col("batch_id").between(first, batch_id - 1))
        return passed.where(F.col(FEED_TIME) > since).groupBy(*self.keys).agg(F.max(FEED_TIME).alias("passed_at"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = write_and_read(self.clock.stamp(batch, batch_id), batch_path(self.rounds, batch_id))
        due = F.col("passed_at").isNull() | (F.col(FEED_TIME) >= F.col("passed_at") + self.hours)
        left = stamped
        if batch_id:
            left = stamped.join(self._remembered(spark, batch_id), self.keys, "left").where(due).drop("passed_at")
        passed = []
        while not passed or not left.isEmpty():
            message = F.min_by(F.struct(*stamped.columns), self.clock.order).alias("message")
            first = left.groupBy(*self.keys).agg(message).select("message.*")
            first = write_and_read(first, batch_path(f"{self.rounds}-{len(passed)}-passed", batch_id))
            passed.append(first)
            times = first.select(*self.keys, F.col(FEED_TIME).alias("passed_at"))
            left = left.join(times, self.keys).where(due).drop("passed_at")
            left = write_and_read(left, batch_path(f"{self.rounds}-{len(passed)}-left", batch_id))
        write_results(reduce(DataFrame.unionByName, passed), batch_path(self.memory, batch_id))
        self.clock.advance(stamped, batch_id)

    def passed(self, spark: SparkSession) -> DataFrame:
        """The messages that passed, unchanged."""
        return read_batches(spark, self.memory).drop(FEED_TIME, "batch_id")
