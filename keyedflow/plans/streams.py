"""Streaming jobs, run over stored tables replayed in arrival order.

Each job replays its input table into a landing folder in several chunks (so
the query sees several micro-batches, in arrival order), runs a Structured
Streaming query over it with a durable checkpoint, and returns what the sink
holds as a table. After each chunk lands the query runs to completion with an
``availableNow`` trigger and stops; the next chunk starts it again from the
same checkpoint, so every job also survives a stop and restart between
arrivals. The jobs named for restarts cut the input into more chunks.
The two wall-clock jobs instead keep one query running with its own trigger.

Settings follow the batch jobs: 3-second event-time windows with a 10-second
watermark for ticks and persons, 10-second arrival windows for scored words,
groups of 5 for count windows, the last 3 values for the product, groups of 3
for the buffered release, and state expiring 10 seconds after its last write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import millis_to_timestamp, time_text
from keyedflow.operators import ingest
from keyedflow.operators.lateness import with_event_time
from keyedflow.operators import windows as win
from keyedflow.operators.joins import window_join
from keyedflow.plans import keyed, persons, sales, words
from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay, file_order
from keyedflow.sources.sinks import (
    BatchTableWriter,
    batch_path,
    last_batch,
    latest_per_key,
    read_batches,
    read_results,
    write_results,
)
from keyedflow.sources.tables import SCHEMAS, read_table
from keyedflow.sources.topic import decode_topic_records
from keyedflow.streaming import stateful
from keyedflow.streaming.buffers import pending_rows, stream_buffered_batches, stream_clock_firings
from keyedflow.streaming.expiring import ExpiringTotals
from keyedflow.streaming.runner import run_replay
from keyedflow.streaming.windows import WindowFolds, latest_reports, stream_window_apply

CHUNKS = 4
TICK_WINDOW = "3 seconds"
TICK_DELAY = "10 seconds"
WORD_WINDOW = "10 seconds"
WORD_WINDOW_MS = 10_000
FIRE_EVERY = "5 seconds"
FIRE_EVERY_MS = 5_000
PERSON_WINDOW = "3 seconds"
COUNT_WINDOW_ROWS = 5
LAST_N = 3
FLUSH_SIZE = 3
TTL_MS = 10_000
# How far the watermark that releases idle state is behind the greatest event time.
STATE_DELAY_MS = 10_000
SALES_ORDER = ["published_at", "partition", "offset"]
CHECKPOINT_EVERY = "5 seconds"


def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str, trigger: str | None = None):
    """A Parquet file sink (exactly once through its commit log), not yet started."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", os.path.join(checkpoint, name))
        .outputMode("append")
    )
    return writer.trigger(processingTime=trigger) if trigger else writer


def _batch_sink(df: DataFrame, path: str, checkpoint: str, name: str, mode: str = "update", trigger: str | None = None):
    """A ``foreachBatch`` sink writing each micro-batch under its batch id, not yet started."""
    writer = (
        df.writeStream.foreachBatch(BatchTableWriter(path))
        .option("checkpointLocation", os.path.join(checkpoint, name))
        .outputMode(mode)
    )
    return writer.trigger(processingTime=trigger) if trigger else writer


def _replay(spark: SparkSession, data_dir: str, table: str, order: str, base: str, chunks: int = CHUNKS) -> Replay:
    configure(spark)
    return Replay(read_table(spark, data_dir, table), order, os.path.join(base, f"landing_{table}"), chunks)


# --- Replay and sinks -------------------------------------------------------


def replayed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """key_values delivered as a stream in seq order and collected at a file sink."""
    base = work_dir(spark, "replay")
    replay = _replay(spark, data_dir, "key_values", "seq", base)
    out = os.path.join(base, "out")
    run_replay(spark, replay, lambda s, c: _file_sink(s[0], out, c, "q"), os.path.join(base, "ckpt"))
    return spark.read.schema(SCHEMAS["key_values"]).parquet(out)


# --- Event-time window summary ----------------------------------------------


def _stream_summary(stream: DataFrame) -> DataFrame:
    parsed = with_event_time(ingest.parse_event_lines(stream), "event_time", TICK_DELAY)
    agg = win.grouped_by_window(parsed, ["code"], "event_time", TICK_WINDOW).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    return win.flatten_window(agg, ["code"])


def _summary_text(df: DataFrame) -> DataFrame:
    return df.select(
        "code",
        "n",
        time_text(F.col("first")).alias("first_time"),
        time_text(F.col("last")).alias("last_time"),
        time_text(F.col("window_start")).alias("window_start"),
        time_text(F.col("window_end")).alias("window_end"),
    )


def _window_summary_run(spark: SparkSession, data_dir: str, chunks: int) -> DataFrame:
    base = work_dir(spark, "stream_summary")
    replay = _replay(spark, data_dir, "tick_lines", "line_no", base, chunks)
    out, rejects = os.path.join(base, "summary"), os.path.join(base, "rejects")

    def start(streams, ckpt):
        return [
            _file_sink(_stream_summary(streams[0]), out, ckpt, "summary"),
            _file_sink(ingest.event_line_rejects(streams[0]), rejects, ckpt, "rejects"),
        ]

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    schema = "code string, window_start timestamp, window_end timestamp, n long, first timestamp, last timestamp"
    return _summary_text(spark.read.schema(schema).parquet(out))


def stream_window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time summary per code and 3-second window, each emitted once after it closes.

    The lines arrive in four chunks; the query runs once per chunk from its
    checkpoint, so windows, watermark and offsets carry from run to run.
    """
    return _window_summary_run(spark, data_dir, CHUNKS)


def restarted_window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming summary stopped and restarted from its checkpoint between arrivals.

    Six chunks arrive; the query is stopped after each and started again from
    the same checkpoint, with windows still open at every stop.
    """
    return _window_summary_run(spark, data_dir, 6)


# --- Window join ---------------------------------------------------------------


def stream_joined_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages and sexes streams joined on name within 3-second windows, as pairs arrive.

    There is no watermark, so no row is ever too late to find its partners;
    the join keeps both sides as state.
    """
    configure(spark)
    base = work_dir(spark, "stream_join")
    replays = [
        Replay(file_order(read_table(spark, data_dir, t)), "arrival", os.path.join(base, f"landing_{t}"), CHUNKS)
        for t in ("person_ages", "person_sexes")
    ]
    out = os.path.join(base, "pairs")

    def start(streams, ckpt):
        ages = streams[0].select("name", "age", millis_to_timestamp(F.col("event_ms")).alias("age_time"))
        sexes = streams[1].select("name", "sex", millis_to_timestamp(F.col("event_ms")).alias("sex_time"))
        pairs = window_join(ages, sexes, "name", "age_time", "sex_time", PERSON_WINDOW).select(
            "name", "sex", "age", win.WINDOW_START, win.WINDOW_END
        )
        return _file_sink(pairs, out, ckpt, "pairs")

    run_replay(spark, replays, start, os.path.join(base, "ckpt"))
    return spark.read.schema(
        "name string, sex string, age int, window_start timestamp, window_end timestamp"
    ).parquet(out)


# --- Running state over key_values ---------------------------------------------

_KV_OUT = (
    "seq long, key_id long, value long, event_ms long, "
    "prior_total long, total long, least long, ttl_prior long, ttl_total long"
)


def _keyed_run(spark, data_dir, name, chunks: int = CHUNKS) -> DataFrame:
    base = work_dir(spark, name)
    replay = _replay(spark, data_dir, "key_values", "seq", base, chunks)
    out = os.path.join(base, "out")

    def start(streams, ckpt):
        res = stateful.stream_running(
            streams[0],
            ["key_id"],
            ["seq"],
            "value",
            ["seq", "key_id", "value", "event_ms"],
            _KV_OUT,
        )
        return _file_sink(res, out, ckpt, "q")

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return spark.read.schema(_KV_OUT).parquet(out)


def stream_prior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key total before each row, computed with keyed state on a stream."""
    return _keyed_run(spark, data_dir, "stream_prior").select("seq", "key_id", "value", "prior_total")


def stream_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key true running minimum, computed with keyed state on a stream."""
    return _keyed_run(spark, data_dir, "stream_min").select("seq", "key_id", "value", "least")


def resumed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key running totals on a stream stopped and restarted from its checkpoint.

    Six chunks arrive; the query stops after each and resumes from the saved
    state and source position, so no row is lost or written twice.
    """
    return _keyed_run(spark, data_dir, "resumable", chunks=6).select(
        "seq", "key_id", "value", "total"
    )


def _expiring_run(spark: SparkSession, data_dir: str) -> ExpiringTotals:
    base = work_dir(spark, "stream_ttl")
    replay = _replay(spark, data_dir, "key_values", "seq", base)
    totals = ExpiringTotals(base, "key_id", "seq", "value", "event_ms", TTL_MS, STATE_DELAY_MS)

    def start(streams, ckpt):
        return streams[0].writeStream.foreachBatch(totals).option("checkpointLocation", os.path.join(ckpt, "totals"))

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return totals


def stream_expiring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key running total whose state expires 10 s of event time after its last write.

    Every row counts, however late. The state of an idle key is released, and
    starts anew should the key return, once the watermark (10 s behind the
    greatest event time before the row) is 10 s past the key's last write.
    Micro-batch boundaries change nothing.
    """
    totals = _expiring_run(spark, data_dir)
    return read_batches(spark, totals.rows).select("seq", "key_id", "value", "event_ms", "total")


def expiring_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keys the expiring-total stream saw, and how many it still holds in state at its end."""
    totals = _expiring_run(spark, data_dir)
    keys = read_table(spark, data_dir, "key_values").select("key_id", F.lit(False).alias("held"))
    last = last_batch(spark, totals.keys)
    if last is not None:
        state = read_results(spark, batch_path(totals.keys, last))
        keys = keys.unionByName(state.select("key_id", F.lit(True).alias("held")))
    return keys.agg(F.count_distinct("key_id").alias("keys_seen"), F.count_if("held").alias("keys_held"))


def stream_reduced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's 10-second event-time window folded to its least value (earliest on ties) on a restarted stream."""
    base = work_dir(spark, "stream_reduce")
    replay = _replay(spark, data_dir, "key_values", "seq", base)
    folds = WindowFolds(
        os.path.join(base, "folds"), ["key_id"], "event_time", keyed.WINDOW, "seq", ["value"], keyed.smaller_earlier
    )

    def start(streams, ckpt):
        values = streams[0].where(F.col("value").isNotNull())
        timed = values.withColumn("event_time", millis_to_timestamp(F.col("event_ms")))
        return timed.writeStream.foreachBatch(folds).option("checkpointLocation", os.path.join(ckpt, "folds"))

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return folds.result(spark).select("key_id", win.WINDOW_END, "seq", "value")


def stream_name_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A function over each name's whole 3-second window on a restarted stream: count, first and last event time."""
    configure(spark)
    base = work_dir(spark, "stream_apply")
    ages = file_order(read_table(spark, data_dir, "person_ages"))
    replay = Replay(ages, "arrival", os.path.join(base, "landing"), CHUNKS)
    out = os.path.join(base, "reports")

    def start(streams, ckpt):
        timed = streams[0].withColumn("event_time", millis_to_timestamp(F.col("event_ms")))
        reports = stream_window_apply(
            timed, ["name"], "event_time", PERSON_WINDOW, ["event_ms"], persons.first_last, persons.NAME_WINDOW_SCHEMA,
            many_windows=True,
        )
        return _file_sink(reports, out, ckpt, "reports")

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    reports = spark.read.schema(f"{persons.NAME_WINDOW_SCHEMA}, report_no long").parquet(out)
    return latest_reports(reports, ["name"])


# --- Scored words ------------------------------------------------------------------


def stream_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row count windows per word on a stream; open groups live in state."""
    base = work_dir(spark, "stream_count")
    replay = _replay(spark, data_dir, "word_scores", "seq", base)
    out = os.path.join(base, "out")

    def start(streams, ckpt):
        res = stateful.stream_count_window(streams[0], ["word"], "seq", "score", COUNT_WINDOW_ROWS)
        return _file_sink(res, out, ckpt, "q")

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return spark.read.schema(
        "word string, group_no long, first_seq long, last_seq long, total long"
    ).parquet(out)


def _latest_run(spark, data_dir, name, table, order, build, keys, live: bool = False) -> DataFrame:
    base = work_dir(spark, name)
    replay = _replay(spark, data_dir, table, order, base)
    out = os.path.join(base, "out")
    run_replay(
        spark,
        replay,
        lambda s, c: _batch_sink(build(s[0]), out, c, "q"),
        os.path.join(base, "ckpt"),
        live=live,
    )
    return latest_per_key(read_batches(spark, out), keys)


def stream_last_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-three product per word and 10-second arrival window, on a stream."""
    res = _latest_run(
        spark,
        data_dir,
        "stream_last_n",
        "word_scores",
        "seq",
        lambda s: stateful.stream_last_n_product(s, ["word"], "received_at", WORD_WINDOW, "seq", "score", LAST_N),
        ["word", "window_start"],
    )
    return res.select("word", "window_start", "window_end", "product", "n_used")


def stream_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All window aggregates of scores per word and arrival window, on a stream.

    No watermark is set, so no row is dropped however late it arrives; each
    micro-batch reports the windows it changed and the latest report wins.
    """

    def build(s):
        stats = win.window_stats(s, "word", "received_at", WORD_WINDOW, "score", "seq")
        return stats.select(
            "word",
            "window_start",
            "window_end",
            "total",
            "mean",
            F.col("min_value").alias("min_score"),
            F.col("max_value").alias("max_score"),
            "int_avg",
            F.col("min_order").alias("min_seq"),
        )

    res = _latest_run(spark, data_dir, "stream_stats", "word_scores", "seq", build, ["word", "window_start"])
    return res.select(
        "word", "window_start", "window_end", "total", "mean", "min_score", "max_score", "int_avg", "min_seq"
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 10-second arrival window over text lines read as a stream."""

    def build(s):
        return win.window_count(ingest.tokenize(s), "token", "received_at", WORD_WINDOW)

    res = _latest_run(spark, data_dir, "stream_words", "word_lines", "line_no", build, ["token", "window_start"])
    return res.select("token", "window_start", "window_end", "n")


def live_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sums per word in 10-second windows of the wall clock at processing time.

    Each row is stamped with ``current_timestamp()`` when its micro-batch runs,
    as a processing-time window does; results depend on when the job runs.
    """

    def build(s):
        stamped = s.withColumn("processed_at", F.current_timestamp())
        return win.flatten_window(
            win.grouped_by_window(stamped, ["word"], "processed_at", WORD_WINDOW).agg(
                F.sum("score").cast("long").alias("total"), F.count(F.lit(1)).alias("n")
            ),
            ["word"],
        )

    res = _latest_run(
        spark, data_dir, "live_windows", "word_scores", "seq", build, ["word", "window_start"], live=True
    )
    return res.select("word", "window_start", "window_end", "total", "n")


def live_early_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s of wall-clock time, the running sum of each open 10-second window.

    Windows follow the clock at which rows are processed. Each fires twice, at its middle
    and at its end, whether or not new rows came in between.
    """
    base = work_dir(spark, "live_firing")
    replay = _replay(spark, data_dir, "word_scores", "seq", base)
    out = os.path.join(base, "out")
    schema = "word string, window_start timestamp, window_end timestamp, fire_time timestamp, total long"

    def start(streams, ckpt):
        fired = stream_clock_firings(streams[0], "word", "score", WORD_WINDOW_MS, FIRE_EVERY_MS)
        return _file_sink(fired, out, ckpt, "q", trigger=FIRE_EVERY)

    # The last window closes within its length; its firing takes up to one more micro-batch.
    run_replay(spark, replay, start, os.path.join(base, "ckpt"), live=True, linger=2 * WORD_WINDOW_MS / 1000)
    return spark.read.schema(schema).parquet(out)


# --- Sales from a topic -------------------------------------------------------------


def _sales_replay(spark, data_dir, base) -> Replay:
    return _replay(spark, data_dir, "sales_log", "published_at", base)


def _topic_replay(records: DataFrame, base: str, chunks: int = CHUNKS) -> Replay:
    """Broker records (binary value, partition, offset, timestamp) as they were published."""
    return Replay(records, "timestamp", os.path.join(base, "landing_topic"), chunks)


def checkpointed_totals(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Running amount total per key for each accepted sale of a topic, on a restarted stream.

    ``records`` are broker records with UTF-8 values. Sales are ordered by broker time,
    partition and offset; bad records go to a quarantine sink. State and offsets are
    checkpointed with a micro-batch every 5 seconds. The queries stop and restart from
    their checkpoints with every arrival, and the file sinks' commit logs keep each row once.
    """
    configure(spark)
    base = work_dir(spark, "sales_totals")
    out, rejects = os.path.join(base, "totals"), os.path.join(base, "rejects")
    schema = (
        "partition int, offset long, published_at timestamp, key string, amount int, "
        "prior_total long, total long, least long, ttl_prior long, ttl_total long"
    )

    def start(streams, ckpt):
        decoded = decode_topic_records(streams[0])
        sales = ingest.parse_sales_lines(decoded)
        columns = ["partition", "offset", "published_at", "key", "amount"]
        totals = stateful.stream_running(sales, ["key"], SALES_ORDER, "amount", columns, schema)
        return [
            _file_sink(totals, out, ckpt, "totals", CHECKPOINT_EVERY),
            _file_sink(ingest.sales_line_rejects(decoded), rejects, ckpt, "rejects", CHECKPOINT_EVERY),
        ]

    run_replay(spark, _topic_replay(records, base, chunks=2), start, os.path.join(base, "ckpt"), own_trigger=True)
    return spark.read.schema(schema).parquet(out).select("partition", "offset", "key", "amount", "total")


def _released_sales(replay: Replay, decode, base: str) -> DataFrame:
    """Release groups of the sales that ``decode`` finds in the replayed stream, and what is still pending."""
    spark = replay.source.sparkSession
    out, checkpoint = os.path.join(base, "released"), os.path.join(base, "ckpt")

    def start(streams, ckpt):
        sales = ingest.parse_sales_lines(decode(streams[0]))
        released = stream_buffered_batches(sales, "partition", "offset", FLUSH_SIZE, ["key", "amount"])
        return _file_sink(released, out, ckpt, "release")

    run_replay(spark, replay, start, checkpoint)
    released = spark.read.schema("partition int, offset long, key string, amount int, flush_id long").parquet(out)
    waiting = pending_rows(spark, os.path.join(checkpoint, "release"))
    return released.withColumn("pending", F.lit(False)).unionByName(waiting.withColumn("pending", F.lit(True)))


def buffered_sales(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Accepted sales of a topic, released in groups of 3 per partition, on a restarted stream.

    ``records`` are broker records with UTF-8 values. Each partition's incomplete group waits
    in the checkpointed state and is restored after each restart; it is never released short.
    Returns the released rows and, marked ``pending``, those that the last checkpoint holds.
    """
    configure(spark)
    base = work_dir(spark, "sales_release")
    return _released_sales(_topic_replay(records, base), decode_topic_records, base)


def approved_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted sale with whether its key's balance covers it, through a step with per-key state.

    The query stops after every arrival and goes on with the balances in its checkpoint.
    """
    base = work_dir(spark, "refunds")
    replay = _sales_replay(spark, data_dir, base)
    out = os.path.join(base, "decisions")
    schema = "partition int, offset long, key string, amount int, approved boolean, balance long"

    def start(streams, ckpt):
        accepted = ingest.parse_sales_lines(streams[0])
        decisions = stateful.stateful_map(
            accepted, ["key"], SALES_ORDER, sales.approve_refunds, schema, "balance long", many_keys=True
        )
        return _file_sink(decisions, out, ckpt, "decisions")

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return spark.read.schema(schema).parquet(out)


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-key total and count of accepted sales, kept in streaming state."""

    def build(s):
        return ingest.parse_sales_lines(s).groupBy("key").agg(
            F.sum("amount").cast("long").alias("total"), F.count(F.lit(1)).alias("n")
        )

    res = _latest_run(spark, data_dir, "sales_state", "sales_log", "published_at", build, ["key"])
    return res.select("key", "total", "n")


def merged_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key totals table upserted by every micro-batch; a replayed batch changes nothing.

    Each micro-batch reads the table version the previous batch wrote, merges
    its own per-key aggregates into it (new keys inserted, existing keys'
    total and count increased and latest time raised) and writes version
    ``batch_id``, in place of any earlier attempt of the same batch.
    """
    base = work_dir(spark, "sales_merge")
    replay = _sales_replay(spark, data_dir, base)
    table = os.path.join(base, "totals")
    schema = "key string, total long, n long, last_published_at timestamp"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        delta = ingest.parse_sales_lines(batch).groupBy("key").agg(
            F.sum("amount").cast("long").alias("total"),
            F.count(F.lit(1)).alias("n"),
            F.max("published_at").alias("last_published_at"),
        )
        if batch_id > 0:
            delta = delta.unionByName(read_results(session, batch_path(table, batch_id - 1), schema))
        merged = delta.groupBy("key").agg(
            F.sum("total").cast("long").alias("total"),
            F.sum("n").cast("long").alias("n"),
            F.max("last_published_at").alias("last_published_at"),
        )
        write_results(merged, batch_path(table, batch_id))

    def start(streams, ckpt):
        return streams[0].writeStream.foreachBatch(merge).option(
            "checkpointLocation", os.path.join(ckpt, "merge")
        )

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return read_results(spark, batch_path(table, last_batch(spark, table)), schema)


def restarted_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales released in groups of 3 per partition on a restarted stream.

    Pending records live in checkpointed state and complete their group after
    each restart (the query stops after every arrival); the result is every
    released record plus the records still pending at the end.
    """
    base = work_dir(spark, "release")
    return _released_sales(_sales_replay(spark, data_dir, base), lambda stream: stream, base)


def stream_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordination-free ids on a stream with per-partition counters in state.

    The set of partitions is read from the topic's table when the query starts
    (one row per partition).
    """
    base = work_dir(spark, "stream_ids")
    replay = _sales_replay(spark, data_dir, base)
    shards = [r[0] for r in replay.source.select("partition").distinct().collect()]
    out = os.path.join(base, "out")

    def start(streams, ckpt):
        res = stateful.stream_assign_ids(streams[0], "partition", "offset", shards)
        return _file_sink(res, out, ckpt, "q")

    run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    return spark.read.schema("partition int, offset long, id long").parquet(out)


# --- Watermark audit while running ----------------------------------------------------------


def live_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each micro-batch of parsed ticks: the watermark in force and the rows behind it.

    The watermark is the stream's own, as the query reports it for every micro-batch: 0 in the
    first one, and carried on from the checkpoint after a restart. Nothing is dropped here, so
    the rows behind it are those that a windowed job with this delay would count as late.
    """
    base = work_dir(spark, "live_audit")
    replay = _replay(spark, data_dir, "tick_lines", "line_no", base)
    audited = os.path.join(base, "audited")

    def start(streams, ckpt):
        parsed = ingest.parse_event_lines(streams[0]).select("line_no", "code", "event_ms")
        timed = parsed.withColumn("event_time", millis_to_timestamp(F.col("event_ms")))
        return _batch_sink(with_event_time(timed, "event_time", TICK_DELAY), audited, ckpt, "audit", mode="append")

    reports = run_replay(spark, replay, start, os.path.join(base, "ckpt"))
    in_force = {report["batchId"]: report["eventTime"].get("watermark") for report in reports}
    batches = spark.createDataFrame(list(in_force.items()), "batch_id long, watermark string")
    watermark = F.unix_millis(F.col("watermark").cast("timestamp")).alias("watermark_ms")
    rows = read_batches(spark, audited).withColumn("batch_id", F.col("batch_id").cast("long"))
    return rows.join(F.broadcast(batches.select("batch_id", watermark)), "batch_id").select(
        "batch_id", "line_no", "code", "event_ms", "watermark_ms",
        (F.col("event_ms") < F.col("watermark_ms")).alias("behind_watermark"),
    )


# DuckDB statements of the stream jobs whose final output is exact: each equals
# its table form, whatever the micro-batch boundaries and restarts.
REPLAYED_VALUES_SQL = "SELECT seq, key_id, value, event_ms FROM key_values"
STREAM_PRIOR_TOTALS_SQL = keyed.PRIOR_TOTALS_SQL
STREAM_MINIMA_SQL = keyed.MINIMA_SQL
RESUMED_TOTALS_SQL = keyed.TOTALS_SQL
STREAM_EXPIRING_TOTALS_SQL = """WITH earlier AS (
  SELECT *, lag(event_ms) OVER (PARTITION BY key_id ORDER BY seq) AS previous,
    max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM key_values),
lives AS (
  SELECT *, count(*) FILTER (previous IS NULL OR event_ms - previous >= 10000 OR latest - previous >= 20000)
    OVER (PARTITION BY key_id ORDER BY seq) AS life
  FROM earlier)
SELECT seq, key_id, value, event_ms,
  CAST(coalesce(sum(value) OVER (PARTITION BY key_id, life ORDER BY seq), 0) AS BIGINT) AS total
FROM lives"""
EXPIRING_STATE_SIZE_SQL = """WITH k AS (
  SELECT (SELECT max(event_ms) FROM key_values) - max_by(event_ms, seq) < 20000 AS held FROM key_values GROUP BY key_id)
SELECT count(*) AS keys_seen, count(*) FILTER (held) AS keys_held FROM k"""
STREAM_REDUCED_WINDOWS_SQL = keyed.REDUCED_WINDOWS_SQL
STREAM_NAME_WINDOWS_SQL = persons.NAME_WINDOW_CONTENTS_SQL
STREAM_COUNT_WINDOWS_SQL = words.COUNT_WINDOW_SUMS_SQL
STREAM_LAST_PRODUCTS_SQL = words.LAST_THREE_PRODUCTS_SQL
STREAM_SCORE_STATS_SQL = words.WORD_AGGREGATES_SQL
STREAM_WORD_COUNTS_SQL = words.WORD_COUNTS_SQL
STREAM_JOINED_PAIRS_SQL = persons.JOINED_PAIRS_SQL
CHECKPOINTED_TOTALS_SQL = sales.SALE_RUNNING_TOTALS_SQL
RESTARTED_RELEASE_GROUPS_SQL = sales.SALES_RELEASE_GROUPS_SQL
STREAM_RECORD_IDS_SQL = sales.RECORD_IDS_SQL
STREAM_SALES_TOTALS_SQL = f"""WITH {sales._FIELDS}
SELECT key, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n FROM ok GROUP BY key"""
MERGED_SALES_TOTALS_SQL = f"""WITH {sales._FIELDS}
SELECT key, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n,
  timezone('UTC', max(published_at)) AS last_published_at
FROM ok GROUP BY key"""
