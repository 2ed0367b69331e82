"""Jobs over raw tick lines (``CODE,EPOCH_MS`` from a line feed).

Settings of the event-time summary: 3-second tumbling windows on the event
time and a 10-second watermark delay; arrival order is ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import time_text
from keyedflow.operators import ingest, lateness
from keyedflow.operators.prefix import Blocks, Running, plan_blocks, prefix
from keyedflow.operators.windows import WINDOW_END, WINDOW_START, with_window
from keyedflow.session import configure, work_dir
from keyedflow.sources.sinks import write_and_read, write_results
from keyedflow.sources.tables import read_table

WINDOW = "3 seconds"
WINDOW_MS = 3_000
DELAY_MS = 10_000
KEPT_PERMILLE = (900, 950, 980, 990)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "tick_lines")


def _blocks(ticks: DataFrame) -> Blocks:
    """Arrival-order blocks sized from the raw lines' line_no, before any parsing."""
    return plan_blocks(ticks.select("line_no"), "line_no")


def parsed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted tick lines: line_no, received_at, code, event_ms, event_time."""
    return ingest.parse_event_lines(_ticks(spark, data_dir))


def accepted_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Accepted ticks (line_no, code, event_ms, event_time) written once as a work table.

    The running watermark reads its input twice (rows and per-block maxima);
    reading a compact written table twice is cheaper than parsing the raw text
    twice, and it cuts the lineage.
    """
    parsed = ingest.parse_event_lines(_ticks(spark, data_dir)).select("line_no", "code", "event_ms", "event_time")
    return write_and_read(parsed, f"{work_dir(spark, name)}/accepted")


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick lines that do not parse: line_no, line, reason, written to a quarantine table."""
    return write_and_read(ingest.event_line_rejects(_ticks(spark, data_dir)), f"{work_dir(spark, 'tick_rejects')}/quarantine")


def tick_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined tick lines per reason, with the share of all lines, to watch feed quality."""
    ticks = _ticks(spark, data_dir)
    total = ticks.count()
    return (
        ingest.event_line_rejects(ticks)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / F.lit(total))
    )


def tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted tick with its 3-second event-time window."""
    return with_window(parsed_ticks(spark, data_dir), "event_time", WINDOW).select(
        "line_no", "code", "event_time", WINDOW_START, WINDOW_END
    )


def summarise_windows(windowed: DataFrame) -> DataFrame:
    """Per code and window: row count, first and last event time, bounds, all as text.

    Rows whose event time is beyond what a timestamp can hold have no window and are left out.
    """
    return (
        windowed.where(F.col(WINDOW_START).isNotNull())
        .groupBy("code", WINDOW_START, WINDOW_END)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_time").alias("__first"),
            F.max("event_time").alias("__last"),
        )
        .select(
            "code",
            "n",
            time_text(F.col("__first")).alias("first_time"),
            time_text(F.col("__last")).alias("last_time"),
            time_text(F.col(WINDOW_START)).alias("window_start"),
            time_text(F.col(WINDOW_END)).alias("window_end"),
        )
    )


def tick_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window summary over every accepted tick; nothing is dropped for lateness."""
    return summarise_windows(with_window(parsed_ticks(spark, data_dir), "event_time", WINDOW))


def tick_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum, watermark in force and lateness flags for each accepted tick."""
    accepted = accepted_table(spark, data_dir, "watermark_audit")
    audited = lateness.watermark_audit(accepted, "line_no", "event_ms", DELAY_MS, WINDOW_MS, _blocks(accepted))
    return audited.select(
        "line_no", "code", "event_ms", "max_ms", "watermark_ms", "behind_watermark", "window_closed"
    )


def ticks_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ticks whose window was still open when they arrived, with the window."""
    accepted = accepted_table(spark, data_dir, "ticks_on_time")
    kept = lateness.drop_late_events(accepted, "line_no", "event_ms", DELAY_MS, WINDOW_MS, _blocks(accepted))
    return with_window(kept, "event_time", WINDOW).select(
        "line_no", "code", "event_time", WINDOW_START, WINDOW_END
    )


def tick_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: ticks kept and ticks dropped as late."""
    accepted = accepted_table(spark, data_dir, "late_counts")
    return lateness.late_drop_counts(
        accepted, ["code"], "line_no", "event_ms", DELAY_MS, WINDOW_MS, _blocks(accepted)
    )


def event_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-time summary job: ingest, quarantine, drop late rows, summarise, write.

    The lines are parsed once and written as a work table (the raw text kept
    only for rejected lines), which cuts the lineage: the quarantine is
    ``rejects``, and the summary of the rows whose window was still open is
    written to ``summary`` and returned as read back, both from that table.
    """
    ticks = _ticks(spark, data_dir)
    out = work_dir(spark, "event_time_summary")
    annotated = ingest.annotate_event_lines(ticks).select(
        "line_no",
        "code",
        "event_ms",
        "event_time",
        ingest.REASON,
        F.when(F.col(ingest.REASON).isNotNull(), F.col("line")).alias("line"),
    )
    parsed = write_and_read(annotated, f"{out}/parsed")
    write_and_read(
        parsed.where(F.col(ingest.REASON).isNotNull()).select("line_no", "line", ingest.REASON),
        f"{out}/rejects",
    )
    accepted = parsed.where(F.col(ingest.REASON).isNull()).select("line_no", "code", "event_ms", "event_time")
    kept = lateness.drop_late_events(accepted, "line_no", "event_ms", DELAY_MS, WINDOW_MS, _blocks(accepted))
    summary = summarise_windows(with_window(kept, "event_time", WINDOW))
    return write_and_read(summary, f"{out}/summary")


def delays_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest watermark delay that keeps 90, 95, 98 and 99% of the ticks from being dropped.

    Every tick has a least delay under which its window is still open. Ticks are counted per
    such delay and the counts summed up in its order.
    """
    accepted = accepted_table(spark, data_dir, "delays_needed")
    seen = lateness.earlier_max(accepted, "line_no", "event_ms", blocks=_blocks(accepted))
    window_start = F.col("event_ms") - F.pmod("event_ms", F.lit(WINDOW_MS))
    least = F.greatest(F.coalesce("earlier_max_ms", F.lit(0)) - window_start - (WINDOW_MS - 2), F.lit(0))
    counts = seen.groupBy(least.cast("long").alias("delay_ms")).agg(F.count("*").alias("n"))
    counts = write_and_read(counts, f"{work_dir(spark, 'delays_needed')}/counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    upto = prefix(counts, [], "delay_ms", [Running("kept", "sum", F.col("n"))])
    first = [
        F.min(F.when(F.col("kept") * 1000 >= F.lit(total * share), F.struct("delay_ms", "kept"))).alias(f"at_{share}")
        for share in KEPT_PERMILLE
    ]
    rows = [F.struct(F.lit(share).alias("share_permille"), F.col(f"at_{share}").alias("at")) for share in KEPT_PERMILLE]
    return upto.agg(*first).select(F.inline(F.array(*rows))).select(
        "share_permille",
        F.coalesce("at.delay_ms", F.lit(0)).cast("long").alias("delay_ms"),
        F.coalesce(F.lit(total) - F.col("at.kept"), F.lit(0)).cast("long").alias("dropped"),
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long ticks took to arrive, per minute of arrival: exact median, 95th and 99th percentile, maximum.

    Equal delays are counted first, so a busy minute is as many rows as it has different
    delays. A delay is negative if the event time lies ahead.
    """
    delay = (F.unix_millis("received_at") - F.col("event_ms")).alias("delay")
    counted = parsed_ticks(spark, data_dir).groupBy(F.date_trunc("minute", "received_at").alias("minute_start"), delay).count()
    minute = Window.partitionBy("minute_start")
    up_to = F.sum("count").over(minute.orderBy("delay"))
    ranked = counted.withColumns({"up_to": up_to, "all": F.sum("count").over(minute)})
    reached = {f"p{p}_ms": F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("delay"))) for p in (50, 95, 99)}
    return ranked.groupBy("minute_start").agg(
        F.sum("count").alias("n"), *(column.alias(name) for name, column in reached.items()), F.max("delay").alias("max_ms")
    )


def merge_corrections(summary: DataFrame, corrections: DataFrame) -> DataFrame:
    """``summary`` with corrected windows in the place of their old rows; merging twice changes nothing."""
    untouched = summary.join(corrections, ["code", "window_start"], "left_anti")
    return untouched.select(*summary.columns).unionByName(corrections.select(*summary.columns))


def summary_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate every window of the published summary that lost ticks dropped as late.

    The published summary is written to ``summary`` and the corrected windows, which are
    returned with their published count, to ``corrections``. Merging them gives ``summary``
    a new version that misses no tick.
    """
    out = work_dir(spark, "summary_corrections")
    accepted = accepted_table(spark, data_dir, "summary_corrections")
    kept = lateness.drop_late_events(accepted, "line_no", "event_ms", DELAY_MS, WINDOW_MS, _blocks(accepted))
    published = write_and_read(summarise_windows(with_window(kept, "event_time", WINDOW)), f"{out}/summary")
    complete = summarise_windows(with_window(accepted, "event_time", WINDOW))
    counts = published.select("code", "window_start", F.col("n").alias("published_n"))
    corrected = (
        complete.join(counts, ["code", "window_start"], "left")
        .withColumn("published_n", F.coalesce("published_n", F.lit(0).cast("long")))
        .where("n > published_n")
        .select("code", "window_start", "window_end", "n", "published_n", "first_time", "last_time")
    )
    corrected = write_and_read(corrected, f"{out}/corrections")
    write_results(merge_corrections(published, corrected), f"{out}/summary")
    return corrected


# DuckDB statements of what the tick jobs return, over a view named tick_lines.
# Fields follow the JVM split on non-word runs: trailing empty fields dropped.
_TICK_FIELDS = r"""
f AS (
  SELECT line_no, received_at, line,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
    END AS fields
  FROM tick_lines),
p AS (
  SELECT line_no, received_at, line, fields[1] AS code, len(fields) AS nf,
    CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[0-9]+')
         THEN TRY_CAST(fields[2] AS BIGINT) END AS event_ms
  FROM f),
ok AS (
  SELECT line_no, received_at, code, event_ms, make_timestamp(event_ms * 1000) AS event_time,
    event_ms - (((event_ms % 3000) + 3000) % 3000) AS ws_ms
  FROM p WHERE nf >= 2 AND event_ms IS NOT NULL),
audit AS (
  SELECT *, greatest(0, coalesce(max(event_ms) OVER (ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS watermark_ms
  FROM ok)
"""

PARSED_TICKS_SQL = f"""WITH {_TICK_FIELDS}
SELECT line_no, timezone('UTC', received_at) AS received_at, code, event_ms, event_time FROM ok"""

TICK_REJECTS_SQL = f"""WITH {_TICK_FIELDS}
SELECT line_no, line, CASE WHEN nf < 2 THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM p WHERE NOT (nf >= 2 AND event_ms IS NOT NULL)"""

TICK_WINDOWS_SQL = f"""WITH {_TICK_FIELDS}
SELECT line_no, code, event_time, make_timestamp(ws_ms * 1000) AS window_start,
  make_timestamp((ws_ms + 3000) * 1000) AS window_end FROM ok"""

_SUMMARY = """
SELECT code, count(*) AS n,
  strftime(make_timestamp(min(event_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS first_time,
  strftime(make_timestamp(max(event_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS last_time,
  strftime(make_timestamp(ws_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
  strftime(make_timestamp((ws_ms + 3000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end
"""

TICK_WINDOW_SUMMARY_SQL = f"""WITH {_TICK_FIELDS}
{_SUMMARY} FROM ok GROUP BY code, ws_ms"""

TICK_WATERMARK_AUDIT_SQL = f"""WITH {_TICK_FIELDS}
SELECT line_no, code, event_ms, greatest(0, max(event_ms) OVER (ORDER BY line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS max_ms,
  watermark_ms, event_ms < watermark_ms AS behind_watermark,
  ws_ms + 3000 - 1 <= watermark_ms AS window_closed
FROM audit"""

TICKS_ON_TIME_SQL = f"""WITH {_TICK_FIELDS}
SELECT line_no, code, event_time, make_timestamp(ws_ms * 1000) AS window_start,
  make_timestamp((ws_ms + 3000) * 1000) AS window_end
FROM audit WHERE NOT (ws_ms + 3000 - 1 <= watermark_ms)"""

TICK_LATE_COUNTS_SQL = f"""WITH {_TICK_FIELDS}
SELECT code, count(*) FILTER (WHERE NOT (ws_ms + 3000 - 1 <= watermark_ms)) AS kept,
  count(*) FILTER (WHERE ws_ms + 3000 - 1 <= watermark_ms) AS dropped
FROM audit GROUP BY code"""

EVENT_TIME_SUMMARY_SQL = f"""WITH {_TICK_FIELDS}
{_SUMMARY} FROM audit WHERE NOT (ws_ms + 3000 - 1 <= watermark_ms) GROUP BY code, ws_ms"""

TICK_REJECT_COUNTS_SQL = f"""WITH {_TICK_FIELDS}
SELECT CASE WHEN nf < 2 THEN 'missing_time' ELSE 'bad_time' END AS reason, count(*) AS n,
  count(*) / (SELECT count(*) FROM tick_lines) AS share
FROM p WHERE NOT (nf >= 2 AND event_ms IS NOT NULL) GROUP BY 1"""

DELAYS_NEEDED_SQL = f"""WITH {_TICK_FIELDS},
d AS (SELECT greatest(0, watermark_ms + 10000 - ws_ms - 2998) AS delay_ms FROM audit),
k AS (SELECT delay_ms, sum(count(*)) OVER (ORDER BY delay_ms) AS kept FROM d GROUP BY delay_ms)
SELECT CAST(share AS INTEGER) AS share_permille, coalesce(min(delay_ms), 0) AS delay_ms,
  CAST(coalesce((SELECT count(*) FROM d) - min(kept), 0) AS BIGINT) AS dropped
FROM (SELECT unnest([900, 950, 980, 990]) AS share)
LEFT JOIN k ON kept * 1000 >= (SELECT count(*) FROM d) * share
GROUP BY share"""

SUMMARY_CORRECTIONS_SQL = f"""WITH {_TICK_FIELDS},
complete AS ({_SUMMARY}, count(*) FILTER (WHERE NOT (ws_ms + 3000 - 1 <= watermark_ms)) AS published_n
  FROM audit GROUP BY code, ws_ms)
SELECT code, window_start, window_end, n, published_n, first_time, last_time FROM complete WHERE n > published_n"""

FEED_DELAYS_SQL = f"""WITH t AS ({PARSED_TICKS_SQL}),
d AS (SELECT date_trunc('minute', received_at) AS minute_start, epoch_us(received_at) // 1000 - event_ms AS delay FROM t)
SELECT minute_start, count(*) AS n, quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.95) AS p95_ms,
  quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM d GROUP BY minute_start"""
