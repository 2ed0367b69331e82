"""Jobs keeping running per-key state over keyed signed values.

Arrival order is ``seq``; event time is ``event_ms``. Settings: state expires 10
seconds of event time after its last write; the watermark delay is 10 seconds;
windows for the user-function jobs are 10 seconds of event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import millis_to_timestamp
from keyedflow.operators import lateness, running
from keyedflow.operators import windows as win
from keyedflow.operators.windows import WINDOW_END, WINDOW_START
from keyedflow.session import configure, work_dir
from keyedflow.sources.sinks import write_and_read
from keyedflow.sources.tables import read_table

TTL_MS = 10_000
DELAY_MS = 10_000
SESSION_GAP_MS = 10_000
WINDOW = "10 seconds"


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "key_values")


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the total of values up to and including each row."""
    res = running.running_total(_values(spark, data_dir), "key_id", "seq", "value")
    return res.select("seq", "key_id", "value", "total")


def prior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the total of values before each row."""
    res = running.prior_total(_values(spark, data_dir), "key_id", "seq", "value")
    return res.select("seq", "key_id", "value", "prior_total")


def minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the true least value so far."""
    res = running.running_min(_values(spark, data_dir), "key_id", "seq", "value")
    return res.select("seq", "key_id", "value", "least")


def zero_seeded_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the least of 0 and the values so far (absent state read as 0)."""
    res = running.running_min(_values(spark, data_dir), "key_id", "seq", "value", initial=0)
    return res.select("seq", "key_id", "value", "least")


def running_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least value so far and total of earlier values, one row per input row, written."""
    res = running.running_stats(_values(spark, data_dir), "key_id", "seq", "value").select(
        "seq", "key_id", "value", "least_so_far", "prior_total"
    )
    return write_and_read(res, f"{work_dir(spark, 'running_stats')}/stats")


def expiring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the running total since the state last expired (10 s without a write)."""
    res = running.expiring_total(_values(spark, data_dir), "key_id", "seq", "value", "event_ms", TTL_MS)
    return res.select("seq", "key_id", "value", "event_ms", "total")


def expiring_prior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the total before each row since the state last expired."""
    res = running.expiring_total(
        _values(spark, data_dir), "key_id", "seq", "value", "event_ms", TTL_MS, out="prior_total", inclusive=False
    )
    return res.select("seq", "key_id", "value", "event_ms", "prior_total")


def watermarked_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with its event time and the watermark in force when it arrived."""
    res = lateness.stamp_watermark(_values(spark, data_dir), "seq", "event_ms", DELAY_MS)
    return res.select("seq", "key_id", "event_time", "watermark")


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(spark, data_dir).withColumn("event_time", millis_to_timestamp(F.col("event_ms")))


def smaller_earlier(earlier, later):
    """Keep the smaller of two records; the earlier one on a tie."""
    return F.when(later["value"] < earlier["value"], later).otherwise(earlier)


def reduced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each key's 10-second window keeping the least value (earliest on ties)."""
    values = _timed(spark, data_dir).where(F.col("value").isNotNull())
    res = win.window_reduce(values, "key_id", "event_time", WINDOW, "seq", ["value"], smaller_earlier)
    return res.select("key_id", WINDOW_END, "seq", "value")


def key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's sessions of activity, ended by 10 seconds of event time without a row.

    Rows of one 10-second stretch always share a session, so they are summed up first;
    only one row per key and stretch is put in order, however busy the key.
    """
    stretch = F.col("event_ms") - F.pmod("event_ms", F.lit(SESSION_GAP_MS))
    parts = (
        _values(spark, data_dir)
        .groupBy("key_id", stretch.alias("stretch"))
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            F.count("*").alias("n"),
            F.coalesce(F.sum("value"), F.lit(0)).alias("total"),
        )
    )
    by_time = Window.partitionBy("key_id").orderBy("stretch")
    opens = F.col("start_ms") - F.lag("end_ms").over(by_time) >= SESSION_GAP_MS
    numbered = parts.withColumn("opens", opens).withColumn("session", F.count_if("opens").over(by_time))
    return (
        numbered.groupBy("key_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("n").alias("n"),
            F.sum("total").cast("long").alias("total"),
        )
        .drop("session")
    )


def mean_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's 10-second window through a (sum, count) accumulator, finished as the mean."""
    res = win.window_aggregate(
        _timed(spark, data_dir),
        "key_id",
        "event_time",
        WINDOW,
        {"total": F.sum("value").cast("long"), "n": F.count("value")},
        {"mean": F.col("total").cast("double") / F.nullif(F.col("n"), F.lit(0))},
    )
    return res.select("key_id", WINDOW_START, WINDOW_END, "total", "n", "mean")


# DuckDB statements of what the running-state jobs return, over a view named key_values.
_RUNNING = """
r AS (SELECT seq, key_id, value, event_ms,
  sum(coalesce(value, 0)) OVER (PARTITION BY key_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incl,
  min(value) OVER (PARTITION BY key_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS least
  FROM key_values)
"""

TOTALS_SQL = f"""WITH {_RUNNING}
SELECT seq, key_id, value, CAST(incl AS BIGINT) AS total FROM r"""

PRIOR_TOTALS_SQL = f"""WITH {_RUNNING}
SELECT seq, key_id, value, CAST(incl - coalesce(value, 0) AS BIGINT) AS prior_total FROM r"""

MINIMA_SQL = f"""WITH {_RUNNING}
SELECT seq, key_id, value, least FROM r"""

ZERO_SEEDED_MINIMA_SQL = f"""WITH {_RUNNING}
SELECT seq, key_id, value, least(0, coalesce(least, 0)) AS least FROM r"""

RUNNING_STATS_SQL = f"""WITH {_RUNNING}
SELECT seq, key_id, value, least AS least_so_far,
  CAST(incl - coalesce(value, 0) AS BIGINT) AS prior_total FROM r"""

_EXPIRING = """
g AS (SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY key_id ORDER BY seq) IS NULL
      OR event_ms - lag(event_ms) OVER (PARTITION BY key_id ORDER BY seq) >= 10000 THEN 1 ELSE 0 END AS restart
  FROM key_values),
h AS (SELECT *, sum(restart) OVER (PARTITION BY key_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment FROM g),
e AS (SELECT *, sum(coalesce(value, 0)) OVER (PARTITION BY key_id, segment ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incl FROM h)
"""

EXPIRING_TOTALS_SQL = f"""WITH {_EXPIRING}
SELECT seq, key_id, value, event_ms, CAST(incl AS BIGINT) AS total FROM e"""

EXPIRING_PRIOR_TOTALS_SQL = f"""WITH {_EXPIRING}
SELECT seq, key_id, value, event_ms, CAST(incl - coalesce(value, 0) AS BIGINT) AS prior_total FROM e"""

WATERMARKED_VALUES_SQL = """SELECT seq, key_id, make_timestamp(event_ms * 1000) AS event_time,
  make_timestamp((coalesce(max(event_ms) OVER (ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 10000) * 1000) AS watermark
FROM key_values"""

REDUCED_WINDOWS_SQL = """WITH w AS (
  SELECT *, event_ms - (((event_ms % 10000) + 10000) % 10000) AS ws,
    row_number() OVER (PARTITION BY key_id, event_ms - (((event_ms % 10000) + 10000) % 10000)
                       ORDER BY value, seq) AS rn
  FROM key_values WHERE value IS NOT NULL)
SELECT key_id, make_timestamp((ws + 10000) * 1000) AS window_end, seq, value FROM w WHERE rn = 1"""

MEAN_WINDOWS_SQL = """WITH w AS (
  SELECT key_id, value, event_ms - (((event_ms % 10000) + 10000) % 10000) AS ws FROM key_values)
SELECT key_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
  CAST(sum(value) AS BIGINT) AS total, count(value) AS n, sum(value) / NULLIF(count(value), 0) AS mean
FROM w GROUP BY key_id, ws"""

KEY_SESSIONS_SQL = """WITH g AS (
  SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY key_id ORDER BY event_ms, seq) >= 10000 AS opens FROM key_values),
s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY key_id ORDER BY event_ms, seq) AS session FROM g)
SELECT key_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS n,
  CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM s GROUP BY key_id, session"""
