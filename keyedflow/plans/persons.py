"""Jobs joining person ages with person sexes on name within 3-second event-time windows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.text import millis_to_timestamp
from keyedflow.operators import joins
from keyedflow.operators import windows as win
from keyedflow.operators.windows import WINDOW_END, WINDOW_START
from keyedflow.session import configure, work_dir
from keyedflow.sources.sinks import write_and_read
from keyedflow.sources.tables import read_table

WINDOW = "3 seconds"
NEAR_MS = 3_000
NAME_WINDOW_SCHEMA = "name string, n long, first_ms long, last_ms long, window_start timestamp, window_end timestamp"


def _side(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    df = read_table(spark, data_dir, name)
    return df.withColumn("event_time", millis_to_timestamp(F.col("event_ms")))


def joined_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ages, sexes) pair with the same name and 3-second window."""
    ages = _side(spark, data_dir, "person_ages").select("name", "age", F.col("event_time").alias("age_time"))
    sexes = _side(spark, data_dir, "person_sexes").select("name", "sex", F.col("event_time").alias("sex_time"))
    return joins.window_join(ages, sexes, "name", "age_time", "sex_time", WINDOW).select(
        "name", "sex", "age", WINDOW_START, WINDOW_END
    )


def person_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined pairs, written and read back."""
    return write_and_read(joined_pairs(spark, data_dir), f"{work_dir(spark, 'person_join')}/pairs")


def joined_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined pairs as (name, sex, age)."""
    return joined_pairs(spark, data_dir).select("name", "sex", "age")


def age_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and mean age per window and sex value, computed from per-name aggregates."""
    ages = _side(spark, data_dir, "person_ages")
    sexes = _side(spark, data_dir, "person_sexes")
    res = joins.window_join_pair_stats(ages, sexes, "name", "event_time", "event_time", WINDOW, "sex", "age")
    return res.select(WINDOW_START, WINDOW_END, "sex", "pairs", "avg_age")


def nearest_sexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age report with the sex reported nearest in time, less than 3 seconds away, for its name.

    Of two equally near the earlier is taken, of several at one time the first by code
    points. Each sex report is listed in its own 3-second stretch and both neighbours, so
    every age report finds its candidates within one stretch of its name and a frequent
    name is spread over many tasks.
    """
    configure(spark)
    stretch = F.col("event_ms") - F.pmod("event_ms", F.lit(NEAR_MS))
    ages = read_table(spark, data_dir, "person_ages").select("name", "age", "event_ms", stretch.alias("stretch"))
    sexes = read_table(spark, data_dir, "person_sexes").where(F.col("sex").isNotNull())
    sexes = sexes.groupBy("name", "event_ms").agg(F.min("sex").alias("sex")).select(
        "name", "event_ms", F.struct(F.col("event_ms").alias("at"), "sex").alias("report"),
        F.explode(F.array(*(stretch + F.lit(step) for step in (-NEAR_MS, 0, NEAR_MS)))).alias("stretch"),
    )
    both = ages.withColumn("is_age", F.lit(True)).unionByName(sexes.withColumn("is_age", F.lit(False)), allowMissingColumns=True)
    stretches = Window.partitionBy("name", "stretch")

    def latest(order):
        """The last report so far in ``order``; frames from the start only ever grow, so each row is read once."""
        frame = stretches.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("report", ignorenulls=True).over(frame)

    before, after = latest(F.asc("event_ms")), latest(F.desc("event_ms"))
    found = both.withColumn("before", before).withColumn("after", after).where("is_age")
    past, ahead = F.col("event_ms") - F.col("before.at"), F.col("after.at") - F.col("event_ms")
    nearest = F.when((past < NEAR_MS) & (ahead.isNull() | (past <= ahead)), F.col("before")).when(ahead < NEAR_MS, F.col("after"))
    return found.withColumn("nearest", nearest).select(
        "name", "age", "event_ms", F.col("nearest.sex").alias("sex"), F.col("nearest.at").alias("sex_event_ms")
    )


def first_last(pdf: pd.DataFrame) -> pd.DataFrame:
    """Row count and first and last event time of each name's window in ``pdf``."""
    out = (
        pdf.groupby(["name", WINDOW_START, WINDOW_END], sort=False, dropna=False)["event_ms"]
        .agg(n="size", first_ms="min", last_ms="max")
        .reset_index()
    )
    return out[["name", "n", "first_ms", "last_ms", WINDOW_START, WINDOW_END]]


def name_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A function over each name's whole 3-second window: count, first and last event time."""
    ages = _side(spark, data_dir, "person_ages").select("name", "event_ms", "event_time")
    return win.window_apply(
        ages,
        "name",
        "event_time",
        WINDOW,
        first_last,
        NAME_WINDOW_SCHEMA,
        many_windows=True,
    )


# DuckDB statements of what the join jobs return, over views person_ages and
# person_sexes; windows are 3 s of event_ms.
_PAIRS = """
a AS (SELECT name, age, event_ms - (((event_ms % 3000) + 3000) % 3000) AS ws FROM person_ages),
x AS (SELECT name, sex, event_ms - (((event_ms % 3000) + 3000) % 3000) AS ws FROM person_sexes),
pairs AS (SELECT a.name, x.sex, a.age, a.ws FROM a JOIN x ON a.name = x.name AND a.ws = x.ws)
"""

JOINED_PAIRS_SQL = f"""WITH {_PAIRS}
SELECT name, sex, age, make_timestamp(ws * 1000) AS window_start,
  make_timestamp((ws + 3000) * 1000) AS window_end FROM pairs"""

JOINED_NAMES_SQL = f"""WITH {_PAIRS}
SELECT name, sex, age FROM pairs"""

AGE_BY_SEX_SQL = f"""WITH {_PAIRS}
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end,
  sex, count(*) AS pairs, avg(age) AS avg_age
FROM pairs GROUP BY ws, sex"""

NAME_WINDOW_CONTENTS_SQL = """WITH a AS (
  SELECT name, event_ms, event_ms - (((event_ms % 3000) + 3000) % 3000) AS ws FROM person_ages)
SELECT name, count(*) AS n, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
  make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3000) * 1000) AS window_end
FROM a GROUP BY name, ws"""

NEAREST_SEXES_SQL = """WITH a AS (SELECT *, row_number() OVER () AS report FROM person_ages)
SELECT a.name, a.age, a.event_ms, x.sex, x.event_ms AS sex_event_ms
FROM a LEFT JOIN person_sexes AS x
  ON x.name = a.name AND x.sex IS NOT NULL AND abs(x.event_ms - a.event_ms) < 3000
QUALIFY row_number() OVER (PARTITION BY a.report ORDER BY abs(x.event_ms - a.event_ms), x.event_ms, x.sex) = 1"""
