"""Jobs over sales records (``KEY|FIELD|AMOUNT``) from a message topic.

A record's position is ``(partition, offset)``; the order that running state
follows is ``published_at``, then partition, then offset. Settings: groups of
3 records per partition for the buffered release, 10-second windows on the
broker time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import batches, ingest, running
from keyedflow.operators.prefix import plan_blocks
from keyedflow.operators import windows as win
from keyedflow.session import configure, work_dir
from keyedflow.sources.sinks import write_and_read
from keyedflow.sources.tables import read_table

FLUSH_SIZE = 3
WINDOW = "10 seconds"
FIELDS = 3


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "sales_log")


def three_field_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value has exactly three pipe-separated fields."""
    return ingest.filter_field_count(_sales(spark, data_dir), "value", FIELDS).select(
        "partition", "offset", "value"
    )


def accepted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales: partition, offset, published_at, key, amount."""
    return ingest.parse_sales_lines(_sales(spark, data_dir)).select(
        "partition", "offset", "published_at", "key", "amount"
    )


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot become a sale, with the first reason that applies, written to a quarantine table."""
    rejects = ingest.sales_line_rejects(_sales(spark, data_dir)).select("partition", "offset", "value", "reason")
    return write_and_read(rejects, f"{work_dir(spark, 'sales_rejects')}/quarantine")


def sales_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined sales records per partition and reason, to watch feed quality."""
    return (
        sales_rejects(spark, data_dir)
        .groupBy("partition", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and count of accepted amounts per key and 10-second broker-time window."""
    sales = accepted_sales(spark, data_dir)
    return (
        win.with_window(sales, "published_at", WINDOW)
        .groupBy("key", win.WINDOW_START, win.WINDOW_END)
        .agg(F.sum("amount").cast("long").alias("total"), F.count(F.lit(1)).alias("n"))
    )


ARRIVAL = ["published_at", "partition", "offset"]


def _time_blocks(spark: SparkSession, data_dir: str):
    """Broker-time blocks sized from the raw records, before any parsing."""
    raw = _sales(spark, data_dir).select(F.unix_micros("published_at").alias("us"))
    return plan_blocks(raw, "us")


def prior_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted sale with the total of its key's earlier accepted amounts."""
    res = running.prior_total(
        accepted_sales(spark, data_dir), "key", ARRIVAL, "amount", blocks=_time_blocks(spark, data_dir)
    )
    return res.select("partition", "offset", "key", "amount", "prior_total")


def sale_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted sale with its key's running total, this sale included."""
    res = running.running_total(
        accepted_sales(spark, data_dir), "key", ARRIVAL, "amount", blocks=_time_blocks(spark, data_dir)
    )
    return res.select("partition", "offset", "key", "amount", "total")


def raw_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record assigned to a release group of 3 within its partition."""
    res = batches.buffered_batches(_sales(spark, data_dir), "partition", "offset", FLUSH_SIZE)
    return res.select("partition", "offset", "value", "flush_id", "pending")


def sales_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales assigned to release groups of 3 per partition, written and read back."""
    blocks = plan_blocks(_sales(spark, data_dir).select("offset"), "offset")
    res = batches.buffered_batches(accepted_sales(spark, data_dir), "partition", "offset", FLUSH_SIZE, blocks)
    res = res.select("partition", "offset", "key", "amount", "flush_id", "pending")
    return write_and_read(res, f"{work_dir(spark, 'sales_release')}/groups")


def record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordination-free unique ids per record: partition rank + n * partition count."""
    res = batches.assign_ids(_sales(spark, data_dir), "partition", "offset")
    return res.select("partition", "offset", "id")


def approve_refunds(codes, sales: pd.DataFrame, states: list) -> pd.DataFrame:
    """A step for ``stateful_map`` over many keys: approve an amount unless its key's balance would fall below 0."""
    balances = [0 if state is None else state[0] for state in states]
    approved, after = [], []
    for key, amount in zip(codes.tolist(), sales["amount"].tolist()):
        approved.append(balances[key] + amount >= 0)
        balances[key] += amount if approved[-1] else 0
        after.append(balances[key])
    states[:] = [(balance,) for balance in balances]
    return sales[["partition", "offset", "key", "amount"]].assign(approved=approved, balance=after)


# DuckDB statements of what the sales jobs return, over a view named sales_log.
# Fields follow the JVM split on '|': trailing empty fields dropped.
_FIELDS = r"""
f AS (
  SELECT partition, "offset", published_at, value,
    CASE WHEN value IS NULL THEN NULL
         WHEN value = '' THEN ['']
         WHEN regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS fields
  FROM sales_log),
p AS (
  SELECT *, len(fields) AS nf,
    CASE WHEN len(fields) = 3 AND regexp_full_match(fields[3], '[+-]?[0-9]+')
         THEN TRY_CAST(fields[3] AS INTEGER) END AS amount,
    fields[1] AS key
  FROM f),
ok AS (SELECT partition, "offset", published_at, key, amount FROM p WHERE amount IS NOT NULL)
"""

THREE_FIELD_RECORDS_SQL = f"""WITH {_FIELDS}
SELECT partition, "offset", value FROM p WHERE nf = 3"""

ACCEPTED_SALES_SQL = f"""WITH {_FIELDS}
SELECT partition, "offset", timezone('UTC', published_at) AS published_at, key, amount FROM ok"""

SALES_REJECTS_SQL = f"""WITH {_FIELDS}
SELECT partition, "offset", value,
  CASE WHEN value IS NULL THEN 'null_value' WHEN nf <> 3 THEN 'field_count' ELSE 'bad_amount' END AS reason
FROM p WHERE amount IS NULL"""

SALES_WINDOWS_SQL = f"""WITH {_FIELDS},
w AS (SELECT key, amount, epoch_us(published_at) - (((epoch_us(published_at) % 10000000) + 10000000) % 10000000) AS ws
      FROM ok)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
  CAST(sum(amount) AS BIGINT) AS total, count(*) AS n
FROM w GROUP BY key, ws"""

PRIOR_SALE_TOTALS_SQL = f"""WITH {_FIELDS}
SELECT partition, "offset", key, amount,
  CAST(coalesce(sum(amount) OVER (PARTITION BY key ORDER BY published_at, partition, "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prior_total
FROM ok"""

SALE_RUNNING_TOTALS_SQL = f"""WITH {_FIELDS}
SELECT partition, "offset", key, amount,
  CAST(sum(amount) OVER (PARTITION BY key ORDER BY published_at, partition, "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM ok"""

RAW_RELEASE_GROUPS_SQL = """WITH n AS (
  SELECT partition, "offset", value,
    (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 3 AS flush_id,
    count(*) OVER (PARTITION BY partition) AS c
  FROM sales_log)
SELECT partition, "offset", value, flush_id, flush_id * 3 + 3 > c AS pending FROM n"""

SALES_RELEASE_GROUPS_SQL = f"""WITH {_FIELDS},
n AS (SELECT partition, "offset", key, amount,
    (row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // 3 AS flush_id,
    count(*) OVER (PARTITION BY partition) AS c
  FROM ok)
SELECT partition, "offset", key, amount, flush_id, flush_id * 3 + 3 > c AS pending FROM n"""

RECORD_IDS_SQL = """WITH r AS (
  SELECT partition, "offset",
    dense_rank() OVER (ORDER BY partition) - 1 AS i,
    row_number() OVER (PARTITION BY partition ORDER BY "offset") AS n
  FROM sales_log)
SELECT partition, "offset", i + n * (SELECT count(DISTINCT partition) FROM sales_log) AS id FROM r"""

SALES_REJECT_COUNTS_SQL = f"""WITH {_FIELDS}
SELECT partition,
  CASE WHEN value IS NULL THEN 'null_value' WHEN nf <> 3 THEN 'field_count' ELSE 'bad_amount' END AS reason,
  count(*) AS n
FROM p WHERE amount IS NULL GROUP BY 1, 2"""
