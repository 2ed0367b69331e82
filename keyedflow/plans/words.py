"""Jobs over scored words and free-text lines stamped on arrival.

Settings: 10-second tumbling windows on the recorded arrival time
(``received_at``), 15-second windows sliding every 5 seconds, count windows of
5 rows, early firing every 5 seconds, and the last 3 arrivals for the product.
Arrival order is ``seq``. Using the recorded arrival time instead of the clock
makes these processing-time windows reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators import ingest
from keyedflow.operators import windows as win
from keyedflow.operators.windows import WINDOW_END, WINDOW_START
from keyedflow.session import configure, work_dir
from keyedflow.sources.sinks import write_and_read
from keyedflow.sources.tables import read_table

WINDOW = "10 seconds"
SLIDING_SIZE = "15 seconds"
SLIDING_SLIDE = "5 seconds"
COUNT_WINDOW_ROWS = 5
FIRE_EVERY = "5 seconds"
LAST_N = 3
TRENDING = 10


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "word_scores")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "word_lines")


def arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored word with its 10-second arrival-time window."""
    return win.with_window(_scores(spark, data_dir), "received_at", WINDOW).select(
        "seq", "word", "score", WINDOW_START, WINDOW_END
    )


def score_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of scores per word and 10-second arrival window."""
    return win.window_sum(_scores(spark, data_dir), "word", "received_at", WINDOW, "score")


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.window_stats(_scores(spark, data_dir), "word", "received_at", WINDOW, "score", "seq")


def score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floating-point mean score per word and 10-second arrival window."""
    return _stats(spark, data_dir).select("word", WINDOW_START, WINDOW_END, "mean")


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min, max, integer-division average and window end (epoch ms) per word and window."""
    return _stats(spark, data_dir).select(
        "word",
        WINDOW_START,
        "total",
        F.col("min_value").alias("min_score"),
        F.col("max_value").alias("max_score"),
        "int_avg",
        F.unix_millis(F.col(WINDOW_END)).alias("window_end_ms"),
    )


def score_min_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-score record per word and window, the earlier arrival winning ties."""
    res = win.window_min_record(_scores(spark, data_dir), "word", "received_at", WINDOW, "score", "seq")
    return res.select(WINDOW_END, "word", "score", "seq")


def word_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All window aggregates of scores in one pass (one shuffle), written and read back."""
    res = _stats(spark, data_dir).select(
        "word",
        WINDOW_START,
        WINDOW_END,
        "total",
        "mean",
        F.col("min_value").alias("min_score"),
        F.col("max_value").alias("max_score"),
        "int_avg",
        F.col("min_order").alias("min_seq"),
    )
    return write_and_read(res, f"{work_dir(spark, 'word_aggregates')}/aggregates")


def sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of scores per word over 15-second windows starting every 5 seconds."""
    return win.window_sum(
        _scores(spark, data_dir), "word", "received_at", SLIDING_SIZE, "score", SLIDING_SLIDE
    )


def count_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of scores over each word's consecutive groups of 5 arrivals."""
    return win.count_window(_scores(spark, data_dir), "word", "seq", "score", COUNT_WINDOW_ROWS).select(
        "word", "group_no", "first_seq", "last_seq", "total"
    )


def early_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sums of each open 10-second window, fired every 5 seconds."""
    return win.early_firing_sum(_scores(spark, data_dir), "word", "received_at", WINDOW, FIRE_EVERY, "score")


def last_three_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product of the last three scores per word and 10-second arrival window."""
    return win.last_n_product(_scores(spark, data_dir), "word", "received_at", WINDOW, "score", "seq", LAST_N)


def word_triggers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-three products, with the early-firing sums written as a side table."""
    out = work_dir(spark, "word_triggers")
    write_and_read(early_firings(spark, data_dir), f"{out}/early_firings")
    return write_and_read(last_three_products(spark, data_dir), f"{out}/products")


def write_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-window sums twice to one folder, as a rerun would, and read back once."""
    path = f"{work_dir(spark, 'window_sums')}/sums"
    result = score_sums(spark, data_dir)
    write_and_read(result, path)
    return write_and_read(result, path)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space separated token of each line."""
    return ingest.tokenize(_lines(spark, data_dir)).select("line_no", "pos", "token")


def line_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines split on white space as the JVM's split does, keeping a leading empty piece."""
    return ingest.tokenize(_lines(spark, data_dir), keep_empty=True).select("line_no", "pos", "token")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 10-second arrival window."""
    tokens = ingest.tokenize(_lines(spark, data_dir))
    return win.window_count(tokens, "token", "received_at", WINDOW)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second arrival window, the ten tokens whose count rose most since the window before.

    A token's count in the window that ends where this one starts is ``prior_n``, 0 if it does
    not occur there. Equal rises are ranked by token. The ranking is planned as a window group
    limit, so every task passes on ten tokens per window at most.
    """
    by_token = Window.partitionBy("token").orderBy(WINDOW_START)
    adjoins = F.lag(WINDOW_END).over(by_token) == F.col(WINDOW_START)
    counts = word_counts(spark, data_dir).withColumn(
        "prior_n", F.when(adjoins, F.lag("n").over(by_token)).otherwise(F.lit(0).cast("long"))
    )
    by_rise = Window.partitionBy(WINDOW_START, WINDOW_END).orderBy((F.col("n") - F.col("prior_n")).desc(), "token")
    ranked = counts.where("n > prior_n").withColumn("rank_no", F.row_number().over(by_rise))
    return ranked.where(F.col("rank_no") <= TRENDING).select(WINDOW_START, WINDOW_END, "rank_no", "token", "n", "prior_n")


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over 15-second arrival windows starting every 5 seconds."""
    tokens = ingest.tokenize(_lines(spark, data_dir))
    return win.window_count(tokens, "token", "received_at", SLIDING_SIZE, SLIDING_SLIDE)


# DuckDB statements of what the word jobs return, over views word_scores and
# word_lines. Windows are computed on epoch microseconds of received_at.
_SCORES = """
s AS (
  SELECT seq, word, score, epoch_us(received_at) AS us,
    epoch_us(received_at) - (((epoch_us(received_at) % 10000000) + 10000000) % 10000000) AS ws
  FROM word_scores)
"""

ARRIVAL_WINDOWS_SQL = f"""WITH {_SCORES}
SELECT seq, word, score, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end
FROM s"""

SCORE_SUMS_SQL = f"""WITH {_SCORES}
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
  CAST(sum(score) AS BIGINT) AS total
FROM s GROUP BY word, ws"""

SCORE_MEANS_SQL = f"""WITH {_SCORES}
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
  avg(score) AS mean
FROM s GROUP BY word, ws"""

SCORE_STATS_SQL = f"""WITH {_SCORES}
SELECT word, make_timestamp(ws) AS window_start, CAST(sum(score) AS BIGINT) AS total,
  min(score) AS min_score, max(score) AS max_score,
  CAST(sum(score) AS BIGINT) // NULLIF(count(score), 0) AS int_avg,
  (ws + 10000000) // 1000 AS window_end_ms
FROM s GROUP BY word, ws"""

SCORE_MIN_RECORDS_SQL = f"""WITH {_SCORES},
r AS (SELECT *, row_number() OVER (PARTITION BY word, ws ORDER BY score, seq) AS rn
      FROM s WHERE score IS NOT NULL)
SELECT make_timestamp(ws + 10000000) AS window_end, word, score, seq FROM r WHERE rn = 1"""

WORD_AGGREGATES_SQL = f"""WITH {_SCORES},
m AS (SELECT word, ws, seq AS min_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY word, ws ORDER BY score, seq) AS rn
        FROM s WHERE score IS NOT NULL) WHERE rn = 1)
SELECT s.word, make_timestamp(s.ws) AS window_start, make_timestamp(s.ws + 10000000) AS window_end,
  CAST(sum(score) AS BIGINT) AS total, avg(score) AS mean, min(score) AS min_score,
  max(score) AS max_score, CAST(sum(score) AS BIGINT) // NULLIF(count(score), 0) AS int_avg,
  any_value(m.min_seq) AS min_seq
FROM s LEFT JOIN m ON s.word = m.word AND s.ws = m.ws
GROUP BY s.word, s.ws"""

SLIDING_SUMS_SQL = """WITH s AS (
  SELECT word, score, epoch_us(received_at) - (((epoch_us(received_at) % 5000000) + 5000000) % 5000000) AS p
  FROM word_scores),
x AS (SELECT word, score, p - k * 5000000 AS ws FROM s, (SELECT unnest([0, 1, 2]) AS k))
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
  CAST(sum(score) AS BIGINT) AS total
FROM x GROUP BY word, ws"""

COUNT_WINDOW_SUMS_SQL = """WITH r AS (
  SELECT word, seq, score, (row_number() OVER (PARTITION BY word ORDER BY seq) - 1) // 5 AS g
  FROM word_scores)
SELECT word, g AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
  CAST(sum(score) AS BIGINT) AS total
FROM r GROUP BY word, g HAVING count(*) = 5"""

EARLY_FIRINGS_SQL = f"""WITH {_SCORES},
w AS (SELECT word, ws, min(us) AS first_us FROM s GROUP BY word, ws),
t AS (SELECT word, ws, unnest(generate_series(
        first_us - (((first_us % 5000000) + 5000000) % 5000000) + 5000000, ws + 10000000, 5000000)) AS t
      FROM w)
SELECT t.word, make_timestamp(t.ws) AS window_start, make_timestamp(t.ws + 10000000) AS window_end,
  make_timestamp(t.t) AS fire_time, CAST(sum(s.score) AS BIGINT) AS total
FROM t JOIN s ON s.word = t.word AND s.ws = t.ws AND s.us < t.t
GROUP BY t.word, t.ws, t.t"""

LAST_THREE_PRODUCTS_SQL = f"""WITH {_SCORES},
r AS (SELECT *, row_number() OVER (PARTITION BY word, ws ORDER BY seq DESC) AS rn
      FROM s WHERE score IS NOT NULL)
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
  CAST(product(score) AS BIGINT) AS product, CAST(count(*) AS INTEGER) AS n_used
FROM r WHERE rn <= 3 GROUP BY word, ws"""

_WS = "[ \\t\\n\\x0B\\f\\r]"

LINE_TOKENS_SQL = f"""WITH t AS (
  SELECT line_no, received_at,
    list_filter(string_split_regex(text, '{_WS}+'), lambda x: x <> '') AS toks
  FROM word_lines),
u AS (SELECT line_no, received_at, toks, unnest(range(len(toks))) AS i FROM t)
SELECT line_no, CAST(i AS INTEGER) AS pos, toks[i + 1] AS token FROM u"""

LINE_PIECES_SQL = f"""WITH t AS (
  SELECT line_no,
    CASE WHEN text = '' THEN ['']
         WHEN regexp_replace(text, '{_WS}+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(text, '{_WS}+$', ''), '{_WS}+') END AS toks
  FROM word_lines),
u AS (SELECT line_no, toks, unnest(range(len(toks))) AS i FROM t)
SELECT line_no, CAST(i AS INTEGER) AS pos, toks[i + 1] AS token FROM u"""

_TOKENS = f"""t AS (
  SELECT epoch_us(received_at) AS us,
    unnest(list_filter(string_split_regex(text, '{_WS}+'), lambda x: x <> '')) AS token
  FROM word_lines)"""

WORD_COUNTS_SQL = f"""WITH {_TOKENS},
w AS (SELECT token, us - (((us % 10000000) + 10000000) % 10000000) AS ws FROM t)
SELECT token, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
  count(*) AS n
FROM w GROUP BY token, ws"""

SLIDING_WORD_COUNTS_SQL = f"""WITH {_TOKENS},
p AS (SELECT token, us - (((us % 5000000) + 5000000) % 5000000) AS p FROM t),
w AS (SELECT token, p - k * 5000000 AS ws FROM p, (SELECT unnest([0, 1, 2]) AS k))
SELECT token, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
  count(*) AS n
FROM w GROUP BY token, ws"""

TRENDING_WORDS_SQL = f"""WITH c AS ({WORD_COUNTS_SQL}),
r AS (
  SELECT c.*, coalesce(p.n, 0) AS prior_n
  FROM c LEFT JOIN c AS p ON p.token = c.token AND p.window_end = c.window_start)
SELECT window_start, window_end,
  row_number() OVER (PARTITION BY window_start ORDER BY n - prior_n DESC, token) AS rank_no, token, n, prior_n
FROM r WHERE n > prior_n QUALIFY rank_no <= 10"""
