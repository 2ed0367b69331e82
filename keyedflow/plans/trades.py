"""Jobs over trade messages: first reports, corrections and cancellations in any order.

A trade's current message is the one with the greatest version, and of several with
that version the latest; a current message without a price cancels the trade.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.prefix import plan_blocks
from keyedflow.session import configure, work_dir
from keyedflow.sources.replay import Replay
from keyedflow.sources.sinks import BatchTableWriter, read_batches
from keyedflow.sources.tables import read_table
from keyedflow.streaming.feed import ResentFilter, SilenceAlarms
from keyedflow.streaming.runner import run_replay

DAY_MS = 86_400_000
USUAL_DAYS = 5
ALERT_FACTOR = 3
BAR_MS = 300_000
SILENT_HOURS = 72
RESENT_HOURS = 24
CHUNKS = 4
TRADE_COLUMNS = ["trade_id", "version", "code", "event_ms", "price", "quantity"]


def newest_messages(messages: DataFrame) -> DataFrame:
    """The current message of each trade, cancellations included."""
    message = F.struct("version", "msg_no", "code", "event_ms", "price", "quantity")
    newest = F.max_by(message, F.struct("version", "msg_no")).alias("message")
    return messages.groupBy("trade_id").agg(newest).select("trade_id", "message.*")


def standing_trades(messages: DataFrame) -> DataFrame:
    """One row per trade that is not cancelled, as its current message states it."""
    return newest_messages(messages).where(F.col("price").isNotNull()).select(*TRADE_COLUMNS)


def current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades that stand after all messages."""
    configure(spark)
    return standing_trades(read_table(spark, data_dir, "trades"))


def trade_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of current trades kept by a stream of messages that stops and restarts.

    Each micro-batch merges its messages into the table by adding the newest one of each
    trade it touches, under its batch id; a replayed batch replaces its own. Reading takes
    each trade's current message, so no micro-batch rewrites what others have written.
    """
    configure(spark)
    base = work_dir(spark, "trade_book")
    book = os.path.join(base, "book")
    write = BatchTableWriter(book)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write(newest_messages(batch), batch_id)

    def start(streams, ckpt):
        return streams[0].writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(ckpt, "book"))

    messages = read_table(spark, data_dir, "trades")
    run_replay(spark, Replay(messages, "msg_no", os.path.join(base, "landing"), CHUNKS), start, os.path.join(base, "ckpt"))
    return standing_trades(read_batches(spark, book))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade at which a code's volume of the day passes three times its usual daily volume.

    The usual volume is the mean of the code's five latest days with trades before this one,
    or of all there are; idle days are skipped. A code's first day raises no alarm. Volumes
    are compared as whole numbers, so nothing is rounded.
    """
    day = F.col("event_ms") - F.pmod("event_ms", F.lit(DAY_MS))
    trades = current_trades(spark, data_dir).withColumn("day_ms", day).withColumn("quantity", F.coalesce("quantity", F.lit(0)))
    before = Window.partitionBy("code").orderBy("day_ms").rowsBetween(-USUAL_DAYS, -1)
    days = trades.groupBy("code", "day_ms").agg(F.sum("quantity").alias("volume"))
    usual = days.select("code", "day_ms", F.sum("volume").over(before).alias("past"), F.count("*").over(before).alias("days"))
    so_far = Window.partitionBy("code", "day_ms").orderBy("event_ms", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    running = trades.withColumn("volume", F.sum("quantity").over(so_far)).join(usual.where("days > 0"), ["code", "day_ms"])
    exact = [F.col(c).cast("decimal(19, 0)") for c in ("volume", "past")]
    passed = running.where(exact[0] * F.col("days") > exact[1] * ALERT_FACTOR)
    first = F.min(F.struct("event_ms", "trade_id", "volume")).alias("at")
    alerts = passed.groupBy("code", "day_ms").agg((F.first("past") / F.first("days")).alias("usual_volume"), first)
    return alerts.select("code", "day_ms", "usual_volume", "at.trade_id", "at.event_ms", "at.volume")


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute price bars per code, without holes between a day's first and last trade.

    An interval without a trade repeats the close before it. ``prior_close`` is the close of the
    code's bar before, also across nights and idle days. Trades are summed up before any shuffle
    of the bars, so what is sorted per code grows with its time on the market, not with its trades.
    """
    start = F.col("event_ms") - F.pmod("event_ms", F.lit(BAR_MS))
    place = F.struct("event_ms", "trade_id")
    bars = current_trades(spark, data_dir).groupBy("code", start.alias("start_ms")).agg(
        F.count("*").alias("n"),
        F.min_by("price", place).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", place).alias("close"),
        F.sum(F.coalesce("quantity", F.lit(0))).alias("volume"),
    )
    in_order = Window.partitionBy("code").orderBy("start_ms")
    following = F.lead("start_ms").over(in_order)
    day = lambda ms: ms - F.pmod(ms, F.lit(DAY_MS))
    # A bar brings along the empty intervals up to the next one of its day.
    until = F.when(day(following) == day(F.col("start_ms")), following - BAR_MS).otherwise(F.col("start_ms"))
    bars = bars.withColumns({"prior_close": F.lag("close").over(in_order), "until": until})
    spread = bars.withColumn("at_ms", F.explode(F.sequence("start_ms", "until", F.lit(BAR_MS).cast("long"))))
    traded = F.col("at_ms") == F.col("start_ms")
    filled = {c: F.when(traded, F.col(c)).otherwise(F.col("close")) for c in ("open", "high", "low", "prior_close")}
    empty = {c: F.when(traded, F.col(c)).otherwise(0) for c in ("n", "volume")}
    return spread.withColumns(filled | empty).select(
        "code", F.col("at_ms").alias("start_ms"), "n", "open", "high", "low", "close", "volume", "prior_close"
    )


def _turns(trades: DataFrame, keys: list[str]) -> DataFrame:
    """The trades between which prices only fall, only rise or stay, each with the two such trades before it.

    ``into`` and ``out_of`` are the signs of the price steps around a trade, null where no
    neighbour is known; such a trade counts as a turn.
    """
    in_order = Window.partitionBy(*keys).orderBy("event_ms", "trade_id")
    price = F.col("price")
    into = F.coalesce("into", F.signum(price - F.lag("price").over(in_order)))
    out_of = F.coalesce("out_of", F.signum(F.lead("price").over(in_order) - price))
    turns = trades.withColumns({"into": into, "out_of": out_of}).where(F.coalesce(F.col("into") != F.col("out_of"), F.lit(True)))
    trade = F.struct("trade_id", "event_ms", "price", "block", "inner")
    inner = F.coalesce("inner", F.col("into").isNotNull() & F.col("out_of").isNotNull())
    turns = turns.withColumn("inner", inner)
    return turns.withColumns({"top": F.lag(trade, 2).over(in_order), "bottom": F.lag(trade, 1).over(in_order)})


def price_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falls of a code's price that the rise right after makes good in full.

    A fall or rise is a longest run of successive trades, each below or above the one before.
    A code's trades are searched in blocks of time, so that a busy code is spread over many tasks.
    A run may cross blocks: the three outermost turns at either end of each block are all that
    such a run can need, and are searched again per code.
    """
    trades = current_trades(spark, data_dir).select("code", "trade_id", "event_ms", "price")
    blocks = plan_blocks(read_table(spark, data_dir, "trades"), "event_ms")
    unknown = {c: F.lit(None).cast(kind) for c, kind in (("into", "double"), ("out_of", "double"), ("inner", "boolean"))}
    turns = _turns(trades.withColumn("block", blocks.of("event_ms")).withColumns(unknown), ["code", "block"])
    in_order = Window.partitionBy("code", "block").orderBy("event_ms", "trade_id")
    outermost = F.lag("trade_id", 3).over(in_order).isNull() | F.lead("trade_id", 3).over(in_order).isNull()
    ends = turns.withColumn("outermost", outermost).where("outermost").drop("outermost", "top", "bottom")
    # Known within its block: a triple of turns whose neighbours all lie there too.
    known = F.col("top.inner") & F.col("inner") & (F.col("top.block") == F.col("block"))
    found = turns.where(known).unionByName(_turns(ends, ["code"]).where(~known), allowMissingColumns=True)
    recovered = (F.col("top.price") > F.col("bottom.price")) & (F.col("price") >= F.col("top.price"))
    trade_columns = {"id": "trade_id", "ms": "event_ms", "price": "price"}
    name = lambda part, at, c: F.col(f"{at}{trade_columns[c]}").alias(f"{part}_{c}")
    parts = {"start": "top.", "low": "bottom.", "end": ""}
    return found.where(recovered).select(
        "code",
        *(name(part, at, "id") for part, at in parts.items()),
        name("start", "top.", "ms"),
        name("end", "", "ms"),
        *(name(part, at, "price") for part, at in parts.items()),
    )


def _watched(spark: SparkSession, data_dir: str, watch, base: str) -> None:
    """Run a ``foreachBatch`` callback over the feed of messages, with a stop and restart after each arrival."""

    def start(streams, ckpt):
        return streams[0].writeStream.foreachBatch(watch).option("checkpointLocation", os.path.join(ckpt, "watch"))

    messages = read_table(spark, data_dir, "trades")
    run_replay(spark, Replay(messages, "msg_no", os.path.join(base, "landing"), CHUNKS), start, os.path.join(base, "ckpt"))


def silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes from which the running feed heard nothing for 72 hours, and when they returned."""
    configure(spark)
    base = work_dir(spark, "silence")
    watch = SilenceAlarms(os.path.join(base, "state"), "code", "msg_no", "received_at", SILENT_HOURS)
    _watched(spark, data_dir, watch, base)
    return watch.alarms(spark)


def messages_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running feed without the copies of a message that were sent again within 24 hours."""
    configure(spark)
    base = work_dir(spark, "resent")
    watch = ResentFilter(os.path.join(base, "state"), ["trade_id", "version"], "msg_no", "received_at", RESENT_HOURS)
    _watched(spark, data_dir, watch, base)
    return watch.passed(spark)


# DuckDB statements of what the jobs return, over a view named trades.
_CURRENT = """current AS (
  SELECT trade_id, version, code, event_ms, price, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY version DESC, msg_no DESC) AS place FROM trades)
  WHERE place = 1 AND price IS NOT NULL)"""

CURRENT_TRADES_SQL = f"WITH {_CURRENT} SELECT * FROM current"

VOLUME_ALERTS_SQL = f"""WITH {_CURRENT},
t AS (SELECT *, event_ms - (((event_ms % 86400000) + 86400000) % 86400000) AS day_ms, coalesce(quantity, 0) AS q FROM current),
d AS (SELECT code, day_ms, sum(q) AS volume FROM t GROUP BY ALL),
u AS (SELECT code, day_ms, sum(volume) OVER w AS past, count(*) OVER w AS days FROM d
  WINDOW w AS (PARTITION BY code ORDER BY day_ms ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
r AS (SELECT t.*, sum(q) OVER (PARTITION BY code, day_ms ORDER BY event_ms, trade_id ROWS UNBOUNDED PRECEDING) AS running FROM t),
p AS (SELECT r.*, past, days, row_number() OVER (PARTITION BY code, day_ms ORDER BY event_ms, trade_id) AS place
  FROM r JOIN u USING (code, day_ms) WHERE days > 0 AND running * days > 3 * past)
SELECT code, day_ms, CAST(past AS DOUBLE) / days AS usual_volume, trade_id, event_ms, CAST(running AS BIGINT) AS volume
FROM p WHERE place = 1"""

TRADE_BARS_SQL = f"""WITH {_CURRENT},
t AS (SELECT *, event_ms // 300000 AS bar, event_ms // 86400000 AS day FROM current),
b AS (SELECT code, bar, count(*) AS n, arg_min(price, (event_ms, trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (event_ms, trade_id)) AS close, sum(coalesce(quantity, 0)) AS volume FROM t GROUP BY ALL),
g AS (SELECT code, unnest(range(min(bar), max(bar) + 1)) AS bar FROM t GROUP BY code, day),
f AS (SELECT g.code, g.bar, b.* EXCLUDE (code, bar, close),
  last_value(b.close IGNORE NULLS) OVER (PARTITION BY g.code ORDER BY g.bar) AS close FROM g LEFT JOIN b USING (code, bar))
SELECT code, bar * 300000 AS start_ms, coalesce(n, 0) AS n, coalesce(open, close) AS open, coalesce(high, close) AS high,
  coalesce(low, close) AS low, close, CAST(coalesce(volume, 0) AS BIGINT) AS volume,
  lag(close) OVER (PARTITION BY code ORDER BY bar) AS prior_close
FROM f"""

# Runs are numbered by their changes of direction; a fall is compared with the run after it.
PRICE_RECOVERIES_SQL = f"""WITH {_CURRENT},
s AS (SELECT *, sign(price - lag(price) OVER w) AS step, lag((trade_id, event_ms, price)) OVER w AS previous
  FROM current WINDOW w AS (PARTITION BY code ORDER BY event_ms, trade_id)),
c AS (SELECT *, step IS DISTINCT FROM lag(step) OVER (PARTITION BY code ORDER BY event_ms, trade_id) AS turned FROM s),
n AS (SELECT *, count(*) FILTER (turned) OVER (PARTITION BY code ORDER BY event_ms, trade_id) AS run FROM c),
r AS (SELECT code, run, any_value(step) AS step, arg_min(previous, (event_ms, trade_id)) AS a,
  arg_max((trade_id, event_ms, price), (event_ms, trade_id)) AS z FROM n GROUP BY code, run)
SELECT f.code, f.a[1] AS start_id, f.z[1] AS low_id, u.z[1] AS end_id, f.a[2] AS start_ms, u.z[2] AS end_ms,
  f.a[3] AS start_price, f.z[3] AS low_price, u.z[3] AS end_price
FROM r f JOIN r u ON u.code = f.code AND u.run = f.run + 1
WHERE f.step = -1 AND u.step = 1 AND u.z[3] >= f.a[3]"""

_FEED_TIME = "m AS (SELECT *, max(received_at) OVER (ORDER BY msg_no) AS feed_time FROM trades)"

SILENCE_ALARMS_SQL = f"""WITH {_FEED_TIME},
g AS (SELECT code, feed_time AS last_seen, lead(feed_time) OVER (PARTITION BY code ORDER BY msg_no) AS resumed_at FROM m)
SELECT code, last_seen, last_seen + INTERVAL 72 HOURS AS alarm_at, resumed_at FROM g
WHERE coalesce(resumed_at, (SELECT max(feed_time) FROM m)) >= last_seen + INTERVAL 72 HOURS"""

MESSAGES_ONCE_SQL = f"""WITH RECURSIVE {_FEED_TIME},
p AS (
  SELECT trade_id, version, min(msg_no) AS msg_no, min(feed_time) AS feed_time FROM m GROUP BY ALL
  UNION ALL
  SELECT m.trade_id, m.version, min(m.msg_no), min(m.feed_time) FROM p JOIN m USING (trade_id, version)
  WHERE m.feed_time >= p.feed_time + INTERVAL 24 HOURS GROUP BY ALL)
SELECT trades.* FROM trades SEMI JOIN p USING (msg_no)"""
