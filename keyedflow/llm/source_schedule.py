"""Mix sources to target weights with a low-discrepancy schedule.

The mixture is a row of slots, each for one block of words. Blocks of small sources
are smaller, so that every source has many. Slot ``i`` looks at
the point ``i * golden ratio`` modulo 1 on the line on which every source owns a
stretch as long as its share of the slots; the source it lands in fills the slot. The
points spread so evenly that every source comes close to its share in every
part of the mixture, not only at the end.

Each source's documents are put in random order by a hash and cut into blocks of
equally many words. The source's n-th slot takes its n-th block, starting over
once all blocks are used, at most ``max_repeats`` times.

Only Spark SQL expressions are used. Positions of documents within a source are
summed up in two steps, inside and across hash ranges, so a source of any size
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.corpus import WORD, free_name, staged

GOLDEN = 0.6180339887498949
WEIGHTS = (3, 1, 2)
#: Slots of a mixture whose blocks would otherwise exceed MAX_BLOCK_WORDS are more.
SLOTS = 1 << 16
MAX_BLOCK_WORDS = 1 << 20
#: Blocks that even the smallest source's target consists of.
MIN_BLOCKS = 1 << 10
RANGES = 1 << 10


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Targets of sources (columns source, source_size): adds ``place`` and ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the other sources by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("place", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * max_repeats).cast("double")
    ranked = ranked.withColumn("weight", weight).withColumn("limit", limit)
    # Sources reach their limit in this order; the first that does not sets the rate for the rest.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ranked = ranked.withColumn("rate", left / F.sum("weight").over(after))
    rate = F.min(F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "place", "rate")))
    ranked = ranked.withColumn("rate", rate.over(everything)["rate"])
    ranked = ranked.withColumn("target", F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), "limit")))
    return ranked.select("source", "place", "source_size", "target")


def source_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Adds each source's blocks of at most ``block_words`` words, and its stretch of the line from 0 to 1.

    ``units`` is the number of units a word is counted as, above 1 where a target has fewer
    words than ``MIN_BLOCKS``. ``block_units`` is the size of a block, ``slots`` the number of
    blocks in the target; ``low`` and ``high`` bound the stretch.
    """
    units = F.ceil(MIN_BLOCKS / F.greatest("target", F.lit(1.0)))
    block = F.greatest(F.lit(1), F.floor(F.least(F.lit(float(block_words)), F.col("target") / MIN_BLOCKS)))
    sized = targets.withColumn("units", units).withColumn("block_units", block)
    sized = sized.withColumn("slots", F.col("target") * F.col("units") / F.col("block_units"))
    total = F.nullif(F.sum("slots").over(Window.partitionBy()), F.lit(0.0))
    high = F.sum("slots").over(Window.orderBy("place")) / total
    return sized.withColumn("high", high).withColumn("low", F.col("high") - F.col("slots") / total)


def schedule(sources: DataFrame, max_repeats: int = 2) -> DataFrame:
    """The mixture: ``slot``, ``place`` of its source, ``block`` taken and ``turn`` (0 for the first time)."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    slots = spark.range(round(total)).withColumnRenamed("id", "slot")
    point = (F.col("slot") + 0.5) * GOLDEN
    slots = slots.withColumn("point", point - F.floor(point))
    owner = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    blocks = F.ceil(F.col("source_size") * F.col("units") / F.col("block_units")).alias("blocks")
    owned = slots.join(sources.select("place", blocks, "low", "high"), owner)
    nth = F.row_number().over(Window.partitionBy("place").orderBy("slot")) - 1
    taken = owned.withColumn("nth", nth).select(
        "slot", "place", (F.col("nth") % F.col("blocks")).alias("block"), F.floor(F.col("nth") / F.col("blocks")).alias("turn")
    )
    return taken.where(F.col("turn") < max_repeats)


def placed_documents(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, source and word count ``size`` of every document with its first word's position ``start``.

    Positions count words within the source, in an order set by a hash of the
    document. ``row`` tells repeated rows apart.
    """
    size = F.regexp_count("text", F.lit(WORD)).cast("long")
    rows = docs.select(
        F.struct(*keep).alias("kept"), "source", F.coalesce(size, F.lit(0)).alias("size"), F.xxhash64("doc_id", "text").alias("draw")
    )
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "word-counts")
    rows = rows.withColumn("range", F.shiftright("draw", 64 - RANGES.bit_length() + 1))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "range").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("past", F.sum("size").over(within))
    joined = rows.join(sums, rows["source"].eqNullSafe(sums["s"]) & (rows["range"] == sums["r"]))
    return joined.select("row", "kept", "source", "size", (F.col("offset") + F.col("past") - F.col("size")).alias("start"))


def mix_sources(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Per document: ``keep``, size, source_size, target and ``taken``, the words the mixture takes from it.

    One row per input row. Null texts and texts without words have size 0 and
    give nothing; a null source is a source of its own. Reruns agree.
    """
    rows = staged(placed_documents(docs, keep), "placed-documents")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, share, max_repeats), "source-targets")
    words = targets.agg(F.sum("target")).first()[0] or 0
    sources = source_blocks(targets, max(1, min(MAX_BLOCK_WORDS, round(words / SLOTS))))
    times = schedule(sources, max_repeats).groupBy("place", "block").agg(F.count("*").alias("times"))
    named = sources.select(F.col("source").alias("s"), "place", "source_size", "target", "units", "block_units")
    rows = rows.join(named, rows["source"].eqNullSafe(named["s"])).drop("s", "source")
    begin, end, block_units = F.col("start") * F.col("units"), (F.col("start") + F.col("size")) * F.col("units"), F.col("block_units")
    blocks = F.sequence(F.floor(begin / block_units), F.floor((end - 1) / block_units))
    pieces = rows.where("size > 0").select(
        "row", "place", "units", "block_units", begin.alias("begin"), end.alias("end"), F.explode(blocks).alias("block")
    )
    inside = F.least((F.col("block") + 1) * block_units, "end") - F.greatest(F.col("block") * block_units, "begin")
    taken = pieces.join(times, ["place", "block"]).groupBy("row", "units").agg(F.sum(inside * F.col("times")).alias("sum"))
    taken = taken.select("row", F.round(F.col("sum") / F.col("units")).alias("taken"))
    return rows.join(taken, "row", "left").select(
        "kept.*", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mixture takes them: each row as often as its taken words make it up, rounded."""
    key, times, turn = (free_name(docs, name) for name in ("mix_key", "mix_times", "mix_turn"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    taken = mix_sources(keyed, keep=(key,)).where("size > 0")
    often = F.round(F.avg(F.col("taken") / F.col("size"))).cast("int")
    drawn = keyed.join(taken.groupBy(key).agg(often.alias(times)), key).where(F.col(times) > 0)
    return drawn.withColumn(turn, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)
