"""Fingerprint documents by closed syncmers and compare fingerprints by position.

A text's words are hashed. Scripts written without blanks and over-long words count
character by character, as do texts of fewer than three words. Three consecutive words are a closed syncmer if the
word with the smallest hash is the first or the last of them. Whether they are
depends on nothing around them, so an edit elsewhere neither adds nor removes an
anchor. A fingerprint holds
the anchors with the smallest hashes, each with its place in the text.

Two fingerprints are compared on the smallest hashes of both together. An anchor counts
as shared if both have it and it moved about as far as most shared anchors did.

Everything is a Spark SQL expression; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 3
ANCHORS = 32
#: Words by which an anchor may have moved against the others.
DRIFT = 50
MAX_RANGES = 1 << 12
#: Code points above which a word is taken apart.
LONG_WORD = 32
_SPACE = r"[\x20\x09-\x0D]+"
#: No script without blanks lies below this range; most texts need only this quick look.
_HIGH = r"[^\x{0}-\x{DFF}]"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _units(text: Column) -> Column:
    """The words of a text, or its characters where words are not told apart by blanks."""
    split = lambda x: F.array_remove(F.split(x, _SPACE, -1), "")
    characters = lambda x: F.array_remove(F.split(x, "", -1), "")
    short = lambda w: F.when(F.length(w) > LONG_WORD, characters(w)).otherwise(F.array(w))
    apart = lambda words: F.when(F.exists(words, lambda w: F.length(w) > LONG_WORD), F.flatten(F.transform(words, short))).otherwise(words)
    return _let(
        split(text),
        lambda words: F.when(F.size(words) < WORDS, characters(F.regexp_replace(text, _SPACE, "")))
        .when(text.rlike(_HIGH) & text.rlike(_UNSPACED), _let(split(F.regexp_replace(text, f"({_UNSPACED})", " $1 ")), apart))
        .otherwise(apart(words)),
    )


def syncmer_fingerprint(text: str | Column) -> Column:
    """Struct of ``hashes`` (ascending) and ``places`` (1 for the text's first word) of a text's anchors.

    Equal words tie, and a tie counts as smallest at the edge, so a text of one repeated word
    has an anchor. A text of fewer than three characters has its single characters as anchors;
    null and empty texts have none.
    """
    column = F.col(text) if isinstance(text, str) else text
    tokens = _let(F.coalesce(column, F.lit("")), _units)

    def anchor(words: Column, first: Column, i: Column) -> Column:
        inner, last = F.get(words, i + 1), F.get(words, i + 2)
        # The only three words of a text are an anchor in any case.
        return F.when((inner >= first) | (inner >= last) | (F.size(words) == WORDS), F.xxhash64(first, inner, last))

    def anchors(words: Column) -> Column:
        found = F.transform(words, lambda word, i: F.when(i <= F.size(words) - WORDS, anchor(words, word, i)))
        return F.when(F.size(words) < WORDS, words).otherwise(found)

    def smallest(found: Column) -> Column:
        hashes = F.slice(F.sort_array(F.array_distinct(F.array_compact(found))), 1, ANCHORS)
        return _let(
            hashes, lambda h: F.struct(h.alias("hashes"), F.transform(h, lambda x: F.array_position(found, x)).alias("places"))
        )

    return _let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda words: _let(anchors(words), smallest))


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors, from 0 to 1, that two fingerprints have in common at matching places.

    Two fingerprints without anchors are alike: both texts are empty.
    """

    def compare(union: Column) -> Column:
        shared = F.array_intersect(F.array_intersect(union, a["hashes"]), b["hashes"])
        place = lambda side, h: F.get(side["places"], (F.array_position(side["hashes"], h) - 1).cast("int"))
        moved = F.sort_array(F.transform(shared, lambda h: place(b, h) - place(a, h)))
        steady = lambda m: F.size(F.filter(m, lambda x: F.abs(x - F.get(m, F.floor(F.size(m) / 2).cast("int"))) <= DRIFT))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(_let(moved, steady) / F.size(union))

    return _let(F.slice(F.sort_array(F.array_union(a["hashes"], b["hashes"])), 1, ANCHORS), compare)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: hash and place of each anchor."""
    parts = F.zip_with(fingerprint["hashes"], fingerprint["places"], lambda h, p: F.concat_ws(":", F.hex(h), p))
    return F.concat_ws(",", parts)


def with_next(docs: DataFrame, order: str, columns: dict[str, Column], out: str) -> DataFrame:
    """Add ``columns`` and a struct ``out`` of the next row's, by ``order`` (a long); after the last comes the first.

    Rows are dealt into ranges of ``order`` that hold about equally many. Each range gets a copy
    of the following range's first row, so no range needs another one. Ties follow the other columns.
    """
    spark = docs.sparkSession
    ranges = min(MAX_RANGES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    bounds = F.array(*(F.lit(x).cast("long") for x in sorted(set(cuts or [0]))))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(MAX_RANGES.bit_length()))))
    # A binary search for the number of bounds at or below the value.
    place = F.aggregate(
        steps, F.lit(0), lambda low, step: F.when(F.get(bounds, low + step - 1) <= F.col(order), low + step).otherwise(low)
    )
    placed = docs.withColumn("range", place).withColumn("guest", F.lit(False))
    firsts = placed.groupBy("range").agg(F.min(order).alias("first")).orderBy("range").collect()
    hosts = [(firsts[i]["first"], firsts[i - 1]["range"]) for i in range(len(firsts))]
    # One row per range, MAX_RANGES at most.
    hosts = F.broadcast(spark.createDataFrame(hosts, f"{order} long, host int"))
    guests = docs.join(hosts, order).withColumn("range", F.col("host")).withColumn("guest", F.lit(True)).select(*placed.columns)
    by_order = Window.partitionBy("range").orderBy("guest", order, *(c for c in docs.columns if c != order))
    # Column by column: a struct of them would be shuffled beside the columns themselves.
    following = F.struct(*(F.lead(name).over(by_order).alias(name) for name in columns))
    return placed.unionByName(guests).withColumns(columns).withColumn(out, following).where(~F.col("guest")).drop("range", "guest")


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edit replaces the last quarter of a text's code points by the first ones
    of the next document's text. One row per input row; a null text counts as
    empty; rows without a doc_id come first, and equal doc_ids follow their texts.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", order.alias("id"), text.alias("text"))
    rows = with_next(rows, "id", {"text": F.col("text"), "print": syncmer_fingerprint("text")}, "next")
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next.text", F.lit(1), cut))
    compared = _let(
        syncmer_fingerprint(edited),
        lambda changed: F.struct(
            fingerprint_text(changed).alias("edited_fingerprint"), likeness(F.col("print"), changed).alias("near_edited")
        ),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("print")).alias("fingerprint"),
        F.explode(F.array(compared)).alias("edit"),
        likeness(F.col("print"), F.col("next.print")).alias("near_next"),
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edit.*", "near_next")
