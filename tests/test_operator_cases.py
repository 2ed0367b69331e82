"""Operators on small hand-worked inputs, including malformed and edge rows.

The rows here are made up for the tests; expected values are worked out by hand
from the operator definitions.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from keyedflow.operators import batches, ingest, joins, lateness
from keyedflow.operators import windows as win
from keyedflow.operators.running import running_total
from keyedflow.functions.text import millis_to_timestamp, time_text


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


# Event lines: a code, a comma and epoch milliseconds; rows 1-5 are out of order or late.
EVENT_LINES = [
    (0, "000001,1461756862000"),
    (1, "000001,1461756866000"),
    (2, "000001,1461756863000"),
    (3, "000002,1461756875000"),
    (4, "000001,1461756861500"),
    (5, "000001,1461756864500"),
]


def test_event_lines_parse_drop_and_summarise(spark):
    df = spark.createDataFrame(EVENT_LINES, "line_no long, line string")
    parsed = ingest.parse_event_lines(df)
    kept = lateness.drop_late_events(parsed, "line_no", "event_ms", 10_000, 3_000)
    assert sorted(r.line_no for r in kept.collect()) == [0, 1, 2, 3, 5]
    summary = (
        win.with_window(kept, "event_time", "3 seconds")
        .groupBy("code", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("a"), F.max("event_time").alias("b"))
        .select(
            "code", "n", time_text(F.col("a")), time_text(F.col("b")),
            time_text(F.col("window_start")), time_text(F.col("window_end")),
        )
    )
    day = "2016-04-27 "
    assert _sorted([tuple(r) for r in summary.collect()]) == [
        ("000001", 2, day + "11:34:22.000", day + "11:34:23.000", day + "11:34:21.000", day + "11:34:24.000"),
        ("000001", 2, day + "11:34:24.500", day + "11:34:26.000", day + "11:34:24.000", day + "11:34:27.000"),
        ("000002", 1, day + "11:34:35.000", day + "11:34:35.000", day + "11:34:33.000", day + "11:34:36.000"),
    ]


def test_event_line_parser_edges(spark):
    lines = [
        (0, "a,-5"),            # the minus sign is a delimiter
        (1, "a;7;x"),           # other delimiters, extra fields ignored
        (2, "a"),               # no time
        (3, "a,b"),             # non-numeric time
        (4, " 7,8"),            # leading blank: empty code
        (5, ""),                # empty line
        (6, ",,,"),             # delimiters only
        (7, "x,99999999999999999999"),  # beyond 2^63 - 1
        (8, "x,000000000000000000000012"),  # leading zeros, value small
        (9, "Ab_1|12|"),         # trailing delimiter
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    ok = {r.line_no: (r.code, r.event_ms) for r in ingest.parse_event_lines(df).collect()}
    bad = {r.line_no: r.reason for r in ingest.event_line_rejects(df).collect()}
    assert ok == {0: ("a", 5), 1: ("a", 7), 4: ("", 7), 8: ("x", 12), 9: ("Ab_1", 12)}
    assert bad == {2: "missing_time", 3: "bad_time", 5: "missing_time", 6: "missing_time", 7: "bad_time"}


# Word values: (seq, word, value, ms).
WORDS = [(0, "a", 4, 1000), (1, "a", 7, 2000), (2, "a", 2, 4000), (3, "a", 2, 6000),
         (4, "b", 5, 7000), (5, "a", 9, 9999), (6, "a", 3, 10000)]


def _words(spark):
    df = spark.createDataFrame(WORDS, "seq long, word string, value int, ms long")
    return df.withColumn("ts", millis_to_timestamp(F.col("ms")))


def test_word_window_statistics(spark):
    stats = win.window_stats(_words(spark), "word", "ts", "10 seconds", "value", "seq")
    got = {
        (r.word, r.window_end.timestamp() * 1000): (r.total, r.mean, r.min_value, r.max_value, r.int_avg, r.min_order)
        for r in stats.collect()
    }
    assert got == {
        ("a", 10000): (24, 4.8, 2, 9, 4, 2),
        ("a", 20000): (3, 3.0, 3, 3, 3, 6),
        ("b", 10000): (5, 5.0, 5, 5, 5, 4),
    }
    products = win.last_n_product(_words(spark), "word", "ts", "10 seconds", "value", "seq", 3)
    assert {(r.word, r.product, r.n_used) for r in products.collect()} == {("a", 36, 3), ("a", 3, 1), ("b", 5, 1)}


def test_sliding_count_and_early_firing(spark):
    df = _words(spark)
    sliding = win.window_sum(df, "word", "ts", "15 seconds", "value", "5 seconds")
    got = {(r.word, int(r.window_start.timestamp() * 1000)): r.total for r in sliding.collect()}
    assert got == {("a", -10000): 13, ("a", -5000): 24, ("a", 0): 27, ("a", 5000): 14, ("a", 10000): 3,
                   ("b", -5000): 5, ("b", 0): 5, ("b", 5000): 5}
    counted = win.count_window(df, "word", "seq", "value", 5)
    assert [(r.word, r.group_no, r.total) for r in counted.collect()] == [("a", 0, 24)]
    fired = win.early_firing_sum(df, "word", "ts", "10 seconds", "5 seconds", "value")
    got = {(r.word, int(r.fire_time.timestamp() * 1000)): r.total for r in fired.collect()}
    assert got == {("a", 5000): 13, ("a", 10000): 24, ("a", 15000): 3, ("a", 20000): 3, ("b", 10000): 5}


# Sales lines: KEY|FIELD|AMOUNT with malformed variants.
SALES = ["s1|x|10", "s2|x|5", "s1||-3", "s1|x|4|", "s1|x|", "s1|x|1|y", "s2|x|abc", "s2|x| 7", "|x|2",
         None, "a|x|2147483648", "a|x|+0007", "|||", "a|x|5\n"]


def test_sales_lines_parse_quarantine_and_totals(spark):
    df = spark.createDataFrame(list(enumerate(SALES)), "offset long, value string").withColumn(
        "partition", F.lit(0)
    )
    ok = ingest.parse_sales_lines(df)
    assert [(r.key, r.amount) for r in ok.orderBy("offset").collect()] == [
        ("s1", 10), ("s2", 5), ("s1", -3), ("s1", 4), ("", 2), ("a", 7)
    ]
    reasons = {r.offset: r.reason for r in ingest.sales_line_rejects(df).collect()}
    assert reasons == {4: "field_count", 5: "field_count", 6: "bad_amount", 7: "bad_amount",
                       9: "null_value", 10: "bad_amount", 12: "field_count", 13: "bad_amount"}
    totals = running_total(ok, "key", "offset", "amount")
    assert [r.total for r in totals.orderBy("offset").collect()] == [10, 5, 7, 11, 2, 7]
    groups = batches.buffered_batches(ok, "partition", "offset", 3)
    assert [(r.flush_id, r.pending) for r in groups.orderBy("offset").collect()] == [
        (0, False), (0, False), (0, False), (1, False), (1, False), (1, False)
    ]
    first_five = batches.buffered_batches(ok.where("offset < 10"), "partition", "offset", 3)
    assert [(r.flush_id, r.pending) for r in first_five.orderBy("offset").collect()] == [
        (0, False), (0, False), (0, False), (1, True), (1, True)
    ]


def test_window_join_pairs_and_boundaries(spark):
    ages = spark.createDataFrame(
        [("Daniel", 22, 1000), ("John", 31, 2999), ("Peggy", 44, 1000), ("Daniel", 23, 1500)],
        "name string, age int, ms long",
    ).withColumn("t", millis_to_timestamp(F.col("ms")))
    sexes = spark.createDataFrame(
        [("Daniel", "1", 1000), ("John", "1", 3000), ("Hans", "1", 1000), ("Daniel", "2", 2000)],
        "name string, sex string, ms2 long",
    ).withColumn("t2", millis_to_timestamp(F.col("ms2")))
    pairs = joins.window_join(ages, sexes, "name", "t", "t2", "3 seconds")
    assert sorted((r.name, r.sex, r.age) for r in pairs.collect()) == [
        ("Daniel", "1", 22), ("Daniel", "1", 23), ("Daniel", "2", 22), ("Daniel", "2", 23)
    ]
    stats = joins.window_join_pair_stats(ages, sexes, "name", "t", "t2", "3 seconds", "sex", "age")
    assert sorted((r.sex, r.pairs, r.avg_age) for r in stats.collect()) == [("1", 2, 22.5), ("2", 2, 22.5)]


def test_ids_are_strided_per_shard(spark):
    df = spark.createDataFrame([(s, s % 2) for s in range(6)], "seq long, shard int")
    ids = batches.assign_ids(df, "shard", "seq")
    assert [r.id for r in ids.orderBy("seq").collect()] == [2, 3, 4, 5, 6, 7]


def test_tokenize_both_ways(spark):
    lines = ["a b  a", " a b ", "", "  ", "x y\tz\r"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, text string")

    def pieces(keep):
        out = {}
        for r in ingest.tokenize(df, keep_empty=keep).collect():
            out.setdefault(r.line_no, []).append((r.pos, r.token))
        return {k: [t for _, t in sorted(v)] for k, v in out.items()}

    assert pieces(False) == {0: ["a", "b", "a"], 1: ["a", "b"], 4: ["x y", "z"]}
    assert pieces(True) == {0: ["a", "b", "a"], 1: ["", "a", "b"], 2: [""], 4: ["x y", "z"]}
