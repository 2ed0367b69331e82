"""URL verdicts, shard layouts and source mixtures: brute force and invariants on small rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import resharding, source_schedule, url_cascade

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def slow_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = rest
    for mark in "/?#":
        host = host.split(mark)[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [
        (len(h + p), h + p, action)
        for action, h, p in url_cascade.RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if any(w in host for w in url_cascade.BLOCKED_WORDS) else "allow"


def test_url_verdicts_match_the_rules(spark):
    hosts = ["com", "example.com", "www.Example.com", "a.www.example.com", "x.net", "net", "badexample.com", "spam.org", "ok.org", "", "É.net"]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/es/1?x=/fr/", "/fr/#a", "?q=://com/", "#/en/", "/a\n/b"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "://", "ftp://a://b/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, key string")
    got = {r.page_id: tuple(r)[1:] for r in url_cascade.judge_pages(pages).collect()}
    for i, url in enumerate(urls):
        assert got[i] == slow_verdict(url), url
    assert url_cascade.judge_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("listed", [0, 1, 300, 4000])
def test_cascade_is_exact_for_the_whole_universe(spark, listed):
    universe = spark.range(4000).select(F.xxhash64("id").alias("key"), "id")
    cascade = url_cascade.build_cascade(universe.where(F.col("id") < listed), universe)
    keys = universe.orderBy("id").toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    assert cascade.has(keys).tolist() == [i < listed for i in range(4000)]


def test_flow_moves_the_fewest_bytes():
    rng = random.Random(1)
    for _ in range(60):
        n, m = rng.randrange(1, 4), rng.randrange(1, 4)
        supply = [rng.randrange(4) for _ in range(n)]
        demand = [0] * m
        for _ in range(sum(supply)):
            demand[rng.randrange(m)] += 1
        cost = np.array([[rng.randrange(6) for _ in range(m)] for _ in range(n)], float)
        flow = resharding.minimum_cost_flow(supply, demand, cost)
        assert flow.min() >= 0 and flow.sum(1).tolist() == supply and flow.sum(0).tolist() == demand
        units = [i for i, s in enumerate(supply) for _ in range(s)]
        seats = [j for j, d in enumerate(demand) for _ in range(d)]
        if len(units) <= 6:
            least = min(sum(cost[i, j] for i, j in zip(units, p)) for p in permutations(seats))
            assert (flow * cost).sum() == least


@pytest.fixture
def stored(spark, tmp_path):
    def store(rows, schema=DOCUMENT, files=3):
        path = str(tmp_path / f"docs{random.random()}")
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(path)
        return spark.read.parquet(path)

    return store


def test_shards_hold_every_document_once_in_near_equal_sizes(stored):
    rng = random.Random(2)
    texts = ["x" * rng.randrange(1, 2000) for _ in range(600)] + [None, "", "é", "é"]
    docs = stored([(i % 600, t, None, None, None) for i, t in enumerate(texts)])
    rows = resharding.shard_report(docs, 4).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i % 600, size(t), zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    )
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert sorted(shards) == [0, 1, 2, 3]
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_a_balanced_layout_is_left_alone():
    blocks = [(shard, block, 10) for shard in range(4) for block in range(5)]
    placed = resharding.assign_blocks(blocks, [50] * 4)
    assert all(old == new for (old, _), new in placed.items())


def test_resharding_replaces_clashing_columns_and_takes_empty_tables(stored):
    docs = stored([(1, "a", "en", "s", 1, 9), (1, "a", "en", "s", 1, 9)], DOCUMENT + ", shard int")
    got = resharding.reshard(docs, 2)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"] and got.count() == 2
    assert resharding.reshard(stored([]), 2).count() == 0


def slow_targets(sizes, share=1.5):
    """Cut targets at twice the source and share out the excess until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, capped = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in order if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else left * weight[s] / open_weight for s in order}
        above = {s for s in order if target[s] > 2 * sizes[s]}
        if not above:
            return target
        capped |= above


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    sources = ["a", "b", "é", None, "z", "\U0001f600"]
    rows = [(i, "word " * rng.randrange(200), None, sources[min(i % 11, 5)], i) for i in range(900)]
    rows += [(1, None, None, "a", 0), (1, None, None, "a", 0), (None, "one two", None, "zero", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT).selectExpr("*", "1 AS size", "2 AS target")
    got = source_schedule.mix_sources(docs, keep=("doc_id", "source")).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = slow_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=20)
    again = source_schedule.mix_sources(docs, keep=("doc_id", "source")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixture_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", None, "s", 0)], DOCUMENT)
    assert [(r.size, r.taken) for r in source_schedule.mix_sources(docs).collect()] == [(0, 0), (0, 0)]
    assert source_schedule.mix_sources(docs.limit(0)).count() == 0
    assert source_schedule.mixed_documents(docs.limit(0)).columns == docs.columns
