"""Judge URLs with Bloom filter cascades: exact membership without a join per lookup.

A Bloom filter of the listed keys also lets some unlisted keys through. When all
keys that will ever be looked up are known, those false positives can be listed
themselves: the next filter holds them, the one after holds the listed keys that
pass it by mistake, and so on until no mistake is left. A key's membership then
follows from the first filter that it fails. The filters are small enough to
send to every executor; their size is checked before that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.corpus import staged
from keyedflow.llm.word_hashes import mix

MAX_FILTER_BYTES = 256 << 20

#: Action, host and path of the editorial rules; the longest rule that fits decides.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: A host with one of these words in a label of its name is listed as a whole.
BLOCKED_WORDS = ("spam", "casino", "malware", "phishing")


@dataclass
class BloomFilter:
    """Bits of one level; ``level`` seeds its hash functions."""

    level: int
    n_hashes: int
    bits: np.ndarray

    def __contains__(self, keys: np.ndarray) -> bool:
        return bool(self.has(keys).all())

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which 64-bit keys pass."""
        out = np.ones(len(keys), bool)
        for at in positions(keys, self.level, self.n_hashes, 64 * len(self.bits)):
            out &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
        return out


def positions(keys: np.ndarray, level: int, n_hashes: int, n_bits: int):
    """The bits of each key, one array for every hash function."""
    first = mix(keys + np.uint64(2 * level + 1))
    step = mix(first) | np.uint64(1)
    for i in range(n_hashes):
        yield (first + np.uint64(i) * step) % np.uint64(n_bits)


@dataclass
class Cascade:
    """Alternating filters over listed keys and the mistakes of the level before."""

    filters: list[BloomFilter]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Exact membership of keys that were in the universe when the cascade was built."""
        out = np.zeros(len(keys), bool)
        undecided = np.arange(len(keys))
        for i, level in enumerate(self.filters):
            passed = level.has(keys[undecided])
            # Failing a filter of listed keys means unlisted, failing one of mistakes means listed.
            out[undecided[~passed]] = i % 2 == 1
            undecided = undecided[passed]
        out[undecided] = len(self.filters) % 2 == 1
        return out


def _fill(keys: DataFrame, count: int, level: int, error: float) -> BloomFilter:
    n_hashes = max(1, round(math.log2(1 / error)))
    words = math.ceil(count * n_hashes / math.log(2) / 64)
    if 8 * words > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of {8 * words} bytes; split the list")

    def set_bits(batches):
        for batch in batches:
            values = batch["key"].to_numpy(np.int64).view(np.uint64)
            at = np.unique(np.concatenate(list(positions(values, level, n_hashes, 64 * words))))
            word = (at >> np.uint64(6)).astype(np.int64)
            bit = np.uint64(1) << (at & np.uint64(63))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            yield pd.DataFrame({"word": word[first], "bits": np.bitwise_or.reduceat(bit, first).view(np.int64)})

    filled = keys.mapInPandas(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    rows = filled.toPandas()
    bits = np.zeros(words, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return BloomFilter(level, n_hashes, bits)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the 64-bit column ``key`` of ``listed``, exact for every key of ``universe``.

    Listed keys outside the universe cost space but change nothing; an empty
    list gives a cascade that holds nothing.
    """
    ours = staged(listed.select("key").where("key is not null").distinct(), "listed-keys")
    others = universe.select("key").where("key is not null").distinct().join(ours, "key", "left_anti")
    others = staged(others, "unlisted-keys")
    n, m = ours.count(), others.count()
    filters: list[BloomFilter] = []
    while n:
        error = 0.5 if filters else min(0.5, max(1e-6, n / max(1, m) / math.sqrt(2)))
        filters.append(_fill(ours, n, len(filters), error))
        mistakes = staged(others.where(passes(filters[-1], "key")), "mistakes")
        ours, others, n = mistakes, ours, mistakes.count()
    return Cascade(filters)


def passes(members: BloomFilter | Cascade, key: str | Column) -> Column:
    """Whether a 64-bit key column passes a filter, or is listed in a cascade."""

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        return pd.Series(members.has(keys.to_numpy(np.int64).view(np.uint64)))

    return test(key)


def split_url(url: str) -> tuple[Column, Column]:
    """Host and path: what stands after the first ``://``, cut at the first ``/``, ``?`` or ``#``.

    A-Z in the host are lower-cased. A null URL, or one without ``://``, has
    neither: both are empty.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def _fits(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The rule texts that could fit a URL, longest first: host endings joined with path beginnings.

    Only endings and beginnings of the shapes that rules have are formed.
    """
    shapes = sorted({(h.count(".") + 1, len(p), len(h + p)) for _, h, p in rules}, key=lambda s: -s[2])
    shapes = list(dict.fromkeys(s[:2] for s in shapes))
    labels = F.split(host, r"\.", -1)
    keys = [
        F.when(
            (F.size(labels) >= n) & (F.length(path) >= length) & (host != ""),
            F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length)),
        )
        for n, length in shapes
    ]
    found = F.array_compact(F.array(*keys))
    longest = lambda a, b: F.length(b) - F.length(a)
    return F.array_sort(found, longest)


def judge_pages(pages: DataFrame, rules: tuple = RULES, blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """Per page: page_id, host, path, the deciding ``rule`` if one fits, and ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Without a rule, a page is blocked if its host is listed and allowed otherwise.
    One row per input row; null URLs have an empty host and are allowed.
    """
    spark = pages.sparkSession
    host, path = split_url("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("fits", _fits(F.col("host"), F.col("path"), rules))
    rule_key, host_key = lambda c: F.xxhash64(F.lit("rule"), c), lambda c: F.xxhash64(F.lit("host"), c)
    universe = (
        parsed.select(F.explode(F.concat(F.transform("fits", rule_key), F.array(host_key(F.col("host"))))).alias("key"))
    )
    texts = {action: [(h + p,) for a, h, p in rules if a == action] for action in ("allow", "block")}
    lists = {
        action: spark.createDataFrame(rows, "rule string").select(rule_key(F.col("rule")).alias("key"))
        for action, rows in texts.items()
    }
    hosts = parsed.where(F.col("host").rlike("|".join(blocked_words))).select(host_key(F.col("host")).alias("key"))
    universe = staged(universe.distinct(), "url-keys")
    allowed = build_cascade(lists["allow"], universe)
    blocked = build_cascade(lists["block"].unionByName(hosts), universe)

    @F.pandas_udf("place int, blocked boolean")
    def decide(keys: pd.Series) -> pd.DataFrame:
        """The first listed key: its place and whether it is blocked; the last key is the host's."""
        sizes = keys.map(len).to_numpy()
        flat = np.concatenate(keys.to_numpy()).astype(np.int64).view(np.uint64)
        block = blocked.has(flat)
        listed = pd.DataFrame({"hit": block | allowed.has(flat), "block": block, "row": np.repeat(np.arange(len(sizes)), sizes)})
        listed["place"] = listed.groupby("row").cumcount()
        first = listed[listed["hit"]].drop_duplicates("row").set_index("row").reindex(range(len(sizes)))
        return pd.DataFrame({"place": first["place"].fillna(-1).astype("int32"), "blocked": first["block"].eq(True)})

    keys = F.concat(F.transform("fits", rule_key), F.array(host_key(F.col("host"))))
    judged = parsed.withColumn("d", decide(keys))
    rule = F.when(F.col("d.place") >= 0, F.get("fits", F.col("d.place")))
    verdict = F.when(F.col("d.blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
