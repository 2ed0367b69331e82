"""Near-duplicate classes by SimHash, searched with a generalised pigeonhole index.

A fingerprint has 64 bits, one per bit position of its shingles' hashes, set
where more than half of the hashes are set. Two fingerprints are linked when
they differ in at most ``max_distance`` bits; classes are what links connect.

The 64 positions are cut into partitions, with correlated positions together.
Each partition gets its own threshold; if the thresholds add up to
``max_distance - partitions + 1``, any linked pair is within the threshold in at
least one partition. Dynamic programming picks the thresholds, and the number
of partitions, that promise the fewest probes and candidates on the fingerprints
at hand. A partition is probed with every value within its threshold, and each
candidate's whole distance is verified.

Families of near copies can crowd one partition value. Their members are
linked exactly, but without forming pairs: two fingerprints are within two bits
of each other just when flipping at most one bit of each can make them equal, so
each member is listed under those 65 values and joins the first member there.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.components import connected_components
from keyedflow.llm.corpus import free_name, staged, utf8

BITS = 64
#: Fingerprints under one partition value beyond which they are linked without pairs.
CROWD = 64
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text: A-Z lower-cased, words joined by single blanks.

    Fewer words than a shingle form one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        stop = min(n, at + _CHUNK)
        columns = [words[at + i : stop + i] for i in range(min(shingle_words, len(words)))]
        hashes = [xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*columns))]
        raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(raw, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(utf8(text))


@dataclass
class Partition:
    """Bit positions that are probed together, up to ``threshold`` flips; below 0 not at all."""

    bits: list[int]
    threshold: int = 0

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """Every change of at most ``threshold`` bits, as a value to combine by exclusive or."""
        return [
            _signed(sum(1 << b for b in chosen))
            for k in range(self.threshold + 1)
            for chosen in combinations(self.bits, k)
        ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bit_correlation(fingerprints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bit positions over all distinct fingerprints."""

    def count(batches):
        for batch in batches:
            raw = batch["fp"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            together = (ones.T @ ones).astype(np.int64)
            yield pd.DataFrame({"bit": range(BITS), "n": len(ones), "together": list(together)})

    parts = fingerprints.mapInPandas(count, "bit int, n long, together array<long>")
    sums = [F.sum(F.col("together")[i]).alias(f"b{i}") for i in range(BITS)]
    rows = parts.groupBy("bit").agg(F.sum("n").alias("n"), *sums).orderBy("bit").collect()
    n = rows[0]["n"]
    together = np.array([[row[f"b{i}"] for i in range(BITS)] for row in rows]) / n
    share = np.diag(together)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    return np.abs(together - np.outer(share, share)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Cut the positions into equal partitions, adding the most correlated free position each time."""
    free, groups = list(range(BITS)), []
    for i in range(partitions):
        size = len(free) // (partitions - i)
        group = [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda b: (correlation[b, group].mean(), -b))
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """One threshold per partition, adding up to ``total``, at the least summed cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in options.items():
                candidate = (cost + more, [*chosen, threshold])
                if used + threshold not in step or candidate < step[used + threshold]:
                    step[used + threshold] = candidate
        best = step
    return best[total]


def plan_partitions(fingerprints: DataFrame, n: int, max_distance: int) -> list[Partition]:
    """The partitions and thresholds with the fewest expected probes and candidates."""
    correlation = _bit_correlation(fingerprints)
    plans = []
    for parts in range(2, max_distance + 2):
        groups = [Partition(bits) for bits in group_bits(correlation, parts)]
        values = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), _value(p)) for i, p in enumerate(groups))))
        sizes = fingerprints.select(values.alias("v")).groupBy("v.part", "v.value").count()
        pairs = sizes.groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs")).collect()
        exact = {row["part"]: row["pairs"] for row in pairs}
        costs = []
        for i, group in enumerate(groups):
            options = {-1: 0.0}
            for threshold in range(max_distance + 1):
                probes = len(Partition(group.bits, threshold).flips())
                # Values one flip away hold about as many candidates as random ones.
                chance = n * n * (probes - 1) / 2.0 ** len(group.bits)
                options[threshold] = n * probes + exact[i] + chance
            costs.append(options)
        cost, thresholds = allocate_thresholds(costs, max_distance - parts + 1)
        plans.append((cost, parts, [Partition(g.bits, t) for g, t in zip(groups, thresholds)]))
    return [p for p in min(plans, key=lambda x: x[:2])[2] if p.threshold >= 0]


def _value(partition: Partition) -> Column:
    return F.col("fp").bitwiseAND(F.lit(partition.mask)).alias("value")


def _links_in_crowds(crowd: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect a crowd's members as all their pairs would, without forming pairs."""
    flips = F.array(*(F.lit(x) for x in [0, *(_signed(1 << b) for b in range(BITS))]))
    near = crowd.select("fp", F.explode(flips).alias("flip"))
    near = near.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), (F.col("flip") == 0).alias("own"))
    # Within one bit, a shared value counts only if a member has it itself.
    first = F.min("fp") if max_distance == 2 else F.min(F.when(F.col("own"), F.col("fp")))
    hubs = near.groupBy("point").agg(first.alias("hub"), F.count("*").alias("n")).where("n > 1 and hub is not null")
    return near.join(hubs, "point").where("fp != hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fp``, distinct) within ``max_distance`` bits."""
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    n = fingerprints.count()
    if n < 2 or max_distance == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    plan = plan_partitions(fingerprints, n, max_distance)

    def listed(flips: bool) -> DataFrame:
        keys = [
            F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(x)).alias("value"))
            for i, p in enumerate(plan)
            for x in (p.flips() if flips else [0])
        ]
        return fingerprints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.*")

    index, probes = listed(False), listed(True)
    crowded = index.groupBy("part", "value").count().where(F.col("count") > CROWD).select("part", "value")
    crowded = staged(crowded, "crowded")
    few = index.join(crowded, ["part", "value"], "left_anti")
    pairs = probes.select("part", "value", F.col("fp").alias("a")).join(
        few.withColumnRenamed("fp", "b"), ["part", "value"]
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = pairs.where((F.col("a") != F.col("b")) & (distance <= max_distance)).select("a", "b")
    crowd = probes.join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
    return pairs.unionByName(_links_in_crowds(crowd, max_distance))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: doc_id, text_hash, fp, component and component_id.

    ``component`` is a fingerprint of the class and belongs to no other class.
    ``component_id`` is the smallest doc_id among all documents reachable over
    links. Null and empty texts have fingerprint zero and are linked like any
    other; null doc_ids never name a class unless all its members lack one.
    """
    fps = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", shingle_words).alias("fp")),
        "fingerprints",
    )
    firsts = staged(fps.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    classes = connected_components(fingerprint_links(firsts.select("fp"), max_distance))
    classed = firsts.join(classes.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    names = classed.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = classed.join(names, "component").select("fp", "component", "component_id")
    return fps.join(labels, "fp").select("doc_id", "text_hash", "fp", "component", "component_id")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the fingerprint as 16 hexadecimal digits, and its class."""
    rows = near_duplicate_classes(docs)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.select("doc_id", digits.alias("fingerprint"), "component_id")


def one_per_class(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each class left: the one with the smallest doc_id.

    Rows that repeat a kept row exactly go too.
    """
    classes = near_duplicate_classes(docs, shingle_words, max_distance)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = classes.groupBy("component").agg(F.min(row).alias("k")).select("k.doc_id", "k.text_hash")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    own, rank = free_name(docs, "own_hash"), free_name(docs, "copy")
    hashed = docs.withColumn(own, F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed[own] == kept["kept_hash"])
    copies = Window.partitionBy("doc_id", own).orderBy("doc_id")
    left = hashed.join(kept, same, "left_semi").withColumn(rank, F.row_number().over(copies))
    return left.where(F.col(rank) == 1).select(*docs.columns)
