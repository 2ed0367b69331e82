"""Move a corpus to new shards with the fewest bytes in motion.

Documents lie in old shards: folders named ``shard=<n>``, or else their files. A minimum-cost flow from old shard
sizes to new capacities says how many bytes each shard hands to each other
one; what stays costs nothing. Shards whose size is within ``TOLERANCE`` of the mean are left alone. The flow is carried out with blocks, small random
parts of a shard, and only shards that gain or lose a block are written anew.

Spark's driver sees one size per block: at most ``BLOCKS`` for every old shard,
whatever the corpus size.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import work_dir

BLOCKS = 1 << 10
FILE_BYTES = 128 << 20
#: How far a shard may be from the mean size, as a share of it, or by twice its smallest block if that is more.
TOLERANCE = 0.002


def document_size(text: str | Column = "text") -> Column:
    """UTF-8 bytes of a text plus one; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _cheapest_path(left: np.ndarray, need: np.ndarray, flow: np.ndarray, cost: np.ndarray) -> list[tuple[int, int, int]]:
    """Steps (supplier, receiver, +1 to send or -1 to take back) to a receiver in need."""
    supplier_price = np.where(left > 0, 0.0, np.inf)
    receiver_price = np.full(len(need), np.inf)
    taken_from: list[int | None] = [None] * len(left)
    sent_by = [0] * len(need)
    changed = True
    while changed:
        changed = False
        for s, r in np.ndindex(cost.shape):
            if supplier_price[s] + cost[s, r] < receiver_price[r] - 1e-9:
                receiver_price[r], sent_by[r], changed = supplier_price[s] + cost[s, r], s, True
            if flow[s, r] and receiver_price[r] - cost[s, r] < supplier_price[s] - 1e-9:
                supplier_price[s], taken_from[s], changed = receiver_price[r] - cost[s, r], r, True
    receiver: int | None = int(np.where(need > 0, receiver_price, np.inf).argmin())
    path = []
    while receiver is not None:
        supplier = sent_by[receiver]
        path.append((supplier, receiver, 1))
        receiver = taken_from[supplier]
        if receiver is not None:
            path.append((supplier, receiver, -1))
    return path


def minimum_cost_flow(supply: list[int], demand: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts from each supplier to each receiver that meet equal totals at the least cost.

    Fills the cheapest remaining path, again and again, until nothing is left.
    """
    left, need = np.array(supply, np.int64), np.array(demand, np.int64)
    flow = np.zeros((len(left), len(need)), np.int64)
    while left.any():
        path = _cheapest_path(left, need, flow, cost)
        giver, end = path[-1][0], path[0][1]
        amount = min(left[giver], need[end], *(flow[s, r] for s, r, sign in path if sign < 0))
        for s, r, sign in path:
            flow[s, r] += sign * amount
        left[giver] -= amount
        need[end] -= amount
    return flow


def shard_capacities(sizes: list[int], n_shards: int, slack: int) -> list[int]:
    """New sizes of ``n_shards`` shards, as close to the old ones as ``slack`` around the mean allows.

    ``sizes`` are the old ones; shards beyond ``n_shards`` are given up.
    """
    total = sum(sizes)
    low, high = max(0, total // n_shards - slack), -(-total // n_shards) + slack
    new = [min(max(size, low), high) for size in (sizes + [0] * n_shards)[:n_shards]]
    # What is still too much or too little goes to the shards with the most room for it.
    missing = total - sum(new)
    limit, sign = (high, 1) if missing > 0 else (low, -1)
    for i in sorted(range(n_shards), key=lambda i: sign * new[i]):
        step = min(abs(missing), abs(limit - new[i]))
        new[i] += sign * step
        missing -= sign * step
    return new


def assign_blocks(blocks: list[tuple[int, int, int]], capacities: list[int]) -> dict[tuple[int, int], int]:
    """New shard of every (old shard, block, bytes): the flow's amounts filled with whole blocks.

    Capacities add up to the blocks' bytes. Shard numbers beyond the capacities are being given up.
    """
    n_old = max(len(capacities), 1 + max(b[0] for b in blocks))
    supply = [sum(b[2] for b in blocks if b[0] == i) for i in range(n_old)]
    moves = np.array([[float(i != j) for j in range(len(capacities))] for i in range(n_old)])
    due = minimum_cost_flow(supply, capacities, moves)
    total = np.zeros(len(capacities))
    placed = {}
    # The largest blocks go first, each where most is still due; errors stay below the smallest ones.
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[:2])):
        open_flows = np.where(due[old] > 0, due[old], -np.inf)
        new = int(open_flows.argmax()) if np.isfinite(open_flows).any() else int((np.array(capacities) - total).argmax())
        if size > due[old][new]:
            new = int((np.array(capacities) - total).argmax())
        placed[old, block] = new
        due[old][new] -= size
        total[new] += size
    return placed


def reshard(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """``docs`` with the columns ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``docs`` must be read from files: a row is known by its file and its place in
    it, so repeated rows and nulls are told apart. Shard sizes come out near
    equal in bytes; a layout written with ``partitionBy("shard")`` and read again keeps every
    document in its shard while that is so. Existing columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    folder = F.try_to_number(F.regexp_extract("_metadata.file_path", r"/shard=([0-9]{1,9})/[^/]*$", 1), F.lit("999999999"))
    by_name = F.crc32(F.col("_metadata.file_name").cast("binary")) % n_shards
    # Shards beyond the new ones are given up; they count as one to n_shards more.
    old = F.when(folder < n_shards, folder).when(folder >= n_shards, n_shards + folder % n_shards).otherwise(by_name)
    block = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(BLOCKS))
    rows = docs.select(
        F.struct(*kept).alias("doc"),
        old.cast("int").alias("old"),
        block.cast("int").alias("block"),
        F.col("_metadata.row_index").alias("at"),
        F.xxhash64("_metadata.file_path").alias("name"),
    )
    sizes = rows.groupBy("old", "block").agg(F.sum(document_size("doc.text")).alias("bytes"), F.count("*").alias("n")).collect()
    if not sizes:
        return docs.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    present = [0] * max(n_shards, 1 + max(row["old"] for row in sizes))
    for row in sizes:
        present[row["old"]] += row["bytes"]
    slack = max(int(TOLERANCE * sum(present) / n_shards), 2 * min(row["bytes"] for row in sizes))
    capacities = shard_capacities(present, n_shards, slack)
    if capacities != present:
        # Blocks fill shards only nearly; aiming closer keeps the new layout within the tolerance.
        capacities = shard_capacities(present, n_shards, slack // 2)
    placed = assign_blocks([(row["old"], row["block"], row["bytes"]) for row in sizes], capacities)
    affected = {shard for (before, _), after in placed.items() if before != after for shard in (before, after)}
    plan, filled = [], {}
    for row in sorted(sizes, key=lambda r: (r["old"], r["block"])):
        shard = placed[row["old"], row["block"]]
        used, file_bytes, file, slot = filled.get(shard, (0, 0, 0, 0))
        if file_bytes + row["bytes"] > FILE_BYTES and file_bytes:
            file, file_bytes, slot = file + 1, 0, used
        plan.append((row["old"], row["block"], shard, file, slot, shard in affected))
        filled[shard] = (used + row["n"], file_bytes + row["bytes"], file, slot)
    spark = docs.sparkSession
    schema = "old int, block int, shard int, file int, first long, affected boolean"
    # At most BLOCKS rows for each old shard.
    moves = F.broadcast(spark.createDataFrame(plan, schema))
    in_file = Window.partitionBy("shard", "file").orderBy("old", "block", "at", F.col("name"))
    rows = rows.join(moves, ["old", "block"])
    slot = F.col("first") + F.row_number().over(in_file) - 1
    # Whole shards are affected or not; choosing them before numbering shuffles each text once.
    moved, same = (rows.where(which).select("doc", slot.alias("slot"), "shard") for which in ("affected", "not affected"))
    columns = ["doc.*", "shard", F.col("slot").cast("long").alias("slot")]
    if not affected:
        return same.select(*columns)
    path = os.path.join(work_dir(spark, "shards"), "layout")
    moved.write.partitionBy("shard").parquet(path)
    written = spark.read.schema(moved.schema).parquet(path)
    both = written.unionByName(same) if len(affected) < n_shards else written
    return both.select(*columns)


def shard_report(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Per document: its size, a checksum of its text and where the new layout holds it."""
    placed = reshard(docs.select("doc_id", "text"), n_shards)
    return placed.select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
