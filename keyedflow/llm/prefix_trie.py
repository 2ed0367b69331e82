"""The trie of conversation prefixes: which openings conversations share, and what sharing saves.

Every prefix of a conversation gets a 128-bit digest. Most prefixes occur in one
conversation only, and a count-min sketch proves it: its counters are never too low, so a
prefix with a counter of one is single. What follows such a prefix is known from its
conversation alone and is never regrouped. Only the other prefixes are grouped by digest.

A node's subtree is summed up without walking it. In each subtree the smallest member
that passes a node stands for that node, and a member stands for all nodes of its own
path from some depth on. With that depth known, all sums over a subtree are sums over the
node's members.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.bit_filter import LOG_BLOCK, gathered, log_size_for, packed_bits
from keyedflow.llm.corpus import staged

#: Member ids that travel as one row when a node's members are hashed.
IDS_PER_ROW = 50_000


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order, as digests, after a row for its empty beginning.

    Takes conv_id, turn, role and text; returns conv_id, position (0 for the beginning),
    digest_a and digest_b of role and text, and chars. Turns go by ``turn``, null first, and
    equal ones by digest. Null roles and texts are empty. Repeated rows are turns of their
    own. Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("digest_a"),
        F.xxhash64(F.lit(1), role, text).alias("digest_b"),
        F.length(text).cast("long").alias("chars"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest_a", "digest_b")
    turn = F.struct(F.row_number().over(order).cast("long").alias("position"), "digest_a", "digest_b", "chars")
    beginning = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("position", "digest_a", "digest_b", "chars")))
    turns = turns.select("conv_id", turn.alias("turn"))
    with_beginning = F.when(F.col("turn.position") == 1, F.array(beginning, "turn")).otherwise(F.array("turn"))
    return turns.select("conv_id", F.inline(with_beginning))


def with_shared_heads(turns: DataFrame, source: Column, head: Column, longest_head: int) -> DataFrame:
    """Replace the first ``head`` turns of each conversation by those of conversation ``source``.

    Both are expressions over ``conv_id``; ``head`` is at most ``longest_head``. A source
    that does not exist, or is shorter, gives fewer turns.
    """
    asked = turns.where("position = 0").select(F.col("conv_id").alias("to"), source.alias("conv_id"), head.alias("head"))
    heads = turns.where(F.col("position").between(1, longest_head))
    copied = heads.join(asked.where("head > 0"), "conv_id").where("position <= head")
    copied = copied.select(F.col("to").alias("conv_id"), "position", "digest_a", "digest_b", "chars")
    return turns.where((F.col("position") == 0) | (F.col("position") > head)).unionByName(copied)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth, with digests of the prefix and of its parent."""
    path = Window.partitionBy("conv_id").orderBy("position", "digest_a", "digest_b")
    so_far, whole = path.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    steps = turns.withColumn("depth", F.row_number().over(path).cast("long") - 1)
    # Each step's hash holds its depth, so the exclusive or of a path's steps depends on their order.
    steps = steps.withColumns(
        {"step_a": F.xxhash64("depth", "digest_a", "digest_b"), "step_b": F.xxhash64("digest_b", "depth", "digest_a")}
    )
    steps = steps.withColumns(
        {
            "a": F.bit_xor("step_a").over(so_far),
            "b": F.bit_xor("step_b").over(so_far),
            "before": F.sum("chars").over(so_far) - F.col("chars"),
            "n_turns": F.max("depth").over(whole),
            "all_chars": F.sum("chars").over(whole),
        }
    )
    parents = {"parent_a": F.col("a").bitwiseXOR(F.col("step_a")), "parent_b": F.col("b").bitwiseXOR(F.col("step_b"))}
    return steps.withColumns(parents).select(
        "conv_id", "depth", "a", "b", "parent_a", "parent_b", "before", "n_turns", "all_chars"
    )


def _with_sharing(prefixes: DataFrame) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false only where the sketch proves a prefix single.

    The sketch has two rows of counters, one per half of the digest. Tasks send a counter's
    place in two bytes; all that matters of a sum is whether it exceeds one.
    """
    log_size = log_size_for(prefixes.count(), room=8)

    def places(batches):
        for batch in batches:
            for half, column in enumerate(("a", "b")):
                cell = np.sort(batch[column].to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - log_size))
                # A counter hit more than twice is sent twice.
                cell = cell[np.append([True, True], cell[2:] != cell[:-2])[: len(cell)]]
                block = (cell >> np.uint64(LOG_BLOCK)).astype(np.int64)
                first = np.flatnonzero(np.diff(block, prepend=-1))
                sent = [part.tobytes() for part in np.split((cell & np.uint64(0xFFFF)).astype(np.uint16), first[1:])]
                yield pd.DataFrame({"half": half, "block": block[first], "cells": sent[: len(first)]})

    def above_one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hits = np.zeros(1 << LOG_BLOCK, np.int64)
        for cells in rows["cells"]:
            hits += np.bincount(np.frombuffer(cells, np.uint16), minlength=len(hits))
        return pd.DataFrame({"half": [key[0]], "block": [key[1]], "bits": [packed_bits(hits > 1)]})

    sent = prefixes.select("a", "b").mapInPandas(places, "half int, block long, cells binary")
    counters = sent.groupBy("half", "block").applyInPandas(above_one, "half int, block long, bits binary")
    counters = staged(counters, "prefix-counters")
    sketch = [gathered(counters.where(F.col("half") == half), log_size) for half in (0, 1)]
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    @F.pandas_udf("boolean")
    def may_be_shared(a: pd.Series, b: pd.Series) -> pd.Series:
        first, second = shared.value
        return pd.Series(first.has(a.to_numpy(np.int64).view(np.uint64)) & second.has(b.to_numpy(np.int64).view(np.uint64)))

    # All conversations share the root, even a single one.
    return prefixes.withColumns(
        {
            "shared": (F.col("depth") == 0) | may_be_shared("a", "b"),
            "parent_shared": (F.col("depth") == 1) | may_be_shared("parent_a", "parent_b"),
        }
    )


def _hashed_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined conv_id of each node (a, b).

    Ids are sorted over all tasks and joined to long strings first, so that the one task
    that must read a node's ids in order receives few rows, and holds one batch at a time.
    """

    def joined(batches):
        for batch in batches:
            node = batch["a"].ne(batch["a"].shift()) | batch["b"].ne(batch["b"].shift())
            run = batch.groupby([node.cumsum(), np.arange(len(batch)) // IDS_PER_ROW])
            yield run.agg(
                a=("a", "first"), b=("b", "first"), low=("conv_id", "first"), ids=("conv_id", lambda c: ",".join(map(str, c)))
            )

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    order = ["a", "b", "conv_id"]
    runs = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    runs = runs.mapInPandas(joined, "a long, b long, low long, ids string")
    runs = runs.repartition("a", "b").sortWithinPartitions("a", "b", "low")
    return runs.mapInPandas(hashed, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (see :func:`numbered_turns`).

    conv_id: the smallest member, a conversation that starts with the prefix; with ``depth``
    it names the text. parent_conv_id: the parent's conv_id, null for the root.
    n_convs: members. n_children: longer prefixes by one turn. n_leaves: nodes below, or the
    node itself, that nothing continues. saved_tokens: characters that need no second
    computation in the subtree: for each node its last text's length times the members
    beyond the first. ends_sha256: SHA-256 of the sorted ids of the members that end here.

    Conversations without turns are members of the root. No conversations give no rows.
    """
    prefixes = staged(_with_sharing(staged(_prefixes(turns), "prefixes")), "prefixes-with-sharing")
    shared, single = prefixes.where("shared"), prefixes.where("not shared")

    # From which depth on each conversation is its nodes' smallest member, and whether it is a leaf's.
    groups = shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("before").alias("before"),
        (F.max("n_turns") == F.first("depth")).alias("leaf"),
    )
    tails = single.where("parent_shared or depth = n_turns")
    stands = groups.select("conv_id", "depth", "before", "leaf").unionByName(
        tails.select("conv_id", "depth", "before", (F.col("depth") == F.col("n_turns")).alias("leaf"))
    )
    stands = stands.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before")).alias("own"), F.max("leaf").cast("long").alias("leaf")
    )

    members = shared.join(stands, "conv_id", "left")
    own_from = F.coalesce("own.depth", F.col("n_turns") + 1)
    repeated = F.when(own_from > F.col("depth"), F.coalesce("own.before", "all_chars") - F.col("before")).otherwise(0)
    first_child = (own_from <= F.col("depth") + 1) & (F.col("depth") < F.col("n_turns"))
    nodes = members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_a").alias("parent_a"),
        F.first("parent_b").alias("parent_b"),
        F.count("*").alias("n_convs"),
        F.count_if(first_child).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(repeated).alias("saved_tokens"),
    )
    ends = _hashed_members(shared.where("depth = n_turns"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    nodes = staged(nodes.join(ends, ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)), "nodes")

    last = F.col("depth") == F.col("n_turns")
    single = single.select(
        "conv_id", "depth", "parent_a", "parent_b", "parent_shared",
        F.lit(1).cast("long").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = nodes.where("depth > 0").drop("a", "b").unionByName(single.where("parent_shared").drop("parent_shared"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    rest = single.where("not parent_shared").withColumn("parent_conv_id", F.col("conv_id"))
    # A parent that is not among the nodes is proven single, so its only member is the child's.
    found = below_shared.join(parents, ["parent_a", "parent_b"], "left")
    found = found.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    return found.select(*out).unionByName(root.select(*out)).unionByName(rest.select(*out))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of a table of conversations (conv_id, turn, role, text)."""
    return prefix_trie(numbered_turns(conversations))


def spliced_conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations that take their first turns from the first of each hundred.

    Conversation ``c`` begins with up to five turns of conversation ``c - c % 100``, as many as a
    checksum of its id says, and goes on with its own later turns. That is the traffic of
    assistants that open many conversations with the same instructions.
    """
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    source = F.col("conv_id") - F.col("conv_id") % 100
    return prefix_trie(with_shared_heads(numbered_turns(conversations), source, head, longest_head=5))
