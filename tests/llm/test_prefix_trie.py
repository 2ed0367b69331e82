"""The prefix trie against a plain trie of tuples, on made-up chat turns."""

import random
import zlib
from collections import defaultdict
from hashlib import sha256

from keyedflow.llm import prefix_trie as module
from keyedflow.llm.prefix_trie import conversation_trie, spliced_conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows, spliced):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns, key=lambda t: t[0])] for c, turns in own.items()}
    paths = {}
    for c, turns in own.items():
        head = zlib.crc32(str(c).encode()) % 6 if spliced else 0
        paths[c] = tuple(own.get(c - c % 100, [])[:head] + turns[head:])
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = set()
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[p] for p in children[path]]
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(b[1] for b in below)
        totals[path] = (sum(b[0] for b in below) or 1, saved)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(paths[c]) == len(path))
        out.add((
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
            len(children[path]), *totals[path], sha256(ends.encode()).hexdigest(),
        ))
    return out


def made_up_turns():
    rng = random.Random(3)
    rows = []
    for conv in [*range(0, 160), *range(250, 280), 400]:
        for turn in range(rng.choice([1, 1, 2, 3, 5, 8, 40])):
            text = rng.choice([None, "", "hello", "héé", "\U0001f600 ok", f"only {conv}"]) if rng.random() < 0.5 else "yes"
            rows.append((conv, None if turn == 0 and conv % 7 == 0 else turn, rng.choice([None, "", "user"]), text))
    rows += [(c, t, "system", "same") for c in range(500, 560) for t in range(3)]
    rows += [(9000, 1, "user", "again"), (9000, 2, "user", "again"), (None, 0, "user", "nobody")]
    rng.shuffle(rows)
    return rows


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(module, "IDS_PER_ROW", 7)
    rows = made_up_turns()
    for trie, spliced in ((conversation_trie, False), (spliced_conversation_trie, True)):
        found = [tuple(r) for r in trie(spark.createDataFrame(rows, SCHEMA)).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_trie(rows, spliced)


def test_one_conversation_and_none(spark):
    one = [(7, 0, "user", "hi")]
    assert {tuple(r) for r in conversation_trie(spark.createDataFrame(one, SCHEMA)).collect()} == plain_trie(one, False)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_extra_columns_with_clashing_names_change_nothing(spark):
    rows = [(c, t, "user", "same" if t < 2 else f"t{c}") for c in range(5) for t in range(4)]
    plain = spark.createDataFrame(rows, SCHEMA)
    wide = plain.selectExpr("*", "1 as depth", "'x' as a", "2 as position", "3 as chars")
    assert sorted(conversation_trie(wide).collect()) == sorted(conversation_trie(plain).collect())
