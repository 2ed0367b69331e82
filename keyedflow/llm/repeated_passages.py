"""Remove long passages that occur more than once, found by recompression.

Recompression rewrites texts in rounds: runs of one symbol become a symbol, then
pairs of neighbours do, where a pair is formed if the left symbol's name marks it
as a left one and the right symbol's as a right one. Names are hashes of what
they stand for, so every task names alike without a shared dictionary. Whether a pair forms
depends on its surroundings only nearby; so equal passages end up with equal
symbols inside, whatever stands around them, and a symbol stands for several words.

1. Every text is parsed. Each final symbol keeps the interval of words that
   determined it. Symbols are compared across the corpus.
2. A window can only repeat if it contains the interval of a shared symbol, or of
   none at all. Only those windows are hashed and compared, with 96 bits.
3. Words covered by a repeated window are removed.

Comparing works on packed arrays dealt out by hash. What repeats within one
batch is settled there, so a passage that stands in every document reaches the
comparing task once per batch, not once per document. Equal texts count as one, and are
known to repeat as a whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.corpus import staged, utf8
from keyedflow.llm.word_hashes import mix, window_hashes, words

WINDOW = 35
ROUNDS = 7
BATCH_BYTES = 4 << 20
#: Text per comparing task; its share of the windows to compare fits in a Python worker.
TASK_BYTES = 48 << 20

_NOBODY = np.uint32(0xFFFFFFFF)
_PACKED = "slot long, hashes binary, checks binary, owners binary, places binary, keys binary"
_PLACES = "key binary, places binary"


def recompress(symbols: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Final symbols with the interval [low, high) of input positions that determines each.

    An interval may reach beyond the input; then the input alone does not settle the symbol.
    """
    n = len(symbols)
    start = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1])[:n])
    length = np.diff(np.append(start, n))
    run = length > 1
    # Where a run ends, and whether a symbol is a run at all, depends on both neighbours.
    low, high = start - 1, start + length + 1
    names = np.where(run, mix(symbols[start] + length.astype(np.uint64)), symbols[start])
    for i in range(rounds):
        left = (mix(names + np.uint64(i)) & np.uint64(1)).astype(bool)
        first = np.append(left[:-1] & ~left[1:], False)[: len(names)]
        second = np.append(False, first[:-1])[: len(names)]
        # A left symbol stays single because of what follows it, a right one because of what precedes.
        after, before = np.append(high[1:], n + WINDOW)[: len(names)], np.append(-WINDOW, low[:-1])[: len(names)]
        alone = ~first & ~second
        new_high = np.where(alone & left, np.maximum(high, after), high)
        new_low = np.where(alone & ~left, np.minimum(low, before), low)
        at = np.flatnonzero(first)
        names = names.copy()
        names[at] = mix(names[at] * np.uint64(0x9E3779B97F4A7C15) + names[at + 1])
        new_low[at], new_high[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        names, low, high = names[~second], new_low[~second], new_high[~second]
    return names, low, high


def _covering(low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` window starts: whether the window contains one of the intervals."""
    first, last = np.clip(high - WINDOW, 0, n), np.clip(low + 1, 0, n)
    some = last > first
    steps = np.bincount(first[some], minlength=n + 1) - np.bincount(last[some], minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def _batches(batches, size: int = BATCH_BYTES):
    """Rows regrouped so that a group's texts hold about ``size`` bytes, or are one long text."""
    for batch in batches:
        group = batch["text"].map(len).cumsum() // size
        yield from (rows for _, rows in batch.groupby(group))


def _planes(places: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all lowest bytes first: small numbers then compress to little."""
    return places.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(*planes: bytes) -> np.ndarray:
    """The numbers of one or more results of ``_planes``."""
    parts = [np.frombuffer(p, np.uint8).reshape(8, -1).T.tobytes() for p in planes]
    return np.frombuffer(b"".join(parts), "<i8")


def _pack(slots: int, keys: list[bytes], owner, place, hashes=None, checks=None):
    """Rows of packed entries, one per comparing task; without hashes they are settled already."""
    if hashes is None:
        slot = np.asarray(owner, np.int64) * 7919 % slots
        hashes = checks = np.empty(0, np.uint64)
    else:
        slot = (hashes % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    cuts = np.flatnonzero(np.diff(slot[order], prepend=-1))
    for part in np.split(order, cuts[1:]) if len(order) else []:
        names, own = np.unique(owner[part], return_inverse=True)
        nobody = len(names) and names[-1] == _NOBODY
        own = np.where(owner[part] == _NOBODY, _NOBODY, own).astype(np.uint32)
        held = b"".join(keys[i] for i in (names[:-1] if nobody else names))
        mine = part if len(hashes) else part[:0]
        yield (int(slot[part[0]]), hashes[mine].tobytes(), checks[mine].astype(np.uint32).tobytes(),
               own.tobytes(), _planes(place[part]), held)


def _entries(slots: int, keys: list[bytes], owner, place, hashes, checks):
    """Pack entries for comparison; those that repeat here are settled and sent on as one."""
    order = np.lexsort((checks, hashes))
    h, c = hashes[order], checks[order]
    first = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (c[1:] != c[:-1]))[: len(h)])
    count = np.empty(len(h), np.int64)
    count[order] = np.repeat(np.diff(np.append(first, len(h))), np.diff(np.append(first, len(h))))
    settled = np.flatnonzero(count > 1)
    yield from _pack(slots, keys, owner[settled], place[settled])
    # In the order of the texts, so that neighbours share an owner.
    sent = np.sort(order[first])
    owner = np.where(count[sent] > 1, _NOBODY, owner[sent])
    yield from _pack(slots, keys, owner, place[sent], hashes[sent], checks[sent])


def _repeating(entries: DataFrame, slots: int) -> DataFrame:
    """(key, places) of all entries whose hash occurs at least twice, and of the settled ones."""

    def compare(batches):
        rows = [row for batch in batches for row in batch.itertuples(index=False)]
        if not rows:
            return
        hashes = np.frombuffer(b"".join(r.hashes for r in rows), np.uint64)
        checks = np.frombuffer(b"".join(r.checks for r in rows), np.uint32)
        alone = [np.frombuffer(r.owners, np.uint32) == _NOBODY for r in rows if r.hashes]
        weight = 1 + np.concatenate(alone) if alone else np.empty(0, np.int64)
        order = np.lexsort((checks, hashes))
        h, c = hashes[order], checks[order]
        first = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (c[1:] != c[:-1]))[: len(h)])
        twice = np.zeros(len(h), bool)
        if len(h):
            total = np.add.reduceat(weight[order], first)
            twice[order] = np.repeat(total > 1, np.diff(np.append(first, len(h))))
        at, keys, places = 0, [], []
        for r in rows:
            owner, place = np.frombuffer(r.owners, np.uint32), _numbers(r.places)
            if r.hashes:
                hit = twice[at : at + len(owner)] & (owner != _NOBODY)
                at += len(owner)
                owner, place = owner[hit], place[hit]
            order = np.argsort(owner, kind="stable")
            owner, place = owner[order], place[order]
            cuts = np.append(np.flatnonzero(np.diff(owner.astype(np.int64), prepend=-1)), len(owner))
            for a, b in zip(cuts[:-1], cuts[1:]):
                keys.append(r.keys[16 * owner[a] : 16 * owner[a] + 16])
                places.append(_planes(place[a:b]))
            if len(keys) > 50_000:
                yield pd.DataFrame({"key": keys, "places": places})
                keys, places = [], []
        yield pd.DataFrame({"key": keys, "places": places})

    found = entries.repartition(slots, "slot").mapInPandas(compare, _PLACES)
    return found.groupBy("key").agg(F.collect_list("places").alias("places"))


def _shared_symbols(texts: DataFrame, slots: int) -> DataFrame:
    """Per text: the intervals that a window must contain to be worth comparing, as low * 64 + length."""

    def parse(batches):
        for rows in _batches(batches):
            keys, out = list(rows["key"]), []
            found = [words(t)[2] for t in rows["text"]]
            # One symbol between texts keeps windows apart.
            flat = np.concatenate([x for w in found for x in (w, np.zeros(1, np.uint64))])
            ends = np.cumsum([len(w) + 1 for w in found]) - 1
            names, low, high = recompress(flat)
            text = np.searchsorted(ends, low)
            inside = (low >= 0) & (high - low <= WINDOW) & (high <= ends[np.minimum(text, len(ends) - 1)])
            names, low, high, text = names[inside], low[inside], high[inside], text[inside]
            starts = np.append(0, ends[:-1] + 1)
            out.extend(_entries(slots, keys, text.astype(np.uint32), (low - starts[text]) * 64 + high - low, names, np.zeros(len(names), np.uint64)))
            bare = np.flatnonzero(~_covering(low, high, len(flat)))
            text = np.searchsorted(ends, bare)
            whole = bare + WINDOW <= ends[np.minimum(text, len(ends) - 1)]
            bare, text = bare[whole], text[whole]
            out.extend(_pack(slots, keys, text.astype(np.uint32), (bare - starts[text]) * 64 + WINDOW))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in _PACKED.split(", ")])

    return _repeating(texts.mapInPandas(parse, _PACKED), slots)


def _repeated_windows(texts: DataFrame, slots: int) -> DataFrame:
    """Per text (with the intervals in ``places``): the starts of its repeated windows."""

    def hash_windows(batches):
        for rows in _batches(batches):
            keys, parts = list(rows["key"]), []
            for i, (text, places) in enumerate(zip(rows["text"], rows["places"])):
                symbols = words(text)[2]
                interval = _numbers(*places)
                low = interval >> 6
                at = np.flatnonzero(_covering(low, low + (interval & 63), max(0, len(symbols) - WINDOW + 1)))
                if len(at):
                    check = window_hashes(symbols, WINDOW, 0xA0761D6478BD642F)[at] >> np.uint64(32)
                    parts.append((np.full(len(at), i, np.uint32), at, window_hashes(symbols, WINDOW)[at], check))
            if parts:
                out = list(_entries(slots, keys, *(np.concatenate(p) for p in zip(*parts))))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in _PACKED.split(", ")])

    return _repeating(texts.mapInPandas(hash_windows, _PACKED), slots)


def _remaining(text: bytes, places: list[bytes] | None) -> tuple[int, int, bytes]:
    """Number of words, number of removed words, and the other words joined by blanks."""
    found = text.split()
    if places is None or not len(places):
        return len(found), 0, b" ".join(found)
    starts = _numbers(*places)
    steps = np.bincount(starts, minlength=len(found) + 1) - np.bincount(starts + WINDOW, minlength=len(found) + 1)
    kept = np.flatnonzero(np.cumsum(steps)[: len(found)] == 0)
    return len(found), len(found) - len(kept), b" ".join([found[i] for i in kept])


def _text_key(text: str | Column) -> Column:
    return F.unhex(F.md5(utf8(text)))


def cleaned_texts(docs: DataFrame) -> DataFrame:
    """(key, n_words, n_removed, kept) for every distinct text that is not repeated as a whole.

    ``key`` is the MD5 of the text, ``kept`` the UTF-8 bytes of its remaining words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    one = Window.partitionBy("key").orderBy("key")
    # Joins drop null keys; doing so here makes all uses of the texts alike, so that they are shuffled once.
    texts = docs.select(_text_key("text").alias("key"), utf8("text").alias("text")).where("key is not null")
    texts = texts.withColumn("n", F.row_number().over(one)).where("n = 1").select("key", "text")
    candidates = texts.join(_shared_symbols(texts, slots), "key")
    repeated = _repeated_windows(candidates, slots)

    def clean(batches):
        for batch in batches:
            rows = [(k, *_remaining(t, p)) for k, t, p in zip(batch["key"], batch["text"], batch["places"])]
            yield pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept"])

    joined = texts.join(repeated, "key", "left").select("key", "text", "places")
    return joined.mapInPandas(clean, "key binary, n_words long, n_removed long, kept binary")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the remaining words.

    A word is removed if a window of 35 words that covers it also starts
    anywhere else in the input, in the same document included. One row per input
    row; null texts have no words; texts shorter than a window lose nothing.
    """
    cleaned = cleaned_texts(docs).select("key", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    cleaned = staged(cleaned, "cleaned-texts")
    rows = docs.select("doc_id", _text_key("text").alias("key"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"))
    gone = (F.col("copies") > 1) & (F.col("n_words") >= WINDOW)
    return rows.join(cleaned.join(copies, "key"), "key").select(
        "doc_id",
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(gone, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
    )
