"""Find benchmark questions in documents, also when their names and numbers were changed.

Texts are reduced to templates: words lose punctuation and case, while numbers,
capitalised names and units after numbers become typed placeholders. Windows of
consecutive words are hash-joined between benchmark and documents, once as
templates and once as plain words, so that a copy in any letter case, or one made
of names and numbers, is found too. An item of fewer than eight words is one window.

Every document and item that share a window are then compared word by word at
the offset where they do. A re-parameterised copy replaces each number or name by the
same other one throughout, so the slot values must map one to one. Where they do not,
the values that break the rule count as altered words, and the longest stretch without
one is the overlap. Overlaps shorter than ``min_words``, or than the item if that is
shorter, are chance and are left out.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.corpus import staged, utf8
from keyedflow.llm.word_hashes import is_space, window_hashes, words

WINDOW = 8
MIN_WORDS = 13
#: Words that a document must share with an item to be removed for it, however short the item.
LEAST_WORDS = 4
#: Words of a window that must be told, not placeholders; all of them in a shorter window.
TOLD = WINDOW // 2
#: Benchmark windows that fit a filter sent to every task; a larger benchmark is joined without it.
MAX_FILTER_WINDOWS = 8_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters second seconds minute minutes hour hours day days week weeks month months year "
    "years dollar dollars euro euros cent cents percent"
)

_PUNCTUATION = string.punctuation.encode()
_NUMBER, _NAME, _UNIT = (np.uint64(i) for i in (1, 2, 3))
_SEEDS = "text binary, size int, windows array<long>, places array<int>"
_MARKS = np.uint64((1 << 22) - 1)


def _folded(text: bytes) -> bytes:
    """``text`` without differences of letter case, in any script."""
    if text.isascii():
        return text.lower()
    return text.decode("utf-8", "surrogateescape").upper().casefold().encode("utf-8", "surrogateescape")


def template(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Template symbol and plain hash of each word; symbols below 4 are placeholders."""
    clean = text.translate(None, _PUNCTUATION)
    symbols = words(_folded(clean))[2]
    if not len(symbols):
        return symbols, symbols
    raw = np.frombuffer(clean, np.uint8)
    edges = np.flatnonzero(np.diff(is_space(raw), prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    digits = np.append(0, np.cumsum((raw >= 48) & (raw <= 57)))
    number = digits[ends] > digits[starts]
    second = raw[np.minimum(starts + 1, len(raw) - 1)]
    name = (raw[starts] >= 65) & (raw[starts] <= 90) & ~((second >= 65) & (second <= 90)) & ~number
    unit = np.isin(symbols, words(UNITS.encode())[2]) & np.append(False, number[:-1])
    out = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], symbols)
    return out, symbols


def _seeds(text: bytes, sizes: list[int] | None, find) -> tuple[int, np.ndarray, np.ndarray]:
    """Window size, hashes and positions of the template and plain windows that ``find`` selects.

    Without ``sizes`` the text is an item, with windows of its own length if that is below ``WINDOW``.
    """
    symbols, plain = template(text)
    own = min(WINDOW, len(symbols))
    slots = np.append(0, np.cumsum(symbols < 4))
    hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for size in sizes or [own]:
        if not 0 < size <= len(symbols):
            continue
        filled = slots[size:] - slots[:-size]
        # Without placeholders both windows are the same.
        for values, used in ((symbols, (filled == 0) | (size - filled >= TOLD)), (plain, filled > 0)):
            found = window_hashes(values, size)
            at = find(found)
            at = at[used[at]]
            hashes.append(found[at])
            places.append(at)
    return own, np.concatenate(hashes), np.concatenate(places)


def _finder(wanted: np.ndarray | None):
    """A function that gives the positions of ``wanted`` (sorted) hashes, or all positions."""
    if wanted is None:
        return lambda hashes: np.arange(len(hashes))
    marks = np.zeros(int(_MARKS) + 1, bool)
    marks[wanted & _MARKS] = True

    def find(hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(marks[hashes & _MARKS])
        place = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
        return at[wanted[place] == hashes[at]]

    return find


def seeded_texts(texts: DataFrame, keys: list[str], sizes: list[int] | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """``keys`` and text of the rows that have windows, with these; ``row`` numbers the rows."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def seed(batches):
        find = _finder(shared.value)
        for batch in batches:
            found = [_seeds(text, sizes, find) for text in batch["text"]]
            kept = [i for i, (_, hashes, _) in enumerate(found) if len(hashes)]
            if not kept:
                continue
            out = batch.iloc[kept].reset_index(drop=True)
            out["size"] = [found[i][0] for i in kept]
            out["windows"] = [found[i][1].view(np.int64) for i in kept]
            out["places"] = [found[i][2].astype(np.int32) for i in kept]
            yield out

    kinds = dict(texts.dtypes)
    schema = ", ".join(f"{k} {kinds[k]}" for k in keys)
    seeds = texts.select(*keys, utf8("text").alias("text")).mapInPandas(seed, f"{schema}, {_SEEDS}")
    return staged(seeds.withColumn("row", F.monotonically_increasing_id()), "seeded-texts")


def _covered(alike: np.ndarray, same: np.ndarray, size: int) -> np.ndarray:
    """Words inside windows that are alike throughout and have enough words in common."""
    like, equal = (np.append(0, np.cumsum(x)) for x in (alike, same & alike))
    whole = (like[size:] - like[:-size] == size) & (equal[size:] - equal[:-size] >= min(TOLD, size))
    return np.convolve(whole, np.ones(size, int)) > 0


def _altered(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Slots whose value is not the one that mostly, or in doubt unchanged, stands for the old one."""
    counts = Counter(zip(old.tolist(), new.tolist()))
    weight = {pair: 2 * n + (pair[0] == pair[1]) for pair, n in counts.items()}
    by_old, by_new = defaultdict(list), defaultdict(list)
    for (a, b), w in weight.items():
        by_old[a].append(w)
        by_new[b].append(w)
    first = lambda weights, w: max(weights) == w and weights.count(w) == 1
    kept = {p for p, w in weight.items() if first(by_old[p[0]], w) and first(by_new[p[1]], w)}
    return np.array([pair not in kept for pair in zip(old.tolist(), new.tolist())], bool)


def overlap(doc: tuple[np.ndarray, np.ndarray], item: tuple[np.ndarray, np.ndarray], offset: int) -> tuple[int, bool]:
    """Number of the item's words found in the document at ``offset``, and whether all are unchanged.

    Both texts are given as their ``template``.
    """
    n = len(item[0])
    low, high, size = max(0, -offset), min(n, len(doc[0]) - offset), min(WINDOW, n)
    if high - low < size:
        return 0, False
    (kinds, new), (slots, old) = ([x[low + by : high + by] for x in text] for text, by in ((doc, offset), (item, 0)))
    same, slot = new == old, slots < 4
    alike = same | (slot & (kinds == slots))
    covered = _covered(alike, same, size)
    if not covered.any():
        return 0, False
    # In a copy of the whole item, stretches of mere placeholders count too.
    for part in [alike, covered] if high - low == n and alike.all() else [covered]:
        if not _altered(old[part & slot], new[part & slot]).any():
            return int(part.sum()), bool(same[part].all())
    at = np.flatnonzero(covered & slot)
    alike[at[_altered(old[at], new[at])]] = False
    edges = np.flatnonzero(np.diff(_covered(alike, same, size) & alike, prepend=False, append=False))
    if not len(edges):
        return 0, False
    longest = np.argmax(edges[1::2] - edges[::2])
    start, end = edges[2 * longest], edges[2 * longest + 1]
    return int(end - start), bool(same[start:end].all())


def _compared(batches):
    for batch in batches:
        rows, items, last, doc = [], {}, None, None
        for text, item, offsets in zip(batch["text"], batch["item_text"], batch["offsets"]):
            if text != last:
                last, doc = text, template(text)
            if item not in items:
                items[item] = template(item)
            rows.append((*max(overlap(doc, items[item], int(offset)) for offset in offsets), len(items[item][0])))
        if rows:
            out = batch[["doc_id", "text_hash", "item_id"]].copy()
            out["n_words"], out["verbatim"], out["item_words"] = zip(*rows)
            yield out


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, text_hash, item_id, ``n_words`` (longest overlap), ``share``
    of the item it covers, and ``verbatim``, false where slot values differ.
    Null texts and texts without words match nothing. Letter case makes no difference.
    Repeated rows give one result; other columns are not read.
    """
    items = seeded_texts(benchmark.select("item_id", "text").distinct(), ["item_id"])
    windows = lambda seeds: seeds.select("row", F.explode(F.arrays_zip("windows", "places")).alias("s")).select(
        "row", F.col("s.windows").alias("window"), F.col("s.places").alias("at")
    )
    theirs = windows(items).withColumnsRenamed({"row": "item", "at": "item_at"})
    found = theirs.select("window").distinct().limit(MAX_FILTER_WINDOWS + 1).toPandas()["window"]
    if found.empty:
        wanted = np.zeros(1, np.uint64)
    else:
        wanted = None if len(found) > MAX_FILTER_WINDOWS else np.sort(found.to_numpy(np.int64).view(np.uint64))
    sizes = [row["size"] for row in items.select("size").distinct().collect()] or [WINDOW]
    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    seeded = seeded_texts(hashed, ["doc_id", "text_hash"], sizes, wanted)
    matches = windows(seeded).join(theirs, "window").groupBy("row", "item")
    matches = matches.agg(F.collect_set(F.col("at") - F.col("item_at")).alias("offsets"))
    texts = items.select(F.col("row").alias("item"), "item_id", F.col("text").alias("item_text"))
    pairs = matches.join(seeded.select("row", "doc_id", "text_hash", "text"), "row").join(texts, "item")
    kind = dict(benchmark.dtypes)["item_id"]
    compared = pairs.select("doc_id", "text_hash", "item_id", "text", "item_text", "offsets").mapInPandas(
        _compared, f"doc_id long, text_hash long, item_id {kind}, n_words long, verbatim boolean, item_words long"
    )
    enough = compared.where(F.col("n_words") >= F.least(F.lit(min_words), "item_words"))
    best = F.max(F.struct("n_words", "verbatim", (F.col("n_words") / F.col("item_words")).alias("share"))).alias("best")
    return enough.groupBy("doc_id", "text_hash", "item_id").agg(best).select(
        "doc_id", "text_hash", "item_id", "best.n_words", "best.share", "best.verbatim"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found.

    Overlaps of fewer than ``least_words`` words remove nothing: an item of one name or
    number also stands in documents that have nothing to do with it. Documents with a null
    text stay; of repeated rows, all stay or none does.
    """
    found = find_leaks(docs, benchmark).where(F.col("n_words") >= least_words)
    leaked = found.select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash"))
    same = docs["doc_id"].cast("long").eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(docs["text"]) == leaked["leaked_hash"])
    return docs.join(leaked.distinct(), same, "left_anti")
