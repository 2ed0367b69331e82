"""Collocations: short phrases whose words keep company, ranked per language.

Counting every phrase of a corpus would take a table almost as long as the corpus.
The search therefore goes by length. A phrase can only be frequent if the phrases it
consists of are, so a pass over the text looks at longer phrases only where both of
their parts may be frequent, and adds up eight-byte hashes. Sums over hashes are never
too low, which makes what is left a safe list of candidates.

One more pass counts the candidates. They are stored in double-array tries of bounded
size, each of which is broadcast in turn: numpy moves the states of all text positions
forward together, one word at a time, and counts the states reached. Spark adds up the
counts of all tasks.

Texts fall into pieces at punctuation and line ends, and pieces into words at blanks and
tabs; A to Z count as a to z. No phrase reaches over the end of a piece or a text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.bit_filter import LOG_BLOCK, BitFilter, gathered, log_size_for, packed_bits
from keyedflow.llm.corpus import staged, utf8
from keyedflow.llm.double_array import DoubleArray, build
from keyedflow.llm.word_hashes import mix, window_hashes, words

UNDETERMINED = "und"
#: Phrases in one trie; a trie of that many takes some 50 MB.
PHRASES_PER_TRIE = 500_000
#: Hash sums that a task holds before it passes them on.
HELD_SUMS = 1 << 21

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENDS = b".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans(_UPPER + _ENDS, _UPPER.lower() + b"\n" * len(_ENDS))


@cache
def _language_seed(language: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))


@dataclass
class Text:
    """The words of several texts in one language, one symbol per word, and the piece each is in."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    piece: np.ndarray

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each position on, and whether they lie in one piece."""
        if size == 1:
            return self.symbols, np.ones(len(self.symbols), bool)
        hashes = window_hashes(self.symbols, size)
        return hashes, self.piece[: len(hashes)] == self.piece[size - 1 :][: len(hashes)]

    def phrase(self, at: int, size: int) -> str:
        """The words from position ``at`` on, joined by single blanks."""
        found = (self.raw[self.starts[i] : self.ends[i]] for i in range(at, at + size))
        return b" ".join(found).decode("utf-8", "replace")


def read_words(texts: list[bytes], language: str) -> Text:
    """Cut UTF-8 texts of one language into words; words of other languages get other symbols."""
    raw = b"\n".join(texts).translate(_FOLD)
    starts, ends, hashes = words(raw)
    line_ends = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)
    return Text(raw, starts, ends, mix(hashes ^ _language_seed(language)), np.searchsorted(line_ends, starts))


def _by_language(batch: pd.DataFrame):
    """Each language of a batch with its words."""
    for language, texts in batch.groupby("lang")["text"]:
        yield language, read_words(texts.tolist(), language)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _summed(hashes):
    """Counts of equal hashes over many arrays, passed on whenever too many are held."""
    held, size = [], 0
    for part in hashes:
        held.append(np.unique(part, return_counts=True))
        size += len(held[-1][0])
        if size > HELD_SUMS:
            held = [_merged(held)]
            size = len(held[0][0])
            if size > HELD_SUMS // 2:
                yield held.pop()
                size = 0
    if held:
        yield _merged(held)


def _possible(docs: DataFrame, size: int, shorter, min_count: int) -> DataFrame:
    """Hashes (column ``phrase``) of the phrases of ``size`` words that may occur ``min_count`` times.

    ``shorter`` is the broadcast filter of possible phrases one word shorter, None for
    single words.
    """

    def hashes(batches):
        for batch in batches:
            for _, text in _by_language(batch):
                found, whole = text.phrases(size)
                if shorter is not None:
                    part = shorter.value.has(text.phrases(size - 1)[0])
                    whole = whole & part[: len(found)] & part[1:][: len(found)]
                yield found[whole]

    def sums(batches):
        for phrase, n in _summed(hashes(batches)):
            yield pd.DataFrame({"phrase": phrase.view(np.int64), "n": n})

    summed = docs.mapInPandas(sums, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    return staged(summed.where(F.col("n") >= min_count).select("phrase"), "possible-phrases")


def _filter(possible: DataFrame) -> BitFilter:
    """The filter of a table of hashes; tasks set its bits block by block."""
    log_size = log_size_for(possible.count(), room=32)

    def block_bits(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chosen = np.zeros(1 << LOG_BLOCK, bool)
        chosen[rows["slot"].to_numpy() & (len(chosen) - 1)] = True
        return pd.DataFrame({"block": [key[0]], "bits": [packed_bits(chosen)]})

    slots = possible.select(F.shiftrightunsigned("phrase", 64 - log_size).alias("slot"))
    blocks = slots.groupBy(F.shiftright("slot", LOG_BLOCK).alias("block"))
    return gathered(blocks.applyInPandas(block_bits, "block long, bits binary"), log_size)


def _candidates(docs: DataFrame, possible: list[DataFrame], filters: list) -> DataFrame:
    """The possible phrases as text: lang, phrase, size and the phrase's number ``no``."""

    def spelled(batches):
        seen = [np.empty(0, np.uint64) for _ in filters]
        for batch in batches:
            rows = []
            for language, text in _by_language(batch):
                for i, known in enumerate(filters):
                    found, whole = text.phrases(i + 1)
                    at = np.flatnonzero(whole & known.value.has(found))
                    new, first = np.unique(found[at], return_index=True)
                    fresh = ~np.isin(new, seen[i], assume_unique=True)
                    if len(seen[i]) < HELD_SUMS:
                        seen[i] = np.concatenate([seen[i], new[fresh]])
                    rows += [
                        (language, text.phrase(j, i + 1), i + 1, int(h))
                        for j, h in zip(at[first[fresh]].tolist(), new[fresh].view(np.int64))
                    ]
            yield pd.DataFrame(rows, columns=["lang", "phrase", "size", "hash"])

    found = docs.mapInPandas(spelled, "lang string, phrase string, size int, hash long").distinct()
    hashes = [t.select(F.lit(i + 1).alias("size"), F.col("phrase").alias("hash")) for i, t in enumerate(possible)]
    exact = found.join(reduce(DataFrame.unionByName, hashes), ["size", "hash"], "left_semi")
    return staged(exact.select("lang", "phrase", "size", F.monotonically_increasing_id().alias("no")), "candidates")


@dataclass
class PhraseTrie:
    """Phrases over an alphabet of words; phrase ``number[i]`` ends in ``state[i]`` of the trie."""

    alphabet: np.ndarray
    trie: DoubleArray
    state: np.ndarray
    number: np.ndarray

    def count(self, texts: list[Text], longest: int) -> np.ndarray:
        """How often the texts reach each state."""
        symbols = np.concatenate([t.symbols for t in texts])
        code = np.minimum(np.searchsorted(self.alphabet, symbols), len(self.alphabet) - 1)
        code[self.alphabet[code] != symbols] = -1
        last = np.concatenate([np.diff(t.piece, append=-1) != 0 for t in texts])
        at, state, reached = np.arange(len(code)), np.zeros(len(code), np.int64), []
        for _ in range(longest):
            at, state = at[code[at] >= 0], state[code[at] >= 0]
            state = self.trie.step_word(state, code[at])
            at, state = at[state > 0], state[state > 0]
            reached.append(state)
            at, state = at[~last[at]] + 1, state[~last[at]]
        return np.bincount(np.concatenate(reached), minlength=len(self.trie.base))


def phrase_trie(phrases: pd.DataFrame) -> PhraseTrie:
    """Build the trie of the rows lang, phrase (words joined by blanks), size and no."""
    spelled = np.zeros((len(phrases), phrases["size"].max()), np.uint64)
    rows = np.arange(len(phrases))
    for language in phrases["lang"].unique():
        own = rows[phrases["lang"] == language]
        text = read_words([p.encode() for p in phrases["phrase"].iloc[own]], language)
        line = text.piece
        column = np.arange(len(line)) - np.searchsorted(line, line)
        spelled[own[line], column] = text.symbols
    used = np.arange(spelled.shape[1]) < phrases["size"].to_numpy()[:, None]
    alphabet = np.unique(spelled[used])
    trie, states = build(np.where(used, np.searchsorted(alphabet, spelled), -1), len(alphabet))
    return PhraseTrie(alphabet, trie, states, phrases["no"].to_numpy())


def _built(phrases: DataFrame) -> PhraseTrie | None:
    """The trie of ``phrases``, which share one value of ``trie``, built by a task; None for none."""

    def arrays(rows: pd.DataFrame) -> pd.DataFrame:
        made = phrase_trie(rows)
        parts = (made.alphabet, made.trie.base, made.trie.check, made.state, made.number)
        return pd.DataFrame([(made.trie.radix, *(part.tobytes() for part in parts))])

    schema = "radix int, alphabet binary, base binary, check binary, state binary, number binary"
    row = phrases.groupBy("trie").applyInPandas(arrays, schema).first()
    if row is None:
        return None
    trie = DoubleArray(np.frombuffer(row["base"], np.int32), np.frombuffer(row["check"], np.int32), row["radix"])
    ends = np.frombuffer(row["state"], np.int64), np.frombuffer(row["number"], np.int64)
    return PhraseTrie(np.frombuffer(row["alphabet"], np.uint64), trie, *ends)


def _counted(docs: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """Occurrences ``a`` of every candidate, by its number; one pass over the text per trie."""
    tries = max(1, -(-candidates.count() // PHRASES_PER_TRIE))
    dealt = candidates.withColumn("trie", F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)))
    counts = []
    for i in range(tries):
        shared = docs.sparkSession.sparkContext.broadcast(_built(dealt.where(F.col("trie") == i)))

        def count(batches, shared=shared):
            known = shared.value
            if known is not None:
                total = np.zeros(len(known.trie.base), np.int64)
                for batch in batches:
                    texts = [text for _, text in _by_language(batch)]
                    if texts:
                        total += known.count(texts, longest)
                hits = total[known.state]
                yield pd.DataFrame({"no": known.number[hits > 0], "n": hits[hits > 0]})

        summed = docs.mapInPandas(count, "no long, n long").groupBy("no").agg(F.sum("n").alias("a"))
        counts.append(staged(summed, "trie-counts"))
        # Written counts need their trie no more, so only one is held at a time.
        shared.destroy()
    return reduce(DataFrame.unionByName, counts)


def _word_totals(docs: DataFrame) -> DataFrame:
    """Number of words per language."""

    def count(batches):
        for batch in batches:
            rows = [(language, len(text.symbols)) for language, text in _by_language(batch)]
            yield pd.DataFrame(rows, columns=["lang", "n"])

    return docs.mapInPandas(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _words_of(phrase: str, first: Column | int, last: Column | int) -> Column:
    """Words ``first`` to ``last`` (from 1) of the array column ``phrase``, joined."""
    first, last = (F.lit(x) if isinstance(x, int) else x for x in (first, last))
    return F.array_join(F.slice(phrase, first, last - first + 1), " ")


def phrase_counts(docs: DataFrame, min_count: int = 30, longest: int = 4) -> DataFrame:
    """Every phrase of 1 to ``longest`` words with at least ``min_count`` occurrences.

    Takes ``text`` and ``lang``; returns lang, phrase, size and a, its occurrences within
    pieces, overlapping ones included. Null texts are empty and a null language is ``und``;
    repeated rows count each time; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), utf8("text").alias("text"))
    possible, filters = [], []
    for size in range(1, longest + 1):
        possible.append(_possible(docs, size, filters[-1] if filters else None, min_count))
        filters.append(docs.sparkSession.sparkContext.broadcast(_filter(possible[-1])))
    candidates = _candidates(docs, possible, filters)
    counted = candidates.join(_counted(docs, candidates, longest), "no").where(F.col("a") >= min_count)
    return staged(counted.select("lang", "phrase", "size", "a"), "phrase-counts")


def collocations(
    docs: DataFrame, min_count: int = 30, longest: int = 4, per_language: int = 2000, contained_percent: int = 80
) -> DataFrame:
    """The ``per_language`` best collocations of each language.

    A phrase of 2 to ``longest`` words with ``a`` occurrences, cut into a first part with
    ``l`` and a rest with ``r`` occurrences, scores 2,000,000 a / (l + r), rounded down; its
    weakest cut counts, the earliest among equals. A phrase inside a longer one that occurs
    at least ``contained_percent`` percent as often is left out. Ranks go by score, then
    occurrences, then the phrase's bytes, so ties have one order. ``n`` is the number of
    words in the language. Odd input is treated as in :func:`phrase_counts`.
    """
    counts = phrase_counts(docs, min_count, longest)
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n_part"))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("part", _words_of("words", 1, F.col("cut")))
    cuts = cuts.withColumn("rest", _words_of("words", F.col("cut") + 1, F.col("size")))
    cuts = cuts.join(parts.withColumnRenamed("n_part", "l"), ["lang", "part"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("rest"), F.col("n_part").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"), F.first("a").alias("a")
    )

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
        "i -> array_join(slice(words, i, k), ' '))))"
    )
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    mostly_inside = F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {int(contained_percent)}")
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(mostly_inside, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    totals = _word_totals(docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), utf8("text").alias("text")))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
