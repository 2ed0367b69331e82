"""Language identification with Kneser-Ney character models.

Each language gets an interpolated Kneser-Ney model over sequences of four
letters. The models of all languages share one sorted array of sequences per
order, with a column of log-probabilities per language, so one binary search
per letter scores all languages at once; a sequence that no language has seen
backs off to the next shorter one. The language with the lowest cross-entropy
per letter wins. Texts that fit even their best language far worse than held-back
training texts fit theirs are marked as rejected.

Letters are lower-cased and every run of other characters becomes one blank.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.corpus import free_name

ORDER = 4
BLANK = 32
CHUNK_CHARS = 1 << 18
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter folded to 16 bits, or a blank."""
    table = np.full(0x110000, BLANK, np.uint64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = ord(c.lower()[0])
            table[i] = (low ^ (low >> 16)) & 0xFFFF
    return table


def letter_codes(text: str) -> np.ndarray:
    """The letters of ``text`` with single blanks between, before and after words."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([np.uint64(BLANK)], _letters()[points], [np.uint64(BLANK)]))
    return codes[np.append(True, (codes[1:] != BLANK) | (codes[:-1] != BLANK))]


def sequences(codes: np.ndarray) -> np.ndarray:
    """Every run of ``ORDER`` letters packed into one 64-bit number, first letter highest."""
    n = len(codes) - ORDER + 1
    if n <= 0:
        codes = np.append(codes, np.full(1 - n, BLANK, np.uint64))
        n = 1
    out = np.zeros(n, np.uint64)
    for i in range(ORDER):
        out = (out << np.uint64(16)) | codes[i : i + n]
    return out


def _last(grams: np.ndarray, k: int) -> np.ndarray:
    """The last ``k`` letters of packed sequences."""
    return grams & np.uint64((1 << 16 * k) - 1)


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted key in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """Sequences of one length, sorted, with a log-probability per language, and their contexts."""

    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


@dataclass
class LanguageModel:
    """The models of all languages; ``limits`` are cross-entropy mean and spread for rejection."""

    languages: list[str]
    levels: list[Level]
    floor: float
    limits: np.ndarray

    def log_probabilities(self, grams: np.ndarray, k: int = ORDER) -> np.ndarray:
        """Log-probability of each sequence's last letter after the others, per language."""
        if k == 0:
            return np.full((len(grams), len(self.languages)), self.floor, np.float32)
        level = self.levels[k - 1]
        at, there = _place(level.keys, grams)
        out = level.log_p[at]
        if not there.all():
            missing = np.flatnonzero(~there)
            rest = self.log_probabilities(_last(grams[missing], k - 1), k - 1)
            context, known = _place(level.contexts, grams[missing] >> np.uint64(16))
            out[missing] = rest + np.where(known[:, None], level.log_backoff[context], 0)
        return out

    def cross_entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per letter under each language over the whole text, and the number of letters."""
        total, n, letters = np.zeros(len(self.languages)), 0, 0
        for at in range(0, len(text), CHUNK_CHARS):
            codes = letter_codes(text[at : at + CHUNK_CHARS])
            if count := int((codes != BLANK).sum()):
                grams = sequences(codes)
                total += self.log_probabilities(grams).sum(0, dtype=np.float64)
                n += len(grams)
                letters += count
        return (-total / max(n, 1)), letters


def _level(grams: list[np.ndarray], counts: list[np.ndarray], k: int, shorter: LanguageModel) -> Level:
    """The Kneser-Ney level of length ``k`` from each language's (continuation) counts."""
    keys = np.unique(np.concatenate(grams))
    contexts = np.unique(keys >> np.uint64(16))
    group = np.searchsorted(contexts, keys >> np.uint64(16))
    lower = np.exp(shorter.log_probabilities(_last(keys, k - 1), k - 1).astype(np.float64))
    log_p = np.empty((len(keys), len(grams)), np.float32)
    log_backoff = np.zeros((len(contexts), len(grams)), np.float32)
    for i, (own, count) in enumerate(zip(grams, counts)):
        c = np.zeros(len(keys))
        c[np.searchsorted(keys, own)] = count
        once, twice = (count == 1).sum(), (count == 2).sum()
        discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
        total = np.bincount(group, c, len(contexts))
        kinds = np.bincount(group, c > 0, len(contexts))
        # A context that the language has never seen hands everything to the shorter one.
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        seen = np.maximum(c - discount, 0) / np.maximum(total, 1)[group]
        log_p[:, i] = np.log(seen + backoff[group] * lower[:, i])
        log_backoff[:, i] = np.log(backoff)
    return Level(keys, log_p, contexts, log_backoff)


def fit_kneser_ney(counted: pd.DataFrame) -> LanguageModel:
    """Fit from the columns lang, gram (packed, signed 64-bit) and n, one row per language and gram."""
    languages = sorted(counted["lang"].unique())
    grams, counts = [], []
    for language in languages:
        own = counted[counted["lang"] == language]
        keys = own["gram"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        grams.append(keys[order])
        counts.append(own["n"].to_numpy(np.float64)[order])
    per_order = [(grams, counts)]
    for k in range(ORDER - 1, 0, -1):
        # How many different letters come before a shorter sequence.
        pairs = [np.unique(_last(g, k), return_counts=True) for g in per_order[0][0]]
        per_order.insert(0, ([p[0] for p in pairs], [p[1].astype(float) for p in pairs]))
    letters = max(2, len(np.unique(np.concatenate(per_order[0][0]))))
    model = LanguageModel(languages, [], -np.log(letters), np.zeros((len(languages), 2)))
    for k, (g, c) in enumerate(per_order, 1):
        model.levels.append(_level(g, c, k, model))
    return model


def train(
    docs: DataFrame,
    docs_per_language: int = 1500,
    sequences_per_language: int = 150_000,
    calibration_share: float = 0.2,
    max_languages: int = 200,
) -> LanguageModel | None:
    """Fit the models on labelled rows (columns ``text`` and ``lang``); None without any.

    The model is fitted on a bounded sample: about ``docs_per_language`` whole
    documents of each language, chosen by a hash of their text, and the
    ``sequences_per_language`` most frequent letter sequences of each, for at
    most ``max_languages`` languages, the most frequent labels. That bounds what reaches Spark's driver and what is broadcast, whatever the corpus size. A
    share of the sample is kept out of the counts and sets the rejection limits.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for row in sizes for x in (row["lang"], docs_per_language / row["count"])))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < F.try_element_at(share, F.col("lang")))
    held = F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(1000)) < int(1000 * calibration_share)
    sample = sample.select("text", "lang", held.alias("held"))

    def count_sequences(batches):
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for i in range(0, len(texts), 100):
                    found = [sequences(letter_codes(t)) for t in texts.iloc[i : i + 100]]
                    gram, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": gram.view(np.int64), "n": n})

    counted = (
        sample.where(~F.col("held")).select("lang", "text")
        .mapInPandas(count_sequences, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    most = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    counted = counted.withColumn("rank", most).where(F.col("rank") <= sequences_per_language)
    rows = counted.select("lang", "gram", "n").toPandas()
    if rows.empty:
        return None
    model = fit_kneser_ney(rows)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def own_entropy(batches):
        for batch in batches:
            out = []
            for language, text in zip(batch["lang"], batch["text"]):
                if language in shared.value.languages:
                    entropy, letters = shared.value.cross_entropy(text)
                    if letters >= 50:
                        out.append((language, float(entropy[shared.value.languages.index(language)])))
            yield pd.DataFrame(out, columns=["lang", "entropy"])

    fits = (
        sample.where("held").select("lang", "text").mapInPandas(own_entropy, "lang string, entropy double")
        .groupBy("lang").agg(F.mean("entropy").alias("mean"), F.stddev_pop("entropy").alias("spread"))
        .collect()
    )
    # Without calibration texts a language rejects nothing that beats a uniform guess.
    model.limits[:] = (-model.floor, 0.0)
    for row in fits:
        model.limits[model.languages.index(row["lang"])] = (row["mean"], row["spread"])
    return model


def identify(docs: DataFrame, model: LanguageModel | None, text: str | Column = "text", out: str = "language") -> DataFrame:
    """Add a struct column ``out``: lang_pred, score, rejected.

    ``score`` is the posterior of the best language with equal priors, at one
    letter in ten counted as independent evidence (at most 50). A null text, one
    without letters or an untrained model gives ``und``, score 0 and no
    rejection by fit: nothing was measured. ``rejected`` is true for those texts
    and for texts whose cross-entropy exceeds their language's calibration mean
    by eight spreads plus an allowance that shrinks with length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for value in texts:
            entropy, letters = known.cross_entropy(value) if known and value else (None, 0)
            if not letters:
                rows.append((UNDETERMINED, 0.0, True))
                continue
            best = int(np.argmin(entropy))
            weight = min(50.0, max(1.0, letters / 10))
            score = 1 / np.exp((entropy[best] - entropy) * weight).sum()
            mean, spread = known.limits[best]
            limit = mean + 8 * max(spread, 0.02) + 6 / np.sqrt(letters)
            rows.append((known.languages[best], float(score), bool(entropy[best] > limit)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return docs.withColumn(out, predict(text))


def is_held_out() -> Column:
    """True for the fifth of the documents that no model may learn from, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and predict every document's language.

    One row per input row. Rows without a doc_id are predicted, but never learned from.
    """
    model = train(docs.where(F.col("doc_id").isNotNull() & ~is_held_out()))
    rows = identify(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", is_held_out().alias("held_out"), "language.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that fit none of the languages labelled in them.

    Without any label nothing can be judged, and all documents stay.
    """
    model = train(docs)
    if model is None:
        return docs
    guess = free_name(docs, "guess")
    return identify(docs, model, out=guess).where(~F.col(f"{guess}.rejected")).select(*docs.columns)
