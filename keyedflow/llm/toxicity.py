"""Toxicity: a linear classifier over character sequences, scaled by naive Bayes.

A text is described by which sequences of three to five letters it holds, so slurs are
found inside words, in any inflection. Each sequence counts as much as its naive Bayes
log-count ratio says: how much more often it occurs in toxic than in clean texts. A
logistic regression over the scaled features then learns which of them to trust.

Letters are lower-cased and every run of other characters becomes one blank.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.corpus import staged
from keyedflow.llm.language_models import BLANK, letter_codes
from keyedflow.llm.word_hashes import window_hashes

LENGTHS = (3, 4, 5)
CHUNK_CHARS = 1 << 18
#: A text of this score or more is predicted to be toxic.
THRESHOLD = 0.3
#: Texts whose sequences a task counts together.
TEXTS_AT_ONCE = 200


def letter_sequences(text: str | None):
    """Hashes of all letter sequences of ``text``, in arrays that may repeat them.

    Long texts are worked through in chunks that overlap, so none is missed or made up.
    """
    text = text or ""
    before = np.empty(0, np.uint64)
    for at in range(0, len(text), CHUNK_CHARS):
        codes = letter_codes(text[at : at + CHUNK_CHARS])
        if at and (text[at].isalpha() or before[-1:] == BLANK):
            codes = codes[1:]
        if at + CHUNK_CHARS < len(text) and text[at + CHUNK_CHARS - 1].isalpha():
            codes = codes[:-1]
        codes = np.concatenate((before, codes))
        yield np.concatenate([window_hashes(codes, k) for k in LENGTHS])
        before = codes[-max(LENGTHS) + 1 :]


@dataclass
class ToxicityModel:
    """Known sequences in a table by their leading bits, with what each adds to the log-odds."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def over(cls, sequences: np.ndarray, weights: np.ndarray, intercept: float) -> ToxicityModel:
        """A table four times the size of the features; of two in one place the first stays."""
        log_size = max(8, int(len(sequences) * 4).bit_length())
        keys, table = np.zeros(1 << log_size, np.uint64), np.zeros(1 << log_size)
        place = (sequences >> np.uint64(64 - log_size)).astype(np.int64)
        keys[place[::-1]], table[place[::-1]] = sequences[::-1], weights[::-1]
        return cls(keys, table, intercept)

    def features(self, text: str | None) -> np.ndarray:
        """Places of the known sequences that the text holds."""
        shift, found = np.uint64(65 - len(self.keys).bit_length()), [np.empty(0, np.uint64)]
        for hashes in letter_sequences(text):
            place = hashes >> shift
            found.append(np.unique(place[self.keys[place] == hashes]))
        return np.unique(np.concatenate(found)).astype(np.int64)

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        return float(1 / (1 + np.exp(-self.intercept - self.weights[self.features(text)].sum())))


def _document_counts(examples: DataFrame) -> DataFrame:
    """For every letter sequence, how many toxic and clean texts hold it."""

    def count(batches):
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                for at in range(0, len(texts), TEXTS_AT_ONCE):
                    own = [np.unique(np.concatenate([*letter_sequences(t)])) for t in texts.iloc[at : at + TEXTS_AT_ONCE] if t]
                    if own:
                        sequence, n = np.unique(np.concatenate(own), return_counts=True)
                        yield pd.DataFrame({"sequence": sequence.view(np.int64), "toxic": n * toxic, "clean": n * (1 - toxic)})

    counted = examples.mapInPandas(count, "sequence long, toxic long, clean long")
    return counted.groupBy("sequence").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train(examples: DataFrame, max_features: int = 3000, min_texts: int = 5, penalty: float = 0.001) -> ToxicityModel:
    """Fit the classifier on the columns ``text`` and ``toxic`` (0 or 1).

    Pass a bounded sample, as :func:`examples_of` draws it. The ``max_features`` sequences that tell the classes apart best, among those in at least
    ``min_texts`` texts, become features. Without examples of both classes nothing can be
    learned, and every text gets the share of toxic examples, 0 without any.
    """
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel.over(np.empty(0, np.uint64), np.empty(0), 40.0 if toxic else -40.0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    apart = F.pow(F.col("toxic") / toxic - F.col("clean") / clean, F.lit(2)) / (F.col("toxic") + F.col("clean"))
    counts = _document_counts(examples).where(F.col("toxic") + F.col("clean") >= min_texts)
    chosen = counts.select("sequence", ratio.alias("ratio"), apart.alias("apart"))
    chosen = chosen.orderBy(F.desc("apart"), "sequence").limit(max_features).toPandas()
    scaled = ToxicityModel.over(chosen["sequence"].to_numpy(np.int64).view(np.uint64), chosen["ratio"].to_numpy(), 0.0)
    shared = examples.sparkSession.sparkContext.broadcast(scaled)

    @F.udf(VectorUDT())
    def features(text):
        held = shared.value.features(text)
        return SparseVector(len(shared.value.keys), held, shared.value.weights[held])

    rows = staged(examples.select(F.col("toxic").cast("double").alias("label"), features("text").alias("features")), "features")
    # Scaling features to equal spread would undo the naive Bayes weights.
    fitted = LogisticRegression(regParam=penalty, standardization=False, maxIter=100).fit(rows)
    scaled.weights = scaled.weights * fitted.coefficients.toArray()
    scaled.intercept = fitted.intercept
    return scaled


def is_held_out() -> Column:
    """True for the quarter of the documents whose labels no model may see, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def examples_of(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """About ``max_examples`` labelled texts outside the held-out quarter, chosen by a hash of doc_id.

    The sample bounds the cost of training and the table of labels that is broadcast.
    Labels other than 0 and 1 are left out; equal labels of one document count once.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out()).select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    share = min(1.0, max_examples / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    return staged(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "examples")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels outside the held-out quarter and score every whole text.

    Returns doc_id, held_out, score and predicted, one row per input row. Null and empty
    texts get the score of a text without any known sequence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(examples_of(docs, labels)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    scored = docs.select("doc_id", is_held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
