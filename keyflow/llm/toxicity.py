"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its hashed character n-grams. Each n-gram is scaled by
its naive Bayes log-count ratio between toxic and clean training texts, and a
logistic regression over the scaled features gives the score. The ratios do
most of the work for rare insults, the regression weighs the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import held_out, read_table
from keyflow.llm.training import middles, pick_by_label

SIZES = (4, 6)  # characters of an n-gram
FEATURES = 1 << 20
SMOOTHING = 1.0

# Training sample per class and characters of each text, at most.
SAMPLE_TEXTS = 5000
SAMPLE_CHARS = 4000
EPOCHS = 8
RATE = 0.06
DECAY = 1e-4

THRESHOLD = 0.3
# Characters hashed at a time.
SLICE = 1 << 20


class ToxicityModel(NamedTuple):
    """Weight of each feature (its ratio times its regression weight) and the offset."""

    weights: np.ndarray
    offset: float


def _hashes(text: str) -> np.ndarray:
    """Feature of every n-gram of the lower-cased text, repeats included; the ends count as spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    found = []
    for size in SIZES:
        n = len(codes) - size + 1
        if n > 0:
            h = np.full(n, size, dtype=np.uint32)
            for k in range(size):
                h = (h ^ codes[k : k + n]) * np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            found.append(h % np.uint32(FEATURES))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def features_of(text: str, seen: np.ndarray) -> np.ndarray:
    """The distinct features of `text`. `seen` is a false array of size FEATURES, returned as it came."""
    distinct = []
    for at in range(0, len(text) + 1, SLICE):
        h = _hashes(text[at : at + SLICE + max(SIZES) - 1])
        h = h[~seen[h]]
        h = np.unique(h)
        seen[h] = True
        distinct.append(h)
    h = np.concatenate(distinct)
    seen[h] = False
    return h


def train_model(texts: list[str], toxic: list[int], seed: int = 0) -> ToxicityModel:
    """Fit the classifier, both classes counting equally however many texts they have.

    Without toxic texts every score is near 0, without clean ones near 1.
    """
    seen = np.zeros(FEATURES, dtype=bool)
    sets = [features_of(t, seen) for t in texts]
    y = np.array(toxic, dtype=bool)
    if not y.any() or y.all():
        return ToxicityModel(np.zeros(FEATURES, np.float32), 30.0 if y.any() else -30.0)
    counts = [np.full(FEATURES, SMOOTHING), np.full(FEATURES, SMOOTHING)]
    for s, label in zip(sets, y):
        counts[int(label)][s] += 1
    ratio = np.log(counts[1] / (y.sum() + 2 * SMOOTHING)) - np.log(counts[0] / ((~y).sum() + 2 * SMOOTHING))
    rng = np.random.default_rng(seed)
    weights, offset = np.zeros(FEATURES), 0.0
    balance = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for epoch in range(EPOCHS):
        rate = RATE / (1 + epoch)
        for i in rng.permutation(len(sets)):
            s = sets[i]
            r = ratio[s] / np.sqrt(len(s) + 1)
            p = 1 / (1 + np.exp(-np.clip(weights[s] @ r + offset, -30, 30)))
            error = balance[i] * (y[i] - p)
            weights[s] += rate * len(s) ** 0.5 * error * r - DECAY * rate * weights[s]
            offset += rate * error
    return ToxicityModel((weights * ratio).astype(np.float32), float(offset))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score of the whole `text` from 0 to 1, higher when toxic is likelier; a null text scores as an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, offset = shared.value
        seen = np.zeros(FEATURES, dtype=bool)
        sums = [(weights[s].sum() / np.sqrt(len(s) + 1), offset) for s in (features_of(t or "", seen) for t in texts)]
        return pd.Series([1 / (1 + np.exp(-np.clip(a + b, -30.0, 30.0))) for a, b in sums], dtype=float)

    return score(text)


def learned_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted to a bounded sample of the labelled documents outside the held-out fold.

    The sample is drawn from the labels, so only its ids, about SAMPLE_TEXTS
    for either class, meet the texts.
    """
    marked = labels.select("doc_id", "toxic").where(~held_out("doc_id"))
    picked = pick_by_label(marked, "toxic", SAMPLE_TEXTS)
    sample = middles(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "toxic", SAMPLE_CHARS)
    return train_model(list(sample["text"]), list(sample["label"]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it passes the threshold."""
    docs = read_table(spark, tables_dir, "documents")
    model = learned_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select(F.col("doc_id").cast("long"), held_out("doc_id").alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
