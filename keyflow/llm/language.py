"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes;
each filter's largest response in a window feeds a softmax over languages. A
text's prediction averages over all its windows. Training and use are numpy:
on one-hot bytes a convolution is a sum of table rows, one per byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import held_out, read_table
from keyflow.llm.training import sample_by_label

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
UNKNOWN = "und"

# Training sample per language and characters of each text, at most.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 1000
EPOCHS = 6
# Windows handled at a time.
BATCH = 256


class ByteNetwork(NamedTuple):
    """Filter tables by width, of shape (width, 256, FILTERS), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def windows_of(text: str) -> np.ndarray:
    """All bytes of the lower-cased text in rows of WINDOW bytes; the last row is filled up with spaces."""
    data = text.lower().encode("utf-8", "replace")
    data += b" " * (-len(data) % WINDOW)
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(texts: list[str], labels: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled texts by mini-batch gradient descent (Adam)."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = [windows_of(t) for t in texts]
    x = np.concatenate([np.zeros((0, WINDOW), np.uint8), *rows])
    y = np.repeat([languages.index(v) for v in labels], [len(r) for r in rows]).astype(int)
    n_features = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [np.zeros(n_features, np.float32), rng.normal(0, 0.1, (n_features, len(languages))).astype(np.float32)]
    params.append(np.zeros(len(languages), np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            xb, yb = x[order[at : at + 64]], y[order[at : at + 64]]
            filters, (bias, weights, offset) = params[: len(WIDTHS)], params[len(WIDTHS) :]
            tops, places = [], []
            for table in filters:
                w = len(table)
                response = sum(table[k][xb[:, k : WINDOW - w + 1 + k]] for k in range(w))
                places.append(response.argmax(axis=1))
                tops.append(response.max(axis=1))
            z = np.concatenate(tops, axis=1) + bias
            hidden = np.maximum(z, 0)
            error = _softmax(hidden @ weights + offset)
            error[np.arange(len(yb)), yb] -= 1
            error /= len(yb)
            back = (error @ weights.T) * (z > 0)
            grads = []
            for k, (table, place) in enumerate(zip(filters, places)):
                grad = np.zeros_like(table)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(grad[j], (np.take_along_axis(xb, place + j, axis=1), np.arange(FILTERS)), part)
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, params[: len(WIDTHS)], *params[len(WIDTHS) :])


def _pair_tables(network: ByteNetwork) -> list[list[np.ndarray]]:
    """The filter tables with neighbouring bytes joined: a row for each pair of bytes."""
    tables = []
    for t in network.filters:
        pairs = [(t[k][:, None, :] + t[k + 1][None, :, :]).reshape(-1, FILTERS) for k in range(0, len(t) - 1, 2)]
        tables.append(pairs + [t[-1]] * (len(t) % 2))
    return tables


def window_probabilities(network: ByteNetwork, tables: list[list[np.ndarray]], windows: np.ndarray) -> np.ndarray:
    """Probability of each language, per window."""
    found = [np.zeros((0, len(network.languages)), np.float32)]
    for at in range(0, len(windows), BATCH):
        x = windows[at : at + BATCH].astype(np.int32)
        pairs = (x[:, :-1] << 8) + x[:, 1:]
        tops = []
        for width, parts in zip(WIDTHS, tables):
            n = WINDOW - width + 1
            response = parts[0][pairs[:, :n]]
            for k, table in enumerate(parts[1:], 1):
                response += table[(pairs if len(table) > 256 else x)[:, 2 * k : 2 * k + n]]
            tops.append(response.max(axis=1))
        hidden = np.maximum(np.concatenate(tops, axis=1) + network.bias, 0)
        found.append(_softmax(hidden @ network.weights + network.offset))
    return np.concatenate(found)


def predicted_language(text: Column | str, network: ByteNetwork) -> Column:
    """The language of `text` and its probability, as struct<lang_pred, score>.

    The whole text counts, each window by its length. A null text or one
    without letters is `und` with score 0, as is every text if no labelled
    text was there to learn from.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tables = _pair_tables(network)
        names, scores = [], []
        for text in texts:
            if not network.languages or text is None or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            windows = windows_of(text)
            weight = np.ones(len(windows))
            weight[-1] = max(1, np.count_nonzero(windows[-1] != 32)) / WINDOW
            p = np.average(window_probabilities(network, tables, windows), axis=0, weights=weight)
            names.append(network.languages[int(p.argmax())])
            scores.append(float(min(1.0, p.max())))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict.asNondeterministic()(text)  # so that Spark doesn't run it again for a filter


def learned_network(docs: DataFrame) -> ByteNetwork:
    """A network fitted to a bounded sample of `docs` (doc_id, text, lang) outside the held-out fold."""
    sample = sample_by_label(docs.where(~held_out("doc_id")), "lang", SAMPLE_TEXTS, SAMPLE_CHARS)
    return train_network(list(sample["text"]), list(sample["label"]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = predicted_language("text", learned_network(docs))
    return docs.select(F.col("doc_id").cast("long"), held_out("doc_id").alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
