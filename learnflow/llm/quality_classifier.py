"""Supervised text quality classifier on subword embeddings.

Every word owns a learned vector and so does every character n-gram; both are
hashed into one table. A word's vector is the mean over its entries, a
document's is the mean over its words, and a softmax layer turns it into label
probabilities. The table and the layer are trained with plain stochastic
gradient descent on a bounded sample of labelled documents.

The output layer is linear, so for scoring each table entry is folded into the
one number it adds to the log-odds. Scoring a document is then a mean of
numbers, looked up once per distinct word.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.llm.common import in_slices

BUCKETS = 1 << 18
GRAM_SIZES = (3, 4)
# A word equal to the one before it also counts as this symbol, whatever the word is.
REPEAT = "\x00repeat"
WORDS_KEPT = 400_000


def entries(word: str) -> list[int]:
    """Table entries of a word: the word itself and its character n-grams with edge marks."""
    edged = f"<{word}>".encode("utf-32-le")
    grams = [edged[i : i + 4 * n] for n in GRAM_SIZES for i in range(0, len(edged) - 4 * n + 1, 4)]
    return [zlib.crc32(x) % BUCKETS for x in (edged, *grams)]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of a text and their weights, which add up to 1 (none for an empty text)."""
    words = (text or "").split()
    words += [REPEAT] * sum(map(eq, words, words[1:]))
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    ids, weights = [], []
    for word, n in counts.items():
        own = entries(word)
        ids += own
        weights += [n / len(own) / len(words)] * len(own)
    unique, at = np.unique(np.array(ids, np.int32), return_inverse=True)
    return unique, np.bincount(at, weights, len(unique)).astype(np.float32)


@dataclass
class Model:
    """What each table entry adds to the log-odds of label 1, and the log-odds of an empty text."""

    odds: np.ndarray
    bias: float


class _WordOdds(dict):
    """Log-odds of words, computed at first sight; forgets all when it has grown large."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > WORDS_KEPT:
            self.clear()
        value = self[word] = float(self.odds[entries(word)].mean())
        return value


def train(
    samples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 4, rate: float = 2.0, seed: int = 7
) -> Model:
    """Fit the embedding table and the softmax layer by stochastic gradient descent.

    ``samples`` holds ``(entries, weights, label)``. Without samples every
    text gets even odds.
    """
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer = np.zeros((dim, 2), np.float32)
    bias = np.zeros(2, np.float32)
    step, steps = 0, epochs * len(samples)
    for _ in range(epochs):
        for k in rng.permutation(len(samples)):
            ids, weights, label = samples[k]
            now = rate * (1 - step / steps)
            step += 1
            vectors = table[ids]
            doc = weights @ vectors
            logits = doc @ layer + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            back = layer @ p
            layer -= now * np.outer(doc, p)
            bias -= 0.1 * now * p
            # Weights are small for long texts, so entries are stepped relative to the largest one.
            table[ids] = vectors - now * np.outer(weights / weights.max(initial=1e-9), back) * 0.1
    return Model((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_samples: int = 3000,
) -> Model:
    """Train on at most ``max_samples`` labelled documents, those with the smallest hashed ids.

    ``usable`` restricts the rows of ``labels`` to learn from. Labels other
    than 0 and 1 and documents without text are passed over.
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    rows = rows if usable is None else rows.where(usable)
    chosen = (
        rows.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_samples)
    )
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text is not null")
    sample = sample.join(F.broadcast(chosen), "_id").select("_id", "_text", "_label")

    def extract(batches):
        for batch in batches:
            found = [features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0].tobytes() for x in found], pa.binary()),
                 pa.array([x[1].tobytes() for x in found], pa.binary()), batch.column(2)],
                ["id", "entries", "weights", "label"],
            )

    schema = f"id {sample.schema[0].dataType.simpleString()}, entries binary, weights binary, label int"
    found = sample.mapInArrow(extract, schema).toArrow().sort_by([("id", "ascending"), ("entries", "ascending")])
    return train([
        (np.frombuffer(e, np.int32), np.frombuffer(w, np.float32), y)
        for e, w, y in zip(*(found[c].to_pylist() for c in ("entries", "weights", "label"))) if e
    ])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: the probability of label 1, from the whole text alone.

    Null and empty texts get the score of the bias.
    """

    def run(batches):
        odds = _WordOdds(model.odds)
        for batch in in_slices(batches):
            out = []
            for text in batch.column(1).to_pylist():
                words = text.split() if text else []
                repeats = sum(map(eq, words, words[1:]))
                total = sum(map(odds.__getitem__, words)) + repeats * odds[REPEAT]
                out.append(total / max(1, len(words) + repeats))
            value = 1 / (1 + np.exp(-(np.array(out, np.float64) + model.bias)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, score double")


def drop_low_quality(docs: DataFrame, model: Model, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score below ``threshold``; rows without an id stay."""
    low = score(docs, model, id_col, text_col).where(F.col("score") < threshold)
    low = low.select(F.col("id").alias("_low_id")).distinct()
    return docs.join(low, docs[id_col] == low["_low_id"], "left_anti")
