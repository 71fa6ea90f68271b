"""Quality classifier with supervised subword embeddings.

Every word and character n-gram of a text is hashed to a learned vector; a document is the average of its
vectors, and a softmax layer turns it into class probabilities.  Vectors and layer are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled documents.  Averaging is linear, so for
scoring the trained vectors and the layer fold into one weight for each feature and class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.learning import collect_profiles, sample_by_label
from dugout.llm.words import feature_profile

SIZES, BITS = (1, 2, 3), 12


@dataclass
class SubwordModel:
    classes: list
    weights: np.ndarray  # features x classes
    offsets: np.ndarray

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        logits = profiles @ self.weights + self.offsets
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train_embeddings(profiles: np.ndarray, labels: np.ndarray, size: int = 16, epochs: int = 30, batch: int = 64,
                     rate: float = 0.3, seed: int = 1) -> SubwordModel:
    """Fit feature vectors and a softmax layer; each feature's step shrinks with its past gradients."""
    rng = np.random.default_rng(seed)
    classes = sorted(set(labels.tolist()))
    target = np.searchsorted(classes, labels)
    scale = np.float32(np.sqrt(profiles.shape[1]))  # features are shares, so their sums are small
    vectors = rng.normal(0, 0.1, (profiles.shape[1], size)).astype(np.float32)
    layer = rng.normal(0, 0.1, (size, len(classes))).astype(np.float32)
    offsets = np.zeros(len(classes), np.float32)
    seen = [np.full_like(a, 1e-6) for a in (vectors, layer, offsets)]
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for lo in range(0, len(order), batch):
            rows = order[lo:lo + batch]
            x = profiles[rows] * scale
            mean = x @ vectors
            logits = mean @ layer + offsets
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), target[rows]] -= 1
            p /= len(rows)
            slopes = (x.T @ (p @ layer.T), mean.T @ p, p.sum(0))
            for value, slope, past in zip((vectors, layer, offsets), slopes, seen):
                past += slope * slope
                value -= np.float32(rate * (1 - epoch / epochs) * 0.3) * slope / np.sqrt(past)
    return SubwordModel(classes, scale * vectors @ layer, offsets)


def fit_quality(labelled: DataFrame, label: str = "quality", text: str = "text", per_label: int = 2000) -> SubwordModel | None:
    """Learn from about ``per_label`` documents of each label; None if no row has both text and label."""
    profiles, labels = collect_profiles(sample_by_label(labelled, label, per_label), text, label, SIZES, BITS, words=True)
    return train_embeddings(profiles, labels) if len(labels) else None


def score_quality(docs: DataFrame, model: SubwordModel | None, wanted=1, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, score): the probability of class ``wanted`` for every whole text.

    A null or empty text has no features and gets the model's base rate; without a model every score is 0.5.
    """
    def score(batches):
        place = model.classes.index(wanted) if model and wanted in model.classes else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            out = np.full(len(texts), 0.5 if model is None else 0.0)
            if place is not None:
                for lo in range(0, len(texts), 256):
                    rows = np.stack([feature_profile(t, SIZES, BITS, words=True) for t in texts[lo:lo + 256]])
                    out[lo:lo + 256] = model.probabilities(rows)[:, place]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.float64())], ["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
