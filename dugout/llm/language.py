"""Language identification in two steps.

A linear classifier picks the language family; within it, one-versus-one linear support vector machines
separate the closely related languages by votes.  Features are the square roots of the shares of hashed byte
n-grams, so every text's vector has length one whatever its size.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.learning import collect_profiles, sample_by_label
from dugout.llm.words import feature_profile

SIZES, BITS = (1, 2, 3), 12
UNKNOWN = "und"

#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "indic": "hi ur bn pa gu mr ne or as",
    "turkic": "tr az kk ky uz tk tt",
    "uralic": "fi et hu",
    "semitic": "ar he am mt",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}


def train_svm(x: np.ndarray, used: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, epochs: int = 20, seed: int = 1) -> np.ndarray:
    """Weights (the last one an offset) of a linear support vector machine, by subgradient steps on the hinge loss.

    It learns from the rows ``used`` of ``x``, which are not copied, and their signs.
    """
    rng = np.random.default_rng(seed)
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())) * len(sign)
    w, mean = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1)
    step = steps = 0
    for epoch in range(epochs):
        order = rng.permutation(len(sign))
        for lo in range(0, len(order), 32):
            rows, step = order[lo:lo + 32], step + 1
            some = x[used[rows]]
            rate = 1 / (penalty * (step + 1000))
            miss = np.where(sign[rows] * (some @ w[:-1] + w[-1]) < 1, sign[rows] * share[rows], 0) / len(rows)
            w[:-1] *= 1 - rate * penalty
            w[:-1] += rate * (miss @ some)
            w[-1] += 0.01 * rate * miss.sum()
            if epoch >= epochs // 2:  # the average of the later steps is steadier than the last one
                mean, steps = mean + w, steps + 1
    return (mean / max(1, steps)).astype(np.float32)


@dataclass
class LanguageModel:
    families: list[str]
    members: dict[str, list[str]]
    family_weights: np.ndarray                         # one column for each family
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each row: the least certain of the decisions that led to it."""
        margins = x @ self.family_weights[:-1] + self.family_weights[-1]
        family = margins.argmax(1)
        if len(self.families) > 1:
            two = np.sort(margins, 1)[:, -2:]
            sure = (two[:, 1] - two[:, 0]) / 2
        else:
            sure = np.full(len(x), 5.0)
        found = np.empty(len(x), object)
        for f, name in enumerate(self.families):
            rows, members = np.flatnonzero(family == f), self.members[name]
            votes = np.zeros((len(rows), len(members)))
            least = np.full((len(rows), len(members)), 5.0)
            for i, j in itertools.combinations(range(len(members)), 2):
                w = self.pairs[members[i], members[j]]
                m = x[rows] @ w[:-1] + w[-1]
                votes[:, i] += (m > 0) + 1e-3 * np.tanh(m)
                votes[:, j] += (m <= 0) - 1e-3 * np.tanh(m)
                least[:, i], least[:, j] = np.minimum(least[:, i], m), np.minimum(least[:, j], -m)
            if len(rows):
                best = votes.argmax(1)
                found[rows] = np.array(members, object)[best]
                sure[rows] = np.minimum(sure[rows], least[np.arange(len(rows)), best])
        return found.tolist(), 1 / (1 + np.exp(-3 * np.clip(sure, -10, 10)))


def train_languages(profiles: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Learn from the profiles of texts and their languages.  The profiles are overwritten by their square roots."""
    x, members = np.sqrt(profiles, out=profiles), {}
    for code in sorted(set(labels.tolist())):
        members.setdefault(_FAMILY.get(code, code), []).append(code)
    families = sorted(members)
    own = np.array([families.index(_FAMILY.get(c, c)) for c in labels.tolist()])
    weights = [train_svm(x, np.arange(len(x)), np.where(own == f, 1, -1)) if len(families) > 1 else np.zeros(x.shape[1] + 1, np.float32)
               for f in range(len(families))]
    model = LanguageModel(families, members, np.stack(weights, 1))
    for codes in members.values():
        for a, b in itertools.combinations(codes, 2):
            rows = np.flatnonzero((labels == a) | (labels == b))
            model.pairs[a, b] = train_svm(x, rows, np.where(labels[rows] == a, 1, -1))
    return model


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text", per_language: int = 1000) -> LanguageModel | None:
    """Learn from about ``per_language`` documents of each language; None if no row has both text and language."""
    profiles, labels = collect_profiles(sample_by_label(docs, lang, per_language), text, lang, SIZES, BITS)
    return train_languages(profiles, labels) if len(labels) else None


def predict_languages(texts: list[str | None], model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 without a letter or a model."""
    codes, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
    for lo in range(0, len(known), 256):
        rows = known[lo:lo + 256]
        found, sure = model.predict(np.sqrt(np.stack([feature_profile(texts[i], SIZES, BITS) for i in rows])))
        scores[rows] = sure
        for i, code in zip(rows, found):
            codes[i] = code
    return codes, scores


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Every row's id (as ``doc_id``), lang_pred and score between 0 and 1, from the whole text.

    A null text, one without any letter, and every text if there is no model get ``und`` with score 0.
    """
    def identify(batches):
        for batch in batches:
            codes, scores = predict_languages(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double"))


def keep_known_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in some known language."""
    def keep(batches):
        for batch in batches:
            codes, _ = predict_languages(batch.column(batch.schema.get_field_index(text_col)).to_pylist(), model)
            yield batch.filter(pa.array([c != UNKNOWN for c in codes], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
