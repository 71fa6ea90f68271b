"""Secrets in texts: known patterns, and strings that look like credentials by their format.

Three patterns find assignments to secret-like names, access keys and long hexadecimal strings.  All that they
find in the corpus serves as labelled examples: automata learned from them, and one learned from the other long
strings, score every other candidate by its likelihood: each long string with letters and digits that is no part of
a mail address.  A candidate is reported as ``format`` if it stands out from ordinary strings by far more than these
vary, and if it is not clearly likelier as one of them: a random string in a format without examples is as
unlikely as either.  Credentials among the ordinary examples are found by the same rule and left out, round by round,
so they neither count as ordinary nor raise the threshold.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.automata import CHARACTERS, DIGITS, Automaton, infer_automata
from dugout.session import checkpoint_dir

KINDS = ["assign", "access", "hex", "format"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")

_TWICE = -np.log(2)
_TO_DIGITS = str.maketrans(CHARACTERS, DIGITS)

_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three patterns: the whole match, in characters, end exclusive, sorted by start and kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _others(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Long strings that no span touches."""
    found, i = [], 0
    for m in _LONG.finditer(text):
        while i < len(spans) and spans[i][2] <= m.start():
            i += 1
        if i == len(spans) or spans[i][1] >= m.end():
            found.append(m.span())
    return found


def _candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Those long strings that could be credentials.  Words, numbers and network addresses lack letters or digits."""
    return [(lo, hi) for lo, hi in _others(text, spans)
            if text[lo - 1:lo] != "@" and text[hi:hi + 1] != "@" and _DIGIT.search(text, lo, hi) and _LETTER.search(text, lo, hi)]


@dataclass
class FormatModel:
    credentials: dict[str, Automaton] = field(default_factory=dict)
    ordinary: Automaton | None = None
    threshold: float = np.inf

    def scores(self, strings: list[str]) -> np.ndarray:
        """By how much each string is likelier as a credential than as an ordinary string, for each character."""
        return self.scores_of_digits([s.translate(_TO_DIGITS) for s in strings])

    def scores_of_digits(self, strings: list[str]) -> np.ndarray:
        """The same for strings given by the digits of their symbols."""
        best = np.max([a.per_symbol(strings) for a in self.credentials.values()], axis=0)
        return best - self.ordinary.per_symbol(strings)


def _long_strings(docs: DataFrame, text_col: str) -> DataFrame:
    """(kind, half, digits, n): the different strings of each pattern, and the ordinary ones, by the symbols of an automaton.

    A hash deals the strings into two halves; ``n`` of a half have the same symbols.
    """
    def gather(batches):
        for batch in batches:
            kinds, strings = [], []
            for text in batch.column(0).to_pylist():
                if text:
                    spans = pattern_spans(text)
                    for kind, lo, hi in spans:
                        kinds.append(kind)
                        strings.append(_ASSIGN.match(text, lo)[2] if kind == "assign" else text[lo:hi])
                    others = _others(text, spans)
                    kinds += ["ordinary"] * len(others)
                    strings += [text[lo:hi] for lo, hi in others]
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(strings, pa.string())], ["kind", "string"])

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(gather, "kind string, string string").distinct()
            .groupBy("kind", F.pmod(F.xxhash64("string"), F.lit(2)).alias("half"), F.translate("string", CHARACTERS, DIGITS).alias("digits"))
            .agg(F.count("*").alias("n")))


def learn_formats(docs: DataFrame, text_col: str = "text", margin: float = 0.25) -> FormatModel:
    """Learn from all strings that the patterns find and all other long strings, each different one once and whole.

    A string that is more than twice as likely, for each character, as an ordinary one is never reported.  ``margin`` is
    the least spread of scores that ordinary strings are taken to have.  Half of the ordinary strings
    teach their automaton, and the scores of the other half set the threshold.  Without strings of both sorts the model reports nothing.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/credentials-{uuid.uuid4().hex}"
    _long_strings(docs, text_col).write.parquet(f"{folder}/strings")
    found = spark.read.parquet(f"{folder}/strings")
    ordinary = found.filter("kind = 'ordinary'")
    credentials = infer_automata(found.filter("kind <> 'ordinary' or half = 0"))
    model = FormatModel(ordinary=credentials.pop("ordinary", None))
    model.credentials = credentials
    if not credentials or model.ordinary is None:
        return FormatModel()
    for i in range(20):
        def score(batches):
            for batch in batches:
                scores = model.scores_of_digits(batch.column("digits").to_pylist())
                yield batch.append_column("score", pa.array(scores, pa.float64()))

        (ordinary.select("kind", "half", "digits", "n").mapInArrow(score, "kind string, half long, digits string, n long, score double")
         .write.parquet(f"{folder}/scores-{i}"))
        scored = spark.read.parquet(f"{folder}/scores-{i}")
        apart_from_learning = scored.filter("half = 1").groupBy(F.round("score", 3).alias("score")).agg(F.sum("n").alias("n")).collect()
        if not apart_from_learning:
            return FormatModel()
        middle, high = np.quantile([r.score for r in apart_from_learning], [0.5, 0.9], weights=[r.n for r in apart_from_learning],
                                   method="inverted_cdf")
        apart = float(middle + 6 * max(high - middle, margin))
        model.threshold = max(_TWICE, apart)
        ordinary = scored.filter(F.col("score") <= apart)
        if scored.filter(F.col("score") > apart).isEmpty():
            break
        learned = infer_automata(ordinary.filter("half = 0"))
        if not learned:
            break
        model.ordinary = learned["ordinary"]
    return model


def all_spans(texts: list[str | None], model: FormatModel) -> list[list[tuple[str, int, int]]]:
    """Spans of each text, by start and then kind."""
    rows = [pattern_spans(t) if t else [] for t in texts]
    if model.ordinary is None:
        return rows
    places = [(i, *span) for i, t in enumerate(texts) if t for span in _candidates(t, rows[i])]
    if places:
        for k in np.flatnonzero(model.scores([texts[i][lo:hi] for i, lo, hi in places]) > model.threshold):
            i, lo, hi = places[k]
            rows[i] = sorted([*rows[i], ("format", lo, hi)], key=lambda s: (s[1], KINDS.index(s[0])))
    return rows


def find_secrets(docs: DataFrame, model: FormatModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row.

    ``spans`` lists kind, start and end in characters (end exclusive), by start and then kind.  Patterns may
    overlap each other; strings found by their format overlap nothing.  Null and empty texts have no spans.  Texts of any
    length are read whole, repeated rows are returned each, and other columns are ignored.
    """
    def scan(batches):
        for batch in batches:
            rows = all_spans(batch.column(1).to_pylist(), model)
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in r] for r in rows], _SPAN_TYPE)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(scan, f"doc_id {kind}, spans {_SPANS}"))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    if not text or not spans:
        return text
    out, at = [], 0
    for _, lo, hi in sorted(spans, key=lambda s: s[1]):
        if lo >= at:
            out += [text[at:lo], mark]
        at = max(at, hi)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, model: FormatModel, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """All rows and columns of ``docs`` with secrets in ``text_col`` replaced and ``length_col``, if any, kept true."""
    @F.pandas_udf("string")
    def clean(texts):
        rows = all_spans(list(texts), model)
        return pd.Series([redact(t, r) for t, r in zip(texts, rows)], dtype=object)

    changed = docs.withColumn(text_col, clean(F.col(text_col)))
    return changed.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col in docs.columns else changed
