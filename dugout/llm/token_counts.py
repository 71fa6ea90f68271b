"""Exact token counts at every prefix of a text.

The byte-pair encoding of a prefix ends in exactly one token, and what stands before that token is the
encoding of a shorter prefix.  So the counts of a word's prefixes follow from each other: the last token is the
one suffix in the vocabulary that joins the shorter prefix's last token without merging with it.  The table of
a text is put together from those of its chunks, and answers how many tokens any prefix has, or how much of
the text fits a budget, without encoding it again.

Each text's table is stored as one signed byte for each character: how much the count changes there.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.encoding import chunk_encoder, text_steps

_GAP = re.compile(r"\s{2,}")
_KEPT_CHUNKS = 1_500_000
_KEPT_LENGTH = 64
_KEPT_JOINS = 1_000_000


def _steps(counts: np.ndarray) -> bytes:
    steps = counts.copy()
    steps[1:] -= counts[:-1]
    return steps.astype(np.int8).tobytes()


class PrefixCounter:
    """Prefix counts under one byte-level byte-pair tokenizer, special strings handled as its default."""

    def __init__(self, path: str):
        self.encoder = chunk_encoder(path)
        tokenizer = self.encoder.tokenizer
        self._split, self._merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self._vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self._longest = max(map(len, self._vocabulary))
        self._joins: dict[tuple[str, str], bool] = {}
        self._kept: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        if len(self._joins) >= _KEPT_JOINS:
            self._joins.clear()
        tokens = self._merge(left + right)
        found = self._joins[left, right] = len(tokens) == 2 and tokens[0].value == left
        return found

    def _word_counts(self, word: str) -> list[int]:
        """Token counts of each prefix of a word, written with one character for each byte."""
        if word in ("'re", "'ve", "'ll"):  # a shorter prefix is split behind the apostrophe
            return [1, 2, len(self._merge(word))]
        vocabulary, joins = self._vocabulary, self._joins
        last, counts, start = [""], [0], 0
        for end in range(1, len(word) + 1):
            # Mostly the last token grows by one character or a new one starts; only one start fits.
            for start in itertools.chain((start, end - 1), range(end - 2, max(-1, end - self._longest - 1), -1)):
                token = word[start:end]
                if token in vocabulary:
                    if not start:
                        break
                    apart = joins.get((last[start], token))
                    if self._stay_apart(last[start], token) if apart is None else apart:
                        break
            last.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _ordinary(self, text: str) -> np.ndarray:
        """Counts of each prefix of a text in which special strings do not count as such."""
        counts = np.zeros(len(text), np.int64)
        total = 0
        for word, (lo, hi) in self._split(text):
            own = self._word_counts(word)
            if len(own) == hi - lo:
                counts[lo:hi] = own
            else:  # characters of several bytes
                ends = np.cumsum([len(c.encode()) for c in text[lo:hi]]) - 1
                counts[lo:hi] = np.array(own)[ends]
            counts[lo:hi] += total
            total += own[-1]
        for gap in _GAP.finditer(text):  # white space at the end of a prefix is one word, however it goes on
            before = counts[gap.start() - 1] if gap.start() else 0
            (word, _), = self._split(gap.group())
            ends = np.cumsum([len(c.encode()) for c in gap.group()]) - 1
            counts[gap.start():gap.end()] = before + np.array(self._word_counts(word))[ends]
        return counts

    def _chunk(self, text: str) -> bytes:
        """Steps of a chunk, in which white space never follows white space."""
        if not text.isascii():
            return _steps(self._ordinary(text))
        steps = []
        for word, _ in self._split(text):
            before = 0
            for n in self._word_counts(word):
                steps.append((n - before) & 255)
                before = n
        return bytes(steps)

    def _whole(self, text: str) -> np.ndarray:
        """Counts of each prefix of any text."""
        special = self.encoder.special
        parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text) if special else [text]
        counts, total = [], 0
        for i in range(0, len(parts), 2):
            mark = parts[i + 1] if i + 1 < len(parts) else ""
            own = self._ordinary(parts[i] + mark)  # a special string counts as such once it is complete
            if mark:
                own[-1] = (own[len(parts[i]) - 1] if parts[i] else 0) + 1
            counts.append(own + total)
            total = int(counts[-1][-1]) if len(own) else total
        return np.concatenate(counts)

    def steps(self, text: str | None) -> bytes:
        """How much the count changes at each character, one signed byte each."""
        if not text:
            return b""
        if _GAP.search(text) or any(s in text for s in self.encoder.special):
            return _steps(self._whole(text))
        chunks = text.split(" ")
        chunks[0] = " " + chunks[0]  # stands for what follows the space; the others for themselves with a space
        found = list(map(self._kept.get, chunks))
        for i, steps in enumerate(found):
            if steps is None:
                chunk = chunks[i]
                found[i] = steps = self._chunk(chunk[1:] if chunk[:1] == " " else " " + chunk)
                if len(self._kept) < _KEPT_CHUNKS and len(chunk) <= _KEPT_LENGTH:
                    self._kept[chunk] = steps
        return b"".join(found)


@functools.lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The worker's counter for a tokenizer file."""
    return PrefixCounter(path)


def tokens_at(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters, from a text's stored steps."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Length in characters of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_prefixes(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   with_steps: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps) of every text; a null text counts as empty, repeated rows stay."""
    def count(batches):
        counter = prefix_counter(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in text_steps(texts):
                steps = [counter.steps(t) for t in texts[lo:hi]]
                columns = [batch.column(0)[lo:hi], pa.array([len((t or "").encode()) for t in texts[lo:hi]], pa.int64()),
                           pa.array([tokens_at(s, len(s)) for s in steps], pa.int64())]
                if with_steps:
                    columns.append(pa.array(steps, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"] + ["steps"] * with_steps)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long" + ", steps binary" * with_steps))
