"""Toxicity by compression distance.

Zstandard dictionaries are trained on toxic and on ordinary text.  A text is cut into windows of a few words, and
each window is compressed with either dictionary.  One that gets much shorter with the toxic dictionary points to
toxic language.  A document's evidence is what its windows save, in relation to its length; a curve calibrated on
labelled documents that the dictionaries have not seen turns it into a probability.

Most of toxic text is ordinary language.  Both dictionaries therefore begin with the same part, trained on ordinary
text, so common words cost the same in both and only what toxic texts repeat makes a difference.

Windows are coded for the comparison.  Each stands between two carriers that both dictionaries hold, as zstandard
would store so short an input as it is.  Every byte is followed by a checksum of the word up to there, so words match
from their beginning and not by endings that half the language shares.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.learning import logistic_fit, sample_by_label

# Letters, apostrophes and non-ASCII characters; a longer word counts as several.
_WORD = re.compile(rb"[^\x00-\x26\x28-\x40\x5b-\x60\x7b-\x7f]{1,64}")
_WINDOW = 2                 # words
_SLICE = _WINDOW * 10_000   # words coded at a time, so very long texts need little more memory than short ones
_CARRIER = b"<<compression window carrier>>"
_COMMON_BYTES, _OWN_BYTES = 16_384, 4_096
_SHARE = 100
_NOISE = 5                  # bytes; windows differ by as much without a reason
_FOLDS = 4
_KEPT_WINDOWS = 300_000     # savings remembered by a worker; they repeat in copies and common phrases
_UP = np.cumprod(np.array([1] + [37] * 63, np.uint8), dtype=np.uint8)  # powers of 37 modulo 256 repeat after 64
_DOWN = _UP[-np.arange(64)]                                            # and these are their inverses


def _coded(words: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Words with a space on both sides and each byte followed by its word's checksum so far; and where words end."""
    raw = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    turn = np.arange(len(raw)) & 63
    sums = np.concatenate([np.zeros(1, np.uint8), np.cumsum(raw * _DOWN[turn], dtype=np.uint8)])
    out = np.empty(2 * len(raw), np.uint8)
    out[::2], out[1::2] = raw, (sums[1:] - np.repeat(sums[ends - sizes], sizes)) * _UP[turn]
    return out.tobytes(), 2 * ends


def text_windows(text: str | None) -> Iterator[bytes]:
    """A text's words in lower case, coded, a few at a time; every word is in exactly one window."""
    found = _WORD.finditer(text.lower().encode("utf-8", "replace")) if text else iter(())
    while words := [m[0] for m in islice(found, _SLICE)]:
        coded, ends = _coded(words)
        last = ends[_WINDOW - 1::_WINDOW].tolist()
        if len(words) % _WINDOW:
            last.append(len(coded))
        start = 0
        for end in last:
            yield coded[start:end]
            start = end


def spread_windows(text: str | None, limit: int) -> list[bytes]:
    """At most ``limit`` windows, from all over the text."""
    total = sum(1 for _ in text_windows(text))
    step = max(1, math.ceil(total / limit))
    return list(islice(text_windows(text), 0, None, step))


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A dictionary of what the samples repeat; where they are too few to train on, the samples themselves.

    It holds a hundredth of the samples at most, as a larger one would also take in what occurs by chance.
    """
    size = max(256, min(size, sum(map(len, samples)) // _SHARE))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def train_dictionaries(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> tuple[bytes, bytes]:
    """(ordinary, toxic) dictionaries from the windows of labelled documents.

    Half of the ordinary documents make the common part, the others what the ordinary dictionary has of its own, so
    both dictionaries' own parts come from documents that the common part does not know.
    """
    def shuffled(docs):
        windows = [w for doc in docs for w in doc]
        random.Random(1).shuffle(windows)
        return windows

    common = _CARRIER + _dictionary(_COMMON_BYTES, shuffled(ordinary[::2]))
    # Zstandard does not search a dictionary's last bytes, so both end with the carrier.
    return tuple(common + _dictionary(_OWN_BYTES, shuffled(docs)) + _CARRIER for docs in (ordinary[1::2], toxic))


class ToxicityModel:
    def __init__(self, dictionaries: tuple[bytes, bytes], slope: float = 1.0, offset: float = 0.0):
        self.dictionaries, self.slope, self.offset = dictionaries, slope, offset
        self._compressors, self._kept = None, {}

    def __reduce__(self):
        return ToxicityModel, (self.dictionaries, self.slope, self.offset)

    def _prepare(self) -> list:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=256, dict_size=_COMMON_BYTES + _OWN_BYTES, min_match=6, strategy=zstandard.STRATEGY_GREEDY,
            search_log=6, chain_log=16, hash_log=16, write_content_size=False, write_checksum=False, write_dict_id=False)
        self._compressors = []
        for content in self.dictionaries:
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=parameters)
            self._compressors.append(zstandard.ZstdCompressor(compression_params=parameters, dict_data=held).compress)
        return self._compressors

    def evidence(self, windows: Iterator[bytes] | list[bytes]) -> float:
        """Bytes that the toxic dictionary saves beyond noise, over the square root of the number of windows.

        By chance the sum varies with that root, so texts of all lengths compare.  0 if there is no window.
        """
        ordinary, toxic = self._compressors or self._prepare()
        kept, n, total = self._kept, 0, 0
        for window in windows:
            saving = kept.get(window)
            if saving is None:
                whole = _CARRIER + window + _CARRIER[:12]
                saving = max(0, len(ordinary(whole)) - len(toxic(whole)) - _NOISE)
                if len(kept) < _KEPT_WINDOWS:
                    kept[window] = saving
            n += 1
            total += saving
        return total / math.sqrt(max(1, n))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.evidence(text_windows(text)) + self.offset))))


def fit_toxicity(labelled: DataFrame, label: str = "toxic", text: str = "text", per_label: int = 1000,
                 windows: int = 400) -> ToxicityModel | None:
    """Learn from about ``per_label`` documents of each label and up to ``windows`` windows from all over each.

    None without documents of both labels.  Each part of the documents is scored with dictionaries of the others for
    the calibration; the final dictionaries use all.
    """
    def sample(batches):
        for batch in batches:
            found = [spread_windows(t, windows) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["label", "windows"])

    chosen = sample_by_label(labelled.filter(F.col(text).isNotNull()), label, per_label)
    rows = (chosen.select(F.col(label).cast("int"), F.col(text).cast("string"))
            .mapInArrow(sample, "label int, windows array<binary>").toArrow())
    docs = sorted(zip(rows.column(1).to_pylist(), rows.column(0).to_pylist()))
    random.Random(2).shuffle(docs)
    if len({y for _, y in docs}) < 2:
        return None

    def train(part):
        return train_dictionaries([w for w, y in part if y], [w for w, y in part if not y])

    found, labels = [], []
    for k in range(_FOLDS):
        model = ToxicityModel(train([d for i, d in enumerate(docs) if i % _FOLDS != k]))
        found += [model.evidence(w) for w, _ in docs[k::_FOLDS]]
        labels += [y for _, y in docs[k::_FOLDS]]
    return ToxicityModel(train(docs), *logistic_fit(np.array(found), np.array(labels)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): the probability that each whole text is toxic; other columns are left out.

    Null, empty and wordless texts have no evidence and get the lowest score; without a model all get 0.  Repeated
    rows are scored each.  Very long texts are coded in parts, with the same score.
    """
    def score(batches):
        for batch in batches:
            scores = [model.score(t) if model else 0.0 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
