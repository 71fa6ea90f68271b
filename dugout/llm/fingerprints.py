"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its runs of five words, each weighing as much as it occurs.  For each of ``SAMPLES`` random
draws, every element gets gamma-distributed numbers that depend on nothing but the element and the draw, and
with them a level that its weight reaches and a rank; the element of the lowest rank is the sample.  Two texts
have the same sample with a probability equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.  The share of equal samples of two fingerprints therefore estimates it,
with a standard error of at most 0.045.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.encoding import text_steps
from dugout.llm.words import batch_word_hashes, mix, shingle_hashes

SHINGLE, SAMPLES = 5, 128
_RANDOM_BITS = 16
_BLOCK = 4096  # elements ranked at a time, so a long text needs no more memory than a short one
_LEAST = -(1 << 63)


class Fingerprinter:
    """Draws the samples of weighted sets with tabulated random numbers."""

    def __init__(self, samples: int = SAMPLES, seed: int = 29):
        rng = np.random.default_rng(seed)
        size = 1 << _RANDOM_BITS
        self.factors = (rng.integers(0, 1 << 31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.r, self.log_c = rng.gamma(2, 1, size), np.log(rng.gamma(2, 1, size))
        self.beta = rng.random(size)
        self.single = (self.log_c - self.r * (1 - self.beta)).astype(np.float32)  # ranks of elements of weight 1

    def draw(self, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A 16-bit hash of each sample of a set with elements ``items`` (64-bit hashes in ascending order)."""
        samples = len(self.factors)
        best, item, level = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64), np.zeros(samples, np.int64)
        every = np.arange(samples)
        for lo in range(0, len(items), _BLOCK):
            part, w = items[lo:lo + _BLOCK], weights[lo:lo + _BLOCK]
            spots = (self.factors * (part >> np.uint64(32)).astype(np.uint32)) >> np.uint32(32 - _RANDOM_BITS)
            ranks = self.single[spots]
            heavy = np.flatnonzero(w != 1)
            if len(heavy):
                own = spots[:, heavy]
                r, beta = self.r[own], self.beta[own]
                levels = np.floor(np.log(w[heavy]) / r + beta)
                ranks[:, heavy] = self.log_c[own] - r * (levels - beta + 1)
            first = ranks.argmin(1)
            lower = ranks[every, first] < best
            best[lower], item[lower], level[lower] = ranks[every, first][lower], part[first[lower]], 0
            if len(heavy):
                place = np.searchsorted(heavy, first)
                place[place == len(heavy)] = 0
                chosen = lower & (heavy[place] == first)
                level[chosen] = levels[chosen, place[chosen]]
        return (mix(item + level.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(">u2")

    def texts(self, texts: list[str]) -> np.ndarray:
        """Samples of each text, one row each."""
        words, bounds = batch_word_hashes(texts, wide=True)
        runs = shingle_hashes(words, SHINGLE)
        out = np.zeros((len(texts), len(self.factors)), ">u2")
        for i, (text, a, b) in enumerate(zip(texts, bounds[:-1].tolist(), bounds[1:].tolist())):
            if b - a >= SHINGLE:
                found = runs[a:b - SHINGLE + 1]
            elif b > a:
                found = shingle_hashes(words[a:b], SHINGLE)
            else:  # no words: the text as a whole is the only element
                found = np.frombuffer(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), np.uint64)
            items, counts = np.unique(found, return_counts=True)
            out[i] = self.draw(items, counts)
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints, row by row."""
    return (a == b).mean(-1)


def written(samples: np.ndarray) -> list[str]:
    """Fingerprints as text: four hexadecimal digits for each sample."""
    return [row.tobytes().hex() for row in samples]


def read(fingerprints: list[str]) -> np.ndarray:
    """The samples that ``written`` wrote."""
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), ">u2").reshape(len(fingerprints), -1)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row.  Equal texts have equal fingerprints; a null text counts as empty."""
    def draw(batches):
        sampler = Fingerprinter()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in text_steps(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], pa.array(written(sampler.texts([t or "" for t in texts[lo:hi]])))],
                                                 ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(draw, "doc_id long, fingerprint string"))


def spliced(text: str, following: str) -> str:
    """``text`` with the second half of its characters replaced by as many from the start of ``following``, or all."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _in_order(docs: DataFrame) -> DataFrame:
    """(key, doc_id, text) sorted by key in ranges, with the row that follows each range at its end, marked ``extra``."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(docs.agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0] or [])) if shares else []
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("key"))) if bounds else F.lit(0)
    docs = docs.withColumn("range", place)
    firsts = sorted((r[1], r[0]) for r in docs.groupBy("range").agg(F.min("key")).collect())  # one row for each range
    if not firsts:
        return docs.withColumn("extra", F.lit(False))
    before = {key: firsts[i - 1][1] for i, (key, _) in enumerate(firsts)}  # the first row of all follows the last one
    target = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key"))
    extra = (docs.filter(F.col("key").isin(*before)).groupBy("key", "doc_id").agg(F.min("text").alias("text"))
             .select("key", "doc_id", "text", target.alias("range"), F.lit(True).alias("extra")))
    return (docs.withColumn("extra", F.lit(False)).select("key", "doc_id", "text", "range", "extra").unionAll(extra)
            .repartitionById(ranges, F.col("range")).sortWithinPartitions("extra", "key", "text"))


def compare_with_splices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints tell half-replaced texts and unrelated ones apart, for every row.

    Each text is compared with its splice, whose second half comes from the start of the text that follows in
    ascending ``doc_id`` order (the first one follows the last), and with that text itself.  Columns: doc_id,
    n_chars, edited_sha256 of the splice in UTF-8, fingerprint, edited_fingerprint, near_edited, near_next.
    A null text counts as empty; rows that repeat an id follow each other by text, and rows without an id come
    first.  Texts of any length are read whole; an empty table gives no rows; other columns are ignored.
    """
    def compare(batches) -> Iterator[pa.RecordBatch]:
        sampler = Fingerprinter()
        held = None  # the last row so far, which still waits for the text after it
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in text_steps(texts):
                own, samples = texts[lo:hi], sampler.texts(texts[lo:hi])
                doc_ids = ids[lo:hi]
                if held:
                    doc_ids, own, samples = [held[0], *doc_ids], [held[1], *own], np.concatenate([held[2], samples])
                held = (doc_ids[-1], own[-1], samples[-1:])
                if len(own) < 2:
                    continue
                edited = [spliced(a, b) for a, b in zip(own, own[1:])]
                changed = sampler.texts(edited)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[:-1], pa.int64()), pa.array([len(t) for t in own[:-1]], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(written(samples[:-1])), pa.array(written(changed)),
                    pa.array(likeness(samples[:-1], changed)), pa.array(likeness(samples[:-1], samples[1:]))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    doc_id = F.col(id_col).cast("long")
    docs = docs.select(F.coalesce(doc_id, F.lit(_LEAST)).alias("key"), doc_id.alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return _in_order(docs).select("doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
