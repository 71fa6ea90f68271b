"""Packing documents into fixed-length sequences along a space-filling curve.

Each document's hashed words are projected to three dimensions and its place on a Hilbert curve is computed.
Documents are range-sorted by that place, so similar ones are neighbours, and each range is cut into
sequences: a document that does not fit goes on in the next sequence.  Only the end of a range could leave a
sequence part-filled; it is split into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.encoding import chunk_encoder, text_steps
from dugout.llm.words import mix, word_hashes

_VECTOR_BITS = 12
_AXES = 3
_AXIS_BITS = 10
_RANGE_SAMPLE = 10_000


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (one row each) with ``bits`` bits for each coordinate."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # from curve coordinates to the transposed index, highest bit first
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> b) & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(texts: list[str | None]) -> np.ndarray:
    """Hilbert key of each text's hashed word vector; texts without words lie in the middle of every axis."""
    axes = np.random.default_rng(7).standard_normal((1 << _VECTOR_BITS, _AXES))
    spots = np.zeros((len(texts), _AXES))
    for i, text in enumerate(texts):
        words = np.bincount((word_hashes(text) >> np.uint64(64 - _VECTOR_BITS)).astype(np.int64),
                            minlength=1 << _VECTOR_BITS)
        spots[i] = words @ axes / max(1.0, np.sqrt(np.dot(words, words)))
    # A standard normal spot falls evenly on the axis after this squashing, close to its distribution function.
    even = 1 / (1 + np.exp(-1.702 * spots))
    return hilbert_index(np.minimum((even * (1 << _AXIS_BITS)).astype(np.int64), (1 << _AXIS_BITS) - 1), _AXIS_BITS)


def _spots(batch: pa.RecordBatch) -> np.ndarray:
    """Where documents lie in the packing order: by curve key, and by a hash of their id where keys are equal."""
    ids = mix(batch.column(0).fill_null(0).to_numpy().astype(np.uint64))
    return (curve_keys(batch.column(1).to_pylist()) << 32) | (ids >> np.uint64(32)).astype(np.int64)


def _range_bounds(docs: DataFrame, ranges: int) -> np.ndarray:
    """Places that cut the packing order into about equal ranges, from about ``_RANGE_SAMPLE`` documents.

    The sample only balances the tasks; every document is packed whatever the bounds are.
    """
    def spots(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_spots(batch))], ["spot"])

    share = min(1.0, _RANGE_SAMPLE / max(1, docs.select("doc_id").count()))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    found = np.sort(sample.mapInArrow(spots, "spot long").toArrow().column(0).to_numpy())
    return found[np.arange(1, ranges) * len(found) // ranges] if len(found) else found


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document, with the sequence it lies in.

    Columns: doc_id; start, the document's ids before the piece; length; ids_crc32 of the ids as little-endian
    unsigned 32-bit integers; doc_tokens, all ids of the document with ``end_id`` at its end; sequence_id;
    offset in the sequence; and ``ids`` themselves in that binary form, unless ``with_ids`` is off.  A null
    text counts as empty and rows that repeat an id are packed as documents of their own.  Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(docs, ranges)

    def with_range(batches):
        for batch in batches:
            spots = _spots(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spots), pa.array(np.searchsorted(bounds, spots), pa.int32())], ["doc_id", "text", "spot", "range"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = ", ".join(f"{n} long" for n in names) + ", ids binary" * with_ids

    def rows(pieces):
        columns = [pa.array([p[i] for p in pieces], pa.int64()) for i in range(3)]
        columns += [pa.array([zlib.crc32(p[6]) for p in pieces], pa.int64())]
        columns += [pa.array([p[i] for p in pieces], pa.int64()) for i in range(3, 6)]
        if with_ids:
            columns.append(pa.array([p[6].tobytes() for p in pieces], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    def pack(batches):
        encoder = chunk_encoder(tokenizer)
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        pending, full = [], []  # pieces of the open sequence; pieces of finished ones
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in text_steps(texts):
                ids, bounds = encoder.encode([t or "" for t in texts[lo:hi]])
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                for doc_id, a, b in zip(doc_ids[lo:hi], bounds[:-1].tolist(), bounds[1:].tolist()):
                    at = a
                    while at < b:
                        n = min(b - at, length - filled)
                        pending.append((doc_id, at - a, n, b - a, sequence, filled, ids[at:at + n]))
                        at, filled = at + n, filled + n
                        if filled == length:
                            full += pending
                            pending, filled, sequence = [], 0, sequence + 1
                if full:
                    yield rows(full)
                    full = []
        # What is left is cut again, into sequences of powers of two.
        left = filled
        room = 1 << (left.bit_length() - 1) if left else 0
        filled, last = 0, []
        for doc_id, start, n, total, _, _, ids in pending:
            at = 0
            while at < n:
                take = min(n - at, room - filled)
                last.append((doc_id, start + at, take, total, sequence, filled, ids[at:at + take]))
                at, filled = at + take, filled + take
                if filled == room:
                    left -= room
                    room, filled, sequence = (1 << (left.bit_length() - 1) if left else 0), 0, sequence + 1
        if last:
            yield rows(last)

    return (docs.mapInArrow(with_range, "doc_id long, text string, spot long, range int")
            .repartitionById(ranges, F.col("range")).sortWithinPartitions("spot", "doc_id", "text")
            .select("doc_id", "text").mapInArrow(pack, schema))
