"""Files of token ids in word-aligned Simple-8b coding.

Ids are packed into 64-bit words.  The top four bits of a word select one of the layouts in ``LAYOUTS``: how
many ids it holds and how many bits each takes.  An id of ``ESCAPE`` or more is stored as ``ESCAPE`` and its
value goes to a list of 32-bit escapes.  Words are grouped in blocks of ``BLOCK`` ids; the offset of each
block's first word is stored, so all blocks are coded and decoded side by side with numpy.

A file is a Parquet file whose rows each hold whole documents one after another: their ids and lengths, the
words, the block offsets and the escapes.  Spark writes it, so it can lie in any store, and a lost task
leaves nothing behind.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.encoding import chunk_encoder, text_steps

#: Ids in a word and bits of each, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15)]
ESCAPE = (1 << 15) - 1
BLOCK = 1024

FILE_SCHEMA = ("part int, first_id long, doc_ids array<long>, lengths array<long>, n_ids long, "
               "words binary, block_words binary, escapes binary")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escapes) of unsigned 32-bit ids."""
    escapes = ids[ids >= ESCAPE].astype("<u4")
    n_blocks = -(-len(ids) // BLOCK)
    values = np.zeros((n_blocks, BLOCK + 60), np.uint64)  # zeros follow each block, so its last word can be cut short
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[:len(ids)] = np.minimum(ids, ESCAPE)
    values[:, :BLOCK] = padded.reshape(n_blocks, BLOCK)
    bits = np.zeros(values.shape, np.uint8)
    for b in range(15):
        bits += values >= np.uint64(1 << b)
    # The widest value from each place on, over as many ids as each layout holds.
    spans = {1: bits}
    for n in (2, 4, 8, 16, 32):
        half = spans[n // 2]
        spans[n] = np.maximum(half[:, :-(n // 2)], half[:, n // 2:])
    layout = np.full((n_blocks, BLOCK), len(LAYOUTS) - 1, np.uint8)
    for s in range(len(LAYOUTS) - 2, -1, -1):
        count, width = LAYOUTS[s]
        span = 1 << (count.bit_length() - 1)
        widest = np.maximum(spans[span][:, :BLOCK], spans[span][:, count - span:count - span + BLOCK])
        layout[widest <= width] = s
    held = np.array([c for c, _ in LAYOUTS])
    width = np.array([w for _, w in LAYOUTS], np.uint64)
    lengths = np.full(n_blocks, BLOCK)
    if n_blocks:
        lengths[-1] = len(ids) - (n_blocks - 1) * BLOCK
    at, steps = np.zeros(n_blocks, np.int64), []
    live = np.arange(n_blocks)
    while len(live):  # one word of every unfinished block at a time
        chosen = layout[live, at[live]]
        steps.append((live, at[live], chosen))
        at[live] += held[chosen]
        live = live[at[live] < lengths[live]]
    block, start, chosen = (np.concatenate([s[i] for s in steps]) if steps else np.empty(0, np.int64) for i in range(3))
    order = np.lexsort((start, block))
    block, start, chosen = block[order], start[order], chosen[order]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, w) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == s)
        for k in range(count):
            words[own] |= values[block[own], start[own] + k] << np.uint64(k * w)
    return words.astype("<u8"), np.searchsorted(block, np.arange(n_blocks)).astype("<u4"), escapes


def unpack_ids(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    held = np.array([c for c, _ in LAYOUTS])[chosen]
    # Each word's first id, counted from its block's first word.
    before = np.cumsum(held) - held
    block = np.zeros(len(words), np.int64)
    block[block_words[1:]] = 1
    block = np.cumsum(block)
    place = before - before[block_words][block] + block * BLOCK
    ends = np.minimum((block + 1) * BLOCK, n_ids)
    out = np.zeros(n_ids, np.uint32)
    for s, (count, width) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == s)
        for k in range(count):
            at = place[own] + k
            inside = at < ends[own]
            out[at[inside]] = (words[own[inside]] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    out[out == ESCAPE] = escapes
    return out


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write all ids to ``path`` in ascending ``id_col`` order.

    A null text counts as empty.  Rows that repeat an id are all kept, ordered by text; null ids come first.
    Texts of any length are encoded whole and other columns are ignored.  ``path`` must not exist.
    """
    def encode(batches):
        encoder, part, first = chunk_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in text_steps(texts):
                ids, bounds = encoder.encode([t or "" for t in texts[lo:hi]])
                ids = np.insert(ids, bounds[1:], end_id)
                lengths = np.diff(bounds) + 1
                words, blocks, escapes = pack_ids(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                    pa.array([doc_ids[lo:hi].to_pylist()], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int64())), pa.array([len(ids)], pa.int64()),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (words, blocks, escapes))],
                    ["part", "first_id", "doc_ids", "lengths", "n_ids", "words", "block_words", "escapes"])
                first += len(ids)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: its ids as little-endian unsigned 32-bit integers, and how many
    ids all documents before it have."""
    return _decoded(spark, path, "doc_id long, start long, ids binary",
                    lambda ids: pa.array([x.tobytes() for x in ids], pa.binary()), ["ids"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, computed from its decoded ids."""
    def digest(ids):
        return (pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()))

    return _decoded(spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long", digest,
                    ["n_tokens", "ids_crc32"])


def _decoded(spark: SparkSession, path: str, schema: str, columns, names: list[str]) -> DataFrame:
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each part that was written: a running total over them gives where each part starts.
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def decode(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ids = unpack_ids(np.frombuffer(r["words"], "<u8"), np.frombuffer(r["block_words"], "<u4"),
                                 np.frombuffer(r["escapes"], "<u4"), r["n_ids"]).astype("<u4")
                ends = np.cumsum(r["lengths"])
                starts = r["first_id"] + np.concatenate([[0], ends[:-1]])
                made = columns(np.split(ids, ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(starts + r["part_start"], pa.int64()),
                     *(made if isinstance(made, tuple) else [made])], ["doc_id", "start", *names])

    # ``parts`` has one row for each task that wrote the file, so it goes to the ids and not they to it.
    return rows.join(F.broadcast(parts), "part").mapInArrow(decode, schema)
