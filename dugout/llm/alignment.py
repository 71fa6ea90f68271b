"""How the tokens of two tokenizers correspond over a corpus, counted with inverted pair bitmaps.

Two encodings of one text are cut into groups at the bytes where a token of each ends.  The two tokens that end
there together are linked.  A pair of ids that is linked often corpus-wide is a good translation between the
vocabularies.

1. Every text is encoded once by both tokenizers.  A task numbers its documents in segments and writes, for each
   pair of ids that a segment links, a compressed bitmap of the documents that hold the link, and further bitmaps,
   one for each binary digit, of how many more links of that pair they hold (multiplicity planes).
2. A pair's bitmaps of all segments together are its posting.  Their bits are counted: documents and links of
   each pair, and each id's strongest pair, follow from one aggregation of these counts.
3. The postings carry the counts back to the documents, segment by segment, so no text is encoded again and no
   single link ever moves.

A segment holds at most 65,536 documents and, unless one document has more, two million links.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.encoding import ChunkCache, ChunkEncoder, Chunks, Runs, cut_chunks, join_bytes, joined_chunks, ragged, text_steps
from dugout.session import checkpoint_dir

SEGMENT_DOCS, SEGMENT_LINKS = 1 << 16, 2_000_000
_ID_BITS = 24     # of each id in a pair's number
_DENSE = 4096     # documents from which a bitmap is stored bit by bit, as that is shorter than a list
_SLICE = 50_000   # chunks whose groups are written at a time

_INDEX_SCHEMA = ("segment long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                 "pair long, plane int, size int, docs binary")


class PairAligner(ChunkCache):
    """Groups and links of texts under a byte-level tokenizer (A) and a sentence-piece model (B).

    A sees each text with a space before it, as B adds one itself.
    """

    def __init__(self, path_a: str, path_b: str):
        super().__init__(kept=1_000_000)
        from sentencepiece import SentencePieceProcessor

        self.a = ChunkEncoder(path_a, plain_specials=True, kept=0, bits=1)
        if self.a.sizes is None:
            raise ValueError(f"{path_a} changes texts before it encodes them")
        self.b = SentencePieceProcessor(model_file=path_b)
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                       for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.piece_sizes = np.array([len(p) for p in self.pieces])
        largest = max(len(self.pieces), len(self.a.sizes))
        # Each id as decimal digits, with room for a mark behind them.
        self.digits = np.array([str(i).encode() for i in range(largest)], f"S{len(str(largest)) + 1}")
        self.digit_counts = np.char.str_len(self.digits)
        self._texts, self._links, self._counts = Runs(np.uint8), Runs(np.uint64), Runs(np.int32)

    def _piece_ids(self, chunks: Chunks, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of B for each chunk, all ids, whether the pieces are the chunk's bytes).  Other chunks have no ids."""
        joinable, others = joined_chunks(chunks, which)
        flat, lengths, strings = join_bytes(chunks, which[joinable])
        found = self.b.encode([s[1:] for s in strings], num_threads=1)
        counts, good = np.zeros(len(which), np.int64), np.ones(len(which), bool)
        own: dict[int, list[int]] = {}
        alone, ids, at = others.tolist(), [], 0
        for string, tokens in zip(strings, found):
            raw = string.encode()
            ends = np.cumsum(lengths[at:])  # of the chunks in this string
            n = int(np.searchsorted(ends, len(raw), "right"))
            members = joinable[at:at + n]
            tokens = np.array(tokens, np.int64)
            if b"".join([self.pieces[i] for i in tokens]) == raw:
                places = np.searchsorted(np.cumsum(self.piece_sizes[tokens]), ends[:n], "right")
                counts[members] = np.diff(places, prepend=0)
                ids.append(tokens)
            else:
                alone += members.tolist()
                ids.append(np.empty(0, np.int64))
            at += n
        for i in alone:
            text = chunks.text(which[i])
            tokens = self.b.encode(text[1:], num_threads=1)
            good[i] = b"".join([self.pieces[t] for t in tokens]) == text.encode()
            own[i] = tokens if good[i] else []
            counts[i] = len(own[i])
        # Joined ones first, then those on their own; then in the order of the chunks.
        single = np.array(sorted(own), np.int64)
        together = np.setdiff1d(joinable, single, assume_unique=True)
        order = np.concatenate([together, single]).astype(np.int64)
        values = np.concatenate([*ids, *[np.array(own[i], np.int64) for i in single.tolist()], np.empty(0, np.int64)])
        starts = np.zeros(len(which), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return counts, values[ragged(starts, counts)], good

    def _fill(self, chunks: Chunks, which: np.ndarray, at: int) -> None:
        n_b, b, good = self._piece_ids(chunks, which)
        n_a, a = self.a.new_ids(chunks, which)
        a, n_a = a[np.repeat(good, n_a)].astype(np.int64), np.where(good, n_a, 0)
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.piece_sizes[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = (a[np.searchsorted(ends_a, cuts)] << _ID_BITS) | b[np.searchsorted(ends_b, cuts)]
        owner_a, owner_b = np.repeat(np.arange(len(which)), n_a), np.repeat(np.arange(len(which)), n_b)
        n_groups = np.bincount(owner_a[np.searchsorted(ends_a, cuts)], minlength=len(which))
        # The groups as text: A's ids, a bar, B's ids, a semicolon.
        side = np.concatenate([np.searchsorted(cuts, ends_a) * 2, np.searchsorted(cuts, ends_b) * 2 + 1])
        order = np.argsort(side, kind="stable")
        ids, side = np.concatenate([a, b])[order], side[order]
        marks = np.where(np.append(side[1:], -1) == side, ord(","), np.where(side % 2 == 0, ord("|"), ord(";")))
        written = self.digits[ids].view(np.uint8).reshape(len(ids), -1)
        written[np.arange(len(ids)), self.digit_counts[ids]] = marks
        sizes = np.bincount(np.concatenate([owner_a, owner_b])[order], self.digit_counts[ids] + 1, len(which)).astype(np.int64)
        self._texts.put(at, sizes, written[written != 0])
        self._links.put(at, n_groups, links.astype(np.uint64))
        self._counts.put(at, np.full(len(which), 4), np.stack([n_a, n_b, n_groups, ~good], 1).ravel())

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Of each text: tokens of A and B, groups, their SHA-256, and the linked pairs in order.

        A null or empty text, and one that a tokenizer does not keep byte by byte, has no tokens.
        """
        chunks = cut_chunks([" " + t if t else "" for t in texts])
        places = self.places(chunks)
        counts = self._counts.get(places)[0].reshape(-1, 4)
        for lo, hi in zip(chunks.bounds[:-1].tolist(), chunks.bounds[1:].tolist()):
            n_a, n_b, n_groups, lost = counts[lo:hi].sum(0, dtype=np.int64).tolist()
            if lo == hi or lost:
                yield 0, 0, 0, "", np.empty(0, np.uint64)
                continue
            digest = hashlib.sha256()
            for at in range(lo, hi, _SLICE):
                text = self._texts.get(places[at:min(at + _SLICE, hi)])[0]
                digest.update(text[:-1] if at + _SLICE >= hi else text)
            yield n_a, n_b, n_groups, digest.hexdigest(), self._links.get(places[lo:hi])[0]


@functools.lru_cache(maxsize=1)
def pair_aligner(path_a: str, path_b: str) -> PairAligner:
    """The worker's aligner; it lives as long as the Python worker."""
    return PairAligner(path_a, path_b)


def pack_bitmaps(groups: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(group, documents, bitmap) from sorted (group, document) entries.

    A bitmap is a list of 16-bit document numbers, or 65,536 bits where that is shorter.
    """
    firsts = np.flatnonzero(np.diff(groups, prepend=~groups[:1]))
    sizes = np.diff(np.append(firsts, len(groups)))
    dense = sizes > _DENSE
    lengths = np.where(dense, SEGMENT_DOCS // 16, sizes)  # in 16-bit units
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = np.zeros(int(offsets[-1]), "<u2")
    out[ragged(offsets[:-1][~dense], sizes[~dense])] = docs[np.repeat(~dense, sizes)]
    for g in np.flatnonzero(dense):
        bits = np.zeros(SEGMENT_DOCS, np.uint8)
        bits[docs[firsts[g]:firsts[g] + sizes[g]]] = 1
        out[offsets[g]:offsets[g + 1]] = np.packbits(bits, bitorder="little").view("<u2")
    packed = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer((offsets * 2).astype(np.int32)), pa.py_buffer(out)])
    return groups[firsts], sizes, packed


def unpack_bitmaps(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Documents of all bitmaps, one bitmap after another."""
    parts = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8), bitorder="little")).astype("<u2").tobytes()
             if n > _DENSE else b for n, b in zip(sizes.tolist(), bitmaps)]
    return np.frombuffer(b"".join(parts), "<u2")


def segment_postings(links: list[np.ndarray]) -> pa.Table:
    """(pair, plane, size, docs) of one segment from each document's linked pairs.

    Plane -1 holds the documents with the pair; plane k those whose number of further links has binary digit k.
    """
    docs = np.repeat(np.arange(len(links), dtype=np.uint64), [len(x) for x in links])
    entries, times = np.unique((np.concatenate([*links, np.empty(0, np.uint64)]) << np.uint64(16)) | docs, return_counts=True)
    pairs, docs, more = entries >> np.uint64(16), (entries & np.uint64(0xFFFF)).astype(np.int64), times - 1
    parts = []
    for plane in range(-1, int(more.max(initial=0)).bit_length()):
        own = slice(None) if plane < 0 else np.flatnonzero((more >> plane) & 1)
        if len(docs[own]):
            pair, sizes, packed = pack_bitmaps(pairs[own], docs[own])
            parts.append(pa.table([pa.array(pair.astype(np.int64)), pa.array(np.full(len(pair), plane, np.int32)),
                                   pa.array(sizes.astype(np.int32)), packed], ["pair", "plane", "size", "docs"]))
    return pa.concat_tables(parts) if parts else pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.binary())],
                                                          ["pair", "plane", "size", "docs"])


def _whole_schema(table: pa.Table, segment: int) -> Iterator[pa.RecordBatch]:
    """Rows with all columns of the index, the missing ones null, in batches of bounded size."""
    types = {"place": pa.int32(), "groups_sha256": pa.string(), "plane": pa.int32(), "size": pa.int32(), "docs": pa.binary()}
    names = [c.split()[0] for c in _INDEX_SCHEMA.split(", ")]
    for batch in table.to_batches(max_chunksize=50_000):
        n = batch.num_rows
        columns = [pa.array(np.full(n, segment)) if c == "segment" else batch.column(c) if c in table.column_names
                   else pa.nulls(n, types.get(c, pa.int64())) for c in names]
        yield pa.RecordBatch.from_arrays(columns, names)


def write_pair_index(docs: DataFrame, path: str, tokenizer_a: str, tokenizer_b: str) -> None:
    """Encode (doc_id, text) rows by both tokenizers and write one row for each document and each pair's bitmap."""
    def index(batches):
        aligner, segment = pair_aligner(tokenizer_a, tokenizer_b), TaskContext.get().partitionId() << 32
        rows, links, held = [], [], 0

        def finished():
            columns = list(zip(*rows))
            types = [pa.int64()] * 4 + [pa.string()]
            table = pa.table([pa.array(np.arange(len(rows), dtype=np.int32)), *(pa.array(c, t) for c, t in zip(columns, types))],
                             ["place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            yield from _whole_schema(table, segment)
            yield from _whole_schema(segment_postings(links), segment)

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in text_steps(texts, 500_000):
                for doc_id, (*counts, digest, linked) in zip(ids[lo:hi], aligner.align(texts[lo:hi])):
                    if rows and (len(rows) == SEGMENT_DOCS or held + len(linked) > SEGMENT_LINKS):
                        yield from finished()
                        segment, rows, links, held = segment + 1, [], [], 0
                    rows.append((doc_id, *counts, digest))
                    links.append(linked)
                    held += len(linked)
        if rows:
            yield from finished()

    docs.mapInArrow(index, _INDEX_SCHEMA).write.parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, a_id, b_id, n_docs, n_links, best) of every linked pair; ``best`` if no pair of its B id has more links."""
    weight = F.expr("shiftleft(1L, greatest(plane, 0))")
    counts = (index.filter("pair is not null").groupBy("pair")
              .agg(F.sum(F.when(F.col("plane") < 0, F.col("size")).otherwise(0)).alias("n_docs"), F.sum(F.col("size") * weight).alias("n_links")))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    return counts.select("pair", F.shiftright("pair", _ID_BITS).alias("a_id"), b_id.alias("b_id"), "n_docs", "n_links").withColumn(
        "best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")))


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """(segment, place, n_best, count_sum) of the documents with links, summed over their links."""
    def add_up(rows: pa.Table) -> pa.Table:
        sizes, plane = rows.column("size").to_numpy(), rows.column("plane").to_numpy()
        docs = unpack_bitmaps(sizes, rows.column("docs").to_pylist()).astype(np.int64)
        times = np.left_shift(np.int64(1), np.maximum(plane, 0).astype(np.int64))
        places = int(docs.max()) + 1
        sums = np.zeros((2, places), np.int64)
        np.add.at(sums[0], docs, np.repeat(times * rows.column("best").to_numpy().astype(np.int64), sizes))
        np.add.at(sums[1], docs, np.repeat(times * rows.column("n_links").to_numpy(), sizes))
        return pa.table([pa.array(np.full(places, rows.column("segment")[0].as_py())), pa.array(np.arange(places, dtype=np.int32)),
                         pa.array(sums[0]), pa.array(sums[1])], ["segment", "place", "n_best", "count_sum"])

    postings = index.filter("pair is not null").select("segment", "pair", "plane", "size", "docs")
    return (postings.join(counts.select("pair", "n_links", "best"), "pair").drop("pair")
            .groupBy("segment").applyInArrow(add_up, "segment long, place int, n_best long, count_sum long"))


def align_documents(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    ``n_best`` counts the document's links whose pair is linked corpus-wide as often as any pair of its B id;
    ``count_sum`` adds up how often each link's pair is linked corpus-wide.  ``groups_sha256`` is the SHA-256 of the
    groups written as ``a1,a2|b1;a3|b2,b3``, empty for a text without tokens: a null or empty one, and one that a
    tokenizer does not keep byte by byte.  Rows that repeat an id count and are returned each, null ids too; a text
    of any length is encoded whole; other columns are ignored.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/pair-index-{uuid.uuid4().hex}"
    write_pair_index(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")),
                     path, tokenizer_a, tokenizer_b)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(path)
    scores = document_scores(index, pair_counts(index))
    rows = index.filter("pair is null").select("segment", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    return rows.join(scores, ["segment", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
