"""Ranked lexical search: short posting lists are summed first, long ones are skipped through.

Documents are indexed in segments, one row each, with posting lists of the terms that the queries use.  In a
segment, the lists of a query's rare terms are short; they are added up term by term, which gives one
accumulated list with a score for each document in it.  From then on that list is treated like the list of
any other term: it has documents in ascending order and a bound, its highest score.  The lists are
ordered by their bounds.  Documents that are only in lists whose bounds together cannot reach the tenth-best score
so far are skipped; the others are looked up list by list, and dropped as soon as what is left cannot lift them
over it.  A task carries its best documents from segment to segment, so most long lists are hardly read.

Scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.encoding import text_steps
from dugout.llm.words import batch_word_hashes
from dugout.session import checkpoint_dir

SEGMENT_DOCS, SEGMENT_POSTINGS = 1 << 14, 2_000_000
SHORT = 16              # a list is short if it holds at most one in so many documents of its segment
QUERY_CHARS = 4_000_000  # queries answered in one pass over the documents

_INDEX_SCHEMA = ("n_docs long, n_words long, terms array<int>, sizes array<int>, doc_ids binary, lengths binary, "
                 "docs binary, times binary")


class Queries(NamedTuple):
    """A block of queries: their ids, all their terms' hashes in order, and each query's terms as places there."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Queries of (query_id, text) in blocks of bounded size.  Texts that share an id are one query."""
    def block(texts: dict) -> Queries:
        words, bounds = batch_word_hashes([" ".join(t) for t in texts.values()])
        hashes = np.unique(words)
        return Queries(list(texts), hashes, [np.searchsorted(hashes, np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])

    texts, size = {}, 0
    for row in queries.filter("text is not null").sort("query_id").toLocalIterator():
        if size > QUERY_CHARS and row.query_id not in texts:
            yield block(texts)
            texts, size = {}, 0
        texts.setdefault(row.query_id, []).append(row.text)
        size += len(row.text)
    if texts:
        yield block(texts)


def write_term_index(docs: DataFrame, hashes: np.ndarray, path: str) -> None:
    """One row for each segment of (doc_id, text): its documents' ids and lengths, and the lists of the given terms."""
    def index(batches):
        ids, lengths, entries, held = [], [], [], 0

        def segment():
            found, times = np.unique(np.concatenate(entries), return_counts=True)
            terms, firsts = np.unique(found >> 32, return_index=True)
            sizes = np.diff(np.append(firsts, len(found)))
            blobs = (np.array(ids, "<i8"), np.array(lengths, "<i8"), (found & 0xFFFFFFFF).astype("<u4"), times.astype("<i4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([np.count_nonzero(blobs[1])]), pa.array([int(blobs[1].sum())]),
                 pa.array([terms.astype(np.int32)]), pa.array([sizes.astype(np.int32)]),
                 *(pa.array([b.tobytes()], pa.binary()) for b in blobs)],
                ["n_docs", "n_words", "terms", "sizes", "doc_ids", "lengths", "docs", "times"])

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in text_steps(texts):
                if ids and (len(ids) + hi - lo > SEGMENT_DOCS or held > SEGMENT_POSTINGS):
                    yield segment()
                    ids, lengths, entries, held = [], [], [], 0
                words, bounds = batch_word_hashes(texts[lo:hi])
                terms = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                used = np.flatnonzero(hashes[terms] == words)
                places = np.repeat(np.arange(len(ids), len(ids) + hi - lo), np.diff(bounds))
                entries.append((terms[used] << 32) | places[used])
                ids += doc_ids[lo:hi]
                lengths += np.diff(bounds).tolist()
                held += len(used)
        if ids:
            yield segment()

    docs.mapInArrow(index, _INDEX_SCHEMA).write.parquet(path)


def posting_scores(times: np.ndarray, lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What an occurrence count is worth in a document of so many words, before the term's weight."""
    shape = 10 + (90 * lengths * n_docs) // n_words
    return (1_000_000_000 * times) // (1000 * times + 8 * shape)


def term_weight(n_docs: int, found_in: int) -> int:
    """How much a term counts that is in ``found_in`` of ``n_docs`` documents."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in + 1)))


def best_in_segment(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, top: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of one segment that can be among the ``top`` ones, given that so many have ``reached``.

    ``lists`` holds the query's (documents in ascending order, scores above 0) by term.
    """
    short = [x for x in lists if len(x[0]) * SHORT <= n_docs]
    iterators = [x for x in lists if len(x[0]) * SHORT > n_docs]
    if short:  # the sums stay far below 2**53, so floating-point addition is exact
        sums = np.bincount(np.concatenate([d for d, _ in short]), np.concatenate([s for _, s in short])).astype(np.int64)
        docs = np.flatnonzero(sums)
        iterators.append((docs, sums[docs]))
    for _, scores in iterators:  # ``top`` documents have at least their scores of a single list
        if len(scores) >= top:
            reached = max(reached, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
    iterators.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([int(s.max()) for _, s in iterators])
    skipped = int(np.searchsorted(bounds, reached, "left"))  # documents in these lists alone stay below
    total = np.zeros(n_docs, np.int64)
    for docs, scores in iterators[skipped:]:
        total[docs] += scores
    found = np.flatnonzero(total)
    for i in range(skipped - 1, -1, -1):
        found = found[total[found] + bounds[i] >= reached]
        if not len(found):
            break
        docs, scores = iterators[i]
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        total[found] += np.where(docs[at] == found, scores[at], 0)
    found = found[total[found] >= reached]
    return found, total[found]


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents for each query, equal scores by ascending doc_id.

    Terms are runs of digits, letters and non-ASCII characters; A-Z count as a-z.  Terms are compared by 64-bit hashes.
    Null and empty texts have no terms, so they are never found; queries without terms, and tables without rows, give
    no rows.  Rows that repeat an id are ranked each, rows without an id take no part, and query texts that share an id
    are one query.  Texts of any length are read whole; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).filter("doc_id is not null")
    queries = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).cast("string").alias("text"))
    kind = queries.schema["query_id"].dataType.simpleString()
    found = None
    for block in query_blocks(queries):
        if len(block.hashes):
            part = _search_block(docs, block, top, kind)
            found = part if found is None else found.unionAll(part)
    if found is None:
        return spark.createDataFrame([], f"{query_id_col} {kind}, rank int, doc_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", ranked).filter(F.col("rank") <= top)
            .select(F.col("query_id").alias(query_id_col), "rank", "doc_id", "score"))


def _search_block(docs: DataFrame, block: Queries, top: int, kind: str) -> DataFrame:
    """(query_id, doc_id, score): each task's best documents for each query of the block."""
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/term-index-{uuid.uuid4().hex}"
    write_term_index(docs, block.hashes, path)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(path)
    n_docs, n_words = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.zeros(len(block.hashes), np.int64)
    counted = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes").alias("n"))
    for term, n in counted.collect():  # at most one row for each term of the block
        weights[term] = term_weight(n_docs, n)
    ids, terms = block.ids, block.terms

    def score(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in terms]
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
                places = np.frombuffer(row["docs"], "<u4").astype(np.int64)
                own, sizes = np.array(row["terms"], np.int64), np.array(row["sizes"], np.int64)
                scores = np.repeat(weights[own], sizes) * posting_scores(
                    np.frombuffer(row["times"], "<i4").astype(np.int64), lengths[places], n_docs, n_words)
                ends = np.zeros(len(weights) + 1, np.int64)
                ends[own + 1] = sizes
                ends = np.cumsum(ends)
                for q, used in enumerate(terms):
                    lists = [(places[a:b], scores[a:b]) for a, b, w in zip(ends[used].tolist(), ends[used + 1].tolist(), weights[used].tolist())
                             if b > a and w]
                    if not lists:
                        continue
                    held_ids, held = best[q]
                    found, own_scores = best_in_segment(lists, len(doc_ids), top, int(held[-1]) if len(held) == top else 1)
                    held_ids, held = np.concatenate([held_ids, doc_ids[found]]), np.concatenate([held, own_scores])
                    order = np.lexsort((held_ids, -held))[:top]
                    best[q] = held_ids[order], held[order]
        numbers = np.repeat(np.arange(len(best)), [len(s) for _, s in best])
        yield pa.RecordBatch.from_arrays([pa.array([ids[q] for q in numbers], pa_kind), pa.array(np.concatenate([d for d, _ in best])),
                                          pa.array(np.concatenate([s for _, s in best]))], ["query_id", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_schema
    schema = spark.createDataFrame([], f"query_id {kind}, doc_id long, score long").schema
    pa_kind = to_arrow_schema(schema).field("query_id").type
    return index.select("doc_ids", "lengths", "docs", "times", "terms", "sizes").mapInArrow(score, schema)
