"""Nearest neighbours of vectors with an inverted-list index and adaptive dimension scans.

Centroids are fitted on a bounded sample; every vector goes to the list of its nearest centroid.  A query
probes the lists nearest to it.  Within a list, vectors are compared in a randomly rotated space, a block of
columns at a time: a candidate's distance so far estimates its whole distance, and a hypothesis test abandons it
once it is very unlikely to be among the nearest.  Survivors get their exact distance on the original vectors.

How many lists to probe is measured on the sample, against brute force.  Equal vectors are compared once: of
each group only as many of the least ids take part as a result could hold.  Long lists are split in parts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import checkpoint_dir

SAMPLE = 10_000      # vectors the index is fitted on, at most
RECALL = 0.97        # share of true neighbours that probing must find on the sample
PART = 4096          # vectors of a list that are searched in one task
BLOCK = 16           # columns between two tests
SIGNIFICANCE = 2.1   # spread of the distance estimate that a test allows for


@dataclass
class ListIndex:
    centroids: np.ndarray
    probes: int
    rotation: np.ndarray

    def lists_by_distance(self, vectors: np.ndarray) -> np.ndarray:
        """All lists, nearest first, for each vector."""
        return np.argsort((self.centroids ** 2).sum(1) - 2 * vectors @ self.centroids.T, 1, kind="stable")

    def own_list(self, vectors: np.ndarray) -> np.ndarray:
        return ((self.centroids ** 2).sum(1) - 2 * vectors @ self.centroids.T).argmin(1)


def fit_index(sample: np.ndarray, lists: int, neighbours: int = 10, seed: int = 3) -> ListIndex:
    """Centroids by k-means, a random rotation, and the number of probes that reaches ``RECALL``."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0].astype(np.float32)
    lists = max(1, min(lists, len(sample)))
    index = ListIndex(sample[rng.choice(len(sample), lists, replace=False)].copy(), lists, rotation)
    for _ in range(10):
        own = index.own_list(sample)
        for k in range(lists):
            if (own == k).any():
                index.centroids[k] = sample[own == k].mean(0)
    own = index.own_list(sample)
    tests = rng.choice(len(sample), min(300, len(sample)), replace=False)
    far = (sample ** 2).sum(1) - 2 * sample[tests] @ sample.T
    far[np.arange(len(tests)), tests] = np.inf
    true = np.argsort(far, 1)[:, :neighbours]
    place = np.argsort(index.lists_by_distance(sample[tests]), 1)  # how near each list is to each test query
    needed = np.sort(np.take_along_axis(place, own[true], 1).ravel())
    index.probes = int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) + 1 if len(needed) else lists
    return index


def adaptive_scan(query: np.ndarray, rotated: np.ndarray, wanted: int) -> np.ndarray:
    """Rows of ``rotated`` that may be among the ``wanted`` nearest to the rotated query."""
    n, width = rotated.shape
    if n <= wanted:
        return np.arange(n)
    live, done = np.arange(n), min(BLOCK, width)
    partial = ((rotated[:, :done] - query[:done]) ** 2).sum(1)
    first = np.argpartition(partial, wanted - 1)[:wanted]
    limit = ((rotated[first] - query) ** 2).sum(1).max() * (1 + 1e-5)
    while done < width:
        keep = partial <= limit * done / width * (1 + SIGNIFICANCE / np.sqrt(done)) ** 2
        live, partial = live[keep], partial[keep]
        step = slice(done, min(done + BLOCK, width))
        partial = partial + ((rotated[live, step] - query[step]) ** 2).sum(1)
        done = step.stop
    return np.union1d(live[partial <= limit], first)


def _usable(vector: Column) -> Column:
    """True unless a vector is null, all zero, or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's nearest other vectors by Euclidean distance.

    ``is_query`` chooses the queries among the rows.  Unusable vectors, those without an id and those of
    another length than most take no part; rows that repeat an id and a vector count once.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark)}/neighbours-{uuid.uuid4().hex}"
    usable = (vectors.filter(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not widths:
        return spark.createDataFrame([], schema)
    width, total = widths[0]["width"], widths[0]["count"]
    usable = usable.filter(F.size("vector") == width)
    spot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = usable.filter(spot < SAMPLE / total).orderBy("vec_id").select("vector").toArrow().column(0)
    if not len(sample):
        sample = usable.select("vector").limit(SAMPLE).toArrow().column(0)
    index = fit_index(_matrix(sample).astype(np.float32), int(total ** 0.5 / 2), neighbours)

    def assign(batches):
        for batch in batches:
            lists = index.own_list(_matrix(batch.column(1)).astype(np.float32)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.int32())], ["vec_id", "vector", "list"])

    same = Window.partitionBy("vector").orderBy("vec_id")
    kind = usable.schema["vector"].dataType.simpleString()
    (usable.select("vec_id", "vector").dropDuplicates(["vec_id", "vector"])
     .withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= neighbours + 1).drop("copy")
     .mapInArrow(assign, f"vec_id long, vector {kind}, list int").write.parquet(f"{folder}/lists"))
    stored = spark.read.parquet(f"{folder}/lists")
    sizes = {r["list"]: r["count"] for r in stored.groupBy("list").count().collect()}
    parts = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, -(-n // PART))])
    part = F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("list"))).cast("int").alias("part")

    def probe(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            order = index.lists_by_distance(_matrix(batch.column(1)).astype(np.float32))
            held = np.array([sizes.get(k, 0) for k in range(len(index.centroids))])
            rows, lists = [], []
            for i in range(len(order)):  # more lists where the nearest ones hold too few vectors
                enough = int(np.searchsorted(np.cumsum(held[order[i]]), neighbours + 1)) + 1
                chosen = [k for k in order[i][:max(index.probes, enough)].tolist() if held[k]]
                rows += [i] * len(chosen)
                lists += chosen
            taken = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists, pa.int32())], ["query_id", "query", "list"])

    queries = (usable.filter("is_query").select("vec_id", "vector").dropDuplicates(["vec_id", "vector"])
               .mapInArrow(probe, f"query_id long, query {kind}, list int")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.element_at(parts, F.col("list")).cast("int") - 1))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[], [], []]
        if asked.num_rows and held.num_rows:
            ids, original = held.column("vec_id").to_numpy(), _matrix(held.column("vector"))
            rotated = original.astype(np.float32) @ index.rotation
            queries = _matrix(asked.column("query"))
            for query_id, query, turned in zip(asked.column("query_id").to_pylist(), queries, queries.astype(np.float32) @ index.rotation):
                rows = adaptive_scan(turned, rotated, neighbours + 1)
                rows = rows[ids[rows] != query_id]
                far = np.sqrt(((original[rows].astype(np.float64) - query.astype(np.float64)) ** 2).sum(1))
                best = np.lexsort((ids[rows], far))[:neighbours]
                for column, values in zip(out, ([query_id] * len(best), ids[rows][best].tolist(), far[best].tolist())):
                    column += values
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = (queries.groupBy("list", "part").cogroup(stored.withColumn("part", part).groupBy("list", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
