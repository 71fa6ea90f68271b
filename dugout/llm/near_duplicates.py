"""Near-duplicate documents by weighted MinHash.

Documents are multisets of word shingles.  A shingle weighs more the rarer it is in the corpus (TF-IDF with a
narrow range, so that frequent copies stay as similar as their texts are).  Improved consistent weighted
sampling draws ``BANDS * ROWS`` samples of each document; two documents agree in a sample with a probability
equal to their weighted Jaccard similarity.  Documents that agree in all samples of a band meet in a bucket,
where their exact weighted Jaccard similarity is computed.

Steps, none of which gathers a group of unlimited size:

1. Count, for hashed shingles, how many documents have them: a table of fixed size.
2. Draw the samples.  Texts with equal words are copies; one of each stands for them from here on.
3. Buckets of up to ``BUCKET`` texts are compared as they are.  Larger ones are first split by each of the other
   bands and then in pieces that share their first text, which links most of what belongs together.
4. A bucket reports a spanning set of its links, at most one for each text; connected components follow.
5. Large buckets that still hold several components are cut in blocks, and each block is compared with every
   other one unless both lie in the same component.  So every pair that shares a band is linked or compared.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.words import mix, shingle_hashes, word_hashes
from dugout.operators.components import component_roots
from dugout.session import checkpoint_dir

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 10, 3      # texts of similarity 0.8 share a bucket with probability 0.9992
BUCKET = 512
_COUNT_BITS = 16         # hashed document frequencies: 512 kB whatever the corpus
_RANDOM_BITS = 16
_FILTER_BITS = 23        # a 1 MB filter of documents that share a bucket


def _shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text, and how often each occurs."""
    return np.unique(shingle_hashes(word_hashes(text), SHINGLE), return_counts=True)


def shingle_weights(shingles: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights: repetitions count by their logarithm, rarity between 1 and 1.1."""
    return ((1 + np.log(counts)) * rarity[(shingles >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)]).astype(np.float32)


def corpus_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of hashed shingles over all rows, scaled to 1 (in every document) to 1.1."""
    def count(batches):
        seen, n = np.zeros(1 << _COUNT_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                shingles, _ = _shingles(text)
                n += 1
                seen += np.bincount((shingles >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), minlength=len(seen))
        spots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(spots, -1), pa.int32()), pa.array(np.append(seen[spots], n), pa.int64())],
                                         ["spot", "n"])

    found = (docs.select("text").mapInArrow(count, "spot int, n long").groupBy("spot").agg(F.sum("n").alias("n")).toArrow())
    spots, n = found.column(0).to_numpy(), found.column(1).to_numpy()
    total = max(1, int(n[spots < 0].sum()))
    frequency = np.zeros(1 << _COUNT_BITS)
    frequency[spots[spots >= 0]] = n[spots >= 0]
    return 1 + 0.1 * np.clip(1 - np.log1p(frequency) / np.log1p(total), 0, 1)


class WeightedSampler:
    """Improved consistent weighted sampling with tabulated random numbers."""

    def __init__(self, samples: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = 1 << _RANDOM_BITS
        self.factors = rng.integers(0, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.r = rng.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, size)).astype(np.float32)
        self.beta = rng.random(size).astype(np.float32)

    def draw(self, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash for each sample; two weighted sets agree in it as often as they are similar."""
        logs, chosen, levels = np.log(weights), np.zeros(len(self.factors), np.int64), np.zeros(len(self.factors), np.int64)
        for k, factor in enumerate(self.factors):
            spot = ((items * factor) >> np.uint64(64 - _RANDOM_BITS)).astype(np.int64)
            r, beta = self.r[spot], self.beta[spot]
            level = np.floor(logs / r + beta)
            first = np.argmin(self.log_c[spot] - r * (level - beta + 1))
            chosen[k], levels[k] = first, level[first]
        return mix(items[chosen] + levels.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _fingerprint(text: str | None, words: np.ndarray) -> bytes | None:
    if text is None:
        return None
    return hashlib.blake2b(words.tobytes() if len(words) else text.encode("utf-8", "replace"), digest_size=16,
                           person=b"words" if len(words) else b"text").digest()


def sketch_documents(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(doc_id, copy, bands): the fingerprint of a text's words, and its bucket in each band (none without words)."""
    def sketch(batches):
        sampler = WeightedSampler(BANDS * ROWS)
        for batch in batches:
            copies, bands = [], []
            for text in batch.column(1).to_pylist():
                words = word_hashes(text)
                copies.append(_fingerprint(text, words))
                if not len(words):
                    bands.append([])
                    continue
                items, counts = np.unique(shingle_hashes(words, SHINGLE), return_counts=True)
                rows = sampler.draw(items, shingle_weights(items, counts, rarity)).reshape(BANDS, ROWS)
                key = np.arange(1, BANDS + 1, dtype=np.uint64)
                for k in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(copies, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                             ["doc_id", "copy", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, copy binary, bands array<long>")


def similar_in_bucket(ids: list[int], sets: list[bytes], rarity: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect whatever texts of a bucket reach the similarity, directly or through others."""
    items = [np.frombuffer(s, np.uint64) for s in sets]
    distinct = [np.unique(x, return_counts=True) for x in items]
    weights = [shingle_weights(x, n, rarity) for x, n in distinct]
    _, codes = np.unique(np.concatenate([x for x, _ in distinct]), return_inverse=True)
    flat = np.concatenate(weights)
    bounds = np.cumsum([0] + [len(w) for w in weights])
    total = np.add.reduceat(flat, bounds[:-1])
    group, links = np.arange(len(ids)), []
    own = np.zeros(int(codes.max()) + 1, np.float32)
    for i in range(len(ids) - 1):
        if (group == group[i]).all():
            break
        at = slice(bounds[i], bounds[i + 1])
        own[codes[at]] = flat[at]
        rest = slice(bounds[i + 1], None)
        shared = np.add.reduceat(np.minimum(own[codes[rest]], flat[rest]), bounds[i + 1:-1] - bounds[i + 1])
        own[codes[at]] = 0
        near = i + 1 + np.flatnonzero(shared >= similarity * (total[i] + total[i + 1:] - shared) * (1 - 1e-6))
        for j in near:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def _buckets(entries: DataFrame) -> DataFrame:
    """(bucket, member, large) from (bands, member) of all texts.

    Buckets that are not ``large`` have 2 to about ``BUCKET`` members.  Large ones are listed too, besides their parts.
    """
    entries = entries.select("member", "bands", F.posexplode("bands").alias("band", "bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    entries = entries.join(sizes, "bucket")
    whole = entries.select("bucket", "member", (F.col("size") > BUCKET).alias("large"))
    # Each other band splits a large bucket; pairs of bands are taken once.
    parts = (entries.filter(F.col("size") > BUCKET)
             .select("member", "band", "bucket", F.posexplode("bands").alias("other", "value"))
             .filter("other > band").select("member", F.xxhash64("bucket", "value").alias("bucket")))
    parts = parts.join(parts.groupBy("bucket").agg(F.count("*").alias("size"), F.min("member").alias("first"))
                       .filter("size > 1"), "bucket")
    pieces = F.ceil(F.col("size") / (BUCKET // 2))
    parts = parts.withColumn("piece", F.when(F.col("size") <= BUCKET, 0).otherwise(F.pmod(F.xxhash64("member"), pieces)))
    named = F.xxhash64("bucket", "piece").alias("bucket")
    parts = parts.select(named, F.explode(F.array("member", "first")).alias("member")).distinct()
    return whole.unionAll(parts.withColumn("large", F.lit(False)))


def _block_pairs(large: DataFrame, roots: DataFrame) -> DataFrame:
    """(bucket, member): pairs of blocks of large buckets that cover every two members of different components."""
    members = (large.join(roots.withColumnRenamed("vertex", "member"), "member", "left")
               .select("bucket", "member", F.coalesce("root", "member").alias("root")))
    open_ones = members.groupBy("bucket").agg(F.min("root").alias("a"), F.max("root").alias("b")).filter("a < b").select("bucket")
    members = members.join(open_ones, "bucket")
    sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    # Components that fill a block have blocks of their own; the others share blocks.
    half = BUCKET // 2
    shared = sizes.filter(F.col("size") < half).groupBy("bucket").agg(F.sum("size").alias("shared"))
    sizes = sizes.join(shared, "bucket", "left").withColumn("owner", F.when(F.col("size") >= half, F.col("root")))
    count = F.ceil(F.when(F.col("owner").isNull(), F.col("shared")).otherwise(F.col("size")) / half)
    members = (members.join(sizes.select("bucket", "root", "owner", count.alias("blocks")), ["bucket", "root"])
               .select("bucket", "member", "owner", F.pmod(F.xxhash64("member"), "blocks").alias("number"))
               .withColumn("block", F.xxhash64("owner", "number")))
    blocks = members.select("bucket", "block", "owner").distinct()
    other = blocks.select("bucket", F.col("block").alias("block2"), F.col("owner").alias("owner2"))
    pairs = (blocks.join(other, "bucket").filter("block <= block2 and not (owner <=> owner2 and owner is not null)")
             .select("bucket", F.xxhash64("bucket", "block", "block2").alias("pair"), F.explode(F.array_distinct(F.array("block", "block2"))).alias("block")))
    return members.join(pairs, ["bucket", "block"]).select(F.col("pair").alias("bucket"), "member")


def _verified_links(docs: DataFrame, buckets: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """(src, dst): links between similar texts of each bucket."""
    # A filter of fixed size spares most documents that share no bucket the way through the join.
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS))
    bits = (buckets.select(F.col("member").alias("doc_id")).select((spot + 1).alias("spot"))  # bitmaps count from 1
            .groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
            .collect())
    shared = np.zeros(1 << _FILTER_BITS, bool)
    for r in bits:
        found = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
        shared[(r.part - 1) * len(found):r.part * len(found)] = found[:len(shared) - (r.part - 1) * len(found)]
    packed = np.packbits(shared)

    def shingles(batches):
        shared = np.unpackbits(packed).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(shared[batch.column(2).to_numpy()]))
            sets = [shingle_hashes(word_hashes(t), SHINGLE).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["member", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        rows = dict(zip(table.column("member").to_pylist(), table.column("shingles").to_pylist()))
        ids = sorted(rows)
        links = similar_in_bucket(ids, [rows[i] for i in ids], rarity, similarity) if len(ids) > 1 else []
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in range(2)], ["src", "dst"])

    sets = (docs.filter("doc_id is not null").select("doc_id", "text", spot.alias("spot"))
            .mapInArrow(shingles, "member long, shingles binary"))
    found = buckets.join(sets, "member").groupBy("bucket").applyInArrow(compare, "src long, dst long")
    return found.distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """(doc_id, class_id) for every row: the least id among the documents it is linked to, directly or not.

    Texts with equal words are copies.  Texts without words are copies if they are equal; a null text is like no
    other.  Rows that repeat an id share its class, and rows with a null id get a null class.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/near-duplicates-{uuid.uuid4().hex}"
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rarity = corpus_rarity(docs)
    sketch_documents(docs, rarity).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    known = sketches.filter("doc_id is not null")

    copies = known.filter("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("member"))
    first = known.join(copies.select(F.col("member").alias("doc_id"), "copy"), ["doc_id", "copy"], "left_semi")
    first = first.groupBy(F.col("doc_id").alias("member"), "copy").agg(F.first("bands").alias("bands")).drop("copy")
    _buckets(first).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    _verified_links(docs, buckets.filter("not large").drop("large"), rarity, similarity).write.parquet(f"{folder}/links")
    links = spark.read.schema("src long, dst long").parquet(f"{folder}/links")
    roots = component_roots(links)
    large = buckets.filter("large").drop("large")
    if not large.isEmpty():
        _block_pairs(large, roots).write.parquet(f"{folder}/blocks")
        blocks = spark.read.schema("bucket long, member long").parquet(f"{folder}/blocks")
        if not blocks.isEmpty():
            _verified_links(docs, blocks, rarity, similarity).write.parquet(f"{folder}/more-links")
            roots = component_roots(links.unionAll(spark.read.schema("src long, dst long").parquet(f"{folder}/more-links")))

    classes = (copies.join(roots.withColumnRenamed("vertex", "member"), "member", "left")
               .select("copy", F.coalesce("root", "member").alias("class_id")))
    by_id = (known.join(classes, "copy", "left").groupBy("doc_id")
             .agg(F.coalesce(F.min("class_id"), F.col("doc_id")).alias("class_id")))
    return sketches.select("doc_id").join(by_id, "doc_id", "left")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their class; one row where an id is repeated, all rows without an id."""
    classes = near_duplicate_classes(docs, similarity, id_col, text_col)
    first = classes.filter("doc_id = class_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text"))
    numbered = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))  # any column names may occur in ``docs``
    kept = rows.join(first, "doc_id", "left_semi").withColumn("number", numbered).filter("number = 1").select("row.*")
    return kept.unionByName(docs.filter(F.col(id_col).isNull()))
