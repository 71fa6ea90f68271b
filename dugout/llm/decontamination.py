"""Benchmark decontamination by winnowing, with DataFrame operations only.

Texts are sequences of words.  Every run of ``GRAM`` words is hashed, and of each ``PICK`` neighbouring hashes
the least one is kept as a fingerprint.  Two texts that share ``GRAM + PICK - 1`` words in a row therefore share
a fingerprint.  Fingerprints of documents and benchmark items are joined; in the documents that match, the
hits are extended to exact runs of words.

Computed arrays are exploded with ``explode_outer``: for a plain explode, Spark adds a filter on the array's size
that would compute the words anew for every place in a text.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import checkpoint_dir

WINDOW = 10
GRAM, PICK = 5, 6
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for a null text."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, _GAP), ""), F.array().cast("array<string>"))


def _starts(items: Column, length: int) -> Column:
    """Places where a run of ``length`` items starts, from 0."""
    return F.when(F.size(items) >= length, F.sequence(F.lit(0), F.size(items) - length)).otherwise(F.array().cast("array<int>"))


def run_hashes(hashes: Column, length: int) -> Column:
    """A hash of every run of ``length`` word hashes."""
    return F.transform(_starts(hashes, length), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(length)]))


def _with_fingerprints(texts: DataFrame) -> DataFrame:
    """Add ``prints``, the distinct winnowed fingerprints of ``hashes``."""
    return (texts.withColumn("runs", run_hashes(F.col("hashes"), GRAM))
            .withColumn("prints", F.array_distinct(F.transform(
                _starts(F.col("runs"), PICK), lambda i: F.least(*[F.get(F.col("runs"), i + k) for k in range(PICK)]))))
            .drop("runs"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, in which no window of a benchmark item occurs."""
    found = contaminated_documents(docs, benchmark, id_col, text_col).filter("n_hit > 0")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))  # any column names may occur in ``docs``
    return rows.join(found.select("key").distinct(), "key", "left_anti").select("row.*")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, key, n_words, n_hit, items) for every row of ``docs``; ``key`` is a hash of its id and text.

    A window is ``WINDOW`` words in a row of a benchmark item, or all words of a shorter one.  ``n_hit`` counts
    the document's words inside any occurrence of a window and ``items`` lists, sorted as strings, the ids of
    items with occurring windows.  A null or wordless text has no words and no hits.  Repeated rows are each
    reported; items with a null id count for hits and are not listed.  Texts of any length are searched whole, and other
    columns are ignored.
    """
    folder = f"{checkpoint_dir(docs.sparkSession)}/decontamination-{uuid.uuid4().hex}"
    doc_id, text = F.col(id_col), F.col(text_col)
    keys = [F.xxhash64(doc_id, text).alias("key"), F.hash(text, doc_id).alias("check")]
    hashed = F.transform(F.col("words"), lambda w: F.xxhash64(w))

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("hashes", hashed)
    short = [r.n for r in items.filter(F.size("words") < WINDOW).select(F.size("words").alias("n")).distinct().collect()]

    (_with_fingerprints(docs.select(doc_id.alias("doc_id"), *keys, words_of(text).alias("words")).withColumn("hashes", hashed))
     .select("doc_id", "key", "check", F.size("words").alias("n_words"), "prints").write.parquet(f"{folder}/prints"))
    prints = docs.sparkSession.read.parquet(f"{folder}/prints")

    wanted = _with_fingerprints(items.select("hashes")).select(F.explode_outer("prints").alias("print")).distinct()
    found = prints.select("key", "check", F.explode("prints").alias("print")).join(wanted, "print", "left_semi").select("key", "check")
    for n in short:  # an item shorter than a window is looked up whole
        wanted = items.filter(F.size("words") == n).select(F.explode_outer(run_hashes(F.col("hashes"), n)).alias("run")).distinct()
        runs = docs.select(*keys, words_of(text).alias("words")).select("key", "check", hashed.alias("hashes"))
        found = found.unionAll(runs.select("key", "check", F.explode_outer(F.array_distinct(run_hashes(F.col("hashes"), n))).alias("run"))
                               .join(wanted, "run", "left_semi").select("key", "check"))

    # Extend the hits: all windows of the matching documents against those of the items, word for word.
    def windows(length: int) -> Column:
        return F.transform(_starts(F.col("words"), length), lambda i: F.struct(
            F.lit(length).alias("length"), i.alias("at"), F.array_join(F.slice("words", i + 1, length), " ").alias("window")))

    wanted = items.select("item", F.least(F.size("words"), F.lit(WINDOW)).alias("length"), "words")
    wanted = wanted.select("item", "length", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("at"), "words")
    wanted = wanted.select("item", "length", F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ").alias("window"))
    wanted = wanted.groupBy("length", "window").agg(F.collect_set("item").alias("items"))
    matching = (docs.select(*keys, text.alias("text")).join(found.distinct(), ["key", "check"], "left_semi")
                .dropDuplicates(["key", "check"]).select("key", "check", words_of(F.col("text")).alias("words")))
    spots = F.flatten(F.array(*[windows(n) for n in (*short, WINDOW)]))
    (matching.select("key", "check", F.explode_outer(spots).alias("spot")).select("key", "check", "spot.*")
     .join(wanted, ["length", "window"]).drop("window").write.parquet(f"{folder}/hits"))
    hits = docs.sparkSession.read.parquet(f"{folder}/hits")
    covered = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1))
    n_hit = hits.select("key", "check", covered.alias("word")).distinct().groupBy("key", "check").agg(F.count("*").alias("n_hit"))
    listed = (hits.select("key", "check", F.explode("items").alias("item")).distinct()
              .groupBy("key", "check").agg(F.array_sort(F.collect_list("item")).alias("items")))
    result = n_hit.join(listed, ["key", "check"], "left")
    return (prints.select("doc_id", "key", "check", "n_words").join(result, ["key", "check"], "left")
            .select("doc_id", "key", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
