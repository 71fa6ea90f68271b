"""Joining texts that differ in one character, without comparing every text with every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_variants(texts: DataFrame, column: str) -> DataFrame:
    """Each text with hashes of itself and of what is left when one of its characters is removed."""
    c = F.col(column)
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)),
                          lambda i: F.xxhash64(F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))))
    variants = F.when(F.length(c) > 0, F.concat(F.array(F.xxhash64(c)), shorter)).otherwise(F.array(F.xxhash64(c)))
    return texts.select(column, F.explode(F.array_distinct(variants)).alias("variant"))


def within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """(a, b, distance) of texts of two one-column tables that are equal (0) or one edit apart (1).

    An edit inserts, deletes or replaces one code point.  Two texts so near share a variant: the text itself or the
    text without one character.  They meet on the variants' hashes and are then compared exactly.  Only texts
    that are spelled almost alike can share a variant, so no join key gathers many distinct texts.  Repeated texts are
    compared once; NULL is near nothing.
    """
    a, b = (_with_variants(t.toDF(name).filter(F.col(name).isNotNull()).distinct(), name) for t, name in ((left, "a"), (right, "b")))
    pairs = a.join(b, "variant").select("a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", 1).cast("long")).filter("distance >= 0")
