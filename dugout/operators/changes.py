"""Differences between two versions of a table, and bringing a stored table to a new version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.catalog import conform, new_run_id, publish_tables


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, change, old, new) of every key whose row differs: ``insert``, ``delete`` or ``update``.

    ``old`` and ``new`` are structs of the other columns, NULL where the version lacks the key.  Both versions have at most
    one row for each key; more are an error.  NULL equals NULL, in keys and values.  The versions meet in one
    grouping by key, so a key needs no other row to find its own.
    """
    values = [c for c in old.columns if c not in keys]
    sides = [df.select(*keys, F.struct(*values).alias("row"), F.lit(is_new).alias("is_new")) for df, is_new in ((old, False), (new, True))]
    found = sides[0].unionAll(sides[1]).groupBy(*keys).agg(
        *[F.max(F.when(side, F.col("row"))).alias(name) for name, side in (("old", ~F.col("is_new")), ("new", F.col("is_new")))],
        F.greatest(F.count_if("is_new"), F.count_if(~F.col("is_new"))).alias("rows"))
    change = (F.when(F.col("rows") > 1, F.raise_error(F.lit(f"several rows have the same {', '.join(keys)}")).cast("string"))
              .when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    return found.withColumn("change", change).filter("change is not null").select(*keys, "change", "old", "new")


def sync_table(spark: SparkSession, name: str, release: DataFrame, keys: Sequence[str], root: str | None = None) -> DataFrame:
    """Turn the stored table ``name`` into ``release`` and return what changed, stored as ``<name>_changes``.

    Rows are inserted, updated and deleted by writing the new version beside the old one and then pointing the table at
    it, so readers see either version whole.  The report is written first and switched first: a run that is broken off
    leaves the table at its old version, and the next run finds the same changes again.  A run with the
    release that the table already holds reports nothing.
    """
    stored = spark.table(name)
    release = conform(release, stored.schema)
    publish_tables(spark, {f"{name}_changes": table_changes(stored, release, keys), name: release}, root=root, run_id=new_run_id())
    return spark.table(f"{name}_changes")
