"""Writing tables, typed sinks and text snapshots.

Tables are published as external Parquet tables in the session catalog.  Each
publication writes every table of a job to a fresh folder named for the run,
and only after all of them are written does it point the catalog entries at
the new folders.  A failed job therefore leaves every table as it was, a rerun
on the same input gives the same tables, and readers of the previous version
are never disturbed.  Folders of earlier runs are left in place; those that no
table points to any more can be deleted by whoever runs the jobs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.session import warehouse_dir


def new_run_id() -> str:
    return time.strftime("%Y%m%d%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def _fs_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_root(spark: SparkSession, root: str | None) -> str:
    return (root or f"{warehouse_dir(spark).rstrip('/')}/dugout").rstrip("/")


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the declared columns in order, each cast to its declared type."""
    fields = _ddl_fields(schema) if isinstance(schema, str) else [(f.name, f.dataType.simpleString())
                                                                   for f in schema.fields]
    current = dict(df.dtypes)
    exprs = []
    for name, dtype in fields:
        q = "`" + name.replace("`", "``") + "`"
        exprs.append(q if current.get(name) == dtype else f"CAST({q} AS {dtype}) AS {q}")
    return df.selectExpr(*exprs)


def _ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL string such as ``"a string, b bigint"``."""
    out = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(None, 1)
        out.append((name.strip("`"), dtype.strip().lower()))
    return out


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str | None = None,
                   run_id: str | None = None,
                   buckets: Mapping[str, tuple[int, list[str]]] | None = None) -> dict[str, str]:
    """Write each ``database.table`` -> DataFrame, then swap all catalog entries.

    ``buckets`` optionally maps a table name to (bucket count, key columns):
    that table is written hash-bucketed and sorted by the keys, so later joins
    and groupings on the keys read it already co-partitioned, with no
    exchange.  Returns the folder each table was written to.  If any write
    fails, the folders and catalog entries made by this call are removed and
    the error is raised before any published entry changes.

    A table whose columns and buckets stay as they are is pointed at its new
    folder in one step, so readers always find it.  A changed one is replaced.
    Only external tables are replaced: a managed one would lose its data.
    """
    base = table_root(spark, root)
    run = run_id or new_run_id()
    staged: dict[str, tuple[str, str]] = {}
    try:
        for name, df in tables.items():
            database, table = name.split(".", 1)
            ensure_database(spark, database)
            if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is not an external table; it is not replaced")
            path = f"{base}/{database}/{table}/v{run}"
            if path_exists(spark, path):
                raise ValueError(f"{path} already exists")
            entry = f"{database}.`{table}__v{run.replace('-', '_')}`"
            staged[name] = path, entry
            writer = df.write.format("parquet").option("path", path)
            if name in (buckets or {}):
                count, keys = buckets[name]
                writer = writer.bucketBy(count, *keys).sortBy(*keys)
            writer.saveAsTable(entry)
    except Exception:
        for path, entry in staged.values():
            spark.sql(f"DROP TABLE IF EXISTS {entry}")
            _fs_delete(spark, path)
        raise
    for name, (path, entry) in staged.items():
        # The tables are external, so dropping an entry keeps its folder.
        if spark.catalog.tableExists(name) and _layout(spark, name) == _layout(spark, entry):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"DROP TABLE {entry}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"ALTER TABLE {entry} RENAME TO {name}")
    return {name: path for name, (path, _) in staged.items()}


def _layout(spark: SparkSession, name: str) -> tuple:
    """Columns and buckets of a stored table."""
    details = spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    buckets = [(r.col_name, r.data_type) for r in details if r.col_name in ("Num Buckets", "Bucket Columns", "Sort Columns")]
    return spark.table(name).schema, buckets


def publish_views(spark: SparkSession, views: Mapping[str, str]) -> None:
    """Publish each query text as the lasting view ``database.view``, replacing an earlier one.

    Other sessions of the same catalog can read the views; each use reads the
    stored tables that the text names.
    """
    for name, query in views.items():
        ensure_database(spark, name.split(".", 1)[0])
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def write_snapshot(df: DataFrame, path: str) -> None:
    """One JSON record per line, NULL fields written out; the folder must be new."""
    df.write.option("ignoreNullFields", "false").json(path)


def snapshot_root(spark: SparkSession, job: str, root: str | None = None, run_id: str | None = None) -> str:
    return f"{table_root(spark, root)}/snapshots/{job}/{run_id or new_run_id()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def create_table(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> str:
    """Create ``database.table`` from ``df``; fail if the table already exists (never replaces)."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    return publish_tables(spark, {name: df}, root=root)[name]


def update_table(spark: SparkSession, name: str, assignments: dict, where=None,
                 root: str | None = None) -> DataFrame:
    """``UPDATE name SET col = expr [WHERE predicate]`` by rewriting the table.

    Rows where ``where`` is false or NULL keep their values; a column the table
    lacks is added, NULL on the rows the predicate does not select.  The new
    version is written to a fresh folder and then swapped in, so the table can
    be read while it is rewritten.  Several assignments read the row as it was
    before the update.
    """
    current = spark.table(name)
    cols = current.columns
    exprs = {}
    for column, expr in assignments.items():
        value = expr if where is None else F.when(F.coalesce(where, F.lit(False)), expr)
        if where is not None and column in cols:
            value = value.otherwise(F.col(column))
        exprs[column] = value
    updated = current.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in cols],
                             *[exprs[c].alias(c) for c in exprs if c not in cols])
    publish_tables(spark, {name: updated}, root=root)
    return spark.table(name)
