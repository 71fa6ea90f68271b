"""Loading headered CSV exports into staging tables.

Header names are sanitized the way the warehouse stores them: characters
outside letters, digits and ``_`` become ``_`` and a leading digit gets a
leading ``_`` (``2B`` -> ``_2B``).  An empty field is NULL, while a quoted
empty string (``""``) stays an empty string, as warehouse CSV loads treat them;
the text ``NA`` is a value (a league), never NULL; text is not trimmed.  Files
are parsed in FAILFAST mode, so a malformed row fails the load instead of
being dropped, and so does a file whose header differs from the first one's.
A quote inside a quoted field is doubled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StructField, StructType

from dugout.sources.catalog import new_run_id, publish_tables
from dugout.sources.schemas import staging_schema


def sanitize_name(name: str) -> str:
    clean = re.sub(r"[^0-9A-Za-z_]", "_", name.strip())
    return f"_{clean}" if clean[:1].isdigit() else clean


# Token that marks NULL besides an empty unquoted field.  Spark would also turn
# a quoted "" into NULL if the token were the empty string, so the token is a
# character that never occurs in the exports (NUL).
NULL_TOKEN = "\u0000"


def _reader(spark: SparkSession, multiline: bool):
    return (spark.read.option("header", True).option("mode", "FAILFAST").option("nullValue", NULL_TOKEN)
            .option("emptyValue", "").option("escape", '"').option("multiLine", multiline).option("encoding", "UTF-8"))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The sanitized header names of a CSV export (reads only its first record)."""
    return [sanitize_name(c) for c in _raw_header(spark, path)]


def _raw_header(spark: SparkSession, path: str) -> list[str]:
    return _reader(spark, False).option("inferSchema", False).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a headered CSV export.

    With ``schema`` the header must match the declared names after
    sanitizing, and each column is parsed with its declared type (no inference
    pass).  Without it, types are inferred and 32-bit integers are widened to
    bigint.
    """
    if schema is not None:
        raw = _raw_header(spark, path)
        header = [sanitize_name(c) for c in raw]
        declared = [f.name for f in schema.fields]
        if header != declared:
            raise ValueError(f"CSV header {header} does not match the declared columns {declared}")
        named = StructType([StructField(n, f.dataType) for n, f in zip(raw, schema.fields)])
        # Without enforcement Spark compares every file's header with these names.
        return _reader(spark, multiline).schema(named).option("enforceSchema", False).csv(path).toDF(*declared)
    df = _reader(spark, multiline).option("inferSchema", True).csv(path)
    df = df.toDF(*[sanitize_name(c) for c in df.columns])
    return df.select(*[
        F.col(f.name).cast(LongType()) if isinstance(f.dataType, (IntegerType, ShortType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def load_staging(spark: SparkSession, files: Mapping[str, str], database: str,
                 root: str | None = None, multiline: bool = False) -> DataFrame:
    """Load each staging table from its CSV export, replacing all of them together.

    ``files`` maps a staging table name (e.g. ``batting``) to its CSV path.
    Every file is parsed and written before any catalog entry changes, so a
    malformed file leaves all staging tables as they were.  Returns
    (table_name, rows) of the loaded tables.
    """
    frames = {f"{database}.{t}": read_csv(spark, p, staging_schema(t), multiline) for t, p in files.items()}
    publish_tables(spark, frames, root=root, run_id=new_run_id())
    parts = [spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in files]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
