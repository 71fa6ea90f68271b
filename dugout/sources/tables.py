"""Reading staging tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.sources.schemas import STAGING_DDL


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one staging table.  Projections and filters applied later reach the scan.

    Staging tables are read with their declared schema, so no job is spent
    inferring it from file footers (which, over many files, is a scan of its own).
    """
    reader = spark.read
    if table in STAGING_DDL:
        reader = reader.schema(STAGING_DDL[table])
    return reader.parquet(table_path(data_dir, table))


class Staging:
    """Lazy accessor for the staging tables under one folder: ``Staging(spark, d).batting``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return read_table(self.spark, self.data_dir, table)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
