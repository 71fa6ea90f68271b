"""Exact round trip: each staging table written as a headered CSV export and loaded back with its schema."""

import os

import pytest

from dugout.sources.csv import read_csv
from dugout.sources.schemas import ALL_STAGING, staging_schema
from helpers import assert_same_rows, data_root, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", ALL_STAGING)
def test_csv_round_trip(spark, tmp_dir, folder, table):
    source = spark.read.schema(staging_schema(table)).parquet(os.path.join(data_root(), folder, f"{table}.parquet"))
    export = source.toDF(*[c[1:] if c in ("_2B", "_3B") else c for c in source.columns])
    path = os.path.join(tmp_dir, table)
    (export.write.option("header", True).option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    loaded = read_csv(spark, path, staging_schema(table))
    assert loaded.columns == source.columns
    assert_same_rows(spark_rows(loaded), spark_rows(source))


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_doubled_quotes_and_headers_of_every_file(spark, tmp_dir):
    schema = staging_schema("new_students")
    folder = os.path.join(tmp_dir, "students")
    # Made-up students.
    write(folder, "a.csv", 'sid,fname,lname,dob\nS1,"Ann ""Bo"", Jr.",Lee,2001-02-03\n')
    assert [tuple(r)[:3] for r in read_csv(spark, folder, schema).collect()] == [("S1", 'Ann "Bo", Jr.', "Lee")]
    write(folder, "b.csv", "sid,lname,fname,dob\nS2,Ray,Cy,2001-02-03\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, schema).collect()
