"""Readers and sinks: CSV raw tables read like their Parquet copies, and the
clean-entry CSV export reads back exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from podiumcast.sources import sinks
from podiumcast.sources.readers import MissingColumnError, read_table
from podiumcast.sources.schemas import RAW_TABLES, entry_schema
from row_checks import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", RAW_TABLES)
def test_csv_tables_read_like_parquet(spark, small_dir, name):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    parquet = read_table(spark, small_dir, name)
    # source files spell a missing value \N, also in numeric columns
    (parquet.write.option("header", True).option("nullValue", "\\N").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(folder, f"{name}.csv")))
    from_csv = read_table(spark, folder, name, fmt="csv")
    assert from_csv.schema == parquet.schema
    assert_same_rows(spark_rows(from_csv), spark_rows(parquet))


def test_csv_columns_are_found_by_their_names(spark, tmp_path):
    # made-up rows with an unnamed index in front, a column too many and a line break
    (tmp_path / "constructors.csv").write_text(
        ',name,extra,constructorId,url,nationality,constructorRef\n0,"Two\nLines",x,7,u,"A ""B"", C",two\n')
    row = read_table(spark, str(tmp_path), "constructors", "csv").first()
    assert row.asDict() == {"constructorId": 7, "constructorRef": "two", "name": "Two\nLines", "nationality": 'A "B", C', "url": "u"}
    (tmp_path / "circuits.csv").write_text("circuitId,name\n1,Ring\n")
    with pytest.raises(MissingColumnError, match="country"):
        read_table(spark, str(tmp_path), "circuits", "csv")


def test_csv_export_round_trip_keeps_nulls_and_empty_text(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-export-")
    schema = entry_schema()
    row = {f.name: None for f in schema.fields}
    # made-up rows: quotes, commas, an empty name and a missing one
    first = dict(row, resultId=1, name='Grand "Prix", Long', circuit_name="", points=1.5)
    second = dict(row, resultId=2, name=None, circuit_name="Ring\r\nNorth\nSouth", points=None)
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in (first, second)], schema)
    path = os.path.join(folder, "entries.csv")
    path = sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, schema)
    assert_same_rows(spark_rows(back), spark_rows(df), ["resultId"])
