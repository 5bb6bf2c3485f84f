"""Readers for the raw race tables.

Tables live in one folder, one table per ``<name>.parquet`` (or ``<name>.csv``)
path.  Parquet is read with the declared schema, so only the needed columns
reach the scan.  CSV is read as text and converted with ``try_cast``: in the
source files a missing value is the literal ``\\N``, which must become null in
numeric columns but stay as written in text columns.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists
from .schemas import RAW_TABLES, schema_of


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(data_dir, f"{name}.{fmt}")


def table_format(spark: SparkSession, data_dir: str) -> str:
    """The format of a folder's raw tables: CSV if its results are there as CSV only."""
    only_csv = not path_exists(spark, table_path(data_dir, "race_results")) and path_exists(
        spark, table_path(data_dir, "race_results", "csv"))
    return "csv" if only_csv else "parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = schema_of(name)
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_by_header(spark, path, schema)
    raise ValueError(f"unsupported table format: {fmt}")


class MissingColumnError(ValueError):
    """A CSV file's header lacks a needed column."""


def read_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the columns of ``schema`` from headed CSV.  They are found by their
    names in the header, wherever they stand; other columns, such as an unnamed
    index, are ignored.  Empty fields are null."""
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    missing = [name for name in schema.names if name not in raw.columns]
    if missing:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")
    return raw.select([_typed_text(f) for f in schema.fields])


def is_joined_csv(source: str) -> bool:
    """Whether a data source is one CSV of joined entries, not a folder of raw tables."""
    return source.rstrip("/").endswith(".csv")


def _typed_text(field: T.StructField):
    column = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return column.alias(field.name)
    number = F.when(column == F.lit("\\N"), F.lit(None)).otherwise(F.trim(column))
    if isinstance(field.dataType, T.IntegralType):
        # Writers turn whole numbers into 3.0 once a column has gaps; a decimal
        # keeps 64-bit ids exact.
        exact = number.try_cast("decimal(38,6)")
        number = F.when(exact == F.floor(exact), exact)
    return number.try_cast(field.dataType).alias(field.name)


@dataclass(frozen=True)
class RaceTables:
    """The six raw tables an entry-building job reads."""

    race_results: DataFrame
    races: DataFrame
    qualifying: DataFrame
    drivers: DataFrame
    constructors: DataFrame
    circuits: DataFrame


def read_race_tables(spark: SparkSession, data_dir: str, fmt: str | None = None,
                     results: DataFrame | None = None) -> RaceTables:
    """Read all raw tables, in the folder's own format unless ``fmt`` names one;
    ``results`` replaces the race_results table if given."""
    fmt = fmt or table_format(spark, data_dir)
    frames = {name: read_table(spark, data_dir, name, fmt) for name in RAW_TABLES
              if not (name == "race_results" and results is not None)}
    if results is not None:
        frames["race_results"] = results
    return RaceTables(**frames)


def input_fingerprint(spark: SparkSession, data_dir: str, tables=RAW_TABLES, fmt: str | None = None) -> str:
    """Digest of the input files' paths, sizes and modification times.

    Only file metadata is listed (the file contents are never read), so a
    stored table built from these inputs can be recognised cheaply.
    """
    if is_joined_csv(data_dir):
        paths = [data_dir]
    else:
        paths = [table_path(data_dir, name, fmt or table_format(spark, data_dir)) for name in tables]
    digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    files = spark.read.format("binaryFile").load(paths).agg(
        F.count(F.lit(1)), F.sum("length"), F.sum(digest), F.sum(digest % 1_000_003 * F.col("length"))).first()
    return hashlib.sha1(repr([str(value) for value in files]).encode("utf-8")).hexdigest()
