"""Streaming jobs: each runs (or resumes) its stream over the arriving results
until nothing is left to process, then returns the table it keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import rule_reports as rr
from ..plans.training import training_run
from ..sources.schemas import ENTRY_COLUMNS

FORM_OUTPUT = ("year", "round", "driverId", "driver_points_lN", "team_points_lN", "driver_podiumrate_lN",
               "team_podiumrate_lN", "masked")


# Reference SQL (DuckDB) for the two split tables, over the raw tables: what
# the streams must hold once every result has arrived.
STREAM_SPLIT_COUNTS_SQL = f"SELECT split, n, positives FROM ({rr.SPLIT_SUMMARY_SQL}) AS summary"
STREAM_GRID_RULE_METRICS_SQL = rr.GRID_RULE_BY_SPLIT_SQL
