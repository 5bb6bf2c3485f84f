"""Input drift against its reference SQL and on small made-up features."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podiumcast.plans import drift
from podiumcast.plans.rule_reports import EmptySplitError
from row_checks import assert_same_rows, duck_for, duck_rows, spark_rows


def test_matches_reference_sql(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duck_for(small)
    try:
        expected = duck_rows(con, drift.INPUT_DRIFT_SQL)
    finally:
        con.close()
    assert_same_rows(spark_rows(drift.input_drift(spark, small)), expected, ["year", "input"])


def test_new_and_missing_values_count(spark):
    # made up for this test: two training rows, then a season with a new driver and missing values
    rows = [(2018, "train", 1, "a", None), (2018, "train", 2, "b", "x"), (2021, "test", 2, "b", None), (2021, "test", None, "c", None)]
    features = spark.createDataFrame(rows, "year int, split string, grid int, driverRef string, country string").withColumns(
        {c: F.lit(0.0) for c in (*drift.FORM_COLUMNS, "round", "qpos_filled")}
        | {c: F.lit("same") for c in ("constructor_name", "circuitId")})
    got = {r["input"]: (r["year"], r["n"], r["distance"], r["unseen_share"]) for r in drift.drift(features).collect()}
    assert got["grid"] == (2021, 2, 0.5, None)
    assert got["round"] == (2021, 2, 0.0, None)
    assert got["driverRef"] == (2021, 2, 0.5, 0.5)
    assert got["country"] == (2021, 2, 0.5, 0.0)
    assert got["circuitId"] == (2021, 2, 0.0, 0.0)
    with pytest.raises(EmptySplitError):
        drift.drift(features.where("year = 2021"))
