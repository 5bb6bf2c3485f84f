"""History features: the skew-safe plan (range partitions, exact positions,
position blocks with halos) equals a plain window, whatever the block size
and partition count.  Rows are made up for the test, with one hot key."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from podiumcast.functions.columns import nan_to_null
from podiumcast.operators import history
from row_checks import assert_same_rows

ORDER = ("year", "round", "raceId", "driverId")


def made_up_history(n: int = 900, seed: int = 4) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    # a third of all rows belong to team 1
    team = np.where(rng.random(n) < 0.34, 1, rng.integers(2, 12, n))
    points = np.round(rng.random(n) * 25, 1)
    points[rng.random(n) < 0.05] = np.nan
    return pd.DataFrame({
        "constructorId": team.astype("int64"),
        "year": rng.integers(1990, 1996, n).astype("int32"),
        "round": rng.integers(1, 20, n).astype("int32"),
        "raceId": rng.integers(1, 40, n).astype("int64"),
        "driverId": np.arange(n, dtype="int64"),
        "points": points,
        "label": (rng.random(n) < 0.2).astype("int32"),
    })


@pytest.fixture(scope="module")
def rows(spark):
    pdf = made_up_history()
    df = spark.createDataFrame(pdf)
    # NaN in the made-up points stands for a missing value
    return df.withColumn("points", nan_to_null("points"))


@pytest.mark.parametrize("block_rows,partitions", [(5, 3), (7, 11), (50, 4), (10_000, 2)])
def test_skew_safe_means_equal_plain_window(rows, block_rows, partitions):
    values = {"team_points_lN": "points", "team_podiumrate_lN": "label"}
    plain = history.lagged_means_by_window(rows, "constructorId", ORDER, values, 5, position="team_pos")
    safe = history.lagged_means_skew_safe(rows, "constructorId", ORDER, values, 5, "team_pos",
                                          block_rows=block_rows, partitions=partitions)
    cols = ["driverId", "team_pos", "team_points_lN", "team_podiumrate_lN"]
    assert_same_rows(safe.select(*cols).toPandas(), plain.select(*cols).toPandas(), ["driverId"])


def test_later_rows_never_change_earlier_features(rows):
    values = {"team_points_lN": "points"}
    full = history.lagged_means_skew_safe(rows, "constructorId", ORDER, values, 5, "team_pos", block_rows=9)
    early = rows.where("year <= 1992")
    part = history.lagged_means_skew_safe(early, "constructorId", ORDER, values, 5, "team_pos", block_rows=9)
    cols = ["driverId", "team_points_lN"]
    expected = full.where("year <= 1992").select(*cols).toPandas()
    assert_same_rows(part.select(*cols).toPandas(), expected, ["driverId"])


def test_block_must_hold_a_window(rows):
    with pytest.raises(ValueError):
        history.lagged_means_skew_safe(rows, "constructorId", ORDER, {"x": "points"}, 5, "pos", block_rows=3)


def test_seasons_continued_from_tails_equal_the_whole_history(spark):
    # made up for this test: drivers and teams that pause, change and start late
    rows = [(year, rnd, 100 * year + rnd, driver, (driver + year // 3) % 3, float((driver * 7 + rnd * year) % 11),
             int((driver + rnd) % 4 == 0))
            for year in (2001, 2002, 2004, 2005, 2006) for rnd in (1, 2, 3) for driver in range(6)
            if (year + driver) % 4 or rnd == 2]
    entries = spark.createDataFrame(
        rows, "year int, round int, raceId long, driverId long, constructorId long, points double, label int")
    plan = history.HistoryPlan(block_rows=7, partitions=3)
    columns = ["year", "round", "driverId", *history.FORM_COLUMNS, "first_of_driver", "first_of_team"]
    whole = {r[:3]: r[3:] for r in map(tuple, history.form_history(entries, 5, plan).select(*columns).collect())}
    _, tails = history.continued_form_history(entries.where("year <= 2005"), None, 5, plan)
    tails = tails.checkpoint()
    assert {r["season"] for r in tails.select("season").distinct().collect()} == set(range(2001, 2006))
    for last in (2001, 2003, 2005):
        before = tails.where(F.col("season") == last).drop("season")
        got, _ = history.continued_form_history(entries.where(F.col("year") > last), before, 5, plan)
        got = {r[:3]: r[3:] for r in map(tuple, got.select(*columns).collect())}
        assert got == {k: v for k, v in whole.items() if k[0] > last}
