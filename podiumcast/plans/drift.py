"""How far later seasons have moved away from the training data, input by input.

A stored model ages when the grid, the form of drivers and teams, or the drivers,
teams and circuits themselves are no longer those it was trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import FORM_COLUMNS
from ..operators.metrics import with_running_counts
from ..session import ensure_checkpoint_dir, output_path
from ..sources import sinks
from .config import CATEGORY_COLUMNS, DEFAULT_CONFIG, RunConfig
from .features import BUILD_FEATURE_TABLE_SQL, stored_features
from .rule_reports import EmptySplitError

NUMERIC_INPUTS = {"round": "round", "grid": "grid", "qpos": "qpos_filled", **{c: c for c in FORM_COLUMNS}}


def value_counts(features: DataFrame, years: list[int]) -> DataFrame:
    """``year, input, number, level, _n, _pos``: how often each value of each input
    stands in that year and in the training rows.

    Values are counted before anything is shuffled, so what follows grows with the
    distinct values.  A missing number ranks above all others."""
    numbers = [F.struct(F.lit(name).alias("input"), F.coalesce(F.col(column).cast("double"), F.lit(float("inf"))).alias("number"),
                        F.lit(None).cast("string").alias("level")) for name, column in NUMERIC_INPUTS.items()]
    levels = [F.struct(F.lit(name).alias("input"), F.lit(None).cast("double").alias("number"),
                       F.col(name).cast("string").alias("level")) for name in CATEGORY_COLUMNS]
    values = features.select("year", "split", F.inline(F.array(*numbers, *levels)))
    counts = values.groupBy("input", "number", "level").agg(
        F.count_if(F.col("split") == "train").alias("_pos"),
        *[F.count_if(F.col("year") == year).alias(f"_{year}") for year in years])
    by_year = [F.struct(F.lit(year).alias("year"), F.col(f"_{year}").alias("_n")) for year in years]
    return counts.select("input", "number", "level", "_pos", F.inline(F.array(*by_year)))


def drift(features: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """``year, input, n, distance, unseen_share`` of each validation and test year.

    ``distance`` is 0 for equal and 1 for disjoint distributions: the largest gap
    between the cumulative shares of a number, or the share of rows by which the
    levels of an input differ.  ``unseen_share`` is the share of the year's rows
    with a level that no training row has."""
    ensure_checkpoint_dir(features.sparkSession)
    years = sorted({year for lo, hi in (config.splits.validation, config.splits.test) for year in range(lo, hi + 1)})
    if features.where("split = 'train'").isEmpty():
        raise EmptySplitError("no training rows to compare with")
    counts = value_counts(features.where("split is not null"), years).checkpoint()
    sizes = counts.groupBy("year", "input").agg(F.sum("_n").alias("n"), F.sum("_pos").alias("_train")).where("n > 0")

    ranked = with_running_counts(counts.where("number is not null").withColumnRenamed("number", "_v"), ["year", "input"])
    numbers = ranked.join(sizes, ["year", "input"]).groupBy("year", "input", "n").agg(
        F.max(F.abs(F.col("_cum_n") / F.col("n") - F.col("_cum_pos") / F.col("_train"))).alias("distance"),
        F.lit(None).cast("double").alias("unseen_share"))

    # Levels gain as many shares as others lose, so the gains alone are the distance.
    unseen = (F.col("_pos") == 0) & F.col("level").isNotNull()
    gain = F.greatest(F.lit(0.0), F.col("_n") / F.col("n") - F.col("_pos") / F.col("_train"))
    levels = counts.where("number is null").join(sizes, ["year", "input"]).groupBy("year", "input", "n").agg(
        (F.sum(F.when(unseen, F.col("_n")).otherwise(0)) / F.col("n")).alias("unseen_share"),
        F.sum(F.when(unseen, 0.0).otherwise(gain)).alias("_known"))
    distance = F.least(F.lit(1.0), F.col("unseen_share") + F.col("_known"))
    return numbers.unionByName(levels.select("year", "input", "n", distance.alias("distance"), "unseen_share"))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift table of these inputs, written."""
    return sinks.write_and_read(spark, drift(stored_features(spark, data_dir)), output_path(spark, data_dir, "input_drift"))


# Reference SQL (DuckDB): every share is counted anew at every value.
INPUT_DRIFT_SQL = f"""
WITH f AS MATERIALIZED ({BUILD_FEATURE_TABLE_SQL}),
numbers AS (
  UNPIVOT (SELECT year, split, round::DOUBLE AS round, grid::DOUBLE AS grid, qpos_filled::DOUBLE AS qpos,
                  driver_points_lN, team_points_lN, driver_podiumrate_lN, team_podiumrate_lN
           FROM f WHERE split IS NOT NULL)
  ON COLUMNS(* EXCLUDE (year, split)) INTO NAME input VALUE v),
levels AS (
  SELECT * FROM (SELECT year, split, driverRef, constructor_name, circuitId::VARCHAR AS circuitId, country
                 FROM f WHERE split IS NOT NULL)
  UNPIVOT INCLUDE NULLS (v FOR input IN (driverRef, constructor_name, circuitId, country))),
years AS (SELECT year, count(*) AS n FROM f WHERE split IN ('validation', 'test') GROUP BY year),
train AS (SELECT count(*) AS n FROM f WHERE split = 'train'),
number_counts AS (SELECT input, v, CASE WHEN split = 'train' THEN 0 ELSE year END AS part, count(*) AS c
                  FROM numbers GROUP BY ALL),
points AS (SELECT DISTINCT input, v FROM numbers),
below AS (SELECT p.input, p.v, c.part, sum(c.c) AS c
          FROM points p JOIN number_counts c ON c.input = p.input AND c.v <= p.v GROUP BY ALL),
gaps AS (SELECT y.year, p.input, y.n,
                abs(coalesce(b.c, 0) / y.n - coalesce(t.c, 0) / (SELECT n FROM train)) AS gap
         FROM years y CROSS JOIN points p
         LEFT JOIN below b ON b.input = p.input AND b.v = p.v AND b.part = y.year
         LEFT JOIN below t ON t.input = p.input AND t.v = p.v AND t.part = 0),
level_counts AS (SELECT input, v, CASE WHEN split = 'train' THEN 0 ELSE year END AS part, count(*) AS c
                 FROM levels GROUP BY ALL),
level_values AS (SELECT DISTINCT input, v FROM levels),
shares AS (SELECT y.year, l.input, l.v, y.n, coalesce(b.c, 0) / y.n AS now, coalesce(t.c, 0) / (SELECT n FROM train) AS before
           FROM years y CROSS JOIN level_values l
           LEFT JOIN level_counts b ON b.input = l.input AND b.v IS NOT DISTINCT FROM l.v AND b.part = y.year
           LEFT JOIN level_counts t ON t.input = l.input AND t.v IS NOT DISTINCT FROM l.v AND t.part = 0)
SELECT year, input, n, max(gap) AS distance, NULL::DOUBLE AS unseen_share FROM gaps GROUP BY year, input, n
UNION ALL
SELECT year, input, n, sum(abs(now - before)) / 2, sum(CASE WHEN before = 0 AND v IS NOT NULL THEN now ELSE 0 END)
FROM shares GROUP BY year, input, n
"""
