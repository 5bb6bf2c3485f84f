"""Entry, clean-entry and feature tables.

The clean entry table is checkpointed once validated: everything downstream
(history windows, encodings, model fits) reads that materialised copy instead
of recomputing the joins and the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import season_split, top_k_label
from ..operators import dedupe, entries, history
from ..session import ensure_checkpoint_dir, output_path
from ..sources import sinks
from ..sources.readers import RaceTables, input_fingerprint, is_joined_csv, read_by_header, read_race_tables
from ..sources.schemas import entry_schema
from .config import DEFAULT_CONFIG, RunConfig

GROUP_ROWS = "_key_rows"

HISTORY_INPUTS = ("raceId", "constructorId", "points", "label")

FEATURE_COLUMNS = (
    "year", "round", "driverId", "raceId", "resultId", "constructorId", "split", "label", "grid",
    "qpos_filled", "driver_points_lN", "team_points_lN", "driver_podiumrate_lN", "team_podiumrate_lN",
    "driverRef", "constructor_name", "circuitId", "country",
)


def entry_frame(tables: RaceTables) -> DataFrame:
    return entries.build_entries(tables)


def source_entries(spark: SparkSession, source: str) -> DataFrame:
    """The entry rows of a data source: built from a folder's raw tables, or read
    from a CSV that holds them joined."""
    if is_joined_csv(source):
        return read_by_header(spark, source, entry_schema())
    return entry_frame(load_tables(spark, source))


def kept_rows(entry_rows: DataFrame) -> DataFrame:
    """The entry that deduplication keeps for each key, with how many it had."""
    return dedupe.dedupe_entries(dedupe.drop_null_keys(entry_rows), group_rows=GROUP_ROWS)


def labelled(clean: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean entries with the top-three label, the season split and the
    qualifying position filled from the grid."""
    return clean.withColumns({
        "label": top_k_label("positionOrder", 3),
        "split": season_split("year", config.splits),
        "qpos_filled": F.coalesce(F.col("qpos"), F.col("grid")).cast("int"),
    })


def history_inputs(clean: DataFrame, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The entry key and the numbers that form features are made of."""
    return labelled(clean, config).select(*dedupe.ENTRY_KEY, *HISTORY_INPUTS)


def history_frame(clean: DataFrame, config: RunConfig = DEFAULT_CONFIG, form: DataFrame | None = None) -> DataFrame:
    """Labelled clean entries with raw form columns, positions and first-row flags.

    Only the numbers that the history needs pass through its shuffles; the other
    columns are joined back by the entry key.  ``form`` is the history of these
    entries where the caller has it already."""
    rows = labelled(clean, config)
    if form is None:
        form = history.form_history(history_inputs(clean, config), config.window, config.history)
    return rows.join(form.drop(*HISTORY_INPUTS), list(dedupe.ENTRY_KEY))


def feature_frame(clean: DataFrame, config: RunConfig = DEFAULT_CONFIG, form: DataFrame | None = None) -> DataFrame:
    """Every clean entry with its label, split and masked form features,
    plus the race context the scoring jobs print."""
    hist = history_frame(clean, config, form)
    if config.exclude_same_event:
        hist = history.exclude_same_event(hist)
    return history.mask_and_fill(hist)


def load_tables(spark: SparkSession, data_dir: str) -> RaceTables:
    return read_race_tables(spark, data_dir)


def write_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the entry table and write it as a new version."""
    tables = load_tables(spark, data_dir)
    path = output_path(spark, data_dir, "entries")
    return sinks.write_and_read(spark, entry_frame(tables), path)


def clean_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "clean_entries")


def write_clean_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dedupe.CleanReport]:
    """Validate the clean entry table, write it and publish it for the input
    files it was built from; when a check fails, no table is written."""
    fingerprint = input_fingerprint(spark, data_dir)
    ensure_checkpoint_dir(spark)
    kept = kept_rows(source_entries(spark, data_dir)).checkpoint()
    report = dedupe.validate_clean(kept, group_rows=GROUP_ROWS)
    path = clean_path(spark, data_dir)
    folder = sinks.new_version(path)
    kept.drop(GROUP_ROWS).write.parquet(folder)
    sinks.publish(spark, path, folder, fingerprint, {"entry_rows": report.entry_rows})
    return spark.read.schema(entry_schema()).parquet(folder), report


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean entry table of these inputs.

    Downstream jobs share one materialised clean table instead of repeating
    the joins and the deduplication: it is read from the store when it was
    written from the same input files (same paths, sizes and modification
    times), and built, validated and written otherwise.
    """
    stored = sinks.published(spark, clean_path(spark, data_dir), input_fingerprint(spark, data_dir))
    if stored:
        return spark.read.schema(entry_schema()).parquet(stored["folder"])
    table, _ = write_clean_entries(spark, data_dir)
    return table


STORED_FEATURE_COLUMNS = (*FEATURE_COLUMNS, "name", "qpos", "masked")


def features_path(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG) -> str:
    return output_path(spark, data_dir, f"features-{config.feature_tag()}")


def write_feature_table(spark: SparkSession, data_dir: str,
                        config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the feature table of every clean entry (with the race context
    scoring shows), write it and publish it for the input files it came from."""
    fingerprint = input_fingerprint(spark, data_dir)
    feats = feature_frame(stored_clean(spark, data_dir), config).select(*STORED_FEATURE_COLUMNS)
    path = features_path(spark, data_dir, config)
    folder = sinks.new_version(path)
    feats.write.parquet(folder)
    sinks.publish(spark, path, folder, fingerprint)
    return read_features(spark, folder, config)


def read_features(spark: SparkSession, folder: str, config: RunConfig) -> DataFrame:
    """A stored feature table, split as ``config`` says: no other column depends on the splits."""
    return spark.read.parquet(folder).select(*STORED_FEATURE_COLUMNS).withColumn(
        "split", season_split("year", config.splits))


def stored_features(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature table of these inputs and settings: read from the store
    when it was written from the same input files, else built and written.
    Jobs that read features share this one materialised table, so the
    history windows run once per input."""
    stored = sinks.published(spark, features_path(spark, data_dir, config), input_fingerprint(spark, data_dir))
    if stored:
        return read_features(spark, stored["folder"], config)
    return write_feature_table(spark, data_dir, config)


# Reference SQL (DuckDB) for the entry, clean-entry and feature tables, over
# the raw tables registered under their own names.  Tests compare the Spark
# jobs with it.  ``ENTRY_ROWS_CTE`` defines q (best qualifying), entries,
# clean and rows (clean entries with label, split, qpos_filled and both rule
# scores); ``FORM_CTE`` adds hist (raw form columns and first-row flags).
ENTRY_ROWS_CTE = """
q AS (
  SELECT raceId, driverId, min(position) AS qpos FROM qualifying GROUP BY raceId, driverId
), entries AS (
  SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.grid,
         CASE WHEN TRY_CAST(trim(r.position) AS DOUBLE) = floor(TRY_CAST(trim(r.position) AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(trim(r.position) AS DOUBLE) AS INTEGER) END AS position,
         r.positionText, r.positionOrder,
         CASE WHEN isnan(r.points) THEN NULL ELSE r.points END AS points,
         r.statusId, ra.year, ra.round, ra.circuitId, ra.name, ra.date,
         ci.name AS circuit_name, ci.location, ci.country, q.qpos,
         d.driverRef, d.code, d.nationality, co.name AS constructor_name
  FROM race_results r
  JOIN races ra ON ra.raceId = r.raceId
  LEFT JOIN circuits ci ON ci.circuitId = ra.circuitId
  LEFT JOIN q ON q.raceId = r.raceId AND q.driverId = r.driverId
  LEFT JOIN drivers d ON d.driverId = r.driverId
  LEFT JOIN constructors co ON co.constructorId = r.constructorId
  WHERE r.grid IS NOT NULL AND r.positionOrder IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, round, driverId
      ORDER BY positionOrder ASC NULLS LAST, points DESC NULLS LAST, resultId ASC NULLS LAST) AS keep_rank
  FROM entries WHERE year IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL
), clean AS (
  SELECT * EXCLUDE (keep_rank) FROM ranked WHERE keep_rank = 1
), rows AS (
  SELECT *,
         CASE WHEN positionOrder <= 3 THEN 1 ELSE 0 END AS label,
         CASE WHEN year <= 2018 THEN 'train' WHEN year BETWEEN 2019 AND 2020 THEN 'validation'
              WHEN year BETWEEN 2021 AND 2023 THEN 'test' END AS split,
         coalesce(qpos, grid) AS qpos_filled,
         CASE WHEN grid <= 3 THEN 1.0 ELSE 0.0 END::DOUBLE AS grid_score,
         CASE WHEN grid + coalesce(qpos, grid) + 2 > 0
              THEN least(1.0::DOUBLE, 3.0::DOUBLE / CAST(grid + coalesce(qpos, grid) + 2 AS DOUBLE))
              ELSE 1.0::DOUBLE END AS score
  FROM clean
)"""

FORM_CTE = """
hist AS (
  SELECT *,
    avg(points) OVER dw AS driver_points_lN,
    avg(label) OVER dw AS driver_podiumrate_lN,
    avg(points) OVER tw AS team_points_lN,
    avg(label) OVER tw AS team_podiumrate_lN,
    row_number() OVER (PARTITION BY driverId ORDER BY year, round, raceId) = 1 AS first_of_driver,
    row_number() OVER (PARTITION BY constructorId ORDER BY year, round, raceId, driverId) = 1 AS first_of_team
  FROM rows
  WINDOW dw AS (PARTITION BY driverId ORDER BY year, round, raceId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         tw AS (PARTITION BY constructorId ORDER BY year, round, raceId, driverId
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), masked AS (
  SELECT * REPLACE (
      CASE WHEN first_of_driver OR first_of_team THEN 0.0 ELSE coalesce(driver_points_lN, 0.0) END AS driver_points_lN,
      CASE WHEN first_of_driver OR first_of_team THEN 0.0 ELSE coalesce(team_points_lN, 0.0) END AS team_points_lN,
      CASE WHEN first_of_driver OR first_of_team THEN 0.0 ELSE coalesce(driver_podiumrate_lN, 0.0) END AS driver_podiumrate_lN,
      CASE WHEN first_of_driver OR first_of_team THEN 0.0 ELSE coalesce(team_podiumrate_lN, 0.0) END AS team_podiumrate_lN),
    first_of_driver OR first_of_team AS masked
  FROM hist
)"""

ENTRY_SELECT = ", ".join(
    "resultId raceId driverId constructorId grid position positionText positionOrder points statusId "
    "year round circuitId name date circuit_name location country qpos driverRef code nationality "
    "constructor_name".split())

BUILD_ENTRIES_SQL = f"WITH {ENTRY_ROWS_CTE} SELECT {ENTRY_SELECT} FROM entries"
CLEAN_ENTRIES_SQL = f"WITH {ENTRY_ROWS_CTE} SELECT {ENTRY_SELECT} FROM clean"
BUILD_FEATURE_TABLE_SQL = f"""WITH {ENTRY_ROWS_CTE}, {FORM_CTE}
SELECT year, round, driverId, raceId, resultId, constructorId, split, label, grid, qpos_filled,
       driver_points_lN, team_points_lN, driver_podiumrate_lN, team_podiumrate_lN,
       driverRef, constructor_name, circuitId, country
FROM masked"""
