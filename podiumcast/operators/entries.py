"""Entry building: one typed row per race result with its race context.

Join strategy.  Every lookup is stated as a plain equi-join: adaptive execution
broadcasts a side once its size at run time is under the session's threshold and
sorts and merges otherwise.  Qualifying is reduced to one row per (race, driver)
before the join, with a map-side partial aggregate, so the join never multiplies
result rows.

Hot keys: the team with the most entries holds a large share of all rows.  The
team table has one short row per team, so its join is broadcast; should it ever
outgrow the threshold, adaptive execution splits the hot team's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, whole_number
from ..sources.readers import RaceTables
from ..sources.schemas import ENTRY_COLUMNS


def typed_results(results: DataFrame) -> DataFrame:
    """Race results with a numeric ``position`` and no NaN points.

    ``position`` text becomes a whole number (or null); NaN points become
    null; ``\\N`` in ``time`` and ``fastestLapTime`` becomes null.  Every other
    column is copied and no row is added or lost.
    """
    def text_or_null(name: str):
        return F.when(F.col(name) == F.lit("\\N"), F.lit(None).cast("string")).otherwise(F.col(name))

    return results.select(
        "resultId", "raceId", "driverId", "constructorId", "number", "grid",
        whole_number("position").alias("position"),
        "positionText", "positionOrder",
        nan_to_null("points").alias("points"),
        "laps",
        text_or_null("time").alias("time"),
        "milliseconds", "fastestLap",
        text_or_null("fastestLapTime").alias("fastestLapTime"),
        "statusId",
    )


def best_qualifying(qualifying: DataFrame) -> DataFrame:
    """Lowest non-null qualifying position per (race, driver), with the pair's row count."""
    return qualifying.groupBy("raceId", "driverId").agg(
        F.min("position").cast("int").alias("qpos"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def race_context(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races with their circuit's name, location and country."""
    circuit_cols = circuits.select(
        "circuitId",
        F.col("name").alias("circuit_name"),
        "location",
        "country",
    )
    return races.select("raceId", "year", "round", "circuitId", "name", "date").join(
        circuit_cols, "circuitId", "left"
    )


def build_entries(tables: RaceTables, columns: Sequence[str] = ENTRY_COLUMNS) -> DataFrame:
    """One entry row per result whose race is known and whose grid and
    finishing order are present.  Repeated result rows stay repeated.

    With fewer ``columns`` the rows are the same; qualifying, which has one row
    per (race, driver), is only joined for its position."""
    results = tables.race_results.where(
        F.col("grid").isNotNull() & F.col("positionOrder").isNotNull() & F.col("raceId").isNotNull()
    ).select(
        "resultId", "raceId", "driverId", "constructorId", "grid",
        whole_number("position").alias("position"),
        "positionText", "positionOrder",
        nan_to_null("points").alias("points"),
        "statusId",
    )
    drivers = tables.drivers.select("driverId", "driverRef", "code", "nationality")
    teams = tables.constructors.select("constructorId", F.col("name").alias("constructor_name"))
    entries = results.join(race_context(tables.races, tables.circuits), "raceId", "inner")
    if "qpos" in columns:
        quali = best_qualifying(tables.qualifying).select("raceId", "driverId", "qpos")
        entries = entries.join(quali, ["raceId", "driverId"], "left")
    entries = (
        entries
        .join(drivers, "driverId", "left")
        .join(teams, "constructorId", "left")
    )
    return entries.select(*columns)


def unmatched_keys(tables: RaceTables) -> DataFrame:
    """Per key kind, the result rows (and distinct key values) whose key finds
    no row in its dimension table.  Null keys are not counted."""
    races = tables.races.select("raceId", "circuitId", F.lit(True).alias("_race_found"))
    drivers = tables.drivers.select("driverId", F.lit(True).alias("_driver_found"))
    teams = tables.constructors.select("constructorId", F.lit(True).alias("_team_found"))
    circuits = tables.circuits.select("circuitId", F.lit(True).alias("_circuit_found"))
    flagged = (
        tables.race_results.select("raceId", "driverId", "constructorId")
        .join(races, "raceId", "left")
        .join(drivers, "driverId", "left")
        .join(teams, "constructorId", "left")
        .join(circuits, "circuitId", "left")
    )
    miss = {
        "race": (F.col("raceId").isNotNull() & F.col("_race_found").isNull(), "raceId"),
        "driver": (F.col("driverId").isNotNull() & F.col("_driver_found").isNull(), "driverId"),
        "constructor": (F.col("constructorId").isNotNull() & F.col("_team_found").isNull(), "constructorId"),
        "circuit": (
            F.col("_race_found").isNotNull() & F.col("circuitId").isNotNull() & F.col("_circuit_found").isNull(),
            "circuitId",
        ),
    }
    aggs = []
    for kind, (cond, key) in miss.items():
        aggs.append(F.count_if(cond).alias(f"{kind}_rows"))
        aggs.append(F.count_distinct(F.when(cond, F.col(key))).alias(f"{kind}_keys"))
    counts = flagged.agg(*aggs)
    stack = ", ".join(f"'{k}', {k}_rows, {k}_keys" for k in miss)
    return counts.selectExpr(f"stack({len(miss)}, {stack}) AS (kind, rows, distinct_keys)")


def incomplete_rows(tables: RaceTables) -> DataFrame:
    """The result rows entry building drops, each with the first reason that applies."""
    races = tables.races.select("raceId", F.lit(True).alias("_race_found"))
    rows = tables.race_results.select("resultId", "raceId", "driverId", "grid", "positionOrder").join(
        races, "raceId", "left"
    )
    reason = (
        F.when(F.col("_race_found").isNull(), F.lit("no_race"))
        .when(F.col("grid").isNull(), F.lit("null_grid"))
        .when(F.col("positionOrder").isNull(), F.lit("null_position_order"))
    )
    return rows.select("resultId", "raceId", "driverId", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
