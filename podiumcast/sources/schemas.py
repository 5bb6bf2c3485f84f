"""Declared schemas of the raw race tables.

Raw tables are never read with inferred types: every job reads them with these
schemas so that a malformed file fails loudly instead of silently changing a
column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DDL = {
    "race_results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position STRING, positionText STRING, positionOrder INT, points DOUBLE, "
        "laps INT, time STRING, milliseconds BIGINT, fastestLap INT, fastestLapTime STRING, "
        "statusId INT"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
        "time STRING, url STRING"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number STRING, code STRING, forename STRING, "
        "surname STRING, dob STRING, nationality STRING, url STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
    ),
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
}

RAW_TABLES = tuple(_DDL)

# Columns of the entry table, one row per race result with its race context.
ENTRY_DDL = (
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points DOUBLE, statusId INT, "
    "year INT, round INT, circuitId BIGINT, name STRING, date STRING, circuit_name STRING, "
    "location STRING, country STRING, qpos INT, driverRef STRING, code STRING, "
    "nationality STRING, constructor_name STRING"
)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
}


def struct_from_ddl(ddl: str) -> T.StructType:
    """Build a StructType from a flat ``name TYPE, ...`` list."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind.upper()], True))
    return T.StructType(fields)


def schema_of(table: str) -> T.StructType:
    """The declared schema of one raw table."""
    return struct_from_ddl(_DDL[table])


def ddl_of(table: str) -> str:
    return _DDL[table]


def entry_schema() -> T.StructType:
    return struct_from_ddl(ENTRY_DDL)


ENTRY_COLUMNS = tuple(f.name for f in entry_schema().fields)
