"""Table sinks.

Every write goes to a new folder that is never changed again, so a table that
was read stays readable while the same job runs again, in this process or
another.  A table that other jobs share is published once it is complete, and
they look up the newest version built from their inputs.  Jobs return the table
as read back from storage, which also cuts the lineage of what follows.  Old
versions are left for the store's owner to expire.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

def new_version(path: str) -> str:
    """A folder under ``path`` that no other write uses."""
    return posixpath.join(path, f"v-{uuid.uuid4().hex}")


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and read it back."""
    version = new_version(path)
    df.write.parquet(version)
    return spark.read.parquet(version).select(*df.columns)


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the JSON lines at ``path``; return its folder."""
    version = new_version(path)
    df.write.json(version)
    return version


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the CSV table at ``path``, headed, in
    UTF-8 and with no index column; return its folder.

    Null is written as an unquoted empty field and empty text as a quoted
    empty field, so the two stay apart on the way back.  Every other value is
    written as is; quotes are escaped by doubling, as in the source files.
    """
    version = new_version(path)
    (
        df.write
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(version)
    )
    return version


# The CSV parser hands an unquoted empty field over as the reader's null
# marker and a quoted one as its empty marker; a NUL marker, which text never
# holds, keeps the two apart.
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema: an
    unquoted empty field is null, a quoted empty field is empty text."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


_PUBLISHED = "published"
_MARKER = "fingerprint string, folder string, info string, written_at timestamp"


def publish(spark: SparkSession, path: str, folder: str, fingerprint: str, info: dict | None = None) -> None:
    """Announce the finished version in ``folder`` as built from the inputs that
    ``fingerprint`` names.  Each announcement is a small file of its own, so
    jobs that publish at the same moment don't disturb one another."""
    marker = spark.createDataFrame([(fingerprint, folder, json.dumps(info or {}, sort_keys=True))],
                                   "fingerprint string, folder string, info string")
    marker.withColumn("written_at", F.current_timestamp()).coalesce(1).write.json(
        new_version(posixpath.join(path, _PUBLISHED)))


def published(spark: SparkSession, path: str, fingerprint: str) -> dict | None:
    """``folder`` and ``info`` of the newest version at ``path`` built from these
    inputs, or None when there is none."""
    try:
        markers = spark.read.schema(_MARKER).option("recursiveFileLookup", True).json(posixpath.join(path, _PUBLISHED))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = markers.where(F.col("fingerprint") == fingerprint).orderBy(F.col("written_at").desc(), "folder").first()
    return None if row is None else {"folder": row["folder"], "info": json.loads(row["info"])}
