"""Working tables and text expressions that the corpus operators share."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_WRITE_SETTINGS = {
    # Deletes a job's shuffle files once it has ended.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers hold several copies of a batch, and texts can be long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Words end at the six ASCII blanks only.
BLANK_SEPARATED_WORD = r"[^\x20\x09-\x0D]+"


def working_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into a new folder beside the session's checkpoints and
    read it back.

    This cuts the lineage in storage that every executor can read, so a lost
    executor costs no recomputation, and later joins know the table's true
    size.  Nothing reads the shuffles behind it again, so they are deleted at
    once.  Like checkpoints, these folders expire with ``spark.checkpoint.dir``.
    Python functions in ``df`` get their rows in batches of a few megabytes.
    """
    spark = df.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    before = {setting: spark.conf.get(setting) for setting in _WRITE_SETTINGS}
    try:
        for setting, value in _WRITE_SETTINGS.items():
            spark.conf.set(setting, value)
        df.write.parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def text_key(text: Column) -> Column:
    """A 64-bit key that tells apart rows sharing an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
