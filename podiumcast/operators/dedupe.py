"""Duplicate resolution and validation of the entry table.

An entry key is (year, round, driverId).  Repeated keys come from copied
result rows, second rows for the same race and driver, and late corrections.
One row per key is kept by a preference order; the window that ranks rows is
partitioned by the key, so each task only ever sorts the handful of rows of a
key and no key can be hot.  Spark turns ``row_number() == 1`` into a
group-limit that already drops losing rows before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY_KEY = ("year", "round", "driverId")
REQUIRED_COLUMNS = ("year", "round", "grid", "positionOrder", "driverId", "constructorId")
# What the duplicate report and the validation read.
AUDIT_COLUMNS = (*REQUIRED_COLUMNS, "points", "resultId")
NOT_NULL_KEYS = ("year", "round", "driverId", "constructorId")


def preference_order() -> list[Column]:
    """Which of several rows for one key to keep: a known finishing order,
    then a better one, then more points (null least), then the lower resultId
    (null last)."""
    return [
        F.col("positionOrder").asc_nulls_last(),
        F.col("points").desc_nulls_last(),
        F.col("resultId").asc_nulls_last(),
    ]


def drop_null_keys(entries: DataFrame, key=ENTRY_KEY) -> DataFrame:
    return entries.na.drop(how="any", subset=list(key))


def partition_by_key(entries: DataFrame, key=ENTRY_KEY) -> DataFrame:
    """Bring the rows of each key together in as many partitions as the session's
    shuffles have.  Key columns compress so well that adaptive execution, which
    goes by compressed bytes, would otherwise hand millions of rows to one task."""
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(partitions, *key)


def rank_within_key(entries: DataFrame, key=ENTRY_KEY, order: list[Column] | None = None) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*(order or preference_order()))
    return entries.withColumn("_keep_rank", F.row_number().over(w))


def dedupe_entries(entries: DataFrame, key=ENTRY_KEY, order: list[Column] | None = None,
                   group_rows: str | None = None) -> DataFrame:
    """One row per key, the most preferred.  Idempotent.

    With ``group_rows``, the kept row also carries how many rows its key had,
    counted in the same window pass, so the rows removed can be reported
    without reading the input again.
    """
    ranked = rank_within_key(entries, key, order)
    if group_rows:
        ranked = ranked.withColumn(group_rows, F.count(F.lit(1)).over(Window.partitionBy(*key)))
    return ranked.where(F.col("_keep_rank") == 1).drop("_keep_rank")


def duplicate_groups(entries: DataFrame, key=ENTRY_KEY) -> DataFrame:
    """Every key with more than one row: its row count, distinct result ids,
    and the result id deduplication keeps."""
    ranked = rank_within_key(partition_by_key(drop_null_keys(entries, key), key), key)
    # Most keys have one row; they leave before anything is grouped.
    repeated = ranked.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key))).where("_rows > 1")
    return repeated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("resultId").alias("distinct_results"),
        F.max(F.when(F.col("_keep_rank") == 1, F.col("resultId"))).alias("kept_resultId"),
    )


def violation_counts(df: DataFrame, stage: str, key=ENTRY_KEY) -> DataFrame:
    """Rows of (stage, check, violations) for the three entry-table checks.

    ``duplicate_keys`` counts rows beyond the first of each key; the count of
    distinct keys is an aggregate over a shuffle on the key.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    present_keys = [c for c in NOT_NULL_KEYS if c in df.columns]
    null_cond = F.lit(False)
    for c in present_keys:
        null_cond = null_cond | F.col(c).isNull()
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(null_cond).alias("_nulls"),
    )
    totals = per_key.agg(
        F.sum("_nulls").alias("null_keys"),
        F.sum(F.col("_n") - 1).alias("duplicate_keys"),
    )
    def check(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("check"),
            value.cast("bigint").alias("violations"),
        )

    return totals.select(F.inline(F.array(
        check("missing_columns", F.lit(len(missing))),
        check("null_keys", F.coalesce(F.col("null_keys"), F.lit(0))),
        check("duplicate_keys", F.coalesce(F.col("duplicate_keys"), F.lit(0))),
    )))


class ValidationError(ValueError):
    """The entry table breaks a required property."""


@dataclass(frozen=True)
class CleanReport:
    """What a clean-up run did: rows in, rows kept and rows removed."""

    entry_rows: int
    clean_rows: int

    @property
    def removed(self) -> int:
        return self.entry_rows - self.clean_rows


def validate_clean(clean: DataFrame, key=ENTRY_KEY, group_rows: str | None = None) -> CleanReport:
    """Raise :class:`ValidationError` on a missing required column, a null key
    or a repeated key; when valid, report the rows kept and (from the
    ``group_rows`` column, when given) the rows they were chosen from."""
    missing = [c for c in REQUIRED_COLUMNS if c not in clean.columns]
    if missing:
        raise ValidationError(f"missing required columns: {missing}")
    null_cond = F.lit(False)
    for c in NOT_NULL_KEYS:
        null_cond = null_cond | F.col(c).isNull()
    source_rows = F.col(group_rows) if group_rows else F.lit(1)
    per_key = clean.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(null_cond).alias("_nulls"),
        F.sum(source_rows).alias("_src"),
    )
    row = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("dups"),
        F.coalesce(F.sum("_src"), F.lit(0)).alias("source_rows"),
    ).first()
    if row["nulls"]:
        raise ValidationError(f"{row['nulls']} rows have a null key among {list(NOT_NULL_KEYS)}")
    if row["dups"]:
        raise ValidationError(f"{row['dups']} rows repeat a key {list(key)}")
    return CleanReport(entry_rows=int(row["source_rows"]), clean_rows=int(row["rows"]))
