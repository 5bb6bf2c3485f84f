"""History features: means over the previous rows of a driver's or a team's history.

A *history* is the rows of one key (a driver or a team) in a total order.  For
every row we need the mean of a value over the up to ``window`` rows right
before it, the current row excluded; null values take a slot but are not
averaged.

Two plans compute the same numbers:

* :func:`lagged_means_by_window` is a plain ``Window.partitionBy(key)`` with a
  ``rowsBetween(-window, -1)`` frame.  One task sorts a whole history, so it is
  only used where the history size has a proven bound.  A driver has at most
  one clean entry per (year, round), so a driver's history is bounded by the
  calendar, however many series run in parallel.

* :func:`lagged_means_skew_safe` never puts one history in one task.  A team
  entered in every series has a large share of all rows, so its history grows
  with the data.  The rows are range-partitioned on ``(key, order)`` (Spark
  samples the bounds, so a hot key is split over many tasks), each row gets its
  exact position in its history from per-partition counts, and the means are
  computed by a window over fixed-size position blocks.  Each block also
  receives the last ``window`` rows of the block before it, so the frames at a
  block's start are complete.  No task holds more than ``block_rows + window``
  rows of one history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

DEFAULT_BLOCK_ROWS = 50_000

DRIVER_ORDER = ("year", "round", "raceId")
TEAM_ORDER = ("year", "round", "raceId", "driverId")

FORM_COLUMNS = ("driver_points_lN", "team_points_lN", "driver_podiumrate_lN", "team_podiumrate_lN")
DRIVER_FORM = {"driver_points_lN": "points", "driver_podiumrate_lN": "label"}
TEAM_FORM = {"team_points_lN": "points", "team_podiumrate_lN": "label"}


def lagged_means_by_window(df: DataFrame, key: str, order: tuple[str, ...], values: dict[str, str],
                           window: int, position: str | None = None) -> DataFrame:
    """Lagged means by a plain window per key; for histories of bounded size."""
    ordered = Window.partitionBy(key).orderBy(*order)
    frame = ordered.rowsBetween(-window, -1)
    cols: dict[str, Column] = {out: F.avg(src).over(frame) for out, src in values.items()}
    if position:
        cols[position] = F.row_number().over(ordered).cast("bigint")
    return df.withColumns(cols)


def history_positions(df: DataFrame, key: str, order: tuple[str, ...], position: str,
                      partitions: int | None = None) -> DataFrame:
    """Add each row's 1-based position in its key's history, without sorting
    any history inside one task.

    The order must be total within a key.  The range-partitioned, sorted rows
    are checkpointed, which fixes each row's partition and place for the two
    passes that follow and cuts the lineage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    ranged = (
        df.repartitionByRange(n_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (partition, key): at most partitions + keys rows.
    segments = ranged.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = ranged.join(segments.select("_pid", key, "_off", "_m0"), ["_pid", key], "inner")
    return placed.withColumn(
        position, (F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1)).cast("bigint")
    ).drop("_pid", "_mid", "_off", "_m0")


def lagged_means_by_position(df: DataFrame, key: str, position: str, values: dict[str, str],
                             window: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Lagged means given exact history positions, windowed in bounded blocks."""
    if block_rows < window:
        raise ValueError("block_rows must be at least the window length")
    pos0 = F.col(position) - F.lit(1)
    block = F.floor(pos0 / F.lit(block_rows))
    own = df.withColumns({"_blk": block, "_halo": F.lit(False)})
    halo = df.where((pos0 % F.lit(block_rows)) >= F.lit(block_rows - window)).withColumns(
        {"_blk": block + F.lit(1), "_halo": F.lit(True)})
    frame = Window.partitionBy(key, "_blk").orderBy(position).rowsBetween(-window, -1)
    out = own.unionByName(halo).withColumns({o: F.avg(s).over(frame) for o, s in values.items()})
    return out.where(~F.col("_halo")).drop("_blk", "_halo")


def lagged_means_skew_safe(df: DataFrame, key: str, order: tuple[str, ...], values: dict[str, str],
                           window: int, position: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                           partitions: int | None = None) -> DataFrame:
    placed = history_positions(df, key, order, position, partitions)
    return lagged_means_by_position(placed, key, position, values, window, block_rows)


@dataclass(frozen=True)
class HistoryPlan:
    """How team histories are computed.  ``block_rows`` bounds the rows of one
    team a task holds; ``partitions`` is the range-partition count (the
    session's shuffle partitions when unset)."""

    block_rows: int = DEFAULT_BLOCK_ROWS
    partitions: int | None = None


def form_history(entries: DataFrame, window: int = 5, plan: HistoryPlan = HistoryPlan()) -> DataFrame:
    """Raw form columns, before any mask, for clean entries carrying ``label``.

    Adds the four form columns, ``driver_pos`` and ``team_pos`` (1-based
    positions in the driver's and the team's history) and the flags
    ``first_of_driver`` and ``first_of_team``.  Team history counts rows, not
    races, so a team's later car in a race sees its teammate's result from the
    same race.
    """
    return _with_first_flags(_team_history(_driver_history(entries, window), window, plan))


def _driver_history(entries: DataFrame, window: int) -> DataFrame:
    return lagged_means_by_window(entries, "driverId", DRIVER_ORDER, DRIVER_FORM, window, position="driver_pos")


def _team_history(entries: DataFrame, window: int, plan: HistoryPlan) -> DataFrame:
    return lagged_means_skew_safe(entries, "constructorId", TEAM_ORDER, TEAM_FORM, window, position="team_pos",
                                  block_rows=plan.block_rows, partitions=plan.partitions)


def _with_first_flags(history: DataFrame) -> DataFrame:
    return history.withColumns({
        "first_of_driver": F.col("driver_pos") == 1,
        "first_of_team": F.col("team_pos") == 1,
    })


def continued_form_history(entries: DataFrame, tails: DataFrame | None, window: int = 5,
                           plan: HistoryPlan = HistoryPlan()) -> tuple[DataFrame, DataFrame]:
    """:func:`form_history` of the entries from some season on, without the
    entries of earlier seasons, and the tails that later seasons continue from.

    ``tails`` holds the last ``window`` entries of each driver and team before
    that season (``history`` says whose tail a row belongs to), or is None when
    nothing came before.  Positions count from the tail's first row; the
    first-row flags are those of the whole history.  The second result holds
    such tails as of the end of every ``season`` from the entries' first on.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    columns = entries.columns
    entries = entries.withColumn("_earlier", F.lit(False))

    def after_tail(rows: DataFrame, whose: str) -> DataFrame:
        if tails is None:
            return rows
        tail = tails.where(F.col("history") == whose).select(*columns, F.lit(True).alias("_earlier"))
        return rows.unionByName(tail, allowMissingColumns=True)

    drivers = _driver_history(after_tail(entries, "driver"), window).checkpoint()
    teams = _team_history(after_tail(drivers.where("not _earlier"), "team"), window, plan).checkpoint()
    seasons = entries.agg(F.min("year").alias("_since"), F.max("year").alias("_until"))
    ends = [_season_tails(rows, seasons, key, position, window).select(*columns, F.lit(whose).alias("history"), "season")
            for rows, key, position, whose in ((drivers, "driverId", "driver_pos", "driver"),
                                               (teams, "constructorId", "team_pos", "team"))]
    return _with_first_flags(teams.where("not _earlier").drop("_earlier")), ends[0].unionByName(ends[1])


def _season_tails(rows: DataFrame, seasons: DataFrame, key: str, position: str, window: int) -> DataFrame:
    """The last ``window`` rows of each key at the end of every season.  Only the
    positions that such a tail covers are looked up, so a long history is never
    sorted again; a key that pauses keeps its tail through the pause."""
    resumes = F.lead("year").over(Window.partitionBy(key).orderBy("year"))
    last = rows.groupBy(key, "year").agg(F.max(position).alias("_last")).withColumn("_resumes", resumes)
    covered = last.join(F.broadcast(seasons)).select(
        key, "_last", F.greatest("year", "_since").alias("_from"),
        F.coalesce(F.col("_resumes") - 1, "_until").alias("_to")).where("_from <= _to")
    places = covered.select(key, "_from", "_to", F.explode(F.sequence(
        F.greatest(F.lit(1), F.col("_last") - (window - 1)), F.col("_last"))).alias(position))
    return rows.join(places, [key, position]).withColumn("season", F.explode(F.sequence("_from", "_to")))


def exclude_same_event(history: DataFrame) -> DataFrame:
    """Replace the team columns by those of the team's first row in the same
    race, so no team value depends on a row of the race being predicted.  A
    team's cars in one race are adjacent in its history, and few, so the window
    over (team, race) is small."""
    first_in_race = Window.partitionBy("constructorId", "raceId").orderBy("team_pos")
    return history.withColumns({c: F.first(c).over(first_in_race) for c in TEAM_FORM})


def same_race_leaks(history: DataFrame, window: int = 5) -> DataFrame:
    """Rows whose previous ``window`` team rows include rows of the same race,
    with how many.  Cars of a team in one race are adjacent in its history, so
    the count is the row's offset from the team's first car in that race."""
    in_race = Window.partitionBy("constructorId", "raceId")
    leaked = F.least(F.lit(window), F.col("team_pos") - F.min("team_pos").over(in_race))
    return history.withColumn("leaked_rows", leaked.cast("int")).where(F.col("leaked_rows") > 0)


def mask_and_fill(history: DataFrame, columns=FORM_COLUMNS) -> DataFrame:
    """Blank all form columns on a driver's or a team's first row, then fill
    every null with 0.0; ``masked`` marks the blanked rows."""
    masked = F.col("first_of_driver") | F.col("first_of_team")
    cols = {c: F.coalesce(F.when(~masked, F.col(c)), F.lit(0.0)) for c in columns}
    cols["masked"] = masked
    return history.withColumns(cols)
