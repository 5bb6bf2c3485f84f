"""Mix sources to target weights by hash thresholds.

Every document draws a fixed ticket from its id and text.  Sums of document
sizes by source and ticket range show up to which ticket a source's budget
lasts; only the range in which it runs out is looked at again, more finely.  A
document is then taken if its ticket is below its source's threshold: nothing
is sorted, a rerun takes the same documents, and a larger budget takes all that
a smaller one did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import BLANK_SEPARATED_WORD, text_key, working_table

LEVEL_BITS = 12
LEVELS = 3
TICKET_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Blank-separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(BLANK_SEPARATED_WORD)), F.lit(0)).cast("long")


def ticket(*columns: Column) -> Column:
    """A document's place in its source's draw, fixed by the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - TICKET_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Each source's target: ``source, source_size, target, repeats, rest``.

    ``sizes`` holds ``source, size``.  Sources in code-point order, null last,
    take the weights in turn and share the whole size by them.  A target stops
    at ``max_repeats`` times its source's size, and what is over is shared
    again by weight until no target is above.  A source is taken ``repeats``
    times in full and ``rest`` once more in part.

    Sharing again and again ends at one level: every source gets its weight
    times that level or its limit.  With sources ordered by limit per weight,
    the level is the largest quotient of what the sources before leave over and
    the weights from there on.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("weight", cycle[place % len(weights)]).withColumn(
        "limit", (F.col("source_size") * max_repeats).cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighted.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "level", (F.col("total") - before) / onwards).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("level") * F.col("weight"), F.col("limit"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return levelled.withColumn("target", target).withColumn("repeats", repeats.cast("long")).select(
        "source", "source_size", "target", "repeats",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("rest"))


def source_thresholds(units: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with the ticket ``threshold`` below which ``rest`` is drawn.

    ``units`` holds ``source, size, ticket``.  Each level sums sizes over 4096
    ticket ranges per source and keeps the one in which ``rest`` runs out; the
    last level takes or leaves its range, whichever comes nearer.
    """
    open_ranges = targets.select("source", F.lit(0).cast("long").alias("drawn"), F.col("rest").alias("left"))
    for level in range(1, LEVELS + 1):
        shift = TICKET_BITS - level * LEVEL_BITS
        here = open_ranges.select(F.col("source").alias("open_source"), "drawn", "left")
        inside = units.join(here, F.col("source").eqNullSafe(F.col("open_source"))
                            & (F.shiftright("ticket", shift + LEVEL_BITS) == F.col("drawn")))
        sums = inside.groupBy("source", "left", F.shiftright("ticket", shift).alias("range")).agg(
            F.sum("size").alias("range_size"))
        upto = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
        running = sums.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("range_size"))
        crossing = running.where((F.col("upto") > F.col("left")) & (F.col("before") <= F.col("left")))
        drawn = F.col("range")
        if level == LEVELS:
            drawn = drawn + (F.col("upto") - F.col("left") < F.col("left") - F.col("before")).cast("int")
        open_ranges = working_table(crossing.select(
            "source", drawn.cast("long").alias("drawn"), (F.col("left") - F.col("before")).alias("left")), "mix-range")
    found = open_ranges.select(F.col("source").alias("open_source"), F.col("drawn").alias("threshold"))
    return targets.join(found, F.col("source").eqNullSafe(F.col("open_source")), "left").select(
        *targets.columns, F.coalesce("threshold", F.lit(0)).alias("threshold"))


def mix_sources(units: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix's table of sources: targets, full repeats and ticket thresholds.

    ``units`` holds ``source, size, ticket``, one row per document; see
    :func:`source_targets` and :func:`source_thresholds`.  Rows equal in id and
    text share a ticket and are taken or left together.  A source without words
    has target 0, and an empty table no sources.
    """
    targets = working_table(source_targets(units, weights, max_repeats), "mix-targets")
    return working_table(source_thresholds(units, targets), "mix-sources")


def with_copies(docs: DataFrame, mix: DataFrame, ticket_of: Column, source_col: str = "source",
                output: str = "copies") -> DataFrame:
    """``docs`` with how many times the mix takes each row (0 and up), and its
    source's ``mix_size`` and ``mix_target``."""
    shares = mix.select(F.col("source").alias("mix_source"), F.col("source_size").alias("mix_size"),
                        F.col("target").alias("mix_target"), F.col("repeats").alias("mix_repeats"),
                        F.col("threshold").alias("mix_threshold"))
    copies = F.col("mix_repeats") + (ticket_of < F.col("mix_threshold")).cast("long")
    return docs.join(shares, docs[source_col].eqNullSafe(F.col("mix_source")), "left").select(
        *[docs[c] for c in docs.columns], "mix_size", "mix_target", copies.alias(output))


def document_units(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, ticket`` of every document, stored so that the
    texts are read once."""
    return working_table(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        ticket(F.col("doc_id"), text_key(F.col("text"))).alias("ticket")), "mix-units")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with its source's size and target."""
    units = document_units(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = with_copies(units, mix_sources(units), F.col("ticket"))
    return taken.select("doc_id", "size", F.col("mix_size").alias("source_size"), F.col("mix_target").alias("target"),
                        (F.col("size") * F.col("copies")).alias("taken"))
