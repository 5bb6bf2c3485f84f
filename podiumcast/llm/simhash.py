"""Group near-duplicate documents by SimHash fingerprints.

Two fingerprints link when they differ in few bits.  The 64 bits are cut into
segments, and a table for each segment lists the fingerprints by their pattern
there.  Fingerprints that can link are close in at least one segment, so each
one looks up the small ball of patterns around its own in every table and is
compared in full with what it finds.

Where a segment's pattern is so common that this would pair too many, those
fingerprints meet at whole patterns instead: each enumerates the patterns within
half the allowed distance, and all who reach a pattern are linked to one of
them.  A whole pattern has few possible members, so no group of copies, of
whatever size, is ever paired with itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import component_labels
from .tables import working_table

SEED = 42
BITS = 64
SEGMENTS = 2
BLOCK = 1 << 16

# Fingerprints that may share a segment's pattern and still be compared one by one.
COMMON_PATTERN = 64


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Texts are lower-cased (A-Z) and cut at ASCII blanks; every shingle counts as
    often as it stands.  A text with fewer words is one shingle, and one without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        block = words[start:start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _ball(pattern: Column, radius: int, bits: range) -> Column:
    """Every pattern that differs from ``pattern`` in at most ``radius`` of
    ``bits``, with how many are flipped.  Each bit flipped is above the last
    one, so no pattern comes twice."""
    choices = F.array(*[F.lit(bit) for bit in bits])

    def flipped(point: Column, bit: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return F.struct(point["pattern"].bitwiseXOR(mask).alias("pattern"), bit.alias("last"),
                        (point["flips"] + 1).alias("flips"))

    layers = [F.array(F.struct(pattern.alias("pattern"), F.lit(-1).alias("last"), F.lit(0).alias("flips")))]
    for _ in range(radius):
        layers.append(F.flatten(F.transform(layers[-1], lambda point: F.transform(
            F.filter(choices, lambda bit: bit > point["last"]), lambda bit: flipped(point, bit)))))
    return F.concat(*layers)


def _searches(max_bits: int) -> list[tuple[int, range, int]]:
    """The segments to search, as number, bits and radius of the ball.  Were two
    fingerprints further apart in each than its radius, they would differ in
    more than ``max_bits`` altogether."""
    width, (radius, rest) = BITS // SEGMENTS, divmod(max_bits, SEGMENTS)
    balls = [(k, range(k * width, (k + 1) * width), radius if k <= rest else radius - 1) for k in range(SEGMENTS)]
    return [ball for ball in balls if ball[2] >= 0]


def _patterns(rows: DataFrame, max_bits: int, around: bool) -> DataFrame:
    """``segment, pattern`` of every fingerprint, or the whole ball around each."""
    def in_segment(segment: int, bits: range, radius: int) -> Column:
        mask = sum(1 << bit for bit in bits)
        own = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long"))
        return F.transform(_ball(own, radius if around else 0, bits), lambda point: F.struct(
            F.lit(segment).alias("segment"), point["pattern"].alias("pattern")))

    patterns = [in_segment(*search) for search in _searches(max_bits)]
    return rows.select("*", F.inline(F.concat(*patterns)))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2, common: int = COMMON_PATTERN) -> DataFrame:
    """Links ``a, b`` that join every two of the distinct ``fingerprint`` values
    at most ``max_bits`` apart, directly or through others so linked.

    ``common`` says how many fingerprints may share a segment's pattern before
    they, and all who would look that pattern up, meet at whole patterns.
    """
    place = ["segment", "pattern"]
    fingerprints = fingerprints.select("fingerprint")
    table, lookups = (_patterns(fingerprints, max_bits, around) for around in (False, True))
    shared = table.groupBy(place).agg(F.count("*").alias("n")).where(F.col("n") > common).select(
        F.col("segment").alias("of"), F.col("pattern").alias("fingerprint"))
    # Those who share a common pattern also look up the ones around it.
    crowded = working_table(_patterns(shared, max_bits, True).where("segment = of").select(place).distinct(), "simhash-crowded")
    others = table.join(crowded, place, "left_anti").withColumnRenamed("fingerprint", "b")
    found = lookups.join(crowded, place, "left_anti").join(others, place).select(F.col("fingerprint").alias("a"), "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    direct = found.where((F.col("a") != F.col("b")) & (apart <= max_bits))
    meeting = lookups.join(crowded, place, "left_semi").select("fingerprint").distinct()
    return direct.union(_links_at_whole_patterns(meeting, max_bits)).distinct()


def _links_at_whole_patterns(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The same links, found where the balls around whole fingerprints meet.

    With an odd distance one side reaches a bit further than the other, and
    only those who reach a meeting point with the shorter reach can be linked
    to by all.
    """
    far, near = (max_bits + 1) // 2, max_bits // 2
    points = fingerprints.select("fingerprint", F.inline(_ball(F.col("fingerprint"), far, range(BITS))))
    members = points.groupBy("pattern").agg(
        F.min(F.when(F.col("flips") <= near, F.col("fingerprint"))).alias("a"), F.count("*").alias("n"),
        F.collect_list("fingerprint").alias("members"))
    links = members.where((F.col("n") > 1) & F.col("a").isNotNull()).select("a", F.explode("members").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return links.where((F.col("a") != F.col("b")) & (apart <= max_bits))


def near_duplicate_groups(rows: DataFrame, id_col: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """``rows``, which hold a ``fingerprint``, with ``component_id`` and ``keeper``.

    ``component_id`` is the smallest id reachable over linked fingerprints, the
    row's own included; null if none of them has an id.  ``keeper`` is true for
    exactly one row of each component, one with that id.  Rows equal in text,
    repeated rows and empty texts (fingerprint 0) are linked like any others.
    Input columns of the added names are replaced.  The rows are stored once.
    """
    rows = rows.drop("component_id", "keeper")
    # Row numbers are fixed once the table is written.
    marked = working_table(rows.withColumn("_row", F.monotonically_increasing_id()), "simhash")
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row")))
    distinct = working_table(marked.groupBy("fingerprint").agg(first.alias("first")), "simhash-distinct")
    labels = working_table(component_labels(fingerprint_links(distinct, max_bits)), "simhash-labels")
    members = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = members.groupBy("component").agg(F.min("first").alias("keeper"))
    groups = working_table(members.join(firsts, "component").select(
        F.col("fingerprint").alias("_print"), F.col("keeper.id").alias("component_id"),
        F.col("keeper.row").alias("_keeper")), "simhash-groups")
    return marked.join(groups, marked["fingerprint"] == groups["_print"]).select(
        *[marked[c] for c in rows.columns], "component_id", (F.col("_row") == F.col("_keeper")).alias("keeper"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
