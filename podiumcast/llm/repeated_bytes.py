"""Bytes that an earlier document already holds, as part of a string of some length.

Every string of ``length`` bytes is named by its *anchor*: the run of
``ANCHOR_BYTES`` bytes in it with the least hash.  Equal strings have equal
anchors, and neighbouring strings mostly share one, so a *region* of strings
travels as one row instead of one for each byte.

* Regions that are equal as a whole, as inside long copies, are settled by their
  hashes: all but those of the first document are repeats.
* Regions that only share their anchor, as at both ends of a copy, send their
  bytes.  The suffixes whose first ``length`` bytes have the hash of others' are
  sorted: prefix polynomial hashes and a binary search
  give the common extension of two suffixes, so a merge sort compares them in
  logarithmic time, and equal neighbours are verified byte by byte.
* An anchor with very many different regions is too much for one task.  Its
  strings are grouped by their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import text_key, working_table

ANCHOR_BYTES = 16
# Bytes hashed at a time; longer texts are cut, and a region that is cut is
# compared by its bytes.
SLICE_BYTES = 1 << 20
# Different regions of one anchor that a single task sorts: about 4 MB of text.
SORTED_REGIONS = 50_000
# Regions whose suffixes are sorted together.
CHUNK_REGIONS = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all its bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashedText:
    """Bytes with prefix polynomial hashes modulo 2^64."""

    def __init__(self, data: np.ndarray):
        self.data = data
        powers = np.full(len(data) + 1, _BASE)
        inverse = np.full(len(data) + 1, _INVERSE)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * np.cumprod(powers, dtype=np.uint64)[:-1], out=self.prefix[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share."""
        shared = np.full(len(a), length)
        rest = np.flatnonzero(self.hashes(a, length) != self.hashes(b, length))
        a, b = a[rest], b[rest]
        from_a, from_b, scale_a, scale_b = self.prefix[a], self.prefix[b], self.inverse[a], self.inverse[b]
        upto = np.zeros(len(a), np.int64)
        for bit in reversed(range(length.bit_length())):
            longer = np.minimum(upto + (1 << bit), length)
            equal = (self.prefix[a + longer] - from_a) * scale_a == (self.prefix[b + longer] - from_b) * scale_b
            upto = np.where(equal, longer, upto)
        shared[rest] = upto
        return shared

    def compared(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """-1, 0 or 1 as suffix ``a`` sorts before, with or after ``b`` by its
        first ``length`` bytes."""
        shared = self.common(a, b, length)
        at = np.minimum(shared, length - 1)
        return np.sign(self.data[a + at].astype(np.int16) - self.data[b + at])


def suffix_order(text: HashedText, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """The order of the suffixes at ``starts`` inside each ``group`` (ascending),
    by a merge sort of all groups at once.  Each suffix finds its place in the
    neighbouring run by binary search."""
    order = np.arange(len(starts))
    bounds = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0, [True]]))
    sizes = np.diff(bounds)
    first, last = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    here, width = order, 1
    while len(here := here[(last - first)[here] > width]):
        place = here - first[here]
        run = place // width
        begin = np.minimum(first[here] + (run ^ 1) * width, last[here])
        low, end = begin.copy(), np.minimum(begin + width, last[here])
        own = starts[order[here]]
        todo = np.flatnonzero(low < end)
        while len(todo):
            middle = (low[todo] + end[todo]) // 2
            sign = text.compared(starts[order[middle]], own[todo], length)
            # Of equal suffixes, those of the left run stay first.
            goes_on = sign < (run[todo] % 2)
            low[todo], end[todo] = np.where(goes_on, middle + 1, low[todo]), np.where(goes_on, end[todo], middle)
            todo = todo[low[todo] < end[todo]]
        target = first[here] + run // 2 * 2 * width + place % width + low - begin
        merged = order.copy()
        merged[target] = order[here]
        order, width = merged, width * 2
    return order


def regions(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, anchor and hash of each region of ``data``;
    ``ends`` gives for each byte where its text ends."""
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    text = HashedText(data)
    key = mixed(text.hashes(np.arange(len(data) - ANCHOR_BYTES + 1), ANCHOR_BYTES))
    at, value = np.arange(len(key)), key
    span, wanted = 1, length - ANCHOR_BYTES + 1
    while span < wanted:  # the leftmost least hash of ever longer runs
        step = min(span, wanted - span)
        later = value[step:] < value[:-step]
        at, value = np.where(later, at[step:], at[:-step]), np.where(later, value[step:], value[:-step])
        span += step
    inside = np.arange(strings) + length <= ends[:strings]
    at = np.where(inside, at[:strings], -1)
    start = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (ends[1:strings] != ends[:strings - 1])]))
    count = np.diff(np.append(start, strings))
    start, count = start[at[start] >= 0], count[at[start] >= 0]
    whole = mixed(text.hashes(start, count + length - 1) + count.astype(np.uint64))
    return start, count, key[at[start]], whole


# What a slice of texts settles by itself, before anything is shuffled: an
# earlier document in it has the same region, or the anchor has so many
# different regions there that this one's bytes are needed anyway.
UNSETTLED, REPEAT, OPEN = range(3)
# Regions of one anchor that a slice passes on unsettled.
REGIONS_SENT = 8

REGION_SCHEMA = "doc_id long, text_key int, start long, count int, anchor long, region long, settled byte, meet long"


def settled_regions(doc_id: np.ndarray, anchor: np.ndarray, region: np.ndarray) -> np.ndarray:
    """What is settled about each region of one slice."""
    order = np.lexsort((doc_id, region, anchor))
    new_anchor = np.concatenate([[True], np.diff(anchor[order]) != 0])
    new_region = new_anchor | np.concatenate([[True], np.diff(region[order]) != 0])
    number = np.cumsum(new_region) - 1
    owner = doc_id[order][new_region][number]
    rank = number - number[np.flatnonzero(new_anchor)][np.cumsum(new_anchor) - 1]
    out = np.empty(len(order), np.int8)
    out[order] = np.where(doc_id[order] > owner, REPEAT, np.where(rank >= REGIONS_SENT, OPEN, UNSETTLED))
    return out


def document_regions(length: int):
    """Function from batches of ``doc_id, text_key, bytes`` to their regions."""

    def of_pieces(pieces: list[tuple[int, int, int, np.ndarray]]) -> pd.DataFrame:
        sizes = np.array([len(data) for *_, data in pieces])
        upto = np.cumsum(sizes)
        start, count, anchor, region = regions(np.concatenate([data for *_, data in pieces]), np.repeat(upto, sizes), length)
        piece = np.searchsorted(upto, start, side="right")
        ids, keys, offsets = (np.array([p[i] for p in pieces])[piece] for i in range(3))
        settled = settled_regions(ids, anchor, region)
        # Settled regions meet no others, so a popular anchor isn't sent to one task over and over.
        meet = np.where(settled == UNSETTLED, anchor, mixed(anchor + (ids + start).astype(np.uint64)))
        return pd.DataFrame({
            "doc_id": ids, "text_key": keys.astype(np.int32), "start": start - (upto - sizes)[piece] + offsets, "count": count.astype(np.int32),
            "anchor": anchor.view(np.int64), "region": region.view(np.int64), "settled": settled,
            "meet": meet.view(np.int64)})

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, size = [], 0
        for batch in batches:
            for doc_id, key, raw in zip(batch["doc_id"].tolist(), batch["text_key"].tolist(), batch["bytes"]):
                data = np.frombuffer(raw, np.uint8)
                for offset in range(0, max(len(data) - length + 1, 0), SLICE_BYTES):
                    part = data[offset:offset + SLICE_BYTES + length - 1]
                    pieces.append((doc_id, key, offset, part))
                    size += len(part)
                    if size >= SLICE_BYTES:
                        yield of_pieces(pieces)
                        pieces, size = [], 0
        if pieces:
            yield of_pieces(pieces)

    return of_batches


def repeated_values(values: np.ndarray) -> np.ndarray:
    """Which of ``values`` come more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def sorted_repeats(length: int):
    """Function from regions with their bytes, sorted by anchor, to the strings
    among them that an earlier document holds: ``doc_id, text_key, start, count``."""

    def of_chunk(rows: list[tuple]) -> pd.DataFrame:
        anchors, doc_id, key, start, raw = (np.array(column) if i < 4 else column for i, column in enumerate(zip(*rows)))
        sizes = np.array([len(data) for data in raw])
        begin = np.cumsum(sizes) - sizes
        text = HashedText(np.frombuffer(b"".join(raw), np.uint8))
        strings = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), strings)
        at = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        # Equal strings have equal hashes, so one whose hash stands alone needs no sorting.
        again = repeated_values(text.hashes(at, length))
        row, at = row[again], at[again]
        if not len(row):
            return pd.DataFrame({"doc_id": doc_id[:0], "text_key": key[:0], "start": start[:0], "count": np.empty(0, np.int32)})

        # Equal strings hold their anchor at the same distance, so only those meet.
        grams = np.arange(len(text.data) - ANCHOR_BYTES + 1)
        found = grams[mixed(text.hashes(grams, ANCHOR_BYTES)).view(np.int64) == np.repeat(anchors, sizes)[:len(grams)]]
        ahead = found[np.searchsorted(found, begin)][row] - at
        by_group = np.lexsort((ahead, anchors[row]))
        other = np.diff(anchors[row][by_group]) | np.diff(ahead[by_group])
        group = np.cumsum(np.concatenate([[0], other != 0]))

        order = by_group[suffix_order(text, at[by_group], group, length)]
        same = np.flatnonzero(np.diff(group) == 0)
        a, b = at[order[same]], at[order[same + 1]]
        equal = text.hashes(a, length) == text.hashes(b, length)
        string = np.lib.stride_tricks.sliding_window_view(text.data, length)
        equal[equal] = (string[a[equal]] == string[b[equal]]).all(axis=1)  # hashes may collide, bytes can't
        fresh = np.ones(len(order), bool)
        fresh[same[equal] + 1] = False
        ids = doc_id[row[order]]
        owner = np.minimum.reduceat(ids, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        repeat = np.sort(order[ids > owner])

        # Neighbouring strings of one region leave as one row.
        opens = np.flatnonzero(np.concatenate([[True], (np.diff(at[repeat]) != 1) | (np.diff(row[repeat]) != 0)])[:len(repeat)])
        head = repeat[opens]
        return pd.DataFrame({
            "doc_id": doc_id[row[head]], "text_key": key[row[head]], "start": start[row[head]] + at[head] - begin[row[head]],
            "count": np.diff(np.append(opens, len(repeat))).astype(np.int32)})

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if len(held) >= CHUNK_REGIONS and row[0] != held[-1][0]:
                    yield of_chunk(held)
                    held = []
                held.append(row)
        if held:
            yield of_chunk(held)

    return of_batches


PLACE = ("doc_id", "text_key", "start", "count")


def repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Strings of ``length`` bytes that a document with a smaller id also holds.

    ``docs`` holds ``doc_id, text_key, bytes``.  A result row stands for ``count``
    strings that start at ``start`` and the bytes after it.
    """
    entries = docs.mapInPandas(document_regions(length), REGION_SCHEMA)
    alike, related = Window.partitionBy("meet", "region"), Window.partitionBy("meet")
    judged = entries.withColumn("owner", F.min("doc_id").over(alike)).withColumns(
        {"_low": F.min("region").over(related), "_high": F.max("region").over(related)})
    repeat = (F.col("settled") == REPEAT) | (F.col("doc_id") > F.col("owner"))
    open_ = (F.col("settled") == OPEN) | (F.col("_low") != F.col("_high"))
    shared = working_table(judged.select(
        *PLACE, F.when(~repeat, F.col("anchor")).alias("anchor")).where(repeat | open_), "shared-regions")

    # The bytes of the other regions, in one pass over the texts that hold any.
    asked = shared.where(F.col("anchor").isNotNull())
    crowded = asked.groupBy("anchor").count().where(F.col("count") > SORTED_REGIONS).select("anchor", F.lit(True).alias("crowded"))
    places = asked.join(crowded, "anchor", "left").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "crowded", "start", "count")).alias("asked"))
    cut = F.transform("asked", lambda r: F.struct(
        r["anchor"].alias("anchor"), r["crowded"].alias("crowded"), r["start"].alias("start"),
        F.substring("bytes", (r["start"] + 1).cast("int"), r["count"] + length - 1).alias("bytes")))
    texts = working_table(docs.join(places, ["doc_id", "text_key"]).select("doc_id", "text_key", F.inline(cut)), "region-bytes")

    few = texts.where(F.col("crowded").isNull()).select("anchor", "doc_id", "text_key", "start", "bytes")
    by_order = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        sorted_repeats(length), "doc_id long, text_key int, start long, count int")
    strings = texts.where("crowded").select(
        "doc_id", "text_key", "start", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("at")).select(
        "doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), F.substring("bytes", F.col("at") + 1, F.lit(length)).alias("string"))
    first = strings.groupBy("string").agg(F.min("doc_id").alias("owner"))
    by_bytes = strings.join(first, "string").where("doc_id > owner").select("doc_id", "text_key", "start", F.lit(1).alias("count"))
    return shared.where(F.col("anchor").isNull()).select(*PLACE).unionByName(by_order).unionByName(by_bytes)


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The separate runs that overlapping or touching spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[fresh].tolist(), reach[np.append(fresh[1:], len(starts)) - 1].tolist()))


def keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_key(F.col("text")).bitwiseAND(0x7FFFFFFF).cast("int").alias("text_key"),
                       F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))


def kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for raw, found in zip(batch["bytes"].to_pylist(), batch["found"].to_pylist()):
            spans, kept, upto = [], [], 0
            if found:
                places = np.array([(f["start"], f["end"]) for f in found], np.int64)
                spans = merged_spans(places[:, 0], places[:, 1])
            for start, end in spans:
                kept.append(raw[upto:start])
                upto = end
            out.append((len(raw), sum(end - start for start, end in spans), len(spans), b"".join([*kept, raw[upto:]])))
        sizes, removed, runs, kept = zip(*out) if out else ((),) * 4
        # The ids pass through as they are: next to a null, pandas would round large ones.
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.array(column, pa.int64()) for column in (sizes, removed, runs)], pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The bytes that each document keeps once every byte is removed that lies in
    a string of ``length`` bytes found in a document with a smaller id.

    ``docs`` holds ``doc_id, text``; further columns are ignored.  Strings are
    judged on the texts as they come, never across documents.  A null text is
    empty; texts shorter than ``length`` and documents with a null id keep all
    their bytes.  Rows with equal ids don't count as one another's predecessors.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``.
    """
    texts = keyed_bytes(docs)
    found = repeated_strings(texts.where(F.col("doc_id").isNotNull()), length)
    spans = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("count") + length - 1).alias("end"))).alias("found"))
    return texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "bytes", "found").mapInArrow(
        kept_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to earlier ones, and a digest of what it keeps."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
