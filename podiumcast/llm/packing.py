"""Pack documents into as few fixed-length training sequences as possible.

A piece's length is all that matters for packing, and lengths are bounded by
the sequence length.  So the corpus is first counted by length, however many
documents it has, and the plan is made on those counts:

* *Dominance.*  Sets of pieces that no other choice can beat are fixed at once:
  a piece beside which nothing fits, two pieces that fill a sequence exactly,
  and a piece with the largest partner when only one more can fit.  What is left
  is a smaller problem of the same kind.
* *Best fit.*  The remaining lengths, longest first, each go where they leave
  the least room.

The plan says which ranks of each length go where; every piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import working_table
from .tokens import default_tokenizer, read_tokenizer, text_encoder

CAPACITY = 2048
ID_BYTES = 4


@dataclass(frozen=True)
class Slot:
    """Ranks ``first_rank`` to ``last_rank`` of one length: ``per_sequence`` of
    them side by side from ``offset`` in each sequence from ``sequence`` on."""

    length: int
    first_rank: int
    last_rank: int
    sequence: int
    per_sequence: int
    offset: int


class SequencePlan:
    """Places counted piece lengths into sequences of one capacity."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.placed: dict[int, int] = defaultdict(int)
        self.slots: list[Slot] = []
        self.sequences = 0
        self.fix_dominating_sets()
        self.best_fit()

    def place(self, length: int, count: int, sequence: int, per_sequence: int, offset: int) -> None:
        rank = self.placed[length]
        self.slots.append(Slot(length, rank, rank + count - 1, sequence, per_sequence, offset))
        self.placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def fix(self, count: int, *lengths: int) -> None:
        """Close ``count`` new sequences that each hold these lengths."""
        offset = 0
        for length in lengths:
            self.place(length, count, self.sequences, 1, offset)
            offset += length
        self.sequences += count

    def partner(self, length: int) -> int | None:
        """The length whose union with this one dominates every other set
        around it; 0 when nothing fits beside it, None when nothing dominates."""
        room = self.capacity - length
        others = {other: n - (other == length) for other, n in self.left.items() if n > (other == length)}
        fitting = [other for other in others if other <= room]
        if not fitting:
            return 0
        if room in others:
            return room
        smallest = min(fitting)
        second = smallest if others[smallest] > 1 else min((o for o in fitting if o != smallest), default=room)
        return max(fitting) if smallest + second > room else None

    def fix_dominating_sets(self) -> None:
        shrinking = True
        while shrinking:
            shrinking = False
            for length in sorted(self.left, reverse=True):
                while length in self.left and (other := self.partner(length)) is not None:
                    shrinking = True
                    if other == 0:
                        self.fix(self.left[length], length)
                    elif other == length:
                        self.fix_twins(length)
                    else:
                        self.fix(min(self.left[length], self.left[other]), length, other)

    def fix_twins(self, length: int) -> None:
        count = self.left[length] // 2
        self.place(length, 2 * count, self.sequences, 2, 0)
        self.sequences += count

    def best_fit(self) -> None:
        open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)
        for length in sorted(self.left, reverse=True):
            while need := self.left.get(length, 0):
                room = min((r for r, groups in open_by_room.items() if r >= length and groups), default=None)
                if room is None:
                    room, fit = self.capacity, self.capacity // length
                    first, many = self.sequences, -(-need // fit)
                    self.sequences += many
                else:
                    fit = room // length
                    first, many = open_by_room[room].pop()
                full = min(many, need // fit)
                if full:
                    self.place(length, full * fit, first, fit, self.capacity - room)
                    open_by_room[room - fit * length].append((first, full))
                if full < many and (rest := min(fit, self.left.get(length, 0))):
                    self.place(length, rest, first + full, rest, self.capacity - room)
                    open_by_room[room - rest * length].append((first + full, 1))
                    full += 1
                if full < many:
                    open_by_room[room].append((first + full, many - full))


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Every document as token pieces of at most ``capacity`` ids:
    ``doc_id, piece, start, length, ids, task, nth``.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  Longer ones are cut so that only the first piece may be
    shorter than ``capacity``.  ``ids`` holds little-endian unsigned 32-bit
    integers.  ``task`` and ``nth`` number the pieces of each length, for
    :func:`pack_pieces`; store the result before reading it more than once.
    """
    vocabulary = read_tokenizer(tokenizer_file or default_tokenizer())
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(vocabulary, control_tokens=True)
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (encoder.encode(text) if text else b"") + end
                total, piece, start = len(ids) // ID_BYTES, 0, 0
                length = (total - 1) % capacity + 1
                while start < total:
                    rows.append((doc_id, piece, start, length, ids[start * ID_BYTES:(start + length) * ID_BYTES], task,
                                 seen[length]))
                    seen[length] += 1
                    piece, start, length = piece + 1, start + length, capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    # As text, a large id stays exact next to a null.
    narrow = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = narrow.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids binary, task int, nth long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` in place of ``task``
    and ``nth``: each sequence is filled from 0 without a gap, up to
    ``capacity``.  Every other column is kept; an empty table stays empty."""
    spark = pieces.sparkSession
    by_task = working_table(pieces.groupBy("length", "task").count(), "pack-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        [astuple(s) for s in SequencePlan(counts, capacity).slots],
        "length long, first_rank long, last_rank long, sequence long, per_sequence long, slot_offset long")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranks = by_task.withColumn("before", before)
    meets = (F.col("first_rank") < F.col("before") + F.col("count")) & (F.col("last_rank") >= F.col("before"))
    places = ranks.join(slots, "length").where(meets).groupBy("length", "task", "before").agg(F.collect_list(
        F.struct("first_rank", "last_rank", "sequence", "per_sequence", "slot_offset")).alias("slots"))

    rank = F.col("before") + F.col("nth")
    ranked = pieces.join(working_table(places, "pack-places"), ["length", "task"]).withColumn("rank", rank)
    slot = F.filter("slots", lambda s: (s["first_rank"] <= F.col("rank")) & (F.col("rank") <= s["last_rank"]))[0]
    turn = F.col("rank") - F.col("slot.first_rank")
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return ranked.withColumn("slot", slot).select(
        *kept, (F.col("slot.sequence") + F.floor(turn / F.col("slot.per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("slot.slot_offset") + turn % F.col("slot.per_sequence") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 2048, with a checksum of each piece."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(working_table(summed, "token-pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
