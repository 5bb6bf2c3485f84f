"""The prefix trie of conversations: which openings many of them share.

Conversations are cut into shards by ranges of their ids.  A shard keeps one
bitset of its conversations for each (position, turn): the *vertical* index.
Walking the trie depth first, a node's members are a bitset, and its children
are that bitset intersected with the postings of the next turns.  Only nodes
leave a shard, with counts and the list of conversations that end there, so a
turn that a third of all conversations share costs one row a shard.

Nodes of one path are then summed over the shards.  What a node's whole subtree
adds up to is gathered in rounds of doubling distance: after round k each node
holds the sums of its descendants fewer than 2^k turns below it.  The rounds
grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import working_table

# Conversations in one shard: the length of its bitsets.
SHARD_CONVERSATIONS = 1024
ROOT = b""

NODE_SCHEMA = ("path binary, above array<binary>, depth long, n_convs long, conv_id long, size long, "
               "first_id long, ends string")


def turn_key(role: str = "role", text: str = "text") -> F.Column:
    """A 128-bit key of a turn's role and text."""
    return F.unhex(F.md5(F.concat_ws(":", F.length(role), F.col(role), F.col(text)).cast("binary")))


class Shard:
    """Some conversations, each a list of (turn key, text length), and their vertical index."""

    def __init__(self, conversations: dict[int, list[tuple[bytes, int]]]):
        self.ids, self.turns = list(conversations), list(conversations.values())
        self.postings: dict[tuple[int, bytes], int] = defaultdict(int)
        self.ending: dict[int, int] = defaultdict(int)
        for number, turns in enumerate(self.turns):
            self.ending[len(turns)] |= 1 << number
            for position, (key, _) in enumerate(turns):
                self.postings[position, key] |= 1 << number

    def members(self, bits: int) -> Iterator[int]:
        while bits:
            lowest = bits & -bits
            yield lowest.bit_length() - 1
            bits ^= lowest

    def nodes(self) -> Iterator[tuple]:
        """Every node as a row of ``NODE_SCHEMA``, parents before their children."""
        paths = [ROOT]  # of the node in hand and those above it
        todo = [(0, (1 << len(self.ids)) - 1, ROOT, 0)]
        while todo:
            depth, bits, path, size = todo.pop()
            paths[depth:] = [path]
            first = self.ids[next(self.members(bits))]
            above = [paths[depth - step] for step in powers_upto(depth)]
            ended = bits & self.ending[depth]
            ends = ",".join(str(self.ids[i]) for i in self.members(ended)) if ended else None
            yield path, above, depth, bits.bit_count(), first, size, self.ids[0], ends
            bits ^= ended
            while bits:
                key, length = self.turns[next(self.members(bits))][depth]
                child = bits & self.postings[depth, key]
                todo.append((depth + 1, child, hashlib.md5(path + key).digest(), length))
                bits ^= child


def powers_upto(depth: int) -> list[int]:
    return [1 << k for k in range(depth.bit_length())]


def shard_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of every shard, from turns sorted by conversation and position."""
    held: dict[int, list[tuple[bytes, int]]] = {}

    def flush() -> pd.DataFrame:
        columns = [part.split(" ")[0] for part in NODE_SCHEMA.split(", ")]
        return pd.DataFrame(list(Shard(held).nodes()), columns=columns)

    for batch in batches:
        for conv, key, size in zip(batch["conv_id"].tolist(), batch["key"], batch["size"].tolist()):
            if conv not in held:
                if len(held) == SHARD_CONVERSATIONS:
                    yield flush()
                    held = {}
                held[conv] = []
            if key is not None:
                held[conv].append((key, size))
    if held:
        yield flush()


def end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's list of ended conversations, whose parts arrive in
    order.  The digest reads its input in sequence, so the parts stream through
    one task; they are never held together."""
    path, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch["path"], batch["ends"]):
            if node != path:
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = node, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(path, digest.hexdigest())], columns=["path", "ends_sha256"])


def with_subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over each node's subtree, itself included."""
    longest = nodes.agg(F.max(F.size("above"))).first()[0] or 0
    for step in range(longest):
        below = nodes.where(F.size("above") > step).groupBy(F.col("above")[step].alias("path")).agg(
            *[F.sum(c).alias(f"_{c}") for c in columns])
        nodes = nodes.join(below, "path", "left").select(
            *[c for c in nodes.columns if c not in columns],
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns])
        nodes = working_table(nodes, "trie-sums")
    return nodes


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row for every distinct opening of a conversation, the empty one included.

    ``turns`` holds ``conv_id, position, role, text``; a conversation without
    turns is one row with a null position.  Turns are ordered by position; equal
    positions by role and text.  Null roles and texts count as empty, empty ones
    are turns like any other, and repeated rows are turns of their own.  Further
    columns are ignored, as are rows with a null ``conv_id``.  No rows give no nodes.

    A node's ``conv_id`` is the smallest conversation that starts with it,
    ``saved_tokens`` what its subtree saves in characters when each shared turn is
    kept once, and ``ends_sha256`` the digest of the conversations that end at it.
    """
    keyed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = keyed.select(
        "conv_id", "position", F.when(F.col("position").isNotNull(), turn_key()).alias("key"), F.length("text").cast("long").alias("size"))
    placed = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position", "key")
    parts = working_table(placed.select("conv_id", "key", "size").mapInPandas(shard_nodes, NODE_SCHEMA), "trie-shards")

    merged = parts.groupBy("path").agg(
        F.max("above").alias("above"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.max("size").alias("size"))
    children = parts.where("depth > 0").groupBy("path").agg(F.max(F.col("above")[0]).alias("parent")).groupBy(
        F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = merged.join(children, "path", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")})
    nodes = with_subtree_sums(working_table(counted.drop("size").withColumn(
        "n_leaves", (F.col("n_children") == 0).cast("long")), "trie-nodes"), ["n_leaves", "saved_tokens"])

    ends = parts.where(F.col("ends").isNotNull()).select("path", "first_id", "ends").repartition("path").sortWithinPartitions(
        "path", "first_id").select("path", "ends").mapInPandas(end_digests, "path binary, ends_sha256 string")
    parents = nodes.select(F.col("path").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(ends, "path", "left")
        .join(parents, F.try_element_at("above", F.lit(1)) == F.col("_parent"), "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
