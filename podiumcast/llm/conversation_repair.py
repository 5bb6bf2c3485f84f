"""Cheapest repairs of conversations whose turns are out of order or faulty.

A repaired conversation is empty, or an optional system turn followed by pairs
of user and assistant turns.  Each turn is kept, given another role or deleted,
and empty turns may be inserted, each at a cost.

A conversation becomes a string of symbols, one for the role and fault of each
turn.  Whatever a run of symbols leads to is a min-plus transfer matrix: for
each pair of grammar states the least cost and, as a rope, the edits that reach
it.  Conversations repeat the same runs over and over, so Re-Pair compresses the
strings of many conversations into one grammar, and one matrix for each rule,
made from those of its two parts, serves all of them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import working_table

# States of the repaired conversation so far: nothing, a system turn, a user
# turn last, an assistant turn last.  It may end in the first or the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
NEXT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
RIGHT_PAIRS = ("su", "ua", "au")

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Turns whose symbols share one grammar; a longer conversation has one of its own.
GRAMMAR_TURNS = 50_000
BLANKS = " \t\n\v\f\r"


@dataclass(frozen=True)
class Rope:
    """Text as a tree of shared parts.  Equal texts have equal lengths and
    hashes, so a comparison skips equal parts without reading them."""

    length: int = 0
    value: int = 0
    text: str | None = ""
    parts: tuple[Rope, ...] = field(default=(), repr=False)

    PRIME = (1 << 61) - 1
    BASE = 1_000_003
    SHORT = 32

    @staticmethod
    def of(text: str) -> Rope:
        value = 0
        for letter in text:
            value = (value * Rope.BASE + ord(letter)) % Rope.PRIME
        return Rope(len(text), value, text)

    def __add__(self, other: Rope) -> Rope:
        if not self.length or not other.length:
            return self if self.length else other
        length = self.length + other.length
        value = (self.value * pow(Rope.BASE, other.length, Rope.PRIME) + other.value) % Rope.PRIME
        if length <= Rope.SHORT:
            return Rope(length, value, self.text + other.text)
        return Rope(length, value, None, (self, other))

    def __lt__(self, other: Rope) -> bool:
        left, right = [self], [other]
        while left and right:
            a, b = left.pop(), right.pop()
            if (a.length, a.value) == (b.length, b.value):
                continue
            if a.text is not None and b.text is not None:
                shared = min(a.length, b.length)
                if a.text[:shared] != b.text[:shared]:
                    return a.text < b.text
                left += [Rope.of(a.text[shared:])] if a.length > shared else []
                right += [Rope.of(b.text[shared:])] if b.length > shared else []
            elif b.text is not None or (a.text is None and a.length >= b.length):
                left += a.parts[::-1]
                right.append(b)
            else:
                left.append(a)
                right += b.parts[::-1]
        return not left and bool(right)

    def __str__(self) -> str:
        out, todo = [], [self]
        while todo:
            part = todo.pop()
            if part.text is None:
                todo += part.parts[::-1]
            else:
                out.append(part.text)
        return "".join(out)


# (from state, to state) to the least cost and its first edits in text order.
# No edits of one run are the beginning of others at the same cost, so the
# least edits of two runs are those of each.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def least(options: Iterator[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    out: Matrix = {}
    for states, cost, edits in options:
        known = out.get(states)
        if known is None or cost < known[0] or (cost == known[0] and edits < known[1]):
            out[states] = cost, edits
    return out


def then(first: Matrix, second: Matrix) -> Matrix:
    """The transfer matrix of one run after another."""
    return least(((i, j), a + b, x + y) for (i, k), (a, x) in first.items() for (m, j), (b, y) in second.items() if k == m)


STAY: Matrix = {(i, i): (0, Rope()) for i in range(4)}
INSERTED: Matrix = least(((i, NEXT[role][i]), INSERT, Rope.of("I")) for role in "ua" for i in NEXT[role])
# Up to two turns inserted at one place; more lead nowhere new.
GAP: Matrix = least((states, *edits) for run in (STAY, INSERTED, then(INSERTED, INSERTED)) for states, edits in run.items())


def turn_matrix(symbol: str) -> Matrix:
    """What one turn can become.  A symbol is the role's letter, in upper case if
    the text is truncated; x stands for a turn that has to go."""
    options = [((i, i), DELETE, Rope.of("D")) for i in range(4)]
    if symbol != "x":
        fault = TRUNCATED if symbol.isupper() else 0
        options += [((i, j), fault, Rope.of("K")) for i, j in NEXT.get(symbol.lower(), {}).items()]
        options += [((i, j), fault + REROLE, Rope.of("R")) for role in "ua" for i, j in NEXT[role].items()]
    return then(GAP, least(iter(options)))


class Grammar:
    """Re-Pair over many symbol strings, with the matrix of every rule.

    Each round gives a rule to all pairs at least half as frequent as the most
    frequent one, so strings of n symbols take about log n rounds.
    """

    def __init__(self, strings: list[str]):
        self.matrices = {symbol: turn_matrix(symbol) for symbol in set("".join(strings))}
        self.strings: list[list] = [list(s) for s in strings]
        while pairs := self.frequent_pairs():
            self.strings = [self.replaced(s, pairs) for s in self.strings]

    def frequent_pairs(self) -> dict[tuple, int]:
        counts = Counter(pair for s in self.strings for pair in zip(s, s[1:]))
        top = max(counts.values(), default=0)
        rules = {}
        for pair, count in counts.items():
            if count >= max(2, top / 2):
                rules[pair] = len(self.matrices)
                self.matrices[rules[pair]] = then(self.matrices[pair[0]], self.matrices[pair[1]])
        return rules

    @staticmethod
    def replaced(string: list, rules: dict[tuple, int]) -> list:
        out, at = [], 0
        while at < len(string):
            rule = rules.get(tuple(string[at:at + 2]))
            out.append(string[at] if rule is None else rule)
            at += 1 if rule is None else 2
        return out

    def repairs(self) -> Iterator[tuple[int, str]]:
        """The least cost of every string, with its edits."""
        for string in self.strings:
            runs = [self.matrices[symbol] for symbol in string] or [STAY]
            while len(runs) > 1:  # in pairs, so that a long string's ropes stay shallow
                runs = [then(*runs[i:i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
            whole = then(runs[0], GAP)
            ends = least(((0, 0), *whole[NOTHING, end]) for end in ENDS if (NOTHING, end) in whole)
            yield ends[0, 0][0], str(ends[0, 0][1])


FAULTS = ("blank", "duplicate", "truncated")
REPAIR_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@dataclass
class Faults:
    """What is counted while a conversation's turns pass by."""

    symbols: list[str] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)
    before: str | None = None
    first: int | None = None
    last: int | None = None

    def add(self, turn, initial: str, fault: str | None) -> None:
        role = initial if initial in NEXT else "o"
        self.symbols.append("x" if fault in FAULTS[:2] else role.upper() if fault else role)
        self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + initial not in RIGHT_PAIRS
        self.before = initial
        if not pd.isna(turn):
            self.counts["turns"] += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.last) - int(self.first) + 1 - self.counts["turns"]
        return gaps, *[self.counts[name] for name in (*FAULTS, "illegal")]


def cheapest_repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation, from turns sorted by conversation and turn."""
    held: dict[int, Faults] = {}
    turns = 0

    def flush() -> pd.DataFrame:
        strings = {s: None for s in ("".join(f.symbols) for f in held.values())}
        solved = dict(zip(strings, Grammar(list(strings)).repairs()))
        rows = [(conv, *f.row(), *solved["".join(f.symbols)]) for conv, f in held.items()]
        return pd.DataFrame(rows, columns=[part.split(" ")[0] for part in REPAIR_SCHEMA.split(", ")])

    for batch in batches:
        for conv, turn, initial, fault in zip(batch["conv_id"].tolist(), batch["turn"].astype("Int64").tolist(), batch["initial"], batch["fault"]):
            if conv not in held:
                if turns >= GRAMMAR_TURNS:
                    yield flush()
                    held, turns = {}, 0
                held[conv] = Faults()
            held[conv].add(turn, initial, fault)
            turns += 1
    if held:
        yield flush()


def keyed_turns(turns: DataFrame) -> DataFrame:
    """Turns with a key of role and text, which also orders those of equal number."""
    filled = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.withColumn("key", F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, the least cost of repairing it and the edits.

    ``turns`` holds ``conv_id, turn, role, text``; further columns are ignored.
    Turns are taken by number, nulls first, equal ones by a key of role and text.
    Null roles and texts count as one blank.  Of a turn's faults (blank, a
    repeated role and text, truncated) the first counts.  ``audit`` spells the
    edits in order: Keep, Rerole, Delete and Insert; of several cheapest repairs
    it is the first in ASCII order.  Turns of no conversation (a null
    ``conv_id``) are left out, and no turns give no rows.
    """
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    rows = keyed_turns(turns).select("conv_id", "turn", "key", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    copies = Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.col("last").isin(".", "!", "?"), "truncated")
    placed = rows.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "key", "copy")
    return placed.select("conv_id", "turn", "initial", fault.alias("fault")).mapInPandas(cheapest_repairs, REPAIR_SCHEMA)


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns of each conversation, whose edits arrive before its turns."""
    names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
    conv, edits, at, place, state = None, "", 0, 0, NOTHING
    for batch in batches:
        out = []

        def add(role: str, text: str) -> None:
            nonlocal place
            place += 1
            out.append((conv, place, role, text))

        def insert_turns() -> None:
            nonlocal at, state
            while edits[at:at + 1] == "I":
                state = ASSISTANT if state == USER else USER
                add(names[state], "")
                at += 1

        for conv_id, audit, role, text in zip(batch["conv_id"].tolist(), batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                conv, edits, at, place, state = conv_id, audit, 0, 0, NOTHING
                insert_turns()
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[:1] == "s" else ASSISTANT if state == USER else USER
                add(role if edit == "K" else names[state], text)
            insert_turns()
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every conversation after its ``repairs``, numbered from 1 by
    ``place``.  Those of one conversation lie together and in order."""
    edits = repairs.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), F.lit("").alias("key"),
                           F.lit("").alias("role"), F.lit("").alias("text"))
    rows = keyed_turns(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    order = ("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "key")
    placed = rows.repartition("conv_id").sortWithinPartitions(*order)
    return placed.select("conv_id", "audit", "role", "text").mapInPandas(apply_edits, "conv_id long, place long, role string, text string")


def turn_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's ``role:text`` lines, from turns in order."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(batch["conv_id"].tolist(), batch["place"], batch["role"], batch["text"]):
            if place == 1:
                done += [(conv, digest.hexdigest())] if digest else []
                conv, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`conversation_repairs` with the digest of each repaired conversation."""
    repairs = working_table(conversation_repairs(turns), "conversation-repairs")
    digests = repaired_turns(turns, repairs).mapInPandas(turn_digests, "conv_id long, repaired_sha256 string")
    return repairs.join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
