"""Conversation tries, conversation repairs and repeated bytes against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from podiumcast.llm import conversation_repair, conversation_trie, repeated_bytes

TURNS = "conv_id long, position long, turn long, role string, text string, path string"


def made_up_turns(seed: int = 3) -> list[tuple]:
    """Chat turns made up for these tests, with nulls, repeats and a long conversation."""
    pick = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(400 if conv == 7 else pick.randint(1, 6)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", None])
            text = pick.choice(["Hi.", "Yes!", "and then", "", None, f"Well {pick.randint(0, 3)}."])
            rows += [(conv, turn, turn if pick.random() < 0.9 else None, role, text, "x")] * (2 if pick.random() < 0.1 else 1)
    return rows


def test_trie_equals_a_walk_over_all_openings(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", 7)
    rows = [*made_up_turns(), (100, None, None, None, None, "x")]
    got = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(3)).toPandas()
    held = defaultdict(list)
    for conv, position, _, role, text, _ in rows:
        held[conv] += [] if position is None else [(position, role or "", text or "")]
    # Equal positions hold equal turns here, so their order doesn't matter.
    turns = {conv: tuple(t[1:] for t in sorted(part)) for conv, part in held.items()}
    members = defaultdict(list)
    for conv in sorted(turns):
        for depth in range(len(turns[conv]) + 1):
            members[turns[conv][:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, own in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(own) - 1) * len(opening[-1][1]) if opening else 0
    expected = sorted(
        (own[0], len(o), members[o[:-1]][0] if o else -1, len(own), children[o], leaves[o], saved[o],
         hashlib.sha256(",".join(str(c) for c in own if turns[c] == o).encode()).hexdigest()) for o, own in members.items())
    assert sorted(got.fillna({"parent_conv_id": -1}).astype({"parent_conv_id": int}).itertuples(index=False, name=None)) == expected


def cheapest(symbols: str) -> tuple[int, str]:
    """The least cost and first audit, found by going through the turns one by one."""
    moves = conversation_repair.NEXT

    def with_inserts(states: dict) -> dict:
        for _ in range(3):
            for state, (cost, audit) in list(states.items()):
                for role in "ua":
                    if state in moves[role]:
                        to = moves[role][state]
                        states[to] = min(states.get(to, (10**9, "")), (cost + 2, audit + "I"))
        return states

    states = with_inserts({0: (0, "")})
    for symbol in symbols:
        following: dict = {}
        for state, (cost, audit) in states.items():
            options = [(state, cost + 3, "D")]
            if symbol != "x":
                fault = int(symbol.isupper())
                options += [(moves[r][state], cost + fault + c, e) for r, c, e in ((symbol.lower(), 0, "K"), ("u", 2, "R"), ("a", 2, "R"))
                            if state in moves.get(r, {})]
            for to, price, edit in options:
                following[to] = min(following.get(to, (10**9, "")), (price, audit + edit))
        states = with_inserts(following)
    return min(states[end] for end in conversation_repair.ENDS if end in states)


def test_grammar_gives_the_cheapest_repairs():
    pick = random.Random(1)
    strings = ["".join(s) for n in range(4) for s in itertools.product("suaAox", repeat=n)]
    strings += ["ua" * 300, "".join(pick.choices("suaSUAoOx", k=500)), "u" * 97]
    assert list(conversation_repair.Grammar(strings).repairs()) == [cheapest(s) for s in strings]


def test_repaired_conversations_follow_the_grammar(spark):
    turns = spark.createDataFrame(made_up_turns(), TURNS)
    repairs = conversation_repair.conversation_repairs(turns).persist()
    fixed = conversation_repair.repaired_turns(turns, repairs).toPandas()
    audits = {r["conv_id"]: r["audit"] for r in repairs.collect()}
    assert set(audits) == set(range(60))
    for conv, part in fixed.groupby("conv_id"):
        initials = "".join(role[0] for role in part.sort_values("place")["role"])
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"
        assert len(part) == len(audits[conv]) - audits[conv].count("D")
    report = conversation_repair.repair_report(turns)
    assert report.count() == 60
    assert conversation_repair.repair_report(turns.limit(0)).isEmpty()
    assert conversation_trie.conversation_trie(turns.limit(0)).isEmpty()


def kept_by_brute_force(docs: list[tuple], length: int) -> dict:
    seen, out = {}, {}
    for doc_id, text, *_ in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        data = (text or "").encode()
        covered, strings = np.zeros(len(data), bool), [data[i:i + length] for i in range(len(data) - length + 1)]
        for i, string in enumerate(strings):
            if seen.setdefault(string, doc_id) < doc_id:
                covered[i:i + length] = True
        out[doc_id] = bytes(np.frombuffer(data, np.uint8)[~covered])
    return out


@pytest.mark.parametrize("crowded", [2, 50_000])
def test_repeated_bytes_go_from_later_documents(spark, monkeypatch, crowded):
    pick = random.Random(5)
    parts = ["".join(pick.choices("abcdeé ", k=pick.choice([20, 49, 50, 51, 80, 300]))) for _ in range(12)]
    texts = [None, "", "a" * 700, "a" * 60, *["".join(pick.choices(parts, k=pick.randint(1, 6))) for _ in range(80)]]
    docs = [(2**60 + i, text, "kept") for i, text in enumerate(texts)]
    monkeypatch.setattr(repeated_bytes, "SORTED_REGIONS", crowded)
    frame = spark.createDataFrame([*docs, (None, texts[5], "found")], "doc_id long, text string, found string")
    got = repeated_bytes.without_repeats(frame).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got if r["doc_id"]} == kept_by_brute_force(docs, 50)
    assert [bytes(r["kept"]).decode() for r in got if r["doc_id"] is None] == [texts[5]]
    assert repeated_bytes.without_repeats(frame.limit(0)).isEmpty()


def test_only_strings_that_may_repeat_are_sorted(monkeypatch):
    sorted_starts = []
    order = repeated_bytes.suffix_order
    monkeypatch.setattr(repeated_bytes, "suffix_order", lambda text, starts, *rest: sorted_starts.extend(starts) or order(text, starts, *rest))
    pick = random.Random(7)
    anchor, copied, *own = ("".join(pick.choices("abcdefgh", k=n)).encode() for n in (16, 60, 40, 40, 40))
    key = repeated_bytes.mixed(repeated_bytes.HashedText(np.frombuffer(anchor, np.uint8)).hashes(np.array([0]), 16)).view(np.int64)[0]
    regions = [(key, 1, 0, 0, own[0] + anchor), (key, 2, 0, 0, anchor + own[1]), (key, 3, 0, 0, anchor + copied), (key, 4, 0, 5, own[2] + anchor + copied)]
    columns = ["anchor", "doc_id", "text_key", "start", "bytes"]
    find = repeated_bytes.sorted_repeats(50)
    assert all(part.empty for part in find(iter([pd.DataFrame(regions[:2], columns=columns)]))) and not sorted_starts
    assert [row for part in find(iter([pd.DataFrame(regions, columns=columns)])) for row in part.itertuples(index=False, name=None)] == [(4, 0, 45, 27)]
    assert len(sorted_starts) == 2 * 27


def test_suffixes_sort_like_their_bytes():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    starts, group = rng.permutation(350), np.sort(rng.integers(0, 5, 350))
    order = repeated_bytes.suffix_order(repeated_bytes.HashedText(data), starts, group, 50)
    place = [(group[i], bytes(data[starts[i]:starts[i] + 50])) for i in order]
    assert place == sorted(place) and sorted(order) == list(range(350))
