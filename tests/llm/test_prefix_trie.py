"""The trie of openings against a plain dictionary of beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from standin.llm.prefix_trie import opening_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_dictionary(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for key, own in members.items():
        for d in range(len(key) + 1):
            saved[key[:d]] += (len(own) - 1) * len(key[-1][1]) if key else 0
            leaves[key[:d]] += not children[key]
    out = Counter()
    for key, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(key))
        parent = min(members[key[:-1]]) if key else None
        out[min(own), len(key), parent, len(own), children[key], leaves[key], saved[key], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_trie_of_made_up_chats(spark, parts):
    """Made-up chats: a third are equal, many share openings, one is long, some have no turn at all."""
    r = random.Random(parts)
    said = [("user", "héllo"), ("assistant", "yes"), ("", ""), ("user", ""), ("user", "x" * 50)]
    chats = {i * 3 - 200: [r.choice(said) for _ in range(r.choice([1, 1, 2, 3, 6]))] for i in range(200)}
    chats |= {5000 + i: said[:4] for i in range(100)} | {9: said * 60, 10: said * 60 + said[:1], 7000: [], 7001: []}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in chats if c % 2 or c == 7000], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = Counter(tuple(r) for r in opening_trie(turns, ids).select(COLUMNS).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == by_dictionary(chats)


def test_no_conversations(spark):
    assert opening_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
