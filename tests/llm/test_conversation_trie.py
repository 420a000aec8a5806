"""The prefix trie against a plain walk over all beginnings of made-up conversations."""

import hashlib
import random
from collections import defaultdict

from hammerprice.llm import conversation_trie as trie
from hammerprice.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, weight int, node string"  # the last two clash with inner names


def _plain(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if tuple(conversations[c]) == node)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.add((min(ids), len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_same_as_walking_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(trie, "PREFIX_ROWS", 7)
    rng = random.Random(5)
    said = [("user", "hello there you"), ("assistant", "good day"), ("user", ""), ("", "a b c d"), ("user", "good day")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(6))] for c in range(2, 90)}
    conversations |= {c: [said[0], said[1]] for c in range(100, 140)}  # many copies
    conversations[500] = [(said[i % 5][0], f"{i} word") for i in range(300)]  # a long one
    rows = [(c, i if i else None, r or None, t or None, 9, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 9, "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(conversations)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    only = conversation_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]
