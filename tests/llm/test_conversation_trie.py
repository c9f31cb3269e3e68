"""The conversation trie against a dictionary of all prefixes, on conversations made up here."""

import hashlib
import random

import pytest

from splitfeed.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                     sum(p[:-1] == prefix for p in members if p), sum(p not in parents for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def built(spark, turns, conversations=None, segment=trie.SEGMENT):
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = conversations and spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in trie.build_trie(df, ids, segment).select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("segment", [1024, 3])
def test_trie_equals_all_prefixes(spark, segment):
    rng = random.Random(segment)
    conversations = {c: [(rng.choice("ab"), rng.choice(["", "é", "long " * 9])) for _ in range(rng.choice([0, 1, 2, 3, 6, 7, 12]))]
                     for c in range(7, 90)}
    conversations[100] = conversations[101] = conversations[3] = [("a", "x")] * 40
    turns = [(c, i, r, t, "") for c, own in conversations.items() for i, (r, t) in enumerate(own)]
    assert built(spark, turns, list(conversations), segment) == expected(conversations)


def test_trie_of_odd_turns(spark):
    turns = [(1, None, None, None, "x"), (1, 5, "b", "y", "x"), (1, 5, "a", "z", "x"), (2, 1, "", "", "x"), (2, 2, "a", "z", "x"),
             (None, 1, "a", "lost", "x"), (3, 9, "a", "z", "x"), (3, 9, "a", "z", "x")]
    assert built(spark, turns) == expected({1: [("", ""), ("a", "z"), ("b", "y")], 2: [("", ""), ("a", "z")], 3: [("a", "z")] * 2})
    assert built(spark, turns[5:6]) == []


def test_local_trie_finds_every_path():
    rng = random.Random(5)
    paths = [[0, *(rng.choice("ab") for _ in range(rng.randrange(20)))] for _ in range(400)]
    named = [[tuple(p[:i + 1]) for i in range(len(p))] for p in paths]
    local = trie.ZFastTrie(0, ([(0,)], [0]))
    for i in range(0, 400, 50):
        local.insert([((names, list(range(len(names)))), (1, (j, 0, 0, 0), 0, 0)) for j, names in enumerate(named[i:i + 50], i)])
    counts = {row[0]: row[5] for row in local.unfold() if row[2]}
    assert counts == {p: sum(p in names for names in named) for names in named for p in names[1:]}
