"""The prefix trie against one built turn by turn. All chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from alphaloom.llm import prefix_trie
from alphaloom.llm.queries import trie_report

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def expected(paths):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in paths.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        below = children[p]
        leaves[p] = sum(leaves[q] for q in below) if below else 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(saved[q] for q in below)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                  for p, m in members.items())


def found(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def test_equals_trie_built_turn_by_turn(spark):
    rng = random.Random(4)
    texts = ["a", "", "bb", "é\n", "a:b", None, "long " * 3000]
    rows, paths = [], defaultdict(tuple)
    for c in range(300):
        turns = [(t if t else None, rng.choice(["user", "user", None]), rng.choice(texts[:2] if t < 3 else texts))
                 for t in range(rng.choice([1, 2, 3, 5, 8, 17, 33]))]
        if c % 3 == 0:  # a third of all conversations are equal
            turns = [(0, "user", "a"), (1, "assistant", "b"), (1, "assistant", "b")]
        rows += [(c * 700, *t, "x", 7) for t in turns]
        key = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        paths[c * 700] = tuple((r or "", x or "") for _, r, x in key)
    rng.shuffle(rows)
    paths[5] = paths[-3] = ()
    idle = spark.createDataFrame([(5,), (-3,), (0,), (None,)], "conv_id long")
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", "x", 7)], SCHEMA)
    assert found(trie_report(turns, idle)) == expected(paths)


@pytest.mark.parametrize("length", [1, 2, 4, 7, 100])
def test_one_path_of_any_length(spark, length):
    turns = [("user", f"t{i}") for i in range(length)]
    rows = [(c, i, *t, "x", 7) for c in (8, 9) for i, t in enumerate(turns[:length - (c == 9)])]
    paths = {8: tuple(turns), 9: tuple(turns[:-1])}
    idle = spark.createDataFrame([(9,)], "conv_id long")
    assert found(trie_report(spark.createDataFrame(rows, SCHEMA), idle)) == expected(paths)


def test_role_and_text_are_told_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c", "x", 7), (2, 0, "a", "bc", "x", 7)], SCHEMA)
    assert prefix_trie.trie_nodes(prefix_trie.named_prefixes(turns)).count() == 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie_report(none).count() == 0
    assert found(trie_report(none, spark.createDataFrame([(4,)], "conv_id long"))) == expected({4: ()})
