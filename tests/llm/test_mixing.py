"""Source mixing against step-by-step versions of its rules."""

import re
from collections import defaultdict

import pytest

from alphaloom.llm.mixing import capped_targets, mix, mixed_documents, sainte_lague

SCHEMA = "doc_id long, source string, text string, size string"


def test_blocks_go_to_the_highest_quotient():
    targets, limits = [500.0, 211.5, 97.0, 0.0, 3.0], [40, 60, 90, 9, 1]
    seats = [0] * len(targets)
    for blocks in range(1, 120):
        open_ = [i for i, t in enumerate(targets) if t and seats[i] < limits[i]]
        seats[max(open_, key=lambda i: targets[i] / (2 * seats[i] + 1))] += 1
        assert sainte_lague(targets, blocks, limits) == seats


def test_targets_stop_at_the_limit():
    assert capped_targets([100, 10, 0], [1, 1, 1]) == [80.0, 30.0, 0.0]
    assert capped_targets([], []) == []
    assert sum(capped_targets([5, 800, 20, 70], [5, 2, 1, 5])) == pytest.approx(895)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, ["a", "b", "B", None][i % 4] if i % 3 else "a", "w x y\tz " * (i % 90), "clash") for i in range(400)]
    rows += [(400, "b", None, None), (401, "b", "", None), (5, "b", "twice  given", None), (5, "b", "twice  given", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets(corpus):
    rows = mix(corpus, block_words=16).collect()
    assert len(rows) == corpus.count()
    taken, about = defaultdict(int), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        about[r["source"]] = (r["source_size"], r["target"])
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert len(r["shards"]) == (-(-r["taken"] // r["size"]) if r["size"] else 0)
    order = ["B", "a", "b", None]  # by code point, null last
    want = capped_targets([about[s][0] for s in order], [5, 2, 1, 5])
    for source, target in zip(order, want):
        assert about[source][1] == pytest.approx(target)
        assert abs(taken[source] - target) <= 16
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix(corpus, block_words=16).collect()), key=str)


def test_mixed_documents_are_whole_and_near_the_words_taken(corpus):
    repeated = corpus.unionByName(corpus.where("doc_id = 89").crossJoin(corpus.sparkSession.range(50)).drop("id"))
    out = mixed_documents(repeated)
    assert out.columns == corpus.columns
    whole = {(r["doc_id"], r["text"]) for r in corpus.collect()}
    want, got = defaultdict(int), defaultdict(int)
    for r in mix(repeated).collect():
        want[r["source"]] += r["taken"]
    for r in out.collect():
        assert (r["doc_id"], r["text"]) in whole
        got[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    longest = 3 * 90
    assert all(abs(got[s] - w) <= longest / 2 for s, w in want.items()) and set(got) == {s for s, w in want.items() if w}


def test_empty_table(corpus):
    assert mix(corpus.limit(0)).count() == 0
    assert mixed_documents(corpus.limit(0)).count() == 0
