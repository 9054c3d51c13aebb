"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from alphaloom.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def expected(rows, low=80):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y, *_ in rows
              if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ya in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in usable)
        for p, i, _ in [s for s in scored if s[2] == ya and s[1] != a][:5]:
            fits = [(s, j) for s, j, y in scored if y != ya and low * -p <= 100 * -s <= 100 * -p]
            out += [(a, i, r + 1, j, -p, -s) for r, (s, j) in enumerate(fits[:5])]
    return sorted(out)


def test_equals_comparison_with_every_row(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROW_BLOCK", 100)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 8)
    rng = random.Random(2)
    centres = [[rng.gauss(0, .3) for _ in range(8)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, .2) for c in centres[i % 4]], rng.choice([0, 0, 1, 2, 3]), "x", 1) for i in range(400)]
    rows += [(i, centres[0], i % 3, "x", 1) for i in range(400, 600)]  # a third of all rows hold one vector
    rows += [(700, None, 1, "x", 1), (710, centres[0], None, "x", 1), (720, [None] * 8, 1, "x", 1), (760, [], 1, "x", 1),
             (730, [math.nan] * 8, 1, "x", 1), (740, [math.inf] + [0.0] * 7, 1, "x", 1), (750, [0.0] * 8, 1, "x", 1),
             (770, [.5, -.5], 2, "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mining.hard_negatives(frame.unionByName(frame.where("vec_id < 50")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_huge_components(spark):
    rows = [(i, [2.0 ** 60 + i * 2.0 ** 40, 1.0], i % 2, "x", 1) for i in range(12)]
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert {r["positive_score"] for r in got} == {2**63 - 1} and len(got) == 25


def test_reading_stops_at_the_threshold():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(20000, 2)) * 256)
    read = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            read.append(len(self))
            return np.asarray(self) @ other

    lists = mining.SortedLists(np.arange(20000), vectors.view(Counted))
    anchor = np.array([300.0, -20.0])
    (ids, scores), = lists.first(anchor, np.ones(20000, bool), [(-np.inf, np.inf)], 5)
    assert ids.tolist() == np.lexsort((np.arange(20000), -(vectors @ anchor)))[:5].tolist()
    assert sum(read) < 2000


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
