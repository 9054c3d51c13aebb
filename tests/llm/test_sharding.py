"""Hilbert-curve shards: the curve's laws and the shards' sizes."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np

from alphaloom.llm.sharding import hilbert_index, hilbert_shards, shard_ranges


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2), (1, 5)):
        cells = np.array(list(product(range(1 << bits), repeat=dims)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "hot" if i % 3 else "s%d" % (i % 7), None if i % 11 == 0 else "en", "é" * (i % 300) if i % 13 else None, 0)
            for i in range(1003)] + [(5, "hot", "en", "é" * 5, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, shard int")
    got = hilbert_shards(docs, 24).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, _, _, t, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append((r["slot"], r["curve"]))
    assert sorted(slots) == list(range(24))
    counts = {len(s) for s in slots.values()}
    assert max(counts) - min(counts) <= 1
    assert all([slot for slot, _ in sorted(s)] == list(range(len(s))) for s in slots.values())
    ends = [(min(s)[1], max(s)[1]) for _, s in sorted(slots.items())]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, hilbert_shards(docs, 24).collect()), key=str)


def test_shards_prune(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('s', lpad(id % 16, 2, '0')) AS source",
                                        "cast(id div 16 % 4 AS string) AS lang", "repeat('x', cast(id % 999 AS int)) AS text")
    ranges = shard_ranges(hilbert_shards(docs, 16)).collect()
    reading = sum(r["min_source"] <= "s05" <= r["max_source"] for r in ranges)
    assert sum(r["n_rows"] for r in ranges) == 4000 and reading <= 6


def test_few_and_no_rows(spark):
    schema = "doc_id long, source string, lang string, text string"
    assert hilbert_shards(spark.createDataFrame([], schema)).count() == 0
    few = hilbert_shards(spark.createDataFrame([(1, None, None, None), (2, "a", "b", "")], schema), 24).collect()
    assert len({r["shard"] for r in few}) == 2 and {r["slot"] for r in few} == {0}
