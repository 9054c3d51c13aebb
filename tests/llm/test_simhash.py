"""SimHash groups against bit-by-bit fingerprints and all-pairs comparison."""

import random
import re

import numpy as np
import xxhash

from alphaloom.llm import simhash
from alphaloom.llm.components import components


def _fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, radius):
    """Smallest id reachable by chains of fingerprints within the radius."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= radius and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["É", "x y", "Zoë"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 60, 200]))) for _ in range(60)]
    for t in texts[:40]:  # copies with one word changed, and with other white space and case
        parts = t.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), t.upper().replace(" ", " \t\n"), t]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, " \n"), (1003, "the  end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = [(i, _fingerprint(t)) for i, t in rows]
    label = _components(prints, 3)
    got = simhash.simhash_groups(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", label[i]) for i, p in prints)


def test_links_in_groups_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 16)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(50)}
    for v in list(values)[:12]:
        for _ in range(25):  # a cloud of values around one
            values.add(v ^ sum(1 << b for b in rng.sample(range(0, 64, 3), rng.randint(1, 5))))
    prints = [(i, v) for i, v in enumerate(sorted(values))]
    frame = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in prints], "id long, value long")
    got = {r["node"]: r["component"] for r in components(simhash.near_links(frame, 3)).collect()}
    assert {i: got.get(i, i) for i, _ in prints} == _components(prints, 3)


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.repeat(base, 7) ^ (np.uint64(1) << rng.integers(0, 64, 280).astype(np.uint64))
    end = np.array([99] * 100 + [100] + [279] * 179)
    for radius in (0, 1, 2, 3, 5, 7):
        got = {(int(a), int(b)) for x, y in simhash.near_pairs(end, values, radius) for a, b in zip(x, y)}
        assert got == {(i, j) for i in range(280) for j in range(i + 1, int(end[i]) + 1)
                       if (int(values[i]) ^ int(values[j])).bit_count() <= radius}


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
