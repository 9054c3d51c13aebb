"""Repeated lines against comparing every line with every other."""

import random

import pytest
from pyspark.sql import functions as F

from alphaloom.llm import lines as line_module
from alphaloom.llm.components import components
from alphaloom.llm.lines import near_line_groups, near_lines, repeated_lines, without_repeated_lines


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, line, edits):
    chars = list(line)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        rng.choice([lambda: chars.insert(at, "é"), lambda: chars.pop(at), lambda: chars.__setitem__(at, "q")])()
    return "".join(chars)


def test_pairs_match_all_pairs(spark):
    rng = random.Random(8)
    lines = {"".join(rng.choices("abcdef ", k=rng.randint(20, 33))) for _ in range(25)}
    lines = sorted(lines | {_edited(rng, line, e) for line in lines for e in (1, 1, 2, 2, 3)})
    frame = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    for edits in (1, 2):
        got = near_lines(frame, edits).collect()
        assert sorted(map(tuple, got)) == [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines))
                                           if _distance(lines[i], lines[j]) <= edits]


@pytest.mark.parametrize("edits, compared_share", [((1,), 0.3), ((1, 2, 3, 4), None)])
def test_groups_of_many_variants(spark, monkeypatch, edits, compared_share):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdefghij ", k=45)) for _ in range(3)]
    lines = sorted({_edited(rng, line, rng.choice(edits)) for line in base for _ in range(150)})
    frame = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    every = near_lines(frame)
    compared, near = [], line_module._near
    monkeypatch.setattr(line_module, "_near", lambda pairs, *rest: compared.append(pairs.count()) or near(pairs, *rest))
    got = near_line_groups(frame, crowd=8)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, components(every).collect()))
    if compared_share:
        assert sum(compared) < compared_share * every.count()


def test_few_variants_with_another_word_are_compared(spark, monkeypatch):
    rng = random.Random(9)
    base = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=150))
    lines = set()
    for _ in range(300):
        at = rng.randrange(len(base))
        lines.add(base[:at] + "".join(rng.choices("bcdfgjkm", k=5)) + base[at:])
    lines = sorted(lines | {_edited(rng, line, 1) for line in sorted(lines)[:20]})
    frame = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    every = near_lines(frame)
    compared, near = [], line_module._near
    monkeypatch.setattr(line_module, "_near", lambda pairs, *rest: compared.append(pairs.count()) or near(pairs, *rest))
    got = near_line_groups(frame, crowd=8)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, components(every).collect()))
    assert sum(compared) < 20 * len(lines)


def test_first_occurrence_stays(spark):
    a, b = "The same notice stands here, 1 of 2", "something else that is long enough"
    rows = [(3, f"{a}\nshort\n{b}", 0), (5, f"short\n{a}!\n{a}", 0), (9, b, 0), (9, b, 0), (1, None, 0), (2, "", 0), (12, f"x\n{b}\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = repeated_lines(docs)
    assert sorted(map(tuple, got.collect())) == [(1, 1, []), (2, 1, []), (3, 3, []), (5, 3, [0, 1, 2]), (9, 1, [0]), (12, 3, [1])]
    text = docs.where("doc_id = 12").join(got, "doc_id").select(without_repeated_lines(F.col("text"), F.col("repeated")))
    assert text.first()[0] == "x\n"
    assert repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_equal_ones(spark):
    rows = [(1, "Home\n\nRead more\nHome"), (2, "Read more\n\nRead mode\nHome"), (3, "Dome\nRead mode")]
    got = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 4, [3]), (2, 4, [0, 3]), (3, 2, [1])]
