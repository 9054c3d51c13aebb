"""Benchmark leaks against laying every passage over every place of every document."""

import random

from alphaloom.llm.decontamination import benchmark_leaks, without_leaks

RNG = random.Random(9)
VOCABULARY = [f"word{i}" for i in range(3000)] + ["É", "x.", "<b>"]


def _text(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def _changed(text, every):
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_leaks_match_every_alignment(spark):
    items = [(i, _text(n)) for i, n in enumerate([8, 12, 30, 50, 51, 140])] + [(90, None), (91, ""), (92, "too short to tell")]
    docs, expected = [], set()
    for item, text in items[:6]:
        for every, leaks in ((10_000, True), (6, True), (3, False)):
            docs.append((len(docs), f"{_text(70)}\n{_changed(text, every).upper()} \t {_text(30)}", "clash"))
            if leaks:
                expected.add((len(docs) - 1, item))
    docs.append((len(docs), " ".join(items[5][1].split()[20:100]), "part of a long item"))
    expected.add((len(docs) - 1, 5))
    docs += [(len(docs), None, None), (len(docs) + 1, "", None), (len(docs) + 2, _text(4000), None),
             (len(docs) + 3, "too short to tell", None), docs[0]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = benchmark_leaks(frame, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected and len(got) == len(expected)
    assert all(r["similarity"] >= 0.8 for r in got)
    assert next(r for r in got if (r["doc_id"], r["item_id"]) == (0, 0))["first_word"] == 70
    kept = without_leaks(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in expected}


def test_excerpts_from_every_place(spark):
    """50 words of a long item, a tenth of them replaced."""
    item = _text(120).split()
    docs = [(at, f"{_text(20)} {_changed(' '.join(item[at:at + 50]), 10)} {_text(20)}") for at in range(71)]
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in got.collect()} == set(range(71))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, _text(40))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, _text(40))], "item_id long, text string")
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0
