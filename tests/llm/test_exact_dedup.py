"""Exact duplicates against a plain grouping of whole texts."""

import hashlib
from collections import defaultdict

from alphaloom.llm.exact_dedup import exact_duplicates, without_duplicates

LONG = "x" * 5000


def _rows():
    texts = [None, "", "a", "b", "A", "é", "é", LONG + "1", LONG + "2", LONG + "1", "same", "\x00", " "]
    rows = [(i, texts[i % len(texts)] if i % 2 else "same", 1) for i in range(120)]
    return rows + [(500, "only once " + LONG, 2), (501, "repeated row", 3), (501, "repeated row", 3)]


def test_groups_equal_plain_grouping(spark):
    rows = _rows()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    for log2_slots in (22, 6):  # 64 slots: nearly every text looks shared until it is read in full
        got = exact_duplicates(docs, digest_all=True, log2_slots=log2_slots)
        assert sorted(map(tuple, got.collect())) == want
    digests = exact_duplicates(docs).where("doc_id = 500").first()
    assert digests["text_sha256"] is None and digests["kept"]
    left = without_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {w[0] for w in want if w[3]}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
