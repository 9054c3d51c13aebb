"""License notices: exact places against a word-by-word search, and near matches against edit distances."""

import random
import re

from alphaloom.llm.licenses import NOTICES, Notice, find_notices, license_notices

SEARCHED = [Notice(p, label) for p, label in NOTICES.items()]


def _exact(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(label, i, len(p.split()), 0) for p, label in NOTICES.items() for i in range(len(words))
             if words[i:i + len(p.split())] == p.split()]
    return len(words), sorted(found, key=lambda f: f[1:] + f[:1])


def test_exact_places():
    rng = random.Random(2)
    parts = ["Under the MIT-license", "cc by nc", "CC BY-NC,", "Apache License; version 2", "é", "under", "the", "\n", "x1"]
    for _ in range(200):
        text = " ".join(rng.choices(parts, k=12))
        n, found = find_notices(text, SEARCHED)
        assert (n, [f for f in found if not f[3]]) == _exact(text)


def test_near_matches():
    for text, want in [("x under teh mit license y", ("mit", 1, 4, 2)), ("undr the mit license", ("mit", 0, 4, 1)),
                       ("apache licence versions 2", ("apache-2", 0, 4, 2)), ("é é apachelicense version 2", ("apache-2", 2, 3, 1)),
                       ("x und\u305br t\u305be mit license", ("mit", 1, 4, 2)), ("\u305b und\U0001F600r t\U0001F600e mit license \u305b", ("mit", 1, 4, 2))]:
        assert find_notices(text, SEARCHED)[1] == [want], text
    for text in ("under the terms of the license", "cc by nd", "the license", ""):
        assert find_notices(text, SEARCHED)[1] == []


def test_table(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a " * 50_000 + "under the mit license", 0), (3, "a " * 50_000 + "under the mit license", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted(license_notices(docs).collect())
    assert [(r["doc_id"], r["n_words"], len(r["notices"])) for r in got] == [(1, 0, 0), (2, 0, 0), (3, 50_004, 1), (3, 50_004, 1)]
    assert got[2]["notices"][0]["first_word"] == 50_000
    assert license_notices(docs.limit(0)).count() == 0
