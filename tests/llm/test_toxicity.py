"""Toxicity models on held-out documents. Words and labels are made up for the test."""

import math
import random

import pytest

from alphaloom.llm.toxicity import DISCOUNT, LETTERS, TOXIC_SHARE, fit_toxicity, toxicity_scores

RNG = random.Random(4)
SYLLABLES = ["ba", "ke", "lo", "mu", "ti", "ran", "so", "pel"]
VOCABULARY = ["".join(RNG.choices(SYLLABLES, k=RNG.randint(1, 4))) for _ in range(4000)]
RUDE = ["bumbler", "tornig", "lexling"]


def _documents(n):
    rows = []
    for i in range(n):
        words, toxic = RNG.choices(VOCABULARY, k=RNG.randint(20, 300)), i % 6 == 0
        if toxic:
            for _ in range(1 + len(words) // 40):
                words[RNG.randrange(len(words))] = RNG.choice(RUDE) + RNG.choice(["", "s", "en"])
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = _documents(1500)
    odd = [(9001, None, "x"), (9002, "", "x"), (9003, "ba " * 100_000, "x"), (9003, "ba " * 100_000, "x")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 4] + [(77_777, 1), (9001, None)], "doc_id long, toxic int")
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    predicted = {r["doc_id"]: r["predicted"] for r in got}
    test = [(predicted[i], x) for i, _, x in rows if i % 4 == 0]
    assert sum(p == x for p, x in test) / len(test) > 0.97
    assert not any(predicted[i] for i, _, _ in odd)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r["predicted"] for r in toxicity_scores(docs, labels).collect()] == [0, 0]
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    assert fit_toxicity(docs, labels.limit(0)).differences == {}


def test_late_letters_count(spark):
    """Rude parts at the end of compounds and in paragraphs without spaces."""
    rng = random.Random(3)

    def compound(rude):
        return "".join(rng.choices(SYLLABLES, k=5)) + (rng.choice(RUDE) if rude else "".join(rng.choices(SYLLABLES, k=3)))

    def paragraph(rude):
        chars = [chr(0x4E00 + rng.randrange(300)) for _ in range(120)]
        for _ in range(6 if rude else 0):
            chars.insert(rng.randrange(20, len(chars)), "\u7532\u4e59\u4e19")
        return "".join(chars)

    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        text = paragraph(toxic) if i % 2 else " ".join(compound(toxic and k % 5 == 0) for k in range(40))
        rows.append((i, text, int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 5], "doc_id long, toxic int")
    predicted = {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, labels).collect()}
    for script in (0, 1):
        test = [predicted[i] == x for i, _, x in rows if i % 5 == 0 and i % 2 == script]
        assert sum(test) / len(test) > 0.95


def test_model_matches_plain_python(spark):
    """Likelihoods by their definition, one letter at a time."""
    rows = _documents(60)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 4], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)

    split = {i: set(t.lower().rstrip(".").split()) for i, t, _ in rows}
    held = [[split[i] for i, _, x in rows if i % 4 and x == c] for c in (0, 1)]
    every = sorted(set().union(*split.values()))

    def places(word, history, letter=None):
        """Letters of a word that follow the history, or those of them that equal ``letter``."""
        whole = "^" + word + "$"
        ends = range(1, len(whole))
        return sum(whole[max(0, e - LETTERS + 1):e] == history and letter in (None, whole[e]) for e in ends)

    def likelihood(c, history, letter):
        following = {("^" + w + "$")[e] for w in every for e in range(1, len(w) + 2)
                     if ("^" + w + "$")[max(0, e - LETTERS + 1):e] == history}
        counts = {x: sum(places(w, history, x) for d in held[c] for w in d) for x in following}
        shared = sum(places(w, history, letter) for w in every) / sum(places(w, history) for w in every)
        total = sum(counts.values())
        if not total:
            return shared
        return (max(counts[letter] - DISCOUNT, 0) + sum(min(n, DISCOUNT) for n in counts.values()) * shared) / total

    short = [w for w in every if len(w) <= LETTERS - 2]  # every letter is predicted from the whole beginning
    for word in ("tornig", short[0], short[-1]):
        whole, value = "^" + word + "$", 0.0
        for e in range(1, len(whole)):
            history = whole[max(0, e - LETTERS + 1):e]
            value += math.log(likelihood(1, history, whole[e]) / likelihood(0, history, whole[e]))
        mixed = math.log(1 - TOXIC_SHARE + TOXIC_SHARE * math.exp(value))
        got = spark.createDataFrame([(word,)], "text string").select(model.evidence("text")).first()[0]
        assert got == pytest.approx(math.sqrt(max(mixed, 0) / 11), abs=1e-9), word
    assert model.differences
