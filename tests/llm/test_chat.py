"""Formatted conversations: exact round trip, headers and loss mask. All chat turns here are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from alphaloom.llm import chat
from alphaloom.llm.queries import chat_digests

TEXTS = ["hello", "", None, "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant<|im_sep|>no", "a\\b <\\|im_end|> <\\\\s>",
         "<<SYS>><|", "[", "é\n\n", "<|im_next|><|im_next|>"]


def _rows():
    rows = [(c, t, ["user", "assistant", "assistant", "system"][(c * t) % 4], TEXTS[(c + t) % len(TEXTS)], "x")
            for c in range(40) for t in range(c % 9 + 1)]
    return rows + [(50, None, None, "no turn number", "x"), (50, 0, "user", "a", "x"), (50, 0, "user", "a", "x"),
                   (51, 0, "<|im_sep|>", "odd role", "x"), (-7, 0, "user", TEXTS[3], "x"), (-7, 1, "assistant", TEXTS[3], "x")]


def test_round_trip(spark):
    rows = _rows()
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    want = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    formatted = chat.format_chats(turns)
    for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).collect():
        expected = want[r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == expected
        runs = sum(i == 0 or expected[i - 1][0] != role for i, (role, _) in enumerate(expected))
        assert r["formatted"].count(chat.START) == r["formatted"].count(chat.END) == runs
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        assert sum(s["loss"] for s in r["segments"]) == sum(role == "assistant" for role, _ in expected)
    digests = {r["conv_id"]: r for r in chat_digests(turns).collect()}
    assert set(digests) == set(want)
    for c, expected in want.items():
        every = "".join(f"{role}\n{text}\n" for role, text in expected)
        learned = "".join(text for role, text in expected if role == "assistant")
        assert digests[c][1:5] == (len(expected), hashlib.sha256(every.encode()).hexdigest(), len(learned),
                                   hashlib.sha256(learned.encode()).hexdigest())


def test_empty_table(spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
