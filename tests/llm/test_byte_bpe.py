"""Byte-pair encoding against the tiktoken library, with the public vocabularies."""

import hashlib
import os
import random
import struct
import time

import pytest
import tiktoken

from alphaloom.llm import byte_bpe
from alphaloom.llm.queries import token_ids

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _vocabulary(name):
    vocabulary = byte_bpe.ByteVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return vocabulary, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def _texts():
    rng = random.Random(6)
    pieces = ["the", "The", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "'s", "'ll", "'S", "’s", "1", "234", "٣", "½",
              "é", "é", "中文", "ไทย", "한국어", "🙂", "👨‍👩‍👧", "\x00", "\x7f", "_", "...", "<|endoftext|>", "]]", "\\", '"', "Straßen", "x" * 40,
              "​", "\u0085", "\x1c", "ab", "ing", "ation"]
    return ["", None, " ", "  ", "a  ", "a   b", " \n b", "a" * 700, "\n" * 300, "word " * 20000,
            *["".join(rng.choices(pieces, k=rng.choice([2, 5, 40]))) for _ in range(400)]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("frequent", [0, 40, 1 << 18])
def test_same_ids_as_tiktoken(spark, name, frequent):
    vocabulary, library = _vocabulary(name)
    texts = _texts()
    docs = spark.createDataFrame([(i % 400, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, stretch int")
    encoded = byte_bpe.encode_documents(docs, vocabulary, frequent=frequent)
    got = encoded.select("doc_id", "text", "stretch", "ids", vocabulary.decode(encoded["ids"]).alias("bytes"),
                         vocabulary.packed(encoded["ids"]).alias("packed")).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == sorted((i % 400, t or "") for i, t in enumerate(texts))
    for r in got:
        want = library.encode_ordinary(r["text"] or "")
        assert r["ids"] == want, r["text"]
        assert r["bytes"] == (r["text"] or "").encode()
        assert r["packed"] == struct.pack(f"<{len(want)}I", *want)


def test_digests_and_empty_table(spark, tmp_path):
    vocabulary, library = _vocabulary("byte_bpe_multi_50k.tiktoken")
    spark.createDataFrame([(1, "Hello world", "x"), (2, None, "x")], "doc_id long, text string, ids string").write.parquet(
        f"{tmp_path}/documents.parquet")
    sha = [hashlib.sha256(b).hexdigest() for b in (struct.pack("<2I", *library.encode_ordinary("Hello world")), b"Hello world", b"")]
    assert sorted(map(tuple, token_ids(spark, str(tmp_path)).collect())) == [(1, 2, sha[0], sha[1]), (2, 0, sha[2], sha[2])]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(none, vocabulary).count() == 0


def test_long_word_takes_no_quadratic_time(spark):
    vocabulary, library = _vocabulary("byte_bpe_multi_50k.tiktoken")
    text = "".join(random.Random(3).choices("abcdeinrst", k=200_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    assert byte_bpe.encode_documents(docs, vocabulary).first()["ids"] == library.encode_ordinary(text)
    assert time.monotonic() - started < 60
