"""Byte-level byte-pair encoding with a public vocabulary.

A vocabulary ranks byte strings; a word starts as single bytes, and the two
neighbours whose joint string has the lowest rank are joined until no joint
string is ranked.  Spark splits the texts into words.  Texts repeat their
words, so each batch of documents joins the bytes of a word once, and a task
remembers the ids of the words it has met.
"""

from __future__ import annotations

import base64
import heapq
import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.text import whole_text
from alphaloom.shipping import ship_by_value

#: Unicode white space, as a character class.
SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
#: The words of the byte-level vocabularies: contractions, letters, digits, other characters, white space.
WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Most words whose ids a task remembers.
FREQUENT = 1 << 18

ship_by_value(__name__)


def _latin(data: bytes) -> str:
    return data.decode("latin-1")


def _word_ids(word: bytes, ranks: dict[bytes, int]) -> list[int | None]:
    """Token ids of one word; bytes that the vocabulary lacks have none.

    A heap holds the neighbours that can be joined, so that a long word
    costs little more than several short ones.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))  # of the piece that starts there
    before = list(range(-1, size))  # start of the piece in front
    pairs = []

    def offer(start: int) -> None:
        if ends[start] < size:
            end = ends[ends[start]]
            rank = ranks.get(word[start:end])
            if rank is not None:
                heapq.heappush(pairs, (rank, start, end))

    for start in range(size):
        offer(start)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        second = ends[start]
        if second == size or ends[second] != end:
            continue  # one of the two has been joined with another piece since
        ends[start], ends[second], before[end] = end, size, start
        offer(start)
        if start:
            offer(before[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks.get(word[start:ends[start]]))
        start = ends[start]
    return ids


@dataclass(frozen=True)
class ByteVocabulary:
    """Byte strings by rank; a string's rank is its token id."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "ByteVocabulary":
        """From a file with a Base64 string and its rank on every line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, words: Column, frequent: int = FREQUENT) -> Column:
        """The token ids (array of int) of an array of words, one after another."""
        ranks, known = self.ranks, {}

        def ids_of(word: str) -> list[int | None]:
            ids = known.get(word)
            if ids is None:
                ids = _word_ids(word.encode(), ranks)
                if len(known) < frequent:
                    known[word] = ids
            return ids

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            distinct = texts.flatten().dictionary_encode()
            ids = pa.array(map(ids_of, distinct.dictionary.to_pylist()), pa.list_(pa.int32())).take(distinct.indices)
            word_ends = np.append(0, np.cumsum(pc.list_value_length(ids)))
            text_ends = np.append(0, np.cumsum(pc.list_value_length(texts)))
            return pa.ListArray.from_arrays(pa.array(word_ends[text_ends], pa.int32()), ids.flatten())

        return encoded(words)

    def _by_id(self, ids: Column, values: dict[int, bytes]) -> Column:
        """The ids' byte strings, one after another, as binary."""
        listed = [_latin(values[i]) if i in values else None for i in range(max(values, default=-1) + 1)]
        table = F.from_json(F.lit(json.dumps(listed)), "array<string>")
        return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; ids outside the vocabulary stand for none."""
        return self._by_id(ids, {rank: token for token, rank in self.ranks.items()})

    def packed(self, ids: Column) -> Column:
        """Token ids as little-endian unsigned 32-bit integers, one after another."""
        return self._by_id(ids, {rank: rank.to_bytes(4, "little") for rank in self.ranks.values()})

def encode_documents(docs: DataFrame, vocabulary: ByteVocabulary, *, text_col: str = "text", ids_col: str = "ids",
                     frequent: int = FREQUENT) -> DataFrame:
    """The documents with their token ids (array of int) in ``ids_col``, without special tokens.

    Every task remembers the ids of ``frequent`` words at most; that number
    changes the cost only, never the ids.  Null and empty texts have no ids,
    control strings of chat templates are ordinary text, and repeated rows and
    other columns stay.
    """
    words = F.regexp_extract_all(whole_text(text_col), F.lit(WORDS), F.lit(0))
    return docs.withColumn(ids_col, vocabulary.encode(words, frequent))
