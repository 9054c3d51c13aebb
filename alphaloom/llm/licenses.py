"""Short license notices in texts, also with small typing errors.

A notice that occurs with at most ``e`` errors contains at least one of its
``e + 1`` pieces unchanged.  Texts are searched for those pieces first; only
around a piece does the ``regex`` library match the whole notice with a
bounded number of edits and report where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaloom.shipping import ship_by_value

#: Notices as lower-case words joined by spaces, with their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd 3 clause license": "bsd-3-clause",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
#: One edit is allowed for every so many characters of a notice.
CHARS_PER_EDIT = 10

#: White space for every ASCII byte that belongs to no word; A-Z becomes a-z.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))

ship_by_value(__name__)


@dataclass
class Notice:
    """One notice, its label, and what is needed to search for it."""

    phrase: str
    label: str

    def __post_init__(self) -> None:
        self.edits = len(self.phrase) // CHARS_PER_EDIT
        cuts = [len(self.phrase) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(self.phrase[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(self.phrase)}){{e<={self.edits}}}(?= )")


def places(text: bytes, piece: bytes) -> Iterator[int]:
    """All start positions of a piece, overlapping ones too."""
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def find_notices(text: str | None, notices: list[Notice]) -> tuple[int, list[tuple[str, int, int, int]]]:
    """Number of words, and the notices found: label, first word, words, edits (0: the exact phrase)."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found = set()
    for notice in notices:
        near = set()
        for piece, offset in notice.pieces:
            near.update(at - offset for at in places(line, piece))
        exact = set(places(line, b" " + notice.phrase.encode() + b" "))
        found.update((notice.label, line.count(b" ", 0, at), notice.phrase.count(" ") + 1, 0) for at in exact)
        last = -1
        for at in sorted(near) if notice.edits else ():
            if at - 1 in exact or at < last:
                continue
            # A letter put in or exchanged may take up to four bytes.
            low = max(0, at - 4 * notice.edits - 1)
            while line[low] & 0xC0 == 0x80:  # inside a character
                low += 1
            area = line[low:at + len(notice.phrase) + 4 * notice.edits + 1].decode("utf-8", "replace")
            match = notice.pattern.search(area)
            edits = sum(match.fuzzy_counts) if match else 0
            if match and edits:
                start = low + len(area[:match.start()].encode())
                last = start + len(match[0].encode())
                found.add((notice.label, line.count(b" ", 0, start) - 1, match[0].count(" ") + 1, edits))
    return len(words), sorted(found, key=lambda f: f[1:] + f[:1])


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, notices (label, first_word, n_words, edits) in text order.

    Words are runs of letters a-z (A-Z lowered), digits and non-ASCII
    characters.  Every place is reported.  Null and empty texts have no words;
    repeated rows get equal results.
    """
    searched = [Notice(phrase, label) for phrase, label in (notices or NOTICES).items()]

    @F.pandas_udf("n_words long, notices array<struct<label:string,first_word:long,n_words:long,edits:long>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [find_notices(t, searched) for t in texts]
        fields = ("label", "first_word", "n_words", "edits")
        return pd.DataFrame({"n_words": [n for n, _ in rows],
                             "notices": [[dict(zip(fields, f)) for f in found] for _, found in rows]})

    return docs.select(F.col(id_col), search(F.col(text_col)).alias("_found")).select(id_col, "_found.*")
