"""SimHash near-duplicates by bit-sliced comparison.

A fingerprint takes one bit from the majority of its shingles' hash bits.
Two fingerprints within the radius differ in so few of the bands that 64 bits
are cut into that at least two bands are equal, so fingerprints are gathered
by every pair of bands.  Gathered fingerprints are compared bit-sliced: each
bit position is a vertical plane over all fingerprints, and the planes of the
fingerprints and of those ``d`` places further are added by exclusive-or into
carry-save counters, 64 comparisons to a machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.components import components
from alphaloom.shipping import ship_by_value
from alphaloom.sources.stages import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Largest group compared as one; larger ones are compared part by part in separate tasks.
PART = 4096

ship_by_value(__name__)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts[:len(words) - k + 1].tolist(),
                                                                   ends[k - 1:].tolist())),
                         np.uint64, len(words) - k + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t or "", shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of(text)


def near_pairs(group_end: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j, of one group whose values differ in ``radius`` bits at most.

    Groups are runs of neighbours; ``group_end[i]`` is the last index of i's run.
    """
    n = len(values)
    words = n // 64 + 1
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").copy().view("<u8")
    reach = np.zeros(words * 64, np.int64)
    reach[:n] = group_end - np.arange(n)
    reach = reach.reshape(words, 64)
    live = np.arange(words)
    longest = reach.max(axis=1)
    counters = radius.bit_length()
    start = (1 << counters) - 1 - radius  # the counters run over at radius + 1
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    for d in range(1, int(longest.max(initial=0)) + 1):
        live = live[longest[live] >= d]
        block = live
        over = ~np.packbits(reach[block] >= d, axis=1, bitorder="little").view("<u8")[:, 0]
        count = [np.full(len(block), ones if start >> c & 1 else 0, np.uint64) for c in range(counters)]
        jump, shift = divmod(d, 64)
        for p in range(64):
            plane = planes[p]
            near = plane[np.minimum(block + jump, words - 1)]
            if shift:
                near = near >> np.uint64(shift) | plane[np.minimum(block + jump + 1, words - 1)] << np.uint64(64 - shift)
            carry = plane[block] ^ near
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            over |= carry
            if p % 8 == 7:  # give up the blocks in which every distance is beyond the radius
                open_ = over != ones
                if not open_.any():
                    break
                if not open_.all():
                    block, over, count = block[open_], over[open_], [c[open_] for c in count]
        else:
            hit = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(hit)
            first = block[row] * 64 + lane
            yield first, first + d


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node that the links a[i]-b[i] connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(groups: np.ndarray, values: np.ndarray, ids: np.ndarray, radius: int) -> pd.DataFrame:
    """Links (a, b) that join all ids of a group which chains of near pairs connect."""
    last = np.flatnonzero(np.append(groups[1:] != groups[:-1], True))
    end = np.repeat(last, np.diff(last, prepend=-1))
    held, size = [], 0
    label = np.arange(len(ids))
    for pair in near_pairs(end, values, radius):
        held.append(pair)
        size += len(pair[0])
        if size > 1 << 20:
            held, size = [(np.arange(len(ids)), label := _joined(len(ids), held, label))], 0
    label = _joined(len(ids), held, label)
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]}).drop_duplicates()


def _joined(n: int, held: list, label: np.ndarray) -> np.ndarray:
    return smallest_linked(n, *map(np.concatenate, zip(*held))) if held else label


def band_keys(value: Column, radius: int) -> Column:
    """One key for every two of radius + 2 bands: values within the radius share at least one key."""
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    parts = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), parts[x], parts[y])
                     for i, (x, y) in enumerate(combinations(range(bands), 2))])


def near_links(values: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids of ``values`` (id, value), enough to connect all within ``radius`` bits."""
    keyed = values.select("id", "value", F.explode(band_keys(F.col("value"), radius)).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > PART)
             .select(F.col("key").alias("_key"), F.ceil(F.col("count") / PART).cast("int").alias("_parts")))
    # A row of part p meets every part: it goes to the cells (p, 0), (p, 1), ... with the smaller number first.
    cells = """transform(sequence(0, coalesce(_parts, 1) - 1),
                         q -> least(_part, q) * coalesce(_parts, 1) + greatest(_part, q))"""
    part = F.pmod(F.xxhash64(F.lit(7), "id"), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = (keyed.join(large, F.col("key") == F.col("_key"), "left").withColumn("_part", part)
             .withColumn("_cell", F.explode(F.expr(cells)))
             .select("id", "value", F.xxhash64("key", "_cell").alias("cell")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        rows = 0
        for frame in frames:
            kept.append(frame)
            rows += len(frame)
            if rows >= 1 << 16:
                held = pd.concat(kept)
                cut = int(np.searchsorted(held["cell"].to_numpy(), held["cell"].iloc[-1]))
                if cut:
                    yield found(held.iloc[:cut])
                kept = [held.iloc[cut:]]
                rows = len(held) - cut
        if kept:
            yield found(pd.concat(kept))

    def found(held: pd.DataFrame) -> pd.DataFrame:
        return _links(held["cell"].to_numpy(), held["value"].to_numpy().view(np.uint64), held["id"].to_numpy(), radius)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that chains of fingerprints within
    ``max_bits`` differing bits reach, the document itself included.  Shorter
    texts are one shingle; texts without words, null ones too, have
    fingerprint zero and are linked like any other.  Repeated rows stay; an
    empty table gives no rows.
    """
    prints = materialize(docs.select(F.col(id_col).alias("_id"),
                                     fingerprints(F.col(text_col), shingle_words).alias("_print")))
    values = materialize(prints.groupBy(F.col("_print").alias("value")).agg(F.min("_id").alias("id")))
    groups = components(near_links(values, max_bits))
    of_value = values.join(groups, F.col("id") == F.col("node"), "left").select(
        "value", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_value, F.col("_print") == F.col("value")).select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("_print")), 16, "0").alias("fingerprint"), "component_id")
