"""Lines repeated across documents, also with a few characters changed.

Two lines within ``edits`` edits share one of ``edits + 1`` segments of the
shorter line unchanged, at a place that their lengths and the segment's number
narrow down.  Distinct lines are indexed by their segments, probe the index
with the substrings at those places, and matches are verified with a banded
edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.llm.components import components
from alphaloom.llm.slots import bit_set, with_member
from alphaloom.llm.text import whole_text
from alphaloom.sources.stages import materialize

EDITS = 2
#: A few edits turn shorter lines into quite different ones, so that they repeat only equal lines.
MIN_CHARS = 20
#: Frequent letters, whose counts tell lines apart that merely share a segment.
COUNTED = "aehilnorst"
#: Up to so many lines that share a segment are all compared with each other.
CROWD = 32


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment; the last segments take what doesn't divide evenly."""
    base, rest = F.floor(length / (edits + 1)), length % (edits + 1)
    longer = F.greatest(F.lit(0), rest - (edits + 1 - number))
    size = base + F.when(rest >= edits + 1 - number, 1).otherwise(0)
    return (base * number + longer + 1).cast("int"), size.cast("int")


def _key(length: Column, number: int, piece: Column) -> Column:
    return F.xxhash64(length.cast("int"), F.lit(number), piece)


def _index_keys(line: Column, length: Column, edits: int) -> list[Column]:
    return [_key(length, i, F.substr(line, *_segment(length, i, edits))) for i in range(edits + 1)]


def _probe_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """Substrings that may equal a segment of a line of the same length or up to ``edits`` characters shorter.

    A line's own segments are left out: the index has them.
    """
    keys = []
    for less in range(edits + 1):
        shorter = length - less
        for i in range(edits + 1):
            start, size = _segment(shorter, i, edits)
            # At most i edits stand before the segment, or at most edits - i behind it.
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                if less or shift:
                    keys.append(_key(shorter, i, F.substr(line, start + shift, size)))
    return keys


def _letters(line: Column) -> Column:
    """How often each of COUNTED stands in the line, modulo 4, as a code in which an edit changes two bits at most.

    The code of a count (0, 1, 3, 2) differs in one bit from that of the next.
    """
    code = F.lit(0)
    for i, letter in enumerate(COUNTED):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter)))
        code = code.bitwiseOR(F.shiftleft(n.bitwiseXOR(F.shiftright(n, 1)).bitwiseAND(F.lit(3)), 2 * i))
    return code


def _close(first: str, second: str, edits: int) -> Column:
    """Whether letter counts leave it open that two lines are within ``edits`` edits."""
    return F.bit_count(F.col(first).bitwiseXOR(F.col(second))) <= 2 * edits


def _neighbours(line: str) -> Column:
    """Whether each of 256 classes of neighbouring characters occurs an odd number of times, as the bits of four numbers.

    An edit changes four bits at most.
    """
    return F.expr(f"""transform(sequence(0, 3), part -> aggregate(
        split({line}, ''), named_struct('bits', 0L, 'last', ''), (s, c) -> named_struct(
            'bits', s.bits ^ IF(shiftright(xxhash64(s.last, c), 6) & 3 = part,
                                shiftleft(1L, CAST(xxhash64(s.last, c) & 63 AS INT)), 0L),
            'last', c), s -> s.bits))""")


def _shared_segments(lines: DataFrame, edits: int, crowd: int | None = None) -> DataFrame:
    """Pairs (a, b) of lines that share a segment and may be near, with a null ``key``.

    Of a segment that over ``crowd`` lines have, one of them, a, is paired with
    all that have or probe it, itself too; ``key`` is the segment's, and
    ``indexed`` tells those that have it from those that probe it.
    """
    line, length = F.col("line"), F.length("line")
    distinct = lines.withColumn("letters", _letters(line)).distinct()
    index = distinct.select("id", "letters", F.explode(F.array(*_index_keys(line, length, edits))).alias("key"))
    probes = distinct.select("id", "letters", F.explode(F.array(*_probe_keys(line, length, edits))).alias("key"))
    # Every column is renamed on both sides, so that both joins read the same shuffled index.
    first = index.toDF("a", "_a_letters", "_a_key")
    if crowd is None:
        first = first.withColumn("_crowded", F.lit(False))
    else:
        same = Window.partitionBy("_a_key")
        # The hash gives a line's segments different heads, which tie a group together sooner.
        first = (first.withColumns({"_crowded": F.count(F.lit(1)).over(same) > crowd,
                                    "_head": F.min_by("a", F.xxhash64("a", "_a_key")).over(same)})
                 .where(~F.col("_crowded") | (F.col("a") == F.col("_head"))).drop("_head"))
    near = _close("_a_letters", "letters", edits)
    found = [first.join(second.toDF("b", "letters", "_b_key"),
                        (F.col("_a_key") == F.col("_b_key")) & (F.col("_crowded") | (apart & near)))
             .select("a", "b", "_a_letters", "letters", F.when(F.col("_crowded"), F.col("_a_key")).alias("key"),
                     F.lit(indexed).alias("indexed"))
             for second, apart, indexed in ((index, F.col("a") < F.col("b"), True), (probes, F.col("a") != F.col("b"), False))]
    return found[0].union(found[1])


def _pairs(shared: DataFrame, edits: int) -> DataFrame:
    return materialize(shared.where((F.col("a") != F.col("b")) & _close("_a_letters", "letters", edits)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _with_text(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """The lines that are part of a pair; only they are dealt out again with their text."""
    paired = bit_set(shared.select(F.explode(F.array("a", "b")).alias("id")), F.col("id"))
    return with_member(lines, F.col("id"), paired, "_paired").where("_paired").select("id", "line").distinct()


def _near(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    first, second = lines.toDF("a", "_first"), lines.toDF("b", "_second")
    return (pairs.join(first, "a").join(second, "b")
            .where(F.levenshtein("_first", "_second", edits) >= 0).select("a", "b"))


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (a, b) of ids of ``lines`` (id, line) that ``edits`` edits or fewer turn into each other; repeated rows are merged.

    All pairs of a group of variants are listed; :func:`near_line_groups` only tells the groups.
    """
    pairs = _pairs(_shared_segments(lines, edits), edits)
    return _near(pairs, _with_text(lines, pairs), edits)


def near_line_groups(lines: DataFrame, edits: int = EDITS, crowd: int = CROWD) -> DataFrame:
    """Columns node, component: the smallest id that a chain of near lines leads to, for lines that have a near one.

    Where over ``crowd`` lines share a segment, they are compared with one of
    them first.  Most variants of a line are in one group then, and only the
    others are compared with all, so that no link between groups is missed.
    """
    shared = materialize(_shared_segments(lines, edits, crowd))
    texts = materialize(_with_text(lines, shared))
    links = materialize(_near(_pairs(shared, edits), texts, edits))
    groups = components(links)
    crowded = shared.where("key IS NOT NULL").select("key", "b", "letters", "indexed").distinct()
    if crowded.isEmpty():
        return groups
    members = materialize(crowded.join(groups, F.col("b") == F.col("node"), "left").select(
        "key", "b", "letters", "indexed", F.coalesce("component", "b").alias("group")))
    largest = (members.groupBy("key", "group").count().groupBy("key")
               .agg(F.max(F.struct("count", "group"))["group"].alias("_largest"), F.count(F.lit(1)).alias("_groups"))
               .where("_groups > 1").drop("_groups"))
    parted = materialize(members.join(largest, "key"))
    # Many lines share a segment and their letters but not the order of these, so that few texts are left to compare.
    codes = (texts.join(parted.select(F.col("b").alias("id")).distinct(), "id", "left_semi")
             .select(F.col("id").alias("b"), _neighbours("line").alias("neighbours")))
    parted = materialize(parted.join(codes, "b"))
    rest = parted.where("group != _largest").select(
        F.col("key").alias("_key"), F.col("b").alias("a"), F.col("letters").alias("_a_letters"),
        F.col("neighbours").alias("_a_neighbours"), F.col("indexed").alias("_indexed"), F.col("group").alias("_group"))
    changed = [F.bit_count(F.col("_a_neighbours")[i].bitwiseXOR(F.col("neighbours")[i])) for i in range(4)]
    alike = sum(changed[1:], changed[0]) <= 4 * edits
    across = rest.join(parted, (F.col("_key") == F.col("key")) & (F.col("_group") != F.col("group"))
                       & (F.col("_indexed") | F.col("indexed")) & _close("_a_letters", "letters", edits) & alike)
    return components(links.union(_near(_pairs(across, edits), texts, edits)))


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS,
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document: id, n_lines, repeated (line numbers from 0, in order).

    A line is repeated if an equal or near line, or a chain of near ones,
    stands in a document with a smaller id or earlier in the same document.
    Lines under ``min_chars`` characters repeat only equal ones, and empty
    lines, which part paragraphs, none.  Null and empty texts have one empty line; rows that repeat id and text are merged; an
    empty table gives no rows.
    """
    every = docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(whole_text(text_col), "\n", -1)).alias("_at", "line"))
    long_ = every.where(F.length("line") >= min_chars)
    lines = long_.select(F.xxhash64("line").alias("id"), "line")
    groups = near_line_groups(lines, edits)
    placed = (every.select("_id", "_at", F.when(F.col("line") != "", F.xxhash64("line")).alias("_line"))
              .join(groups, F.col("_line") == F.col("node"), "left")
              .select("_id", "_at", F.coalesce("component", "_line").alias("_group")))
    placed = materialize(placed.distinct())
    first = (placed.where("_group IS NOT NULL").groupBy("_group")
             .agg(F.min(F.struct("_id", "_at")).alias("_first"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").withColumnRenamed("_group", "_repeated"))
    marked = placed.join(first, F.col("_group") == F.col("_repeated"), "left").withColumn(
        "_drop", F.coalesce(F.struct("_id", "_at") != F.col("_first"), F.lit(False)))
    return (marked.groupBy("_id").agg((F.max("_at") + 1).cast("long").alias("n_lines"),
                                      F.array_sort(F.collect_list(F.when(F.col("_drop"), F.col("_at")))).alias("repeated"))
            .withColumnRenamed("_id", id_col))


def without_repeated_lines(text: Column, repeated: Column) -> Column:
    """The text without the lines of the given numbers."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains(repeated, at)), "\n")
