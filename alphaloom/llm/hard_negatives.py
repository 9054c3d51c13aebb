"""Hard negatives for contrastive training, found by the threshold algorithm.

The rows are dealt into blocks of bounded size, and so are the anchors; every
block of rows meets every block of anchors in a task of its own.  Inside a
block each dimension has a list of the rows sorted by that component.  An
anchor reads the lists from the end that its component's sign prefers, all to
the same depth, and scores each row that turns up.  No row that has not turned
up can score more than the components now being read would give together, so
reading stops as soon as that threshold is below everything still of interest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alphaloom.shipping import ship_by_value
from alphaloom.sources.stages import materialize

#: Rows, and anchors, that one task compares.
ROW_BLOCK, ANCHOR_BLOCK = 4096, 1024
_LONG = 2**63 - 1

ship_by_value(__name__)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class SortedLists:
    """The rows of a block with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def first(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]],
              k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (low, high): the ids and scores of the first k usable rows that score inside it.

        Higher scores come first, then smaller ids.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen = np.zeros(n, bool)
        scores = np.zeros(n, self.vectors.dtype)
        found = [(self.ids[:0], scores[:0])] * len(windows)
        open_ = list(range(len(windows)))
        depth, step = 0, max(1, n // 64)
        while open_ and depth < n:
            until = min(n, depth + step)
            new = np.zeros(n, bool)
            new[self.order[n - until:n - depth, up]] = True
            new[self.order[depth:until, down]] = True
            if not len(up) and not len(down):  # an anchor without direction scores 0 everywhere
                new[:], until = True, n
            new &= ~seen
            at = np.flatnonzero(new)
            scores[at] = np.clip(self.vectors[at] @ anchor, -_LONG, _LONG)
            seen |= new
            last = (anchor[up] * self.vectors[self.order[n - until, up], up]).sum() + (
                anchor[down] * self.vectors[self.order[until - 1, down], down]).sum()
            depth, step = until, step * 2
            held = np.flatnonzero(seen & usable)
            for w in list(open_):
                low, high = windows[w]
                inside = held[(scores[held] >= low) & (scores[held] <= high)]
                if len(inside) > k:
                    kth = np.sort(scores[inside])[-k]
                    inside = inside[scores[inside] >= kth]
                best = inside[np.lexsort((self.ids[inside], -scores[inside]))][:k]
                found[w] = self.ids[best], scores[best]
                if last < low or (len(best) == k and last < scores[best[-1]]):
                    open_.remove(w)
        return found


def _exact(vectors: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in a type in which their inner products are exact: doubles, or Python's integers for huge components."""
    largest = [max(1, abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in (vectors, anchors)]
    kind = np.float64 if largest[0] * largest[1] * max(1, vectors.shape[1]) < 2**53 else object
    return vectors.astype(kind), anchors.astype(kind)


def _search(rows: DataFrame, anchors: DataFrame, k: int, low_percent: int | None, high_percent: int) -> DataFrame:
    """The first k rows of every block for each anchor and positive: anchor_id, positive_id, positive_score, id, score.

    Without ``low_percent`` the rows of the anchor's own label are searched,
    whatever they score; otherwise those of other labels that score within
    the percentages of each of the anchor's ``positives``.
    """
    row_blocks = -(-rows.count() // ROW_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1

    def dealt(frame: DataFrame, salt: int, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        return frame.withColumns({own_name: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(own)).cast("int"),
                                  other_name: F.explode(F.sequence(F.lit(0), F.lit(other - 1)))})

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(found) and len(asked):
            width = max(map(len, [*found["vector"], *asked["vector"]]))
            vectors, wanted = _exact(_matrix(found["vector"], width), _matrix(asked["vector"], width))
            ids, labels = found["id"].to_numpy(), found["label"].to_numpy()
            lists = SortedLists(ids, vectors)
            for i, (anchor, label) in enumerate(zip(asked["id"], asked["label"])):
                if low_percent is None:
                    targets = [(anchor, 0)]
                    windows = [(-np.inf, np.inf)]
                    usable = (labels == label) & (ids != anchor)
                else:
                    targets = [(p["id"], int(p["score"])) for p in asked["positives"].iloc[i]]
                    windows = [(-(-low_percent * s // 100), high_percent * s // 100) for _, s in targets]
                    usable = labels != label
                for (positive, score), (best, scores) in zip(targets, lists.first(wanted[i], usable, windows, k)):
                    out += [(anchor, positive, score, b, s) for b, s in zip(best.tolist(), map(int, scores))]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])

    left = dealt(rows, 1, row_blocks, "_rows", anchor_blocks, "_anchors").groupBy("_rows", "_anchors")
    asked = anchors.toDF(*anchors.columns)  # anchors are rows too: columns of their own keep the two sides apart
    right = dealt(asked, 2, anchor_blocks, "_anchors", row_blocks, "_rows").groupBy("_rows", "_anchors")
    near = left.cogroup(right).applyInPandas(
        compare, "anchor_id long, positive_id long, positive_score long, id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100) -> DataFrame:
    """For each anchor and positive, the other labels' rows that score just below the positive.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  Components are multiplied by ``scale`` and rounded down;
    a score is the inner product of these integers.  An anchor's positives
    are its best ``positives`` other rows of the same label.  Each positive
    gets its best ``negatives`` rows among those of other labels that score
    from ``low_percent`` to ``high_percent`` of it; fewer, or none, if there
    are no more.  Equal scores are taken by smaller id.

    Ids are integers.  Rows without an id or label, without a vector or with a
    null, infinite or NaN component take no part; of rows with the same id,
    the one with the smallest label, then vector, does.  Shorter vectors count
    as filled up with zeros, and scores beyond 64 bits as the nearest 64-bit
    integer.  An empty table gives no rows.
    """
    whole = F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    row = F.struct(F.col(label_col).cast("long").alias("label"), numbers.alias("vector"), is_anchor.alias("anchor"))
    rows = materialize(vectors.where(whole & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                       .groupBy(F.col(id_col).alias("id")).agg(F.min(row).alias("_row")).select("id", "_row.*"))
    anchors = rows.where("anchor").select("id", "label", "vector")
    rows = rows.drop("anchor")
    near = _search(rows, anchors, positives, None, high_percent)
    chosen = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = materialize(anchors.join(chosen, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    return _search(rows, asked, negatives, low_percent, high_percent).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
