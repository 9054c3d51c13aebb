"""Toxicity from two class-conditional Kneser-Ney models with a shared backoff.

Words are predicted letter by letter: the first ones from the whole beginning
of the word, later ones, in compounds and in scripts without spaces, from the
letters right before them.  Each
class (toxic, ordinary) has a model of its labelled documents: every count is
discounted, and what the discounts free goes to a distribution that both
classes share.  That one counts in how many distinct words of the whole corpus
a letter follows a history, not how often, so one frequent word doesn't decide
it.  Expressions too rare to tell the classes apart thus get nearly equal
likelihoods from both.

Toxic documents are mostly ordinary text, so a word's toxic likelihood is a
mixture of both models.  A document's score is the length-normalised difference
of its two log-likelihoods, mapped to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.shipping import ship_by_value
from alphaloom.sources.stages import materialize

#: Labelled documents per class that the models are fitted on, at most.
MAX_LABELLED = 20_000
#: Letters of a history and its continuation together, from the beginning of a word.
LETTERS = 8
#: The same for letters deeper inside a word, the longest first.
INSIDE = (5, 3, 1)
#: Documents by which each class's count of a continuation is discounted.
DISCOUNT = 2.0
#: Share of the words of a toxic document that are taken to come from the toxic model.
TOXIC_SHARE = 0.001
#: Words without evidence that every document is credited with, so that very short ones don't get extreme scores.
PRIOR_WORDS = 10
#: Letters and words that a task gathers before it hands them on.
MAX_GATHERED = 1_000_000

#: White space for every ASCII byte that is no letter.
_LETTER_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))

ship_by_value(__name__)


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters; every non-ASCII character counts as one."""
    letters = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTER_BYTES)
    return letters.decode("utf-8", "surrogatepass").split()


def expressions(word: str) -> list[list[str]]:
    """For every letter of a word, its end included, the letter behind its histories, the longest first."""
    whole = f"^{word}$"
    first = [[whole[:end]] for end in range(2, min(LETTERS, len(whole)) + 1)]
    return first + [[whole[end - n:end] for n in INSIDE] for end in range(LETTERS + 1, len(whole) + 1)]


class _Evidence(dict):
    """Log-likelihood difference of every word met so far."""

    def __init__(self, differences: dict[str, float], backoffs: dict[str, float]):
        self.differences, self.backoffs = differences, backoffs

    def by_letter(self, word: str) -> list[float]:
        """Every letter's difference by the longest history after which a class has counts of its own; 0 without one."""
        whole, differences, backoffs = f"^{word}$", self.differences, self.backoffs
        first = min(LETTERS, len(whole))
        found = []
        for end in range(2, first + 1):
            backoff = backoffs.get(whole[:end - 1])
            if backoff is None:  # longer beginnings are no better known
                found += [0.0] * (first + 1 - end)
                break
            found.append(differences.get(whole[:end], backoff))
        for end in range(LETTERS + 1, len(whole) + 1):
            for n in INSIDE:
                backoff = backoffs.get(whole[end - n:end - 1])
                if backoff is not None:
                    found.append(differences.get(whole[end - n:end], backoff))
                    break
            else:
                found.append(0.0)
        return found

    def __missing__(self, word: str) -> float:
        by_letter = self.by_letter(word)
        # Long words are judged in parts, so that text without spaces isn't one single word.
        parts = max(1, len(by_letter) // LETTERS)
        cuts = [len(by_letter) * i // parts for i in range(parts + 1)]
        value = sum(log(1 - TOXIC_SHARE + TOXIC_SHARE * exp(min(sum(by_letter[a:b]), 30.0))) for a, b in zip(cuts, cuts[1:]))
        if len(self) < 1_000_000 and len(word) < 50:  # others are worked out anew each time
            self[word] = value
        return value


def _length(found: list[str]) -> float:
    """Number of words; text without spaces counts by its letters."""
    return max(len(found), sum(map(len, found)) / LETTERS)


@dataclass
class ToxicityModel:
    """Log-likelihood differences of letters after their histories, and their mapping to a probability.

    ``backoffs`` holds, by history, the difference of all letters that neither
    class has counts of its own for.
    """

    differences: dict[str, float] = field(default_factory=dict)
    backoffs: dict[str, float] = field(default_factory=dict)
    slope: float = 0.0
    intercept: float = -20.0  # without labels of both classes everything counts as ordinary

    def evidence(self, text: Column) -> Column:
        """Root of the length-normalised difference of the two log-likelihoods; 0 where the ordinary one is higher."""

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _Evidence(self.differences, self.backoffs)
            for texts in batches:
                found = map(words, texts)
                means = [sum(map(known.__getitem__, w)) / (_length(w) + PRIOR_WORDS) for w in found]
                yield pd.Series(np.sqrt(np.maximum(means, 0.0)), dtype="float64")

        return of(text)

    def score(self, text: Column) -> Column:
        """Probability that the text is toxic."""
        return 1 / (1 + F.exp(-(self.slope * self.evidence(text) + self.intercept)))


def _vocabulary(labelled: DataFrame) -> DataFrame:
    """Distinct words of all documents, with the number of labelled documents of each class that hold them."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every: set[str] = set()
        held: tuple[Counter, Counter] = (Counter(), Counter())
        letters = 0

        def table() -> pd.DataFrame:
            found = list(every)
            return pd.DataFrame({"word": np.array(found, object), "d0": [held[0][w] for w in found], "d1": [held[1][w] for w in found]})

        for frame in frames:
            for text, label in zip(frame["_text"], frame["_label"]):
                found = set(words(text))
                every |= found
                letters += len(text or "") if len(found) < 50 else 0  # few long words
                if label >= 0:
                    held[int(label)].update(found)
                if len(every) > MAX_GATHERED or letters > 10 * MAX_GATHERED:
                    yield table()
                    every, held, letters = set(), (Counter(), Counter()), 0
        yield table()

    return (labelled.select("_text", F.coalesce("_label", F.lit(-1)).alias("_label"))
            .mapInPandas(count, "word string, d0 long, d1 long")
            .groupBy("word").agg(F.sum("d0").alias("d0"), F.sum("d1").alias("d1")))


def _expression_counts(vocabulary: DataFrame) -> DataFrame:
    """Per expression: distinct words that hold it, and documents of each class by these words."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds: Counter = Counter()
        held: tuple[Counter, Counter] = (Counter(), Counter())

        def table() -> pd.DataFrame:
            found = list(kinds)
            return pd.DataFrame({"expression": np.array(found, object), "kinds": list(kinds.values()),
                                 "n0": [held[0][e] for e in found], "n1": [held[1][e] for e in found]})

        for frame in frames:
            for word, *documents in zip(frame["word"], frame["d0"], frame["d1"]):
                found = list(chain.from_iterable(expressions(word)))
                kinds.update(found)
                for counts, n in zip(held, documents):
                    if n:
                        for e in found:
                            counts[e] += n
                if len(kinds) > MAX_GATHERED:
                    yield table()
                    kinds, held = Counter(), (Counter(), Counter())
        yield table()

    return (vocabulary.mapInPandas(count, "expression string, kinds long, n0 long, n1 long")
            .groupBy("expression").agg(*[F.sum(c).alias(c) for c in ("kinds", "n0", "n1")]))


def likelihood_differences(counts: DataFrame) -> DataFrame:
    """Expressions that a class has counts of its own for: expression, difference, history, backoff.

    ``difference`` is the logarithm of toxic over ordinary likelihood,
    ``backoff`` the same for all other letters after that history.
    """
    kept = [F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)) for c in (0, 1)]
    counts = counts.withColumns({"history": F.expr("left(expression, length(expression) - 1)"), "k0": kept[0], "k1": kept[1]})
    totals = counts.groupBy(F.col("history").alias("_history")).agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("kinds", "n0", "n1", "k0", "k1")]).where("all_k0 + all_k1 > 0")
    own = counts.where("k0 + k1 > 0").join(totals, F.col("history") == F.col("_history"))
    shared = F.col("kinds") / F.col("all_kinds")
    seen = [F.greatest(F.col(f"all_n{c}"), F.lit(1)) for c in (0, 1)]  # a class without the history only backs off
    freed = [1 - F.col(f"all_k{c}") / seen[c] for c in (0, 1)]
    likelihood = [F.col(f"k{c}") / seen[c] + freed[c] * shared for c in (0, 1)]
    return own.select("expression", F.log(likelihood[1] / likelihood[0]).alias("difference"),
                      "history", F.log(freed[1] / freed[0]).alias("backoff"))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, lightly regularised."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - [1e-3 * weights[0], 0]
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.diag([1e-3, 1e-6]), gradient)
        weights += step
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the two models on the labelled documents and the shared backoff on the words of all documents.

    At most ``max_labelled`` documents per class are learned from, chosen by a
    hash of their id; null labels and labels without a document are ignored.
    If a class has no labelled document, every document will count as ordinary.
    """
    corpus = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    known = labels.select(F.col(id_col).alias("_labelled"), F.col(label_col).cast("int").alias("_label"))
    order = F.xxhash64(F.lit(11), "_labelled")
    chosen = [known.where(F.col("_label") == c).orderBy(order, "_labelled").limit(max_labelled) for c in (0, 1)]
    # At most twice max_labelled pairs of integers, so the documents' texts need no shuffle.
    chosen = F.broadcast(materialize(chosen[0].union(chosen[1])))
    matches = F.col("_id") == F.col("_labelled")
    counts = _expression_counts(_vocabulary(corpus.join(chosen, matches, "left")))
    # No more rows than expressions in max_labelled documents of each class.
    found = likelihood_differences(counts).toArrow().to_pydict()
    model = ToxicityModel(dict(zip(found["expression"], found["difference"])), dict(zip(found["history"], found["backoff"])))
    points = corpus.join(chosen, matches).select(model.evidence(F.col("_text")).alias("x"), "_label").toPandas()
    if points["_label"].nunique() < 2:
        return ToxicityModel()
    model.slope, model.intercept = _logistic(points["x"].to_numpy(), points["_label"].to_numpy(float))
    return model


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3, id_col: str = "doc_id",
                    text_col: str = "text", **options) -> DataFrame:
    """One row per document: id, score (0 to 1, higher is more likely toxic), predicted (score >= threshold).

    Every row and whole text is scored; null and empty texts get the score of
    a document without evidence; repeated rows get equal scores.
    """
    model = fit_toxicity(docs, labels, id_col=id_col, text_col=text_col, **options)
    return (docs.select(F.col(id_col), model.score(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
