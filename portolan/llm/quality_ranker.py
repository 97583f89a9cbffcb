"""Quality classifier: documents ranked by a score learned from preference pairs.

A Bradley-Terry model says that document a is preferred to b with probability
``sigmoid(s(a) - s(b))``. The score s is linear in a few rates of the text, so the
weights come from logistic loss on feature differences of (good, poor) pairs. The
cut is a quantile of the learned scores. Scoring is one native expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.examples import MAX_EXAMPLES, held_out, labelled_texts
from portolan.llm.text import SYMBOLS, fresh, let, lines_with_words, matches, whole, word_list

#: Score at which a document counts as good.
ACCEPT = 0.3
#: Pairs that each preferred document takes part in.
PAIRS_EACH = 8


def features(text: Column) -> Column:
    """Rates of one whole text, each from 0 to 1: an array of doubles."""

    def rates(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        chars = F.greatest(F.char_length(text), F.lit(1))
        lines = lines_with_words(text)
        return F.array(
            F.least(matches(text, SYMBOLS) / n, F.lit(1.0)),
            F.least(matches(text, "!") / n, F.lit(1.0)),
            matches(text, r"\p{Lu}") / chars,
            1 - F.size(F.array_distinct(words)) / n,
            let(lines, lambda x: 1 - F.size(F.array_distinct(x)) / F.greatest(F.size(x), F.lit(1))),
            F.least(F.char_length(text) / n / 20, F.lit(1.0)),
            F.least(10.0 / n, F.lit(1.0)),
        )

    return let(word_list(text), rates)


@dataclass(frozen=True)
class Ranker:
    """Weights of the features, and the raw score at which documents are accepted."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """From 0 to 1, and ACCEPT at the cut."""
        raw = F.aggregate(
            F.zip_with(features(text), F.lit(list(self.weights)), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x
        )
        return 1 / (1 + F.exp(-(raw - self.cut + float(np.log(ACCEPT / (1 - ACCEPT))))))


def fit_pairs(x: np.ndarray, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights that minimise logistic loss on differences between good and poor rows."""
    best, worst = x[good], x[~good]
    rng = np.random.default_rng(7)
    size = PAIRS_EACH * max(len(best), len(worst))
    pairs = best[rng.integers(len(best), size=size)] - worst[rng.integers(len(worst), size=size)]
    scale = np.maximum(np.sqrt((pairs**2).mean(axis=0)), 1e-6)
    z, w, speed = pairs / scale, np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(z @ w, -30, 30)))
        speed = 0.9 * speed + (z * wrong[:, None]).mean(axis=0) - 1e-3 * w
        w = w + 0.5 * speed
    return w / scale


def best_quantile(scores: np.ndarray, good: np.ndarray) -> float:
    """The score quantile that best separates the labels, both classes weighing the same."""
    cuts = np.unique(np.quantile(scores, np.linspace(0, 1, 501)))
    balance = [(scores[good] >= c).mean() + (scores[~good] < c).mean() for c in cuts]
    top = int(np.argmax(balance))
    below = scores[scores < cuts[top]]
    return float((cuts[top] + below.max()) / 2) if len(below) else float(cuts[top])


def fit(examples: DataFrame) -> Ranker:
    """Learn from rows (text, label), which the caller has bounded; 1 is the preferred label.

    With no row of one of the labels there is no pair: every document then scores alike
    and is accepted.
    """
    rows = examples.select(features(whole("text")).alias("x"), (F.col("label") == 1).alias("good")).toPandas()
    good = rows["good"].to_numpy(dtype=bool)
    if good.all() or not good.any():
        return Ranker((0.0,) * 7, -1.0)
    x = np.array(rows["x"].tolist(), dtype=float)
    weights = fit_pairs(x, good)
    return Ranker(tuple(map(float, weights)), best_quantile(x @ weights, good))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_EXAMPLES) -> Ranker:
    return fit(labelled_texts(docs, labels, "quality", max_rows))


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    Null and empty texts are scored like any other; repeated rows each keep their own.
    """
    return docs.select("doc_id", held_out().alias("held_out"), ranker.score(whole("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def keep_good(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """The documents that the ranker accepts, with all their columns."""
    mark = fresh(docs, "score")
    return docs.withColumn(mark, ranker.score(whole("text"))).where(F.col(mark) >= ACCEPT).drop(mark)
