"""Document quality: a support vector machine over naive-Bayes-scaled n-gram indicators.

A document is described by which byte n-grams it holds (1 to 3 bytes, case kept, so that shouting,
symbol noise and table debris show) and by whether it repeats words in a row. Each indicator is
scaled by the logarithm of how much likelier it is in good than in bad documents; a linear
hinge-loss model over the scaled indicators is then fitted by dual coordinate descent.

Edge cases: a null text counts as an empty one; an empty text has no n-grams and gets the score of
the model's constant term. Rows with equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from civicspark.llm.features import balanced_sample, ngram_slots

BITS = 16
REPEATS = 4
#: One slot per hashed n-gram, then one per length of a run of repeated words, then the constant.
SLOTS = (1 << BITS) + REPEATS + 1


def indicators(text: str) -> np.ndarray:
    """Sorted slots of the n-grams that ``text`` holds."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.zeros(SLOTS, bool)
    for n in (1, 2, 3):
        seen[ngram_slots(data, n, BITS)] = True
    words = text.split()
    same = bytes(map(eq, words, words[1:]))
    for run in range(REPEATS):
        if b"\1" * (run + 1) not in same:
            break
        seen[(1 << BITS) + run] = True
    seen[-1] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """``ratios``: log-count ratio of each slot; ``weights``: hinge-loss weights over scaled slots."""

    ratios: np.ndarray
    weights: np.ndarray

    def margin(self, slots: np.ndarray) -> float:
        scaled = self.ratios[slots]
        return float(scaled @ self.weights[slots] / np.sqrt(scaled @ scaled))

    def score(self, text: str | Column = "text") -> Column:
        """Score of a text column from 0 to 1; 0.5 and more means good."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([1 / (1 + np.exp(-2 * self.margin(indicators(t)))) for t in texts], dtype=float)

        return scored(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def hinge_weights(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int,
                  cost: float = 10.0, passes: int = 30, tolerance: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model, by dual coordinate descent.

    ``rows`` and ``values`` hold the slots and values of each example, ``signs`` is +1 or -1.
    Each step solves the dual problem exactly for one example's multiplier, kept within 0 and
    ``cost`` (shared out so that both classes weigh the same).
    """
    weights, multipliers = np.zeros(size), np.zeros(len(rows))
    share = {s: len(rows) / (2 * max(1, np.count_nonzero(signs == s))) for s in (-1, 1)}
    bound = np.array([cost * share[int(s)] for s in signs])
    norms = np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        worst = 0.0
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(multipliers[i] - slope / norms[i], 0.0), bound[i])
            if new != multipliers[i]:
                worst = max(worst, abs(new - multipliers[i]))
                weights[rows[i]] += (new - multipliers[i]) * signs[i] * values[i]
                multipliers[i] = new
        if worst < tolerance:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", row_id: str = "doc_id",
                per_class: int = 3000) -> QualityModel:
    """Fit the model on the labelled ones of ``docs``; ``label`` is 1 for good and 0 for bad, others are left out.

    At most about ``per_class`` examples of each class are used, chosen by a hash of their id: that
    bounds what reaches the driver, as slot numbers and never as text. Without any example of one
    class the model gives every text the same score.
    """
    sample = balanced_sample(docs, labels.filter(F.col(label).isin(0, 1)), label, per_class, row_id, text)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["label"].astype(int), "slots": [indicators(t) for t in batch["body"]]})

    found = sample.select("label", "body").mapInPandas(described, "good int, slots array<int>").toPandas()
    rows = [np.asarray(s, np.int32) for s in found["slots"]]
    signs = np.where(found["good"] == 1, 1, -1)
    ratios = np.zeros(SLOTS)
    for sign in (1, -1):
        counts = np.ones(SLOTS)
        for row, own in zip(rows, signs):
            if own == sign:
                counts[row] += 1
        ratios += sign * np.log(counts / counts.sum())
    ratios[-1] = 1.0
    values = [ratios[r] / np.linalg.norm(ratios[r]) for r in rows]
    return QualityModel(ratios, hinge_weights(rows, values, signs, SLOTS))
