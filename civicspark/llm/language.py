"""Language identification by the nearest of several centroids per language.

A text is a vector of byte n-gram counts (1 to 3 bytes of its lower-cased letters) in a fixed number
of hashed slots, damped, weighted by inverse document frequency and scaled to unit length. Each
language's sample is clustered by cosine into several centroids, which keeps the registers of one
language apart. A text gets the language of the centroid with the largest cosine, and is marked
as not accepted when it lies farther from that centroid than nearly all of the centroid's own
examples.

Edge cases: a null text and a text without a letter are ``und`` with score 0 and not accepted.
Equal cosines go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from civicspark.llm.features import balanced_sample, ngram_slots

BITS = 12
UNKNOWN = "und"
#: ASCII signs and digits, which say nothing about the language.
NOT_LETTERS = bytes(c for c in range(33, 127) if not chr(c).isalpha())
_LIKELY_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _LIKELY_LETTER.finditer(text))


def gram_counts(text: str) -> np.ndarray:
    """How often each slot's n-grams occur in the lower-cased text."""
    letters = b" ".join(text.lower().encode("utf-8", "replace").translate(None, NOT_LETTERS).split())
    data = np.frombuffer(letters, np.uint8)
    total = np.zeros(1 << BITS, np.float32)
    for n in (1, 2, 3):
        total += np.bincount(ngram_slots(data, n, BITS), minlength=1 << BITS)
    return total


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """``centroids``: unit vectors; ``languages`` and ``limits``: language and least cosine of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    limits: np.ndarray

    def cosines(self, texts: list[str]) -> np.ndarray:
        vectors = np.stack([gram_counts(t) for t in texts])
        return _unit(np.log1p(vectors) * self.idf) @ self.centroids.T

    def identify(self, text: str | Column = "text") -> Column:
        """Struct ``lang, score, accepted`` of a text column; score is the cosine, 0 to 1."""

        @F.pandas_udf("lang string, score double, accepted boolean")
        def identified(texts: pd.Series) -> pd.DataFrame:
            langs, scores, accepted = [], [], []
            for start in range(0, len(texts), 256):
                part = texts.iloc[start : start + 256].tolist()
                cosines = self.cosines(part)
                best = cosines.argmax(axis=1)
                known = np.array([has_letter(t) for t in part])
                top = cosines[np.arange(len(part)), best]
                langs += np.where(known, self.languages[best], UNKNOWN).tolist()
                scores += np.where(known, np.clip(top, 0, 1), 0).tolist()
                accepted += (known & (top >= self.limits[best])).tolist()
            return pd.DataFrame({"lang": langs, "score": scores, "accepted": accepted})

        return identified(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def cluster(vectors: np.ndarray, count: int, seed: int = 11, rounds: int = 12) -> np.ndarray:
    """Unit centroids of unit ``vectors``, by k-means on cosine; fewer if there are fewer vectors."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.permutation(len(vectors))[:count]]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c]
                                    for c in range(len(centroids))]))
    return centroids


def fit_language(examples: DataFrame, label: str = "lang", text: str = "text", row_id: str = "doc_id",
                 per_language: int = 400, clusters: int = 4, reject: float = 0.01) -> LanguageModel:
    """Fit the centroids on texts with a known language (rows with a null label or text are left out).

    Document frequencies come from all examples. The centroids come from at most about
    ``per_language`` examples of each language, chosen by a hash of their id. ``reject`` is the
    share of its own examples that a centroid's distance limit leaves outside. Without any example every
    text's language is unknown.
    """
    known = examples.filter(F.col(label).isNotNull() & F.col(text).isNotNull())

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for body in batch["body"]:
                held += gram_counts(body) > 0
            total += len(batch)
        yield pd.DataFrame({"slot": np.arange(-1, 1 << BITS), "docs": np.append(total, held)})

    counted = known.select(F.col(text).alias("body")).mapInPandas(document_counts, "slot int, docs long")
    held = counted.groupBy("slot").agg(F.sum("docs").alias("docs")).toPandas().set_index("slot")["docs"]
    if not len(held) or not held[-1]:
        return LanguageModel(np.zeros(1 << BITS, np.float32), np.zeros((1, 1 << BITS), np.float32), np.array([UNKNOWN], object), np.ones(1))
    idf = np.log((1 + held[-1]) / (1 + held.drop(-1).sort_index().to_numpy())).astype(np.float32) + 0.1

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({"lang": part["label"], "counts": [gram_counts(t) for t in part["body"]]})

    sample = balanced_sample(examples, known, label, per_language, row_id, text)
    found = sample.select("label", "body").mapInPandas(vectors, "lang string, counts array<float>").toPandas()
    centroids, languages, limits = [], [], []
    for language, own in sorted(found.groupby("lang")["counts"]):
        units = _unit(np.log1p(np.stack(own.to_list())) * idf)
        middle = cluster(units, clusters)
        cosines = units @ middle.T
        for c in range(len(middle)):
            mine = cosines[cosines.argmax(axis=1) == c, c]
            limits.append(np.quantile(mine, reject) if len(mine) else 1.0)
        centroids.append(middle)
        languages += [language] * len(middle)
    return LanguageModel(idf, np.concatenate(centroids), np.array(languages, object), np.array(limits))
