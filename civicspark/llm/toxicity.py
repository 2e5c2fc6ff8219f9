"""Toxicity of texts, voted by their nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over the terms that set labelled
toxic and clean texts apart. Terms are words and the beginnings of words, so that an insult is
recognised with any ending. The labelled examples sit in an inverted index whose postings are cut
into blocks with a stored largest weight. A search visits blocks in order of the best cosine they
could hold and stops when no block left can reach the neighbours already found, so it returns the
true nearest examples without scoring all of them.

The neighbours vote for their labels, nearer ones with more weight, each standing for as many
examples as were left out of the sample of its class. The vote is drawn towards the share of toxic
texts among examples without any telling term, and the neighbours are returned as evidence.

Edge cases: a null text counts as an empty one; texts without telling terms have no neighbours and
get that base share. Equal cosines are decided by the order of the index, which is fixed by the
examples, so equal texts get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from civicspark.llm.features import balanced_sample
from civicspark.session import checkpoint_root

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms.
STEMS = (3, 4, 5, 6, 7)
BLOCK = 64
KEPT_ANSWERS = 20_000


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def terms(word: str) -> list[str]:
    """The word itself and, marked with a hyphen, its first letters."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


class Vocabulary(dict):
    """Term numbers by term, with a quick first look at a word's opening letters."""

    def __init__(self, chosen: list[str]):
        super().__init__((t, i) for i, t in enumerate(chosen))
        self.openings = {t.rstrip("-")[: STEMS[0]] for t in chosen}

    def held(self, text: str) -> list[str]:
        """Terms of the vocabulary in ``text``, repeats included."""
        likely = [w for w in words(text) if w[: STEMS[0]] in self.openings]
        return [t for w in likely for t in terms(w) if t in self]


class BlockMaxIndex:
    """Inverted index over sparse unit vectors, for exact nearest neighbours by cosine.

    ``vectors`` are mappings from term number to weight. Similar vectors are placed side by side,
    so that the largest weights of a block say much about its vectors.
    """

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.order = sorted(range(len(vectors)), key=lambda i: (sorted(vectors[i].items()), i))
        blocks = -(-len(vectors) // BLOCK)
        postings: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for place, i in enumerate(self.order):
            for term, weight in vectors[i].items():
                postings[term].append((place, weight))
        self.largest = np.zeros((terms, blocks))
        self.places, self.weights, self.cuts = [], [], []
        for term, own in enumerate(postings):
            places = np.array([p for p, _ in own], np.int64)
            weights = np.array([w for _, w in own])
            np.maximum.at(self.largest[term], places // BLOCK, weights)
            self.places.append(places)
            self.weights.append(weights)
            self.cuts.append(np.searchsorted(places, np.arange(blocks + 1) * BLOCK))

    def nearest(self, query: dict[int, float], count: int) -> tuple[list[int], np.ndarray]:
        """Numbers and cosines of the ``count`` nearest vectors that share a term with ``query``."""
        bounds = np.zeros(self.largest.shape[1])
        for term, weight in query.items():
            bounds += weight * self.largest[term]
        found, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (cosines[-1] if len(cosines) == count else 0):
                break
            scores = np.zeros(BLOCK)
            for term, weight in query.items():
                low, high = self.cuts[term][block], self.cuts[term][block + 1]
                scores[self.places[term][low:high] - block * BLOCK] += weight * self.weights[term][low:high]
            held = np.flatnonzero(scores)
            found = np.concatenate([found, held + block * BLOCK])
            cosines = np.concatenate([cosines, scores[held]])
            best = np.argsort(-cosines, kind="stable")[:count]
            found, cosines = found[best], cosines[best]
        return [self.order[p] for p in found], cosines


@dataclass
class ToxicityModel:
    """``idf``: weight of each telling term; the example lists run parallel to the index's vectors."""

    idf: dict[str, float]
    example_ids: list[int]
    toxic: np.ndarray
    stands_for: np.ndarray
    base: float
    neighbours: int
    index: BlockMaxIndex
    numbers: Vocabulary

    def judge(self, counts: tuple[tuple[str, int], ...]) -> tuple[float, list[tuple[int, float, int]]]:
        """Score and evidence for the counts of a text's telling terms."""
        if not counts:
            return self.base, []
        ids, cosines = self.index.nearest(unit_vector(counts, self.idf, self.numbers), self.neighbours)
        votes = self.stands_for[ids] * np.clip(cosines, 0, 1) ** 4
        score = (votes @ self.toxic[ids] + self.base) / (votes.sum() + 1)
        evidence = [(self.example_ids[i], float(c), int(self.toxic[i])) for i, c in zip(ids, cosines)]
        return float(score), evidence

    def score(self, text: str | Column = "text") -> Column:
        """Struct ``score, evidence`` of a text column; evidence lists the nearest examples."""

        @F.pandas_udf("score double, evidence array<struct<example_id: bigint, cosine: double, toxic: int>>")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            answers: dict[tuple, tuple] = {}
            for texts in parts:
                found = []
                for text in texts:
                    counts = tuple(sorted(Counter(self.numbers.held(text)).items()))
                    if counts not in answers:
                        if len(answers) >= KEPT_ANSWERS:
                            answers.clear()
                        answers[counts] = self.judge(counts)
                    found.append(answers[counts])
                yield pd.DataFrame({
                    "score": [s for s, _ in found],
                    "evidence": [[{"example_id": i, "cosine": c, "toxic": t} for i, c, t in e] for _, e in found]})

        return scored(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def unit_vector(counts: tuple[tuple[str, int], ...], idf: dict[str, float], numbers: dict[str, int]) -> dict[int, float]:
    weights = {numbers[w]: (1 + np.log(n)) * idf[w] for w, n in counts}
    length = np.sqrt(sum(v * v for v in weights.values()))
    return {k: v / length for k, v in weights.items()}


def telling_terms(examples: DataFrame, limit: int, least_share: float, least_ratio: float) -> list[str]:
    """Terms of ``examples`` (terms, toxic) that are at least ``least_ratio`` times as common in one class."""
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    share = {t: (F.sum((F.col("toxic") == t).cast("long")) + 0.5) / (sizes.get(t, 0) + 1.0) for t in (0, 1)}
    held = examples.select("toxic", F.explode("terms").alias("term"))
    stated = held.groupBy("term").agg(share[0].alias("clean"), share[1].alias("bad"))
    ratio = F.greatest(F.col("clean") / F.col("bad"), F.col("bad") / F.col("clean"))
    common = F.greatest("clean", "bad")
    chosen = stated.filter((common >= least_share) & (ratio >= least_ratio))
    return [r.term for r in chosen.orderBy((common * F.log(ratio)).desc(), "term").limit(limit).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                 row_id: str = "doc_id", per_class: int = 4000, neighbours: int = 15, max_terms: int = 1000,
                 least_share: float = 0.03, least_ratio: float = 10.0) -> ToxicityModel:
    """Index the labelled ones of ``docs`` (``label`` 1 for toxic, 0 for clean; others are left out).

    At most about ``per_class`` examples of each class are indexed, chosen by a hash of their id,
    and copies of one text count once. Up to ``max_terms`` terms that are at least ``least_ratio``
    times as common in one class, and in ``least_share`` of its texts, span the vectors; how rare
    each is comes from all of ``docs``.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted({t for w in set(words(text)) for t in terms(w)}))

    known = labels.filter(F.col(label).isin(0, 1))
    sample = balanced_sample(docs, known, label, per_class, row_id, text).groupBy("body", F.col("label").alias("toxic")).agg(
        F.min("id").alias("id"), F.first("kept_share").alias("kept_share"))
    sample = sample.select("id", "toxic", "kept_share", "body", split("body").alias("terms")).checkpoint()
    chosen = telling_terms(sample, max_terms, least_share, least_ratio)
    numbers = Vocabulary(chosen)

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = Counter(), 0
        for batch in batches:
            for body in batch["body"]:
                held.update(set(numbers.held(body)))
            total += len(batch)
        yield pd.DataFrame({"term": [None, *held], "docs": [total, *held.values()]})

    counted = docs.select(F.coalesce(text, F.lit("")).alias("body")).mapInPandas(document_counts, "term string, docs long")
    docs = {r.term: r.docs for r in counted.groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
    idf = {w: float(np.log((1 + docs.get(None, 0)) / (1 + docs.get(w, 0))) + 1) for w in chosen}

    @F.pandas_udf("array<string>")
    def telling(texts: pd.Series) -> pd.Series:
        return texts.map(numbers.held)

    rows = sorted(sample.select("id", "toxic", "kept_share", telling("body").alias("terms")).collect())
    weights = np.array([1 / r.kept_share for r in rows])
    toxic = np.array([r.toxic for r in rows], float)
    empty = np.array([not r.terms for r in rows], bool)
    base = (weights[empty] @ toxic[empty] + 0.05) / (weights[empty].sum() + 1) if len(rows) else 0.0
    held = [i for i in range(len(rows)) if not empty[i]]
    vectors = [unit_vector(tuple(sorted(Counter(rows[i].terms).items())), idf, numbers) for i in held]
    return ToxicityModel(idf, [rows[i].id for i in held], toxic[held], weights[held], float(base), neighbours,
                         BlockMaxIndex(vectors, len(chosen)), numbers)
