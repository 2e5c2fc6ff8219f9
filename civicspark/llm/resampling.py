"""A sample of documents drawn towards the wording of a target collection.

Words fall into hash buckets. A bucket's gain is the log ratio of its share in the target to its share
in the documents, and a document weighs as much as its words gain on average. Adding random Gumbel
noise to the weights and keeping the highest sums draws documents without replacement, each in
proportion to the exponent of its weight. The noise depends only on the seed and the document's id.

Weights are summed from one array of gains, which is as long as the number of buckets. The cutoff of the
draw is found without sorting the table: a quantile sketch gives a bracket of scores around it, exact
counts outside the bracket confirm or widen it, and only the rows inside are sorted.

Edge cases: a null or empty text has no words and weight 0. Rows without an id have no score and are
never drawn. Repeated rows are drawn one by one and get ranks in a row. Equal scores go to the smaller
id. An empty table gives an empty result, and an empty target makes every weight depend on the
documents alone. Other columns of the documents play no part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from civicspark.operators.ordering import ROW_INDEX, global_row_index
from civicspark.session import checkpoint_root

#: Digits, letters a to z and everything beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Relative error of the quantile sketch is one part in this number.
SKETCH = 10_000


def words(text: str | None) -> list[bytes]:
    """Words of a text with A to Z in lower case, as UTF-8."""
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if isinstance(text, str) else []


def buckets_of(found: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest`` consecutive words."""
    runs = found + [b" ".join(found[i : i + n]) for n in range(2, longest + 1) for i in range(len(found) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """Number of features in each bucket over all texts; tasks send one count per bucket at most."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for body in batch["text"]:
                total += np.bincount(buckets_of(words(body), longest, buckets), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    sums = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    size, s, t = len(own), float(own.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + size) / ((a + 1.0) * (t + size))))
                     for a, b in zip(own.tolist(), target.tolist())], np.int64)


def document_weight(gains: np.ndarray, text: str | Column, longest: int = 1) -> Column:
    """Struct ``n_words, n_features, weight`` of a text column."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(bodies: pd.Series) -> pd.DataFrame:
        rows = []
        for body in bodies:
            found = words(body)
            held = gains[buckets_of(found, longest, len(gains))]
            rows.append((len(found), len(held), int(held.sum()) // len(held) if len(held) else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text)


def noise(seed: int, row_id: str) -> Column:
    """Thousandths of a Gumbel number, rounded down, from the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(row_id).cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def cutoff_bracket(scores: DataFrame, total: int, drawn: int, sketch: int = SKETCH) -> tuple[int, int, int]:
    """Lowest and highest score of a bracket that holds the ``drawn``-th highest one, and the rows above it."""
    margin = 2 / sketch
    while True:
        low, high = (min(1.0, max(0.0, 1 - drawn / total + side * margin)) for side in (-1, 1))
        ends = scores.agg(F.percentile_approx("score", [low, high], sketch).alias("near"), F.min("score").alias("least"),
                          F.max("score").alias("most")).first()
        least = ends.near[0] if low > 0 else ends.least
        most = ends.near[1] if high < 1 else ends.most
        counts = scores.agg(F.count_if(F.col("score") > most).alias("above"), F.count_if(F.col("score") >= least).alias("reached")).first()
        if counts.above < drawn <= counts.reached:
            return least, most, counts.above
        margin *= 4


def target_sample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20,
                  buckets: int = 10_000, longest: int = 1, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its weight and score, and a rank if it is drawn: ``doc_id, n_features, weight, score, rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn, the highest score first.
    Features are runs of 1 to ``longest`` words.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    weighed = docs.select(F.col(row_id).alias("doc_id"), document_weight(gains, F.col(text), longest).alias("found"))
    scored = weighed.select("doc_id", "found.n_features", "found.weight", (F.col("found.weight") + noise(seed, "doc_id")).alias("score"),
                            (F.col("found.n_words") >= least_words).alias("_long")).checkpoint()
    open_rows = scored.filter(F.col("_long") & F.col("score").isNotNull())
    total = open_rows.count()
    drawn = percent * total // 100
    unranked = F.lit(None).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, unranked)
    order = [F.desc("score"), F.asc("doc_id")]
    least, most, above = cutoff_bracket(open_rows, total, drawn)
    last = global_row_index(open_rows.filter(F.col("score").between(least, most)), order).filter(
        F.col(ROW_INDEX) == drawn - above - 1).first()
    taken = F.col("_long") & ((F.col("score") > last.score) | ((F.col("score") == last.score) & (F.col("doc_id") <= last.doc_id)))
    ranked = global_row_index(scored.filter(taken), order)
    # copies of the last document drawn may go beyond the number to draw
    rank = F.when(F.col(ROW_INDEX) < drawn, F.col(ROW_INDEX) + 1).alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.filter(~F.coalesce(taken, F.lit(False))).select(*columns, unranked))
