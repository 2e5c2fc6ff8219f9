"""Hard negatives for contrastive training: rows of other labels that are close to an anchor, but clearly
less close than a positive.

Vectors are rounded down to whole numbers, so all scores are exact. Products are Kronecker-packed: the
components of several rows, shifted to be non-negative, lie in separate fields of one wide integer.
Multiplying that integer by an anchor's component multiplies all fields at once, and after the sum over
the components every field holds one row's whole inner product. Words of up to 53 bits are held as
doubles, which are exact there, so that a matrix product does the work; larger components use
integers of any length.

Anchors and rows meet in blocks of bounded size. A first pass finds each anchor's nearest rows of its own
label, a second one the best rows of other labels below them. Each block sends only its best rows on.

Edge cases: rows with a null id, a null label, a null or empty vector, or a null or non-finite component take
no part. Vectors of different lengths are never compared. Of rows that share an id, the one with the
smallest label, then vector, counts. Equal scores go to the smaller id. Scores beyond 64 bits are
returned as the nearest 64-bit number. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Bits of a double that hold whole numbers exactly, and fields of a word too wide for it.
EXACT_BITS, WIDE_FIELDS = 53, 8
#: Anchors that are compared with a block at once.
SLICE = 256
KEY = ["size", "chunk", "block"]


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors: one line for each anchor, one column for each row."""
    low_a, low_r = int(anchors.min()), int(rows.min())
    length = anchors.shape[1]
    width = max(1, (length * (int(anchors.max()) - low_a) * (int(rows.max()) - low_r)).bit_length())
    fields = EXACT_BITS // width
    kind = np.int64
    if fields < 2:
        fields, kind = WIDE_FIELDS, object
    a, r = anchors.astype(kind) - low_a, rows.astype(kind) - low_r
    padded = np.concatenate([r, np.zeros((-len(r) % fields, length), kind)]).reshape(-1, fields, length)
    words = (padded * np.array([1 << width * f for f in range(fields)], kind)[:, None]).sum(axis=1)
    if kind is object:
        sums = a @ words.T
    else:
        sums = (a.astype(float) @ words.T.astype(float)).astype(np.int64)
    held = np.stack([(sums >> width * f) & ((1 << width) - 1) for f in range(fields)], axis=2)
    shift = low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1) + length * low_a * low_r
    return held.reshape(len(a), -1)[:, : len(r)] + shift


def best_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, column and score of the ``count`` highest allowed scores of each line; ties go to the first column.

    Score and column are joined in one number, so that a partial sort is enough.
    """
    size = scores.shape[1]
    none = int(scores.min()) * size - 1
    keys = np.where(allowed, scores * size + (size - 1 - np.arange(size)), none)
    first = max(0, size - count)
    best = np.partition(keys, first, axis=1)[:, first:]
    line, place = np.nonzero(best > none)
    found = best[line, place]
    return line, (size - 1 - found % size).astype(np.int64), found // size


def _long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _slices(asked: pd.DataFrame, held: pd.DataFrame):
    """Anchors of a block, some at a time, with their scores against its rows in the order of ids."""
    if asked.empty or held.empty:
        return
    held = held.sort_values("vec_id", ignore_index=True)
    rows = np.stack(held["vector"].to_list())
    for start in range(0, len(asked), SLICE):
        part = asked.iloc[start : start + SLICE].reset_index(drop=True)
        scores = packed_products(np.stack(part["vector"].to_list()), rows)
        yield part, held, scores, part["label"].to_numpy()[:, None] == held["label"].to_numpy()


def mined_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                    scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    block_rows: int = 8192, chunk_rows: int = 4096) -> DataFrame:
    """Hard negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on ``vec_id`` that tells the anchors. Each has up to ``positives`` nearest rows of
    its label. For each of them come the ``negatives`` nearest rows of other labels whose score is between
    ``least`` and ``most`` percent of the positive's. Components are multiplied by ``scale`` and rounded down.
    """
    whole = F.transform(F.col(embedding).cast("array<double>"), lambda x: x * scale)
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), whole.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rounded = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x)))
    rows = rounded.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", "row.vector", F.size("row.vector").alias("size"))
    asked = rows.filter(anchors)
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if(F.expr(anchors)).alias("anchors")).first()
    blocks, chunks = max(1, -(-sizes.rows // block_rows)), max(1, -(-sizes.anchors // chunk_rows))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # new column names keep Spark from mixing up the two sides, which come from the same rows
        return table.toDF(*table.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    held = dealt(rows, "block", blocks, "chunk", chunks).groupBy(*KEY)

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        for part, rows, scores, same in _slices(asked, held):
            others = part["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()
            line, column, score = best_columns(scores, same & others, positives)
            found.append(pd.DataFrame({"anchor_id": part["vec_id"].to_numpy()[line], "positive_id": rows["vec_id"].to_numpy()[column],
                                       "positive_score": _long(score)}))
        return pd.concat(found)

    def below(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}, dtype="int64")]
        for part, rows, scores, same in _slices(asked, held):
            for number in range(positives):
                lines = np.flatnonzero(part["positives"].map(len).to_numpy() > number)
                if not len(lines):
                    break
                known = [part["positives"][i][number] for i in lines]
                own = np.array([int(p["positive_score"]) for p in known], object)
                # whole-number limits of least * own <= 100 * score <= most * own
                low, high = (_long(limit)[:, None] for limit in (-(-least * own // 100), most * own // 100))
                line, column, score = best_columns(
                    scores[lines], ~same[lines] & (scores[lines] >= low) & (scores[lines] <= high), negatives)
                found.append(pd.DataFrame({
                    "anchor_id": part["vec_id"].to_numpy()[lines][line], "positive_id": np.array([p["positive_id"] for p in known])[line],
                    "positive_score": _long(own)[line], "negative_id": rows["vec_id"].to_numpy()[column], "negative_score": _long(score)}))
        return pd.concat(found)

    close = dealt(asked, "chunk", chunks, "block", blocks).groupBy(*KEY).cogroup(held).applyInPandas(
        nearest, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = close.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives)
    known = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = dealt(asked.join(known, "vec_id"), "chunk", chunks, "block", blocks).groupBy(*KEY).cogroup(held).applyInPandas(
        below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
