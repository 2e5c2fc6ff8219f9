"""Pieces shared by the text models: hashed n-grams, balanced samples, held-out folds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def ngram_slots(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Slot (0 to 2**bits - 1) of every run of ``n`` bytes in ``data``; n is 1 to 4."""
    if len(data) < n:
        return np.empty(0, np.uint32)
    code = data[: len(data) - n + 1].astype(np.uint32)
    for i in range(1, n):
        code |= data[i : len(data) - n + 1 + i].astype(np.uint32) << np.uint32(8 * i)
    code += np.uint32(n * 0x632BE59B & 0xFFFFFFFF)
    code *= np.uint32(2654435761)
    return code >> np.uint32(32 - bits)


def fold(row_id: str | Column, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(row_id).cast("string") if isinstance(row_id, str) else row_id.cast("string")) % folds


def balanced_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int, row_id: str, text: str) -> DataFrame:
    """Texts of about ``per_value`` labelled rows for each value of ``label``: ``id, label, kept_share, body``.

    A row is chosen when the hash of its id falls below its value's share (``kept_share``; all rows of
    a rare value are), so every run chooses the same ones. Only ids and labels are counted and
    compared; the chosen ids, whose number ``per_value`` bounds, are then sent to where the texts are.
    Rows without a label are never chosen, and a null text is an empty one. Of rows that repeat an id, one
    counts: the one with the smallest label, and the smallest text.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(row_id).isNotNull()).groupBy(F.col(row_id).alias("id")).agg(F.min(label).alias("label"))
    sizes = known.groupBy("label").agg(F.least(F.lit(1.0), F.lit(float(per_value)) / F.count("*")).alias("kept_share"))
    position = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.join(sizes, "label").filter(position < F.col("kept_share"))
    texts = docs.select(F.col(row_id).alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    return texts.join(F.broadcast(chosen), "id").groupBy("id", "label", "kept_share").agg(F.min("body").alias("body"))
