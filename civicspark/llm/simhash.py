"""Near-duplicate texts by 64-bit SimHash, compared around the words of a covering code.

Fingerprints that differ in few bits must be compared without comparing all pairs. The 64 bits are
cut into parts; two fingerprints within ``distance`` bits differ in at most ``distance * chosen /
parts`` bits of at least one choice of parts. For each choice, the words of a linear code with
covering radius one serve as anchors: every fingerprint is sent to all anchors within the covering
radius plus that remaining distance. The anchor nearest to one fingerprint of a close pair is then
always among the anchors of the other, so comparing per anchor misses no pair.

Equal fingerprints are compared once, whatever number of texts has them, and an anchor's
fingerprints are merged on the spot, so that a large family of near copies yields one link per
fingerprint instead of all its pairs.

Edge cases: null and blank texts have fingerprint zero and link like any other text; a text with
fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from civicspark.operators.components import connected_components
from civicspark.session import checkpoint_root

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, as an unsigned 64-bit number.

    Words end at ASCII white space. A bit is set when more than half of the shingle hashes
    (XXH64) have it; repeated shingles count as often as they occur.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[part : part + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: str | Column = "text", shingle: int = 4) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return marked(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


class Anchors:
    """Anchors around fingerprints for one choice of bit positions.

    The code's check sums run over ``checks`` bits: position i contributes a fixed non-zero check
    value, and all non-zero values occur, so every word is at most one bit away from a code word.
    """

    def __init__(self, bits: list[int], distance: int):
        self.bits = np.array(bits, np.uint64)
        self.checks = max(1, (len(bits) + 1).bit_length() - 1)
        values = [i % ((1 << self.checks) - 1) + 1 for i in range(len(bits))]
        self.values = np.array(values, np.uint64)
        flips: list[list[int]] = [[] for _ in range(1 << self.checks)]
        for weight in range(distance + 2):
            for places in combinations(range(len(bits)), weight):
                check = mask = 0
                for p in places:
                    check ^= values[p]
                    mask |= 1 << p
                flips[check].append(mask)
        #: For each check sum, the bit changes that lead to an anchor, nearest first.
        self.flips = [np.array(f, np.uint64) for f in flips]

    def around(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers, anchors, and whether the anchor is the row's nearest, for every anchor in reach."""
        words, check = np.zeros(len(prints), np.uint64), np.zeros(len(prints), np.uint64)
        for place, (bit, value) in enumerate(zip(self.bits, self.values)):
            held = (prints >> bit) & np.uint64(1)
            words |= held << np.uint64(place)
            check ^= held * value
        rows, anchors, nearest = [], [], []
        for value, flips in enumerate(self.flips):
            own = np.flatnonzero(check == value)
            rows.append(np.repeat(own, len(flips)))
            anchors.append((words[own][:, None] ^ flips).ravel())
            nearest.append(np.tile(np.arange(len(flips)) == 0, len(own)))
        return np.concatenate(rows), np.concatenate(anchors), np.concatenate(nearest)


def _root(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    while (parent[rows] != rows).any():
        rows = parent[rows]
    return rows


def merge_close(anchors: np.ndarray, nearest: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of one anchor within ``distance`` bits of each other.

    Rows are sorted by anchor, with those nearest to their anchor first; only pairs with such a row
    are compared. At most one link per row comes back.
    """
    count = len(anchors)
    parent = np.arange(count)
    ends = np.searchsorted(anchors, anchors, side="right")
    firsts = np.flatnonzero(nearest)
    step = 1
    while len(firsts := firsts[firsts + step < ends[firsts]]):
        close = np.bitwise_count(prints[firsts] ^ prints[firsts + step]) <= distance
        left, right = firsts[close], firsts[close] + step
        while len(left):
            left, right = _root(parent, left), _root(parent, right)
            apart = left != right
            left, right = left[apart], right[apart]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        step += 1
    joined = np.flatnonzero(parent != np.arange(count))
    return prints[joined], prints[_root(parent, joined)]


def close_links(prints: DataFrame, distance: int, parts: int = 3, chosen: int = 1) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``fingerprint`` within ``distance`` bits.

    With more ``parts`` of which more are ``chosen``, anchors are finer: fewer comparisons for more
    copies of each fingerprint. Three parts suit up to some hundred million texts, five parts with
    two chosen suit more.
    """
    cuts = np.linspace(0, 64, parts + 1).astype(int)
    tables = [Anchors([b for p in choice for b in range(cuts[p], cuts[p + 1])], distance * chosen // parts)
              for choice in combinations(range(parts), chosen)]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, table in enumerate(tables):
                rows, anchors, nearest = table.around(own)
                key = (anchors * np.uint64(len(tables)) + np.uint64(number)).view(np.int64)
                yield pd.DataFrame({"anchor": key, "later": ~nearest, "fingerprint": own[rows].view(np.int64)})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                held = batch if held is None else pd.concat([held, batch], ignore_index=True)
                ready = int(np.searchsorted(held["anchor"].to_numpy(), held["anchor"].iloc[-1]))
            elif held is None:
                return
            else:
                ready = len(held)
            part, held = held.iloc[:ready], held.iloc[ready:]
            a, b = merge_close(part["anchor"].to_numpy(), ~part["later"].to_numpy(bool),
                               part["fingerprint"].to_numpy().view(np.uint64), distance)
            yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = prints.mapInPandas(spread, "anchor long, later boolean, fingerprint long")
    dealt = sent.repartition("anchor").sortWithinPartitions("anchor", "later")
    return dealt.mapInPandas(merge, "a long, b long")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    for batch in batches:
        if len(batch):
            yield batch
    yield None


def simhash_groups(docs: DataFrame, text: str = "text", row_id: str = "doc_id", shingle: int = 4,
                   distance: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``distance`` differing bits.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(row_id, fingerprints(text, shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(row_id).alias("least_id"))
    grouped = connected_components(close_links(distinct.select("fingerprint"), distance))
    families = distinct.join(grouped, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("family"))
    least = families.groupBy("family").agg(F.min("least_id").alias("component_id"))
    named = families.join(least, "family").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(row_id, "fingerprint", "component_id")
