"""Nearest vectors by inner product, searched along several space-filling curves.

Every vector is projected onto a few random directions, shifted, and placed on a Hilbert curve, which
keeps near points close in order. Each curve is cut into runs of neighbouring keys. A query is
compared with all vectors of the runs within reach of its own place, on every curve, and the best of
all curves are merged. Vectors are compared in double precision with their original components.

Equal vectors count once in the search and are expanded at the end, so repeated rows cost nothing
and lose nothing. A curve reaches at least ``least_reach`` vectors to each side; tables smaller than
that are searched completely.

How much a curve must reach depends on the data: vectors without cluster structure in many
dimensions need a good share of the table per query. ``reach`` states that share per side and curve.

Edge cases: vectors that are null, empty, zero, of a length other than the commonest, or hold a null or
non-finite component take no part, neither as query nor as candidate. Ties go to the smaller id. Repeated
rows count once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from civicspark.session import checkpoint_root

#: Projected directions and bits per direction of a curve key (60 bits in all).
DIRECTIONS, BITS = 12, 5


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (non-negative integers below 2**bits) along the Hilbert curve.

    Working from the coarsest bit down, each cell's sub-cube is turned and mirrored so that the
    curve enters where it left the cell before; a Gray code then orders the sub-cubes.
    """
    axes = points.T.astype(np.uint32).copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> np.uint32(bit)) & np.uint32(1) == 1
            swap = np.where(upper, np.uint32(0), (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint32(bit)) & np.uint32(1) == 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turn
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> np.uint32(bit)) & np.uint32(1)).astype(np.int64)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of ``vectors`` on curve number ``curve``, each with its own directions and shift."""
    rng = np.random.default_rng(1000 + curve)
    size = vectors.shape[1]
    shown = vectors @ rng.normal(size=(size, DIRECTIONS)) / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    unit = np.clip((shown / 3 + 1) / 2, 0, 1)
    cells = (unit + rng.random(DIRECTIONS)) / 2 * (1 << BITS)
    return hilbert_keys(np.minimum(cells, (1 << BITS) - 1).astype(np.int64), BITS)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> pd.DataFrame:
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    place = np.arange(len(queries)) - np.searchsorted(queries, queries)
    kept = place < count
    return pd.DataFrame({"query_id": queries[kept], "vec_id": ids[kept], "score": scores[kept]})


def nearest_vectors(vectors: DataFrame, queries: str, count: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
                    curves: int = 8, reach: float = 0.06, least_reach: int = 2000, run_rows: int = 5000) -> DataFrame:
    """The ``count`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``queries`` is a condition on the id column that tells the query rows. Runs hold about
    ``run_rows`` vectors, which bounds the memory of a task at any table size.
    """
    checkpoint_root(vectors.sparkSession)
    whole = F.col(embedding).cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(vec_id).alias("vec_id"), whole.alias("vector"), F.expr(queries).alias("asked")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.filter(F.size("vector") == (size["size"] if size else 0))
    points = usable.groupBy("vector").agg(F.min("vec_id").alias("point"), F.max("asked").alias("asked")).checkpoint()
    total = points.count()
    runs = max(1, -(-total // run_rows))
    span = -(-max(least_reach, int(reach * total)) // -(-max(total, 1) // runs))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = np.stack(batch["vector"].to_list()) if len(batch) else np.zeros((0, 1))
            for curve in range(curves if runs > 1 else 1):
                yield batch.assign(curve=curve, place=curve_keys(held, curve))

    laid = points.mapInPandas(keyed, "vector array<double>, point long, asked boolean, curve int, place long")
    cuts = [i / runs for i in range(1, runs)]
    if cuts:
        bounds = laid.groupBy("curve").agg(F.percentile_approx("place", cuts, 20 * runs).alias("bounds"))
        limits = {r.curve: r.bounds for r in bounds.collect()}
    else:
        limits = {0: []}

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for curve, part in batch.groupby("curve"):
                own = np.searchsorted(np.array(limits[curve], np.int64), part["place"].to_numpy())
                yield part[["vector", "point", "curve"]].assign(run=own, asks=False)
                asked = part[part["asked"].to_numpy(bool)]
                near = own[part["asked"].to_numpy(bool)]
                for step in range(-span, span + 1):
                    inside = (near + step >= 0) & (near + step < runs)
                    yield asked.loc[inside, ["vector", "point", "curve"]].assign(run=(near + step)[inside], asks=True)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held, ids = np.stack(group["vector"][~asks].to_list()), group["point"].to_numpy()[~asks]
        asked, names = np.stack(group["vector"][asks].to_list()), group["point"].to_numpy()[asks]
        order = np.argsort(ids)
        held, ids, found = held[order], ids[order], []
        for start in range(0, len(asked), 500):
            scores = asked[start : start + 500] @ held.T
            least = np.partition(scores, -min(count + 1, len(ids)), axis=1)[:, -min(count + 1, len(ids))]
            rows, columns = np.nonzero(scores >= least[:, None])
            found.append(_best(names[start : start + 500][rows], ids[columns], scores[rows, columns], count + 1))
        return pd.concat(found)

    spread = laid.mapInPandas(dealt, "vector array<double>, point long, curve int, run int, asks boolean")
    found = spread.groupBy("curve", "run").applyInPandas(compare, "query_id long, vec_id long, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = merged.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= count + 1)
    copies = usable.join(points.select("vector", "point"), "vector").select("point", "vec_id", "asked").distinct()
    least = Window.partitionBy("point").orderBy("vec_id")
    listed = copies.withColumn("place", F.row_number().over(least)).filter(F.col("place") <= count + 1)
    asked = copies.filter("asked").select(F.col("point").alias("query_point"), F.col("vec_id").alias("query_id"))
    pairs = near.select(F.col("query_id").alias("query_point"), F.col("vec_id").alias("point"), "score").join(
        listed.select("point", "vec_id"), "point").join(asked, "query_point").filter("vec_id != query_id")
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(last)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
