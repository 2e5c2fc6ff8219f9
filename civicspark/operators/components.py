"""Connected components of a table of links, for duplicate groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicspark.session import checkpoint_root


def _hook_larger(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("near"))
    least = least.select("node", F.least("node", "near").alias("root"))
    moved = both.filter("lo > hi").join(least, F.col("hi") == F.col("node"))
    return moved.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct()


def _hook_smaller(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
    moved = pairs.join(least, F.col("hi") == F.col("node")).filter("lo > root")
    kept = least.select(F.col("node").alias("hi"), F.col("root").alias("lo"))
    return kept.unionByName(moved.select(F.col("lo").alias("hi"), F.col("root").alias("lo"))).distinct()


def _signature(pairs: DataFrame) -> tuple:
    mark = F.xxhash64("hi", "lo")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(mark), F.sum(mark.cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every linked node: ``node, component`` (the smallest node it reaches).

    ``links`` holds undirected pairs in the columns ``a`` and ``b``; repeated pairs, self links and
    links with a null end are harmless. Nodes without a link to another node are not returned.

    Each round links the larger neighbours of every node to its smallest neighbour, then does the
    same among the smaller ones, until nothing changes. A round is made of aggregations and joins
    on the node, so a hub with very many links is never gathered in one task. Rounds are written to
    the shared checkpoint folder, which keeps the plan short and survives lost executors.
    """
    checkpoint_root(links.sparkSession)
    pairs = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = _signature(pairs)
    while state[0]:
        pairs = _hook_smaller(_hook_larger(pairs)).checkpoint()
        latest = _signature(pairs)
        if latest == state:
            break
        state = latest
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
