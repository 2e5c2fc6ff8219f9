"""Order-dependent operators that stay distributed: a global row index, trailing means over
a global order, equal-count buckets and top/bottom lists.

A window with an ORDER BY but no PARTITION BY sends every row to one task. Here the global
order is computed once with a range-partitioned sort, each partition numbers its own rows,
and a table of per-partition row counts (one row per partition, so its size is bounded by
the partition count) turns local positions into global ones. The indexed rows are
checkpointed to the session's checkpoint folder so that later branches see the same
numbering even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

ROW_INDEX = "_row_idx"
_POS_BITS = 33


def global_row_index(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``_row_idx`` that follows ``order`` across the whole frame."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in every sort key (repeated rows, a common value) are interchangeable; a
    # per-row tie-breaker taken from the scan lets the range partitioner spread such a hot
    # key over several partitions instead of one.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    order = list(order) + [F.col("_tie").asc()]
    sorted_rows = tied.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = sorted_rows.withColumn("_mid", mid).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(ROW_INDEX, F.col("_offset") + F.col("_pos"))
        .drop("_mid", "_part", "_pos", "_offset", "_tie")
    )


def trailing_means(indexed: DataFrame, cols: list[str], n: int, mean=F.avg) -> DataFrame:
    """Mean of each column's non-null values over this row and the ``n - 1`` rows before it.

    Each row sends its values to itself and the next ``n - 1`` positions; one hash
    aggregation by target position then gives every mean. No single-task window.
    """
    sent = indexed.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_ofs"), ROW_INDEX, *cols)
    sent = sent.select((F.col(ROW_INDEX) + F.col("_ofs")).alias(ROW_INDEX), *cols)
    means = sent.groupBy(ROW_INDEX).agg(*[mean(F.col(c)).alias(f"{c}_mean") for c in cols])
    return indexed.join(means, ROW_INDEX, "left")


def equal_count_bucket(idx: Column, total: Column, k: int) -> Column:
    """1-based bucket of a 0-based index: ``k`` buckets whose sizes differ by at most one,
    larger buckets first (the ``ntile`` rule)."""
    base = F.floor(total / k)
    rem = total - base * k
    big = rem * (base + 1)
    return (
        F.when(idx < big, F.floor(idx / (base + 1)))
        .otherwise(rem + F.floor((idx - big) / F.greatest(base, F.lit(1))))
        .cast("int") + 1
    )
