"""Merge raw export batches into a standing cleaned voter table.

Voters are dealt over hash buckets. A merge reads and rewrites only the buckets of the voters in its batch,
so a small batch costs little however large the table is. Every merge writes its buckets to a new folder.
When all are written, one file in the list of merges (``commits``) makes them current; the table consists of the
latest folder of every bucket. A job that stops on the way leaves the table as it was, and its batch can
simply be merged again.

The newest registration wins by the same rule as in the cleaner. The rule is a total order per voter, so the
table does not depend on how rows were split into batches or in which order the batches came, and
merging a batch again changes nothing. Replaced folders stay for the owner to remove. One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import cleaning

_TIE = "_tie_break"
_BUCKET = "_bucket"
#: Buckets of a new table; for a large one choose as many as give 100 to 200 MB each.
BUCKETS = 32


def _prepared(batch: DataFrame) -> DataFrame:
    """Cleaned batch rows with the raw tie-break values kept beside them."""
    raw = cleaning.keep_latest(batch)
    others = [c for c in cleaning.STANDARD_COLUMNS if c not in ("voter_id", "registration_date")]
    tie = F.struct(*[F.col(c).alias(c) for c in others])
    return cleaning.standardize_fields(raw.withColumn(_TIE, tie)).select(*cleaning.STANDARD_COLUMNS, _TIE)


def _newest(rows: DataFrame) -> DataFrame:
    """One row per voter of a table that is partitioned by bucket."""
    others = [c for c in cleaning.STANDARD_COLUMNS if c not in ("voter_id", "registration_date")]
    order = [F.col("registration_date").desc_nulls_last()] + [F.col(f"{_TIE}.{c}").asc_nulls_last() for c in others]
    w = Window.partitionBy(_BUCKET, "voter_id").orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def current_folders(spark: SparkSession, table: str) -> tuple[int, int, dict[int, str]]:
    """Number of the last merge (-1 when there is none), number of buckets, and each bucket's current folder."""
    try:
        merges = spark.read.parquet(f"{table}/commits")
    except AnalysisException as error:
        # any other failure must stop the merge, or it would start an empty table over a full one
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, 0, {}
    rows = merges.groupBy("bucket").agg(F.max("version").alias("version"), F.max_by("folder", "version").alias("folder"),
                                        F.max("buckets").alias("buckets")).collect()
    return max(r.version for r in rows), rows[0].buckets, {r.bucket: r.folder for r in rows if r.bucket is not None}


def _read_buckets(spark: SparkSession, table: str, folders: dict[int, str]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/{folder}/{_BUCKET}={bucket}" for bucket, folder in sorted(folders.items())])


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, buckets: int = BUCKETS) -> int:
    """Merge one raw export batch into the table; returns the merge's number.

    ``buckets`` counts only for the first merge of a table.
    """
    last, known, folders = current_folders(spark, table)
    bucket = F.pmod(F.xxhash64("voter_id"), F.lit(known or buckets)).cast("int")
    incoming = _prepared(batch).withColumn(_BUCKET, bucket)
    touched = [r[0] for r in incoming.select(_BUCKET).distinct().collect()]
    held = {b: folders[b] for b in touched if b in folders}
    rows = incoming if not held else _read_buckets(spark, table, held).withColumn(_BUCKET, bucket).unionByName(incoming)
    folder = f"merge-{last + 1}-{uuid.uuid4().hex[:12]}"
    _newest(rows.repartition(F.col(_BUCKET))).write.partitionBy(_BUCKET).parquet(f"{table}/{folder}")
    # a merge without voters still counts, under no bucket
    done = [(last + 1, known or buckets, b, folder) for b in touched] or [(last + 1, known or buckets, None, folder)]
    spark.createDataFrame(done, "version long, buckets int, bucket int, folder string").coalesce(1).write.mode("append").parquet(f"{table}/commits")
    return last + 1


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The standing table: one cleaned row per voter, as of the last finished merge."""
    _, _, folders = current_folders(spark, table)
    if not folders:
        raise ValueError(f"no finished merge with voters under {table}")
    return _read_buckets(spark, table, folders).select(*cleaning.STANDARD_COLUMNS)
