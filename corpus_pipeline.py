"""Turns a raw document table into training pieces, one written stage after the other.

Low-quality documents go, one document of each group of near copies stays, documents with benchmark
questions go, personal data is masked, and what is left is cut into subword pieces. Every stage but
the last returns the columns of its input, with the extra columns of the input untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicspark.llm.decontaminate import benchmark_copies
from civicspark.llm.pieces import default_model, sampled_pieces
from civicspark.llm.pii import fit_sequences, labelled_table, redacted
from civicspark.llm.quality import fit_quality
from civicspark.llm.simhash import simhash_groups
from civicspark.session import fresh_dir
from civicspark.sources.tables import load_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score, learnt from the labelled ones among them, is 0.5 or more."""
    model = fit_quality(docs, load_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    groups = simhash_groups(docs, shingle=4, distance=4)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    leaks = benchmark_copies(docs, load_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind and the length counted anew."""
    model = fit_sequences(labelled_table())
    masked = docs.withColumn("text", redacted(model))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword pieces of every document: doc_id, lang, source, n_pieces, pieces."""
    found = docs.select("doc_id", "lang", "source", sampled_pieces(default_model()).alias("found"))
    return found.select("doc_id", "lang", "source", F.size("found.pieces").alias("n_pieces"), "found.pieces")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data masking", mask_personal_data),
    ("subword pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each writes Parquet that the next one reads.

    The stages' tables stay in the shared checkpoint folder, so a stopped run can be inspected.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
