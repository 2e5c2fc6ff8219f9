"""Jobs over a folder of tables: each takes (spark, folder) and returns one table of results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicspark.llm.chat import rendered_conversations
from civicspark.llm.decontaminate import benchmark_copies
from civicspark.llm.features import fold
from civicspark.llm.html_text import page_text
from civicspark.llm.language import fit_language
from civicspark.llm.neighbours import nearest_vectors
from civicspark.llm.pieces import default_model, sampled_pieces
from civicspark.llm.pii import PATTERN_KINDS, fit_sequences, labelled_table, personal_data
from civicspark.llm.quality import fit_quality
from civicspark.llm.resampling import target_sample
from civicspark.llm.simhash import simhash_groups
from civicspark.llm.text_probability import text_probabilities
from civicspark.llm.toxicity import fit_toxicity
from civicspark.sources.tables import load_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones.

    Columns: doc_id, held_out (its label was not learnt from), score (0 to 1), predicted (0 or 1)
    and evidence (the labelled examples that decided, nearest first).
    """
    documents = load_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = load_table(spark, folder, "labels").filter(~held_out)
    model = fit_toxicity(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score().alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a stated language.

    Columns: doc_id, held_out (its language was not learnt from), lang_pred (``und`` where the text
    has no letter), score (cosine to the nearest centroid) and accepted (near enough to trust).
    """
    documents = load_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_language(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.identify().alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones.

    Columns: doc_id, held_out (its label was not learnt from), score (0 to 1), predicted (0 or 1).
    """
    documents = load_table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = load_table(spark, folder, "labels").filter(~held_out)
    model = fit_quality(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    Columns: doc_id; n_email, n_ip, n_card and n_phone (spans of the fixed patterns); base_sha256
    (digest of those spans, for comparing runs); spans (all spans as kind:start:end).
    """
    documents = load_table(spark, folder, "documents")
    found = documents.select("doc_id", personal_data(fit_sequences(labelled_table())).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"].isin(*PATTERN_KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(written(fixed), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers and names.

    Columns: doc_id, item_id, share (of the question's word windows found), changed.
    """
    return benchmark_copies(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one: query_id, rank, vec_id, score (inner product)."""
    return nearest_vectors(load_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words: doc_id, fingerprint (hexadecimal), component_id."""
    groups = simhash_groups(load_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is not the beginning of another: conv_id, n_turns, rendered."""
    return rendered_conversations(load_table(spark, folder, "conversations"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Sampled subword pieces of every document: doc_id, n_pieces, pieces, restored (decoding gives the text back).

    ``model`` is a SentencePiece model file; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    documents = load_table(spark, folder, "documents")
    found = documents.select("doc_id", sampled_pieces(model or default_model()).alias("found"))
    return found.select("doc_id", F.size("found.pieces").alias("n_pieces"), "found.pieces", "found.restored")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page, laid out as shown: page_id, url, text."""
    return load_table(spark, folder, "pages").select("page_id", "url", page_text("html").alias("text"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learnt from nine tenths of them.

    Columns: doc_id, held_out (not learnt from), n_tokens, n_known, train_tokens, base_score (log10 of the
    probability by word frequencies), score (log10 of the probability by the attention model).
    """
    held_out = fold("doc_id", 10) == 0
    found = text_probabilities(load_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the wording of the benchmark: doc_id, n_features, weight, score, rank."""
    return target_sample(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
