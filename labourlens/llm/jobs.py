"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a row per document,
page, query or piece, with the operator's production parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm import filter_audit, language_model, nearest, packing, page_text, quality_classifier, quality_rules, repeated_text, simhash, source_divergence, source_mix, toxicity, warc
from labourlens.llm.common import written
from labourlens.sources.tables import read_table


def fold(column: str, folds: int) -> Column:
    """Stable fold of a row by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(folds))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether the rules keep it."""
    statistics = written(quality_rules.rule_statistics(read_table(spark, data_dir, "documents")), "rule-statistics")
    rules = quality_rules.fit_rules(statistics, read_table(spark, data_dir, "labels"))
    return quality_rules.judged(statistics, rules) \
        .select(F.col("id").alias("doc_id"), *quality_rules.COUNTS, "base_failed", "kept", "anomaly")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents")) \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "rate", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3) \
        .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages")) \
        .select(F.col("row_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
                "record_type", F.col("first_id").alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_text(read_table(spark, data_dir, "pages")) \
        .select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes that smaller documents have."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return repeated_text.remove_repeated(read_table(spark, data_dir, "documents")) \
        .select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train(docs.where(fold("doc_id", 7) != 2))
    return language_model.score_texts(docs, model) \
        .select(F.col("id").alias("doc_id"), (fold("id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from every language in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)) \
        .select(F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score",
                (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")
