"""From raw documents to packed training sequences.

``STAGES`` names the steps in order; each takes ``(spark, docs, data_dir)``
and works on all that the step before it kept.  ``run`` applies them to the
``documents`` of a data folder and writes every step's result to shared
storage, so that a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.llm import packing, quality_rules, repeated_text, simhash, source_mix
from labourlens.llm.common import written
from labourlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    statistics = written(quality_rules.rule_statistics(docs), "rule-statistics")
    return quality_rules.keep_good(docs, quality_rules.fit_rules(statistics, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.one_of_each(docs, shingle=3, max_bits=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes that smaller documents have; a document of which nothing is left goes.

    A character cut in two by a passage's edge goes with the passage, and
    ``n_chars`` follows the text.  Documents without such passages stay as they are.
    """
    cut = repeated_text.remove_repeated(docs, keep_row=True, keep_characters=True).where(F.octet_length("kept") > 0) \
        .select("row.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gives its target words."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, keep_ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
