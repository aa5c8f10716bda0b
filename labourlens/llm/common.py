"""Helpers shared by the corpus operators: tables written to shared
storage, word splitting and connected groups."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlens.session import checkpoint_root, fresh_folder

# One word: a run of characters other than the six ASCII white space
# characters.  ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\r\x0b\x0c"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that every executor reaches."""
    return fresh_folder(f"{checkpoint_root(spark)}/corpus", name)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: work above it is done once, survives lost
    executors, and later plans start from real sizes.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_blocks(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in blocks of about ``size`` bytes that cut no word."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] not in WHITE_SPACE:
            end += 1
        yield data[start:end]
        start = end


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, a block of about ``size`` bytes at a
    time, so that a very long text never becomes one list of words."""
    return map(bytes.split, text_blocks(data, size))


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node``, ``root``.

    Alternates two star steps until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    A step keeps at most as many links as before, and a node with very many
    neighbours is only ever reduced (``min``) or joined, never collected.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
            .where("a <> b").distinct()

    def summary(df: DataFrame) -> tuple:
        row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_000_007).alias("h")).first()
        return row["n"], row["h"]

    edges = written(oriented(links.select(F.col(left).alias("a"), F.col(right).alias("b"))), "links")
    seen = summary(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("low"))
        large = oriented(both.join(lowest, both["a"] == lowest["hub"]).where("b > a")
                         .select(F.col("b").alias("a"), F.col("low").alias("b")))
        floor = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(floor, large["a"] == floor["hub"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(oriented(small.union(floor.select(F.col("hub").alias("a"), F.col("low").alias("b")))), "links")
        now = summary(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
