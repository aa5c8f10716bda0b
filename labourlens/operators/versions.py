"""Versioned records: keep the current delivery of each key.

Survey records are re-delivered with corrections; the latest ``release_ts``
of a person-month is its valid version and an exact repeat is the same
version.  A key may still be delivered very many times (a large group of
copies), so neither operator sends a whole key to one task:
``row_number() = 1`` over the key lets Spark insert a partial
per-partition group limit before the shuffle, and the delivery count is a
partial aggregation, so at most one row per key and map task crosses the
network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERSON_MONTH = ("year", "month", "serial", "pernum")
RELEASE = "release_ts"


def latest_version(df: DataFrame, key: Sequence[str] = PERSON_MONTH,
                   order_col: str = RELEASE) -> DataFrame:
    """One row per key: the one with the largest ``order_col``."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1).drop("_version_rank")


def current_records(persons: DataFrame) -> DataFrame:
    """Current survey records: latest release of each person-month."""
    return latest_version(persons, PERSON_MONTH, RELEASE)


def with_delivery_count(df: DataFrame, key: Sequence[str] = PERSON_MONTH,
                        order_col: str = RELEASE, name: str = "n_deliveries") -> DataFrame:
    """Latest version per key plus the number of delivered rows of the key
    (exact repeats included), from one aggregation.

    ``max_by`` and ``count`` combine map-side, so a key delivered many
    times crosses the network as one partial row per map task.  Rows of a
    key tied on ``order_col`` are copies, so whichever is kept is the same.
    """
    others = [c for c in df.columns if c not in key]
    latest = F.max_by(F.struct(*others), order_col)
    return df.groupBy(*key).agg(latest.alias("_latest"), F.count(F.lit(1)).alias(name)) \
        .select(*key, "_latest.*", name)
