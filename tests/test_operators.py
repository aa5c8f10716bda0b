"""Column handling, lookups joins and aggregate helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from labourlens.operators import columns as C
from labourlens.operators.aggregates import count_by, rate_columns, weighted_mean, weighted_share
from labourlens.operators.joins import join_lookup, unique_key_check


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([(1, 99, 999, "a", 2.0), (2, 5, None, None, None), (3, 99, 996, "b", 1.0)],
                                 "id int, wkstat int, faminc int, name string, w double")


def test_select_drop_rename(df):
    assert C.select_columns(df, ["name", "id", "name"]).columns == ["name", "id"]
    assert C.drop_columns(df, ["w"], [0]).columns == ["wkstat", "faminc", "name"]
    assert C.rename_columns(df, {"w": "weight"}).columns[-1] == "weight"
    assert C.rename_positional(df, ["a", "b", "c", "d", "e"]).columns == ["a", "b", "c", "d", "e"]
    with pytest.raises(ValueError):
        C.rename_positional(df, ["a", "b"])
    with pytest.raises(ValueError):
        C.rename_positional(df, ["a", "a", "c", "d", "e"])


def test_cast_fill_and_sentinels(df):
    out = C.cast_by_prefix(df, ["WK", "fam"], lambda c: c.cast("string"))
    assert dict(out.dtypes)["wkstat"] == "string" and dict(out.dtypes)["faminc"] == "string"
    out = C.map_by_type(df, IntegerType, lambda c: c * 10)
    assert out.orderBy("id").first()["id"] == 10
    filled = C.fill_nulls(df, 0, ["faminc", "w"]).orderBy("id").collect()
    assert filled[1]["faminc"] == 0 and filled[1]["w"] == 0.0 and dict(C.fill_nulls(df, 0, ["w"]).dtypes)["w"] == "double"
    clean = C.sentinel_to_null(df, {"wkstat": [99], "faminc": range(995, 1000)}).orderBy("id").collect()
    assert [(r.wkstat, r.faminc) for r in clean] == [(None, None), (5, None), (None, None)]
    assert C.complete_cases(df).count() == 2 and C.complete_cases(df, ["name"]).count() == 2


def test_labels_round_trip(df):
    labelled = C.with_labels(df, "wkstat", {99: "Not in universe"})
    assert labelled.schema["wkstat"].metadata["value_labels"] == {"99": "Not in universe"}
    assert "value_labels" not in C.strip_labels(labelled).schema["wkstat"].metadata


def test_join_lookup_and_key_check(spark, df):
    names = spark.createDataFrame([(1, "one"), (3, "three")], "code int, label string")
    out = join_lookup(df, names, "id", "code").orderBy("id").collect()
    assert [r.label for r in out] == ["one", None, "three"]
    assert "code" not in out[0].asDict()
    dup = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert [r.k for r in unique_key_check(dup, ["k"]).collect()] == [1]


def test_rates(spark):
    rows = [("m", 10, 3.0), ("m", 21, 1.0), ("m", None, 4.0), ("n", 21, None)]
    df = spark.createDataFrame(rows, "g string, empstat int, w double")
    got = {r.g: r for r in df.groupBy("g").agg(
        weighted_mean(F.col("empstat").between(10, 19).cast("double"), "w").alias("emp"),
        weighted_mean(F.col("empstat").between(10, 19).cast("double"), "w", propagate_nulls=True).alias("strict"),
        weighted_share(F.col("empstat").between(20, 29), "w").alias("share")).collect()}
    assert got["m"].emp == pytest.approx(0.75) and got["m"].strict is None
    assert got["n"].emp is None and got["n"].share is None
    counts = df.groupBy("g").agg(*rate_columns(F.col("empstat").between(10, 19))).orderBy("g").collect()
    assert (counts[0].num_employable, counts[0].num_employed, counts[0].num_unemployed) == (3, 1, 2)
    assert sorted((r.g, r.n) for r in count_by(df, ["g"]).collect()) == [("m", 3), ("n", 1)]
