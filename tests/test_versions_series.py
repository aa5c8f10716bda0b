"""Current versions, revision history merges and series windows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from labourlens.operators.series import group_mean, group_total, percent_change
from labourlens.operators.versions import current_records, with_delivery_count
from labourlens.plans.survey import merge_revision_history, revision_history_frame, survey_revision_history

T = dt.datetime


def deliveries(spark):
    rows = [  # (year, month, serial, pernum, release_ts, empstat, labforce, wtfinl)
        (2020, 1, 1, 1, T(2020, 2, 1), 10, 2, 1.0),
        (2020, 1, 1, 1, T(2020, 3, 1), 21, 2, 2.0),
        (2020, 1, 1, 1, T(2020, 3, 1), 21, 2, 2.0),
        (2020, 1, 1, 2, T(2020, 2, 1), 10, 2, None),
        (2020, 2, 1, 1, T(2020, 3, 5), None, None, 3.0),
    ]
    return spark.createDataFrame(rows, "year int, month int, serial bigint, pernum int, release_ts timestamp, "
                                       "empstat int, labforce int, wtfinl double")


def test_current_records_keep_latest(spark):
    cur = {(r.month, r.pernum): (r.empstat, r.n_deliveries)
           for r in with_delivery_count(deliveries(spark)).collect()}
    assert cur == {(1, 1): (21, 3), (1, 2): (10, 1), (2, 1): (None, 1)}
    assert current_records(deliveries(spark).repartition(3)).count() == 3


def test_hot_key_of_copies_keeps_latest_and_counts_every_row(spark):
    # One person-month delivered 3000 times as copies of an old release and
    # twice as a later correction, spread over many partitions, beside
    # ordinary keys; text columns ride along with the kept release.
    old = [(2020, 4, 9, 1, T(2020, 5, 1), 10, "a.dta")] * 3000
    new = [(2020, 4, 9, 1, T(2020, 6, 1), 21, "b.dta")] * 2
    other = [(2020, 4, 9, p, T(2020, 5, 1), 10, "a.dta") for p in range(2, 40)]
    df = spark.createDataFrame(old + new + other, "year int, month int, serial bigint, pernum int, "
                                                  "release_ts timestamp, empstat int, source_file string")
    got = {r.pernum: (r.empstat, r.source_file, r.release_ts, r.n_deliveries)
           for r in with_delivery_count(df.repartition(16)).collect()}
    assert got[1] == (21, "b.dta", T(2020, 6, 1), 3002)
    assert len(got) == 39 and all(got[p] == (10, "a.dta", T(2020, 5, 1), 1) for p in range(2, 40))
    cur = {r.pernum: r.empstat for r in current_records(df.repartition(16)).collect()}
    assert cur[1] == 21 and len(cur) == 39


def test_history_merge_equals_one_shot(spark):
    d = deliveries(spark)
    first = d.where(F.col("release_ts") < T(2020, 3, 1))
    later = d.where(F.col("release_ts") >= T(2020, 3, 1))
    merged = merge_revision_history(revision_history_frame(first), later)
    one = revision_history_frame(d)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, one.collect()))
    hist = {(r.pernum, r.version): (r.is_current, r.valid_to) for r in one.where("month = 1").collect()}
    assert hist == {(1, 1): (False, T(2020, 3, 1)), (1, 2): (True, None), (2, 1): (True, None)}


def test_kept_history_takes_new_deliveries_only(spark, scratch):
    """A second delivery through the job equals a one-shot build, and a rerun rewrites nothing."""
    d = deliveries(spark).withColumns({"labforce": F.lit(2), "wtfinl": F.lit(1.5)})
    unkeyed = d.limit(1).withColumn("serial", F.lit(None).cast("bigint"))
    source, out = scratch + "/survey_persons.parquet", scratch + "/out"

    def run():
        return sorted(map(str, survey_revision_history(spark, scratch, out).collect()))

    def files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(out) for f in names if f.startswith("part-")}

    first = d.where(F.col("release_ts") < T(2020, 3, 1)).unionByName(unkeyed)
    first.write.parquet(source)
    assert run() == sorted(map(str, revision_history_frame(first).collect()))
    d.where(F.col("release_ts") >= T(2020, 3, 1)).write.mode("append").parquet(source)
    whole = sorted(map(str, revision_history_frame(d.unionByName(unkeyed)).collect()))
    assert run() == whole
    before = files()
    assert run() == whole and files() == before


def test_percent_change_out_of_order_and_zero_base(spark):
    rows = [("r", dt.date(2020, 2, 1), 110), ("r", dt.date(2020, 1, 1), 100), ("r", dt.date(2020, 4, 1), 99),
            ("z", dt.date(2020, 1, 1), 0), ("z", dt.date(2020, 2, 1), 5)]
    df = spark.createDataFrame(rows, "k string, d date, n bigint")
    got = {(r.k, r.d): r.percent_change for r in percent_change(df, "n", ["k"], "d").collect()}
    assert got[("r", dt.date(2020, 1, 1))] == 0.0
    assert got[("r", dt.date(2020, 2, 1))] == pytest.approx(0.1)
    assert got[("r", dt.date(2020, 4, 1))] == pytest.approx(-0.1)
    assert got[("z", dt.date(2020, 2, 1))] is None


def test_group_total_keeps_null_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), (None, 5)], "k string, v int")
    got = sorted((r.k or "", r.v, r.n) for r in group_total(df, ["k"], "n").collect())
    assert got == [("", 3, 3), ("", 4, 3), ("", 5, 3), ("a", 1, 2), ("a", 2, 2)]


def test_group_mean_skips_nulls_and_keeps_null_groups(spark):
    rows = [("a", 1.0), ("a", None), ("a", 4.0), (None, 3.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(3)
    got = sorted(((r.k or ""), r.v if r.v is not None else -1.0, r.m) for r in group_mean(df, ["k"], "m", "v").collect())
    assert got == [("", 3.0, 3.0), ("a", -1.0, 2.5), ("a", 1.0, 2.5), ("a", 4.0, 2.5), ("b", -1.0, None)]
