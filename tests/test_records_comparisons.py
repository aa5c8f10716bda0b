"""Vintages, written counts, quarantined links and weighted quantiles on small made-up rows."""

from __future__ import annotations

import os
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labourlens.operators.quantiles import weighted_quantile
from labourlens.plans import comparisons as C
from labourlens.plans import records as P
from labourlens.plans.demographic import rate_frame
from labourlens.plans.survey import current


def test_later_deliveries_leave_earlier_vintages_alone(spark):
    schema = "year int, month int, serial bigint, pernum int, release_ts timestamp, empstat int, wtfinl double"
    first = [(2020, 1, 1, 1, datetime(2020, 2, 10), 21, 0.1), (2020, 1, 2, 1, datetime(2020, 2, 10), 10, 0.2),
             (2020, 1, 3, 1, datetime(2020, 4, 1), 10, None)]
    # The only unemployed person is revised, then leaves the labour force with everybody else but the one without a weight.
    later = [(2020, 1, 1, 1, datetime(2020, 5, 31, 23), 10, 0.3), (2020, 1, 1, 1, datetime(2020, 6, 2), 34, 0.3),
             (2020, 1, 2, 1, datetime(2020, 6, 2), 34, 0.2)] * 50
    before = {(r.vintage.month): r for r in P.rate_vintages_frame(spark.createDataFrame(first, schema)).collect()}
    after = {(r.vintage.month): r for r in P.rate_vintages_frame(spark.createDataFrame(first + later, schema)).collect()}
    assert sorted(before) == [2, 4] and sorted(after) == [2, 4, 5, 6]
    assert all(after[m] == before[m] for m in before)
    assert before[2].rate == pytest.approx(1 / 3) and before[2].revision == 0
    assert (after[5].rate, after[5].revision, after[5].records) == (0.0, pytest.approx(-1 / 3), 3)
    assert (after[6].rate, after[6].revision, after[6].records) == (None, None, 1)  # no weight is left, not a rounding error


def test_contradictions_are_counted_per_month_and_rule(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    broken = P.inconsistent_records(spark, d, scratch)
    counts = spark.read.parquet(scratch + "/inconsistent_records_counts")
    found = {(r.year, r.month, r.rule): r["count"] for r in broken.groupBy("year", "month", "rule").count().collect()}
    assert {(r.year, r.month, r.rule): r.broken for r in counts.collect() if r.broken} == found
    checked = current(spark, d).where("empstat IS NOT NULL AND wkstat IS NOT NULL").count()
    assert counts.where("rule = 'wkstat'").agg(F.sum("checked")).first()[0] == checked


def test_links_between_different_people_are_quarantined(spark, scratch):
    schema = ("year int, month int, serial bigint, pernum int, release_ts timestamp, cpsidp bigint, empstat int, ind int, sex int, race int, "
              "age int, wtfinl double")
    people = {1: ((1, 100, 40), (1, 100, 41)), 2: ((1, 100, 40), (2, 100, 39)), 3: ((1, 100, 40), (1, 200, 43)), 4: ((1, None, 40), (1, 100, None)),
              5: ((2, 100, 20), (2, 100, 22))}
    rows = [(2019 + later, 5, person, 1, datetime(2021, 1, 1), person, 10 + 12 * later, 770, *values[later], 2.0)
            for person, values in people.items() for later in (0, 1)]
    rows += [(2020, 5, 50, n, datetime(2021, 1, 1), 5, 10, 770, 2, 100, 21, 2.0) for n in range(2, 500)]  # an id that repeats within a month
    spark.createDataFrame(rows, schema).write.parquet(scratch + "/survey_persons.parquet")
    panel = {r.cpsidp: r for r in P.year_apart_panel(spark, scratch, scratch + "/out").collect()}
    assert sorted(panel) == [1, 4] and (panel[1].from_status, panel[1].to_status) == ("E", "U")
    assert sum(r.panel_weight for r in panel.values()) == pytest.approx(8.0)  # all four people of the month
    reasons = {r.cpsidp: r.reason for r in spark.read.parquet(scratch + "/out/year_apart_links_quarantine").collect()}
    assert reasons == {2: "sex differs, age falls", 3: "race differs, age rises by more than 2"}


def test_links_and_totals_come_from_one_scan(spark, scratch):
    schema = "year int, month int, serial bigint, pernum int, release_ts timestamp, cpsidp bigint, empstat int, ind int, sex int, race int, age int, wtfinl double"
    months = [(2019, 5), (2020, 5), (2020, 6), (None, 5), (2020, None), (None, None)]  # records without a full month have no links
    rows = [(year, month, person, 1, datetime(2021, 1, 1), person or None, 10, 770, 1, 100, 40, weight)
            for year, month in months for person, weight in ((0, 1.0), (1, 2.0), (2, None), (3, 4.0))]
    spark.createDataFrame(rows + rows, schema).write.parquet(scratch + "/survey_persons.parquet")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else shuffles are matched only while the query runs
    try:
        links = P.year_links(current(spark, scratch))
        assert links._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
        got = {(r.cpsidp, str(r.date)): (r.wtfinl, r.total) for r in links.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {(1, "2020-05-01"): (2.0, 6.0), (2, "2020-05-01"): (None, 6.0), (3, "2020-05-01"): (4.0, 6.0)}


def test_people_are_not_dealt_by_month(spark, scratch):
    # Few months hold all people, so they must meet their month's numbers where they are, at any size.
    schema = ("year int, month int, serial bigint, pernum int, release_ts timestamp, cpsidp bigint, empstat int, ind int, sex int, race int, "
              "age int, wtfinl double")
    rows = [(year, 5, person, 1, datetime(2021, 1, 1), person, 10, 770, 1, 100, 40, 2.0) for year in (2019, 2020) for person in range(1, 9)]
    spark.createDataFrame(rows, schema).write.parquet(scratch + "/survey_persons.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found in (P.year_links(current(spark, scratch)), P.year_apart_panel(spark, scratch, scratch + "/out")):
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert found.count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("prob", ["0.5", "0.25", "0.9"])
def test_weighted_quantile_over_few_and_many_ranges(spark, prob):
    draw = random.Random(5)
    rows = [(g, float(draw.randint(0, 60)), draw.randint(1, 30) / 10) for g in ("a", None) for _ in range(500)] + [("one", 3.0, 1.0), ("two", 1.0, 0.1), ("two", 2.0, 0.1)]
    want = {}
    for group in {r[0] for r in rows}:
        held = sorted((v, Decimal(str(w))) for g, v, w in rows if g == group)
        total, upto = sum(w for _, w in held), Decimal(0)
        for value, w in held:
            upto += w
            if upto >= total * Decimal(prob):
                want[group] = value
                break
    df = spark.createDataFrame(rows, "g string, v double, w double")
    for ranges in (1, 7, 256):
        got = weighted_quantile(df, "v", "w", ["g"], prob, ranges)
        assert {r.g: r.quantile for r in got.collect()} == want


def test_effects_add_up_to_the_rise(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    effects = C.unemployment_change_by_industry(spark, d).agg(F.sum(F.col("rate_effect") + F.col("mix_effect"))).first()[0]
    people = rate_frame(spark, d).where("wtfinl IS NOT NULL AND date <> DATE'2020-03-01'")
    rates = {r.post: r.u / r.w for r in people.groupBy((F.col("date") > "2020-03-01").alias("post")).agg(
        F.sum("wtfinl").alias("w"), F.sum(F.when(F.col("empstat") >= 20, F.col("wtfinl"))).alias("u")).collect()}
    assert effects == pytest.approx(rates[True] - rates[False], rel=1e-9)

