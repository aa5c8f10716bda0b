"""Queries without reference SQL, checked against brute-force versions,
exact values or round trips."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from labourlens.plans import demographic as D
from labourlens.plans import extract as X
from labourlens.plans import industry as I
from labourlens.plans import studies as S
from labourlens.plans import survey as SV
from labourlens.plans.oracle import demographic_sql


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


ALL_VARS = ["YEAR", "SERIAL", "MONTH", "HWTFINL", "CPSID", "ASECFLAG", "REGION", "STATEFIP", "METRO",
            "STATECENSUS", "FAMINC", "HRHHID", "HRHHID2", "PERNUM", "WTFINL", "CPSIDP", "AGE", "SEX", "RACE",
            "MARST", "HISPAN", "EMPSTAT", "LABFORCE", "OCC", "IND", "UHRSWORKT", "AHRSWORKT", "DURUNEMP",
            "WHYUNEMP", "ABSENT", "WKSTAT", "MULTJOB", "NUMJOB", "EDUC99", "EARNWT", "HOURWAGE", "PAIDHOUR",
            "UNION", "EARNWEEK", "OTPAY"]


def test_parse_round_trip_and_profiles(spark, d, data_root):
    parsed = X.parse_fixed_width_extract(spark, d)
    assert parsed.columns == [v.lower() for v in ALL_VARS]
    con = duck(d)
    want = con.sql("WITH " + demographic_sql(ALL_VARS) + " SELECT * FROM demo").fetchall()
    got = [tuple(r) for r in parsed.collect()]
    norm = lambda rows: sorted(repr(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in rows)
    assert norm(got) == norm(want)
    cols = list(zip(*want))
    summary = {r.column: r for r in X.profile_summary(spark, d).collect()}
    variables = {r.column: r for r in X.profile_variables(spark, d).collect()}
    for name, values in zip(parsed.columns, cols):
        xs = np.array([v for v in values if v is not None], dtype=float)
        s, v = summary[name], variables[name]
        assert s.nulls == len(values) - len(xs) == v.nulls
        assert v.n_distinct == len(set(xs.tolist()))
        if len(xs):
            q = np.quantile(xs, [0.25, 0.5, 0.75])
            assert (s.q1, s.median, s.q3) == pytest.approx(tuple(q), rel=1e-9)
            assert s.min == xs.min() and s.max == xs.max() and s.mean == pytest.approx(xs.mean())
            if len(xs) > 1:
                assert v.sd == pytest.approx(xs.std(ddof=1), rel=1e-9)


def test_factor_level_codes_brute_force(spark, d):
    rec = {**D.person_recode_columns(), **D.place_income_columns(), **D.status_columns()}
    text = [n for n in rec if n not in ("hhid", "employed", "unemployed")]
    rows = D.demographic_records(spark, d).select(*[rec[n].alias(n) for n in text]).collect()
    got = {(r.column, r.value): (r.level, r.n) for r in D.factor_level_codes(spark, d).collect()}
    want = {}
    for n in text:
        counts = Counter(r[n] for r in rows if r[n] is not None)
        for lvl, val in enumerate(sorted(counts), start=1):
            want[(n, val)] = (lvl, counts[val])
    assert got == want


def test_approximations_within_tolerance(spark, d):
    persons = spark.read.parquet(os.path.join(d, "survey_persons.parquet"))
    exact = {r.year: (r.p, r.n) for r in persons.groupBy("year").agg(
        F.count_distinct(F.when(F.col("cpsidp") > 0, F.col("cpsidp"))).alias("p"), F.count("*").alias("n")).collect()}
    for r in SV.approx_distinct_respondents(spark, d).collect():
        assert abs(r.approx_people - exact[r.year][0]) <= 0.03 * exact[r.year][0]
        assert r.records == exact[r.year][1]
    cur = SV.current(spark, d).where(F.col("wtfinl") > 0)
    by_month = {}
    for r in cur.select("year", "month", "wtfinl").collect():
        by_month.setdefault((r.year, r.month), []).append(r.wtfinl)
    for r in SV.approx_weight_quartiles(spark, d).collect():
        xs = np.array(by_month[(r.date.year, r.date.month)])
        q = np.quantile(xs, [0.25, 0.5, 0.75])
        assert r.n == len(xs)
        for got, want in zip((r.p25, r.p50, r.p75), q):
            assert abs(got - want) <= 0.02 * abs(want)


def test_category_profile_numpy(spark, d):
    growth = I.category_growth(spark, d).collect()
    got = {(r.industry_cat, r.variable): r for r in X.category_profile(spark, d).collect()}
    for cat in {r.industry_cat for r in growth}:
        for var in ("count", "percent_change"):
            xs = np.array([r[var] for r in growth if r.industry_cat == cat and r[var] is not None], dtype=float)
            g = got[(cat, var)]
            assert g.n == len(xs) and g.mean == pytest.approx(xs.mean())
            assert (g.p25, g.p75) == pytest.approx(tuple(np.quantile(xs, [0.25, 0.75])))
            assert g.sd == pytest.approx(xs.std(ddof=1)) if len(xs) > 1 else g.sd is None


def test_demographic_table_rows(spark, d):
    t = D.demographic_table(spark, d)
    con = duck(d)
    n = con.sql("WITH " + demographic_sql(["EMPSTAT", "IND"]) +
                " SELECT count(*) FROM demo JOIN industry_names USING (ind) WHERE empstat BETWEEN 10 AND 29"
                ).fetchall()[0][0]
    assert t.count() == n
    assert t.where(F.col("indname").isNull()).count() == 0
    assert {"period_type", "industry_cat", "hhid", "race_ethnicity", "family_income"} <= set(t.columns)


def key(rows):
    return sorted((r.model, r.term, None if r.estimate is None else round(r.estimate, 9)) for r in rows)


def test_transitions_with_repeated_ids_count_every_record_pair(spark):
    # Made-up current records: person 7 appears three times in February and
    # twice in March (a repeated id), person 8 once in each month, person 9
    # only in March, and one record without a status or id.
    rows = [  # (year, month, cpsidp, empstat, wtfinl)
        (2020, 2, 7, 10, 1.0), (2020, 2, 7, 10, 2.0), (2020, 2, 7, 21, 4.0),
        (2020, 3, 7, 10, 8.0), (2020, 3, 7, 35, None),
        (2020, 2, 8, 22, 1.5), (2020, 3, 8, 12, 2.5),
        (2020, 3, 9, 10, 1.0), (2020, 2, 0, 10, 1.0), (2020, 3, 8, 99, 1.0),
    ]
    cur = spark.createDataFrame(rows, "year int, month int, cpsidp bigint, empstat int, wtfinl double")

    def status(e):
        return "E" if 10 <= e <= 19 else "U" if 20 <= e <= 29 else "N" if 30 <= e <= 39 else None

    n, w = Counter(), {}
    for y1, m1, p1, e1, _ in rows:
        for y2, m2, p2, e2, w2 in rows:
            if p1 == p2 and p1 > 0 and (y2, m2) == (y1, m1 + 1) and status(e1) and status(e2):
                key = (status(e1), status(e2))
                n[key] += 1
                if w2 is not None:  # a sum skips nulls and is null over none
                    w[key] = w.get(key, 0.0) + w2
    got = {(r.from_status, r.to_status): (r.n, r.weighted, r.share)
           for r in SV.transitions_frame(cur.repartition(3)).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(n)
    for k, (_, weighted, share) in got.items():
        assert weighted == (pytest.approx(w[k]) if k in w else None)
        assert share == pytest.approx(n[k] / sum(v for kk, v in n.items() if kk[0] == k[0]))
