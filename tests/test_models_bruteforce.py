"""Model jobs against dense NumPy fits on the same rows (collected from the
small tables), including collinear and absorbed designs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourlens.functions import recodes as R
from labourlens.plans import industry as I
from labourlens.plans import models as MM


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def dense(X, y, w=None, vcov="HC1", cluster=None, extra_k=0):
    w = np.ones(len(y)) if w is None else w
    sw = np.sqrt(w)
    q, r = np.linalg.qr(X * sw[:, None])
    rinv = np.linalg.inv(r)
    B = rinv @ rinv.T
    beta = rinv @ (q.T @ (y * sw))
    e = y - X @ beta
    n = len(y)
    k = np.linalg.matrix_rank(X) + extra_k
    if vcov == "HC1":
        V = n / (n - k) * B @ ((X * (w * w * e * e)[:, None]).T @ X) @ B
    elif vcov == "HC2":
        h = np.einsum("ij,jk,ik->i", X, B, X)
        V = B @ ((X * (e * e / (1 - h))[:, None]).T @ X) @ B
    else:
        groups = sorted(set(cluster))
        S = np.array([X[np.array(cluster) == g].T @ (w * e)[np.array(cluster) == g] for g in groups])
        G = len(groups)
        V = G / (G - 1) * (n - 1) / (n - k) * B @ (S.T @ S) @ B
    return beta, np.sqrt(np.diag(V))


def rows_of(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def coefs(df):
    return {(r.model, r.term): r for r in df.collect()}


def test_retail_did_hc2_and_weighted(spark, d):
    lf = MM._labour_force_named(spark, d)
    data = np.array(rows_of(lf, ["y", "retail", "post_covid", "wtfinl"]), dtype=float)
    y, r, p = data[:, 0], data[:, 1], data[:, 2]
    X = np.column_stack([np.ones(len(y)), r, p, r * p])
    beta, se = dense(X, y, vcov="HC2")
    got = coefs(MM.retail_did_person_model(spark, d))
    for i, t in enumerate(["(Intercept)", "retail", "post_covid", "retail:post_covid"]):
        assert got[("did_hc2", t)].estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-10)
        assert got[("did_hc2", t)].std_error == pytest.approx(se[i], rel=1e-6)
        assert got[("did_hc2", t)].n == len(y)
    keep = ~np.isnan(data[:, 3]) & (data[:, 3] > 0)
    beta, se = dense(X[keep], y[keep], data[keep, 3], vcov="HC1")
    got = coefs(MM.survey_weighted_model(spark, d))
    for i, t in enumerate(["(Intercept)", "retail", "post_covid", "retail:post_covid"]):
        assert got[("weighted_did", t)].estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-10)
        assert got[("weighted_did", t)].std_error == pytest.approx(se[i], rel=1e-6)


def test_two_way_matches_dummies(spark, d):
    lf = MM._labour_force_named(spark, d).where(F.col("statefip").isNotNull())
    cells = lf.groupBy("statefip", F.col("survey_date").alias("ym"), "retail").agg(
        F.avg("y").alias("rate"), F.count(F.lit(1)).alias("w"), F.max("post_covid").alias("post"))
    data = rows_of(cells, ["statefip", "ym", "retail", "rate", "w", "post"])
    states = sorted({r[0] for r in data})
    months = sorted({r[1] for r in data})
    X = np.array([[r[2] * r[5], r[2]] + [float(r[0] == s) for s in states] + [float(r[1] == m) for m in months[1:]]
                  for r in data], dtype=float)
    y = np.array([r[3] for r in data])
    w = np.array([r[4] for r in data], dtype=float)
    B = np.linalg.pinv(X.T @ (X * w[:, None]))
    beta = B @ X.T @ (w * y)
    e = y - X @ beta
    cl = np.array([r[0] for r in data])
    S = np.array([X[cl == g].T @ (w * e)[cl == g] for g in states])
    G, n, k = len(states), len(y), len(months) + 2
    V = G / (G - 1) * (n - 1) / (n - k) * B @ (S.T @ S) @ B
    got = coefs(MM.state_shock_two_way(spark, d))
    assert got[("two_way", "retail:post_covid")].estimate == pytest.approx(beta[0], rel=1e-7)
    assert got[("two_way", "retail")].estimate == pytest.approx(beta[1], rel=1e-7)
    assert got[("two_way", "retail:post_covid")].std_error == pytest.approx(np.sqrt(V[0, 0]), rel=1e-6)
    assert got[("two_way", "retail")].std_error == pytest.approx(np.sqrt(V[1, 1]), rel=1e-6)


def test_employment_models_orders_agree(spark, d):
    got = coefs(MM.employment_models(spark, d))
    for (m, t), r in got.items():
        if m == "period_industry" and r.estimate is not None:
            other = got[("industry_period", t)]
            assert other.estimate == pytest.approx(r.estimate, rel=1e-8, abs=1e-10)
            assert other.std_error == pytest.approx(r.std_error, rel=1e-8)


def test_seasonal_bump_dense(spark, d):
    from labourlens.operators.versions import current_records
    from labourlens.sources.tables import Tables
    series = MM.seasonal_series(current_records(Tables(spark, d).persons))
    data = np.array(rows_of(series, ["headcount", "december", "year"]), dtype=float)
    X = np.column_stack([np.ones(len(data)), data[:, 1], data[:, 2], data[:, 1] * data[:, 2]])
    beta, se = dense(X, data[:, 0])
    got = coefs(MM.seasonal_bump(spark, d))
    for i, t in enumerate(["(Intercept)", "december", "year", "december:year"]):
        assert got[("december", t)].estimate == pytest.approx(beta[i], rel=1e-6)
        assert got[("december", t)].t_value == pytest.approx(beta[i] / se[i], rel=1e-5)


def test_log_models_table_and_top_effects(spark, d):
    cohort = I.employed_cohort(spark, d).withColumn("industry_cat", R.industry_category("indname")).where(F.col("indname").isNotNull())
    data = rows_of(cohort, ["indname", "emp_count", "covid_active"])
    names = sorted({r[0] for r in data})
    X = np.array([[1.0] + [float(r[0] == nm) for nm in names[1:]] for r in data])
    y = np.log(np.array([r[1] for r in data], dtype=float))
    beta, se = dense(X, y)
    got = coefs(MM.industry_log_models(spark, d))
    for i, nm in enumerate(names[1:], start=1):
        assert got[("industry", f"indname={nm}")].estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-10)
        assert got[("industry", f"indname={nm}")].std_error == pytest.approx(se[i], rel=1e-6)
    top = MM.top_industry_effects(spark, d).orderBy("rank").collect()
    want = sorted(((beta[i], nm) for i, nm in enumerate(names[1:], start=1)), key=lambda t: (-t[0], t[1]))[:3]
    assert [r.indname for r in top] == [nm for _, nm in want]
    assert top[0].relative_effect == pytest.approx(np.expm1(want[0][0]))
    table = {(r.term, r.statistic): r for r in MM.model_comparison_table(spark, d).collect()}
    e = y - X @ beta
    assert table[("r2", "fit")].industry == pytest.approx(1 - e @ e / ((y - y.mean()) @ (y - y.mean())), rel=1e-8)
    assert table[("n", "fit")].industry == len(y)
    assert table[("covid_active", "estimate")].industry is None


def test_change_models_dense(spark, d):
    ch = I.category_change(spark, d)
    data = rows_of(ch, ["industry_cat", "covid_active", "employment_change"])
    r = np.array([float(c == "Retail") for c, _, _ in data])
    cv = np.array([float(v) for _, v, _ in data])
    y = np.array([v for _, _, v in data])
    X = np.column_stack([np.ones(len(y)), r, cv, r * cv])
    beta, se = dense(X, y)
    got = coefs(MM.change_models(spark, d))
    for i, t in enumerate(["(Intercept)", "industry_cat=Retail", "covid_active", "industry_cat=Retail:covid_active"]):
        assert got[("category_x_covid", t)].estimate == pytest.approx(beta[i], rel=1e-7, abs=1e-10)
        assert got[("category_x_covid", t)].std_error == pytest.approx(se[i], rel=1e-6)
