"""Least squares against hand-computed values and a dense NumPy fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labourlens.operators import regression as M

PANEL = [("a", 0, 1.0), ("a", 0, 2.0), ("a", 0, 4.0), ("a", 1, 7.0), ("b", 0, 3.0), ("b", 0, 5.0),
         ("b", 1, 6.0), ("b", 1, 10.0), ("c", 0, 2.0), ("c", 0, 2.0), ("c", 0, 5.0), ("c", 1, 4.0)]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(PANEL, "g string, post int, y double")


def coef(df, model, term):
    r = [x for x in df.collect() if x.model == model and x.term == term][0]
    return r


@pytest.mark.parametrize("vcov,se", [("classical", 1.141545), ("HC1", 1.306235), ("HC2", 1.359490)])
def test_pooled_errors(panel, vcov, se):
    c, fits = M.fit_models(panel, "y", [M.Model("m", [M.numeric("post")], vcov=vcov)])
    r = coef(c, "m", "post")
    assert r.estimate == pytest.approx(3.75)
    assert r.std_error == pytest.approx(se, abs=1e-6)
    assert coef(c, "m", "(Intercept)").estimate == pytest.approx(3.0)
    assert fits[0].r2 == pytest.approx(0.519031, abs=1e-6)


def test_absorbed_and_clustered(panel):
    c, _ = M.fit_models(panel, "y", [
        M.Model("fe", [M.numeric("post")], absorb="g", vcov="classical", extra_k=3),
        M.Model("cl", [M.numeric("post")], absorb="g", vcov="cluster", cluster="g", extra_k=1)])
    assert coef(c, "fe", "post").estimate == pytest.approx(3.3)
    assert coef(c, "fe", "post").std_error == pytest.approx(1.151629, abs=1e-6)
    assert coef(c, "cl", "post").std_error == pytest.approx(1.091920, abs=1e-6)


def test_absorbed_equals_dummies(panel):
    c, _ = M.fit_models(panel, "y", [M.Model("fe", [M.numeric("post")], absorb="g", vcov="classical", extra_k=3),
                                     M.Model("dum", [M.numeric("post"), M.categorical("g")], vcov="classical")])
    assert coef(c, "fe", "post").estimate == pytest.approx(coef(c, "dum", "post").estimate)
    assert coef(c, "fe", "post").std_error == pytest.approx(coef(c, "dum", "post").std_error)


def dense(X, y, w=None, vcov="HC1"):
    w = np.ones(len(y)) if w is None else w
    XtWX = X.T @ (X * w[:, None])
    B = np.linalg.inv(XtWX)
    beta = B @ X.T @ (w * y)
    e = y - X @ beta
    n, k = X.shape
    if vcov == "HC1":
        meat = (X * (w * w * e * e)[:, None]).T @ X
        V = n / (n - k) * B @ meat @ B
    else:
        h = np.einsum("ij,jk,ik->i", X, B, X)
        meat = (X * (e * e / (1 - h))[:, None]).T @ X
        V = B @ meat @ B
    return beta, np.sqrt(np.diag(V))


@pytest.mark.parametrize("weighted,vcov", [(False, "HC1"), (False, "HC2"), (True, "HC1")])
def test_against_dense_numpy(spark, weighted, vcov):
    rng = np.random.default_rng(7)
    n = 400
    g = rng.choice(["x", "y", "z"], n)
    d = rng.integers(0, 2, n)
    v = rng.normal(size=n).round(1)
    w = rng.uniform(0.5, 3, n)
    y = 1 + 2 * d + (g == "y") * 0.5 - (g == "z") * d + 0.3 * v + rng.normal(size=n)
    rows = [(str(a), int(b), float(c), float(e), float(f)) for a, b, c, e, f in zip(g, d, v, w, y)]
    df = spark.createDataFrame(rows, "g string, d int, v double, w double, y double").repartition(7)
    terms = [M.categorical("g"), M.numeric("d"), M.numeric("v"), M.interact(M.categorical("g"), M.numeric("d"))]
    c, _ = M.fit_models(df, "y", [M.Model("m", terms, vcov=vcov)], weight="w" if weighted else None)
    X = np.column_stack([np.ones(n), g == "y", g == "z", d, v, (g == "y") * d, (g == "z") * d]).astype(float)
    beta, se = dense(X, y, w if weighted else None, vcov)
    names = ["(Intercept)", "g=y", "g=z", "d", "v", "g=y:d", "g=z:d"]
    got = {r.term: r for r in c.collect()}
    for i, name in enumerate(names):
        assert got[name].estimate == pytest.approx(beta[i], rel=1e-8, abs=1e-10)
        assert got[name].std_error == pytest.approx(se[i], rel=1e-7)


def test_weight_scaling_changes_nothing(spark):
    rows = [(i % 3, float(i % 2), float(i * 7 % 5), 1.0 + i % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, d double, y double, w double")
    scaled = df.withColumn("w", df.w * 1000)
    m = [M.Model("m", [M.numeric("d"), M.categorical("g")])]
    a = {r.term: r for r in M.fit_models(df, "y", m, weight="w")[0].collect()}
    b = {r.term: r for r in M.fit_models(scaled, "y", m, weight="w")[0].collect()}
    for t in a:
        assert a[t].estimate == pytest.approx(b[t].estimate)
        assert a[t].std_error == pytest.approx(b[t].std_error)


def test_collinear_term_is_null_and_order_free(spark):
    rows = [(s, float(s == "b") * 3.0 + 1.0, float(i % 2), float(i)) for i, s in enumerate("aabbccaabbcc")]
    df = spark.createDataFrame(rows, "s string, c double, d double, y double")
    c, _ = M.fit_models(df, "y", [
        M.Model("m1", [M.categorical("s"), M.numeric("c"), M.numeric("d")]),
        M.Model("m2", [M.numeric("d"), M.categorical("s")])])
    got = {(r.model, r.term): r for r in c.collect()}
    assert got[("m1", "c")].estimate is None and got[("m1", "c")].std_error is None
    for t in ["d", "s=b", "s=c"]:
        assert got[("m1", t)].estimate == pytest.approx(got[("m2", t)].estimate)


def test_t_p_values():
    from labourlens.operators.tdist import t_two_sided_p
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(1.959963984540054, 1e9) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(12.706204736174698, 1) == pytest.approx(0.05, abs=1e-9)
    assert math.isclose(t_two_sided_p(-3.0, 25), t_two_sided_p(3.0, 25))


def test_levels_come_from_each_models_complete_rows(spark):
    rows = [("a", None, 1.0), ("a", None, 2.0), ("b", 1.0, 3.0), ("b", 2.0, 5.0), ("c", 1.0, 4.0), ("c", 3.0, 9.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    c, _ = M.fit_models(df, "y", [M.Model("with_x", [M.categorical("g"), M.numeric("x")]),
                                  M.Model("g_only", [M.categorical("g")])])
    terms = {(r.model, r.term) for r in c.collect()}
    assert ("with_x", "g=c") in terms and ("with_x", "g=b") not in terms and ("with_x", "g=a") not in terms
    assert {("g_only", "g=b"), ("g_only", "g=c")} <= terms


def test_adjacent_dates_are_told_apart(spark):
    """Days since 1970 on two neighbouring days differ from a constant."""
    rows = [(18345 + i % 2, i % 3, float(2 * (i % 2) + i % 3 + (i * 7) % 5)) for i in range(60)]
    c, _ = M.fit_models(spark.createDataFrame(rows, "day int, x int, y double"), "y",
                        [M.Model("m", [M.numeric("day"), M.numeric("x")], vcov="classical")])
    days, x, y = np.array(rows).T
    X = np.column_stack([np.ones(60), days - 18345, x])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    V = np.linalg.inv(X.T @ X) * ((y - X @ beta) ** 2).sum() / 57
    assert coef(c, "m", "day").estimate == pytest.approx(beta[1])
    assert coef(c, "m", "day").std_error == pytest.approx(math.sqrt(V[1, 1]))
    assert coef(c, "m", "x").estimate == pytest.approx(beta[2])
    assert coef(c, "m", "(Intercept)").estimate == pytest.approx(beta[0] - 18345 * beta[1])


def test_constant_number_is_dropped(spark):
    rows = [(18345.1, i % 3, float(i % 5)) for i in range(30)]
    c, _ = M.fit_models(spark.createDataFrame(rows, "day double, x int, y double"), "y",
                        [M.Model("m", [M.numeric("day"), M.numeric("x")])])
    assert coef(c, "m", "day").estimate is None and coef(c, "m", "x").estimate is not None


@pytest.mark.parametrize("t", [0.3, 1.0, 1.96, 5.0])
def test_student_t_meets_the_normal_at_many_rows(t):
    from labourlens.operators.tdist import t_two_sided_p
    assert t_two_sided_p(t, 3e7) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-5)
    assert t_two_sided_p(t, 10_000.01) == pytest.approx(t_two_sided_p(t, 9_999.99), rel=1e-7)


def test_two_effects_absorbed_together(spark):
    """Made-up unbalanced panel with a weight, against dummies for both effects."""
    draw = np.random.default_rng(7)
    rows = [(f"p{a}", int(b), float(x + a / 9 + b), float(2 * x + a + 3 * b * b / 50 + e), float(w))
            for a, b, x, e, w in zip(draw.integers(0, 25, 400), draw.integers(0, 12, 400), draw.normal(size=400), draw.normal(size=400),
                                     draw.uniform(0.5, 3, 400)) if (a + b) % 4]
    df = spark.createDataFrame(rows, "person string, month int, x double, y double, w double").withColumn("fixed", F.col("month") * 2.5)
    terms = [M.numeric("x"), M.numeric("fixed")]
    fit = M.fit_models(df, "y", [M.Model("both", terms, absorb=("person", "month"), vcov="classical")], weight="w")[1][0]
    people, months = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    X = np.array([[r[2]] + [r[0] == p for p in people] + [r[1] == m for m in months[1:]] for r in rows], float)
    w, y = np.sqrt([r[4] for r in rows]), np.array([r[3] for r in rows])
    beta = np.linalg.lstsq(X * w[:, None], y * w, rcond=None)[0]
    assert fit.estimate == [pytest.approx(beta[0], rel=1e-8), None]  # the months explain the second term fully
    rss = np.square((y - X @ beta) * w).sum()
    assert fit.rss == pytest.approx(rss)
    assert fit.r2 == pytest.approx(1 - rss / np.square((y - np.average(y, weights=w * w)) * w).sum())
