"""Exact quantiles and profiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labourlens.operators.profiles import profile_summary, profile_variables, value_counts
from labourlens.operators.quantiles import exact_quantiles


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 40).map(float), st.floats(-1e3, 1e3))),
                min_size=1, max_size=120),
       st.integers(1, 6), st.sampled_from([0, 30, 100_000]))
def test_exact_quantiles_match_numpy(spark, rows, parts, max_distinct):
    # max_distinct 0 ranks every group in buckets, 100000 uses the bounded percentile, 30 mixes both.
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r.g: (r.q25, r.q50, r.q90) for r in
           exact_quantiles(df, "v", ["g"], [0.25, 0.5, 0.9], buckets=4, max_distinct=max_distinct).collect()}
    for g in {g for g, _ in rows}:
        xs = np.array([v for gg, v in rows if gg == g and v is not None])
        if len(xs) == 0:
            assert g not in got
            continue
        assert np.allclose(got[g], np.quantile(xs, [0.25, 0.5, 0.9]), rtol=1e-9, atol=1e-9)


def test_bucket_count_grows_with_the_widest_group(spark, monkeypatch):
    # With two distinct values per bucket the 301-value group is cut into
    # about 150 buckets, the 40-value group ranked alongside it.
    from labourlens.operators import quantiles
    monkeypatch.setattr(quantiles, "VALUES_PER_BUCKET", 2)
    rng = np.random.default_rng(7)
    wide = [("wide", float(v)) for v in rng.permutation(np.arange(301)) ** 1.5]
    narrow = [("narrow", float(v)) for v in rng.integers(0, 40, 40)] + [("narrow", None)]
    df = spark.createDataFrame(wide + narrow, "g string, v double").repartition(5)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r.g: list(r)[1:] for r in exact_quantiles(df, "v", ["g"], probs, max_distinct=10).collect()}
    for g, rows in (("wide", wide), ("narrow", narrow)):
        xs = np.array([v for _, v in rows if v is not None])
        assert np.allclose(got[g], np.quantile(xs, probs), rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("broadcast", [True, False])
def test_large_groups_are_not_shuffled_whole(spark, monkeypatch, broadcast):
    from labourlens.operators import quantiles
    if not broadcast:
        monkeypatch.setattr(quantiles, "BROADCAST_MAX_BOUNDS", 0)
    # A null group, one value that fills many ranks, and a group below the limit.
    rows = [(None, float(v)) for v in range(500)] + [(None, 250.0)] * 700 + [("b", v / 7) for v in range(400)] + [("small", 1.0), ("small", 4.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.3, 0.5, 1.0]
    found = exact_quantiles(df, "v", ["g"], probs, max_distinct=50)
    # A sort-merge join would send every value of a group to one task.
    assert ("SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()) != broadcast
    got = {r.g: list(r)[1:] for r in found.collect()}
    assert sorted(map(str, got)) == ["None", "b", "small"]
    for g, values in got.items():
        assert np.allclose(values, np.quantile([v for k, v in rows if k == g and v is not None], probs), rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("max_distinct", [0, 100])
def test_first_quartile_interpolates(spark, max_distinct):
    df = spark.createDataFrame([(1,), (2,), (4,), (8,)], "v int")
    assert exact_quantiles(df, "v", [], [0.25], max_distinct=max_distinct).first()["q25"] == pytest.approx(1.75)


def test_profile_summary_and_variables(spark):
    rows = [(1, 10.0, None), (2, None, None), (4, 30.0, None), (8, 40.0, None)]
    df = spark.createDataFrame(rows, "a int, b double, c int")
    s = {r.column: r for r in profile_summary(df).collect()}
    assert s["a"].q1 == pytest.approx(1.75) and s["a"].median == pytest.approx(3.0) and s["a"].nulls == 0
    assert s["b"].mean == pytest.approx(80 / 3) and s["b"].nulls == 1
    assert s["c"].min is None and s["c"].q1 is None and s["c"].nulls == 4
    v = {r.column: r for r in profile_variables(df, [("a", "int", "A"), ("b", "double", "B"),
                                                      ("c", "int", "C")]).collect()}
    assert v["a"].position == 1 and v["a"].n_distinct == 4 and v["a"].label == "A"
    assert v["c"].n_distinct == 0 and v["c"].sd is None


def test_values_are_counted_without_shuffling_column_names(spark, monkeypatch):
    rows = [("x", 1, 2.0), ("x", 1, None), (None, 3, 2.0), (None, 3, 2.0)]
    df = spark.createDataFrame(rows, "g string, first_column int, second_column double")
    monkeypatch.setattr(type(df), "checkpoint", lambda self, eager: self)  # keeps the plan
    counts = value_counts(df, ["second_column", "first_column"], ["g"])
    exchange = next(x for x in counts._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x)
    assert "_position" in exchange and "column#" not in exchange
    assert counts.columns == ["g", "column", "_v", "_c"]
    assert {tuple(r) for r in counts.collect()} == {
        ("x", "first_column", 1.0, 2), (None, "first_column", 3.0, 2), ("x", "second_column", 2.0, 1), ("x", "second_column", None, 1),
        (None, "second_column", 2.0, 2)}
