"""Boundary tests of the recode rules and scalar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from labourlens.functions import recodes as R
from labourlens.functions.scalar import composite_key, format_id, in_set, parse_mdy, zero_pad


def one_column(spark, values, expr, dtype="int"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_periods(spark):
    dates = [dt.date(2020, 2, 1), dt.date(2020, 3, 1), dt.date(2020, 4, 1)]
    assert one_column(spark, dates, R.covid_active, "date") == [0, 1, 1]
    assert one_column(spark, dates, R.post_covid, "date") == [0, 0, 1]
    assert one_column(spark, dates, R.period_type, "date") == ["Pre_Covid", "Covid", "Post_Covid"]


def test_age_groups_first_match(spark):
    assert one_column(spark, [19, 20, 65, 66, None], R.age_group) == \
        ["under20", "20to29", "60to65", "RetirementAge", None]


def test_unemployment_reason(spark):
    assert one_column(spark, [0, 3, 4, 7], R.unemployment_reason) == ["LostJob", "LostJob", "Quit", None]


def test_family_income(spark):
    assert one_column(spark, [843, 996, 999, 600, 601], R.family_income) == \
        ["150k+", None, "NA", "<$25k_FPL_Familyof4", "25k-50K"]


def test_race_ethnicity(spark):
    df = spark.createDataFrame([(0, None), (100, 100), (None, 100), (0, 651), (0, 999)], "hispan int, race int")
    got = [r[0] for r in df.select(R.race_ethnicity("hispan", "race")).collect()]
    assert got == ["MixedRace", "Latino", None, "Asian", "MixedRace"]


def test_employment_status_and_flags(spark):
    assert one_column(spark, [5, 22, 23, 1, 30], R.employment_status) == [None, "0", "0", "Other", "Other"]
    assert one_column(spark, [5, 22, 23, None], lambda c: R.is_unemployed(c)) == [0, 1, 0, None]


def test_in_set_is_never_unknown(spark):
    assert one_column(spark, [1, None, 3], lambda c: in_set(c, [1, 2])) == [True, False, False]
    assert one_column(spark, [1, None, 3], lambda c: in_set(c, [1, None])) == [True, True, False]


def test_parse_mdy(spark):
    got = one_column(spark, ["4/3/20", "4/3/2020", "4/3/95", "", None, "2/30/2020", " 12/31/68 ", "x"],
                     parse_mdy, "string")
    assert got == [dt.date(2020, 4, 3), dt.date(2020, 4, 3), dt.date(1995, 4, 3), None, None, None,
                   dt.date(2068, 12, 31), None]


def test_ids_as_text(spark):
    assert one_column(spark, [20190100000101.0], format_id, "double") == ["20190100000101"]
    assert one_column(spark, [0, None, 2019010000090302], format_id, "bigint") == ["0", None, "2019010000090302"]
    df = spark.createDataFrame([(12, None), (None, 5)], "a bigint, b bigint")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["12_NA", "NA_5"]
    assert one_column(spark, [3, 12, 123], lambda c: zero_pad(c, 2)) == ["03", "12", "123"]
