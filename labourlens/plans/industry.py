"""Retail against other industries.

The employed cohort (current records of identified people at work, with
their industry name) is reduced once to industry-by-month headcount cells;
every series and model of this question follows from those cells instead
of re-scanning person rows.  The headcount that the analysis puts on each
person row is a grouped count joined back, not a window, so a large
industry never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recodes as R
from ..functions.scalar import month_date
from ..operators.joins import join_lookup
from ..operators.series import group_total, percent_change, lag_difference
from ..operators.versions import current_records
from ..session import dataset_folder
from ..sources.tables import Tables
from .oracle import CURRENT_RECORDS_CTE

COHORT_COLUMNS = ["year", "month", "serial", "pernum", "cpsid", "cpsidp", "wtfinl", "empstat", "ind"]


def employed_base(cur: DataFrame, industries: DataFrame) -> DataFrame:
    """Identified employed persons with industry name, date and flag."""
    emp = cur.where((F.col("cpsidp") > 0) & F.col("empstat").between(10, 19)).select(*COHORT_COLUMNS)
    emp = join_lookup(emp, industries.select("ind", "indname"), "ind", how="left")
    return emp.withColumn("survey_date", month_date()).withColumn("covid_active", R.covid_active("survey_date"))


def with_headcount(people: DataFrame) -> DataFrame:
    """Employed persons with the headcount of their industry in their month.

    ``people`` is read twice and should be a written table.
    """
    return group_total(people, ["survey_date", "indname"], "emp_count") \
        .select(*COHORT_COLUMNS, "indname", "survey_date", "covid_active", "emp_count")


def employed_cohort(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employed persons with industry name, survey date, pandemic flag and
    the headcount of their industry in that month.

    The people are written once and read for both, so the survey is scanned
    and its revisions are sorted out a single time.  A rerun replaces the
    written table.
    """
    out = (out_dir or dataset_folder(spark, data_dir)) + "/employed_people"
    t = Tables(spark, data_dir)
    people = employed_base(current_records(t.persons), t.industries)
    people.write.mode("overwrite").parquet(out)
    return with_headcount(spark.read.schema(people.schema).parquet(out))


def industry_cells(cur: DataFrame, industries: DataFrame) -> DataFrame:
    """Headcount per (indname, survey_date): the cells behind the series and models."""
    base = employed_base(cur, industries)
    return base.groupBy("indname", "survey_date").agg(F.count(F.lit(1)).alias("count")) \
        .withColumn("industry_cat", R.industry_category("indname"))


def _describe(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("survey_date")).withColumn("covid_active", R.covid_active("survey_date"))


def industry_growth_frame(cells: DataFrame) -> DataFrame:
    out = percent_change(cells, "count", ["indname"], "survey_date")
    return _describe(out).select("indname", "year", "survey_date", "covid_active", "count", "percent_change")


def industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly employed headcount per industry and its relative change."""
    t = Tables(spark, data_dir)
    return industry_growth_frame(industry_cells(current_records(t.persons), t.industries))


def category_growth_frame(cells: DataFrame) -> DataFrame:
    cat = cells.groupBy("industry_cat", "survey_date").agg(F.sum("count").alias("count"))
    out = percent_change(cat, "count", ["industry_cat"], "survey_date")
    return _describe(out).select("industry_cat", "year", "survey_date", "covid_active", "count", "percent_change")


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly employed headcount of retail against all other industries."""
    t = Tables(spark, data_dir)
    return category_growth_frame(industry_cells(current_records(t.persons), t.industries))


def published_totals_frame(cells: DataFrame) -> DataFrame:
    """Category headcounts as published, next to the true ones.

    The published series adds up the distinct headcounts of a category's
    industries, so industries of equal size in a month count once.
    """
    totals = cells.groupBy("industry_cat", "survey_date").agg(
        F.sum("count").alias("true_count"), F.sum_distinct("count").alias("published_count"))
    return percent_change(totals, "published_count", ["industry_cat"], "survey_date", "published_change").select(
        "industry_cat", "survey_date", "true_count", "published_count",
        (F.col("true_count") - F.col("published_count")).alias("missed"), "published_change")


def published_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the published category headcounts and show how many people they miss."""
    t = Tables(spark, data_dir)
    return published_totals_frame(industry_cells(current_records(t.persons), t.industries))


def category_change_frame(cells: DataFrame) -> DataFrame:
    """Person-weighted mean industry headcount Σc²/Σc per category and month
    and its change from the previous month; first months are dropped."""
    cat = cells.where(F.col("industry_cat").isNotNull()).groupBy("industry_cat", "survey_date").agg(
        F.try_divide(F.sum(F.col("count") * F.col("count")).cast("double"),
                     F.sum("count").cast("double")).alias("avg_employment"))
    out = lag_difference(cat, "avg_employment", ["industry_cat"], "survey_date", "employment_change")
    return _describe(out).where(F.col("employment_change").isNotNull()) \
        .select("industry_cat", "year", "survey_date", "covid_active", "avg_employment", "employment_change")


def category_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-weighted average industry headcount per category and month and its change."""
    t = Tables(spark, data_dir)
    return category_change_frame(industry_cells(current_records(t.persons), t.industries))


# Reference SQL (DuckDB) --------------------------------------------------

_COHORT = "WITH " + CURRENT_RECORDS_CTE + """,
emp AS (
  SELECT c.year, c.month, c.serial, c.pernum, c.cpsid, c.cpsidp, c.wtfinl, c.empstat, c.ind, i.indname,
         make_date(c.year, c.month, 1) AS survey_date,
         CAST(make_date(c.year, c.month, 1) >= DATE '2020-03-01' AS INT) AS covid_active
  FROM current c LEFT JOIN industry_names i ON c.ind = i.ind
  WHERE c.cpsidp > 0 AND c.empstat BETWEEN 10 AND 19),
cells AS (SELECT indname, survey_date, count(*) AS count,
                 CASE WHEN indname = 'Retail Trade' THEN 'Retail' WHEN indname IS NOT NULL THEN 'Non-Retail' END
                   AS industry_cat
          FROM emp GROUP BY 1, 2)"""

# Employed cohort with industry-month headcount, in DuckDB.
EMPLOYED_COHORT_SQL = _COHORT + """
SELECT emp.*, count(*) OVER (PARTITION BY survey_date, indname) AS emp_count FROM emp"""

_GROWTH = """CASE WHEN lag(count) OVER w IS NULL THEN 0.0
  ELSE (count - lag(count) OVER w) / nullif(lag(count) OVER w, 0) END AS percent_change"""

# Headcount and growth per industry, in DuckDB.
INDUSTRY_GROWTH_SQL = _COHORT + f"""
SELECT indname, CAST(year(survey_date) AS INT) AS year, survey_date,
  CAST(survey_date >= DATE '2020-03-01' AS INT) AS covid_active, count, {_GROWTH}
FROM cells WINDOW w AS (PARTITION BY indname ORDER BY survey_date)"""

# Headcount and growth per category, in DuckDB.
CATEGORY_GROWTH_SQL = _COHORT + f""",
cat AS (SELECT industry_cat, survey_date, sum(count) AS count FROM cells GROUP BY 1, 2)
SELECT industry_cat, CAST(year(survey_date) AS INT) AS year, survey_date,
  CAST(survey_date >= DATE '2020-03-01' AS INT) AS covid_active, CAST(count AS BIGINT) AS count, {_GROWTH}
FROM cat WINDOW w AS (PARTITION BY industry_cat ORDER BY survey_date)"""

# Person-weighted mean headcount and its change, in DuckDB.
CATEGORY_CHANGE_SQL = _COHORT + """,
cat AS (SELECT industry_cat, survey_date, sum(count * count) / sum(count) AS avg_employment
        FROM cells WHERE industry_cat IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT *, avg_employment - lag(avg_employment) OVER (PARTITION BY industry_cat ORDER BY survey_date)
         AS employment_change FROM cat)
SELECT industry_cat, CAST(year(survey_date) AS INT) AS year, survey_date,
  CAST(survey_date >= DATE '2020-03-01' AS INT) AS covid_active, avg_employment, employment_change
FROM ch WHERE employment_change IS NOT NULL"""

# Category headcounts from distinct and from all industry headcounts, in DuckDB.
PUBLISHED_CATEGORY_TOTALS_SQL = _COHORT + """,
t AS (SELECT industry_cat, survey_date, CAST(sum(count) AS BIGINT) AS true_count, CAST(sum(DISTINCT count) AS BIGINT) AS count
      FROM cells GROUP BY 1, 2)
SELECT industry_cat, survey_date, true_count, count AS published_count, true_count - count AS missed,
  """ + _GROWTH.replace("percent_change", "published_change") + """
FROM t WINDOW w AS (PARTITION BY industry_cat ORDER BY survey_date)"""
