"""The fitted models of the three questions.

Each job builds its rows with the descriptive plans and hands them to
:mod:`labourlens.operators.regression`, which collapses rows to cells and
fits from distributed sums.  Returned tables have one row per model and
term: ``(model, term, estimate, std_error, t_value, p_value, n)``.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ..functions import recodes as R
from ..functions.scalar import days_since_epoch, month_date
from ..operators import regression as M
from ..operators.joins import join_lookup
from ..operators.versions import current_records
from ..sources.tables import Tables
from . import demographic as D
from . import industry as I
from . import retail_shock as Q1
from . import survey as SV


# ------------------------------------------------------------------ retail shock

def layoff_model_frame(cohort: DataFrame) -> tuple[DataFrame, list[M.Model]]:
    rows = cohort.withColumn("lockdown_date", days_since_epoch("lockdown_date"))
    lead = [M.numeric("lockdown_date"), M.numeric("covid_impact_yes")]
    models = [M.Model("with_state", lead + [M.categorical("state")], vcov="HC2"),
              M.Model("without_state", lead, vcov="HC2")]
    return rows, models


def layoff_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear probability of a layoff on the lockdown date and pandemic
    attribution, with and without state dummies (HC2 errors)."""
    rows, models = layoff_model_frame(Q1.job_loss_cohort(spark, data_dir))
    return M.fit_models(rows, "layoff", models)[0]


def state_shock_fits(panel: DataFrame):
    return M.fit_models(panel.where(F.col("state").isNotNull()), "percent_unemployed", [
        M.Model("state_fe", [M.numeric("post_covid")], absorb="state", vcov="cluster", cluster="state",
                extra_k=1)])


def state_shock_frame(panel: DataFrame) -> DataFrame:
    return state_shock_fits(panel)[0]


def state_shock_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in the retail unemployment rate after March 2020 with state
    fixed effects and errors clustered by state."""
    return state_shock_frame(Q1.state_unemployment_panel(spark, data_dir))


def state_shock_event_frame(panel: DataFrame) -> DataFrame:
    return M.fit_models(panel, "percent_unemployed", [
        M.Model("event", [M.categorical("relative_month", base=-1)], absorb="statefip", vcov="cluster",
                cluster="statefip", extra_k=1)])[0]


def state_shock_event_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail unemployment rate on months-since-lockdown dummies (the month
    before the lockdown as base) with state effects absorbed and errors
    clustered by state; each state-month counts once."""
    t = Tables(spark, data_dir)
    return state_shock_event_frame(Q1.lockdown_event_panel(current_records(t.persons), t.lockdowns))


def _labour_force_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labour-force records in industries named in the lookup."""
    t = Tables(spark, data_dir)
    cur = current_records(t.persons).where(F.col("empstat").between(10, 29))
    cur = join_lookup(cur, t.industries.select("ind", "indname"), "ind", how="inner")
    return cur.withColumns({
        "survey_date": month_date(),
        "y": F.col("empstat").between(20, 29).cast("int"),
        "retail": F.coalesce(F.col("indname") == R.RETAIL_NAME, F.lit(False)).cast("int")}) \
        .withColumn("post_covid", R.post_covid("survey_date"))


def state_shock_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail against other industries after March 2020, absorbing state
    effects (demeaned) and month effects (dummies), cells weighted by their
    record count, errors clustered by state."""
    lf = _labour_force_named(spark, data_dir).where(F.col("statefip").isNotNull())
    cells = lf.groupBy("statefip", F.col("survey_date").alias("year_month"), "retail").agg(
        F.avg("y").alias("rate"), F.count(F.lit(1)).alias("records"), F.max("post_covid").alias("post_covid"))
    model = M.Model("two_way", [M.interact(M.numeric("retail"), M.numeric("post_covid")), M.numeric("retail"),
                                M.categorical("year_month")],
                    absorb="statefip", vcov="cluster", cluster="statefip", extra_k=1,
                    report=["retail:post_covid", "retail"])
    return M.fit_models(cells, "rate", [model], weight="records")[0]


def cases_panel(rates: DataFrame, population: DataFrame) -> DataFrame:
    """Unemployment rate and new cases per 1000 people, per state and month that have both."""
    people = population.where("population > 0").select(F.col("statefip").alias("_s"), F.col("date").alias("_d"), "population")
    return rates.where("rate IS NOT NULL AND new_cases IS NOT NULL").join(people, (F.col("statefip") == F.col("_s")) & (F.col("date") == F.col("_d"))) \
        .select("statefip", "date", "rate", (1000 * F.col("new_cases") / F.col("population")).alias("cases_per_1000"))


def cases_model_frame(panel: DataFrame) -> DataFrame:
    """The rate on new cases with state effects absorbed, and with month effects as well."""
    panel = panel.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = panel.select("date").distinct().count()
        cases = [M.numeric("cases_per_1000")]
        return M.fit_models(panel, "rate", [
            M.Model("state", cases, absorb="statefip", vcov="cluster", cluster="statefip", extra_k=1),
            M.Model("state_month", cases, absorb=("statefip", "date"), vcov="cluster", cluster="statefip", extra_k=months)])[0]
    finally:
        panel.unpersist()


def cases_unemployment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did unemployment rise more where and when more cases were reported?
    State effects take out lasting differences, month effects what hit all
    states at once; errors are clustered by state."""
    return cases_model_frame(cases_panel(Q1.state_cases_and_unemployment(spark, data_dir), SV.population_estimates(spark, data_dir)))


def _did_terms():
    return [M.numeric("retail"), M.numeric("post_covid"), M.interact(M.numeric("retail"), M.numeric("post_covid"))]


def retail_did_person_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-level difference-in-differences of being unemployed, retail
    against other industries, with HC2 errors."""
    lf = _labour_force_named(spark, data_dir)
    return M.fit_models(lf, "y", [M.Model("did_hc2", _did_terms(), vcov="HC2")])[0]


def survey_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted difference-in-differences of being unemployed with
    HC1 errors; scaling the weights changes nothing."""
    lf = _labour_force_named(spark, data_dir).where(F.col("wtfinl") > 0)
    return M.fit_models(lf, "y", [M.Model("weighted_did", _did_terms(), vcov="HC1")], weight="wtfinl")[0]


# ------------------------------------------------------------------ industries

def headcount_rows(cells: DataFrame) -> DataFrame:
    """One row per industry and month, standing for its ``emp_count`` people.

    All people of an industry-month have the same outcome and terms, so
    models over person rows follow from these few rows.
    """
    return cells.select("indname", "industry_cat", R.covid_active("survey_date").alias("covid_active"),
                        F.col("count").alias("emp_count"))


def _headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return headcount_rows(I.industry_cells(current_records(t.persons), t.industries))


LOG_MODELS = ["industry", "industry_covid", "category", "category_covid"]


def log_models() -> list[M.Model]:
    ind, cat, cov = M.categorical("indname"), M.categorical("industry_cat"), M.numeric("covid_active")
    return [M.Model("industry", [ind]), M.Model("industry_covid", [ind, cov]),
            M.Model("category", [cat]), M.Model("category_covid", [cat, cov])]


def level_models() -> list[M.Model]:
    ind, cat, cov = M.categorical("indname"), M.categorical("industry_cat"), M.numeric("covid_active")
    return [M.Model("industry", [ind]), M.Model("industry_x_covid", [ind, cov, M.interact(ind, cov)]),
            M.Model("category", [cat]), M.Model("category_x_covid", [cat, cov, M.interact(cat, cov)])]


def change_model_list() -> list[M.Model]:
    cat, cov = M.categorical("industry_cat"), M.numeric("covid_active")
    return [M.Model("category", [cat]), M.Model("category_covid", [cat, cov]),
            M.Model("category_x_covid", [cat, cov, M.interact(cat, cov)])]


def industry_log_fits(headcounts: DataFrame):
    return M.fit_models(headcounts, F.log("emp_count"), log_models(), size="emp_count")


def industry_level_fits(headcounts: DataFrame):
    return M.fit_models(headcounts, "emp_count", level_models(), size="emp_count")


def industry_log_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log industry headcount on industry or category, with and without the
    pandemic flag, over person rows (HC1 errors)."""
    return industry_log_fits(_headcounts(spark, data_dir))[0]


def industry_level_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry headcount on industry or category, alone or interacted with
    the pandemic flag, over person rows (HC1 errors)."""
    return industry_level_fits(_headcounts(spark, data_dir))[0]


def change_models_frame(change: DataFrame) -> DataFrame:
    return M.fit_models(change, "employment_change", change_model_list())[0]


def change_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly change in average headcount on retail category, alone, plus
    the pandemic flag, or interacted with it (HC1 errors)."""
    return change_models_frame(I.category_change(spark, data_dir))


TOP_SCHEMA = StructType([StructField("rank", IntegerType()), StructField("indname", StringType()),
                         StructField("estimate", DoubleType()), StructField("relative_effect", DoubleType())])


def top_effects_frame(coefs: DataFrame, k: int = 3) -> DataFrame:
    """Top-k industry dummies of the log headcount model by estimate."""
    cand = coefs.where((F.col("model") == "industry") & F.col("term").startswith("indname=")
                       & F.col("estimate").isNotNull()) \
        .select(F.expr(f"substring(term, {len('indname=') + 1})").alias("indname"), "estimate")
    top = cand.orderBy(F.desc("estimate"), F.asc("indname")).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("estimate"), F.asc("indname"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "indname", "estimate",
                      F.expm1("estimate").alias("relative_effect"))


def top_industry_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three industries with the largest log headcount coefficients."""
    coefs, _ = M.fit_models(_headcounts(spark, data_dir), F.log("emp_count"), [log_models()[0]], size="emp_count")
    return top_effects_frame(coefs)


COMPARISON_SCHEMA = StructType([StructField("term", StringType()), StructField("statistic", StringType())] +
                               [StructField(m, DoubleType()) for m in LOG_MODELS])


def comparison_frame(spark: SparkSession, fits: list[M.Fit]) -> DataFrame:
    """Side-by-side estimates, errors, n and R² of fitted models."""
    terms: list[str] = []
    for f in fits:
        for t in f.terms:
            if t not in terms:
                terms.append(t)
    rows = []
    for t in terms:
        for stat in ("estimate", "std_error"):
            vals = []
            for f in fits:
                v = None
                if t in f.terms:
                    i = f.terms.index(t)
                    v = f.estimate[i] if stat == "estimate" else f.std_error[i]
                vals.append(None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
            rows.append((t, stat, *vals))
    rows.append(("n", "fit", *[float(f.n) for f in fits]))
    rows.append(("r2", "fit", *[f.r2 for f in fits]))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def model_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four log headcount models side by side."""
    _, fits = industry_log_fits(_headcounts(spark, data_dir))
    return comparison_frame(spark, fits)


def seasonal_series(cur: DataFrame) -> DataFrame:
    emp = cur.where(R.retail_by_code("ind") & F.col("empstat").between(10, 19)
                    & (F.col("month").between(1, 10) | (F.col("month") == 12)))
    return emp.groupBy("year", "month").agg(F.count(F.lit(1)).alias("headcount")) \
        .withColumn("december", (F.col("month") == 12).cast("int"))


def seasonal_bump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does retail headcount rise in December beyond January-October, and
    did the bump change by year (HC1 errors)?"""
    series = seasonal_series(current_records(Tables(spark, data_dir).persons))
    model = M.Model("december", [M.numeric("december"), M.numeric("year"),
                                 M.interact(M.numeric("december"), M.numeric("year"))])
    return M.fit_models(series, "headcount", [model])[0]


# ------------------------------------------------------------------ who is working

def employment_model_rows(records: DataFrame, industries: DataFrame) -> DataFrame:
    lf = D.labour_force(records, industries)
    date = month_date()
    return lf.select("indname", R.period_type(date).alias("period_type"),
                     F.col("empstat").between(10, 19).cast("int").alias("is_employed"),
                     R.sex_label("sex").alias("sex_label"), R.age_group("age").alias("age_group"),
                     R.race_ethnicity("hispan", "race").alias("race_ethnicity"),
                     R.education("educ99").alias("education"))


def employment_model_list() -> list[M.Model]:
    period = M.categorical("period_type", base="Pre_Covid")
    ind = M.categorical("indname")
    return [M.Model("period_industry", [period, ind]), M.Model("industry_period", [ind, period]),
            M.Model("period_only", [period])]


def employment_fits(rows: DataFrame):
    return M.fit_models(rows, "is_employed", employment_model_list())


def employment_models_frame(rows: DataFrame) -> DataFrame:
    return employment_fits(rows)[0]


def employment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear probability of being employed on survey period and industry,
    in both term orders, and on period alone (HC1 errors)."""
    t = Tables(spark, data_dir)
    return employment_models_frame(employment_model_rows(D.demographic_records(spark, data_dir), t.industries))


def demographic_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear probability of being employed on period and the main
    demographic groups, holding each other constant (HC1 errors)."""
    t = Tables(spark, data_dir)
    rows = employment_model_rows(D.demographic_records(spark, data_dir), t.industries)
    terms = [M.categorical("period_type", base="Pre_Covid"), M.categorical("sex_label"),
             M.categorical("age_group"), M.categorical("race_ethnicity"), M.categorical("education")]
    return M.fit_models(rows, "is_employed", [M.Model("demographic", terms)])[0]


# ------------------------------------------------------------------ fit lines

FIT_SCHEMA = "model string, n bigint, k int, r2 double, adj_r2 double, within_r2 double"


def fit_line(fit: M.Fit, name: str, effects: int = 0) -> tuple:
    """Observations, terms and R squared of a fit that absorbed ``effects`` levels."""
    k = sum(b is not None for b in fit.estimate) + effects
    adjusted = None if fit.r2 is None or fit.n <= k else 1 - (1 - fit.r2) * (fit.n - 1) / (fit.n - k)
    return name, fit.n, k, fit.r2, adjusted, fit.within_r2


def model_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, terms and R squared of the layoff, state shock, log
    headcount and employment models, to print beneath their coefficients."""
    t = Tables(spark, data_dir)
    rows, models = layoff_model_frame(Q1.job_loss_cohort(spark, data_dir))
    lines = [fit_line(f, f.model) for f in M.fit_models(rows, "layoff", models)[1]]
    panel = Q1.state_unemployment_panel(spark, data_dir)
    states = panel.where("state IS NOT NULL AND post_covid IS NOT NULL AND percent_unemployed IS NOT NULL").select("state").distinct().count()
    lines += [fit_line(f, f.model, states) for f in state_shock_fits(panel)[1]]
    lines += [fit_line(f, f"log_{f.model}") for f in industry_log_fits(_headcounts(spark, data_dir))[1]]
    people = employment_model_rows(D.demographic_records(spark, data_dir), t.industries)
    lines += [fit_line(f, f.model) for f in employment_fits(people)[1]]
    return spark.createDataFrame([line for line in lines if line[1]], FIT_SCHEMA)
