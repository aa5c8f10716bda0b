"""End-to-end jobs for the three questions.

Each study runs from the raw tables to every output of its question,
writes the tables under ``<output>/<study>/`` (a rerun replaces them) and
returns the fitted model rows.  Shared intermediates (current records, the
employed cohort, the parsed extract) are written once and read back, which
cuts the lineage so later outputs neither recompute the deduplication nor
depend on lost executors' shuffle files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recodes as R
from ..operators import profiles as P
from ..operators import regression as M
from ..operators.versions import current_records
from ..session import dataset_folder
from ..sources import fixed_width as fw
from ..sources.tables import Tables
from . import demographic as D
from . import extract as X
from . import industry as I
from . import models as MM
from . import retail_shock as Q1


def _write(df: DataFrame, path: str, partition: list[str] | None = None) -> DataFrame:
    if partition:
        # One open file per task and partition value at a time.
        df = df.sortWithinPartitions(*partition)
    w = df.write.mode("overwrite")
    if partition:
        w = w.option("partitionOverwriteMode", "static").partitionBy(*partition)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def retail_shock_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the pandemic changed retail employment: job-loss cohort and
    counts, monthly and state unemployment, layoff and state models."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/retail_shock"
    t = Tables(spark, data_dir)
    cur = _write(current_records(t.persons), out + "/current_records", ["year", "month"])
    cohort = _write(Q1.job_loss_cohort_frame(cur, t.lockdowns), out + "/job_loss_cohort")
    _write(Q1.job_loss_by_reason_frame(cur), out + "/job_loss_by_reason")
    _write(Q1.job_loss_by_attribution_frame(cur), out + "/job_loss_by_attribution")
    _write(Q1.monthly_unemployment_frame(cur), out + "/retail_monthly_unemployment")
    panel = _write(Q1.state_panel_frame(cur, t.state_codes), out + "/state_unemployment_panel")
    rows, models = MM.layoff_model_frame(cohort)
    layoff = M.fit_models(rows, "layoff", models)[0]
    shock = MM.state_shock_frame(panel)
    return _write(layoff.unionByName(shock), out + "/models")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumn("model", F.concat(F.lit(prefix), F.col("model")))


def industry_comparison_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retail against other industries: growth series, profiles, top
    effects and every headcount model, with prefixed model names."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/industry_comparison"
    t = Tables(spark, data_dir)
    people = _write(I.employed_base(current_records(t.persons), t.industries), out + "/employed_people")
    cohort = _write(I.with_headcount(people), out + "/employed_cohort", ["survey_date"])
    cells = _write(cohort.groupBy("indname", "survey_date").agg(F.count(F.lit(1)).alias("count"))
                   .withColumn("industry_cat", R.industry_category("indname")), out + "/industry_cells")
    _write(I.industry_growth_frame(cells), out + "/industry_growth")
    growth = _write(I.category_growth_frame(cells), out + "/category_growth")
    change = _write(I.category_change_frame(cells), out + "/category_change")
    _write(X.category_profile_frame(growth), out + "/category_profile")
    headcounts = MM.headcount_rows(cells)
    log_coefs, _ = MM.industry_log_fits(headcounts)
    level_coefs, _ = MM.industry_level_fits(headcounts)
    change_coefs = MM.change_models_frame(change)
    _write(MM.top_effects_frame(log_coefs), out + "/top_industry_effects")
    rows = _prefixed(log_coefs, "log_").unionByName(_prefixed(level_coefs, "level_")) \
        .unionByName(_prefixed(change_coefs, "change_"))
    return _write(rows, out + "/models")


def who_is_working_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who is still working: parse the extract through its codebook (with a
    quarantine), profile it, write the eight weighted rate cuts from one
    scan and return the employment models."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/who_is_working"
    t = Tables(spark, data_dir)
    layout = fw.read_layout(t.codebook_vars)
    _write(fw.rejected_lines(t.extract, layout), out + "/rejected_lines")
    records = _write(fw.parse_fixed_width(t.extract, layout), out + "/demographic_records", ["year", "month"])
    _write(P.profile_summary(records), out + "/profile_summary")
    _write(P.profile_variables(records, [(f.name, f.spark_type, f.label) for f in layout]),
           out + "/profile_variables")
    _write(fw.decode_labels(records, layout, t.codebook_values), out + "/value_labels")
    lf = D.with_survey_date(D.labour_force(records, t.industries, exclude_military=True), "date")
    grouped = _write(D.grouped_rate_cuts(lf), out + "/rate_cuts")
    for name, df in D.split_rate_cuts(grouped).items():
        _write(df, f"{out}/{name}")
    coefs = MM.employment_models_frame(MM.employment_model_rows(records, t.industries))
    return _write(coefs, out + "/models")
