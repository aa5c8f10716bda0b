"""Loading the coded extract through its codebook, and profiling it.

The parse writes two outputs: the typed demographic table, partitioned by
year and month, and a quarantine of lines that cannot become records.
Profiles describe the parsed table column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recodes as R
from ..functions.scalar import month_date, zero_pad
from ..operators import profiles as P
from ..operators.columns import rename_positional
from ..session import dataset_folder
from ..sources import fixed_width as fw
from ..sources.tables import Tables
from ..sources.text import read_csv
from . import demographic as D
from . import industry as I
from ..operators.versions import current_records
from .oracle import demographic_sql


def parse_fixed_width_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed demographic records, without writing them."""
    return D.demographic_records(spark, data_dir)


def parse_fixed_width_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the extract: write rejected lines to a quarantine and the typed
    table partitioned by year and month, and return the written table.
    A rerun replaces both outputs."""
    t = Tables(spark, data_dir)
    layout = fw.read_layout(t.codebook_vars)
    out = (out_dir or dataset_folder(spark, data_dir)) + "/demographic_records"
    fw.rejected_lines(t.extract, layout).write.mode("overwrite").parquet(out + "_quarantine")
    records = fw.parse_fixed_width(t.extract, layout)
    records.sortWithinPartitions("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("year", "month").parquet(out)
    return spark.read.parquet(out).select(*records.columns)


# Names of the 40 extract variables for readers, in layout order.
READABLE_NAMES = [
    "year", "household_serial", "month", "household_weight", "cpsid", "ASEC_flag", "region", "state_fip", "metro",
    "state_census", "family_income", "household_id_1", "household_id_2", "person_number", "basic_weight",
    "cpsid_person", "age", "sex", "race", "marital_status", "hispanic", "employment_status", "labor_force_status",
    "occupation", "industry", "hours_worked_per_week", "hours_worked_last_week", "how_long_unemployed",
    "reason_unemployed", "reason_absence", "full_part_time_status", "multiple_jobs", "number_of_jobs", "education",
    "weight_earnings", "hourly_wage", "paid_by_hour", "union", "weekly_earnings", "overtime_pay"]


def readable_frame(records: DataFrame) -> DataFrame:
    """Extract records under readable names, with the month as text, the date and the survey period."""
    return rename_positional(records, READABLE_NAMES).withColumns({
        "month_digit": zero_pad("month", 2), "date": month_date(), "period_type": R.period_type(month_date())})


def readable_extract_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the extract as headed CSV files under readable names and load
    them back with their declared types: ids keep every digit and weights
    every decimal.  A rerun replaces the files."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/readable_extract"
    frame = readable_frame(D.demographic_records(spark, data_dir))
    frame.write.mode("overwrite").option("header", True).csv(out)
    return read_csv(spark, out, frame.schema)


def extract_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that cannot become records, with the reason."""
    t = Tables(spark, data_dir)
    return fw.rejected_lines(t.extract, fw.read_layout(t.codebook_vars))


def codebook_layout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, overlaps and fields beyond the longest record, per variable."""
    t = Tables(spark, data_dir)
    return fw.layout_validation(t.codebook_vars, t.extract)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed codes of every labelled variable with their labels."""
    t = Tables(spark, data_dir)
    layout = fw.read_layout(t.codebook_vars)
    return fw.decode_labels(fw.parse_fixed_width(t.extract, layout), layout, t.codebook_values)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column summary of the parsed extract."""
    return P.profile_summary(D.demographic_records(spark, data_dir))


def profile_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data dictionary of the parsed extract, in layout order."""
    t = Tables(spark, data_dir)
    layout = fw.read_layout(t.codebook_vars)
    records = fw.parse_fixed_width(t.extract, layout)
    return P.profile_variables(records, [(f.name, f.spark_type, f.label) for f in layout])


PROFILE_VARIABLES = ["age", "wtfinl", "hwtfinl", "uhrsworkt"]


def profile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of age, hours and weights per survey period."""
    t = Tables(spark, data_dir)
    lf = D.labour_force(D.demographic_records(spark, data_dir), t.industries)
    lf = lf.select(R.period_type(month_date()).alias("period_type"), "age", "wtfinl", "hwtfinl",
                   F.when(F.col("uhrsworkt") != 999, F.col("uhrsworkt")).alias("uhrsworkt"))
    return P.profile_statistics(lf, PROFILE_VARIABLES, ["period_type"])


def category_profile_frame(growth: DataFrame) -> DataFrame:
    """Summary statistics of the monthly category series.

    The series has one row per category and month, so the exact
    percentiles hold at most one value per month.
    """
    long = P.long_values(growth, ["count", "percent_change"], ["industry_cat"])
    return long.groupBy("industry_cat", F.col("column").alias("variable")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.percentile("value", 0.25).alias("p25"),
        F.percentile("value", 0.75).alias("p75"), F.max("value").alias("max"))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of monthly category headcount and growth."""
    t = Tables(spark, data_dir)
    return category_profile_frame(I.category_growth_frame(I.industry_cells(current_records(t.persons), t.industries)))


# Reference SQL (DuckDB) --------------------------------------------------

# Rejected extract lines, in DuckDB.
EXTRACT_REJECTED_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(record, '\\r$', '') AS line FROM extract_records),
e AS (SELECT max(start_pos + width - 1) AS end_pos FROM codebook_vars)
SELECT file_name, line_no,
  CASE WHEN starts_with(line, '#') THEN 'heading' ELSE 'truncated' END AS reason, CAST(length(line) AS INT) AS length
FROM l, e WHERE starts_with(line, '#') OR length(line) < e.end_pos"""

# Layout check, in DuckDB.
CODEBOOK_LAYOUT_VALIDATION_SQL = """
WITH m AS (SELECT max(length(regexp_replace(record, '\\r$', ''))) AS longest FROM extract_records
           WHERE NOT starts_with(record, '#')),
v AS (SELECT var_name, start_pos, start_pos + width - 1 AS end_pos,
        lag(start_pos + width - 1) OVER (ORDER BY start_pos, var_name) AS prev_end FROM codebook_vars)
SELECT var_name, CAST(start_pos AS INT) AS start_pos, CAST(end_pos AS INT) AS end_pos,
  CAST(CASE WHEN prev_end IS NULL THEN start_pos - 1 ELSE start_pos - prev_end - 1 END AS INT) AS gap_before,
  coalesce(end_pos > m.longest, true) AS beyond_records
FROM v, m"""

_LABELLED = ["HISPAN", "FAMINC", "MARST", "METRO", "REGION", "WHYUNEMP", "EDUC99", "LABFORCE", "ASECFLAG",
             "SEX", "STATEFIP", "EMPSTAT", "RACE", "WKSTAT"]

# Observed codes with labels, in DuckDB (labelled variables of the codebook).
DECODE_LABELS_SQL = "WITH " + demographic_sql(_LABELLED) + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{v}' AS var_name, CAST({v.lower()} AS INT) AS code FROM demo" for v in _LABELLED) + """
),
c AS (SELECT var_name, code, count(*) AS n FROM long WHERE code IS NOT NULL
      AND var_name IN (SELECT DISTINCT var_name FROM codebook_values) GROUP BY 1, 2),
lab AS (SELECT var_name, code, min(value_label) AS value_label FROM codebook_values GROUP BY 1, 2)
SELECT c.var_name, c.code, lab.value_label, c.n FROM c LEFT JOIN lab USING (var_name, code)"""

# Summary statistics per period, in DuckDB.
PROFILE_STATISTICS_SQL = "WITH " + demographic_sql(["YEAR", "MONTH", "EMPSTAT", "IND", "AGE", "WTFINL", "HWTFINL",
                                                    "UHRSWORKT"]) + """,
lf AS (SELECT CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
         WHEN make_date(year, month, 1) = DATE '2020-03-01' THEN 'Covid' ELSE 'Post_Covid' END AS period_type,
         CAST(age AS DOUBLE) AS age, wtfinl, hwtfinl,
         CAST(CASE WHEN uhrsworkt = 999 THEN NULL ELSE uhrsworkt END AS DOUBLE) AS uhrsworkt
       FROM demo d WHERE empstat BETWEEN 10 AND 29 AND ind IN (SELECT ind FROM industry_names)),
long AS (UNPIVOT lf ON age, wtfinl, hwtfinl, uhrsworkt INTO NAME variable VALUE value)
SELECT period_type, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY 1, 2"""

# Every variable of the extract layout, in start-position order.
_LAYOUT_VARS = ["YEAR", "SERIAL", "MONTH", "HWTFINL", "CPSID", "ASECFLAG", "REGION", "STATEFIP", "METRO",
                "STATECENSUS", "FAMINC", "HRHHID", "HRHHID2", "PERNUM", "WTFINL", "CPSIDP", "AGE", "SEX",
                "RACE", "MARST", "HISPAN", "EMPSTAT", "LABFORCE", "OCC", "IND", "UHRSWORKT", "AHRSWORKT",
                "DURUNEMP", "WHYUNEMP", "ABSENT", "WKSTAT", "MULTJOB", "NUMJOB", "EDUC99", "EARNWT",
                "HOURWAGE", "PAIDHOUR", "UNION", "EARNWEEK", "OTPAY"]

_LAYOUT_COLUMNS = ", ".join(f'"{v.lower()}"' for v in _LAYOUT_VARS)
_AS_DOUBLE = ", ".join(f'CAST("{v.lower()}" AS DOUBLE) AS "{v.lower()}"' for v in _LAYOUT_VARS)

# Typed records of the extract, in DuckDB.
PARSE_FIXED_WIDTH_EXTRACT_SQL = "WITH " + demographic_sql(_LAYOUT_VARS) + "\nSELECT * FROM demo"

# Every column as (column, value) rows, nulls kept, in DuckDB.
_LONG_VALUES_SQL = "WITH " + demographic_sql(_LAYOUT_VARS) + f""",
num AS (SELECT {_AS_DOUBLE} FROM demo),
long AS (SELECT * FROM num UNPIVOT INCLUDE NULLS (value FOR "column" IN ({_LAYOUT_COLUMNS})))"""

# Per-column summary of the parsed extract, in DuckDB.
PROFILE_SUMMARY_SQL = _LONG_VALUES_SQL + """
SELECT "column", min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max,
  CAST(count(*) - count(value) AS BIGINT) AS nulls
FROM long GROUP BY 1"""

# Data dictionary of the parsed extract, in DuckDB.
PROFILE_VARIABLES_SQL = _LONG_VALUES_SQL + """,
s AS (SELECT "column", count(DISTINCT value) AS n_distinct, count(*) - count(value) AS nulls, min(value) AS min,
        max(value) AS max, avg(value) AS mean, stddev_samp(value) AS sd FROM long GROUP BY 1),
meta AS (
  SELECT CAST(row_number() OVER (ORDER BY start_pos, var_name) AS INT) AS position, lower(var_name) AS "column",
    CASE WHEN implied_decimals > 0 THEN 'double'
         WHEN lower(var_name) IN ('serial', 'cpsid', 'cpsidp', 'hrhhid', 'hrhhid2') THEN 'bigint'
         ELSE 'int' END AS type,
    var_label AS label
  FROM codebook_vars)
SELECT meta.position, meta."column", meta.type, meta.label, CAST(coalesce(s.n_distinct, 0) AS BIGINT) AS n_distinct,
  CAST(s.nulls AS BIGINT) AS nulls, s.min, s.max, s.mean, s.sd
FROM meta LEFT JOIN s ON meta."column" = s."column\""""

# Summary statistics of the monthly category series, in DuckDB.
CATEGORY_PROFILE_SQL = f"""
WITH g AS ({I.CATEGORY_GROWTH_SQL}),
long AS (
  SELECT industry_cat, 'count' AS variable, CAST(count AS DOUBLE) AS value FROM g
  UNION ALL
  SELECT industry_cat, 'percent_change', CAST(percent_change AS DOUBLE) FROM g
)
SELECT industry_cat, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY 1, 2"""

_EXTRACT_VARIABLES = ["YEAR", "SERIAL", "MONTH", "HWTFINL", "CPSID", "ASECFLAG", "REGION", "STATEFIP", "METRO", "STATECENSUS", "FAMINC",
                      "HRHHID", "HRHHID2", "PERNUM", "WTFINL", "CPSIDP", "AGE", "SEX", "RACE", "MARST", "HISPAN", "EMPSTAT", "LABFORCE",
                      "OCC", "IND", "UHRSWORKT", "AHRSWORKT", "DURUNEMP", "WHYUNEMP", "ABSENT", "WKSTAT", "MULTJOB", "NUMJOB", "EDUC99",
                      "EARNWT", "HOURWAGE", "PAIDHOUR", "UNION", "EARNWEEK", "OTPAY"]

# The extract under readable names, in DuckDB.
READABLE_EXTRACT_EXPORT_SQL = "WITH " + demographic_sql(_EXTRACT_VARIABLES) + ", r AS (SELECT " + ", ".join(
    f'"{v.lower()}" AS "{name}"' for v, name in zip(_EXTRACT_VARIABLES, READABLE_NAMES)) + """ FROM demo)
SELECT *, lpad(CAST(month AS VARCHAR), 2, '0') AS month_digit, make_date(year, month, 1) AS date,
  CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
       WHEN make_date(year, month, 1) = DATE '2020-03-01' THEN 'Covid'
       WHEN make_date(year, month, 1) > DATE '2020-03-01' THEN 'Post_Covid' END AS period_type FROM r"""
