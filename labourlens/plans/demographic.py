"""Who is still working: the demographic extract, its recodes and the
weighted unemployment rate cuts.

The coded extract arrives as fixed-width lines described by a codebook.
The records are parsed, restricted to the labour force (employment status
10-29) in industries named in the lookup, recoded into categories and cut
into weighted monthly unemployment rates by industry and person group.
Scan, join and recodes fuse into one stage; each cut is one shuffle of
partial aggregates keyed by month and category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recodes as R
from ..functions.scalar import month_date
from ..operators.aggregates import unemployment_rate
from ..operators.joins import bounded_broadcast, join_lookup
from ..sources import fixed_width as fw
from ..sources.tables import Tables
from .oracle import demographic_sql

KEY = ["year", "month", "serial", "pernum"]


# ------------------------------------------------------------------ records

def demographic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed demographic records parsed from the extract through its codebook."""
    t = Tables(spark, data_dir)
    return fw.parse_fixed_width(t.extract, fw.read_layout(t.codebook_vars))


def with_survey_date(df: DataFrame, name: str = "survey_date") -> DataFrame:
    return df.withColumn(name, month_date("year", "month"))


def labour_force(records: DataFrame, industries: DataFrame, exclude_military: bool = False) -> DataFrame:
    """Labour-force members (empstat 10-29) in industries named in the
    lookup, with the industry name attached."""
    names = industries.select("ind", "indname")
    if exclude_military:
        names = names.where(F.col("indname") != R.MILITARY_NAME)
    lf = records.where(F.col("empstat").between(10, 29))
    return join_lookup(lf, names, "ind", how="inner")


def rate_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the weighted rate cuts: labour force in named civilian
    industries, with the month date."""
    t = Tables(spark, data_dir)
    lf = labour_force(demographic_records(spark, data_dir), t.industries, exclude_military=True)
    return with_survey_date(lf, "date")


def weighted_rate_by(df: DataFrame, dims: Sequence[str | Column]) -> DataFrame:
    """Weighted unemployment rate and record count per month and dimension."""
    return df.groupBy("date", *dims).agg(
        unemployment_rate(R.is_employed("empstat"), "wtfinl").alias("unemployment_rate"),
        F.count(F.lit(1)).alias("records"))


# ------------------------------------------------------------------ rate cuts

def weighted_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate across all named civilian industries."""
    return weighted_rate_by(rate_frame(spark, data_dir), [])


def weighted_rate_retail_vs_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate of retail against other industries."""
    df = rate_frame(spark, data_dir).withColumn(
        "retail_v_other", R.industry_category("indname", other="Other"))
    return weighted_rate_by(df, ["retail_v_other"])


def weighted_rate_retail_h1_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retail-against-other rate for January to June 2020 only."""
    df = rate_frame(spark, data_dir).where(
        F.col("date").between(F.lit("2020-01-01").cast("date"), F.lit("2020-06-01").cast("date")))
    df = df.withColumn("retail_v_other", R.industry_category("indname", other="Other"))
    return weighted_rate_by(df, ["retail_v_other"])


def weighted_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per named industry."""
    return weighted_rate_by(rate_frame(spark, data_dir), ["indname"])


def _cut(spark, data_dir, name, expr):
    return weighted_rate_by(rate_frame(spark, data_dir).withColumn(name, expr), [name])


def weighted_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per census region."""
    return _cut(spark, data_dir, "census_region", R.census_region("region"))


def weighted_rate_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per metropolitan status."""
    return _cut(spark, data_dir, "metro_status", R.metro_status("metro"))


def weighted_rate_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per race and ethnicity group."""
    return _cut(spark, data_dir, "race_ethnicity", R.race_ethnicity("hispan", "race"))


def weighted_rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per age group."""
    return _cut(spark, data_dir, "age_group", R.age_group("age"))


def weighted_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate by sex."""
    return _cut(spark, data_dir, "sex_label", R.sex_label("sex"))


def weighted_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per education level."""
    return _cut(spark, data_dir, "education", R.education("educ99"))


def state_regions(geography: DataFrame) -> DataFrame:
    """statefip → region heading name, from the geography lookup.

    Heading rows (statefip 0) name regions (division 0) and divisions; a
    state row points at its region, whose heading row gives the name.
    """
    states = geography.where(F.col("statefip") != 0).groupBy("statefip").agg(
        F.min("region").alias("region"), F.min("division").alias("division"))
    heads = geography.where((F.col("statefip") == 0) & (F.col("division") == 0)) \
        .groupBy("region").agg(F.min("name").alias("region_name"))
    return states.join(bounded_broadcast(heads), "region", "left").select("statefip", "region", "division", "region_name")


def weighted_rate_by_state_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted monthly unemployment rate per region named in the geography lookup."""
    t = Tables(spark, data_dir)
    df = join_lookup(rate_frame(spark, data_dir), state_regions(t.geography).select("statefip", "region_name"),
                     "statefip", how="left")
    return weighted_rate_by(df, ["region_name"])


def weighted_rate_by_period_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted unemployment rate per survey period and industry.

    The descriptive table behind the employment models: the same rows
    (labour force in every named industry), with the unweighted employed
    share those models fit beside the weighted rate.
    """
    t = Tables(spark, data_dir)
    lf = labour_force(demographic_records(spark, data_dir), t.industries)
    employed = R.is_employed("empstat")
    return lf.groupBy(R.period_type(month_date("year", "month")).alias("period_type"), "indname").agg(
        unemployment_rate(employed, "wtfinl").alias("unemployment_rate"),
        F.avg(employed.cast("double")).alias("employed_share"),
        F.count(F.lit(1)).alias("records"))


RATE_CUTS = {
    "weighted_rate_overall": [],
    "weighted_rate_retail_vs_other": ["retail_v_other"],
    "weighted_rate_by_industry": ["indname"],
    "weighted_rate_by_region": ["census_region"],
    "weighted_rate_by_metro": ["metro_status"],
    "weighted_rate_by_race": ["race_ethnicity"],
    "weighted_rate_by_age_group": ["age_group"],
}


RATE_CUT_DIMENSIONS = ["retail_v_other", "indname", "census_region", "metro_status", "race_ethnicity", "age_group", "h1_2020"]


def grouped_rate_cuts(lf: DataFrame) -> DataFrame:
    """The rows of all eight rate cuts from one scan, with ``GROUPING SETS``.

    ``grouping_id`` tells a real null category apart from a rolled-up one;
    the January-June 2020 cut is a set over a column that is null outside
    that window.
    """
    df = lf.select(
        "date", "wtfinl", "empstat", "indname",
        R.industry_category("indname", other="Other").alias("retail_v_other"),
        R.census_region("region").alias("census_region"),
        R.metro_status("metro").alias("metro_status"),
        R.race_ethnicity("hispan", "race").alias("race_ethnicity"),
        R.age_group("age").alias("age_group"),
        F.when(F.col("date").between(F.lit("2020-01-01").cast("date"), F.lit("2020-06-01").cast("date")),
               R.industry_category("indname", other="Other")).alias("h1_2020"))
    dims = RATE_CUT_DIMENSIONS
    sets = [["date"]] + [["date", d] for d in dims]
    return df.groupingSets(sets, "date", *dims).agg(
        unemployment_rate(R.is_employed("empstat"), "wtfinl").alias("unemployment_rate"),
        F.count(F.lit(1)).alias("records"),
        F.grouping_id().alias("_gid"))


def split_rate_cuts(grouped: DataFrame) -> dict[str, DataFrame]:
    """Each rate cut by name, from the written rows of ``grouped_rate_cuts``."""
    dims = RATE_CUT_DIMENSIONS
    full = (1 << len(dims)) - 1
    out = {}
    for name, dim in list(RATE_CUTS.items()) + [("weighted_rate_retail_h1_2020", ["h1_2020"])]:
        gid = full if not dim else full & ~(1 << (len(dims) - 1 - dims.index(dim[0])))
        part = grouped.where(F.col("_gid") == gid)
        if name == "weighted_rate_retail_h1_2020":
            part = part.where(F.col("h1_2020").isNotNull()).drop("retail_v_other") \
                .withColumnRenamed("h1_2020", "retail_v_other")
            dim = ["retail_v_other"]
        out[name] = part.select("date", *dim, "unemployment_rate", "records")
    return out


# ------------------------------------------------------------------ recodes

def person_recode_columns() -> dict[str, Column]:
    return {"sex_label": R.sex_label("sex"), "marital": R.marital_status("marst"),
            "race_ethnicity": R.race_ethnicity("hispan", "race"), "age_group": R.age_group("age")}


def place_income_columns() -> dict[str, Column]:
    return {"census_region": R.census_region("region"), "metro_status": R.metro_status("metro"),
            "education": R.education("educ99"), "family_income": R.family_income("faminc")}


def status_columns() -> dict[str, Column]:
    date = month_date("year", "month")
    return {"employment_status": R.employment_status("empstat"), "employed": R.is_employed("empstat"),
            "unemployed": R.is_unemployed("empstat"), "labor_force": R.labor_force("labforce"),
            "work_status": R.work_status("wkstat"), "unemployment_reason": R.unemployment_reason("whyunemp"),
            "period_type": R.period_type(date), "hhid": R.household_key("hrhhid", "hrhhid2")}


def _recoded(spark, data_dir, cols: dict[str, Column]) -> DataFrame:
    recs = demographic_records(spark, data_dir)
    return recs.select(*KEY, *[c.alias(n) for n, c in cols.items()])


def person_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, marital status, race and ethnicity and age group of every record."""
    return _recoded(spark, data_dir, person_recode_columns())


def place_income_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census region, metropolitan status, education and family income of every record."""
    return _recoded(spark, data_dir, place_income_columns())


def status_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment, labour force, work schedule, unemployment reason, survey
    period and household key of every record."""
    return _recoded(spark, data_dir, status_columns())


def analysis_table(records: DataFrame, industries: DataFrame, geography: DataFrame) -> DataFrame:
    """The wide analysis table: labour-force members in named industries
    with every recode, the household key and the state name."""
    lf = labour_force(records, industries)
    states = geography.where(F.col("statefip") != 0).groupBy("statefip").agg(F.min("name").alias("state_name"))
    lf = join_lookup(lf, states, "statefip", how="left")
    date = month_date("year", "month")
    cols = {**person_recode_columns(), **place_income_columns(), **status_columns()}
    return lf.select(
        *KEY, "cpsid", "cpsidp", "wtfinl", "hwtfinl", "statefip", "state_name", "ind", "indname",
        "empstat", "age", "uhrsworkt",
        date.alias("survey_date"),
        R.industry_category("indname", other="Other").alias("industry_cat"),
        F.coalesce(F.col("empstat").between(10, 19), F.lit(False)).alias("is_employed"),
        *[c.alias(n) for n, c in cols.items()])


def demographic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide analysis table of labour-force members."""
    t = Tables(spark, data_dir)
    return analysis_table(demographic_records(spark, data_dir), t.industries, t.geography)


def distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people, households and months in the labour-force table."""
    t = Tables(spark, data_dir)
    lf = labour_force(demographic_records(spark, data_dir), t.industries)
    return lf.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("cpsidp") > 0, F.col("cpsidp"))).alias("people"),
        F.count_distinct(F.when(F.col("cpsid") > 0, F.col("cpsid"))).alias("households"),
        F.count_distinct("year", "month").alias("months"))


def income_bracket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted distribution of the labour force over income brackets per period."""
    recs = demographic_records(spark, data_dir).where(
        F.col("empstat").between(10, 29) & F.col("wtfinl").isNotNull())
    df = recs.select(R.period_type(month_date("year", "month")).alias("period_type"),
                     R.family_income("faminc").alias("family_income"), "wtfinl")
    groups = df.groupBy("period_type", "family_income").agg(
        F.sum("wtfinl").alias("_w"), F.count(F.lit(1)).alias("records"))
    totals = groups.groupBy(F.col("period_type").alias("_p")).agg(F.sum("_w").alias("_tw"))
    return groups.join(totals, groups.period_type.eqNullSafe(totals._p), "left") \
        .select("period_type", "family_income",
                F.try_divide(F.col("_w"), F.col("_tw")).alias("share"), "records")


def factor_level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered levels of every text category of the recoded records."""
    cols = {**person_recode_columns(), **place_income_columns(), **status_columns()}
    text = [n for n in cols if n not in ("hhid", "employed", "unemployed")]
    recs = demographic_records(spark, data_dir)
    long = recs.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), cols[n].alias("value")) for n in text])).alias("kv")) \
        .select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy(F.col("value").cast("binary"))
    return counts.withColumn("level", F.row_number().over(w).cast("int")).select("column", "value", "level", "n")


# ------------------------------------------------------------------ reference SQL

_RATE_VARS = ["YEAR", "MONTH", "SERIAL", "PERNUM", "WTFINL", "EMPSTAT", "IND",
              "REGION", "METRO", "HISPAN", "RACE", "AGE", "SEX", "EDUC99", "STATEFIP"]

# Rows of the weighted rate cuts, in DuckDB.
_RATE_FRAME_SQL = "WITH " + demographic_sql(_RATE_VARS) + """,
rf AS (
  SELECT d.*, i.indname, make_date(d.year, d.month, 1) AS date
  FROM demo d JOIN industry_names i ON d.ind = i.ind
  WHERE d.empstat BETWEEN 10 AND 29 AND i.indname <> 'Military'
)"""

_RATE = """1 - sum(CASE WHEN wtfinl IS NOT NULL THEN wtfinl * (CASE WHEN empstat BETWEEN 10 AND 19 THEN 1 ELSE 0 END) END)
      / nullif(sum(wtfinl), 0) AS unemployment_rate, count(*) AS records"""

WEIGHTED_RATE_OVERALL_SQL = _RATE_FRAME_SQL + f"\nSELECT date, {_RATE} FROM rf GROUP BY date"

WEIGHTED_RATE_RETAIL_VS_OTHER_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN indname = 'Retail Trade' THEN 'Retail' ELSE 'Other' END AS retail_v_other, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_RETAIL_H1_2020_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN indname = 'Retail Trade' THEN 'Retail' ELSE 'Other' END AS retail_v_other, {_RATE}
FROM rf WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-06-01' GROUP BY 1, 2"""

WEIGHTED_RATE_BY_INDUSTRY_SQL = _RATE_FRAME_SQL + f"\nSELECT date, indname, {_RATE} FROM rf GROUP BY 1, 2"

WEIGHTED_RATE_BY_REGION_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN region BETWEEN 11 AND 12 THEN 'Northeast' WHEN region BETWEEN 21 AND 22 THEN 'Midwest'
  WHEN region BETWEEN 31 AND 33 THEN 'South' WHEN region BETWEEN 41 AND 42 THEN 'West'
  WHEN region = 97 THEN 'Unknown' END AS census_region, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_BY_METRO_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN metro IN (0, 4) THEN 'Other' WHEN metro = 1 THEN 'Rural' WHEN metro = 2 THEN 'CityCenter'
  WHEN metro = 3 THEN 'Suburb' END AS metro_status, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_BY_RACE_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN hispan IS NULL THEN NULL WHEN hispan <> 0 THEN 'Latino'
  WHEN race = 100 THEN 'White' WHEN race = 200 THEN 'Black' WHEN race = 300 THEN 'AmericanIndian'
  WHEN race BETWEEN 650 AND 652 THEN 'Asian' ELSE 'MixedRace' END AS race_ethnicity, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_BY_AGE_GROUP_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN age < 20 THEN 'under20' WHEN age BETWEEN 20 AND 29 THEN '20to29'
  WHEN age BETWEEN 30 AND 39 THEN '30to39' WHEN age BETWEEN 40 AND 49 THEN '40to49'
  WHEN age BETWEEN 50 AND 59 THEN '50to59' WHEN age BETWEEN 60 AND 65 THEN '60to65'
  WHEN age > 65 THEN 'RetirementAge' END AS age_group, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_BY_SEX_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN sex = 1 THEN 'male' WHEN sex = 2 THEN 'female' END AS sex_label, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_BY_EDUCATION_SQL = _RATE_FRAME_SQL + f"""
SELECT date, CASE WHEN educ99 = 0 THEN 'Unknown' WHEN educ99 BETWEEN 1 AND 9 THEN 'NoDiploma'
  WHEN educ99 = 10 THEN 'HighSchoolDiploma' WHEN educ99 = 11 THEN 'SomeCollege'
  WHEN educ99 BETWEEN 12 AND 14 THEN 'AssociateDegree' WHEN educ99 = 15 THEN 'Bachelors'
  WHEN educ99 = 16 THEN 'Masters' WHEN educ99 > 16 THEN 'PhDProfessional' END AS education, {_RATE}
FROM rf GROUP BY 1, 2"""

WEIGHTED_RATE_BY_STATE_REGION_SQL = _RATE_FRAME_SQL + f""",
st AS (SELECT statefip, min(region) AS region FROM state_geography WHERE statefip <> 0 GROUP BY 1),
hd AS (SELECT region, min(name) AS region_name FROM state_geography
       WHERE statefip = 0 AND division = 0 GROUP BY 1),
sr AS (SELECT st.statefip, hd.region_name FROM st LEFT JOIN hd ON st.region = hd.region)
SELECT date, sr.region_name, {_RATE}
FROM rf LEFT JOIN sr ON rf.statefip = sr.statefip GROUP BY 1, 2"""

_ALL_VARS = ["YEAR", "MONTH", "SERIAL", "PERNUM", "CPSID", "CPSIDP", "EMPSTAT", "IND", "SEX", "MARST",
             "HISPAN", "RACE", "AGE", "REGION", "METRO", "EDUC99", "FAMINC", "LABFORCE", "WKSTAT",
             "WHYUNEMP", "HRHHID", "HRHHID2", "WTFINL"]

# Distinct people, households and months of the labour-force table, in DuckDB.
DISTINCT_RESPONDENTS_SQL = "WITH " + demographic_sql(_ALL_VARS) + """
SELECT count(*) AS records,
       count(DISTINCT CASE WHEN cpsidp > 0 THEN cpsidp END) AS people,
       count(DISTINCT CASE WHEN cpsid > 0 THEN cpsid END) AS households,
       count(DISTINCT (year, month)) AS months
FROM demo d JOIN industry_names i ON d.ind = i.ind
WHERE d.empstat BETWEEN 10 AND 29"""

# Person recodes of every record, in DuckDB.
PERSON_RECODES_SQL = "WITH " + demographic_sql(_ALL_VARS) + """
SELECT year, month, serial, pernum,
  CASE WHEN sex = 1 THEN 'male' WHEN sex = 2 THEN 'female' END AS sex_label,
  CASE WHEN marst = 1 THEN 'Married' WHEN marst IS NOT NULL THEN 'Single' END AS marital,
  CASE WHEN hispan IS NULL THEN NULL WHEN hispan <> 0 THEN 'Latino'
    WHEN race = 100 THEN 'White' WHEN race = 200 THEN 'Black' WHEN race = 300 THEN 'AmericanIndian'
    WHEN race BETWEEN 650 AND 652 THEN 'Asian' ELSE 'MixedRace' END AS race_ethnicity,
  CASE WHEN age < 20 THEN 'under20' WHEN age BETWEEN 20 AND 29 THEN '20to29'
    WHEN age BETWEEN 30 AND 39 THEN '30to39' WHEN age BETWEEN 40 AND 49 THEN '40to49'
    WHEN age BETWEEN 50 AND 59 THEN '50to59' WHEN age BETWEEN 60 AND 65 THEN '60to65'
    WHEN age > 65 THEN 'RetirementAge' END AS age_group
FROM demo"""

# Place and income recodes of every record, in DuckDB.
PLACE_INCOME_RECODES_SQL = "WITH " + demographic_sql(_ALL_VARS) + """
SELECT year, month, serial, pernum,
  CASE WHEN region BETWEEN 11 AND 12 THEN 'Northeast' WHEN region BETWEEN 21 AND 22 THEN 'Midwest'
    WHEN region BETWEEN 31 AND 33 THEN 'South' WHEN region BETWEEN 41 AND 42 THEN 'West'
    WHEN region = 97 THEN 'Unknown' END AS census_region,
  CASE WHEN metro IN (0, 4) THEN 'Other' WHEN metro = 1 THEN 'Rural' WHEN metro = 2 THEN 'CityCenter'
    WHEN metro = 3 THEN 'Suburb' END AS metro_status,
  CASE WHEN educ99 = 0 THEN 'Unknown' WHEN educ99 BETWEEN 1 AND 9 THEN 'NoDiploma'
    WHEN educ99 = 10 THEN 'HighSchoolDiploma' WHEN educ99 = 11 THEN 'SomeCollege'
    WHEN educ99 BETWEEN 12 AND 14 THEN 'AssociateDegree' WHEN educ99 = 15 THEN 'Bachelors'
    WHEN educ99 = 16 THEN 'Masters' WHEN educ99 > 16 THEN 'PhDProfessional' END AS education,
  CASE WHEN faminc <= 600 THEN '<$25k_FPL_Familyof4' WHEN faminc BETWEEN 601 AND 740 THEN '25k-50K'
    WHEN faminc BETWEEN 741 AND 830 THEN '50k-75k' WHEN faminc BETWEEN 831 AND 841 THEN '75k-100k'
    WHEN faminc = 842 THEN '100k - 150k' WHEN faminc = 843 THEN '150k+' WHEN faminc = 999 THEN 'NA'
    END AS family_income
FROM demo"""

# Status recodes of every record, in DuckDB.
STATUS_RECODES_SQL = "WITH " + demographic_sql(_ALL_VARS) + """
SELECT year, month, serial, pernum,
  CASE WHEN empstat <= 1 OR empstat >= 30 THEN 'Other' WHEN empstat BETWEEN 10 AND 19 THEN '1'
    WHEN empstat BETWEEN 20 AND 29 THEN '0' END AS employment_status,
  CASE WHEN empstat IS NULL THEN NULL WHEN empstat BETWEEN 10 AND 19 THEN 1 ELSE 0 END AS employed,
  CASE WHEN empstat IS NULL THEN NULL WHEN empstat BETWEEN 20 AND 22 THEN 1 ELSE 0 END AS unemployed,
  CASE WHEN labforce = 0 THEN 'Military' WHEN labforce = 1 THEN '0' WHEN labforce = 2 THEN '1' END AS labor_force,
  CASE WHEN wkstat IN (11, 14, 15) THEN 'FullTime' WHEN wkstat IN (12, 20, 21, 22, 40, 41) THEN 'PartTime'
    WHEN wkstat = 13 THEN 'FullTimeNoWork' WHEN wkstat = 42 THEN 'PartTimeNoWork'
    WHEN wkstat = 50 THEN 'NoWorkSeekingFullTime' WHEN wkstat = 60 THEN 'NoWorkSeekingPartTime'
    WHEN wkstat = 99 THEN 'MilitaryNoLaborForce' END AS work_status,
  CASE WHEN whyunemp <= 3 THEN 'LostJob' WHEN whyunemp = 4 THEN 'Quit' WHEN whyunemp = 5 THEN 'ReEnterLaborForce'
    WHEN whyunemp = 6 THEN 'FirstJob' END AS unemployment_reason,
  CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
    WHEN make_date(year, month, 1) = DATE '2020-03-01' THEN 'Covid'
    WHEN make_date(year, month, 1) > DATE '2020-03-01' THEN 'Post_Covid' END AS period_type,
  coalesce(CAST(hrhhid AS VARCHAR), 'NA') || '_' || coalesce(CAST(hrhhid2 AS VARCHAR), 'NA') AS hhid
FROM demo"""

# Weighted income bracket shares per period, in DuckDB.
INCOME_BRACKET_SHARES_SQL = "WITH " + demographic_sql(_ALL_VARS) + """,
g AS (
  SELECT CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
      WHEN make_date(year, month, 1) = DATE '2020-03-01' THEN 'Covid' ELSE 'Post_Covid' END AS period_type,
    CASE WHEN faminc <= 600 THEN '<$25k_FPL_Familyof4' WHEN faminc BETWEEN 601 AND 740 THEN '25k-50K'
      WHEN faminc BETWEEN 741 AND 830 THEN '50k-75k' WHEN faminc BETWEEN 831 AND 841 THEN '75k-100k'
      WHEN faminc = 842 THEN '100k - 150k' WHEN faminc = 843 THEN '150k+' WHEN faminc = 999 THEN 'NA'
      END AS family_income, wtfinl
  FROM demo WHERE empstat BETWEEN 10 AND 29 AND wtfinl IS NOT NULL
)
SELECT period_type, family_income,
  sum(wtfinl) / sum(sum(wtfinl)) OVER (PARTITION BY period_type) AS share, count(*) AS records
FROM g GROUP BY 1, 2"""

# Numbered levels of the text recodes, in DuckDB.
FACTOR_LEVEL_CODES_SQL = f"""
WITH p AS ({PERSON_RECODES_SQL}),
q AS ({PLACE_INCOME_RECODES_SQL}),
s AS ({STATUS_RECODES_SQL}),
long AS (
  SELECT "column", value FROM p
    UNPIVOT (value FOR "column" IN (sex_label, marital, race_ethnicity, age_group))
  UNION ALL
  SELECT "column", value FROM q
    UNPIVOT (value FOR "column" IN (census_region, metro_status, education, family_income))
  UNION ALL
  SELECT "column", value FROM s
    UNPIVOT (value FOR "column" IN (employment_status, labor_force, work_status, unemployment_reason, period_type))
),
c AS (SELECT "column", value, count(*) AS n FROM long GROUP BY 1, 2)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) AS INT) AS level, n
FROM c"""

# Weighted rate and employed share per period and industry, in DuckDB.
WEIGHTED_RATE_BY_PERIOD_INDUSTRY_SQL = "WITH " + demographic_sql(["YEAR", "MONTH", "EMPSTAT", "IND", "WTFINL"]) + """
SELECT CASE WHEN make_date(d.year, d.month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
    WHEN make_date(d.year, d.month, 1) = DATE '2020-03-01' THEN 'Covid'
    WHEN make_date(d.year, d.month, 1) > DATE '2020-03-01' THEN 'Post_Covid' END AS period_type,
  i.indname,
  1 - sum(CASE WHEN wtfinl IS NOT NULL THEN wtfinl * (CASE WHEN empstat BETWEEN 10 AND 19 THEN 1 ELSE 0 END) END)
    / nullif(sum(wtfinl), 0) AS unemployment_rate,
  avg(CASE WHEN empstat BETWEEN 10 AND 19 THEN 1.0 ELSE 0.0 END) AS employed_share,
  count(*) AS records
FROM demo d JOIN industry_names i ON d.ind = i.ind
WHERE d.empstat BETWEEN 10 AND 29
GROUP BY 1, 2"""
