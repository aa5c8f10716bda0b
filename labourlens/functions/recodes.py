"""Survey recodes: code columns into named categories.

The boundaries are the survey's published coding as used by the analyses;
each rule list is data (``(rule, label)`` pairs, first match wins) and is
turned into one ``CASE WHEN`` chain by :func:`labourlens.functions.scalar.recode`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scalar import ColumnOrName, between, col, composite_key, flag, recode

# The pandemic cut-off month: March 2020.
COVID_START = _dt.date(2020, 3, 1)

# Industry name of the retail sector in the industry lookup.
RETAIL_NAME = "Retail Trade"
MILITARY_NAME = "Military"

# Code ranges that define "retail" in the different analyses.
RETAIL_OCC_RANGE = (4700, 5790)  # occupation codes (occ2010)
RETAIL_IND_RANGE = (4670, 5790)  # industry codes (ind)

# Sex codes: 1 male, 2 female.
SEX_RULES = [(("eq", 1), "male"), (("eq", 2), "female")]

# Age bands, first match wins (65 falls in 60to65).
AGE_RULES = [
    (("lt", 20), "under20"),
    (("range", 20, 29), "20to29"),
    (("range", 30, 39), "30to39"),
    (("range", 40, 49), "40to49"),
    (("range", 50, 59), "50to59"),
    (("range", 60, 65), "60to65"),
    (("gt", 65), "RetirementAge"),
]

# Census region and division codes of the region column.
REGION_RULES = [
    (("range", 11, 12), "Northeast"),
    (("range", 21, 22), "Midwest"),
    (("range", 31, 33), "South"),
    (("range", 41, 42), "West"),
    (("eq", 97), "Unknown"),
]

# Metropolitan status codes.
METRO_RULES = [
    (("in", [0, 4]), "Other"),
    (("eq", 1), "Rural"),
    (("eq", 2), "CityCenter"),
    (("eq", 3), "Suburb"),
]

# Educational attainment (educ99).
EDUCATION_RULES = [
    (("eq", 0), "Unknown"),
    (("range", 1, 9), "NoDiploma"),
    (("eq", 10), "HighSchoolDiploma"),
    (("eq", 11), "SomeCollege"),
    (("range", 12, 14), "AssociateDegree"),
    (("eq", 15), "Bachelors"),
    (("eq", 16), "Masters"),
    (("gt", 16), "PhDProfessional"),
]

# Family income brackets (faminc); 999 is the text "NA", 844-998 stay null.
INCOME_RULES = [
    (("le", 600), "<$25k_FPL_Familyof4"),
    (("range", 601, 740), "25k-50K"),
    (("range", 741, 830), "50k-75k"),
    (("range", 831, 841), "75k-100k"),
    (("eq", 842), "100k - 150k"),
    (("eq", 843), "150k+"),
    (("eq", 999), "NA"),
]

# Employment status (empstat): armed forces / not in labour force, employed, unemployed.
EMPLOYMENT_STATUS_RULES = [
    (("le", 1), "Other"),
    (("ge", 30), "Other"),
    (("range", 10, 19), "1"),
    (("range", 20, 29), "0"),
]

# Labour force (labforce).
LABOR_FORCE_RULES = [(("eq", 0), "Military"), (("eq", 1), "0"), (("eq", 2), "1")]

# Full- or part-time work status (wkstat).
WORK_STATUS_RULES = [
    (("in", [11, 14, 15]), "FullTime"),
    (("in", [12, 20, 21, 22, 40, 41]), "PartTime"),
    (("eq", 13), "FullTimeNoWork"),
    (("eq", 42), "PartTimeNoWork"),
    (("eq", 50), "NoWorkSeekingFullTime"),
    (("eq", 60), "NoWorkSeekingPartTime"),
    (("eq", 99), "MilitaryNoLaborForce"),
]

# Reason for unemployment (whyunemp); 0 falls in LostJob, so Military never fires.
UNEMPLOYMENT_REASON_RULES = [
    (("le", 3), "LostJob"),
    (("eq", 4), "Quit"),
    (("eq", 5), "ReEnterLaborForce"),
    (("eq", 6), "FirstJob"),
    (("eq", 0), "Military"),
]

# Labels of the job-loss reasons 1-3.
JOB_LOSS_REASON_LABELS = {1: "Laid Off", 2: "Other", 3: "Temporary Employment"}

# Labels of the pandemic attribution codes after mapping 99/null to 0.
ATTRIBUTION_LABELS = {0: "Not Recorded", 1: "Not Related", 2: "COVID Related"}


def label_map(c: ColumnOrName, labels: dict) -> Column:
    return recode(c, [(("eq", k), v) for k, v in labels.items()])


def sex_label(sex: ColumnOrName = "sex") -> Column:
    return recode(sex, SEX_RULES)


def marital_status(marst: ColumnOrName = "marst") -> Column:
    """1 Married; any other non-null code Single."""
    m = col(marst)
    return F.when(m == 1, "Married").when(m.isNotNull(), "Single")


def race_ethnicity(hispan: ColumnOrName = "hispan", race: ColumnOrName = "race") -> Column:
    """Hispanic origin first, then race; null hispan gives null."""
    h, r = col(hispan), col(race)
    by_race = recode(r, [(("eq", 100), "White"), (("eq", 200), "Black"),
                         (("eq", 300), "AmericanIndian"), (("range", 650, 652), "Asian")],
                     default="MixedRace")
    return F.when(h.isNull(), F.lit(None).cast("string")).when(h != 0, "Latino").otherwise(by_race)


def age_group(age: ColumnOrName = "age") -> Column:
    return recode(age, AGE_RULES)


def census_region(region: ColumnOrName = "region") -> Column:
    return recode(region, REGION_RULES)


def metro_status(metro: ColumnOrName = "metro") -> Column:
    return recode(metro, METRO_RULES)


def education(educ: ColumnOrName = "educ99") -> Column:
    return recode(educ, EDUCATION_RULES)


def family_income(faminc: ColumnOrName = "faminc") -> Column:
    return recode(faminc, INCOME_RULES)


def employment_status(empstat: ColumnOrName = "empstat") -> Column:
    return recode(empstat, EMPLOYMENT_STATUS_RULES)


def is_employed(empstat: ColumnOrName = "empstat") -> Column:
    """1 for employed codes 10-19, 0 for other known codes, null for null."""
    e = col(empstat)
    return F.when(e.isNotNull(), e.between(10, 19).cast("int"))


def is_unemployed(empstat: ColumnOrName = "empstat", hi: int = 22) -> Column:
    """1 for unemployed codes 20-``hi``, 0 for other known codes, null for null."""
    e = col(empstat)
    return F.when(e.isNotNull(), e.between(20, hi).cast("int"))


def labor_force(labforce: ColumnOrName = "labforce") -> Column:
    return recode(labforce, LABOR_FORCE_RULES)


def work_status(wkstat: ColumnOrName = "wkstat") -> Column:
    return recode(wkstat, WORK_STATUS_RULES)


def unemployment_reason(whyunemp: ColumnOrName = "whyunemp") -> Column:
    return recode(whyunemp, UNEMPLOYMENT_REASON_RULES)


def period_type(date: ColumnOrName = "survey_date") -> Column:
    """Pre_Covid before March 2020, Covid for March 2020, Post_Covid after."""
    d = col(date)
    start = F.lit(COVID_START)
    return F.when(d < start, "Pre_Covid").when(d == start, "Covid").when(d > start, "Post_Covid")


def covid_active(date: ColumnOrName = "survey_date") -> Column:
    """1 from March 2020 on (March included), else 0."""
    return flag(col(date) >= F.lit(COVID_START))


def post_covid(date: ColumnOrName = "survey_date") -> Column:
    """1 strictly after March 2020 (March is 0), else 0."""
    return flag(col(date) > F.lit(COVID_START))


def industry_category(indname: ColumnOrName = "indname", other: str = "Non-Retail") -> Column:
    """'Retail' for the retail sector name, ``other`` for any other name,
    null when the name is null."""
    n = col(indname)
    return F.when(n == RETAIL_NAME, "Retail").when(n.isNotNull(), other)


def retail_by_code(ind: ColumnOrName = "ind") -> Column:
    """True for the retail industry code range; null never matches."""
    return between(ind, *RETAIL_IND_RANGE)


def retail_by_occupation(occ: ColumnOrName = "occ2010") -> Column:
    return between(occ, *RETAIL_OCC_RANGE)


def household_key(a: ColumnOrName = "hrhhid", b: ColumnOrName = "hrhhid2") -> Column:
    return composite_key(a, b)


def job_loss_flags(whyunemp: ColumnOrName = "whyunemp") -> dict[str, Column]:
    w = col(whyunemp)
    return {"layoff": flag(w == 1), "other_type_loss": flag(w == 2), "temp_emp": flag(w == 3)}


def covid_impact_flags(covidunaw: ColumnOrName = "covidunaw", yes_code: int = 1) -> dict[str, Column]:
    yes = flag(col(covidunaw) == yes_code)
    return {"covid_impact_yes": yes, "covid_impact_no": (F.lit(1) - yes).cast("int")}
