"""Industries compared: what their people earn, how sure the gap between
retail and the others is, and which of them made unemployment rise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import recodes as R
from ..functions.scalar import month_date
from ..operators.joins import join_lookup
from ..operators.quantiles import weighted_quantile
from ..sources.tables import Tables
from . import demographic as D
from .oracle import demographic_sql

# ------------------------------------------------------------------ earnings

NO_EARNINGS = 9999.99  # weekly earnings of people who aren't asked for them


def earnings_frame(records: DataFrame, industries: DataFrame) -> DataFrame:
    """Earners, mean and median weekly earnings and share of all earnings per period and industry."""
    earners = records.where(F.col("empstat").between(10, 19) & (F.col("earnwt") > 0) & (F.col("earnweek") != NO_EARNINGS))
    earners = join_lookup(earners, industries.select("ind", "indname"), "ind", how="inner") \
        .select(R.period_type(month_date()).alias("period_type"), "indname", "earnweek", "earnwt")
    groups = ["period_type", "indname"]
    sums = earners.groupBy(*groups).agg(F.count(F.lit(1)).alias("earners"), F.sum(F.col("earnwt") * F.col("earnweek")).alias("paid"),
                                        F.sum("earnwt").alias("weight"))
    medians = weighted_quantile(earners, "earnweek", "earnwt", groups, name="median_weekly")
    return sums.join(medians, groups).select(
        *groups, "earners", (F.col("paid") / F.col("weight")).alias("mean_weekly"), "median_weekly",
        F.try_divide("paid", F.sum("paid").over(Window.partitionBy("period_type"))).alias("earnings_share"))


def earnings_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted weekly earnings per industry and survey period, and each
    industry's share of all that is earned."""
    return earnings_frame(D.demographic_records(spark, data_dir), Tables(spark, data_dir).industries)


# ------------------------------------------------------------------ sampling error of the gap

GROUPS = {"Retail": "r", "Other": "o"}


def gap_confidence_frame(labour_force: DataFrame) -> DataFrame:
    """Monthly rates of retail and other industries and their gap, each with a household-clustered error.

    A rate is a ratio of weighted sums, so its error follows from the
    linearised contribution of every household.  People of one household are
    not independent; they are summed before the squares are.
    """
    retail = F.col("indname") == R.RETAIL_NAME
    unemployed = F.when(F.col("empstat").between(20, 29), F.col("wtfinl")).otherwise(0.0)
    parts = []
    for name, test in (("r", retail), ("o", ~retail)):
        parts += [F.sum(F.when(test, F.col("wtfinl")).otherwise(0.0)).alias(f"w_{name}"), F.sum(F.when(test, unemployed).otherwise(0.0)).alias(f"u_{name}")]
    households = labour_force.where(F.col("wtfinl") > 0).groupBy("date", "serial").agg(*parts)
    months = households.groupBy(F.col("date").alias("month")).agg(
        *[F.sum(f"w_{g}").alias(f"all_{g}") for g in GROUPS.values()],
        *[F.try_divide(F.sum(f"u_{g}"), F.sum(f"w_{g}")).alias(f"rate_{g}") for g in GROUPS.values()])
    linear = {g: F.try_divide(F.col(f"u_{g}") - F.col(f"rate_{g}") * F.col(f"w_{g}"), F.col(f"all_{g}")) for g in GROUPS.values()}
    measures = {**{name: (F.col(f"rate_{g}"), linear[g]) for name, g in GROUPS.items()},
                "gap": (F.col("rate_r") - F.col("rate_o"), linear["r"] - linear["o"])}
    sums = households.join(months, F.col("date") == F.col("month")).groupBy("date").agg(
        F.count(F.lit(1)).alias("households"),
        F.array(*[F.struct(F.lit(name).alias("measure"), F.max(estimate).alias("estimate"), F.sum(z * z).alias("squares"))
                  for name, (estimate, z) in measures.items()]).alias("measures"))
    n = F.col("households")
    out = sums.select("date", "households", F.explode("measures").alias("m")).select("date", "households", "m.*") \
        .where("estimate IS NOT NULL").withColumn("std_error", F.when(n > 1, F.sqrt(n / (n - 1) * F.col("squares"))))
    return out.select("date", "measure", "estimate", "std_error", (F.col("estimate") - 1.96 * F.col("std_error")).alias("conf_low"),
                      (F.col("estimate") + 1.96 * F.col("std_error")).alias("conf_high"), "households")


def retail_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unemployment rates of retail and other industries and the gap
    between them, with errors that tell a real gap from sampling noise."""
    return gap_confidence_frame(D.rate_frame(spark, data_dir))


# ------------------------------------------------------------------ who made unemployment rise

def unemployment_change_frame(labour_force: DataFrame) -> DataFrame:
    """The rise after March 2020 split exactly into every industry's own rate change and the shift between industries."""
    weight, jobless = F.col("wtfinl"), F.col("empstat").between(20, 29)
    periods = {"pre": F.col("date") < F.lit(R.COVID_START), "post": F.col("date") > F.lit(R.COVID_START)}
    industries = labour_force.groupBy("indname").agg(*[x for name, test in periods.items() for x in (
        F.coalesce(F.sum(F.when(test, weight)), F.lit(0.0)).alias(f"w_{name}"),
        F.coalesce(F.sum(F.when(test & jobless, weight)), F.lit(0.0)).alias(f"u_{name}"))])
    every = Window.partitionBy(F.lit(1))  # one row per industry
    overall = {}
    for name in periods:
        total = F.sum(f"w_{name}").over(every)
        overall[name] = F.try_divide(F.sum(f"u_{name}").over(every), total)
        industries = industries.withColumns({
            f"share_{name}": F.coalesce(F.try_divide(f"w_{name}", total), F.lit(0.0)), f"overall_{name}": overall[name],
            f"rate_{name}": F.try_divide(f"u_{name}", f"w_{name}")})
    # An industry without people in a period keeps its other rate: its change is one of size alone.
    pre, post = F.coalesce("rate_pre", "rate_post"), F.coalesce("rate_post", "rate_pre")
    both = F.col("overall_pre").isNotNull() & F.col("overall_post").isNotNull()
    return industries.where("w_pre > 0 OR w_post > 0").select(
        "indname", "share_pre", "share_post", "rate_pre", "rate_post",
        F.when(both, (F.col("share_pre") + F.col("share_post")) / 2 * (post - pre)).alias("rate_effect"),
        F.when(both, (F.col("share_post") - F.col("share_pre")) * ((pre + post) / 2 - (F.col("overall_pre") + F.col("overall_post")) / 2)).alias("mix_effect"))


def unemployment_change_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each industry's own unemployment, and the shift of workers
    between industries, added to the rise after March 2020."""
    return unemployment_change_frame(D.rate_frame(spark, data_dir))


# Reference SQL (DuckDB) --------------------------------------------------

# Earnings per period and industry with the median from a running sum, in DuckDB.
EARNINGS_BY_INDUSTRY_SQL = "WITH " + demographic_sql(["YEAR", "MONTH", "EMPSTAT", "IND", "EARNWT", "EARNWEEK"]) + """,
e AS (SELECT i.indname, earnweek, earnwt,
        CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
             WHEN make_date(year, month, 1) = DATE '2020-03-01' THEN 'Covid' ELSE 'Post_Covid' END AS period_type
      FROM demo JOIN industry_names i USING (ind) WHERE empstat BETWEEN 10 AND 19 AND earnwt > 0 AND earnweek <> 9999.99),
c AS (SELECT period_type, indname, earnweek, sum(CAST(earnwt AS DECIMAL(28, 4))) AS w FROM e GROUP BY 1, 2, 3),
r AS (SELECT *, sum(w) OVER (PARTITION BY period_type, indname ORDER BY earnweek) AS upto, sum(w) OVER (PARTITION BY period_type, indname) AS total FROM c),
m AS (SELECT period_type, indname, min(earnweek) AS median_weekly FROM r WHERE 2 * upto >= total GROUP BY 1, 2),
s AS (SELECT period_type, indname, count(*) AS earners, sum(earnwt * earnweek) AS paid, sum(earnwt) AS w FROM e GROUP BY 1, 2)
SELECT period_type, indname, earners, paid / w AS mean_weekly, median_weekly,
  paid / nullif(sum(paid) OVER (PARTITION BY period_type), 0) AS earnings_share
FROM s JOIN m USING (period_type, indname)"""

_LABOUR_FORCE = "WITH " + demographic_sql(["YEAR", "MONTH", "SERIAL", "WTFINL", "EMPSTAT", "IND"]) + """,
lf AS (SELECT make_date(year, month, 1) AS date, serial, wtfinl AS w, indname, CAST(empstat >= 20 AS INT) AS u
       FROM demo JOIN industry_names USING (ind) WHERE empstat BETWEEN 10 AND 29 AND indname <> 'Military')"""

# Rates and gap with the sum of squares over households, in DuckDB.
RETAIL_GAP_CONFIDENCE_SQL = _LABOUR_FORCE + """,
g AS (SELECT *, indname = 'Retail Trade' AS retail FROM lf WHERE w > 0),
t AS (SELECT date, retail, sum(w * u) / sum(w) AS r, sum(w) AS total FROM g GROUP BY 1, 2),
z AS (SELECT g.date, g.serial, g.retail, g.w * (g.u - t.r) / t.total AS z FROM g JOIN t USING (date, retail)),
h AS (SELECT date, count(DISTINCT serial) AS h FROM g GROUP BY 1),
m AS (SELECT date, CASE WHEN retail THEN 'Retail' ELSE 'Other' END AS measure, r AS estimate FROM t
      UNION ALL SELECT a.date, 'gap', a.r - b.r FROM t a JOIN t b USING (date) WHERE a.retail AND NOT b.retail),
q AS (SELECT date, measure, sum(z * z) AS squares FROM (
        SELECT date, serial, CASE WHEN retail THEN 'Retail' ELSE 'Other' END AS measure, sum(z) AS z FROM z GROUP BY 1, 2, 3
        UNION ALL SELECT date, serial, 'gap', sum(CASE WHEN retail THEN z ELSE -z END) FROM z GROUP BY 1, 2) GROUP BY 1, 2),
e AS (SELECT date, measure, estimate, CASE WHEN h > 1 THEN sqrt(h / (h - 1) * squares) END AS std_error, h
      FROM m JOIN q USING (date, measure) JOIN h USING (date))
SELECT date, measure, estimate, std_error, estimate - 1.96 * std_error AS conf_low, estimate + 1.96 * std_error AS conf_high, h AS households FROM e"""

# The rise split into rate and mix effects, in DuckDB.
UNEMPLOYMENT_CHANGE_BY_INDUSTRY_SQL = _LABOUR_FORCE + """,
p AS (SELECT *, date < DATE '2020-03-01' AS pre FROM lf WHERE date <> DATE '2020-03-01' AND w IS NOT NULL),
o AS (SELECT sum(w) FILTER (WHERE pre) AS w0, sum(w) FILTER (WHERE NOT pre) AS w1,
        sum(w * u) FILTER (WHERE pre) / nullif(w0, 0) AS r0, sum(w * u) FILTER (WHERE NOT pre) / nullif(w1, 0) AS r1 FROM p),
i AS (SELECT indname, coalesce(sum(w) FILTER (WHERE pre), 0) AS w0, coalesce(sum(w) FILTER (WHERE NOT pre), 0) AS w1,
        sum(w * u) FILTER (WHERE pre) / nullif(w0, 0) AS r0, sum(w * u) FILTER (WHERE NOT pre) / nullif(w1, 0) AS r1 FROM p GROUP BY 1),
s AS (SELECT indname, coalesce(i.w0 / nullif(o.w0, 0), 0) AS s0, coalesce(i.w1 / nullif(o.w1, 0), 0) AS s1, i.r0, i.r1,
        coalesce(i.r0, i.r1) AS f0, coalesce(i.r1, i.r0) AS f1, o.r0 AS all0, o.r1 AS all1 FROM i, o WHERE i.w0 > 0 OR i.w1 > 0)
SELECT indname, s0 AS share_pre, s1 AS share_post, r0 AS rate_pre, r1 AS rate_post,
  CASE WHEN all0 + all1 IS NOT NULL THEN (s0 + s1) / 2 * (f1 - f0) END AS rate_effect,
  (s1 - s0) * ((f0 + f1) / 2 - (all0 + all1) / 2) AS mix_effect FROM s"""
