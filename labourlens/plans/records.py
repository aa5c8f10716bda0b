"""Survey records over their deliveries and over time: how revisions moved
the rates, which records contradict themselves, and the same people a year
apart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import month_date
from ..operators.versions import PERSON_MONTH, current_records
from ..session import dataset_folder
from ..sources.tables import Tables
from .oracle import CURRENT_RECORDS_CTE

KEY = list(PERSON_MONTH)

# ------------------------------------------------------------------ vintages

# Weights as exact decimals, so that a weight taken out again leaves nothing behind.
EXACT = "decimal(28,10)"


def rate_vintages_frame(persons: DataFrame) -> DataFrame:
    """Unemployment rate per survey month as known at the end of every delivery month.

    A version counts from its own delivery month on and takes its
    predecessor out, so each person-month adds signed changes to the months
    in which it was delivered.  Running sums of these changes give every
    vintage; no version is ever joined to the vintages it is valid in.
    """
    latest = F.max_by(F.struct("empstat", "wtfinl"), "release_ts")
    versions = persons.groupBy(*KEY, F.trunc("release_ts", "month").alias("vintage")).agg(latest.alias("now"))
    versions = versions.withColumn("before", F.lag("now").over(Window.partitionBy(*KEY).orderBy("vintage")))

    def amounts(version: str) -> dict[str, Column]:
        status, weight = F.col(f"{version}.empstat"), F.col(f"{version}.wtfinl").cast(EXACT)
        known = F.coalesce(status.between(10, 29), F.lit(False))
        return {"records": known.cast("long"), "weight": F.when(known, weight),
                "unemployed": F.when(status.between(20, 29), weight)}

    now, before = amounts("now"), amounts("before")
    nothing = F.lit(0).cast(EXACT)
    changes = versions.groupBy(month_date().alias("survey_date"), "vintage").agg(
        *[F.sum(F.coalesce(now[c], nothing) - F.coalesce(before[c], nothing)).alias(c) for c in now])

    # One row per survey and delivery month from here on.  Every survey month gets a row for every delivery month.
    months = F.collect_set("vintage").over(Window.partitionBy(F.lit(1)))
    unchanged = changes.withColumn("months", months).dropDuplicates(["survey_date"]) \
        .select("survey_date", F.explode("months").alias("vintage"), *[nothing.alias(c) for c in now])
    so_far = Window.partitionBy("survey_date").orderBy("vintage").rowsBetween(Window.unboundedPreceding, 0)
    known = changes.union(unchanged).groupBy("survey_date", "vintage").agg(*[F.sum(c).alias(c) for c in now]) \
        .withColumns({c: F.sum(c).over(so_far) for c in now}).where("records > 0")
    rate = F.try_divide(F.col("unemployed").cast("double"), F.col("weight").cast("double"))
    return known.withColumn("rate", rate).select(
        "survey_date", "vintage", "rate", (F.col("rate") - F.first("rate").over(so_far)).alias("revision"),
        F.col("records").cast("long").alias("records"))


def rate_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey month's weighted unemployment rate as it was known at the
    end of each delivery month, and how far later deliveries moved it."""
    return rate_vintages_frame(Tables(spark, data_dir).persons)


# ------------------------------------------------------------------ contradictions

def consistency_rules() -> dict[str, Column]:
    """Per code column: whether it agrees with ``empstat``; null if either is missing."""
    status = F.col("empstat")
    unemployed = status.between(20, 29)
    expected = F.when(status.between(10, 29), 2).when(status.between(30, 39), 1).when(status.between(0, 9), 0)
    return {"labforce": F.col("labforce") == expected,
            "whyunemp": F.when(unemployed, F.col("whyunemp").between(1, 6)).otherwise(F.col("whyunemp") == 0),
            "durunemp": unemployed == (F.col("durunemp") != 999),
            "wkstat": unemployed == F.col("wkstat").isin(50, 60)}


def judged_codes(current: DataFrame) -> DataFrame:
    """One row per record and rule that can be judged: its ``code`` and whether the rule is ``broken``."""
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("code"), F.when(F.col("empstat").isNotNull(), ~agrees).alias("broken"))
        for name, agrees in consistency_rules().items()]))
    return current.select(*KEY, "empstat", rules.alias("judged")).select(*KEY, "empstat", "judged.*").where("broken IS NOT NULL")


def inconsistent_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current records whose labour-force codes contradict each other, one
    row per record and broken rule.

    All rules are judged in one pass.  Beside the broken records the job
    writes how many were checked and broken per survey month and rule; a
    record that lacks one of the two codes is not checked.  A rerun replaces
    both tables.
    """
    out = (out_dir or dataset_folder(spark, data_dir)) + "/inconsistent_records"
    judged = judged_codes(current_records(Tables(spark, data_dir).persons)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged.groupBy("year", "month", "rule").agg(F.count(F.lit(1)).alias("checked"), F.count_if("broken").alias("broken")) \
            .write.mode("overwrite").parquet(out + "_counts")
        broken = judged.where("broken").select(*KEY, "rule", "empstat", "code")
        broken.write.mode("overwrite").parquet(out)
    finally:
        judged.unpersist()
    return spark.read.schema(broken.schema).parquet(out)


# ------------------------------------------------------------------ a year apart

def status(empstat: Column) -> Column:
    """'E' employed, 'U' unemployed, 'N' not in the labour force."""
    return F.when(empstat.between(10, 19), "E").when(empstat.between(20, 29), "U").when(empstat.between(30, 39), "N")


def year_links(current: DataFrame) -> DataFrame:
    """Each person's record of a month with the one exactly twelve months before.

    People with several records in a month are left out of that month.
    ``reason`` says why a link can't be the same person (null if it can), and
    ``total`` is the weight of all records of the later month.  Identifiers
    are reduced to one row per month before they meet, so a repeated one
    stays small.
    """
    values = F.struct("wtfinl", "empstat", "ind", "sex", "race", "age")
    # Only months can be joined with their totals.  As both sides drop other records here, they read the same shuffles.
    dated = F.col("year").isNotNull() & F.col("month").isNotNull()
    people = current.where(dated & (F.col("cpsidp") > 0) & F.col("empstat").between(10, 39)) \
        .groupBy("cpsidp", "year", "month").agg(F.count(F.lit(1)).alias("n"), F.min(values).alias("now")).where("n = 1")
    a_year = Window.partitionBy("cpsidp").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    # One row per survey month, however many people there are; so are the factors below.
    totals = people.groupBy("year", "month").agg(F.sum("now.wtfinl").alias("total"))
    older = F.col("now.age") - F.col("then.age")
    reasons = [F.when(F.col("now.sex") != F.col("then.sex"), "sex differs"), F.when(F.col("now.race") != F.col("then.race"), "race differs"),
               F.when(older < 0, "age falls"), F.when(older > 2, "age rises by more than 2")]
    return people.withColumn("then", F.first("now").over(a_year)).where("then IS NOT NULL").join(F.broadcast(totals), ["year", "month"]).select(
        "cpsidp", month_date().alias("date"), status(F.col("then.empstat")).alias("from_status"), status(F.col("now.empstat")).alias("to_status"),
        F.col("then.ind").alias("from_ind"), F.col("now.ind").alias("to_ind"), F.col("now.wtfinl").alias("wtfinl"), "total",
        F.nullif(F.concat_ws(", ", *reasons), F.lit("")).alias("reason"))


def year_apart_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """People seen in two records twelve months apart, with weights that make
    each month's pairs stand for all of its people.

    Links whose sex, race or age contradict each other go to a quarantine
    with the reason.  A rerun replaces the written tables.
    """
    out = (out_dir or dataset_folder(spark, data_dir)) + "/year_apart_links"
    links = year_links(current_records(Tables(spark, data_dir).persons))
    links.write.mode("overwrite").parquet(out)
    links = spark.read.schema(links.schema).parquet(out)
    links.where("reason IS NOT NULL").drop("total").write.mode("overwrite").parquet(out + "_quarantine")
    pairs = links.where("reason IS NULL")
    factors = pairs.groupBy("date").agg(F.try_divide(F.max("total"), F.sum("wtfinl")).alias("factor"))
    return pairs.join(F.broadcast(factors), "date").select("cpsidp", "date", "from_status", "to_status", "from_ind", "to_ind",
                                                           (F.col("wtfinl") * F.col("factor")).alias("panel_weight"))


# Reference SQL (DuckDB) --------------------------------------------------

# Rates per vintage from every version joined to every vintage it is known in, in DuckDB.
RATE_VINTAGES_SQL = """
WITH v AS (SELECT DISTINCT CAST(date_trunc('month', release_ts) AS DATE) AS vintage FROM survey_persons),
k AS (SELECT vintage, p.*, row_number() OVER (PARTITION BY vintage, year, month, serial, pernum ORDER BY release_ts DESC) AS rn
      FROM survey_persons p JOIN v ON p.release_ts < v.vintage + INTERVAL 1 MONTH),
r AS (SELECT make_date(year, month, 1) AS survey_date, vintage, count(*) AS records,
        sum(CASE WHEN empstat >= 20 THEN wtfinl WHEN wtfinl IS NOT NULL THEN 0 END) / nullif(sum(wtfinl), 0) AS rate
      FROM k WHERE rn = 1 AND empstat BETWEEN 10 AND 29 GROUP BY 1, 2)
SELECT survey_date, vintage, rate, rate - first_value(rate) OVER (PARTITION BY survey_date ORDER BY vintage) AS revision, records
FROM r"""

# Records that break a rule, one rule after the other, in DuckDB.
INCONSISTENT_RECORDS_SQL = "WITH " + CURRENT_RECORDS_CTE + """
SELECT year, month, serial, pernum, 'labforce' AS rule, empstat, labforce AS code FROM current
WHERE (empstat BETWEEN 10 AND 29 AND labforce <> 2) OR (empstat BETWEEN 30 AND 39 AND labforce <> 1) OR (empstat BETWEEN 0 AND 9 AND labforce <> 0)
UNION ALL SELECT year, month, serial, pernum, 'whyunemp', empstat, whyunemp FROM current
WHERE (empstat BETWEEN 20 AND 29 AND whyunemp NOT BETWEEN 1 AND 6) OR (empstat NOT BETWEEN 20 AND 29 AND whyunemp <> 0)
UNION ALL SELECT year, month, serial, pernum, 'durunemp', empstat, durunemp FROM current
WHERE (empstat BETWEEN 20 AND 29 AND durunemp = 999) OR (empstat NOT BETWEEN 20 AND 29 AND durunemp <> 999)
UNION ALL SELECT year, month, serial, pernum, 'wkstat', empstat, wkstat FROM current
WHERE (empstat BETWEEN 20 AND 29 AND wkstat NOT IN (50, 60)) OR (empstat NOT BETWEEN 20 AND 29 AND wkstat IN (50, 60))"""

# People a year apart by a self-join, in DuckDB.
YEAR_APART_PANEL_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
k AS (SELECT *, make_date(year, month, 1) AS date, count(*) OVER (PARTITION BY cpsidp, year, month) AS n,
        CASE WHEN empstat < 20 THEN 'E' WHEN empstat < 30 THEN 'U' ELSE 'N' END AS status
      FROM current WHERE cpsidp > 0 AND empstat BETWEEN 10 AND 39),
p AS (SELECT * FROM k WHERE n = 1),
t AS (SELECT date, sum(wtfinl) AS total FROM p GROUP BY 1),
j AS (SELECT b.cpsidp, b.date, a.status AS from_status, b.status AS to_status, a.ind AS from_ind, b.ind AS to_ind, b.wtfinl
      FROM p a JOIN p b ON a.cpsidp = b.cpsidp AND b.date = a.date + INTERVAL 12 MONTH
      WHERE coalesce(a.sex = b.sex, true) AND coalesce(a.race = b.race, true) AND coalesce(b.age - a.age BETWEEN 0 AND 2, true))
SELECT cpsidp, date, from_status, to_status, from_ind, to_ind,
  wtfinl * total / nullif(sum(wtfinl) OVER (PARTITION BY date), 0) AS panel_weight
FROM j JOIN t USING (date)"""
