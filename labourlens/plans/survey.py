"""Delivered survey records: ingest, delivery audit, revision history and
the monthly person-level indicators built on the current records.

Records arrive in delivery order, months late, re-delivered with
corrections and sometimes repeated exactly.  The current version of a
person-month is its latest ``release_ts``; every indicator here works on
those current records unless it audits the deliveries themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import recodes as R
from ..functions.scalar import format_id, month_date, year_month_key, zero_pad
from ..operators.aggregates import count_if, weighted_share
from ..operators.columns import sentinel_to_null
from ..operators.joins import bounded_broadcast, join_lookup
from ..operators.versions import PERSON_MONTH, current_records, with_delivery_count
from ..session import dataset_folder
from ..sources.tables import Tables
from ..sources.text import read_csv
from .oracle import CURRENT_RECORDS_CTE

KEY = list(PERSON_MONTH)
PERSON_COLUMNS = ["year", "month", "serial", "pernum", "cpsid", "cpsidp", "hwtfinl", "wtfinl", "asecflag",
                  "statefip", "region", "metro", "faminc", "hrhhid", "hrhhid2", "age", "sex", "race", "marst",
                  "hispan", "empstat", "labforce", "occ2010", "ind", "wkstat", "durunemp", "whyunemp",
                  "covidunaw", "educ99", "release_ts", "source_file"]


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_records(Tables(spark, data_dir).persons)


# ------------------------------------------------------------------ ingest

def invalid_reason() -> F.Column:
    """Why a delivered record cannot be loaded, or null when it is valid."""
    return (F.when(~F.coalesce(F.col("year").between(2019, 2021), F.lit(False)), "year out of range")
             .when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), "month out of range")
             .when(~F.coalesce(F.col("pernum") >= 1, F.lit(False)), "pernum below 1"))


def ingest_frames(persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(analysis table, quarantine) from delivered records."""
    checked = persons.withColumn("_reason", invalid_reason())
    quarantine = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    valid = with_delivery_count(checked.where(F.col("_reason").isNull()).drop("_reason"))
    table = valid.select(*PERSON_COLUMNS, month_date().alias("survey_date"), "n_deliveries")
    return table, quarantine


def ingest_survey_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table without writing it."""
    return ingest_frames(Tables(spark, data_dir).persons)[0]


def ingest_survey_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate delivered records, keep the latest revision of each
    person-month, quarantine invalid rows and write the table partitioned
    by year and month.  A rerun replaces the written table."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/survey_records"
    table, quarantine = ingest_frames(Tables(spark, data_dir).persons)
    quarantine.write.mode("overwrite").parquet(out + "_quarantine")
    table.sortWithinPartitions("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("year", "month").parquet(out)
    return spark.read.parquet(out).select(*table.columns)


# ------------------------------------------------------------------ audit

def delivery_audit_frame(persons: DataFrame) -> DataFrame:
    """Per survey month: delivered, revised, repeated and late rows.

    Three partial aggregations: identical rows (same key and release),
    person-months, then months.  Lateness is measured from the first day
    of the month after the survey month.
    """
    due = F.add_months(month_date(), 1)
    late = F.col("release_ts") >= F.date_add(due, 60).cast("timestamp")
    rows = persons.groupBy(*KEY, "release_ts").agg(
        F.count(F.lit(1)).alias("_rows"), count_if(late).alias("_late"),
        F.max(F.col("wtfinl").isNull().cast("int")).alias("_wnull"))
    pm = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_rows").alias("_rows"), F.sum("_late").alias("_late"),
        F.max_by("_wnull", "release_ts").alias("_wnull"),
        F.min("release_ts").alias("_first"), F.max("release_ts").alias("_last"))
    return pm.groupBy("year", "month").agg(
        F.sum("_rows").alias("delivered_rows"), F.count(F.lit(1)).alias("person_months"),
        count_if(F.col("_versions") > 1).alias("revised"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeated_rows"),
        F.sum("_late").alias("late_rows"), F.min("_first").alias("first_release"),
        F.max("_last").alias("last_release"), count_if(F.col("_wnull") == 1).alias("null_weight"))


def survey_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered, revised, repeated and late records per survey month."""
    return delivery_audit_frame(Tables(spark, data_dir).persons)


# ------------------------------------------------------------------ history

HISTORY_COLUMNS = ["year", "month", "serial", "pernum", "release_ts", "version", "valid_to", "is_current",
                   "empstat", "labforce", "wtfinl"]
DELIVERED = [*KEY, "release_ts", "empstat", "labforce", "wtfinl"]


def revision_history_frame(deliveries: DataFrame) -> DataFrame:
    """Every distinct delivered version of each person-month with the
    period in which it was current."""
    versions = deliveries.select(*DELIVERED) \
        .dropDuplicates([*KEY, "release_ts"])
    w = Window.partitionBy(*KEY).orderBy("release_ts")
    return (versions.withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("valid_to", F.lead("release_ts").over(w))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS))


def merge_revision_history(history: DataFrame, new_deliveries: DataFrame) -> DataFrame:
    """Merge a new delivery into a history: the previous current version of
    each delivered person-month is closed.  Versions already held change nothing."""
    return revision_history_frame(history.select(*DELIVERED).unionByName(new_deliveries.select(*DELIVERED)))


def keep_revision_history(deliveries: DataFrame, path: str) -> DataFrame:
    """Bring the history table at ``path`` up to date and return it.

    Only survey months with a delivery that the table does not hold are
    written again; a run without new deliveries changes nothing.
    """
    spark = deliveries.sparkSession
    schema = revision_history_frame(deliveries).schema

    def held() -> DataFrame:
        return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)

    rows = deliveries.select(*DELIVERED)
    try:
        history = held()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        version = [*KEY, "release_ts"]
        # EXCEPT compares null-safely, so records with a null key are known again too.
        months = deliveries.select(*version).subtract(history.select(*version)) \
            .select(F.col("year").alias("_y"), F.col("month").alias("_m")).distinct()
        touched = F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m"))
        rows = history.select(*DELIVERED).unionByName(rows).join(months, touched, "left_semi")
    # A month's rows come together before they are written, a large month's in several tasks.
    revision_history_frame(rows).hint("rebalance", "year", "month").sortWithinPartitions("year", "month").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)
    return held()


def survey_revision_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History of every delivered version of each person-month, kept in a
    table that each run extends by the deliveries it does not hold."""
    return keep_revision_history(Tables(spark, data_dir).persons,
                                 (out_dir or dataset_folder(spark, data_dir)) + "/revision_history")


# ------------------------------------------------------------------ cleaning and export

# Not-in-universe and missing codes per column.
SENTINELS = {"durunemp": [999], "wkstat": [99], "covidunaw": [99], "faminc": range(995, 1000), "whyunemp": [0]}


def sentinel_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with sentinel codes turned into nulls in named columns."""
    cur = current(spark, data_dir).select(*KEY, *SENTINELS)
    return sentinel_to_null(cur, SENTINELS)


def id_text_frame(cur: DataFrame) -> DataFrame:
    return cur.select(*KEY, format_id("cpsid").alias("cpsid_text"), format_id("cpsidp").alias("cpsidp_text"),
                      format_id("hrhhid").alias("hrhhid_text"), year_month_key().alias("ym_key"),
                      zero_pad("month", 2).alias("month_text"), month_date().alias("survey_date"))


ID_TEXT_SCHEMA = ("month int, serial bigint, pernum int, cpsid_text string, cpsidp_text string, "
                  "hrhhid_text string, ym_key int, month_text string, survey_date date, year int")


def id_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current records with plain-digit identifiers as headed CSV
    files, one folder per year, and return what was written."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/id_text_export"
    frame = id_text_frame(current(spark, data_dir))
    frame.sortWithinPartitions("year").write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("year").option("header", True).csv(out)
    return read_csv(spark, out, ID_TEXT_SCHEMA).select(*frame.columns)


def unmatched_industry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry codes of current records with no name in the lookup."""
    t = Tables(spark, data_dir)
    names = bounded_broadcast(t.industries.select("ind").distinct())
    cur = current_records(t.persons).select("ind", "empstat")
    missing = cur.join(names, cur.ind == names.ind, "left_anti")
    return missing.groupBy("ind").agg(F.count(F.lit(1)).alias("n"),
                                      count_if(F.col("empstat").between(10, 19)).alias("employed"))


def population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted population and labour force per state and month from the
    basic monthly records (supplement records left out)."""
    cur = current(spark, data_dir).where(~F.col("asecflag").eqNullSafe(1))
    return cur.groupBy(month_date().alias("date"), "statefip").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("wtfinl").alias("population"),
        F.sum(F.when(F.col("labforce") == 2, F.col("wtfinl"))).alias("labour_force"),
        F.count_distinct("serial").alias("households"))


# ------------------------------------------------------------------ flows and shares

def consecutive_month_flows(people: DataFrame, state: str, values: list[str], from_name: str,
                            to_name: str) -> DataFrame:
    """Flows between a person's ``state`` in one month and in the next.

    ``people`` holds ``cpsidp``, ``date`` (first of month), ``state`` (one
    of ``values``) and ``wtfinl``.  Each side is aggregated per person and
    month with one count (and weight sum) column per state value: the
    later side keyed by (person, month), the earlier side by (person,
    month + 1).  Those keys are the join keys, so the join needs no
    shuffle of its own, and each side has one row per person-month, so
    the join stays bounded even if an id repeats within a month.  The
    state pairs are expanded after the join; a pair of groups stands for
    ``count × count`` record pairs carrying ``weight sum × count``.
    ``n`` counts pairs, ``weighted`` sums the later records' weights,
    ``share`` divides ``n`` by all pairs of the date and starting state.
    """
    hit = [F.col(state) == v for v in values]
    later = people.groupBy("cpsidp", "date").agg(
        *[F.count_if(h).alias(f"_c{i}") for i, h in enumerate(hit)],
        *[F.sum(F.when(h, F.col("wtfinl"))).alias(f"_w{i}") for i, h in enumerate(hit)])
    before = people.groupBy(F.col("cpsidp").alias("_p"), F.add_months("date", 1).alias("_d")).agg(
        *[F.count_if(h).alias(f"_b{i}") for i, h in enumerate(hit)])
    pairs = later.join(before, (later.cpsidp == before._p) & (later.date == before._d), "inner")
    combos = F.array(*[F.struct(F.lit(a).alias(from_name), F.lit(b).alias(to_name),
                                (F.col(f"_b{i}") * F.col(f"_c{j}")).alias("n"),
                                (F.col(f"_b{i}") * F.col(f"_w{j}")).alias("weighted"))
                       for i, a in enumerate(values) for j, b in enumerate(values)])
    flows = pairs.select("date", F.explode(combos).alias("_f")).select("date", "_f.*").where(F.col("n") > 0)
    flows = flows.groupBy("date", from_name, to_name).agg(F.sum("n").alias("n"), F.sum("weighted").alias("weighted"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("date", from_name))
    return flows.withColumn("share", share.cast("double"))


def transitions_frame(cur: DataFrame) -> DataFrame:
    """Labour-force flows (employed, unemployed, not in the labour force)
    of people seen in two consecutive months."""
    status = F.when(F.col("empstat").between(10, 19), "E").when(F.col("empstat").between(20, 29), "U") \
        .when(F.col("empstat").between(30, 39), "N")
    people = cur.where(F.col("cpsidp") > 0).select("cpsidp", month_date().alias("date"),
                                                   status.alias("status"), "wtfinl") \
        .where(F.col("status").isNotNull())
    return consecutive_month_flows(people, "status", ["E", "U", "N"], "from_status", "to_status")


def retail_flows_frame(cur: DataFrame, industries: DataFrame) -> DataFrame:
    """Sector flows of people employed in a named civilian industry in two
    consecutive months: staying in retail, leaving it, joining it."""
    names = industries.where(F.col("indname") != R.MILITARY_NAME).select("ind", "indname")
    emp = cur.where((F.col("cpsidp") > 0) & F.col("empstat").between(10, 19)) \
        .select("cpsidp", "year", "month", "ind", "wtfinl")
    emp = join_lookup(emp, names, "ind", how="inner")
    people = emp.select("cpsidp", month_date().alias("date"),
                        R.industry_category("indname", other="Other").alias("sector"), "wtfinl")
    return consecutive_month_flows(people, "sector", ["Retail", "Other"], "from_sector", "to_sector")


def job_finding_frame(cur: DataFrame, industries: DataFrame) -> DataFrame:
    """Of the unemployed whose last job was in a named civilian industry,
    the share employed the next month, by the sector of that last job.

    As for the flows, each side is aggregated per person and month (the
    unemployed by sector, the next month by status) on the join keys, so
    the join is bounded and adds no shuffle.  ``date`` is the later month;
    ``pairs`` counts unemployed records followed into a known status
    (employed, unemployed or out of the labour force), ``found_job`` those
    followed into employment; the weighted rate uses the later weights.
    """
    names = industries.where(F.col("indname") != R.MILITARY_NAME).select("ind", "indname")
    people = cur.where(F.col("cpsidp") > 0)
    jobless = join_lookup(people.where(F.col("empstat").between(20, 29)).select("cpsidp", "year", "month", "ind"),
                          names, "ind", how="inner")
    sector = R.industry_category("indname", other="Other")
    sectors = ["Retail", "Other"]
    jobless = jobless.groupBy(F.col("cpsidp").alias("_p"), F.add_months(month_date(), 1).alias("_d")).agg(
        *[F.count_if(sector == v).alias(f"_b{i}") for i, v in enumerate(sectors)])
    known = F.col("empstat").between(10, 19) | F.col("empstat").between(20, 39)
    employed = F.col("empstat").between(10, 19)
    later = people.where(known).groupBy("cpsidp", month_date().alias("date")).agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(employed).alias("_e"),
        F.sum(F.when(employed, F.col("wtfinl")).otherwise(F.when(F.col("wtfinl").isNotNull(), F.lit(0.0))))
        .alias("_fw"),
        F.sum("wtfinl").alias("_tw"))
    pairs = later.join(jobless, (later.cpsidp == jobless._p) & (later.date == jobless._d), "inner")
    per_sector = F.array(*[F.struct(F.lit(v).alias("sector"), (F.col(f"_b{i}") * F.col("_c")).alias("n"),
                                    (F.col(f"_b{i}") * F.col("_e")).alias("found"),
                                    (F.col(f"_b{i}") * F.col("_fw")).alias("fw"),
                                    (F.col(f"_b{i}") * F.col("_tw")).alias("tw"))
                           for i, v in enumerate(sectors)])
    rows = pairs.select("date", F.explode(per_sector).alias("_s")).select("date", "_s.*").where(F.col("n") > 0)
    out = rows.groupBy("date", "sector").agg(F.sum("n").alias("pairs"), F.sum("found").alias("found_job"),
                                             F.sum("fw").alias("_fw"), F.sum("tw").alias("_tw"))
    return out.select("date", "sector", "pairs", "found_job",
                      (F.col("found_job") / F.col("pairs")).cast("double").alias("job_finding_rate"),
                      F.try_divide(F.col("_fw"), F.col("_tw")).alias("weighted_job_finding_rate"))


def retail_job_finding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the unemployed employed again the next month, former retail
    workers against former workers of other industries."""
    t = Tables(spark, data_dir)
    return job_finding_frame(current_records(t.persons), t.industries)


def retail_worker_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed people moving into and out of retail between consecutive months."""
    t = Tables(spark, data_dir)
    return retail_flows_frame(current_records(t.persons), t.industries)


def employment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month labour-force flows of people seen in consecutive months."""
    return transitions_frame(current(spark, data_dir))


def labor_force_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted labour-force participation rate per month and sex."""
    cur = current(spark, data_dir).where(
        (F.col("age") >= 16) & F.col("labforce").isin(1, 2) & F.col("wtfinl").isNotNull())
    return cur.groupBy(month_date().alias("date"), R.sex_label("sex").alias("sex_label")).agg(
        weighted_share(F.col("labforce") == 2, "wtfinl").alias("participation"),
        F.count(F.lit(1)).alias("records"))


def _shares(df: DataFrame, group: str) -> DataFrame:
    g = df.groupBy("date", group).agg(F.sum("wtfinl").alias("_w"), F.count(F.lit(1)).alias("records"))
    total = F.sum("_w").over(Window.partitionBy("date"))
    return g.select("date", group, F.try_divide(F.col("_w"), total).alias("share"), "records")


def work_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of the employed by work status per month."""
    cur = current(spark, data_dir).where(F.col("empstat").between(10, 19) & F.col("wtfinl").isNotNull())
    return _shares(cur.select(month_date().alias("date"), R.work_status("wkstat").alias("work_status"), "wtfinl"),
                   "work_status")


def covid_unable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share unable to work because of the pandemic, retail against other."""
    cur = current(spark, data_dir).where(F.col("covidunaw").isin(1, 2) & F.col("wtfinl").isNotNull())
    group = F.when(R.retail_by_code("ind"), "Retail").otherwise("Other")
    return cur.groupBy(month_date().alias("date"), group.alias("group")).agg(
        weighted_share(F.col("covidunaw") == 2, "wtfinl").alias("share"), F.count(F.lit(1)).alias("records"))


def unemployment_duration_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks unemployed before, during and after the shock, retail against others.

    The exact median keeps a value-to-count map per group; weeks
    unemployed take at most a thousand values, so that state is bounded
    whatever the row count.
    """
    cur = current(spark, data_dir).where(
        F.col("empstat").between(20, 29) & F.col("durunemp").isNotNull() & (F.col("durunemp") != 999))
    group = F.when(R.retail_by_code("ind"), "Retail").otherwise("Other")
    return cur.groupBy(R.period_type(month_date()).alias("period_type"), group.alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("durunemp").alias("mean_weeks"),
        F.median("durunemp").cast("double").alias("median_weeks"))


def approx_distinct_respondents(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct people per year (HyperLogLog++, ``rsd`` relative
    standard deviation) with the exact record count, in one pass."""
    p = Tables(spark, data_dir).persons
    return p.groupBy("year").agg(
        F.approx_count_distinct(F.when(F.col("cpsidp") > 0, F.col("cpsidp")), rsd).cast("double").alias("approx_people"),
        F.count(F.lit(1)).alias("records"))


def approx_weight_quartiles(spark: SparkSession, data_dir: str, width: float = 0.005) -> DataFrame:
    """Approximate quartiles of person weights per month, with the exact
    number of values.

    Weights are counted in logarithmic bins of relative ``width``, and the
    interpolated quartiles of the bins' middles are within half of it.
    """
    cur = current(spark, data_dir).where(F.col("wtfinl") > 0)
    middle = F.exp((F.floor(F.log("wtfinl") / width) + 0.5) * width)
    bins = cur.groupBy(month_date().alias("date"), middle.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    q = F.percentile("_v", [0.25, 0.5, 0.75], F.col("_c"))
    return bins.groupBy("date").agg(q.alias("_q"), F.sum("_c").alias("n")) \
        .select("date", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "n")


def retail_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unemployed counts under the three retail definitions."""
    t = Tables(spark, data_dir)
    cur = current_records(t.persons).where(F.col("empstat").between(20, 29)).select("year", "month", "occ2010", "ind")
    cur = join_lookup(cur, t.industries.select("ind", "indname"), "ind", how="left")
    return cur.groupBy(month_date().alias("date")).agg(
        count_if(R.retail_by_occupation("occ2010")).alias("by_occupation"),
        count_if(R.retail_by_code("ind")).alias("by_industry_code"),
        count_if(F.col("indname") == R.RETAIL_NAME).alias("by_industry_name"),
        F.count(F.lit(1)).alias("all_unemployed"))


def state_retail_share_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted retail share of employment per state and month.

    The level panel beside the unemployment panel: of the employed in
    named civilian industries, the weighted share working in retail, with
    the record counts behind it.  One partial aggregation keyed by month
    and state, so a state holding a large share of rows is reduced
    map-side before the shuffle.
    """
    t = Tables(spark, data_dir)
    names = t.industries.where(F.col("indname") != R.MILITARY_NAME).select("ind", "indname")
    emp = current_records(t.persons).where(F.col("empstat").between(10, 19) & F.col("wtfinl").isNotNull())
    emp = join_lookup(emp.select("year", "month", "statefip", "ind", "wtfinl"), names, "ind", how="inner")
    retail = F.col("indname") == R.RETAIL_NAME
    return emp.groupBy(month_date().alias("date"), "statefip").agg(
        weighted_share(retail, "wtfinl").alias("retail_share"),
        F.count(F.lit(1)).alias("employed"), count_if(retail).alias("retail_employed"))


def household_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households by size per month, from the household id and person number
    of the basic monthly records (supplement records left out).

    Current records are unique per person-month, so a household's size is
    its record count in the month.  The first aggregation is keyed by
    household and month and the second by month and size; both reduce
    map-side, so even one household id carrying many rows stays cheap.
    ``share`` is the fraction of the month's households of that size;
    ``mean_household_weight`` averages the household weight over them.
    """
    cur = current(spark, data_dir).where(~F.col("asecflag").eqNullSafe(1))
    homes = cur.groupBy("year", "month", "serial").agg(
        F.count(F.lit(1)).alias("household_size"), F.max("hwtfinl").alias("_hw"))
    sizes = homes.groupBy(month_date().alias("date"), "household_size").agg(
        F.count(F.lit(1)).alias("households"), F.avg("_hw").alias("mean_household_weight"))
    total = F.sum("households").over(Window.partitionBy("date"))
    return sizes.select("date", "household_size", "households",
                        (F.col("household_size") * F.col("households")).alias("persons"),
                        (F.col("households") / total).cast("double").alias("share"), "mean_household_weight")


CUBE_LEVELS = {0: "state_category", 1: "state", 2: "category", 3: "all"}


def state_category_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted unemployment rates by state and retail category with every
    subtotal, from one scan with ``GROUPING SETS``.

    ``grouping_id`` names the level, so a real null state stays apart from
    a rolled-up one.
    """
    t = Tables(spark, data_dir)
    names = t.industries.where(F.col("indname") != R.MILITARY_NAME).select("ind", "indname")
    cur = current_records(t.persons).where(F.col("empstat").between(10, 29))
    lf = join_lookup(cur, names, "ind", how="inner").select(
        month_date().alias("date"), "statefip", R.industry_category("indname", other="Other").alias("category"),
        "empstat", "wtfinl")
    sets = [["date", "statefip", "category"], ["date", "statefip"], ["date", "category"], ["date"]]
    cube = lf.groupingSets(sets, "date", "statefip", "category").agg(
        weighted_share(F.col("empstat").between(20, 29), "wtfinl").alias("rate"),
        F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid"))
    level = F.element_at(F.create_map(*[x for k, v in CUBE_LEVELS.items() for x in (F.lit(k), F.lit(v))]),
                         F.col("_gid").cast("int"))
    return cube.select(level.alias("level"), "date", "statefip", "category", "rate", "records")


# Reference SQL (DuckDB) --------------------------------------------------

_C = "WITH " + CURRENT_RECORDS_CTE

# Analysis table of valid current records, in DuckDB.
INGEST_SURVEY_RECORDS_SQL = """
SELECT year, month, serial, pernum, cpsid, cpsidp, hwtfinl, wtfinl, asecflag, statefip, region, metro, faminc,
  hrhhid, hrhhid2, age, sex, race, marst, hispan, empstat, labforce, occ2010, ind, wkstat, durunemp, whyunemp,
  covidunaw, educ99, release_ts, source_file, make_date(year, month, 1) AS survey_date, _n AS n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, serial, pernum ORDER BY release_ts DESC) AS _rn,
         count(*) OVER (PARTITION BY year, month, serial, pernum) AS _n
  FROM survey_persons
  WHERE year BETWEEN 2019 AND 2021 AND month BETWEEN 1 AND 12 AND pernum >= 1)
WHERE _rn = 1"""

# Delivery audit per survey month, in DuckDB.
SURVEY_DELIVERY_AUDIT_SQL = _C + """,
d AS (SELECT DISTINCT year, month, serial, pernum, release_ts FROM survey_persons),
v AS (SELECT year, month, serial, pernum, count(*) AS versions FROM d GROUP BY 1, 2, 3, 4),
r AS (SELECT year, month, count(*) AS delivered_rows,
        count(*) FILTER (WHERE release_ts >= make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 60 DAY)
          AS late_rows,
        min(release_ts) AS first_release, max(release_ts) AS last_release
      FROM survey_persons GROUP BY 1, 2)
SELECT r.year, r.month, r.delivered_rows,
  (SELECT count(*) FROM v WHERE v.year = r.year AND v.month = r.month) AS person_months,
  (SELECT count(*) FROM v WHERE v.year = r.year AND v.month = r.month AND versions > 1) AS revised,
  r.delivered_rows - (SELECT count(*) FROM d WHERE d.year = r.year AND d.month = r.month) AS repeated_rows,
  r.late_rows, r.first_release, r.last_release,
  (SELECT count(*) FROM current c WHERE c.year = r.year AND c.month = r.month AND c.wtfinl IS NULL) AS null_weight
FROM r"""

# Revision history, in DuckDB.
SURVEY_REVISION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (year, month, serial, pernum, release_ts)
             year, month, serial, pernum, release_ts, empstat, labforce, wtfinl FROM survey_persons)
SELECT year, month, serial, pernum, release_ts,
  CAST(row_number() OVER w AS INT) AS version, lead(release_ts) OVER w AS valid_to,
  lead(release_ts) OVER w IS NULL AS is_current, empstat, labforce, wtfinl
FROM d WINDOW w AS (PARTITION BY year, month, serial, pernum ORDER BY release_ts)"""

# Sentinel codes to nulls, in DuckDB.
SENTINEL_CLEANUP_SQL = _C + """
SELECT year, month, serial, pernum,
  CASE WHEN durunemp = 999 THEN NULL ELSE durunemp END AS durunemp,
  CASE WHEN wkstat = 99 THEN NULL ELSE wkstat END AS wkstat,
  CASE WHEN covidunaw = 99 THEN NULL ELSE covidunaw END AS covidunaw,
  CASE WHEN faminc BETWEEN 995 AND 999 THEN NULL ELSE faminc END AS faminc,
  CASE WHEN whyunemp = 0 THEN NULL ELSE whyunemp END AS whyunemp
FROM current"""

# Identifiers as text, in DuckDB.
ID_TEXT_EXPORT_SQL = _C + """
SELECT year, month, serial, pernum, CAST(cpsid AS VARCHAR) AS cpsid_text, CAST(cpsidp AS VARCHAR) AS cpsidp_text,
  CAST(hrhhid AS VARCHAR) AS hrhhid_text, CAST(year * 100 + month AS INT) AS ym_key,
  lpad(CAST(month AS VARCHAR), 2, '0') AS month_text, make_date(year, month, 1) AS survey_date
FROM current"""

# Industry codes without a name, in DuckDB.
UNMATCHED_INDUSTRY_CODES_SQL = _C + """
SELECT ind, count(*) AS n, count(*) FILTER (WHERE empstat BETWEEN 10 AND 19) AS employed
FROM current c WHERE NOT EXISTS (SELECT 1 FROM industry_names i WHERE i.ind = c.ind)
GROUP BY ind"""

# Population per state and month, in DuckDB.
POPULATION_ESTIMATES_SQL = _C + """
SELECT make_date(year, month, 1) AS date, statefip, count(*) AS persons, sum(wtfinl) AS population,
  sum(wtfinl) FILTER (WHERE labforce = 2) AS labour_force, count(DISTINCT serial) AS households
FROM current WHERE asecflag IS DISTINCT FROM 1 GROUP BY year, month, statefip"""

# Labour-force flows, in DuckDB.
EMPLOYMENT_TRANSITIONS_SQL = _C + """,
p AS (SELECT cpsidp, make_date(year, month, 1) AS date, wtfinl,
        CASE WHEN empstat BETWEEN 10 AND 19 THEN 'E' WHEN empstat BETWEEN 20 AND 29 THEN 'U'
             WHEN empstat BETWEEN 30 AND 39 THEN 'N' END AS status
      FROM current WHERE cpsidp > 0),
f AS (SELECT b.date, a.status AS from_status, b.status AS to_status, count(*) AS n, sum(b.wtfinl) AS weighted
      FROM p a JOIN p b ON a.cpsidp = b.cpsidp AND b.date = a.date + INTERVAL 1 MONTH
      WHERE a.status IS NOT NULL AND b.status IS NOT NULL GROUP BY 1, 2, 3)
SELECT date, from_status, to_status, n, weighted, n / sum(n) OVER (PARTITION BY date, from_status) AS share FROM f"""

# Participation per month and sex, in DuckDB.
LABOR_FORCE_PARTICIPATION_SQL = _C + """
SELECT make_date(year, month, 1) AS date, CASE WHEN sex = 1 THEN 'male' WHEN sex = 2 THEN 'female' END AS sex_label,
  coalesce(sum(wtfinl) FILTER (WHERE labforce = 2), 0) / sum(wtfinl) AS participation, count(*) AS records
FROM current WHERE age >= 16 AND labforce IN (1, 2) AND wtfinl IS NOT NULL GROUP BY 1, 2"""

# Work status shares of the employed, in DuckDB.
WORK_STATUS_SHARES_SQL = _C + """,
g AS (SELECT make_date(year, month, 1) AS date,
        CASE WHEN wkstat IN (11, 14, 15) THEN 'FullTime' WHEN wkstat IN (12, 20, 21, 22, 40, 41) THEN 'PartTime'
          WHEN wkstat = 13 THEN 'FullTimeNoWork' WHEN wkstat = 42 THEN 'PartTimeNoWork'
          WHEN wkstat = 50 THEN 'NoWorkSeekingFullTime' WHEN wkstat = 60 THEN 'NoWorkSeekingPartTime'
          WHEN wkstat = 99 THEN 'MilitaryNoLaborForce' END AS work_status, wtfinl
      FROM current WHERE empstat BETWEEN 10 AND 19 AND wtfinl IS NOT NULL)
SELECT date, work_status, sum(wtfinl) / sum(sum(wtfinl)) OVER (PARTITION BY date) AS share, count(*) AS records
FROM g GROUP BY 1, 2"""

# Pandemic inability-to-work share, in DuckDB.
COVID_UNABLE_SHARE_SQL = _C + """
SELECT make_date(year, month, 1) AS date,
  CASE WHEN ind BETWEEN 4670 AND 5790 THEN 'Retail' ELSE 'Other' END AS "group",
  coalesce(sum(wtfinl) FILTER (WHERE covidunaw = 2), 0) / nullif(sum(wtfinl), 0) AS share, count(*) AS records
FROM current WHERE covidunaw IN (1, 2) AND wtfinl IS NOT NULL GROUP BY 1, 2"""

# Unemployment duration by period and group, in DuckDB.
UNEMPLOYMENT_DURATION_BY_PERIOD_SQL = _C + """
SELECT CASE WHEN make_date(year, month, 1) < DATE '2020-03-01' THEN 'Pre_Covid'
    WHEN make_date(year, month, 1) = DATE '2020-03-01' THEN 'Covid' ELSE 'Post_Covid' END AS period_type,
  CASE WHEN ind BETWEEN 4670 AND 5790 THEN 'Retail' ELSE 'Other' END AS "group",
  count(*) AS n, avg(durunemp) AS mean_weeks, quantile_cont(durunemp, 0.5) AS median_weeks
FROM current WHERE empstat BETWEEN 20 AND 29 AND durunemp IS NOT NULL AND durunemp <> 999 GROUP BY 1, 2"""

# Unemployed counts under three retail definitions, in DuckDB.
RETAIL_DEFINITION_COMPARISON_SQL = _C + """
SELECT make_date(year, month, 1) AS date,
  count(*) FILTER (WHERE occ2010 BETWEEN 4700 AND 5790) AS by_occupation,
  count(*) FILTER (WHERE c.ind BETWEEN 4670 AND 5790) AS by_industry_code,
  count(*) FILTER (WHERE i.indname = 'Retail Trade') AS by_industry_name,
  count(*) AS all_unemployed
FROM current c LEFT JOIN industry_names i ON c.ind = i.ind
WHERE empstat BETWEEN 20 AND 29 GROUP BY year, month"""

# Rate cube with subtotals, in DuckDB.
STATE_CATEGORY_RATE_CUBE_SQL = _C + """,
lf AS (SELECT make_date(c.year, c.month, 1) AS date, c.statefip,
         CASE WHEN i.indname = 'Retail Trade' THEN 'Retail' ELSE 'Other' END AS category, c.empstat, c.wtfinl
       FROM current c JOIN industry_names i ON c.ind = i.ind
       WHERE c.empstat BETWEEN 10 AND 29 AND i.indname <> 'Military')
SELECT CASE grouping(statefip, category) WHEN 0 THEN 'state_category' WHEN 1 THEN 'state'
         WHEN 2 THEN 'category' ELSE 'all' END AS level,
  date, statefip, category,
  sum(CASE WHEN wtfinl IS NULL THEN NULL WHEN empstat BETWEEN 20 AND 29 THEN wtfinl ELSE 0 END)
    / nullif(sum(wtfinl), 0) AS rate,
  count(*) AS records
FROM lf GROUP BY GROUPING SETS ((date, statefip, category), (date, statefip), (date, category), (date))"""

# Weighted retail share of employment per state and month, in DuckDB.
STATE_RETAIL_SHARE_PANEL_SQL = _C + """
SELECT make_date(c.year, c.month, 1) AS date, c.statefip,
  sum(CASE WHEN i.indname = 'Retail Trade' THEN c.wtfinl ELSE 0 END) / nullif(sum(c.wtfinl), 0) AS retail_share,
  count(*) AS employed, count(*) FILTER (WHERE i.indname = 'Retail Trade') AS retail_employed
FROM current c JOIN industry_names i ON c.ind = i.ind
WHERE c.empstat BETWEEN 10 AND 19 AND c.wtfinl IS NOT NULL AND i.indname <> 'Military'
GROUP BY c.year, c.month, c.statefip"""

# Households by size per month, in DuckDB.
HOUSEHOLD_COMPOSITION_SQL = _C + """,
homes AS (SELECT year, month, serial, count(*) AS household_size, max(hwtfinl) AS hw
          FROM current WHERE asecflag IS DISTINCT FROM 1 GROUP BY 1, 2, 3),
sizes AS (SELECT make_date(year, month, 1) AS date, household_size, count(*) AS households,
            avg(hw) AS mean_household_weight FROM homes GROUP BY 1, 2)
SELECT date, household_size, households, household_size * households AS persons,
  CAST(households AS DOUBLE) / sum(households) OVER (PARTITION BY date) AS share, mean_household_weight
FROM sizes"""

# Sector flows of the employed, in DuckDB.
RETAIL_WORKER_FLOWS_SQL = _C + """,
p AS (SELECT c.cpsidp, make_date(c.year, c.month, 1) AS date, c.wtfinl,
        CASE WHEN i.indname = 'Retail Trade' THEN 'Retail' ELSE 'Other' END AS sector
      FROM current c JOIN industry_names i ON c.ind = i.ind
      WHERE c.cpsidp > 0 AND c.empstat BETWEEN 10 AND 19 AND i.indname <> 'Military'),
f AS (SELECT b.date, a.sector AS from_sector, b.sector AS to_sector, count(*) AS n, sum(b.wtfinl) AS weighted
      FROM p a JOIN p b ON a.cpsidp = b.cpsidp AND b.date = a.date + INTERVAL 1 MONTH GROUP BY 1, 2, 3)
SELECT date, from_sector, to_sector, n, weighted, n / sum(n) OVER (PARTITION BY date, from_sector) AS share FROM f"""

# Next-month job finding of the unemployed by last sector, in DuckDB.
RETAIL_JOB_FINDING_RATE_SQL = _C + """,
u AS (SELECT c.cpsidp, make_date(c.year, c.month, 1) AS date,
        CASE WHEN i.indname = 'Retail Trade' THEN 'Retail' ELSE 'Other' END AS sector
      FROM current c JOIN industry_names i ON c.ind = i.ind
      WHERE c.cpsidp > 0 AND c.empstat BETWEEN 20 AND 29 AND i.indname <> 'Military'),
l AS (SELECT cpsidp, make_date(year, month, 1) AS date, wtfinl,
        CASE WHEN empstat BETWEEN 10 AND 19 THEN 'E' WHEN empstat BETWEEN 20 AND 29 THEN 'U'
             WHEN empstat BETWEEN 30 AND 39 THEN 'N' END AS status
      FROM current WHERE cpsidp > 0),
f AS (SELECT l.date, u.sector, count(*) AS pairs, count(*) FILTER (WHERE l.status = 'E') AS found_job,
        sum(CASE WHEN l.status = 'E' THEN l.wtfinl ELSE 0 END) FILTER (WHERE l.wtfinl IS NOT NULL) AS fw,
        sum(l.wtfinl) AS tw
      FROM u JOIN l ON l.cpsidp = u.cpsidp AND l.date = u.date + INTERVAL 1 MONTH
      WHERE l.status IS NOT NULL GROUP BY 1, 2)
SELECT date, sector, pairs, found_job, CAST(found_job AS DOUBLE) / pairs AS job_finding_rate,
  fw / nullif(tw, 0) AS weighted_job_finding_rate
FROM f"""
