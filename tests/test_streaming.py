"""The streaming upsert gives the batch result whatever the batch sizes
and across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import compare
from labourlens.operators.versions import current_records
from labourlens.plans.streams import STREAMING_MONTHLY_RATES_SQL, streaming_monthly_rates, survey_upsert_stream
from labourlens.streaming import upsert as U


def test_upsert_matches_batch_across_restart(spark, data_root, scratch):
    persons = spark.read.parquet(os.path.join(data_root, "sf0.001", "survey_persons.parquet"))
    # Deliveries land as several files in release order; the second half arrives after a restart.
    ordered = persons.withColumn("_part", F.ntile(6).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("release_ts")))
    landing = scratch + "/landing"
    for part in range(1, 7):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{landing}/p{part}")
    source = scratch + "/source"
    os.makedirs(source)
    table, ck = scratch + "/table", scratch + "/ck"

    def land(parts):
        for p in parts:
            for f in os.listdir(f"{landing}/p{p}"):
                if f.endswith(".parquet"):
                    os.link(f"{landing}/p{p}/{f}", f"{source}/p{p}-{f}")

    land([1, 2, 3])
    U.run_upsert(spark, source, table, ck, with_rates=True, max_files_per_trigger=1)
    before = sorted(map(tuple, U.read_current(spark, table).collect()))
    U.compact(spark, table)
    assert sorted(map(tuple, U.read_current(spark, table).collect())) == before
    first_snapshot = U._latest_snapshot(spark, table)
    land([4, 5, 6])
    U.run_upsert(spark, source, table, ck, with_rates=True, max_files_per_trigger=1, compact_every=2)
    assert U._latest_snapshot(spark, table) > first_snapshot
    U.run_upsert(spark, source, table, ck, with_rates=True)

    got = U.read_current(spark, table)
    want = current_records(persons).select(*U.KEY, "release_ts", *U.VALUES)
    assert got.count() == want.count()
    diff = got.drop("versions").exceptAll(want)
    assert diff.count() == 0
    versions = persons.select(*U.KEY, "release_ts").distinct().groupBy(*U.KEY).count()
    joined = got.join(versions, U.KEY)
    assert joined.where(F.col("versions") != F.col("count")).count() == 0

    rates = {(r.year, r.month): (r.rate, r.records, r.revised) for r in U.read_rates(spark, table).collect()}
    batch = {(r.year, r.month): (r.rate, r.records, r.revised)
             for r in U.monthly_rates(joined.drop("count")).collect()}
    assert rates.keys() == batch.keys()
    for k in rates:
        assert rates[k][1:] == batch[k][1:]
        assert (rates[k][0] is None and batch[k][0] is None) or abs(rates[k][0] - batch[k][0]) < 1e-12


def test_month_without_records_loses_its_rate(spark, scratch):
    """A revision moves the only labour-force record of February out of the labour force."""
    schema = ("year int, month int, serial bigint, pernum int, release_ts timestamp, empstat int, labforce int, "
              "wtfinl double, ind int, statefip int")
    source, table = scratch + "/revised", scratch + "/revised_table"
    for release, rows in (("2020-03-01", [(1, 1, 10), (2, 1, 21)]), ("2020-04-01", [(2, 1, 32)])):
        data = [(2020, month, serial, 1, __import__("datetime").datetime.fromisoformat(release), empstat, 2, 1.0, 770, 1)
                for month, serial, empstat in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(source)
        U.run_upsert(spark, source, table, scratch + "/revised_ck", with_rates=True)
    assert [(r.month, r.rate, r.records) for r in U.read_rates(spark, table).collect()] == [(1, 0.0, 1)]


def test_job_resumes_and_reads_new_deliveries_only(spark, data_root, scratch):
    persons = spark.read.parquet(os.path.join(data_root, "sf0.001", "survey_persons.parquet"))
    source, changes = scratch + "/survey_persons.parquet", scratch + "/out/survey_current/table/changes"
    late = F.col("month") == 4
    persons.where(~late).coalesce(1).write.parquet(source)
    survey_upsert_stream(spark, scratch, scratch + "/out")
    done = set(os.listdir(changes))
    persons.where(late).coalesce(1).write.mode("append").parquet(source)
    got = survey_upsert_stream(spark, scratch, scratch + "/out")
    new = spark.read.parquet(*(f"{changes}/{x}" for x in set(os.listdir(changes)) - done if x.startswith("batch_id")))
    assert {r.month for r in new.select("month").distinct().collect()} == {4}
    want = current_records(persons).select(*U.KEY, "release_ts", *U.VALUES)
    assert got.count() == want.count() and got.drop("versions").exceptAll(want).isEmpty()


def test_file_written_again_with_more_deliveries_is_read_again(spark, data_root, scratch):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "survey_persons.parquet"))
    path = scratch + "/survey_persons.parquet"
    pq.write_table(table.slice(0, len(table) // 2), path)
    half = survey_upsert_stream(spark, scratch, scratch + "/out").count()
    streaming_monthly_rates(spark, scratch, scratch + "/out")
    pq.write_table(table, path)
    for _ in range(2):  # a run without news changes nothing
        got = survey_upsert_stream(spark, scratch, scratch + "/out")
        want = current_records(spark.read.parquet(path)).select(*U.KEY, "release_ts", *U.VALUES)
        assert half < got.count() == want.count() and got.drop("versions").exceptAll(want).isEmpty()
    compare(streaming_monthly_rates(spark, scratch, scratch + "/out"), STREAMING_MONTHLY_RATES_SQL, scratch)
