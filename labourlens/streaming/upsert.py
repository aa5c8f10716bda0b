"""Keep a current table of survey records up to date from a stream of
deliveries, and the monthly weighted rates that depend on it.

The stream drops exact repeats (same person-month and release), then
aggregates per person-month in the state store: the values of the latest
release and the number of distinct versions.  Records of any age are
accepted, so there is no watermark: state holds one entry per person-month
(and per version for the repeat check), which a RocksDB state store keeps
on disk at scale.

Each micro-batch emits only the person-months it changed.  The sink writes
those rows under ``changes/batch_id=<id>`` (overwriting that folder, so a
replayed batch after a restart writes the same files once) and the current
table is read as the latest batch per person-month: merge on read, with
write cost proportional to the batch, not the table.  After each batch the
rates of the months the batch touched are recomputed from the current
table and replace those months in the rates table.  The checkpoint
location records offsets and state, so a restart neither loses nor double
counts records.  :func:`compact` folds the change folders into a snapshot
so that reads stay proportional to the table, not to the number of batches.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.scalar import year_month_key
from ..operators.aggregates import weighted_share

KEY = ["year", "month", "serial", "pernum"]
VALUES = ["empstat", "labforce", "wtfinl", "ind", "statefip"]
CURRENT_COLUMNS = KEY + ["release_ts"] + VALUES + ["versions"]


def delivery_stream(spark: SparkSession, source: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered records as a stream from a folder (or one file) of Parquet."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in source and os.path.isfile(source):
        # A single file: read it through a glob that matches only that file,
        # with its folder as the base path (a plain file path is not a base).
        folder, name = os.path.split(source.rstrip("/"))
        reader = reader.option("basePath", folder)
        source = f"{folder}/[{name[0]}]{name[1:]}"
    return reader.parquet(source)


def current_state(stream: DataFrame) -> DataFrame:
    """Per person-month: latest delivered values and the version count."""
    versions = stream.select(*KEY, "release_ts", *VALUES).dropDuplicates([*KEY, "release_ts"])
    latest = F.max_by(F.struct("release_ts", *VALUES), "release_ts")
    return versions.groupBy(*KEY).agg(latest.alias("_v"), F.count(F.lit(1)).alias("versions")) \
        .select(*KEY, "_v.*", "versions")


def _latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Batch id covered by the newest complete snapshot, if any (read from
    the snapshot index, a small Parquet dataset on the same storage)."""
    index = _read_if_written(spark, table_dir + "/snapshot_index")
    row = None if index is None else index.agg(F.max("upto")).first()
    return None if row is None or row[0] is None else int(row[0])


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or nothing if there is none; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, table_dir: str, months: Sequence[int] | None = None) -> DataFrame:
    """The current table: the newest snapshot (if any) plus later changes,
    keeping the latest change of each person-month.

    ``months`` (as ``year * 100 + month``) limits the read to their folders.
    """
    upto = _latest_snapshot(spark, table_dir)
    changes = spark.read.parquet(table_dir + "/changes")
    if upto is not None:
        base = spark.read.parquet(f"{table_dir}/snapshots/upto={upto}").withColumn("batch_id", F.lit(upto))
        changes = base.unionByName(changes.where(F.col("batch_id") > upto).select(*CURRENT_COLUMNS, "batch_id"))
    if months is not None:
        changes = changes.where(year_month_key().isin(list(months)))
    w = Window.partitionBy(*KEY).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*CURRENT_COLUMNS)


def compact(spark: SparkSession, table_dir: str) -> int | None:
    """Write the current table as a snapshot covering every batch so far,
    so later reads scan the snapshot and only newer change folders.

    The snapshot is written first and marked complete afterwards; a reader
    never sees a half-written snapshot, and compacting again is harmless.
    Change folders stay in place (this job removes nothing).
    """
    last = spark.read.parquet(table_dir + "/changes").agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    upto = int(last)
    if _latest_snapshot(spark, table_dir) == upto:
        return upto
    _write_by_month(read_current(spark, table_dir), f"{table_dir}/snapshots/upto={upto}")
    spark.createDataFrame([(upto,)], "upto bigint").write.mode("append").parquet(table_dir + "/snapshot_index")
    return upto


def monthly_rates(current: DataFrame) -> DataFrame:
    """Weighted unemployment rate, records and revised person-months per month."""
    lf = current.where(F.col("empstat").between(10, 29))
    return lf.groupBy("year", "month").agg(
        weighted_share(F.col("empstat").between(20, 29), "wtfinl").alias("rate"),
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("versions") > 1).alias("revised"))


def _write_by_month(df: DataFrame, path: str) -> None:
    """A folder per survey month; a large month is written by several tasks."""
    df.hint("rebalance", "year", "month").sortWithinPartitions("year", "month").write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(path)


def _sink(table_dir: str, with_rates: bool, compact_every: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{table_dir}/changes/batch_id={batch_id}"
        if not with_rates:
            batch.write.mode("overwrite").parquet(folder)
        else:
            _write_by_month(batch, folder)
            # Survey months are few; their keys choose the folders to read.
            months = spark.read.schema(batch.schema).parquet(folder).select("year", "month").distinct()
            current = read_current(spark, table_dir, [r[0] for r in months.select(year_month_key()).collect()])
            # A touched month always gets a row, so one that lost its last record replaces its old rate.
            months.join(monthly_rates(current), ["year", "month"], "left").fillna(0, ["records", "revised"]).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(f"{table_dir}/rates")
        if compact_every:
            last = _latest_snapshot(spark, table_dir)
            if batch_id - (-1 if last is None else last) >= compact_every:
                compact(spark, table_dir)
    return write


def rewritten_files(spark: SparkSession, source: str, known: str) -> tuple[DataFrame, DataFrame]:
    """Files of ``source`` that the table ``known`` doesn't hold as they are now,
    and the rows of those among them that it holds in an earlier state."""
    rows = spark.read.parquet(source)
    files = rows.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
                        F.col("_metadata.file_size").alias("size")).distinct()
    seen = _read_if_written(spark, known)
    if seen is None:
        return files, rows.limit(0)
    new = files.join(seen, ["path", "modified", "size"], "left_anti")
    again = new.join(seen.select("path").distinct(), "path", "left_semi").select(F.col("path").alias("_path"))
    return new, rows.join(again, F.col("_metadata.file_path") == F.col("_path"), "left_semi")


def run_upsert(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
               with_rates: bool = False, max_files_per_trigger: int | None = None,
               compact_every: int | None = None) -> None:
    """Process every delivery available now, then stop; rerunning with the
    same checkpoint resumes where the last run stopped.

    A stream knows files by their path and never reads one again.  So the
    rows of a file that was written anew since the last run are first copied
    to ``rewritten`` beside the table, which is streamed too; versions that
    were known already change nothing.

    With ``compact_every`` set, a batch that lands that many batches after
    the newest snapshot also writes a new snapshot, so reads of the current
    table never scan more than that many change folders past it.
    """
    schema = spark.read.parquet(source).schema
    known, rewritten = table_dir + "/source_files", table_dir + "/rewritten"
    new, rows = rewritten_files(spark, source, known)
    new = new.persist()  # as the files are before they are read
    try:
        new.count()
        rows.write.mode("append").parquet(rewritten)
        stream = delivery_stream(spark, source, schema, max_files_per_trigger) \
            .unionByName(delivery_stream(spark, rewritten, schema, max_files_per_trigger))
        query = (current_state(stream).writeStream.outputMode("update")
                 .foreachBatch(_sink(table_dir, with_rates, compact_every))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        new.write.mode("append").parquet(known)
    finally:
        new.unpersist()


def read_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rates of all months that have records in the labour force."""
    rates = spark.read.parquet(table_dir + "/rates").where("records > 0")
    return rates.select(F.col("year").cast("int"), F.col("month").cast("int"), "rate", "records", "revised")
