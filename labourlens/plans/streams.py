"""Streaming outputs over the delivered survey records.

Each job streams the data folder's survey records into a table and returns
it as it is after the stream.  Table and checkpoint lie beside each other in
a folder that stays the same for a data folder, so another run resumes where
the last one stopped and reads only files that arrived or were written anew
since.  One run at a time may write to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import dataset_folder
from ..sources.tables import PERSONS
from ..streaming import upsert as U
from .oracle import CURRENT_RECORDS_CTE


def survey_upsert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream deliveries into a current table where a later revision
    replaces an earlier one; return the table after the whole stream."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/survey_current"
    U.run_upsert(spark, f"{data_dir.rstrip('/')}/{PERSONS}.parquet", out + "/table", out + "/checkpoint")
    return U.read_current(spark, out + "/table")


def streaming_monthly_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the weighted unemployment rate per survey month current as
    deliveries arrive; return the rates after the whole stream."""
    out = (out_dir or dataset_folder(spark, data_dir)) + "/monthly_rates"
    U.run_upsert(spark, f"{data_dir.rstrip('/')}/{PERSONS}.parquet", out + "/table", out + "/checkpoint", with_rates=True)
    return U.read_rates(spark, out + "/table")


# Reference SQL (DuckDB) --------------------------------------------------

# Current table after the whole stream, in DuckDB.
SURVEY_UPSERT_STREAM_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
v AS (SELECT year, month, serial, pernum, count(DISTINCT release_ts) AS versions FROM survey_persons GROUP BY 1, 2, 3, 4)
SELECT c.year, c.month, c.serial, c.pernum, c.release_ts, c.empstat, c.labforce, c.wtfinl, c.ind, c.statefip, v.versions
FROM current c JOIN v USING (year, month, serial, pernum)"""

# Monthly rates over current records, in DuckDB.
STREAMING_MONTHLY_RATES_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
v AS (SELECT year, month, serial, pernum, count(DISTINCT release_ts) AS versions FROM survey_persons GROUP BY 1, 2, 3, 4)
SELECT c.year, c.month,
  sum(CASE WHEN wtfinl IS NULL THEN NULL WHEN empstat BETWEEN 20 AND 29 THEN wtfinl ELSE 0 END) / nullif(sum(wtfinl), 0)
    AS rate,
  count(*) AS records, count(*) FILTER (WHERE v.versions > 1) AS revised
FROM current c JOIN v USING (year, month, serial, pernum)
WHERE empstat BETWEEN 10 AND 29 GROUP BY 1, 2"""
