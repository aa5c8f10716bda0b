"""Loading the survey tables from a data folder.

Every table is one Parquet dataset named ``<name>.parquet`` under the data
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan, so a job that needs four columns reads four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSONS = "survey_persons"
EXTRACT = "extract_records"
CODEBOOK_VARS = "codebook_vars"
CODEBOOK_VALUES = "codebook_values"
INDUSTRIES = "industry_names"
STATE_NAMES = "state_names"
STATE_CODES = "state_codes"
LOCKDOWNS = "state_lockdowns"
GEOGRAPHY = "state_geography"
CASES = "case_history"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).persons``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def persons(self) -> DataFrame:
        return self.read(PERSONS)

    @property
    def extract(self) -> DataFrame:
        return self.read(EXTRACT)

    @property
    def codebook_vars(self) -> DataFrame:
        return self.read(CODEBOOK_VARS)

    @property
    def codebook_values(self) -> DataFrame:
        return self.read(CODEBOOK_VALUES)

    @property
    def industries(self) -> DataFrame:
        return self.read(INDUSTRIES)

    @property
    def state_names(self) -> DataFrame:
        return self.read(STATE_NAMES)

    @property
    def state_codes(self) -> DataFrame:
        return self.read(STATE_CODES)

    @property
    def lockdowns(self) -> DataFrame:
        return self.read(LOCKDOWNS)

    @property
    def geography(self) -> DataFrame:
        return self.read(GEOGRAPHY)

    @property
    def cases(self) -> DataFrame:
        return self.read(CASES)
