"""Headed CSV lookups and the XML codebook.

CSV lookups are read with an explicit schema (no inference pass); a byte
order mark, CRLF line ends and empty fields are handled by the reader.
The XML codebook (``<var>`` elements with a ``<location>`` and category
labels) is read with Spark's XML source into the two codebook tables the
fixed-width reader takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A headed CSV file with a declared schema; blank fields are null."""
    return (spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "PERMISSIVE")
            .schema(schema).csv(path))


VAR_SCHEMA = ("_ID string, _name string, _dcml int, labl string, "
              "location struct<_StartPos:int, _EndPos:int, _width:int>, "
              "catgry array<struct<catValu:string, labl:string>>")


def read_codebook_xml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(codebook_vars, codebook_values) from an XML codebook."""
    xml = spark.read.format("xml").option("rowTag", "var").schema(VAR_SCHEMA).load(path)
    width = F.coalesce(F.col("location._width"), F.col("location._EndPos") - F.col("location._StartPos") + 1)
    variables = xml.select(F.upper(F.coalesce("_name", "_ID")).alias("var_name"),
                           F.col("location._StartPos").alias("start_pos"), width.cast("int").alias("width"),
                           F.coalesce("_dcml", F.lit(0)).alias("implied_decimals"),
                           F.trim("labl").alias("var_label"), F.lit("P").alias("record_type"))
    values = xml.select(F.upper(F.coalesce("_name", "_ID")).alias("var_name"), F.explode("catgry").alias("c")) \
        .select("var_name", F.trim("c.catValu").try_cast("int").alias("code"), F.trim("c.labl").alias("value_label")) \
        .where(F.col("code").isNotNull())
    return variables, values
