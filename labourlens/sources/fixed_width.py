"""Codebook-described fixed-width extracts.

A codebook row gives a variable's name, 1-based start position, width and
implied decimals.  The layout is small metadata (one row per variable), so
it is read once on the Spark driver and turned into a single ``select`` of
``substring`` expressions; the lines themselves are cut on the executors.

Lines are cleaned (one trailing carriage return dropped), headings (``#``)
and truncated lines are set aside as a quarantine, identical lines count
once, all-blank fields become null and implied decimals are applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Identifier variables that need 64-bit integers.
ID_VARIABLES = ("serial", "cpsid", "cpsidp", "hrhhid", "hrhhid2")


@dataclass(frozen=True)
class Field:
    name: str          # lower-case column name
    var_name: str      # name as written in the codebook
    start: int         # 1-based start position
    width: int
    decimals: int
    label: str | None

    @property
    def end(self) -> int:
        return self.start + self.width - 1

    @property
    def spark_type(self) -> str:
        if self.decimals > 0:
            return "double"
        return "bigint" if self.name in ID_VARIABLES else "int"


def read_layout(codebook_vars: DataFrame) -> list[Field]:
    """The codebook layout in start-position order."""
    rows = codebook_vars.select("var_name", "start_pos", "width", "implied_decimals", "var_label") \
        .orderBy("start_pos", "var_name").collect()
    return [Field(r.var_name.lower(), r.var_name, int(r.start_pos), int(r.width),
                  int(r.implied_decimals or 0), r.var_label) for r in rows]


def layout_end(layout: list[Field]) -> int:
    return max(f.end for f in layout)


def clean_record(record: str = "record") -> Column:
    """The line without one trailing carriage return.

    Plain string functions, not a regular expression: filters pushed below
    the parse repeat this expression, so it must be cheap per row.
    """
    line = F.col(record)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def rejection_reason(line: Column, end: int) -> Column:
    """'heading' for lines starting with '#', 'truncated' for lines shorter
    than the layout, null for lines that become records."""
    return F.when(line.startswith("#"), "heading").when(F.length(line) < end, "truncated")


def field_value(line: Column, f: Field) -> Column:
    """One field: null when all blank (or not a number), else the integer
    scaled by its implied decimals."""
    raw = F.trim(F.substring(line, f.start, f.width))
    if f.decimals > 0:
        return (raw.try_cast("bigint").cast("double") / F.lit(float(10 ** f.decimals))).alias(f.name)
    return raw.try_cast(f.spark_type).alias(f.name)


def parse_fixed_width(extract: DataFrame, layout: list[Field]) -> DataFrame:
    """Demographic records: one row per distinct accepted line.

    Repeated lines are found by a 128-bit hash of the line.  The fields are
    cut before that, so only those that a job uses are shuffled with the hash.
    """
    end = layout_end(layout)
    line = F.col("line")
    accepted = extract.select(clean_record().alias("line")).where(rejection_reason(line, end).isNull())
    fields = accepted.select(F.xxhash64("line").alias("_hash"), F.xxhash64(F.lit(1), "line").alias("_hash_2"),
                             *[field_value(line, f) for f in layout])
    # Equal lines have equal fields, so more keys change nothing, but a filter on a key runs before the shuffle.
    keys = [f.name for f in layout if f.name == "empstat"]
    return fields.dropDuplicates(["_hash", "_hash_2", *keys]).drop("_hash", "_hash_2")


def rejected_lines(extract: DataFrame, layout: list[Field]) -> DataFrame:
    """The quarantine: lines that cannot become records, with the reason."""
    end = layout_end(layout)
    line = clean_record()
    return (extract.select("file_name", "line_no", line.alias("_line"))
            .withColumn("reason", rejection_reason(F.col("_line"), end))
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", F.length("_line").cast("int").alias("length")))


def layout_validation(codebook_vars: DataFrame, extract: DataFrame) -> DataFrame:
    """Gaps, overlaps and fields beyond the longest non-heading record."""
    longest = extract.select(clean_record().alias("l")).where(~F.col("l").startswith("#")) \
        .agg(F.max(F.length("l"))).first()[0]
    w = Window.orderBy("start_pos", "var_name")
    prev_end = F.lag("end_pos").over(w)
    longest_lit = F.lit(longest).cast("int")
    return (codebook_vars.select("var_name", "start_pos", (F.col("start_pos") + F.col("width") - 1).alias("end_pos"))
            .withColumn("gap_before", F.when(prev_end.isNull(), F.col("start_pos") - 1)
                        .otherwise(F.col("start_pos") - prev_end - 1).cast("int"))
            .withColumn("beyond_records", F.coalesce(F.col("end_pos") > longest_lit, F.lit(True)))
            .select("var_name", F.col("start_pos").cast("int"), F.col("end_pos").cast("int"),
                    "gap_before", "beyond_records"))


def labelled_variables(codebook_values: DataFrame) -> list[str]:
    """Variables that carry value labels in the codebook."""
    return [r[0] for r in codebook_values.select("var_name").distinct().orderBy("var_name").collect()]


def decode_labels(records: DataFrame, layout: list[Field], codebook_values: DataFrame) -> DataFrame:
    """Each observed code of each labelled variable with its label and count."""
    from ..operators.joins import bounded_broadcast
    names = {f.name: f.var_name for f in layout}
    labelled = [v for v in labelled_variables(codebook_values) if v.lower() in names]
    if not labelled:
        return records.sparkSession.createDataFrame([], "var_name string, code int, value_label string, n bigint")
    long = records.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("var_name"), F.col(v.lower()).cast("int").alias("code")) for v in labelled
    ])).alias("kv")).select("kv.var_name", "kv.code").where(F.col("code").isNotNull())
    counts = long.groupBy("var_name", "code").agg(F.count(F.lit(1)).alias("n"))
    labels = bounded_broadcast(codebook_values.select(
        F.col("var_name").alias("_v"), F.col("code").alias("_c"), "value_label").dropDuplicates(["_v", "_c"]))
    joined = counts.join(labels, (counts.var_name == labels._v) & (counts.code == labels._c), "left")
    return joined.select("var_name", "code", "value_label", "n")
