"""Fixed-width extract: round trips through a layout, quarantine and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from labourlens.sources import fixed_width as fw

LAYOUT = [("YEAR", 1, 4, 0, "Year"), ("SERIAL", 5, 8, 0, "Serial"), ("WTFINL", 13, 8, 4, "Weight"),
          ("SEX", 21, 1, 0, "Sex"), ("IND", 22, 4, 0, "Industry")]


def layout_df(spark):
    return spark.createDataFrame([(v, s, w, d, lab, "P") for v, s, w, d, lab in LAYOUT],
                                 "var_name string, start_pos int, width int, implied_decimals int, "
                                 "var_label string, record_type string")


def line(year, serial, weight, sex, ind):
    w = "        " if weight is None else f"{round(weight * 10000):08d}"
    s = " " if sex is None else str(sex)
    return f"{year:04d}{serial:08d}{w}{s}{ind:04d}"


def test_round_trip_and_quarantine(spark):
    records = [(2020, 1, 12.3456, 1, 4670), (2020, 2, None, None, 170), (2021, 3, 0.0001, 2, 9890)]
    lines = [("f1", 1, "#heading of the file"), ("f1", 2, line(*records[0]) + "\r"),
             ("f1", 3, line(*records[1])), ("f1", 4, line(*records[0])),
             ("f2", 1, line(*records[2])), ("f2", 2, line(*records[2])[:15])]
    extract = spark.createDataFrame(lines, "file_name string, line_no bigint, record string").repartition(3)
    layout = fw.read_layout(layout_df(spark))
    parsed = fw.parse_fixed_width(extract, layout)
    assert [f.name for f in parsed.schema.fields] == ["year", "serial", "wtfinl", "sex", "ind"]
    assert dict((f.name, f.dataType.simpleString()) for f in parsed.schema.fields) == \
        {"year": "int", "serial": "bigint", "wtfinl": "double", "sex": "int", "ind": "int"}
    assert sorted(tuple(r) for r in parsed.collect()) == sorted(records)
    rejected = {(r.file_name, r.line_no): (r.reason, r.length) for r in fw.rejected_lines(extract, layout).collect()}
    assert rejected == {("f1", 1): ("heading", 20), ("f2", 2): ("truncated", 15)}


def test_layout_validation_flags_gaps_and_overlaps(spark):
    vars_ = spark.createDataFrame([("A", 1, 4, 0, "a", "P"), ("B", 7, 2, 0, "b", "P"), ("C", 8, 3, 0, "c", "P")],
                                  "var_name string, start_pos int, width int, implied_decimals int, "
                                  "var_label string, record_type string")
    extract = spark.createDataFrame([("f", 1, "#" * 40), ("f", 2, "123456789\r")],
                                    "file_name string, line_no bigint, record string")
    got = {r.var_name: (r.end_pos, r.gap_before, r.beyond_records)
           for r in fw.layout_validation(vars_, extract).collect()}
    assert got == {"A": (4, 0, False), "B": (8, 2, False), "C": (10, -1, True)}


def test_decode_labels(spark):
    layout = fw.read_layout(layout_df(spark))
    records = spark.createDataFrame([(2020, 1, 1.0, 1, 1), (2020, 2, 1.0, 2, 1), (2020, 3, 1.0, 9, 1),
                                     (2020, 4, 1.0, None, 1)],
                                    "year int, serial bigint, wtfinl double, sex int, ind int")
    labels = spark.createDataFrame([("SEX", 1, "Male"), ("SEX", 2, "Female"), ("SEX", 2, "Female")],
                                   "var_name string, code int, value_label string")
    got = sorted(tuple(r) for r in fw.decode_labels(records, layout, labels).collect())
    assert got == [("SEX", 1, "Male", 1), ("SEX", 2, "Female", 1), ("SEX", 9, None, 1)]
    assert records.where(F.col("sex").isNull()).count() == 1
