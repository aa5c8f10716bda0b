"""Source round trips on files the tests write."""

from __future__ import annotations

from labourlens.sources import fixed_width as fw
from labourlens.sources.text import read_codebook_xml, read_csv


def test_csv_with_bom_crlf_and_blank(spark, scratch):
    path = scratch + "/lockdowns.csv"
    with open(path, "wb") as fh:
        fh.write("﻿statefip,state,lockdown_start\r\n1,Lunsta,3/28/20\r\n2,Helcor,\r\n4,Venven,3/26/2020".encode())
    df = read_csv(spark, path, "statefip int, state string, lockdown_start string")
    assert [tuple(r) for r in df.orderBy("statefip").collect()] == \
        [(1, "Lunsta", "3/28/20"), (2, "Helcor", None), (4, "Venven", "3/26/2020")]


def test_xml_codebook(spark, scratch):
    # Made-up codebook content for the test.
    xml = """<codeBook><dataDscr>
<var ID="YEAR" name="YEAR" dcml="0"><location StartPos="1" EndPos="4" width="4"/><labl>Survey year</labl></var>
<var ID="WTFINL" name="WTFINL" dcml="4"><location StartPos="5" EndPos="12" width="8"/><labl>Weight</labl></var>
<var ID="SEX" name="SEX" dcml="0"><location StartPos="13" EndPos="13" width="1"/><labl>Sex</labl>
<catgry><catValu>1</catValu><labl>Male</labl></catgry><catgry><catValu>2</catValu><labl>Female</labl></catgry></var>
</dataDscr></codeBook>"""
    path = scratch + "/codebook.xml"
    with open(path, "w") as fh:
        fh.write(xml)
    variables, values = read_codebook_xml(spark, path)
    layout = fw.read_layout(variables)
    assert [(f.name, f.start, f.width, f.decimals) for f in layout] == \
        [("year", 1, 4, 0), ("wtfinl", 5, 8, 4), ("sex", 13, 1, 0)]
    assert sorted(tuple(r) for r in values.collect()) == [("SEX", 1, "Male"), ("SEX", 2, "Female")]
    lines = spark.createDataFrame([("f", 1, "2020001234561")], "file_name string, line_no bigint, record string")
    assert [tuple(r) for r in fw.parse_fixed_width(lines, layout).collect()] == [(2020, 12.3456, 1)]
