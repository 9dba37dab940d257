"""Two-row-header CSV exports read into the same shape as the Parquet inputs."""

from __future__ import annotations

import os

from wavefold.sources import csv as C

# Made-up export for the test: codes, then question texts, then two respondents.
EXPORT = (
    "Time from Start to Finish (seconds),Q3,Q5,Q7_Part_1,Q7_Part_2,Q7_OTHER\n"
    'Duration,Country?,"Title, if any - Selected Choice",Languages - Selected Choice - Python,'
    "Languages - Selected Choice - None,Languages - Selected Choice - Other\n"
    '510,Viet Nam,Data Scientist,Python,,"Other, with ""quotes""\nand a line break"\n'
    "423,Taiwan,Student,,None,\n"
)


def test_scan_export_and_texts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EXPORT)
    rows = C.scan_survey_csv(spark, path).collect()
    assert len(rows) == 2
    first = [r for r in rows if r["Q3"] == "Viet Nam"][0]
    assert first["Q7_OTHER"] == 'Other, with "quotes"\nand a line break'
    second = [r for r in rows if r["Q3"] == "Taiwan"][0]
    assert second["Q7_Part_2"] is None and second["Q7_Part_1"] is None

    texts = {r.column_code: (r.position, r.question_text) for r in C.scan_question_texts(spark, path, 2020).collect()}
    assert texts["Q5"] == (3, "Title, if any - Selected Choice")
    assert texts["Time from Start to Finish (seconds)"] == (1, "Duration")


def test_scan_lookup_with_dotted_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wages.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ref_area.label,time,obs_value\nIndia,2022,4029.5\n")
    got = C.scan_lookup_csv(spark, path, {"ref_area.label": "string", "time": "int", "obs_value": "double"}).collect()
    assert [tuple(r) for r in got] == [("India", 2022, 4029.5)]
