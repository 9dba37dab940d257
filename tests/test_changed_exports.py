"""Jobs on exports that were changed for the test: repeated rows, corrected answers, CSV records."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wavefold.plans import raw_mart


@pytest.fixture
def tables(small_dir, scratch_dir):
    """The small tables, with five made-up submissions as the 2021 export."""
    for name in os.listdir(small_dir):
        if name != "wave2021_export.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(scratch_dir, name))
    export = pq.read_table(os.path.join(small_dir, "wave2021_export.parquet")).slice(0, 5)
    rows = [dict.fromkeys(export.column_names) | {
        "response_uid": f"R_{i}", "submitted_at": export["submitted_at"][0].as_py(), "time_from_start_to_finish_seconds": "60",
        "q3": "Taiwan", "q5": "Student"} for i in range(5)]

    def write(changed: list[dict]) -> str:
        pq.write_table(pa.Table.from_pylist(changed, export.schema), os.path.join(scratch_dir, "wave2021_export.parquet"))
        return scratch_dir

    write(rows)
    return rows, write


def test_repeated_rows_tell_equal_from_changed_copies(spark, tables):
    rows, write = tables
    folder = write([*rows, rows[0], rows[0], rows[1] | {"q5": "Statistician"}])
    found = raw_mart.repeated_export_rows(spark, folder).where("surveyed_in = 2021").collect()
    assert {(r.response_uid, r.copies, r.all_equal) for r in found} == {("R_0", 3, True), ("R_1", 2, False)}


def _titles(responses):
    rows = responses.where("responded_in = 2021 AND question_index = 'q5'").collect()
    return sorted((r.respondent_id, r.response) for r in rows)


def test_a_corrected_export_replaces_its_wave_alone(spark, tables):
    rows, write = tables
    before = raw_mart.build_raw_mart(spark, write(rows))
    assert _titles(before) == [(i, "Student") for i in range(1, 6)]
    others = before.where("responded_in <> 2021").count()
    after = raw_mart.replace_wave_answers(spark, write([rows[0], rows[1] | {"q5": "Statistician"}]), 2021)
    assert _titles(after) == [(1, "Student"), (2, "Statistician")]
    assert after.where("responded_in <> 2021").count() == others
    assert spark.sql("SELECT response_count FROM aggregated_responses WHERE surveyed_in = 2021 AND response = 'Taiwan'").collect() == [(2,)]


# Made up for the test: CSV records as a collection site delivers them.
RECORDS = [
    (7, 2021, '"Taiwan"," said ""hi"",\nthen left ",'), (3, 2021, "Q3,Q7_OTHER,Q32_B_Part_1"), (9, 2021, "India"),
    (5, 2021, 'Country?,Languages - Selected Choice - Other,"Databases, B - Selected Choice - X"'),
    (8, 2021, "India"), (1, 2022, "Q4,Q35_B_2"), (2, 2022, "Country?,Databases - X"), (4, 2022, "None,X"), (6, 2021, ""),
]


def test_csv_records_make_a_raw_mart(spark, scratch_dir):
    rows = pa.Table.from_pylist([dict(zip(("record_id", "wave", "record"), r)) for r in RECORDS],
                                pa.schema([("record_id", pa.int64()), ("wave", pa.int32()), ("record", pa.string())]))
    pq.write_table(rows, os.path.join(scratch_dir, "csv_exports.parquet"))
    want = sorted([(2, "q3", "Taiwan", 2021), (2, "q7", ' said "hi",\nthen left ', 2021), (3, "q3", "India", 2021),
                   (4, "q3", "India", 2021), (1, "q35", "X", 2022)])
    for _ in range(2):  # a second run replaces the first
        assert sorted(map(tuple, raw_mart.import_csv_exports(spark, scratch_dir).collect())) == want
    questions = {(r.question_index, r.question_description, r.surveyed_in) for r in spark.table("questions").collect()}
    assert ("q32b", "Databases, B", 2021) in questions and len(questions) == 5
    counts = spark.sql("SELECT response, response_count FROM aggregated_responses WHERE surveyed_in = 2021 AND question_index = 'q3'")
    assert sorted(map(tuple, counts.collect())) == [("India", 2), ("Taiwan", 1)]
