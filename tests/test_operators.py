"""Operators on small hand-made frames: ids, copies, rewrites, recodes, top-k, medians."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wavefold.operators import recode as R
from wavefold.operators import reshape as S


def _export(spark, folder, rows, files=1):
    """Writes a tiny export (uid, submitted_at, q1, q2_part_1) split over `files` files."""
    df = spark.createDataFrame(rows, "response_uid string, submitted_at timestamp, q1 string, q2_part_1 string")
    df.repartition(files).write.parquet(folder)
    return spark.read.parquet(folder)


def test_ids_are_dense_ordered_and_split_independent(spark, scratch_dir):
    t = dt.datetime(2020, 1, 1)
    a = [("R_b", t, "x", None), ("R_a", t, "y", "z"), ("R_c", t - dt.timedelta(days=1), None, None)]
    b = [("R_e", t, "x", None), ("R_d", t, "x", None), ("R_d", t, "x", None)]  # R_d is stored twice
    results = []
    for files in (1, 3):
        exports = {2020: _export(spark, os.path.join(scratch_dir, f"a{files}"), a, files),
                   2021: _export(spark, os.path.join(scratch_dir, f"b{files}"), b, files)}
        ids = S.respondent_ids(S.respondent_keys(exports))
        results.append(sorted((r.surveyed_in, r.response_uid, r.ordinal, r.id) for r in ids.collect()))
    assert results[0] == results[1]
    assert results[0] == [(2020, "R_a", 2, 1), (2020, "R_b", 3, 2), (2020, "R_c", 1, 0),
                          (2021, "R_d", 1, 3), (2021, "R_e", 2, 4)]


def test_copies_count_once_and_na_tokens_drop(spark, scratch_dir):
    t = dt.datetime(2020, 1, 1)
    rows = [("R_a", t, "None", " R "), ("R_a", t, "None", " R "), ("R_b", t, "", "NA")]
    exports = {2020: _export(spark, os.path.join(scratch_dir, "c"), rows, 2)}
    keys = S.respondent_keys(exports)
    cells = S.raw_cells(exports, extra=S.extra_copies(exports, keys))
    assert sorted(tuple(r) for r in cells.collect()) == [(2020, "R_a", "q2_part_1", " R ")]


def test_promote_answer_only_without_title(spark):
    rows = [(1, 2022, "q5", "Yes", True), (2, 2022, "q5", "Yes", False), (2, 2022, "job_title", "Data Analyst", False),
            (3, 2021, "q5", "Yes", True)]
    df = spark.createDataFrame(rows, "id long, surveyed_in int, question_index string, response string, _promote boolean")
    got = sorted(tuple(r)[:4] for r in R.promote_answer(df).collect())
    assert got == [(1, 2022, "job_title", "Student"), (2, 2022, "job_title", "Data Analyst"),
                   (2, 2022, "q5", "Yes"), (3, 2021, "q5", "Yes")]


def test_recode_is_one_pass_and_scoped(spark):
    rules = spark.createDataFrame([("salary", "a", "b"), ("salary", "b", "c"), ("ide_tool", " X ", "X")],
                                  "rule_set string, source string, target string")
    rows = [(1, "salary", "a"), (1, "salary", "b"), (1, "ide_tool", " X "), (1, "ide_tool", "Jupyter"),
            (1, "country", "a"), (2, "ide_tool", " X ")]
    df = spark.createDataFrame(rows, "id long, question_index string, response string")
    got = sorted((r.id, r.question_index, r.response) for r in R.recode_answers(df, F.broadcast(rules)).collect())
    assert got == [(1, "country", "a"), (1, "ide_tool", "Jupyter"), (1, "ide_tool", "X"), (1, "salary", "b"),
                   (1, "salary", "c"), (2, "ide_tool", "X")]
