"""Queries on one question read its columns alone, and no query loses or stores whole answers."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from wavefold.plans import curated, raw_mart
from wavefold.plans.survey import SchemaMismatch, Survey


def test_a_trend_scans_only_its_questions_columns(spark, small_dir):
    plan = raw_mart.trend_job_titles(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = {c for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in re.findall(r"(q\d\w*):string", schema)}
    assert read == {"q5", "q23"}


def test_an_uncatalogued_column_stops_the_query(spark, small_dir):
    survey = Survey(spark, small_dir)
    survey.exports[2021] = survey.exports[2021].withColumn("q99", F.lit("made up for the test"))
    with pytest.raises(SchemaMismatch, match="2021:q99"):
        _ = survey.recoded_responses


def _checkpoint_bytes(spark) -> int:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_recoded_answers_are_not_checkpointed(spark, small_dir):
    before = _checkpoint_bytes(spark)
    _ = Survey(spark, small_dir).respondent_ids
    ids = _checkpoint_bytes(spark) - before
    assert curated.recoded_responses(spark, small_dir).count() > 0
    assert _checkpoint_bytes(spark) - before - ids <= 1.5 * ids


def test_schema_problems_give_catalog_positions(spark, small_dir):
    survey = Survey(spark, small_dir)
    export = survey.exports[2021]
    first, second, third = [c for c in export.columns if c.startswith("q")][:3]
    rest = [c for c in export.columns if c not in (first, second, third)]
    survey.exports[2021] = export.select(*rest, third, F.lit(1).alias(second), F.lit("x").alias("q99"))
    at = {r.column_code: r.position for r in survey.wave_columns.where("wave = 2021").collect()}
    found = {(r.column_code, r.issue): r.position for r in raw_mart.schema_problems(survey).where("wave = 2021").collect()}
    assert found[first, "missing_in_export"] == at[first]
    assert found[second, "not_string"] == at[second] and found[third, "position_mismatch"] == at[third]
    assert found["q99", "not_in_catalog"] == len(rest) + 3
