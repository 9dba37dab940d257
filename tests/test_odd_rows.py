"""Queries over the small tables with nulls, repeated rows and repeated keys keep their grain and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavefold.plans import curated, insights, raw_mart
from wavefold.plans.survey import Survey


def test_ids_dense_and_unique(spark, odd_dir):
    ids = raw_mart.respondent_ids(spark, odd_dir)
    n = ids.count()
    assert ids.select("surveyed_in", "response_uid").distinct().count() == n
    agg = ids.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert (agg[0], agg[1], agg[2]) == (0, n - 1, n)


def test_profile_one_row_per_respondent(spark, odd_dir):
    p = curated.respondent_profile(spark, odd_dir)
    assert p.count() == p.select("id").distinct().count()
    assert p.where(F.col("job_title_group").isNull()).count() == 0


def test_long_rows_equal_answered_cells(spark, odd_dir):
    s = Survey(spark, odd_dir)
    cells = s.answer_cells.where(~F.col("column_code").isin("time_from_start_to_finish_seconds",
                                                            "duration_in_seconds")).count()
    assert s.recoded_responses.count() == cells


def test_flag_reasons_add_up(spark, odd_dir):
    rows = insights.salary_flag_counts(spark, odd_dir).collect()
    assert rows and all(r.no_salary + r.too_low + r.too_high == r.wrong_info for r in rows)


def test_tier_mix_sums_to_wave_size(spark, odd_dir):
    mix = insights.income_tier_mix_by_wave(spark, odd_dir).groupBy("surveyed_in").agg(F.sum("respondents").alias("n"))
    sizes = curated.respondent_profile(spark, odd_dir).groupBy("surveyed_in").agg(F.count(F.lit(1)).alias("m"))
    assert mix.join(sizes, "surveyed_in").where(F.col("n") != F.col("m")).count() == 0


def test_imputation_keeps_observed_values(spark, odd_dir):
    floor = Survey(spark, odd_dir).country_wage_floor
    observed = floor.where(F.col("minimum_wage_in_usd").isNotNull())
    assert observed.where(F.abs(F.col("annual_salary") - F.col("minimum_wage_in_usd") * 12) > 1e-6).count() == 0
    assert floor.select("country").distinct().count() == floor.count()


def test_repeated_rows_found(spark, odd_dir):
    rep = raw_mart.repeated_export_rows(spark, odd_dir)
    assert rep.where(F.col("copies") < 2).count() == 0
