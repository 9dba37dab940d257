"""Sketch-based queries stay within their stated error, and one wave can be reloaded in place."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavefold.plans import insights, raw_mart
from wavefold.plans.survey import Survey


def test_approx_distinct_within_five_percent(spark, oracle_dir):
    approx = insights.approx_respondents_by_country(spark, oracle_dir)
    exact = (Survey(spark, oracle_dir).respondent_profile.where(F.col("country").isNotNull())
             .groupBy("surveyed_in", "country").agg(F.count_distinct("id").alias("exact")))
    joined = exact.join(approx, ["surveyed_in", "country"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_respondents").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_respondents") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_quartiles_are_members_with_close_ranks(spark, oracle_dir):
    s = Survey(spark, oracle_dir)
    got = {(r.surveyed_in, r.area): r for r in insights.approx_salary_quartiles_by_area(spark, oracle_dir).collect()}
    flags = s.salary_plausibility_flags.where(F.col("salary_group") == "correct_info")
    rows = flags.join(s.country_wage_floor.select("country", "area"), "country").where(F.col("area").isNotNull())
    groups = {}
    for r in rows.select("surveyed_in", "area", "salary_mean").collect():
        groups.setdefault((r.surveyed_in, r.area), []).append(r.salary_mean)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].respondents == n
        for p, q in ((0.25, got[key].q1), (0.5, got[key].q2), (0.75, got[key].q3)):
            assert q in values
            first, last = values.index(q) + 1, n - values[::-1].index(q)
            target = p * n
            # some rank holding the value lies within 1% of the group size of p * n
            assert first - 0.01 * n - 1 <= target <= last + 0.01 * n + 1


def test_replace_one_wave_keeps_the_others(spark, small_dir):
    cols = ["respondent_id", "question_index", "response", "responded_in"]
    built = sorted(tuple(r) for r in raw_mart.build_raw_mart(spark, small_dir).select(*cols).collect())
    once = sorted(tuple(r) for r in raw_mart.replace_wave_answers(spark, small_dir, 2021).select(*cols).collect())
    twice = sorted(tuple(r) for r in raw_mart.replace_wave_answers(spark, small_dir, 2021).select(*cols).collect())
    assert built == once == twice
    survey = Survey(spark, small_dir)
    views = spark.table("aggregated_responses").count()
    assert views == raw_mart.aggregate_answers(survey.raw_answers, survey.raw_question_catalog).count()
