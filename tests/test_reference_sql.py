"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, spark_rows
from wavefold.plans import audits, curated, insights, raw_mart
from wavefold.plans.reference_sql import reference_sql

QUERIES = {
    "wave_column_catalog": raw_mart.wave_column_catalog,
    "raw_question_catalog": raw_mart.raw_question_catalog,
    "wave_answer_cells": raw_mart.wave_answer_cells,
    "respondent_ids": raw_mart.respondent_ids,
    "aggregated_responses": raw_mart.aggregated_responses,
    "trend_job_titles": raw_mart.trend_job_titles,
    "trend_job_tasks": raw_mart.trend_job_tasks,
    "trend_languages": raw_mart.trend_languages,
    "trend_databases": raw_mart.trend_databases,
    "trend_visualization": raw_mart.trend_visualization,
    "trend_ml_algorithms": raw_mart.trend_ml_algorithms,
    "longitudinal_trends": raw_mart.longitudinal_trends,
    "matched_questions_across_waves": raw_mart.matched_questions_across_waves,
    "crosswalk_codes": curated.crosswalk_codes,
    "unasked_questions": curated.unasked_questions,
    "curated_question_catalog": curated.curated_question_catalog,
    "recoded_responses": curated.recoded_responses,
    "respondent_profile": curated.respondent_profile,
    "students_without_title": curated.students_without_title,
    "salary_bracket_order": curated.salary_bracket_order,
    "experience_bracket_order": curated.experience_bracket_order,
    "wage_currency_codes": audits.wage_currency_codes,
    "country_gdp_tiers": audits.country_gdp_tiers,
    "country_wage_floor": audits.country_wage_floor,
    "salary_plausibility_flags": insights.salary_plausibility_flags,
    "salary_flag_counts": insights.salary_flag_counts,
    "quality_tally": insights.quality_tally,
    "student_counts_by_wave": insights.student_counts_by_wave,
    "language_combination_trend": insights.language_combination_trend,
    "language_skill_matrix": curated.language_skill_matrix,
    "income_tier_mix_by_wave": insights.income_tier_mix_by_wave,
    "respondents_by_country_wave": insights.respondents_by_country_wave,
    "salary_by_title_wave": insights.salary_by_title_wave,
    "salary_midpoint_by_tier_wave": insights.salary_midpoint_by_tier_wave,
    "experience_salary_crosstab": insights.experience_salary_crosstab,
    "title_by_activity": insights.title_by_activity,
    "language_share_by_income_tier": insights.language_share_by_income_tier,
    "enrichment_gaps": audits.enrichment_gaps,
    "answer_domains": curated.answer_domains,
    "country_segment_responses": curated.country_segment_responses,
    "respondent_answer_counts": curated.respondent_answer_counts,
    "country_key_coverage": audits.country_key_coverage,
    "code_reuse_across_waves": audits.code_reuse_across_waves,
    "question_text_changes": audits.question_text_changes,
    "duration_by_wave": insights.duration_by_wave,
    "written_in_answers": insights.written_in_answers,
    "country_trends": raw_mart.country_trends,
    "wave_retention_by_country": insights.wave_retention_by_country,
}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n in SQL))
def test_matches_reference_sql(spark, oracle_dir, name):
    want = duck(oracle_dir).sql(SQL[name]).fetchall()
    got = spark_rows(QUERIES[name](spark, oracle_dir))
    assert_same_rows(got, want, name)
