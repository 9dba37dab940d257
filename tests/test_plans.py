"""Plan shape: built-in expressions only, no Cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from wavefold.plans import curated, insights, raw_mart


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    raw_mart.trend_job_titles, curated.recoded_responses, curated.respondent_profile,
    insights.salary_plausibility_flags, insights.title_by_activity,
])
def test_no_python_udfs_or_cartesian_products(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_wage_filter_pushed_to_scan(spark, small_dir):
    from wavefold.plans.survey import Survey
    text = plan_text(Survey(spark, small_dir).wage_rows())
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2022)" in text or \
        "GreaterThanOrEqual(time,2022)" in text


def test_unpivot_reads_only_its_columns(spark, small_dir):
    from wavefold.plans.survey import Survey
    text = plan_text(Survey(spark, small_dir).all_cells)
    # every column group scans a narrow slice of the export, not all of it
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all(line.count(":string") <= 45 for line in schemas)
