"""What queries send between tasks and through the driver, judged by their plans."""

from __future__ import annotations

import re

import pytest

from wavefold import config
from wavefold.plans import curated, insights
from wavefold.plans.survey import Survey


def _nodes(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(node.initialPlan())
    for i in range(node.children().size()):
        yield from _nodes(node.children().apply(i))


def _columns(node) -> set[str]:
    return {node.output().apply(i).name() for i in range(node.output().size())}


def _sent(df, kind: str) -> list:
    return [n for n in _nodes(df._jdf.queryExecution().executedPlan()) if n.nodeName() == kind]


@pytest.mark.parametrize("frame", ["raw_responses", "recoded_responses", "answer_cells"])
def test_no_export_is_broadcast(spark, small_dir, frame):
    scans = [n for b in _sent(getattr(Survey(spark, small_dir), frame), "BroadcastExchange") for n in _nodes(b) if n.nodeName().startswith("Scan parquet")]
    assert not any("response_uid" in _columns(n) for n in scans)


def test_answers_are_counted_before_respondents_are_shuffled(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = _sent(curated.respondent_answer_counts(spark, small_dir), "Exchange")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sent and not any(re.match(r"q\d", c) for n in sent for c in _columns(n))


@pytest.mark.parametrize("query", [insights.student_counts_by_wave, insights.language_combination_trend, insights.title_by_activity,
                                   insights.language_share_by_income_tier, insights.salary_flag_counts, insights.salary_midpoint_by_tier_wave])
def test_counts_shuffle_no_respondents(spark, small_dir, query):
    assert not any({"response_uid", "id"} & _columns(n) for n in _sent(query(spark, small_dir), "Exchange"))


def test_only_the_segments_answers_are_shuffled(spark, small_dir):
    sent = [n for n in _sent(curated.country_segment_responses(spark, small_dir), "Exchange") if "cells" in _columns(n)]
    assert sent and all(config.DEFAULT_SEGMENT_COUNTRY in n.toString() for n in sent)
