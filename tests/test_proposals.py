"""Proposals for the crosswalk against the one that people filled in."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wavefold.plans import proposals
from wavefold.plans.survey import Survey


def test_the_crosswalk_is_found_again(spark, small_dir):
    rows = proposals.crosswalk_proposals(spark, small_dir).collect()
    crosswalk = {r.name: r for r in Survey(spark, small_dir).crosswalk.collect()}
    assert len(rows) == len({(r.wave, r.name) for r in rows}) == 3 * len(crosswalk)
    wrong = [r for r in rows if (r.code or "-") != crosswalk[r.name][f"code_{r.wave}"]]
    assert len(wrong) <= 0.02 * len(rows), wrong
    proposed = [(r.wave, r.code) for r in rows if r.code]
    assert len(proposed) == len(set(proposed)) and all((r.code is None) == (r.stem is None) for r in rows)


def test_a_waves_own_codes_are_not_read(spark, small_dir, monkeypatch):
    """The codes of one wave are emptied, as they are before anybody has filled them in."""
    want = {(r.name, r.code) for r in proposals.crosswalk_proposals(spark, small_dir).where("wave = 2022").collect()}
    crosswalk = Survey(spark, small_dir).crosswalk.withColumn("code_2022", F.lit("-"))
    monkeypatch.setattr(Survey, "crosswalk", crosswalk)
    assert {(r.name, r.code) for r in proposals.crosswalk_proposals(spark, small_dir).where("wave = 2022").collect()} == want


def test_likeness_of_texts_and_answers(spark):
    texts = spark.createDataFrame([("How old are you?",), ("how OLD are you",), ("Which tools?",), (None,)], "text string")
    found = {(r.text, r.other): r.likeness for r in proposals.text_likeness(texts).collect()}
    assert found["How old are you?", "how OLD are you"] == pytest.approx(1) and ("Which tools?", "How old are you?") not in found
    counts = spark.createDataFrame([(1, "a", "Yes", 3), (1, "a", "No", 1), (2, "b", " yes ", 1), (2, "b", "no", 1)], "wave int, code string, response string, n long")
    assert {r.likeness for r in proposals.answer_likeness(counts).collect()} == {0.75}


def test_no_question_is_proposed_twice():
    pairs = pd.DataFrame([("x", "q1", 0.9), ("y", "q1", 0.95), ("x", "q2", 0.6), ("z", "q2", 0.6)], columns=["name", "code", "likeness"])
    assert set(proposals.best_pairs(pairs).itertuples(index=False, name=None)) == {("y", "q1", 0.95), ("x", "q2", 0.6)}
