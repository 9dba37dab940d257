"""Exact medians of continuous values, and respondents who rushed through the questionnaire."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import assert_same_rows, spark_rows
from wavefold.plans import curated
from wavefold.plans.survey import Survey
from wavefold.sources.store import MartStore, mart_root


def test_who_rushed(spark, odd_dir):
    found = curated.speeding_respondents(spark, odd_dir).toPandas()
    counts = curated.respondent_answer_counts(spark, odd_dir).toPandas().set_index("id").answered_cells
    assert len(found) == len(counts) and (found.set_index("id").answered_cells.sort_index() == counts.sort_index()).all()
    pace = (found.seconds / found.answered_cells).where(found.answered_cells > 0)
    typical = pace.groupby(found.surveyed_in).transform("median")
    assert np.allclose(found.typical_pace.astype(float), typical) and (found.rushed == (pace < typical / 3)).all() and found.rushed.any()
    kept = MartStore(spark, mart_root(spark, curated.UNHURRIED_MART, odd_dir)).read("recoded_responses")
    others = spark.createDataFrame([(int(i),) for i in found.id[~found.rushed]], "id long")
    every = Survey(spark, odd_dir).recoded_responses.join(others, "id")
    assert_same_rows(spark_rows(kept.select(every.columns)), spark_rows(every))
