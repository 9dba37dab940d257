"""Answer recodes: the 2022 student rewrite and the rule-book replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold import config


def promote_answer(long: DataFrame, wave: int = config.STUDENT_WAVE,
                   source: tuple[str, str] = config.STUDENT_SOURCE,
                   target: tuple[str, str] = config.STUDENT_TARGET,
                   flag: str = "_promote") -> DataFrame:
    """Rewrites the `source` answer of `wave` as `target` on rows whose respondent
    has no `target` question answer.

    `flag` marks, per respondent, that the rewrite applies; it is computed on
    the wide export row (see `Survey.student_flags`), so the rewrite is a
    narrow projection.
    """
    sq, sa = source
    tq, ta = target
    qi, resp = F.col("question_index"), F.col("response")
    promote = (F.col("surveyed_in") == wave) & (qi == sq) & (resp == sa) & F.col(flag)
    return long.withColumns({
        "question_index": F.when(promote, F.lit(tq)).otherwise(qi),
        "response": F.when(promote, F.lit(ta)).otherwise(resp),
    })


def answer_rules(rule_book: DataFrame, question_names: DataFrame) -> DataFrame:
    """Rule-book rows whose rule set is named like a canonical question."""
    names = question_names.select(F.col("name").alias("rule_set")).distinct()
    return rule_book.join(F.broadcast(names), "rule_set", "left_semi").select("rule_set", "source", "target")


def recode_answers(long: DataFrame, rules: DataFrame) -> DataFrame:
    """Replaces a response equal to a rule's source, within the rule's question.

    One pass: a replaced value is never matched again, and nothing else is
    trimmed or case-folded. `rules` is a small, size-checked broadcast side.
    The answer as it was before the rules is kept as `response_before`.
    """
    r = rules.select(F.col("rule_set").alias("_q"), F.col("source").alias("_src"), F.col("target").alias("_tgt"))
    joined = long.join(r, (F.col("question_index") == F.col("_q")) & (F.col("response") == F.col("_src")), "left")
    return joined.withColumns({
        "response_before": F.col("response"),
        "response": F.coalesce(F.col("_tgt"), F.col("response")),
    }).drop("_q", "_src", "_tgt")
