"""Column expressions on small hand-made values, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_salary_midpoint(spark):
    df = one_column(spark, ["0-999", "300,000-499,999", "1,000,000", "abc", None, "1 000-2,000"])
    got = [r[0] for r in df.select(X.salary_midpoint(F.col("v"))).collect()]
    assert got == [499.5, 399999.5, 1000000.0, None, None, None]


def test_experience_midpoint(spark):
    df = one_column(spark, ["I have never written code", "< 1 years", "5-10 years", "20+ years", "1-3 years",
                            "1-2-3", None])
    got = [r[0] for r in df.select(X.experience_midpoint(F.col("v"))).collect()]
    assert got == [0.0, 1.0, 7.5, 20.0, 2.0, None, None]


def test_income_tier_bounds(spark):
    df = one_column(spark, [9999.0, 10000.0, 25000.0, 50000.0, 50001.0, None, float("nan")], "double")
    got = [r[0] for r in df.select(X.income_tier(F.col("v"))).collect()]
    assert got == [config.TIER_LOW, config.TIER_LOWER_MIDDLE, config.TIER_UPPER_MIDDLE, config.TIER_UNKNOWN,
                   config.TIER_HIGH, config.TIER_UNKNOWN, config.TIER_UNKNOWN]


def test_extract_currency(spark):
    df = one_column(spark, ["Note (unskilled) Currency (EUR)", "No code", "Scope: (urban) workers Currency (INR)",
                            "Currency: (EUR) | Basis", None])
    got = [r[0] for r in df.select(X.extract_currency(F.col("v"))).collect()]
    assert got == ["EUR", None, "INR", "EUR", None]


def test_share_pct_rounds_half_even(spark):
    df = spark.createDataFrame([(1, 800), (1, 8), (3, 0), (1, 3)], "c long, t long")
    got = [r[0] for r in df.select(X.share_pct(F.col("c"), F.col("t"))).collect()]
    assert got == [0.12, 12.5, None, 33.33]


def test_count_caption_uses_exact_binary_rounding(spark):
    df = spark.createDataFrame([(1000, 50.0), (7, 12.25), (7, 12.35), (2, 0.05)], "c long, p double")
    got = [r[0] for r in df.select(X.count_caption(F.col("c"), F.col("p"))).collect()]
    assert got == ["1000人 (50.0 %)", "7人 (12.2 %)", "7人 (12.3 %)", "2人 (0.1 %)"]


def test_years_caption(spark):
    df = one_column(spark, [3.5, 12.0], "double")
    got = [r[0] for r in df.select(X.years_caption(F.col("v"))).collect()]
    assert got == ["經驗 = 3.5 year", "經驗 = 12.0 year"]


def test_short_label_counts_code_points(spark):
    df = one_column(spark, ["abcdefghijkl", "abcdefghijklm", "資料科學家與工程師們的工作", None])
    got = [r[0] for r in df.select(X.short_label(F.col("v"))).collect()]
    assert got == ["abcdefghijkl", "abcdefghij...", "資料科學家與工程師們...", None]


def test_question_code_and_type(spark):
    df = one_column(spark, ["q1", "q7_other", "q35_b_part_1", "q7_part_1", "q12_3", "q7__x",
                            "time_from_start_to_finish_seconds"])
    got = [tuple(r) for r in df.select(X.question_code(F.col("v")), X.question_type(F.col("v"))).collect()]
    assert got == [("q1", "Single Choice"), ("q7", "Multiple selection"), ("q35b", "Multiple selection"),
                   ("q7", "Multiple selection"), ("q12", "Multiple selection"), ("q7", "Multiple selection"),
                   ("time", "Multiple selection")]


def test_answered_is_exact(spark):
    df = one_column(spark, ["None", " None", "", "NA", "n/a", "Python", None, "null "])
    got = [r[0] for r in df.select(X.answered(F.col("v"))).collect()]
    assert got == [False, True, False, False, False, True, False, True]
