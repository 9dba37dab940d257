"""Column expressions used across the survey build.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavefold import config


def answered(cell: Column, na_tokens: Iterable[str] = config.NA_TOKENS) -> Column:
    """True when a raw export cell holds an answer (not null, not a missing-value token)."""
    return cell.isNotNull() & ~cell.isin(list(na_tokens))


def null_if_nan(c: Column) -> Column:
    """NaN becomes null, so that comparisons and maxima treat it as missing."""
    return F.when(~F.isnan(c), c)


def question_stem(text: Column, separator: str = config.STEM_SEPARATOR) -> Column:
    """The question text before the first separator, or all of it."""
    return F.substring_index(text, separator, 1)


def option_label(text: Column, separator: str = config.OPTION_SEPARATOR) -> Column:
    """The option part of '<stem> - Selected Choice - <option>', else null."""
    return F.when(F.instr(text, separator) > 0, F.substring_index(text, separator, -1))


def question_code(column_code: Column, alphabet: str = config.SUB_QUESTION_ALPHABET) -> Column:
    """Question code of a physical column: q7_part_1 -> q7, q35_b_part_1 -> q35b, q1 -> q1.

    The second token is kept when it is a substring of the alphabet, which also
    accepts an empty token.
    """
    tokens = F.split(column_code, "_")
    second = F.get(tokens, 1)
    keep_second = F.lit(alphabet).contains(second)
    return F.when(F.size(tokens) == 1, column_code).otherwise(
        F.concat(F.get(tokens, 0), F.when(keep_second, second).otherwise(F.lit("")))
    )


def question_type(column_code: Column) -> Column:
    """'Single Choice' for a code without '_', else 'Multiple selection'."""
    return F.when(F.instr(column_code, "_") == 0, F.lit(config.SINGLE_CHOICE)).otherwise(
        F.lit(config.MULTIPLE_SELECTION)
    )


def first_token(column_code: Column) -> Column:
    """The code before the first '_' (all of it when there is none)."""
    return F.substring_index(column_code, "_", 1)


def whole_number(c: Column) -> Column:
    """The text as a long when it is only digits, else null."""
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def salary_midpoint(bracket: Column, open_upper: int = config.OPEN_SALARY_UPPER) -> Column:
    """Midpoint of a salary bracket: '0-999' -> 499.5, '1,000,000' -> 1000000.

    Commas are removed and the text split at '-'; a missing upper bound is the
    open upper limit. A part that is not a whole number gives null.
    """
    parts = F.split(F.translate(bracket, ",", ""), "-")
    low = whole_number(F.get(parts, 0))
    high = F.when(F.size(parts) > 1, whole_number(F.get(parts, 1))).otherwise(F.lit(open_upper).cast("bigint"))
    return ((low + high) / F.lit(2.0)).cast("double")


def experience_midpoint(bracket: Column) -> Column:
    """Years of a coding-experience bracket: '1-3 years' -> 2, '< 1 years' -> 1, '20+ years' -> 20.

    Everything but digits, '.' and '-' is deleted. One '-' gives the mean of the
    two numbers, none gives the number itself (0 when nothing is left), more
    than one gives null.
    """
    kept = F.regexp_replace(bracket, r"[^0-9.\-]", "")
    parts = F.split(kept, "-")
    dashes = F.size(parts) - 1
    low = F.get(parts, 0).try_cast("double")
    high = F.get(parts, 1).try_cast("double")
    return (
        F.when(bracket.isNull(), F.lit(None).cast("double"))
        .when(dashes == 1, (low + high) / F.lit(2.0))
        .when((dashes == 0) & (kept == ""), F.lit(0.0))
        .when(dashes == 0, kept.try_cast("double"))
    )


def membership_group(c: Column, members: Iterable[str] = config.DATA_RELATED_TITLES,
                     inside: str = config.DATA_RELATED, outside: str = config.EXCLUDED) -> Column:
    """`inside` when the value is one of the members, else `outside` (null included)."""
    return F.when(c.isin(list(members)), F.lit(inside)).otherwise(F.lit(outside))


def income_tier(gdp: Column, bounds: tuple[float, float, float] = config.TIER_BOUNDS) -> Column:
    """Income tier of a GDP per head; null, NaN or exactly the top bound give 'Unknown'."""
    low, mid, high = bounds
    g = null_if_nan(gdp)
    return (
        F.when(g < low, F.lit(config.TIER_LOW))
        .when(g < mid, F.lit(config.TIER_LOWER_MIDDLE))
        .when(g < high, F.lit(config.TIER_UPPER_MIDDLE))
        .when(g > high, F.lit(config.TIER_HIGH))
        .otherwise(F.lit(config.TIER_UNKNOWN))
    )


def extract_currency(note: Column) -> Column:
    """Currency code in a free-text note: the first blank-separated token that starts
    with '(' and is shorter than 6 characters, without its parentheses."""
    tokens = F.split(note, " ")
    match = F.get(F.filter(tokens, lambda t: t.startswith("(") & (F.length(t) < 6)), 0)
    return F.translate(match, "()", "")


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even on the scaled binary value, as numpy and pandas do."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def share_pct(count: Column, total: Column, places: int = 2) -> Column:
    """count / total * 100, rounded half to even; null when total is 0 or null."""
    return round_half_even(F.try_divide(count.cast("double"), total.cast("double")) * F.lit(100.0), places)


def one_decimal_text(x: Column) -> Column:
    """The number with one decimal, rounded on its exact binary value (ties to even)."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def count_caption(count: Column, pct: Column) -> Column:
    """Caption such as '1000人 (50.0 %)'."""
    return F.concat(count.cast("string"), F.lit("人 ("), one_decimal_text(pct), F.lit(" %)"))


def years_caption(years: Column) -> Column:
    """Caption such as '經驗 = 3.5 year'; whole numbers keep one decimal ('12.0')."""
    return F.concat(F.lit("經驗 = "), years.cast("string"), F.lit(" year"))


def short_label(c: Column, max_len: int = config.SHORT_LABEL_MAX, keep: int = config.SHORT_LABEL_KEEP) -> Column:
    """Labels longer than `max_len` characters become their first `keep` plus '...'."""
    return F.when(F.length(c) <= max_len, c).otherwise(F.concat(F.substring(c, 1, keep), F.lit("...")))
