"""Question catalogs: what each physical export column asks, in every wave.

These frames are built from the header catalog (one row per export column) and
the question crosswalk (one row per canonical question). Both are bounded by
the questionnaire, not by the number of respondents, so they are the sides
that get broadcast when joined to the answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X


def column_catalog(wave_columns: DataFrame) -> DataFrame:
    """Every export column with its question code, type and stem.

    `q7_part_1` is question `q7` (multiple selection), `q35_b_part_1` is `q35b`,
    `q1` is a single-choice question; the stem is the text before ' - '.
    """
    code = F.col("column_code")
    tokens = F.split(code, "_")
    return wave_columns.select(
        "wave", "position", "column_code",
        X.question_code(code).alias("question_code"),
        F.when(F.size(tokens) == 1, F.lit(config.SINGLE_CHOICE))
        .otherwise(F.lit(config.MULTIPLE_SELECTION)).alias("question_type"),
        X.question_stem(F.col("question_text")).alias("stem"),
        X.option_label(F.col("question_text")).alias("option_label"),
    )


def raw_question_index(catalog: DataFrame, flat_waves: Sequence[int] = (2022,)) -> DataFrame:
    """Adds the raw mart's question code and type.

    The raw mart keeps the curated code rule for most waves, but flattens the
    codes of `flat_waves` to their first token (`q35_1` -> `q35`).
    """
    flat = F.col("wave").isin(list(flat_waves))
    return catalog.withColumns({
        "raw_index": F.when(flat, X.first_token(F.col("column_code"))).otherwise(F.col("question_code")),
        "raw_type": F.when(flat, X.question_type(F.col("column_code"))).otherwise(F.col("question_type")),
    })


def raw_question_catalog(catalog: DataFrame) -> DataFrame:
    """The raw mart's question table: distinct (code, type, stem, wave)."""
    return raw_question_index(catalog).select(
        F.col("raw_index").alias("question_index"),
        F.col("raw_type").alias("question_type"),
        F.col("stem").alias("question_description"),
        F.col("wave").alias("surveyed_in"),
    ).distinct()


def crosswalk_codes(crosswalk: DataFrame, waves: Sequence[int] = config.WAVES) -> DataFrame:
    """One row per canonical question and wave that asked it, with the wave's code."""
    per_wave = [
        crosswalk.select(
            F.lit(w).cast("int").alias("wave"),
            F.col(f"code_{w}").alias("code"),
            "name", "question_type", "category", "sort_order",
        )
        for w in waves
    ]
    out = per_wave[0]
    for other in per_wave[1:]:
        out = out.unionByName(other)
    return out.where(F.col("code").isNotNull() & (F.col("code") != config.NOT_ASKED))


def unasked_questions(crosswalk: DataFrame, waves: Sequence[int] = config.WAVES) -> DataFrame:
    """Canonical questions that a wave did not ask."""
    per_wave = [
        crosswalk.where(F.col(f"code_{w}").isNull() | (F.col(f"code_{w}") == config.NOT_ASKED))
        .select(F.lit(w).cast("int").alias("wave"), "name", "question_type")
        for w in waves
    ]
    out = per_wave[0]
    for other in per_wave[1:]:
        out = out.unionByName(other)
    return out


def code_names(codes: DataFrame) -> DataFrame:
    """(wave, code) -> the canonical name; when several match, the lowest sort_order wins."""
    return (codes.groupBy("wave", "code")
            .agg(F.min(F.struct("sort_order", "name")).alias("m"))
            .select("wave", "code", F.col("m.name").alias("name")))


def column_map(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Every export column with its raw code and its curated (canonical) name.

    Codes the crosswalk does not map keep their own code, paired with the wave.
    """
    raw = raw_question_index(catalog)
    joined = raw.join(
        names.withColumnRenamed("code", "question_code"), ["wave", "question_code"], "left"
    )
    return joined.select(
        "wave", "position", "column_code", "question_code", "question_type", "stem", "option_label",
        "raw_index", "raw_type",
        F.col("name").alias("canonical_name"),
        F.coalesce(F.col("name"), F.col("question_code")).alias("curated_index"),
    )


def curated_question_catalog(mapping: DataFrame) -> DataFrame:
    """The curated question table: distinct (question, type, stem, wave) with canonical names."""
    return mapping.select(
        F.col("curated_index").alias("question_index"),
        "question_type",
        F.col("stem").alias("question_description"),
        F.col("wave").alias("surveyed_in"),
    ).distinct()
