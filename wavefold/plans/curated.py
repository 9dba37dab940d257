"""The curated mart: harmonised, recoded answers and the respondent-level tables.

Every public function taking ``(spark, tables_dir)`` reads the survey folder
and returns a DataFrame; `build_curated_mart` also writes the eight tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X
from wavefold.operators import catalog as C
from wavefold.operators import reshape as S
from wavefold.operators.joins import shuffled
from wavefold.operators.medians import median_by_ranges
from wavefold.plans.raw_mart import require_matching_schemas
from wavefold.plans.survey import Survey, each_question, pin
from wavefold.sources import tables
from wavefold.sources.store import MartStore, mart_root

CURATED_MART = "curated"
UNHURRIED_MART = "unhurried"
CURATED_TABLES = (
    "question_crosswalk", "recoded_responses", "curated_question_catalog", "respondent_profile",
    "language_skill_matrix", "salary_bracket_order", "experience_bracket_order", "country_wage_floor",
)


@dataclass
class CuratedFrames:
    """The curated mart's tables, lazily built or read from the store."""

    crosswalk: DataFrame
    recoded: DataFrame | None
    profile: DataFrame          # respondent_profile with salary_group
    skills: DataFrame | None = None
    salary_order: DataFrame | None = None
    experience_order: DataFrame | None = None
    wage_floor: DataFrame | None = None
    survey: Survey | None = None

    def answers_of(self, people: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The canonical answers of `people`, some of the profile's rows, with these columns of theirs: listed in the
        profile itself, or by id from the exports, where each respondent is one row, or from the stored answers."""
        if "answers" in people.columns:
            given = each_question(people.select("surveyed_in", *columns, "answers"))
            return given.select("surveyed_in", *columns, "question_index", F.explode_outer("responses").alias("response"))
        people = people.select("id", *columns)
        if self.survey is not None:
            return self.survey.answers_to(self.survey.canonical_names(), people)
        return self.recoded.join(shuffled(people), "id")

    @classmethod
    def to_count(cls, s: Survey) -> CuratedFrames:
        """What reports need that only count answers and respondents."""
        return cls(s.crosswalk, None, s.profile_to_count, survey=s)

    @classmethod
    def from_survey(cls, s: Survey) -> CuratedFrames:
        return cls(s.crosswalk, s.recoded_responses, s.curated_profile, s.language_skill_matrix,
                   s.salary_bracket_order, s.experience_bracket_order, s.country_wage_floor, s)

    @classmethod
    def from_store(cls, store: MartStore) -> CuratedFrames:
        return cls(store.read("question_crosswalk"), store.read("recoded_responses"),
                   store.read("respondent_profile"), store.read("language_skill_matrix"),
                   store.read("salary_bracket_order"), store.read("experience_bracket_order"),
                   store.read("country_wage_floor"))


def curated_store(spark: SparkSession, tables_dir: str) -> MartStore:
    return MartStore(spark, mart_root(spark, CURATED_MART, tables_dir))


def write_curated_mart(s: Survey, store: MartStore) -> None:
    """Writes the eight tables. Only the long answers need the exports unpivoted whole; the
    others come from the profile and the language columns."""
    require_matching_schemas(s)
    store.write("question_crosswalk", s.crosswalk)
    store.write("curated_question_catalog", s.curated_question_catalog)
    store.write("recoded_responses", s.recoded_responses, partition_by="surveyed_in")
    store.write("language_skill_matrix", s.language_skill_matrix)
    store.write("salary_bracket_order", s.salary_bracket_order)
    store.write("experience_bracket_order", s.experience_bracket_order)
    store.write("country_wage_floor", s.country_wage_floor)
    store.write("respondent_profile", s.curated_profile)


PROFILE_COLUMNS = (
    "id", "surveyed_in", "age", "gender", "country", "education", "salary", "job_title", "company_size",
    "ds_team_size", "company_uses_ml", "coding_exp_years", "ml_exp", "tup_usage_count", "industry",
    "job_title_group",
)


# ---- registered queries ------------------------------------------------------


def build_curated_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the curated mart and returns its respondent table with salary flags."""
    store = curated_store(spark, tables_dir)
    write_curated_mart(Survey(spark, tables_dir), store)
    store.register_views(CURATED_TABLES)
    return store.read("respondent_profile").select(*PROFILE_COLUMNS, "salary_group")


def crosswalk_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk as one row per wave and code: the lookup behind the renames."""
    return Survey(spark, tables_dir).crosswalk_codes


def unasked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical questions a wave did not ask."""
    s = Survey(spark, tables_dir)
    return C.unasked_questions(s.crosswalk, s.waves)


def curated_question_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (question, type, stem, wave) with wave codes renamed to canonical names."""
    return Survey(spark, tables_dir).curated_question_catalog


def recoded_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated long answers: global ids, canonical names, recode rules applied."""
    return Survey(spark, tables_dir).recoded_responses


def respondent_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per respondent with a column per single-choice question and the job group."""
    return Survey(spark, tables_dir).respondent_profile.select(*PROFILE_COLUMNS)


def language_skill_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language flags per respondent (Python, R, SQL shown), language count and combinations."""
    m = Survey(spark, tables_dir).language_skill_matrix
    return m.select("id", "surveyed_in", "Python", "R", "SQL", "count",
                    "Python_SQL_group", "R_SQL_group", "Python_R_SQL_group")


def salary_bracket_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed salary brackets with midpoints, ranked from 0."""
    return Survey(spark, tables_dir).salary_bracket_order


def experience_bracket_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed experience brackets with midpoints and an average-tie rank from 1."""
    return Survey(spark, tables_dir).experience_bracket_order


def answer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct answers of each recoded question before and after the rules, with row counts.

    Both stages come from one pass: each long row is emitted once per stage.
    """
    s = Survey(spark, tables_dir)
    names = sorted({r.rule_set for r in s.answer_rules.select("rule_set").distinct().collect()})
    rows = s.answers_to_count(names)
    staged = rows.select("question_index", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("response_before").alias("response")),
        F.struct(F.lit("clean").alias("stage"), F.col("response").alias("response")),
    )).alias("s"))
    return staged.groupBy("question_index", "s.stage", "s.response").agg(F.count(F.lit(1)).alias("rows"))


def students_without_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2022 respondents who answered 'Yes' to the student question and gave no job title."""
    s = Survey(spark, tables_dir)
    wave = config.STUDENT_WAVE
    student = s.student_flags().get(wave, {}).get("_promote", F.lit(False))
    rows = S.identified(S.with_row_key(s.exports[wave]).where(student), wave, s.respondent_ids)
    return rows.select("id", F.lit(wave).cast("int").alias("surveyed_in"))


def country_segment_responses(spark: SparkSession, tables_dir: str,
                              country: str = config.DEFAULT_SEGMENT_COUNTRY) -> DataFrame:
    """All curated answers of respondents whose (recoded) country is `country`; ids unchanged."""
    return Survey(spark, tables_dir).answers_to(having={"country": country})


def _answer_counts(s: Survey) -> DataFrame:
    """Answered cells (duration excluded) and distinct questions per respondent, and the duration in seconds."""
    s.require_catalogued()
    question = {(r.wave, r.column_code): r.curated_index for r in s.header_index}
    out = []
    for wave, export in sorted(s.exports.items()):
        columns = [c for c in tables.answer_columns(export) if c not in config.DURATION_COLUMNS]
        given = F.array_compact(F.array(*(F.when(X.answered(F.col(f"`{c}`").cast("string")), F.lit(question[wave, c])) for c in columns)))
        durations = [F.col(f"`{c}`").cast("string") for c in config.DURATION_COLUMNS if c in export.columns]
        seconds = F.when(X.answered(durations[0]), X.whole_number(durations[0])) if durations else F.lit(None)
        rows = S.with_row_key(export).select("response_uid", *S.ROW_KEY, given.alias("given"), seconds.cast("bigint").alias("seconds"))
        rows = rows.withColumns({"answered_cells": F.size("given").cast("bigint"), "questions": F.size(F.array_distinct("given")).cast("bigint")})
        out.append(S.identified(rows.drop("given"), wave, s.respondent_ids).select(
            "id", F.lit(wave).cast("int").alias("surveyed_in"), "answered_cells", "questions", "seconds"))
    return reduce(DataFrame.union, out)


def respondent_answer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered cells (duration excluded) and distinct questions per respondent; 0 when none."""
    return _answer_counts(Survey(spark, tables_dir)).drop("seconds")


def speeding_respondents(spark: SparkSession, tables_dir: str, max_ratio: float = 1 / 3) -> DataFrame:
    """Each respondent's seconds per answered cell, and whether that is under `max_ratio` of the wave's median: such
    a respondent can hardly have read the questions. The curated answers of all others are stored."""
    s = Survey(spark, tables_dir)
    pace = F.when(F.col("answered_cells") > 0, F.col("seconds") / F.col("answered_cells"))
    people = pin(_answer_counts(s).select("id", "surveyed_in", "seconds", "answered_cells", pace.alias("pace")))
    typical = F.broadcast(median_by_ranges(people, ["surveyed_in"], "pace").withColumnRenamed("median", "typical_pace"))  # a row per wave
    rushed = F.coalesce(F.col("pace") < max_ratio * F.col("typical_pace"), F.lit(False))
    people = pin(people.join(typical, "surveyed_in", "left").withColumn("rushed", rushed))
    store = MartStore(spark, mart_root(spark, UNHURRIED_MART, tables_dir))
    store.write("recoded_responses", s.answers_to(people=people.where("NOT rushed").select("id")), partition_by="surveyed_in")
    return people.select("id", "surveyed_in", "seconds", "answered_cells", "pace", "typical_pace", "rushed")
