"""The survey build as one set of lazy DataFrames.

`Survey(spark, tables_dir)` reads the input folder and exposes every derived
table of the raw and curated marts as a DataFrame. Frames are memoized, so a
report that needs the long answers twice reuses the same plan (and Spark can
reuse its shuffle). Nothing is computed until an action runs, except the
small frames that many steps share (respondent ids, profile, dimensions),
which are checkpointed once when first used. The long answers never are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X
from wavefold.operators import catalog as C
from wavefold.operators import recode as R
from wavefold.operators import reshape as S
from wavefold.operators.joins import apply_aliases, checked_broadcast, shuffled
from wavefold.sources import tables
from wavefold.sources.store import shared_dir


class SchemaMismatch(RuntimeError):
    """An export's columns disagree with its header catalog."""


def pin(df: DataFrame) -> DataFrame:
    """Materializes `df` in the shared checkpoint folder and cuts its lineage.

    Used for frames read by many later steps; the checkpoint keeps the frame's
    partitioning, so later steps keyed the same way add no shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: All answers of a respondent, a question each.
ANSWERS = "array<struct<question_index:string,responses:array<string>>>"


def each_question(people: DataFrame) -> DataFrame:
    """`people` with a row per question that they answered: `question_index` and `responses` replace `answers`.

    Nothing is shuffled. The outer form keeps the planner from computing all answers twice, to filter and to list them.
    """
    others = [c for c in people.columns if c != "answers"]
    return people.select(*others, F.inline_outer("answers")).where(F.size("responses") > 0)


class Survey:
    """Lazy frames of one survey folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, waves=config.WAVES):
        self.spark = spark
        self.tables_dir = tables_dir
        self.waves = tuple(waves)

    # ---- inputs -------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def exports(self) -> dict[int, DataFrame]:
        return {w: tables.read_export(self.spark, self.tables_dir, w) for w in self.waves}

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self.table("question_crosswalk")

    @cached_property
    def rule_book(self) -> DataFrame:
        return self.table("rule_book")

    def rules(self, rule_set: str) -> DataFrame:
        return self.rule_book.where(F.col("rule_set") == rule_set).select("source", "target")

    # ---- catalogs -----------------------------------------------------------

    @cached_property
    def wave_columns(self) -> DataFrame:
        return self.table("wave_columns").where(F.col("wave").isin(list(self.waves)))

    @cached_property
    def column_catalog(self) -> DataFrame:
        """Header catalog of every column of every export (wave_column_catalog)."""
        return C.column_catalog(self.wave_columns)

    @cached_property
    def export_column_catalog(self) -> DataFrame:
        """The catalog restricted to columns the exports really have, one row per column.

        Its size is bounded by the exports' width, known from their schemas, so
        it is safe to broadcast against the answers.
        """
        present = tables.local_frame(
            self.spark, [("wave", "int"), ("column_code", "string")],
            [(w, c) for w, export in self.exports.items() for c in tables.answer_columns(export)])
        return (self.column_catalog.join(F.broadcast(present), ["wave", "column_code"], "left_semi")
                .dropDuplicates(["wave", "column_code"]))

    @cached_property
    def crosswalk_codes(self) -> DataFrame:
        return C.crosswalk_codes(self.crosswalk, self.waves)

    @cached_property
    def code_names(self) -> DataFrame:
        return C.code_names(self.crosswalk_codes)

    @cached_property
    def column_map(self) -> DataFrame:
        """Per export column: raw code and type, curated name, stem (broadcast side)."""
        mapping = C.column_map(self.export_column_catalog, self.code_names)
        return F.broadcast(mapping.withColumnRenamed("column_code", "cmap_code"))

    @cached_property
    def raw_question_catalog(self) -> DataFrame:
        return C.raw_question_catalog(self.column_catalog)

    @cached_property
    def curated_question_catalog(self) -> DataFrame:
        return C.curated_question_catalog(C.column_map(self.column_catalog, self.code_names))

    @cached_property
    def question_names(self) -> DataFrame:
        return self.crosswalk.select("name", "question_type", "category", "display_name", "sort_order")

    def single_choice_names(self) -> list[str]:
        """Names of the single-choice questions, in crosswalk order (as few as the questionnaire has)."""
        rows = (self.crosswalk.where(F.col("question_type") == "S")
                .select("name", "sort_order").distinct().orderBy("sort_order", "name").collect())
        seen, out = set(), []
        for r in rows:
            if r.name not in seen:
                seen.add(r.name)
                out.append(r.name)
        return out

    # ---- long answers -------------------------------------------------------

    @cached_property
    def respondent_keys(self) -> DataFrame:
        """One row per submission (wave, uid) with its time and first copy."""
        return S.respondent_keys(self.exports)

    @cached_property
    def respondent_ids(self) -> DataFrame:
        return S.respondent_ids(self.respondent_keys)

    @cached_property
    def all_cells(self) -> DataFrame:
        return S.raw_cells(self.exports)

    @cached_property
    def extra_copies(self) -> DataFrame:
        """Identities of the few repeated rows, checkpointed: each column group's scan drops them."""
        return checked_broadcast(pin(S.extra_copies(self.exports, self.respondent_keys)))

    @cached_property
    def answer_cells(self) -> DataFrame:
        """Every answered cell, duration included, each submission once (wave_answer_cells)."""
        return S.raw_cells(self.exports, extra=self.extra_copies)

    def cells_of(self, *questions: dict[int, str], row_flags: dict[int, dict[str, Column]] | None = None) -> DataFrame:
        """Answered cells of the columns that count towards raw questions, each given as a code per wave.

        Answers are reported per question text, under its smallest code. So every column counts
        whose code shares a text with the question's code, and no other column is read.
        """
        codes = self.raw_question_catalog.select("surveyed_in", "question_index", "question_description").collect()
        only: dict[int, set[str]] = {}
        for wave, code in (pair for q in questions for pair in q.items()):
            stems = {r.question_description for r in codes if r.surveyed_in == wave and r.question_index == code}
            shared = {r.question_index for r in codes if r.surveyed_in == wave and r.question_description in stems}
            only.setdefault(wave, set()).update(r.column_code for r in self.header_index if r.wave == wave and r.raw_index in shared)
        return S.raw_cells(self.exports, only=only, extra=self.extra_copies, row_flags=row_flags)

    def raw_answer(self, wave: int, code: str) -> Column:
        """A wide row's unchanged answer to a single-choice question of its wave; null if it has none."""
        cells = [F.col(f"`{r.column_code}`").cast("string") for r in self.header_index if r.wave == wave and r.raw_index == code]
        nothing = F.lit(None).cast("string")
        return F.greatest(nothing, nothing, *(F.when(X.answered(c), c) for c in cells))

    @cached_property
    def uncatalogued_columns(self) -> list[str]:
        """Export columns that the header catalog does not list; their answers would belong to no question."""
        listed = {(r.wave, r.column_code) for r in self.header_index}
        return [f"{w}:{c}" for w, export in self.exports.items() for c in tables.answer_columns(export) if (w, c) not in listed]

    def _mapped(self, cells: DataFrame) -> DataFrame:
        self.require_catalogued()
        return cells.join(
            self.column_map, (F.col("surveyed_in") == F.col("wave")) & (F.col("column_code") == F.col("cmap_code")))

    def require_catalogued(self) -> None:
        if self.uncatalogued_columns:
            raise SchemaMismatch(f"columns missing in the header catalog: {', '.join(self.uncatalogued_columns)}")

    @cached_property
    def raw_responses(self) -> DataFrame:
        """The raw mart's long table: wave ordinal, raw code, unchanged answer."""
        joined = self._mapped(S.raw_cells(self.exports, ids=self.respondent_ids))
        return joined.select(
            F.col("ordinal").alias("respondent_id"),
            F.col("raw_index").alias("question_index"),
            F.col("cell").alias("response"),
            F.col("surveyed_in").alias("responded_in"),
        )

    @cached_property
    def raw_answers(self) -> DataFrame:
        """Raw-mart answers without ids: enough for the answer counts."""
        return self._mapped(self.answer_cells).select(
            F.col("raw_index").alias("question_index"),
            F.col("cell").alias("response"),
            F.col("surveyed_in").alias("responded_in"),
        )

    @cached_property
    def header_index(self) -> list:
        """(wave, column_code, raw_index, curated_index, option_label) of every export column.

        Header metadata, bounded by the exports' width; collected once so that
        plan choices (student columns, option labels) need no further jobs.
        """
        return (C.column_map(self.export_column_catalog, self.code_names)
                .select("wave", "column_code", "raw_index", "curated_index", "option_label").collect())

    def columns_named(self, wave: int, name: str) -> list[str]:
        """Export columns of `wave` whose curated question is `name`."""
        return sorted({r.column_code for r in self.header_index if r.wave == wave and r.curated_index == name})

    def student_flags(self) -> dict[int, dict[str, Column]]:
        """Per-row flag of the student wave: 'Yes' to the student question and no title answered.

        Both facts sit on the same wide export row, so the test needs no shuffle.
        """
        wave = config.STUDENT_WAVE
        src_q, src_a = config.STUDENT_SOURCE
        sources = self.columns_named(wave, src_q)
        titles = self.columns_named(wave, config.STUDENT_TARGET[0])
        if not sources:
            return {}
        said_yes = F.lit(False)
        for c in sources:
            said_yes = said_yes | F.coalesce(F.col(f"`{c}`").cast("string") == F.lit(src_a), F.lit(False))
        has_title = F.lit(False)
        for c in titles:
            has_title = has_title | X.answered(F.col(f"`{c}`").cast("string"))
        return {wave: {"_promote": said_yes & ~has_title}}

    @cached_property
    def curated_cells(self) -> DataFrame:
        """Answered cells without the duration columns, with ids and canonical names."""
        cells = S.raw_cells(self.exports, exclude=config.DURATION_COLUMNS, row_flags=self.student_flags(), ids=self.respondent_ids)
        if "_promote" not in cells.columns:
            cells = cells.withColumn("_promote", F.lit(False))
        joined = self._mapped(cells)
        return joined.select(
            "id", "surveyed_in", "response_uid", "column_code",
            F.col("curated_index").alias("question_index"),
            F.col("cell").alias("response"), "_promote",
        )

    @cached_property
    def promoted(self) -> DataFrame:
        """Long answers after the student rewrite, before the rule book."""
        return R.promote_answer(self.curated_cells).drop("_promote")

    @cached_property
    def answer_rules(self) -> DataFrame:
        return checked_broadcast(R.answer_rules(self.rule_book, self.crosswalk))

    @cached_property
    def recoded_full(self) -> DataFrame:
        """The recoded long answers with their submission ids."""
        return R.recode_answers(self.promoted, self.answer_rules)

    @cached_property
    def recoded_responses(self) -> DataFrame:
        """The curated long answer table."""
        return self.recoded_full.select("id", "surveyed_in", "question_index", "response")

    def names_of(self, category: str, question_type: str) -> list[str]:
        """Canonical questions of one category and type (as few as the questionnaire has)."""
        rows = self.crosswalk.where((F.col("category") == category) & (F.col("question_type") == question_type))
        return sorted(r.name for r in rows.select("name").distinct().collect())

    def answers_to(self, names: list[str] | None = None, people: DataFrame | None = None, having: dict[str, str] | None = None) -> DataFrame:
        """The curated answers to some questions (all by default), read from their columns alone:
        (id, surveyed_in, question_index, response, further columns of `people`).

        `people` (id, ...) restricts the respondents. It is joined to the wide rows, one a respondent, so no
        answer is shuffled to learn who gave it. `having` restricts them to those who gave the named answers to
        single-choice questions, before anything is shuffled.
        """
        carry = [c for c in people.columns if c not in ("id", "surveyed_in")] if people is not None else []
        ids = self.respondent_ids if people is None else self.respondent_ids.join(shuffled(people.select("id", *carry)), "id")
        exports = dict(self.exports)
        for name, answer in (having or {}).items():
            exports = {w: export.where(self._one_answer(w, name, self.student_flags()) == answer) for w, export in exports.items()}
        return self._recoded(names, exports, ids=ids, carry=carry).select("id", "surveyed_in", "question_index", "response", *carry)

    def answers_to_count(self, names: list[str] | None = None) -> DataFrame:
        """(surveyed_in, question_index, response_before, response) of every curated answer to some questions:
        all that counts need, so respondents get no numbers."""
        return self._recoded(names, self.exports, extra=self.extra_copies).select("surveyed_in", "question_index", "response_before", "response")

    def _recoded(self, names: list[str] | None, exports: dict[int, DataFrame], **rows) -> DataFrame:
        target = config.STUDENT_TARGET[0]
        students = names is None or target in names
        only = None
        if names is not None:
            read, only = {*names, *([config.STUDENT_SOURCE[0]] if students else [])}, {}
            for r in self.header_index:
                if r.curated_index in read:
                    only.setdefault(r.wave, set()).add(r.column_code)
        cells = self._mapped(S.raw_cells(exports, exclude=config.DURATION_COLUMNS, only=only,
                                         row_flags=self.student_flags() if students else None, **rows))
        cells = cells.withColumnsRenamed({"cell": "response", "curated_index": "question_index"})
        if "_promote" in cells.columns:
            cells = R.promote_answer(cells)
        found = R.recode_answers(cells, self.answer_rules)
        return found if names is None else found.where(F.col("question_index").isin(names))

    def canonical_names(self) -> list[str]:
        """All questions of the crosswalk."""
        return sorted(r.name for r in self.crosswalk.select("name").distinct().collect())

    # ---- respondent tables --------------------------------------------------

    def profile_from(self, recoded: DataFrame) -> DataFrame:
        """One row per respondent, a column per single-choice question, and the job group.

        When the rows still carry the submission key they are grouped on it too,
        which reuses the partitioning of the recode step instead of shuffling.
        """
        names = self.single_choice_names()
        keys = ["surveyed_in", "response_uid", "id"] if "response_uid" in recoded.columns else ["id", "surveyed_in"]
        # Only single-choice rows enter the (sort-based) string pivot; every respondent
        # comes from a hash distinct on the same keys, so the join needs no new shuffle.
        people = recoded.select(*keys).distinct()
        answers = recoded.where(F.col("question_index").isin(names))
        wide = people.join(S.pivot_first_values(answers, keys, names), keys, "left").select(
            "id", "surveyed_in", *names)
        return wide.withColumn("job_title_group", X.membership_group(F.col("job_title")))

    @cached_property
    def respondent_profile(self) -> DataFrame:
        """The profile, checkpointed, for jobs that read it more than once."""
        return pin(self.wide_profile())

    def wide_profile(self) -> DataFrame:
        """The profile straight from the exports, whose rows are respondents already: no unpivot.

        It has every respondent with an answer besides the duration.
        """
        out = self.respondents(self.single_choice_names(), answered_only=True)
        return out.withColumn("job_title_group", X.membership_group(F.col("job_title")))

    @cached_property
    def recodes(self) -> dict[str, Column]:
        """The rules of each question as a map column; the rule book keeps them few."""
        rules: dict[str, list[Column]] = {}
        for r in R.answer_rules(self.rule_book, self.crosswalk).collect():
            rules.setdefault(r.rule_set, []).extend((F.lit(r.source), F.lit(r.target)))
        return {name: F.create_map(*pairs) for name, pairs in rules.items()}

    def _given(self, wave: int, name: str, flags: dict[int, dict[str, Column]]) -> list[Column]:
        """A wide row's answers to a question, a column each: the student rewrite comes first, then the rules."""
        cells = [F.col(f"`{c}`").cast("string") for c in self.columns_named(wave, name)]
        given = [F.when(X.answered(c), c) for c in cells]
        if wave in flags and name == config.STUDENT_SOURCE[0]:
            given = [F.when(~flags[wave]["_promote"] | (g != config.STUDENT_SOURCE[1]), g) for g in given]
        if wave in flags and name == config.STUDENT_TARGET[0]:
            given.append(F.when(flags[wave]["_promote"], F.lit(config.STUDENT_TARGET[1])))
        return [F.coalesce(self.recodes[name][g], g) for g in given] if name in self.recodes else given

    def _one_answer(self, wave: int, name: str, flags: dict[int, dict[str, Column]]) -> Column:
        """A wide row's answer to a single-choice question."""
        nothing = F.lit(None).cast("string")
        return F.greatest(nothing, nothing, *self._given(wave, name, flags))

    def respondents(self, single: list[str], several: tuple[str, ...] = (), answered_only: bool = False,
                    numbered: bool = True, answers: list[str] | None = None) -> DataFrame:
        """(id, surveyed_in, one column per named question), read from their columns alone: the answer to a `single`
        choice question, an array of the distinct answers to one that takes `several`. If questions are given as
        `answers`, a column of that name lists all answers to them (see `each_question`).

        With `answered_only`, respondents who answered nothing in the whole questionnaire are left out. Without
        `numbered` there is no id, and no respondent is shuffled: enough for counts.
        """
        flags = self.student_flags()
        nothing = F.lit(None).cast("string")
        listed = [] if answers is None else ["answers"]
        out = None
        for wave, export in sorted(self.exports.items()):
            rows = S.with_row_key(export)
            given = [F.struct(F.lit(name).alias("question_index"), F.array_compact(F.array(nothing, *self._given(wave, name, flags))).alias("responses"))
                     for name in answers or ()]
            if answered_only:
                rows = rows.where(S.any_answered([c for c in tables.answer_columns(export) if c not in config.DURATION_COLUMNS]))
            rows = rows.select("response_uid", *S.ROW_KEY,
                               *(self._one_answer(wave, name, flags).alias(name) for name in single),
                               *(F.array_distinct(F.array_compact(F.array(nothing, *self._given(wave, name, flags)))).alias(name) for name in several),
                               *(F.array(*given).cast(ANSWERS).alias(name) for name in listed))
            rows = S.identified(rows, wave, self.respondent_ids) if numbered else S.first_copies(rows.where("response_uid IS NOT NULL"), wave, self.extra_copies)
            people = rows.select(*(["id"] if numbered else []), F.lit(wave).cast("int").alias("surveyed_in"), *single, *several, *listed)
            out = people if out is None else out.unionByName(people)
        self.require_catalogued()
        return out

    def language_options(self, question: str = "prog_lang") -> list[str]:
        """Option labels of a multi-select question, from the header texts (bounded by the catalog)."""
        na = set(config.NA_TOKENS)
        return sorted({r.option_label for r in self.header_index
                       if r.curated_index == question and r.option_label is not None and r.option_label not in na})

    def language_skills(self, numbered: bool = True) -> DataFrame:
        """Language flags, the number of languages and the overlapping combinations of all respondents of the profile;
        without `numbered` there is no id."""
        langs = self.language_options()
        langs += [must for must in ("Python", "R", "SQL") if must not in langs]
        people = self.respondents([], ("prog_lang",), answered_only=True, numbered=numbered)
        out = people.select(*people.columns[:-1], *[F.array_contains("prog_lang", lang).cast("int").alias(lang) for lang in langs],
                            F.size("prog_lang").alias("count"))
        py, r, sql = F.col("Python") == 1, F.col("R") == 1, F.col("SQL") == 1
        return out.withColumns({
            "Python_SQL_group": (py & sql).cast("int"),
            "R_SQL_group": (r & sql).cast("int"),
            "Python_R_SQL_group": (py & r & sql).cast("int"),
        })

    @cached_property
    def language_skill_matrix(self) -> DataFrame:
        return self.language_skills()

    # ---- bracket dimensions -------------------------------------------------

    @staticmethod
    def salary_order_from(profile: DataFrame) -> DataFrame:
        """Observed salary brackets with their midpoint, ranked from 0.

        The distinct brackets form a small dimension, so the global rank window
        runs over a handful of rows only.
        """
        brackets = profile.where(F.col("salary").isNotNull()).select("salary").distinct()
        with_mean = brackets.withColumn("salary_mean", X.salary_midpoint(F.col("salary")))
        w = Window.orderBy(F.col("salary_mean").asc_nulls_last(), F.col("salary").asc())
        return with_mean.select((F.row_number().over(w) - 1).cast("int").alias("rank"), "salary", "salary_mean")

    @staticmethod
    def experience_order_from(profile: DataFrame) -> DataFrame:
        """Observed experience brackets with their midpoint and an average-tie rank from 1."""
        brackets = profile.where(F.col("coding_exp_years").isNotNull()).select("coding_exp_years").distinct()
        m = brackets.withColumn("coding_exp_years_mean", X.experience_midpoint(F.col("coding_exp_years")))
        by_value = Window.orderBy(F.col("coding_exp_years_mean").asc_nulls_last())
        ties = Window.partitionBy("coding_exp_years_mean")
        avg_rank = F.floor(F.rank().over(by_value) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0))
        return m.select(
            "coding_exp_years", "coding_exp_years_mean",
            F.when(F.col("coding_exp_years_mean").isNotNull(), avg_rank).cast("int").alias("rank"),
        )

    @cached_property
    def salary_bracket_order(self) -> DataFrame:
        return pin(self.salary_order_from(self.respondents(["salary"], numbered=False)))

    @cached_property
    def experience_bracket_order(self) -> DataFrame:
        return pin(self.experience_order_from(self.respondents(["coding_exp_years"], numbered=False)))

    # ---- country dimension --------------------------------------------------

    def gdp_by_name(self) -> DataFrame:
        """GDP per head for the dimension's years, keyed by the survey's country name."""
        y0, y1 = config.GDP_YEARS
        gdp = self.table("gdp_per_capita").where(F.col("time").isin(y0, y1))
        named = gdp.join(self.table("geo_entities").select("country", "name"), "country", "inner")
        named = apply_aliases(named, "name", self.rules(config.GDP_ALIASES))
        value = X.null_if_nan(F.col("gdp_pcap"))
        return named.groupBy("name").agg(
            F.max(F.when(F.col("time") == y0, value)).alias(f"gpd_{y0}"),
            F.max(F.when(F.col("time") == y1, value)).alias(f"gpd_{y1}"),
        )

    def countries_from(self, profile: DataFrame) -> DataFrame:
        """Surveyed countries with region, Chinese name, GDP and income tier (country_gdp_tiers)."""
        y0, y1 = config.GDP_YEARS
        surveyed = profile.where(F.col("country").isNotNull()).select("country").distinct()
        regions = self.table("country_regions").select("country", "area", "name_zh")
        gdp = self.gdp_by_name().withColumnRenamed("name", "country")
        out = surveyed.join(regions, "country", "left").join(gdp, "country", "left")
        return out.select("country", "area", "name_zh", f"gpd_{y0}", f"gpd_{y1}",
                          X.income_tier(F.col(f"gpd_{y1}")).alias("gdp_group"))

    def wage_rows(self) -> DataFrame:
        """Local-currency minimum wages from the first wage year on, by survey country and currency."""
        w = self.table("minimum_wages").where(
            (F.col("time") >= config.WAGE_FROM_YEAR) & (F.col("classif1_label") == config.WAGE_LABEL))
        w = w.select(F.col("ref_area_label").alias("country"), "time", "obs_value",
                     X.extract_currency(F.col("note_indicator_label")).alias("currency_unit"))
        w = apply_aliases(w, "country", self.rules(config.WAGE_ALIASES))
        return w.where(F.col("currency_unit").isNotNull())

    def wage_floor_from(self, countries: DataFrame) -> DataFrame:
        """The country dimension with currency, wages, USD rate and annual USD floor (country_wage_floor)."""
        base = config.WAGE_BASE_YEAR
        wages = self.wage_rows()
        per_currency = wages.groupBy("country", "currency_unit").agg(
            *[F.max(F.when(F.col("time") == y, X.null_if_nan(F.col("obs_value")))).alias(f"wage_{y}")
              for y in config.WAGE_YEARS])
        # One currency per country: one with a base-year value first, then the smallest code.
        pick = Window.partitionBy("country").orderBy(
            F.col(f"wage_{base}").isNull().asc(), F.col("currency_unit").asc())
        chosen = (per_currency.withColumn("_pick", F.row_number().over(pick))
                  .where(F.col("_pick") == 1).drop("_pick"))
        fallback = self.rules(config.CURRENCY_FALLBACK).select(
            F.col("source").alias("country"), F.col("target").alias("_fallback"))
        rates = self.table("usd_rates").select("currency_unit", F.col("usd_per_unit").alias("usd_exchange_rate"))
        out = (countries.join(chosen, "country", "left").join(fallback, "country", "left")
               .withColumn("currency_unit", F.coalesce(F.col("currency_unit"), F.col("_fallback")))
               .drop("_fallback")
               .join(rates, "currency_unit", "left"))
        out = out.withColumn("minimum_wage_in_usd", F.col(f"wage_{base}") * F.col("usd_exchange_rate"))
        out = out.withColumn("_annual", F.col("minimum_wage_in_usd") * F.lit(float(config.MONTHS_PER_YEAR)))
        same_area_tier = Window.partitionBy("area", "gdp_group")
        same_tier = Window.partitionBy("gdp_group")
        imputed = F.coalesce(F.col("_annual"), F.avg("_annual").over(same_area_tier), F.avg("_annual").over(same_tier))
        out = out.withColumn(
            "annual_salary",
            F.when(F.col("_annual").isNotNull(), F.col("_annual")).when(F.col("area").isNotNull(), imputed))
        y0, y1 = config.GDP_YEARS
        return out.select(
            "country", "area", "name_zh", f"gpd_{y0}", f"gpd_{y1}", "gdp_group", "currency_unit",
            *[f"wage_{y}" for y in config.WAGE_YEARS],
            "usd_exchange_rate", "minimum_wage_in_usd", "annual_salary")

    @cached_property
    def country_gdp_tiers(self) -> DataFrame:
        return self.countries_from(self.respondents(["country"], numbered=False))

    @cached_property
    def country_wage_floor(self) -> DataFrame:
        """The country dimension, checkpointed: flags and most reports join it."""
        return pin(self.wage_floor_from(self.country_gdp_tiers))

    # ---- salary flags -------------------------------------------------------

    def with_salary_flags(self, people: DataFrame) -> DataFrame:
        """`people` (country, coding_exp_years, salary, ...) with their salary checked against the country's annual minimum wage.

        Countries and brackets are few, so respondents stay where they are.
        """
        p = people.join(checked_broadcast(self.country_wage_floor.select("country", "annual_salary")), "country", "left")
        p = p.join(checked_broadcast(self.salary_bracket_order.select("salary", "salary_mean")), "salary", "left")
        p = p.join(checked_broadcast(self.experience_bracket_order.select("coding_exp_years", "coding_exp_years_mean")),
                   "coding_exp_years", "left")
        years = F.coalesce(F.col("coding_exp_years_mean"), F.lit(0.0))
        mid, floor = F.col("salary_mean"), F.col("annual_salary")
        wrong = (mid.isNull()
                 | F.coalesce(mid < F.lit(config.LOW_FACTOR) * floor, F.lit(False))
                 | F.coalesce((mid > F.lit(config.HIGH_FACTOR) * floor) & (years < F.lit(config.MIN_YEARS_FOR_HIGH)),
                              F.lit(False)))
        return p.select(
            *people.columns, "annual_salary", "salary_mean", years.alias("coding_exp_years_mean"),
            F.when(wrong, F.lit(config.WRONG_INFO)).otherwise(F.lit(config.CORRECT_INFO)).alias("salary_group"),
        )

    @cached_property
    def salary_plausibility_flags(self) -> DataFrame:
        """Salary flags per respondent."""
        return self.with_salary_flags(self.respondents(["country", "coding_exp_years", "salary"], answered_only=True))

    @cached_property
    def salary_flags_to_count(self) -> DataFrame:
        """Salary flags of all respondents without their ids."""
        return self.with_salary_flags(self.respondents(["country", "coding_exp_years", "salary"], answered_only=True, numbered=False))

    @cached_property
    def curated_profile(self) -> DataFrame:
        """The profile with its salary flag: the curated mart's respondent table (checkpointed)."""
        profile = self.wide_profile()
        return pin(self.with_salary_flags(profile).select(*profile.columns, "salary_group"))

    @cached_property
    def profile_to_count(self) -> DataFrame:
        """The profile with its salary flag and all `answers` to canonical questions, but without ids.

        Counts need none, so no respondent is numbered, stored or shuffled.
        """
        profile = self.respondents(self.single_choice_names(), answered_only=True, numbered=False, answers=self.canonical_names())
        profile = profile.withColumn("job_title_group", X.membership_group(F.col("job_title")))
        return self.with_salary_flags(profile).select(*profile.columns, "salary_group")
