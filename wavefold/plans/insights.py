"""Wave-over-wave insights on the curated tables: shares, crosstabs, medians.

Each registered function takes ``(spark, tables_dir)``, builds the curated
frames lazily and returns one small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X
from wavefold.operators import stats
from wavefold.operators.joins import checked_broadcast, shuffled
from wavefold.operators.reshape import RESPONDENT, ROW_KEY, with_row_key
from wavefold.plans.survey import Survey


def _tiers(s: Survey) -> DataFrame:
    return s.country_wage_floor.select("country", "area", "gdp_group")


def student_counts_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents and students per wave (after the 2022 student rewrite)."""
    p = Survey(spark, tables_dir).respondents(["job_title"], answered_only=True, numbered=False)
    agg = p.groupBy("surveyed_in").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.col("job_title") == config.STUDENT_TARGET[1]).alias("students"))
    return agg.withColumn("student_pct", X.share_pct(F.col("students"), F.col("respondents")))


def title_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job titles crossed with the work activities their holders tick, per wave."""
    s = Survey(spark, tables_dir)
    titled = s.respondents(["job_title"], ("job_role",), numbered=False).where(F.col("job_title").isNotNull())
    pairs = titled.select("surveyed_in", "job_title", F.explode("job_role").alias("activity"))
    counts = pairs.groupBy("surveyed_in", "job_title", "activity").agg(F.count(F.lit(1)).alias("respondents"))
    sizes = titled.groupBy("surveyed_in", "job_title").agg(F.count(F.lit(1)).alias("title_respondents"))
    out = counts.join(sizes, ["surveyed_in", "job_title"], "inner")
    return out.withColumn("share_pct", X.share_pct(F.col("respondents"), F.col("title_respondents")))


def salary_by_title_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median plausible salary midpoint and respondents per job title and wave."""
    s = Survey(spark, tables_dir)
    p = s.curated_profile.where((F.col("salary_group") == config.CORRECT_INFO) & F.col("job_title").isNotNull())
    p = p.join(s.salary_bracket_order.select("salary", "salary_mean"), "salary", "left")
    return p.groupBy("surveyed_in", "job_title").agg(
        F.count(F.lit(1)).alias("respondents"), stats.exact_median("salary_mean").alias("salary_median"))


def experience_salary_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per experience and salary bracket, with both bracket ranks."""
    s = Survey(spark, tables_dir)
    p = s.respondents(["coding_exp_years", "salary"], numbered=False).where(F.col("coding_exp_years").isNotNull() & F.col("salary").isNotNull())
    counts = p.groupBy("surveyed_in", "coding_exp_years", "salary").agg(F.count(F.lit(1)).alias("respondents"))
    counts = counts.join(s.experience_bracket_order.select("coding_exp_years", F.col("rank").alias("experience_rank")),
                         "coding_exp_years", "left")
    counts = counts.join(s.salary_bracket_order.select("salary", F.col("rank").alias("salary_rank")), "salary", "left")
    return counts.select("surveyed_in", "coding_exp_years", "salary", "respondents", "experience_rank", "salary_rank")


def income_tier_mix_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each wave's respondents per country income tier ('none' when unknown)."""
    s = Survey(spark, tables_dir)
    people = s.respondents(["country"], answered_only=True, numbered=False)
    p = people.join(checked_broadcast(_tiers(s).select("country", "gdp_group")), "country", "left")
    counts = p.groupBy("surveyed_in", F.coalesce(F.col("gdp_group"), F.lit("none")).alias("gdp_group")).agg(
        F.count(F.lit(1)).alias("respondents"))
    wave_total = F.sum("respondents").over(Window.partitionBy("surveyed_in"))
    return counts.withColumn("share_pct", X.share_pct(F.col("respondents"), wave_total))


def respondents_by_country_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per country and wave, with the country's region and income tier."""
    s = Survey(spark, tables_dir)
    p = s.respondents(["country"], numbered=False).where(F.col("country").isNotNull())
    counts = p.groupBy("surveyed_in", "country").agg(F.count(F.lit(1)).alias("respondents"))
    return counts.join(_tiers(s), "country", "left").select("surveyed_in", "country", "respondents", "area",
                                                            "gdp_group")


def language_combination_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave, respondents combining Python with SQL, R with SQL, and all three."""
    m = Survey(spark, tables_dir).language_skills(numbered=False)
    agg = m.groupBy("surveyed_in").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(F.col("Python_SQL_group") == 1).alias("python_sql"),
        F.count_if(F.col("R_SQL_group") == 1).alias("r_sql"),
        F.count_if(F.col("Python_R_SQL_group") == 1).alias("python_r_sql"))
    return agg.withColumns({
        f"{c}_pct": X.share_pct(F.col(c), F.col("respondents")) for c in ("python_sql", "r_sql", "python_r_sql")
    })


def _plausible(s: Survey) -> DataFrame:
    flags = s.salary_flags_to_count.where(F.col("salary_group") == config.CORRECT_INFO)
    return flags.join(checked_broadcast(_tiers(s)), "country", "left")


def salary_midpoint_by_tier_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median plausible salary midpoint per income tier and wave."""
    rows = _plausible(Survey(spark, tables_dir)).where(F.col("gdp_group").isNotNull())
    return rows.groupBy("surveyed_in", "gdp_group").agg(
        F.count(F.lit(1)).alias("respondents"), stats.exact_median("salary_mean").alias("salary_median"))


def approx_salary_quartiles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of plausible salary midpoints per region and wave, from mergeable sketches."""
    rows = _plausible(Survey(spark, tables_dir)).where(F.col("area").isNotNull())
    agg = rows.groupBy("surveyed_in", "area").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.percentile_approx("salary_mean", [0.25, 0.5, 0.75], 10_000).alias("_q"))
    return agg.select("surveyed_in", "area", "respondents",
                      *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)])


def approx_respondents_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct respondents per country and wave, estimated with a HyperLogLog++ sketch."""
    p = Survey(spark, tables_dir).respondent_profile.where(F.col("country").isNotNull())
    return p.groupBy("surveyed_in", "country").agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("approx_respondents"))


def language_share_by_income_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each tier's respondents using each programming language, per wave."""
    s = Survey(spark, tables_dir)
    tiers = checked_broadcast(_tiers(s).where(F.col("gdp_group").isNotNull()).select("country", "gdp_group"))
    people = s.respondents(["country"], ("prog_lang",), numbered=False).join(tiers, "country", "inner")
    sizes = people.groupBy("surveyed_in", "gdp_group").agg(F.count(F.lit(1)).alias("tier_respondents"))
    used = people.select("surveyed_in", "gdp_group", F.explode("prog_lang").alias("response"))
    counts = used.groupBy("surveyed_in", "gdp_group", "response").agg(F.count(F.lit(1)).alias("respondents"))
    out = counts.join(sizes, ["surveyed_in", "gdp_group"], "inner")
    return out.withColumn("share_pct", X.share_pct(F.col("respondents"), F.col("tier_respondents")))


def duration_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion time per wave: respondents, answered durations, min, exact median and max."""
    s = Survey(spark, tables_dir)
    out = None
    for w, export in sorted(s.exports.items()):
        col = next((c for c in config.DURATION_COLUMNS if c in export.columns), None)
        value = F.col(f"`{col}`").cast("string") if col else F.lit(None).cast("string")
        rows = with_row_key(export).select(F.lit(w).cast("int").alias("surveyed_in"), "response_uid",
                                           *ROW_KEY, value.alias("_d"))
        out = rows if out is None else out.unionByName(rows)
    firsts = out.join(shuffled(s.respondent_keys.select(*RESPONDENT, *ROW_KEY)), [*RESPONDENT, *ROW_KEY], "inner")
    seconds = F.when(X.answered(F.col("_d")), X.whole_number(F.col("_d")))
    per = firsts.select("surveyed_in", seconds.alias("seconds"))
    return per.groupBy("surveyed_in").agg(
        F.count(F.lit(1)).alias("respondents"), F.count("seconds").alias("with_duration"),
        F.min("seconds").alias("min_seconds"), stats.exact_median("seconds").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"))


def salary_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plausible and implausible salary answers per wave, implausible ones split by reason."""
    f = Survey(spark, tables_dir).salary_flags_to_count
    wrong = F.col("salary_group") == config.WRONG_INFO
    no_salary = wrong & F.col("salary_mean").isNull()
    too_low = wrong & ~no_salary & F.coalesce(
        F.col("salary_mean") < F.lit(config.LOW_FACTOR) * F.col("annual_salary"), F.lit(False))
    return f.groupBy("surveyed_in").agg(
        F.count_if(~wrong).alias("correct_info"), F.count_if(wrong).alias("wrong_info"),
        F.count_if(no_salary).alias("no_salary"), F.count_if(too_low).alias("too_low"),
        F.count_if(wrong & ~no_salary & ~too_low).alias("too_high"))


def quality_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per salary quality class, how many respondents have each salary-check input filled."""
    f = Survey(spark, tables_dir).salary_flags_to_count
    cols = ("country", "coding_exp_years", "salary", "annual_salary", "salary_mean", "coding_exp_years_mean")
    return f.groupBy("salary_group").agg(F.count(F.lit(1)).alias("id"), *[F.count(c).alias(c) for c in cols])


def salary_plausibility_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each respondent's salary answer flagged against the country's annual minimum wage."""
    f = Survey(spark, tables_dir).salary_plausibility_flags
    return f.select("id", "country", "coding_exp_years", "salary", "annual_salary", "salary_mean",
                    "coding_exp_years_mean", "salary_group")


def written_in_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text "Other" answers per question and wave: how many, how many distinct texts,
    and their median length in characters.

    Written-in texts are the answers of the option columns named `*_other` that are not the
    plain label 'Other'; the profile sizes the text-cleaning work before any recode.
    """
    s = Survey(spark, tables_dir)
    rows = s.curated_cells.where(F.col("column_code").endswith("_other") & (F.col("response") != "Other"))
    return rows.groupBy("surveyed_in", "question_index").agg(
        F.count(F.lit(1)).alias("written_in"),
        F.count_distinct("response").alias("distinct_texts"),
        stats.exact_median(F.length("response")).alias("median_chars"))


def wave_retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a country's panel members in one wave take part again in the next.

    One aggregate per person gathers all waves, so no wave is joined with another. Of several
    submissions in a wave, the one with the highest id names the country.
    """
    s = Survey(spark, tables_dir)
    links = s.table("panel_links").select(F.col("wave").alias("surveyed_in"), "response_uid", "person_id")
    linked = (links.join(shuffled(s.respondent_ids.select(*RESPONDENT, "id")), list(RESPONDENT))
              .join(shuffled(s.respondents(["country"])), ["id", "surveyed_in"]))
    waves = sorted(s.waves)
    people = linked.groupBy("person_id").agg(*[
        F.max(F.when(F.col("surveyed_in") == w, F.struct("id", "country"))).alias(f"in_{w}") for w in waves])
    steps = F.explode(F.array(*[
        F.struct(F.lit(a).alias("from_wave"), F.lit(b).alias("to_wave"), F.col(f"in_{a}").alias("here"), F.col(f"in_{b}").alias("later"))
        for a, b in zip(waves, waves[1:])]))
    counts = (people.select(steps.alias("step")).select("step.*").where("here.country IS NOT NULL")
              .groupBy(F.col("here.country").alias("country"), "from_wave", "to_wave")
              .agg(F.count(F.lit(1)).alias("members"), F.count("later").alias("retained"),
                   F.count_if(F.col("later.country") == F.col("here.country")).alias("retained_in_country")))
    return counts.withColumn("retention_pct", X.share_pct(F.col("retained"), F.col("members")))
