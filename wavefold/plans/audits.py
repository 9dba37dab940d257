"""Country dimension queries and data-quality audits of the inputs.

The audits are the checks a data team runs around each build: unmatched
country names between sources, incomplete enrichment, question codes whose
meaning changes between waves, and stems reworded between waves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold import config
from wavefold.functions import expressions as X
from wavefold.operators import catalog as C
from wavefold.operators.joins import apply_aliases, key_coverage
from wavefold.plans.survey import Survey

GAP_FIELDS = ("area", "name_zh", "gpd_2022", "gpd_2023", "currency_unit", "wage_2022", "usd_exchange_rate",
              "minimum_wage_in_usd", "annual_salary")


def country_gdp_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveyed countries with region, Chinese name, GDP per head and income tier."""
    return Survey(spark, tables_dir).country_gdp_tiers


def country_wage_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country dimension with currency, minimum wages, USD rate and imputed annual floor."""
    return Survey(spark, tables_dir).country_wage_floor


def wage_currency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minimum-wage row with the currency code found in its note."""
    w = Survey(spark, tables_dir).table("minimum_wages")
    return w.select("ref_area_label", "time", "classif1_label", "note_indicator_label",
                    X.extract_currency(F.col("note_indicator_label")).alias("currency_unit"))


def country_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names found only in the survey or only in an enrichment source, per source."""
    s = Survey(spark, tables_dir)
    survey = s.respondents(["country"], numbered=False).select("country")
    regions = s.table("country_regions").select("country")
    y0, y1 = config.GDP_YEARS
    codes = s.table("gdp_per_capita").where(F.col("time").isin(y0, y1)).select("country").distinct()
    gdp = codes.join(s.table("geo_entities").select("country", "name"), "country", "inner").select(
        F.col("name").alias("country"))
    gdp = apply_aliases(gdp, "country", s.rules(config.GDP_ALIASES))
    wage = s.table("minimum_wages").where((F.col("time") >= config.WAGE_FROM_YEAR)
                                          & (F.col("classif1_label") == config.WAGE_LABEL))
    wage = apply_aliases(wage.select(F.col("ref_area_label").alias("country")), "country",
                         s.rules(config.WAGE_ALIASES))
    out = None
    for name, source in (("regions", regions), ("gdp", gdp), ("wage", wage)):
        part = key_coverage(survey, source, "country").select(F.lit(name).alias("source"), "side", "country")
        out = part if out is None else out.unionByName(part)
    return out


def enrichment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surveyed countries with incomplete enrichment, naming the missing fields in order."""
    floor = Survey(spark, tables_dir).country_wage_floor
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in GAP_FIELDS]))
    return floor.select("country", missing.alias("missing")).where(F.size("missing") > 0)


def code_reuse_across_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question codes asked in several waves whose canonical name or stem differs between them."""
    s = Survey(spark, tables_dir)
    rows = (C.column_map(s.column_catalog, s.code_names)
            .select("question_code", "wave", "stem", F.col("canonical_name").alias("name")).distinct())
    waves = rows.select("question_code", "wave").distinct().groupBy("question_code").agg(
        F.count(F.lit(1)).alias("_waves"))
    meanings = rows.select("question_code", "name", "stem").distinct().groupBy("question_code").agg(
        F.count(F.lit(1)).alias("_meanings"))
    kept = waves.join(meanings, "question_code").where((F.col("_waves") >= 2) & (F.col("_meanings") >= 2))
    return rows.join(kept.select("question_code"), "question_code", "left_semi").select(
        "question_code", "wave", "stem", "name")


def question_text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical questions whose stem differs between waves, with every (wave, stem)."""
    s = Survey(spark, tables_dir)
    rows = (C.column_map(s.column_catalog, s.code_names).where(F.col("canonical_name").isNotNull())
            .select(F.col("canonical_name").alias("name"), "wave", "stem").distinct())
    stems = rows.select("name", "stem").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("_stems"))
    return rows.join(stems.where(F.col("_stems") >= 2).select("name"), "name", "left_semi")
