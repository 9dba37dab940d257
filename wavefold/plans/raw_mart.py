"""The raw mart: questions, long answers and the answer-count view, with no recodes.

Every public function taking ``(spark, tables_dir)`` reads the survey folder
and returns a DataFrame; the build functions also write the mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavefold import config
from wavefold.functions import expressions as X
from wavefold.operators import catalog as C
from wavefold.operators.joins import checked_broadcast, shuffled
from wavefold.operators.reshape import numbered
from wavefold.plans.survey import SchemaMismatch, Survey, pin
from wavefold.sources import tables
from wavefold.sources.csv import record_cells, record_headers
from wavefold.sources.store import MartStore, mart_root

RAW_MART = "raw"
CSV_MART = "raw_csv"
SITE_COUNTS_MART = "site_counts"
RAW_TABLES = ("questions", "responses")


def aggregate_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer counts per (wave, question text, answer).

    Each answer is joined to every catalog row of its wave and code, so a code
    with two stems counts under both and codes sharing a stem add up. The
    reported code and type are the smallest pair in the group.

    Answers are first counted per (wave, code, answer) with map-side partial
    counts; only those counts meet the catalog, and the smallest code is
    picked over the already-counted rows, which are few.
    """
    counted = answers.groupBy("responded_in", "question_index", "response").agg(F.count(F.lit(1)).alias("_n"))
    return count_by_stem(counted.withColumnRenamed("responded_in", "surveyed_in"), questions)


def count_by_stem(counted: DataFrame, questions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts keyed (surveyed_in, question_index, response, _n) spread over the stems of their code,
    separately for each value of the `by` columns.

    The question table has at most one row per header catalog row, so it is
    broadcast without a size job.
    """
    q = F.broadcast(questions.select(
        F.col("question_index").alias("_qi"), F.col("question_type").alias("_qt"),
        "question_description", F.col("surveyed_in").alias("_wave")))
    joined = counted.join(q, (F.col("surveyed_in") == F.col("_wave")) & (F.col("question_index") == F.col("_qi")))
    return aggregate_counted(joined.select(*by, "surveyed_in", "question_description", "response", "_qi", "_qt", "_n"), by)


def aggregate_counted(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Final answer counts from counts keyed by (wave, stem, answer, code, type)."""
    agg = counted.groupBy(*by, "surveyed_in", "question_description", "response").agg(
        F.sum("_n").cast("bigint").alias("response_count"), F.min(F.struct("_qi", "_qt")).alias("_m"))
    return agg.select(
        *by, "surveyed_in", F.col("_m._qi").alias("question_index"), F.col("_m._qt").alias("question_type"),
        "question_description", "response", "response_count")


def select_wave_questions(df: DataFrame, pairs: dict[int, str], wave: str = "surveyed_in",
                          code: str = "question_index") -> DataFrame:
    """Rows whose (wave, code) is one of the pairs."""
    cond = None
    for w, c in pairs.items():
        p = (F.col(wave) == w) & (F.col(code) == c)
        cond = p if cond is None else (cond | p)
    return df.where(cond)


def trend_report(aggregated: DataFrame, pairs: dict[int, str]) -> DataFrame:
    """One topic's answers per wave, ordered by wave then count ascending."""
    rows = select_wave_questions(aggregated, pairs)
    return rows.select("surveyed_in", "question_type", "response", "response_count").orderBy(
        "surveyed_in", "response_count")


def topic_table(spark: SparkSession, topics: dict[str, dict[int, str]]) -> DataFrame:
    rows = [(t, w, c) for t, pairs in topics.items() for w, c in pairs.items()]
    return tables.local_frame(spark, [("topic", "string"), ("_wave", "int"), ("_code", "string")], rows)


def tagged_trends(aggregated: DataFrame, topics: dict[str, dict[int, str]] = config.TREND_TOPICS,
                  by: Sequence[str] = ()) -> DataFrame:
    """All trend topics in one pass over the counts, tagged by topic."""
    t = F.broadcast(topic_table(aggregated.sparkSession, topics))
    joined = aggregated.join(t, (F.col("surveyed_in") == F.col("_wave")) & (F.col("question_index") == F.col("_code")))
    return joined.select(*by, "topic", "surveyed_in", "question_type", "response", "response_count").orderBy(
        *by, "topic", "surveyed_in", "response_count")


def schema_problems(survey: Survey) -> DataFrame:
    """Disagreements between each export's columns and its header catalog."""
    spark = survey.spark
    rows = []
    for w, export in survey.exports.items():
        for i, f in enumerate(export.schema.fields, start=1):
            if f.name in config.ID_COLUMNS:
                continue
            rows.append((w, f.name, i, isinstance(f.dataType, T.StringType)))
    found = tables.local_frame(
        spark, [("wave", "int"), ("column_code", "string"), ("_epos", "int"), ("_is_string", "boolean")], rows)
    listed = survey.wave_columns.select("wave", "column_code", F.col("position").alias("_cpos")).distinct()
    both = found.join(listed, ["wave", "column_code"], "full")
    issue = (F.when(F.col("_epos").isNull(), F.lit("missing_in_export"))
             .when(F.col("_cpos").isNull(), F.lit("not_in_catalog"))
             .when(F.col("_epos") != F.col("_cpos"), F.lit("position_mismatch")))
    presence = both.select("wave", "column_code", issue.alias("issue"),
                           F.coalesce(F.col("_cpos"), F.col("_epos")).alias("position"))
    typed = both.where(F.col("_is_string") == F.lit(False)).select(
        "wave", "column_code", F.lit("not_string").alias("issue"), F.coalesce("_cpos", "_epos").alias("position"))
    return presence.where(F.col("issue").isNotNull()).unionByName(typed).select(
        F.col("wave").cast("int"), "column_code", "issue", F.col("position").cast("int"))


def require_matching_schemas(survey: Survey) -> None:
    """Stops a build when an export disagrees with its header catalog."""
    problems = schema_problems(survey).collect()  # at most two rows per column
    if problems:
        listed = ", ".join(f"{r.wave}:{r.column_code}:{r.issue}" for r in problems[:20])
        raise SchemaMismatch(f"{len(problems)} mismatches of exports and their header catalog, such as {listed}")


def raw_store(spark: SparkSession, tables_dir: str) -> MartStore:
    return MartStore(spark, mart_root(spark, RAW_MART, tables_dir))


def define_answer_view(spark: SparkSession, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Registers the stored tables and the aggregated_responses view over them."""
    responses.createOrReplaceTempView("responses")
    questions.createOrReplaceTempView("questions")
    view = aggregate_answers(spark.table("responses"), spark.table("questions"))
    view.createOrReplaceTempView("aggregated_responses")
    return spark.table("aggregated_responses")


def write_raw_mart(survey: Survey, store: MartStore) -> None:
    require_matching_schemas(survey)
    store.write("questions", survey.raw_question_catalog, partition_by="surveyed_in")
    store.write("responses", survey.raw_responses, partition_by="responded_in")


def load_raw_mart(spark: SparkSession, store: MartStore) -> DataFrame:
    questions = store.read("questions").select("question_index", "question_type", "question_description",
                                               "surveyed_in")
    responses = store.read("responses").select("respondent_id", "question_index", "response", "responded_in")
    define_answer_view(spark, responses, questions)
    return responses


# ---- registered queries ------------------------------------------------------


def wave_column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every physical export column with its question code, type and stem."""
    c = Survey(spark, tables_dir).column_catalog
    return c.select("wave", "position", "column_code", "question_code", "question_type", "stem")


def raw_question_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw mart's question table (2022 codes flattened to their first token)."""
    return Survey(spark, tables_dir).raw_question_catalog


def wave_answer_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answered cell of the three exports, in long form."""
    return Survey(spark, tables_dir).answer_cells


def respondent_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinal in export order within each wave and a dense global id."""
    return Survey(spark, tables_dir).respondent_ids.select("surveyed_in", "response_uid", "ordinal", "id")


def export_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems between each export's columns and its header catalog; none gives no rows."""
    return schema_problems(Survey(spark, tables_dir))


def build_raw_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the raw mart (questions, responses, aggregated_responses view); returns responses."""
    store = raw_store(spark, tables_dir)
    write_raw_mart(Survey(spark, tables_dir), store)
    return load_raw_mart(spark, store)


def csv_mart_tables(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The questions and responses tables of CSV records (`wave`, `record_id`, `record`).

    Respondents are numbered by their place in the wave's file. Equal records are different
    respondents, since nothing in the file tells them apart.
    """
    places = numbered(records.select("wave", "record_id"), ["wave", "record_id"]).drop("earlier")
    records = records.join(shuffled(places), ["wave", "record_id"]).select("wave", "ordinal", "record")
    catalog = C.column_catalog(record_headers(records))
    width = catalog.agg(F.max("position")).first()[0] or 0
    cells = record_cells(records.where("ordinal > 2"), width).where(X.answered(F.col("cell")))
    codes = checked_broadcast(C.raw_question_index(catalog).select("wave", "position", "raw_index"))
    return C.raw_question_catalog(catalog), cells.join(codes, ["wave", "position"]).select(
        (F.col("ordinal") - 2).alias("respondent_id"), F.col("raw_index").alias("question_index"),
        F.col("cell").alias("response"), F.col("wave").alias("responded_in"))


def _csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "csv_exports").select("wave", "record_id", "record")


def import_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds a raw mart from the second collection site's CSV records; returns its responses."""
    questions, responses = csv_mart_tables(_csv_records(spark, tables_dir))
    store = MartStore(spark, mart_root(spark, CSV_MART, tables_dir))
    store.write("questions", questions, partition_by="surveyed_in")
    store.write("responses", responses, partition_by="responded_in")
    return load_raw_mart(spark, store)


def both_sites(main: DataFrame, second: DataFrame) -> DataFrame:
    """Answer counts of two collection sites side by side, with their sum. A count that a site lacks is 0."""
    rows = main.selectExpr("*", "response_count AS main_count", "0L AS second_count").unionByName(
        second.selectExpr("*", "0L AS main_count", "response_count AS second_count")).groupBy("surveyed_in", "question_description", "response").agg(
        F.min(F.struct("question_index", "question_type")).alias("_m"),
        *(F.sum(c).cast("bigint").alias(c) for c in ("main_count", "second_count", "response_count")))
    return rows.select("surveyed_in", "_m.*", "question_description", "response", "main_count", "second_count", "response_count")


def load_site_counts(spark: SparkSession, tables_dir: str, wave: int, store: MartStore) -> None:
    """Replaces one wave's stored answer counts of both sites, and the trend reports on them, in one commit.

    Only that wave's answers are read. A load that stops before its end leaves the counts as they were.
    """
    one = Survey(spark, tables_dir, waves=(wave,))
    require_matching_schemas(one)
    questions, responses = csv_mart_tables(_csv_records(spark, tables_dir).where(F.col("wave") == wave))
    counts = pin(both_sites(aggregate_answers(one.raw_answers, one.raw_question_catalog), aggregate_answers(responses, questions)))
    store.replace_partitions({"answer_counts": (counts, "surveyed_in"), "longitudinal_trends": (tagged_trends(counts), "surveyed_in")}, wave)


def two_site_answer_counts(spark: SparkSession, tables_dir: str, wave: int | None = None) -> DataFrame:
    """Loads the answer counts of both collection sites for one wave, or for all, and returns the whole stored
    table. Trend reports read these counts, never the answers."""
    store = MartStore(spark, mart_root(spark, SITE_COUNTS_MART, tables_dir))
    for each in config.WAVES if wave is None else (wave,):
        load_site_counts(spark, tables_dir, each, store)
    return store.read("answer_counts").select("surveyed_in", "question_index", "question_type", "question_description", "response",
                                              "main_count", "second_count", "response_count")


def aggregated_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named answer-count view over the freshly built raw mart."""
    build_raw_mart(spark, tables_dir)
    return spark.table("aggregated_responses")


def count_cells(s: Survey, cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Answer counts per question text, straight from export cells (no mart write).

    Cells are counted per (wave, column, answer) before any join, so the
    column and stem lookups only see counted rows.
    """
    per_column = cells.groupBy(*by, "surveyed_in", "column_code", "cell").agg(F.count(F.lit(1)).alias("_n"))
    coded = per_column.join(s.column_map, (F.col("surveyed_in") == F.col("wave"))
                            & (F.col("column_code") == F.col("cmap_code")))
    per_code = coded.groupBy(*by, "surveyed_in", F.col("raw_index").alias("question_index"),
                             F.col("cell").alias("response")).agg(F.sum("_n").alias("_n"))
    return count_by_stem(per_code, s.raw_question_catalog, by)


def answer_counts(spark: SparkSession, tables_dir: str, pairs: dict[int, str]) -> DataFrame:
    """Answer counts of one question per wave, which reads that question's export columns alone."""
    s = Survey(spark, tables_dir)
    s.require_catalogued()
    return count_cells(s, s.cells_of(pairs))


def country_trends(spark: SparkSession, tables_dir: str, country: str | None = None) -> DataFrame:
    """The six trend reports of each country by itself, or of one country.

    The country is the respondent's own answer, without recodes. It travels with the cells from
    the wide row, so one pass counts all countries and nothing is joined per respondent.
    """
    s = Survey(spark, tables_dir)
    s.require_catalogued()
    asked = {w: {"country": s.raw_answer(w, config.COUNTRY_CODES[w])} for w in s.waves}
    cells = s.cells_of(*config.TREND_TOPICS.values(), row_flags=asked)
    cells = cells.where(F.col("country").isNotNull() if country is None else F.col("country") == country)
    return tagged_trends(count_cells(s, cells, by=["country"]), by=["country"])


def _trend(topic: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        pairs = config.TREND_TOPICS[topic]
        return trend_report(answer_counts(spark, tables_dir, pairs), pairs)
    run.__name__ = f"trend_{topic}"
    run.__doc__ = f"The {topic.replace('_', ' ')} answers per wave, ordered by wave and count."
    return run


trend_job_titles = _trend("job_titles")
trend_job_tasks = _trend("job_tasks")
trend_languages = _trend("languages")
trend_databases = _trend("databases")
trend_visualization = _trend("visualization")
trend_ml_algorithms = _trend("ml_algorithms")


def longitudinal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six trend reports as one table tagged by topic, read from the built raw mart."""
    build_raw_mart(spark, tables_dir)
    return tagged_trends(spark.table("aggregated_responses"))


def matched_questions_across_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions whose exact text occurs in all three waves, with each wave's smallest code."""
    s = Survey(spark, tables_dir)
    cat = s.raw_question_catalog
    agg = cat.groupBy("question_description").agg(
        *[F.min(F.when(F.col("surveyed_in") == w, F.col("question_index"))).alias(f"code_{w}") for w in s.waves])
    cond = None
    for w in s.waves:
        c = F.col(f"code_{w}").isNotNull()
        cond = c if cond is None else cond & c
    return agg.where(cond).select("question_description", *[f"code_{w}" for w in sorted(s.waves, reverse=True)])


def replace_wave_answers(spark: SparkSession, tables_dir: str, wave: int = 2022) -> DataFrame:
    """Reloads one wave's export into the stored raw mart; other waves keep their rows.

    Only that wave's export is read. The new rows become visible in one commit,
    so a stopped run leaves the previous table readable, and a rerun with the
    same export leaves the table unchanged.
    """
    store = raw_store(spark, tables_dir)
    if not (store.exists("responses") and store.exists("questions")):
        write_raw_mart(Survey(spark, tables_dir), store)
    one = Survey(spark, tables_dir, waves=(wave,))
    require_matching_schemas(one)
    store.replace_partitions({"questions": (one.raw_question_catalog, "surveyed_in"),
                              "responses": (one.raw_responses, "responded_in")}, wave)
    return load_raw_mart(spark, store)


def repeated_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions that appear more than once in a wave export.

    Uids are counted on a one-column projection first; only the rows of
    repeated uids are then grouped by their full content, with map-side partial
    counts, so a uid copied very often collapses before the shuffle. A uid is
    all_equal when it has exactly one distinct row.
    """
    s = Survey(spark, tables_dir)
    out = None
    for w, export in sorted(s.exports.items()):
        counts = export.groupBy("response_uid").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        rows = export.join(counts.select("response_uid"), "response_uid", "left_semi")
        variants = (rows.groupBy(*[F.col(f"`{c}`") for c in export.columns]).agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy("response_uid").agg(F.count(F.lit(1)).alias("_variants")))
        rep = counts.join(variants, "response_uid", "left").select(
            F.lit(w).cast("int").alias("surveyed_in"), "response_uid", F.col("copies").cast("bigint"),
            (F.col("_variants") == 1).alias("all_equal"))
        out = rep if out is None else out.unionByName(rep)
    return out
