"""Reading the survey inputs.

A table folder holds one Parquet dataset per input table: the wave exports
(``wave<year>_export``), the header catalog (``wave_columns``), the question
crosswalk, the rule book and the country economics. Every wave export is read
under its own schema, since the column sets differ between waves; they are
never read through one glob.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavefold import config

LOOKUP_TABLES = (
    "wave_columns", "question_crosswalk", "rule_book", "gdp_per_capita", "geo_entities",
    "country_regions", "minimum_wages", "usd_rates",
)


def export_name(wave: int) -> str:
    return f"wave{wave}_export"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder, as a lazy Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_export(spark: SparkSession, tables_dir: str, wave: int) -> DataFrame:
    """One wave's wide export, under its own schema."""
    return read_table(spark, tables_dir, export_name(wave))


def answer_columns(export: DataFrame, id_columns=config.ID_COLUMNS) -> list[str]:
    """Every column of an export but the submission identifiers, in file order."""
    return [c for c in export.columns if c not in id_columns]


def as_strings(export: DataFrame, columns: list[str]) -> list:
    """The columns as strings, ready for an unpivot (all values must share one type).

    String columns are passed by name and only other types get a cast, which
    keeps plan building cheap for exports with hundreds of columns.
    """
    types = {f.name: f.dataType for f in export.schema.fields}
    return [c if isinstance(types.get(c), T.StringType) else F.col(f"`{c}`").cast("string").alias(c)
            for c in columns]


def _sql_literal(value, sql_type: str) -> str:
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS {sql_type})"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{text}' AS {sql_type})"


def local_frame(spark: SparkSession, columns: list[tuple[str, str]], rows: list[tuple]) -> DataFrame:
    """A small DataFrame of driver-side rows (schema metadata, commit records) as a
    SQL VALUES relation, so no Python worker is started to build it."""
    names = ", ".join(f"`{n}`" for n, _ in columns)
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {t}) AS `{n}`" for n, t in columns)
        return spark.sql(f"SELECT {nulls} WHERE FALSE")
    values = ", ".join("(" + ", ".join(_sql_literal(v, t) for v, (_, t) in zip(r, columns)) + ")" for r in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
