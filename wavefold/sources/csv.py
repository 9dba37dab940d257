"""Reading survey exports delivered as CSV with a two-row header.

Line 1 of such an export holds the column codes and the first record holds
the question texts; the respondents follow. `scan_survey_csv` returns the
respondent rows as all-string columns with missing-value tokens nulled, and
`scan_question_texts` returns the header catalog (one row per column) in the
same layout as the ``wave_columns`` table, so the rest of the build can run on
either source.

Answers may contain quoted line breaks, so files are read with
``multiLine``; each file is then one split, and its first record is the row
with the smallest position within that file.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavefold import config
from wavefold.sources import tables

#: Quotes are doubled; line breaks and blanks in a field belong to it. One value is one record.
RECORD_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE"}


def _read(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("encoding", encoding).option("inferSchema", False).csv(path)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_pos", F.monotonically_increasing_id()))


def _split_text_record(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = F.min("_pos").over(Window.partitionBy("_file"))
    marked = raw.withColumn("_is_text", F.col("_pos") == first)
    return marked.where(~F.col("_is_text")), marked.where(F.col("_is_text"))


def scan_survey_csv(spark: SparkSession, path: str, na_values: Sequence[str] = config.NA_TOKENS,
                    encoding: str = "UTF-8") -> DataFrame:
    """Respondent rows of a two-row-header export; exact missing-value tokens become null."""
    raw = _read(spark, path, encoding)
    rows, _ = _split_text_record(raw)
    cols = [c for c in raw.columns if c not in ("_file", "_pos")]
    na = list(na_values)
    return rows.select(*[F.when(~F.col(f"`{c}`").isin(na), F.col(f"`{c}`")).alias(c) for c in cols])


def scan_question_texts(spark: SparkSession, path: str, wave: int, encoding: str = "UTF-8") -> DataFrame:
    """The header catalog of an export: (wave, position, column_code, question_text)."""
    raw = _read(spark, path, encoding)
    _, text = _split_text_record(raw)
    cols = [c for c in raw.columns if c not in ("_file", "_pos")]
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_code"),
                               F.col(f"`{c}`").alias("question_text")) for i, c in enumerate(cols, start=1)])
    one = text.select(F.explode(pairs).alias("p")).select("p.*").dropDuplicates(["column_code"])
    return one.select(F.lit(wave).cast("int").alias("wave"), "position", "column_code", "question_text")


def scan_lookup_csv(spark: SparkSession, path: str, columns: dict[str, str], encoding: str = "UTF-8") -> DataFrame:
    """A lookup CSV with a one-row header, selecting `columns` (source name -> Spark type).

    Source names may contain dots or spaces; they are quoted, and the result
    uses the same names with '.' replaced by '_'.
    """
    df = spark.read.option("header", True).option("escape", '"').option("encoding", encoding).csv(path)
    return df.select(*[F.col(f"`{name}`").cast(t).alias(name.replace(".", "_")) for name, t in columns.items()])


def scan_encoded_csv(spark: SparkSession, path: str, encoding: str, columns: dict[str, str]) -> DataFrame:
    """A lookup CSV in a legacy encoding such as Big5 (needs spark.sql.legacy.javaCharsets for some)."""
    return scan_lookup_csv(spark, path, columns, encoding)


def record_headers(records: DataFrame) -> DataFrame:
    """The header catalog (wave, position, column_code, question_text) from `records` (wave, ordinal,
    record), of which each wave's first two are read: its column codes and its question texts.

    Codes are lower-cased. Two records per wave reach the driver.
    """
    found: dict[int, dict[int, list[str]]] = {}
    for r in records.where("ordinal <= 2").select("wave", "ordinal", "record").collect():
        found.setdefault(r.wave, {})[r.ordinal] = next(csv.reader(io.StringIO(r.record, newline="")), [])
    rows = [(wave, i, code.lower(), text) for wave, header in sorted(found.items())
            for i, (code, text) in enumerate(zip_longest(header[1], header.get(2, [])[:len(header[1])]), start=1)]
    return tables.local_frame(records.sparkSession, [("wave", "int"), ("position", "int"), ("column_code", "string"),
                                                     ("question_text", "string")], rows)


def record_cells(records: DataFrame, width: int) -> DataFrame:
    """One row per field of each record's CSV text: `position` from 1, and `cell` instead of `record`.

    Fields missing at a record's end are null, and those beyond `width` are ignored.
    """
    fields = F.from_csv("record", ", ".join(f"f{i} STRING" for i in range(max(width, 1))), RECORD_OPTIONS)
    others = [c for c in records.columns if c != "record"]
    cells = records.select(*others, fields.alias("_fields")).selectExpr(*others, "posexplode(array(_fields.*)) AS (_at, cell)")
    return cells.select(*others, (F.col("_at") + 1).alias("position"), "cell")
