"""Join helpers: size-checked broadcasts, shuffled joins and two-way key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule and lookup tables above this many rows are joined by shuffle instead.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` marked for broadcast when it has at most `limit` rows, else for a shuffled join.

    Meant for configuration and lookup tables read from files, where the count
    is a cheap metadata scan.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else shuffled(df)


def shuffled(df: DataFrame) -> DataFrame:
    """`df` marked for a join that shuffles both sides.

    For tables that grow with the respondents. The planner judges their size by the Parquet
    files, in which a column takes a small part of its room in memory, and would send whole
    exports through the driver.
    """
    return df.hint("merge")


def key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys found on one side only: (side, key) with side 'survey_only' or 'source_only'."""
    lk = left.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    rk = right.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return (lk.join(rk, key, "left_anti").select(F.lit("survey_only").alias("side"), key)
            .unionByName(rk.join(lk, key, "left_anti").select(F.lit("source_only").alias("side"), key)))


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replaces exact `source` values of `column` by their `target` (one pass)."""
    a = aliases.select(F.col("source").alias("_src"), F.col("target").alias("_tgt"))
    joined = df.join(checked_broadcast(a), F.col(column) == F.col("_src"), "left")
    return joined.withColumn(column, F.coalesce(F.col("_tgt"), F.col(column))).drop("_src", "_tgt")
