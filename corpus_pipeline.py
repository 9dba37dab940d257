"""Turns a table of documents into packed training sequences.

Every stage takes what the one before it kept, and is written to shared storage before the next
one reads it. All but the last return documents with their columns.

Rows without a document id take part in every stage that needs none; as near duplicates they cannot be
named, so there they stay. Rows that share an id are one document to that stage: they stay or go together.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.llm import toxicity
from wavefold.llm.near_duplicates import near_duplicate_classes
from wavefold.llm.packing import pack_documents
from wavefold.llm.passages import remove_repeated_passages
from wavefold.llm.secret_scan import redact_secrets
from wavefold.llm.text import stored


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the labelled ones among them."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that five-word shingles link at a similarity of 0.8 or more, the one with the smallest id."""
    classes = near_duplicate_classes(docs, gram=5, percent=80)
    copies = classes.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words and more that an earlier document has. Those of which no
    word is left go; texts that lose nothing stay as they are."""
    found = remove_repeated_passages(docs, window=50, group=8, carry=tuple(docs.columns))
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("carried.text")),
           "n_chars": F.when(changed, F.length("kept_text")).otherwise(F.col("carried.n_chars"))}
    return (found.where("n_removed = 0 OR n_removed < n_words")
            .select(*(new.get(c, F.col(f"carried.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns)))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets replaced."""
    found = redact_secrets(docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 2048 tokens in which every source has its share."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table of the folder."""
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        rows = stored(stage(spark, rows, tables_dir))
    return rows
