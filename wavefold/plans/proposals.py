"""Proposals for the crosswalk: which question of a new wave asks each canonical question.

Wording and answers both count, since either may change between waves. Texts are alike if they share rare
words, answers if the same options are chosen about as often. Each proposal then takes the best pair left, so
that no question is proposed twice.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavefold.plans.survey import Survey, pin

#: Likeness from 0 to 1 under which a canonical question counts as not asked.
LEAST_LIKENESS = 0.5
#: Values of the crosswalk's question type in the header catalog.
TYPES = {"S": "Single Choice", "M": "Multiple selection"}


def text_likeness(texts: DataFrame) -> DataFrame:
    """(`text`, `other`, `likeness`) of all `text`s that share a word: the weight of shared words over that of all
    words of either. The rarer a word among the texts, the more it weighs."""
    texts = texts.where("text IS NOT NULL").select("text").distinct()
    total = texts.count()
    words = texts.select("text", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")).where("word <> ''")
    weights = words.groupBy("word").agg(F.log(1 + F.lit(total) / F.count("*")).alias("weight"))
    words = pin(words.join(weights, "word"))
    sums = words.groupBy("text").agg(F.sum("weight").alias("all"))
    other = words.select(F.col("text").alias("other"), "word")
    return (words.join(other, "word").groupBy("text", "other").agg(F.sum("weight").alias("shared"))
            .join(sums, "text").join(sums.toDF("other", "all_other"), "other")
            .select("text", "other", (F.col("shared") / (F.col("all") + F.col("all_other") - F.col("shared"))).alias("likeness")))


def answer_likeness(counts: DataFrame) -> DataFrame:
    """(`wave`, `code`, `other_wave`, `other_code`, `likeness`) of questions of different waves: the part of their
    answers that they have in common. `counts` holds `n` answers per `wave`, `code` and `response`."""
    answers = counts.groupBy("wave", "code", F.lower(F.trim("response")).alias("response")).agg(F.sum("n").alias("n"))
    totals = answers.groupBy("wave", "code").agg(F.sum("n").alias("total"))
    shares = answers.join(F.broadcast(totals), ["wave", "code"]).select("wave", "code", "response", (F.col("n") / F.col("total")).alias("share"))
    other = shares.toDF("other_wave", "other_code", "response", "other_share")
    return (shares.join(other, "response").where("wave <> other_wave").groupBy("wave", "code", "other_wave", "other_code")
            .agg(F.sum(F.least("share", "other_share")).alias("likeness")))


def best_pairs(pairs: pd.DataFrame) -> pd.DataFrame:
    """Of one wave's pairs (`name`, `code`, `likeness`) the best, then the best of those that share neither its name
    nor its code, and so on. There are as many pairs as two questionnaires allow."""
    kept, names, codes = [], set(), set()
    for row in pairs.sort_values(["likeness", "name", "code"], ascending=[False, True, True]).itertuples():
        if row.name not in names and row.code not in codes:
            kept.append(row.Index)
            names.add(row.name)
            codes.add(row.code)
    return pairs.loc[kept]


def crosswalk_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each wave and canonical question the wave's code that asks it, or null. A wave's own column of the
    crosswalk is never read for its proposals: they rest on the other waves and the question's description."""
    s = Survey(spark, tables_dir)
    names = s.crosswalk.select("name", "question_type", "question_description").dropDuplicates(["name"])
    asked = pin(s.column_catalog.groupBy("wave", F.col("question_code").alias("code"), "question_type", "stem").count())
    known = reduce(DataFrame.union, (s.crosswalk.select("name", F.lit(w).alias("other_wave"), F.col(f"code_{w}").alias("other_code")) for w in s.waves))
    waves = F.explode(F.array(*map(F.lit, s.waves))).alias("wave")

    wording = names.select(waves, "name", F.col("question_description").alias("text")).union(
        known.select(waves, "*").where("wave <> other_wave")
        .join(asked.select(F.col("wave").alias("other_wave"), F.col("code").alias("other_code"), F.col("stem").alias("text")), ["other_wave", "other_code"])
        .select("wave", "name", "text"))
    alike = text_likeness(asked.select(F.col("stem").alias("text")).union(names.select("question_description")))
    by_text = (wording.join(alike, "text").join(asked.select("wave", "code", F.col("stem").alias("other")), ["wave", "other"])
               .groupBy("wave", "name", "code").agg(F.max("likeness").alias("by_text")))

    counts = s.raw_answers.groupBy(F.col("responded_in").alias("wave"), F.col("question_index").alias("code"), "response").agg(F.count("*").alias("n"))
    by_answers = (answer_likeness(pin(counts)).join(known, ["other_wave", "other_code"])
                  .groupBy("wave", "name", "code").agg(F.max("likeness").alias("by_answers")))

    kind = reduce(lambda column, pair: F.when(F.col("question_type") == pair[0], pair[1]).otherwise(column), TYPES.items(), F.lit(None).cast("string"))
    same_kind = names.select("name", kind.alias("question_type")).join(asked.select("wave", "code", "question_type").distinct(), "question_type")
    # Either likeness is enough by itself, and both together tell more.
    likeness = 1 - (1 - F.coalesce("by_text", F.lit(0.0))) * (1 - F.coalesce("by_answers", F.lit(0.0)))
    pairs = (same_kind.join(by_text, ["wave", "name", "code"], "left").join(by_answers, ["wave", "name", "code"], "left")
             .select("wave", "name", "code", likeness.alias("likeness")).where(F.col("likeness") >= LEAST_LIKENESS))
    found = pairs.groupBy("wave").applyInPandas(best_pairs, pairs.schema)
    stems = asked.groupBy("wave", "code").agg(F.min("stem").alias("stem"))
    return (names.select(waves, "name").join(found, ["wave", "name"], "left").join(stems, ["wave", "code"], "left")
            .select("wave", "name", "code", "stem"))
