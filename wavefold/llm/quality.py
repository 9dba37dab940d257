"""Quality rules: documents whose text statistics are far from those of their language and source.

Each group's centre and scatter are minimum-covariance-determinant estimates: those of the half of its
documents that lie closest together, found by concentration steps from medians. Junk, even as
much as a third of a group, thus cannot widen the region that it is judged by. Every step is an
aggregation over all rows of counts, sums and products, so a source with a third of the corpus
costs no task more than another.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import WordNumbers, as_bytes, gram_hashes, slices, stored, word_array

#: Transformed statistics: word length, symbols, repeated lines and repeated words, none of which
#: depends on how long a text is.
_FEATURES = ("ln(1 + word_chars / greatest(n_words, 1))", "sqrt(n_symbols / greatest(n_words, 1))",
             "sqrt(n_dup_lines / (1 + n_lines))", "sqrt(n_repeat_words / greatest(n_words, 1))")
_P = len(_FEATURES)
_PAIRS = list(combinations_with_replacement(range(_P), 2))
#: Median of a chi-square law with as many degrees of freedom as there are features.
_MEDIAN = 3.357
#: Spread that each feature has at least, so that one that is mostly zero does not reject all others.
FLOOR = 0.1
#: Documents that a group needs for estimates of its own; smaller ones are judged with their language or the corpus.
LEAST_GROUP = 200
#: Documents by which a language's own medians weigh as much as those of the corpus.
PRIOR = 10
STEPS = 4

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Words of each text that lie in a window of three that the text has twice or more."""
    numbers, ends = word_array(words, WordNumbers(), np.int64)
    out = np.zeros(len(words), np.int64)
    grams = gram_hashes(numbers, 3)
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        if b - a > 3:
            own = grams[a:b - 2]
            order = np.argsort(own)
            same = own[order][1:] == own[order][:-1]
            if same.any():
                covered = np.zeros(b - a, bool)
                at = np.concatenate([order[1:][same], order[:-1][same]])
                covered[at] = covered[at + 1] = covered[at + 2] = True
                out[i] = np.count_nonzero(covered)
    return out


def _lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _statistics(batches):
    for batch in slices(batches, "text"):
        texts = as_bytes(batch.column("text"))
        words = [t.split() for t in texts]
        lines = [_lines(t) for t in texts]
        raw = [np.frombuffer(t, np.uint8) for t in texts]
        columns = {
            "n_words": list(map(len, words)),
            "word_chars": [int(np.count_nonzero((r & 0xC0) != 0x80)) - sum(map(t.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
                           for r, t in zip(raw, texts)],
            "n_symbols": [int(np.count_nonzero(_SYMBOL[r])) for r in raw],
            "n_lines": [n for n, _ in lines], "n_dup_lines": [d for _, d in lines], "n_repeat_words": _repeated_words(words)}
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("doc_id", "lang", "source")}
                                         | {k: pa.array(v, pa.int64()) for k, v in columns.items()})


def _whitening(batches):
    """From each group's moments its centre and the matrix that turns distances into Mahalanobis ones."""
    for frame in batches:
        rows = []
        for r in frame.itertuples(index=False):
            mean = np.array(r.sums) / r.n
            cov = np.zeros((_P, _P))
            for (i, j), s in zip(_PAIRS, r.products):
                cov[i, j] = cov[j, i] = s / r.n - mean[i] * mean[j]
            inverse = np.linalg.inv(cov + FLOOR ** 2 * np.eye(_P))
            rows.append((r.group, mean.tolist(), np.linalg.cholesky(inverse).T.ravel().tolist()))
        yield pd.DataFrame(rows, columns=["group", "centre", "axes"])


def _distance() -> F.Column:
    away = [F.col("x")[i] - F.col("centre")[i] for i in range(_P)]
    return sum(F.pow(sum(F.col("axes")[i * _P + j] * away[j] for j in range(_P)), 2) for i in range(_P))


def _medians() -> list[F.Column]:
    return [F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(_P)]


def _centred(rows: DataFrame) -> DataFrame:
    """The rows with `x` relative to what is usual in their language, so that languages can be compared: where
    no blanks part the words, for one, all words are long. Medians of few documents lean on the corpus."""
    judged = rows.where("NOT base_failed")
    usual = judged.agg(*_medians()).first()
    own = judged.groupBy("lang").agg(F.count("*").alias("n"), *_medians())
    weight = F.col("n") / (F.col("n") + PRIOR)
    middle = F.array(*(F.lit(usual[i]) + weight * (F.col(f"m{i}") - F.lit(usual[i])) for i in range(_P)))
    away = [F.col("x")[i] - F.coalesce(F.col("middle")[i], F.lit(usual[i])) for i in range(_P)]
    return rows.join(stored(own.select("lang", middle.alias("middle"))), "lang", "left").withColumn("x", F.array(*away)).drop("middle")


def _groups(rows: DataFrame) -> DataFrame:
    """For each language and source the `group` whose estimates judge it, and all groups that it is `part_of`:
    the source, the small sources of the language, the whole language or the corpus, whichever is first large enough."""
    sizes = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    large = F.col("n") >= LEAST_GROUP
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.sum(F.when(large, 0).otherwise(F.col("n"))).alias("n_small"))
    whole = F.concat(F.lit("all "), "lang")
    group = (F.when(large, F.col("source")).when(F.col("n_small") >= LEAST_GROUP, F.col("lang"))
             .when(F.col("n_lang") >= LEAST_GROUP, whole).otherwise("all"))
    return stored(sizes.join(languages, "lang").select(
        "lang", "source", group.alias("group"), F.array(F.when(large, F.col("source")).otherwise(F.col("lang")), whole, F.lit("all")).alias("part_of")))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre, axes and scale of each group."""
    middle = rows.groupBy("group").agg(*_medians())
    unit = (np.eye(_P) / FLOOR).ravel().tolist()
    found = middle.select("group", F.array(*(f"m{i}" for i in range(_P))).alias("centre"), F.array(*map(F.lit, unit)).alias("axes"))
    for _ in range(STEPS):
        near = rows.join(found, "group").withColumn("d", _distance()).select("group", "x", "d")
        half = stored(near.groupBy("group").agg(F.percentile_approx("d", 0.5, 1000).alias("half")))
        moments = near.join(half, "group").where("d <= half").groupBy("group").agg(
            F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(_P))).alias("sums"),
            F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in _PAIRS)).alias("products"))
        found = stored(moments.mapInPandas(_whitening, "group string, centre array<double>, axes array<double>"))
    scale = (rows.join(found, "group").groupBy("group").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / _MEDIAN, F.lit(1.0)).alias("scale")))
    return stored(found.join(scale, "group"))


def text_outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cutoff: float = 40.0) -> DataFrame:
    """One row per document: `doc_id`, its statistics, `base_failed`, `distance` and `kept`.

    The base rule fails texts of fewer than 50 words and those with over half their words in
    repeated windows of three. Of the rest, documents with a squared Mahalanobis `distance` over
    `cutoff` are not kept. Null and empty texts have no words, so they fail. A null language or
    source is a group of its own. Groups under LEAST_GROUP documents are judged with the other
    small ones of their language, if those are too few by the whole language, and else by the whole
    corpus. Repeated rows all count.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
                       docs[lang_col].cast("string").alias("lang"), docs[source_col].cast("string").alias("source"))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    rows = stored(rows.mapInArrow(_statistics, f"doc_id long, lang string, source string, {counts}")
                  .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
                  .withColumn("x", F.array(*map(F.expr, _FEATURES)))
                  .withColumn("lang", F.to_json(F.array("lang"))).withColumn("source", F.to_json(F.array("lang", "source"))))
    rows = stored(_centred(rows))
    groups = _groups(rows)
    used = groups.select("group").distinct()
    members = stored(groups.select("lang", "source", F.explode("part_of").alias("group")).join(used, "group", "left_semi"))
    found = _estimates(rows.where("NOT base_failed").join(members, ["lang", "source"]).select("group", "x"))
    out = (rows.join(groups.drop("part_of"), ["lang", "source"], "left").join(found, "group", "left")
           .withColumn("distance", _distance() / F.col("scale")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return out.select("doc_id", *_COUNTS, "base_failed", "distance", kept.alias("kept"))


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    found = text_outliers(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "distance")
