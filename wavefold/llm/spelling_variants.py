"""Words that are misspelt forms of commoner words.

Two words are near if one inserted, deleted or replaced character turns one into the other. Near words
are found without comparing all pairs. Seen as a set of (letter, how many times so far), a word differs
from a near one in two members at most. The members are dealt into a few parts; whichever two parts hold
the differences, the others agree. So each word is listed once for every choice of two parts to leave
out, under a digest of the remaining members, and near words meet under at least one digest. They also
share their first or their last few letters, which keeps those lists short. Every pair that meets is
then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import as_bytes, mixed, slices, stored, texts_of
from wavefold.operators.joins import shuffled

_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
#: Parts that the members of a word are dealt into; two of them are left out at a time.
PARTS = 4
#: Distinct words that a task counts before it sends them on.
HELD_WORDS = 300_000


def _word_counts(min_letters: int):
    def sent(words: Counter) -> pa.RecordBatch:
        kept = [w for w in words if len(w) >= min_letters]
        return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array([words[w] for w in kept], pa.int64())})

    def run(batches):
        words: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in as_bytes(batch.column("text")):
                words.update(_RUNS.findall(text.lower().decode()))  # bytes: A-Z alone change
            if len(words) > HELD_WORDS:
                yield sent(words)
                words = Counter()
        yield sent(words)
    return run


def _signatures(n_ends: int):
    """Every word under the digests at which near words meet."""
    def run(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            if not words:
                continue
            members = []
            for word in words:
                seen: Counter = Counter()
                for letter in word:
                    seen[letter] += 1
                    members.append(ord(letter) << 32 | seen[letter])
            h = mixed(np.array(members, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            part, starts = (h >> np.uint64(40)) % np.uint64(PARTS), np.cumsum([0, *map(len, words[:-1])])
            sums = [np.add.reduceat(np.where(part == p, h, np.uint64(0)), starts) for p in range(PARTS)]
            ends = [np.array([xxhash.xxh3_64_intdigest(e) for e in part], np.uint64)
                    for part in ([f"{w[:n_ends]}<" for w in words], [f">{w[len(w) - n_ends:]}" for w in words])]
            for omitted in combinations(range(PARTS), 2):
                rest = sum((s for p, s in enumerate(sums) if p not in omitted), np.full(len(words), omitted[0] * PARTS + omitted[1], np.uint64))
                for end in ends:
                    yield pa.RecordBatch.from_arrays([pa.array(mixed(mixed(rest) + end).view(np.int64)), *batch.columns], ["signature", "word", "n"])
    return run


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """(`word`, `n`, `near`, `near_n`) for all near pairs of distinct words of at least `min_letters`, both ways."""
    listed = words.select("word", "n").mapInArrow(_signatures(min_letters // 2), "signature long, word string, n long")
    other = listed.toDF("signature", "near", "near_n")
    pairs = listed.join(shuffled(other), "signature").where("word < near AND levenshtein(word, near, 1) = 1").select("word", "n", "near", "near_n").distinct()
    return pairs.selectExpr("stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)")


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms followed to the last. Each round doubles the steps taken, and
    a form is several times as frequent as its word, so that chains are short."""
    roots = stored(forms.toDF("word", "root"))
    while True:
        ahead = roots.toDF("root", "next")
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: `word`, `n` (occurrences), `n_near` (near words), `form` (its most frequent near word,
    the smaller of equals, if that is at least `ratio` times as frequent), `form_n`, and `root` (the last of its
    form's forms, or the word itself).

    Words are runs of Latin letters, A-Z in lower case, with `min_letters` letters and `min_count` occurrences
    at least. A null text has none.
    """
    if min_letters < 2:
        raise ValueError("words need two letters at least")
    texts = texts_of(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))).select("text")
    words = stored(texts.mapInArrow(_word_counts(min_letters), "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    near = (near_words(words, min_letters).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")))
    is_form = F.col("best.near_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n")))
    roots = _followed(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
