"""How the sources of each language differ in their terms.

Counting never shuffles text. Tasks count terms locally, and rows travel with a 64-bit digest in
place of the term. Only for terms that are common enough to matter, the smallest and the largest
string behind a digest are looked up: where they differ, several terms share the digest, and each
gets a digest of its own. The same strings are joined back to the few rows of a report.

All sums and ratios are integers, so a result does not depend on how the rows were dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.text import WordNumbers, as_bytes, slices, stored, word_array
from wavefold.operators.joins import checked_broadcast

#: Letters and all characters beyond ASCII make terms; A-Z become a-z, everything else a blank.
_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Distinct terms, and counts, that a task holds before it sends them on.
HELD_TERMS, HELD_COUNTS = 200_000, 1_500_000
#: Counts in one block of terms, and cells of the table that compares all sources on some of them.
BLOCK_COUNTS, TABLE_CELLS = 1 << 20, 1 << 20
_COUNTS = "lang string, source string, digest long, n long, docs long, term string"
#: A term's share of a group in parts of a thousand million, two more occurrences given to every term.
_SHARE = "1 + CAST({n} + 2 AS DECIMAL(20)) * 1000000000 div ({total} + 2 * n_terms)"
_DIVERGENCE = "(p - q) * (p - q) div (p + q)"


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct key once, in order, with the sums of its values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _term_counts(digest_bits: int):
    def sent(terms: dict, groups: dict, held: list) -> pa.RecordBatch:
        keys, n, docs = _summed(*map(np.concatenate, zip(*held)))  # ordered by term, so that equal strings lie together
        digests = np.fromiter((xxhash.xxh3_64_intdigest(t) for t in terms), np.uint64, len(terms)) >> np.uint64(64 - digest_bits)
        langs, sources = (pa.array(x, pa.string()) for x in zip(*groups))
        term, group = keys >> 24, keys & (1 << 24) - 1
        return pa.RecordBatch.from_arrays(
            [langs.take(pa.array(group)), sources.take(pa.array(group)), pa.array(digests.view(np.int64)[term]), pa.array(n), pa.array(docs),
             pa.array(list(terms), pa.binary()).cast(pa.string()).take(pa.array(term))], ["lang", "source", "digest", "n", "docs", "term"])

    def run(batches):
        terms, groups, held = WordNumbers(), WordNumbers(), []
        for batch in slices(batches, "text"):
            words, ends = word_array([t.translate(_TO_TERMS).split() for t in as_bytes(batch.column("text"))], terms, np.int64)
            keys, n = np.unique(np.repeat(np.arange(batch.num_rows) << 32, np.diff(ends)) | words, return_counts=True)
            group = np.fromiter(map(groups.__getitem__, zip(*(batch.column(c).to_pylist() for c in ("lang", "source")))), np.int64, batch.num_rows)
            held.append(_summed((keys & (1 << 32) - 1) << 24 | group[keys >> 32], n, np.ones(len(n), np.int64)))
            if len(terms) > HELD_TERMS or sum(len(k) for k, *_ in held) > HELD_COUNTS:
                yield sent(terms, groups, held)
                terms, groups, held = WordNumbers(), WordNumbers(), []
        if held:
            yield sent(terms, groups, held)
    return run


def _pair_sums(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Over one block's terms, the summed divergence of every two sources of a language."""
    order = np.argsort(groups.column("group_id").to_numpy())
    ids, absent = groups.column("group_id").to_numpy()[order], groups.column("absent").to_numpy()[order]
    terms, column = np.unique(counts.column("digest").to_numpy(), return_inverse=True)
    by_term = np.argsort(column, kind="stable")
    column, row = column[by_term], np.searchsorted(ids, counts.column("group_id").to_numpy()[by_term])
    share = counts.column("p").to_numpy()[by_term]
    sums = np.zeros((len(ids), len(ids)), np.int64)
    width = max(1, TABLE_CELLS // len(ids))
    for start in range(0, len(terms), width):
        a, b = np.searchsorted(column, (start, start + width))
        table = np.repeat(absent[:, None], min(width, len(terms) - start), axis=1)
        table[row[a:b], column[a:b] - start] = share[a:b]
        for i in range(len(ids) - 1):
            apart = table[i] - table[i + 1:]
            sums[i, i + 1:] += (apart * apart // (table[i] + table[i + 1:])).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(ids), dtype=bool))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "group_id": pa.array(ids[one]), "other_id": pa.array(ids[other]), "value": pa.array((sums + sums.T)[one, other])})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 10, top_terms: int = 10, digest_bits: int = 64) -> DataFrame:
    """(`lang`, `source`, `part`, `item`, `value`, `rank`): for every source of a language, how far each
    other source lies from it (part 'pair'), and the `top_terms` terms by which it stands out from the
    language (part 'term').

    Only terms in `min_docs` documents of the language count. Every row is a document; a null text,
    language or source is empty. A source without terms is compared as well. Ties go to the smaller
    item. `digest_bits` only decides how often digests clash, not the result.
    """
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    found = stored(texts.mapInArrow(_term_counts(digest_bits), _COUNTS))
    while True:
        common = found.groupBy("lang", "digest").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
        common = stored(common.drop("docs"))
        spelled = stored(found.select("digest", "term").join(common.select("digest").distinct(), "digest", "left_semi")
                         .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
        clashes = spelled.where("term < last").select("digest", F.lit(True).alias("clash"))
        if clashes.isEmpty():
            break
        found = stored(found.join(checked_broadcast(clashes), "digest", "left")
                       .withColumn("digest", F.when(F.col("clash"), F.xxhash64("term", "digest")).otherwise(F.col("digest"))).drop("clash"))

    counts = stored(found.join(common, ["lang", "digest"]).groupBy("lang", "source", "digest", "n_lang").agg(F.sum("n").alias("n")))
    langs = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    groups = (texts.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"])
              .withColumn("group_id", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
              .withColumn("absent", F.expr(f"IF(n_terms = 0, 0, {_SHARE.format(n=0, total='total')})")))
    groups = stored(groups)
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", F.expr(_SHARE.format(n="n", total="total")))

    blocks = counts.count() // BLOCK_COUNTS + 1
    names = groups.select("lang", "group_id", "source")
    pairs = (shares.select("lang", F.pmod("digest", F.lit(blocks)).alias("block"), "group_id", "digest", "p").groupBy("lang", "block")
             .cogroup(groups.select("lang", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "group_id", "absent")
                      .toDF("lang", "block", "group_id", "absent").groupBy("lang", "block"))
             .applyInArrow(_pair_sums, "lang string, group_id long, other_id long, value long")
             .groupBy("lang", "group_id", "other_id").agg(F.sum("value").alias("value"))
             .join(names, ["lang", "group_id"])
             .join(names.selectExpr("lang", "group_id AS other_id", "source AS item"), ["lang", "other_id"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    own = Window.partitionBy("lang", "source")
    terms = (shares.withColumn("q", F.expr(_SHARE.format(n="n_lang", total="lang_total"))).where("p > q")
             .select("lang", "source", "digest", F.expr(_DIVERGENCE).alias("value"))
             .withColumn("place", F.rank().over(own.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)  # ties are settled by the text
             .join(spelled.select("digest", "term"), "digest")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(ranked))
            .union(terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)))


def divergent_sources(spark, tables_dir: str) -> DataFrame:
    """Every source of every language against the others, and the terms that set it apart."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
