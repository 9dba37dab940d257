"""Documents whose word n-gram sets are nearly equal, found through a token-group matrix.

A document's set holds its distinct n-grams. Two documents link when the Jaccard similarity of
their sets reaches `percent`. The search is exact and never lists pairs of all documents:

1. Documents with equal sets form a class; only one of each class goes on.
2. All sets are put in one arbitrary order. Sets A and B that link share at least k grams among
   the first |A| - ceil(p|A|) + k of A and as many of B, for any k. Sets with too few grams there
   that any other set has cannot link and are settled. That is nearly all of a corpus.
3. The rest is cut into groups of similar sets: those with the same most common leading gram, which
   most copies of a text keep, and a like size. The matrix holds each group's union of leading grams. Two groups whose unions share
   fewer grams than a link needs stay closed.
4. Only groups that qualify are opened. Groups that lead to each other through qualifying pairs are opened
   together, so that each set is sent once: a task counts the true overlaps and returns a spanning forest
   of the links, not the links themselves. Where they are too many for one task, they are opened pair by
   pair. There a set is a query: its leading grams go first, and it follows whole only if they overlap enough
   with those of a set in the other group. Texts that share a common passage and little else stay behind.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.llm.components import components
from wavefold.llm.text import WordHashes, as_bytes, gram_hashes, slices, stored, texts_of, word_array

#: Grams that one group of the matrix holds at most, but for a single larger set.
GROUP_GRAMS = 1 << 20
#: Grams and sets that one task compares with each other at most.
OPEN_GRAMS, OPEN_SETS = 1 << 22, 1 << 13
#: Sets that one group holds on average at most, which bounds the table of overlaps between two groups.
GROUP_SETS = 1 << 11
#: Shared leading grams that a link is asked to show, in percent of the set.
SHARED_PERCENT = 15


def _gram_sets(batch: pa.RecordBatch, gram: int):
    """Sorted distinct hashes of each text's grams; a shorter text is one gram, an empty one none."""
    words = [t.lower().split() for t in as_bytes(batch.column("text"))]  # bytes: A-Z alone change
    hashes, ends = word_array(words, WordHashes())
    grams = gram_hashes(hashes, gram)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= gram:
            yield np.unique(grams[start:end - gram + 1])
        else:
            yield gram_hashes(hashes[start:end], end - start) if end > start else np.zeros(0, np.uint64)


def _summaries(gram: int):
    def run(batches):
        for batch in slices(batches, "text"):
            sets = list(_gram_sets(batch, gram))
            keys = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=16).digest(), "little") for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_grams": pa.array(map(len, sets), pa.int64()),
                "key": pa.array([(k & (1 << 63) - 1) for k in keys], pa.int64()),
                "key2": pa.array([(k >> 65) for k in keys], pa.int64())})
    return run


def _least_overlap(n, percent: int):
    return (n * percent + 99) // 100


def _leading(n, percent: int, shared):
    return n - _least_overlap(n, percent) + shared(n)


def _shared(n):
    return np.maximum(1, n * SHARED_PERCENT // 100)


def _shared_sql(n: str) -> str:
    return f"greatest(1, {n} * {SHARED_PERCENT} div 100)"


def _needed(n: str, percent: int) -> Column:
    """Leading grams that a set of n shares at least with any set it links with."""
    return F.expr(_shared_sql(f"(({n} * {percent} + 99) div 100)"))


def _leading_grams(gram: int, percent: int):
    def run(batches):
        for batch in slices(batches, "text"):
            heads, keys = [], []
            for s in _gram_sets(batch, gram):
                if len(s):
                    heads.append(s[:_leading(len(s), percent, _shared)])
                    digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                    keys.append(int.from_bytes(digest, "little") & (1 << 63) - 1)
            if heads:
                yield pa.RecordBatch.from_pydict({
                    "gram": pa.array(np.concatenate(heads).view(np.int64)),
                    "key": pa.array(np.repeat(np.array(keys, np.int64), list(map(len, heads))))})
    return run


def _whole_sets(gram: int, percent: int):
    def run(batches):
        for batch in slices(batches, "text"):
            sets = list(_gram_sets(batch, gram))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_grams": pa.array(map(len, sets), pa.int64()),
                "leading": pa.array([s[:_leading(len(s), percent, _shared)].view(np.int64) for s in sets], pa.list_(pa.int64())),
                "grams": pa.array([s.tobytes() for s in sets], pa.binary())})
    return run


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, through the incidence matrix of grams that both sides hold."""
    every = [np.concatenate(x) for x in (left, right)]
    common = np.intersect1d(np.unique(every[0]), np.unique(every[1]))
    sides = []
    for sets, grams in zip((left, right), every):
        row, column = np.repeat(np.arange(len(sets)), list(map(len, sets))), np.searchsorted(common, grams)
        held = column < len(common)
        held[held] = common[column[held]] == grams[held]
        order = np.argsort(column[held], kind="stable")
        sides.append((row[held][order], column[held][order]))
    exact = np.float32 if len(common) < 1 << 24 else np.float64
    out = np.zeros((len(left), len(right)), exact)
    width = max(256, (1 << 22) // max(len(left), len(right)))
    for start in range(0, len(common), width):
        blocks = []
        for sets, (row, column) in zip((left, right), sides):
            a, b = np.searchsorted(column, (start, start + width))
            block = np.zeros((len(sets), min(width, len(common) - start)), exact)
            block[row[a:b], column[a:b] - start] = 1
            blocks.append(block)
        out += blocks[0] @ blocks[1].T
    return out


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) of the matrix that connect rows and columns as all of its links do: each
    row or column is visited once and links those that nothing has reached yet."""
    sides = near, near.T
    unseen = [np.ones(n, bool) for n in near.shape]
    kept = []
    for start in range(len(near)):
        waiting = [(0, start)] if unseen[0][start] else []
        unseen[0][start] = False
        while waiting:
            side, i = waiting.pop()
            new = np.flatnonzero(sides[side][i] & unseen[1 - side])
            unseen[1 - side][new] = False
            for j in new.tolist():
                waiting.append((1 - side, j))
                kept.append((j, i) if side else (i, j))
    return kept


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of either group; a group paired with itself stands on both sides."""
    side = table.column("side").to_numpy()
    left, right = (np.flatnonzero(side == x) for x in (0, 1))
    return left, right if (table.column("group").to_numpy() != table.column("group_b").to_numpy()).any() else left


def _with_partner(percent: int):
    """The sets that share enough leading grams with another set of the other side."""
    def run(table: pa.Table) -> pa.Table:
        n, leading = table.column("n_grams").to_numpy(), table.column("grams").combine_chunks()
        grams, ends = leading.flatten().to_numpy(), leading.offsets.to_numpy() - leading.offsets[0].as_py()
        left, right = _sides(table)
        least, kept = _shared(_least_overlap(n, percent)), np.zeros(len(n), bool)
        sets = [grams[a:b] for a, b in zip(ends, ends[1:])]
        for start in range(0, len(left), 1024):
            some = left[start:start + 1024]
            near = _overlaps([sets[i] for i in some], [sets[i] for i in right]) >= np.maximum(least[some][:, None], least[right])
            near &= some[:, None] != right
            kept[some] |= near.any(axis=1)
            kept[right] |= near.any(axis=0)
        return table.select(["group", "group_b", "side", "doc_id"]).filter(pa.array(kept))
    return run


def _open(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, n = table.column("doc_id").to_numpy(), table.column("n_grams").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        left, right = _sides(table)
        near = np.zeros((len(left), len(right)), bool)
        for start in range(0, len(left), 1024):
            some = left[start:start + 1024]
            both = _overlaps([sets[i] for i in some], [sets[i] for i in right])
            # 100 * both >= percent * union, solved for the overlap
            near[start:start + 1024] = both >= -(-percent * (n[some][:, None] + n[right]) // (100 + percent))
        links = np.array(_forest(near), np.int64).reshape(-1, 2)
        a, b = ids[left[links[:, 0]]], ids[right[links[:, 1]]]
        return pa.table({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})
    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = 5,
                           percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_grams`, `component_id` (the smallest id that links reach).

    Texts are lower-cased in A-Z. A text with fewer than `gram` words is one gram; one without
    words has none and links with nothing. Rows with equal ids are one document of the component
    table but stay separate rows. A row without an id is returned with its count and no component.
    """
    texts = texts_of(docs, id_col, text_col)
    summary = stored(texts.mapInArrow(_summaries(gram), "doc_id long, n_grams long, key long, key2 long"))
    classes = (summary.where("n_grams > 0 AND doc_id IS NOT NULL").groupBy("key", "key2")
               .agg(F.min("doc_id").alias("first_id"), F.first("n_grams").alias("n_grams")))

    # Sets that cannot link, because too few of their leading grams occur in any other set.
    leading = texts.where("doc_id IS NOT NULL").mapInArrow(_leading_grams(gram, percent), "gram long, key long")
    alone = (leading.groupBy("gram").agg(F.min("key").alias("key"), F.max("key").alias("last"))
             .where("key = last").groupBy("key").agg(F.count("*").alias("n_alone")))
    lead = f"n_grams - (n_grams * {percent} + 99) div 100 + {_shared_sql('n_grams')}"
    open_sets = (classes.join(alone, "key", "left")
                 .where(F.expr(f"{lead} - coalesce(n_alone, 0)") >= _needed("n_grams", percent)).select("first_id"))
    sets = stored(texts.join(open_sets, F.col("doc_id") == F.col("first_id"), "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(_whole_sets(gram, percent), "doc_id long, n_grams long, leading array<long>, grams binary"))

    edges = _links(sets, percent)
    found = components(edges).withColumnsRenamed({"node": "first_id"})
    # Written, so that the join below starts from two plain tables and a class with very many copies can be split.
    labelled = stored(classes.join(found, "first_id", "left").select(
        "key", "key2", F.coalesce("root", "first_id").alias("component_id")))
    return (summary.join(labelled, ["key", "key2"], "left")
            .select("doc_id", "n_grams", F.when(F.col("n_grams") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets as all links would."""
    cells = sets.select("doc_id", "n_grams", F.explode("leading").alias("gram"))
    held = cells.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    cells = stored(cells.join(held, "gram"))
    anchors = (cells.groupBy("doc_id").agg(F.max(F.struct("holders", "gram")).alias("anchor"), F.first("n_grams").alias("n_grams"), F.count("*").alias("n"))
               .where(F.col("n") >= _needed("n_grams", percent))
               .withColumn("size", F.floor(F.log("n_grams") * 4)))
    cuts = anchors.groupBy("anchor", "size").agg(F.ceil(F.greatest(F.sum("n_grams") / GROUP_GRAMS, F.count("*") / GROUP_SETS)).alias("cuts"))
    members = stored(anchors.join(cuts, ["anchor", "size"]).select(
        "doc_id", "n_grams", F.xxhash64("anchor", "size", F.pmod(F.xxhash64("doc_id"), "cuts")).alias("group")))

    group = members.groupBy("group").agg(F.min("n_grams").alias("least"), F.max("n_grams").alias("most"), F.count("*").alias("n"))
    matrix = cells.select("doc_id", "gram").join(members, "doc_id").select("gram", "group").distinct().join(group, "group")
    other = matrix.toDF(*(f"{c}_b" for c in matrix.columns))
    pairs = stored(matrix.join(other, F.expr(f"""gram = gram_b AND group < group_b
                  AND 100 * most >= {percent} * least_b AND 100 * most_b >= {percent} * least"""))
              .groupBy("group", "group_b").agg(F.count("*").alias("shared"), F.first(F.least("least", "least_b")).alias("least"))
              .where(F.expr(f"shared >= {_shared_sql('least')}")).select("group", "group_b"))

    joined = components(pairs.toDF("a", "b")).toDF("group", "root")
    members = members.join(joined, "group", "left").withColumn("cluster", F.coalesce("root", "group")).drop("root")
    clusters = (members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_grams").alias("n_all"))
                .select("cluster", "n", F.expr(f"n_all <= {OPEN_GRAMS} AND n <= {OPEN_SETS}").alias("whole")))
    members = stored(members.join(clusters.where("n > 1"), "cluster"))
    together = (members.where("whole").select("doc_id", F.col("cluster").alias("group"), F.col("cluster").alias("group_b"), F.lit(0).alias("side"))
                .join(sets.select("doc_id", "n_grams", "grams"), "doc_id"))
    found = together.groupBy("group", "group_b").applyInArrow(_open(percent), "a long, b long")
    members = members.where("NOT whole").select("doc_id", "group")
    if members.isEmpty():
        return found

    large = members.groupBy("group").agg(F.count("*").alias("n"))
    pairs = pairs.join(large.select("group"), "group", "left_semi").union(large.where("n > 1").select("group", F.col("group").alias("group_b")))
    sides = pairs.select("group", "group_b", F.lit(0).alias("side"), F.col("group").alias("own")).union(
        pairs.where("group <> group_b").select("group", "group_b", F.lit(1), "group_b"))
    # Half of each leading gram will do here: it can only show more overlap than there is.
    halves = F.transform("leading", lambda gram: F.shiftright(gram, 32).cast("int"))
    queries = (sets.select("doc_id", "n_grams", halves.alias("grams")).join(members.select("doc_id", F.col("group").alias("own")), "doc_id")
               .join(sides, "own").drop("own"))
    partners = stored(queries.groupBy("group", "group_b").applyInArrow(_with_partner(percent), "group long, group_b long, side int, doc_id long"))
    return found.union(partners.join(sets.select("doc_id", "n_grams", "grams"), "doc_id")
                       .groupBy("group", "group_b").applyInArrow(_open(percent), "a long, b long"))


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates: 4-word shingles, similarity 0.85 or more."""
    found = near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"), gram=4, percent=85)
    return found.withColumnRenamed("n_grams", "n_shingles")
