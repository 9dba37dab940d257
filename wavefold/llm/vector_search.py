"""Exact search for the largest inner products through a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it. Sorted by that key, vectors are
packed into annuli of bounded size: rings around a pivot. For a query at distance a from a pivot, a
vector on a ring from `near` to `far` is at least max(a - far, near - a) away from the query, which
bounds its inner product. A query first searches its own ring. Its k-th best score there then closes
every ring whose bound is lower; only the others are opened, as matrix products of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.text import stored
from wavefold.operators.joins import shuffled

#: Pivots, and the vectors (picked by a hash of the id) among which they are chosen.
PIVOTS, PIVOT_SAMPLE = 64, 4096
#: Tasks among which the pivots are dealt when vectors are scored.
PARTS = 4 * PIVOTS
#: Vectors in a ring and queries in a block, at most. A ring is scored against whole blocks: the larger
#: these are, the less often the same vectors are sent to a task.
RING, BLOCK = 2048, 4096

_KEYED = "vec_id long, vector binary, cell int, away double"
_RINGS = "cell int, near double, far double, longest double, ids binary, vectors binary"
_BLOCKS = "cells array<int>, own binary, away binary, floors binary, ids binary, vectors binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """`vec_id` and the vector in whole numbers, without those that lack a finite component somewhere."""
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("v"))
    bad = "exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return rows.where(f"vec_id IS NOT NULL AND v IS NOT NULL AND NOT {bad}").selectExpr("vec_id", f"transform(v, x -> floor({scale} * x)) AS v")


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those before it."""
    chosen = [0]
    away = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0))


def _padded(rows: list, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _keyed(vectors: DataFrame, pivots: np.ndarray, stored_as: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            x = _padded(batch.column("v").to_pylist(), pivots.shape[1])
            away = _distances(x, pivots)
            cell = away.argmin(axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": pa.array([r.tobytes() for r in x.astype(stored_as)], pa.binary()),
                "cell": cell.astype(np.int32), "away": away[np.arange(len(x)), cell]})
    return vectors.mapInArrow(run, _KEYED)


def _matrix(data: bytes, width: int, stored_as: str, kind: type = float) -> np.ndarray:
    return np.frombuffer(data, stored_as).reshape(-1, width).astype(kind)


def _rings(width: int, stored_as: str):
    def run(batches):
        for batch in batches:
            cell, away, ids = (batch.column(c).to_numpy() for c in ("cell", "away", "vec_id"))
            vectors = batch.column("vector").to_pylist()
            for of in np.unique(cell):
                start, end = np.searchsorted(cell, of), np.searchsorted(cell, of, side="right")
                for a in range(start, end, RING):
                    b = min(a + RING, end)
                    data = b"".join(vectors[a:b])
                    yield pa.RecordBatch.from_pylist([{
                        "cell": int(of), "near": away[a], "far": away[b - 1], "longest": np.linalg.norm(_matrix(data, width, stored_as), axis=1).max(),
                        "ids": ids[a:b].tobytes(), "vectors": data}], _schema(_RINGS))
    return run


def _schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))])


def _best_possible(length, away, near, far, longest):
    """The largest inner product of a query with anything on a ring. Distances and products are rounded,
    so a little is added."""
    gap = np.maximum(np.maximum(away - far, near - away), 0)
    return np.minimum((length ** 2 + longest ** 2 - gap ** 2) / 2, length * longest) + 1 + 1e-7 * length * longest


def _blocks(pivots: np.ndarray, cells: list, stored_as: str):
    """Queries in blocks, each with the cells that hold a ring it may have to open."""
    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                data = b"".join(part.column("vector").to_pylist())
                x, floor = _matrix(data, pivots.shape[1], stored_as), part.column("floor").to_numpy()
                away, length = _distances(x, pivots), np.linalg.norm(x, axis=1)
                own = part.column("cell").to_numpy()
                if np.isnan(floor).all():
                    wanted = np.unique(own).tolist()
                else:
                    wanted = [c for c, near, far, longest in cells
                              if (_best_possible(length, away[:, c], near, far, longest) >= floor).any()]
                yield pa.RecordBatch.from_pylist([{
                    "cells": wanted, "own": own.tobytes(), "away": away.tobytes(), "floors": floor.tobytes(),
                    "ids": part.column("vec_id").to_numpy().tobytes(), "vectors": data}], _schema(_BLOCKS))
    return run


def _scores(k: int, width: int, stored_as: str):
    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                queries, ids = np.frombuffer(r["q_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                x, floor = _matrix(r["q_vectors"], width, stored_as), np.frombuffer(r["floors"])
                away = np.frombuffer(r["away"]).reshape(len(x), -1)[:, r["cell"]]
                length = np.linalg.norm(x, axis=1)
                if np.isnan(floor).all():  # the first search: each query on its own ring
                    slack = 1e-6 * (1 + length)
                    opened = (np.frombuffer(r["own"], np.int32) == r["cell"]) & (r["near"] <= away + slack) & (away <= r["far"] + slack)
                    floor = np.full(len(x), -np.inf)
                else:
                    opened = _best_possible(length, away, r["near"], r["far"], r["longest"]) >= floor
                opened = np.flatnonzero(opened)
                if not len(opened):
                    continue
                # Floats are exact, and fast, up to 2 ** 24 and 2 ** 53; whole numbers beyond.
                largest = length.max() * r["longest"]
                kind = np.float32 if largest < 1 << 23 else float if largest < 1 << 52 else np.int64
                least = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
                score = _matrix(r["q_vectors"], width, stored_as, kind)[opened] @ _matrix(r["vectors"], width, stored_as, kind).T
                here = np.flatnonzero(np.isin(queries[opened], ids))
                score[here] = np.where(queries[opened][here][:, None] == ids, least, score[here])
                found = score >= floor[opened][:, None].astype(float if kind is np.int64 else kind)
                if np.count_nonzero(found) > k * len(opened):  # too many to sort: a ring's k best and their equals will do
                    found &= score >= np.partition(score, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
                row, column = np.nonzero(found & (score > least))
                order = np.lexsort((-ids[column], score[row, column], -row))[::-1]
                row, column = row[order], column[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                row, column = row[place < k], column[place < k]
                yield pa.RecordBatch.from_pydict({"query_id": queries[opened][row], "vec_id": ids[column],
                                                  "score": score[row, column].astype(np.int64)})
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id`, `score`: the k vectors with the largest inner product for each
    query, without the vector that has the query's own id; ties go to the smaller id.

    Components count as floor(scale * x), so scores are exact. Vectors that are null or hold a null or
    non-finite component take no part, on either side; short vectors end in zeros. A query with fewer
    than k others gets them all. Ids are taken to be unique."""
    rows, asked = (usable(x, id_col, vector_col, scale) for x in (vectors, queries))
    sample = [r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()]
    width, largest = rows.unionAll(asked).agg(F.max(F.size("v")), F.max(F.expr("array_max(transform(v, x -> abs(x)))"))).first()
    width = max(1, width or 1)
    stored_as = "int16" if (largest or 0) < 1 << 15 else "int64"
    pivots = _pivots(_padded(sample or [[0]], width))
    rings = stored(_keyed(rows, pivots, stored_as).repartitionByRange("cell", "away", "vec_id").sortWithinPartitions("cell", "away", "vec_id")
                   .mapInArrow(_rings(width, stored_as), _RINGS))
    cells = [tuple(r) for r in rings.groupBy("cell").agg(F.min("near"), F.max("far"), F.max("longest")).collect()]  # one per pivot
    asked = stored(_keyed(asked, pivots, stored_as))

    def search(floors: DataFrame | None) -> DataFrame:
        """Best k of each ring that may beat a query's floor; without floors, of its own ring."""
        ready = (asked.withColumn("floor", F.lit(float("nan"))) if floors is None else
                 asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))))
        blocks = (ready.repartitionByRange("cell", "away", "vec_id").sortWithinPartitions("cell", "away")
                  .mapInArrow(_blocks(pivots, cells, stored_as), _BLOCKS).withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"}))
        # A number of parts of our own, since few bytes mean much work here and would be put into a task or two.
        blocks = blocks.withColumn("cell", F.explode("cells")).drop("cells").repartition(PARTS, "cell")
        return (blocks.join(shuffled(rings.repartition(PARTS, "cell")), "cell")
                .mapInArrow(_scores(k, width, stored_as), "query_id long, vec_id long, score long"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    floors = stored(best(search(None)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor")))
    return best(search(floors)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, tables_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
