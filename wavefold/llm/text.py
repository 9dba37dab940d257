"""Words of whole texts as arrays: what the text operators share.

Words are runs of characters other than the six ASCII blanks, which is exactly how
``bytes.split()`` cuts UTF-8 text. Operators see texts in slices of a few megabytes, so
memory in a task follows one slice (or one long text), not the size of an Arrow batch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavefold.sources.store import shared_dir

SLICE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """`doc_id`, `text` and no other columns but those asked for; a null text becomes empty."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"), *more)


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared folder and read back, so that a lost
    executor never makes later stages recompute them. The folder is left to the cluster's
    clean-up of old checkpoints."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts_for(docs: DataFrame, part_bytes: int) -> int:
    """How many parts of about `part_bytes` the texts make (one at least)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size // part_bytes) + 1


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that one holds about `limit` bytes of the column, or a single row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


class WordHashes(dict):
    """64-bit hash of each word, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class WordNumbers(dict):
    """A number of its own for each distinct word: equal numbers mean equal words."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def word_array(words: list[list[bytes]], numbers: dict, dtype=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, end to end, and where each text starts (with the end, last)."""
    ends = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)), out=ends[1:])
    return np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), dtype, ends[-1]), ends


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that their order is arbitrary."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def gram_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of every `size` consecutive words; those that cross texts are for the caller to skip."""
    n = max(0, len(words) - size + 1)
    factor = _ODD + np.uint64(2 * seed)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * factor + words[i:i + n].astype(np.uint64)
    return mixed(h)


def starts_inside(ends: np.ndarray, size: int) -> np.ndarray:
    """For each word position, whether `size` words from there lie in one text."""
    room = np.repeat(ends[1:], np.diff(ends)) - np.arange(ends[-1])
    return room >= size
