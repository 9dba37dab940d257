"""Removal of passages that an earlier document already has.

A window is `window` consecutive words. Every word covered by a window that also starts in a
document with a smaller id goes. Consecutive windows that share their minimiser (the smallest
hash among the short word groups inside them) travel together as one packed string to the
minimiser's bucket; equal windows share a minimiser, so each bucket counts its windows alone
and exactly.

Documents lie in parts of bounded size. A part sends each packed string once, however many of
its documents hold it, and hears back only about windows that start in an earlier document of
another part. A passage in a third of all documents therefore costs its bucket one string per
part, and no task ever sees all documents of a group.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import (
    WordHashes,
    WordNumbers,
    as_bytes,
    gram_hashes,
    parts_for,
    starts_inside,
    texts_of,
    word_array,
)

NOWHERE = np.iinfo(np.int64).max
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")  # with the blanks after them
_SENT = "bucket long, part long, strings binary, first_docs binary"
_ANSWER = "part long, bucket long, windows binary, first_docs binary"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


class _Part:
    """One part's documents in id order: their windows, cut into runs that share a minimiser."""

    def __init__(self, table: pa.Table, window: int, group: int, buckets: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # the same in both passes
        self.table, self.window = table, window
        docs = table.column("doc_id").fill_null(NOWHERE).to_numpy()
        words = [t.split() for t in as_bytes(table.column("text"))]
        hashes, self.ends = word_array(words, WordHashes())
        joined = b" ".join(b" ".join(w) for w in words if w)
        sizes = np.fromiter((len(w) + 1 for ws in words for w in ws), np.int64, self.ends[-1])
        del words  # many times the size of the text
        self.word_doc = np.repeat(docs, np.diff(self.ends))
        n = max(0, len(hashes) - window + 1)
        self.positions = np.flatnonzero(starts_inside(self.ends, window)[:n])
        least = _sliding_min(gram_hashes(hashes, group), window - group + 1)[self.positions] if n else np.zeros(0, np.uint64)
        new = np.ones(len(self.positions), bool)
        new[1:] = (np.diff(self.positions) > 1) | (least[1:] != least[:-1])
        self.run_of = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.run_start = self.positions[first]
        self.run_windows = np.diff(np.append(first, len(new)))
        self._pack(joined, sizes, least[first] % np.uint64(buckets))

    def _pack(self, joined: bytes, sizes: np.ndarray, bucket: np.ndarray) -> None:
        """Each distinct string of a run once, with the first document that holds it, by bucket."""
        at = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=at[1:])
        begins, finishes = at[self.run_start], at[self.run_start + self.run_windows + self.window - 1] - 1
        numbers = WordNumbers()
        run_string = np.fromiter((numbers[joined[a:b]] for a, b in zip(begins.tolist(), finishes.tolist())),
                                 np.int64, len(begins))
        _, example = np.unique(run_string, return_index=True)
        order = np.argsort(bucket[example], kind="stable")
        strings = list(numbers)
        self.strings = [strings[i] for i in order.tolist()]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.run_string = place[run_string]
        example = example[order]
        self.string_bucket = bucket[example].astype(np.int64)
        self.string_doc = self.word_doc[self.run_start[example]] if len(example) else np.zeros(0, np.int64)
        self.string_at = np.zeros(len(order) + 1, np.int64)
        np.cumsum(self.run_windows[example], out=self.string_at[1:])

    def buckets(self):
        """(bucket, first string, end) of each bucket that gets something."""
        cuts = np.flatnonzero(np.diff(self.string_bucket)) + 1
        edges = [0, *cuts.tolist(), len(self.strings)]
        return [(int(self.string_bucket[a]), a, b) for a, b in zip(edges, edges[1:]) if b > a]


def _send(window: int, group: int, buckets: int):
    def packed(key: tuple, table: pa.Table) -> pa.Table:
        part, pack = _Part(table, window, group, buckets), zstandard.ZstdCompressor(level=3)
        rows = [(b, pack.compress(b"\n".join(part.strings[s:e])), part.string_doc[s:e].tobytes())
                for b, s, e in part.buckets()]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"bucket": pa.array(columns[0], pa.int64()),
                         "part": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "strings": pa.array(columns[1], pa.binary()), "first_docs": pa.array(columns[2], pa.binary())})
    return packed


def _equal_windows(words: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal windows together, and where each kind starts in it. Hashes sort
    them; the words themselves are then compared, with another hash if two kinds ever meet."""
    seed = 0
    while True:
        h = gram_hashes(words, window, seed)[at]
        order = np.argsort(h)
        h, sorted_at = h[order], at[order]
        same = np.flatnonzero(h[1:] == h[:-1])
        if all((words[sorted_at[same] + i] == words[sorted_at[same + 1] + i]).all() for i in range(window)):
            return order, np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        seed += 1


def _count(window: int):
    def counted(key: tuple, table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor()
        blobs = [unpack.decompress(x).split(b"\n") for x in table.column("strings").to_pylist()]
        docs = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("first_docs").to_pylist()])
        words, ends = word_array([s.split(b" ") for blob in blobs for s in blob], WordNumbers(), np.int64)
        at = np.flatnonzero(starts_inside(ends, window))
        own = np.repeat(docs, np.diff(ends) - window + 1)
        order, kinds = _equal_windows(words, at, window)
        least = np.empty(len(at), np.int64)
        least[order] = np.repeat(np.minimum.reduceat(own[order], kinds), np.diff(np.append(kinds, len(at))))
        blob_windows = np.add.reduceat(np.diff(ends) - window + 1, np.cumsum([0, *map(len, blobs)])[:-1])
        rows, start = [], 0
        for part, n in zip(table.column("part").to_pylist(), blob_windows.tolist()):
            earlier = np.flatnonzero(least[start:start + n] < own[start:start + n])
            if len(earlier):
                rows.append((part, earlier.astype(np.int32).tobytes(), least[start + earlier].tobytes()))
            start += n
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"part": pa.array(columns[0], pa.int64()),
                         "bucket": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                         "windows": pa.array(columns[1], pa.binary()), "first_docs": pa.array(columns[2], pa.binary())})
    return counted


def _remove(window: int, group: int, buckets: int):
    def removed(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(table, window, group, buckets)
        elsewhere = np.full(part.string_at[-1], NOWHERE)
        base = {b: part.string_at[s] for b, s, _ in part.buckets()}
        for b, at, docs in zip(*(answers.column(c).to_pylist() for c in ("bucket", "windows", "first_docs"))):
            elsewhere[base[b] + np.frombuffer(at, np.int32)] = np.frombuffer(docs, np.int64)
        string = part.run_string[part.run_of]
        inside = part.string_at[string] + part.positions - part.run_start[part.run_of]
        doc = part.word_doc[part.positions]
        gone = part.positions[(part.string_doc[string] < doc) | (elsewhere[inside] < doc)]
        edge = np.zeros(part.ends[-1] + 1, np.int64)
        edge[gone] += 1
        edge[gone + window] -= 1
        keep = np.cumsum(edge[:-1]) == 0
        kept, n_removed = [], []
        for text, start, end in zip(as_bytes(part.table.column("text")), part.ends[:-1].tolist(), part.ends[1:].tolist()):
            own = keep[start:end]
            n_removed.append(end - start - int(np.count_nonzero(own)))
            kept.append(b"".join(compress(_WORDS.findall(text), own.tolist())) if n_removed[-1] else text)
        return pa.table({"doc_id": part.table.column("doc_id"), "n_words": pa.array(np.diff(part.ends)),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
                        | {c: part.table.column(c) for c in table.column_names if c == "carried"})
    return removed


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                             group: int = 3, part_bytes: int = 8 << 20, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_removed`, `kept_text` (the text, each removed word gone
    with the blanks after it), and the columns named by `carry` as fields of `carried`.

    Windows are judged on the input, not on what is left. A null or empty text has no words and
    an empty `kept_text`. Repeats inside one document, or between rows with the same id, stay.
    Rows without an id come after all others and share one place, so they lose what any other
    document has. `group` is the number of words in a minimiser, `part_bytes` the text a task
    holds at once; neither changes the result.
    """
    texts = texts_of(docs, id_col, text_col)
    parts = parts_for(texts, part_bytes)
    buckets = 3 * parts
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")
    if carry:
        texts = texts_of(docs, id_col, text_col, F.struct(*(docs[c] for c in carry)).alias("carried"))
    texts = texts.select("*", part)
    answers = (texts.groupBy("part").applyInArrow(_send(window, group, buckets), _SENT)
               .groupBy("bucket").applyInArrow(_count(window), _ANSWER))
    zero = F.lit(0).cast("long")
    out = texts.select("doc_id", zero.alias("n_words"), zero.alias("n_removed"), F.col("text").alias("kept_text"), *["carried"] * bool(carry))
    return (texts.groupBy("part").cogroup(answers.groupBy("part"))
            .applyInArrow(_remove(window, group, buckets), out.schema))


def repeated_passages(spark, tables_dir: str) -> DataFrame:
    """Documents without the passages of 13 words and more that an earlier document has."""
    out = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    words = F.btrim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
