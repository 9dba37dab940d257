"""Removal of every long byte string that stands more than once in a corpus.

A window is `window` consecutive bytes of one document; all bytes of windows that occur again, in any
document or the same one, go. Sorting all suffixes of a corpus in one place is out of reach, so the work
is dealt out by content:

1. Each window has an anchor, the place of its smallest hash of a few bytes. Consecutive windows with the
   same anchor form a run. Equal windows have equal anchors, and share what stands on one side of them
   at least. Runs whose surroundings occur nowhere else are settled by these digests alone.
2. The other runs are counted by digest. Where several different strings share an anchor's hash, each is
   sent once, however often it occurs, to that hash's bucket.
3. A bucket sorts its suffixes into a Burrows-Wheeler transform and derives their common prefixes by
   increasing length: starting from the interval of all suffixes, breadth first, each interval is extended
   by every character that precedes it, and each new end of an interval parts two suffixes at that length.
   After `window` steps, suffixes not yet parted begin with the same window.

An anchor's hash that very many different strings share (all around one common passage) would overfill its
bucket. The windows of such strings are counted one by one, by a 128-bit digest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.passages import _sliding_min
from wavefold.llm.text import as_bytes, mixed, parts_for, stored, texts_of

#: Window starts looked at together, and the bits that number them.
BLOCK, PLACE = 1 << 17, np.uint64((1 << 18) - 1)
#: Bytes of strings that a bucket compares, and strings with one hash that it takes at most.
BUCKET_BYTES, BUCKET_STRINGS = 2 << 20, 4096
_FACTOR = 0x9E3779B97F4A7C15
_ODD_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR)) | np.uint64(1)
SEPARATOR = 0xFF  # no byte of UTF-8


class _Digests:
    """Digests of any stretches of up to BLOCK bytes and a window, from sums over their beginnings."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        n, factor = len(data), _FACTOR + 2 * seed
        power, inverse = (np.cumprod(np.append(np.uint64(1), np.full(n, f, np.uint64))) for f in (factor, pow(factor, -1, 1 << 64)))
        self.sums, self.inverse = np.zeros(n + 1, np.uint64), inverse
        np.cumsum(_ODD_BYTES[data] * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


class _Part:
    """One part's documents end to end, in an order that is the same whenever it is read."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = as_bytes(self.table.column("text"))
        self.ends = np.cumsum([0, *map(len, self.texts)])

    def runs(self, window: int):
        """Arrays of (start, windows, anchor's hash, digest of the run, digests right and left of the anchor or 0)."""
        gram, half = min(16, window // 2), window // 2
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        for start in range(0, len(data) - window + 1, BLOCK):
            digests = _Digests(part := data[start:start + BLOCK + window - 1])
            places = np.arange(len(part) - gram + 1)
            least = _sliding_min(digests.of(places, places + gram) & ~PLACE | places.astype(np.uint64), window - gram + 1)
            inside = np.ones(len(least), bool)
            for end in self.ends[slice(*np.searchsorted(self.ends, (start + 1, start + len(part))))].tolist():
                inside[max(0, end - start - window + 1):end - start] = False
            at = np.flatnonzero(inside)
            if len(at):
                least = least[at]
                first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (np.diff(at) > 1)))
                anchor, begin, n = (least[first] & PLACE).astype(np.int64), at[first], np.diff(np.append(first, len(at)))
                last = begin + n - 1
                right = np.where(anchor - last < half, digests.of(anchor, np.minimum(anchor + window - half + 1, len(part))), np.uint64(0))
                left = np.where(anchor - begin >= half, digests.of(np.maximum(anchor - half, 0), anchor + gram) | np.uint64(1), np.uint64(0))
                yield start + begin, n, (least[first] >> np.uint64(18)).view(np.int64), digests.of(begin, last + window).view(np.int64), right.view(np.int64), left.view(np.int64)


def _surroundings(window: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = [np.concatenate(r[4:]) for r in _Part(table).runs(window)]
        digests, n = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_counts=True)
        used = digests != 0
        return pa.table({"part": pa.array([key[0].as_py()] * int(used.sum()), pa.int64()), "digest": pa.array(digests[used]), "n": pa.array(n[used])})
    return run


def _open_runs(window: int):
    def run(key: tuple, table: pa.Table, repeated: pa.Table) -> pa.Table:
        seen, kept = np.sort(repeated.column("digest").to_numpy()), [[np.zeros(0, np.int64)] * 4]
        for *run, right, left in _Part(table).runs(window) if len(seen) else ():
            open_run = np.zeros(len(right), bool)
            for side in (right, left):
                open_run |= seen[np.minimum(np.searchsorted(seen, side), len(seen) - 1)] == side
            kept.append([x[open_run] for x in run])
        columns = dict(zip(("start", "windows", "anchor", "string"), map(np.concatenate, zip(*kept))))
        return pa.table({"part": pa.array([key[0].as_py()] * len(columns["start"]), pa.int64())} | columns)
    return run


def _cut_out(window: int):
    def run(key: tuple, table: pa.Table, wanted: pa.Table) -> pa.Table:
        whole = b"".join(_Part(table).texts) if wanted.num_rows else b""
        cuts = zip(wanted.column("start").to_pylist(), wanted.column("windows").to_pylist())
        return wanted.select(["anchor", "string", "n"]).append_column("bytes", pa.array([whole[s:s + n + window - 1] for s, n in cuts], pa.binary()))
    return run


def sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first `depth` bytes at least; the order of equals is open."""
    n, length = len(data), 1
    key = data.astype(np.uint64)
    while length < 8:
        ahead = np.append(key[length:], np.zeros(min(length, n), np.uint64))
        key, length = key << np.uint64(8 * length) | ahead, 2 * length
    order = np.argsort(key)
    new = np.append(True, key[order[1:]] != key[order[:-1]])
    rank = np.zeros(n + 1, np.int64)
    slots = np.arange(n)
    while True:
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(new)))
        rank[order[slots]] = np.repeat(slots[first], size) + 1  # 0 stands for the end
        slots = slots[np.repeat(size > 1, size)]
        if length >= depth or not len(slots):
            return order
        at = order[slots]
        pair = rank[at] << 32 | rank[np.minimum(at + length, n)]
        by_pair = np.argsort(pair)
        order[slots], pair = at[by_pair], pair[by_pair]
        new, length = np.append(True, pair[1:] != pair[:-1]), 2 * length


def parted_suffixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For every place between the sorted suffixes (and both ends), whether those beside it differ in their first `depth` bytes."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0) - 1
    before, levels = codes[data[order - 1]], []
    for bit in range(max(1, int(codes[-1]).bit_length())):  # a stable sort by each bit makes a stable sort by character
        ones = before >> bit & 1
        levels.append((np.append(0, np.cumsum(ones)).astype(np.int32), len(data) - int(ones.sum())))
        before = np.concatenate([before[ones == 0], before[ones == 1]])
    parted = np.zeros(len(data) + 1, bool)
    parted[[0, -1]] = True
    low, high = np.array([0], np.int32), np.array([len(data)], np.int32)
    for _ in range(depth):
        for ones, zeros in levels:
            a, b = ones[low], ones[high]
            low, high = np.concatenate([low - a, a + np.int32(zeros)]), np.concatenate([high - b, b + np.int32(zeros)])
            held = low < high
            low, high = low[held], high[held]
        new = ~parted[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        parted[high] = True
    return parted


def _shared_windows(window: int):
    """Which windows of a bucket's strings occur more than once, as ranges of window numbers."""
    def run(table: pa.Table) -> pa.Table:
        strings, n = table.column("bytes").to_pylist(), table.column("n").to_numpy()
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(bytes([SEPARATOR]).join([*strings, b""]), np.uint8)
        string = np.repeat(np.arange(len(strings)), sizes)
        begins = np.arange(len(data)) - starts[string] <= sizes[string] - 1 - window
        order = sorted_suffixes(data, window)
        first = np.flatnonzero(parted_suffixes(data, order, window)[:-1])
        often = np.add.reduceat(np.where(begins, n[string], 0)[order], first)
        shared = np.zeros(len(data) + 1, bool)
        shared[order] = np.repeat(often > 1, np.diff(np.append(first, len(data))))
        shared[:-1] &= begins
        change = np.flatnonzero(np.diff(np.append(False, shared)))
        begin, end = change[::2], change[1::2]
        own = string[begin]
        return pa.table({"anchor": table.column("anchor").take(pa.array(own)), "string": table.column("string").take(pa.array(own)),
                         "first": pa.array(begin - starts[own]), "last": pa.array(end - starts[own] - 1)})
    return run


def _single_windows(window: int):
    def run(batches):
        for batch in batches:
            for anchor, string, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.arange(len(data) - window + 1)
                one, two = (_Digests(np.frombuffer(data, np.uint8), seed).of(at, at + window).view(np.int64) for seed in (1, 2))
                yield pa.RecordBatch.from_pydict({"anchor": pa.array([anchor] * len(at), pa.int64()), "string": pa.array([string] * len(at), pa.int64()),
                                                  "n": pa.array([n] * len(at), pa.int64()), "at": at, "one": one, "two": two})
    return run


def _removed(window: int):
    def run(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        part = _Part(table)
        first, last = (shared.column(c).to_numpy() for c in ("first", "last"))
        order = np.argsort(first)
        first, reach = first[order], np.maximum.accumulate(last[order] + window) if len(order) else last
        doc = np.searchsorted(part.ends, first, side="right") - 1
        new = np.flatnonzero(np.append(True, (first[1:] > reach[:-1]) | (doc[1:] != doc[:-1]))[:len(first)])
        begin, end, doc = first[new], reach[np.append(new[1:], len(first))[:len(new)] - 1], doc[new]
        cuts = np.searchsorted(doc, np.arange(len(part.texts) + 1)).tolist()
        spans, kept, n_removed = [], [], []
        for i, (text, start) in enumerate(zip(part.texts, part.ends.tolist())):
            own = list(zip((begin[cuts[i]:cuts[i + 1]] - start).tolist(), (end[cuts[i]:cuts[i + 1]] - start).tolist()))
            edges = [0, *(x for span in own for x in span), len(text)]
            spans.append([{"start": a, "end": b} for a, b in own])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            n_removed.append(len(text) - len(kept[-1]))
        return pa.table({"doc_id": part.table.column("doc_id"), "n_bytes": pa.array(np.diff(part.ends)), "n_removed": pa.array(n_removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400,
                          part_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: `doc_id`, `n_bytes` of its text in UTF-8, `n_removed`, the removed `spans` (start and
    end in bytes) and the bytes `kept`, which may begin or end within a character.

    All copies of a repeated string go, the first one too. Windows are judged on the input, not on what is
    left. A null text is empty. Rows without an id, or with the same one, are documents like all others.
    `part_bytes` is the text that a task holds at once; it doesn't change the result.
    """
    texts = texts_of(docs, id_col, text_col)
    parts = parts_for(texts, part_bytes)
    texts = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(parts)))
    by_part = texts.groupBy("part")

    repeated = (by_part.applyInArrow(_surroundings(window), "part long, digest long, n long")
                .withColumn("n", F.sum("n").over(Window.partitionBy("digest"))).where("n > 1").select("part", "digest"))
    runs = stored(by_part.cogroup(repeated.groupBy("part"))
                  .applyInArrow(_open_runs(window), "part long, start long, windows long, anchor long, string long"))
    strings = stored(runs.groupBy("anchor", "string").agg(F.count("*").alias("n"), F.min(F.struct("part", "start", "windows")).alias("example")))
    anchors = strings.groupBy("anchor").agg(F.count("*").alias("strings"))
    strings = stored(strings.join(anchors, "anchor").select("anchor", "string", "n", "strings", "example.*"))

    size = strings.where("strings > 1").agg(F.sum(F.col("windows") + window)).first()[0] or 0

    def cut_out(condition: str) -> DataFrame:
        wanted = strings.where(condition).toDF("anchor", "string", "n", "strings", "part", "start", "windows")
        return by_part.cogroup(wanted.groupBy("part")).applyInArrow(_cut_out(window), "anchor long, string long, n long, bytes binary")

    found = "anchor long, string long, first long, last long"
    shared = (cut_out(f"strings > 1 AND strings <= {BUCKET_STRINGS}").groupBy(F.pmod("anchor", F.lit(size // BUCKET_BYTES + 1)).alias("bucket"))
              .applyInArrow(_shared_windows(window), found)
              .union(strings.where("strings = 1 AND n > 1").selectExpr("anchor", "string", "0L", "windows - 1")))
    crowded = f"strings > {BUCKET_STRINGS}"
    if not strings.where(crowded).isEmpty():
        single = cut_out(crowded).mapInArrow(_single_windows(window), "anchor long, string long, n long, at long, one long, two long")
        shared = shared.union(single.withColumn("n", F.sum("n").over(Window.partitionBy("one", "two"))).where("n > 1").select("anchor", "string", "at", "at"))
    places = runs.join(shared, ["anchor", "string"]).selectExpr("part", "start + first AS first", "start + last AS last")
    return by_part.cogroup(places.groupBy("part")).applyInArrow(
        _removed(window), "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes and more that stand anywhere else as well."""
    found = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
