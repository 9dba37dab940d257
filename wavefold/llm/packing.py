"""Packing of tokenised documents into training sequences with a controlled source mixture.

Each source is a queue of documents. Deficit round-robin fills every sequence: a queue earns its
share of the sequence as credit, pays for the tokens it places, and carries what is left over, or
owed, into the next sequence. Queues with less credit than `quantum` wait, so that documents are
not cut into crumbs.

The round-robin runs in shards of bounded size side by side. How far each queue has been served
when a shard begins follows in closed form from the queues' totals, and the fraction of a token
that it is then owed is the credit it starts with. The mixture thus holds across shards as it
would in one long run, whatever share of the corpus one source has.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavefold.llm.text import slices, stored
from wavefold.operators.joins import checked_broadcast

#: How the vocabulary's own pre-tokeniser splits text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A run of blanks too long for a regular expression that backtracks. The last blank before a word goes with the word.
_LONG_RUN = 1 << 14
_LONG_BLANKS = re.compile("[{0}]{{{1},}}(?![^{0}])".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000", _LONG_RUN))
#: Sources with queues of their own, besides those that have a weight; smaller ones share one more queue.
MAX_QUEUES = 256


class TextTokens:
    """Token ids of whole texts by a byte-level BPE file of the tokenizers library, whose ids must follow its
    merges. As in that library, the string of a special token stands for the token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model, self.added = whole["model"], {t["content"]: t["id"] for t in whole.get("added_tokens") or []}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        vocabulary = model["vocab"]
        pairs = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if any(vocabulary[a] >= vocabulary[b] for a, b in zip(pairs, pairs[1:])):
            raise ValueError(f"ids in {path} do not follow the merges")
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if all(c in byte_of for c in t) and not t.startswith("<|")}
        self.words, self.unsplit = (tiktoken.Encoding("file", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                                    for p in (_SPLIT, "(?s).+"))
        self.dtype = np.dtype(np.uint16 if max(*vocabulary.values(), *self.added.values()) < 1 << 16 else np.uint32)

    def encode(self, text: str) -> bytes:
        """The text's ids, as the bytes of a `dtype` array."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)  # plain, special, plain, ...
            return b"".join(np.array([self.added[p]], self.dtype).tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        ids, at = array(self.dtype.char), 0
        for run in _LONG_BLANKS.finditer(text) if len(text) >= _LONG_RUN else ():
            ids.extend(self.words(text[at:run.start()]) + self.unsplit(run[0]))
            at = run.end()
        ids.extend(self.words(text[at:]))
        return ids.tobytes()


@lru_cache(maxsize=1)
def _text_tokens(path: str) -> TextTokens:
    return TextTokens(path)


def _tokenise(path: str, end_id: int):
    def run(batches):
        tokens = _text_tokens(path)
        end = np.array([end_id], tokens.dtype).tobytes()
        served: dict[str, int] = {}
        for batch in slices(batches, "text"):
            ids = [tokens.encode(t) + end for t in batch.column("text").to_pylist()]
            counts, before = [len(x) // tokens.dtype.itemsize for x in ids], []
            for source, n in zip(batch.column("source").to_pylist(), counts):
                before.append(served.get(source, 0))
                served[source] = before[-1] + n
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "source": batch.column("source"),
                "task": pa.array([TaskContext.get().partitionId()] * len(ids), pa.int64()),
                "before": pa.array(before, pa.int64()), "doc_tokens": pa.array(counts, pa.int64()),
                "ids": pa.array(ids, pa.binary())})
    return run


def _in_turn(batches):
    """Documents numbered anew, in the order in which they come."""
    served = 0
    for batch in batches:
        counts = batch.column("doc_tokens").to_numpy()
        before = served + np.cumsum(counts) - counts
        served += int(counts.sum())
        columns = {c: batch.column(c) for c in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"task": pa.array(np.full(len(counts), TaskContext.get().partitionId())), "before": pa.array(before)})


def _interleaved(tokens: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Documents of many sources as those of one named `name`, ordered by the fraction of their source that is
    served before them. Each source has a point of its own within its documents that counts, or else all
    sources of a single document would come at once."""
    source = Window.partitionBy("source")
    before = source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("task_at"), F.sum("n").over(source).alias("total"))
    point = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    order = ["served", "source", "task", "before"]
    rows = tokens.join(counts, ["source", "task"]).withColumn("served", (F.col("task_at") + F.col("before") + point * F.col("doc_tokens")) / F.col("total"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("source", F.lit(name))
    return rows.select(tokens.columns).mapInArrow(_in_turn, tokens.schema)


@dataclass
class Mixture:
    """How far each queue is served once `x` tokens of the corpus are packed: by weight, until it is empty."""

    totals: np.ndarray
    weights: np.ndarray
    shard_tokens: int

    def __post_init__(self):
        self.times = np.append(0.0, np.sort(self.totals / self.weights))
        self.packed = np.minimum(self.totals, self.weights * self.times[:, None]).sum(axis=1)

    def served(self, shard: np.ndarray, queue) -> np.ndarray:
        """Tokens of the queue, with fractions, that the shards before this one take."""
        time = np.interp(shard * float(self.shard_tokens), self.packed, self.times)
        return np.where(shard * self.shard_tokens >= self.packed[-1], self.totals[queue],
                        np.minimum(self.totals[queue], self.weights[queue] * time))

    def shard_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The shard that gets each position of a queue."""
        time = position / self.weights[queue]
        shard = (np.interp(time, self.times, self.packed) // self.shard_tokens).astype(np.int64)
        while (late := np.floor(self.served(shard, queue)) > position).any():
            shard -= late
        while (early := np.floor(self.served(shard + 1, queue)) <= position).any():
            shard += early
        return shard


def _cut(mixture: Mixture, width: int):
    """Documents, cut where their queue passes from one shard to the next."""
    def run(batches):
        for batch in batches:
            queue, at, n = (batch.column(c).to_numpy() for c in ("queue", "at", "doc_tokens"))
            first, last = mixture.shard_of(queue, at), mixture.shard_of(queue, at + n - 1)
            parts = last - first + 1
            row = np.repeat(np.arange(len(n)), parts)
            shard = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = np.maximum(np.floor(mixture.served(shard, queue[row])).astype(np.int64) - at[row], 0)
            end = np.minimum(np.floor(mixture.served(shard + 1, queue[row])).astype(np.int64) - at[row], n[row])
            row, shard, begin, end = (x[end > begin] for x in (row, shard, begin, end))
            ids = batch.column("ids").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "shard": shard, "queue": queue[row], "at": at[row] + begin, "doc_id": batch.column("doc_id").take(pa.array(row)),
                "start": begin, "doc_tokens": n[row],
                "ids": pa.array([ids[r][a * width:b * width] for r, a, b in zip(row.tolist(), begin.tolist(), end.tolist())], pa.binary())})
    return run


def round_robin(tokens: np.ndarray, weights: np.ndarray, credit: np.ndarray, length: int, quantum: int) -> np.ndarray:
    """Tokens that each sequence (row) takes from each queue (column), until all queues are empty."""
    left, credit, rows = tokens.astype(np.int64), credit.astype(float), []
    while left.any():
        share = np.where(left > 0, weights, 0)
        credit = credit + share * (length / share.sum())
        take = np.where(credit >= quantum, np.minimum(np.floor(credit), left), 0).astype(np.int64)
        for wanted, sign in ((take, 0), (left, 1)):  # what is earned, then what else fits, best credit first
            order = np.argsort(-(credit - take * sign), kind="stable")
            room = length - (take.sum() if sign else 0)
            more = (wanted - take * sign)[order]
            more = np.clip(room - (np.cumsum(more) - more), 0, more)
            take = take * sign
            take[order] += more
        left, credit = left - take, credit - take
        rows.append(take)
    return np.array(rows).reshape(-1, len(tokens))


def _fill(mixture: Mixture, length: int, quantum: int, dtype: str):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        table = table.sort_by([("queue", "ascending"), ("at", "ascending")])
        queue = table.column("queue").to_numpy()
        ids = [np.frombuffer(x, dtype) for x in table.column("ids").to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        present = np.unique(queue)
        owed = mixture.served(np.full(len(present), shard), present)
        taken = round_robin(np.bincount(np.searchsorted(present, queue), sizes).astype(np.int64), mixture.weights[present],
                            owed - np.floor(owed), length, quantum)
        before = np.cumsum(taken, axis=1) - taken
        rows, starts, lengths, sequences, offsets = [], [], [], [], []
        for q, number in enumerate(present.tolist()):
            docs = np.flatnonzero(queue == number)
            ends, cuts = np.cumsum(sizes[docs]), np.cumsum(taken[:, q])
            edges = np.unique(np.concatenate([[0], ends, cuts]))
            doc, seq = (np.searchsorted(x, edges[:-1], side="right") for x in (ends, cuts))
            rows.append(docs[doc])
            starts.append(edges[:-1] - (ends - sizes[docs])[doc])
            lengths.append(np.diff(edges))
            sequences.append(seq)
            offsets.append(before[seq, q] + edges[:-1] - (cuts - taken[:, q])[seq])
        row, start, size, seq, offset = map(np.concatenate, (rows, starts, lengths, sequences, offsets))
        taken_ids = [ids[r][a:a + n].astype("<u4").tobytes() for r, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
        return pa.table({
            "sequence_id": shard * (2 * mixture.shard_tokens // length + 2) + seq, "offset": offset,
            "doc_id": table.column("doc_id").take(pa.array(row)), "start": table.column("start").to_numpy()[row] + start,
            "length": size, "doc_tokens": table.column("doc_tokens").to_numpy()[row], "token_ids": pa.array(taken_ids, pa.binary())})
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", weights: dict[str, float] | None = None, length: int = 2048, end_id: int = 1,
                   quantum: int = 64, shard_tokens: int = 1 << 21) -> DataFrame:
    """One row per piece of a document in a sequence of at most `length` tokens: `sequence_id`,
    `offset` there, `doc_id`, `start` (the document's tokens before the piece), `length`,
    `doc_tokens`, `token_ids` (little-endian unsigned 32-bit).

    Every document is packed whole, with `end_id` after its text; a null or empty text is that id
    alone, and a null source is a source of its own. `weights` gives sources their relative share
    of each sequence while they last; sources without one weigh as many tokens as they have, as
    all do by default. Only the last sequence of a shard can be shorter than `length`. Repeated
    rows and ids are documents like any other. No rows give no sequences.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
                        F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"))
    tokens = stored(texts.mapInArrow(_tokenise(tokenizer_path, end_id),
                                     "doc_id long, source string, task long, before long, doc_tokens long, ids binary"))
    counts = stored(tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n")))
    sizes = counts.groupBy("source").agg(F.sum("n").alias("n"))
    largest = [r.source for r in sizes.orderBy(F.desc("n"), "source").limit(MAX_QUEUES).collect()]
    if weights:
        largest += [r.source for r in sizes.where(F.col("source").isin(*weights)).orderBy("source").collect() if r.source not in largest]
    alone = F.col("source").isin(*largest)
    if (rest := sizes.where(~alone).agg(F.min("source")).first()[0]) is not None:
        tokens = tokens.where(alone).unionByName(stored(_interleaved(tokens.where(~alone), counts.where(~alone), rest)))
        counts = stored(tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n")))
    number = F.coalesce(F.array_position(F.array(*map(F.lit, largest)).cast("array<string>"), F.col("source")), F.lit(0)).cast("long")
    order = Window.partitionBy("queue").orderBy("source", "task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("queue", number).withColumn("task_at", F.coalesce(F.sum("n").over(order), F.lit(0)))
    totals = np.ones(len(largest) + 1)
    for r in counts.groupBy("queue").agg(F.sum("n").alias("n")).collect():  # a row for each queue
        totals[r.queue] = r.n
    share = [totals[0], *((weights or {}).get(s, totals[i + 1]) for i, s in enumerate(largest))]
    mixture = Mixture(totals, np.array(share, float), shard_tokens)
    dtype = _text_tokens(tokenizer_path).dtype
    placed = tokens.join(checked_broadcast(counts.drop("n")), ["source", "task"]).select(
        "queue", (F.col("task_at") + F.col("before")).alias("at"), "doc_id", "doc_tokens", "ids")
    parts = placed.mapInArrow(_cut(mixture, dtype.itemsize),
                              "shard long, queue long, at long, doc_id long, start long, doc_tokens long, ids binary")
    return parts.groupBy("shard").applyInArrow(
        _fill(mixture, length, quantum, dtype.name),
        "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, token_ids binary")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, each source at its share of the corpus."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
