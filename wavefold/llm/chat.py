"""Chat conversations as training text, assembled by columns.

A turn reads `<|im_start|>role`, a line break, its text, `<|im_end|>` and a line break. Lengths of all
headers and texts of a batch give their offsets, and one pass scatters the bytes into a single
preallocated Arrow buffer; no string is built for a turn. Control strings inside roles and texts get a
backslash after their `<`, one more if they have some, so a text can never end its turn.

Rows of a conversation arrive in order. One that outgrows `PART_BYTES` is written in several parts, so
memory never follows the length of a conversation.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import slices

START, END = b"<|im_start|>", b"<|im_end|>\n"
PART_BYTES = 4 << 20
_FORMATTED = "conv_id long, part long, n_turns long, formatted string, loss_start array<long>, loss_end array<long>"
_TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, r"<(\\*)\|", r"<\1\\|")


def _escaped_role(column: pa.Array) -> pa.Array:
    """Roles also lose their line breaks, which end a header."""
    column = pc.replace_substring(pc.replace_substring(column, "%", "%25"), "\n", "%0A")
    return _escaped(column)


def unescaped(text: bytes) -> bytes:
    return re.sub(rb"<(\\*)\\\|", rb"<\1|", text)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and each value's length."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, np.diff(offsets)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The turns' bytes in one buffer, where each turn begins (with the end, last), and where its text
    begins and ends."""
    (role, role_size), (text, text_size) = _bytes_of(_escaped_role(roles)), _bytes_of(_escaped(texts))
    sizes = len(START) + role_size + 1 + text_size + len(END)
    turn = np.concatenate([[0], np.cumsum(sizes)])
    text_at = turn[:-1] + len(START) + role_size + 1
    out = np.empty(turn[-1], np.uint8)
    for constant, at in ((START, turn[:-1]), (b"\n", text_at - 1), (END, turn[1:] - len(END))):
        out[at[:, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for data, size, at in ((role, role_size, turn[:-1] + len(START)), (text, text_size, text_at)):
        out[np.repeat(at - np.cumsum(size) + size, size) + np.arange(len(data))] = data
    return out, turn, text_at, text_at + text_size


def _format(batches):
    part, last, held = 0, None, []

    def written(rows: pa.Table):
        nonlocal part, last
        batch = rows.combine_chunks().to_batches()[0]
        ids = batch.column("conv_id").fill_null(-1 << 63).to_numpy()
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        edges = np.append(first, len(ids))
        data, turn, begin, end = assemble(batch.column("role"), batch.column("text"))
        formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(turn[edges].astype(np.int64)), pa.py_buffer(data)])
        learnt = pc.equal(batch.column("role"), "assistant").to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(learnt)])[edges].astype(np.int32))
        base = np.repeat(turn[first], np.diff(edges))
        parts = np.zeros(len(first), np.int64)
        parts[0] = part + 1 if ids[0] == last else 0
        part, last = int(parts[-1]), ids[-1]
        return pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id").take(pa.array(first)), "part": parts, "n_turns": np.diff(edges),
            "formatted": formatted.cast(pa.string()), "loss_start": pa.ListArray.from_arrays(offsets, pa.array((begin - base)[learnt])),
            "loss_end": pa.ListArray.from_arrays(offsets, pa.array((end - base)[learnt]))})

    for batch in slices(batches, "text", PART_BYTES):
        rows = pa.Table.from_batches([*held, batch])
        ids = rows.column("conv_id").fill_null(-1 << 63).to_numpy()
        whole = int(np.searchsorted(ids, ids[-1]))  # what comes before the last conversation is complete
        if whole:
            yield written(rows.slice(0, whole))
        held = rows.slice(whole).to_batches()
        if sum(b.nbytes for b in held) > PART_BYTES:
            yield written(rows.slice(whole))
            held = []
    if held:
        yield written(pa.Table.from_batches(held))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """`conv_id`, `part`, `n_turns`, `formatted`, and `loss_start`, `loss_end`: the bytes of `formatted` that
    hold what an assistant says, and that a model learns from.

    Turns go by number, then role and text, so ties and repeated rows keep a fixed order; null numbers
    come first. Null roles and texts are empty. Rows without a conversation id form one of their own.
    Long conversations have several parts, in order, in one partition."""
    rows = turns.select(turns[conv_col].cast("long").alias("conv_id"), turns[turn_col].alias("turn"),
                        *(F.coalesce(turns[c].cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(_format, _FORMATTED))


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """(role, text) of each turn, as they were before formatting."""
    return [(unescaped(role).replace(b"%0A", b"\n").replace(b"%25", b"%"), unescaped(text)) for role, text in _TURN.findall(formatted)]


def _digest(batches):
    now, turns, learnt = None, None, None

    def row():
        return {"conv_id": now[0], "n_turns": now[1], "turns_sha256": turns.hexdigest(), "loss_chars": now[2],
                "loss_sha256": learnt.hexdigest(), "formatted_chars": now[3]}

    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if r["part"] == 0:
                if now:
                    done.append(row())
                now, turns, learnt = [r["conv_id"], 0, 0, 0], hashlib.sha256(), hashlib.sha256()
            data = r["formatted"].encode()
            for role, text in read_turns(data):
                now[1] += 1
                turns.update(b"%b\n%b\n" % (role, text))
            for start, end in zip(r["loss_start"], r["loss_end"]):
                text = unescaped(data[start:end])
                now[2] += len(text.decode())
                learnt.update(text)
            now[3] += len(r["formatted"])
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if now:
        yield pa.RecordBatch.from_pylist([row()])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the text and its loss mask: one row each with
    `n_turns`, `turns_sha256` (of role, line break, text, line break per turn), `loss_chars`, `loss_sha256`
    and `formatted_chars`. Takes the result of `format_conversations` as it is, parts in order."""
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
