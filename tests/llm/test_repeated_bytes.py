"""Repeated byte strings against a plain count of all windows, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from wavefold.llm import repeated_bytes


def expected(texts: list[str | None], window: int) -> dict[int, tuple]:
    """Per text: bytes, removed spans and what is left."""
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    found = {}
    for doc, d in enumerate(data):
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - window + 1):
            if often[d[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        edges = [i for i in range(len(d) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        found[doc] = len(d), list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(d, gone) if not g)
    return found


@pytest.fixture(scope="module")
def texts():
    """A passage between different words in many texts, copies, overlapping repeats, and one very long text."""
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé中", k=rng.randint(1, 9))) for _ in range(n))
    passage, other = words(60), words(40)
    found = [None, "", "short", "ab" * 500, "a" * 900, "a" * 70, passage, passage, other[:59], "\0" * 80, words(9000)]
    found += [words(rng.randint(0, 30)) + passage[rng.randint(0, 40):rng.randint(150, 400)] + words(rng.randint(0, 30)) for _ in range(60)]
    found += [other + passage, passage + other, other + other[:100], found[10][3000:3200] + "x" + found[10][3100:3400]]
    return found


@pytest.mark.parametrize("window, bucket_strings", [(64, 4096), (64, 2), (33, 4096), (400, 4096)])
def test_equals_a_plain_count(spark, texts, monkeypatch, window, bucket_strings):
    monkeypatch.setattr(repeated_bytes, "BUCKET_STRINGS", bucket_strings)
    docs = spark.createDataFrame([(i, t, 1, "mine") for i, t in enumerate(texts)], "doc_id long, text string, part int, digest string")
    rows = repeated_bytes.remove_repeated_bytes(docs, window=window, part_bytes=30_000).collect()
    assert {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in rows} == expected(texts, window)
    assert len(rows) == len(texts) and all(r.n_removed == r.n_bytes - len(r.kept) for r in rows)


def test_common_prefixes_of_sorted_suffixes():
    """Strings that hold the separator are never windows, so only places beside other ones matter."""
    rng = np.random.default_rng(0)
    for whole in (rng.integers(97, 99, 500).astype(np.uint8).tobytes(), b"a" * 300, b"abracadabra\xffcadabra\xffdabra", b""):
        whole += bytes([repeated_bytes.SEPARATOR])
        data = np.frombuffer(whole, np.uint8)
        for depth in (1, 5, 30):
            order = repeated_bytes.sorted_suffixes(data, depth)
            starts = [whole[i:i + depth] for i in order.tolist()]
            parted = repeated_bytes.parted_suffixes(data, order, depth)
            assert sorted(order.tolist()) == list(range(len(data))) and starts == sorted(starts)
            assert all(p == (a != b) for p, a, b in zip(parted[1:-1], starts, starts[1:]) if not (b"\xff" in a and b"\xff" in b))


def test_rows_without_an_id_and_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text + "é"), (5, None), (6, text[::-1])], "doc_id long, text string")
    rows = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in rows) == [(0, ""), (0, ""), (5, ""), (5, "é"), (6, text[::-1])]
    assert repeated_bytes.remove_repeated_bytes(docs.where("doc_id = 0")).count() == 0
