"""Model files made by hand for the tests, against the sentencepiece library on whole texts."""

from __future__ import annotations

import os
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from wavefold.llm.sentence_pieces import BPE, BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN, PieceCodec, encode_pieces, piece_round_trips

TEXTS = ["", " ", "the  cat  sat ", " the cat", "thecat thecats", "é中 the\tcat\n", "satsatsat", "▁the", "cat " * 5000]


def field(number: int, value: int | float | bytes) -> bytes:
    """One field in the wire format; all lengths here are under 128 but those of whole messages."""
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def model(kind: int, single_blanks: bool, byte_fallback: bool) -> bytes:
    words = ["▁", "t", "h", "e", "c", "a", "s", "th", "at", "▁the", "cat", "▁cat", "sat", "▁sat", "ca", "sa", "▁t", "▁th", "▁c", "▁s", "▁ca", "▁sa"]
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)] if byte_fallback else []
    pieces += [(w, -1.0 - i / 8, NORMAL) for i, w in enumerate(sorted(words, key=lambda w: (-len(w) if kind == UNIGRAM else len(w), w)))]
    body = b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, k)) for p, score, k in pieces)
    return body + field(2, field(3, kind) + field(35, int(byte_fallback))) + field(3, field(1, b"identity") + field(3, 1) + field(4, int(single_blanks)))


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@pytest.mark.parametrize("single_blanks", [True, False])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_whole_texts_get_the_ids_of_sentencepiece(kind, single_blanks, byte_fallback):
    data = model(kind, single_blanks, byte_fallback)
    peer = SentencePieceProcessor(model_proto=data)
    found = PieceCodec(data).encode(TEXTS)
    for text, (ids, same) in zip(TEXTS, found):
        assert np.frombuffer(ids, "<u4").tolist() == peer.encode(text), repr(text[:30])
        assert same, repr(text[:30])


def test_a_wrong_normaliser_shows():
    codec = PieceCodec(model(UNIGRAM, True, True))
    codec.normalise = str
    assert [same for _, same in codec.encode(["the cat", "the  cat"])] == [True, False]


def test_given_documents_and_no_documents(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    peer = SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = encode_pieces(docs, path).collect()
    assert all(r.parity and np.frombuffer(r.token_ids, "<u4").tolist() == peer.encode(r.text) for r in rows)
    assert piece_round_trips(spark, small_dir).where("round_trip AND parity").count() == len(rows) == docs.count()
    assert encode_pieces(docs.where("doc_id < 0"), path).count() == 0
