"""SentencePiece models on the tokenizers library: whole texts to token ids and back.

The model file is a protocol buffer. Its pieces, scores and settings are read from the wire format
and rebuilt as a tokenizers pipeline: normaliser, blank marker, unigram scores or byte-pair merges,
and byte fallback. Where no piece of a model reaches across a word's start, words are encoded on
their own, each distinct word once in a task and in multithreaded batches. The sentencepiece
library normalises the same texts and encodes the same words, and each text says whether both agree on
all of it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import slices, texts_of

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall
#: Words encoded in one call, words whose ids a task remembers, and the text it looks at together.
CALL_WORDS, KNOWN_WORDS, TEXT_BYTES = 10_000, 150_000, 1 << 20


def wire_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        elif kind in (1, 2, 5):
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            yield key >> 3, data[at:at + size]
            at += size
        else:
            raise ValueError(f"wire type {kind} at byte {at}")


@dataclass
class PieceModel:
    """What a model file says: pieces with scores and kinds, and how texts are normalised."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    leading_blank: bool = True
    single_blanks: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in wire_fields(data):
            if number == 1:
                piece = dict(wire_fields(value))
                model.pieces.append(piece[1].decode())
                model.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                model.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(wire_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(wire_fields(value))
                model.character_map = rules.get(2, b"")
                model.leading_blank, model.single_blanks = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that make a piece, best score first."""
        ids = {p: i for i, p in enumerate(self.pieces)}
        found = []
        for piece, score, kind in zip(self.pieces, self.scores, self.kinds):
            if kind == NORMAL:
                pairs = [(piece[:i], piece[i:]) for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids]
                found += [(-score, ids[a], ids[b], a, b) for a, b in pairs]
        return [(a, b) for *_, a, b in sorted(found)]

    def tokenizer(self):
        """The model of the tokenizers library; it takes normalised text."""
        from tokenizers import Tokenizer, models

        unknown = self.kinds.index(UNKNOWN)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram(list(zip(self.pieces, self.scores)), unknown, self.byte_fallback))
        if self.kind != BPE:
            raise ValueError("only unigram and byte-pair models are read")
        return Tokenizer(models.BPE({p: i for i, p in enumerate(self.pieces)}, self.merges(), unk_token=self.pieces[unknown],
                                    fuse_unk=True, byte_fallback=self.byte_fallback))

    def normaliser(self):
        from tokenizers import Regex, normalizers

        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.single_blanks:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence(steps).normalize_str if steps else str


class PieceCodec:
    """Encodes and decodes texts by one model file; what only encoding needs is loaded when it begins."""

    def __init__(self, data: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        self.data, self.model = data, PieceModel.parse(data)
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.model.pieces)
        self.known: dict[str, bytes] = {}
        self.differ: set[str] = set()
        self.text = [bytes([int(p[3:-1], 16)]) if k == BYTE else b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN
                     else p.replace(MARK, " ").encode() for p, k in zip(self.model.pieces, self.model.kinds)]

    @cached_property
    def tokenizer(self):
        return self.model.tokenizer()

    @cached_property
    def normalise(self):
        return self.model.normaliser()

    @cached_property
    def peer(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.data)

    def _normalised(self, text: str) -> str:
        text = self.normalise(text).replace(" ", MARK)
        return MARK + text if text and self.model.leading_blank else text

    def _learn(self, words: list[str]) -> None:
        """The ids of new words, and whether sentencepiece gives others."""
        plain = [w[self.model.leading_blank:] for w in words]
        for word, found, peer in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False), self.peer.encode(plain)):
            ids = found.ids
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            if ids != peer and word != MARK:  # a lone mark has no plain form
                self.differ.add(word)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """For each text its ids (little-endian unsigned 32-bit) and whether sentencepiece agrees: on the
        normalised text, and on the ids of every word."""
        normalised = [self._normalised(t) for t in texts]
        words = [_WORDS(t) if self.by_word else [t] if t else [] for t in normalised]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.differ.clear()
        new = list(set().union(*words).difference(self.known))
        for start in range(0, len(new), CALL_WORDS):
            self._learn(new[start:start + CALL_WORDS])
        return [(b"".join(map(self.known.__getitem__, ws)), self.peer.normalize(text) == ours and self.differ.isdisjoint(ws))
                for text, ours, ws in zip(texts, normalised, words)]

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")
        return text[1:] if self.model.leading_blank and text[:1] == " " else text


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `text`, `token_ids` (little-endian unsigned 32-bit) and `parity` (sentencepiece gives
    the same ids) for every row. `model_path` is a file that all executors have. A null text is
    empty; an empty text has no ids."""
    def run(batches):
        codec = _codec(model_path)
        for batch in slices(batches, "text", TEXT_BYTES):
            ids, same = zip(*codec.encode(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": batch.column("text"),
                                              "token_ids": pa.array(ids, pa.binary()), "parity": pa.array(same)})
    return texts_of(docs, id_col, text_col).mapInArrow(run, "doc_id long, text string, token_ids binary, parity boolean")


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """The rows with the text of their token ids in column `to`, which replaces one of that name; null for null ids."""
    rows = encoded.drop(to)

    def run(batches):
        codec = _codec(model_path)
        for batch in slices(batches, ids_col):
            texts = [None if x is None else codec.decode(x) for x in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])
    return rows.mapInArrow(run, rows.withColumn(to, F.lit("")).schema)


def piece_round_trips(spark, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece tokens: their number and checksum, whether the sentencepiece
    library agrees, and whether they decode to the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return decode_pieces(encoded, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"),
        "parity", (F.col("decoded") == F.col("text")).alias("round_trip"))
