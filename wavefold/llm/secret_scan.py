"""Secrets in texts: known patterns, and strings too novel for what surrounds them.

Names and words repeat; keys do not. Near words such as "token" or "credential", and near strings that
follow them, each long unbroken string is compressed after its surroundings, by a zstandard compressor primed with a
dictionary of common identifiers. The bytes that the string adds are its novelty. A string that adds
nearly a byte for each character, or as many as random hexadecimal digits do, is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import slices, texts_of

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")  # a run of fewer digits is no secret, and holds none
#: Patterns in the order in which equal starts are listed; what the compressor finds comes last.
KINDS = ("assign", "access", "hex", "novel")

_CONTEXT = re.compile(r"key|secret|token|auth|credential|passw|bearer|private|signature", re.I | re.A)
#: Characters that a string has at least to be looked at.
LEAST = 16
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
#: What stands between the marks of a key, up to the next mark, and the lines of it, with line ends as such or written out.
_BODY = re.compile(r"-----BEGIN [A-Z0-9 ]*KEY[A-Z ]*-----(.*?)-----", re.S)
_LINE = re.compile(r"(?<!\\)[A-Za-z0-9+/=]+")
#: Characters after a telling word, or after the string before, in which a string is looked at, and of its
#: surroundings on either side.
REACH, AROUND = 64, 512
#: Characters of a string that are measured at once.
PART = 128
#: Added bytes for each character: text in random letters and digits, or in random hexadecimal digits.
NOVEL, NOVEL_HEX = 0.85, 0.5

#: Names that are common in code and settings.
_IDENTIFIERS = b"""access account address algorithm application argument array attribute authentication authorization
backend batch boolean bucket buffer button cache callback certificate channel character checkpoint class client cluster
collection column command component condition config configuration connection constant constructor container content
context controller cookie count create credential current customer data database dataset default delete description
destination device dictionary directory document domain download element email enabled encoding endpoint engine
environment error event example exception execute export expression extension factory false field file filter folder
format function generate global group handler header identifier image implementation import index initialize input
instance integer interface internal iterator key language length library listener local location logger manager mapping
master maximum memory message metadata method minimum model module monitor name namespace network node null number object
offset operation option output package page parameter parent parser partition password path pattern payload permission
platform plugin pointer position prefix primary private process processor production project property protocol provider
proxy public query queue random range reader record reference region register registry remote repository request
resource response result return router sample schedule schema schema_version scope script search secret section secure
security select selector sequence server service session setting signature size source stack standard state statement
static status storage stream string structure subscription suffix support switch symbol system table target task template
temporary test thread timeout timestamp token transaction transform transport true type uniform unique update upload
user username utility validate validator value variable vector version view virtual warning window worker wrapper writer
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"""

_COLUMNS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


class NoveltyScan:
    """Bytes that a string adds to its compressed surroundings."""

    def __init__(self, identifiers: bytes = _IDENTIFIERS):
        words = identifiers + b" " + identifiers.title().replace(b" ", b"") + b" " + identifiers.upper()
        self.compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False)

    def added(self, around: str, string: str) -> int:
        """Of a long string each part is measured by itself, as its letters would grow familiar by their number."""
        known = around.encode()
        parts = [string[i:i + PART].encode() for i in range(0, len(string), PART)]
        return sum(len(self.compressor.compress(known + p)) for p in parts) - len(parts) * len(self.compressor.compress(known))

    def novel(self, around: str, string: str) -> bool:
        least = NOVEL_HEX if re.fullmatch("[0-9a-fA-F-]+", string) else NOVEL
        return (any(c.isdigit() for c in string) and any(c.isalpha() for c in string)
                and self.added(around, string) >= least * len(string))

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Novel strings near telling words, or near a string that was looked at before: keys go on for many
        lines. The surroundings are the text without its long strings: a key that stands there twice is no
        less a key, nor is one among other lines of its kind."""
        words = [m.end() for m in _CONTEXT.finditer(text)]
        strings = [m.span() for m in _STRING.finditer(text)] if words else []
        bodies = [m.span(1) for m in _BODY.finditer(text)] if words else []
        between = [text[a:b] for (_, a), (b, _) in pairwise([(0, 0), *strings, (len(text), 0)])]
        plain, at, reach, done = "\n".join(between), -1, -1, 0
        for (start, end), before in zip(strings, between):
            at += len(before) + 1
            if start < done:
                continue
            i = bisect_right(words, start)
            if i:
                reach = max(reach, words[i - 1] + REACH)
            starts = [start] if start <= reach else []
            starts += [w for w in words[i:i + 1] if w <= end - LEAST]
            if starts:
                reach = end + REACH
                around = plain[max(0, at - AROUND):at + AROUND] + "\n"
                if (first := next((s for s in starts if self.novel(around, text[s:end])), None)) is not None:
                    body = bodies[bisect_right(bodies, (end,)) - 1] if bodies else (0, 0)
                    if body[0] <= first and end <= body[1]:  # all lines of the key, the short last one too
                        yield from (m.span() for m in _LINE.finditer(text, _STRING.search(text, *body).start(), body[1]))
                        done = body[1]
                    else:
                        yield first, end


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that the patterns find, in code points."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def all_secrets(text: str, novelty: NoveltyScan) -> list[tuple[str, int, int]]:
    """Spans by start: what the patterns find, and what else is novel in a telling place. A novel string of
    which a pattern finds only a part is listed too, so that no part of a secret is overlooked."""
    found = sorted(known_secrets(text), key=lambda s: s[1])
    starts, reached = [a for _, a, _ in found], [-1, *accumulate((b for _, _, b in found), max)]
    found += [("novel", start, end) for start, end in novelty.find(text) if reached[bisect_right(starts, start)] < end]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with `[secret]` for each span, or for several that overlap."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _scan(batches):
    novelty = NoveltyScan()
    for batch in slices(batches, "text"):
        found = [all_secrets(text, novelty) for text in batch.column("text").to_pylist()]
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `doc_id` and `spans` (kind, start, end in code points) by start.

    Kinds are `assign` (a password, token or key with its value), `access` (access key ids), `hex`
    (24 digits and more) and `novel` (what the compressor finds; never within another span).
    A null or empty text has none. Repeated rows are scanned alike."""
    return texts_of(docs, id_col, text_col).mapInArrow(_scan, _COLUMNS)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with `[secret]` in place of each secret in the text. Null texts stay null."""
    def run(batches):
        novelty = NoveltyScan()
        for batch in slices(batches, text_col):
            texts = [t and redacted(t, all_secrets(t, novelty)) for t in batch.column(text_col).to_pylist()]
            place = batch.schema.get_field_index(text_col)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
    return docs.mapInArrow(run, docs.schema)


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"


def secret_spans(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long) AS n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.expr(f"sha2({_joined("filter(spans, s -> s.kind <> 'novel')")}, 256) AS base_sha256"),
                        F.expr(f"{_joined('spans')} AS spans"))
