"""Web pages as WARC records in ZIP packages, and a reader that needs no extraction.

A package stores its members without compression: `archive/data.warc.gz`, whose records are gzip members
of their own, and `indexes/index.cdxj`, with each record's place. The reader takes a package's
end, its central directory (ZIP64 included) and its index, and then only the byte ranges of the records.
Packages can lie wherever `pyarrow.fs` reaches: a shared file system or an object store.

Of pages with equal payloads only the one with the smallest id holds the payload. The others are
revisit records that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import re
import struct
import time
import uuid
import zipfile
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavefold.llm.text import stored
from wavefold.sources.store import shared_dir

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of a package, of the records that are read at once, and of those that one task reads.
PACKAGE_BYTES, RANGE_BYTES, TASK_BYTES = 256 << 20, 4 << 20, 64 << 20
_RECORD = "urn:page:"
_RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed: the response, or a revisit with the response's HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_RECORD}{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha1:{_digest(payload)}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{_RECORD}{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + payload if refers_to is None else http
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _write(folder: str):
    def package(pages: Iterator[dict], first: dict) -> dict:
        """Writes pages until the package is full."""
        files, path = _place(f"{folder}/pages-{uuid.uuid4().hex}.wacz")
        index, size, page = [], 0, first
        with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(WARC, "w", force_zip64=True) as member:
                while page:
                    data = record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()))
                    member.write(data)
                    index.append(json.dumps({"url": page["url"], "offset": size, "length": len(data)}))
                    size += len(data)
                    page = next(pages, None) if size < PACKAGE_BYTES else None
            package.writestr(INDEX, "\n".join(index))
        return {"package": os.path.basename(path), "n_records": len(index)}

    def run(batches):
        pages = (row for batch in batches for row in batch.to_pylist())
        while page := next(pages, None):
            yield pa.RecordBatch.from_pylist([package(pages, page)])
    return run


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes every page to packages in `folder` and returns `package` (its name) and `n_records`.

    Null pages and addresses are empty ones. Rows without an id are left out, since nothing could refer
    to them. Only packages that the result names are complete; a task that failed may leave others."""
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), *(
        F.coalesce(pages[c].cast("string"), F.lit("")).alias(n) for c, n in ((url_col, "url"), (html_col, "html")))).where("page_id IS NOT NULL")
    digests = rows.select("page_id", F.sha1("html").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    again = digests.distinct().join(first, "digest").where("page_id > refers_to")
    rows = rows.withColumn("digest", F.sha1("html")).join(again, ["page_id", "digest"], "left").drop("digest")
    files, path = _place(folder)
    files.create_dir(path, recursive=True)
    return stored(rows.mapInArrow(_write(folder), "package string, n_records long"))


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP package begin, and their sizes, by name."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, at = struct.unpack_from("<10xHII", tail, end)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # ZIP64: the locator names the real end record
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, at = struct.unpack("<32xQQQ", file.read(56))
    file.seek(at)
    directory, place, found = file.read(length), 0, {}
    for _ in range(count):
        method, packed, plain, n_name, n_extra, n_comment, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, place)
        name = directory[place + 46:place + 46 + n_name].decode()
        extra = directory[place + 46 + n_name:place + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand in for the 32-bit fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, local))
            extra = extra[4 + n:]
        if method == 0:
            file.seek(local)
            n_name_here, n_extra_here = struct.unpack("<26xHH", file.read(30))
            found[name] = local + 30 + n_name_here + n_extra_here, packed
        place += 46 + n_name + n_extra + n_comment
    return found


def _ranges(folder: str):
    """Runs of records that lie together, of about RANGE_BYTES each."""
    def run(batches):
        for batch in batches:
            for name in batch.column("package").to_pylist():
                files, path = _place(f"{folder}/{name}")
                with files.open_input_file(path) as file:
                    found = members(file)
                    file.seek(found[INDEX][0])
                    places = [json.loads(line) for line in file.read(found[INDEX][1]).splitlines()]
                rows, size = [], RANGE_BYTES
                for p in places:
                    if size >= RANGE_BYTES:
                        rows.append({"package": name, "at": found[WARC][0] + p["offset"], "sizes": []})
                        size = 0
                    rows[-1]["sizes"].append(p["length"])
                    size += p["length"]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)
    return run


def parse_record(data: bytes) -> dict:
    """The columns of one uncompressed WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = {"page_id": int(fields["WARC-Record-ID"][len(_RECORD) + 1:-1]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"]}
    if page["record_type"] == "revisit":
        size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
        return page | {"payload": None, "payload_bytes": int(size[1]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                       "refers_to": int(fields["WARC-Refers-To"][len(_RECORD) + 1:-1])}
    return page | {"payload": payload, "payload_bytes": len(payload), "payload_digest": _digest(payload), "refers_to": None}


def _read(folder: str):
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                files, path = _place(f"{folder}/{r['package']}")
                with files.open_input_file(path) as file:
                    file.seek(r["at"])
                    data = file.read(sum(r["sizes"]))
                ends = list(accumulate(r["sizes"], initial=0))
                rows = [parse_record(gzip.decompress(data[a:b])) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_pylist(rows, kinds)
    return run


def _readers(ranges: DataFrame) -> int:
    """Tasks that share the reading: one for each TASK_BYTES of the archives, or one for each range where that
    leaves the cluster idle. The table of ranges itself is so small that Spark would give it to one task."""
    n, size = ranges.agg(F.count("*"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    usual = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(n, usual), (size or 0) // TASK_BYTES)


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named packages (`package`): `page_id`, `url`, `record_type`, `payload` (null
    for revisits), `payload_bytes`, `payload_digest` (SHA-1 in base 32) and `refers_to`. Digests of responses
    are taken from the bytes read."""
    ranges = stored(packages.select("package").mapInArrow(_ranges(folder), "package string, at long, sizes array<long>"))
    return ranges.repartition(_readers(ranges), "package", "at").mapInArrow(_read(folder), _RECORDS)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Writes all web pages to WARC packages in the shared folder and lists them as read back from there."""
    folder = f"{shared_dir(spark)}/pages-{uuid.uuid4().hex}"
    packages = write_packages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_packages(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
