"""Web archives inside ZIP packages: writing them with revisit records, and reading records by byte range.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``,
in which each record is a gzip member of its own, and ``indexes/index.cdxj``
with the place of every record. A reader finds both through the ZIP
directory at the end of the file and then reads only the bytes it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import table
from pitwall.session import default_partitions
from pitwall.sources.store import fresh_root, written

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: One range request covers neighbouring records up to this many bytes.
READ_BYTES = 8 << 20


# --- records

def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"{PAGE_URN}{'' if page_id is None else page_id}"
    header = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
              f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or name, safe=':/?#[]@!$&()*+,;=%~')}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is None:
        block = http + payload
    else:
        block = http
        header += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    header.append(f"Content-Length: {len(block)}")
    return ("WARC/1.1\r\n" + "\r\n".join(header) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields at the start of a block, by lower-cased name, and what follows the blank line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _page(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(digits) if digits else None


def parse_record(record: bytes) -> dict:
    """The fields of one uncompressed record; a response's digest is recomputed and must match its header."""
    warc, rest = _headers(record)
    http, payload = _headers(rest[:int(warc["content-length"])])
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {warc['warc-record-id']} does not match its digest")
    return {"page_id": _page(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
            "refers_to": _page(warc.get("warc-refers-to")), "payload_digest": digest,
            "payload_bytes": int(http["content-length"]), "payload": None if revisit else payload}


# --- packages

class PackageWriter:
    """One ZIP package, written front to back; records are streamed, only their index lines are kept."""

    def __init__(self, stream):
        self.zip = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
        self.member, self.size, self.index = self.zip.open(WARC_MEMBER, "w", force_zip64=True), 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(packed)}))
        self.member.write(packed)
        self.size += len(packed)

    def close(self) -> None:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, "\n".join(self.index))
        self.zip.close()


@dataclass(frozen=True)
class Member:
    """A file inside a package; ``start`` is where its local header begins."""

    name: str
    method: int
    stored_size: int
    start: int


def list_members(source) -> list[Member]:
    """The central directory of an open, seekable ZIP file, in its ZIP64 form where the plain one overflows."""
    size = source.size()
    tail_start = max(0, size - 65_557)
    source.seek(tail_start)
    tail = source.read(size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<10xHII", tail[end:end + 20])
    locator = tail[max(0, end - 20):end]
    if locator[:4] == b"PK\x06\x07":
        source.seek(struct.unpack("<8xQ", locator[:16])[0])
        count, length, start = struct.unpack("<32xQQQ", source.read(56))
    source.seek(start)
    directory, at, members = source.read(length), 0, []
    for _ in range(count):
        signature, method, packed, plain, name_size, extra_size, note_size, local = struct.unpack(
            "<4s6xH8xIIHHH8xI", directory[at:at + 46])
        if signature != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        name = directory[at + 46:at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values stand here, in this order, for those that read as all ones
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, local))
            extra = extra[4 + n:]
        members.append(Member(name, method, packed, local))
        at += 46 + name_size + extra_size + note_size
    return members


def data_start(source, member: Member) -> int:
    """Where a stored member's bytes begin, after its local header."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed, so its records cannot be read by range")
    source.seek(member.start)
    name_size, extra_size = struct.unpack("<26xHH", source.read(30))
    return member.start + 30 + name_size + extra_size


def list_records(source) -> Iterator[tuple[int, int]]:
    """(offset in the package, length) of every record, from the package's index."""
    members = {m.name: m for m in list_members(source)}
    base, index = data_start(source, members[WARC_MEMBER]), members[INDEX_MEMBER]
    source.seek(data_start(source, index))
    for line in source.read(index.stored_size).decode().splitlines():
        entry = json.loads(line)
        yield base + entry["offset"], entry["length"]


# --- Spark jobs

def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload an earlier page has."""
    slim = written(pages.filter(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes))
                   .select("page_id", F.sha2("html", 256).alias("digest")), "page-digests")
    first = written(slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").drop("n"), "first-pages")
    return slim.join(first, "digest").filter("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, archive_bytes: int = 256 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the packages (path, n_records).

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest page_id is a response and the others are
    revisits of it; all smaller payloads are responses. A null html is an
    empty payload. Rows that repeat the smallest page_id are all responses,
    and a page without an id is always one. ``date`` stands for the capture
    time, which ``pages`` does not hold.

    Each task writes packages of about ``archive_bytes`` to the session's
    shared folder under names of their own. Only packages that a finished
    task reports are listed, so what a lost executor left half-written is
    never read.
    """
    spark = pages.sparkSession
    root = fresh_root(spark, "archives")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits = _revisits(pages, min_revisit_bytes).withColumnsRenamed({"page_id": "revisit_id"})
    rows = pages.join(revisits, (F.col("page_id") == F.col("revisit_id")) & (F.sha2("html", 256) == F.col("digest")),
                      "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        writer, stream, name = None, None, None

        def finished() -> pa.RecordBatch:
            writer.close()
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "n_records": [len(writer.index)]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if writer is None:
                    name = f"{uuid.uuid4().hex}.wacz"
                    stream = store.open_output_stream(f"{folder}/{name}")
                    writer = PackageWriter(stream)
                writer.add(page_id, _record(page_id, url, html.encode("utf-8", "replace"), refers_to, date))
                if writer.size >= archive_bytes:
                    yield finished()
                    writer = None
        if writer is not None:
            yield finished()

    return written(rows.mapInArrow(write, "path string, n_records long"), "archive-list")


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages in column ``path``, one row each.

    First each package's directory and index are read, then its records in
    ranges of neighbouring ones, which are dealt over all tasks. ``payload``
    (left out unless ``with_payload``) is null for revisits, whose digest and
    length are those of the page they refer to.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as source:
                    places = list(list_records(source))
                yield pa.RecordBatch.from_pydict({"path": [path] * len(places), "offset": [p[0] for p in places],
                                                  "length": [p[1] for p in places]})

    fields = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long" \
        + (", payload binary" if with_payload else "")
    names = [f.split()[0] for f in fields.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in fields.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))))
            at = 0
            while at < len(places):
                path, start, length = places[at]
                upto, end = at + 1, start + length
                while upto < len(places) and places[upto][:2] == (path, end) and end - start < READ_BYTES:
                    end += places[upto][2]
                    upto += 1
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as source:
                    source.seek(start)
                    data = source.read(end - start)
                rows = [parse_record(gzip.decompress(data[o - start:o - start + n])) for _, o, n in places[at:upto]]
                yield pa.RecordBatch.from_pydict({c: [r[c] for r in rows] for c in names}, schema=schema)
                at = upto

    places = packages.select("path").repartition(default_partitions(packages.sparkSession), "path") \
        .mapInArrow(locate, "path string, offset long, length long")
    spread = places.repartition(default_partitions(packages.sparkSession), "path", F.floor(F.col("offset") / READ_BYTES)) \
        .sortWithinPartitions("path", "offset")
    return spread.mapInArrow(read, fields)


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each record's type, digest and length."""
    records = read_archives(write_archives(table(spark, folder, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: Length, type and reference of each record, from a view named ``pages``, in DuckDB's dialect.
RECORD_TYPES_SQL = """
WITH firsts AS (SELECT *, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id FROM pages)
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> first_id THEN first_id END AS refers_to
FROM firsts
"""
