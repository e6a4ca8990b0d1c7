"""Web archives packed in ZIP files: writing them and reading single records.

A package holds a WARC file of separately compressed records and an index with
the place of each, both stored without ZIP compression.  A reader therefore
needs only the package's directory (with its 64-bit form for large packages),
the index and then one byte range per record; nothing is unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import read_rows, slices, utf8
from tidewatch.session import new_output_dir

PACKAGE_BYTES = 16 << 20
CAPTURED = "1970-01-01T00:00:00Z"
INDEX, RECORDS = "indexes/index.json", "archive/records.warc.gz"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One uncompressed record.  A revisit names the page it refers to and keeps
    the HTTP header, with the full length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": captured, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Length": len(block)}
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Header fields (lower-case names) of an uncompressed record, and its ``block``."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields | {"block": rest[:int(fields["content-length"])]}


def package(records: list[bytes]) -> bytes:
    """A ZIP file of the records and their index."""
    packed = [zlib.compress(r, 6, 31) for r in records]
    places, at = [], 0
    for r in packed:
        places.append([at, len(r)])
        at += len(r)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(zipfile.ZipInfo(RECORDS), b"".join(packed))
        z.writestr(zipfile.ZipInfo(INDEX), json.dumps({"member": RECORDS, "records": places}))
        z.comment = b"\n"
    return out.getvalue()


def write_packages(pages: DataFrame, path: str, smallest: int = 0, captured: str = CAPTURED) -> None:
    """Write pages (page_id, url, html) as packages in a new folder.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the largest id is a response and the others revisit it.  A null html is an
    empty payload; a null url leaves the target out.
    """
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .withColumn("digest", F.sha1(F.col("html").cast("binary"))))
    shared = (rows.where(F.octet_length("html") >= smallest).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        # The text writer ends each package with the line feed that is its ZIP comment.
        done = lambda: pa.RecordBatch.from_arrays([pa.array([package(held)[:-1]], pa.binary())], ["package"])
        for batch in slices(batches):
            ids, urls, texts, refs = batch.columns
            for page_id, url, payload, ref in zip(ids.to_pylist(), urls.to_pylist(), utf8(texts), refs.to_pylist()):
                held.append(warc_record(page_id, url, payload, ref, captured))
                size += len(held[-1])
                if size >= PACKAGE_BYTES:
                    yield done()
                    held, size = [], 0
        if held:
            yield done()

    (rows.mapInArrow(pack, "package binary").select(F.col("package").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


class RangeFile:
    """Byte ranges of a file on any store that Arrow opens by its URI."""

    def __init__(self, uri: str):
        from pyarrow import fs

        scheme, _, rest = uri.partition(":")
        where, path = fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if scheme == "file" else uri)
        self.file = where.open_input_file(path)
        self.size = self.file.size()

    def read(self, start: int, length: int) -> bytes:
        return self.file.read_at(length, start)


def zip_members(source) -> dict[str, tuple[int, int]]:
    """Data offset and size of every stored member of a ZIP file.

    Reads the end record (behind which a comment may stand), the 64-bit end
    record if the counts or places don't fit, the central directory and each
    member's local header.
    """
    tail_at = max(0, source.size - 65_557 - 20)
    tail = source.read(tail_at, source.size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if tail[end - 20:end - 16] == b"PK\x06\x07" and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
        place = struct.unpack_from("<Q", tail, end - 12)[0]
        count, length, start = struct.unpack_from("<QQQ", source.read(place, 56), 32)
    directory, at, found = source.read(start, length), 0, {}
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, size, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_n].decode()
        extra, k = directory[at + 46 + name_n:at + 46 + name_n + extra_n], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                size, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (size, packed, header))
            k += 4 + n
        if method == 0:
            local = struct.unpack_from("<HH", source.read(header, 30), 26)
            found[name] = header + 30 + sum(local), packed
        at += 46 + name_n + extra_n + note_n
    return found


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """The byte range of every record of the packages in a folder: ``path, start, length``."""
    files = spark.read.format("binaryFile").load(path).select("path")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                source = RangeFile(uri)
                members = zip_members(source)
                index = json.loads(source.read(*members[INDEX]))
                base, places = members[index["member"]][0], index["records"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uri] * len(places)), pa.array([base + a for a, _ in places], pa.int64()),
                     pa.array([n for _, n in places], pa.int64())], ["path", "start", "length"])

    return files.mapInArrow(look_up, "path string, start long, length long")


def read_records(records: DataFrame) -> DataFrame:
    """Read records by their byte ranges.

    Returns ``page_id, url, record_type, refers_to, payload_digest,
    payload_bytes`` (of the full payload) and ``payload``, null for revisits.
    """
    columns = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
               "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.string()}

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number not in ("", "None") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, opened = None, None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for k in range(0, len(rows), 500):
                out = []
                for uri, start, length in rows[k:k + 500]:
                    if uri != opened:
                        source, opened = RangeFile(uri), uri
                    r = parse_record(zlib.decompress(source.read(start, length), 31))
                    http, _, payload = r["block"].partition(b"\r\n\r\n")
                    full = int(http.rpartition(b"Content-Length: ")[2])
                    out.append((page(r["warc-record-id"]), r.get("warc-target-uri"), r["warc-type"],
                                page(r.get("warc-refers-to")), r["warc-payload-digest"].removeprefix("sha1:"), full,
                                payload if r["warc-type"] == "response" else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary()).cast(t) if n == "payload" else pa.array(c, t)
                     for c, (n, t) in zip(zip(*out), columns.items())], list(columns))

    kinds = {pa.int64(): "long", pa.string(): "string"}
    return records.mapInArrow(read, ", ".join(f"{n} {kinds[t]}" for n, t in columns.items()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the records back: one row per page."""
    path = f"{new_output_dir(spark, 'archives')}/packages"
    write_packages(read_rows(spark, data_dir, "pages", "page_id", "url", "html"), path)
    return read_records(list_records(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
