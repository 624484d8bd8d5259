"""Web archives: pages written as WARC records and read back by a sequential reader.

An archive is a run of gzip members, one for each record.  Spark's text writer
stores them on any file system it knows: a member's last byte is the high byte
of its length, 0 below 16 MB, and serves as the line separator.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ID = "<urn:page:%s>"


def _member(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A record as gzip members; a revisit holds the HTTP header only.  Ends in a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID % ("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: "%%%02X" % ord(m[0]), url),
        "WARC-Refers-To": None if refers_to is None else _ID % refers_to,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packed = _member(head.encode() + block + b"\r\n\r\n")
    return packed if packed[-1] == 0 else packed + _member(b"")


def members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress gzip members one after another; no more than one is held."""
    unpack, held = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            held.append(unpack.decompress(chunk))
            chunk = unpack.unused_data
            if unpack.eof:
                yield b"".join(held)
                unpack, held = zlib.decompressobj(31), []
    if held:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def read_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Records of an archive in order, framed by their content length, with digests verified.

    Raises ValueError at a record that is cut off or doesn't match its digests.
    """
    for data in members(chunks):
        if not data:
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block, end = rest[:length], rest[length:]
        if not head.startswith(b"WARC/") or len(block) < length or end != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its content length")
        if fields["warc-block-digest"] != "sha256:" + hashlib.sha256(block).hexdigest():
            raise ValueError(f"record {fields['warc-record-id']} does not match its block digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "revisit"
        if not revisit and digest != hashlib.sha256(payload).hexdigest():
            raise ValueError(f"record {fields['warc-record-id']} does not match its payload digest")
        number = lambda name: int(found[0]) if (found := re.findall(r"-?\d+", fields.get(name, ""))) else None
        yield {
            "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
            "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest, "payload": None if revisit else payload,
        }


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 100, records_per_file: int = 2000, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest ``page_id`` is a response and the others revisit it; shorter ones are
    all responses.  A null html is an empty payload.  Rows that repeat the
    smallest id are responses too, and so are rows without an id.  Other columns are ignored.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first")
    )
    rows = rows.join(repeated, "digest", "left")
    rows = rows.select("page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                packed = [record(*row, date)[:-1] for row in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["record"])

    records = rows.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder)


def read_archive(spark: SparkSession, folder: str, chunk: int = 1 << 16) -> DataFrame:
    """All records of the archives in ``folder``; the payload of a revisit is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if t == "string" else pa.binary() if t == "binary" else pa.int64()) for n, t in (f.split() for f in PAGE_SCHEMA.split(", "))])
        for batch in batches:
            for content in batch.column(0):
                view, rows, held = memoryview(content.as_buffer()), [], 0
                for row in read_records(bytes(view[i : i + chunk]) for i in range(0, len(view), chunk)):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held > 4_000_000 or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, PAGE_SCHEMA)
