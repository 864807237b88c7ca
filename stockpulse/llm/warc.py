"""Web archives: one gzip member per WARC record, written and read in parallel.

Spark's text writer puts the members into the files, since only Spark reaches
every store.  It ends each row with a separator; a member's last byte is zero,
as gzip ends with the length, so that byte is left to the writer.  The files are
plain ``.warc.gz`` content, whatever their names.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.shared import write_once
from stockpulse.llm.texts import LAST_ID

#: Payload bytes of an archive, on average.
ARCHIVE_BYTES = 32_000_000
#: An archive's records have no fetch time of their own.
DATE = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_READ = 1 << 16
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)


def _record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    block = _HTTP + (payload or b"") if refers_to is None else b""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
            f"X-Payload-Length: {size}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def member(record: bytes) -> bytes:
    """The record as gzip that ends in a zero byte; a record of 16 MB or more gets an empty member after it."""
    packed = zlib.compress(record, 3, wbits=31)
    return packed if packed[-1] == 0 else packed + _EMPTY_MEMBER


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[c] for c in ("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to")]
        for start in range(0, batch.num_rows, 200):
            rows = zip(*(c.slice(start, 200).to_pylist() for c in columns))
            made = [member(_record(*row))[:-1] for row in rows]
            # the text writer copies a string's bytes as they are
            raw = pa.array(made, pa.binary())
            yield pa.record_batch([pa.Array.from_buffers(pa.string(), len(raw), raw.buffers())], ["value"])


def write_archives(pages: DataFrame, path: str, least: int = 1000) -> None:
    """Write a record for each row of ``page_id, url, html`` to archives at ``path``.

    Of the rows with equal payloads of at least ``least`` bytes, the one with the
    largest ``page_id`` is a response and the others revisit it; all other rows
    are responses.  A null ``html`` is an empty payload, a null ``page_id`` the
    largest; rows repeated with the same id are all responses.
    """
    payload = F.col("html").cast("binary")
    known = pages.select(F.coalesce("page_id", F.lit(LAST_ID)).alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1(payload)})
    ids = write_once(known.select("page_id", "payload_digest", "payload_bytes"), "payloads")
    last = (ids.where(F.col("payload_bytes") >= least).groupBy("payload_digest")
            .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    revisits = ids.join(last, "payload_digest").where("page_id != refers_to").select(
        "page_id", "payload_digest", "refers_to").distinct()
    archives = int((ids.agg(F.sum("payload_bytes")).first()[0] or 0) // ARCHIVE_BYTES) + 1
    key = ["page_id", "payload_digest"]
    rows = (known.repartition(archives, *key).join(revisits.repartition(archives, *key).hint("shuffle_hash"), key, "left")
            .withColumn("html", F.when(F.col("refers_to").isNull(), payload)))
    rows.mapInArrow(_members, "value string").write.option("lineSep", "\0").text(path)


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Each record's header fields, its block, and whether the block's digest holds.

    Members are unpacked piece by piece.  Raises ``ValueError`` for a member that
    ends early or whose length differs from its ``Content-Length``.
    """
    at, view = 0, memoryview(content)
    while at < len(view):
        unpack, data = zlib.decompressobj(wbits=31), bytearray()
        while not unpack.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            piece = view[at:at + _READ]
            data += unpack.decompress(piece)
            at += len(piece) - len(unpack.unused_data)
        if not data:
            continue
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        if rest[size:] != b"\r\n\r\n":
            raise ValueError(f"the length of record {fields.get('WARC-Record-ID')} is wrong")
        block = rest[:size]
        yield fields, block, fields["WARC-Block-Digest"] == "sha1:" + hashlib.sha1(block).hexdigest()


def _page(text: str | None) -> int | None:
    number = int(text[len("<urn:page:"):-1]) if text else None
    return None if number == LAST_ID else number


def _read(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[dict] = []
                for fields, block, intact in records(content.as_buffer()):
                    response = fields["WARC-Type"] == "response"
                    payload = block.partition(b"\r\n\r\n")[2] if response else None
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response:
                        intact = intact and hashlib.sha1(payload).hexdigest() == digest
                    rows.append({
                        "page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
                        "payload_bytes": len(payload) if response else int(fields["X-Payload-Length"]),
                        "payload_digest": digest, "intact": intact, "payload": payload if payloads else None})
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
    return run


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the archives at ``path``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are of the full payload,
    for revisits too.  ``payload`` is null for revisits, and throughout without
    ``payloads``.  ``intact`` is false where a digest doesn't hold.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read(payloads), "page_id long, url string, record_type string, refers_to long, "
                            "payload_bytes long, payload_digest string, intact boolean, payload binary")
