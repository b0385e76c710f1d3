"""Web archives: writing pages as WARC 1.1 records, and reading archives back into pages.

A page longer than a segment becomes several records: a first one, and
continuations that name it as their origin. Pages with equal content are
stored once; the others are revisit records that refer to it. Archives are
written by Spark's text writer, whose line separator is the two line breaks
that end a WARC record, so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = b"\r\n"
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
RECORDS_PER_FILE = 2000
PAGE = "page_id {0}, url string, record_type string, refers_to {0}, payload binary, payload_bytes long, payload_digest string"


def header(fields: dict[str, object], first: str = "WARC/1.1") -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + BREAK * 2


def chunked(payload: bytes) -> bytes:
    """HTTP's chunked transfer framing: each chunk after its size in hexadecimal, and an empty one at the end."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(BREAK, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def page_records(page_id: object, url: str | None, digest: str, size: int, refers_to: object, payload: bytes) -> Iterator[bytes]:
    """The WARC records of one page, each without the two line breaks that end it."""
    name = f"<urn:page:{page_id}>"
    uri = "".join(c for c in url or "" if c.isprintable()) or None
    common = {"WARC-Record-ID": name, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        block = header({"Content-Type": "text/html; charset=utf-8", "Content-Length": size}, "HTTP/1.1 200 OK")
        more = {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield header({"WARC-Type": "revisit", **common, **more, "Content-Length": len(block)}) + block
        return
    block = header({"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"}, "HTTP/1.1 200 OK") + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for k, part in enumerate(parts):
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{k + 1}>", "WARC-Segment-Origin-ID": name}
        fields = {"WARC-Type": "response", **common} if k == 0 else fields
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = k + 1
            fields["WARC-Segment-Total-Length"] = len(block) if k + 1 == len(parts) else None
        yield header({**fields, "Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write every page to gzipped archives. Of pages with equal content, the one with the largest id is stored.

    ``page_id`` must be there and unique, as it names the records. NULL content counts as empty.
    """
    kind = pages.schema[page_id].dataType.simpleString()
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("sha1"))
    stored = rows.groupBy("sha1").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored, "sha1", "left").withColumn("refers_to", F.expr("if(stored = page_id, null, stored)"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                records = [
                    record
                    for r in batch.slice(start, 100).to_pylist()
                    for record in page_records(
                        r["page_id"], r["url"], base64.b32encode(bytes.fromhex(r["sha1"])).decode(), r["size"], r["refers_to"], r["payload"]
                    )
                ]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    content = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload")
    columns = rows.select(F.col("page_id").cast(kind), "url", "sha1", F.octet_length("payload").alias("size"), "refers_to", content)
    records = columns.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of every record."""
    at = 0
    while at < len(archive):
        end = archive.index(BREAK * 2, at)
        fields = dict(line.split(": ", 1) for line in archive[at:end].decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        stop = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4 : stop]
        if archive[stop : stop + 4] != BREAK * 2:
            raise ValueError(f"record {fields.get('warc-record-id')} has another length than it says")
        at = stop + 4


def read_page(fields: dict[str, str], block: bytes) -> dict[str, object]:
    """The page that a whole record holds, checked against its digest."""
    end = block.index(BREAK * 2)
    http = dict(line.lower().split(": ", 1) for line in block[:end].decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">")) if name in fields else None
    page = {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to")}
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        return {**page, "payload": None, "payload_bytes": int(http["content-length"]), "payload_digest": digest}
    payload = unchunked(block[end + 4 :]) if http.get("transfer-encoding") == "chunked" else block[end + 4 :]
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    return {**page, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the archives: id, URL, record type, the page it refers to, content, its length and SHA-1 (base32).

    Segments are grouped by the record they continue, put in order and joined;
    a missing one, or a total length other than stated, raises an error, as
    does content that doesn't match its digest. A revisit has no content of its own.
    """
    schema = PAGE.format("long")
    names = [x.split()[0] for x in schema.split(", ")]
    types = pa.schema(dict(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()])))
    parts_schema = "origin string, number int, total long, fields map<string,string>, block binary"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                pages = [read_page(f, b) for f, b in parse_records(gzip.decompress(archive.as_py())) if "warc-segment-number" not in f]
                yield pa.RecordBatch.from_pylist(pages, types)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema({"origin": pa.string(), "number": pa.int32(), "total": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "block": pa.binary()})
        for batch in batches:
            for archive in batch.column(0):
                found = [
                    {
                        "origin": f.get("warc-segment-origin-id", f["warc-record-id"]), "number": int(f["warc-segment-number"]),
                        "total": int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None, "fields": list(f.items()), "block": b,
                    }
                    for f, b in parse_records(gzip.decompress(archive.as_py()))
                    if "warc-segment-number" in f
                ]
                yield pa.RecordBatch.from_pylist(found, kinds)

    def join_segments(rows: pa.Table) -> pa.Table:
        parts = sorted(rows.to_pylist(), key=lambda r: r["number"])
        block = b"".join(p["block"] for p in parts)
        if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != parts[-1]["total"]:
            raise ValueError(f"{parts[0]['origin']} lacks a segment or has another length than it says")
        return pa.Table.from_pylist([read_page(dict(parts[0]["fields"]), block)], types)

    joined = files.mapInArrow(segments, parts_schema).groupBy("origin").applyInArrow(join_segments, schema)
    return files.mapInArrow(whole, schema).union(joined)
