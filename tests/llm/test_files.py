from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from freightlens.llm import kdtree, warc
from freightlens.session import work_dir


def test_pages_come_back_from_archives(spark, texts):
    # The longest pages take several segments; page 5 asks for a record break inside its content.
    pages = {i: (t or "") * (40 if i == 74 else 1) for i, t in texts.items()} | {5: "a\r\n\r\nWARC/1.1\r\n\r\nb"}
    rows = [(i, f"http://example.com/{i}\r\nX: y" if i % 2 else None, t or None) for i, t in pages.items()]
    path = work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert set(found) == set(pages) and len(pages[74].encode()) > 10 * warc.SEGMENT_BYTES
    for i, text in pages.items():
        raw, stored = text.encode(), max(j for j, t in pages.items() if t == text)
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if stored == i else ("revisit", stored))
        assert r.payload is None if r.refers_to else bytes(r.payload) == raw


def test_a_lost_segment_is_an_error(spark):
    records = list(warc.page_records(1, None, "X", 200_000, None, b"x" * 200_000))
    parsed = list(warc.parse_records(b"".join(r + b"\r\n\r\n" for r in records)))
    assert len(parsed) == 4 and parsed[-1][0]["warc-segment-total-length"] == str(sum(len(b) for _, b in parsed))
    with pytest.raises(ValueError):
        list(warc.parse_records(records[0][:-5] + b"\r\n\r\n"))
    assert warc.unchunked(warc.chunked(b"y" * 50_000)) == b"y" * 50_000
    assert gzip.decompress(gzip.compress(records[0])) == records[0]


def test_shards_are_even_and_slots_have_no_gaps(documents, texts, empty):
    size = F.log2(F.length("text") + 2) / 32
    # Rows with equal texts differ in the second dimension.
    rows = kdtree.shard_documents(documents, [size, F.col("doc_id") / 100], shards=4).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in texts.items()} and len(rows) == len(texts)
    shard_of = {}
    for r in rows:
        assert r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert kdtree.shard_documents(empty, [size], shards=4).count() == 0


def test_shards_of_many_documents_have_nearly_equal_bytes(spark):
    # 200 texts of up to 400 copies each, whose sources differ.
    rows = spark.range(40_000).select("id", F.sqrt(F.col("id")).cast("int").alias("t"), (F.col("id") % 5 / 5).alias("source"))
    rows = rows.withColumn("text", F.repeat(F.concat(F.lit("text "), "t"), (F.crc32(F.col("t").cast("string")) % 50).cast("int")))
    placed = kdtree.shard_documents(rows, [F.length("text") / 1000, F.col("source")], shards=8, doc_id="id")
    total = {r.shard: r.n for r in placed.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    group = placed.groupBy("text_crc32").agg(F.sum("size").alias("n"), F.count_distinct("shard").alias("shards")).agg(F.max("n"), F.max("shards")).first()
    assert set(total) == set(range(8)) and group[1] == 1
    assert max(total.values()) - min(total.values()) <= 2 * group[0]
