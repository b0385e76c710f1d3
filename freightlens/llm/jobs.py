"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import (
    bpe,
    byte_bpe,
    decontaminate,
    kdtree,
    language_model,
    quality_network,
    quality_rules,
    repeats,
    resampling,
    simhash,
    simple8b,
    warc,
)
from freightlens.session import work_dir
from freightlens.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the size of the ids and digests of both."""
    tokenizer = bpe.read_tokenizer()
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to packed files in document order, and return what the files hold."""
    path = work_dir(spark, "packed-tokens")
    simple8b.write_tokens(read_table(spark, data_dir, "documents"), bpe.read_tokenizer(), path)
    return simple8b.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document of its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).select(
        "doc_id", "fingerprint", "component_id"
    )


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counted quality features, its learned probability and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_rules.train(documents, read_table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(documents, model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score from the two-layer network."""
    return quality_network.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage and its edits."""
    return decontaminate.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, and return what reading them back gives."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the documents into eight shards of nearly equal bytes, by length, language and source."""
    length = F.log2(F.octet_length("text") + 2) / 32
    scaled = [length, F.crc32(F.col("lang").cast("binary")) / 2.0**32, F.crc32(F.col("source").cast("binary")) / 2.0**32]
    placed = kdtree.shard_documents(read_table(spark, data_dir, "documents"), scaled, shards=8)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take passages of 100 bytes or more that occurred before out of every document, and digest what is left."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a model of the training documents, and under plain word counts."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and return the size of the ids and digests of both."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def resemble_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, likelier the more they resemble the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
