"""From raw documents to token ids: judge, drop near copies, cut repeats, drop leaks, encode.

Each stage takes what the one before kept and returns the columns of
``documents``; the last returns the ids. :func:`run` writes every stage's result to the shared
folder and reads it back, so a lost executor costs one stage at most.

A NULL text counts as empty, and NULLs in other columns pass. Rows with equal texts are near copies, of which
the one with the smallest ``doc_id`` stays. An empty table gives an empty result. Columns beside ``doc_id`` and ``text`` are passed on until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import bpe, decontaminate, quality_network, repeats, simhash
from freightlens.session import work_dir
from freightlens.sources.tables import read_table, write_table


def without(docs: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """The documents whose ``doc_id`` isn't in ``dropped``, which is stored first so that its size is known to the join."""
    stored = write_table(dropped.select("doc_id").distinct(), work_dir(docs.sparkSession, stage))
    return docs.join(stored, "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    scores = quality_network.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, scores.where("predicted = 0"), "rejected")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id."""
    return without(docs, simhash.near_duplicates(docs).where("component_id < doc_id"), "near-copies")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of 100 bytes or more that an earlier document holds, and count the characters anew.

    A character that loses some of its bytes goes as a whole. Every document stays, if with an empty text.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = repeats.remove_repeats(docs, carry=others, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    return found.select("doc_id", "text", "carried.*", F.length("text").cast("long").alias("n_chars")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return without(docs, decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark")), "leaks")


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ids, their number and the text that they stand for.

    The ids are stored before they are decoded, so that a core runs one Python worker at a time, not two.
    """
    tokenizer = bpe.read_tokenizer()
    encoded = write_table(bpe.encode(docs, tokenizer), work_dir(spark, "ids"))
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{k}")
    return docs
