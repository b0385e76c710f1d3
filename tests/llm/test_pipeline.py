from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freightlens.llm import bpe
from tests.conftest import data_root
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(1, 60) + "é"
    texts = {
        1: prose(2, 80), 2: prose(2, 80), 3: None, 4: "", 5: f"before� {passage} one", 6: f"{prose(3, 9)} {passage}� two", 7: "a � sign",
    }
    rows = [(i, t, None if i == 5 else "en", "web", len(t or ""), f"x{i}") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, stored string")


def found(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(found(kept)) == [1, 3, 5, 6, 7] and kept.columns == docs.columns


def test_repeated_passages_go_and_other_signs_stay(spark, docs):
    cut, before = found(corpus_pipeline.cut_repeated_passages(spark, docs, "")), found(docs)
    assert cut[7] == before[7] and cut[5] == before[5] and cut[1] == before[1]
    assert (cut[2].text, cut[2].n_chars, cut[3].text, cut[2].stored) == ("", 0, "", "x2")
    assert cut[6].text == f"{prose(3, 9)}� two" and cut[6].n_chars == len(cut[6].text)


def test_leaks_go(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(1, 60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(found(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)))) == [1, 2, 3, 4, 7]


def test_ids_and_texts_come_last(spark, docs):
    tokenizer = bpe.load_tokenizer(bpe.read_tokenizer())
    rows = found(corpus_pipeline.encode_and_decode(spark, docs, ""))
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert (rows[r.doc_id].n_tokens, np.frombuffer(rows[r.doc_id].ids, "<u4").tolist()) == (len(ids), ids)


def test_good_documents_pass_and_poor_ones_go(spark):
    folder = f"{data_root()}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    kept = corpus_pipeline.keep_good_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    share = {r.quality: r.kept for r in labels.join(kept.select("doc_id", F.lit(1).alias("k")), "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("k", F.lit(0))).alias("kept")).collect()}
    assert share[1] > 0.95 and share[0] < 0.5


def test_every_stage_takes_an_empty_table(spark, docs):
    folder = f"{data_root()}/sf0.001"
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0, name
