"""Correction-risk features, split, model and evaluation."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from freightlens.operators import evaluation
from freightlens.plans import bookings


def test_ranking_metrics_small_example(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], "probability double, needs_correction int"
    ).withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
    row = evaluation.evaluate(scored).first()
    assert math.isclose(row["auc"], 0.75) and math.isclose(row["average_precision"], 0.8333333333, rel_tol=1e-9)
    ties = spark.createDataFrame([(0.5, 1), (0.5, 0)], "probability double, needs_correction int")
    assert math.isclose(evaluation.ranking_metrics(ties).first()["auc"], 0.5)


def test_report_from_published_confusion_matrix(spark):
    cells = [(0, 0, 63279), (1, 0, 19062), (0, 1, 8342), (1, 1, 9317)]
    rows = [(float(p), y, p) for p, y, n in cells for _ in range(n)]
    scored = spark.createDataFrame(rows, "probability double, needs_correction int, predicted int")
    row = evaluation.evaluate(scored).first()
    assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (63279, 19062, 8342, 9317)
    assert (row["precision"], row["recall"], row["f1"], row["accuracy"]) == (0.328, 0.528, 0.405, 0.726)


def test_classification_report_from_published_counts(spark):
    cells = [(0, 0, 63279), (1, 0, 19062), (0, 1, 8342), (1, 1, 9317)]
    cm = spark.createDataFrame([(p, y, n) for p, y, n in cells], "predicted int, needs_correction int, n long")
    scored = cm.withColumn("r", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("r", "n")
    report = {r["label"]: r for r in evaluation.classification_report(scored).collect()}
    assert (report["1"]["precision"], report["1"]["recall"], report["1"]["f1"]) == (0.328, 0.528, 0.405)
    assert report["accuracy"]["f1"] == 0.726 and report["0"]["support"] == 82341 and report["1"]["support"] == 17659
    assert report["macro avg"]["support"] == 100000


def test_ranking_metrics_brute_force(spark):
    import random

    rng = random.Random(7)
    # Made-up scores with many ties, for the test.
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(3000)]
    scored = spark.createDataFrame(rows, "probability double, needs_correction int")
    got = evaluation.ranking_metrics(scored).first()
    pdf = pd.DataFrame(rows, columns=["p", "y"])
    pdf["rank"] = pdf["p"].rank(method="average")
    pos, neg = pdf["y"].sum(), (1 - pdf["y"]).sum()
    auc = (pdf.loc[pdf["y"] == 1, "rank"].sum() - pos * (pos + 1) / 2) / (pos * neg)
    ap, tp_seen = 0.0, 0
    for threshold, group in sorted(pdf.groupby("p"), key=lambda kv: -kv[0]):
        tp_here = group["y"].sum()
        tp_seen += tp_here
        at_or_above = (pdf["p"] >= threshold).sum()
        ap += tp_here / pos * tp_seen / at_or_above
    assert math.isclose(got["auc"], auc, rel_tol=1e-12) and math.isclose(got["average_precision"], ap, rel_tol=1e-12)
