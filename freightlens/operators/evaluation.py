"""Evaluation of a scored test set: ROC AUC, average precision, confusion matrix, report.

Ranking metrics need running sums over the scores in order. A window over
all scores would run in one task, so scores are first folded to one row per
distinct score (with positive and negative counts), grouped into narrow
score-range buckets whose totals (one row per non-empty bucket) give each
bucket's starting offsets, and the running sums run inside each bucket.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.exact import half_up_quotient
from freightlens.functions.running import running_totals
from freightlens.operators.common import attach_single_row
from freightlens.operators.features import CATEGORICAL, LABEL, STANDARDIZED, number_copies
from freightlens.operators.models import risk_probability
from freightlens.sources.tables import write_table

# Score-range buckets used to split the running sums across tasks: fine enough that a
# bucket holds few distinct scores even when scores crowd into a narrow range.
SCORE_BUCKETS = 2**20


def score_counts(scored: DataFrame, score: str = "probability", label: str = "needs_correction") -> DataFrame:
    """Per distinct score: positives, negatives, and the positives and negatives scored strictly lower."""
    per_score = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    bucket = F.least(F.greatest(F.floor(F.col("score") * SCORE_BUCKETS), F.lit(0)), F.lit(SCORE_BUCKETS - 1))
    with_bucket = per_score.withColumn("bucket", bucket.cast("int"))
    totals = with_bucket.groupBy("bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("b_pos").over(earlier), F.lit(0)).alias("pos_before_bucket"),
        F.coalesce(F.sum("b_neg").over(earlier), F.lit(0)).alias("neg_before_bucket"),
    )
    inside = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return with_bucket.join(offsets, "bucket").select(
        "score",
        "pos",
        "neg",
        (F.col("pos_before_bucket") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("neg_before_bucket") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
    )


def ranking_metrics(scored: DataFrame, score: str = "probability", label: str = "needs_correction") -> DataFrame:
    """One row: ``auc`` (tied pairs count half) and ``average_precision``.

    Average precision sums, over distinct thresholds from high to low, the
    recall gained at the threshold times the precision there.
    """
    counts = score_counts(scored, score, label)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    key = "__k"
    joined = counts.withColumn(key, F.lit(0)).join(F.broadcast(totals.withColumn(key, F.lit(0))), key)
    tp_at = F.col("P") - F.col("pos_below")
    fp_at = F.col("N") - F.col("neg_below")
    return joined.agg(
        (F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)) / (F.first("P").cast("double") * F.first("N"))).alias("auc"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") / F.col("P") * tp_at / (tp_at + fp_at)).otherwise(0.0)).alias(
            "average_precision"
        ),
    )


def auc_by(scored: DataFrame, key: str, folder: str, score: str = "probability", label: str = "needs_correction") -> DataFrame:
    """Rows, positives and the ROC area of each group of scored rows; the area is NULL where a group holds one class only.

    The running counts are stored in ``folder``.
    """
    positive = F.count_if(F.col(label) == 1)
    each = scored.groupBy(key, score).agg(F.count("*").alias("n"), positive.alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    counted = running_totals(each, [key], score, "neg", folder)
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    won = F.sum(F.col("pos") * (F.col("running") - F.col("neg") * 0.5))
    return counted.groupBy(key).agg(
        F.sum("n").alias("rows"), F.sum("pos").alias("positives"), F.try_divide(won, pairs).alias("auc")
    )


def confusion_matrix(scored: DataFrame, predicted: str = "predicted", label: str = "needs_correction") -> DataFrame:
    """One row: test_rows and tn, fp, fn, tp; empty cells are 0."""
    p, y = F.col(predicted) == 1, F.col(label) == 1
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(y).alias("positives"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(p & y).alias("tp"),
    )


def _or_zero(c):
    return F.coalesce(c, F.lit(0.0))


def evaluate(scored: DataFrame) -> DataFrame:
    """The evaluation row: counts, positive rate @4, AUC, average precision, precision/recall/F1/accuracy @3."""
    cm = confusion_matrix(scored)
    ranks = ranking_metrics(scored)
    key = "__k"
    joined = cm.withColumn(key, F.lit(0)).join(F.broadcast(ranks.withColumn(key, F.lit(0))), key)
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "test_rows"))
    return joined.select(
        F.col("test_rows").cast("bigint"),
        half_up_quotient(F.col("positives"), rows, 4).alias("positive_rate"),
        "auc",
        "average_precision",
        *[F.col(c).cast("bigint") for c in ("tn", "fp", "fn", "tp")],
        _or_zero(half_up_quotient(tp, tp + fp, 3)).alias("precision"),
        _or_zero(half_up_quotient(tp, tp + fn, 3)).alias("recall"),
        _or_zero(half_up_quotient(2 * tp, 2 * tp + fp + fn, 3)).alias("f1"),
        _or_zero(half_up_quotient(tp + tn, rows, 3)).alias("accuracy"),
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and macro and weighted means, @3.

    Rows: ``0``, ``1``, ``accuracy``, ``macro avg``, ``weighted avg``. Built
    from the four confusion counts; a zero denominator gives 0.
    """
    cm = confusion_matrix(scored)
    tp, fp, fn, tn, rows = (F.col(c) for c in ("tp", "fp", "fn", "tn", "test_rows"))

    def ratio(n, d):
        return F.when(d > 0, n / d).otherwise(F.lit(0.0))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * tp, 2 * tp + fp + fn), ratio(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp

    def line(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("label"),
            F.round(p, 3).alias("precision"),
            F.round(r, 3).alias("recall"),
            F.round(f, 3).alias("f1"),
            support.cast("bigint").alias("support"),
        )

    accuracy = ratio(tp + tn, rows)
    lines = F.array(
        line("0", p0, r0, f1_0, s0),
        line("1", p1, r1, f1_1, s1),
        line("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), accuracy, rows),
        line("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, rows),
        line("weighted avg", ratio(p0 * s0 + p1 * s1, rows), ratio(r0 * s0 + r1 * s1, rows), ratio(f1_0 * s0 + f1_1 * s1, rows), rows),
    )
    return cm.select(F.explode(lines).alias("r")).select("r.*")


def permutation_importance(model: PipelineModel, test: DataFrame, folder: str) -> DataFrame:
    """How much worse the model ranks the test rows once a feature's values are exchanged among them: a row for each feature.

    Rows are numbered by two different hashes of their values and copies, and each takes the
    feature from the row that has its number in the other order. So the exchange is the same
    whenever it is repeated, and values stay as frequent as they were. The numbers are stored in ``folder``.
    """
    columns = [*CATEGORICAL, *STANDARDIZED]
    keyed = number_copies(test.select(*columns, LABEL), "key").withColumns({"all": F.lit(0), "one": F.lit(1).cast("long")})
    own, other = (
        running_totals(keyed.withColumn("order", F.xxhash64("key", F.lit(seed))), ["all"], "order", "one", f"{folder}/order-{seed}") for seed in (42, 43)
    )
    pairs = own.join(other.select("running", F.struct(*columns).alias("other")), "running")
    each = pairs.withColumn("feature", F.explode(F.array(*map(F.lit, ["", *columns]))))
    scrambled = {c: F.when(F.col("feature") == c, F.col(f"other.{c}")).otherwise(F.col(c)) for c in columns}
    areas = auc_by(risk_probability(model, each.withColumns(scrambled).select("feature", *columns, LABEL)), "feature", f"{folder}/scores")
    areas = write_table(areas, f"{folder}/areas")
    found = attach_single_row(areas.where("feature <> ''").select("feature", F.col("auc").alias("shuffled_auc")), areas.where("feature = ''").select("auc"))
    return found.select("feature", "auc", "shuffled_auc", (F.col("auc") - F.col("shuffled_auc")).alias("importance"))
