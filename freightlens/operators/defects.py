"""Defect texts: candidate selection, classification, answer parsing and category counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from freightlens.functions.exact import half_up_quotient


# Keyword rules of the built-in classifier, checked in order; the first match decides the category.
# Each pattern is a case-insensitive regular expression over the defect text.
KEYWORD_RULES: list[tuple[str, str]] = [
    ("HAZMAT", r"\b(hazmat|hazardous|dangerous goods|gefahrgut|dg|un ?\d{4}|lithium|flammable)\b"),
    ("CUSTOMS", r"\b(customs|tariffs?|hs code|eori|invoices?|exports?|imports?|declarations?|clearance|certificates? of origin|zoll)\b"),
    ("ADDRESS", r"\b(address(es)?|adresse|anschrift|postcode|postal|zip|street|stra(ss|ß)e|house number|city|(consignee|recipient|receiver|company) (company )?name)\b"),
    ("WEIGHT_DIMS", r"\b(weights?|weighs?|dimensions?|volumes?|scale|oversized?|heavier|lighter|kg|kilograms?|gewicht)\b"),
    ("SERVICE_CODE", r"\b(services?|chilled|temperature|incoterms?)\b"),
    ("SCHEDULING", r"\b(pick-?up|collection|cut-?off|(re)?schedul(e|ed|ing)|slots?|late|delay(s|ed)?|dates?|time window)\b"),
    ("DUPLICATE", r"\b(duplicates?|twice|already (booked|exists)|same order|repeat(s|ed)? of|double|doppelt)\b"),
]

# One-sentence remediation per category, used by the built-in classifier.
REMEDIATIONS: dict[str, str] = {
    "ADDRESS": "Check the address fields against the customer's address book before confirming.",
    "CUSTOMS": "Collect the missing customs papers from the shipper before release.",
    "WEIGHT_DIMS": "Re-measure the shipment at intake and correct the booked weight and size.",
    "SERVICE_CODE": "Require a valid service level on the booking form.",
    "DUPLICATE": "Compare with the shipper's open orders and merge any copy.",
    "SCHEDULING": "Offer the next free pickup slot to the shipper.",
    "HAZMAT": "Hold the booking until the dangerous goods declaration is on file.",
    "OTHER": "Send the booking to the service desk for a manual check.",
}


def has_text(c: Column) -> Column:
    """Not NULL and at least one character long; whitespace counts."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def defect_candidates(silver: DataFrame) -> DataFrame:
    """Bookings whose defect text should be classified: every row with a non-empty reason."""
    return silver.filter(has_text(F.col("defect_reason"))).select(
        "booking_id", "channel", "mode", "lane", "defect_reason"
    )

def rule_category(text: Column) -> Column:
    """Category by the first matching keyword rule, else OTHER."""
    lowered = F.lower(text)
    expr = None
    for category, pattern in KEYWORD_RULES:
        hit = lowered.rlike(pattern)
        expr = F.when(hit, category) if expr is None else expr.when(hit, category)
    return expr.otherwise("OTHER")


def rule_answer(text: Column) -> Column:
    """The built-in classifier's answer as JSON text ``{"category": ..., "remediation": ...}``."""
    category = rule_category(text)
    remediation = F.create_map(*[x for k, v in REMEDIATIONS.items() for x in (F.lit(k), F.lit(v))])[category]
    return F.to_json(F.struct(category.alias("category"), remediation.alias("remediation")))


Classifier = Callable[[pd.Series], pd.Series]


def _model_answers(classifier: Classifier) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = classifier(batch["defect_reason"])
            yield pd.DataFrame({"defect_reason": batch["defect_reason"], "classification": answers.values})

    return run


def classify_texts(texts: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Add ``classification`` (answer JSON) to a DataFrame of distinct ``defect_reason`` texts.

    Without a classifier the keyword rules answer, on the JVM. A caller's
    classifier (a function from a pandas Series of texts to a Series of JSON
    answers, such as a call to a hosted language model) runs in Arrow batches
    through ``mapInPandas``, the texts dealt out over all task slots. An error
    in it fails the job once Spark has retried the task, so no answer is lost unnoticed.
    """
    if classifier is None:
        return texts.withColumn("classification", rule_answer(F.col("defect_reason")))
    schema = StructType([StructField("defect_reason", StringType()), StructField("classification", StringType())])
    dealt = texts.select("defect_reason").repartition(texts.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInPandas(_model_answers(classifier), schema)


def distinct_texts(candidates: DataFrame) -> DataFrame:
    """The distinct defect texts of the candidates (a hot text folds per task before the shuffle)."""
    return candidates.select("defect_reason").distinct()


def attach_answers(candidates: DataFrame, answers: DataFrame) -> DataFrame:
    """Each candidate with the answer for its text (NULL when there is none)."""
    return candidates.join(answers, "defect_reason", "left").select(*candidates.columns, "classification")


def classify_defect_reasons(candidates: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Classify each candidate booking, calling the classifier once per distinct text.

    Texts are deduplicated with a shuffle, answered, then joined back on the
    text, so a text repeated across many bookings costs one call.
    """
    return attach_answers(candidates, classify_texts(distinct_texts(candidates), classifier))


def parse_answer(response: Column) -> Column:
    """Struct of ``category`` and ``remediation`` from a JSON answer.

    An object under ``result`` is read in place of the top level. NULL, text
    that isn't one complete JSON object, and fields that are missing or not strings give NULL.
    """
    # The parser ignores what follows a value. Read as the only item of a list, an object with text or another object after it fails.
    # JSON allows spaces, tabs and line breaks around it.
    is_object = response.rlike(r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z")
    items = F.try_parse_json(F.when(is_object, F.concat(F.lit("["), response, F.lit("]"))))
    answer = F.when(F.try_variant_get(items, "$[1]", "variant").isNull(), F.try_variant_get(items, "$[0]", "variant"))
    inner = F.try_variant_get(answer, "$.result", "variant")
    source = F.when(F.schema_of_variant(inner).startswith("OBJECT"), inner).otherwise(answer)

    def text(name: str) -> Column:
        is_text = F.schema_of_variant(F.try_variant_get(source, f"$.{name}", "variant")) == "STRING"
        return F.when(is_text, F.try_variant_get(source, f"$.{name}", "string"))

    return F.struct(text("category").alias("category"), text("remediation").alias("remediation"))


def flatten_classification(df: DataFrame, answer: str = "classification") -> DataFrame:
    """Replace the answer JSON with ``defect_category`` and ``remediation`` columns."""
    parsed = parse_answer(F.col(answer))
    return df.withColumns(
        {"defect_category": parsed["category"], "remediation": parsed["remediation"]}
    ).drop(answer)


def flatten_defect_answers(answers: DataFrame) -> DataFrame:
    """One row per stored classifier answer with its parsed category and remediation."""
    return flatten_classification(
        answers.select("answer_id", "booking_id", "defect_reason", "model", "requested_at", "response"), "response"
    )


def latest_answer_per_booking(flat: DataFrame) -> DataFrame:
    """The latest answer per booking id (with its ``requested_at``); ties go to the larger answer id."""
    newest = flat.groupBy("booking_id").agg(
        F.max(F.struct("requested_at", "answer_id", "defect_category")).alias("__a")
    )
    return newest.select(
        "booking_id",
        F.col("__a.defect_category").alias("defect_category"),
        F.col("__a.requested_at").alias("requested_at"),
    )


def defect_category_counts(flat: DataFrame, skip_null: bool = False) -> DataFrame:
    """Bookings per defect category (latest answer each), largest first.

    NULL (a failed or unreadable answer) is a category of its own unless
    ``skip_null`` leaves it out.
    """
    latest = latest_answer_per_booking(flat)
    if skip_null:
        latest = latest.filter(F.col("defect_category").isNotNull())
    return (
        latest
        .groupBy("defect_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("defect_category").asc_nulls_first())
    )


def defect_category_by_channel(flat: DataFrame, channels: DataFrame) -> DataFrame:
    """Bookings per defect category and current channel, largest first.

    ``channels`` maps booking ids to their current channel; bookings absent
    from it count under a NULL channel.
    """
    latest = latest_answer_per_booking(flat).drop("requested_at")
    channels = channels.select("booking_id", "channel")
    return (
        latest.join(channels, "booking_id", "left")
        .groupBy("defect_category", "channel")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("defect_category").asc_nulls_first(), F.col("channel").asc_nulls_first())
    )


def defect_category_drift(flat: DataFrame, channels: DataFrame) -> DataFrame:
    """Monthly share of each defect category within a channel, and its change from the previous month.

    Each booking counts once, under its latest answer and that answer's
    month. ``share`` is the category's share of the channel's answered
    bookings that month @4; ``change`` is the share minus the share in the
    channel's previous month with answers (NULL when the category was absent
    then, or for the first month) @4. The window runs over one row per
    month, so it stays small whatever the volume.
    """
    latest = latest_answer_per_booking(flat).withColumn("month", F.date_trunc("month", "requested_at"))
    joined = latest.join(channels.select("booking_id", "channel"), "booking_id", "left")
    counts = joined.groupBy("month", "channel", "defect_category").agg(F.count(F.lit(1)).alias("n"))
    per_month = Window.partitionBy("month", "channel")
    shares = counts.withColumn("total", F.sum("n").over(per_month))
    months = (
        shares.select(F.col("channel").alias("__mc"), F.col("month").alias("__mm"))
        .distinct()
        .withColumn("previous_month", F.lag("__mm").over(Window.partitionBy("__mc").orderBy("__mm")))
    )
    with_prev = shares.join(
        months, F.col("channel").eqNullSafe(F.col("__mc")) & (F.col("month") == F.col("__mm"))
    ).select("month", "channel", "defect_category", "n", "total", "previous_month")
    prev = shares.select(
        F.col("month").alias("previous_month"),
        F.col("channel").alias("__pc"),
        F.col("defect_category").alias("__pcat"),
        F.col("n").alias("__pn"),
        F.col("total").alias("__pt"),
    )
    cond = (
        (with_prev["previous_month"] == prev["previous_month"])
        & with_prev["channel"].eqNullSafe(prev["__pc"])
        & with_prev["defect_category"].eqNullSafe(prev["__pcat"])
    )
    both = with_prev.join(prev, cond, "left")
    # change = n/total - pn/pt, exact as one fraction
    change = half_up_quotient(
        F.col("n") * F.col("__pt") - F.col("__pn") * F.col("total"), F.col("total") * F.col("__pt"), 4
    )
    return both.select(
        "month",
        "channel",
        "defect_category",
        F.col("n").cast("bigint").alias("bookings"),
        half_up_quotient(F.col("n"), F.col("total"), 4).alias("share"),
        change.alias("change"),
    )


# The silver columns that the worklist is made from, besides the booking id.
WORKLIST_INPUTS = ["customer_id", "channel", "lane", "departure_ts", "defect_reason", "first_time_right", "cancelled"]


def correction_worklist(current: DataFrame, flat: DataFrame, now: datetime) -> DataFrame:
    """Current bookings that failed, aren't cancelled and depart after ``now``, soonest first, with the latest usable answer.

    ``flat`` holds parsed answers; those without a category don't count.
    """
    failed = current.where((F.col("departure_ts") > F.lit(now)) & ~F.col("first_time_right") & ~F.coalesce("cancelled", F.lit(False)))
    newest = F.max(F.struct("requested_at", "answer_id", "defect_category", "remediation"))
    answers = flat.where(F.col("defect_category").isNotNull()).groupBy("booking_id").agg(newest.alias("a"))
    columns = ["booking_id", "customer_id", "channel", "lane", "departure_ts", "defect_reason"]
    return failed.join(answers, "booking_id", "left").select(*columns, "a.defect_category", "a.remediation").orderBy("departure_ts", "booking_id")


# The completeness defect that each category of answers stands for.
CATEGORY_DEFECTS = {
    "CUSTOMS": "missing_customs_doc", "ADDRESS": "missing_address", "WEIGHT_DIMS": "wrong_weight", "SERVICE_CODE": "missing_service_code",
}


def classifier_audit(answers: DataFrame, primary_defects: DataFrame) -> DataFrame:
    """Per model, how many answers failed, can't be read, name no agreed category or are usable, and how many of the latter agree with the booking's flags.

    ``answers`` are the stored ones with their ``response``. Bookings whose records name several defects, or ``other``, aren't compared.
    """
    parsed = answers.select("model", "booking_id", F.col("response").isNull().alias("failed"), parse_answer(F.col("response"))["category"].alias("category"))
    one = primary_defects.groupBy("booking_id").agg(F.min("primary_defect").alias("defect"), F.max("primary_defect").alias("other"))
    one = one.where("defect = other AND defect <> 'other'").drop("other")
    rows = parsed.join(one, "booking_id", "left")
    usable = F.coalesce(F.col("category").isin(*CATEGORY_DEFECTS, "DUPLICATE", "SCHEDULING", "HAZMAT", "OTHER"), F.lit(False))
    checked = usable & F.col("defect").isNotNull()
    meant = F.create_map(*[F.lit(x) for pair in CATEGORY_DEFECTS.items() for x in pair])[F.col("category")]
    counts = rows.groupBy("model").agg(
        F.count("*").alias("answers"), F.count_if("failed").alias("failed"), F.count_if(~F.col("failed") & F.col("category").isNull()).alias("unreadable"),
        F.count_if(F.col("category").isNotNull() & ~usable).alias("off_list"), F.count_if(usable).alias("usable"),
        F.count_if(checked).alias("checked"), F.count_if(checked & (meant == F.col("defect"))).alias("agreed"),
    )
    return counts.withColumn("agreement", F.try_divide("agreed", "checked"))
