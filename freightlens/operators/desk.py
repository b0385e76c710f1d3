"""Lists for the booking desk: likely double bookings, load still to come, customers to move to electronic booking, fields that get corrected."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.clean import clean_bookings
from freightlens.operators.forecast import MODES
from freightlens.schema import LANDING_COLUMNS, SILVER_COLUMNS


def latest_landing(records: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """The distinct silver rows of each booking's last landing, with ``first_landed``. Rows move once, by booking id.

    With ``columns``, only these are read and moved, and rows that are equal in them count as one.
    """
    booking = Window.partitionBy("booking_id")
    silver = clean_bookings(records, keep=["landed_at"])
    dated = silver.withColumns({"first_landed": F.min("landed_at").over(booking), "last_landed": F.max("landed_at").over(booking)})
    return dated.where("landed_at = last_landed").select(*columns, "first_landed").distinct()


# What bookings are compared by to find those made twice.
COMPARED = ["booking_id", "customer_id", "lane", "mode", "booking_ts", "weight_kg", "cancelled"]


def double_bookings(latest: DataFrame, hours: int = 24, tenths: int = 9) -> DataFrame:
    """Bookings that seem to repeat an earlier one of the same customer, lane and mode, with the latest such one.

    The earlier one came at most ``hours`` before, and the lighter of the two weighs at least ``tenths`` tenths of the heavier.
    Rows meet in cells of time and weight, so a large customer isn't compared as a whole. A cell is three times as wide
    as a pair can be apart, so most rows look into one or two of them.
    """
    span = hours * 3600 * 1_000_000
    rows = latest.where(~F.coalesce("cancelled", F.lit(False)) & (F.col("weight_kg") > 0) & F.col("booking_ts").isNotNull()).select(
        "customer_id", "lane", "mode", "booking_id", "weight_kg", F.unix_micros("booking_ts").alias("at"),
    )
    # Weights of a pair are less than one step apart.
    step = F.log("weight_kg") / F.log(F.lit(10 / tenths)) / 1.01

    def time_cell(at: Column) -> Column:
        return F.floor(at / (3 * span))

    def cells(*values: Column) -> Column:
        return F.explode(F.array_distinct(F.array(*values)))

    keys = ["customer_id", "lane", "mode", "time_cell", "weight_cell"]
    earlier = rows.withColumns({"time_cell": time_cell(F.col("at")), "weight_cell": F.floor(step / 3)})
    earlier = earlier.select(*keys, *[F.col(c).alias(f"earlier_{c}") for c in ("booking_id", "weight_kg", "at")])
    near = rows.withColumn("time_cell", cells(time_cell(F.col("at")), time_cell(F.col("at") - span)))
    near = near.withColumn("weight_cell", cells(F.floor((step - 1) / 3), F.floor((step + 1) / 3)))
    before = (F.col("earlier_at") < F.col("at")) | (F.col("earlier_at") == F.col("at")) & (F.col("earlier_booking_id") < F.col("booking_id"))
    weight, earlier_weight = (F.col(c).try_cast("decimal(38,12)") for c in ("weight_kg", "earlier_weight_kg"))
    alike = F.least(weight, earlier_weight) * 10 >= F.greatest(weight, earlier_weight) * tenths
    pairs = near.join(earlier, keys).where(
        (F.col("booking_id") != F.col("earlier_booking_id")) & before & (F.col("at") - F.col("earlier_at") <= span) & alike
    )
    pairs = pairs.withColumn("earlier_booking_ts", F.timestamp_micros("earlier_at"))
    last = F.max(F.struct("earlier_booking_ts", "earlier_booking_id")).alias("e")
    return pairs.groupBy("booking_id").agg(last).select("booking_id", "e.earlier_booking_id", "e.earlier_booking_ts")


def load_outlook(latest: DataFrame, today: date, days: int = 14, weeks: int = 8) -> DataFrame:
    """Booked load per mode on each departure date from ``today`` on, and the load that usually still comes in.

    The latter is the mean, over ``weeks`` past dates of the same weekday, of the load booked later than as long before departure as now.
    """
    spark, midnight = latest.sparkSession, F.to_timestamp(F.to_date("departure_ts"))
    # A row came in late for all outlooks of at least so many days before its departure date.
    late_from = F.floor((F.unix_micros(midnight) - F.unix_micros("first_landed")) / 86_400_000_000) + 1
    rows = latest.where(F.col("mode").isin(*MODES) & ~F.coalesce("cancelled", F.lit(False)) & F.col("departure_ts").isNotNull())
    load = F.sum(F.coalesce("booked_capacity", F.lit(0.0)))
    sums = rows.groupBy(F.to_date("departure_ts").alias("day"), "mode", late_from.alias("late_from")).agg(F.count("*").alias("n"), load.alias("load"))
    grid = spark.range(days).select(F.col("id").cast("int").alias("days_ahead"), F.explode(F.array(*map(F.lit, MODES))).alias("mode"))
    grid = grid.withColumn("departure_date", F.date_add(F.lit(today), F.col("days_ahead")))
    booked = sums.groupBy(F.col("day").alias("departure_date"), "mode").agg(F.sum("n").alias("bookings"), F.sum("load").alias("booked_load"))
    weeks_back = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda i: i + F.ceil(F.col("days_ahead") / 7))
    past = grid.select("departure_date", "mode", "days_ahead", F.explode(weeks_back).alias("back"))
    past = past.withColumn("day", F.date_sub("departure_date", (7 * F.col("back")).cast("int")))
    late = past.join(sums.drop("n"), ["day", "mode"]).where(F.col("late_from") <= F.col("days_ahead"))
    late = late.groupBy("departure_date", "mode").agg((F.sum("load") / weeks).alias("later_load"))
    both = grid.join(booked, ["departure_date", "mode"], "left").join(late, ["departure_date", "mode"], "left").fillna(0, ["bookings", "booked_load", "later_load"])
    return both.select("departure_date", "mode", "days_ahead", "bookings", "booked_load", "later_load", (F.col("booked_load") + F.col("later_load")).alias("expected_load"))


def onboarding_targets(silver: DataFrame) -> DataFrame:
    """Customers by the corrections that electronic booking would save, largest first.

    Manual bookings are held against electronic ones of the same mode, customer type and
    international flag. Where there are none of these, manual bookings are left out.
    """
    groups = ["mode", "customer_type", "is_international"]
    failed = F.count_if(~F.col("first_time_right"))
    known = silver.where(F.col("first_time_right").isNotNull())
    manual = known.where(~F.col("is_electronic") & F.col("customer_id").isNotNull()).groupBy("customer_id", *groups).agg(F.count("*").alias("n"), failed.alias("f"))
    rates = known.where("is_electronic").groupBy(*[F.col(g).alias(f"e_{g}") for g in groups]).agg((failed / F.count("*")).alias("rate"))
    same: Column = F.lit(True)
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"e_{g}"))
    found = manual.join(rates, same).groupBy("customer_id").agg(
        F.sum("n").alias("manual_bookings"), F.sum("f").alias("corrections"), F.sum(F.col("n") * F.col("rate")).alias("expected_corrections")
    )
    return found.orderBy(F.desc(F.col("corrections") - F.col("expected_corrections")))


def corrected_fields(records: DataFrame) -> DataFrame:
    """Per channel of a booking's first landing and field: resends, and how many of them changed or first filled the field.

    A landing's distinct values of a field are compared with those of the landing before. Bookings that
    landed once have none; they are found by id and time alone, and their records are neither sorted nor grouped.
    """
    fields = [c for c in LANDING_COLUMNS if c != "booking_id"]
    resent = records.groupBy("booking_id").agg(F.min("landed_at").alias("least"), F.max("landed_at").alias("last")).where("least < last")
    silver = clean_bookings(records, keep=["landed_at"]).join(resent.select("booking_id").hint("shuffle_hash"), "booking_id", "left_semi")
    values = [F.sort_array(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in fields]
    landings = silver.groupBy("booking_id", "landed_at").agg(*values, F.min("channel").alias("least_channel"))
    booking = Window.partitionBy("booking_id").orderBy("landed_at")
    first = F.first("least_channel").over(booking).alias("first_channel")
    before = [F.lag(c).over(booking).alias(f"before_{c}") for c in fields]
    resends = landings.select(*fields, first, F.row_number().over(booking).alias("number"), *before).where("number > 1")
    counts = []
    for c in fields:
        changed = F.col(c) != F.col(f"before_{c}")
        empty = (F.size(f"before_{c}") == 1) & F.col(f"before_{c}")[0]["v"].isNull()
        counts.append(F.struct(F.lit(c).alias("field"), F.count_if(changed).alias("changed"), F.count_if(changed & empty).alias("filled")))
    by_channel = resends.groupBy(F.col("first_channel").alias("channel")).agg(F.count("*").alias("resends"), F.array(*counts).alias("fields"))
    return by_channel.select("channel", "resends", F.explode("fields").alias("f")).select("channel", "f.field", "resends", "f.changed", "f.filled")
