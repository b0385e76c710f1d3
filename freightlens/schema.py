"""Schemas and vocabularies of the booking data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 30 fields of a landed booking record, in landing order, with their landing types.
LANDING_FIELDS: list[tuple[str, object]] = [
    ("booking_id", StringType()),
    ("booking_ts", StringType()),
    ("departure_ts", StringType()),
    ("lead_time_days", DoubleType()),
    ("mode", StringType()),
    ("channel", StringType()),
    ("customer_id", StringType()),
    ("customer_type", StringType()),
    ("origin_hub", StringType()),
    ("origin_country", StringType()),
    ("destination_hub", StringType()),
    ("destination_country", StringType()),
    ("is_international", BooleanType()),
    ("service_code", StringType()),
    ("weight_kg", DoubleType()),
    ("volume_m3", DoubleType()),
    ("teu", DoubleType()),
    ("ldm", DoubleType()),
    ("chargeable_kg", DoubleType()),
    ("booked_capacity", DoubleType()),
    ("available_capacity", DoubleType()),
    ("first_time_right", BooleanType()),
    ("missing_address", BooleanType()),
    ("missing_customs_doc", BooleanType()),
    ("wrong_weight", BooleanType()),
    ("missing_service_code", BooleanType()),
    ("amendment_count", LongType()),
    ("cancelled", BooleanType()),
    ("no_show", BooleanType()),
    ("defect_reason", StringType()),
]

LANDING_COLUMNS = [name for name, _ in LANDING_FIELDS]

LANDING_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in LANDING_FIELDS])

DEFECT_FLAGS = ["missing_address", "missing_customs_doc", "wrong_weight", "missing_service_code"]

# Channels that count as automated (electronic) intake.
ELECTRONIC_CHANNELS = ("API", "EDI")

# Transport modes and their capacity units: TEU for ocean, loading metres for road, chargeable kg for air.
MODES = ("AIR", "OCEAN", "ROAD")

SILVER_COLUMNS = [
    "booking_id", "booking_ts", "departure_ts", "lead_time_days", "mode", "channel", "is_electronic",
    "customer_id", "customer_type", "origin_hub", "origin_country", "destination_hub",
    "destination_country", "lane", "is_international", "service_code", "weight_kg", "volume_m3",
    "teu", "ldm", "chargeable_kg", "booked_capacity", "available_capacity", "capacity_utilization",
    "first_time_right", "missing_address", "missing_customs_doc", "wrong_weight",
    "missing_service_code", "defect_count", "amendment_count", "cancelled", "no_show",
    "defect_reason", "booking_date", "booking_week", "booking_month",
]

SERVING_COLUMNS = [
    "booking_id", "booking_ts", "mode", "channel", "is_electronic", "customer_type", "lane",
    "is_international", "weight_kg", "capacity_utilization", "lead_time_days", "first_time_right",
    "amendment_count", "no_show",
]

# Defect categories a classifier may assign to a defect text.
DEFECT_CATEGORIES = (
    "ADDRESS", "CUSTOMS", "WEIGHT_DIMS", "SERVICE_CODE", "DUPLICATE", "SCHEDULING", "HAZMAT", "OTHER",
)
