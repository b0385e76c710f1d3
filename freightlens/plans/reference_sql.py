"""Reference SQL (DuckDB dialect) stating what the booking jobs return.

Each constant is an independent statement of one job's result over the
input tables registered as views under their own names (``booking_records``,
``hubs``, ``served_bookings``, ``kpi_board``, ``defect_answers``). The test
suite runs them in DuckDB and compares with the Spark jobs. Rounded measures
are computed with integer arithmetic, half away from zero, from exact
decimal sums, as the jobs do.
"""

from __future__ import annotations

_E = 10**12  # scale that turns a DECIMAL(38,12) into a whole number


def _ratio(num: str, den: str, digits: int) -> str:
    """Half-up quotient of two whole-number expressions; NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs({num})::HUGEINT * {2 * 10**digits} + ({den})::HUGEINT)"
        f" // (2 * ({den})::HUGEINT)) / {10**digits}.0 END)"
    )


def _rate(flag: str, digits: int | None) -> str:
    if digits is None:
        return f"(CASE WHEN count({flag}) > 0 THEN count_if({flag})::DOUBLE / count({flag}) END)"
    return _ratio(f"count_if({flag})", f"count({flag})", digits)


def _mean(x: str, digits: int | None) -> str:
    s = f"sum(({x})::DECIMAL(38,12))"
    if digits is None:
        return f"(CASE WHEN count({x}) > 0 THEN {s}::DOUBLE / count({x}) END)"
    return _ratio(f"(({s}) * {_E})::HUGEINT", f"count({x}) * {_E}", digits)


def _total(x: str, digits: int) -> str:
    return f"round(sum(({x})::DECIMAL(38,12)), {digits})::DOUBLE"


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" THEN try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
    )


def _utilization() -> str:
    b = f"((booked_capacity::DECIMAL(38,12)) * {_E})::HUGEINT"
    a = f"((available_capacity::DECIMAL(38,12)) * {_E})::HUGEINT"
    return f"CASE WHEN available_capacity > 0 THEN {_ratio(b, a, 4)} END"


BOOKINGS_CLEAN_SQL = f"""
SELECT booking_id, booking_ts, departure_ts, lead_time_days, mode, channel,
  coalesce(channel IN ('API', 'EDI'), false) AS is_electronic,
  customer_id, customer_type, origin_hub, origin_country, destination_hub, destination_country,
  origin_hub || '-' || destination_hub AS lane, is_international, service_code,
  weight_kg, volume_m3, teu, ldm, chargeable_kg, booked_capacity, available_capacity,
  {_utilization()} AS capacity_utilization,
  first_time_right, missing_address, missing_customs_doc, wrong_weight, missing_service_code,
  missing_address::INT + missing_customs_doc::INT + wrong_weight::INT + missing_service_code::INT AS defect_count,
  amendment_count::INT AS amendment_count, cancelled, no_show, defect_reason,
  booking_ts::DATE AS booking_date, date_trunc('week', booking_ts) AS booking_week,
  date_trunc('month', booking_ts) AS booking_month
FROM (
  SELECT * REPLACE ({_ts('booking_ts')} AS booking_ts, {_ts('departure_ts')} AS departure_ts)
  FROM booking_records WHERE booking_id IS NOT NULL
)
"""


def _on_silver(body: str) -> str:
    body = body.strip()
    if body.startswith("WITH "):
        return f"WITH bookings_clean AS ({BOOKINGS_CLEAN_SQL}),\n{body[len('WITH '):]}"
    return f"WITH bookings_clean AS ({BOOKINGS_CLEAN_SQL})\n{body}"


EXPECTATION_REPORT_SQL = f"""
WITH r AS (
  SELECT booking_id IS NOT NULL AS valid_booking_id,
    coalesce(({_ts('departure_ts')}) >= ({_ts('booking_ts')}), false) AS valid_timestamps,
    coalesce(weight_kg >= 0, false) AS non_negative_weight
  FROM booking_records
)
SELECT 'valid_booking_id' AS rule, 'drop' AS action, count_if(valid_booking_id)::BIGINT AS passed,
  count_if(NOT valid_booking_id)::BIGINT AS failed FROM r
UNION ALL
SELECT 'valid_timestamps', 'keep', count_if(valid_timestamps)::BIGINT, count_if(NOT valid_timestamps)::BIGINT FROM r
UNION ALL
SELECT 'non_negative_weight', 'keep', count_if(non_negative_weight)::BIGINT, count_if(NOT non_negative_weight)::BIGINT FROM r
"""

_VOLUME_DAILY_BODY = f"""
SELECT booking_date, mode, count(*)::BIGINT AS bookings,
  {_total('weight_kg', 1)} AS total_weight_kg, {_total('volume_m3', 2)} AS total_volume_m3,
  {_mean('capacity_utilization', 4)} AS avg_capacity_utilization, {_mean('lead_time_days', 2)} AS avg_lead_time_days
FROM bookings_clean GROUP BY booking_date, mode
"""
VOLUME_DAILY_BY_MODE_SQL = _on_silver(_VOLUME_DAILY_BODY)

_LANE_BODY = f"""
SELECT lane, origin_hub, destination_hub, mode, count(*)::BIGINT AS bookings,
  count(DISTINCT customer_id)::BIGINT AS distinct_customers, {_total('weight_kg', 1)} AS total_weight_kg,
  {_rate('first_time_right', 4)} AS ftr_rate, {_mean('lead_time_days', 2)} AS avg_lead_time_days
FROM bookings_clean GROUP BY lane, origin_hub, destination_hub, mode
"""
LANE_CONCENTRATION_SQL = _on_silver(_LANE_BODY)

_VELOCITY_BODY = f"""
SELECT booking_week, lead_bucket, count(*)::BIGINT AS bookings, {_mean('lead_time_days', 2)} AS avg_lead_time_days
FROM (SELECT *, CASE WHEN lead_time_days < 1 THEN '0_same_day' WHEN lead_time_days < 3 THEN '1_1-3_days'
        WHEN lead_time_days < 7 THEN '2_3-7_days' WHEN lead_time_days < 14 THEN '3_1-2_weeks'
        ELSE '4_2wk_plus' END AS lead_bucket FROM bookings_clean)
GROUP BY booking_week, lead_bucket
"""
BOOKING_VELOCITY_SQL = _on_silver(_VELOCITY_BODY)

QUALITY_BY_CHANNEL_SQL = _on_silver(f"""
SELECT channel, is_electronic, count(*)::BIGINT AS bookings, {_rate('first_time_right', 4)} AS ftr_rate,
  {_mean('defect_count', 3)} AS avg_defects_per_booking, {_rate('amendment_count > 0', 4)} AS amendment_rate,
  {_rate('cancelled', 4)} AS cancel_rate, {_rate('no_show', 4)} AS no_show_rate
FROM bookings_clean GROUP BY channel, is_electronic
""")

_COMPLETENESS_BODY = f"""
SELECT channel, count(*)::BIGINT AS bookings, {_rate('missing_address', 4)} AS rate_missing_address,
  {_rate('missing_customs_doc', 4)} AS rate_missing_customs_doc, {_rate('wrong_weight', 4)} AS rate_wrong_weight,
  {_rate('missing_service_code', 4)} AS rate_missing_service_code
FROM bookings_clean GROUP BY channel
"""
COMPLETENESS_BREAKDOWN_SQL = _on_silver(_COMPLETENESS_BODY)

_MONTHLY_BODY = f"""
SELECT booking_month, count(*)::BIGINT AS bookings, {_rate('first_time_right', 4)} AS ftr_rate,
  {_rate('is_electronic', 4)} AS electronic_share, {_mean('defect_count', 3)} AS avg_defects_per_booking,
  {_rate('no_show', 4)} AS no_show_rate
FROM bookings_clean GROUP BY booking_month
"""
QUALITY_MONTHLY_TREND_SQL = _on_silver(_MONTHLY_BODY)

VELOCITY_MIX_SQL = _on_silver(f"""
SELECT lead_bucket, sum(bookings)::BIGINT AS bookings FROM ({_VELOCITY_BODY}) GROUP BY lead_bucket
""")

MONTHLY_VOLUME_BY_MODE_SQL = _on_silver(f"""
SELECT date_trunc('month', booking_date)::TIMESTAMP AS booking_month, mode, sum(bookings)::BIGINT AS bookings
FROM ({_VOLUME_DAILY_BODY}) GROUP BY 1, 2
""")

UTILIZATION_BY_MODE_SQL = _on_silver(f"""
SELECT mode, {_mean('avg_capacity_utilization', 4)} AS avg_cap_util, {_mean('avg_lead_time_days', 2)} AS avg_lead,
  sum(bookings)::BIGINT AS bookings
FROM ({_VOLUME_DAILY_BODY}) GROUP BY mode
""")

KPI_SUMMARY_SQL = _on_silver(f"""
SELECT count(*)::BIGINT AS bookings, {_rate('first_time_right', 4)} AS ftr_rate,
  {_rate('is_electronic', 4)} AS automation_share, {_rate('no_show', 4)} AS no_show_rate,
  {_rate('amendment_count > 0', 4)} AS amendment_rate, {_mean('lead_time_days', 2)} AS avg_lead_time_days
FROM bookings_clean
""")

VOLUME_SUMMARY_SQL = _on_silver(f"""
SELECT count(*)::BIGINT AS bookings, {_total('weight_kg', 0)} AS total_weight_kg,
  {_mean('lead_time_days', 2)} AS avg_lead_time
FROM bookings_clean
""")

FTR_BY_CHANNEL_SQL = _on_silver(f"""
SELECT channel, {_rate('first_time_right', 4)} AS ftr_rate, count(*)::BIGINT AS bookings
FROM bookings_clean GROUP BY channel ORDER BY ftr_rate DESC NULLS LAST, channel ASC NULLS FIRST
""")

LEAD_TIME_BY_MODE_SQL = _on_silver("""
SELECT mode, avg(lead_time_days) AS avg_lead_time_days
FROM bookings_clean WHERE mode IS NOT NULL AND lead_time_days IS NOT NULL GROUP BY mode
""")

PROFILE_BOOKINGS_SQL = _on_silver(f"""
SELECT count(*)::BIGINT AS rows, min(booking_ts) AS first_booking_ts, max(booking_ts) AS last_booking_ts,
  {_rate('first_time_right', 3)} AS ftr_rate, {_rate('amendment_count > 0', 3)} AS amendment_rate,
  {_rate('cancelled', 3)} AS cancel_rate, {_rate('no_show', 3)} AS no_show_rate,
  {_rate('coalesce(length(defect_reason) > 0, false)', 3)} AS has_reason_rate
FROM bookings_clean
""")

CATEGORY_MIX_SQL = _on_silver(f"""
WITH c AS (
  SELECT 'channel' AS dimension, channel AS value, count(*)::BIGINT AS bookings FROM bookings_clean GROUP BY channel
  UNION ALL
  SELECT 'mode', mode, count(*)::BIGINT FROM bookings_clean GROUP BY mode
)
SELECT dimension, value, bookings, {_ratio('bookings', 'sum(bookings) OVER (PARTITION BY dimension)', 3)} AS share FROM c
""")

TOP_LANE_MODES_SQL = _on_silver(f"""
SELECT lane, mode, bookings, total_weight_kg, ftr_rate, avg_lead_time_days FROM ({_LANE_BODY})
ORDER BY bookings DESC, lane ASC NULLS FIRST, mode ASC NULLS FIRST LIMIT 15
""")

TOP_LANES_SQL = _on_silver(f"""
SELECT lane, sum(bookings)::BIGINT AS bookings, {_total('total_weight_kg', 0)} AS total_weight_kg
FROM ({_LANE_BODY}) GROUP BY lane ORDER BY bookings DESC, lane ASC NULLS FIRST LIMIT 12
""")

MONTHLY_SERIES_SQL = _on_silver(f"""
SELECT metric, booking_month, value FROM (
  SELECT 'electronic_share' AS metric, booking_month, electronic_share AS value FROM ({_MONTHLY_BODY})
  UNION ALL
  SELECT 'no_show_rate', booking_month, no_show_rate FROM ({_MONTHLY_BODY})
) WHERE booking_month IS NOT NULL AND value IS NOT NULL ORDER BY metric, booking_month
""")

KPI_SNAPSHOT_SQL = _on_silver(f"""
SELECT 'ftr_rate' AS metric, {_rate('first_time_right', None)} AS value FROM bookings_clean
UNION ALL SELECT 'automation_share', {_rate('is_electronic', None)} FROM bookings_clean
UNION ALL SELECT 'no_show_rate', {_rate('no_show', None)} FROM bookings_clean
UNION ALL SELECT 'amendment_rate', {_rate('amendment_count > 0', None)} FROM bookings_clean
UNION ALL SELECT 'avg_lead_time_days', avg(lead_time_days) FROM bookings_clean
""")

TOP_DEFECT_BY_CHANNEL_SQL = _on_silver(f"""
WITH c AS ({_COMPLETENESS_BODY}),
l AS (
  SELECT channel, 'rate_missing_address' AS defect, rate_missing_address AS rate, 0 AS o FROM c
  UNION ALL SELECT channel, 'rate_missing_customs_doc', rate_missing_customs_doc, 1 FROM c
  UNION ALL SELECT channel, 'rate_wrong_weight', rate_wrong_weight, 2 FROM c
  UNION ALL SELECT channel, 'rate_missing_service_code', rate_missing_service_code, 3 FROM c
)
SELECT channel, defect, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY rate DESC, o) AS rk FROM l WHERE rate IS NOT NULL
) WHERE rk = 1
""")

_HEADLINE = f"""count(*)::BIGINT AS bookings, {_rate('first_time_right', 4)} AS ftr_rate,
  {_rate('is_electronic', 4)} AS automation_share, {_rate('amendment_count > 0', 4)} AS amendment_rate,
  {_rate('no_show', 4)} AS no_show_rate, {_mean('lead_time_days', 2)} AS avg_lead_time_days"""

WEEKLY_KPIS_BY_CUSTOMER_TYPE_SQL = _on_silver(f"""
SELECT booking_week, customer_type, {_HEADLINE} FROM bookings_clean GROUP BY booking_week, customer_type
""")

KPIS_BY_CUSTOMER_SQL = _on_silver(f"""
WITH k AS (SELECT customer_id, {_HEADLINE} FROM bookings_clean GROUP BY customer_id)
SELECT *, {_ratio('bookings', '(SELECT count(*) FROM bookings_clean)', 4)} AS share_of_bookings FROM k
""")

CUSTOMER_CONCENTRATION_BY_LANE_SQL = _on_silver(f"""
WITH p AS (
  SELECT lane, customer_id, count(*) AS n FROM bookings_clean
  WHERE lane IS NOT NULL AND customer_id IS NOT NULL GROUP BY lane, customer_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lane ORDER BY n DESC, customer_id) AS rk,
    sum(n) OVER (PARTITION BY lane) AS bookings, count(*) OVER (PARTITION BY lane) AS customers FROM p
)
SELECT lane, bookings::BIGINT AS bookings, customers::BIGINT AS customers, customer_id AS top_customer_id,
  {_ratio('n', 'bookings', 4)} AS top_customer_share FROM r WHERE rk = 1
""")

OVERBOOKING_BY_MODE_SQL = _on_silver(f"""
SELECT mode, count(*)::BIGINT AS bookings, count(capacity_utilization)::BIGINT AS with_utilization,
  count_if(capacity_utilization > 1)::BIGINT AS overbooked,
  {_ratio('count_if(capacity_utilization > 1)', 'count(capacity_utilization)', 4)} AS overbooked_share,
  max(capacity_utilization) AS max_utilization
FROM bookings_clean GROUP BY mode
""")

_LANDING = [
    "booking_id", "booking_ts", "departure_ts", "lead_time_days", "mode", "channel", "customer_id",
    "customer_type", "origin_hub", "origin_country", "destination_hub", "destination_country",
    "is_international", "service_code", "weight_kg", "volume_m3", "teu", "ldm", "chargeable_kg",
    "booked_capacity", "available_capacity", "first_time_right", "missing_address", "missing_customs_doc",
    "wrong_weight", "missing_service_code", "amendment_count", "cancelled", "no_show", "defect_reason",
]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS rows, "
    f"{_ratio(f'count_if({c} IS NULL)', 'count(*)', 4)} AS null_share FROM booking_records"
    for c in _LANDING
)

LANDING_FILE_AUDIT_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM booking_records GROUP BY ALL)
SELECT source_file, max(landed_at) AS landed_at, sum(n)::BIGINT AS records,
  sum(CASE WHEN booking_id IS NULL THEN n ELSE 0 END)::BIGINT AS null_ids,
  (sum(n) - count(*))::BIGINT AS repeated_rows, count(DISTINCT booking_id)::BIGINT AS distinct_ids,
  sum(CASE WHEN ({_ts('booking_ts')}) IS NULL THEN n ELSE 0 END)::BIGINT AS unreadable_ts,
  min({_ts('booking_ts')}) AS min_booking_ts, max({_ts('booking_ts')}) AS max_booking_ts
FROM d GROUP BY source_file
"""

DUPLICATE_BOOKING_REPORT_SQL = f"""
WITH r AS (SELECT * FROM booking_records WHERE booking_id IS NOT NULL),
v AS (SELECT booking_id, count(*) AS versions FROM (SELECT DISTINCT {', '.join(_LANDING)} FROM r) GROUP BY booking_id)
SELECT r.booking_id, count(*)::BIGINT AS records, any_value(v.versions)::BIGINT AS versions,
  count(DISTINCT source_file)::BIGINT AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM r JOIN v USING (booking_id) GROUP BY r.booking_id HAVING count(*) > 1
"""

ENRICH_HUBS_SQL = _on_silver("""
SELECT s.booking_id, s.origin_hub, s.destination_hub, o.country AS hub_origin_country,
  d.country AS hub_destination_country, o.country <> d.country AS hub_is_international,
  s.is_international = (o.country <> d.country) AS flag_agrees
FROM bookings_clean s LEFT JOIN hubs o ON s.origin_hub = o.hub LEFT JOIN hubs d ON s.destination_hub = d.hub
""")

PRIMARY_DEFECT_SQL = _on_silver("""
SELECT booking_id, channel, CASE WHEN missing_customs_doc THEN 'missing_customs_doc'
  WHEN missing_address THEN 'missing_address' WHEN wrong_weight THEN 'wrong_weight'
  WHEN missing_service_code THEN 'missing_service_code' ELSE 'other' END AS primary_defect
FROM bookings_clean WHERE first_time_right = false
""")


def _units() -> str:
    vol = f"((volume_m3::DECIMAL(38,12)) * {_E})::HUGEINT"
    air = "greatest(weight_kg::DECIMAL(38,12), volume_m3::DECIMAL(38,12) * 167)"
    air_known = f"CASE WHEN weight_kg IS NOT NULL AND volume_m3 IS NOT NULL THEN {air} END"
    return f"""
  CASE WHEN mode = 'OCEAN' THEN {_ratio(vol, str(33 * _E), 4)} ELSE 0.0 END AS r_teu,
  CASE WHEN mode = 'ROAD' THEN {_ratio(vol, str(176 * 10**10), 3)} ELSE 0.0 END AS r_ldm,
  CASE WHEN mode = 'AIR' THEN round({air_known}, 2)::DOUBLE ELSE 0.0 END AS r_chargeable_kg,
  CASE WHEN mode = 'OCEAN' THEN {_ratio(vol, str(33 * _E), 4)} WHEN mode = 'ROAD' THEN {_ratio(vol, str(176 * 10**10), 3)}
    WHEN mode = 'AIR' THEN round({air_known}, 4)::DOUBLE END AS r_booked_capacity"""


FREIGHT_UNIT_AUDIT_SQL = _on_silver(f"""
SELECT booking_id, mode, r_teu AS teu, r_ldm AS ldm, r_chargeable_kg AS chargeable_kg, r_booked_capacity AS booked_capacity,
  CASE WHEN r_teu IS NULL OR r_ldm IS NULL OR r_chargeable_kg IS NULL OR r_booked_capacity IS NULL
    OR teu IS NULL OR ldm IS NULL OR chargeable_kg IS NULL OR booked_capacity IS NULL THEN NULL
    ELSE r_teu = teu AND r_ldm = ldm AND r_chargeable_kg = chargeable_kg AND r_booked_capacity = booked_capacity END AS agrees
FROM (SELECT *, {_units()} FROM bookings_clean WHERE mode IN ('AIR', 'OCEAN', 'ROAD'))
""")

_SERVING_BODY = """
SELECT booking_id, booking_ts, mode, channel, is_electronic, customer_type, lane, is_international,
  coalesce(weight_kg, 0.0) AS weight_kg, coalesce(capacity_utilization, 0.0) AS capacity_utilization,
  coalesce(lead_time_days, 0.0) AS lead_time_days, first_time_right, coalesce(amendment_count, 0) AS amendment_count, no_show
FROM bookings_clean
"""
SERVING_PROJECTION_SQL = _on_silver(_SERVING_BODY)

SERVED_FTR_BY_CHANNEL_SQL = f"""
SELECT channel, count(*)::BIGINT AS n, {_rate('first_time_right', 3)} AS ftr
FROM served_bookings GROUP BY channel ORDER BY n DESC, channel ASC NULLS FIRST
"""

SERVED_LATEST_LOOKUP_SQL = """
SELECT booking_id, channel, mode, lane, first_time_right FROM served_bookings
ORDER BY booking_ts DESC, booking_id LIMIT 5
"""

KPI_BOARD_READBACK_SQL = """
SELECT metric, round(value::DECIMAL(38,12), 4)::DOUBLE AS value, updated_at FROM kpi_board ORDER BY metric
"""

DEFECT_CANDIDATES_SQL = _on_silver("""
SELECT booking_id, channel, mode, lane, defect_reason FROM bookings_clean
WHERE defect_reason IS NOT NULL AND length(defect_reason) > 0
""")

CORRECTION_FEATURES_SQL = _on_silver("""
SELECT booking_id, mode, channel, customer_type, origin_hub, destination_hub, service_code,
  coalesce(lead_time_days, 0.0) AS lead_time_days, coalesce(weight_kg, 0.0) AS weight_kg,
  coalesce(volume_m3, 0.0) AS volume_m3, coalesce(capacity_utilization, 0.0) AS capacity_utilization,
  CASE WHEN is_international THEN 1 ELSE 0 END AS is_international,
  CASE WHEN first_time_right THEN 0 ELSE 1 END AS needs_correction
FROM bookings_clean WHERE first_time_right IS NOT NULL
""")

LANE_WEEKLY_TREND_SQL = _on_silver(f"""
SELECT booking_week, lane, count(*)::BIGINT AS bookings, {_total('weight_kg', 1)} AS total_weight_kg,
  {_rate('first_time_right', 4)} AS ftr_rate, {_mean('lead_time_days', 2)} AS avg_lead_time_days
FROM bookings_clean GROUP BY booking_week, lane
""")

PRIMARY_DEFECT_BY_CHANNEL_SQL = _on_silver(f"""
WITH p AS (
  SELECT channel, CASE WHEN missing_customs_doc THEN 'missing_customs_doc'
    WHEN missing_address THEN 'missing_address' WHEN wrong_weight THEN 'wrong_weight'
    WHEN missing_service_code THEN 'missing_service_code' ELSE 'other' END AS primary_defect
  FROM bookings_clean WHERE first_time_right = false
), c AS (SELECT channel, primary_defect, count(*) AS failed_bookings FROM p GROUP BY channel, primary_defect)
SELECT channel, primary_defect, failed_bookings::BIGINT AS failed_bookings,
  {_ratio('failed_bookings', 'sum(failed_bookings) OVER (PARTITION BY channel)', 4)} AS share_of_failed FROM c
""")

CUSTOMER_VOLUME_DROPS_SQL = _on_silver(f"""
WITH m AS (
  SELECT customer_id, booking_month, count(*) AS bookings FROM bookings_clean
  WHERE customer_id IS NOT NULL AND booking_month IS NOT NULL GROUP BY customer_id, booking_month
), h AS (
  SELECT *, sum(bookings) OVER w AS s, count(*) OVER w AS k FROM m
  WINDOW w AS (PARTITION BY customer_id ORDER BY booking_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, booking_month, bookings::BIGINT AS bookings, {_ratio('s', '3', 2)} AS trailing_mean,
  {_ratio('s - 3 * bookings', 's', 4)} AS drop_share
FROM h WHERE k = 3 AND bookings * 3 < 0.5 * s
""")

# Every job with a reference statement, by job name.
REFERENCE_SQL: dict[str, str] = {
    "clean_bookings": BOOKINGS_CLEAN_SQL,
    "expectation_report": EXPECTATION_REPORT_SQL,
    "volume_daily_by_mode": VOLUME_DAILY_BY_MODE_SQL,
    "lane_concentration": LANE_CONCENTRATION_SQL,
    "booking_velocity": BOOKING_VELOCITY_SQL,
    "quality_by_channel": QUALITY_BY_CHANNEL_SQL,
    "completeness_breakdown": COMPLETENESS_BREAKDOWN_SQL,
    "quality_monthly_trend": QUALITY_MONTHLY_TREND_SQL,
    "velocity_mix": VELOCITY_MIX_SQL,
    "monthly_volume_by_mode": MONTHLY_VOLUME_BY_MODE_SQL,
    "utilization_by_mode": UTILIZATION_BY_MODE_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "volume_summary": VOLUME_SUMMARY_SQL,
    "ftr_by_channel": FTR_BY_CHANNEL_SQL,
    "lead_time_by_mode": LEAD_TIME_BY_MODE_SQL,
    "profile_bookings": PROFILE_BOOKINGS_SQL,
    "category_mix": CATEGORY_MIX_SQL,
    "top_lane_modes": TOP_LANE_MODES_SQL,
    "top_lanes": TOP_LANES_SQL,
    "monthly_series": MONTHLY_SERIES_SQL,
    "kpi_snapshot": KPI_SNAPSHOT_SQL,
    "top_defect_by_channel": TOP_DEFECT_BY_CHANNEL_SQL,
    "weekly_kpis_by_customer_type": WEEKLY_KPIS_BY_CUSTOMER_TYPE_SQL,
    "kpis_by_customer": KPIS_BY_CUSTOMER_SQL,
    "customer_concentration_by_lane": CUSTOMER_CONCENTRATION_BY_LANE_SQL,
    "overbooking_by_mode": OVERBOOKING_BY_MODE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "landing_file_audit": LANDING_FILE_AUDIT_SQL,
    "duplicate_booking_report": DUPLICATE_BOOKING_REPORT_SQL,
    "enrich_hubs": ENRICH_HUBS_SQL,
    "primary_defect": PRIMARY_DEFECT_SQL,
    "freight_unit_audit": FREIGHT_UNIT_AUDIT_SQL,
    "defect_candidates": DEFECT_CANDIDATES_SQL,
    "lane_weekly_trend": LANE_WEEKLY_TREND_SQL,
    "primary_defect_by_channel": PRIMARY_DEFECT_BY_CHANNEL_SQL,
    "customer_volume_drops": CUSTOMER_VOLUME_DROPS_SQL,
}
