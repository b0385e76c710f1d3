"""Jobs answering KPI, dashboard and drill-down questions over silver bookings and the marts.

Jobs with a ``mart`` argument read that mart; without it they read the published one
(see :func:`freightlens.plans.bookings.published_mart`), not the landed records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import drilldown, forecast, reports
from freightlens.plans.bookings import published_mart, silver


def velocity_mix(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Bookings per lead-time bucket, summed from the weekly velocity mart."""
    return reports.velocity_mix(mart or published_mart(spark, data_dir, "booking_velocity"))


def monthly_volume_by_mode(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Bookings per month and mode, rolled up from the daily volume mart."""
    return reports.monthly_volume_by_mode(mart or published_mart(spark, data_dir, "volume_daily_by_mode"))


def utilization_by_mode(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Unweighted means of the daily volume mart's stored utilization and lead time, per mode."""
    return reports.utilization_by_mode(mart or published_mart(spark, data_dir, "volume_daily_by_mode"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline KPIs over all bookings."""
    return reports.kpi_summary(silver(spark, data_dir))


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total bookings, weight and mean lead time."""
    return reports.volume_summary(silver(spark, data_dir))


def ftr_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time-right rate per channel, best first."""
    return reports.ftr_by_channel(silver(spark, data_dir))


def lead_time_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean lead time per mode."""
    return reports.lead_time_by_mode(silver(spark, data_dir))


def profile_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of silver bookings."""
    return reports.profile_bookings(silver(spark, data_dir))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each channel and each mode."""
    return reports.category_mix(silver(spark, data_dir))


def top_lane_modes(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """The 15 busiest lane and mode combinations."""
    return reports.top_lane_modes(mart or published_mart(spark, data_dir, "lane_concentration"))


def top_lanes(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """The 12 busiest lanes across modes."""
    return reports.top_lanes(mart or published_mart(spark, data_dir, "lane_concentration"))


def monthly_series(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Electronic share and no-show rate by month, from the monthly quality mart."""
    return reports.monthly_series(mart or published_mart(spark, data_dir, "quality_monthly_trend"))


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unrounded headline KPIs as metric and value rows."""
    return reports.kpi_snapshot(silver(spark, data_dir))


def top_defect_by_channel(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Per channel, the completeness defect with the highest rate."""
    return reports.top_defect_by_channel(mart or published_mart(spark, data_dir, "completeness_breakdown"))


def kpi_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every glossary KPI by mode and channel per month: the broadest standard drill-down."""
    return drilldown.kpis_by(silver(spark, data_dir), list(drilldown.KPIS), ["mode", "channel"], grain="month")


def weekly_kpis_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly headline KPIs per customer type."""
    return drilldown.weekly_kpis_by_customer_type(silver(spark, data_dir))


def kpis_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs and share of bookings per customer."""
    return drilldown.kpis_by_customer(silver(spark, data_dir))


def customer_concentration_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest customer on each lane and its share."""
    return drilldown.customer_concentration_by_lane(silver(spark, data_dir))


def approx_distinct_customers_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per lane and mode."""
    return drilldown.approx_distinct_customers_by_lane(silver(spark, data_dir))


def lead_time_quantiles_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lead-time percentiles per mode."""
    return drilldown.lead_time_quantiles_by_mode(silver(spark, data_dir))


def overbooking_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings above available capacity, per mode."""
    return drilldown.overbooking_by_mode(silver(spark, data_dir))


def lane_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume and quality per directed lane."""
    return drilldown.lane_weekly_trend(silver(spark, data_dir))


def customer_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer months with bookings under half the customer's trailing three-month mean."""
    return drilldown.customer_volume_drops(silver(spark, data_dir))


def forecast_daily_volume(spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 27)) -> DataFrame:
    """Expected bookings per mode on each of the 28 days after ``cutoff``, from bookings up to it, beside what came in."""
    return forecast.forecast_volume(forecast.daily_counts(silver(spark, data_dir)), cutoff)
