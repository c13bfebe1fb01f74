"""Entry points for the visit jobs, which read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cells import CELL_KEY
from tallyworks.plans.visits import audience, rhythms, traffic
from tallyworks.sources.records import read_visits
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_output_path


def slot_counts_lenient_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines per slot, reading a time such as `2025/9/31 24:00` as the one it rolls over to."""
    return traffic.lenient_slot_counts(read_table(spark, data_dir, "access_lines"))


def slot_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled five-minute time series in which outages appear as zeros."""
    return traffic.build_slot_series(read_visits(spark, data_dir))


def city_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots in which a city's visits exceed its total for the preceding hour."""
    return traffic.detect_spikes(read_visits(spark, data_dir))


def city_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak traffic slot per city and day."""
    return traffic.find_peak_slots(read_visits(spark, data_dir))


def slot_city_bulk_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visit counts per slot and city as put records and return them with hex-encoded values."""
    puts = traffic.write_bulk_puts(
        read_visits(spark, data_dir), new_output_path(spark, "bulk-puts")
    )
    return puts.select(*CELL_KEY, F.hex("cell_value").alias("value_hex"))


def region_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, users and devices per city and province, with a grand total."""
    return audience.region_rollup(read_visits(spark, data_dir))


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first visit date."""
    return audience.compute_retention(read_visits(spark, data_dir))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user accounts that are linked by shared devices."""
    return audience.resolve_identities(read_visits(spark, data_dir))


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per province, daily and over a trailing three-day window."""
    sketches = audience.DailyDeviceSketches(
        spark, new_output_path(spark, "daily-devices")
    )
    sketches.add("archive", read_visits(spark, data_dir))
    return sketches.estimates(days=3).withColumnRenamed(
        "trailing_devices", "three_day_devices"
    )


def city_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into three clusters by their hourly traffic profile."""
    return rhythms.cluster_by_hourly_profile(read_visits(spark, data_dir))


def slot_traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2025, 10, 3)
) -> DataFrame:
    """Return forecast and actual visits for each slot of `day`."""
    return rhythms.forecast_day(read_visits(spark, data_dir), day)
