"""Location clustering and traffic forecasting based on daily seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.operators.clustering import k_means
from tallyworks.plans.visits.traffic import LOCATION_COLUMNS, build_slot_series
from tallyworks.workspace import materialize

# Slots on each side of the centered moving average that smooths noisy historical counts.
SMOOTHING_SLOTS = 5
# Recency decay scale: the age in days at which a day's weight drops to a quarter of its initial value.
RECENT_DAYS = 14


def cluster_by_hourly_profile(
    visits: DataFrame, num_clusters: int = 3, min_visits: int = 20
) -> DataFrame:
    """Cluster locations with at least `min_visits` by their distribution of visits over the hours of the day."""
    hourly_shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.zeroifnull(F.col("hours")[hour]) / F.col("visits"),
    )
    profiles = (
        visits.groupBy(*LOCATION_COLUMNS, F.hour("visited_at").alias("hour"))
        .count()
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.sum("count").alias("visits"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "hours"
            ),
        )
        .where(F.col("visits") >= min_visits)
        .select(*LOCATION_COLUMNS, "visits", hourly_shares.alias("profile"))
    )
    return k_means(materialize(profiles, "rhythms"), "profile", num_clusters).drop(
        "profile"
    )


def forecast_day(visits: DataFrame, day: date) -> DataFrame:
    """Return the actual `visits` for each slot of `day` and a `forecast` based only on earlier days.

    The forecast is a weighted mean of the same slot across all earlier days. Weights decay with age and scale with
    daily visit volume, so dates with only a few records from misconfigured clocks have negligible influence.
    """
    slot = F.col("slot_start")
    slot_date = F.col("slot_start").cast("date")
    day_window = Window.partitionBy(slot_date)
    smoothing_window = day_window.orderBy(slot).rowsBetween(
        -SMOOTHING_SLOTS, SMOOTHING_SLOTS
    )
    weight = (
        F.sum("visits").over(day_window)
        / (RECENT_DAYS + F.datediff(F.lit(day), slot_date)) ** 2
    )
    observed = build_slot_series(visits.where(slot_date <= day)).select(
        times.slot_of_day(slot).alias("number"),
        F.when(slot_date == day, F.col("visits")).alias("actual"),
        F.avg("visits").over(smoothing_window).alias("past"),
        F.when(slot_date < day, weight).alias("weight"),
    )
    all_slots = visits.sparkSession.range(times.SLOTS_PER_DAY, numPartitions=1).toDF(
        "number"
    )

    forecast = F.zeroifnull(F.sum(F.col("past") * F.col("weight")) / F.sum("weight"))
    slot_start = times.add_seconds(
        times.start_of_day(F.lit(day)), F.col("number") * times.SLOT
    )
    return (
        observed.unionByName(all_slots, allowMissingColumns=True)
        .groupBy(slot_start.alias("slot_start"))
        .agg(F.zeroifnull(F.sum("actual")).alias("visits"), forecast.alias("forecast"))
    )
