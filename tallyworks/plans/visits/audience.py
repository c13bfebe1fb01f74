"""User and device metrics. Empty user and device IDs are treated as missing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.sketches import hll_sketch
from tallyworks.operators.components import connected_components
from tallyworks.plans.visits.traffic import LOCATION_COLUMNS
from tallyworks.sinks.batch_tables import SummaryTable


def _known(column_name: str) -> Column:
    return F.nullif(F.col(column_name), F.lit(""))


def _visit_date() -> Column:
    return F.col("visited_at").cast("date").alias("visit_date")


def region_rollup(visits: DataFrame) -> DataFrame:
    """Compute visit counts and exact distinct user and device counts per city, per province and overall."""
    # Pre-aggregate and roll up users and devices separately, so each row is expanded only once per level.
    visitor = F.posexplode(F.array(_known("user_id"), _known("open_id"))).alias(
        "kind", "visitor"
    )
    visitor_counts = (
        visits.select(*LOCATION_COLUMNS, visitor)
        .groupBy(*LOCATION_COLUMNS, "kind", "visitor")
        .count()
    )
    level = (
        F.when(F.grouping("province") == 1, "all")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    is_user = F.col("kind") == 0
    return (
        visitor_counts.groupingSets(
            [
                ["kind", *LOCATION_COLUMNS[:depth]]
                for depth in range(len(LOCATION_COLUMNS) + 1)
            ],
            "kind",
            *LOCATION_COLUMNS
        )
        .agg(
            level.alias("level"),
            F.sum("count").alias("visits"),
            F.count_distinct("visitor").alias("visitors"),
        )
        .groupBy("level", *LOCATION_COLUMNS)
        .agg(
            F.max("visits").alias("visits"),
            F.max(F.when(is_user, F.col("visitors"))).alias("users"),
            F.max(F.when(~is_user, F.col("visitors"))).alias("devices"),
        )
    )


def compute_retention(visits: DataFrame) -> DataFrame:
    """Compute daily retention for user cohorts defined by first visit date."""
    dates = F.col("dates")
    cohort_counts = (
        visits.where(F.col("user_id") != "")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set(_visit_date())).alias("dates"))
        .select(dates[0].alias("cohort_date"), F.explode(dates).alias("visit_date"))
        .groupBy(
            "cohort_date", F.datediff("visit_date", "cohort_date").alias("days_after")
        )
        .agg(F.count("*").alias("users"))
    )
    # Every user in a cohort is active on day 0, so the maximum daily count is the cohort size.
    return cohort_counts.withColumn(
        "retention",
        F.col("users") / F.max("users").over(Window.partitionBy("cohort_date")),
    )


def resolve_identities(visits: DataFrame) -> DataFrame:
    """Assign each user to a connected component of accounts linked transitively by shared devices."""
    user_device_edges = visits.where(F.col("user_id") != "").select(
        F.col("user_id").alias("member"), _known("open_id").alias("link")
    )
    return connected_components(user_device_edges).withColumnsRenamed(
        {"member": "user_id", "group_size": "group_users"}
    )


class DailyDeviceSketches:
    """Persisted HyperLogLog sketches of distinct devices per province and date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SummaryTable(
            spark, path, "province string, visit_date date, devices binary", self._merge
        )

    @staticmethod
    def _merge(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("province", "visit_date").agg(
            F.hll_union_agg("devices").alias("devices")
        )

    def add(self, load_name: str, visits: DataFrame) -> bool:
        """Add a load of visits spanning any dates. Skip it and return False if it was already added."""
        grouped_visits = visits.where(F.col("open_id") != "").groupBy(
            "province", _visit_date()
        )
        return self._table.append(
            load_name, grouped_visits.agg(hll_sketch("open_id").alias("devices"))
        )

    def estimates(self, days: int) -> DataFrame:
        """Estimate distinct devices per date and over the `days`-day window ending on it, using only the sketches."""
        is_current_day = F.col("age") == 0
        return (
            self._table.partials()
            .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .groupBy("province", F.date_add("visit_date", "age").alias("visit_date"))
            .agg(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(is_current_day, F.col("devices")))
                ).alias("day_devices"),
                F.hll_sketch_estimate(F.hll_union_agg("devices")).alias(
                    "trailing_devices"
                ),
            )
            .where(F.col("day_devices") > 0)
        )
