"""Actions enriched with their user's city.

Actions are always aggregated per user before the city lookup, so a very active user contributes a few
count rows to the join rather than one row per action.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.times import MINUTE, SLOT, add_seconds, floor_time
from tallyworks.operators.deliveries import count_messages
from tallyworks.operators.ranking import get_latest_per_key, get_top_n_per_group
from tallyworks.plans.cells.users import CITY, get_current_cities
from tallyworks.workspace import materialize

# Placeholder string for users with no city.
UNKNOWN_CITY = "null"
READ, WRITE = "r", "w"


def with_city(df: DataFrame, user_cells: DataFrame) -> DataFrame:
    """Add the latest `city` for each row's `user_id`."""
    return look_up_city(df, get_current_cities(user_cells))


def look_up_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the `city` for each row's `user_id` from a lookup table with one row per user."""
    return df.join(cities.select("user_id", "city"), "user_id", "left").fillna(
        {"city": UNKNOWN_CITY}
    )


def count_deliveries_per_user(actions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count `actions` per user and key, including redelivered messages."""
    return actions.groupBy("user_id", *keys).agg(F.count("*").alias("actions"))


def count_users_per_slot_and_city(
    actions: DataFrame, user_cells: DataFrame
) -> DataFrame:
    """Return the exact distinct user count and the delivery count per slot and city."""
    return (
        with_city(count_deliveries_per_user(actions, "slot_start"), user_cells)
        .groupBy("slot_start", "city")
        .agg(F.count("*").alias("users"), F.sum("actions").alias("actions"))
    )


def count_actions_by_type(actions: DataFrame, user_cells: DataFrame) -> DataFrame:
    """Count reads, writes and other actions per day and city, deduplicating redelivered messages."""
    action_types = {"read_count": READ, "write_count": WRITE, "other_count": "other"}
    action = F.col("action")
    categorized = actions.withColumns(
        {
            "action_date": F.col("acted_at").cast("date"),
            "action": F.when(action.isin(READ, WRITE), action).otherwise(
                action_types["other_count"]
            ),
        }
    )
    counts = [
        F.sum(F.when(action == code, F.col("actions")).otherwise(0)).alias(name)
        for name, code in action_types.items()
    ]
    return (
        with_city(
            count_messages(
                categorized, ["user_id", "action_date", "action"], "actions"
            ),
            user_cells,
        )
        .groupBy("action_date", "city")
        .agg(*counts, F.sum("actions").alias("actions"))
        .select(
            "action_date",
            "city",
            *action_types,
            (F.col("write_count") / F.col("actions")).alias("write_share")
        )
    )


def get_top_users(actions: DataFrame, user_cells: DataFrame, n: int = 10) -> DataFrame:
    """Return each city's top `n` users by action message count, with their share of the city's actions."""
    user_counts = materialize(
        with_city(count_messages(actions, ["user_id"], "actions"), user_cells),
        "user-actions",
    )
    city_totals = user_counts.groupBy("city").agg(
        F.sum("actions").alias("city_actions")
    )
    return (
        get_top_n_per_group(user_counts, ["city"], [F.desc("actions"), "user_id"], n)
        .join(city_totals, "city")
        .select(
            "city",
            "place",
            "user_id",
            "actions",
            (F.col("actions") / F.col("city_actions")).alias("city_share"),
        )
    )


def count_actions_by_as_of_city(actions: DataFrame, user_cells: DataFrame) -> DataFrame:
    """Count action messages per slot and city as of the action time, so city changes do not alter past counts.

    Actions and city versions are unioned into one timeline per user, with at most two rows per minute.
    """
    written_at = F.col("written_at")
    minute_start = floor_time(written_at, MINUTE)
    effective_from = F.when(written_at == minute_start, written_at).otherwise(
        add_seconds(minute_start, MINUTE)
    )
    versions = user_cells.where(CITY.matches()).select(
        F.col("row_key").alias("user_id"),
        effective_from.alias("acted_at"),
        written_at,
        "cell_value",
    )
    city_changes = get_latest_per_key(
        versions, ["user_id", "acted_at"], ["written_at"]
    ).drop("written_at")
    counts = count_messages(actions, ["user_id", "acted_at"], "actions")

    # A city change has a null count, so it sorts before the actions in the same minute.
    window = Window.partitionBy("user_id").orderBy(
        "acted_at", F.asc_nulls_first("actions")
    )
    city = F.coalesce(
        F.last("cell_value", ignorenulls=True).over(window), F.lit(UNKNOWN_CITY)
    )
    return (
        city_changes.unionByName(counts, allowMissingColumns=True)
        .withColumn("city", city)
        .where(F.col("actions").isNotNull())
        .groupBy(floor_time(F.col("acted_at"), SLOT).alias("slot_start"), "city")
        .agg(F.sum("actions").alias("actions"))
    )
