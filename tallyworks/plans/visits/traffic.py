"""Visit counts per five-minute slot.

All functions pre-aggregate by slot before shuffling, so the input to window functions scales with the
time span (288 rows per location and day) rather than with traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions import times
from tallyworks.functions.numbers import four_bytes
from tallyworks.operators.validation import filter_valid, with_columns_no_pushdown
from tallyworks.plans.actions.time_city import COUNT_COLUMN, slot_city_key
from tallyworks.sources.layouts import parse_delimited

LOCATION_COLUMNS = ("province", "city")


def count_visits_per_slot(visits: DataFrame, *keys: str) -> DataFrame:
    """Count visits by `keys` and slot. Empty slots are omitted."""
    return visits.groupBy(*keys, "slot_start").agg(F.count("*").alias("visits"))


def lenient_slot_counts(lines: DataFrame) -> DataFrame:
    """Count access lines per slot with lenient parsing, and report how many out-of-range timestamps rolled over."""
    raw_time = F.col("written_time")
    parsed = with_columns_no_pushdown(
        filter_valid(
            parse_delimited(lines, ",", ("open_id", "user_id", "written_time"))
        ),
        valid_time=times.parse_time(raw_time, times.SLASH),
    )
    parsed = with_columns_no_pushdown(
        parsed,
        time=F.coalesce(
            "valid_time", times.parse_time_leniently(raw_time, times.SLASH)
        ),
    )
    return (
        parsed.where(F.col("time").isNotNull())
        .groupBy(times.floor_time(F.col("time"), times.SLOT).alias("slot_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("valid_time").isNull()).alias("rolled_over"),
        )
        .select(
            times.format_time(F.col("slot_start"), times.SLASH).alias("slot_label"),
            "records",
            "rolled_over",
        )
    )


def build_slot_series(visits: DataFrame) -> DataFrame:
    """Build a zero-filled slot series for each day with visits, with a running `day_total` and rolling `last_hour`."""
    slot, day = F.col("slot_start"), F.col("day")
    lookback_slots = times.SLOTS_PER_HOUR - 1

    # Copy each day's last slots into the next day so the rolling one-hour window can span midnight.
    last_affected_slot = times.add_seconds(slot, lookback_slots * times.SLOT)
    counts_by_day = (
        count_visits_per_slot(visits)
        .withColumn(
            "day",
            F.explode(
                F.array_distinct(
                    F.array(
                        times.start_of_day(slot), times.start_of_day(last_affected_slot)
                    )
                )
            ),
        )
        .groupBy("day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(slot, "visits"))).alias(
                "counts"
            ),
            F.max(slot).alias("last"),
        )
        .where(F.col("last") >= day)
    )
    slots = (
        counts_by_day.withColumn(
            "number",
            F.explode(
                F.sequence(F.lit(-lookback_slots), F.lit(times.SLOTS_PER_DAY - 1))
            ),
        )
        .withColumn("slot_start", times.add_seconds(day, F.col("number") * times.SLOT))
        .select(
            "day", "slot_start", F.zeroifnull(F.col("counts")[slot]).alias("visits")
        )
    )
    day_window = Window.partitionBy("day").orderBy("slot_start")
    totals = {
        "day_total": F.sum(F.when(slot >= day, F.col("visits"))).over(day_window),
        "last_hour": F.sum("visits").over(
            day_window.rowsBetween(-lookback_slots, Window.currentRow)
        ),
    }
    return slots.withColumns(totals).where(slot >= day).drop("day")


def detect_spikes(visits: DataFrame, min_visits: int = 5) -> DataFrame:
    """Find slots in which a location has at least `min_visits` and exceeds its total for the preceding hour."""
    location_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy(
        times.epoch_seconds(F.col("slot_start"))
    )
    previous_hour_window = location_window.rangeBetween(-times.HOUR, -1)
    return (
        count_visits_per_slot(visits, *LOCATION_COLUMNS)
        .withColumn(
            "previous_hour", F.zeroifnull(F.sum("visits").over(previous_hour_window))
        )
        .where(
            (F.col("visits") >= min_visits) & (F.col("visits") > F.col("previous_hour"))
        )
    )


def find_peak_slots(visits: DataFrame) -> DataFrame:
    """Return the peak traffic slot per location and day, breaking ties by earliest slot."""
    return (
        count_visits_per_slot(visits, *LOCATION_COLUMNS)
        .groupBy(
            F.col("slot_start").cast("date").alias("visit_date"), *LOCATION_COLUMNS
        )
        .agg(
            F.min_by("slot_start", F.struct(-F.col("visits"), "slot_start")).alias(
                "peak_start"
            ),
            F.max("visits").alias("peak_visits"),
            F.sum("visits").alias("day_visits"),
        )
    )


def write_bulk_puts(visits: DataFrame, path: str) -> DataFrame:
    """Write counts per slot and city as cells with four-byte values, sorted by row key as bulk loading requires."""
    puts = count_visits_per_slot(visits, "city").select(
        *COUNT_COLUMN.cell(slot_city_key(), four_bytes(F.col("visits")))
    )
    puts.orderBy("row_key").write.parquet(path)
    return visits.sparkSession.read.schema(puts.schema).parquet(path)
