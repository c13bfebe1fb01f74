"""Count actions per time slot and city from the user actions topic. Redelivered messages are not deduplicated.

The jobs take a loader function for the user table and call it for every micro-batch, so a change to a user's
city applies to all subsequent batches.
"""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.filesystem import TemporaryFolder
from tallyworks.functions.sketches import hll_sketch
from tallyworks.functions.times import floor_time
from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.operators.skew import can_broadcast, estimate_size_bytes
from tallyworks.plans.actions.cities import count_deliveries_per_user, look_up_city
from tallyworks.plans.actions.time_city import (
    COUNT_COLUMN,
    slot_city_key,
    read_stored_counts,
)
from tallyworks.plans.cells.users import get_current_cities
from tallyworks.session import get_shuffle_partitions
from tallyworks.sinks.batch_tables import BatchName
from tallyworks.sinks.bucketed import read_bucketed, write_bucketed
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.quarantine import REJECTED_MESSAGE_SCHEMA, Quarantine
from tallyworks.sources.layouts import parse_actions
from tallyworks.sources.messages import extract_payload
from tallyworks.streaming.job import StreamJob
from tallyworks.streaming.summaries import ValidatedAggregationJob
from tallyworks.workspace import materialize, get_shared_folder

UserCellsLoader = Callable[[], DataFrame]


class CityLookup:
    """Lookup table of each user's latest city, rebuilt only when the user table's files change.

    The lookup is bucketed by user, so each batch shuffles only its own counts. It is not materialized if the user
    table is small enough to broadcast or is not file-based.
    """

    def __init__(self, user_cells: UserCellsLoader):
        self._user_cells = user_cells
        self._version: tuple | None = None
        self._folder: TemporaryFolder | None = None
        self._stored: DataFrame | None = None

    def per_user_and_city(self, actions_df: DataFrame, *group_keys: str) -> DataFrame:
        """Count a batch's actions by user and `group_keys`, then join each user's city."""
        return look_up_city(
            count_deliveries_per_user(actions_df, *group_keys), self.cities()
        )

    def cities(self) -> DataFrame:
        """Return the current `city` for each `user_id`."""
        cells_df = self._user_cells()
        version = (sorted(cells_df.inputFiles()), estimate_size_bytes(cells_df))
        if can_broadcast(cells_df) or not version[0]:
            return get_current_cities(cells_df)
        if version != self._version:
            self._store(get_current_cities(cells_df).select("user_id", "city"))
            self._version = version
        return self._stored

    def _store(self, cities_df: DataFrame) -> None:
        spark = cities_df.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        path = f"{self._folder.path}/cities"
        num_buckets = get_shuffle_partitions(spark)
        write_bucketed(cities_df, path, "user_id", num_buckets)
        self._stored = read_bucketed(
            spark, path, "user_id string, city string", "user_id", num_buckets
        )
        if previous_folder:
            previous_folder.remove()


class _TimeCityJob(StreamJob):
    """Upserts counts into the keyed table `time_city`, creating it if it does not exist.

    The table holds the job's state: each batch reads the cells it is about to update. The number of cells read
    depends on the distinct slots and cities in the batch, not on its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        user_cells: UserCellsLoader,
        time_city: CellTable,
    ):
        super().__init__(spark, folder)
        self.lookup = CityLookup(user_cells)
        self.time_city = time_city.create_if_absent([COUNT_COLUMN.family])
        self.quarantine = Quarantine(
            spark, f"{self.folder}/quarantine", REJECTED_MESSAGE_SCHEMA
        )

    @abstractmethod
    def count(self, actions_df: DataFrame) -> DataFrame:
        """Return the batch's `actions` count per `row_key`, with the `counted_at` timestamp to store."""

    @abstractmethod
    def combine(self, counts_df: DataFrame) -> DataFrame:
        """Return the counts to upsert, given batch counts left-joined to the stored `cell_value` and `written_at`."""

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.quarantine.mark(
            parse_actions(extract_payload(source)),
            "user_id",
            "slot_start",
            "appended_at",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.quarantine.screen(batch_id, batch_df) as actions_df:
            # Materialize the counts so Spark knows their size and can join without shuffling the stored cells.
            counts_df = materialize(self.count(actions_df), "counts")
            stored_df = self.time_city.latest(counts_df, COUNT_COLUMN)
            cells_df = self.combine(
                counts_df.join(stored_df, "row_key", "left")
            ).select(
                *COUNT_COLUMN.cell(F.col("row_key"), F.col("actions")),
                F.col("counted_at").alias("written_at"),
                (F.zeroifnull("revision") + 1).alias("revision"),
            )
            self.time_city.put(f"{self.name}-{batch_id}", cells_df)

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return self.time_city.history(f"{self.name}-{batch_id}").select(
            "batch", "row_key", "cell_value"
        )


class CitySlotTotals(_TimeCityJob):
    """Maintains running totals by adding each batch's counts to the stored counts."""

    def count(self, actions_df: DataFrame) -> DataFrame:
        return (
            self.lookup.per_user_and_city(actions_df, "slot_start")
            .groupBy("slot_start", "city")
            .agg(F.sum("actions").alias("actions"))
            .select(
                slot_city_key().alias("row_key"),
                "actions",
                F.localtimestamp().alias("counted_at"),
            )
        )

    def combine(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            "actions",
            F.col("actions") + F.zeroifnull(F.col("cell_value").cast("bigint")),
        )

    def result(self) -> DataFrame:
        return read_stored_counts(self.time_city)


class CitySlotLatest(_TimeCityJob):
    """Keeps only the count of the latest arrival interval, whose start is stored as the cell's `written_at`.

    An earlier interval never overwrites a later one, and counts for an interval that spans batches are summed.
    """

    def count(self, actions_df: DataFrame) -> DataFrame:
        windowed_df = actions_df.withColumn(
            "counted_at", floor_time(F.col("appended_at"), self.interval_seconds)
        )
        interval_counts_df = (
            self.lookup.per_user_and_city(windowed_df, "slot_start", "counted_at")
            .groupBy("slot_start", "city", "counted_at")
            .agg(F.sum("actions").alias("actions"))
        )
        latest_df = get_latest_per_key(
            interval_counts_df, ["slot_start", "city"], ["counted_at"]
        )
        return latest_df.select(
            slot_city_key().alias("row_key"), "actions", "counted_at"
        )

    def combine(self, counts_df: DataFrame) -> DataFrame:
        stored_interval = F.col("written_at")
        batch_interval = F.col("counted_at")
        stored_count = F.zeroifnull(
            F.when(
                stored_interval == batch_interval, F.col("cell_value").cast("bigint")
            )
        )
        updates_df = counts_df.where(
            stored_interval.isNull() | (stored_interval <= batch_interval)
        )
        return updates_df.withColumn("actions", F.col("actions") + stored_count)

    def result(self) -> DataFrame:
        return self.time_city.scan().select(
            "row_key", F.col("written_at").alias("interval_start"), "cell_value"
        )


class CitySlotUsers(ValidatedAggregationJob):
    """Estimates distinct users per time slot and city using a bounded-size HyperLogLog sketch."""

    schema = "slot_start timestamp_ntz, city string, actions bigint, users binary"
    keys = ("slot_start", "city")
    quarantine_schema = REJECTED_MESSAGE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, user_cells: UserCellsLoader):
        super().__init__(spark, folder)
        self.lookup = CityLookup(user_cells)

    def prepare(self, source: DataFrame) -> DataFrame:
        return self.quarantine.mark(
            parse_actions(extract_payload(source)), "user_id", "slot_start"
        )

    def tally(self, df: DataFrame) -> DataFrame:
        return (
            self.lookup.per_user_and_city(df, "slot_start")
            .groupBy(*self.keys)
            .agg(
                F.sum("actions").alias("actions"), hll_sketch("user_id").alias("users")
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.sum("actions").alias("actions"), F.hll_union_agg("users").alias("users")
        )

    def present(self, df: DataFrame) -> DataFrame:
        return df.withColumn("users", F.hll_sketch_estimate("users"))
