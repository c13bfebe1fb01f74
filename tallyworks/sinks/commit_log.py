"""A table of committed consumer group offsets that persists across runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.operators.deliveries import PARTITION_KEY
from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.sinks.batch_tables import BatchTable, SummaryTable
from tallyworks.sinks.ledger import compute_offset_ranges
from tallyworks.sources.tables import SCHEMAS

COMMIT_SCHEMA = SCHEMAS["offset_commits"]


class CommitLog(SummaryTable):
    """A single-writer offset log shared by runs and groups. Reads return the latest commit per group and partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, COMMIT_SCHEMA, _get_latest_commits)

    def commit(
        self, run_id: str, batch_id: int, group: str, deliveries: DataFrame
    ) -> None:
        """Idempotently commit an offset range for every known partition of the topics in a batch.

        A partition without messages gets an empty range at its last committed offset, so replaying a topic's latest
        commits delivers only its last batch. `deliveries` only needs the first and last message of each partition.
        """
        previous_commits = self.read().where(F.col("group_name") == group)
        positions = previous_commits.select(
            *PARTITION_KEY, "commit_id", F.col("until_offset").alias("position")
        )
        topic_deliveries = F.sum("deliveries").over(Window.partitionBy("topic"))
        ranges = compute_offset_ranges(deliveries).join(
            positions, list(PARTITION_KEY), "full"
        )
        commit_columns = {
            "commit_id": F.zeroifnull("commit_id") + 1,
            "group_name": F.lit(group),
            "batch_no": F.lit(batch_id),
            "from_offset": F.coalesce("from_offset", "position"),
            "until_offset": F.coalesce("until_offset", "position"),
            "committed_at": F.localtimestamp(),
        }
        active_ranges = ranges.withColumn("topic_deliveries", topic_deliveries).where(
            F.col("topic_deliveries") > 0
        )
        self.append(f"{run_id}-{batch_id}", active_ranges.withColumns(commit_columns))


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read offset commits from a `CommitLog`, a consumer job's directory or its `ledger`, or a Parquet table."""
    for candidate_path in (path, f"{path}/ledger"):
        table = BatchTable(spark, candidate_path, COMMIT_SCHEMA)
        if not table.is_empty():
            return table.read().withColumn(
                "commit_id", F.coalesce("commit_id", "batch_no")
            )
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def _get_latest_commits(commits: DataFrame) -> DataFrame:
    return get_latest_per_key(commits, ["group_name", *PARTITION_KEY], ["commit_id"])
