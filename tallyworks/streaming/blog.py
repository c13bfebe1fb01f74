"""Apply a stream of put and delete mutations to the blog table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cells import CELL_KEY, validate_mutations
from tallyworks.plans.cells.blog import get_latest_mutations
from tallyworks.sinks.batch_tables import BatchName
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.quarantine import REJECTED_MUTATION_SCHEMA, Quarantine
from tallyworks.streaming.job import StreamJob


class CellUpserts(StreamJob):
    """Merges each batch of mutations into a keyed table. The highest `mutation_id` wins regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, table: CellTable):
        super().__init__(spark, folder)
        self.table = table
        self.quarantine = Quarantine(
            spark, f"{self.folder}/quarantine", REJECTED_MUTATION_SCHEMA
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        validated_df = validate_mutations(source, self.table.families())
        return self.quarantine.mark(
            validated_df, "mutation_id", "op", *CELL_KEY, "cell_value"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.quarantine.screen(batch_id, batch_df) as mutations_df:
            self.table.put(
                f"{self.name}-{batch_id}", get_latest_mutations(mutations_df)
            )

    def report(self, batch_id: BatchName = "*") -> DataFrame:
        return _with_mutation_id(self.table.history(f"{self.name}-{batch_id}"))

    def result(self) -> DataFrame:
        return _with_mutation_id(self.table.scan())


def _with_mutation_id(cells_df: DataFrame) -> DataFrame:
    return cells_df.withColumnRenamed("revision", "mutation_id").drop("written_at")
