"""Load jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.loads.strict_runs import evaluate_strict_runs
from tallyworks.plans.loads.typed import TypedLoad, load_valid_visit_batches
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sinks.quarantine import write_quarantine
from tallyworks.sources import layouts
from tallyworks.sources.tables import SCHEMAS, read_table
from tallyworks.workspace import new_output_path

_LAYOUTS = {
    "emp_lines": layouts.parse_employees,
    "dept_lines": layouts.parse_departments,
    "people_lines": layouts.parse_people,
    "weblog_lines": layouts.parse_requests,
    "access_lines": layouts.parse_visits,
}


def weblog_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web log and return the typed request table."""
    loader = TypedLoad.of_requests(spark, new_output_path(spark, "requests"))
    return (
        loader.load(read_table(spark, data_dir, "weblog_lines"))
        .records()
        .drop("source")
    )


def access_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the access feed and return the typed visit table."""
    loader = TypedLoad.of_visits(spark, new_output_path(spark, "visits"))
    return (
        loader.load(read_table(spark, data_dir, "access_lines"))
        .records()
        .drop("source")
    )


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every delimited input line that fails layout validation, with the reason."""
    parsed = [
        parse(read_table(spark, data_dir, name)).withColumn("source", F.lit(name))
        for name, parse in _LAYOUTS.items()
    ]
    return write_quarantine(new_output_path(spark, "quarantine"), *parsed)


def strict_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ten-second arrival batches, rejecting any with a malformed line, and return the result per batch."""
    table = BatchTable(
        spark, new_output_path(spark, "strict-load"), SCHEMAS["access_lines"]
    )
    return load_valid_visit_batches(read_table(spark, data_dir, "access_lines"), table)


def strict_file_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file job's strict-mode outcome, both on its raw input and with invalid lines removed."""
    tables = {name: read_table(spark, data_dir, name) for name in _LAYOUTS}
    return evaluate_strict_runs(spark, tables, new_output_path(spark, "strict-runs"))
