"""Jobs that read delimited text files and write to an output directory.

Each job accepts the `FileJob` options, writes its result and a `quarantine` of invalid lines under `output`, and
returns the result read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.validation import (
    filter_valid,
    split_valid_and_errors,
    with_error_details,
)
from tallyworks.plans.file_jobs import FileJob
from tallyworks.plans.staff.departments import (
    headcount_by_sex,
    headcount_containing,
    join_departments,
)
from tallyworks.sinks.console import MAX_DISPLAY_ROWS, RowLimit, show_rows
from tallyworks.sinks.folders import resolve_avro_format, write_tab_separated
from tallyworks.sinks.quarantine import write_quarantine
from tallyworks.sources.layouts import parse_departments, parse_employees, parse_people
from tallyworks.sources.text_files import LINE_COLUMNS
from tallyworks.workspace import materialize

# Temporary view for querying the joined records after a job runs.
STAFF_VIEW = "emp_dept"


def export_staff(
    spark: SparkSession,
    employee_path: str,
    department_path: str,
    output: str,
    **options,
) -> DataFrame:
    """Join employees to their departments and write the result, without `dno`, to `staff` (Avro)."""
    job = FileJob(spark, **options)
    avro_format = resolve_avro_format(spark)
    with job.output(output) as output_dir:
        joined = join_departments(
            *_load_staff(job, employee_path, department_path, output_dir)
        )
        joined.createOrReplaceTempView(STAFF_VIEW)
        staff = joined.select("eno", "ename", "esex", "dname", "daddr")
        staff.write.format(avro_format).save(f"{output_dir}/staff")
    return show_rows(
        spark.read.format(avro_format).schema(staff.schema).load(f"{output}/staff"),
        job.show,
    )


def report_male_headcount(
    spark: SparkSession,
    employee_path: str,
    department_path: str,
    output: str,
    show: RowLimit = MAX_DISPLAY_ROWS,
    **options,
) -> DataFrame:
    """Write male headcount per department name to `headcount` (Parquet) and `headcount_tsv`.

    Shows 20 rows by default.
    """
    job = FileJob(spark, show=show, **options)
    with job.output(output) as output_dir:
        employees, departments = _load_staff(
            job, employee_path, department_path, output_dir
        )
        join_departments(employees, departments).createOrReplaceTempView(STAFF_VIEW)
        counts = headcount_by_sex(employees, departments)
        counts.write.parquet(f"{output_dir}/headcount")
        reader = spark.read.schema(counts.schema)
        write_tab_separated(
            reader.parquet(f"{output_dir}/headcount"), f"{output_dir}/headcount_tsv"
        )
    return show_rows(reader.parquet(f"{output}/headcount"), job.show)


def report_matching_headcount(
    spark: SparkSession,
    employee_path: str,
    department_path: str,
    output: str,
    *,
    text: str = "M",
    **options,
) -> DataFrame:
    """Count joined records containing `text` per department name and write the result to `headcount` (Parquet)."""
    job = FileJob(spark, **options)
    with job.output(output) as output_dir:
        counts = headcount_containing(
            *_load_staff(job, employee_path, department_path, output_dir), text
        )
        counts.write.parquet(f"{output_dir}/headcount")
    return show_rows(
        spark.read.schema(counts.schema).parquet(f"{output}/headcount"), job.show
    )


def sort_people(
    spark: SparkSession, people_path: str, output: str, **options
) -> DataFrame:
    """Write name and age to `people` (Parquet), sorted by name in ascending order within and across files."""
    job = FileJob(spark, **options)
    with job.output(output) as output_dir:
        (parsed,) = job.read((people_path, parse_people))
        # Materialize the typed columns so the quarantine write, range sampling and sort share one parsing pass.
        typed = with_error_details(parsed, *LINE_COLUMNS).select(
            "name", "age", "line_no", "evidence"
        )
        valid, invalid = split_valid_and_errors(materialize(typed, "people"))
        write_quarantine(f"{output_dir}/quarantine", invalid)
        # Adding `line_no` to the sort key lets Spark split a heavily skewed name across several files.
        people = valid.orderBy("name", "line_no").select("name", "age")
        people.write.parquet(f"{output_dir}/people")
    return show_rows(
        spark.read.schema(people.schema).parquet(f"{output}/people"), job.show, "name"
    )


def _load_staff(
    job: FileJob, employee_path: str, department_path: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    employees, departments = job.read(
        (employee_path, parse_employees), (department_path, parse_departments)
    )
    # In strict mode validation has already passed, so write an empty quarantine without scanning the input.
    quarantine_inputs = [
        df.limit(0) if job.strict else df for df in (employees, departments)
    ]
    write_quarantine(f"{output_dir}/quarantine", *quarantine_inputs)
    return filter_valid(employees), filter_valid(departments)
