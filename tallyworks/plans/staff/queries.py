"""Staff queries over the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.ranking import rank_sorted_files
from tallyworks.operators.validation import filter_valid
from tallyworks.plans.staff import departments, jobs
from tallyworks.sources.layouts import parse_departments, parse_employees
from tallyworks.sources.tables import read_table
from tallyworks.sources.text_files import NUMBERED, restore_text_files
from tallyworks.workspace import new_output_path


def _run_file_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    input_paths = [
        restore_text_files(read_table(spark, data_dir, name), name) for name in tables
    ]
    return job(
        spark, *input_paths, new_output_path(spark, job.__name__), file_format=NUMBERED
    )


def _read_staff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        filter_valid(parse_employees(read_table(spark, data_dir, "emp_lines"))),
        filter_valid(parse_departments(read_table(spark, data_dir, "dept_lines"))),
    )


def emp_dept_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employees with their department name and address to Avro, and return the result."""
    return _run_file_job(jobs.export_staff, spark, data_dir, "emp_lines", "dept_lines")


def male_headcount_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count male employees per department name."""
    return _run_file_job(
        jobs.report_male_headcount, spark, data_dir, "emp_lines", "dept_lines"
    )


def letter_m_headcount_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff records per department name with an `M` in any column except `dno`, not just in `esex`."""
    return _run_file_job(
        jobs.report_matching_headcount, spark, data_dir, "emp_lines", "dept_lines"
    )


def people_sorted_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and rank people by name. Equal names share a rank."""
    return rank_sorted_files(
        _run_file_job(jobs.sort_people, spark, data_dir, "people_lines"),
        "name",
        "name_rank",
    )


def dept_staffing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount by sex, including departments with no employees."""
    return departments.build_staffing_profile(*_read_staff(spark, data_dir))


def emp_dept_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and unmatched keys in the employee and department files."""
    return departments.audit_join_keys(*_read_staff(spark, data_dir))
