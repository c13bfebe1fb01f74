"""Employee and department joins and aggregations. Join keys must match exactly, and duplicates cause fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ranking import get_latest_per_key
from tallyworks.operators.skew import join_lookup
from tallyworks.sources.layouts import DEPARTMENT_COLUMNS, EMPLOYEE_COLUMNS

MALE, FEMALE = "M", "F"


def join_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Join employees to departments on `dno`, returning one row per matching pair."""
    joined = join_lookup(
        employees, departments.select(*DEPARTMENT_COLUMNS), ["dno"], spread="line_no"
    )
    return joined.select(*EMPLOYEE_COLUMNS, "dname", "daddr")


def headcount_by_sex(
    employees: DataFrame, departments: DataFrame, sex: str = MALE
) -> DataFrame:
    """Return the `number` of joined records per `dname` whose `esex` equals `sex`."""
    return _count_matches(employees, F.col("esex") == sex, departments, F.lit(False))


def headcount_containing(
    employees: DataFrame, departments: DataFrame, text: str
) -> DataFrame:
    """Return the `count` of joined records per department `name` that contain `text` in any column except `dno`."""
    employee_matches = (
        F.col("eno").contains(text)
        | F.col("ename").contains(text)
        | F.col("esex").contains(text)
    )
    department_matches = F.col("dname").contains(text) | F.col("daddr").contains(text)
    counts = _count_matches(
        employees, employee_matches, departments, department_matches
    )
    return counts.select(
        F.col("dname").alias("name"), F.col("number").cast("int").alias("count")
    )


def _count_matches(
    employees: DataFrame,
    employee_matches: Column,
    departments: DataFrame,
    department_matches: Column,
) -> DataFrame:
    """Count joined records where either side matches, multiplying pre-aggregated counts to avoid join fan-out."""
    employee_counts = employees.groupBy(
        "dno", employee_matches.alias("staff_match")
    ).agg(F.count("*").alias("staff"))
    department_counts = departments.groupBy(
        "dno", "dname", department_matches.alias("site_match")
    ).agg(F.count("*").alias("sites"))
    return (
        employee_counts.join(department_counts, "dno")
        .where(F.col("staff_match") | F.col("site_match"))
        .groupBy("dname")
        .agg(F.sum(F.col("staff") * F.col("sites")).alias("number"))
    )


def build_staffing_profile(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each department's headcount by sex, deduplicating both inputs to the last line per key."""
    sex = F.col("esex")
    headcounts = (
        get_latest_per_key(
            employees.select("eno", "line_no", "esex", "dno"), ["eno"], ["line_no"]
        )
        .groupBy("dno")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(sex == MALE).alias("male"),
            F.count_if(sex == FEMALE).alias("female"),
            F.count_if(~sex.isin(MALE, FEMALE)).alias("other_sex"),
        )
    )
    latest_departments = get_latest_per_key(
        departments.select("dno", "line_no", "dname"), ["dno"], ["line_no"]
    )
    return latest_departments.drop("line_no").join(headcounts, "dno", "left").fillna(0)


def audit_join_keys(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the unmatched and duplicate keys that drop or multiply rows in the join, with their line counts."""
    employee_keys = employees.select("eno", "dno").unpivot(
        [], ["eno", "dno"], "key_name", "key_value"
    )
    keys = employee_keys.withColumn("of_employee", F.lit(True)).union(
        departments.select(F.lit("dno"), "dno", F.lit(False))
    )
    counts = keys.groupBy("key_name", "key_value").agg(
        F.count_if("of_employee").alias("staff"),
        F.count_if(~F.col("of_employee")).alias("sites"),
    )
    is_eno = F.col("key_name") == "eno"
    employee_count = F.col("staff")
    department_count = F.col("sites")
    issues = {
        "repeated_eno": F.when(is_eno & (employee_count > 1), employee_count),
        "repeated_dno": F.when(department_count > 1, department_count),
        "unknown_dno": F.when(~is_eno & (department_count == 0), employee_count),
        "unstaffed_dno": F.when(employee_count == 0, department_count),
    }
    return (
        counts.withColumns(issues)
        .unpivot("key_value", list(issues), "issue", "line_count")
        .where(F.col("line_count").isNotNull())
        .select("issue", "key_value", "line_count")
    )
