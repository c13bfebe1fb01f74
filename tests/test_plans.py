"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyworks.catalog import QUERIES
from tallyworks.operators import pruning
from tallyworks.plans.staff.departments import join_departments
from tallyworks.sinks.batch_tables import BatchTable
from tallyworks.sources import layouts
from tallyworks.sources.records import read_actions
from tallyworks.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the operator names from a formatted plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan):
    plan_text = plan(QUERIES["city_slot_distinct_users"](spark, small_tables))
    assert (
        "EqualTo(topic,actions)" in plan_text and "EqualTo(qualifier,city)" in plan_text
    )
    assert "ReadSchema: struct<topic:string,msg_value:string>" in plan_text


def test_messages_are_parsed_once_without_python_udfs_or_shuffles(
    spark, small_tables, plan
):
    plan_text = plan(
        read_actions(spark, small_tables).where(
            "user_id <> '' AND acted_at > '2025-10-01'"
        )
    )
    assert plan_text.count("$.payload") == plan_text.count("regexp_extract(") == 1
    assert "Python" not in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["slowest_urls_per_day", "top_users_per_city", "interval_first_ten_messages"],
)
def test_top_n_applies_window_group_limit_before_shuffle(
    spark, small_tables, plan, name
):
    assert "WindowGroupLimit Exchange" in " ".join(
        parse_plan_operators(plan(QUERIES[name](spark, small_tables)))
    )


@pytest.mark.parametrize(
    "name",
    [
        "client_sessions",
        "city_traffic_spikes",
        "city_slot_counts_as_of",
        "envelope_decode",
        "section_day_rollup",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, small_tables, plan, name):
    operators = parse_plan_operators(plan(QUERIES[name](spark, small_tables)))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_departments_are_broadcast_only_within_threshold(
    spark, strained, small_tables, plan
):
    def get_join_operators(session):
        employees_df = layouts.parse_employees(
            read_table(session, small_tables, "emp_lines")
        )
        departments_df = layouts.parse_departments(
            read_table(session, small_tables, "dept_lines")
        )
        return parse_plan_operators(
            plan(join_departments(employees_df, departments_df))
        )

    assert "Exchange" not in get_join_operators(spark)
    assert "SortMergeJoin" in get_join_operators(strained)


@pytest.mark.parametrize(
    ("max_values", "max_ranges", "wanted"), [(99, 9, 9), (99, 2, 1006), (2, 9, 49_003)]
)
def test_value_range_filter_skips_pages_outside_batch_ranges(
    spark, tmp_path, monkeypatch, max_values, max_ranges, wanted
):
    monkeypatch.setattr(pruning, "MAX_VALUES", max_values)
    monkeypatch.setattr(pruning, "MAX_RANGES", max_ranges)
    table = BatchTable(spark, str(tmp_path), "id bigint", searched_by="id")
    table.append(0, spark.range(100_000, 0, -1))
    batch_df = table.read().where("id IN (1000, 2000, 50000)")
    pruned_df = table.history().where(
        pruning.build_value_range_filter(batch_df, F.col("id"), 1)
    )
    assert pruned_df.toArrow().num_rows == wanted
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert wanted <= scan.metrics().apply("numOutputRows").value() <= wanted + 2000
