"""Test that key lookups return all matching rows while skipping most unrelated data."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators import pruning
from tallyworks.operators.cells import CellColumn
from tallyworks.sinks.batch_tables import LOOKUP_PAGE_ROWS
from tallyworks.sinks.cell_table import CellTable
from tests.support import frame, to_sorted_rows

COUNT_COLUMN = CellColumn("info", "count")
NUM_FILES = 2


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by Parquet scans. `df` must already have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(("max_values", "max_ranges"), [(100, 64), (100, 2), (2, 64)])
def test_key_range_filter_has_no_false_negatives(
    spark, monkeypatch, max_values, max_ranges
):
    monkeypatch.setattr(pruning, "MAX_VALUES", max_values)
    monkeypatch.setattr(pruning, "MAX_RANGES", max_ranges)
    lookup_keys = ["", "a", "a", "ab", "é", "\uffee", "\U0001f600", None]
    keys_df, stored_df = (
        frame(spark, [(key,) for key in keys], "key string")
        for keys in (lookup_keys, [*lookup_keys, "aa", "z"])
    )
    matched_keys = {
        key
        for (key,) in to_sorted_rows(
            stored_df.where(pruning.build_key_range_filter(keys_df, F.col("key")))
        )
    }
    assert matched_keys >= set(lookup_keys) - {None}
    assert ("aa" in matched_keys) == (min(max_values, max_ranges) == 2)


def test_lookup_skips_pages_outside_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = CellTable(session, f"{tmp_path}/counts").create_if_absent(
        [COUNT_COLUMN.family]
    )
    permuted_id = F.col("id") * 7919 % 50_000
    cells_df = session.range(0, 50_000, 1, NUM_FILES).select(
        *COUNT_COLUMN.cell(F.format_string("%05d", permuted_id), permuted_id)
    )
    table.put("all", cells_df.withColumn("revision", F.lit(1)))

    keys_df = frame(
        session, [("00007",), ("49990",), ("absent",), (None,)], "row_key string"
    )
    result_df = table.get(keys_df, COUNT_COLUMN).select("cell_value")
    assert sorted(result_df.collect()) == [("49990",), ("7",)]
    assert 0 < count_scanned_rows(result_df) <= 2 * NUM_FILES * LOOKUP_PAGE_ROWS
    assert table.get(keys_df.where("row_key IS NULL"), COUNT_COLUMN).count() == 0
