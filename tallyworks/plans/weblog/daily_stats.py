"""Incrementally updated daily latency statistics per URL."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.validation import filter_valid
from tallyworks.plans.weblog.latency import mean_ms
from tallyworks.sinks.batch_tables import SummaryTable
from tallyworks.sources.layouts import parse_requests


def _merge(stats: DataFrame) -> DataFrame:
    return stats.groupBy("log_date", "url").agg(
        F.sum("hits").alias("hits"),
        F.sum("total_ms").alias("total_ms"),
        F.max("max_ms").alias("max_ms"),
        F.max("line_no").alias("line_no"),
    )


class DailyUrlStats:
    """Summary table of daily latency statistics per URL, created at `path` on the first load."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "log_date date, url string, hits bigint, total_ms bigint, max_ms int, line_no bigint"
        self._table = SummaryTable(spark, path, schema, _merge)

    def merge_load(self, load_name: str, lines: DataFrame) -> bool:
        """Merge a load of web log lines spanning any dates. If already merged, return False without reading it."""
        if self._table.holds(load_name):
            return False
        latency = F.col("latency_ms")
        per_request_stats = {"hits": F.lit(1), "total_ms": latency, "max_ms": latency}
        return self._table.append(
            load_name,
            _merge(filter_valid(parse_requests(lines)).withColumns(per_request_stats)),
        )

    def catch_up(self, archive: DataFrame, num_loads: int) -> Self:
        """Merge archive lines above the table's `line_no` high-water mark, in up to `num_loads` loads."""
        high_water_mark = (
            None
            if self._table.is_empty()
            else self._table.partials().agg(F.max("line_no")).first()[0]
        )
        new_lines = (
            archive
            if high_water_mark is None
            else archive.where(F.col("line_no") > high_water_mark)
        )
        for load_name, lines in split_into_loads(new_lines, num_loads).items():
            self.merge_load(load_name, lines)
        return self

    def read(self) -> DataFrame:
        """Return the statistics with one row per date and URL."""
        return self._table.read().drop("line_no").select("*", mean_ms())


def split_into_loads(lines: DataFrame, num_loads: int) -> dict[str, DataFrame]:
    """Split an archive into equal `line_no` ranges, keyed by range name. Each range is scanned separately."""
    min_line_no, max_line_no = lines.agg(F.min("line_no"), F.max("line_no")).first()
    if min_line_no is None:
        return {}
    bounds = [
        min_line_no + (max_line_no + 1 - min_line_no) * index // num_loads
        for index in range(num_loads + 1)
    ]
    return {
        f"lines-{start}-{end - 1}": lines.where(
            F.col("line_no").between(start, end - 1)
        )
        for start, end in zip(bounds, bounds[1:])
        if start < end
    }
