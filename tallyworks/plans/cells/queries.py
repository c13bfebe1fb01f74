"""Cell table queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.cells import blog, users
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sources.messages import ACTIONS_TOPIC, filter_by_topic
from tallyworks.sources.records import read_visits
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_output_path


def _read_blog_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "blog_cells"), read_table(
        spark, data_dir, "blog_mutations"
    )


def _user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_city_cells")


def _create_blog_table(spark: SparkSession, data_dir: str) -> CellTable:
    cells, mutations = _read_blog_inputs(spark, data_dir)
    output_dir = new_output_path(spark, "blog")
    table = blog.open_blog_table(spark, f"{output_dir}/blog", cells)
    blog.merge_mutations(table, mutations, f"{output_dir}/quarantine")
    return table


def _create_user_table(spark: SparkSession, data_dir: str) -> CellTable:
    return users.load_user_table(
        CellTable(spark, new_output_path(spark, "users")), _user_cells(spark, data_dir)
    )


def blog_store_merge_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English titles in the stored blog table after applying all mutations."""
    return (
        _create_blog_table(spark, data_dir)
        .scan(blog.COLUMNS["title_english"])
        .select("row_key", "cell_value")
    )


def stored_family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored user table's `info` family and blog table's `artitle` family in row key order."""
    scans = {
        "user_city": _create_user_table(spark, data_dir).scan_family("info"),
        "blog": _create_blog_table(spark, data_dir).scan_family("artitle"),
    }
    return DataFrame.union(
        *(
            cells.select(F.lit(name).alias("table_name"), "*")
            for name, cells in scans.items()
        )
    )


def blog_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sparse blog cells into a wide table."""
    return blog.pivot_cells(read_table(spark, data_dir, "blog_cells"))


def blog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the blog table's puts and deletes."""
    return blog.build_change_feed(*_read_blog_inputs(spark, data_dir))


def blog_delete_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the blog mutations, with each delete removing only the latest version instead of the whole cell."""
    return blog.replay_versioned_mutations(*_read_blog_inputs(spark, data_dir))


def user_city_family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the user table's `info` family with their current city."""
    return users.scan_cities(_user_cells(spark, data_dir))


def user_city_bulk_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current city for every key in the actions topic, flagging keys with no match in the user table."""
    messages = filter_by_topic(
        read_table(spark, data_dir, "broker_messages"), ACTIONS_TOPIC
    )
    return users.get_cities(
        messages.select(F.col("msg_key").alias("user_id")).dropna(),
        _user_cells(spark, data_dir),
    )


def user_city_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted copy of the user table with one version per cell."""
    return users.write_compacted(
        _user_cells(spark, data_dir), new_output_path(spark, "compacted-users")
    )


def user_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's city history as validity intervals."""
    return users.build_city_history(_user_cells(spark, data_dir))


def user_city_merge_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visited cities into a copy of the user table and return every user's city."""
    return users.merge_visited_cities(
        _create_user_table(spark, data_dir), read_visits(spark, data_dir)
    )
