"""Tests for idempotent batch tables, the cell table, the offset ledger, output folders and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks import filesystem, workspace
from tallyworks.operators.cells import CELL_KEY, CellColumn
from tallyworks.sinks import batch_tables, folders
from tallyworks.sinks.batch_tables import BatchTable, SummaryTable
from tallyworks.sinks.cell_table import CellTable
from tallyworks.sinks.ledger import Ledger, MessageTable
from tallyworks.sinks.topics import KafkaTopic
from tallyworks.sources.messages import POSITION_SCHEMA
from tests.support import frame, to_sorted_rows, write_text

COUNTS_SCHEMA = "key string, n bigint"
TITLE_COLUMN = CellColumn("post", "title")


def test_append_skips_duplicate_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "with space"), COUNTS_SCHEMA)
    assert to_sorted_rows(table.read()) == []
    assert table.append(1, frame(spark, [("a", 1)], COUNTS_SCHEMA))
    assert not table.append(1, frame(spark, [("b", 2)], COUNTS_SCHEMA))
    assert table.append(10, frame(spark, [("c", 3)], COUNTS_SCHEMA))
    assert to_sorted_rows(table.history()) == [("a", 1, "1"), ("c", 3, "10")]


def test_read_ignores_uncommitted_files(spark, tmp_path):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    frame(spark, [("half", 1)], COUNTS_SCHEMA).write.options(
        **no_marker_options
    ).parquet(f"{tmp_path}/batch=0/attempt=x")
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert not table.holds(0)
    table.append(0, frame(spark, [("whole", 1)], COUNTS_SCHEMA))
    assert to_sorted_rows(table.read()) == [("whole", 1)]


@pytest.mark.parametrize("name", ["", "*", "../up", "a b"])
def test_append_rejects_invalid_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="named with"):
        BatchTable(spark, str(tmp_path), COUNTS_SCHEMA).append(
            name, frame(spark, [], COUNTS_SCHEMA)
        )


def test_compaction_preserves_totals_and_batch_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 3)
    table = SummaryTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for batch_id in [*range(7), 0, 4]:
        table.append(batch_id, frame(spark, [("a", 2**batch_id)], COUNTS_SCHEMA))
    assert to_sorted_rows(table.read()) == [("a", 127)]
    assert table.partials().count() <= 3
    assert to_sorted_rows(table.history()) == [
        ("a", 2**batch_id, str(batch_id)) for batch_id in range(7)
    ]


def test_small_batches_do_not_rewrite_large_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 2)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id, row_count in enumerate([50_000, 1, 1, 1, 1, 1]):
        table.append(batch_id, spark.range(row_count))
    assert table.read().count() == 50_005
    assert (
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("segment=*/*/part-*")
        )
        < 50_010
    )


def test_compaction_limits_file_count_and_still_skips_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 2)
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, searched_by="n")
    for batch_id in range(21):
        table.append(batch_id, frame(spark, [("a", batch_id)], COUNTS_SCHEMA))
    assert not table.append(3, frame(spark, [("replayed", 3)], COUNTS_SCHEMA))
    assert to_sorted_rows(table.history()) == [
        ("a", batch_id, str(batch_id)) for batch_id in range(21)
    ]
    assert len(table.read().inputFiles()) <= 4


def test_batch_failing_before_segment_rollover_is_written_once_on_retry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SEGMENT", 2)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(1))
    with pytest.raises(PySparkException, match="staged crash"):
        table.append(
            1, spark.range(1).select(F.raise_error(F.lit("staged crash")).alias("id"))
        )
    table.append(1, spark.range(1, 2))
    assert to_sorted_rows(table.read()) == [(0,), (1,)]


class TestCellTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> CellTable:
        return CellTable(spark, str(tmp_path)).create_if_absent(["post", "author"])

    @staticmethod
    def cells(table: CellTable, *rows: tuple):
        schema = "row_key string, col_family string, qualifier string, cell_value string, revision bigint"
        return frame(table.spark, rows, schema)

    def test_keeps_highest_revision_regardless_of_arrival_order(self, table):
        table.put(
            "a",
            self.cells(
                table,
                ("1", *TITLE_COLUMN, "new", 5),
                ("2", *TITLE_COLUMN, "gone", 1),
                ("2", "post", "", "", 1),
            ),
        )
        table.delete(
            "b",
            self.cells(
                table, ("2", *TITLE_COLUMN, None, 3), ("absent", *TITLE_COLUMN, None, 3)
            ),
        )
        table.compact()
        table.put(
            "c",
            self.cells(
                table,
                ("1", *TITLE_COLUMN, "old", 4),
                ("2", *TITLE_COLUMN, "too late", 2),
            ),
        )
        assert to_sorted_rows(table.scan().select(*CELL_KEY, "cell_value")) == [
            ("1", *TITLE_COLUMN, "new"),
            ("2", "post", "", ""),
        ]

        table.put("d", self.cells(table, ("2", *TITLE_COLUMN, "back", 4)))
        row_keys_df = frame(
            table.spark, [("2",), ("2",), ("absent",)], "row_key string"
        )
        assert to_sorted_rows(
            table.get(row_keys_df, TITLE_COLUMN).select("row_key", "cell_value")
        ) == [("2", "back")]

    def test_create_is_idempotent_and_drop_removes_all_data(self, table):
        table.put("a", self.cells(table, ("1", *TITLE_COLUMN, "kept", 1)))
        assert table.create_if_absent(["other"]).families() == ["post", "author"]
        assert table.scan().count() == 1

        assert not table.drop_if_exists().drop_if_exists().exists()
        with pytest.raises(FileNotFoundError):
            table.scan()
        assert table.create_if_absent(["other"]).families() == ["other"]
        assert table.scan().count() == 0

    def test_put_with_unknown_column_family_writes_nothing(self, table):
        with pytest.raises(PySparkException, match="unknown column family Post"):
            table.put(
                "a",
                self.cells(
                    table,
                    ("1", *TITLE_COLUMN, "fine", 1),
                    ("1", "Post", "title", "stray", 1),
                ),
            )
        assert table.scan().count() == 0


class TestMessageTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> MessageTable:
        return MessageTable(
            spark,
            f"{tmp_path}/messages",
            "text string",
            Ledger(spark, f"{tmp_path}/ledger", "group"),
        )

    @staticmethod
    def deliveries(table: MessageTable, *offsets: int, partition: int = 0):
        return frame(
            table.spark,
            [("t", partition, offset, None) for offset in offsets],
            f"{POSITION_SCHEMA}, text string",
        )

    def test_checks_only_overlapping_batches_and_fills_offset_gaps(self, table):
        table.take(0, self.deliveries(table, 1, 1, 5))
        table.take(1, self.deliveries(table, 6, 9))
        assert to_sorted_rows(
            table.ledger.overlapping(self.deliveries(table, 3, 5, 900))
        ) == [(0,)]
        non_overlapping_df = self.deliveries(table, 10).union(
            self.deliveries(table, 3, partition=1)
        )
        assert to_sorted_rows(table.ledger.overlapping(non_overlapping_df)) == []
        assert to_sorted_rows(
            table.take(2, self.deliveries(table, 1, 3, 9)).select("msg_offset")
        ) == [(3,)]

    def test_in_order_batch_is_written_without_join(self, table, monkeypatch, capsys):
        table.take(0, self.deliveries(table, 1, 5))
        original_append = table.append

        def explain_and_append(batch_id, df):
            df.explain()
            original_append(batch_id, df)

        monkeypatch.setattr(table, "append", explain_and_append)
        assert to_sorted_rows(
            table.take(1, self.deliveries(table, 6, 6, 9)).select("msg_offset")
        ) == [(6,), (9,)]
        assert "Join" not in capsys.readouterr().out

    def test_uncommitted_batch_is_committed_on_replay(self, table):
        table.append(0, self.deliveries(table, 1, 3))
        table.take(0, self.deliveries(table, 1, 3))
        assert table.read().count() == 2
        assert to_sorted_rows(table.ledger.read()) == [("group", 0, "t", 0, 1, 4, 2)]


def test_kafka_batch_is_resent_only_after_send_failure(spark, tmp_path, monkeypatch):
    send_attempts = []

    def fake_send(records_df):
        send_attempts.append(
            to_sorted_rows(
                records_df.select("value", F.col("headers")[0]["value"].alias("batch"))
            )
        )
        if len(send_attempts) == 1:
            raise ConnectionError

    topic = KafkaTopic(spark, str(tmp_path), "broker:9092")
    monkeypatch.setattr(topic, "_send", fake_send)
    messages_df = frame(
        spark, [("t", "key", "(a,1)")], "topic string, key string, value string"
    )
    with pytest.raises(ConnectionError):
        topic.publish(7, messages_df)
    topic.publish(7, messages_df)
    topic.publish(7, messages_df)
    assert send_attempts == [[("(a,1)", b"7")]] * 2


def test_overwriting_output_requires_replace_flag_and_successful_write(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_text(output_dir / "old", [])
    with pytest.raises(FileExistsError), folders.output_folder(spark, str(output_dir)):
        pass
    with pytest.raises(InterruptedError), folders.output_folder(
        spark, str(output_dir), replace=True
    ) as staging_dir:
        write_text(Path(staging_dir) / "half", [])
        raise InterruptedError
    assert [path.name for path in output_dir.iterdir()] == ["old"]

    with folders.output_folder(spark, str(output_dir), replace=True) as staging_dir:
        write_text(Path(staging_dir) / "new", [])
    assert [path.name for path in output_dir.iterdir()] == ["new"]
    assert len(list(tmp_path.glob("out.replaced-*/old"))) == 1


def test_export_warns_and_falls_back_to_parquet_without_avro(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(folders, "AVRO_FORMATS", ("missing_format",))
    assert folders.resolve_avro_format(spark) == "parquet"
    assert "Avro is not available" in caplog.text


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = workspace.materialize(spark.range(3), "numbers")
    with workspace.scratch_scope():
        (file,) = workspace.materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file) and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
