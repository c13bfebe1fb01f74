"""Tests that line deduplication matches a brute-force reference regardless of how the corpus is batched."""

from collections import defaultdict

import pytest

from tallyworks.llm import queries, statements
from tallyworks.llm.line_dedup import LineIndex, remove_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    run_duckdb_query,
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows: list[tuple], min_documents: int = 5) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add((doc_id is not None, doc_id))
    max_doc_id_by_line = {
        line: max(ids)[1]
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= min_documents
    }
    cleaned_rows = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        cleaned_rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(cleaned_rows)


def corpus() -> list[tuple]:
    generator = TextGenerator(1)
    line_pool = [generator.prose(10) for _ in range(60)] + [
        "x" * 39,
        "x" * 40,
        "𠀀" * 39,
        "é" * 40 + "A",
        "É" * 40 + "a",
        "",
    ]
    hot_line = generator.prose(10)

    def make_line() -> str:
        text = hot_line if generator.random() < 1 / 3 else generator.choice(line_pool)
        return generator.choice((text, text, text.upper(), f"\t{text} \r", f" {text}"))

    doc_ids = [*range(120), None, None, 5, 5]
    return [
        (doc_id, "\n".join(make_line() for _ in range(generator.randint(1, 8))))
        for doc_id in doc_ids
    ] + make_edge_case_rows()


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_brute_force(either_session, batches):
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(documents(either_session, corpus())), batches=batches
    )
    assert to_sorted_rows(cleaned_df.select(*RESULT_COLUMNS)) == brute_force_line_dedup(
        corpus()
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_dropped",
    ]


def test_index_handles_out_of_order_documents_replays_and_compaction(spark, tmp_path):
    rows = corpus()
    for batch_id in range(7):
        index = LineIndex(spark, f"{tmp_path}/it's an index", fanout=2)
        batch_df = documents(
            spark, [row for row in rows if (row[0] or 0) % 7 == batch_id]
        )
        index.add(batch_df, batch_id)
        index.add(batch_df, batch_id)
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (1, 4, 5), (0, 6, 6)]
    assert to_sorted_rows(
        index.clean(documents(spark, rows)).select(*RESULT_COLUMNS)
    ) == brute_force_line_dedup(rows)


def test_known_duplicate_line_is_not_stored_again(spark, tmp_path):
    old_line, new_line = "o" * 40, "n" * 40
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    index.add(documents(spark, [(9, old_line), (8, old_line)]), 0)
    index.add(documents(spark, [(7, f"{old_line}\n{new_line}")]), 1)
    assert to_sorted_rows(
        spark.read.parquet(index.runs()[-1].path).drop("line_hash")
    ) == [(1, 7)]


def test_index_rejects_batch_gaps_and_config_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="batch 0 must"):
        LineIndex(spark, str(tmp_path)).add(documents(spark, []), 1)
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), min_documents=2)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_tables):
    result = queries.repeated_line_removal(spark, medium_tables).toArrow()
    assert_same_rows(
        result, run_duckdb_query(medium_tables, statements.REPEATED_LINE_REMOVAL)
    )
