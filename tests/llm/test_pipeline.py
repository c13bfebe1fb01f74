"""Tests that each pipeline stage removes only the content it targets. The corpus and its toxic terms are synthetic."""

import corpus_pipeline
from tallyworks.llm.tables import SCHEMAS, read_table
from tallyworks.sources.tables import table_path
from tallyworks.workspace import materialize
from tests.llm.corpus import (
    TextGenerator,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_rows


def write_tables(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        frame(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    generator = TextGenerator(10)
    boilerplate, question = generator.prose(12), generator.prose(30)
    texts = {doc_id: generator.prose(80) for doc_id in range(200)}
    toxic_ids = set(range(0, 100, 4))
    texts |= {doc_id: f"zorg {texts[doc_id]} grubwit zorg" for doc_id in toxic_ids}
    texts |= {doc_id: f"{boilerplate}\n{texts[doc_id]}" for doc_id in range(110, 116)}
    texts |= {
        121: generator.edited(texts[120], 1),
        122: texts[120],
        130: f"{texts[130]} {question}",
    }
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in [*texts.items(), *make_edge_case_rows()]
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(10, 200)]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    expected = {row for row in rows if row[0] not in toxic_ids}
    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    columns, stages = docs_df.columns, iter(corpus_pipeline.STAGES)

    def run_next_stage() -> set[tuple]:
        nonlocal docs_df
        name, stage = next(stages)
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == columns
        return set(to_sorted_rows(docs_df.select(*columns[:5])))

    assert run_next_stage() == expected
    rows_to_trim = {row for row in expected if row[0] in range(110, 115)}
    prefix_length = len(boilerplate) + 1
    expected = expected - rows_to_trim | {
        (row[0], row[1][prefix_length:], *row[2:4], row[4] - prefix_length)
        for row in rows_to_trim
    }
    assert run_next_stage() == expected
    assert run_next_stage() == {row for row in expected if row[0] not in (121, 122)}
    retained_rows = run_next_stage()
    assert retained_rows == {row for row in expected if row[0] not in (121, 122, 130)}
    assert next(stages)[1](spark, docs_df, data_dir).where("piece = 0").count() == len(
        retained_rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).count() == 0
