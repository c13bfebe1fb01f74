"""Test the toxicity classifier on unseen text. The insults are synthetic."""

from collections import Counter

import pytest

from tallyworks.llm import queries
from tallyworks.llm.tables import read_table
from tallyworks.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    TextGenerator,
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zorg", "zorgface", "grubwit", "grubwits")


def generate_toxic_text(generator: TextGenerator, word_count: int) -> str:
    return " ".join(
        f"{generator.prose(word_count // 3)} {generator.choice(INSULTS)}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    generator = TextGenerator(5)
    rows = [
        (
            doc_id,
            generator.prose(90) if doc_id % 5 else generate_toxic_text(generator, 90),
        )
        for doc_id in range(400)
    ] + make_edge_case_rows()
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9002, 0),
        (9006, 0),
        (77_777, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, rows)),
        frame(spark, labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_text_regardless_of_length_and_case(spark, model):
    generator = TextGenerator(6)
    toxic_texts = [
        generate_toxic_text(generator, 90),
        generate_toxic_text(generator, 30).upper(),
        f"{generator.prose(20_000)} {generate_toxic_text(generator, 30)}",
    ]
    clean_rows = [
        *make_edge_case_rows(),
        *((doc_id, generator.prose(200)) for doc_id in range(50)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + [(-1, text) for text in toxic_texts])
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5) == (row.doc_id == -1)
        for row in scored_rows
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and to_sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_score_is_independent_of_adjacent_rows(spark, model):
    fragments = ["so zo", "rg grub", "wit", None, ""]
    batch_scores = dict(
        to_sorted_rows(
            score_toxicity(documents(spark, enumerate(fragments)), model).select(
                "text", "score"
            )
        )
    )
    assert batch_scores == {
        text: score_toxicity(documents(spark, [(0, text)]), model).first().score
        for text in fragments
    }
    assert batch_scores[None] == batch_scores[""]


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert (
        (loaded.grams == model.grams).all()
        and (loaded.weights == model.weights).all()
        and loaded.bias == model.bias
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scores_are_constant_when_trained_on_fewer_than_two_classes(
    spark, labels, predicted
):
    docs_df = documents(spark, [(1, "one text"), (2, "another text"), (3, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA))
    )
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        score_toxicity(
            docs_df, train_toxicity(docs_df, frame(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_toxicity_scores_query_is_accurate_on_held_out_fold(spark, large_tables):
    scored_df = queries.toxicity_scores(spark, large_tables).join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        to_sorted_rows(scored_df.where("held_out").select("toxic", "predicted"))
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    read_table(spark, small_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    read_table(spark, small_tables, "labels").selectExpr(
        "doc_id", flip_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    original_scores, relabeled_scores = (
        to_sorted_rows(queries.toxicity_scores(spark, data_dir))
        for data_dir in (small_tables, str(tmp_path))
    )
    assert original_scores == relabeled_scores
