"""Test quality metrics against a brute-force reference, and filter decisions against labels the filter never sees."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import quality, queries
from tallyworks.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    language_references,
)
from tallyworks.llm.tables import read_table
from tests.llm.corpus import (
    COMMON_WORDS,
    TextGenerator,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def run_quality_checks(spark, rows):
    docs_df = with_conflicting_columns(frame(spark, rows, SCHEMA))
    return evaluate_quality(docs_df, language_references(docs_df))


def test_base_counts_match_brute_force(either_session):
    generator = TextGenerator(2)
    fragments = ["a", "b", "A", "é(", "#|", "a b", "\\E", "\n", "\n", "\v", "\r\n"]
    texts = [
        " ".join(generator.choices(fragments, k=generator.randrange(90)))
        for _ in range(200)
    ] + ["a a a", "a a a a"]
    rows = [
        (*row, generator.choice(("en", "xx", None)))
        for row in [*enumerate(texts), *make_edge_case_rows()]
    ]
    expected = sort_rows(
        (doc_id, *compute_base_counts(text or "")) for doc_id, text, _ in rows
    )
    result_df = run_quality_checks(either_session, rows)
    assert to_sorted_rows(result_df.select("doc_id", *COUNT_COLUMNS)) == expected
    assert result_df.where("kept IS NULL OR kept AND base_failed").count() == 0


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1.0, 3.0], [2.0, 6.0]),
        ([1.0, 0.0], [0.0, 5.0]),
        ([1.0, 0.0], [1.0, 1.0]),
        ([0.0, 0.0], [1.0, 1.0]),
    ]
    pairs_df = frame(spark, pairs, "p array<double>, q array<double>")
    distances = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(F.col("p"), F.col("q"))
        ).collect()
    ]
    assert distances == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None]
    )


def test_rejects_low_quality_text_and_keeps_prose_of_varying_length(spark):
    generator = TextGenerator(3)
    prose_texts = [
        generator.prose(word_count) for word_count in [*range(50, 400, 5), 5000]
    ]
    low_quality_texts = [
        " ".join(f"{word}###" for word in generator.words(200)),
        generator.prose(200).upper(),
        " ".join(generator.word() for _ in range(200)),
        " ".join(str(generator.randrange(10**6)) for _ in range(200)),
    ]
    unknown_language_rows = [
        (-1, low_quality_texts[0], None),
        (-2, low_quality_texts[0], "rare"),
    ]
    result_df = run_quality_checks(
        spark,
        [
            (doc_id, text, "en")
            for doc_id, text in enumerate(prose_texts + low_quality_texts)
        ]
        + unknown_language_rows,
    )
    assert to_sorted_rows(result_df.where("kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(-2, len(prose_texts))
    ]
    assert (
        result_df.where(
            "base_failed OR doc_id < 0 AND char_distance IS NOT NULL"
        ).count()
        == 0
    )


def test_keeps_prose_when_one_third_of_corpus_is_duplicate_spam(spark):
    generator = TextGenerator(5)
    texts = [generator.prose(200) for _ in range(40)] + [
        "BUY cheap pills now!!! " * 100
    ] * 20
    result_df = run_quality_checks(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    assert to_sorted_rows(result_df.where("kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(40)
    ]


def test_language_references_contain_common_words(spark):
    generator = TextGenerator(4)
    docs_df = frame(
        spark, [(doc_id, generator.prose(200), "en") for doc_id in range(20)], SCHEMA
    )
    (reference,) = language_references(docs_df, common_words=10).collect()
    assert set(reference.common_words) == set(COMMON_WORDS)
    assert sum(reference.word_shares) == pytest.approx(1)


@pytest.mark.parametrize("count", [3, 50])
def test_binning_preserves_all_common_words(spark, monkeypatch, count):
    monkeypatch.setattr(quality, "WORD_BINS", 64)
    monkeypatch.setattr(quality, "SHORT_WORD_CHARS", 2)
    generator, weights = TextGenerator(6), Counter()
    texts = [generator.prose(128) for _ in range(20)]
    for words in (text.lower().split() for text in texts):
        for word in words:
            weights[word] += math.ceil(100 * (len(set(words)) / len(words)))
    top_words = sorted(weights, key=lambda word: (-weights[word], word))[:count]
    shares = {word: weights[word] / weights.total() for word in top_words}
    docs_df = frame(spark, [(0, text, "en") for text in texts], SCHEMA)
    (reference,) = language_references(
        docs_df, common_words=count, min_word_share=0.02
    ).collect()
    expected = {word: share for word, share in shares.items() if share >= 0.02}
    assert expected and dict(
        zip(reference.common_words, reference.word_shares)
    ) == pytest.approx(expected)


def test_language_without_common_words_is_filtered_by_character_distance(spark):
    generator = TextGenerator(7)
    texts = [
        " ".join(generator.word() + generator.word() for _ in range(200))
        for _ in range(30)
    ]
    result_df = run_quality_checks(
        spark,
        [
            (doc_id, text, "xx")
            for doc_id, text in enumerate([*texts, texts[0].upper()])
        ],
    )
    assert to_sorted_rows(
        result_df.where("NOT kept").select("doc_id", "word_distance")
    ) == [(30, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert run_quality_checks(spark, []).count() == 0


def test_quality_verdicts_query_agrees_with_labels(spark, medium_tables):
    labeled_df = queries.quality_verdicts(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        to_sorted_rows(labeled_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
