"""Tests that the q-gram filter finds exactly the same matches as brute-force all-pairs alignment."""

import re

import numpy as np
import pytest

from tallyworks.llm import decontamination, queries
from tallyworks.llm.decontamination import (
    MatchRule,
    PassageIndex,
    build_contamination_report,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm.corpus import (
    TextGenerator,
    run_duckdb_query,
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import frame, to_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(item: str, text: str, rule: MatchRule) -> int | None:
    """Align the item from every offset against the text and return the edit distance at the first length within budget, or None."""
    item_chars = np.array(list(item))
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(item), len(text) + 1), int)
    for length in range(1, min(len(item), rule.passage_chars) + 1):
        prev_costs = costs[: len(item) - length + 1]
        costs = prev_costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:],
            prev_costs[:, :-1] + (text_chars != item_chars[length - 1 :, None]),
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        if length >= min(len(item), rule.quote_chars) and costs.min() <= rule.budget(
            length
        ):
            return costs.min()
        if costs.min() > rule.budget(rule.passage_chars):
            break
    return None


def brute_force_matches(items: list[str], texts: list[str], rule: MatchRule) -> dict:
    distances = {
        (text_idx, item_idx): min_edit_distance(
            normalize_text(item), f" {normalize_text(text)} ", rule
        )
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if len(normalize_text(item)) >= rule.min_chars
    }
    return {
        pair: distance for pair, distance in distances.items() if distance is not None
    }


def add_typos(generator: TextGenerator, text: str, num_edits: int) -> str:
    edit_ops = generator.choice(([("", 1)], [("x", 0)], [("", 1), ("x", 0), ("š", 1)]))
    for _ in range(num_edits):
        position, (insert, skip) = generator.randrange(len(text)), generator.choice(
            edit_ops
        )
        text = text[:position] + insert + text[position + skip :]
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(60, 20, 0.05), MatchRule(edit_rate=0)]
)
@pytest.mark.parametrize("hits_at_once", [decontamination.HITS_AT_ONCE, 50])
def test_qgram_filter_matches_brute_force(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    generator = TextGenerator(7)
    items = [generator.prose(num_words) for num_words in (3, 7, 10, 15, 18, 40)] + [
        "ab" * 60
    ]
    texts = [
        generator.prose(generator.choice((0, 9)))
        + add_typos(generator, item, num_edits)
        + generator.prose(generator.choice((0, 9)))
        for item in items
        for num_edits in range(14)
    ]
    texts += [items[4][:50], items[4][50:], items[5][70:], "ab" * 400, ""]
    expected = brute_force_matches(items, texts, rule)
    assert PassageIndex(items, rule).search(texts) == expected and 0 < len(
        expected
    ) < len(texts)


@pytest.mark.parametrize("length", [50, 75, 100])
def test_finds_exact_quote_at_every_offset(length):
    generator = TextGenerator(9)
    item = normalize_text(generator.prose(60))
    quotes = [item[start : start + length] for start in range(len(item) - length + 1)]
    texts = [f"{generator.prose(9)} {quote} {generator.prose(9)}" for quote in quotes]
    assert PassageIndex([item], MatchRule()).search(texts) == {
        (text_idx, 0): 0 for text_idx in range(len(texts))
    }


def test_fuzzy_quote_search_matches_brute_force_at_every_offset():
    generator = TextGenerator(10)
    item = normalize_text(generator.prose(35))
    # The quotes and their typos are synthetic.
    quotes = [
        item[start : start + generator.randint(40, 110)]
        for start in range(len(item) - 40)
    ]
    texts = [
        generator.prose(3)
        + add_typos(generator, quote, generator.randrange(14))
        + generator.prose(3)
        for quote in quotes
    ]
    expected = brute_force_matches([item], texts, MatchRule())
    assert PassageIndex([item], MatchRule()).search(texts) == expected and 0 < len(
        expected
    ) < len(texts)


def test_long_quote_tolerates_one_edit_per_ten_characters():
    item = normalize_text(TextGenerator(11).prose(40)).replace(" ", "")[:100]
    # Simulate corruption by replacing every tenth character.
    text = "".join(
        "7" if position % 10 == 5 else character
        for position, character in enumerate(item)
    )
    assert (0, 0) in PassageIndex([item], MatchRule()).search([text])


@pytest.mark.parametrize("chars_per_pass", [10**6, 300])
def test_drops_contaminated_rows_and_keeps_edge_case_rows(
    either_session, chars_per_pass
):
    generator = TextGenerator(8)
    first, second, third = (generator.prose(30) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (3, None),
        (4, "lowest"),
        (5, "?!" * 40),
    ]
    contaminated_rows = [
        (1, f"{generator.prose(30_000)} {first}"),
        (2, f"{second.upper().replace(' ', ' \n')} {first}"),
        (9006, add_typos(generator, second, 4)),
        (None, third),
    ]
    docs_df = with_conflicting_columns(
        documents(either_session, contaminated_rows + make_edge_case_rows())
    )
    matches_df = find_benchmark_matches(
        docs_df,
        frame(either_session, items, BENCHMARK_SCHEMA),
        chars_per_pass=chars_per_pass,
    )
    report = to_sorted_rows(
        build_contamination_report(docs_df, matches_df).drop("min_edits")
    )
    expected_flagged = [(1, True, 1), (2, True, 2), (9006, True, 1), (None, True, 1)]
    assert report == sort_rows(
        expected_flagged + [(doc_id, False, 0) for doc_id, _ in make_edge_case_rows()]
    )
    cleaned_df = drop_contaminated(docs_df, matches_df)
    assert cleaned_df.columns == docs_df.columns and to_sorted_rows(
        cleaned_df.select("doc_id", "text")
    ) == sort_rows(make_edge_case_rows())


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "x" * 50)]), ([(1, "x" * 50)], [])]
)
def test_no_matches_when_either_input_is_empty(spark, rows, items):
    assert (
        find_benchmark_matches(
            documents(spark, rows), frame(spark, items, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )


def test_query_flags_all_verbatim_matches_with_few_extras(spark, medium_tables):
    flagged_ids = set(
        to_sorted_rows(
            queries.benchmark_contamination(spark, medium_tables)
            .where("contaminated")
            .select("doc_id")
        )
    )
    sql = "SELECT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    verbatim_ids = set(to_sorted_rows(run_duckdb_query(medium_tables, sql)))
    assert verbatim_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.2 * len(
        verbatim_ids
    )
