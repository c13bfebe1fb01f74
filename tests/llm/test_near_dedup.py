"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import queries, statements
from tallyworks.llm.near_dedup.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyworks.llm.near_dedup.sketches import (
    SimilarityConfig,
    compute_bands_and_sketches,
    pairwise_hamming_distances,
)
from tests.llm.corpus import (
    TextGenerator,
    run_duckdb_query,
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
            if words
            else set()
        )
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        if intersection_size and 100 * intersection_size >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    result = []
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (
                row[0]
                for row, group in zip(rows, groups)
                if group == doc_group and row[0] is not None
            ),
            default=None,
        )
        result.append((doc_id, len(shingles), min_doc_id, doc_id == min_doc_id))
    return sort_rows(result)


def corpus() -> list[tuple]:
    generator = TextGenerator(9)
    original = generator.prose(120)
    excluded_original = generator.prose(120)
    shared_prefix = generator.prose(60)
    texts = [
        original,
        *(generator.edited(original, generator.randint(0, 6)) for _ in range(150)),
    ]
    texts += [
        generator.edited(excluded_original, generator.randint(1, 4)) for _ in range(80)
    ]
    texts += [
        f"{shared_prefix} {generator.prose(generator.randint(5, 40))}"
        for _ in range(60)
    ]
    texts.append(generator.prose(100))
    for _ in range(40):
        texts.append(generator.edited(texts[-1], 2))
    words = [f"w{i}" for i in range(45)]
    texts += [" ".join(words[:count]) for count in (34, 44, 7, 8, 5, 4)]
    texts += ["Few words", "few\tWORDS ", "few words too", "É", "é", "fewwords"]
    return (
        list(zip(generator.sample(range(len(texts)), len(texts)), texts))
        + make_edge_case_rows()
    )


@pytest.mark.parametrize(("session", "group_nodes"), [("spark", 512), ("strained", 6)])
def test_groups_match_brute_force(request, session, group_nodes):
    docs_df = with_conflicting_columns(
        documents(request.getfixturevalue(session), corpus())
    )
    assert to_sorted_rows(
        find_near_duplicate_groups(docs_df, group_nodes=group_nodes)
    ) == brute_force_near_dedup(corpus())


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(3, "a b"), (2, "A B"), (None, "a  b"), *make_edge_case_rows()]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {(2, "A B"), *make_edge_case_rows()}
    )


@pytest.mark.parametrize(("shared", "passes"), [(300, True), (120, False)])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(shared, passes):
    config = SimilarityConfig()
    rng = np.random.default_rng(2)
    unique_per_set = (400 - shared) // 2
    for _ in range(300):
        union = rng.integers(0, 2**64, 400, np.uint64)
        bands, sketches = compute_bands_and_sketches(
            [union[unique_per_set:], union[:-unique_per_set]], config
        )
        assert (
            pairwise_hamming_distances(sketches[:1], sketches[1:]).item()
            <= config.max_odd_bits
        ) == passes
        assert (bands[0] == bands[1]).any() or not passes


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert to_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force_near_dedup(rows)


def test_query_matches_reference_sql(spark, medium_tables):
    result = queries.near_duplicates(spark, medium_tables).toArrow()
    assert_same_rows(
        result, run_duckdb_query(medium_tables, statements.NEAR_DUPLICATES)
    )
