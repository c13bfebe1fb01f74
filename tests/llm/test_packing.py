"""Tests that sequence packing places every token exactly once and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.tables import read_table, get_tokenizer_path
from tallyworks.llm.tokens.configurations import (
    solve_knapsacks,
    plan_sequences,
    solve_relaxation,
)
from tallyworks.llm.tokens.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    documents,
    sort_rows,
    reference_token_ids,
    make_edge_case_rows,
    pack_token_ids,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

TOKENIZER = queries.PACKING_TOKENIZER


def assert_packed(pieces: list, rows: list[tuple], capacity: int) -> int:
    """Assert that the pieces match the input rows and are packed contiguously. Return the number of sequences."""
    expected = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(TOKENIZER, text), 0]
        for piece_idx, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_token_ids(piece_tokens)),
                )
            )
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**12), max_size=8
    )
)
def test_plan_covers_length_histogram_exactly(histogram):
    plan = plan_sequences(histogram, 24)
    planned_counts = Counter()
    for configuration, num_sequences in plan.items():
        assert num_sequences > 0 and 0 < sum(configuration) <= 24
        planned_counts.update(
            {
                length: num_sequences * count
                for length, count in Counter(configuration).items()
            }
        )
    assert planned_counts == histogram


def test_knapsack_solution_is_optimal():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes, weights = rng.integers(1, 30, 9), rng.integers(1, 100, 9)
        subsets = (
            list(subset)
            for count in range(10)
            for subset in combinations(range(9), count)
        )
        (selected,) = solve_knapsacks(sizes, weights, 40)
        assert sizes[selected].sum() <= 40
        assert weights[selected].sum() == max(
            weights[subset].sum() for subset in subsets if sizes[subset].sum() <= 40
        )


def test_lp_relaxation_and_rounding_approach_lower_bound_where_greedy_is_suboptimal():
    rng = Random(1)
    lengths = [
        rng.randrange(400, 900) for _ in range(50_000)
    ]  # Greedy packing wastes about 1/15 of the capacity here.
    lower_bound = sum(lengths) / 2048
    assert (
        lower_bound
        <= sum(solve_relaxation(np.bincount(lengths, minlength=2049)).values()) + 1e-3
        <= 1.002 * lower_bound
    )
    assert sum(plan_sequences(Counter(lengths), 2048).values()) <= 1.002 * lower_bound


def test_packs_and_assembles_edge_case_rows(either_session):
    rows = (
        make_edge_case_rows()
        + [(doc_id, "same few words") for doc_id in range(300)]
        + [(1, "a " * 63), (2, "a " * 64)]
    )
    docs_df = with_conflicting_columns(documents(either_session, rows))
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(TOKENIZER), 0, capacity=64, with_ids=True
    )
    pieces = packed_df.collect()
    assert_packed(pieces, rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(TOKENIZER), 0).count()
        == 0
    )


def test_query_sequence_count_is_within_one_of_lower_bound(spark, medium_tables):
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    rows = to_sorted_rows(
        read_table(spark, medium_tables, "documents").select("doc_id", "text")
    )
    assert (
        assert_packed(pieces, rows, 2048)
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )
