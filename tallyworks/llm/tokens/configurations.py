"""Bin packing of a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses a count for each configuration to
cover all pieces with the fewest sequences. Its size depends only on the capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The piece lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

# A length's weight decays by a factor of exp(-DECAY) as its coverage goes from 0 to 1.
DECAY = 0.01
# Maximum fraction of a length's demand covered per step. With few distinct lengths, steps are cheap and kept smaller.
MAX_STEP = 1 / 8
MIN_STEPS = 1024
# Pricing solves one knapsack for each random group of this many bundles, which yields many configurations at once.
BUNDLES_PER_KNAPSACK = 128


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the sequence count per configuration that packs exactly the pieces in the length `histogram`."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    plan = _allocate_exact_fits(demand)
    plan += _allocate_rounded(solve_relaxation(demand), demand)
    return _best_fit_decreasing(plan, demand)


def solve_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Return fractional configuration counts that cover `demand[length]` pieces of each length.

    Uses the multiplicative weights method for covering LPs (Garg and Koenemann, 1998). Each weight is initialized
    to its length. Each iteration solves knapsacks to find maximum-weight configurations, adds a small amount of each,
    and lowers the weights of the lengths they cover, so that less-covered lengths are selected next.
    """
    capacity = len(demand) - 1
    lengths, copies = _build_binary_bundles(demand)
    step = min(MAX_STEP, np.count_nonzero(demand) / MIN_STEPS)
    coverage = np.zeros(capacity + 1)
    rng = np.random.default_rng(0)
    solution: Counter[Configuration] = Counter()
    while len(
        candidates := rng.permutation(np.flatnonzero(coverage[lengths] < 1 - 1e-9))
    ):
        sizes = lengths[candidates] * copies[candidates]
        for selected in solve_knapsacks(
            sizes, sizes * np.exp(-DECAY * coverage[lengths[candidates]]), capacity
        ):
            pieces = np.repeat(
                lengths[candidates[selected]], copies[candidates[selected]]
            ).tolist()
            gains = {
                length: multiplicity / demand[length]
                for length, multiplicity in Counter(pieces).items()
            }
            increment = min(
                min(step, 1 - coverage[length]) / gain for length, gain in gains.items()
            )
            for length, gain in gains.items():
                coverage[length] += increment * gain
            solution[tuple(sorted(pieces, reverse=True))] += increment
    return +solution


def solve_knapsacks(
    sizes: np.ndarray, weights: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Return the indices of the maximum-weight subset within `capacity` for each group of consecutive items.

    Each group has up to `BUNDLES_PER_KNAPSACK` items. The 0/1 knapsack dynamic program is vectorized across groups.
    """
    num_knapsacks = -(-len(sizes) // BUNDLES_PER_KNAPSACK)
    padding = (0, -len(sizes) % num_knapsacks)
    sizes = np.pad(sizes, padding).reshape(num_knapsacks, -1)
    weights = np.pad(weights, padding).reshape(num_knapsacks, -1).astype(np.float32)
    knapsack_indices = np.arange(num_knapsacks)
    num_items = sizes.shape[1]

    # The left half represents negative capacity, so that shifting a row by an item's size is just a view.
    dp_table = np.zeros((num_knapsacks, 2 * capacity + 1), np.float32)
    dp_table[:, :capacity] = -np.inf
    best = dp_table[:, capacity:]
    shifted = sliding_window_view(dp_table, capacity + 1, axis=1)
    taken = np.empty((num_items, num_knapsacks, capacity + 1), bool)
    for item in range(num_items):
        with_item = shifted[knapsack_indices, capacity - sizes[:, item]]
        with_item += weights[:, item, None]
        np.greater(with_item, best, out=taken[item])
        np.maximum(best, with_item, out=best)

    free_space = np.full(num_knapsacks, capacity)
    selected = np.zeros((num_knapsacks, num_items), bool)
    for item in reversed(range(num_items)):
        selected[:, item] = taken[item, knapsack_indices, free_space]
        free_space -= sizes[:, item] * selected[:, item]
    return [
        knapsack * num_items + np.flatnonzero(row)
        for knapsack, row in enumerate(selected)
    ]


def _build_binary_bundles(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each length's demand into bundles of 1, 2, 4, ... pieces that can sum to any count fitting one sequence."""
    bundles = []
    for length in np.flatnonzero(demand):
        remaining = min(demand[length], (len(demand) - 1) // length)
        copies = 1
        while remaining > 0:
            bundles.append((length, min(copies, remaining)))
            remaining, copies = remaining - copies, 2 * copies
    lengths, copies = np.array(bundles, np.int64).reshape(-1, 2).T
    return lengths, copies


def _allocate(
    configuration: Configuration, max_sequences: int, demand: np.ndarray
) -> int:
    """Allocate as many sequences as `demand` allows, up to `max_sequences`, and deduct their pieces in place."""
    piece_counts = Counter(configuration)
    num_sequences = int(
        min(
            max_sequences,
            *(demand[length] // count for length, count in piece_counts.items()),
        )
    )
    for length, count in piece_counts.items():
        demand[length] -= num_sequences * count
    return num_sequences


def _allocate_exact_fits(demand: np.ndarray) -> Counter[Configuration]:
    """Presolve by allocating single pieces and pairs that fill a sequence exactly, which preserves optimality."""
    capacity = len(demand) - 1
    exact_fits = [
        (capacity,),
        *((capacity - length, length) for length in range(1, capacity // 2 + 1)),
    ]
    return +Counter({fit: _allocate(fit, demand[fit[0]], demand) for fit in exact_fits})


def _allocate_rounded(
    solution: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Round all counts down, then round up zero-waste configurations by largest remainder while demand allows."""
    plan = Counter(
        {
            configuration: _allocate(configuration, int(n), demand)
            for configuration, n in solution.items()
        }
    )
    for configuration in sorted(
        solution, key=lambda configuration: -(solution[configuration] % 1)
    ):
        if sum(configuration) == len(demand) - 1:
            plan[configuration] += _allocate(configuration, 1, demand)
    return +plan


def _best_fit_decreasing(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Pack each piece remaining after rounding, longest first, into the fullest sequence that can fit it."""
    capacity = len(demand) - 1
    by_free_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    for configuration, num_sequences in plan.items():
        by_free_space[capacity - sum(configuration)].append(
            (configuration, num_sequences)
        )
    by_free_space[capacity].append(((), int(demand.sum()) + 1))

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            configuration, num_sequences = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            by_free_space[free_space - copies * length].append(
                (configuration + (length,) * copies, num_filled)
            )
            if num_filled < num_sequences:
                by_free_space[free_space].append(
                    (configuration, num_sequences - num_filled)
                )
            remaining -= num_filled * copies

    packed: Counter[Configuration] = Counter()
    for sequences in by_free_space[:capacity]:
        for configuration, num_sequences in sequences:
            packed[tuple(sorted(configuration, reverse=True))] += num_sequences
    return packed
