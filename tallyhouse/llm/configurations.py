"""Plan sequence packing from a histogram of chunk lengths by solving a cutting stock problem.

A configuration is a multiset of lengths that fits in one sequence. The linear program chooses a count for each
configuration so that the fewest sequences cover the histogram (Gilmore and Gomory, Operations Research 9, 1961). Its
size depends only on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain

import numpy as np

from tallyhouse.llm.batches import sizes_to_group_indices

Configuration = tuple[int, ...]

_ROUNDINGS, _PRICINGS, _UPDATES = 2, 12, 30
# A configuration's count is scaled by exp((price - 1) / temperature), with its price measured in sequences.
_TEMPERATURE = 1 / 512
# A new configuration starts at this fraction of its rarest length's demand and is pruned once its count is negligible.
_ENTRY_SHARE, _NEGLIGIBLE = 0.01, 1e-6
_ROUND_UP_THRESHOLD = 0.6


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering the histogram's chunks exactly.

    Solves and rounds the LP relaxation, then repeats on the residual demand. Remaining chunks are packed with
    best-fit decreasing.
    """
    remaining, plan = +Counter(histogram), Counter()
    for _ in range(_ROUNDINGS):
        if remaining:
            rounded, remaining = _round_solution(
                solve_lp_relaxation(remaining, capacity), remaining
            )
            plan += rounded
    return pack_best_fit_decreasing(remaining, capacity, plan)


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Find a near-optimal fractional solution by column generation, starting from a feasible solution.

    Each length has a dual price, measured in sequences. A knapsack subproblem finds the highest-value configurations
    at those prices, then multiplicative updates adjust counts and prices until the solution covers the histogram again.
    """
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths.tolist()], float)
    prices = lengths / capacity
    solution = {
        configuration: float(n)
        for configuration, n in pack_best_fit_decreasing(histogram, capacity).items()
    }
    for _ in range(_PRICINGS):
        for configuration in _solve_pricing_problem(lengths, prices, capacity):
            solution.setdefault(
                configuration,
                _ENTRY_SHARE * min(map(histogram.get, set(configuration))),
            )
        solution, prices = _apply_multiplicative_weights(
            solution, prices, lengths, demand
        )
    return solution


def _solve_pricing_problem(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> list[Configuration]:
    """Return the highest-value configuration containing each length, using a single unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    best_configs: list[Configuration] = [()] * (capacity + 1)
    n_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(lengths[0], capacity - lengths[0] + 1):
        candidate_values = (
            prices[: n_fitting[space]]
            + best_values[space - lengths[: n_fitting[space]]]
        )
        best_idx = candidate_values.argmax()
        # A small per-chunk penalty breaks ties in favour of fewer chunks.
        best_values[space] = candidate_values[best_idx] - _NEGLIGIBLE
        best_configs[space] = (
            int(lengths[best_idx]),
            *best_configs[space - lengths[best_idx]],
        )
    return [
        tuple(sorted((length, *best_configs[capacity - length]), reverse=True))
        for length in lengths.tolist()
    ]


def _apply_multiplicative_weights(
    solution: Mapping[Configuration, float],
    prices: np.ndarray,
    lengths: np.ndarray,
    demand: np.ndarray,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Update the configuration counts and dual prices with the multiplicative weights method.

    Each length has weight exp(price / temperature), and a configuration's count scales with its lengths' weights.
    Each update multiplies a weight by demand / coverage, damped by the mean number of chunks in that length's sequences.
    """
    sizes = np.array([len(configuration) for configuration in solution])
    flat_indices = sizes_to_group_indices(sizes) * len(lengths) + np.searchsorted(
        lengths, np.fromiter(chain.from_iterable(solution), int)
    )
    nonzero_indices, coefficients = np.unique(flat_indices, return_counts=True)
    config_idx, length_idx = np.divmod(nonzero_indices, len(lengths))
    initial_log_counts = np.log(np.fromiter(solution.values(), float))
    for _ in range(_UPDATES):
        reduced_profit = np.bincount(config_idx, coefficients * prices[length_idx]) - 1
        counts = np.exp(
            np.clip(initial_log_counts + reduced_profit / _TEMPERATURE, -200, 200)
        )
        chunk_counts = coefficients * counts[config_idx]
        coverage = (
            np.bincount(length_idx, chunk_counts, len(lengths))
            + np.finfo(np.float32).tiny
        )
        damping = np.maximum(
            np.bincount(length_idx, chunk_counts * sizes[config_idx], len(lengths))
            / coverage,
            1,
        )
        prices = np.maximum(
            prices
            + _TEMPERATURE * np.clip(np.log(demand / coverage), -50, 5) / damping,
            0,
        )
    return {
        configuration: n
        for configuration, n in zip(solution, counts.tolist())
        if n > _NEGLIGIBLE
    }, prices


def _round_solution(
    solution: Mapping[Configuration, float], demand: Counter[int]
) -> tuple[Counter, Counter[int]]:
    """Return integer counts that do not exceed `demand`, and the residual demand. Large fractions are rounded up."""
    floors = [
        (configuration, int(solution[configuration]))
        for configuration in sorted(solution, key=solution.get)
    ]
    by_fraction = sorted(
        solution, key=lambda configuration: solution[configuration] % 1
    )
    round_ups = [
        (configuration, 1)
        for configuration in by_fraction
        if solution[configuration] % 1 >= _ROUND_UP_THRESHOLD
    ]
    rounded, remaining = Counter(), demand.copy()
    for configuration, target_count in reversed(round_ups + floors):
        length_counts = Counter(configuration)
        if n := min(
            target_count,
            *(remaining[length] // count for length, count in length_counts.items()),
        ):
            rounded[configuration] += n
            remaining.subtract(
                {length: n * count for length, count in length_counts.items()}
            )
    return rounded, +remaining


def pack_best_fit_decreasing(
    histogram: Mapping[int, int],
    capacity: int,
    plan: Mapping[Configuration, int] | None = None,
) -> Counter:
    """Extend `plan` by placing each chunk, longest first, in the fullest sequence it fits. Identical sequences are batched."""
    groups = sorted(
        (capacity - sum(configuration), configuration, n)
        for configuration, n in (plan or {}).items()
    )
    for length in sorted(histogram, reverse=True):
        n_chunks = histogram[length]
        while n_chunks:
            idx = bisect_left(groups, (length,))
            free_space, configuration, n = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), n_chunks)
            )
            n_per_sequence = min(free_space // length, n_chunks)
            n_filled = min(n, n_chunks // n_per_sequence)
            insort(
                groups,
                (
                    free_space - n_per_sequence * length,
                    configuration + (length,) * n_per_sequence,
                    n_filled,
                ),
            )
            if configuration and n > n_filled:
                insort(groups, (free_space, configuration, n - n_filled))
            n_chunks -= n_per_sequence * n_filled
    updated_plan: Counter[Configuration] = Counter()
    for _, configuration, n in groups:
        updated_plan[tuple(sorted(configuration, reverse=True))] += n
    return updated_plan
