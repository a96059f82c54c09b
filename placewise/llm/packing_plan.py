"""Choose length combinations (patterns) and repeat counts that pack a length histogram into few sequences.

Implements non-negative least squares histogram packing (Krell et al., 2021). The cost is independent of the number
of documents, but memory grows quadratically with sequence capacity, and runtime grows faster still.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_SHORTLIST_SIZE = 2048
_ADMITTED_PER_SHORTLIST = 32
_UPDATE_BATCH_SIZE = 64
_TOLERANCE = 1e-9
_ROUNDING_SLACK = 1e-6


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return pattern repeat counts that cover exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The last index of the histogram is the capacity. No pattern's total length exceeds it.
    """
    capacity = len(histogram) - 1
    partial_histogram = np.concatenate([[0], histogram[1:-1], [0]]).astype(np.int64)
    patterns = find_exact_patterns(partial_histogram)
    fitted_repeats = fit_repeat_counts(patterns, partial_histogram)
    plans = []
    # Rounding down leaves more pieces for best-fit decreasing, which performs better on a sparse histogram.
    for round_fn in (np.rint, np.floor):
        repeats = round_fn(fitted_repeats + _ROUNDING_SLACK).astype(np.int64)
        plan, residual = _fill_patterns(
            patterns[repeats > 0], repeats[repeats > 0], partial_histogram
        )
        plans.append(plan + _pack_best_fit_decreasing(residual, capacity))
    return min(plans, key=Counter.total) + Counter(
        {(capacity,): int(histogram[capacity])}
    )


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all pairs and triples of observed lengths that sum to the capacity, as zero-padded rows of three."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    patterns = [np.zeros((0, 3), np.int64)]
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(max(shortest, 1), (capacity - shortest) // 2 + 1)
        candidates = np.column_stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
        patterns.append(candidates[is_present[candidates].all(axis=1)])
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram using the Lawson-Hanson active set method.

    Residuals are weighted by the square root of the length, since short pieces are easy to pack afterwards. At most
    one pattern per length gets a nonzero count, which keeps the rounding loss small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    scale = max(histogram.max(), 1)
    active_set = _ActiveSet(patterns, weights, histogram / scale)
    columns = patterns.T.copy()
    while len(patterns):
        weighted_residual = active_set.pull()
        previous_error = active_set.error()
        gains = (
            weighted_residual[columns[0]]
            + weighted_residual[columns[1]]
            + weighted_residual[columns[2]]
        )
        shortlist = np.argpartition(-gains, min(len(gains), _SHORTLIST_SIZE) - 1)[
            :_SHORTLIST_SIZE
        ]
        candidates = patterns[shortlist]
        for _ in range(_ADMITTED_PER_SHORTLIST):
            gains = active_set.pull()[candidates].sum(axis=1)
            if gains.max() <= _TOLERANCE or not active_set.admit(
                shortlist[gains.argmax()]
            ):
                break
        if active_set.error() >= previous_error * (1 - _TOLERANCE):
            break
    repeats = np.zeros(len(patterns))
    np.add.at(
        repeats,
        active_set.members[active_set.taken],
        active_set.repeats[active_set.taken] * scale,
    )
    return repeats


class _SymmetricMatrix:
    """A sum of outer products. Rank-one updates are batched, which is much faster than applying them one by one."""

    def __init__(self, size: int):
        self._matrix = np.zeros((size, size))
        self._count = 0
        self._vectors = np.zeros((_UPDATE_BATCH_SIZE, size))
        self._factors = np.zeros(_UPDATE_BATCH_SIZE)

    def add_outer(self, vector: np.ndarray, factor: float) -> None:
        if self._count == _UPDATE_BATCH_SIZE:
            self._matrix += (self._vectors.T * self._factors) @ self._vectors
            self._factors[:] = self._count = 0
        self._vectors[self._count], self._factors[self._count] = vector, factor
        self._count += 1

    def times(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a sparse vector."""
        return (
            values @ self._matrix[indices]
            + (self._vectors[:, indices] @ values * self._factors) @ self._vectors
        )


class _ActiveSet:
    """Slots for patterns with positive counts, and their inverse Gram matrix, maintained by rank-one updates."""

    def __init__(self, patterns: np.ndarray, weights: np.ndarray, target: np.ndarray):
        self._patterns = patterns
        self._weights = weights
        self._target = target
        self._inverse = _SymmetricMatrix(len(target))
        self._lengths = np.zeros((3, len(target)), np.int64)
        self.taken, self.members, self.repeats = (
            np.zeros(len(target), dtype) for dtype in (bool, np.int64, float)
        )

    def pull(self) -> np.ndarray:
        """Return the weighted residual per length, which is proportional to the negative gradient of the error."""
        return self._weights * self._residual()

    def error(self) -> float:
        """Return the weighted sum of squared residuals."""
        return float(self._weights @ self._residual() ** 2)

    def admit(self, pattern_index: int) -> bool:
        """Add a pattern to the active set and drop any whose counts fall to zero.

        Returns False without adding it if it is linearly dependent on the active patterns.
        """
        slot = self.taken.argmin()
        lengths = self._patterns[pattern_index]
        column = np.bincount(lengths, minlength=len(self._target)) * self._weights
        inner_products = column[self._lengths].sum(axis=0) * self.taken
        nonzero_slots = np.flatnonzero(inner_products)
        direction = (
            self._inverse.times(nonzero_slots, -inner_products[nonzero_slots])
            * self.taken
        )
        schur_complement = column[lengths].sum() + inner_products @ direction
        if schur_complement <= _TOLERANCE:
            return False
        (
            direction[slot],
            self.taken[slot],
            self.members[slot],
            self._lengths[:, slot],
        ) = (1, True, pattern_index, lengths)
        self._inverse.add_outer(direction, 1 / schur_complement)
        optimum = (
            self.repeats + self.pull()[lengths].sum() / schur_complement * direction
        )
        while len(blocking_slots := np.flatnonzero(self.taken & (optimum <= 0))):
            step_sizes = self.repeats[blocking_slots] / np.maximum(
                self.repeats[blocking_slots] - optimum[blocking_slots], _TOLERANCE**2
            )
            self.repeats += step_sizes.min() * (optimum - self.repeats)
            optimum = self._drop(blocking_slots[step_sizes.argmin()], optimum)
        self.repeats = optimum
        return True

    def _residual(self) -> np.ndarray:
        return self._target - sum(
            np.bincount(lengths, self.repeats, len(self._target))
            for lengths in self._lengths
        )

    def _drop(self, slot: int, optimum: np.ndarray) -> np.ndarray:
        row = self._inverse.times(np.array([slot]), np.ones(1))
        self._inverse.add_outer(row, -1 / row[slot])
        self.taken[slot] = False
        return (optimum - row * (optimum[slot] / row[slot])) * self.taken


def _fill_patterns(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Cap the rounded repeat counts by the available pieces, and return the plan and the residual histogram."""
    plan, residual = Counter(), histogram.copy()
    for pattern, count in zip(patterns.tolist(), repeats.tolist()):
        length_counts = Counter(filter(None, pattern))
        if count := min(
            count,
            *(
                int(residual[length]) // per_sequence
                for length, per_sequence in length_counts.items()
            ),
        ):
            plan[tuple(length_counts.elements())] = count
            np.subtract.at(residual, list(length_counts.elements()), count)
    return plan, residual


def _pack_best_fit_decreasing(residual: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Pack the residual pieces using best-fit decreasing, updating identical sequences in bulk."""
    bins: list[tuple[int, Pattern, int]] = []
    for length in np.flatnonzero(residual)[::-1].tolist():
        remaining = int(residual[length])
        while remaining:
            best_fit = bisect_left(bins, (length,))
            free_space, pattern, count = (
                bins.pop(best_fit)
                if best_fit < len(bins)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if pattern and n_filled < count:
                insort(bins, (free_space, pattern, count - n_filled))
            remaining -= per_sequence * n_filled
    plan = Counter()
    for _, pattern, count in bins:
        plan[pattern] += count
    return plan
