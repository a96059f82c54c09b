"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets."""

import numpy as np

from placewise.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_row_indices

EMPTY = np.iinfo(np.uint64).max

_FRACTION_BITS = 40
_ELEMENT_BATCH_SIZE = 1 << 17


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a ``size``-slot signature per set of 64-bit elements. The slot match rate estimates Jaccard similarity.

    Each element generates its own permutation of the slots and gives the slot at rank ``j`` the candidate value ``j``
    plus a random fraction. No element has rank 0 in two slots, so variance is lower than with independent hashes.
    Each slot stores its minimum candidate; the slots of an empty set remain ``EMPTY``.
    """
    signatures = np.full((len(offsets) - 1, size), EMPTY, np.uint64)
    set_ids = offsets_to_row_indices(offsets)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        ids = set_ids[start : start + _ELEMENT_BATCH_SIZE]
        _update_signatures(
            signatures[ids[0] : ids[-1] + 1],
            elements[start : start + _ELEMENT_BATCH_SIZE],
            ids - ids[0],
        )
    return signatures


def _update_signatures(
    least: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``least`` in place, one Fisher-Yates step per rank. Skip a set once no later rank can lower a slot."""
    size, slots = least.shape[1], least.reshape(-1)
    # Store each slot XOR its index, so that zeros represent the identity permutation and need no initialization.
    permutations = np.zeros(len(elements) * size, np.min_scalar_type(size - 1))
    rng_states = elements.copy()
    perm_starts = np.arange(len(elements)) * size
    slot_starts = set_ids * size
    active_sets, set_sizes = np.unique(set_ids, return_counts=True)
    for rank in range(size):
        rng_states += GOLDEN_RATIO_64
        random_bits = mix64(rng_states)
        swap_index = rank + (
            (random_bits >> _FRACTION_BITS).view(np.int64) * (size - rank)
            >> 64 - _FRACTION_BITS
        )
        flat_index = perm_starts + swap_index
        slot = permutations[flat_index] ^ swap_index
        permutations[flat_index] = permutations[perm_starts + rank] ^ (
            swap_index ^ rank
        )
        np.minimum.at(
            slots,
            slot_starts + slot,
            random_bits & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS,
        )
        is_active = least[active_sets].max(axis=1) >> _FRACTION_BITS > rank
        if not is_active.any():
            return
        if not is_active.all():
            mask = np.repeat(is_active, set_sizes)
            rng_states = rng_states[mask]
            perm_starts = perm_starts[mask]
            slot_starts = slot_starts[mask]
            active_sets = active_sets[is_active]
            set_sizes = set_sizes[is_active]
