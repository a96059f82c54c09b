"""Interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays."""

from dataclasses import dataclass

import numpy as np

from placewise.llm.arrays import GOLDEN_RATIO_64, mix64

CODE_POINTS = 0x110000


class NGrams:
    """Suffix and context hashes at every order for a batch of n-grams, one n-gram per row of ``characters``."""

    def __init__(self, characters: np.ndarray):
        columns = characters.T.astype(np.uint64)
        self.contexts = [np.zeros(len(characters), np.uint64)]
        for preceding_chars in columns[-2::-1]:
            self.contexts.append(
                mix64(self.contexts[-1] + preceding_chars + GOLDEN_RATIO_64)
            )
        self.endings = [mix64(context ^ columns[-1]) for context in self.contexts]


@dataclass(frozen=True)
class _LookupTable:
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``) for each order."""

    shares: list[_LookupTable]
    leftovers: list[_LookupTable]

    @classmethod
    def fit(cls, ngrams: NGrams, counts: np.ndarray) -> "CharacterModel":
        """Fit a model from distinct n-grams and their counts. Lower orders use continuation counts."""
        discounted_probs = []
        backoff_weights = []
        rows = np.arange(len(counts))
        for suffixes, contexts in zip(
            reversed(ngrams.endings), reversed(ngrams.contexts)
        ):
            keys, first_indices, inverse = np.unique(
                suffixes[rows], return_index=True, return_inverse=True
            )
            counts = np.bincount(inverse, counts)
            rows = rows[first_indices]
            n1 = np.count_nonzero(counts == 1) + 1
            n2 = np.count_nonzero(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            context_keys, context_ids = np.unique(contexts[rows], return_inverse=True)
            totals = np.bincount(context_ids, counts)
            discounted_probs.append(
                _LookupTable(keys, (counts - discount) / totals[context_ids])
            )
            backoff_weights.append(
                _LookupTable(context_keys, discount * np.bincount(context_ids) / totals)
            )
            counts = np.ones(len(rows))
        return cls(discounted_probs[::-1], backoff_weights[::-1])

    def probabilities(self, ngrams: NGrams) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams.endings[0]), 1 / CODE_POINTS)
        for discounted, backoff, suffixes, contexts in zip(
            self.shares, self.leftovers, ngrams.endings, ngrams.contexts
        ):
            probability = (
                discounted.get(suffixes, 0.0) + backoff.get(contexts, 1.0) * probability
            )
        return probability
