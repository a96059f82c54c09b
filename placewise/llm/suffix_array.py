"""Enhanced suffix array over selected suffixes, with longest common prefix (LCP) interval tree traversal."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import attrgetter
from typing import Any, NamedTuple

# Sentinel preceding the first byte of a text. Treated as distinct from every value, including itself.
TEXT_START = -1


class Suffix(NamedTuple):
    """A suffix's bytes, its preceding byte, and a caller-defined label."""

    content: bytes
    before: int
    label: Any


class Interval(NamedTuple):
    """An LCP interval: the ranks ``[start, stop)`` of all suffixes sharing a right-maximal prefix of ``depth`` bytes.

    If the interval is also left-diverse (the preceding bytes differ), the prefix is a maximal repeat and
    the suffixes are all of its occurrences.
    """

    depth: int
    start: int
    stop: int
    left_diverse: bool


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


class EnhancedSuffixArray:
    """Sorted suffixes with the LCP length of each adjacent pair."""

    def __init__(self, suffixes: Iterable[Suffix]):
        self.suffixes = sorted(suffixes, key=attrgetter("content"))
        self.shared = [
            common_prefix_length(left.content, right.content)
            for left, right in pairwise(self.suffixes)
        ]

    def intervals(self, min_depth: int) -> Iterator[Interval]:
        """Yield LCP intervals of depth at least ``min_depth`` in post-order, using a single stack-based pass."""
        stack: list[tuple[int, int, int]] = []
        for rank, (suffix, lcp) in enumerate(zip(self.suffixes, [*self.shared, 0])):
            # ``prev_byte`` is the byte preceding all suffixes from ``start`` on, or TEXT_START if they share none.
            start, prev_byte = rank, suffix.before
            while stack and stack[-1][0] >= lcp:
                depth, start, interval_prev_byte = stack.pop()
                prev_byte = prev_byte if prev_byte == interval_prev_byte else TEXT_START
                if depth > lcp:
                    yield Interval(depth, start, rank + 1, prev_byte == TEXT_START)
            if lcp >= min_depth:
                stack.append((lcp, start, prev_byte))
