"""Text batches stored in a contiguous UTF-8 buffer, with word splitting and shingling."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from placewise.llm.arrays import (
    hash_slices,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


NOT_WHITE_SPACE = byte_class(bytes(set(range(256)) - set(b" \t\n\v\f\r")))
ALPHANUMERIC = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings delimited by ``offsets``."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from a binary Arrow column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` view of the content."""
        return np.frombuffer(self.content, np.uint8)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary Arrow column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Return a copy with only ASCII letters lowercased."""
        return Texts(self.content.lower(), self.offsets)

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.content.translate(class_table), bool)

    def words(self, class_table: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split into words, defined as maximal runs of bytes in a ``byte_class``. Words never cross text boundaries."""
        in_word = self.marks(class_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return Words(
            self.data, starts, ends + 1 - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Words:
    """Words stored as slices of ``data``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.lengths)

    def shingles(self, width: int) -> "Shingles":
        """Return all shingles of ``width`` consecutive words within each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        first_words = concat_ranges(self.offsets[:-1], counts)
        return Shingles(
            window_hashes(self.hashes, width)[first_words],
            first_words,
            lengths_to_offsets(counts),
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``; a negative index gives an empty word."""
        lengths = np.where(indices < 0, 0, self.lengths[indices])
        content = self.data[concat_ranges(self.starts[indices], lengths)].tobytes()
        return Texts(content, lengths_to_offsets(lengths)).to_arrow().cast(pa.binary())


@dataclass(frozen=True)
class Shingles:
    """The hash and first word index of each shingle; ``offsets`` delimits the shingles of each text."""

    hashes: np.ndarray
    first_words: np.ndarray
    offsets: np.ndarray
