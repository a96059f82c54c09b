"""Corpus-wide word n-gram counts, looked up per token without exploding tokens to rows or broadcasting the counts.

The corpus is stored as *chunks* of tokens. Each chunk sends its distinct n-grams and local counts to the *shards*
that own their hash ranges. A shard sums the counts and returns the totals to each chunk in request order. With very
many shards, requests pass through *relays* that merge the requests of several chunks. This keeps messages large and
limits each task's fan-in to about ``FAN_OUT``, regardless of n-gram skew. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, partial
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from placewise.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from placewise.llm.runtime import map_chunks, map_groups, map_rows, store
from placewise.llm.texts import Texts

FAN_OUT = 256

_START, _END = np.uint64(1), np.uint64(2)
_REQUEST_SCHEMA = "shard long, chunk long, keys binary, counts binary"
_RESPONSE_SCHEMA = "chunk long, shard long, counts binary, n_types long"


class Role(IntEnum):
    """How a document is used. Tuning documents are training documents whose counts are also tracked separately."""

    SCORED_ONLY = 0
    TRAINING = 1
    TUNING = 2


def build_token_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``text`` and ``role`` into one row per chunk.

    The ``chunk`` id is stable only after the result is materialized.
    """
    schema = "doc_ids binary, roles binary, lengths binary, vocabulary binary, tokens binary, sizes array<long>"
    return map_chunks(texts, _tokenize, schema, chunk_bytes).withColumn(
        "chunk", monotonically_increasing_id()
    )


def count_ngrams(chunks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return the count responses for all chunks. ``n_types`` sums to the number of distinct training n-grams."""
    initial_shards = min(shards, FAN_OUT)
    requests = map_rows(
        chunks,
        partial(_build_chunk_requests, order=order, shards=initial_shards),
        _REQUEST_SCHEMA,
    )
    return _resolve_count_requests(requests, initial_shards, shards).withColumn(
        "order", lit(order)
    )


def _resolve_count_requests(
    questions: DataFrame, reached: int, shards: int
) -> DataFrame:
    """Resolve requests partitioned into ``reached`` hash ranges. Each relay acts as a chunk at the next level."""
    if reached == shards:
        return map_groups(questions, ["shard"], _build_responses, _RESPONSE_SCHEMA)
    relays_per_range = -(-shards // reached)
    next_shards = min(shards, reached * FAN_OUT)
    relay = col("shard") * relays_per_range + pmod(
        xxhash64("chunk"), lit(relays_per_range)
    )
    questions = store(questions.withColumn("relay", relay))
    relay_requests = map_groups(
        questions,
        ["relay"],
        partial(_build_relay_requests, shards=next_shards),
        _REQUEST_SCHEMA,
    )
    responses = store(
        _resolve_count_requests(relay_requests, next_shards, shards)
    ).withColumnRenamed("chunk", "relay")
    return map_groups(
        questions.unionByName(responses, allowMissingColumns=True),
        ["relay"],
        _build_responses,
        _RESPONSE_SCHEMA,
    )


@dataclass
class Chunk:
    """A batch of tokenized documents, each consisting of its ASCII-lowercased words and an end token."""

    roles: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: tuple) -> "Chunk":
        """Deserialize a row produced by ``build_token_chunks``."""
        vocabulary = np.frombuffer(row.vocabulary, np.uint64)
        return cls(
            _decompress_ints(row.roles),
            _decompress_ints(row.lengths),
            vocabulary,
            _decompress_ints(row.tokens),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """Start offset of each document in the token array."""
        return lengths_to_offsets(self.lengths)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            return self.vocabulary, self.tokens
        hashes = lagged_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            lagged_hashes = self.previous(lagged_hashes, _START)
            hashes = mix64(hashes * GOLDEN_RATIO_64 + lagged_hashes)
        return np.unique(hashes, return_inverse=True)

    def counts(self, order: int, responses: Iterable[tuple]) -> np.ndarray:
        """Return counts of the n-gram ending at each token: row 0 for all training text, row 1 for tuning text."""
        return _concat_responses(
            response for response in responses if response.order == order
        ).take(self.ngrams(order)[1], axis=1)


def get_doc_ids(row: tuple) -> list[int | None]:
    """Return the document ids in a row produced by ``build_token_chunks``."""
    ids, is_null = np.frombuffer(row.doc_ids, np.int64).reshape(2, -1)
    return pa.array(ids, mask=is_null.astype(bool)).to_pylist()


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, since the high-order bytes are mostly zero."""
    planes = np.ascontiguousarray(values, "<u8").reshape(-1, 1).view(np.uint8)
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(planes[:, :width].T.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _tokenize(rows: pa.RecordBatch) -> dict:
    words = Texts.of(rows["text"]).lower().words()
    roles = rows["role"].to_numpy()
    encoded = pa.array(
        np.insert(words.hashes, words.offsets[1:], _END)
    ).dictionary_encode()
    vocabulary, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    lengths = words.counts + 1
    ids = np.stack(
        [rows["doc_id"].fill_null(0), rows["doc_id"].is_null().cast(pa.int64())]
    )
    sizes = [
        np.bincount(roles, weights, len(Role)).astype(np.int64)
        for weights in (lengths, None)
    ]
    return {
        "doc_ids": [ids.tobytes()],
        "roles": [_compress_ints(roles)],
        "lengths": [_compress_ints(lengths)],
        "vocabulary": [vocabulary.tobytes()],
        "tokens": [_compress_ints(ranks[encoded.indices.to_numpy()])],
        "sizes": [np.concatenate(sizes)],
    }


def _build_chunk_requests(
    rows: Iterable[tuple], order: int, shards: int
) -> Iterator[tuple]:
    for row in rows:
        chunk = Chunk.of(row)
        keys, codes = chunk.ngrams(order)
        roles = np.repeat(chunk.roles, chunk.lengths)
        role_masks = roles != Role.SCORED_ONLY, roles == Role.TUNING
        counts = np.stack(
            [np.bincount(codes[mask], minlength=len(keys)) for mask in role_masks]
        )
        yield from _build_shard_requests(row.chunk, keys, counts, shards)


def _build_relay_requests(questions: list[tuple], shards: int) -> Iterator[tuple]:
    keys, totals, _ = _sum_request_counts(questions)
    return _build_shard_requests(questions[0].relay, keys, totals, shards)


def _build_shard_requests(
    requester_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> Iterator[tuple]:
    """Yield one request per hash range, with the sorted hashes delta-encoded."""
    shard_ids = ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    for start, stop in pairwise([*starts.tolist(), len(keys)]):
        yield shard_ids[start], requester_id, _compress_ints(
            deltas[start:stop]
        ), _compress_ints(counts[:, start:stop])


def _sum_request_counts(
    questions: list[tuple],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the requests' sorted distinct hashes, their total counts, and each request's indices into them."""
    request_keys = [
        _decompress_ints(request.keys).view(np.uint64).cumsum() for request in questions
    ]
    keys, codes = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.hstack(
        [_decompress_ints(request.counts).reshape(2, -1) for request in questions]
    )
    totals = np.stack([np.bincount(codes, row) for row in counts]).astype(np.int64)
    return (
        keys,
        totals,
        np.split(
            codes, lengths_to_offsets([len(hashes) for hashes in request_keys])[1:-1]
        ),
    )


def _build_responses(rows: list[tuple]) -> Iterator[tuple]:
    """Yield a response per request from the summed counts or, in a relay, from shard responses (rows without keys)."""
    requests = [row for row in rows if row.keys]
    responses = [row for row in rows if not row.keys]
    _, totals, indices_per_request = _sum_request_counts(requests)
    n_types = (
        sum(response.n_types for response in responses)
        if responses
        else np.count_nonzero(totals[0])
    )
    totals = _concat_responses(responses) if responses else totals
    for index, (request, key_indices) in enumerate(zip(requests, indices_per_request)):
        yield request.chunk, request.shard, _compress_ints(
            totals.take(key_indices, axis=1)
        ), (0 if index else n_types)


def _concat_responses(responses: Iterable[tuple]) -> np.ndarray:
    return np.hstack(
        [
            _decompress_ints(response.counts).reshape(2, -1)
            for response in sorted(responses, key=attrgetter("shard"))
        ]
    )
