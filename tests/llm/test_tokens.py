"""Tests for tokenization, range coding, token files and sequence packing, with the tokenizer as the reference."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from placewise import session
from placewise.llm import range_coder
from placewise.llm.packing import assemble_sequences, pack_documents
from placewise.llm.packing_plan import (
    find_exact_patterns,
    fit_repeat_counts,
    plan_packing,
)
from placewise.llm.token_files import read_token_files, write_token_files
from placewise.llm.tokens import tokenize_texts, get_tokenizer_path
from tests.llm.corpus import fetch, make_df, make_edge_case_rows, generate_text

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'.,!$?9é日😀",
    "  ",
    "s",
    "ll",
    "The",
    "word",
    "<|endoftext|>",
    "<|",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text, name=BYTE_LEVEL_TOKENIZER):
    return (*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2)


def unpacked(ids):
    return tuple(np.frombuffer(ids, "<u4").tolist())


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_preserves_token_ids(name, texts):
    ids, offsets = tokenize_texts(
        pa.array(texts).cast(pa.binary()), get_tokenizer_path(name), 2
    )
    assert [tuple(part) for part in np.split(ids, offsets[1:-1])] == [
        encode_text(text, name) for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("highest", [0, 1, 50_256, 2**32 - 1])
def test_range_coder_round_trip(count, highest):
    ids = np.random.default_rng(count).integers(
        0, highest, count, np.uint32, endpoint=True
    )
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_each_context_order_improves_compression():
    def measure_bits_per_token(ids):
        block = range_coder.encode(np.array(ids, np.uint32))
        assert range_coder.decode(block).tolist() == list(ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(0)
    pairs = rng.integers(0, 64, (40_000, 2))
    assert (
        measure_bits_per_token(rng.choice(64, 80_000, p=[0.5] + [0.5 / 63] * 63)) < 4.3
    )
    # The first id of each pair determines the second: 6 bits per pair, versus 14 for an order-0 model.
    assert (
        measure_bits_per_token(np.column_stack([pairs[:, 0], pairs[:, 0] + 64]).ravel())
        < 4.0
    )
    # Predicting the third id requires both preceding ids: 12 bits per triple, versus 18 for an order-1 model.
    assert (
        measure_bits_per_token(
            np.column_stack(
                [pairs[:, 0], pairs[:, 1] + 64, pairs.sum(axis=1) % 64 + 128]
            ).ravel()
        )
        < 5.7
    )


def test_token_files_round_trip_in_order_and_detect_corruption(spark, tmp_path):
    rows = [
        (seed, generate_text(seed, seed)) for seed in range(200, 0, -1)
    ] + make_edge_case_rows()
    folder = tmp_path / "a corpus"
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_df(spark, rows),
            str(folder),
            get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            2,
            block_text_bytes=8000,
        )
    actual = fetch(read_token_files(spark, str(folder)).orderBy("start"))
    doc_ids, starts, lengths, ids = zip(*actual)
    assert Counter(zip(doc_ids, map(unpacked, ids))) == Counter(
        (doc_id, encode_text(text)) for doc_id, text in rows
    )
    assert doc_ids == (None,) * 3 + tuple(sorted(doc_ids[3:]))
    assert starts == tuple(accumulate(lengths[:-1], initial=0)) and lengths == tuple(
        len(part) // 4 for part in ids
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            make_df(spark, rows),
            str(folder),
            get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            2,
        )
    shards = sorted(folder.glob("*.tok"))
    assert len(shards) > 1
    original = shards[0].read_bytes()
    # Simulate corruption: a flipped bit, a truncated shard and an empty shard.
    for corrupted in (
        original[:-9] + bytes([original[-9] ^ 1]) + original[-8:],
        original[:-1],
        b"",
    ):
        shards[0].write_bytes(corrupted)
        with pytest.raises(PythonException, match="CorruptShard"):
            read_token_files(spark, str(folder)).collect()


def test_token_files_and_packing_handle_empty_input(spark, tmp_path):
    write_token_files(
        make_df(spark, []), str(tmp_path), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
    )
    assert fetch(read_token_files(spark, str(tmp_path))) == []
    assert (
        fetch(
            pack_documents(
                make_df(spark, []), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
            )
        )
        == []
    )


def test_fitted_repeat_counts_satisfy_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(2).integers(0, 1000, 64))
    patterns = find_exact_patterns(histogram)
    repeat_counts = fit_repeat_counts(patterns, histogram)
    pattern_matrix = np.stack(
        [np.bincount(pattern, minlength=65) for pattern in patterns]
    )
    negative_gradient = pattern_matrix @ (
        np.arange(65) * (histogram - repeat_counts @ pattern_matrix)
    )
    assert (
        (patterns.sum(axis=1) == 64).all()
        and (repeat_counts >= 0).all()
        and 0 < np.count_nonzero(repeat_counts) <= 64
    )
    assert (
        negative_gradient.max() < 1e-2
        and np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-2
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    counts=st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=40
    )
)
def test_packing_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_packing(np.array([0, *counts]))
    assigned_counts = Counter()
    for pattern, repeat_count in plan.items():
        assert 0 < sum(pattern) <= len(counts) and repeat_count > 0
        for length in pattern:
            assigned_counts[length] += repeat_count
    assert assigned_counts == +Counter(dict(enumerate(counts, 1)))


def test_pattern_packing_is_exact_when_best_fit_is_suboptimal():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 22, 45, 35, 20]] = 600
    assert plan_packing(histogram) == {(51, 27, 22): 600, (45, 35, 20): 600}


def test_packed_sequences_are_contiguous_nearly_full_and_cover_all_documents(spark):
    rows = [(seed, generate_text(seed, seed % 70)) for seed in range(600)] + [
        (1000 + n, "copy " * 9) for n in range(300)
    ]
    rows += [(2000, " a" * 127), (2001, " a" * 128), *make_edge_case_rows()]
    packed_df = pack_documents(
        make_df(spark, rows), get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2, capacity=128
    )
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(tuple)
    for doc_id, text in rows:
        ids = encode_text(text)
        boundaries = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        expected.update(
            (doc_id, piece, boundaries[piece], ids[boundaries[piece] : stop])
            for piece, stop in enumerate(boundaries[1:])
        )
    for doc_id, piece, start, length, ids, checksum, sequence_id, offset in fetch(
        packed_df.orderBy("offset")
    ):
        assert (offset, 4 * length, checksum) == (
            len(sequences[sequence_id]),
            len(ids),
            crc32(ids),
        )
        sequences[sequence_id] += unpacked(ids)
        actual[doc_id, piece, start, unpacked(ids)] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 128
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / 128
    assembled = fetch(assemble_sequences(packed_df), "sequence_id", "ids")
    assert {seq_id: unpacked(ids) for seq_id, ids in assembled} == sequences
