"""Tests for repeated substring detection, compared with a brute-force sliding-window search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from placewise.llm.repeats import (
    find_maximal_repeats,
    remove_repeats,
    find_repeated_words,
)
from placewise.llm.suffix_array import TEXT_START, EnhancedSuffixArray, Suffix
from tests.llm.corpus import fetch, make_df, make_edge_case_rows, generate_text, split


def removed_by_brute_force(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if window_counts[text[start : start + size]] > 1:
                repeat_mask[start : start + size] = b"\1" * size
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), (b"\0" + repeat_mask).count(b"\0\1"), remaining_bytes


def assert_removal_is_exact(spark, rows, size, **options):
    actual = fetch(
        remove_repeats(make_df(spark, rows), size, **options),
        "doc_id",
        "n_bytes",
        "spans",
        "kept",
    )
    actual_counts = Counter(
        (doc_id, n_bytes, len(spans), remaining_bytes)
        for doc_id, n_bytes, spans, remaining_bytes in actual
    )
    assert actual_counts == Counter(removed_by_brute_force(rows, size))


def word_runs_by_brute_force(rows, size):
    documents = [tuple(split(text)) for _, text in rows]
    window_counts = Counter(
        words[start : start + size]
        for words in documents
        for start in range(len(words) - size + 1)
    )
    for words in documents:
        repeat_mask = bytearray(len(words))
        for start in range(len(words) - size + 1):
            if window_counts[words[start : start + size]] > 1:
                repeat_mask[start : start + size] = b"\1" * size
        yield tuple(run.span() for run in re.finditer(b"\1+", repeat_mask)), sum(
            repeat_mask
        )


def assert_word_runs_are_exact(spark, rows, size, **options):
    actual = fetch(
        find_repeated_words(make_df(spark, rows), size, **options),
        "document.doc_id",
        "spans",
        "n_repeated_words",
    )
    actual_counts = Counter(
        (doc_id, tuple(tuple(span.values()) for span in spans), n)
        for doc_id, spans, n in actual
    )
    expected = dict(zip(rows, word_runs_by_brute_force(rows, size)))
    assert actual_counts == Counter(
        (doc_id, spans, n) for (doc_id, _), (spans, n) in expected.items() if n
    )


def make_overlapping_repeat_rows(count):
    """Build texts over a two-letter alphabet from slices of earlier texts, so that repeats nest and overlap."""
    rng = random.Random(1)
    texts = ["ab" * 30, "a" * 50]
    while len(texts) < count:
        fragments = [
            text[rng.randrange(len(text)) :][:60] for text in rng.choices(texts, k=2)
        ]
        texts.append("".join(rng.choices("ab", k=rng.randrange(1, 20))).join(fragments))
    return list(enumerate([*texts, texts[-1]]))


def test_lcp_interval_tree():
    text = b"mississippi"
    index = EnhancedSuffixArray(
        Suffix(text[offset:], text[offset - 1] if offset else TEXT_START, offset)
        for offset in range(len(text))
    )
    tree = {
        index.suffixes[start].content[:depth]: (
            sorted(s.label for s in index.suffixes[start:stop]),
            is_left_diverse,
        )
        for depth, start, stop, is_left_diverse in index.intervals(1)
    }
    assert tree == {
        b"i": ([1, 4, 7, 10], True),
        b"issi": ([1, 4], True),
        b"p": ([8, 9], True),
        b"s": ([2, 3, 5, 6], True),
        b"si": ([3, 6], False),
        b"ssi": ([2, 5], False),
    }


def test_remove_repeats_handles_threshold_and_edge_cases(spark):
    at_threshold = generate_text(1, 200, "ba de fi go")[:400]
    below_threshold = generate_text(2, 200, "ba de fi go")[:399]
    passage = generate_text(3, 400)
    rows = [
        *(
            (1, f"<{at_threshold}>"),
            (2, f"[{at_threshold}]"),
            (3, f"<{below_threshold}>"),
            (4, f"[{below_threshold}]"),
        ),
        *(
            (5, passage + " once more " + passage),
            (6, passage[100:900] + generate_text(4, 50)),
            (7, "la " * 400),
        ),
        *(
            (8, generate_text(5, 100) + below_threshold[:200]),
            (9, below_threshold[200:] + ">" + generate_text(6, 100)),
            (10, "q" * 400),
            (11, "r" * 401),
        ),
    ]
    assert_removal_is_exact(spark, rows + make_edge_case_rows(), 400)


def test_splitting_oversized_buckets_preserves_results(spark):
    assert_removal_is_exact(
        spark, make_overlapping_repeat_rows(150), 14, bucket_segments=3
    )


@pytest.mark.parametrize("bucket_segments", [10_000, 6])
def test_finds_full_maximal_repeats_with_all_occurrences(spark, bucket_segments):
    rows = make_overlapping_repeat_rows(30)
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in rows:
        for start in range(len(text)):
            for stop in range(start + 12, len(text) + 1):
                position = (doc_id, start)
                before, after = text[start - 1] if start else position, text[
                    stop : stop + 1
                ] or position
                occurrences_by_substring[text[start:stop]].append(
                    (position, before, after)
                )
    expected = {
        (len(repeat), frozenset(pos for pos, _, _ in occurrences))
        for repeat, occurrences in occurrences_by_substring.items()
        if len({before for _, before, _ in occurrences}) > 1
        and len({after for _, _, after in occurrences}) > 1
    }
    groups = defaultdict(list)
    for repeat_id, length, doc_id, start in fetch(
        find_maximal_repeats(make_df(spark, rows), 12, bucket_segments)
    ):
        groups[repeat_id, length].append((doc_id, start))
    assert Counter(
        (length, frozenset(occurrences)) for (_, length), occurrences in groups.items()
    ) == Counter(expected)
    assert all(
        len(occurrences) == len(set(occurrences)) for occurrences in groups.values()
    )
    assert max(length for length, _ in expected) > 4 * 12


def test_find_repeated_words_handles_threshold_and_edge_cases(spark):
    at_threshold = generate_text(1, 51)
    below_threshold = generate_text(2, 50)
    passage = generate_text(3, 200)
    rows = [
        # Use enough distinct neighbouring words that some of their encodings share a prefix or suffix.
        *(
            (doc_id, f"a{doc_id} {at_threshold} b{doc_id} {below_threshold} c{doc_id}")
            for doc_id in range(100, 200)
        ),
        *(
            (1, at_threshold.replace(" ", "\n\t ")),
            (2, f"{passage} once more {passage}"),
            (3, "q " * 51),
            (4, "r " * 52),
        ),
        *(
            (5, " ".join(split(at_threshold)[:25])),
            (6, " ".join(split(at_threshold)[25:])),
            (7, "la li " * 400),
        ),
    ]
    assert_word_runs_are_exact(spark, rows + make_edge_case_rows(), 51)


def test_find_repeated_words_handles_oversized_buckets(spark):
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in make_overlapping_repeat_rows(60)
    ]
    assert_word_runs_are_exact(spark, rows, 14, bucket_segments=20)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n"), (2, " \n")]])
def test_find_repeated_words_handles_empty_or_blank_input(spark, rows):
    assert fetch(find_repeated_words(make_df(spark, rows))) == []


def test_remove_repeats_handles_empty_input(spark):
    assert fetch(remove_repeats(make_df(spark, []))) == []
