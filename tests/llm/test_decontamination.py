"""Test benchmark contamination detection against a brute-force sliding-window reference."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from placewise.llm import bloom
from placewise.llm.decontamination import find_contamination
from tests.llm.corpus import fetch, make_df, lower, make_edge_case_rows, generate_text

PASSAGE = generate_text(1, 30).split()
ITEMS = [
    *(
        (1, " ".join(PASSAGE)),
        (1, " ".join(PASSAGE)),
        (10, " ".join(PASSAGE[15:]) + " and more"),
    ),
    *(
        (2, "Short item, é 42"),
        (3, "Zebra"),
        (4, None),
        (5, "?!"),
        (None, "nameless item here"),
        (6, "ha " * 12),
    ),
]
ROWS = [
    (1, f"{generate_text(2, 20)} {' '.join(PASSAGE[:10])} {generate_text(3, 5)}"),
    (2, " ".join(PASSAGE[:9]) + " broken " + " ".join(PASSAGE[10:19])),
    (3, " -- ".join(PASSAGE).replace("a", "A")),
    *(
        (4, "a SHORT_item é;42"),
        (5, "short item É 42"),
        (6, "zebra zebras ZEBRA"),
        (7, "nameless item here"),
    ),
    *(
        (8, "ha " * 25),
        (9, "ha " * 9),
        (10, " ".join(PASSAGE[:5])),
        (11, " ".join(PASSAGE[5:10])),
    ),
    *(
        (12, " ".join(reversed(PASSAGE))),
        (None, "zebra"),
        (6, "another text under the same id"),
    ),
]


def make_items_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def overlap_by_brute_force(rows, items, containment=1.0):
    windows = []
    for item_id, text in items:
        words = split_words(text)
        windows += [
            (item_id, words[i : i + 10]) for i in range(max(len(words) - 9, 1)) if words
        ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = split_words(text), set(), set()
        for item_id, window in windows:
            ngram_size = min(4, len(window))
            offsets = range(len(window) - ngram_size + 1)
            matches_by_start = Counter(
                i - offset
                for offset in offsets
                for i, word in enumerate(words)
                if word == window[offset]
                and words[i : i + ngram_size] == window[offset : offset + ngram_size]
            )
            for start, n_matches in matches_by_start.items():
                if n_matches >= math.ceil(containment * len(offsets)):
                    matched_positions.update(
                        range(max(start, 0), min(start + len(window), len(words)))
                    )
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids - {None})
        ), bool(matched_positions)


def compute_overlap(spark, rows, items, **options):
    overlap_df = find_contamination(
        make_df(spark, rows), make_items_df(spark, items), **options
    )
    overlap_rows = fetch(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    return Counter((*row[:3], tuple(row[3]), row[4]) for row in overlap_rows)


def test_exact_overlap_matches_brute_force_including_edge_cases(spark):
    expected = Counter(overlap_by_brute_force(ROWS + make_edge_case_rows(), ITEMS))
    assert {
        (1, 35, 10, (1,), True),
        (2, 19, 0, (), False),
        (3, 30, 30, (1, 10), True),
    } <= expected.keys()
    assert compute_overlap(spark, ROWS + make_edge_case_rows(), ITEMS) == expected


def test_partial_containment_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_MAX_WORDS", 1)
    expected = Counter(overlap_by_brute_force(ROWS, ITEMS, 0.7))
    assert (9, 9, 9, (6,), True) in expected
    assert compute_overlap(spark, ROWS, ITEMS, containment=0.7) == expected


@pytest.mark.parametrize(
    ("rows", "items"), [(ROWS, []), ([], ITEMS), ([(1, None)], [(1, "")])]
)
def test_empty_corpus_or_benchmark(spark, rows, items):
    assert compute_overlap(spark, rows, items) == Counter(
        overlap_by_brute_force(rows, items)
    )
