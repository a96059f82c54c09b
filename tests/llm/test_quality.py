"""Test quality metrics against a pure Python reference, and the likelihood ratio on held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from placewise.llm import quality
from placewise.llm.quality import (
    QualityModel,
    assess_quality,
    fit_quality_model,
    select_trusted_documents,
)
from tests.llm.corpus import (
    collect_multiset,
    fetch,
    make_df,
    make_edge_case_rows,
    generate_text,
    split,
)


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        0.0,
        failed,
        not failed,
    )


def ngrams(text):
    return [*split(text), *zip(split(text), split(text)[1:])]


def test_metrics_match_reference_at_thresholds_and_on_edge_cases(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words[:49],
            words[:50],
            words[:45] + words[:15],
            words[:44] + words[:15],
        )
    ]
    texts += [
        "a b\n\n \n\na b\na b \na b\r\n \n#*$%&|<>@",
        "la la la la",
        "One two three one two three",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert [compute_expected_metrics(text)[-1] for text in texts[:4]] == [
        False,
        True,
        True,
        False,
    ]
    quality_df = assess_quality(
        make_df(spark, rows), QualityModel(np.zeros(16), threshold=0.0)
    )
    assert collect_multiset(quality_df) == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_log_ratio_matches_unhashed_ngram_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "_CALIBRATION_EVERY", 2**40)
    trusted = ["a b c a b", "b c"]
    raw = ["a b c a b", "b c", "x x x a", None]
    n_buckets = 1 << 16
    documents = make_df(spark, enumerate(raw))
    model = fit_quality_model(
        make_df(spark, enumerate(trusted)), documents, n_buckets, added_count=2
    )
    trusted_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (trusted, raw)
    )

    def compute_log_ratio(ngram):
        return math.log(
            (trusted_counts[ngram] + 2)
            / (raw_counts[ngram] / raw_counts.total() * trusted_counts.total() + 2)
        )

    expected = [
        sum(map(compute_log_ratio, ngrams(text))) / max(len(ngrams(text)), 1)
        for text in raw
    ]
    actual = fetch(assess_quality(documents, model).orderBy("doc_id"), "log_ratio")
    assert [value for (value,) in actual] == pytest.approx(expected)


def test_keeps_unlabelled_prose_and_rejects_low_quality_text(spark):
    # Synthetic low-quality text: all caps, symbol spam and keyword lists.
    corruptions = [
        lambda text: text.upper(),
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.replace(" ", " | "),
    ]
    rows = [(seed, generate_text(seed, 200)) for seed in range(900)]
    rows += [
        (seed, corruptions[seed % 3](generate_text(seed, 200)))
        for seed in range(900, 1050)
    ]
    labels = [(seed, 1, None) for seed in range(500)]
    labels += [(900, 1, 0), (900, 0, 0), (901, 1, 1), (902, None, 0), (None, 1, 0)]
    documents = make_df(spark, rows)
    labels_df = make_df(
        spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
    )
    trusted_df = select_trusted_documents(documents, labels_df)
    assert sorted(fetch(trusted_df, "doc_id")) == [(seed,) for seed in range(500)]
    quality_df = assess_quality(documents, fit_quality_model(trusted_df, documents))
    assert sorted(fetch(quality_df.filter("kept"), "doc_id")) == [
        (seed,) for seed in range(900)
    ]
    assert quality_df.filter("NOT kept AND NOT base_failed").count() >= 100


def test_empty_input(spark):
    model = fit_quality_model(make_df(spark, []), make_df(spark, []), buckets=100)
    assert model.log_ratios == pytest.approx(np.zeros(100)) and model.threshold < 0
    assert fetch(assess_quality(make_df(spark, []), model)) == []
