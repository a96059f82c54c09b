"""Test the predefined corpus queries on generated tables."""

import html
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from placewise.llm import queries
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import collect_multiset, fetch, make_df
from tests.llm.test_repeats import removed_by_brute_force, word_runs_by_brute_force
from tests.llm.test_tokens import encode_text


@pytest.fixture(scope="module")
def rows(spark, tables):
    return sorted(
        fetch(queries.read_table(spark, tables("0.001"), "documents"), "doc_id", "text")
    )


@pytest.mark.parametrize("name", sorted(queries.get_reference_sql()))
def test_query_matches_reference_sql(spark, tables, name):
    result = getattr(queries, name)(spark, tables("0.01"))
    expected = run_sql(tables("0.01"), queries.get_reference_sql()[name])
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_repeated_passages_match_brute_force(spark, tables, rows):
    deduplicated = removed_by_brute_force(rows, 400)
    expected = [
        (doc_id, n, n - len(retained), spans, sha256(retained).hexdigest())
        for doc_id, n, spans, retained in deduplicated
    ]
    expected = [
        (*row, n_words)
        for row, (_, n_words) in zip(expected, word_runs_by_brute_force(rows, 51))
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, tables("0.001"))
    ) == Counter(expected)


def test_repeated_passage_below_byte_threshold_is_counted_but_not_removed(
    spark, tmp_path
):
    passage = " ".join(map(str, range(51)))
    cases = [
        (1, f"before {passage}", 51),
        (1, passage[2:], 0),
        (None, passage, 51),
        (None, passage, 51),
        (2, "", 0),
    ]
    make_df(spark, [row[:2] for row in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(text), 0, 0, sha256(text.encode()).hexdigest(), n)
        for doc_id, text, n in cases
    ]
    assert collect_multiset(queries.repeated_passages(spark, str(tmp_path))) == Counter(
        expected
    )


def test_stored_tokens_match_reference_encoding(spark, tables, rows):
    token_arrays = [np.array(encode_text(text), "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(tokens), crc32(tokens))
        for (doc_id, _), offset, tokens in zip(rows, offsets, token_arrays)
    ]
    assert collect_multiset(queries.stored_tokens(spark, tables("0.001"))) == Counter(
        expected
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, tables):
    likelihoods = fetch(
        queries.document_likelihoods(spark, tables("0.01")),
        "doc_id",
        "held_out",
        "base_score",
        "score",
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 10 == 0)
        for doc_id, held_out, _, _ in likelihoods
    )
    assert (
        sum(
            score - base_score
            for _, held_out, base_score, score in likelihoods
            if held_out
        )
        > 0
    )


def test_identifies_language_of_held_out_documents(spark, tables):
    documents = queries.read_table(spark, tables("0.01"), "documents")
    predictions_df = (
        queries.document_languages(spark, tables("0.01"))
        .filter("held_out")
        .join(documents, "doc_id")
    )
    outcomes = collect_multiset(
        predictions_df, predictions_df.lang == predictions_df.lang_pred, "rejected"
    )
    assert outcomes[True, False] > 0.95 * outcomes.total() > 100


def test_quality_predictions_match_labels_outside_trusted_set(spark, tables):
    labels_df = queries.read_table(spark, tables("0.01"), "labels").filter(
        "quality = 0 OR toxic = 1"
    )
    quality_df = (
        queries.document_quality(spark, tables("0.01"))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    outcomes = collect_multiset(quality_df, "quality", "kept")
    assert (
        outcomes[1, True] > 20 * outcomes[1, False]
        and outcomes[0, False] > 5 * outcomes[0, True]
    )


def test_extracts_article_text_from_generated_pages(spark, tables):
    pages = dict(
        fetch(queries.read_table(spark, tables("0.01"), "pages"), "page_id", "html")
    )
    for page_id, _, text, n_chars in fetch(queries.main_texts(spark, tables("0.01"))):
        parts = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", pages[page_id], re.DOTALL)[1],
        )
        assert text == "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert n_chars == len(text)
