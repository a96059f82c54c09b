"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from placewise.llm import lm_scoring, ngram_counts
from placewise.llm.lm_scoring import fit_mixture_weights, score_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    fetch,
    make_df,
    lower,
    make_edge_case_rows,
    generate_text,
    split,
)


def events(text):
    tokens = [0, 0, *split(lower(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def scores_with_equal_weights(rows):
    train_trigrams = [
        trigram
        for doc_id, text in rows
        if doc_id is not None and doc_id % 4
        for trigram in events(text)
    ]
    counts = Counter(
        trigram[start:] for trigram in train_trigrams for start in range(3)
    )
    context_counts = Counter(
        trigram[start:-1] for trigram in train_trigrams for start in range(3)
    )
    vocab_size = len({trigram[-1] for trigram in train_trigrams})
    for doc_id, text in rows:
        unigram_score = score = 0.0
        for trigram in events(text):
            estimates = [
                counts[trigram[i:]] / context_counts[trigram[i:-1]]
                for i in range(3)
                if context_counts[trigram[i:-1]]
            ]
            score += math.log10(
                (sum(estimates) + 1 / (vocab_size + 1)) / (len(estimates) + 1)
            )
            unigram_score += math.log10(
                (counts[trigram[2:]] + 0.1)
                / (len(train_trigrams) + 0.1 * (vocab_size + 1))
            )
        n_in_vocab = sum(counts[trigram[2:]] > 0 for trigram in events(text))
        yield doc_id, doc_id is None or doc_id % 4 == 0, len(
            events(text)
        ), n_in_vocab, len(train_trigrams), unigram_score, score


@pytest.mark.parametrize("fan_out", [256, 2])
def test_scores_match_reference_across_chunks_shards_and_fan_outs(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(ngram_counts, "FAN_OUT", fan_out)
    monkeypatch.setattr(lm_scoring, "_learn_weights", lambda *_: {})
    rows = [
        (seed, generate_text(seed, seed, "a B c é")) for seed in range(100)
    ] + make_edge_case_rows()
    scored_df = score_documents(
        make_df(spark, rows),
        col("doc_id") % 4 != 0,
        chunk_bytes=4000,
        shard_tokens=5000,
    )
    assert_same_rows(scored_df.drop("perplexity"), scores_with_equal_weights(rows))


def test_model_outperforms_unigrams_on_held_out_texts_and_is_sensitive_to_word_order(
    spark,
):
    phrases = "one_two_three_ two_one_four_ three_two_one_"
    corpus_rows = [
        (seed, generate_text(seed, 10, phrases).replace("_", " "))
        for seed in range(400)
    ]
    vocabulary = ["one", "two", "three", "four", "unknown"]
    reordered_text = " ".join(sorted(corpus_rows[0][1].split()))
    eval_rows = [
        (-1, ""),
        (-2, reordered_text),
        *((-10 - index, word) for index, word in enumerate(vocabulary)),
    ]
    scored_df = score_documents(
        make_df(spark, corpus_rows + eval_rows), col("doc_id") >= 40
    )
    scores_by_id = {
        doc_id: scores
        for doc_id, *scores in fetch(scored_df, "doc_id", "unigram_score", "score")
    }
    assert sum(scores_by_id[seed][1] for seed in range(40)) > 0.6 * sum(
        scores_by_id[seed][0] for seed in range(40)
    )
    assert (
        scores_by_id[-2][0] == pytest.approx(scores_by_id[0][0])
        and scores_by_id[-2][1] < 3 * scores_by_id[0][1]
    )
    assert 0 < sum(10 ** scores_by_id[doc_id][1] for doc_id, _ in eval_rows) < 1


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.random.default_rng(0).dirichlet(np.ones(50), 4).T * [1, 1, 1, 0]
    counts = 1e7 * components @ [0.2, 0.5, 0.3, 0]
    weights = fit_mixture_weights(
        components, counts, np.array([True, True, True, False])
    )
    assert weights == pytest.approx([0.2, 0.5, 0.3, 0], abs=1e-4)


@pytest.mark.parametrize("rows", [[], [(4, "never trained"), (8, None)]])
def test_empty_training_set(spark, rows):
    scored_df = score_documents(make_df(spark, rows), lit(False)).drop("perplexity")
    assert_same_rows(scored_df, scores_with_equal_weights(rows))
