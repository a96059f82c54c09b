"""Score documents with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
Tokens are bucketed by context frequency, and each bucket has its own mixture weights. The weights are fitted by
expectation-maximisation on tuning documents, whose counts are excluded from the estimates during fitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from placewise.llm.arrays import row_sums
from placewise.llm.ngram_counts import (
    Chunk,
    Role,
    count_ngrams,
    get_doc_ids,
    build_token_chunks,
)
from placewise.llm.runtime import map_groups, store, texts_by_id, utf8

SMOOTHING_COUNT = 0.1

_MAX_ORDER = 5
_LEVEL_BITS = 5
_EM_TOLERANCE = 1e-7


@dataclass(frozen=True)
class _CorpusStats:
    """Token and document counts per ``Role``, and the training vocabulary size."""

    tokens: tuple[int, ...]
    documents: tuple[int, ...]
    types: int


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    tuning_every: int = 10,
    chunk_bytes: int = 4 << 20,
    shard_tokens: int = 1_500_000,
) -> DataFrame:
    """Train on all rows matching ``is_training`` and score the full text of every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. One in ``tuning_every``
    training texts is sampled by hash to tune the weights; the final estimates use all training text. The uniform
    component covers the vocabulary plus one unknown token. ``chunk_bytes`` and ``shard_tokens`` control task size.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``unigram_score`` (the log10 probability under a unigram baseline with additive smoothing by
    ``SMOOTHING_COUNT``), ``score`` (the model's log10 probability) and ``perplexity``.

    Texts may have any length, and a null text is scored as just the end token. Rows where ``is_training`` is null are
    held out. Rows are not deduplicated, and ids may be null or non-unique. Other columns are ignored. Without training
    text, every token maps to the unknown token, with probability 1. Empty input returns an empty DataFrame.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    is_tuning = pmod(xxhash64(utf8("text")), lit(tuning_every)) == 0
    role = when(is_training & is_tuning, Role.TUNING.value).when(
        is_training, Role.TRAINING.value
    )
    texts = texts_by_id(documents, role.otherwise(Role.SCORED_ONLY.value).alias("role"))
    chunks = store(build_token_chunks(texts, chunk_bytes))
    sizes = chunks.agg(
        *(
            coalesce(F.sum(col("sizes")[index]), lit(0))
            for index in range(2 * len(Role))
        )
    ).first()
    n_tokens = tuple(sizes[: len(Role)])
    n_documents = tuple(sizes[len(Role) :])

    n_shards = 1 + sum(n_tokens) // shard_tokens
    ngram_counts = [
        store(count_ngrams(chunks, n, n_shards)) for n in range(1, order + 1)
    ]
    corpus = _CorpusStats(
        n_tokens, n_documents, ngram_counts[0].agg(F.sum("n_types")).first()[0] or 0
    )
    # Union so that each chunk is grouped with its n-gram counts. Only the chunk row has a null order.
    chunks_with_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        ngram_counts,
        chunks.drop("sizes"),
    )

    weights = documents.sparkSession.sparkContext.broadcast(
        _learn_weights(chunks_with_counts, corpus, order)
    )
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, unigram_score double, score double"
    scored = map_groups(
        chunks_with_counts,
        ["chunk"],
        partial(_score_chunk, corpus=corpus, order=order, weights=weights),
        schema,
    )
    return scored.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(sum(n_tokens) - n_tokens[Role.SCORED_ONLY])
        .cast("long")
        .alias("train_tokens"),
        *("unigram_score", "score"),
        F.pow(lit(10.0), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, usable: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the ``usable`` columns of ``estimates`` by EM, weighting the rows by ``counts``.

    Each usable column gets a pseudocount of one to avoid zero weights in sparse buckets.
    """
    weights = usable / usable.sum()
    while True:
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + usable
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            return weights


def _learn_weights(
    chunks_with_counts: DataFrame, corpus: _CorpusStats, order: int
) -> dict[int, list[float]]:
    """Fit per-bucket weights on all tuning tokens, aggregated into cells whose estimates agree within a factor of 4.

    Buckets and cells are log-scaled, which bounds both the rows per bucket and the data collected to the driver.
    """
    sum_cols = [f"sum_{n}" for n in range(order + 1)]
    schema = "bucket long, cell long, n long, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    partial_sums = map_groups(
        chunks_with_counts,
        ["chunk"],
        partial(_aggregate_tuning_tokens, corpus=corpus, order=order),
        schema,
    )
    cells = partial_sums.groupBy("bucket", "cell").agg(
        *(F.sum(name).alias(name) for name in ("n", *sum_cols))
    )
    fitted = map_groups(
        cells,
        ["bucket"],
        partial(_fit_bucket_weights, order=order),
        "bucket long, weights array<double>",
    )
    return dict(store(fitted).collect())


def _estimate_token_probabilities(
    rows: list[tuple], corpus: _CorpusStats, order: int, tuning: bool
) -> tuple:
    """Return the chunk and its per-token unigram counts, buckets and probability estimates.

    The estimates have one row for the uniform distribution and one for each order's maximum-likelihood estimate.
    If ``tuning`` is set, only tokens from tuning documents are returned, and those documents' counts are excluded.
    """
    chunk = Chunk.of(next(row for row in rows if row.order is None))
    roles = [Role.TRAINING] if tuning else [Role.TRAINING, Role.TUNING]
    n_tokens, n_documents = (
        sum(sizes[role] for role in roles)
        for sizes in (corpus.tokens, corpus.documents)
    )
    token_indices = (
        np.flatnonzero(np.repeat(chunk.roles == Role.TUNING, chunk.lengths))
        if tuning
        else slice(None)
    )
    counts = [
        total - tuning * tuning_counts
        for total, tuning_counts in (chunk.counts(n + 1, rows) for n in range(order))
    ]
    unigram_counts = counts[0][token_indices]
    estimates = [
        np.full(len(unigram_counts), 1 / (corpus.types + 1)),
        unigram_counts / max(n_tokens, 1),
    ]
    buckets = np.zeros(len(unigram_counts), np.int64)
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        # An n-gram's context is the (n-1)-gram ending at the previous token.
        context_counts = chunk.previous(lower_order_counts, n_documents)[token_indices]
        estimates.append(ngram_counts[token_indices] / np.maximum(context_counts, 1))
        buckets = buckets << _LEVEL_BITS | _quantize_counts(context_counts)
    return chunk, unigram_counts, buckets, estimates


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 for 0, 1 for 1, then a new level at 2, 8, 32 and so on."""
    return np.frexp(counts)[1] // 2 + (counts > 0)


def _usable_orders(bucket: int, order: int) -> np.ndarray:
    """Return a mask of the estimates that are valid distributions in a bucket, excluding those with unseen contexts."""
    levels = [
        bucket >> _LEVEL_BITS * position & (1 << _LEVEL_BITS) - 1
        for position in reversed(range(order - 1))
    ]
    return np.array([1, 1, *levels]) > 0


def _aggregate_tuning_tokens(
    rows: list[tuple], corpus: _CorpusStats, order: int
) -> Iterator[tuple]:
    _, _, buckets, estimates = _estimate_token_probabilities(
        rows, corpus, order, tuning=True
    )
    cells = buckets
    for estimate in estimates[1:]:
        cells = cells << _LEVEL_BITS | np.where(
            estimate > 0, (3 - np.frexp(estimate)[1]) // 2, 0
        )
    cells, codes, counts = np.unique(cells, return_inverse=True, return_counts=True)
    columns = [
        cells >> _LEVEL_BITS * order,
        cells,
        counts,
        *(np.bincount(codes, estimate) for estimate in estimates),
    ]
    return zip(*(column.tolist() for column in columns))


def _fit_bucket_weights(cells: list[tuple], order: int) -> Iterator[tuple]:
    cell_stats = np.array([cell[2:] for cell in sorted(cells)])
    counts = cell_stats[:, 0]
    means = cell_stats[:, 1:] / cell_stats[:, :1]
    yield cells[0].bucket, fit_mixture_weights(
        means, counts, _usable_orders(cells[0].bucket, order)
    ).tolist()


def _get_bucket_weights(
    bucket: int,
    fitted_weights: dict[int, list[float]],
    corpus: _CorpusStats,
    order: int,
) -> np.ndarray:
    """Return a bucket's weights. Fall back to the nearest bucket with the same usable orders, then to equal weights."""
    if bucket in fitted_weights:
        return np.array(fitted_weights[bucket])
    usable = _usable_orders(bucket, order)
    if candidates := [
        other
        for other in fitted_weights
        if np.array_equal(_usable_orders(other, order), usable)
    ]:
        return np.array(
            fitted_weights[
                min(candidates, key=lambda other: (abs(other - bucket), other))
            ]
        )
    usable[1] = corpus.types > 0
    return usable / usable.sum()


def _score_chunk(
    rows: list[tuple], corpus: _CorpusStats, order: int, weights: Broadcast
) -> Iterator[tuple]:
    chunk, counts, buckets, estimates = _estimate_token_probabilities(
        rows, corpus, order, tuning=False
    )
    weight_table = np.zeros((order + 1, buckets.max() + 1))
    for bucket in np.flatnonzero(np.bincount(buckets)).tolist():
        weight_table[:, bucket] = _get_bucket_weights(
            bucket, weights.value, corpus, order
        )
    interpolated = sum(
        weight[buckets] * estimate for weight, estimate in zip(weight_table, estimates)
    )
    n_tokens = sum(corpus.tokens) - corpus.tokens[Role.SCORED_ONLY]
    smoothed = (counts + SMOOTHING_COUNT) / (
        n_tokens + SMOOTHING_COUNT * (corpus.types + 1)
    )
    totals = [
        row_sums(values, chunk.offsets)
        for values in (counts > 0, np.log10(smoothed), np.log10(interpolated))
    ]
    columns = [chunk.roles == Role.SCORED_ONLY, chunk.lengths, *totals]
    return zip(
        get_doc_ids(next(row for row in rows if row.order is None)),
        *(column.tolist() for column in columns),
    )
