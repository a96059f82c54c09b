"""Quality filtering by the log-likelihood ratio between a trusted-document model and a raw-corpus model.

Both models are multinomials over hashed word unigrams and bigrams, as in importance resampling (Xie et al., 2023).
Here the log ratio is normalized by the n-gram count and compared with a threshold, so filtering is deterministic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    every,
    floor,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from placewise.llm.arrays import GOLDEN_RATIO_64, offsets_to_row_indices, row_sums
from placewise.llm.runtime import (
    iter_chunks,
    map_batches,
    map_chunks,
    map_groups,
    texts_by_id,
    utf8,
)
from placewise.llm.texts import NOT_WHITE_SPACE, Texts, Words, byte_class

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = byte_class(b"#*$%&|<>")
_STARTS_WORD_CHARACTER = byte_class(
    bytes(v for v in range(256) if NOT_WHITE_SPACE[v] and not 0x80 <= v < 0xC0)
)
_REPEAT_WORDS = 3
_NGRAM_WIDTHS = 1, 2
_CALIBRATION_EVERY = 5
_SLICE_BUCKETS = 1 << 14
_MERGE_FAN_IN = 256
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios per hash bucket, and the minimum mean log ratio required to keep a text."""

    log_ratios: np.ndarray
    threshold: float


def select_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Return documents where every label has ``quality`` 1 and no label has ``toxic`` 1.

    At most ``max_documents`` ids are sampled, in hash order.
    """
    is_trusted = col("quality").eqNullSafe(1) & ~col("toxic").eqNullSafe(1)
    trusted_ids = (
        labels.groupBy("doc_id")
        .agg(every(is_trusted).alias("good"))
        .filter("good")
        .select("doc_id")
    )
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id")).limit(max_documents)
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_quality_model(
    trusted: DataFrame,
    raw: DataFrame,
    buckets: int = 1 << 18,
    added_count: float = 8,
    tolerance: float = 0.15,
) -> QualityModel:
    """Fit a model from n-gram counts over the full ``text`` of both DataFrames, preserving case and punctuation.

    Raw counts are scaled to the trusted total, and both are smoothed by adding ``added_count`` to every bucket. Rare
    n-grams therefore have a log ratio near 0, as do all n-grams when there is no trusted text. One fifth of the
    trusted texts, selected by hash, are held out for calibration. The threshold is their median score (0 if there
    are none) minus ``tolerance``. Null texts add no counts, and duplicate rows are counted each time.
    """
    texts = trusted.select(utf8("text").alias("text"))
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_EVERY)) == 0
    raw_counts = _count(raw.select(utf8("text").alias("text")), buckets)
    target_counts = _count(texts.filter(~is_holdout), buckets)
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    log_ratios = np.log((target_counts + added_count) / (expected_counts + added_count))

    broadcast_ratios = raw.sparkSession.sparkContext.broadcast(log_ratios)
    scores = map_chunks(
        texts.filter(is_holdout),
        lambda rows: {
            "score": _mean_log_ratios(
                Texts.of(rows["text"]).words(), broadcast_ratios.value
            )
        },
        "score double",
    )
    # Scores lie between the minimum and maximum log ratio, which bounds the number of histogram bins collected.
    histogram = sorted(
        scores.groupBy(floor(col("score") * _SCORE_STEPS)).count().collect()
    ) or [(0, 1)]
    bins, counts = np.array(histogram).T
    median = bins[np.searchsorted(counts.cumsum(), counts.sum() / 2)] / _SCORE_STEPS
    return QualityModel(log_ratios, float(median) - tolerance)


def assess_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full ``text`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in
    trigrams that occur more than once in the text) and ``log_ratio``. ``base_failed`` flags texts that are too short
    or too repetitive. Other texts are kept if their log ratio is greater than or equal to the threshold.

    Null texts have no words and fail. Texts of any length, duplicate rows, and null or duplicate ids are supported.
    Other columns are ignored, and empty input returns an empty result.
    """
    metrics_fn = partial(
        _compute_quality_metrics,
        log_ratios=documents.sparkSession.sparkContext.broadcast(model.log_ratios),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    schema = f"doc_id long, {', '.join(f'{name} long' for name in count_columns)}, log_ratio double"
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("log_ratio") >= model.threshold),
    }
    return map_chunks(texts_by_id(documents), metrics_fn, schema).withColumns(
        flag_columns
    )


def _count(texts: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket. Each task builds a dense array, whose slices are aggregated in two stages."""
    schema = "first long, team long, counts binary"
    slices = map_batches(texts, partial(_count_partition, buckets=buckets), schema)
    partial_sums = map_groups(
        slices, ["first", "team"], _sum_count_slices, "first long, counts array<long>"
    )
    bucket_counts = partial_sums.select(
        "first", posexplode("counts").alias("place", "n")
    ).filter(col("n") > 0)
    totals = (
        bucket_counts.groupBy((col("first") + col("place")).alias("bucket"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_partition(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[dict]:
    counts = np.zeros(buckets, np.int64)
    for rows in iter_chunks(batches):
        for bucket_ids, _ in _ngram_buckets(Texts.of(rows["text"]).words(), buckets):
            np.add.at(counts, bucket_ids, 1)
    slice_starts = range(0, buckets, _SLICE_BUCKETS)
    yield {
        "first": list(slice_starts),
        "team": [TaskContext.get().partitionId() // _MERGE_FAN_IN] * len(slice_starts),
        "counts": [
            counts[start : start + _SLICE_BUCKETS].tobytes() for start in slice_starts
        ],
    }


def _sum_count_slices(slices: list[tuple]) -> Iterator[tuple]:
    yield slices[0].first, sum(
        np.frombuffer(row.counts, np.int64) for row in slices
    ).tolist()


def _ngram_buckets(
    words: Words, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width in _NGRAM_WIDTHS:
        ngrams = words.shingles(width)
        yield ((ngrams.hashes >> 32) * np.uint64(buckets) >> 32).view(
            np.int64
        ), ngrams.offsets


def _mean_log_ratios(words: Words, log_ratios: np.ndarray) -> np.ndarray:
    total, n_ngrams = 0.0, 0
    for bucket_ids, offsets in _ngram_buckets(words, len(log_ratios)):
        total = total + row_sums(log_ratios[bucket_ids], offsets)
        n_ngrams = n_ngrams + np.diff(offsets)
    return total / np.maximum(n_ngrams, 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.shingles(_REPEAT_WORDS)
    codes = (
        pa.array(
            ngrams.hashes
            + offsets_to_row_indices(ngrams.offsets).view(np.uint64) * GOLDEN_RATIO_64
        )
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        ngrams.first_words[np.bincount(codes)[codes] > 1, None]
        + np.arange(_REPEAT_WORDS)
    ] = True
    return row_sums(is_repeated, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_quality_metrics(rows: pa.RecordBatch, log_ratios: Broadcast) -> dict:
    texts = Texts.of(rows["text"])
    words = texts.words()
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "word_chars": row_sums(texts.marks(_STARTS_WORD_CHARACTER), texts.offsets),
        "n_symbols": row_sums(texts.marks(_SYMBOLS), texts.offsets),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in rows["text"].to_pylist()
        ],
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": _mean_log_ratios(words, log_ratios.value),
    }
