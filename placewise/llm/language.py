"""Identify languages by the character model with the lowest cross-entropy, rejecting texts above a threshold."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from placewise.llm.arrays import lengths_to_offsets, row_sums, window_hashes
from placewise.llm.kneser_ney import CharacterModel, NGrams
from placewise.llm.runtime import (
    chunk_slices,
    iter_chunks,
    map_batches,
    map_chunks,
    prepare_workers,
    store,
    utf8,
)
from placewise.llm.texts import Texts

UNDETERMINED = "und"

_CALIBRATION_EVERY = 5
# Per-document overhead counted against the sample budget, which also bounds the number of sampled documents.
_DOCUMENT_CHARS = 200
_EDGE, _BREAK = 0, ord(" ")
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and rejection thresholds (cross-entropy in bits), plus a softmax temperature."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    temperature: float


def fit_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_chars: int = 4_000_000,
    max_ngrams: int = 5_000_000,
    false_rejection_rate: float = 0.002,
    margin_bits: float = 0.5,
) -> LanguageIdentifier:
    """Fit an identifier on ``text`` and ``lang``, using deduplicated texts that have a label and contain a letter.

    Samples whole texts by hash until each language has ``sample_chars`` characters, and holds out every fifth for
    calibration. A language's rejection threshold is ``margin_bits`` above the ``1 - false_rejection_rate`` quantile
    of its held-out cross-entropies, and at least midway between the medians for its own and other languages' texts.
    A language with no calibration texts rejects nothing. The models are broadcast to every executor, so exceeding
    ``max_ngrams`` raises ``ValueError``.
    """
    sample = store(_sample_training_texts(labelled, sample_chars))
    partial_counts = map_batches(
        sample.where(~col("calibrates")),
        partial(_count_ngrams, order=order),
        "lang string, gram binary, n long",
    )
    counts = store(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    if (n_ngrams := counts.count()) > max_ngrams:
        raise ValueError(
            f"the sample has {n_ngrams} n-grams, more than max_ngrams; lower sample_chars or order"
        )
    counts = counts.toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    if not languages:
        return LanguageIdentifier([], [], np.zeros(0), 1.0)
    models = [
        _fit_model(counts.filter(pc.field("lang") == language), order)
        for language in languages
    ]

    score_texts = partial(
        _score_calibration_texts,
        languages=languages,
        models=labelled.sparkSession.sparkContext.broadcast(models),
    )
    scores = map_chunks(
        sample.where("calibrates"),
        score_texts,
        "truth long, n long, bits array<double>",
    ).toArrow()
    labels = scores["truth"].to_numpy()
    lengths = scores["n"].to_numpy()
    entropies = pc.list_flatten(scores["bits"]).to_numpy().reshape(-1, len(languages))
    thresholds = [
        _compute_rejection_threshold(
            entropies[labels == index, index],
            entropies[labels != index, index],
            false_rejection_rate,
            margin_bits,
        )
        for index in range(len(languages))
    ]
    return LanguageIdentifier(
        languages,
        models,
        np.array(thresholds),
        _fit_temperature(entropies, lengths, labels),
    )


def identify_language(
    spark: SparkSession, identifier: LanguageIdentifier, text_col: str = "text"
) -> Column:
    """Classify each full text into a struct of ``lang``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

    Only lowercased letters and word boundaries are scored, and ties are broken alphabetically by language. Texts that
    are null or contain no letters are labelled ``und`` with score 0 and rejected. An identifier fitted on no data
    labels all other texts ``und`` too, but does not reject them. Other columns are ignored.
    """
    prepare_workers(spark)
    identifier_bc = spark.sparkContext.broadcast(identifier)

    @arrow_udf("lang string, score double, cross_entropy double, rejected boolean")
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        slices = chunk_slices(texts)
        return pa.concat_arrays(
            [
                _predict_languages(identifier_bc.value, texts[rows], has_letter[rows])
                for rows in slices
            ]
        )

    return identify(utf8(text_col), coalesce(col(text_col).rlike(_LETTER), lit(False)))


def _sample_training_texts(labelled: DataFrame, sample_chars: int) -> DataFrame:
    texts = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER)).select(
        col("lang").cast("string").alias("lang"),
        utf8("text").alias("text"),
        (octet_length("text") + _DOCUMENT_CHARS).alias("cost"),
        (shiftrightunsigned(xxhash64("text"), 11) / 2.0**53).alias("draw"),
    )
    # Pre-sample each language at several times its required rate to keep the window sort below small.
    rate = greatest(3.0 * sample_chars / F.sum("cost"), F.min("draw")).alias("rate")
    candidates = texts.join(store(texts.groupBy("lang").agg(rate)), "lang").where(
        col("draw") <= col("rate")
    )
    lang_window = Window.partitionBy("lang").orderBy("draw")
    ranked = candidates.dropDuplicates(["lang", "draw"]).withColumns(
        {
            "spent": F.sum("cost").over(lang_window) - col("cost"),
            "calibrates": row_number().over(lang_window) % _CALIBRATION_EVERY == 0,
        }
    )
    return ranked.where(col("spent") < sample_chars).select(
        "lang", "text", "calibrates"
    )


@cache
def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _BREAK
    )


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each scored character, and per-text offsets."""
    padded = [
        f"{' ' * order}{text.decode(errors='replace')} " for text in texts.to_pylist()
    ]
    starts = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = pa.array(code_points).unique().to_numpy()
    translation_table = np.zeros(alphabet.max() + 1, np.uint32)
    translation_table[alphabet] = [
        _normalize_code_point(code_point) for code_point in alphabet.tolist()
    ]
    characters = translation_table[code_points]
    characters[starts[:-1, None] + np.arange(order)] = _EDGE
    is_letter = characters > _BREAK
    characters = characters[
        np.append(True, is_letter[:-1] | (characters[1:] != _BREAK))
    ]

    is_scored = characters[order - 1 :] != _EDGE
    ngram_starts = np.flatnonzero(is_scored)
    encoded = pa.array(
        window_hashes(characters.astype(np.uint64), order)[is_scored]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    distinct_starts = np.zeros(len(encoded.dictionary), np.int64)
    distinct_starts[codes] = ngram_starts
    text_starts = np.flatnonzero(characters == _EDGE)[::order]
    offsets = np.append(np.searchsorted(ngram_starts, text_starts), len(ngram_starts))
    return characters[distinct_starts[:, None] + np.arange(order)], codes, offsets


def _count_ngrams(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[dict]:
    for rows in iter_chunks(batches):
        for language in rows["lang"].unique():
            ngrams, codes, _ = _distinct_ngrams(
                rows["text"].filter(pc.equal(rows["lang"], language)), order
            )
            packed = Texts(
                ngrams.astype("<u4").tobytes(), np.arange(len(ngrams) + 1) * 4 * order
            )
            yield {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": packed.to_arrow(),
                "n": np.bincount(codes),
            }


def _fit_model(counts: pa.Table, order: int) -> CharacterModel:
    characters = np.frombuffer(
        Texts.of(counts["gram"].combine_chunks()).content, "<u4"
    ).reshape(-1, order)
    return CharacterModel.fit(NGrams(characters), counts["n"].to_numpy())


def _cross_entropies(
    models: list[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per scored character for each text and model, and each text's scored character count."""
    characters, codes, offsets = _distinct_ngrams(texts, len(models[0].shares))
    ngrams = NGrams(characters)
    lengths = np.diff(offsets)
    bits = [
        row_sums((-np.log2(model.probabilities(ngrams)))[codes], offsets)
        for model in models
    ]
    return np.column_stack(bits) / np.maximum(lengths, 1)[:, None], lengths


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    # Characters are strongly correlated, so scale the logits by only the square root of the text length.
    odds = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * np.sqrt(lengths)[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _score_calibration_texts(
    rows: pa.RecordBatch, languages: list[str], models: Broadcast
) -> dict:
    entropies, lengths = _cross_entropies(models.value, rows["text"])
    return {
        "truth": pc.index_in(rows["lang"], pa.array(languages)),
        "n": lengths,
        "bits": entropies.tolist(),
    }


def _compute_rejection_threshold(
    target_entropies: np.ndarray,
    other_entropies: np.ndarray,
    false_rejection_rate: float,
    margin_bits: float,
) -> float:
    if not len(target_entropies):
        return np.inf
    midpoint = (
        (np.median(target_entropies) + np.median(other_entropies)) / 2
        if len(other_entropies)
        else 0
    )
    return max(
        np.quantile(target_entropies, 1 - false_rejection_rate, method="higher")
        + margin_bits,
        midpoint,
    )


def _fit_temperature(
    entropies: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> float:
    """Return the temperature that minimises squared error on the calibration texts, or 1 if there are none."""
    one_hot = np.eye(entropies.shape[1])[labels]
    errors = {
        temperature: np.square(_posteriors(entropies, lengths, temperature) - one_hot)
        .sum()
        .round(9)
        for temperature in np.geomspace(1, 64, 13).tolist()
    }
    return min(errors, key=errors.get)


def _predict_languages(
    identifier: LanguageIdentifier, texts: pa.Array, has_letter: pa.Array
) -> pa.Array:
    has_letter = has_letter.to_numpy(zero_copy_only=False)
    predictions = np.full(len(texts), len(identifier.languages))
    score = np.zeros(len(texts))
    entropy = np.full(len(texts), np.nan)
    rejected = ~has_letter
    if identifier.models and has_letter.any():
        entropies, lengths = _cross_entropies(
            identifier.models, texts.filter(has_letter)
        )
        predictions[has_letter], entropy[has_letter] = entropies.argmin(
            axis=1
        ), entropies.min(axis=1)
        score[has_letter] = _posteriors(entropies, lengths, identifier.temperature).max(
            axis=1
        )
        rejected[has_letter] = (
            entropy[has_letter] > identifier.limits[predictions[has_letter]]
        )
    lang = pa.array([*identifier.languages, UNDETERMINED]).take(predictions)
    fields = [lang, score, pa.array(entropy, from_pandas=True), rejected]
    return pa.StructArray.from_arrays(
        fields, ["lang", "score", "cross_entropy", "rejected"]
    )
