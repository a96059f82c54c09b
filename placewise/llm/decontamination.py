"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their positions in the window. A document span that is
missing at most ``k`` of them must contain one of any ``k + 1``, so only the ``k + 1`` rarest, the window's *prefix*,
are used as join keys. A size-bounded Bloom filter drops the other corpus shingles before the shuffle; an
oversized benchmark raises its false positive rate but does not change the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from placewise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from placewise.llm.bloom import BloomFilter, broadcast_bloom_filter
from placewise.llm.runtime import document_key, map_chunks, store, utf8
from placewise.llm.texts import ALPHANUMERIC, Texts, Words
from placewise.sources.scratch import IterationState


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Find the spans of each document that match a window of the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. It matches a document span of equal
    length if the fraction of its shingles at the same positions is at least ``containment``. Matches are verified
    on the words rather than their hashes. A threshold of 1.0 requires an exact match.

    Returns one row per input row: ``doc_id``, ``document`` (its ``document_key``), ``n_words``, ``spans`` (the
    matches as word positions, ``stop`` exclusive), ``n_hit`` (words covered by spans), ``item_ids`` (distinct, sorted)
    and ``contaminated``. Null text in either input has no words, and texts may have any length. Ids may be null or
    duplicated: an item with a null id yields spans but is omitted from ``item_ids``. Other columns are ignored.
    If ``items`` is empty, nothing is contaminated; if ``documents`` is empty, so is the result.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    texts = documents.select(
        document_key().alias("document"), utf8("text").alias("text")
    )
    benchmark = IterationState(
        _build_item_windows(items, window_words, shingle_words),
        widths=collect_set("width"),
        longest=F.max(size("words")),
        shingles=F.sum(size("shingles")),
    )
    widths = sorted(benchmark.totals["widths"])
    n_keys = benchmark.totals["shingles"] or 0
    reach = (benchmark.totals["longest"] or 1) - 1
    min_matches = (
        ceil(F.round(size("shingles") * containment, 9)).cast("int").alias("needed")
    )
    windows = benchmark.rows.select(
        "words", "width", "shingles", min_matches
    ).distinct()
    window_shingles = windows.select(
        "words", "width", "needed", posexplode("shingles").alias("place", "shingle")
    )

    count_shingles = partial(
        _count_shingles,
        widths=widths,
        wanted=broadcast_bloom_filter(window_shingles.select("shingle"), n_keys),
    )
    partial_counts = map_chunks(
        texts.select("text"), count_shingles, "shingle long, n long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))
    by_frequency = Window.partitionBy("words").orderBy(
        col("frequency").asc_nulls_first(), "shingle", "place"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    n_shingles = size("words") - col("width") + 1
    prefixes = store(
        ranked.filter(col("rank") <= n_shingles - col("needed") + 1).drop(
            "frequency", "rank"
        )
    )

    extract_candidates = partial(
        _extract_candidate_shingles,
        widths=widths,
        reach=reach,
        wanted=broadcast_bloom_filter(prefixes.select("shingle"), n_keys),
    )
    schema = (
        "document struct<doc_id: long, text_hash: long>, n_words long, "
        "probes array<struct<shingle: long, position: long, context: array<binary>>>"
    )
    document_probes = store(map_chunks(texts, extract_candidates, schema))
    matches = _verify_candidates(
        document_probes.select("document", "n_words", inline("probes")).join(
            prefixes, "shingle"
        ),
        reach,
    )
    item_matches = matches.join(benchmark.rows.select("words", "item_id"), "words")
    document_matches = item_matches.groupBy("document").agg(
        *(sort_array(collect_set(c)).alias(f"{c}s") for c in ("span", "item_id"))
    )

    spans = coalesce("spans", array())
    positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["stop"] - 1))
    )
    return (
        document_probes.drop("probes")
        .join(store(document_matches), "document", "left")
        .select(
            "document.doc_id",
            "document",
            "n_words",
            spans.alias("spans"),
            size(array_distinct(positions)).cast("long").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("spans").isNotNull().alias("contaminated"),
        )
    )


def _build_item_windows(
    items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    texts = items.select("item_id", utf8("text").alias("text"))
    id_type = texts.schema["item_id"].dataType.simpleString()
    split_items = partial(
        _split_into_windows, window_words=window_words, shingle_words=shingle_words
    )
    return map_chunks(
        texts,
        split_items,
        f"item_id {id_type}, words array<binary>, width int, shingles array<long>",
    )


def _verify_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep candidates with sufficient document length, overlap with the aligned window, and matching shingles."""
    width = col("width")
    min_matches = col("needed")
    n_words = col("n_words")
    window_start = col("position") - col("place")
    start = greatest(window_start, lit(0))
    stop = least(window_start + size("words"), n_words)
    has_min_length = n_words - width + 1 >= min_matches
    has_min_overlap = stop - start - width + 1 >= min_matches
    matching_positions = F.filter(
        sequence(lit(1), size("words") - width + 1),
        lambda pos: F.slice("context", reach - col("place") + pos, width)
        == F.slice("words", pos, width),
    )
    span = struct(start.alias("start"), stop.alias("stop")).alias("span")
    return candidates.filter(
        has_min_length & has_min_overlap & (size(matching_positions) >= min_matches)
    ).select("document", "words", span)


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles = words.shingles(width)
    return shingles.hashes.view(np.int64), shingles.first_words


def _filter_shingles(
    words: Words, widths: list[int], wanted: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and starting word indices of the shingles that pass the Bloom filter."""
    candidates = [np.zeros((2, 0), np.int64)]
    for width in widths:
        hashes, shingle_starts = _shingle_hashes(words, width)
        matches = wanted.passing(hashes)
        candidates.append(np.stack([hashes[matches], shingle_starts[matches]]))
    return tuple(np.hstack(candidates))


def _words(rows: pa.RecordBatch) -> Words:
    return Texts.of(rows["text"]).lower().words(ALPHANUMERIC)


def _split_into_windows(
    rows: pa.RecordBatch, window_words: int, shingle_words: int
) -> dict:
    words = _words(rows)
    windows_per_item = np.where(
        words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
    )
    item_indices = offsets_to_row_indices(lengths_to_offsets(windows_per_item))
    window_starts = concat_ranges(words.offsets[:-1], windows_per_item)
    lengths = np.minimum(words.counts[item_indices], window_words)
    widths = np.minimum(lengths, shingle_words)
    hash_by_position = np.zeros(len(words.starts), np.int64)
    width_by_position = np.repeat(
        np.minimum(words.counts, min(window_words, shingle_words)), words.counts
    )
    for width in set(widths.tolist()):
        hashes, shingle_starts = _shingle_hashes(words, width)
        width_mask = width_by_position[shingle_starts] == width
        hash_by_position[shingle_starts[width_mask]] = hashes[width_mask]
    n_shingles = lengths - widths + 1
    return {
        "item_id": rows["item_id"].take(item_indices),
        "words": pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            words.spelled(concat_ranges(window_starts, lengths)),
        ),
        "width": widths,
        "shingles": pa.ListArray.from_arrays(
            lengths_to_offsets(n_shingles),
            hash_by_position[concat_ranges(window_starts, n_shingles)],
        ),
    }


def _count_shingles(rows: pa.RecordBatch, widths: list[int], wanted: Broadcast) -> dict:
    hashes, _ = _filter_shingles(_words(rows), widths, wanted.value)
    return dict(zip(("shingle", "n"), np.unique(hashes, return_counts=True)))


def _extract_candidate_shingles(
    rows: pa.RecordBatch, widths: list[int], reach: int, wanted: Broadcast
) -> dict:
    """Return shingles that may be in a prefix, each with ``reach`` context words on either side of its first word."""
    words = _words(rows)
    hashes, shingle_starts = _filter_shingles(words, widths, wanted.value)
    order = np.argsort(shingle_starts)
    hashes = hashes[order]
    shingle_starts = shingle_starts[order]
    offsets = np.searchsorted(shingle_starts, words.offsets)
    row_indices = offsets_to_row_indices(offsets)
    context_indices = shingle_starts[:, None] + np.arange(-reach, reach + 1)
    context_indices[
        (context_indices < words.offsets[row_indices, None])
        | (context_indices >= words.offsets[row_indices + 1, None])
    ] = -1
    context = pa.ListArray.from_arrays(
        np.arange(len(row_indices) + 1) * (2 * reach + 1),
        words.spelled(context_indices.ravel()),
    )
    fields = {
        "shingle": hashes,
        "position": shingle_starts - words.offsets[row_indices],
        "context": context,
    }
    probes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "document": rows["document"],
        "n_words": words.counts,
        "probes": pa.ListArray.from_arrays(offsets, probes),
    }
