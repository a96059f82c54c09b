"""Exact substring deduplication: find long repeated passages using suffix arrays and their LCP interval trees.

A suffix array of the whole corpus is too large for one machine, so suffixes are partitioned into buckets that can be
indexed independently. Every window of ``min_bytes`` bytes has an *anchor* (minimizer), a position determined only by
its content. Consecutive windows with the same anchor form a *segment*, and the bytes at the anchor are its bucket key.
Identical windows therefore map to the same bucket, at the same distance from the anchor. Only hashes are shuffled at
first; text is fetched for one copy of each segment whose bucket has multiple occurrences. Duplicate segments are
identified by two 64-bit hashes, and everything else is compared byte by byte.

Word-level repeats are found the same way, after replacing each word with a fixed-width hash.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from placewise.llm.arrays import GOLDEN_RATIO_64, LOW_BYTE_MASKS, sliding_uint64
from placewise.llm.runtime import (
    document_key,
    map_chunks,
    map_groups,
    map_rows,
    store,
    materialize_stage,
    utf8,
)
from placewise.llm.suffix_array import (
    TEXT_START,
    EnhancedSuffixArray,
    Suffix,
    common_prefix_length,
)
from placewise.llm.texts import Texts

MIN_BYTES = 400
MIN_WORDS = 51
BUCKET_SEGMENTS = 20_000

# Longer than a line of boilerplate, so that a single shared line does not put segments in the same bucket.
_ANCHOR_BYTES = 80
_ANCHOR_CHUNK_BYTES = 1 << 18
_SPLIT_PARTS = 4
_WORD_BYTES = 8
_SEGMENT_KEYS = ["bucket", "digest"]
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_DOCUMENT_KEY_FIELD = "document struct<doc_id: long, text_hash: long>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    worth_cutting: Callable[[bytes], bool] = bool,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove all occurrences of every repeat of at least ``min_bytes`` UTF-8 bytes from ``text``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the removed byte ranges, ``stop`` exclusive),
    ``kept`` (the remaining bytes) and the input ``row`` as a struct. Repeats may overlap or occur within one document,
    but never cross document boundaries. A span can split a multi-byte character; ``whole_characters`` extends it to
    character boundaries. A span is removed only if its bytes satisfy the ``worth_cutting`` predicate.

    Null text is treated as empty. Duplicate rows count as repeats of each other, and ids may be null or non-unique.
    Text length and other column names are unrestricted, and empty input produces empty output. A bucket with more
    than ``bucket_segments`` distinct segments is split, which changes the plan but not the result.
    """
    repeat_spans = materialize_stage(
        documents.sparkSession,
        lambda _: _spans_by_document(
            _find_repeated_segments(documents, min_bytes, bucket_segments), min_bytes
        ),
    )
    schema = StructType.fromDDL(f"n_bytes long, spans {_SPANS_TYPE}, kept binary")

    @arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), text_spans.as_py() or ())
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(
            [_remove_spans(*row, whole_characters, worth_cutting) for row in rows],
            to_arrow_type(schema),
        )

    joined = _keyed_texts(documents, struct("*").alias("row")).join(
        repeat_spans, "document", "left"
    )
    return joined.select(
        "document.doc_id", remove_spans_udf("text", "spans").alias("cut"), "row"
    ).select("doc_id", "cut.*", "row")


def find_maximal_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Return each occurrence of each maximal repeat: ``repeat_id`` (its hash), ``length``, ``doc_id`` and ``start``.

    A repeat is maximal if extending it by one byte on either side would lose an occurrence. Suffixes at which a bucket
    finds the start of a repeat are extended beyond their segments and rescanned, so repeat length is unbounded; a task
    then holds the distinct repeated continuations of one window. Many near duplicates of a text produce a very large
    number of maximal repeats, of which ``remove_repeats`` needs only the longest at each position.

    Input is handled as in ``remove_repeats``. An occurrence in duplicate rows is listed once.
    """
    repeated_segments = store(
        _find_repeated_segments(documents, min_bytes, bucket_segments)
    )
    absolute_offsets = transform("openings", lambda offset: offset + col("start"))
    by_document = repeated_segments.withColumn("start", explode("starts")).groupBy(
        "document"
    )
    repeat_starts = by_document.agg(
        flatten(collect_set(absolute_offsets)).alias("openings")
    )
    texts = (
        _keyed_texts(documents)
        .join(repeat_starts, "document")
        .join(_spans_by_document(repeated_segments, min_bytes), "document")
    )
    schema = "doc_id long, text_hash long, start long, before int, content binary"
    suffixes = map_rows(texts, _extract_repeat_suffixes, schema)
    suffixes = store(
        suffixes.withColumns(_segment_key_columns(substring("content", 1, min_bytes)))
    )
    distinct = suffixes.groupBy(*_SEGMENT_KEYS, "before", "content").agg(
        count("*").alias("copies")
    )
    schema = "bucket long, digest long, repeat_id string, length long"
    repeats = map_groups(
        distinct,
        ["bucket"],
        partial(_list_repeat_occurrences, min_bytes=min_bytes),
        schema,
    )
    occurrences = suffixes.select(
        *_SEGMENT_KEYS, "doc_id", "text_hash", "start"
    ).distinct()
    return occurrences.join(store(repeats), _SEGMENT_KEYS).select(
        "repeat_id", "length", "doc_id", "start"
    )


def find_repeated_words(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Find the words of ``text`` that belong to a repeat of at least ``min_words`` words, regardless of byte length.

    Returns one row per document with repeats: ``document`` (its ``document_key``), ``spans`` (word offset ranges,
    ``stop`` exclusive) and ``n_repeated_words``. Words are split on ASCII whitespace, ignoring its type and amount,
    and are compared by 64-bit hash.

    Input is handled as in ``remove_repeats``. Duplicate rows are listed once.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    min_bytes = min_words * _WORD_BYTES

    def find_word_spans(_) -> DataFrame:
        byte_spans = _spans_by_document(
            _find_repeated_segments(
                documents, min_bytes, bucket_segments, _encode_word_hashes
            ),
            min_bytes,
        )
        return map_rows(
            byte_spans,
            _to_word_spans,
            f"{_DOCUMENT_KEY_FIELD}, spans {_SPANS_TYPE}, n_repeated_words long",
        )

    return materialize_stage(documents.sparkSession, find_word_spans)


def _encode_word_hashes(texts: Texts) -> Texts:
    words = texts.words()
    return Texts(words.hashes.astype("<u8").tobytes(), words.offsets * _WORD_BYTES)


def _to_word_spans(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Convert byte spans over word hashes to word spans, ignoring hashes that only partially match by chance."""
    for row in rows:
        merged = _merge_spans((span["start"], span["stop"]) for span in row.spans)
        spans = [
            (-(-start // _WORD_BYTES), stop // _WORD_BYTES) for start, stop in merged
        ]
        yield row.document, spans, sum(stop - start for start, stop in spans)


def _keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return documents.select(
        document_key().alias("document"), utf8("text").alias("text"), *extra_cols
    )


def _find_repeated_segments(
    documents: DataFrame,
    min_bytes: int,
    bucket_segments: int,
    encode: Callable[[Texts], Texts] = lambda texts: texts,
) -> DataFrame:
    """Return each segment that contains repeats, with its ``document`` and its ``starts`` in that document.

    ``covered`` (the repeated spans) and ``openings`` (the repeat start offsets) are relative to those starts.
    Lengths and offsets are in bytes of the text after applying ``encode``.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = _keyed_texts(documents)
    schema = f"{_DOCUMENT_KEY_FIELD}, bucket long, digest long, starts array<int>, length int, lead int"
    extract_segments = partial(_extract_segments, min_bytes=min_bytes, encode=encode)
    occurrences = store(
        map_chunks(texts, extract_segments, schema, _ANCHOR_CHUNK_BYTES)
    )
    copies = F.sum(size("starts")).alias("copies")
    candidate_buckets = store(
        occurrences.groupBy("bucket").agg(copies).where("copies > 1").select("bucket")
    )
    occurrences = store(occurrences.join(candidate_buckets, "bucket", "left_semi"))

    representative = F.min(
        struct("document", col("starts")[0].alias("start"), "length", "lead")
    ).alias("example")
    distinct = (
        occurrences.groupBy(*_SEGMENT_KEYS)
        .agg(copies, representative)
        .select(*_SEGMENT_KEYS, "copies", "example.*")
    )
    request = struct(*_SEGMENT_KEYS, "copies", "start", "length", "lead")
    fetch_requests = store(
        distinct.groupBy("document").agg(collect_list(request).alias("wanted"))
    )
    schema = (
        "bucket long, digest long, copies long, lead int, before int, content binary"
    )
    segments = map_rows(
        texts.join(fetch_requests, "document"),
        partial(_fetch_segment_content, encode=encode),
        schema,
    )

    repeats = store(
        _scan(store(segments), min_bytes, bucket_segments, windows=min_bytes)
    )
    return occurrences.join(repeats, _SEGMENT_KEYS).select(
        "document", "starts", "covered", "openings"
    )


def _scan(
    segments: DataFrame, min_bytes: int, bucket_segments: int, windows: int
) -> DataFrame:
    """Find repeats in distinct segments of at most ``windows`` windows each, recursively splitting skewed buckets."""
    scan_bucket = partial(_scan_bucket, min_bytes=min_bytes)
    schema = f"bucket long, digest long, covered {_SPANS_TYPE}, openings array<int>"
    skewed = (
        segments.groupBy("bucket")
        .count()
        .where(col("count") > bucket_segments)
        .select("bucket")
    )
    # Single-window segments in the same bucket can differ only in their preceding byte.
    if windows == 1 or (skewed := store(skewed)).isEmpty():
        return map_groups(segments, ["bucket"], scan_bucket, schema)

    windows = -(-windows // _SPLIT_PARTS)
    parts = store(
        _split_segments(
            segments.join(skewed, "bucket", "left_semi"), min_bytes, windows
        )
    )
    distinct = store(
        parts.groupBy(*_SEGMENT_KEYS, "lead", "before", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    part_repeats = parts.join(
        store(_scan(distinct, min_bytes, bucket_segments, windows)), _SEGMENT_KEYS
    ).select(
        "whole.*",
        _shift_spans("covered", "offset").alias("covered"),
        transform("openings", lambda repeat_start: repeat_start + col("offset")).alias(
            "openings"
        ),
    )
    return map_groups(
        segments.join(skewed, "bucket", "left_anti"), ["bucket"], scan_bucket, schema
    ).union(part_repeats)


def _split_segments(segments: DataFrame, min_bytes: int, windows: int) -> DataFrame:
    """Split segments every ``windows`` windows, counting from the anchor.

    With fewer windows per part, more bytes are common to all of them, and those bytes all go into the part's bucket
    key. Segments that share a passage but not its context therefore either spread across buckets or yield identical
    parts.
    """
    lead = col("lead")
    last_window = F.length("content") - min_bytes
    steps = sequence(
        floor((lead - last_window) / windows).cast("int"),
        floor(lead / windows).cast("int"),
    )
    anchor = lead - col("step") * windows
    offset = greatest(anchor - windows + 1, lit(0))
    prev_byte = conv(F.hex(substring("content", offset, lit(1))), 16, 10).cast("int")
    parts = segments.withColumn("step", explode(steps)).select(
        struct(*_SEGMENT_KEYS).alias("whole"),
        struct(
            "bucket",
            "step",
            substring("content", anchor + 1, lit(min_bytes - windows + 1)),
        ).alias("common"),
        "copies",
        offset.alias("offset"),
        (anchor - offset).alias("lead"),
        when(offset > 0, prev_byte).otherwise(col("before")).alias("before"),
        substring(
            "content", offset + 1, least(anchor, last_window) - offset + min_bytes
        ).alias("content"),
    )
    return parts.withColumns(_segment_key_columns(col("common"))).drop("common")


def _segment_key_columns(bucket_key: Column) -> dict[str, Column]:
    return {"bucket": xxhash64(bucket_key), "digest": xxhash64("before", "content")}


def _shift_spans(spans_col: str, offset_col: str) -> Column:
    return transform(
        spans_col,
        lambda span: struct(
            *(
                (span[field] + col(offset_col)).alias(field)
                for field in ("start", "stop")
            )
        ),
    )


def _spans_by_document(repeated_segments: DataFrame, min_bytes: int) -> DataFrame:
    # A segment with several starts is fully covered, so the first and last in each min_bytes range cover the rest.
    is_interior = (
        f"get(starts, at - 1) DIV {min_bytes} = get(starts, at + 1) DIV {min_bytes}"
    )
    occurrences = repeated_segments.withColumn(
        "start",
        explode(expr(f"filter(starts, (_, at) -> ({is_interior}) IS NOT TRUE)")),
    )
    spans = occurrences.select(
        "document", explode(_shift_spans("covered", "start")).alias("span")
    )
    return spans.groupBy("document").agg(collect_set("span").alias("spans"))


def _extract_segments(
    rows: pa.RecordBatch, min_bytes: int, encode: Callable[[Texts], Texts]
) -> dict:
    """Extract segments from a batch of texts. Duplicates within a text, common in periodic text, share one row."""
    texts = encode(Texts.of(rows["text"]))
    anchor_bytes = min(_ANCHOR_BYTES, (min_bytes + 2) // 3)
    anchors = _find_minimizers(
        texts.data, anchor_bytes, choices=min_bytes - anchor_bytes + 1
    )
    boundaries = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, texts.offsets
    )
    row_ids = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    lengths = (
        np.minimum(boundaries[1:] - 1 + min_bytes, texts.offsets[row_ids + 1])
        - boundaries[:-1]
    )
    row_ids, starts, lengths = (
        values[lengths >= min_bytes] for values in (row_ids, boundaries[:-1], lengths)
    )
    local_starts, anchors = starts - texts.offsets[row_ids], anchors[starts].astype(
        np.int64
    )

    content = texts.content
    seeds = (
        np.where(local_starts > 0, texts.data[starts - 1].astype(np.int64), TEXT_START)
        - TEXT_START
    )
    slices = zip(starts.tolist(), (starts + lengths).tolist(), seeds.tolist())
    digests = np.array(
        [xxh3_64_intdigest(content[start:stop], seed) for start, stop, seed in slices],
        np.uint64,
    )
    order = np.lexsort((digests, row_ids))
    group_starts = np.flatnonzero(
        (np.diff(row_ids[order], prepend=-1) != 0)
        | (digests[order] != np.roll(digests[order], 1))
    )
    first_indices = order[group_starts]
    buckets = [
        xxh3_64_intdigest(content[anchor : anchor + anchor_bytes])
        for anchor in anchors[first_indices].tolist()
    ]
    return {
        "document": rows["document"].take(row_ids[first_indices]),
        "bucket": np.array(buckets, np.uint64).view(np.int64),
        "digest": digests[first_indices].view(np.int64),
        "starts": pa.ListArray.from_arrays(
            np.append(group_starts, len(order)), local_starts[order].astype(np.int32)
        ),
        "length": lengths[first_indices],
        "lead": (anchors - starts)[first_indices],
    }


def _find_minimizers(data: np.ndarray, anchor_bytes: int, choices: int) -> np.ndarray:
    """Return the position with the smallest hash in each window of ``choices`` positions, taking the first on ties."""
    keys = sliding_uint64(data) & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
    keys *= GOLDEN_RATIO_64
    keys_u32 = keys.view("<u4")
    keys_u32[::2] = np.arange(len(keys), dtype=np.uint32)
    window_size = 1
    while window_size < choices:
        step = min(window_size, choices - window_size)
        keys = np.minimum(keys[:-step], keys[step:])
        window_size += step
    return keys.view("<u4")[::2]


def _fetch_segment_content(
    rows: Iterable[tuple], encode: Callable[[Texts], Texts]
) -> Iterator[tuple]:
    for row in rows:
        text = encode(Texts(row.text, np.array([0, len(row.text)]))).content
        for bucket, digest, copies, start, length, lead in (
            request.values() for request in row.wanted
        ):
            prev_byte = text[start - 1] if start else TEXT_START
            yield bucket, digest, copies, lead, prev_byte, text[start : start + length]


def _scan_bucket(segments: list[tuple], min_bytes: int) -> Iterator[tuple]:
    """Yield, for each segment, the spans covered by its maximal repeats and the offsets at which they start.

    Scanning left from the anchor, a repeat ends only where two segments diverge or one of them starts, so only the
    suffixes at those distances are indexed. At the start of a segment, a repeat may continue from another bucket.
    """
    reversed_prefixes = sorted(
        segment.content[: segment.lead][::-1] for segment in segments
    )
    distances = {
        common_prefix_length(left, right) for left, right in pairwise(reversed_prefixes)
    }
    distances |= {segment.lead for segment in segments if segment.copies > 1}
    repeat_spans = defaultdict(set)
    repeat_starts = defaultdict(set)
    for distance in distances:
        index = EnhancedSuffixArray(_suffixes_at(segments, distance, min_bytes))
        segment_start_counts = list(
            accumulate((suffix.label[1] == 0 for suffix in index.suffixes), initial=0)
        )
        max_lengths = [0] * len(index.suffixes)
        start_flags = [False] * len(index.suffixes)
        for depth, start, stop, left_diverse in reversed(
            list(index.intervals(min_bytes))
        ):
            if left_diverse or segment_start_counts[stop] > segment_start_counts[start]:
                max_lengths[start:stop] = [depth] * (stop - start)
            if left_diverse:
                start_flags[start:stop] = [True] * (stop - start)
        for (_, _, (digest, offset)), length, is_repeat_start in zip(
            index.suffixes, max_lengths, start_flags
        ):
            if length:
                repeat_spans[digest].add((offset, offset + length))
            if is_repeat_start:
                repeat_starts[digest].add(offset)
    for digest, spans in repeat_spans.items():
        yield segments[0].bucket, digest, _merge_spans(spans), sorted(
            repeat_starts[digest]
        )


def _suffixes_at(
    segments: list[tuple], distance: int, min_bytes: int
) -> Iterator[Suffix]:
    for segment in segments:
        offset = segment.lead - distance
        content = segment.content
        if 0 <= offset <= len(content) - min_bytes:
            prev_byte = content[offset - 1] if offset else segment.before
            yield from [
                Suffix(content[offset:], prev_byte, (segment.digest, offset))
            ] * min(segment.copies, 2)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(
    text: bytes,
    repeat_spans: Iterable[dict],
    whole_characters: bool,
    worth_cutting: Callable[[bytes], bool],
) -> tuple[int, list, bytes]:
    def align_to_char(position: int, step: int) -> int:
        while (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        ):
            position += step
        return position

    spans = _merge_spans(
        (align_to_char(span["start"], -1), align_to_char(span["stop"], 1))
        for span in repeat_spans
    )
    spans = [(start, stop) for start, stop in spans if worth_cutting(text[start:stop])]
    gaps = pairwise([(0, 0), *spans, (len(text), 0)])
    return (
        len(text),
        spans,
        b"".join(text[start:stop] for (_, start), (stop, _) in gaps),
    )


def _extract_repeat_suffixes(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the suffix at each repeat start, truncated at the end of its merged span, as no repeat extends further."""
    for row in rows:
        stops = [
            stop
            for _, stop in _merge_spans(
                (span["start"], span["stop"]) for span in row.spans
            )
        ]
        for start, span_index in zip(
            row.openings.tolist(), np.searchsorted(stops, row.openings, "right")
        ):
            prev_byte = row.text[start - 1] if start else TEXT_START
            yield *row.document.values(), start, prev_byte, row.text[
                start : stops[span_index]
            ]


def _list_repeat_occurrences(rows: list[tuple], min_bytes: int) -> Iterator[tuple]:
    suffixes = (
        Suffix(row.content, row.before, row.digest)
        for row in rows
        for _ in range(min(row.copies, 2))
    )
    index = EnhancedSuffixArray(suffixes)
    for depth, start, stop, left_diverse in index.intervals(min_bytes):
        if left_diverse:
            repeat_id = xxh3_128_hexdigest(index.suffixes[start].content[:depth])
            for digest in {suffix.label for suffix in index.suffixes[start:stop]}:
                yield rows[0].bucket, digest, repeat_id, depth
