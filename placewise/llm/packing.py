"""Pack tokenized documents into training sequences without splitting any document that fits in one sequence."""

from collections import Counter
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from placewise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from placewise.llm.packing_plan import Pattern, plan_packing
from placewise.llm.runtime import map_chunks, store, texts_by_id
from placewise.llm.tokens import ids_to_bytes, tokenize_texts
from placewise.session import get_shuffle_partitions


def pack_documents(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Assign each document piece to an offset in a sequence of at most ``capacity`` tokens.

    A document is encoded as the token ids of its ``text`` followed by ``end_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length. Only the length
    histogram is collected to the driver, where ``plan_packing`` computes the plan.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (in the document), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``ids_crc32``, ``sequence_id`` and ``offset`` (in the sequence). Every row is packed,
    including duplicates and rows with a null id; a null or empty text is encoded as just ``end_id``. Pieces of equal
    length are assigned in hash order. Other columns are ignored, and empty input returns an empty result.
    """
    split_fn = partial(
        _split_into_pieces, vocabulary=vocabulary, end_id=end_id, capacity=capacity
    )
    schema = (
        "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )
    pieces = map_chunks(texts_by_id(documents), split_fn, schema)
    # Lengths can be heavily skewed, so rank pieces within salted partitions. Materialize to keep the salt stable.
    salt = pmod(
        xxhash64(monotonically_increasing_id()),
        lit(get_shuffle_partitions(documents.sparkSession)),
    )
    pieces = store(pieces.withColumn("share", salt))

    cumulative_window = Window.partitionBy("length").orderBy("share")
    salt_counts = pieces.groupBy("length", "share").count()
    salt_counts = store(
        salt_counts.withColumn(
            "earlier", F.sum("count").over(cumulative_window) - col("count")
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in salt_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    # Safe to broadcast: the plan has at most a few patterns per length, regardless of the number of pieces.
    slots = broadcast(
        documents.sparkSession.createDataFrame(
            _build_slot_table(plan_packing(histogram))
        )
    )

    rank_window = Window.partitionBy("length", "share").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    ranked = pieces.join(salt_counts, ["length", "share"]).withColumn(
        "rank", col("earlier") + row_number().over(rank_window)
    )
    index_in_slot = col("rank") - 1 - col("first_rank")
    assigned = ranked.join(slots, "length").filter(
        (index_in_slot >= 0) & (index_in_slot < col("pieces"))
    )
    return assigned.select(
        *("doc_id", "piece", "start", "length", "ids", "ids_crc32"),
        (
            col("first_sequence") + call_function("div", index_in_slot, col("each"))
        ).alias("sequence_id"),
        (col("first_offset") + index_in_slot % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    piece_columns = (
        col(f"parts.{name}").alias(f"{name}s") for name in ("doc_id", "offset")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids.alias("ids"), *piece_columns)
    )


def _split_into_pieces(
    rows: pa.RecordBatch, vocabulary: str, end_id: int, capacity: int
) -> dict:
    ids, offsets = tokenize_texts(rows["text"], vocabulary, end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    row_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    boundaries = np.append(
        0,
        offsets[row_indices + 1]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity,
    )
    return {
        "doc_id": rows["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": boundaries[:-1] - offsets[row_indices],
        "length": np.diff(boundaries),
        "ids": ids_to_bytes(ids, boundaries),
        "ids_crc32": [
            crc32(ids[start:stop]) for start, stop in pairwise(boundaries.tolist())
        ],
    }


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build a lookup table that maps ranges of piece ranks to sequences and offsets.

    There is one row per distinct length in each pattern. ``each`` is the number of such pieces per sequence.
    """
    slots = []
    assigned_counts = Counter()
    n_sequences = 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    per_sequence * repeats,
                    per_sequence,
                    n_sequences,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        n_sequences += repeats
    names = "length", "first_rank", "pieces", "each", "first_sequence", "first_offset"
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(names)).T), names=names
    )
