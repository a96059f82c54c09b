"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are deduplicated to one representative. Representatives that share a signature
band fall into the same bucket, whose minimum id is its leader. All buckets with the same leader form a *candidate
group*. Tasks verify edges within each group and emit only enough to connect its members, so candidate pairs are
never materialized.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from placewise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    row_sums,
    sorted_distinct,
)
from placewise.llm.bloom import broadcast_bloom_filter
from placewise.llm.runtime import map_chunks, map_groups, store, texts_by_id
from placewise.llm.superminhash import compute_signatures
from placewise.llm.texts import Texts
from placewise.llm.union_find import find_component_roots

TILE_SHINGLES = 1 << 20

# Fixed overhead per member, measured in shingles. This also bounds the number of members per tile.
_MEMBER_SHINGLES = 512
_EDGES_SCHEMA = "node long, parent long"


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and
    ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle set holds the 64-bit hashes of the distinct
    n-grams of ``shingle_words`` words; a shorter text is a single shingle. Two documents are linked if the Jaccard
    similarity of their full sets is at least ``threshold``. LSH misses a pair at the threshold with probability
    below ``(1 - threshold ** band_size) ** bands`` (five in a million by default), and more similar pairs far less
    often. Candidate groups larger than ``tile_shingles`` are split across tasks without losing any links.

    Null or blank texts have no shingles and no links, and text length is unlimited. Rows that share an id are treated
    as one document with all of their links. Rows with a null id are never linked, have a null component and are kept.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = texts_by_id(documents)
    sketch_fn = partial(
        _compute_sketches, width=shingle_words, bands=bands, band_size=band_size
    )
    sketches = store(
        map_chunks(
            texts,
            sketch_fn,
            "doc_id long, n_shingles long, set_hash binary, buckets array<long>",
        )
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representative_aggs = (
        F.min("doc_id").alias("node"),
        first("buckets").alias("buckets"),
        count("*").alias("copies"),
    )
    representatives = store(
        valid_sketches.groupBy("set_hash").agg(*representative_aggs)
    )
    duplicate_sets = store(
        representatives.filter("copies > 1").select(
            "set_hash", col("node").alias("parent")
        )
    )
    duplicate_edges = valid_sketches.join(duplicate_sets, "set_hash").select(
        col("doc_id").alias("node"), "parent"
    )

    members = store(_build_bucket_members(texts, representatives, shingle_words))
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    memberships = members.withColumn("leader", explode("leaders"))
    large_groups = store(
        memberships.groupBy("leader")
        .agg(_block_count(F.sum("weight"), tile_shingles))
        .filter("blocks > 1")
    )
    roots = find_component_roots(
        duplicate_edges.union(
            _link_within_blocks(
                memberships.join(large_groups, "leader", "left"), min_similarity
            )
        )
    )
    if not large_groups.isEmpty():
        candidates = memberships.join(large_groups, "leader", "left_semi").join(
            roots, "node", "left"
        )
        candidates = store(
            candidates.select(
                "leader", "node", "weight", coalesce("root", "node").alias("label")
            )
        )
        unresolved = store(
            _find_unresolved_members(candidates, members, min_similarity)
        )
        if not unresolved.isEmpty():
            known_edges = roots.withColumnRenamed("root", "parent")
            roots = find_component_roots(
                known_edges.union(
                    _link_across_blocks(
                        unresolved, members, min_similarity, tile_shingles
                    )
                )
            )

    component = coalesce("root", "doc_id")
    return sketches.join(roots, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _build_bucket_members(
    texts: DataFrame, representatives: DataFrame, width: int
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its bucket ``leaders``, full shingle ``set`` and ``weight``."""
    node_buckets = representatives.select("node", explode("buckets").alias("bucket"))
    leaders = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    candidates = node_buckets.join(
        store(leaders.filter("size > 1").drop("size")), "bucket"
    )
    candidates = store(
        candidates.groupBy("node").agg(collect_set("leader").alias("leaders"))
    )
    # Most documents share no bucket, so use a Bloom filter to drop them before the shuffle.
    shingle_fn = partial(
        _build_candidate_shingle_sets,
        width=width,
        wanted=broadcast_bloom_filter(
            candidates.select(xxhash64("node")), candidates.count()
        ),
    )
    sets = map_chunks(
        texts.withColumn("id_hash", xxhash64("doc_id")),
        shingle_fn,
        "node long, set binary",
    )
    weight = (length("set") / 8).cast("long") + _MEMBER_SHINGLES
    members = sets.join(candidates, "node").withColumns(
        {"weight": weight, "set_hash": xxhash64("set")}
    )
    return members.dropDuplicates(["node", "set_hash"]).drop("set_hash")


def _block_count(weight: Column, tile_shingles: int, name: str = "blocks") -> Column:
    return coalesce(ceil(weight / tile_shingles), lit(0)).alias(name)


def _link_within_blocks(memberships: DataFrame, least: Fraction) -> DataFrame:
    """Return verified edges within each block of a candidate group.

    The leader is replicated to every block, so its near-duplicates are connected across blocks.
    """
    n_blocks = coalesce("blocks", lit(1))
    assigned_block = array(pmod(xxhash64("node"), n_blocks))
    tiles = when(
        col("node") == col("leader"), sequence(lit(0), n_blocks - 1)
    ).otherwise(assigned_block)
    tile_members = memberships.select(
        "leader", explode(tiles).alias("tile"), col("node").alias("label"), "set"
    )
    return map_groups(
        tile_members,
        ["leader", "tile"],
        partial(_link_similar_members, least=least),
        _EDGES_SCHEMA,
    )


def _find_unresolved_members(
    candidates: DataFrame, members: DataFrame, least: Fraction
) -> DataFrame:
    """Return members of large candidate groups that could still match outside their component (``label``).

    A match requires the fraction of a member's shingles found in other components to reach the similarity threshold
    ``least``. This exact bound avoids pairwise comparison of documents that only share a passage.
    """
    sets = members.select("node", col("set").alias("text")).join(
        candidates.select("node", "label").distinct(), "node"
    )
    shingles = store(
        map_chunks(
            sets, _explode_shingles, "node long, label long, size long, shingle long"
        )
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("crosses"))
        .filter("crosses")
    )
    overlaps = shingles.join(store(shared_shingles), "shingle", "left_semi")
    has_min_overlap = count("*") * least.denominator >= F.min("size") * least.numerator
    return candidates.join(
        overlaps.groupBy("node")
        .agg(has_min_overlap.alias("hopeful"))
        .filter("hopeful"),
        "node",
        "left_semi",
    )


def _link_across_blocks(
    candidates: DataFrame, members: DataFrame, least: Fraction, tile_shingles: int
) -> DataFrame:
    """Verify the remaining edges for each pair of blocks, skipping pairs within a group's largest component."""
    components = candidates.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    layout = components.groupBy("leader").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        _block_count(F.max("weight"), tile_shingles, "inner"),
        _block_count(F.sum("weight") - F.max("weight"), tile_shingles, "outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    is_inner = col("label") == col("largest")
    block = when(is_inner, n_outer + pmod(xxhash64("node"), n_inner)).otherwise(
        pmod(xxhash64("node"), n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile_members = candidates.join(
        store(layout.filter(n_outer > 0)), "leader"
    ).withColumn("partner", explode(partner_blocks))
    tile_key = F.least(block, col("partner")).alias("low"), greatest(
        block, col("partner")
    ).alias("high")
    tile_members = tile_members.select("leader", *tile_key, "node", "label").join(
        members.select("node", "set"), "node"
    )
    return map_groups(
        tile_members,
        ["leader", "low", "high"],
        partial(_link_similar_members, least=least),
        _EDGES_SCHEMA,
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Texts.of(texts).lower().words()
    shingles = words.shingles(width)
    sets = [
        sorted_distinct(shingles.hashes[start:stop])
        for start, stop in pairwise(shingles.offsets.tolist())
    ]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        word_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        sets[row] = np.array([xxh3_64_intdigest(word_hashes)], np.uint64)
    return sets


def _compute_sketches(
    rows: pa.RecordBatch, width: int, bands: int, band_size: int
) -> dict:
    sets = _shingle_sets(rows["text"], width)
    sizes = [len(shingles) for shingles in sets]
    signatures = compute_signatures(
        np.concatenate(sets), lengths_to_offsets(sizes), bands * band_size
    )
    signatures += np.arange(bands * band_size, dtype=np.uint64) * GOLDEN_RATIO_64
    buckets = mix64(signatures).reshape(-1, band_size).sum(axis=1).view(np.int64)
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": sizes,
        "set_hash": [xxh3_128_digest(shingles) for shingles in sets],
        "buckets": pa.ListArray.from_arrays(np.arange(len(sets) + 1) * bands, buckets),
    }


def _build_candidate_shingle_sets(
    rows: pa.RecordBatch, width: int, wanted: Broadcast
) -> dict:
    rows = rows.take(wanted.value.passing(rows["id_hash"].to_numpy()))
    return {
        "node": rows["doc_id"],
        "set": [shingles.tobytes() for shingles in _shingle_sets(rows["text"], width)],
    }


def _explode_shingles(rows: pa.RecordBatch) -> dict:
    sets = Texts.of(rows["text"])
    sizes = np.diff(sets.offsets) // 8
    repeated_columns = {
        name: np.repeat(rows[name], sizes) for name in ("node", "label")
    }
    return {
        **repeated_columns,
        "size": np.repeat(sizes, sizes),
        "shingle": np.frombuffer(sets.content, np.int64),
    }


def _link_similar_members(
    members: list[tuple], least: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting all similar members of a tile, comparing each member only with unvisited ones."""
    sizes = np.array([len(member.set) // 8 for member in members])
    labels = np.array([member.label for member in members])
    shingles = pa.array(
        np.frombuffer(b"".join(member.set for member in members), np.int64)
    )
    codes = shingles.dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    is_shared = np.bincount(codes) > 1
    has_min_overlap = (
        row_sums(is_shared[codes], offsets) * least.denominator
        >= sizes * least.numerator
    )
    unvisited = np.flatnonzero(has_min_overlap)
    unvisited_codes = codes[np.repeat(has_min_overlap, sizes)]
    in_pivot = np.zeros(len(is_shared), bool)
    stack = []
    while len(unvisited):
        pivot = stack.pop() if stack else unvisited[0]
        pivot_codes = codes[offsets[pivot] : offsets[pivot + 1]]
        in_pivot[pivot_codes] = True
        overlaps = row_sums(
            in_pivot[unvisited_codes], lengths_to_offsets(sizes[unvisited])
        )
        in_pivot[pivot_codes] = False
        is_similar = (
            overlaps * least.denominator
            >= (sizes[pivot] + sizes[unvisited] - overlaps) * least.numerator
        )
        linked_labels = set(labels[unvisited[is_similar]].tolist()) - {labels[pivot]}
        yield from ((label, labels[pivot]) for label in linked_labels)
        in_component = np.isin(labels[unvisited], [labels[pivot], *linked_labels])
        if in_component.any():
            stack.extend(unvisited[in_component & (unvisited != pivot)].tolist())
            unvisited, unvisited_codes = (
                unvisited[~in_component],
                unvisited_codes[np.repeat(~in_component, sizes[unvisited])],
            )
