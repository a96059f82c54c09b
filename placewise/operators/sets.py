"""Overlap and similarity joins for sets stored as one row per member.

A naive self-join on the member is quadratic in the highest member frequency. These operators return
exact results without that join, and without collecting any set into an array.

``members`` always has two columns, read by position: the set id and a member. It must have no duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    desc,
    greatest,
    least,
    lit,
    xxhash64,
)

from placewise.functions.columns import coalesce_zero
from placewise.operators.joins import lookup_join, tiled_join, with_suffix
from placewise.operators.ranking import join_top_n, top_per_key
from placewise.operators.timeline import with_running_total
from placewise.sources.scratch import materialize, materialize_with_count

# A member of more sets than this is a hot key, handled by a slower path that avoids enumerating its pairs.
HOT_MEMBER_THRESHOLD = 512

_PAIR_KEYS = ("owner_left", "owner_right")


def with_common_count(
    pairs: DataFrame, left: str, right: str, members: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the intersection size of the sets ``left`` and ``right`` in each distinct pair.

    Only the smaller set is expanded, and each of its members is looked up in the larger one.
    """
    members = materialize(members.toDF("_owner", "_member"))
    sizes = members.groupBy("_owner").count()
    pairs_with_sizes = lookup_join(
        pairs, sizes.toDF(left, "_left_size"), [left], "left"
    )
    pairs_with_sizes = lookup_join(
        pairs_with_sizes, sizes.toDF(right, "_right_size"), [right], "left"
    )
    flagged_pairs = materialize(
        pairs_with_sizes.selectExpr(
            *pairs.columns, "_left_size <= _right_size AS _left_is_smaller"
        )
    )

    smaller, larger = (
        f"if(_left_is_smaller, {first}, {second})"
        for first, second in ((left, right), (right, left))
    )
    non_empty_pairs = flagged_pairs.filter("_left_is_smaller IS NOT NULL")
    probes = non_empty_pairs.selectExpr(
        left, right, f"{smaller} AS _owner", "_left_is_smaller"
    )
    expanded = tiled_join(probes, members, ["_owner"]).selectExpr(
        left, right, f"{larger} AS _owner", "_member"
    )
    counts = (
        lookup_join(expanded, members, ["_owner", "_member"], "left_semi")
        .groupBy(left, right)
        .count()
    )
    return flagged_pairs.join(counts, [left, right], "left").select(
        *pairs.columns, coalesce_zero("count").alias(output_col)
    )


def find_overlapping_sets(
    members: DataFrame, min_common: int, hot_threshold: int = HOT_MEMBER_THRESHOLD
) -> DataFrame:
    """Return all set pairs ``owner_left`` < ``owner_right`` with at least ``min_common`` members in ``common``.

    Each set's ``min_common - 1`` most frequent hot members are deferred. The least frequent of any
    ``min_common`` shared members is deferred by neither set, so the self-join still finds the pair.
    Deferred members are then looked up for the candidate pairs, and never generate candidates themselves.
    """
    members = materialize(members.toDF("owner", "member"))
    hot_members = _find_hot_members(members, hot_threshold)
    frequency_desc = [desc("count"), desc("member")]
    deferred = top_per_key(
        lookup_join(members, hot_members, ["member"]),
        ["owner"],
        frequency_desc,
        min_common - 1,
    )
    deferred, deferred_count = materialize_with_count(
        deferred.select("owner", "member")
    )
    if not deferred_count:
        return _count_common_members(members).filter(col("common") >= min_common)

    candidates = materialize(
        _count_common_members(
            materialize(members.join(deferred, ["owner", "member"], "left_anti"))
        )
    )
    left_matches, right_matches = (
        lookup_join(candidates, deferred.toDF(owner_col, "member"), [owner_col])
        .join(members.toDF(other_col, "member"), [other_col, "member"], "left_semi")
        .select(*_PAIR_KEYS, "member")
        for owner_col, other_col in (_PAIR_KEYS, _PAIR_KEYS[::-1])
    )
    deferred_matches = (
        left_matches.union(right_matches).distinct().select(*_PAIR_KEYS, lit(1))
    )
    totals = (
        candidates.union(deferred_matches)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("common").alias("common"))
    )
    return totals.filter(col("common") >= min_common)


def _find_hot_members(members: DataFrame, hot_threshold: int) -> DataFrame:
    return members.groupBy("member").count().filter(col("count") > hot_threshold)


def _count_common_members(members: DataFrame) -> DataFrame:
    return (
        _self_join_on_member(members)
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("common"))
    )


def _self_join_on_member(members: DataFrame) -> DataFrame:
    left, right = (
        with_suffix(members, suffix, keep=["member"]) for suffix in ("_left", "_right")
    )
    return tiled_join(left, right, ["member"]).filter(
        col("owner_left") < col("owner_right")
    )


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets of size ``min_size`` or more with a ``jaccard`` similarity of at least ``min_jaccard``.

    With members sorted by ascending frequency, the prefixes of two similar sets must share a member,
    so the frequent members in the suffixes generate no candidates. These are the prefix and positional
    filters of Xiao, Wang, Lin and Yu (2008).
    """
    members = materialize(members.toDF("owner", "member"))
    sizes = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    members_with_counts = lookup_join(
        lookup_join(members, sizes, ["owner"]),
        members.groupBy("member").count(),
        ["member"],
    )
    ranked = with_running_total(
        members_with_counts, ["owner"], ["count", "member"], "position", lit(1)
    )
    suffix_lengths = ranked.select(
        "owner", "member", "size", (col("size") - col("position") + 1).alias("rest")
    )

    # Sets of sizes a and b need overlap_ratio * (a + b) common members. The tolerance covers floating-point error.
    threshold = min_jaccard - 1e-9
    overlap_ratio = threshold / (1 + threshold)
    probe_prefixes = materialize(
        suffix_lengths.filter(col("rest") >= threshold * col("size"))
    )
    index_prefixes = probe_prefixes.filter(
        col("rest") >= 2 * overlap_ratio * col("size")
    )
    size_sum = col("size_a") + col("size_b")
    candidates = (
        tiled_join(
            with_suffix(index_prefixes, "_a", ["member"]),
            with_suffix(probe_prefixes, "_b", ["member"]),
            ["member"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
        .filter(least("rest_a", "rest_b") >= overlap_ratio * size_sum)
        .select(least("owner_a", "owner_b"), greatest("owner_a", "owner_b"), size_sum)
        .toDF(*_PAIR_KEYS, "size_sum")
        .distinct()
    )
    jaccard = col("common") / (col("size_sum") - col("common"))
    overlaps = with_common_count(candidates, *_PAIR_KEYS, members, "common")
    return overlaps.filter(jaccard >= min_jaccard).select(
        *_PAIR_KEYS, "common", jaccard.alias("jaccard")
    )


def find_top_overlaps(
    members: DataFrame,
    excluded: DataFrame,
    count: int,
    hot_threshold: int = HOT_MEMBER_THRESHOLD,
) -> DataFrame:
    """For each set ``owner``, return the ``count`` sets ``other`` with the most members in ``common``, and their ``rank``.

    Ties are broken by the smaller id. ``excluded`` lists (owner, other) pairs to omit from the result.
    Sets that share a non-hot member are joined directly. Sets that share only hot members rank the
    same for all owners with identical hot members, so that ranking is computed once, and each owner
    takes enough of its top rows to allow for exclusions.
    """
    members = materialize(members.toDF("owner", "member"))
    excluded = excluded.toDF("owner", "other")
    hot_members, hot_count = materialize_with_count(
        _find_hot_members(members, hot_threshold)
    )
    non_hot_members = (
        lookup_join(members, hot_members, ["member"], "left_anti")
        if hot_count
        else members
    )
    matches = tiled_join(
        non_hot_members, non_hot_members.toDF("other", "member"), ["member"]
    )
    overlaps = matches.select("owner", "other", lit(1).alias("common"))
    if hot_count:
        overlaps = _add_hot_member_overlaps(
            overlaps,
            lookup_join(members, hot_members, ["member"], "left_semi"),
            excluded,
            count,
        )
    else:
        overlaps = overlaps.groupBy("owner", "other").agg(
            F.sum("common").alias("common")
        )
    eligible_pairs = overlaps.filter("owner <> other").join(
        excluded, ["owner", "other"], "left_anti"
    )
    return top_per_key(eligible_pairs, ["owner"], [desc("common"), "other"], count)


def _add_hot_member_overlaps(
    overlaps: DataFrame, hot_members: DataFrame, excluded: DataFrame, count: int
) -> DataFrame:
    hot_members = materialize(hot_members)
    candidates = _find_hot_member_candidates(hot_members, excluded, count).withColumn(
        "common", lit(0)
    )
    pairs = (
        overlaps.unionByName(candidates)
        .groupBy("owner", "other")
        .agg(F.sum("common").alias("ordinary"))
    )
    counts = with_common_count(pairs, "owner", "other", hot_members, "popular")
    return counts.select(
        "owner", "other", (col("ordinary") + col("popular")).alias("common")
    )


def _find_hot_member_candidates(
    hot_members: DataFrame, excluded: DataFrame, count: int
) -> DataFrame:
    """Return the sets sharing the most hot members with each owner, enough to leave ``count`` after exclusions."""
    # Owners with the same hot members get the same 128-bit signature.
    hashes = (bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2))
    signatures = hot_members.groupBy("owner").agg(
        concat_ws(":", *hashes).alias("signature")
    )
    needed = coalesce_zero("count") + count + 1
    owners = signatures.join(excluded.groupBy("owner").count(), "owner", "left")
    owners = materialize(owners.select("owner", "signature", needed.alias("needed")))

    representatives = owners.groupBy("signature").agg(F.min("owner").alias("owner"))
    signature_members = materialize(
        lookup_join(hot_members, representatives, ["owner"]).drop("owner")
    )
    scores = (
        tiled_join(signature_members, hot_members.toDF("other", "member"), ["member"])
        .groupBy("signature", "other")
        .agg((-F.count("*")).alias("most_first"))
    )
    return join_top_n(owners, scores, ["signature"], ["most_first", "other"]).select(
        "owner", "other"
    )
