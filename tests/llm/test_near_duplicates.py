"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from placewise.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from placewise.llm.near_duplicates import find_near_duplicate_groups
from placewise.llm.superminhash import EMPTY, compute_signatures
from placewise.llm.union_find import find_component_roots
from placewise.session import settings
from tests.llm.corpus import (
    collect_multiset,
    fetch,
    make_df,
    lower,
    make_edge_case_rows,
    generate_text,
    split,
)


def groups_by_brute_force(rows):
    shingle_sets = []
    for doc_id, text in rows:
        words = split(lower(text))
        shingle_sets.append(
            (
                doc_id,
                {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()},
            )
        )
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and None not in (id_a, id_b) and 100 * len(a & b) >= 75 * len(a | b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def signature_without_early_stop(elements, size):
    signature = [int(EMPTY)] * size
    for element in elements:
        permutation = list(range(size))
        hashes = mix64(
            element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).tolist()
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + ((hash_value >> 40) * (size - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 40) + hash_value % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signature():
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 0, 2, 7, 40, 500)]
    signatures = compute_signatures(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), 32
    )
    assert signatures.tolist() == [
        signature_without_early_stop(elements, 32) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (1000, 40), np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), np.arange(1001) * 30, 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_groups_match_brute_force_at_threshold_and_on_edge_cases(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [
        *((1, " ".join(words[:44])), (2, " ".join(words[:34]))),
        *((3, " ".join(words[50:94])), (4, " ".join(words[50:83]))),
        *(
            (10 + step, " ".join(words[100 + 10 * step : 200 + 10 * step]))
            for step in range(8)
        ),
        *(
            (20, "Two Words"),
            (21, " two\twords\n"),
            (22, "words two"),
            (23, "É x"),
            (24, "é x"),
            (25, "a b " * 50),
        ),
        *((26, "b a b a b a"), (None, "two words"), (27, ""), (28, None)),
        *(
            (100 + seed, apply_random_edits(generate_text(1, 120), seed, seed % 6))
            for seed in range(40)
        ),
        *make_edge_case_rows(),
    ]
    expected = groups_by_brute_force(rows)
    assert {
        (2, 30, 1, False),
        (4, 29, 4, True),
        (17, 96, 10, False),
        (26, 2, 25, False),
    } <= expected.keys()
    assert (
        collect_multiset(find_near_duplicate_groups(make_df(spark, rows))) == expected
    )


def test_large_buckets_are_tiled_without_losing_matches(spark):
    variants = [
        apply_random_edits(generate_text(2, 100), seed, 2) for seed in range(25)
    ]
    rows = [
        (seed, apply_random_edits(variants[seed % 25], 100 + seed, 1 + seed % 2))
        for seed in range(100)
    ]
    rows += [
        (200 + seed, f"{generate_text(3, 100)} {generate_text(seed, 5 + seed)}")
        for seed in range(60)
    ]
    rows += [(300 + i, variants[0]) for i in range(200)]
    assert collect_multiset(
        find_near_duplicate_groups(make_df(spark, rows), tile_shingles=1500)
    ) == groups_by_brute_force(rows)


def test_union_find_merges_components_across_partitions(spark):
    nodes = random.Random(3).sample(range(-500, 500), 120)
    chains = nodes[:100], nodes[100:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, shuffle_conf):
        actual = fetch(
            find_component_roots(
                spark.createDataFrame([*edges, (900, 900)], "node long, parent long"),
                task_links=20,
            )
        )
    assert sorted(actual) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_empty_input(spark):
    assert fetch(find_near_duplicate_groups(make_df(spark, []))) == []
