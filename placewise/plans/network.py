"""Structural analysis of the contact graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, try_divide, when

from placewise.functions.columns import id_as_string, coalesce_zero
from placewise.operators import graph
from placewise.operators.joins import lookup_join
from placewise.operators.sets import find_top_overlaps, with_common_count
from placewise.plans.events import project_direct_messages
from placewise.plans.friends import with_pair_positions
from placewise.plans.social import (
    PAIR_KEYS,
    symmetrize_pairs,
    contact_pairs,
    conversations,
    friend_pairs,
    user_channels,
)
from placewise.sources.scratch import materialize

_DISTANCE_BANDS_KM = ((0, 1), (1, 10), (10, 100), (100, 1000))


def friends_of_friends(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's top non-contacts by mutual friend count. Friends are two-way contacts."""
    pairs = materialize(contact_pairs(events).select(*PAIR_KEYS, "two_way"))
    contacts = symmetrize_pairs(pairs, "user_id", "contact_id", "two_way")
    ranked = find_top_overlaps(
        contacts.filter("two_way").drop("two_way"), contacts.drop("two_way"), count
    )
    return ranked.select("owner", "rank", "other", "common").toDF(
        "user_id", "rank", "candidate_id", "common_friends"
    )


def contact_distances(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize contact volume, reciprocity and channel overlap by distance band between users' latest locations."""
    band = when(col("distance_km").isNull(), "unknown")
    for lower_km, upper_km in _DISTANCE_BANDS_KM:
        band = band.when(col("distance_km") <= upper_km, f"{lower_km}-{upper_km}")
    band = band.otherwise(f"{_DISTANCE_BANDS_KM[-1][1]}+")
    banded_pairs = with_pair_positions(
        conversations(events), materialize(locations)
    ).select(
        *PAIR_KEYS,
        band.alias("band"),
        "two_way",
        (col("sent") + col("received")).alias("messages"),
    )
    return (
        with_common_count(
            banded_pairs, *PAIR_KEYS, user_channels(events), "shared_channels"
        )
        .groupBy("band")
        .agg(
            F.count("*").alias("pairs"),
            count_if("two_way").alias("two_way_pairs"),
            count_if(col("shared_channels") > 0).alias("channel_pairs"),
            F.sum("messages").alias("messages"),
        )
    )


def contact_triangles(events: DataFrame) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    max_triangles = col("degree").cast("double") * (col("degree") - 1) / 2
    counts = graph.count_triangles(_to_edges(contact_pairs(events)))
    return _nodes_to_users(
        counts.withColumn(
            "clustering", coalesce_zero(try_divide("triangles", max_triangles))
        ),
        degree="contacts",
    )


def contact_components(events: DataFrame) -> DataFrame:
    """Find connected components over two-way contacts. Users with only one-way contacts form singleton components."""
    contacts = materialize(contact_pairs(events).select(*PAIR_KEYS, "two_way"))
    nodes = graph.symmetrize_edges(_to_edges(contacts)).select("node").distinct()
    components = nodes.join(
        graph.connected_components(_to_edges(contacts.filter("two_way"))),
        "node",
        "left",
    )
    return _assign_group_ids(
        _nodes_to_users(
            components.withColumn("component", coalesce("component", "node"))
        ),
        "component",
    )


def contact_communities(events: DataFrame) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    edges = materialize(_to_edges(friend_pairs(events)))
    friend_counts = (
        graph.symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("friends"))
    )
    return _assign_group_ids(
        _nodes_to_users(friend_counts.join(graph.detect_communities(edges), "node")),
        "community",
    )


def contact_influence(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over the unweighted sender-to-recipient graph."""
    edges = _to_edges(
        project_direct_messages(events), ends=("sender", "recipient")
    ).distinct()
    return _nodes_to_users(graph.pagerank(edges, iterations))


def contact_cores(events: DataFrame) -> DataFrame:
    """Compute each user's core number: the largest k for which they belong to the contact graph's k-core."""
    cores = graph.core_numbers(_to_edges(contact_pairs(events))).withColumn(
        "core", col("core").cast("int")
    )
    return _nodes_to_users(cores, degree="contacts", core="core_number")


def contact_reach(events: DataFrame) -> DataFrame:
    """Estimate the number of users within two and three hops of each user."""
    return _nodes_to_users(
        graph.approximate_reach(_to_edges(contact_pairs(events)), hops=3),
        reach_1="contacts",
    )


def spread_home_city(events: DataFrame, homes: DataFrame) -> DataFrame:
    """Infer missing home cities in the contact graph by propagating the most common one among the nearest friends."""
    contacts = materialize(contact_pairs(events).select(*PAIR_KEYS, "two_way"))
    homes = materialize(homes.select("user_id", "home_city"))
    users = (
        symmetrize_pairs(contacts, "user_id", "contact_id").select("user_id").distinct()
    )
    unlabelled_users = users.join(homes, "user_id", "left_anti")
    inferred = graph.propagate_labels(
        contacts.filter("two_way").select(*PAIR_KEYS), homes
    )
    return unlabelled_users.join(
        inferred.toDF("user_id", "home_city", "round_no", "votes"), "user_id", "left"
    )


def _to_edges(pairs: DataFrame, ends: tuple[str, str] = PAIR_KEYS) -> DataFrame:
    """Cast endpoints to long. The ids are numeric in the log, and longs aggregate and shuffle faster than strings."""
    return pairs.select(*(col(endpoint).cast("long") for endpoint in ends))


def _nodes_to_users(nodes: DataFrame, **column_renames: str) -> DataFrame:
    return nodes.withColumn("node", id_as_string("node")).withColumnsRenamed(
        {"node": "user_id", **column_renames}
    )


def _assign_group_ids(users: DataFrame, group_col: str) -> DataFrame:
    """Replace a group label with ``<group_col>_id`` (the lexicographically lowest user id) and ``<group_col>_size``."""
    users = materialize(users)
    group_stats = users.groupBy(group_col).agg(
        F.min("user_id").alias(f"{group_col}_id"),
        F.count("*").alias(f"{group_col}_size"),
    )
    return lookup_join(users, group_stats, [group_col]).drop(group_col)
