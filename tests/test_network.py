"""Compare graph queries with Python reference implementations on communities, a long cycle and a high-degree hub."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from placewise.plans import network
from placewise.sources import schemas
from placewise.sources.events import read_events
from tests.builders import make_df, make_message, write_table
from tests.comparison import assert_same_rows

COMMUNITIES = [range(start, start + 12) for start in range(1, 97, 12)]


@pytest.fixture(scope="module")
def written() -> set[tuple[str, str]]:
    """Return the directed (sender, recipient) edges of the test graph."""
    rng = random.Random(2)
    mutual = [
        pair
        for community in COMMUNITIES
        for pair in itertools.combinations(community, 2)
        if rng.random() < 0.5
    ]
    mutual += [
        (1, 13),
        (14, 25),
        (26, 37),
        (500, 501),
        *itertools.pairwise([*range(200, 400), 200]),
    ]
    one_way = [(777, user) for user in range(1, 600, 3)] + [
        (600, 601),
        (601, 602),
        (602, 603),
    ]
    return {
        (str(a), str(b)) for a, b in mutual + [pair[::-1] for pair in mutual] + one_way
    }


@pytest.fixture(scope="module")
def events(spark, written, tmp_path_factory):
    edges = [(int(a), int(b)) for a, b in sorted(written)]
    edges += [*edges[:50], (5, 5), (900, 900), (None, 5), (901, None)]
    rows = [make_message(None, a, "2022-01-01 10:00:00", to=b) for a, b in edges]
    return read_events(
        spark,
        write_table(
            tmp_path_factory.mktemp("graph") / "log.parquet", rows, schemas.EVENTS
        ),
    )


def build_adjacency(written, two_way: bool) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for a, b in written:
        if not two_way or (b, a) in written:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return dict(adjacency)


def find_k_hop_neighbourhood(adjacency, user: str, hops: int) -> set[str]:
    visited, frontier = {user}, {user}
    while frontier and hops:
        frontier = {
            neighbour for node in frontier for neighbour in adjacency.get(node, ())
        } - visited
        visited, hops = visited | frontier, hops - 1
    return visited


def modularity(adjacency, groups) -> float:
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        len(adjacency[user] & group) for group in groups for user in group
    )
    return internal_degree / total_degree - sum(
        (sum(len(adjacency[user]) for user in group) / total_degree) ** 2
        for group in groups
    )


def test_connected_components(events, written):
    friends = build_adjacency(written, two_way=True)
    components = {
        user: find_k_hop_neighbourhood(friends, user, hops=1000)
        for user in build_adjacency(written, two_way=False)
    }
    expected = [
        (user, min(component), len(component)) for user, component in components.items()
    ]
    assert_same_rows(network.contact_components(events), expected)


def test_community_modularity_is_close_to_ground_truth(events, written):
    friends = build_adjacency(written, two_way=True)
    rows = network.contact_communities(events).collect()
    detected = defaultdict(set)
    for row in rows:
        detected[row.community_id].add(row.user_id)
    assert sorted(rows) == sorted(
        (user, len(friends[user]), min(c), len(c))
        for c in detected.values()
        for user in c
    )
    assert {row.user_id for row in rows} == friends.keys()
    assert all(
        group <= find_k_hop_neighbourhood(friends, community_id, hops=1000)
        for community_id, group in detected.items()
    )
    ground_truth = [
        *COMMUNITIES,
        (500, 501),
        *(range(start, start + 25) for start in range(200, 400, 25)),
    ]
    reference_modularity = modularity(
        friends, [set(map(str, group)) for group in ground_truth]
    )
    assert modularity(friends, detected.values()) > 0.85 * reference_modularity


def test_pagerank(events, written):
    users = build_adjacency(written, two_way=False)
    out_degree = Counter(a for a, _ in written)
    in_degree = Counter(b for _, b in written)
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users,
            sum(scores[user] for user in users if not out_degree[user]) / len(users),
        )
        for a, b in written:
            contributions[b] += scores[a] / out_degree[a]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }
    assert_same_rows(
        network.contact_influence(events),
        [(u, in_degree[u], out_degree[u], scores[u]) for u in users],
    )


def test_core_numbers(events, written):
    contacts = build_adjacency(written, two_way=False)
    core = 0
    expected = []
    remaining = set(contacts)
    while remaining:
        degree, user = min(
            (len(contacts[user] & remaining), user) for user in remaining
        )
        core = max(core, degree)
        expected.append((user, len(contacts[user]), core))
        remaining.remove(user)
    assert_same_rows(network.contact_cores(events), expected)


def test_reach_estimates(events, written):
    contacts = build_adjacency(written, two_way=False)
    rows = network.contact_reach(events).collect()
    assert sorted(row.user_id for row in rows) == sorted(contacts)
    for user, *reach in rows:
        assert reach == sorted(reach) and reach[0] == len(contacts[user])
        assert reach == pytest.approx(
            [
                len(find_k_hop_neighbourhood(contacts, user, hops)) - 1
                for hops in (1, 2, 3)
            ],
            rel=0.1,
        )


def test_home_city_label_propagation(spark, events, written):
    friends = build_adjacency(written, two_way=True)
    known_homes = {
        "2": "b",
        "3": "b",
        "4": "É",
        "5": "a",
        "777": "a",
        "999": "a",
        "60": "a",
        "59": "B",
    }
    homes, inferred = dict(known_homes), {}
    for iteration in range(1, 30):
        votes = {
            user: Counter(homes[f] for f in friends[user] if f in homes)
            for user in friends.keys() - homes.keys()
        }
        for user in filter(votes.get, votes):
            homes[user] = min(votes[user], key=lambda city: (-votes[user][city], city))
            inferred[user] = (homes[user], iteration, votes[user][homes[user]])
    unlabelled_users = (
        build_adjacency(written, two_way=False).keys() - known_homes.keys()
    )
    expected = [(user, *inferred.get(user, [None] * 3)) for user in unlabelled_users]
    seeds = make_df(spark, known_homes.items(), "user_id string, home_city string")
    assert_same_rows(network.spread_home_city(events, seeds), expected)
