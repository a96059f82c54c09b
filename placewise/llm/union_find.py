"""Connected components using union-find within partitions and path compression across partitions."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from placewise.llm.runtime import map_batches, store
from placewise.sources.scratch import IterationState

MAX_EDGES_PER_TASK = 1 << 20


def find_component_roots(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``parent``) edges, map each non-root ``node`` to its ``root``, the component's minimum id.

    Each task merges up to ``task_links`` edges at a time, so graphs within that limit take a single pass. Larger
    graphs are partitioned by each edge's larger endpoint, which avoids skew on the root of a very large component.
    """
    oriented = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    forest = IterationState(oriented, links=count("*"))
    while forest.totals["links"] > task_links:
        star_edges = store(_unite(forest.rows.repartition("node"), task_links))
        min_parent = F.min("parent").alias("root")
        has_conflict = (F.min("parent") != F.max("parent")).alias("disputed")
        roots = IterationState(
            star_edges.groupBy("node").agg(min_parent, has_conflict),
            disputed=count_if("disputed"),
        )
        with_parent_roots = star_edges.join(
            roots.rows.select(col("node").alias("parent"), "root"), "parent", "left"
        )
        compressed = with_parent_roots.select(
            "node", coalesce("root", "parent").alias("parent"), "root"
        )
        forest = IterationState(compressed, links=count("*"), raised=count("root"))
        if not roots.totals["disputed"] and not forest.totals["raised"]:
            return roots.rows.select("node", "root")
    return store(
        _unite(forest.rows.coalesce(1), task_links).withColumnRenamed("parent", "root")
    )


def find_min_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run union-find over ``range(n_nodes)`` and return the minimum id in each node's component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _unite(edges: DataFrame, task_links: int) -> DataFrame:
    union_find = partial(_union_find_partition, task_links=task_links)
    return map_batches(
        edges.select("node", "parent"), union_find, "node long, parent long"
    )


def _union_find_partition(
    batches: Iterable[pa.RecordBatch], task_links: int
) -> Iterator[dict]:
    pending = []
    for batch in batches:
        pending.append(np.stack([batch["node"], batch["parent"]]))
        if sum(edges.shape[1] for edges in pending) >= task_links:
            yield _to_star_edges(np.hstack(pending))
            pending = []
    if pending:
        yield _to_star_edges(np.hstack(pending))


def _to_star_edges(edges: np.ndarray) -> dict:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = nodes[find_min_roots(*endpoint_indices.reshape(2, -1), len(nodes))]
    return {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
