"""Distributed connected components over an edge list.

Two steps alternate, as in the star algorithm of Kiveris et al. (2014). Each task runs union-find to point
every node at the smallest node reachable within its partition, then a join points every node at its
grandparent (pointer jumping). The number of iterations is logarithmic in the component size. Edges are
partitioned by their larger endpoint, so the many edges into the root of a giant component don't cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.joins import salted_join
from basketlens.sources.scratch import materialize, scratch_tables

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Each edge goes from a ``node`` to a smaller ``parent``, and duplicates are allowed. A node may have any
    number of incoming edges, but its outgoing edges must fit in a single task.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("node", "parent"))
        n_tasks = max(1, math.ceil(edges.count() / links_per_task))
        while True:
            partitioned = edges.select("node", "parent").repartition(n_tasks, "node")
            forest = checkpoint(
                partitioned.mapInArrow(
                    _link_to_local_roots, "node long, parent long, at_home boolean"
                )
            )
            grandparents = forest.filter("at_home").selectExpr(
                "node AS parent", "parent AS grandparent"
            )
            joined = salted_join(forest, grandparents, ["parent"])
            if joined.filter("NOT at_home OR grandparent IS NOT NULL").count() == 0:
                return materialize(forest.selectExpr("node", "parent AS root"))
            edges = joined.withColumn("parent", F.coalesce("grandparent", "parent"))


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable in this partition. ``at_home`` means it has outgoing edges here."""
    non_empty = [batch for batch in batches if len(batch)]
    if not non_empty:
        return
    edges = pa.Table.from_batches(non_empty)
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    children, parents = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    union_sets(roots, children, parents)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {
            "node": nodes[non_roots],
            "parent": nodes[roots[non_roots]],
            "at_home": np.isin(non_roots, children),
        }
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each element to its set's lowest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
