"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.workers import Batches, map_batches
from touchline.storage.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
_EDGE_BATCH_SIZE = 1 << 20


class DisjointSets:
    """Union-find over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a spanning forest that links each non-root ``node`` to its component's smallest node, ``parent``."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    sets = DisjointSets(len(nodes))
    sets.unite(node_indices[: len(left)], node_indices[len(left) :])
    parents = nodes[sets.roots]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` holds undirected edges in the columns ``node`` and ``parent``. Each iteration partitions the edges
    by node, contracts them to stars within each task, then redirects every edge to its grandparent (pointer
    jumping). This halves path lengths, so the iteration count is logarithmic in component size. To avoid skew,
    edges are never grouped by parent: a node has at most one per task, whereas a root may have a third of the graph.
    """
    edges = map_batches(edges, _contract_edges, EDGE_SCHEMA)
    while True:
        forest = materialize(
            map_batches(edges.repartition("node"), _contract_edges, EDGE_SCHEMA)
        )
        parents = materialize(
            forest.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
        )
        grandparents = forest.join(
            parents.selectExpr("node AS parent", "root"), "parent", "left"
        )
        if (
            parents.where("root <> rival").isEmpty()
            and grandparents.where("root IS NOT NULL").isEmpty()
        ):
            return parents.select("node", "root")
        edges = grandparents.selectExpr("node", "coalesce(root, parent) AS parent")


def _contract_edges(batches: Batches) -> Batches:
    def contract_batches(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(edge_batches)
        return build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _EDGE_BATCH_SIZE:
            yield contract_batches(pending)
            pending = []
    if pending:
        yield contract_batches(pending)
