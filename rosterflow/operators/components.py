"""Connected components by randomized contraction.

Each iteration splits the edges into blocks and assigns nodes new pseudo-random ranks. Within a block,
a node's local root is the lowest-ranked node it is connected to. Each node is contracted into its
lowest-ranked local root, and only the links between its distinct local roots remain as edges. The graph
thus shrinks by a constant factor per iteration, so even long chains take O(log n) iterations (compare
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).

A node has one local root per block regardless of its degree, so no node becomes a hot key.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.scratch import materialize, self_cleaning

# Maximum edges a task holds in memory at once (tens of megabytes). Does not affect results.
BLOCK_EDGES = 250_000


@self_cleaning
def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` of the edges (a, b) with a representative node of its ``component``.

    Self-loops and edges with a null endpoint are ignored.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(
            _find_local_roots(edges, len(mappings), block_edges)
            .groupBy("node")
            .agg(
                F.array_sort(F.collect_set(F.struct("rank", "root")))["root"].alias(
                    "roots"
                )
            )
            .select("node", F.col("roots")[0].alias("component"), "roots")
        )
        mappings.append(mapping.drop("roots"))
        edges = mapping.selectExpr("component AS a", "explode(roots) AS b").where(
            "a != b"
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _find_local_roots(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Find each node's ``root`` per block: the node with the lowest ``rank`` it is connected to in that block."""

    def iter_blocks(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= block_edges:
                table = pa.Table.from_batches(buffer)
                yield table.slice(0, block_edges)
                buffer = table.slice(block_edges).to_batches()
        if sum(map(len, buffer)):
            yield pa.Table.from_batches(buffer)

    def find_roots(batches):
        for block in iter_blocks(batches):
            endpoints = pa.concat_arrays(
                block["a"].chunks + block["b"].chunks
            ).dictionary_encode()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[endpoints.indices] = np.concatenate(
                [block["a_rank"], block["b_rank"]]
            )
            rank_order = np.argsort(ranks)
            a, b = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
            root = np.arange(len(ranks))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(root),
                    "rank": ranks[rank_order][root],
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        # Sort so that a retried task forms the same blocks; otherwise its local roots would be inconsistent.
        .sortWithinPartitions("a", "b")
        .withColumns(
            {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(find_roots, f"node {node_type}, root {node_type}, rank LONG")
    )
