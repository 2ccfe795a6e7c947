"""Connected components of an edge table, by iteratively contracting size-bounded blocks."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from trackform.llm.arrays import splitmix64
from trackform.llm.staging import stage
from trackform.operators.skew import salted_join


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place (vectorised union-find).

    ``roots`` maps each element to the smallest member of its set.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_block(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a block of edges to the lowest-priority node reachable within the block."""
    if not (batches := list(batches)):
        return
    block = pa.concat_batches(batches)
    endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
    # Rehash priorities at each level so that no ordering of node IDs makes a long chain slow.
    hashes = splitmix64(endpoints.view(np.uint64) + np.uint64(seed)).view(np.int64)
    priorities, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    union_sets(roots, *np.split(node_indices, 2))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )


def _deduplicate_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    canonical_edges = df.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return stage(canonical_edges.filter(col("a") != col("b")).distinct(), "links")


def connected_components(edges: DataFrame, block_links: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for each node linked by ``edges`` (long columns ``a``, ``b``).

    A component's ID is one of its nodes. Edges are partitioned evenly into blocks of about
    ``block_links`` rows, regardless of node degree. Each block is contracted to its roots, and
    roots that share a node form the edges of the next level. Every level is written to shared
    storage.
    """
    edges = _deduplicate_edges(edges, "a", "b")
    levels = []
    while True:
        n_blocks = max(math.ceil(edges.count() / block_links), 1)
        contract = partial(_contract_block, seed=len(levels))
        blocks = edges.repartition(n_blocks)
        local_roots = stage(
            blocks.mapInArrow(contract, "node long, root long, priority long"), "stars"
        )
        if n_blocks == 1:
            break
        parents = local_roots.groupBy("node").agg(
            min_by("root", "priority").alias("parent")
        )
        levels.append(stage(parents, "parents"))
        edges = _deduplicate_edges(
            local_roots.join(levels[-1], "node"), "root", "parent"
        )

    labels = local_roots.select("node", col("root").alias("component"))
    for parents in reversed(levels):
        parent_labels = labels.withColumnRenamed("node", "parent")
        joined = salted_join(
            parents, parent_labels, ["parent"], "left", row_key=["node"]
        )
        component = coalesce("component", "parent").alias("component")
        labels = stage(joined.select("node", component), "components")
    return labels
