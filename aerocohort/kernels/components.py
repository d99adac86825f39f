"""Compute connected components over the edges of a single partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID in its partition-local component.

    The partition's edges must fit in memory.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate(
        [edges["node"].to_numpy(), edges["other_node"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
