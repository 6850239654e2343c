"""Union-find over the edges of a single partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewheel.llm.kernels.arrays import Batches


def contract(batches: Batches) -> Batches:
    """Contract edges into a star forest linking each ``node`` to its component's smallest node."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    yield build_star_edges(
        nodes, merge_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
    )


def merge_components(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return each node's root (smallest connected node) after adding a (2, n) array of edges."""
    roots, endpoints = roots.copy(), roots[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return each non-root ``node`` with its root as ``component``."""
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "component": nodes[roots[is_child]]}
    )
