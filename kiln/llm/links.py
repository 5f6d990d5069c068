"""Reduce many links to few that join the same things."""

from __future__ import annotations

import numpy as np


def star_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each end to the smallest it reaches through the pairs (src, dst).

    There is at most one link per end, however many pairs there are.
    """
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    x, y = ends[:len(src)], ends[len(src):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]
