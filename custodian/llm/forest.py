"""Links reduced to those that connect something new."""

from __future__ import annotations

import numpy as np


class Forest:
    """Numbered nodes, and which of them are connected so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def connect(self, node: int, others: np.ndarray) -> np.ndarray:
        """Link ``node`` to ``others``; returns the few of them that were not connected to it."""
        root = self.root
        every = np.append(others, node)
        tops = root[every]
        while (up := root[tops] != tops).any():
            tops[up] = root[tops[up]]
        root[every] = tops
        new = np.unique(tops[:-1], return_index=True)
        apart = new[0] != tops[-1]
        root[new[0][apart]] = tops[-1]
        return others[new[1][apart]]
