"""Linking the members of one group without a link for every pair."""

from __future__ import annotations

import numpy as np


class Links:
    """Collects links between numbered rows and skips those that earlier links imply, so a
    group of ``n`` rows that are all alike yields ``n - 1`` links."""

    def __init__(self, count: int) -> None:
        self.group = np.arange(count)
        self.found: list[tuple[int, int]] = []

    def join(self, row: int, others: np.ndarray) -> None:
        """Link ``row`` with the groups of its neighbours, once each."""
        groups, first = np.unique(self.group[others], return_index=True)
        for group, at in zip(groups, first):
            if group != self.group[row]:
                self.found.append((int(row), int(others[at])))
                self.group[self.group == group] = self.group[row]
